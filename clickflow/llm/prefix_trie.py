"""Shared beginnings of conversations: a trie over their turns.

Every task builds a small z-fast trie of the conversations that it reads. Runs
of turns without a branch are one edge there, found in a hash table by the
digest of the conversation up to the edge's handle: the depth on the edge that
is divisible by the highest power of two. A new conversation finds where it
leaves the trie by a binary search over such depths. The edges are then
expanded to one row for each depth, and Spark adds up the rows of all tasks by
digest. So a beginning that most conversations share reaches the shuffle once
for each task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.operators.tables import lookup_every, store

SEGMENT = 256  # turns of a conversation that are handled at once
HELD = 1_000_000  # turns in a task's trie before it is handed on and begun anew


def number_turns(turns: DataFrame) -> DataFrame:
    """The turns with ``position``, their place in their conversation from 1.

    They are ordered by ``turn``, NULL first, then role and text; rows without
    ``conv_id`` are left out. The whole table is sorted across tasks, so that a
    conversation of any length is spread over many.
    """
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    filled = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )
    # The number of the row holds that of its task in the upper bits.
    rows = store(filled.orderBy(*order).withColumn("row", F.monotonically_increasing_id()), "turns")
    rows = rows.withColumn("part", F.shiftright("row", 33))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # At most one conversation goes on from one task to the next.
    before = rows.groupBy("conv_id", "part").count().withColumn("before", F.sum("count").over(earlier)).where("before > 0")
    within = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy("row"))
    return (
        rows.withColumn("within", within).join(F.broadcast(before.drop("count")), ["conv_id", "part"], "left")
        .select("conv_id", (F.col("within") + F.coalesce("before", F.lit(0))).alias("position"), "role", "text")
    )


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and where each conversation ends in it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A node is a
    distinct beginning: the roles and texts of a conversation's first ``depth``
    turns, from the root with none. ``conversations`` may name more
    ``conv_id``, which have no turns and end in the root. Missing roles and
    texts are empty; repeated turns count. Without conversations there are no
    nodes.

    The first table has one row a node: ``node`` (a digest), ``parent``
    (NULL for the root), ``depth``, ``conv_id`` and ``parent_conv_id`` (the
    smallest conversation that begins so), ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children below it, or itself) and
    ``saved_bytes`` (UTF-8 bytes of the texts below and in it that are stored
    once instead of with each conversation). The second has ``conv_id``, ``node``.
    """
    pieces = _segments(number_turns(turns))
    ends = pieces.groupBy("conv_id").agg(
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("bytes").alias("bytes")
    )
    if conversations is not None:
        rest = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().join(ends, "conv_id", "left_anti")
        nothing = F.lit(0).cast("long")
        ends = ends.unionByName(rest.select("conv_id", nothing.alias("a"), nothing.alias("b"), nothing.alias("bytes")))
    ends = store(ends.select("conv_id", _key("a", "b").alias("node"), "bytes"), "ends")

    # First round: the smallest conversation of each node owns its text; what a
    # conversation has beyond the texts that it owns, it repeats.
    no_values = pieces.withColumns({"repeated": F.lit(0).cast("long"), "leaves": F.lit(0).cast("long")})
    shared = ["node", "parent", "depth", "text_bytes", "bytes_before"]
    nodes = store(_spread(no_values).groupBy(*shared).agg(F.min("conv_id").alias("conv_id")), "nodes")
    children = nodes.groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "node")
    owned = (
        nodes.join(children, "node", "left").groupBy("conv_id")
        .agg(F.sum("text_bytes").alias("owned"), F.count_if(F.col("n_children").isNull()).alias("leaves"))
    )
    values = store(
        ends.join(owned, "conv_id", "left").select(
            "conv_id", (F.col("bytes") - F.coalesce("owned", F.lit(0))).alias("repeated"), F.coalesce("leaves", F.lit(0)).alias("leaves")
        ), "repeats",
    )

    # Second round: the sums over the conversations of each node.
    first = F.min(F.struct("conv_id", "repeated_first")).alias("first")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "repeated", "leaves")]
    below = _spread(lookup_every(pieces, values, "conv_id", "start")).groupBy(*shared).agg(first, *sums)
    root = values.agg(
        F.min(F.struct("conv_id", F.col("repeated").alias("repeated_first"))).alias("first"),
        F.count("*").alias("n_convs"), F.sum("repeated").alias("repeated"), F.sum("leaves").alias("leaves"),
    ).where("n_convs > 0").select(
        _key(F.lit(0), F.lit(0)).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"),
        F.lit(0).cast("long").alias("text_bytes"), F.lit(0).cast("long").alias("bytes_before"), "first", "n_convs", "repeated", "leaves",
    )
    # All conversations but the first repeat the texts from this node down to where they part from a smaller one.
    saved = F.col("repeated") - F.col("first.repeated_first") - (F.col("n_convs") - 1) * F.col("bytes_before")
    found = store(
        below.unionByName(root).join(children, "node", "left").select(
            "node", "parent", "depth", "first.conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
            F.greatest("leaves", F.lit(1)).alias("n_leaves"), saved.alias("saved_bytes"),
        ), "trie",
    )
    parents = store(found.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parents")
    placed = lookup_every(found.where("parent IS NOT NULL"), parents, "parent", "node")
    top = found.where("parent IS NULL").withColumn("parent_conv_id", F.lit(None).cast(found.schema["conv_id"].dataType))
    return placed.unionByName(top), ends.select("conv_id", "node")


def _key(a: Column | str, b: Column | str) -> Column:
    """Two 64-bit numbers as 16 bytes."""
    return F.unhex(F.concat(*[F.lpad(F.hex(half), 16, "0") for half in (a, b)]))


def _segments(numbered: DataFrame) -> DataFrame:
    """The conversations in pieces of SEGMENT turns, each with the digest of all turns before it.

    A turn's mark depends on its place, role and text; the digest of a
    beginning is the exclusive or of its marks, 128 bits in two halves.
    """
    content = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    marks = numbered.select(
        "conv_id", "position", F.octet_length("text").cast("long").alias("size"), content.alias("content"),
        (F.col("position") - 1 - F.pmod(F.col("position") - 1, F.lit(SEGMENT))).alias("start"),
    ).select("conv_id", "start", "position", "size", F.xxhash64("position", "content").alias("a"), F.xxhash64("content", "position").alias("b"))
    totals = [F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("size").alias("bytes")]
    pieces = store(
        marks.groupBy("conv_id", "start").agg(F.sort_array(F.collect_list(F.struct("position", "a", "b", "size"))).alias("turns"), *totals),
        "segments",
    )
    earlier = Window.partitionBy("conv_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    names = {"a": F.bit_xor, "b": F.bit_xor, "bytes": F.sum}
    before = pieces.select("conv_id", "start", *[add(name).over(earlier).alias(f"{name}_before") for name, add in names.items()])
    filled = pieces.join(before.where("start > 0"), ["conv_id", "start"], "left")
    return store(filled.withColumns({f"{name}_before": F.coalesce(f"{name}_before", F.lit(0)) for name in names}), "segments")


def _spread(pieces: DataFrame) -> DataFrame:
    """One row for each node that a task's conversations pass, with their number and the sums of their values."""
    id_type = pieces.schema["conv_id"].dataType.simpleString()
    schema = (
        f"node binary, parent binary, depth long, text_bytes long, bytes_before long, conv_id {id_type}, "
        "repeated_first long, n_convs long, repeated long, leaves long"
    )
    columns = ["conv_id", "start", "turns", "a_before", "b_before", "bytes_before", "repeated", "leaves"]
    names = [part.split()[0] for part in schema.split(", ")]
    most = HELD

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie()
        for batch in batches:
            for piece in _unpacked(batch):
                trie.insert(*piece)
                if trie.held > most:
                    yield from _batches(trie.expanded())
                    trie = Trie()
        yield from _batches(trie.expanded())

    arrow = {"binary": pa.binary(), "long": pa.int64(), "bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    types = [arrow[part.split()[1]] for part in schema.split(", ")]

    def _batches(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for row in rows:
            held.append(row)
            if len(held) == 50_000:
                yield _batch(held)
                held = []
        if held:
            yield _batch(held)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return pieces.select(*columns).mapInArrow(build, schema)


def _unpacked(batch: pa.RecordBatch) -> Iterator[tuple]:
    """For each piece: depth before it, digests from there on, bytes up to each depth, conversation and its values."""
    column = {name: batch.column(name) for name in batch.schema.names}
    turns = column["turns"]
    marks = np.column_stack([turns.flatten().field(half).to_numpy() for half in ("a", "b")])
    sizes = turns.flatten().field("size").to_numpy()
    offsets = turns.offsets.to_numpy() - turns.offsets[0].as_py()
    before = np.column_stack([column[half].to_numpy() for half in ("a_before", "b_before")])
    plain = [column[name].to_pylist() for name in ("start", "bytes_before", "conv_id", "repeated", "leaves")]
    for i, (start, size, conv_id, repeated, leaves) in enumerate(zip(*plain)):
        here = slice(offsets[i], offsets[i + 1])
        keys = np.bitwise_xor.accumulate(np.vstack([before[i], marks[here]])).astype(">i8").tobytes()
        upto = np.cumsum(np.concatenate([[size], sizes[here]])).tolist()
        yield start, [keys[k : k + 16] for k in range(0, len(keys), 16)], upto, (conv_id, repeated), repeated, leaves


@dataclass
class Edge:
    """Turns ``low + 1`` to ``high`` of some conversation; ``keys`` and ``upto`` are its digests and bytes from ``start`` on."""

    low: int
    high: int
    start: int
    keys: list[bytes]
    upto: list[int]
    parent: Edge | None
    first: tuple | None = None
    n_convs: int = 0
    repeated: int = 0
    leaves: int = 0

    def key(self, depth: int) -> bytes:
        return self.keys[depth - self.start]

    def add(self, first: tuple | None, n_convs: int, repeated: int, leaves: int) -> None:
        if first is not None:
            self.first = first if self.first is None else min(self.first, first)
        self.n_convs += n_convs
        self.repeated += repeated
        self.leaves += leaves


def handle(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the highest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Trie:
    """A z-fast trie of pieces of conversations; pieces with different beginnings lie side by side."""

    def __init__(self) -> None:
        self.by_handle: dict[bytes, Edge] = {}
        self.by_first: dict[bytes, Edge] = {}
        self.edges: list[Edge] = []
        self.held = 0

    def insert(self, start: int, keys: list[bytes], upto: list[int], first: tuple, repeated: int, leaves: int) -> None:
        end = start + len(keys) - 1
        at, edge, leaving = self.exit(start, end, keys)
        if leaving is not None:
            shared = self._shared(leaving, at, end, start, keys)
            edge, at = self._split(leaving, shared), shared
        if at < end:
            edge = Edge(at, end, start, keys, upto, edge)
            self._enter(edge)
            self.edges.append(edge)
            self.held += len(keys)
        edge.add(first, 1, repeated, leaves)

    def exit(self, start: int, end: int, keys: list[bytes]) -> tuple[int, Edge | None, Edge | None]:
        """How far whole edges go along with a piece, the last of them, and the edge on which it leaves, if any."""
        low, high, last = start, end, None
        while low < high:
            middle = handle(low, high)
            edge = self.by_handle.get(keys[middle - start])
            if edge is None:
                high = middle - 1
            elif edge.high <= end and edge.key(edge.high) == keys[edge.high - start]:
                low, last = edge.high, edge
            else:
                return low, last, edge
        return low, last, self.by_first.get(keys[low + 1 - start]) if low < end else None

    def _shared(self, edge: Edge, low: int, end: int, start: int, keys: list[bytes]) -> int:
        """The last depth at which the piece is still on the edge; digests that agree at one depth agree above it."""
        high = min(edge.high, end)
        while low < high:
            middle = (low + high + 1) // 2
            if edge.key(middle) == keys[middle - start]:
                low = middle
            else:
                high = middle - 1
        return low

    def _enter(self, edge: Edge) -> None:
        self.by_handle[edge.key(handle(edge.low, edge.high))] = edge
        self.by_first[edge.key(edge.low + 1)] = edge

    def _split(self, edge: Edge, depth: int) -> Edge:
        """Cut an edge in two; the lower part keeps its place as the parent of what is below. Returns the upper part."""
        if depth == edge.high:
            return edge
        del self.by_handle[edge.key(handle(edge.low, edge.high))]
        upper = Edge(edge.low, depth, edge.start, edge.keys, edge.upto, edge.parent)
        edge.low, edge.parent = depth, upper
        self._enter(upper)
        self._enter(edge)
        self.edges.append(upper)
        return upper

    def expanded(self) -> Iterator[tuple]:
        """One row for every depth of every edge, with the sums over all conversations that pass it."""
        for edge in sorted(self.edges, key=lambda e: -e.high):
            if edge.parent is not None:
                edge.parent.add(edge.first, edge.n_convs, edge.repeated, edge.leaves)
            for depth in range(edge.low + 1, edge.high + 1):
                before, upto = edge.upto[depth - 1 - edge.start], edge.upto[depth - edge.start]
                yield (
                    edge.key(depth), edge.key(depth - 1), depth, upto - before, before,
                    *edge.first, edge.n_convs, edge.repeated, edge.leaves,
                )
