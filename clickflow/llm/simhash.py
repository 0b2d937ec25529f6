"""Near-duplicate detection with 64-bit SimHash fingerprints.

Two fingerprints that differ in few bits agree in most of their eight bytes.
With at most ``max_bits`` differing bits they share at least ``8 - max_bits``
bytes at the same positions. The index lists each fingerprint under every choice
of one positional byte less, as lists of single bytes would grow too long. For
each pair that meets in a list the shared positional bytes are tallied. Pairs
that reach the guaranteed count are kept and verified by their differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.operators.components import smallest_reachable
from clickflow.operators.tables import lookup, store

SEED = 42
BLOCK = 1 << 15  # shingles whose bits are counted at once
LIST_ROWS = 1 << 17  # fingerprints of one list that a task compares in memory


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash over the word shingles of a text, as a signed 64-bit number.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    bit is 1 if more than half of the shingles' hashes set it. A text with
    fewer words than a shingle is one shingle; without words it is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    starts, ends = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(starts), BLOCK):
        hashes = np.array(
            [xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts[i : i + BLOCK], ends[i : i + BLOCK])],
            dtype="<u8",
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    majority = np.packbits(ones * 2 > len(starts), bitorder="little")
    return int(majority.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row."""

    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    column = F.pandas_udf(simhash, "long")(F.col(text))
    return docs.select(F.col(doc_id).alias("doc_id"), column.alias("fingerprint"))


def near_duplicates(
    docs: DataFrame, shingle: int = 4, max_bits: int = 4,
    doc_id: str = "doc_id", text: str = "text", list_rows: int = LIST_ROWS,
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id
    that can be reached, for every row. Texts without words are linked like any
    others. Rows with a NULL id are never linked to other texts, and their
    ``component_id`` is the smallest id with the same fingerprint, else NULL.
    ``max_bits`` is 1 to 7. ``list_rows`` only sets which of two exact ways
    compares a list; results do not depend on it.
    """
    prints = store(fingerprints(docs, shingle, doc_id, text), "fingerprints")
    distinct = store(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"), F.count("*").alias("n")), "distinct"
    )
    roots = smallest_reachable(links(distinct.where("node IS NOT NULL"), max_bits, list_rows))
    found = (
        distinct.join(roots, "node", "left").where("n > 1 OR other IS NOT NULL")
        .select("fingerprint", F.coalesce("other", "node").alias("component_id"))
    )
    return lookup(prints, found, "fingerprint", "doc_id").select(
        "doc_id", "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_copies(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep one document of each group: the one with the smallest id, with all its columns.

    Rows that share an id share their fate; a row without an id stays.
    """
    groups = near_duplicates(docs, shingle, max_bits)
    dropped = groups.where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")


def links(distinct: DataFrame, max_bits: int, list_rows: int = LIST_ROWS) -> DataFrame:
    """Links that connect all distinct fingerprints within ``max_bits`` bits of each other.

    ``distinct`` has ``fingerprint`` and its ``node``. Not every pair is
    returned, but two nodes are connected in the result exactly when they are
    connected by pairs within ``max_bits``.
    """
    choices = combinations(range(8), max(1, 7 - max_bits))
    masks = [sum(0xFF << 8 * byte for byte in choice) for choice in choices]
    signed = np.array(masks, dtype=np.uint64).view(np.int64).tolist()
    index = distinct.select(
        "fingerprint", "node", F.posexplode(F.array(*map(F.lit, signed))).alias("bytes", "mask")
    ).select("bytes", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("part"), "fingerprint", "node")
    listed = index.repartition("bytes", "part").sortWithinPartitions("bytes", "part", "fingerprint")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _compare_lists(frames, max_bits, list_rows)

    found = store(listed.mapInPandas(compare, "node long, other long, fingerprint long"), "pairs")
    crowded = found.where("other IS NULL").select("node", "fingerprint").distinct()
    return found.where("other IS NOT NULL").select("node", "other").unionByName(_crowded_links(crowded, max_bits))


def _compare_lists(frames: Iterator[pd.DataFrame], max_bits: int, list_rows: int) -> Iterator[pd.DataFrame]:
    """Compare the fingerprints of each list; the rows come sorted by list.

    A list that outgrows ``list_rows`` while it is read is passed on row by row,
    with NULL as the other node, and is never held in memory as a whole.
    """
    held = np.empty((0, 4), dtype=np.int64)
    crowded = np.array([-1, 0])
    for frame in frames:
        new = frame[["bytes", "part", "fingerprint", "node"]].to_numpy(dtype=np.int64)
        rows = np.concatenate((held, new))
        last = len(rows) - int((rows[:, :2] == rows[-1, :2]).all(axis=1).sum())
        whole, held = rows[:last], rows[last:]
        passing = (whole[:, :2] == crowded).all(axis=1)
        yield _passed_on(whole[passing])
        yield _linked(whole[~passing], max_bits)
        if len(held) > list_rows or (held[0, :2] == crowded).all():
            crowded = held[0, :2]
            yield _passed_on(held)
            held = held[:0]
    yield _linked(held, max_bits)


def _passed_on(rows: np.ndarray) -> pd.DataFrame:
    other = pd.array([None] * len(rows), dtype="Int64")
    return pd.DataFrame({"node": rows[:, 3], "other": other, "fingerprint": rows[:, 2]})


def _linked(rows: np.ndarray, max_bits: int) -> pd.DataFrame:
    """Links between the fingerprints of each whole list, as few as connect them."""
    same = (rows[1:, :2] == rows[:-1, :2]).all(axis=1).astype(np.int8)
    turns = np.diff(np.concatenate(([0], same, [0])))
    begins, ends = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1) + 1
    prints, nodes = rows[:, 2].view(np.uint64) if len(rows) else rows[:, 2], rows[:, 3]
    pairs = begins[ends - begins == 2]
    near = _near(prints[pairs], prints[pairs + 1], max_bits) if len(pairs) else []
    found = [np.stack((nodes[pairs], nodes[pairs + 1]), axis=1)[near]]
    for begin, end in zip(begins, ends):
        if end - begin > 2:
            found.append(_spanning(prints[begin:end], nodes[begin:end], max_bits))
    node, other = np.concatenate(found).T
    return pd.DataFrame({"node": node, "other": other, "fingerprint": 0})


def _near(prints: np.ndarray, others: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs share enough positional bytes and then differ in at most ``max_bits`` bits."""
    differing = prints ^ others
    shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    near = shared >= 8 - max_bits
    near[near] = np.bitwise_count(differing[near]) <= max_bits
    return near


def _spanning(prints: np.ndarray, nodes: np.ndarray, max_bits: int) -> np.ndarray:
    """Tie every node of one list to the smallest node that it reaches within the list."""
    order = np.argsort(nodes)
    prints, nodes = prints[order], nodes[order]
    left, found = np.arange(len(nodes)), []
    while len(left):
        root, reached, left = left[0], [left[0]], left[1:]
        while reached and len(left):
            near = _near(prints[left], prints[reached.pop()], max_bits)
            found += [(nodes[i], nodes[root]) for i in left[near]]
            reached += left[near].tolist()
            left = left[~near]
    return np.array(found, dtype=np.int64).reshape(-1, 2)


def _crowded_links(crowded: DataFrame, max_bits: int) -> DataFrame:
    """Links among the fingerprints of very long lists, in work that grows with their number.

    Two fingerprints are within ``max_bits`` exactly when some 64-bit point is
    within half of that from one and within the other half from the other. Each
    fingerprint is listed at all points around it, and all that meet at a point
    are tied to the smallest one near it; no pairs are compared.
    """
    near = max_bits // 2
    flips = [(sum(1 << b for b in bits), n <= near)
             for n in range(max_bits - near + 1) for bits in combinations(range(64), n)]
    masks = np.array([m for m, _ in flips], dtype=np.uint64).view(np.int64)
    close = np.array([c for _, c in flips])

    def points(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i in range(0, len(frame), 64):
                nodes = frame["node"].to_numpy()[i : i + 64]
                around = frame["fingerprint"].to_numpy()[i : i + 64, None] ^ masks
                yield pd.DataFrame({
                    "point": around.ravel(), "node": np.repeat(nodes, len(masks)), "close": np.tile(close, len(nodes)),
                })

    centre = F.min(F.when(F.col("close"), F.col("node"))).over(Window.partitionBy("point"))
    return (
        crowded.mapInPandas(points, "point long, node long, close boolean")
        .select("node", centre.alias("other")).where("node != other").distinct()
    )
