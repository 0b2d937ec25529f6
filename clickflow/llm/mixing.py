"""Mixing sources to target weights.

Every source gets a share of the mix by its weight, but no source is repeated
more than ``max_epochs`` times: such a source is clamped there, and what it
cannot take is shared out among the others by weight until all of them fit.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.operators.tables import free_name, lookup, store

# Documents that one task balances against each other, on average.
GROUP_ROWS = 4096


def source_targets(sources: DataFrame, share: float = 1.0, max_epochs: float = 3.0) -> DataFrame:
    """Add ``target``, the words that the mix should take from each source.

    ``sources`` has one row per source with its ``source_size`` and ``weight``.
    A source's target is ``level * weight``, at most ``max_epochs`` times its
    size; the level is the one at which the targets add up to ``share`` of all
    sizes. Each round clamps the sources above their bound and shares the rest
    among the others; only three sums leave the table per round. Without any
    free source (all clamped, or all weights 0) the targets stay at the bounds.
    """
    bound = F.col("source_size") * F.lit(float(max_epochs))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, clamped = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) >= bound
        held, n, free = sources.agg(
            F.coalesce(F.sum(F.when(full, bound)), F.lit(0.0)),
            F.count_if(full),
            F.coalesce(F.sum(F.when(~full, F.col("weight").cast("double"))), F.lit(0.0)),
        ).first()
        if n == clamped or free <= 0:
            break
        level, clamped = (share * total - held) / free, n
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), bound))


def mix_plan(sizes: DataFrame, weights: DataFrame, share: float = 1.0, max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """Decide how often the mix repeats each document.

    ``sizes`` has ``doc_id``, ``source`` and ``size``; ``weights`` has
    ``source`` and ``weight`` (a source without a weight is not taken). Returns
    ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and
    ``repeats``. A source that is taken 2.3 times has every document twice and
    a seeded sample of them, 0.3 of its words, once more. NULL is a source of
    its own. Documents of size 0 are only taken in whole repeats. The same
    input and seed give the same mix; repeated rows are drawn as separate rows.
    """
    sizes = store(sizes.select("doc_id", "source", "size", _key("source")), "sizes")
    weights = weights.select(_key("source"), "weight")
    sources = sizes.groupBy("key").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    sources = store(sources.join(weights, "key", "left").fillna(0, ["weight"]), "sources")
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = source_targets(sources, share, max_epochs).select(
        "key", "source_size", "target", epochs.alias("epochs"),
        F.ceil(F.col("rows") / GROUP_ROWS).alias("groups"),
    )
    drawn = lookup(sizes, plan, "key", "doc_id").select(
        "doc_id", "source", "size", "source_size", "target", "epochs", "key",
        F.xxhash64("doc_id", F.lit(seed)).alias("draw"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), "groups").alias("group"),
    )
    schema = "doc_id long, source string, size long, source_size long, target double, repeats long"
    return drawn.groupBy("key", "group").applyInPandas(_repeats, schema)


def take(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The documents in the mix, each once, with ``repeats`` telling how often to read it.

    ``size`` and ``target`` are added too; an added column whose name the
    documents have already gets ``_`` behind it. Rows that share an id, a NULL
    one included, are read equally often.
    """
    added = {free_name(docs, name): F.max(name) for name in ("size", "target", "repeats")}
    drawn_id = free_name(docs, "drawn_id")
    taken = (
        plan.where("repeats > 0").groupBy(F.col("doc_id").alias(drawn_id))
        .agg(*[value.alias(name) for name, value in added.items()])
    )
    return docs.join(taken, docs["doc_id"].eqNullSafe(taken[drawn_id])).drop(drawn_id)


def _key(source: str):
    return F.coalesce(F.concat(F.lit("="), source), F.lit("none")).alias("key")


def _repeats(docs: pd.DataFrame) -> pd.DataFrame:
    """Whole repeats for all, and one more for a sample with the missing share of words.

    Documents are visited from the largest to the smallest. Each adds its share
    of words to what is owed, and is taken when the debt reaches a random part
    of its size and the missing share has room for it. So one large document
    never exceeds the share, and small ones fill what is left of it.
    """
    docs = docs.sort_values(["size", "draw", "doc_id"], ascending=[False, True, True])
    whole = int(docs["epochs"].iloc[0])
    part = docs["epochs"].iloc[0] - whole
    owed, repeats = 0.0, []
    room = part * docs["size"].sum() + 0.5  # half a word for rounding
    for size, draw in zip(docs["size"].tolist(), docs["draw"].tolist()):
        owed += part * size
        more = 0 < size <= room and owed > size * ((draw % 2**32) / 2**32)
        owed -= size * more
        room -= size * more
        repeats.append(whole + more)
    return docs.assign(repeats=repeats)[["doc_id", "source", "size", "source_size", "target", "repeats"]]
