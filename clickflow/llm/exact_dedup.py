"""Exact deduplication of whole texts, safe for texts with very many copies.

Texts are equal when they are the same after all ASCII white space is deleted.
Equal texts meet in three steps, and every step groups by the full content
beside its digest: each task first combines the copies it reads, then salted
groups combine what the tasks found, then one row per salt is left to meet.
No step hands the copies of a frequent text to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.operators.tables import SALTS, free_name, lookup

WHITE_SPACE = " \t\n\x0b\x0c\r"


def content(text: Column) -> Column:
    """The text without ASCII white space; a missing text counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def text_digest(text: Column) -> Column:
    return F.sha2(content(text), 256)


def exact_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Assign every document to the copy of its text that stays.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``. Of equal texts the row with the longest
    original text stays, then the smallest id; a NULL id comes before all others.
    Missing and empty texts form one group. Repeated rows count one each in
    ``group_size`` and are kept or dropped alike.
    """
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        content(F.col(text)).alias("content"),
        F.length(F.coalesce(text, F.lit(""))).alias("chars"),
    ).select(
        "doc_id", "content", "chars",
        F.sha2("content", 256).alias("text_sha256"),
        # Tells apart two contents of one digest, should that ever happen.
        F.xxhash64("content").alias("check"),
    )
    best = F.struct((-F.col("chars")).alias("rank"), F.col("doc_id").alias("keep_id"))
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))
    salted = rows.groupBy("text_sha256", "check", "content", salt.alias("salt")).agg(
        F.min(best).alias("best"), F.count("*").alias("n")
    )
    groups = (
        salted.groupBy("text_sha256", "check", "content")
        .agg(F.min("best").alias("best"), F.sum("n").alias("n"))
        .where("n > 1")
        .select(F.struct("text_sha256", "check").alias("key"),
                F.struct("best.keep_id", "n").alias("group"))
    )
    members = rows.select("doc_id", F.struct("text_sha256", "check").alias("key"))
    alone = F.col("group").isNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("group.keep_id"))
    return lookup(members, groups, "key", "doc_id").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group.n", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.col("key.text_sha256").alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one document of each distinct text, with all its columns."""
    name = free_name(docs, "digest")
    kept = (
        exact_groups(docs, doc_id, text).where("kept")
        .select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_digest")).distinct()
    )
    rows = docs.withColumn(name, text_digest(F.col(text)))
    same = rows[doc_id].eqNullSafe(kept["kept_id"]) & (rows[name] == kept["kept_digest"])
    return rows.join(kept, same, "left_semi").dropDuplicates([doc_id, name]).drop(name)
