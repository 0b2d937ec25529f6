"""Grouping keys that treat NULL as a value of its own."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bucket number given to rows without a time; below every real bucket.
NULL_BUCKET = -(1 << 62)


def quoted(name: str) -> Column:
    """The column of exactly this name, which may hold dots or back-ticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def null_safe_key(c: Column) -> Column:
    """An injective, never-NULL text key for a nullable text column.

    Joins on this key are plain equi-joins, so they keep the hash partitioning
    of the big side (a null-safe ``<=>`` join would re-key and re-shuffle it).
    """
    return F.coalesce(F.concat(F.lit("v"), c), F.lit("n"))


def row_digest(*names: str) -> Column:
    """A SHA-256 digest of text columns: equal exactly when all of them are, NULL equal to NULL.

    Each text is led by its length, so that no two rows run together to the same text.
    """
    parts = [F.coalesce(F.concat(F.length(n), F.lit(":"), F.col(n)), F.lit("n")) for n in names]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def time_bucket(ts: Column, bucket_seconds: int) -> Column:
    """Bucket number of an instant (whole buckets since the epoch); NULL_BUCKET for NULL."""
    return F.coalesce(
        F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000)).cast("long"),
        F.lit(NULL_BUCKET),
    )
