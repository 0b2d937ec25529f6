"""Helpers that operators share: stored tables, skew-safe joins, exact ranks."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.session import shared_work_dir

SALTS = 16
FILTER_BITS = 1 << 24


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back.

    This cuts the lineage: whatever reads the table later neither repeats the
    work nor depends on the executors that did it.
    """
    path = f"{shared_work_dir(df.sparkSession, 'intermediate')}/{name}-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """A column name that the table does not have yet, in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def lookup(rows: DataFrame, table: DataFrame, key: str, spread: str) -> DataFrame:
    """Left join of ``rows`` to a table with one row per ``key``, safe for very frequent keys.

    Each table row is repeated once per salt, and a row looks up the copy that
    its ``spread`` column picks, so that one key's rows go to many tasks.
    ``table`` should hold only the keys that have something to say.
    """
    salt = free_name(rows, "salt")
    salted = rows.withColumn(salt, F.pmod(F.xxhash64(spread), F.lit(SALTS)).cast("int"))
    copies = table.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(copies, [key, salt], "left").drop(salt)


def lookup_every(rows: DataFrame, table: DataFrame, key: str, spread: str, often: int = 1000) -> DataFrame:
    """Inner join of ``rows`` to a table that has one row for each of their keys.

    Only keys with at least ``often`` rows are looked up in salted copies, so
    that a table as long as ``rows`` is not copied as a whole. Both inputs are
    read more than once and should be stored tables.
    """
    frequent = rows.groupBy(key).count().where(F.col("count") >= often).select(key)
    marked = lookup(rows, table.join(frequent, key).withColumn("often", F.lit(True)), key, spread)
    rare = marked.where("often IS NULL").select(*rows.columns).join(table, key)
    return marked.where("often").drop("often").unionByName(rare)


def likely_in(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``keys``, and by chance a few others; not NULL keys.

    The keys' hashes are marked in FILTER_BITS bits, which are broadcast as at
    most a 64th as many rows whatever the number of keys. The rows are filtered
    where they are read, before any shuffle, and the join that follows drops
    the others.
    """
    word, bits = free_name(rows, "word"), free_name(rows, "bits")
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(place, F.lit(64)).cast("int"))
    marked = keys.where(F.col(key).isNotNull()).groupBy(F.shiftright(place, 6).alias(word)).agg(F.bit_or(one).alias(bits))
    placed = rows.where(F.col(key).isNotNull()).withColumn(word, F.shiftright(place, 6))
    return placed.join(F.broadcast(marked), word).where(F.col(bits).bitwiseAND(one) != 0).select(rows.columns)


def ranked(df: DataFrame, name: str, *order: Column) -> DataFrame:
    """Number the rows from 0 in a total order without sorting them in one task.

    The sorted table is stored with the number of the range that each row fell
    in; a row's rank is its place in that range after the rows of all earlier ones.
    """
    part, place = free_name(df, "part"), free_name(df, "place_in_part")
    parts = store(df.orderBy(*order).withColumn(part, F.spark_partition_id()), "ranked")
    before = (
        parts.groupBy(part).agg(F.count("*").alias(name))
        .withColumn(name, F.sum(name).over(Window.orderBy(part)) - F.col(name))
    )
    within = F.row_number().over(Window.partitionBy(part).orderBy(*order)) - 1
    return (
        parts.withColumn(place, within).join(F.broadcast(before), part)
        .withColumn(name, F.col(name) + F.col(place)).drop(part, place)
    )
