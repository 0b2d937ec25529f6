"""Retention periods: stored tables without the rows that are past them."""

from __future__ import annotations

from datetime import datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def purge(table: DataFrame, name: str, time_col: str, as_of: datetime, keep: timedelta, folder: str) -> tuple[str, DataFrame]:
    """Write the rows that are not older than ``keep`` at ``as_of`` to a new table below ``folder``.

    Returns its path and one report row: ``table_name``, ``cutoff``,
    ``purged_rows``, ``kept_rows``, ``oldest_kept``. A row exactly at the cutoff
    stays, and so does one without a time. The source is left as it is: put the
    new table in its place once this returns, then nothing is lost if a run
    stops halfway.
    """
    spark = table.sparkSession
    cutoff = F.lit(as_of - keep).cast("timestamp")
    path = f"{folder.rstrip('/')}/{name}-{uuid4().hex}"
    table.where(F.coalesce(F.col(time_col) >= cutoff, F.lit(True))).write.parquet(path)
    kept = spark.read.schema(table.schema).parquet(path).agg(
        F.count("*").alias("kept_rows"), F.min(time_col).alias("oldest_kept")
    )
    purged = table.agg(F.count_if(F.col(time_col) < cutoff).alias("purged_rows"))
    return path, kept.crossJoin(purged).select(
        F.lit(name).alias("table_name"), cutoff.alias("cutoff"), "purged_rows", "kept_rows", "oldest_kept"
    )
