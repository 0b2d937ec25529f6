"""Incremental transactions: late and re-sent purchases merged into a stored table.

The table is partitioned into hash buckets of the key (transaction_id,
client_id). Each delivery's purchases are rolled up, and only the buckets they
touch are re-aggregated together with the stored rows: min time, summed
revenue (NULL when all are NULL), greatest channel and device merge exactly
like the batch roll-up, so the table always equals the batch result over all
deliveries so far. Publishing goes through ``StagedPublisher``, so a restart
never merges a delivery twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators.enrich import events_enriched
from clickflow.operators.transactions import TRANSACTION_COLUMNS, transactions
from clickflow.session import prepare_session
from clickflow.streaming.deliveries import FILES_PER_TRIGGER, StagedPublisher, delivery_stream, path_exists, run_until_caught_up


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("transaction_id", "client_id"), F.lit(buckets)).cast("int")


def merge_rollups(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge two transaction roll-ups with the same key rules as the batch aggregate."""
    both = stored.select(*TRANSACTION_COLUMNS, "_bucket").unionByName(new.select(*TRANSACTION_COLUMNS, "_bucket"))
    return both.groupBy("transaction_id", "client_id").agg(
        F.min("transaction_time").alias("transaction_time"),
        F.sum("revenue").alias("revenue"),
        F.max("channel").alias("channel"),
        F.max("device").alias("device"),
        F.first("_bucket").alias("_bucket"),
    )


def incremental_transactions(spark: SparkSession, landing_dir: str, state_dir: str, buckets: int = 64,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Merge every landed delivery into the stored transactions table; return the table."""
    prepare_session(spark)
    table = f"{state_dir}/transactions"
    publisher = StagedPublisher(table, f"{state_dir}/stage", "_bucket")

    def batch(df: DataFrame, batch_id: int) -> None:
        s = df.sparkSession
        prepare_session(s)
        rollup = transactions(events_enriched(df)).withColumn("_bucket", _bucket(buckets))

        def compute() -> DataFrame:
            touched = rollup.select("_bucket").distinct()
            if path_exists(s, table):
                stored = s.read.parquet(table).join(touched, "_bucket", "left_semi")
            else:
                stored = rollup.limit(0)
            return merge_rollups(stored, rollup)

        publisher.publish(s, batch_id, compute)

    run_until_caught_up(delivery_stream(spark, landing_dir, files_per_trigger), batch, f"{state_dir}/checkpoint")
    return spark.read.parquet(table).select(*TRANSACTION_COLUMNS)
