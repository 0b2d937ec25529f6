"""Incremental load monitoring: every delivery is one monitoring run.

A delivery may land as several data files, and these may fall into several
micro-batches. Each batch therefore stores its staged rows by ``source_file``
and batch, and measures every delivery that it touches over all rows stored
for it so far. Metrics and alerts go to tables partitioned by ``source_file``;
writing a delivery's partitions replaces them, and a rerun batch replaces its
own staged rows. Lines are told apart by ``row_id``, so a delivery that lands
again, whole or in part, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import monitoring as mon
from clickflow.session import prepare_session
from clickflow.streaming.deliveries import FILES_PER_TRIGGER, delivery_stream, run_until_caught_up, write_partitions

DELIVERY_METRIC_COLUMNS = (
    "source_file", "run_date", "total_events", "bad_timestamps", "bad_ts_pct", "tx_count",
    "tx_with_revenue", "tx_with_revenue_ratio", "total_revenue", "duplicate_tx_count", "overall_status",
)


def incremental_monitoring(
    spark: SparkSession, landing_dir: str, state_dir: str, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Monitor every landed delivery once, in arrival order; return the per-delivery metrics.

    ``state_dir`` holds the stream checkpoint, the staging table and the two
    history tables (``delivery_metrics`` and ``delivery_alerts``).
    """
    prepare_session(spark)
    staging_path = f"{state_dir}/staging"
    metrics_path = f"{state_dir}/delivery_metrics"
    alerts_path = f"{state_dir}/delivery_alerts"

    def batch(df: DataFrame, batch_id: int) -> None:
        s = df.sparkSession
        prepare_session(s)
        rows = mon.staging_rows(df, keep=("source_file", "received_at")).withColumn("batch", F.lit(batch_id))
        (
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch", "source_file").parquet(staging_path)
        )
        # At most as many names as a batch takes files.
        staged = s.read.schema(rows.schema).parquet(staging_path)
        touched = [r.source_file for r in staged.where(F.col("batch") == batch_id).select("source_file").distinct().collect()]
        # A delivery that lands again brings the lines that it has already; each counts once.
        lines = staged.where(F.col("source_file").isin(touched)).dropDuplicates(["source_file", "row_id"])
        metrics = mon.delivery_metrics(lines)
        metrics.write.mode("overwrite").parquet(f"{state_dir}/batch_measures")
        metrics = s.read.parquet(f"{state_dir}/batch_measures")
        alerts = mon.alerts(metrics, keep=("source_file", "received_at")).withColumnRenamed("received_at", "run_time")
        # A row without a severity for each delivery, so that one without alerts replaces earlier ones.
        checked = metrics.select("source_file", F.col("received_at").alias("run_time"))
        alerts = checked.unionByName(alerts, allowMissingColumns=True)
        write_partitions(alerts, alerts_path, "source_file")
        write_partitions(metrics.drop("received_at"), metrics_path, "source_file")

    run_until_caught_up(delivery_stream(spark, landing_dir, files_per_trigger), batch, f"{state_dir}/checkpoint")
    return read_delivery_metrics(spark, state_dir)


def read_delivery_metrics(spark: SparkSession, state_dir: str) -> DataFrame:
    path = f"{state_dir}/delivery_metrics"
    return spark.read.parquet(path).select(*DELIVERY_METRIC_COLUMNS)


def read_delivery_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir}/delivery_alerts").where("severity IS NOT NULL").select(
        "source_file", "run_time", "severity", "alert_name", "detail"
    )
