"""The monitoring history: metrics and alerts of every run, stored by run.

Both tables are Parquet datasets partitioned by ``run_id``. Writing a run
overwrites only that run's partition (dynamic partition overwrite), so a
retried run replaces its own rows and never duplicates them, and other runs
are untouched. No multi-table transaction is needed: each table's write is
idempotent on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("run_time", T.TimestampType()),
        T.StructField("total_events", T.LongType()),
        T.StructField("bad_timestamps", T.LongType()),
        T.StructField("bad_ts_pct", T.DoubleType()),
        T.StructField("tx_count", T.LongType()),
        T.StructField("tx_with_revenue", T.LongType()),
        T.StructField("tx_with_revenue_ratio", T.DoubleType()),
        T.StructField("total_revenue", T.DecimalType(18, 2)),
        T.StructField("duplicate_tx_count", T.LongType()),
        T.StructField("session_raw_count", T.LongType()),
        T.StructField("session_events_sum", T.LongType()),
        T.StructField("session_mismatch_pct", T.DoubleType()),
        T.StructField("overall_status", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("run_id", T.LongType()),
    ]
)

ALERTS_SCHEMA = T.StructType(
    [
        T.StructField("run_time", T.TimestampType()),
        T.StructField("severity", T.StringType()),
        T.StructField("alert_name", T.StringType()),
        T.StructField("detail", T.StringType()),
        T.StructField("run_id", T.LongType()),
    ]
)

METRICS_ORDER = ("run_id",) + tuple(f.name for f in METRICS_SCHEMA.fields if f.name != "run_id")
ALERTS_ORDER = ("run_id", "run_time", "severity", "alert_name", "detail")


def _write_runs(df: DataFrame, path: str, schema: T.StructType) -> None:
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    (
        df.select(*cols)
        .repartition("run_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(path)
    )


def write_metrics(metrics: DataFrame, path: str) -> None:
    """Store metrics rows (with run_id), replacing the rows of the same runs."""
    _write_runs(metrics, path, METRICS_SCHEMA)


def write_alerts(alerts: DataFrame, path: str) -> None:
    """Store alert rows (with run_id), replacing the alerts of the same runs.

    A row without a severity records that a run was checked, so that a run
    without alerts replaces those of an earlier attempt too.
    """
    _write_runs(alerts, path, ALERTS_SCHEMA)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(METRICS_SCHEMA).parquet(path).select(*METRICS_ORDER)


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ALERTS_SCHEMA).parquet(path).where("severity IS NOT NULL").select(*ALERTS_ORDER)


def _stored_run_ids(spark: SparkSession, path: str) -> DataFrame | None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    return spark.read.schema(T.StructType([T.StructField("run_id", T.LongType())])).parquet(path).select("run_id").distinct()


def seed_history(metrics: DataFrame, alerts: DataFrame, metrics_path: str, alerts_path: str) -> None:
    """Load existing history rows into the stores, skipping runs the metrics store already holds.

    Idempotent: a run written before is left as it is, a missing run is added
    with its alerts.
    """
    spark = metrics.sparkSession
    stored = _stored_run_ids(spark, metrics_path)
    if stored is not None:
        metrics = metrics.join(stored, "run_id", "left_anti")
        alerts = alerts.join(metrics.select("run_id"), "run_id", "left_semi")
    if stored is None or not metrics.isEmpty():
        write_alerts(alerts, alerts_path)
        write_metrics(metrics, metrics_path)


def append_run(run_id: int, metrics_row: DataFrame, alerts: DataFrame, metrics_path: str, alerts_path: str) -> None:
    """Record one run: its metrics row and its alerts under ``run_id``.

    The alerts are written first; a failure between the two writes is
    repaired by rerunning the same run, which replaces both partitions.
    """
    checked = metrics_row.select("run_time").unionByName(alerts, allowMissingColumns=True)
    write_alerts(checked.select(F.lit(run_id).cast("long").alias("run_id"), "*"), alerts_path)
    write_metrics(metrics_row.select(F.lit(run_id).cast("long").alias("run_id"), "*"), metrics_path)
