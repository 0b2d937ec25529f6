"""Load monitoring jobs: staging, health measures, status, alerts and the run history."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import levels
from clickflow.operators import monitoring as mon
from clickflow.operators import sessions as session_ops
from clickflow.plans.common import ALERT_CHECK_AS_OF, MONITOR_RUN_TIME, REPORT_AS_OF, session_input
from clickflow.session import folder_tag, prepare_session, shared_work_dir
from clickflow.sources import history
from clickflow.sources.purge import purge
from clickflow.sources.raw_csv import read_raw_csv
from clickflow.sources.tables import read_alerts_history, read_clickstream, read_metrics_history

KEEP_LINES, KEEP_ALERTS = timedelta(days=30), timedelta(days=180)


def _staging(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return mon.staging_rows(read_clickstream(spark, data_dir))


def load_staging_table(spark: SparkSession, raw: DataFrame, staging_path: str) -> DataFrame:
    """Replace the staging table with a delivery's rows and return the stored table."""
    mon.staging_rows(raw).write.mode("overwrite").parquet(staging_path)
    return spark.read.parquet(staging_path)


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the staging table with the whole clickstream as one delivery; return it."""
    prepare_session(spark)
    path = shared_work_dir(spark, f"monitoring/staging/{folder_tag(data_dir)}")
    stored = load_staging_table(spark, read_clickstream(spark, data_dir), path)
    return stored.select(*mon.STAGING_COLUMNS)


def load_csv_delivery(spark: SparkSession, delivery: str, staging_path: str) -> DataFrame:
    """Overwrite the staging table with a delivered raw CSV file or folder of files; return it."""
    prepare_session(spark)
    stored = load_staging_table(spark, read_raw_csv(spark, delivery), staging_path)
    return stored.select(*(c for c in mon.STAGING_COLUMNS if c != "row_id"))


def volume_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deliveries from which event volume or revenue coverage moved to a new lasting level."""
    prepare_session(spark)
    staged = mon.staging_rows(read_clickstream(spark, data_dir), keep=("source_file", "received_at"))
    return levels.volume_shifts(mon.delivery_metrics(staged))


def purge_old_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw lines and alerts within their retention periods, and report what was purged."""
    prepare_session(spark)
    folder = shared_work_dir(spark, f"retained/{folder_tag(data_dir)}")
    _, lines = purge(read_clickstream(spark, data_dir), "clickstream_raw", "received_at", REPORT_AS_OF, KEEP_LINES, folder)
    _, alerts = purge(read_alerts_history(spark, data_dir), "alerts_history", "run_time", REPORT_AS_OF, KEEP_ALERTS, folder)
    return lines.unionByName(alerts)


def monitor_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and missing, blank or unreadable times of the load."""
    return mon.health_measures(_staging(spark, data_dir)).select("total_events", "bad_timestamps", "bad_ts_pct")


def monitor_revenue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of purchase-like events with readable revenue."""
    return mon.health_measures(_staging(spark, data_dir)).select("tx_count", "tx_with_revenue", "tx_with_revenue_ratio")


def monitor_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total parsed revenue of the load."""
    return mon.health_measures(_staging(spark, data_dir)).select("total_revenue")


def monitor_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids found on more than one event."""
    return mon.health_measures(_staging(spark, data_dir)).select("duplicate_tx_count")


def monitor_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load's overall health status."""
    return mon.health_measures(_staging(spark, data_dir)).select(mon.status_column().alias("overall_status"))


def monitor_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load's warning and critical alerts."""
    return mon.alerts(mon.health_measures(_staging(spark, data_dir)))


def monitor_session_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events counted in sessions against the raw event count."""
    events = session_input(spark, data_dir, session_ops.SESSION_INPUT)
    return mon.session_reconciliation(events, session_ops.sessions(events))


def _next_run_id(spark: SparkSession, metrics: DataFrame) -> int:
    top = metrics.agg(F.max("run_id")).first()[0]
    return 1 + (top or 0)


def daily_load_and_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole clickstream as one delivery, measure it and record the run.

    Staging is overwritten; the measures are computed once from the stored
    staging table and materialised as one row, from which the metrics row
    and the alerts are both derived. The run is appended to a history store
    seeded from the data folder's history under ``<checkpoint dir>/monitoring``;
    rerunning it replaces its own rows. Returns the metrics row.
    """
    prepare_session(spark)
    base = shared_work_dir(spark, f"monitoring/{folder_tag(data_dir)}")
    metrics_path, alerts_path = f"{base}/metrics_history", f"{base}/alerts_history"
    past_metrics = read_metrics_history(spark, data_dir)
    history.seed_history(past_metrics, read_alerts_history(spark, data_dir), metrics_path, alerts_path)
    run_id = _next_run_id(spark, past_metrics)
    staged = load_staging_table(spark, read_clickstream(spark, data_dir), f"{base}/staging")
    measures = mon.health_measures(staged)
    measures.write.mode("overwrite").parquet(f"{base}/run_measures")
    measures = spark.read.parquet(f"{base}/run_measures")
    row = mon.metrics_row(measures, MONITOR_RUN_TIME)
    history.append_run(
        run_id,
        row,
        mon.alerts(measures).select(F.lit(MONITOR_RUN_TIME).cast("timestamp").alias("run_time"), "*"),
        metrics_path,
        alerts_path,
    )
    return history.read_metrics(spark, metrics_path).filter(F.col("run_id") == run_id).drop("run_id")


def append_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record a new run (the whole clickstream as its delivery) and return the metrics history.

    A retry replaces the run's own rows.
    """
    daily_load_and_monitor(spark, data_dir)
    base = shared_work_dir(spark, f"monitoring/{folder_tag(data_dir)}")
    return history.read_metrics(spark, f"{base}/metrics_history")


def recent_critical_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Critical alerts of the last five minutes before the check time."""
    prepare_session(spark)
    return mon.recent_critical_alerts(read_alerts_history(spark, data_dir), ALERT_CHECK_AS_OF)


def latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest 50 alerts of any severity, newest first."""
    prepare_session(spark)
    return mon.latest_alerts(read_alerts_history(spark, data_dir))


def monitor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest 50 monitoring runs."""
    prepare_session(spark)
    return mon.latest_runs(read_metrics_history(spark, data_dir))


def volume_vs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's volume against the trailing mean of the seven runs before it."""
    prepare_session(spark)
    return mon.volume_vs_history(read_metrics_history(spark, data_dir))


def orphan_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts whose run has no metrics row."""
    prepare_session(spark)
    return mon.orphan_alerts(read_alerts_history(spark, data_dir), read_metrics_history(spark, data_dir))
