"""Reading the stored tables of a data folder.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Reads select only
the columns a job needs, so the scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The seven text columns of a raw tracking line, in file order.
RAW_EVENT_COLUMNS = (
    "client_id", "page_url", "referrer", "timestamp", "event_name", "event_data", "user_agent",
)

# The ten columns of the flat event export, in file order.
EXPORT_COLUMNS = (
    "row_id", "event_name", "event_timestamp", "user_id", "client_id", "transaction_id",
    "value", "currency", "product_id", "event_properties",
)

METRICS_COLUMNS = (
    "run_id", "run_date", "run_time", "total_events", "bad_timestamps", "bad_ts_pct",
    "tx_count", "tx_with_revenue", "tx_with_revenue_ratio", "total_revenue",
    "duplicate_tx_count", "session_raw_count", "session_events_sum",
    "session_mismatch_pct", "overall_status", "notes",
)

ALERT_COLUMNS = ("run_id", "run_time", "severity", "alert_name", "detail")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw delivered tracking lines: row_id, source_file, received_at and the seven text columns."""
    return read_table(spark, data_dir, "clickstream_raw").select(
        "row_id", "source_file", "received_at", *RAW_EVENT_COLUMNS
    )


def read_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat event export with the columns that it was delivered with, which the checks judge."""
    return read_table(spark, data_dir, "event_log")


def read_metrics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metrics_history").select(*METRICS_COLUMNS)


def read_alerts_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alerts_history").select(*ALERT_COLUMNS)
