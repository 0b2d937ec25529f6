"""Shared parameters of the jobs over a data folder."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators.enrich import events_enriched
from clickflow.operators.sessions import page_key
from clickflow.operators.tables import store
from clickflow.operators.transactions import transactions
from clickflow.session import prepare_session
from clickflow.sources.tables import read_clickstream

# Reporting clock of the revenue jobs: the first instant after the data span.
REPORT_AS_OF = datetime(2025, 12, 1, 0, 0, tzinfo=timezone.utc)
# Hour-by-hour alert span: the first and last hour of the tracked period.
SPAN_FIRST_HOUR = datetime(2025, 9, 1, 0, 0, tzinfo=timezone.utc)
SPAN_LAST_HOUR = datetime(2025, 11, 30, 23, 0, tzinfo=timezone.utc)
SPAN_FIRST_DAY = date(2025, 9, 1)
SPAN_END_DAY = date(2025, 12, 1)
# Earliest plausible event time of the tracked period.
PLAUSIBLE_FROM = datetime(2025, 9, 1, 0, 0, tzinfo=timezone.utc)
# Run clock of the daily load-and-monitor job for a whole-table delivery.
MONITOR_RUN_TIME = datetime(2025, 12, 1, 1, 36, tzinfo=timezone.utc)
# Clock of the recent-critical-alert check on the monitoring history.
ALERT_CHECK_AS_OF = datetime(2025, 8, 31, 2, 0, tzinfo=timezone.utc)


def enriched_events(spark: SparkSession, data_dir: str, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    prepare_session(spark)
    return events_enriched(read_clickstream(spark, data_dir), extra_columns)


def session_input(spark: SparkSession, data_dir: str, columns: tuple[str, ...]) -> DataFrame:
    """The enriched columns a session job needs, parsed once and stored.

    Session numbering reads its input in several branches (timed minutes,
    untimed rows, the joins back); reading a stored slim table avoids parsing
    the raw text once per branch. ``page_key`` stands for the page URL.
    """
    events = enriched_events(spark, data_dir).withColumn("page_key", page_key())
    return store(events.select(*columns), "session_input")


def all_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions(enriched_events(spark, data_dir))
