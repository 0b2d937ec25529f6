"""Incremental sessions: events of each delivery merged into stored sessions.

Stored sessions are intervals (start, end, events). A delivery's events are
collapsed to one interval per (client, minute); for the clients they touch, the clients' stored sessions and the new
points are re-sessionized together as intervals with the same gap rule
(``number_sessions``), which merges late events into the right session,
bridges two sessions an event falls between, and leaves other clients as
they were. There is no watermark: events any number of days late (and
clocks reset to 1970) still land in the right session, so the table always
equals the batch sessions over all deliveries so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators.enrich import events_enriched
from clickflow.operators.sessions import number_sessions
from clickflow.operators.tables import store
from clickflow.session import prepare_session
from clickflow.streaming.deliveries import FILES_PER_TRIGGER, StagedPublisher, delivery_stream, path_exists, run_until_caught_up

SESSION_COLUMNS = ("client_id", "session_start", "session_end", "events_count")


def merge_sessions(stored: DataFrame, points: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Stored sessions of the touched clients merged with new event points."""
    intervals = stored.select(*SESSION_COLUMNS).unionByName(points.select(*SESSION_COLUMNS))
    numbered = number_sessions(
        intervals, "client_id", "session_start", "session_end",
        tie_cols=("session_end",), gap_minutes=gap_minutes, bucket_seconds=None,
    )
    return numbered.groupBy("client_id", "session_seq").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events_count").cast("long").alias("events_count"),
    ).select(*SESSION_COLUMNS)


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("client_id"), F.lit(buckets)).cast("int")


def streaming_sessions(
    spark: SparkSession, landing_dir: str, state_dir: str, buckets: int = 64, gap_minutes: int = 30,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Sessionize every landed delivery into the stored sessions table; return the table."""
    prepare_session(spark)
    table = f"{state_dir}/sessions"
    publisher = StagedPublisher(table, f"{state_dir}/stage", "_bucket")

    def batch(df: DataFrame, batch_id: int) -> None:
        s = df.sparkSession
        prepare_session(s)
        # Events of one client within one minute can never be split by the
        # gap rule, so the delivery is first collapsed to one interval per
        # (client, minute): the merge window then holds at most one row per
        # minute of the span for a client, however many events it sent.
        minutes = (
            events_enriched(df)
            .filter(F.col("client_id").isNotNull() & F.col("event_ts").isNotNull())
            .groupBy("client_id", F.date_trunc("minute", "event_ts").alias("_minute"))
            .agg(
                F.min("event_ts").alias("session_start"),
                F.max("event_ts").alias("session_end"),
                F.count(F.lit(1)).cast("long").alias("events_count"),
            )
            .drop("_minute")
        )

        def compute() -> DataFrame:
            points = store(minutes, "points")  # read four times below
            clients = points.select("client_id").distinct()
            touched = clients.select(_bucket(buckets).alias("_bucket")).distinct()
            if path_exists(s, table):
                in_buckets = s.read.parquet(table).join(touched, "_bucket", "left_semi")
            else:
                in_buckets = points.withColumn("_bucket", _bucket(buckets)).limit(0)
            affected = in_buckets.join(clients, "client_id", "left_semi")
            untouched = in_buckets.join(clients, "client_id", "left_anti").select(*SESSION_COLUMNS, "_bucket")
            merged = merge_sessions(affected, points, gap_minutes).withColumn("_bucket", _bucket(buckets))
            return merged.unionByName(untouched)

        publisher.publish(s, batch_id, compute)

    run_until_caught_up(delivery_stream(spark, landing_dir, files_per_trigger), batch, f"{state_dir}/checkpoint")
    return spark.read.parquet(table).select(*SESSION_COLUMNS)
