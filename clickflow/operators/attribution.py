"""First-click and last-click attribution of transactions.

For a transaction at time t of client c, the clicks are all events of c (any
kind, direct visits included) with time in [t - lookback, t]. First click is
the earliest (smallest row_id on ties), last click the latest (largest row_id
on ties). The purchase event itself lies in the interval.

A range join would emit every (transaction, event) pair of a client, which is
quadratic for heavy clients. Both lookups are instead exact as-of searches
over a time hierarchy, so no step ever holds more than one client-minute of
events, one client-day of per-minute summaries, or a handful of per-day
summaries per transaction:

* last click = the latest event at or before t. The purchase event at t lies
  in t's minute, so a running ``last(... ignore nulls)`` over the events and
  lookup points of that (client, minute), in ascending order, always finds it.
* first click = the first event at or after q = t - lookback. It is the first
  of three candidates, each exact:
  1. inside q's minute: the same running search in descending order over the
     (client, minute) partition;
  2. in a later minute of q's day: a window over the day's per-minute first
     events (at most one row per minute) and the lookup points;
  3. in a later day up to t's day: an equi-join of the point's next days with
     the per-day first events.

Every step is an equi-join, an aggregate or a window partitioned by client
and a time bucket. Only the events of clients with a transaction are shuffled.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.keys import null_safe_key, time_bucket
from clickflow.operators.tables import likely_in

MINUTE_SECONDS = 60
DAY_SECONDS = 86_400


def _shift(ts: Column, micros: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(micros))


def attribute(
    transactions: DataFrame,
    enriched: DataFrame,
    lookback: timedelta = timedelta(days=7),
    fine_seconds: int = MINUTE_SECONDS,
    coarse_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """transaction_id, client_id, transaction_time, revenue, first_click_channel, last_click_channel.

    One row per transaction. A NULL client or time matches nothing and keeps
    NULL channels. ``fine_seconds`` must divide ``coarse_seconds``.
    """
    if coarse_seconds % fine_seconds:
        raise ValueError("fine_seconds must divide coarse_seconds")
    lookback_us = int(lookback.total_seconds() * 1_000_000)
    ev_type = "struct<ts:timestamp,rid:bigint,channel:string>"

    tx = transactions.select("transaction_id", "client_id", "transaction_time", "revenue").withColumns(
        {"_tk": null_safe_key(F.col("transaction_id")), "_ck": null_safe_key(F.col("client_id"))}
    )
    events = enriched.filter(F.col("client_id").isNotNull() & F.col("event_ts").isNotNull()).select(
        null_safe_key(F.col("client_id")).alias("_ck"),
        F.col("event_ts").alias("_ts"),
        F.col("row_id").alias("_rid"),
        F.struct(
            F.col("event_ts").alias("ts"), F.col("row_id").alias("rid"), F.col("channel").alias("channel")
        ).alias("_ev"),
    ).withColumns(
        {"_fb": time_bucket(F.col("_ts"), fine_seconds), "_cb": time_bucket(F.col("_ts"), coarse_seconds)}
    )

    points = tx.filter(F.col("client_id").isNotNull() & F.col("transaction_time").isNotNull())
    events = likely_in(events, points, "_ck")
    start = _shift(F.col("transaction_time"), -lookback_us)
    first_points = points.select(
        "_tk", "_ck", start.alias("_ts"),
        time_bucket(start, fine_seconds).alias("_fb"),
        time_bucket(start, coarse_seconds).alias("_cb"),
        time_bucket(F.col("transaction_time"), coarse_seconds).alias("_last_cb"),
    )
    last_points = points.select(
        "_tk", "_ck", F.col("transaction_time").alias("_ts"),
        time_bucket(F.col("transaction_time"), fine_seconds).alias("_fb"),
    )

    # 1. searches inside one (client, fine bucket): events plus both kinds of points
    def as_rows(df: DataFrame, kind: int, q: str | None) -> DataFrame:
        return df.select(
            "_ck", "_fb", "_ts",
            F.lit(kind).alias("_kind"),
            (F.col("_rid") if kind == 0 else F.lit(None).cast("long")).alias("_rid"),
            (F.col("_ev") if kind == 0 else F.lit(None).cast(ev_type)).alias("_ev"),
            (F.lit(None).cast("string") if kind == 0 else F.col("_tk")).alias("_tk"),
            F.lit(q).cast("string").alias("_q"),
        )

    merged = as_rows(events, 0, None).unionByName(as_rows(first_points, 1, "first")).unionByName(
        as_rows(last_points, 1, "last")
    )
    part = Window.partitionBy("_ck", "_fb")
    forward = part.orderBy(F.col("_ts").desc(), F.col("_kind").asc(), F.col("_rid").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    backward = part.orderBy(F.col("_ts").asc(), F.col("_kind").asc(), F.col("_rid").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    searched = merged.select(
        "_tk", "_ck", "_q",
        F.last("_ev", ignorenulls=True).over(forward).alias("_next"),
        F.last("_ev", ignorenulls=True).over(backward).alias("_prev"),
    ).filter(F.col("_q").isNotNull())
    in_fine = searched.select(
        "_tk", "_ck",
        F.when(F.col("_q") == "first", F.col("_next")).alias("_first"),
        F.when(F.col("_q") == "last", F.col("_prev")).alias("_last"),
    )

    # 2. later fine buckets of the point's coarse bucket: window over per-fine-bucket first events
    fine_first = events.groupBy("_ck", "_cb", "_fb").agg(F.min("_ev").alias("_ev"))
    summary_rows = fine_first.select("_ck", "_cb", "_fb", F.lit(1).alias("_kind"), "_ev", F.lit(None).cast("string").alias("_tk"))
    point_rows = first_points.select(
        "_ck", "_cb", "_fb", F.lit(0).alias("_kind"), F.lit(None).cast(ev_type).alias("_ev"), "_tk"
    )
    later_fine = Window.partitionBy("_ck", "_cb").orderBy(F.col("_fb").desc(), F.col("_kind").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    in_coarse = (
        summary_rows.unionByName(point_rows)
        .select("_tk", "_ck", "_kind", F.last("_ev", ignorenulls=True).over(later_fine).alias("_first"))
        .filter(F.col("_kind") == 0)
        .select("_tk", "_ck", "_first", F.lit(None).cast(ev_type).alias("_last"))
    )

    # 3. later coarse buckets up to t's: equi-join with per-coarse-bucket first events
    coarse_first = fine_first.groupBy("_ck", "_cb").agg(F.min("_ev").alias("_first"))
    later_coarse = (
        first_points.select(
            "_tk", "_ck", "_last_cb",
            F.explode(F.sequence(F.col("_cb") + 1, F.greatest(F.col("_cb") + 1, F.col("_last_cb")))).alias("_cb"),
        )
        .filter(F.col("_cb") <= F.col("_last_cb"))
        .join(coarse_first, ["_ck", "_cb"], "inner")
        .select("_tk", "_ck", "_first", F.lit(None).cast(ev_type).alias("_last"))
    )

    found = (
        in_fine.unionByName(in_coarse)
        .unionByName(later_coarse)
        .groupBy("_tk", "_ck")
        .agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    )
    return tx.join(found, ["_tk", "_ck"], "left").select(
        "transaction_id",
        "client_id",
        "transaction_time",
        "revenue",
        F.col("_first.channel").alias("first_click_channel"),
        F.col("_last.channel").alias("last_click_channel"),
    )
