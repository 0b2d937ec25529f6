"""Sessions: per client, a new session starts at the first event or after a gap.

The gap rule counts minute boundaries: events are cut to the whole minute and a
new session starts when more than ``gap_minutes`` lie between an event and the
one before it. Events without a time sort first in their client's history and
each forms a session of its own. All NULL client ids form one client.

Scale: a single window over each client's whole history would put a heavy
client (a crawler can hold a third of all rows) in one task. Instead:

* events are reduced to their distinct (client, minute) pairs with a partial
  aggregate - the gap rule cannot split a minute - so a client contributes at
  most one row per minute of the time span, however many events it sends;
* those minutes are numbered in two levels, like a parallel prefix sum
  (``number_sessions``): windows per (client, time bucket) find the gaps and
  count sessions started so far; one summary row per (client, bucket) and a
  window over the summaries give each bucket the sessions started before it
  and whether it continues the previous bucket's session; an equi-join on
  (client, bucket) adds the two;
* the numbers are joined back to the events on (client, minute), and events
  without a time are ranked per client in row-id buckets the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.keys import NULL_BUCKET, null_safe_key, time_bucket
from clickflow.functions.timestamps import minute_index, second_index
from clickflow.operators.transactions import name_contains_any

DAY_SECONDS = 86_400

# What a session's summary needs of each event.
SESSION_INPUT = ("row_id", "client_id", "event_ts", "page_key", "channel", "device_category")


def page_key() -> Column:
    """A 64-bit hash that stands for the page URL, so that long URLs are never shuffled; NULL for NULL."""
    return F.when(F.col("page_url").isNotNull(), F.xxhash64("page_url"))


def number_sessions(
    rows: DataFrame,
    key_col: str,
    start_col: str,
    end_col: str | None = None,
    tie_cols: tuple[str, ...] = (),
    gap_minutes: int = 30,
    bucket_seconds: int | None = DAY_SECONDS,
) -> DataFrame:
    """Add ``session_seq`` to rows that are points or intervals in time, per key.

    Rows are ordered by start (NULL first), then ``tie_cols``. A row starts a
    session when it is the key's first, when its start is NULL, when the row
    before has a NULL start, or when more than ``gap_minutes`` minute
    boundaries lie between the latest end so far and its start. With
    ``end_col`` None each row is a point (end = start).

    ``bucket_seconds`` splits each key's history into time buckets for the
    two-level numbering described in the module docstring. Intervals that
    reach into a later bucket need ``bucket_seconds=None`` (one bucket per key).
    """
    end = F.col(end_col) if end_col else F.col(start_col)
    bucket = (
        time_bucket(F.col(start_col), bucket_seconds)
        if bucket_seconds
        else F.when(F.col(start_col).isNull(), F.lit(NULL_BUCKET)).otherwise(F.lit(0)).cast("long")
    )
    ev = rows.withColumns(
        {
            "_ck": null_safe_key(F.col(key_col)),
            "_bk": bucket,
            "_smin": minute_index(F.col(start_col)),
            "_emin": minute_index(end),
        }
    )
    in_bucket = Window.partitionBy("_ck", "_bk").orderBy(F.col(start_col), *[F.col(c) for c in tie_cols])
    prev_max = F.max("_emin").over(in_bucket.rowsBetween(Window.unboundedPreceding, -1))
    ev = ev.withColumn(
        "_brk",
        F.when(F.col("_bk") == NULL_BUCKET, F.lit(1))
        .when(prev_max.isNull(), F.lit(0))
        .when(F.col("_smin") - prev_max > gap_minutes, F.lit(1))
        .otherwise(F.lit(0)),
    ).withColumn(
        "_run",
        F.sum("_brk").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )

    summary = ev.groupBy("_ck", "_bk").agg(
        F.min("_smin").alias("_first_min"),
        F.max("_emin").alias("_last_max"),
        F.max("_run").alias("_internal"),
    )
    by_key = Window.partitionBy("_ck").orderBy("_bk")
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    prior_max = F.max("_last_max").over(before)
    summary = summary.withColumn(
        "_first_brk",
        F.when(F.col("_bk") == NULL_BUCKET, F.lit(0))
        .when(prior_max.isNull(), F.lit(1))
        .when(F.col("_first_min") - prior_max > gap_minutes, F.lit(1))
        .otherwise(F.lit(0)),
    )
    summary = summary.withColumn(
        "_base",
        F.coalesce(F.sum(F.col("_first_brk") + F.col("_internal")).over(before), F.lit(0))
        + F.col("_first_brk"),
    ).select("_ck", "_bk", "_base")

    joined = ev.join(summary, ["_ck", "_bk"], "inner")
    return joined.withColumn("session_seq", (F.col("_base") + F.col("_run")).cast("long")).drop(
        "_ck", "_bk", "_smin", "_emin", "_brk", "_run", "_base"
    )


def _rank_in_key(rows: DataFrame, bucket_size: int) -> DataFrame:
    """Add ``_rank``: 1, 2, ... per ``_ck`` in row_id order, in two levels.

    Row-id buckets of ``bucket_size`` are counted per key, a window over those
    counts (one row per bucket) gives each bucket's starting rank, and a
    window per (key, bucket) ranks its rows; no task holds a key's rows whole.
    """
    bucketed = rows.withColumn("_rb", F.floor(F.col("row_id") / F.lit(bucket_size)).cast("long"))
    counts = bucketed.groupBy("_ck", "_rb").agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn(
        "_start",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy("_ck").orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_ck", "_rb", "_start")
    ranked = bucketed.join(counts, ["_ck", "_rb"], "inner").withColumn(
        "_rank", F.col("_start") + F.row_number().over(Window.partitionBy("_ck", "_rb").orderBy("row_id"))
    )
    return ranked.drop("_rb", "_start")


def session_assign(
    events: DataFrame,
    gap_minutes: int = 30,
    bucket_seconds: int = DAY_SECONDS,
    keep: tuple[str, ...] = (),
    row_bucket: int = 1_000_000,
) -> DataFrame:
    """row_id, client_id, session_seq (from 1 per client) and the ``keep`` columns.

    The gap rule only looks at the minute of each event, so sessions are
    numbered over the distinct (client, minute) pairs - a partial aggregate
    with at most one row per client per minute of the time span, however many
    events a client sends - and the numbers are joined back to the rows on
    (client, minute). Each client's events without a time come first, one
    session each in row_id order (ranked in row-id buckets of ``row_bucket``);
    the timed sessions are numbered after them.
    """
    cols = list(dict.fromkeys(["row_id", "client_id", "event_ts", *keep]))
    ev = events.select(*cols).withColumns(
        {"_ck": null_safe_key(F.col("client_id")), "_m": minute_index(F.col("event_ts"))}
    )
    timed = ev.filter(F.col("_m").isNotNull())
    untimed = ev.filter(F.col("_m").isNull())

    untimed_per_key = untimed.groupBy("_ck").agg(F.count(F.lit(1)).alias("_untimed"))
    minutes = timed.groupBy("_ck", "_m").agg(F.count(F.lit(1)).alias("_n"))
    minutes = minutes.withColumn("_minute_ts", F.timestamp_seconds(F.col("_m") * 60))
    numbered = number_sessions(
        minutes.withColumnRenamed("_ck", "_client"), "_client", "_minute_ts",
        gap_minutes=gap_minutes, bucket_seconds=bucket_seconds,
    ).withColumnRenamed("_client", "_ck")
    minute_seq = numbered.join(untimed_per_key, "_ck", "left").select(
        "_ck", "_m", (F.col("session_seq") + F.coalesce(F.col("_untimed"), F.lit(0))).alias("_seq")
    )
    timed_rows = timed.join(minute_seq, ["_ck", "_m"], "inner").withColumn(
        "session_seq", F.col("_seq").cast("long")
    )
    untimed_rows = _rank_in_key(untimed, row_bucket).withColumn("session_seq", F.col("_rank").cast("long"))
    out = ["row_id", "client_id", "session_seq", *keep]
    return timed_rows.select(*out).unionByName(untimed_rows.select(*out))


def sessions(
    enriched: DataFrame,
    gap_minutes: int = 30,
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """One row per (client_id, session_seq) with start, end, counts, channel, device, duration.

    unique_pages is the number of distinct non-NULL page URLs, told apart by
    their 64-bit hash (column ``page_key``, made from ``page_url`` if the input
    lacks it). Spark plans the distinct count as a two-level aggregate (first
    per session and page, then per session), so a long crawler session is
    spread over its pages instead of landing in one task.
    """
    if "page_key" not in enriched.columns:
        enriched = enriched.withColumn("page_key", page_key())
    assigned = session_assign(
        enriched,
        gap_minutes=gap_minutes,
        bucket_seconds=bucket_seconds,
        keep=("event_ts", "page_key", "channel", "device_category"),
    )
    per_session = assigned.groupBy("client_id", "session_seq").agg(
        F.min("event_ts").alias("session_start"),
        F.max("event_ts").alias("session_end"),
        F.count(F.lit(1)).alias("events_count"),
        F.count_distinct("page_key").alias("unique_pages"),
        F.max("channel").alias("channel"),
        F.max("device_category").alias("device"),
    )
    return per_session.select(
        F.concat(F.coalesce(F.col("client_id"), F.lit("")), F.lit("_"), F.col("session_seq").cast("string")).alias(
            "session_id"
        ),
        "client_id",
        "session_seq",
        "session_start",
        "session_end",
        F.col("events_count").cast("long").alias("events_count"),
        F.col("unique_pages").cast("long").alias("unique_pages"),
        "channel",
        "device",
        (second_index(F.col("session_end")) - second_index(F.col("session_start")))
        .cast("long")
        .alias("session_duration_seconds"),
    )


# Lower-cased event-name fragments of cart additions in raw tracking lines.
CART_NAME_PARTS = ("add_to_cart",)


def channel_conversion_funnel(
    enriched: DataFrame,
    purchase_parts: tuple[str, ...] = ("checkout_completed", "purchase", "order_complete"),
    cart_parts: tuple[str, ...] = CART_NAME_PARTS,
    gap_minutes: int = 30,
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Per session channel and session start date: sessions, with a cart, with a purchase, rates.

    Sessions are those of ``sessions`` (channel = greatest channel of the
    session); sessions without a start time are dated NULL. Each session is
    reduced to two flags in one aggregate, then counted per (channel, date).
    """
    flagged = enriched.select(
        "row_id", "client_id", "event_ts", "channel",
        name_contains_any(F.col("event_name"), cart_parts).cast("int").alias("_cart"),
        name_contains_any(F.col("event_name"), purchase_parts).cast("int").alias("_buy"),
    )
    assigned = session_assign(
        flagged, gap_minutes=gap_minutes, bucket_seconds=bucket_seconds, keep=("event_ts", "channel", "_cart", "_buy")
    )
    per_session = assigned.groupBy("client_id", "session_seq").agg(
        F.max("channel").alias("channel"),
        F.to_date(F.min("event_ts")).alias("session_date"),
        F.max("_cart").alias("_cart"),
        F.max("_buy").alias("_buy"),
    )
    funnel = per_session.groupBy("channel", "session_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("_cart").cast("long").alias("cart_sessions"),
        F.sum("_buy").cast("long").alias("purchase_sessions"),
        F.sum(F.col("_cart") * F.col("_buy")).cast("long").alias("cart_and_purchase_sessions"),
    )
    return funnel.select(
        "channel", "session_date", F.col("sessions").cast("long").alias("sessions"),
        "cart_sessions", "purchase_sessions", "cart_and_purchase_sessions",
        (F.col("cart_sessions") / F.col("sessions")).alias("cart_rate"),
        (F.col("purchase_sessions") / F.col("sessions")).alias("purchase_rate"),
        F.when(F.col("cart_sessions") > 0, F.col("cart_and_purchase_sessions") / F.col("cart_sessions")).alias(
            "cart_to_purchase_rate"
        ),
    )
