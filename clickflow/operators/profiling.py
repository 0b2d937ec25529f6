"""Profiles of delivered raw data: deliveries, re-sent lines, time anomalies, daily reach."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.keys import null_safe_key, row_digest
from clickflow.functions.payload import json_object
from clickflow.functions.timestamps import parse_iso_instant, zone_form
from clickflow.operators.tables import likely_in, store
from clickflow.sources.tables import RAW_EVENT_COLUMNS


def delivery_profile(raw: DataFrame) -> DataFrame:
    """Per delivered file: lines, re-sent lines, late events, events after arrival, unreadable times.

    Re-sent lines are counted by grouping on the file and a digest of the seven
    columns first, so the distinct count is a partial aggregate rather than a
    per-file set, and no raw text is shuffled.
    """
    ts = parse_iso_instant(F.col("timestamp"))
    file_date = F.to_date(F.regexp_extract("source_file", r"(\d{8})", 1), "yyyyMMdd")
    per_line = raw.groupBy("source_file", row_digest(*RAW_EVENT_COLUMNS).alias("_line")).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("received_at").alias("received_at"),
        F.count_if(F.to_date(ts) < file_date).alias("_late"),
        F.count_if(ts > F.col("received_at")).alias("_future"),
        F.count_if(ts.isNull()).alias("_unparsed"),
    )
    return per_line.groupBy("source_file").agg(
        F.max("received_at").alias("received_at"),
        F.sum("_copies").cast("long").alias("line_count"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("repeated_lines"),
        F.sum("_late").cast("long").alias("late_rows"),
        F.sum("_future").cast("long").alias("future_rows"),
        F.sum("_unparsed").cast("long").alias("unparsed_rows"),
    )


def duplicate_events(raw: DataFrame) -> DataFrame:
    """Groups of identical lines (seven columns, NULL equal to NULL) with more than one member.

    Lines are counted by their digest, first per file. The text is then
    fetched for the first line of each group only, so that lines delivered once
    are never shuffled as text.
    """
    per_file = raw.groupBy(row_digest(*RAW_EVENT_COLUMNS).alias("_line"), "source_file").agg(
        F.count(F.lit(1)).alias("_n"), F.min("row_id").alias("_first"), F.max("row_id").alias("_last")
    )
    groups = per_file.groupBy("_line").agg(
        F.sum("_n").cast("long").alias("copies"),
        F.min("_first").alias("row_id"),
        F.max("_last").alias("last_row_id"),
        F.count(F.lit(1)).cast("long").alias("files"),
    )
    repeated = store(groups.where("copies > 1").drop("_line"), "repeated")
    texts = likely_in(raw.select("row_id", *RAW_EVENT_COLUMNS), repeated, "row_id")
    return texts.join(repeated, "row_id").select(
        F.col("row_id").alias("first_row_id"), *RAW_EVENT_COLUMNS, "copies", "last_row_id", "files"
    )


def previous_in_order(
    df: DataFrame,
    keys: tuple[str, ...],
    order_col: str,
    value_col: str,
    bucket_size: int,
) -> DataFrame:
    """Add ``_prev``: the nearest earlier non-NULL ``value_col`` per key, in ``order_col`` order.

    Two levels, so that no window holds a key's whole history: rows are
    windowed per (key, order bucket) of ``bucket_size`` consecutive order
    values; rows with nothing earlier in their bucket take the last non-NULL
    value of the key's earlier buckets, found from one summary row per (key,
    bucket) and joined back on the same columns as the big side's
    partitioning. Keys must not be NULL.
    """
    bucketed = df.withColumn("_ob", F.floor(F.col(order_col) / F.lit(bucket_size)).cast("long"))
    w = Window.partitionBy(*keys, "_ob").orderBy(order_col)
    bucketed = bucketed.withColumn(
        "_prev_in", F.last(value_col, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    )
    summary = bucketed.groupBy(*keys, "_ob").agg(
        F.max_by(value_col, F.when(F.col(value_col).isNotNull(), F.col(order_col))).alias("_last")
    )
    before = Window.partitionBy(*keys).orderBy("_ob").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_prev_bucket_last", F.last("_last", ignorenulls=True).over(before)).drop("_last")
    joined = bucketed.join(summary, [*keys, "_ob"], "inner")
    return joined.withColumn("_prev", F.coalesce(F.col("_prev_in"), F.col("_prev_bucket_last"))).drop(
        "_ob", "_prev_in", "_prev_bucket_last"
    )


def timestamp_order_issues(raw: DataFrame, lower_bound: datetime, bucket_size: int = 1_000_000) -> DataFrame:
    """Events outside [lower_bound, received_at], or earlier than the previous readable line.

    The order check compares each readable line with the nearest earlier
    readable line of the same client in the same delivered file (by row_id),
    using the two-level ``previous_in_order`` so that a heavy client's lines in
    one delivery are split into row_id buckets of ``bucket_size``. Unreadable
    lines stay in the windows (they are skipped by ``ignorenulls``) and are
    never flagged, so the time text is parsed once per line.
    """
    lb = lower_bound if lower_bound.tzinfo else lower_bound.replace(tzinfo=timezone.utc)
    ev = raw.select(
        "row_id", "client_id", "source_file", "received_at",
        parse_iso_instant(F.col("timestamp")).alias("event_ts"),
    )
    out_of_range = (F.col("event_ts") < F.lit(lb).cast("timestamp")) | (F.col("event_ts") > F.col("received_at"))
    keyed = previous_in_order(
        ev.filter(F.col("client_id").isNotNull()), ("client_id", "source_file"), "row_id", "event_ts", bucket_size
    )
    unkeyed = ev.filter(F.col("client_id").isNull()).withColumn("_prev", F.lit(None).cast("timestamp"))
    flagged = keyed.unionByName(unkeyed).select(
        "row_id", "client_id", "source_file", "event_ts",
        F.when(out_of_range, "out_of_range").when(F.col("_prev") > F.col("event_ts"), "out_of_order").alias("issue"),
    )
    return flagged.filter(F.col("issue").isNotNull())


def timezone_offsets(raw: DataFrame) -> DataFrame:
    """Readable event times counted by the zone form written in their text."""
    ts = parse_iso_instant(F.col("timestamp"))
    # Unreadable rows are left out by counting readable ones per zone (the
    # time is parsed once) rather than by a row filter on the parsed time.
    return (
        raw.select(ts.alias("event_ts"), zone_form(F.col("timestamp")).alias("zone"))
        .groupBy("zone")
        .agg(
            F.count("event_ts").cast("long").alias("events"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
        .filter(F.col("events") > 0)
    )


def daily_active_clients(enriched: DataFrame, first_day: date, end_day: date, lg_config_k: int = 14) -> DataFrame:
    """Events and approximate distinct clients per UTC day in [first_day, end_day).

    Distinct clients use a HyperLogLog sketch per day (``hll_sketch_agg``) with
    2**lg_config_k buckets (relative standard error about 1.04 / 2**(k/2),
    0.8% for k = 14; small days are counted exactly in the sketch's list
    mode). Sketches merge across partitions, so a heavy day costs the same as
    a light one and no day's clients are ever gathered in one place. The
    calendar is generated from the two dates and left-joined, so empty days
    give 0.
    """
    spark = enriched.sparkSession
    days = (end_day - first_day).days
    calendar = spark.range(days).select(F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("event_date"))
    # The range is whole UTC days, so it is applied by the calendar join on the
    # date; a row filter on the parsed time would be pushed below the parse
    # and evaluate it once more per row.
    daily = (
        enriched.filter(F.col("client_id").isNotNull())
        .groupBy(F.to_date("event_ts").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.hll_sketch_estimate(F.hll_sketch_agg(null_safe_key(F.col("client_id")), lg_config_k)).alias("approx_clients"),
        )
    )
    return calendar.join(daily, "event_date", "left").select(
        "event_date",
        F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events"),
        F.coalesce(F.col("approx_clients"), F.lit(0)).cast("long").alias("approx_clients"),
    )


def payload_key_profile(raw: DataFrame) -> DataFrame:
    """Which JSON keys, with values of which type, each event name's payload carries, and since when.

    Payloads without keys count under a NULL key as ``missing`` (no text),
    ``empty`` (an object without keys) or ``invalid`` (anything else).
    """
    parsed = raw.select("event_name", "received_at", "event_data", json_object(F.col("event_data")).alias("obj"))
    keys = parsed.lateralJoin(raw.sparkSession.tvf.variant_explode_outer(F.col("obj").outer()))
    kind = F.schema_of_variant("value")
    value_type = (
        F.when(F.col("event_data").isNull(), "missing").when(F.col("obj").isNull(), "invalid")
        .when(F.col("key").isNull(), "empty").when(kind == "VOID", "null")
        .when(kind.rlike("^(STRING|BOOLEAN|OBJECT|ARRAY)"), F.lower(F.regexp_extract(kind, "^[A-Z]+", 0)))
        .otherwise("number")
    )
    return keys.groupBy("event_name", F.col("key").alias("payload_key"), value_type.alias("value_type")).agg(
        F.count(F.lit(1)).alias("events"),
        F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at"),
    )
