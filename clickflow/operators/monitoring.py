"""Load monitoring: staging parse, health measures, status, alerts and history.

A delivery is loaded into a staging table with its raw text plus a parsed
wall-clock time, order id and revenue. The health measures are one
conditional aggregate over staging (plus one keyed aggregate for repeated
ids); the run's metrics row and its alerts are both derived from that single
row, so they always agree.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions import payload
from clickflow.functions.numeric import is_numeric_text, numeric_text_to
from clickflow.functions.percent import fraction_as_pct_text
from clickflow.functions.timestamps import parse_iso_wall_clock, strip_ws
from clickflow.operators.transactions import name_contains_any

# Payload keys for the order id and for revenue, in the order they are tried.
ORDER_ID_KEYS = ("transaction_id", "order_id", "orderId")
REVENUE_KEYS = ("revenue", "total", "value", "amount")
# Lower-cased event-name fragments of purchase-like events for coverage.
PURCHASE_LIKE_PARTS = ("checkout", "purchase", "order_complete")

STAGING_COLUMNS = (
    "row_id", "client_id", "page_url", "referrer", "timestamp_str", "event_name", "event_data",
    "user_agent", "timestamp_parsed", "transaction_id", "revenue_val", "session_id",
)

METRIC_COLUMNS = (
    "run_date", "run_time", "total_events", "bad_timestamps", "bad_ts_pct", "tx_count",
    "tx_with_revenue", "tx_with_revenue_ratio", "total_revenue", "duplicate_tx_count",
    "session_raw_count", "session_events_sum", "session_mismatch_pct", "overall_status", "notes",
)


def _utc(ts: datetime) -> datetime:
    return ts if ts.tzinfo else ts.replace(tzinfo=timezone.utc)


def staging_rows(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw rows with timestamp_str, parsed wall clock, order id and 4-place revenue.

    The order id is the first of transaction_id, order_id, orderId that is
    neither NULL nor ''. Revenue takes the first non-NULL of revenue, total,
    value, amount and only then tests it as numeric text, so a text value
    hides a later number. Both come from strictly valid JSON objects only.
    ``_rev_or_total`` (kept for coverage) says whether key revenue or key
    total holds numeric text. Lines read from a file have no ``row_id``.
    """
    keep = (*(c for c in raw.columns if c == "row_id"), *keep)
    parsed = raw.select(
        *keep, "client_id", "page_url", "referrer",
        F.col("timestamp").alias("timestamp_str"), "event_name", "event_data", "user_agent",
        payload.json_object(F.col("event_data")).alias("_obj"),
    )
    ids = [payload.scalar_text(F.col("_obj"), k) for k in ORDER_ID_KEYS]
    revs = [payload.scalar_text(F.col("_obj"), k) for k in REVENUE_KEYS]
    return parsed.select(
        *keep, "client_id", "page_url", "referrer", "timestamp_str", "event_name",
        "event_data", "user_agent",
        parse_iso_wall_clock(F.col("timestamp_str")).alias("timestamp_parsed"),
        F.coalesce(*[F.nullif(i, F.lit("")) for i in ids]).alias("transaction_id"),
        numeric_text_to(F.coalesce(*revs), "decimal(18,4)").alias("revenue_val"),
        F.lit(None).cast("string").alias("session_id"),
        (is_numeric_text(revs[0]) | is_numeric_text(revs[1])).alias("_rev_or_total"),
    )


def staging(raw: DataFrame) -> DataFrame:
    """The staging table's columns for a delivery's raw rows."""
    return staging_rows(raw).select(*STAGING_COLUMNS)


def _bad_ts(st: DataFrame) -> Column:
    return F.col("timestamp_parsed").isNull() | F.coalesce(strip_ws(F.col("timestamp_str")) == "", F.lit(True))


def _coverage_conditions(purchase_parts=PURCHASE_LIKE_PARTS) -> dict[str, Column]:
    """Purchase-like rows, and those of them with a readable revenue."""
    purchase_like = name_contains_any(F.col("event_name"), purchase_parts)
    covered = F.col("revenue_val").isNotNull() | F.coalesce(F.col("_rev_or_total"), F.lit(False))
    return {"_tx": purchase_like, "_covered": purchase_like & covered}


def health_measures(st: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row of a load's measures (one row per ``by`` group), from a single scan.

    total_events, bad_timestamps, bad_ts_pct; tx_count, tx_with_revenue,
    tx_with_revenue_ratio; total_revenue; duplicate_tx_count (ids repeated
    within the group). The row measures are first summed per order id (rows
    without an id form one group, which map-side partial aggregation keeps
    cheap), then per load; repeated ids are counted in the second step, so
    the payload is parsed once. Every count is 0, never NULL, on an empty load.
    """
    per_id = st.groupBy(*by, "transaction_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(_bad_ts(st)).alias("_bad"),
        *[F.count_if(c).alias(n) for n, c in _coverage_conditions().items()],
        F.sum("revenue_val").alias("_rev_sum"),
    )
    ids = F.col("transaction_id")
    repeated_id = ids.isNotNull() & (strip_ws(ids) != "") & (F.col("_n") > 1)
    one = per_id.groupBy(*by).agg(
        F.sum("_n").alias("total_events"),
        F.sum("_bad").alias("bad_timestamps"),
        F.sum("_tx").alias("tx_count"),
        F.sum("_covered").alias("tx_with_revenue"),
        F.sum("_rev_sum").alias("_rev_sum"),
        F.count_if(repeated_id).alias("duplicate_tx_count"),
    )
    total = F.coalesce(F.col("total_events"), F.lit(0)).cast("long")
    bad = F.coalesce(F.col("bad_timestamps"), F.lit(0)).cast("long")
    tx = F.coalesce(F.col("tx_count"), F.lit(0)).cast("long")
    covered = F.coalesce(F.col("tx_with_revenue"), F.lit(0)).cast("long")
    return one.select(
        *by,
        total.alias("total_events"),
        bad.alias("bad_timestamps"),
        F.when(total > 0, bad / total).otherwise(F.lit(0.0)).alias("bad_ts_pct"),
        tx.alias("tx_count"),
        covered.alias("tx_with_revenue"),
        F.when(tx > 0, covered / tx).otherwise(F.lit(1.0)).alias("tx_with_revenue_ratio"),
        F.coalesce(F.round(F.col("_rev_sum"), 2), F.lit(0)).cast("decimal(18,2)").alias("total_revenue"),
        F.coalesce(F.col("duplicate_tx_count"), F.lit(0)).cast("long").alias("duplicate_tx_count"),
    )


def status_column(
    max_bad_ts_pct: float = 0.01, min_coverage: float = 0.95
) -> Column:
    """critical without events; warning on bad times, low coverage or repeated ids; else ok."""
    return (
        F.when(F.col("total_events") == 0, "critical")
        .when(
            (F.col("bad_ts_pct") > max_bad_ts_pct)
            | ((F.col("tx_count") > 0) & (F.col("tx_with_revenue_ratio") < min_coverage))
            | (F.col("duplicate_tx_count") > 0),
            "warning",
        )
        .otherwise("ok")
    )


def delivery_metrics(staged: DataFrame) -> DataFrame:
    """One metrics row per delivered file, dated by the file's arrival."""
    measures = health_measures(staged, by=("source_file",))
    arrival = staged.groupBy("source_file").agg(F.max("received_at").alias("received_at"))
    return measures.join(arrival, "source_file").select(
        "source_file",
        F.to_date("received_at").alias("run_date"),
        "received_at",
        "total_events", "bad_timestamps", "bad_ts_pct", "tx_count", "tx_with_revenue",
        "tx_with_revenue_ratio", "total_revenue", "duplicate_tx_count",
        status_column().alias("overall_status"),
    )


def alerts(
    measures: DataFrame,
    critical_coverage: float = 0.80,
    critical_duplicates: int = 5,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Zero to two alert rows (severity, alert_name, detail) from a measures row.

    The warning uses the status rule; the critical alert is independent, so a
    'warning' run can still raise a critical alert.
    """
    low_cov = (F.col("tx_count") > 0) & (F.col("tx_with_revenue_ratio") < 0.95)
    warn = (F.col("bad_ts_pct") > 0.01) | low_cov | (F.col("duplicate_tx_count") > 0)
    crit = (
        (F.col("total_events") == 0)
        | ((F.col("tx_count") > 0) & (F.col("tx_with_revenue_ratio") < critical_coverage))
        | (F.col("duplicate_tx_count") > critical_duplicates)
    )
    ratio_txt = fraction_as_pct_text(F.col("tx_with_revenue_ratio"))
    warn_detail = F.concat(
        F.lit("bad_ts_pct="), fraction_as_pct_text(F.col("bad_ts_pct")),
        F.lit("; tx_with_rev_ratio="), ratio_txt,
        F.lit("; dup_tx="), F.col("duplicate_tx_count").cast("string"),
    )
    crit_detail = F.concat(
        F.lit("total_events="), F.col("total_events").cast("string"),
        F.lit("; tx_with_rev_ratio="), ratio_txt,
        F.lit("; dup_tx="), F.col("duplicate_tx_count").cast("string"),
    )
    items = F.array_compact(
        F.array(
            F.when(warn, F.struct(F.lit("warning").alias("severity"), F.lit("Data QC issues").alias("alert_name"), warn_detail.alias("detail"))),
            F.when(crit, F.struct(F.lit("critical").alias("severity"), F.lit("Severe pipeline problem").alias("alert_name"), crit_detail.alias("detail"))),
        )
    )
    return measures.select(*keep, F.inline(items))


def session_reconciliation(raw_rows: DataFrame, sessions: DataFrame | None) -> DataFrame:
    """session_raw_count, session_events_sum, session_mismatch_pct; all NULL without sessions."""
    if sessions is None:
        return raw_rows.sparkSession.createDataFrame(
            [(None, None, None)], "session_raw_count long, session_events_sum long, session_mismatch_pct double"
        )
    raw_n = raw_rows.agg(F.count(F.lit(1)).cast("long").alias("session_raw_count"))
    sess_n = sessions.agg(F.coalesce(F.sum("events_count"), F.lit(0)).cast("long").alias("session_events_sum"))
    return raw_n.crossJoin(sess_n).select(
        "session_raw_count",
        "session_events_sum",
        F.when(
            F.col("session_raw_count") > 0,
            F.abs(F.col("session_events_sum") - F.col("session_raw_count")) / F.col("session_raw_count"),
        ).alias("session_mismatch_pct"),
    )


def metrics_row(measures: DataFrame, run_time: datetime, reconciliation: DataFrame | None = None) -> DataFrame:
    """The run's metrics row: run date and time, the measures and the status."""
    rt = _utc(run_time)
    base = measures.select(
        F.lit(rt.astimezone(timezone.utc).date()).alias("run_date"),
        F.lit(rt).cast("timestamp").alias("run_time"),
        "*",
    )
    if reconciliation is not None:
        base = base.crossJoin(reconciliation)
    else:
        base = base.select(
            "*",
            F.lit(None).cast("long").alias("session_raw_count"),
            F.lit(None).cast("long").alias("session_events_sum"),
            F.lit(None).cast("double").alias("session_mismatch_pct"),
        )
    return base.select(
        "run_date", "run_time", "total_events", "bad_timestamps", "bad_ts_pct", "tx_count",
        "tx_with_revenue", "tx_with_revenue_ratio", "total_revenue", "duplicate_tx_count",
        "session_raw_count", "session_events_sum", "session_mismatch_pct",
        status_column().alias("overall_status"),
        F.lit(None).cast("string").alias("notes"),
    )


def recent_critical_alerts(alert_history: DataFrame, as_of: datetime, window: timedelta = timedelta(minutes=5)) -> DataFrame:
    """Critical alerts logged since ``as_of - window`` (later ones too), unchanged."""
    since = F.lit(_utc(as_of) - window).cast("timestamp")
    return alert_history.filter((F.col("severity") == "critical") & (F.col("run_time") >= since))


def latest_runs(metrics_history: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` latest runs by run_time, ties by larger run_id, newest first (a top-k)."""
    return metrics_history.orderBy(F.col("run_time").desc(), F.col("run_id").desc()).limit(n)


def latest_alerts(alert_history: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` latest alerts by run_time (a top-k); ties by larger run_id, then by their texts."""
    return alert_history.orderBy(
        F.col("run_time").desc(), F.col("run_id").desc(), "severity", "alert_name", F.col("detail").asc_nulls_last()
    ).limit(n)


def volume_vs_history(metrics_history: DataFrame, runs: int = 7, sigmas: float = 3.0) -> DataFrame:
    """Each run's event volume against the mean and sample std of the ``runs`` runs before it.

    The history holds one row per monitoring run, so the single ordered window
    is bounded by the number of runs.
    """
    w = Window.orderBy("run_time", "run_id").rowsBetween(-runs, -1)
    stats = metrics_history.select(
        "run_id", "run_date", "total_events",
        F.avg(F.col("total_events").cast("double")).over(w).alias("trailing_mean"),
        F.stddev_samp(F.col("total_events").cast("double")).over(w).alias("trailing_std"),
        F.count(F.lit(1)).over(w).alias("_n"),
    )
    std = F.when(F.col("_n") >= 2, F.col("trailing_std"))
    z = F.when(std.isNotNull() & (std != 0), (F.col("total_events") - F.col("trailing_mean")) / std)
    return stats.select(
        "run_id", "run_date", "total_events", "trailing_mean", std.alias("trailing_std"),
        z.alias("z_score"), F.coalesce(F.abs(z) > sigmas, F.lit(False)).alias("is_anomaly"),
    )


def orphan_alerts(alert_history: DataFrame, metrics_history: DataFrame) -> DataFrame:
    """Alerts whose run_id matches no metrics row (anti-join), repeats kept."""
    return alert_history.join(metrics_history.select("run_id"), "run_id", "left_anti")
