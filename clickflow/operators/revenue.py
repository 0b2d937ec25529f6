"""Revenue completeness of transactions: summary, issues, trend, breakdowns, alerts.

Completeness is the share of transactions whose revenue is present (zero and
negative revenue count as present), as an exact percentage rounded half up to
two places (``pct_half_up``); statuses compare the rounded value. Every use of
the clock is an explicit ``as_of`` instant.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.percent import pct_half_up
from clickflow.functions.timestamps import hour_index
from clickflow.operators.tables import ranked, store


def utc(ts: datetime) -> datetime:
    return ts if ts.tzinfo else ts.replace(tzinfo=timezone.utc)


def _ts_lit(ts: datetime) -> Column:
    return F.lit(utc(ts)).cast("timestamp")


def _date_lit(ts: datetime) -> Column:
    return F.lit(utc(ts).astimezone(timezone.utc).date())


def _count_if(cond: Column) -> Column:
    """Conditional count that is NULL on empty input, like SUM(CASE ...)."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def _completeness_counts() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_transactions"),
        _count_if(F.col("revenue").isNotNull()).alias("transactions_with_revenue"),
        _count_if(F.col("revenue").isNull()).alias("transactions_with_null_revenue"),
    ]


def _pct() -> Column:
    return pct_half_up(F.col("transactions_with_revenue"), F.col("total_transactions"))


def _status3(pct: Column, high: float, low: float, names=("PASS", "WARNING", "FAIL")) -> Column:
    return F.when(pct >= high, names[0]).when(pct >= low, names[1]).otherwise(names[2])


def completeness_summary(tx: DataFrame, as_of: datetime) -> DataFrame:
    """One row: counts, completeness %, revenue statistics and two threshold statuses."""
    agg = tx.agg(
        *_completeness_counts(),
        _count_if(F.col("revenue") == 0).alias("transactions_with_zero_revenue"),
        _count_if(F.col("revenue") < 0).alias("transactions_with_negative_revenue"),
        _count_if(F.col("revenue") > 0).alias("transactions_with_positive_revenue"),
        F.avg("revenue").alias("avg_revenue"),
        F.min("revenue").alias("min_revenue"),
        F.max("revenue").alias("max_revenue"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"),
    ).withColumn("revenue_completeness_pct", _pct())
    pct = F.col("revenue_completeness_pct")
    return agg.select(
        _date_lit(as_of).alias("check_date"),
        F.col("total_transactions").cast("long").alias("total_transactions"),
        "transactions_with_revenue",
        "transactions_with_null_revenue",
        "revenue_completeness_pct",
        "transactions_with_zero_revenue",
        "transactions_with_negative_revenue",
        "transactions_with_positive_revenue",
        "avg_revenue",
        "min_revenue",
        "max_revenue",
        F.col("total_revenue").cast("double").alias("total_revenue"),
        _status3(pct, 95, 90).alias("validation_status_95pct"),
        _status3(pct, 98, 95).alias("validation_status_98pct"),
        (F.lit(Decimal("95.00")) - pct).cast("decimal(6,2)").alias("gap_from_95pct_threshold"),
    )


def revenue_issues(tx: DataFrame, as_of: datetime) -> DataFrame:
    """Transactions with NULL, zero or negative revenue, with type, severity, cause and age."""
    rev = F.col("revenue")
    issues = tx.filter(rev.isNull() | (rev <= 0))
    kind = (
        F.when(rev.isNull(), "NULL_REVENUE").when(rev == 0, "ZERO_REVENUE").otherwise("NEGATIVE_REVENUE")
    )
    severity = F.when(rev.isNull(), "HIGH").when(rev == 0, "MEDIUM").otherwise("CRITICAL")
    cause = (
        F.when(rev.isNull() & F.col("transaction_id").isNull(), "Missing transaction_id - data extraction issue")
        .when(rev.isNull(), "Transaction captured but revenue not recorded")
        .when(rev == 0, "Zero value transaction - possible test or refund")
        .otherwise("Negative revenue - likely refund or data error")
    )
    days = F.datediff(_date_lit(as_of), F.to_date(F.col("transaction_time"))).cast("long")
    hours = hour_index(_ts_lit(as_of)) - hour_index(F.col("transaction_time"))
    age = (
        F.when(hours <= 24, "Last 24 hours")
        .when(days <= 7, "Last 7 days")
        .when(days <= 30, "Last 30 days")
        .otherwise("Older than 30 days")
    )
    return issues.select(
        "transaction_id", "client_id", "transaction_time", "revenue", "channel", "device",
        kind.alias("revenue_issue_type"),
        severity.alias("issue_severity"),
        cause.alias("potential_root_cause"),
        days.alias("days_since_transaction"),
        age.alias("transaction_age_category"),
    )


def revenue_trend(tx: DataFrame, as_of: datetime, days: int = 90, threshold: float = 95.0) -> DataFrame:
    """Daily completeness since ``as_of - days`` (lower bound only) with a 7-row rolling mean.

    The rolling window runs over one row per day, so its single partition is
    bounded by the number of days, not by the data volume.
    """
    since = _ts_lit(utc(as_of) - timedelta(days=days))
    daily = (
        tx.filter(F.col("transaction_time") >= since)
        .groupBy(F.to_date("transaction_time").alias("transaction_date"))
        .agg(*_completeness_counts(), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"))
        .withColumn("revenue_completeness_pct", _pct())
    )
    rolling = Window.orderBy("transaction_date").rowsBetween(-6, 0)
    return daily.select(
        "transaction_date",
        F.col("total_transactions").cast("long").alias("total_transactions"),
        "transactions_with_revenue",
        "transactions_with_null_revenue",
        "revenue_completeness_pct",
        F.avg(F.col("revenue_completeness_pct").cast("double")).over(rolling).alias("rolling_7day_completeness_pct"),
        F.col("total_revenue").cast("double").alias("total_revenue"),
        F.when(F.col("revenue_completeness_pct") < threshold, "BELOW_THRESHOLD")
        .otherwise("ACCEPTABLE")
        .alias("daily_status"),
    )


def revenue_by_dimension(tx: DataFrame) -> DataFrame:
    """Completeness by channel, device, UTC hour of day and weekday name.

    Each transaction is expanded into its four (dimension_type,
    dimension_value) pairs and aggregated once: one scan, one shuffle.
    """
    t = F.col("transaction_time")
    dims = F.array(
        F.struct(F.lit("CHANNEL").alias("t"), F.coalesce(F.col("channel"), F.lit("Unknown")).alias("v")),
        F.struct(F.lit("DEVICE").alias("t"), F.coalesce(F.col("device"), F.lit("Unknown")).alias("v")),
        F.struct(F.lit("HOUR_OF_DAY").alias("t"), F.hour(t).cast("string").alias("v")),
        F.struct(F.lit("DAY_OF_WEEK").alias("t"), F.date_format(t, "EEEE").alias("v")),
    )
    stacked = tx.select(F.inline(dims), "revenue")
    agg = stacked.groupBy(F.col("t").alias("dimension_type"), F.col("v").alias("dimension_value")).agg(
        *_completeness_counts()
    ).withColumn("revenue_completeness_pct", _pct())
    pct = F.col("revenue_completeness_pct")
    return agg.select(
        "dimension_type",
        "dimension_value",
        F.col("total_transactions").cast("long").alias("total_transactions"),
        "transactions_with_revenue",
        "transactions_with_null_revenue",
        "revenue_completeness_pct",
        F.when(pct < 95, "BELOW_THRESHOLD").when(pct < 98, "WARNING").otherwise("ACCEPTABLE").alias("dimension_status"),
    )


def revenue_by_client(tx: DataFrame, as_of: datetime) -> DataFrame:
    """Per client (NULL is a client), only clients with at least one NULL-revenue transaction."""
    agg = (
        tx.groupBy("client_id")
        .agg(
            *_completeness_counts(),
            F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"),
            F.avg("revenue").alias("avg_revenue"),
            F.max("transaction_time").alias("last_transaction_time"),
        )
        .filter(F.col("transactions_with_null_revenue") > 0)
        .withColumn("revenue_completeness_pct", _pct())
    )
    pct = F.col("revenue_completeness_pct")
    status = (
        F.when(F.col("transactions_with_revenue") == 0, "ALL_TRANSACTIONS_NULL_REVENUE")
        .when(pct < 50, "MAJORITY_NULL_REVENUE")
        .when(pct < 95, "BELOW_THRESHOLD")
        .otherwise("ACCEPTABLE")
    )
    return agg.select(
        "client_id",
        F.col("total_transactions").cast("long").alias("total_transactions"),
        "transactions_with_revenue",
        "transactions_with_null_revenue",
        "revenue_completeness_pct",
        F.col("total_revenue").cast("double").alias("total_revenue"),
        "avg_revenue",
        status.alias("client_status"),
        "last_transaction_time",
        F.datediff(_date_lit(as_of), F.to_date("last_transaction_time")).cast("long").alias("days_since_last_transaction"),
    )


def revenue_alert(
    tx: DataFrame,
    as_of: datetime,
    threshold_pct: float = 95.0,
    lookback_hours: int = 24,
) -> DataFrame:
    """One alert row for the transactions since ``as_of - lookback_hours`` (future ones included).

    A breach is a completeness below the threshold; no rows (NULL completeness)
    pass, as a NULL comparison takes the pass branch.
    """
    threshold = Decimal(f"{threshold_pct:.2f}")
    since = _ts_lit(utc(as_of) - timedelta(hours=lookback_hours))
    counts = (
        tx.filter(F.col("transaction_time") >= since)
        .agg(*_completeness_counts())
        .withColumn("current_completeness_pct", _pct())
    )
    pct = F.col("current_completeness_pct")
    breach = F.coalesce(pct < F.lit(threshold), F.lit(False))
    thr_text = f"{threshold:.2f}"
    message = F.when(
        breach,
        F.concat_ws("", F.lit("Revenue completeness is "), pct.cast("string"), F.lit(f"% (threshold: {thr_text}%)")),
    ).otherwise(
        F.concat_ws("", F.lit("Revenue completeness is "), pct.cast("string"), F.lit(f"% - Above threshold of {thr_text}%"))
    )
    return counts.select(
        _ts_lit(as_of).alias("alert_timestamp"),
        F.when(breach, "CRITICAL").otherwise("INFO").alias("alert_severity"),
        F.when(breach, "NULL_REVENUE_THRESHOLD_BREACH").otherwise("NULL_REVENUE_CHECK_PASSED").alias("alert_type"),
        message.alias("alert_message"),
        F.col("total_transactions").cast("long").alias("total_transactions"),
        "transactions_with_revenue",
        F.col("transactions_with_null_revenue").alias("null_revenue_transactions"),
        pct.alias("current_completeness_pct"),
        F.lit(threshold).cast("decimal(5,2)").alias("threshold_pct"),
        F.when(breach, (F.lit(threshold) - pct).cast("decimal(6,2)")).alias("gap_from_threshold"),
        F.lit(lookback_hours).cast("int").alias("lookback_hours"),
        F.when(breach, "Investigate revenue tracking implementation and data pipeline")
        .otherwise("No action required")
        .alias("recommended_action"),
    )


def hourly_revenue_alerts(
    tx: DataFrame,
    first_hour: datetime,
    last_hour: datetime,
    threshold_pct: float = 95.0,
) -> DataFrame:
    """The revenue alert evaluated for every hour from ``first_hour`` to ``last_hour``.

    Transactions are counted per half-open hour [h, h + 1 hour) and
    left-joined to an hourly calendar, so empty hours still give a row. The
    calendar has one row per hour of the span; it is broadcast because its
    size is fixed by the span, not by the data.
    """
    threshold = Decimal(f"{threshold_pct:.2f}")
    spark = tx.sparkSession
    start_s = int(utc(first_hour).timestamp()) // 3600 * 3600
    end_s = int(utc(last_hour).timestamp()) // 3600 * 3600
    calendar = spark.range(start_s, end_s + 1, 3600).select(
        F.timestamp_seconds("id").alias("hour_start")
    )
    hourly = (
        tx.filter(F.col("transaction_time").isNotNull())
        .groupBy(F.date_trunc("hour", "transaction_time").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("total_transactions"),
            F.count("revenue").alias("transactions_with_revenue"),
        )
    )
    joined = calendar.join(hourly, "hour_start", "left")
    total = F.coalesce(F.col("total_transactions"), F.lit(0)).cast("long")
    with_rev = F.coalesce(F.col("transactions_with_revenue"), F.lit(0)).cast("long")
    base = joined.select(
        "hour_start",
        total.alias("total_transactions"),
        with_rev.alias("transactions_with_revenue"),
        (total - with_rev).alias("null_revenue_transactions"),
    ).withColumn("completeness_pct", _pct_of("transactions_with_revenue", "total_transactions"))
    pct = F.col("completeness_pct")
    breach = F.coalesce(pct < F.lit(threshold), F.lit(False))
    return base.select(
        "hour_start",
        "total_transactions",
        "transactions_with_revenue",
        "null_revenue_transactions",
        "completeness_pct",
        F.when(breach, "CRITICAL").otherwise("INFO").alias("alert_severity"),
        F.when(breach, "NULL_REVENUE_THRESHOLD_BREACH").otherwise("NULL_REVENUE_CHECK_PASSED").alias("alert_type"),
        F.when(breach, (F.lit(threshold) - pct).cast("decimal(5,2)")).alias("gap_from_threshold"),
    )


def _pct_of(part: str, whole: str) -> Column:
    return pct_half_up(F.col(part), F.col(whole))


def exact_quantiles(values: DataFrame, col: str, probs: list[float]) -> DataFrame:
    """Exact quantiles with linear interpolation between closest ranks.

    For probability p over n ascending values the quantile sits at position
    p * (n - 1) (from 0). Values are first counted per distinct value and
    sorted across tasks, which deals out even ranges however the values are
    spread. The ranges' counts give each one's starting rank (a small window
    with a row for each task); a window per range then ranks its own distinct
    values, and the rows needed (two per probability) are picked by rank.
    Returns one row with columns q0, q1, ...
    """
    v = values.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    counted = v.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    counted = store(counted.orderBy("v").withColumn("_b", F.spark_partition_id()), "values")
    ranged = counted.crossJoin(F.broadcast(counted.agg(F.sum("c").alias("n"))))
    per_bucket = ranged.groupBy("_b").agg(F.sum("c").alias("_bc"))
    offsets = per_bucket.withColumn(
        "_off",
        F.coalesce(F.sum("_bc").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_b", "_off")
    in_bucket = Window.partitionBy("_b").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranged.join(F.broadcast(offsets), "_b").withColumn(
        "_end", F.col("_off") + F.sum("c").over(in_bucket)
    ).withColumn("_start", F.col("_end") - F.col("c"))
    # ranks held by a distinct value: [_start, _end)
    wanted = []
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("n") - 1)
        lo_rank = F.floor(pos)
        hi_rank = F.ceil(pos)
        wanted.append((i, pos, lo_rank, hi_rank))
    picks = []
    for i, pos, lo_rank, hi_rank in wanted:
        picks.append(F.min(F.when((F.col("_start") <= lo_rank) & (lo_rank < F.col("_end")), F.col("v"))).alias(f"_lo{i}"))
        picks.append(F.min(F.when((F.col("_start") <= hi_rank) & (hi_rank < F.col("_end")), F.col("v"))).alias(f"_hi{i}"))
        picks.append(F.first(pos - lo_rank).alias(f"_frac{i}"))
    chosen = ranked.agg(*picks)
    return chosen.select(
        *[
            (F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_frac{i}")).alias(f"q{i}")
            for i in range(len(probs))
        ]
    )


def revenue_outliers(tx: DataFrame, whisker: float = 1.5) -> DataFrame:
    """Transactions whose revenue lies outside the interquartile fences of all transaction revenues."""
    q = exact_quantiles(tx, "revenue", [0.25, 0.75])
    iqr = F.col("q1") - F.col("q0")
    fences = q.select(
        (F.col("q0") - F.lit(whisker) * iqr).alias("lower_fence"),
        (F.col("q1") + F.lit(whisker) * iqr).alias("upper_fence"),
    )
    rev = F.col("revenue")
    flagged = tx.filter(rev.isNotNull()).crossJoin(F.broadcast(fences)).withColumn(
        "side",
        F.when(rev < F.col("lower_fence"), "low").when(rev > F.col("upper_fence"), "high"),
    )
    return flagged.filter(F.col("side").isNotNull()).select(
        "transaction_id", "client_id", "revenue", "lower_fence", "upper_fence", "side"
    )


def revenue_by_attributed_channel(attribution: DataFrame) -> DataFrame:
    """Transactions and revenue credited to each channel under first- and last-click models."""
    stacked = attribution.select(
        F.inline(
            F.array(
                F.struct(F.lit("first_click").alias("model"), F.col("first_click_channel").alias("channel")),
                F.struct(F.lit("last_click").alias("model"), F.col("last_click_channel").alias("channel")),
            )
        ),
        "revenue",
    )
    per_channel = stacked.groupBy("model", "channel").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("revenue").alias("revenue")
    )
    total = attribution.agg(F.sum("revenue").alias("_total"))
    return per_channel.crossJoin(F.broadcast(total)).select(
        "model",
        "channel",
        F.col("transactions").cast("long").alias("transactions"),
        F.col("revenue").cast("double").alias("revenue"),
        F.when(F.col("_total") != 0, F.col("revenue") / F.col("_total")).alias("revenue_share"),
    )


def report_summary(tx: DataFrame, as_of: datetime) -> DataFrame:
    """Report part 1: the overall summary under the label 'OVERALL SUMMARY'."""
    return completeness_summary(tx, as_of).select(
        F.lit("OVERALL SUMMARY").alias("section"),
        "total_transactions", "transactions_with_revenue", "transactions_with_null_revenue",
        "revenue_completeness_pct", "validation_status_95pct", "gap_from_95pct_threshold", "total_revenue",
    )


def _recent_trend_order():
    return (F.col("transaction_date").desc(),)


def report_recent_trend(tx: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Report part 2: trend rows dated on or after ``as_of - days`` (future days too), newest first."""
    since = _ts_lit(utc(as_of) - timedelta(days=days))
    return (
        revenue_trend(tx, as_of)
        .filter(F.col("transaction_date").cast("timestamp") >= since)
        .select(
            "transaction_date", "total_transactions", "transactions_with_revenue",
            "revenue_completeness_pct", "daily_status", "total_revenue",
        )
        .orderBy(*_recent_trend_order())
    )


def _weak_dimension_order():
    return (F.col("revenue_completeness_pct").asc(), F.col("dimension_type"), F.col("dimension_value"))


def report_weak_dimensions(tx: DataFrame, threshold_pct: float = 95.0) -> DataFrame:
    """Report part 3: dimension values below the threshold, worst first."""
    return (
        revenue_by_dimension(tx)
        .filter(F.col("revenue_completeness_pct") < threshold_pct)
        .select(
            "dimension_type", "dimension_value", "total_transactions", "transactions_with_null_revenue",
            "revenue_completeness_pct", "dimension_status",
        )
        .orderBy(*_weak_dimension_order())
    )


def _top_client_order():
    return (F.col("transactions_with_null_revenue").desc(), F.col("client_id").asc_nulls_last())


def report_top_clients(tx: DataFrame, as_of: datetime, n: int = 20) -> DataFrame:
    """Report part 4: the ``n`` clients with the most NULL-revenue transactions (a top-k)."""
    return (
        revenue_by_client(tx, as_of)
        .orderBy(*_top_client_order())
        .limit(n)
        .select(
            "client_id", "total_transactions", "transactions_with_null_revenue",
            "revenue_completeness_pct", "client_status", "last_transaction_time",
        )
    )


def _latest_issue_order():
    return (
        F.col("transaction_time").desc_nulls_last(),
        F.col("transaction_id").asc_nulls_last(),
        F.col("client_id").asc_nulls_last(),
    )


def report_latest_issues(tx: DataFrame, as_of: datetime, n: int = 10) -> DataFrame:
    """Report part 5: the ``n`` most recent revenue issues, zero and negative included (a top-k)."""
    return (
        revenue_issues(tx, as_of)
        .orderBy(*_latest_issue_order())
        .limit(n)
        .select(
            "transaction_id", "client_id", "transaction_time", "channel", "device",
            "revenue_issue_type", "potential_root_cause",
        )
    )


def revenue_report(
    tx: DataFrame, as_of: datetime, threshold_pct: float = 95.0, trend_days: int = 7,
    top_clients: int = 20, latest_issues: int = 10,
) -> dict[str, DataFrame]:
    """The five report parts, keyed by section name, in report order."""
    return {
        "overall_summary": report_summary(tx, as_of),
        "recent_trend": report_recent_trend(tx, as_of, trend_days),
        "weak_dimensions": report_weak_dimensions(tx, threshold_pct),
        "top_clients": report_top_clients(tx, as_of, top_clients),
        "latest_issues": report_latest_issues(tx, as_of, latest_issues),
    }


_REPORT_PART_ORDER = {
    "overall_summary": lambda: (F.col("section"),),
    "recent_trend": _recent_trend_order,
    "weak_dimensions": _weak_dimension_order,
    "top_clients": _top_client_order,
    "latest_issues": _latest_issue_order,
}


def report_as_table(parts: dict[str, DataFrame]) -> DataFrame:
    """All report parts in one table: part number, section, position in the part, fields as JSON."""
    out = None
    for number, (name, df) in enumerate(parts.items(), start=1):
        order = _REPORT_PART_ORDER[name]() if name in _REPORT_PART_ORDER else tuple(F.col(c) for c in df.columns)
        if name == "weak_dimensions":  # as many as there are channels; the other parts are short
            df = ranked(df, "_before", *order)
            position = F.col("_before") + 1
        else:
            position = F.row_number().over(Window.orderBy(*order))
        part = df.select(
            F.lit(number).alias("part"),
            F.lit(name).alias("section"),
            position.cast("long").alias("position"),
            F.to_json(F.struct(*[c for c in df.columns if c != "_before"]), {"ignoreNullFields": "false"}).alias("fields"),
        )
        out = part if out is None else out.unionByName(part)
    return out
