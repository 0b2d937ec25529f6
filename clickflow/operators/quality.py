"""Data-quality checks of a flat event export.

The export's columns are all text; a check whose column is absent gives an
empty result with its normal schema (or NULL counts) instead of failing. Only
summaries and bounded samples ever reach the driver: every check is a lazy
DataFrame, and the verdict is one aggregate row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.keys import quoted, null_safe_key
from clickflow.functions.numeric import is_numeric_text, numeric_text_to
from clickflow.functions.payload import is_valid_json
from clickflow.functions.timestamps import parse_export_instant

REQUIRED_FIELDS = ("event_name", "event_timestamp")
NULL_COUNT_FIELDS = ("user_id", "client_id", "transaction_id", "value", "currency", "product_id")
# Lower-cased event names of cart additions and of purchases in the export.
CART_EVENTS = ("add_to_cart", "add_to_cart_item", "add_to_cart_event")
PURCHASE_EVENTS = ("purchase", "transaction", "order_complete")
FAIL_REASONS = (
    "required_fields_missing",
    "duplicate_transactions",
    "revenue_has_nulls",
    "negative_revenue",
    "volume_anomalies",
)


def _col_or_null(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def with_row_id(df: DataFrame) -> DataFrame:
    """The export with a numeric ``row_id`` giving each row's position.

    A text ``row_id`` (as read from CSV) is cast to a number so that file
    order is numeric, not lexical. Without one, ids are assigned once with
    ``monotonically_increasing_id`` and the result is checkpointed, so the ids
    stay fixed for every check; they are unique and increase in scan order,
    but are not line numbers.
    """
    if "row_id" in df.columns:
        return df.withColumn("row_id", F.col("row_id").try_cast("long"))
    return df.withColumn("row_id", F.monotonically_increasing_id()).checkpoint(eager=True)


def required_fields(df: DataFrame, required: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """(field, present) per required field, from the schema alone; no row is read."""
    spark = df.sparkSession
    rows = [(f, f in df.columns) for f in required]
    return spark.createDataFrame(rows, "field string, present boolean")


def null_counts(df: DataFrame, fields: Sequence[str] = NULL_COUNT_FIELDS) -> DataFrame:
    """(field, null_count) per field in one aggregate; NULL count for an absent column."""
    present = [f for f in fields if f in df.columns]
    aggs = [F.count_if(F.col(f).isNull()).alias(f) for f in present] or [F.count(F.lit(1)).alias("_n")]
    one = df.agg(*aggs)
    pairs = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                (F.col(f) if f in present else F.lit(None)).cast("long").alias("null_count"),
            )
            for f in fields
        ]
    )
    return one.select(F.inline(pairs))


def parse_timestamps(df: DataFrame, time_col: str = "event_timestamp") -> DataFrame:
    """row_id and every column plus parsed_ts (ISO forms, then MM/dd/yyyy HH:mm; UTC)."""
    return df.withColumn("parsed_ts", parse_export_instant(_col_or_null(df, time_col)))


def bad_timestamp_flag(df: DataFrame, time_col: str = "event_timestamp") -> Column:
    raw = _col_or_null(df, time_col)
    return F.coalesce(raw.isNotNull() & (raw != "") & parse_export_instant(raw).isNull(), F.lit(False))


def bad_timestamps(df: DataFrame, time_col: str = "event_timestamp") -> DataFrame:
    """Rows whose time text is present (not NULL, not '') but unreadable."""
    if time_col not in df.columns:
        return df.sparkSession.createDataFrame([], f"row_id long, {time_col} string")
    return df.filter(bad_timestamp_flag(df, time_col)).select("row_id", time_col)


def duplicate_transaction_ids(df: DataFrame, tx_col: str = "transaction_id") -> DataFrame:
    """Non-NULL ids found on two or more rows (one row per id)."""
    return (
        df.filter(F.col(tx_col).isNotNull())
        .groupBy(tx_col)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .filter(F.col("_rows") > 1)
        .select(tx_col)
    )


def duplicate_transactions(df: DataFrame, tx_col: str = "transaction_id") -> DataFrame:
    """Every row whose non-NULL id occurs more than once, the first occurrence included.

    The id counts are aggregated map-side first; the semi-join back relies on
    adaptive skew handling should one id be very frequent.
    """
    if tx_col not in df.columns:
        return df.sparkSession.createDataFrame([], f"row_id long, {tx_col} string")
    return df.join(duplicate_transaction_ids(df, tx_col), tx_col, "left_semi").select("row_id", tx_col)


def numeric_cast_issues(df: DataFrame, value_col: str = "value") -> DataFrame:
    """One row: bad_values, first_row_id, first_value, issue for present but non-numeric values."""
    v = _col_or_null(df, value_col)
    bad = v.isNotNull() & ~is_numeric_text(v, trim=True)
    agg = df.agg(
        F.count_if(bad).alias("bad_values"),
        F.min(F.when(bad, F.col("row_id"))).alias("first_row_id"),
        F.min_by(F.when(bad, v), F.when(bad, F.col("row_id"))).alias("first_value"),
    )
    return agg.select(
        F.col("bad_values").cast("long").alias("bad_values"),
        "first_row_id",
        "first_value",
        F.when(F.col("bad_values") > 0, F.lit("value_parse_error")).alias("issue"),
    )


def revenue_issue_kind(v: Column) -> Column:
    """'nan' (NULL or not numeric), 'negative', 'zero', or NULL for a positive number."""
    num = numeric_text_to(v, "double", trim=True)
    return F.when(num.isNull(), "nan").when(num < 0, "negative").when(num == 0, "zero")


def revenue_issues(df: DataFrame, value_col: str = "value") -> DataFrame:
    """(row_id, value, issue) for every row whose value is not a positive number."""
    if value_col not in df.columns:
        return df.sparkSession.createDataFrame([], f"row_id long, {value_col} string, issue string")
    return (
        df.select("row_id", value_col, revenue_issue_kind(F.col(value_col)).alias("issue"))
        .filter(F.col("issue").isNotNull())
    )


def event_sequence_issues(
    df: DataFrame,
    time_col: str = "event_timestamp",
    cart_events: Sequence[str] = CART_EVENTS,
    purchase_events: Sequence[str] = PURCHASE_EVENTS,
) -> DataFrame:
    """Purchases with no add-to-cart of the same user earlier in that user's history.

    The key is user_id when that column exists, else client_id; NULL keys are
    ignored. History order is parsed time (NULLs last), then row_id. Instead of
    a window over each user's whole history, the earliest cart position per
    user is aggregated (map-side partial) and joined to the purchases: a
    purchase is flagged when it comes before that position or the user has
    no cart row.
    """
    key = "user_id" if "user_id" in df.columns else "client_id"
    out_schema = f"row_id long, {key} string, event_name string, parsed_ts timestamp"
    if key not in df.columns or "event_name" not in df.columns:
        return df.sparkSession.createDataFrame([], out_schema)
    name = F.lower(F.col("event_name"))
    ts = parse_export_instant(_col_or_null(df, time_col))
    base = df.filter(F.col(key).isNotNull()).select(
        "row_id", key, "event_name", ts.alias("parsed_ts"),
        name.isin(*cart_events).alias("_cart"), name.isin(*purchase_events).alias("_buy"),
    ).withColumn(
        "_pos", F.struct(F.col("parsed_ts").isNull().alias("late"), F.col("parsed_ts").alias("ts"), F.col("row_id").alias("rid"))
    )
    first_cart = base.filter("_cart").groupBy(key).agg(F.min("_pos").alias("_cart_pos"))
    buys = base.filter("_buy")
    flagged = buys.join(first_cart, key, "left").filter(
        F.col("_cart_pos").isNull() | (F.col("_pos") < F.col("_cart_pos"))
    )
    return flagged.select("row_id", key, "event_name", "parsed_ts")


def _day_calendar(dated: DataFrame) -> DataFrame:
    """Every date from the first to the last ``period_start`` of ``dated``."""
    bounds = dated.agg(F.min("period_start").alias("lo"), F.max("period_start").alias("hi"))
    return bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("period_start")
    )


def volume_by_period(df: DataFrame, time_col: str = "event_timestamp") -> DataFrame:
    """(period_start, events) for every UTC date from the first to the last readable time.

    Days are counted with a map-side partial aggregate and left-joined to a
    gap-free calendar, so a whole-day outage shows as 0. The calendar has one
    row per day of the span.
    """
    dated = df.select(F.to_date(parse_export_instant(_col_or_null(df, time_col))).alias("period_start"))
    # rows without a readable time form a NULL day, which the calendar join drops
    counts = dated.groupBy("period_start").agg(F.count(F.lit(1)).alias("events"))
    calendar = _day_calendar(counts)
    return calendar.join(counts, "period_start", "left").select(
        "period_start", F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events")
    )


def volume_check_periods(df: DataFrame, time_col: str = "event_timestamp", sigmas: float = 3.0) -> DataFrame:
    """Events per hour, week and month without gaps, each against the mean of its kind of period.

    Times are counted per hour once; weeks (from Monday) and months add those
    up, so everything after the first aggregate is as small as the time span.
    """
    hours = df.select(F.date_trunc("hour", parse_export_instant(_col_or_null(df, time_col))).alias("hour")).groupBy(
        "hour"
    ).agg(F.count(F.lit(1)).alias("n"))
    starts = [F.struct(F.lit(p).alias("period"), F.date_trunc(p, "hour").alias("period_start")) for p in ("hour", "week", "month")]
    counts = (
        hours.where("hour IS NOT NULL").select(F.explode(F.array(*starts)).alias("p"), "n")
        .groupBy("p.period", "p.period_start").agg(F.sum("n").alias("events"))
    )
    def steps(n: int) -> Column:
        return F.make_interval(**{
            f"{p}s": F.when(F.col("period") == p, F.lit(n)).otherwise(0) for p in ("month", "week", "hour")
        })

    # Long spans are laid out in stretches, so that no row holds every hour of them.
    spans = counts.groupBy("period").agg(F.min("period_start").alias("lo"), F.max("period_start").alias("hi"))
    stretches = spans.select("period", "hi", F.explode(F.sequence("lo", "hi", steps(1000))).alias("lo"))
    last = F.least("hi", F.col("lo") + steps(999))
    calendar = stretches.select("period", F.explode(F.sequence("lo", last, steps(1))).alias("period_start"))
    filled = calendar.join(counts, ["period", "period_start"], "left").select(
        "period", "period_start", F.coalesce("events", F.lit(0)).alias("events")
    )
    usual = filled.groupBy("period").agg(F.avg("events").alias("mean"), F.stddev_samp("events").alias("std"))
    judged = filled.join(F.broadcast(usual), "period")
    off = F.col("events") - F.col("mean")
    return judged.select(
        "*", F.when(F.col("std") > 0, off / F.col("std")).alias("z_score"),
        F.coalesce((F.col("std") > 0) & (F.abs(off) > sigmas * F.col("std")), F.lit(False)).alias("is_anomaly"),
    )


def volume_anomalies(volume: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Days whose count lies more than ``sigmas`` sample standard deviations from the mean day."""
    stats = volume.agg(F.avg("events").alias("mean"), F.stddev_samp("events").alias("std"))
    joined = volume.crossJoin(F.broadcast(stats))
    return joined.filter(
        F.col("std").isNotNull() & (F.col("std") != 0) & (F.abs(F.col("events") - F.col("mean")) > F.lit(sigmas) * F.col("std"))
    ).select(
        "period_start", "events", "mean", "std", ((F.col("events") - F.col("mean")) / F.col("std")).alias("z_score")
    )


def daily_cardinality(df: DataFrame, field: str = "user_id", time_col: str = "event_timestamp") -> DataFrame:
    """(period_start, distinct_users): exact distinct non-NULL ``field`` values per date, gap-free.

    Distinct values are found by grouping on (date, value) first, so a heavy
    day is spread over its values.
    """
    dated = df.select(
        F.to_date(parse_export_instant(_col_or_null(df, time_col))).alias("period_start"),
        _col_or_null(df, field).alias("_v"),
    )
    # rows without a readable time form a NULL day, which the calendar join drops
    calendar = _day_calendar(dated.groupBy("period_start").agg(F.count(F.lit(1)).alias("_n")))
    distinct = (
        dated.filter(F.col("_v").isNotNull())
        .groupBy("period_start", "_v")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("period_start")
        .agg(F.count(F.lit(1)).alias("distinct_users"))
    )
    return calendar.join(distinct, "period_start", "left").select(
        "period_start", F.coalesce(F.col("distinct_users"), F.lit(0)).cast("long").alias("distinct_users")
    )


def cardinality_spikes(daily: DataFrame, growth: float = 2.0) -> DataFrame:
    """Days whose count is more than ``growth`` times the previous calendar day's.

    The series has one row per day, so its single ordered window is bounded by
    the day span.
    """
    w = Window.orderBy("period_start")
    prev = daily.select(
        "period_start",
        "distinct_users",
        F.lag("distinct_users").over(w).alias("previous_users"),
        F.lag("period_start").over(w).alias("_prev_day"),
    )
    return prev.filter(
        F.col("previous_users").isNotNull()
        & (F.col("_prev_day") == F.date_sub("period_start", 1))
        & (F.col("distinct_users") > F.lit(growth) * F.col("previous_users"))
    ).select("period_start", "distinct_users", "previous_users")


def malformed_json_flag(df: DataFrame, col: str = "event_properties") -> Column:
    v = _col_or_null(df, col)
    return F.coalesce(v.isNotNull() & (v != "") & ~is_valid_json(v), F.lit(False))


def malformed_json(df: DataFrame, col: str = "event_properties") -> DataFrame:
    """Rows whose properties text is present but not exactly one valid JSON value."""
    if col not in df.columns:
        return df.sparkSession.createDataFrame([], f"row_id long, {col} string")
    return df.filter(malformed_json_flag(df, col)).select("row_id", col)


def currencies(df: DataFrame, col: str = "currency") -> DataFrame:
    """Distinct non-NULL currency texts, byte for byte."""
    if col not in df.columns:
        return df.sparkSession.createDataFrame([], "currency string")
    return df.select(F.col(col).alias("currency")).filter(F.col("currency").isNotNull()).distinct()


def identity_nulls(df: DataFrame) -> DataFrame:
    """One row: rows missing the user id and rows missing the client id."""
    return df.agg(
        F.count_if(_col_or_null(df, "user_id").isNull()).cast("long").alias("missing_user_id"),
        F.count_if(_col_or_null(df, "client_id").isNull()).cast("long").alias("missing_client_id"),
    )


def flag_issues(
    df: DataFrame,
    time_col: str = "event_timestamp",
    tx_col: str = "transaction_id",
    value_col: str = "value",
    json_col: str = "event_properties",
) -> DataFrame:
    """Every row with parsed_ts and one flag per row-level check.

    bad_timestamp, duplicate_transaction and malformed_json are booleans;
    revenue_issue is the issue kind or NULL. The duplicate flag comes from a
    left join with the set of repeated ids; rows without an id, most of an
    export, cannot repeat one and stay out of it.
    """
    if tx_col in df.columns:
        dup_ids = duplicate_transaction_ids(df, tx_col).select(
            F.col(tx_col).alias("_dup_id"), F.lit(True).alias("_dup")
        )
        with_id = df.where(df[tx_col].isNotNull())
        without_id = df.where(df[tx_col].isNull()).select("*", F.lit(None).cast("boolean").alias("_dup"))
        joined = with_id.join(dup_ids, df[tx_col] == dup_ids["_dup_id"], "left").drop("_dup_id").unionByName(without_id)
        dup_flag = F.coalesce(F.col("_dup"), F.lit(False))
    else:
        joined = df
        dup_flag = F.lit(False)
    value = _col_or_null(df, value_col)
    revenue_issue = revenue_issue_kind(value) if value_col in df.columns else F.lit(None).cast("string")
    return joined.select(
        *[quoted(c) for c in df.columns],
        parse_export_instant(_col_or_null(df, time_col)).alias("parsed_ts"),
        bad_timestamp_flag(df, time_col).alias("bad_timestamp"),
        dup_flag.alias("duplicate_transaction"),
        revenue_issue.alias("revenue_issue"),
        malformed_json_flag(df, json_col).alias("malformed_json"),
    )


def _any_issue() -> Column:
    return (
        F.col("bad_timestamp") | F.col("duplicate_transaction") | F.col("revenue_issue").isNotNull() | F.col("malformed_json")
    )


def issue_rows(flagged: DataFrame) -> DataFrame:
    """Every row failing at least one row-level check, once, with its flags."""
    return flagged.filter(_any_issue())


def issue_sample(flagged: DataFrame, sample_size: int = 100) -> DataFrame:
    """The failing rows with the ``sample_size`` smallest row_id values (a top-k, not a scan of all)."""
    return issue_rows(flagged).orderBy("row_id").limit(sample_size)


def clean_rows(flagged: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows failing no row-level check, with their original columns."""
    return flagged.filter(~_any_issue()).select(*columns)


def currency_inconsistency(df: DataFrame, tx_col: str = "transaction_id", col: str = "currency") -> DataFrame:
    """Transactions whose rows carry more than one currency (compared trimmed and upper-cased)."""
    compared = F.upper(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))
    per_pair = (
        df.filter(F.col(tx_col).isNotNull() & F.col(col).isNotNull())
        .groupBy(tx_col, compared.alias("_c"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_tx = per_pair.groupBy(tx_col).agg(
        F.array_sort(F.collect_list("_c")).alias("currencies"),
        F.sum("_n").cast("long").alias("rows"),
    )
    return per_tx.filter(F.size("currencies") > 1).select(tx_col, "currencies", "rows")


def missing_product_info(df: DataFrame, purchase_events: Sequence[str] = PURCHASE_EVENTS) -> DataFrame:
    """Purchase rows whose product_id is NULL or blank."""
    product = _col_or_null(df, "product_id")
    return df.filter(
        F.lower(F.col("event_name")).isin(*purchase_events)
        & (product.isNull() | (F.regexp_replace(product, r"^\s+|\s+$", "") == ""))
    ).select("row_id", _col_or_null(df, "transaction_id").alias("transaction_id"), "event_name")


def category_drift(df: DataFrame, baseline_days: int = 7, time_col: str = "event_timestamp") -> DataFrame:
    """Each later day's event-type mix against a baseline of the first ``baseline_days`` dates.

    Counts are aggregated per (date, category) first; the baseline shares and
    the per-day totals are aggregates of those counts. The grid of later dates
    by baseline categories is formed from these aggregates only (dates times
    categories), never from rows. NULL names are a category of their own.
    """
    dated = df.select(
        F.to_date(parse_export_instant(_col_or_null(df, time_col))).alias("period_start"),
        F.lower(F.col("event_name")).alias("category"),
    )
    # one row per (date, category): small, and reused by every step below,
    # so it is stored once instead of being recomputed from the scan each time;
    # the NULL day of unreadable times is dropped after storing, so the time
    # is parsed once per row
    counts = (
        dated.groupBy("period_start", "category")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("_cat", null_safe_key(F.col("category")))
        .checkpoint(eager=True)
        .filter(F.col("period_start").isNotNull())
    )
    first_day = counts.agg(F.min("period_start").alias("_d0"))
    tagged = counts.crossJoin(F.broadcast(first_day)).withColumn(
        "_base", F.col("period_start") < F.date_add("_d0", baseline_days)
    )
    base = tagged.filter("_base").groupBy("_cat").agg(F.first("category").alias("_bcat"), F.sum("n").alias("_bn"))
    base_total = base.agg(F.sum("_bn").alias("_bt"))
    base_share = base.crossJoin(F.broadcast(base_total)).select(
        "_cat", "_bcat", (F.col("_bn") / F.col("_bt")).alias("baseline_share")
    )
    later = tagged.filter(~F.col("_base")).select("period_start", "_cat", "category", "n")
    day_totals = later.groupBy("period_start").agg(F.sum("n").alias("_dt"))
    missing_on_day = (
        day_totals.select("period_start")
        .crossJoin(base_share.select("_cat", F.col("_bcat").alias("category")))
        .join(later.select("period_start", "_cat"), ["period_start", "_cat"], "left_anti")
        .select("period_start", "_cat", "category", F.lit(0).cast("long").alias("n"))
    )
    grid = later.unionByName(missing_on_day)
    shares = grid.join(day_totals, "period_start").join(base_share.select("_cat", "baseline_share"), "_cat", "left")
    day_share = F.col("n") / F.col("_dt")
    b = F.coalesce(F.col("baseline_share"), F.lit(0.0))
    return shares.select(
        "period_start",
        "category",
        day_share.alias("day_share"),
        b.alias("baseline_share"),
        (day_share - b).alias("drift"),
    )


def validation_verdict(
    df: DataFrame,
    required: Sequence[str] = REQUIRED_FIELDS,
    time_col: str = "event_timestamp",
    flagged: DataFrame | None = None,
) -> DataFrame:
    """One verdict row combining every check's count with the fail reasons.

    Row-level flags (``flag_issues``) are summed in a single aggregate; pass
    ``flagged`` when they are already stored, and the other checks then read
    the export's columns from that stored table too. The daily checks are
    small aggregates of their own; the one-row results are joined side by side.
    """
    missing = [f for f in required if f not in df.columns]
    if flagged is None:
        flagged = flag_issues(df, time_col=time_col)
    else:
        df = flagged.select(*df.columns)
    row_counts = flagged.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if("bad_timestamp").alias("bad_timestamps"),
        F.count_if("duplicate_transaction").alias("duplicate_tx_rows"),
        F.count_if(F.col("revenue_issue") == "negative").alias("negative_revenue"),
        F.count_if(F.col("revenue_issue") == "zero").alias("zero_revenue"),
        F.count_if(F.col("revenue_issue") == "nan").alias("nan_revenue"),
        F.count_if("malformed_json").alias("malformed_json"),
        F.count_if(_col_or_null(df, "user_id").isNull()).alias("null_user_id"),
        F.count_if(_col_or_null(df, "client_id").isNull()).alias("null_client_id"),
    )
    seq = event_sequence_issues(df, time_col=time_col).agg(F.count(F.lit(1)).alias("sequence_issues"))
    vol = volume_anomalies(volume_by_period(df, time_col)).agg(F.count(F.lit(1)).alias("volume_anomalies"))
    spikes = cardinality_spikes(daily_cardinality(df, "user_id", time_col)).agg(
        F.count(F.lit(1)).alias("spike_days")
    )
    curr = currencies(df).agg(F.array_sort(F.collect_list("currency")).alias("currencies"))
    one = row_counts.crossJoin(seq).crossJoin(vol).crossJoin(spikes).crossJoin(curr)
    missing_arr = F.array(*[F.lit(m) for m in missing]).cast("array<string>")
    reasons = F.array_compact(
        F.array(
            F.when(F.size(missing_arr) > 0, F.lit(FAIL_REASONS[0])),
            F.when(F.col("duplicate_tx_rows") > 0, F.lit(FAIL_REASONS[1])),
            F.when(F.col("nan_revenue") > 0, F.lit(FAIL_REASONS[2])),
            F.when(F.col("negative_revenue") > 0, F.lit(FAIL_REASONS[3])),
            F.when(F.col("volume_anomalies") > 0, F.lit(FAIL_REASONS[4])),
        )
    )
    return one.select(
        F.col("total_rows").cast("long").alias("total_rows"),
        missing_arr.alias("missing_required"),
        *[
            F.col(c).cast("long").alias(c)
            for c in (
                "bad_timestamps", "duplicate_tx_rows", "negative_revenue", "zero_revenue", "nan_revenue",
                "sequence_issues", "malformed_json", "volume_anomalies", "spike_days", "null_user_id",
                "null_client_id",
            )
        ],
        F.coalesce(F.col("currencies"), F.array().cast("array<string>")).alias("currencies"),
        reasons.alias("fail_reasons"),
        (F.size(reasons) > 0).alias("failed"),
    )
