"""Data-quality jobs over the flat event export of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import dependencies, identity
from clickflow.operators import quality as q
from clickflow.session import ensure_checkpoint_dir, folder_tag, prepare_session, shared_work_dir
from clickflow.sources import exports
from clickflow.sources.tables import EXPORT_COLUMNS, read_event_log


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_event_log(spark, data_dir)


def dq_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each required field is a column of the export."""
    return q.required_fields(_log(spark, data_dir))


def dq_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count per identity, order and value field."""
    return q.null_counts(_log(spark, data_dir))


def dq_numeric_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many values are present but not numeric, and the first one."""
    return q.numeric_cast_issues(_log(spark, data_dir))


def dq_parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each export row's time text as a UTC instant."""
    return q.parse_timestamps(_log(spark, data_dir)).select("row_id", "parsed_ts")


def dq_bad_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose time text is present but unreadable."""
    return q.bad_timestamps(_log(spark, data_dir))


def dq_duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row whose transaction id occurs more than once."""
    return q.duplicate_transactions(_log(spark, data_dir))


def dq_revenue_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose value is missing, unreadable, zero or negative."""
    return q.revenue_issues(_log(spark, data_dir))


def dq_event_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases with no earlier add-to-cart by the same user."""
    return q.event_sequence_issues(_log(spark, data_dir))


def dq_volume_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per day over a gap-free calendar."""
    return q.volume_by_period(_log(spark, data_dir))


def dq_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days more than three standard deviations from the mean day."""
    return q.volume_anomalies(q.volume_by_period(_log(spark, data_dir)))


def volume_check_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per hour, week and month, with periods far from the mean marked."""
    return q.volume_check_periods(_log(spark, data_dir))


def dq_daily_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per day over a gap-free calendar."""
    return q.daily_cardinality(_log(spark, data_dir))


def dq_cardinality_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose distinct users more than doubled from the day before."""
    return q.cardinality_spikes(q.daily_cardinality(_log(spark, data_dir)))


def dq_malformed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose properties text is present but not valid JSON."""
    return q.malformed_json(_log(spark, data_dir))


def dq_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct currency texts."""
    return q.currencies(_log(spark, data_dir))


def dq_identity_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows missing the user id or the client id."""
    return q.identity_nulls(_log(spark, data_dir))


def dq_issue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failing row once, with its flags."""
    return q.issue_rows(q.flag_issues(_log(spark, data_dir)))


def dq_issue_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 100 failing rows in file order."""
    return q.issue_sample(q.flag_issues(_log(spark, data_dir)))


def currency_inconsistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose rows disagree on currency."""
    return q.currency_inconsistency(_log(spark, data_dir))


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person behind each user id and client id."""
    return identity.identity_stitching(_log(spark, data_dir))


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which export columns determine others, with the number of lines that break each rule.

    These lines are written to ``<checkpoint dir>/column_dependencies/<folder>/exceptions``.
    """
    rules, exceptions = dependencies.column_dependencies(_log(spark, data_dir).select(*EXPORT_COLUMNS[1:]))
    base = shared_work_dir(spark, f"column_dependencies/{folder_tag(data_dir)}")
    exceptions.select("determinants", "dependent", "line.*").write.mode("overwrite").parquet(f"{base}/exceptions")
    return rules


def missing_product_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows without a product id."""
    return q.missing_product_info(_log(spark, data_dir))


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each later day's event-type mix against the first seven days."""
    ensure_checkpoint_dir(spark)
    return q.category_drift(_log(spark, data_dir))


def cleaned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the export into clean and quarantined rows; returns the clean rows.

    The flags are computed once and stored; the clean rows and the quarantine
    (flagged rows with their reasons) are both written from that stored table
    under ``<checkpoint dir>/cleaned_events/``.
    """
    log = _log(spark, data_dir)
    base = shared_work_dir(spark, f"cleaned_events/{folder_tag(data_dir)}")
    q.flag_issues(log).write.mode("overwrite").parquet(f"{base}/flagged")
    flagged = spark.read.parquet(f"{base}/flagged")
    q.issue_rows(flagged).write.mode("overwrite").parquet(f"{base}/quarantine")
    q.clean_rows(flagged, EXPORT_COLUMNS).write.mode("overwrite").parquet(f"{base}/clean")
    return spark.read.parquet(f"{base}/clean")


def validate_export(
    spark: SparkSession,
    export: DataFrame,
    out_dir: str,
    sample_size: int = 100,
    full_output: bool = False,
) -> DataFrame:
    """Run every check on an export, write the report files and return the verdict row.

    Writes ``dq_summary`` (one JSON document), ``dq_issues_sample`` (CSV with
    header, even when empty) and, with ``full_output``, ``dq_full_issues``
    (every failing row). Row flags are stored once and reused by all outputs.
    A text ``row_id`` is read as a number; an export without one gets ids
    assigned once (``with_row_id``).
    """
    prepare_session(spark)
    ensure_checkpoint_dir(spark)
    export = q.with_row_id(export)
    q.flag_issues(export).write.mode("overwrite").parquet(f"{out_dir}/_flagged")
    flagged = spark.read.parquet(f"{out_dir}/_flagged")
    verdict = q.validation_verdict(export, flagged=flagged)
    exports.write_summary_json(verdict, f"{out_dir}/dq_summary")
    exports.write_issue_csv(q.issue_sample(flagged, sample_size), f"{out_dir}/dq_issues_sample", single_file=True)
    if full_output:
        exports.write_issue_csv(q.issue_rows(flagged), f"{out_dir}/dq_full_issues")
    return spark.read.schema(verdict.schema).json(f"{out_dir}/dq_summary")


def event_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored export table: verdict row plus summary and issue files.

    Report files go to ``<checkpoint dir>/event_file_validation/``. To validate
    a delivered file, pass what ``sources.exports`` reads to ``validate_export``.
    """
    log = _log(spark, data_dir)
    text = log.select(*[F.col(c).cast("string").alias(c) if c != "row_id" else F.col(c) for c in log.columns])
    return validate_export(spark, text, shared_work_dir(spark, f"event_file_validation/{folder_tag(data_dir)}"), full_output=True)
