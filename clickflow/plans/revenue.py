"""Revenue completeness jobs over all transactions of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import revenue as ops
from clickflow.plans.common import REPORT_AS_OF, SPAN_FIRST_HOUR, SPAN_LAST_HOUR, all_transactions
from clickflow.session import ensure_checkpoint_dir


def revenue_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row completeness check with revenue statistics and two statuses."""
    return ops.completeness_summary(all_transactions(spark, data_dir), REPORT_AS_OF)


def revenue_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with missing, zero or negative revenue."""
    return ops.revenue_issues(all_transactions(spark, data_dir), REPORT_AS_OF)


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily completeness over the last 90 days with a 7-row rolling mean."""
    return ops.revenue_trend(all_transactions(spark, data_dir), REPORT_AS_OF)


def revenue_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness by channel, device, hour of day and day of week."""
    return ops.revenue_by_dimension(all_transactions(spark, data_dir))


def revenue_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness per client with at least one missing revenue."""
    return ops.revenue_by_client(all_transactions(spark, data_dir), REPORT_AS_OF)


def revenue_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24-hour completeness alert row."""
    return ops.revenue_alert(all_transactions(spark, data_dir), REPORT_AS_OF)


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report part 1: the overall summary under a section label."""
    return ops.report_summary(all_transactions(spark, data_dir), REPORT_AS_OF)


def report_recent_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report part 2: the last seven days of the daily trend, newest first."""
    return ops.report_recent_trend(all_transactions(spark, data_dir), REPORT_AS_OF)


def report_weak_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report part 3: dimension values below 95% completeness, worst first."""
    return ops.report_weak_dimensions(all_transactions(spark, data_dir))


def report_top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report part 4: the 20 clients with the most missing revenue."""
    return ops.report_top_clients(all_transactions(spark, data_dir), REPORT_AS_OF)


def report_latest_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report part 5: the ten most recent revenue issues."""
    return ops.report_latest_issues(all_transactions(spark, data_dir), REPORT_AS_OF)


def revenue_completeness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-part report as one table (part, section, position, fields as JSON).

    The transactions are checkpointed once to the shared checkpoint folder, so
    the five parts read one stored table instead of re-parsing the raw lines
    five times.
    """
    ensure_checkpoint_dir(spark)
    tx = all_transactions(spark, data_dir).checkpoint(eager=True)
    return ops.report_as_table(ops.revenue_report(tx, REPORT_AS_OF))


def revenue_issues_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue issues of the last 24 hours, newest first."""
    i = revenue_issues(spark, data_dir)
    return i.filter(F.col("transaction_age_category") == "Last 24 hours").orderBy(
        F.col("transaction_time").desc(), "transaction_id", "client_id"
    )


def clients_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients whose transactions mostly or entirely lack revenue, most missing first."""
    c = revenue_by_client(spark, data_dir)
    return c.filter(
        F.col("client_status").isin("ALL_TRANSACTIONS_NULL_REVENUE", "MAJORITY_NULL_REVENUE")
    ).orderBy(F.col("transactions_with_null_revenue").desc(), F.col("client_id").asc_nulls_last())


def revenue_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions outside the interquartile fences of all transaction revenues."""
    return ops.revenue_outliers(all_transactions(spark, data_dir))


def hourly_revenue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The completeness alert for every hour of the tracked period."""
    return ops.hourly_revenue_alerts(all_transactions(spark, data_dir), SPAN_FIRST_HOUR, SPAN_LAST_HOUR)
