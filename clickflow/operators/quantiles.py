"""Revenue quantiles of any period, from small daily summaries that are stored once."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ACCURACY = 1024  # values that a summary keeps on each level; ranks are right to about 0.3%
SHARES = {"q25": 0.25, "median": 0.5, "q75": 0.75, "q95": 0.95}


def store_daily_revenues(transactions: DataFrame, path: str) -> None:
    """Write a summary of the transactions' revenues for each channel and UTC day, replacing those days.

    A summary is a KLL sketch: it has a bounded size whatever the number of
    revenues, and sketches merge into that of a longer period. Transactions
    without a time or revenue are left out.
    """
    daily = transactions.where("transaction_time IS NOT NULL AND revenue IS NOT NULL").groupBy(
        "channel", F.to_date("transaction_time").alias("day")
    ).agg(F.count("*").alias("transactions"), F.kll_sketch_agg_double("revenue", ACCURACY).alias("summary"))
    (
        daily.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("day").parquet(path)
    )


def revenue_quantiles(
    spark: SparkSession, path: str, period: Column | None = None, since: date | None = None, until: date | None = None
) -> DataFrame:
    """``channel``, ``period``, ``transactions`` and the quantiles of SHARES, from the stored summaries alone.

    ``period`` groups the days, by default into calendar months; ``since`` and
    ``until`` (exclusive) bound them. Quantiles are revenues that occur, at most
    1% off in rank.
    """
    schema = "channel string, transactions long, summary binary, day date"
    days = spark.read.schema(schema).parquet(path)
    if since is not None:
        days = days.where(F.col("day") >= F.lit(since))
    if until is not None:
        days = days.where(F.col("day") < F.lit(until))
    month = F.to_date(F.date_trunc("month", "day"))
    merged = days.groupBy("channel", (month if period is None else period).alias("period")).agg(
        F.sum("transactions").alias("transactions"), F.kll_merge_agg_double("summary", ACCURACY).alias("summary")
    )
    return merged.select("channel", "period", "transactions", *[
        F.kll_sketch_get_quantile_double("summary", F.lit(share)).alias(name) for name, share in SHARES.items()
    ])
