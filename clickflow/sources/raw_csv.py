"""Delivered raw tracking files as CSV: seven quoted text columns below a header line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickflow.sources.exports import ABSENT
from clickflow.sources.tables import RAW_EVENT_COLUMNS


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a delivery, a file or a folder of files, every column as text.

    Columns are taken by position and each file's header is skipped. An empty
    field without quotes is NULL, a quoted one is an empty text, and a doubled
    quote is a quote; all else comes back as it was written. Every line is one
    record, so large files are split among tasks. A line with missing or
    surplus fields raises an error.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in RAW_EVENT_COLUMNS])
    return (
        spark.read.schema(schema)
        .option("header", True).option("escape", '"').option("nullValue", ABSENT).option("mode", "FAILFAST")
        .csv(path)
    )
