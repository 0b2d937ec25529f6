"""Event exports (CSV, JSON lines) and the validator's report files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.functions.keys import quoted

# Text a spreadsheet-style reader treats as a missing value; each of these
# exact field values becomes NULL when an export is read.
MISSING_VALUE_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>",
    "#N/A", "#NA", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# What the CSV reader returns for a field without any text, before that becomes
# NULL. A line break cannot stand in a one-line field, so no value is taken for it.
ABSENT = "\n"


def read_events_csv(
    spark: SparkSession,
    path: str,
    null_tokens: Sequence[str] = MISSING_VALUE_TOKENS,
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV export with a header, every column as text.

    Column names and order come from the header. A doubled quote inside a
    quoted field is a literal quote, so JSON text with commas stays whole.
    Values equal to one of ``null_tokens`` become NULL; everything else, blanks
    included, is kept byte for byte. Without null tokens only a field without
    quotes and text is NULL. ``multi_line`` (off by default) allows line breaks
    inside quoted fields but stops large files from being split; a field that is
    a single line break is then NULL too.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("nullValue", ABSENT)
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    tokens = list(null_tokens)
    return df.select(
        *[F.when(~quoted(c).isin(*tokens), quoted(c)).alias(c) for c in df.columns]
    )


def read_events_jsonl(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read JSON lines with every field as text; a missing or null key gives NULL."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return spark.read.schema(schema).json(path)


def write_events_csv(df: DataFrame, path: str) -> None:
    """Write rows as CSV with a header, every field quoted and NULL as an empty field."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_events_jsonl(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines, keeping NULL fields as explicit nulls."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def write_summary_json(summary: DataFrame, path: str) -> None:
    """Write a one-row summary as one JSON document (one small file)."""
    summary.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(path)


def write_issue_csv(rows: DataFrame, path: str, single_file: bool = False) -> None:
    """Write issue rows as CSV with a header; the header is written even with no rows.

    ``single_file`` is for bounded samples only; full outputs stay split.
    """
    out = rows.coalesce(1) if single_file else rows
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
