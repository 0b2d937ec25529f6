"""Enrichment of raw tracking lines.

Every raw event gets its parsed time, the order id, revenue and product id of
its JSON payload, its UTM source, marketing channel and device. All of it is
one projection: no shuffle, no row dropped, repeats kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions import classify, payload
from clickflow.functions.numeric import numeric_text_to
from clickflow.functions.timestamps import parse_iso_instant

ENRICHED_COLUMNS = (
    "row_id", "client_id", "page_url", "referrer", "event_ts", "event_name", "transaction_id",
    "revenue", "product_id", "user_agent", "utm_source_param", "utm_source", "channel",
    "device_category",
)


def event_timestamp(raw: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """row_id, event_ts: the raw time text as a UTC instant, NULL when unreadable."""
    return raw.select("row_id", parse_iso_instant(F.col(ts_col)).alias("event_ts"))


def event_payload(raw: DataFrame, data_col: str = "event_data") -> DataFrame:
    """row_id, transaction_id, revenue, product_id read from a strictly valid JSON object payload."""
    parsed = raw.select("row_id", payload.json_object(F.col(data_col)).alias("_obj"))
    return parsed.select(
        "row_id",
        payload.scalar_text(F.col("_obj"), "transaction_id").alias("transaction_id"),
        numeric_text_to(payload.scalar_text(F.col("_obj"), "revenue"), "double").alias("revenue"),
        payload.scalar_text(F.col("_obj"), "product_id").alias("product_id"),
    )


def utm_source(raw: DataFrame, url_col: str = "page_url") -> DataFrame:
    """row_id, utm_source_param, utm_source from the page URL's query string."""
    step = raw.select("row_id", classify.utm_source_param(F.col(url_col)).alias("utm_source_param"))
    return step.select(
        "row_id", "utm_source_param", classify.utm_source_value(F.col("utm_source_param")).alias("utm_source")
    )


def marketing_channel(raw: DataFrame, url_col: str = "page_url", referrer_col: str = "referrer") -> DataFrame:
    """row_id, channel: UTM source first, then direct, organic search, social or referral."""
    src = classify.utm_source_value(classify.utm_source_param(F.col(url_col)))
    return raw.select(
        "row_id", classify.marketing_channel(src, F.col(referrer_col)).alias("channel")
    )


def device_category(raw: DataFrame, ua_col: str = "user_agent") -> DataFrame:
    """row_id, device_category from the user agent text."""
    return raw.select("row_id", classify.device_category(F.col(ua_col)).alias("device_category"))


def events_enriched(raw: DataFrame, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Every raw event with time, payload fields, UTM source, channel and device.

    ``extra_columns`` are passed through after ``row_id`` (for example
    ``source_file``). Chained projections: the first parses the payload and the
    URL once, the second reads fields from the parsed values, the last reads
    the revenue's number and classifies.
    """
    first = raw.select(
        "row_id",
        *extra_columns,
        "client_id",
        "page_url",
        "referrer",
        parse_iso_instant(F.col("timestamp")).alias("event_ts"),
        "event_name",
        payload.json_object(F.col("event_data")).alias("_obj"),
        "user_agent",
        classify.utm_source_param(F.col("page_url")).alias("utm_source_param"),
    )
    second = first.select(
        "row_id",
        *extra_columns,
        "client_id",
        "page_url",
        "referrer",
        "event_ts",
        "event_name",
        payload.scalar_text(F.col("_obj"), "transaction_id").alias("transaction_id"),
        payload.scalar_text(F.col("_obj"), "revenue").alias("revenue"),
        payload.scalar_text(F.col("_obj"), "product_id").alias("product_id"),
        "user_agent",
        "utm_source_param",
        classify.utm_source_value(F.col("utm_source_param")).alias("utm_source"),
    )
    return second.withColumns(
        {
            "revenue": numeric_text_to(F.col("revenue"), "double"),
            "channel": classify.marketing_channel(F.col("utm_source"), F.col("referrer")),
            "device_category": classify.device_category(F.col("user_agent")),
        }
    )
