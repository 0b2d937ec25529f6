"""Transactions: purchase events rolled up per order id and client."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lower-cased event-name fragments that mark a completed purchase.
PURCHASE_NAME_PARTS = ("checkout_completed", "purchase", "order_complete")

TRANSACTION_COLUMNS = (
    "transaction_id", "client_id", "transaction_time", "revenue", "channel", "device",
)


def name_contains_any(name: Column, parts: Sequence[str]) -> Column:
    lowered = F.lower(name)
    cond = F.lit(False)
    for p in parts:
        cond = cond | lowered.contains(p)
    return F.coalesce(cond, F.lit(False))


def is_purchase(name: Column, parts: Sequence[str] = PURCHASE_NAME_PARTS) -> Column:
    """True for completed-purchase event names; 'checkout_started' and NULL are not."""
    return name_contains_any(name, parts)


def transactions(enriched: DataFrame, purchase_parts: Sequence[str] = PURCHASE_NAME_PARTS) -> DataFrame:
    """One row per (transaction_id, client_id), NULL being a value of its own.

    transaction_time is the earliest event time, revenue the sum of non-NULL
    revenue (re-sent events add again; NULL when all are NULL), channel and
    device the greatest values in binary order. The aggregate is partial on
    the map side, so repeated ids of one client never meet in one task unsummed.
    """
    purchases = enriched.filter(is_purchase(F.col("event_name"), purchase_parts))
    return purchases.groupBy("transaction_id", "client_id").agg(
        F.min("event_ts").alias("transaction_time"),
        F.sum("revenue").alias("revenue"),
        F.max("channel").alias("channel"),
        F.max("device_category").alias("device"),
    )
