"""Views on order revenue: by currency, by re-sent lines, by product and by visits before an order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions import payload
from clickflow.functions.keys import null_safe_key, row_digest
from clickflow.functions.numeric import numeric_text_to
from clickflow.functions.timestamps import parse_iso_instant, strip_ws
from clickflow.operators.sessions import session_assign
from clickflow.operators.transactions import is_purchase
from clickflow.sources.tables import RAW_EVENT_COLUMNS

# Lower-cased names of events that put a product in the cart.
CART_NAMES = ("add_to_cart", "add_to_cart_item", "add_to_cart_event")


def _purchase_lines(raw: DataFrame, **more: Column) -> DataFrame:
    """Purchase events with order, client, time, revenue and further columns; only they are parsed."""
    parsed = raw.where(is_purchase(F.col("event_name"))).withColumn("_obj", payload.json_object(F.col("event_data")))
    return parsed.select(
        payload.scalar_text(F.col("_obj"), "transaction_id").alias("transaction_id"), "client_id",
        parse_iso_instant(F.col("timestamp")).alias("event_ts"),
        numeric_text_to(payload.scalar_text(F.col("_obj"), "revenue"), "double").alias("revenue"),
        *[c.alias(name) for name, c in more.items()],
    )


def revenue_by_currency(raw: DataFrame) -> DataFrame:
    """transaction_date, currency, transactions, revenue of purchase events that carry revenue.

    An event counts on the date of its transaction's earliest event. Currency
    codes are compared trimmed and in upper case, and never converted; NULL is
    a code, and a date, of its own.
    """
    code = F.upper(strip_ws(payload.scalar_text(F.col("_obj"), "currency")))
    per_code = _purchase_lines(raw, currency=code).groupBy("transaction_id", "client_id", "currency").agg(
        F.min("event_ts").alias("first_ts"), F.sum("revenue").alias("revenue")
    )
    # A window holds one row for each currency of one transaction.
    transaction_time = F.min("first_ts").over(Window.partitionBy("transaction_id", "client_id"))
    return (
        per_code.withColumn("transaction_date", F.to_date(transaction_time)).where("revenue IS NOT NULL")
        .groupBy("transaction_date", "currency")
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("revenue").alias("revenue"))
    )


def revenue_reconciliation(raw: DataFrame) -> DataFrame:
    """Per transaction date: transactions, their purchase events, and what re-sent lines add to revenue.

    Lines that agree in all seven event columns are one event sent again, so
    they are counted together first and then summed per transaction.
    """
    lines = _purchase_lines(raw, line=row_digest(*RAW_EVENT_COLUMNS)).groupBy(
        "line", "transaction_id", "client_id", "event_ts", "revenue"
    ).agg(F.count(F.lit(1)).alias("n"))
    orders = lines.groupBy("transaction_id", "client_id").agg(
        F.to_date(F.min("event_ts")).alias("transaction_date"),
        F.sum("n").alias("events"), F.sum(F.col("n") - 1).alias("resent"),
        F.sum(F.col("revenue") * F.col("n")).alias("revenue"),
        F.sum(F.col("revenue") * (F.col("n") - 1)).alias("resent_revenue"),
    )
    return orders.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("events").alias("purchase_events"),
        F.sum("resent").alias("resent_events"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum("resent_revenue"), F.lit(0.0)).alias("resent_revenue"),
    )


def product_funnel(enriched: DataFrame) -> DataFrame:
    """Per product: events, clients that met it, had it in the cart and bought it, and order revenue.

    Events are summed per product and client first, so that a product that a
    third of all events name is spread over its clients.
    """
    bought = is_purchase(F.col("event_name"))
    in_cart = F.coalesce(F.lower("event_name").isin(*CART_NAMES), F.lit(False))
    per_client = enriched.where("product_id IS NOT NULL").groupBy("product_id", "client_id").agg(
        F.count(F.lit(1)).alias("events"), F.max(in_cart).alias("in_cart"), F.max(bought).alias("bought"),
        F.sum(F.when(bought, F.col("revenue"))).alias("revenue"),
    )
    known = F.col("client_id").isNotNull()
    return per_client.groupBy("product_id").agg(
        F.sum("events").alias("events"),
        F.count("client_id").alias("clients"),
        F.count_if(known & F.col("in_cart")).alias("cart_clients"),
        F.count_if(known & F.col("bought")).alias("buyer_clients"),
        F.sum("revenue").alias("order_revenue"),
    )


def client_visits(enriched: DataFrame) -> DataFrame:
    """The timed sessions of known clients: start, channel of the first event, and whether they hold a purchase."""
    timed = enriched.where("client_id IS NOT NULL AND event_ts IS NOT NULL").select(
        "row_id", "client_id", "event_ts", "channel", is_purchase(F.col("event_name")).alias("buys")
    )
    return session_assign(timed, keep=("event_ts", "channel", "buys")).groupBy("client_id", "session_seq").agg(
        F.min("event_ts").alias("start"), F.min_by("channel", F.struct("event_ts", "row_id")).alias("channel"),
        F.max("buys").alias("converts"),
    )


def linear_attribution(transactions: DataFrame, enriched: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Per channel: touches, and the transactions and revenue that they earn in equal shares.

    The touches of a transaction are its client's visits that start in the
    ``lookback_days`` before it. A visit has the channel of its first event. A
    transaction without touches counts for channel NULL. Visits are looked up
    by client and day, and a client has at most 48 visits a day, so no
    transaction meets more than those of its eight days.
    """
    visits = client_visits(enriched).select("client_id", F.to_date("start").alias("day"), "start", "channel")
    since = F.col("transaction_time") - F.lit(timedelta(days=lookback_days))
    orders = transactions.select(
        null_safe_key(F.col("transaction_id")).alias("order"), "client_id", "revenue", "transaction_time",
        since.alias("since"), F.explode_outer(F.sequence(F.to_date(since), F.to_date("transaction_time"))).alias("day"),
    ).alias("o")
    touched = orders.join(
        visits.alias("v"),
        (F.col("o.client_id") == F.col("v.client_id")) & (F.col("o.day") == F.col("v.day"))
        & F.col("start").between(F.col("since"), F.col("transaction_time")), "left",
    )
    per_channel = touched.groupBy("order", "o.client_id", "revenue", "channel").agg(F.count("start").alias("touches"))
    # A window holds one row for each channel of one transaction.
    n = F.sum("touches").over(Window.partitionBy("order", "client_id"))
    share = F.when(F.col("n") == 0, 1.0).otherwise(F.col("touches") / F.col("n"))
    return (
        per_channel.withColumn("n", n).where("touches > 0 OR n = 0").withColumn("share", share)
        .groupBy("channel").agg(
            F.sum("touches").alias("touches"), F.sum("share").alias("transactions"),
            F.coalesce(F.sum(F.col("share") * F.col("revenue")), F.lit(0.0)).alias("revenue"),
        )
    )
