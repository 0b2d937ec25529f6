"""How clients come back, and how they get from a product view to a purchase."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.timestamps import parse_iso_instant
from clickflow.operators.orders import CART_NAMES
from clickflow.operators.profiling import previous_in_order
from clickflow.operators.tables import likely_in, store
from clickflow.operators.transactions import is_purchase

DAY_MICROS = 86_400_000_000


def client_retention(raw: DataFrame, plausible_from: datetime) -> DataFrame:
    """Of the clients first seen in each week, how many have events in each week from then on.

    Returns ``first_week`` (its Monday), ``weeks_later``, ``clients``,
    ``first_week_clients`` and ``retention``, their quotient. Events without a
    client or a readable time, before ``plausible_from`` or later than their
    delivery do not count. Events are first reduced to one row for each client
    and week, so however many a client sends, it weighs no more than its weeks.
    """
    timed = raw.select("client_id", "received_at", parse_iso_instant(F.col("timestamp")).alias("ts"))
    plausible = (F.col("ts") >= F.lit(plausible_from)) & (F.col("ts") <= F.coalesce("received_at", "ts"))
    weeks = timed.select("client_id", F.when(plausible, F.to_date(F.date_trunc("week", "ts"))).alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("client_id"))
    counts = (
        weeks.where("client_id IS NOT NULL AND week IS NOT NULL").withColumn("first_week", first)
        .groupBy("first_week", (F.datediff("week", "first_week") / 7).cast("int").alias("weeks_later"))
        .agg(F.count("*").alias("clients"))
    )
    started = F.max(F.when(F.col("weeks_later") == 0, F.col("clients"))).over(Window.partitionBy("first_week"))
    return counts.withColumn("first_week_clients", started).withColumn("retention", F.col("clients") / F.col("first_week_clients"))


def ordered_funnel(enriched: DataFrame, days: int = 7) -> DataFrame:
    """Per channel of product views: clients that viewed, that then filled the cart, and that then bought.

    All steps lie within ``days`` from the view, and equal times count as in
    order. A view is best followed by the next cart event, and that by the next
    purchase. Both are looked up among the distinct moments of each client, day
    by day, so no task sorts a client's whole history. Clients without a cart
    event are only counted.
    """
    name = F.lower("event_name")
    events = store(enriched.where("client_id IS NOT NULL AND event_ts IS NOT NULL").select(
        "client_id", "channel", F.unix_micros("event_ts").alias("at"), (name == "product_viewed").alias("viewed"),
        name.isin(*CART_NAMES).alias("carted"), is_purchase(F.col("event_name")).alias("bought"),
    ).where("viewed OR carted OR bought"), "funnel")
    with_cart = events.where("carted")
    moments = likely_in(events, with_cart, "client_id").groupBy("client_id", "at").agg(
        F.max("carted").alias("carted"), F.max("bought").alias("bought")
    )
    moments = _next(moments, F.when(F.col("bought"), F.col("at")), "purchase")
    moments = _next(moments, F.when(F.col("carted"), F.struct(F.col("at").alias("cart"), "purchase")), "step")
    limit = F.col("at") + days * DAY_MICROS
    carts = F.coalesce(F.col("step.cart") <= limit, F.lit(False))
    buys = carts & F.coalesce(F.col("step.purchase") <= limit, F.lit(False))
    views = events.where("viewed").select("client_id", "channel", "at").distinct()
    per_client = views.join(moments, ["client_id", "at"], "left").groupBy("channel", "client_id").agg(
        F.max(carts).alias("carts"), F.max(buys).alias("buys")
    )
    return per_client.groupBy("channel").agg(
        F.count("*").alias("view_clients"), F.count_if("carts").alias("cart_clients"), F.count_if("buys").alias("buyer_clients")
    )


def _next(moments: DataFrame, value: Column, name: str) -> DataFrame:
    """Add the value of the client's first moment from each one on that has one."""
    backwards = moments.withColumns({"value": value, "backwards": -F.col("at")})
    found = previous_in_order(backwards, ("client_id",), "backwards", "value", DAY_MICROS)
    return found.withColumn(name, F.coalesce("value", "_prev")).drop("value", "backwards", "_prev")
