"""Revenue that later information changes: amounts found elsewhere, and days restated by later deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions import payload
from clickflow.functions.numeric import numeric_text_to
from clickflow.functions.timestamps import parse_iso_instant
from clickflow.operators.tables import lookup
from clickflow.operators.transactions import is_purchase

# Payload keys that may hold an order's amount when ``revenue`` does not, best first.
AMOUNT_KEYS = ("total", "value", "amount")


def _number(obj: Column, key: str) -> Column:
    return numeric_text_to(payload.scalar_text(obj, key), "double")


def items_amount(obj: Column) -> Column:
    """Sum of ``qty * price`` over the entries of the list ``items``; NULL unless each entry has both."""
    items = F.try_variant_get(obj, "$.items", "array<variant>")
    prices = F.transform(items, lambda item: _number(item, "qty") * _number(item, "price"))
    # A NULL price makes the sum NULL, as an order with an unreadable entry has no known amount.
    return F.when(F.size(prices) > 0, F.aggregate(prices, F.lit(0.0), lambda total, price: total + price))


def revenue_recovery(raw: DataFrame) -> DataFrame:
    """Transactions without revenue, with what their purchase events say elsewhere.

    An event's amount is the first number under AMOUNT_KEYS, else the sum over
    its items. Re-sent events add again, as they do to revenue. One aggregate
    finds the transactions and their amounts, so no event is joined back.
    """
    parsed = raw.where(is_purchase(F.col("event_name"))).select(
        "client_id", parse_iso_instant(F.col("timestamp")).alias("event_ts"),
        payload.json_object(F.col("event_data")).alias("obj"),
    )
    sources = {key: _number(F.col("obj"), key) for key in AMOUNT_KEYS} | {"items": items_amount(F.col("obj"))}
    found = F.coalesce(*[
        F.when(amount.isNotNull(), F.struct(F.lit(place).alias("place"), amount.alias("amount")))
        for place, amount in enumerate(sources.values())
    ])
    events = parsed.select(
        payload.scalar_text(F.col("obj"), "transaction_id").alias("transaction_id"), "client_id", "event_ts",
        _number(F.col("obj"), "revenue").alias("revenue"), found.alias("found"),
    )
    used = [F.when(F.max(F.col("found.place") == place), F.lit(key)) for place, key in enumerate(sources)]
    return (
        events.groupBy("transaction_id", "client_id").agg(
            F.min("event_ts").alias("transaction_time"),
            F.count(F.lit(1)).alias("purchase_events"),
            F.count("found.amount").alias("recovered_events"),
            F.sum("found.amount").alias("recovered_revenue"),
            F.array_compact(F.array(*used)).alias("recovered_from"),
            F.count("revenue").alias("priced"),
        ).where("priced = 0").drop("priced")
    )


def revenue_restatements(raw: DataFrame) -> DataFrame:
    """What each delivery changed: transactions and revenue of every date that it touched, before and after.

    Deliveries count in the order in which their first line came. A delivery
    touches the dates of all transactions that it brings purchase events for; a
    late event may move a transaction to an earlier date, which touches both.

    Purchase events are summed per transaction and delivery first. Each sum is
    turned into what it changes about the dates, and these changes are added up
    along the deliveries, so no state is computed again from all earlier lines.
    Windows hold at most one row for each delivery.
    """
    first_seen = raw.groupBy("source_file").agg(F.min("received_at").alias("landed"))
    purchases = raw.where(is_purchase(F.col("event_name"))).select(
        "source_file", "client_id", parse_iso_instant(F.col("timestamp")).alias("event_ts"),
        payload.json_object(F.col("event_data")).alias("obj"),
    )
    sums = purchases.select(
        "source_file", payload.scalar_text(F.col("obj"), "transaction_id").alias("transaction_id"), "client_id",
        "event_ts", _number(F.col("obj"), "revenue").alias("revenue"),
    ).groupBy("transaction_id", "client_id", "source_file").agg(
        F.min("event_ts").alias("first_ts"), F.sum("revenue").alias("revenue")
    )
    ordered = lookup(sums, first_seen, "source_file", "transaction_id")

    deliveries = Window.partitionBy("transaction_id", "client_id").orderBy("landed", "source_file")
    so_far = deliveries.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = deliveries.rowsBetween(Window.unboundedPreceding, -1)
    states = ordered.select(
        "source_file", "landed", "revenue",
        (F.row_number().over(deliveries) == 1).alias("new"),
        F.to_date(F.min("first_ts").over(so_far)).alias("date"), F.sum("revenue").over(so_far).alias("total"),
        F.to_date(F.min("first_ts").over(earlier)).alias("old_date"), F.sum("revenue").over(earlier).alias("old_total"),
    )

    def change(date: Column, transactions: Column | int, priced: Column, revenue: Column) -> Column:
        return F.struct(
            date.alias("transaction_date"), F.lit(transactions).alias("n"), priced.cast("int").alias("priced"),
            F.coalesce(revenue, F.lit(0.0)).alias("revenue"),
        )

    total, old_total = F.col("total"), F.col("old_total")
    arrives = change(F.col("date"), 1, total.isNotNull(), total)
    leaves = change(F.col("old_date"), -1, -old_total.isNotNull().cast("int"), -old_total)
    grows = change(F.col("date"), 0, total.isNotNull().cast("int") - old_total.isNotNull().cast("int"), F.col("revenue"))
    changes = (
        F.when(F.col("new"), F.array(arrives))
        .when(F.col("date").eqNullSafe(F.col("old_date")), F.array(grows))
        .otherwise(F.array(arrives, leaves))
    )
    touched = states.select("source_file", "landed", F.explode(changes).alias("change")).groupBy(
        "source_file", "landed", "change.transaction_date"
    ).agg(F.sum("change.n").alias("n"), F.sum("change.priced").alias("priced"), F.sum("change.revenue").alias("revenue"))

    dates = Window.partitionBy("transaction_date").orderBy("landed", "source_file")
    after = dates.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Without priced transactions the revenue is 0, whatever rounding has left of the sum.
    states_by_date = touched.select(
        "source_file", "transaction_date", "landed", F.sum("n").over(after).alias("transactions"),
        F.when(F.sum("priced").over(after) > 0, F.sum("revenue").over(after)).otherwise(0.0).alias("revenue"),
    )
    return states_by_date.select(
        "source_file", "transaction_date", "transactions", "revenue",
        F.lag("transactions", 1, 0).over(dates).alias("previous_transactions"),
        F.lag("revenue", 1, 0.0).over(dates).alias("previous_revenue"),
    )
