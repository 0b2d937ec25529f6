"""Jobs over raw tracking lines: enrichment, sessions, transactions, attribution, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import attribution as attribution_ops
from clickflow.operators import (
    enrich, gaps, journeys, orders, paths, profiling, quantiles, restatements, retention, revenue,
    sessions as session_ops,
)
from clickflow.operators.tables import store
from clickflow.operators.transactions import transactions as transactions_op
from clickflow.plans.common import (
    PLAUSIBLE_FROM,
    SPAN_END_DAY,
    SPAN_FIRST_DAY,
    all_transactions,
    enriched_events,
    session_input,
)
from clickflow.session import folder_tag, prepare_session, shared_work_dir
from clickflow.sources.tables import RAW_EVENT_COLUMNS, read_clickstream


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_clickstream(spark, data_dir)


def event_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw line's time text as a UTC instant."""
    return enrich.event_timestamp(_raw(spark, data_dir))


def event_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order id, revenue and product id of each raw line's JSON payload."""
    return enrich.event_payload(_raw(spark, data_dir))


def utm_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The utm_source piece and value of each page URL."""
    return enrich.utm_source(_raw(spark, data_dir))


def marketing_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The marketing channel of each raw line."""
    return enrich.marketing_channel(_raw(spark, data_dir))


def device_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The device class of each raw line."""
    return enrich.device_category(_raw(spark, data_dir))


def events_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line with time, payload fields, UTM source, channel and device."""
    return enriched_events(spark, data_dir)


def session_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw line's session number within its client."""
    return session_ops.session_assign(session_input(spark, data_dir, ("row_id", "client_id", "event_ts")))


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per session."""
    return session_ops.sessions(session_input(spark, data_dir, session_ops.SESSION_INPUT))


def channel_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, cart sessions and purchase sessions per channel and day, with conversion rates."""
    cols = ("row_id", "client_id", "event_ts", "event_name", "channel")
    return session_ops.channel_conversion_funnel(session_input(spark, data_dir, cols))


def session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent sequences of event kinds within sessions, per channel."""
    return paths.session_paths(session_input(spark, data_dir, ("row_id", "client_id", "event_ts", "event_name", "channel")))


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase events rolled up per order id and client."""
    return all_transactions(spark, data_dir)


ATTRIBUTION_INPUT = ("row_id", "client_id", "event_ts", "event_name", "transaction_id", "revenue", "channel", "device_category")


def attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with its 7-day first-click and last-click channels.

    The raw lines are parsed once: the enriched columns the lookups need and
    the transactions are stored in the shared checkpoint folder, and the
    searches read those instead of re-parsing the raw text for each branch.
    """
    en = store(enriched_events(spark, data_dir).select(*ATTRIBUTION_INPUT), "events")
    tx = store(transactions_op(en), "transactions")
    return attribution_ops.attribute(tx, en)


def clickstream_model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land raw lines, then build and store enriched events, sessions, transactions and attribution.

    Each stage reads the table the previous stage wrote, which cuts the lineage
    and keeps any stage from recomputing the JSON and URL parsing. Tables go to
    ``<checkpoint dir>/clickstream_model/``. Returns the attribution table.
    """
    prepare_session(spark)
    base = shared_work_dir(spark, f"clickstream_model/{folder_tag(data_dir)}")
    raw = read_clickstream(spark, data_dir)
    landed = raw.select(
        F.col("row_id").cast("long").alias("row_id"),
        *[F.col(c).cast("string").alias(c) for c in RAW_EVENT_COLUMNS],
    )
    landed.write.mode("overwrite").parquet(f"{base}/landed")
    en = enrich.events_enriched(spark.read.parquet(f"{base}/landed"))
    en.write.mode("overwrite").parquet(f"{base}/events_enriched")
    stored = spark.read.parquet(f"{base}/events_enriched")
    session_ops.sessions(stored).write.mode("overwrite").parquet(f"{base}/sessions")
    transactions_op(stored).write.mode("overwrite").parquet(f"{base}/transactions")
    tx = spark.read.parquet(f"{base}/transactions")
    attribution_ops.attribute(tx, stored).write.mode("overwrite").parquet(f"{base}/attribution")
    return spark.read.parquet(f"{base}/attribution")


def revenue_by_attributed_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and revenue credited per channel under first- and last-click models."""
    return revenue.revenue_by_attributed_channel(attribution(spark, data_dir))


def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and revenue shared out evenly among the channels of the visits before them."""
    events = session_input(spark, data_dir, ATTRIBUTION_INPUT)
    return orders.linear_attribution(transactions_op(events), events)


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's credit for purchases: what would be lost without it."""
    columns = ("row_id", "client_id", "event_ts", "event_name", "channel")
    return journeys.markov_attribution(session_input(spark, data_dir, columns))


def revenue_gap_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What purchase events without revenue have in common."""
    return gaps.revenue_gap_causes(gaps.purchase_attributes(_raw(spark, data_dir)))


def client_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each week's new clients come back in every later week."""
    return retention.client_retention(_raw(spark, data_dir), PLAUSIBLE_FROM)


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: clients that viewed a product, then filled the cart, then bought, within a week."""
    return retention.ordered_funnel(enriched_events(spark, data_dir))


def revenue_quantile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue quantiles per channel and month, answered from stored daily summaries."""
    path = shared_work_dir(spark, f"revenue_summaries/{folder_tag(data_dir)}")
    quantiles.store_daily_revenues(all_transactions(spark, data_dir), path)
    return quantiles.revenue_quantiles(spark, path).withColumnRenamed("period", "month").select(
        "channel", "month", "transactions", *quantiles.SHARES
    )


def revenue_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's transaction revenue by currency code."""
    return orders.revenue_by_currency(_raw(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's transactions against their purchase lines, re-sent ones told apart."""
    return orders.revenue_reconciliation(_raw(spark, data_dir))


def revenue_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions without revenue, with the amounts that their payloads hold elsewhere."""
    return restatements.revenue_recovery(_raw(spark, data_dir))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each delivery changed the reported transactions and revenue of the dates it touched."""
    return restatements.revenue_restatements(_raw(spark, data_dir))


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients that met, carted and bought each product, and the order revenue."""
    return orders.product_funnel(enriched_events(spark, data_dir))


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON keys and value types of each event name's payload, and since when they come."""
    return profiling.payload_key_profile(_raw(spark, data_dir))


def daily_active_clients_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and approximate distinct clients per day of the tracked period."""
    return profiling.daily_active_clients(enriched_events(spark, data_dir), SPAN_FIRST_DAY, SPAN_END_DAY)


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines delivered more than once."""
    return profiling.duplicate_events(_raw(spark, data_dir))


def delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: lines, re-sent lines, late, future and unreadable times."""
    return profiling.delivery_profile(_raw(spark, data_dir))


def timestamp_order_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events out of the plausible range or running backwards within a client's delivery."""
    return profiling.timestamp_order_issues(_raw(spark, data_dir), PLAUSIBLE_FROM)


def timezone_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable event times counted by the zone form of their text."""
    return profiling.timezone_offsets(_raw(spark, data_dir))
