"""Where revenue goes missing: combinations of attributes whose purchase events lack it far more often than usual."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions import classify, payload
from clickflow.functions.keys import null_safe_key
from clickflow.functions.numeric import numeric_text_to
from clickflow.functions.timestamps import parse_iso_instant
from clickflow.operators.tables import store
from clickflow.operators.transactions import is_purchase

ATTRIBUTES = ("channel", "device", "hour_of_day", "source_file", "payload_keys")


def purchase_attributes(raw: DataFrame) -> DataFrame:
    """The attributes of every purchase event, and ``missing``: whether it has no readable revenue.

    Hours are those of the event's UTC time, ``unknown`` without one.
    ``payload_keys`` are the payload's distinct top-level keys in order, or
    ``invalid`` if it is no JSON object.
    """
    parsed = raw.where(is_purchase(F.col("event_name"))).withColumn("obj", payload.json_object(F.col("event_data")))
    utm = classify.utm_source_value(classify.utm_source_param(F.col("page_url")))
    keys = F.array_join(F.array_sort(F.array_distinct(F.json_object_keys("event_data"))), ",")
    revenue = numeric_text_to(payload.scalar_text(F.col("obj"), "revenue"), "double")
    return parsed.select(
        classify.marketing_channel(utm, F.col("referrer")).alias("channel"),
        classify.device_category(F.col("user_agent")).alias("device"),
        F.coalesce(F.hour(parse_iso_instant(F.col("timestamp"))).cast("string"), F.lit("unknown")).alias("hour_of_day"),
        "source_file",
        F.when(F.col("obj").isNull(), "invalid").otherwise(keys).alias("payload_keys"),
        revenue.isNull().alias("missing"),
    )


def revenue_gap_causes(events: DataFrame, attributes: tuple[str, ...] = ATTRIBUTES, percent: int = 1, times: int = 3) -> DataFrame:
    """The shortest combinations of attribute values that stand out by their events without revenue.

    A combination stands out if it covers ``percent`` of all events without
    revenue and has ``times`` the usual ratio of events without to events with
    revenue. Longer combinations than one that stands out are not given. NULL
    stands for an attribute that is not part of a combination; a value that is
    NULL is never part of one. Nothing stands out if all events lack revenue,
    or none.

    Events are first counted for each set of values. A combination covers no
    more than each of its values does, so only values that cover enough by
    themselves are combined: at most 100 / ``percent`` for each attribute, and
    as many combinations of each choice of attributes.
    """
    counts = store(events.groupBy(*attributes).agg(
        F.count("*").alias("events"), F.count_if("missing").alias("missing_events")
    ), "gaps")
    all_events, all_missing = counts.agg(F.sum("events"), F.sum("missing_events")).first()
    ratio_known = bool(all_missing) and all_missing < all_events
    enough = F.col("missing_events") * 100 >= (all_missing or 0) * percent

    pairs = F.explode(F.array(*[F.struct(F.lit(a).alias("name"), F.col(a).alias("value")) for a in attributes])).alias("pair")
    values = (
        counts.select(pairs, "missing_events").groupBy("pair").agg(F.sum("missing_events").alias("missing_events"))
        .where(enough & (F.col("missing_events") > 0) & F.lit(ratio_known)).select("pair.*").collect()
    )
    frequent = {a: [v.value for v in values if v.name == a and v.value is not None] for a in attributes}
    known = counts.select(*[F.when(F.col(a).isin(frequent[a]), F.col(a)).alias(a) for a in attributes], "events", "missing_events")

    sums = [F.sum(c).alias(c) for c in ("events", "missing_events")]
    cube = known.groupBy(*attributes).agg(*sums).cube(*attributes).agg(*sums, *[F.grouping(a).alias(f"without_{a}") for a in attributes])
    named = F.lit(True)
    for a in attributes:
        named &= (F.col(f"without_{a}") == 1) | F.col(a).isNotNull()
    wide = [F.col(c).cast("decimal(19,0)") for c in ("missing_events", "events")]
    usual_with, usual_without = F.lit((all_events or 0) - (all_missing or 0)), F.lit(times * (all_missing or 0))
    stands_out = (F.col("missing_events") > 0) & enough & (wide[0] * usual_with >= (wide[1] - wide[0]) * usual_without)
    some = F.coalesce(*attributes).isNotNull()
    found = store(
        cube.where(named & some & stands_out).select(*attributes, "events", "missing_events", _combination(attributes).alias("combination")),
        "gaps",
    )
    parts = found.select("combination", F.explode(_parts(len(attributes))).alias("part")).where("part != combination")
    longer = parts.join(found.select(F.col("combination").alias("part")), "part").select("combination").distinct()
    return found.join(longer, "combination", "left_anti").select(
        *attributes, "events", "missing_events", (F.col("missing_events") / F.col("events")).alias("missing_share")
    )


def _combination(attributes: tuple[str, ...]) -> Column:
    return F.array(*[null_safe_key(F.col(a)) for a in attributes])


def _parts(length: int) -> Column:
    """Every choice of the combination's values, the others left out."""
    return F.array(*[
        F.array(*[F.get("combination", F.lit(i)) if choice >> i & 1 else F.lit("n") for i in range(length)])
        for choice in range(1, 2**length)
    ])
