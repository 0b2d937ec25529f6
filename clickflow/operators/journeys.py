"""Data-driven attribution: what purchases would be lost without a channel, judged by how clients move between channels."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.operators.orders import client_visits
from clickflow.operators.tables import store

RESULT = "channel string, visits long, removal_effect double, credit double, purchases double"


def channel_steps(visits: DataFrame, lookback_days: int = 7) -> DataFrame:
    """How often clients step from one channel to the next, or to the end of a journey.

    A visit with a purchase ends a journey, which takes in the client's visits
    since the purchase before that start at most ``lookback_days`` earlier. The
    visits left over between two purchases, or after the last one, are a
    journey without a purchase. Returns ``origin`` (NULL at the start of a
    journey), ``target`` (NULL at its end), ``bought`` (at an end only) and
    ``steps``. A client has at most 48 visits a day, so a window over them is
    bounded by the time that the table covers.
    """
    by_start = Window.partitionBy("client_id").orderBy("start", "session_seq")
    ahead = by_start.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    behind = by_start.rowsBetween(Window.unboundedPreceding, -1)
    placed = visits.select(
        "client_id", "session_seq", "start", "channel",
        F.first(F.when(F.col("converts"), F.col("start")), ignorenulls=True).over(ahead).alias("purchase"),
        F.coalesce(F.count_if("converts").over(behind), F.lit(0)).alias("earlier"),
    )
    bought = F.coalesce(F.col("start") >= F.col("purchase") - F.lit(timedelta(days=lookback_days)), F.lit(False))
    journey = F.struct("earlier", "bought")
    steps = placed.withColumn("bought", bought).select(
        "channel", "bought",
        F.when(F.lag(journey).over(by_start) == journey, F.lag("channel").over(by_start)).alias("origin"),
        F.coalesce(F.lead(journey).over(by_start) != journey, F.lit(True)).alias("ends"),
    )
    nothing = F.lit(None)
    arrives = F.struct("origin", F.col("channel").alias("target"), nothing.cast("boolean").alias("bought"))
    leaves = F.struct(F.col("channel").alias("origin"), nothing.cast("string").alias("target"), "bought")
    return (
        steps.select(F.explode(F.when(F.col("ends"), F.array(arrives, leaves)).otherwise(F.array(arrives))).alias("step"))
        .groupBy("step.origin", "step.target", "step.bought").agg(F.count("*").alias("steps"))
    )


def removal_effects(channels: list[str], steps: list[tuple[str | None, str | None, bool | None, int]]) -> np.ndarray:
    """For each channel, the share of purchases that is lost if every step into it led to nothing.

    Clients move at random by the shares of the steps. Without channel c, the
    purchases of those who ever reach c are lost: the chance to reach it, times
    the chance to buy from there. Both follow from the expected number of
    visits to each channel.
    """
    place = {c: i + 1 for i, c in enumerate(channels)} | {None: 0}
    moves = np.zeros((len(place), len(place)))
    buys = np.zeros(len(place))
    for origin, target, bought, n in steps:
        if target is not None:
            moves[place[origin], place[target]] += n
        elif bought:
            buys[place[origin]] += n
    leaving = np.zeros(len(place))
    np.add.at(leaving, [place[origin] for origin, *_ in steps], [n for *_, n in steps])
    expected = np.linalg.inv(np.eye(len(place)) - moves / leaving[:, None])
    chance = expected @ (buys / leaving)
    if not chance[0]:
        return np.zeros(len(channels))
    reached = expected[0] / np.diag(expected)
    return np.clip(reached * chance / chance[0], 0, 1)[1:]


def markov_attribution(enriched: DataFrame, lookback_days: int = 7) -> DataFrame:
    """``channel``, ``visits``, ``removal_effect``, ``credit`` and ``purchases`` of every channel.

    The events are reduced to counted steps between channels by Spark; only
    these reach the driver, whose work grows with the number of channels and
    not with the events. Credits are the channels' shares of all removal
    effects, and purchases divides the visits with a purchase by them. Without
    purchases all three are 0; without visits there are no rows.
    """
    visits = store(client_visits(enriched), "visits")
    totals = visits.groupBy("channel").agg(F.count("*").alias("visits"), F.count_if("converts").alias("converting")).orderBy("channel").collect()
    spark = enriched.sparkSession
    if not totals:
        return spark.createDataFrame([], RESULT)
    effects = removal_effects([t.channel for t in totals], [tuple(s) for s in channel_steps(visits, lookback_days).collect()])
    credits = effects / max(effects.sum(), np.finfo(float).tiny)
    bought = sum(t.converting for t in totals)
    rows = [(t.channel, t.visits, float(e), float(c), float(c * bought)) for t, e, c in zip(totals, effects, credits)]
    return spark.createDataFrame(rows, RESULT)
