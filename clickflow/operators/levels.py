"""Lasting shifts of the level of a measure, such as the volume of deliveries."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 7  # deliveries that make a level


def level_starts(values: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Where the levels begin that fit the values best, each at least ``shortest`` long.

    The cost of a division is the squared distance of the values from the mean
    of their level, plus ``2 ln(n)`` times the noise for every further level;
    the noise is half the mean squared step between neighbours. Of equal costs,
    fewer levels and then earlier starts win.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0][:n]
    centred = values - values.mean()
    sums = np.concatenate([[0.0], np.cumsum(centred)])
    squares = np.concatenate([[0.0], np.cumsum(centred**2)])
    price = np.log(n) * np.mean(np.diff(values) ** 2)
    close = 1e-9 * max(squares[-1], np.finfo(float).tiny)
    # From the end: the best division of the values from i on.
    cost, levels, following = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.full(n + 1, n)
    cost[n] = -price
    for i in range(n - shortest, -1, -1):
        ends = np.append(np.arange(i + shortest, n - shortest + 1), n)
        spread = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        total = spread + price + cost[ends]
        best = np.flatnonzero(total <= total.min() + close)
        chosen = best[np.lexsort((ends[best], levels[ends[best]]))[0]]
        cost[i], levels[i], following[i] = total[chosen], levels[ends[chosen]] + 1, ends[chosen]
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def volume_shifts(deliveries: DataFrame, measures: tuple[str, ...] = ("total_events", "tx_with_revenue_ratio")) -> DataFrame:
    """One row for each measure and level: its files, their number, its mean and that of the level before.

    ``deliveries`` has one row for each delivered file, so a measure's history
    is as long as the number of deliveries, however large these are.
    """
    series = deliveries.select("source_file", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures
    ])).alias("m")).select("source_file", "m.*")

    def divide(history: pd.DataFrame) -> pd.DataFrame:
        history = history.sort_values("source_file", key=lambda names: names.str.encode("utf-8"), ignore_index=True)
        starts = level_starts(history["value"].to_numpy())
        ends = [*starts[1:], len(history)]
        means = [history["value"][a:b].mean() for a, b in zip(starts, ends)]
        return pd.DataFrame({
            "measure": history["measure"][0], "level_number": range(1, len(starts) + 1),
            "first_file": history["source_file"][starts].tolist(), "last_file": history["source_file"][[b - 1 for b in ends]].tolist(),
            "deliveries": np.subtract(ends, starts), "level": means, "previous_level": [None, *means[:-1]],
        })

    schema = (
        "measure string, level_number int, first_file string, last_file string, deliveries long, level double, previous_level double"
    )
    return series.groupBy("measure").applyInPandas(divide, schema)
