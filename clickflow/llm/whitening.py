"""Embedding whitening: principal components with unit variance, each distinct vector counted once.

Vectors are put on a fixed grid first, so that sums are exact and vectors that
differ by less than the grid are one. Copies would pull the components towards
themselves; they are grouped, and each group counts once or, if asked, as often
as it occurs. Every distinct vector is projected once and joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.operators.tables import lookup_every, store

GRID = 256  # steps between two whole numbers
FLAT = 1e-12  # components with less than this share of the variance have no direction of their own


def whiten(vectors: DataFrame, components: int = 4, grid: int = GRID, weigh_copies: bool = False) -> DataFrame:
    """Whitened coordinates of every usable row, one row for each component.

    ``vectors`` has ``vec_id`` and ``embedding``. Rows whose embedding is NULL
    or holds NULL, NaN or infinity have no result; an embedding shorter than
    the longest counts as ending in zeros. Returns ``vec_id``, ``component``
    (from 1, by falling variance), ``whitened``, ``explained`` (the component's
    share of all variance), ``n`` (distinct vectors, or rows if copies are
    weighed), ``deviation`` (squared distance from the mean times n squared,
    exact, in grid steps) and ``identity_error``: how far the whitened vectors'
    covariance is from the identity. Components without variance are left out,
    so equal vectors give no rows. Repeated ids keep all their rows.
    """
    rows = store(_on_grid(vectors.select("vec_id", "embedding"), grid), "vectors")
    weight = F.count("*") if weigh_copies else F.lit(1)
    digest = F.unhex(F.sha2("x", 256)).alias("digest")
    distinct = store(rows.groupBy("x").agg(weight.cast("long").alias("weight")).select("x", digest, "weight"), "distinct")

    width, n = distinct.agg(F.max(F.octet_length("x")), F.sum("weight")).first()
    if not width:
        return _nothing(rows)
    width //= 8
    sums = _sum_by_row(distinct, width, lambda x, w: (x * w[:, None]).sum(axis=0)[None, :], "long")[0]
    mean = sums / n

    def scatter(x: np.ndarray, w: np.ndarray) -> np.ndarray:
        centred = x - mean
        return (centred * w[:, None]).T @ centred

    covariance = _sum_by_row(distinct, width, scatter, "double") / n
    variances, directions = np.linalg.eigh(covariance)
    top = [i for i in np.argsort(-variances, kind="stable")[:components] if variances[i] > FLAT * variances.sum()]
    if not top:
        return _nothing(rows)
    scaled = directions[:, top] / np.sqrt(variances[top])

    def project(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x = _matrix(frame["x"], width)
            # Squares that may not fit 64 bits are added up in Python's whole numbers.
            small = width * (2.0 * n * np.abs(x).max(initial=0)) ** 2 < 2**63
            away = x * n - sums if small else x.astype(object) * n - sums.astype(object)
            yield frame[["digest", "weight"]].assign(
                coordinates=list((x - mean) @ scaled), deviation=[str(d) for d in (away * away).sum(axis=1)]
            )

    schema = "digest binary, weight long, coordinates array<double>, deviation string"
    projected = store(distinct.mapInPandas(project, schema), "whitened")
    joined = lookup_every(rows.select("vec_id", digest), projected.drop("weight"), "digest", "vec_id")
    shares = F.array(*[F.lit(float(v)) for v in variances[top] / variances.sum()])
    return joined.select("vec_id", "deviation", F.posexplode("coordinates").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "whitened", F.get(shares, F.col("place")).alias("explained"),
        F.lit(n).cast("long").alias("n"), F.col("deviation").cast("decimal(38,0)").alias("deviation"),
        F.lit(_identity_error(projected, len(top), n)).alias("identity_error"),
    )


def _nothing(rows: DataFrame) -> DataFrame:
    schema = "vec_id {}, component int, whitened double, explained double, n long, deviation decimal(38,0), identity_error double"
    return rows.sparkSession.createDataFrame([], schema.format(rows.schema["vec_id"].dataType.simpleString()))


def _on_grid(vectors: DataFrame, grid: int) -> DataFrame:
    """``vec_id`` and ``x``, the embedding's grid steps as 8-byte whole numbers, of the usable rows."""
    entry = F.col("embedding")
    usable = entry.isNotNull() & F.forall(entry, lambda e: F.coalesce(F.abs(e.cast("double")) < float("inf"), F.lit(False)))

    def pack(embeddings: pd.Series) -> pd.Series:
        return embeddings.map(lambda e: np.trim_zeros(np.floor(np.asarray(e, dtype=np.float64) * grid), "b").astype("<i8").tobytes())

    return vectors.where(usable).select("vec_id", F.pandas_udf(pack, "binary")("embedding").alias("x"))


def _matrix(packed: pd.Series, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(x.ljust(8 * width, b"\0") for x in packed), dtype="<i8").reshape(-1, width)


def _sum_by_row(distinct: DataFrame, width: int, part, kind: str) -> np.ndarray:
    """Add up the matrices that ``part`` makes of each batch of vectors and their weights.

    A task sends one matrix, and the sums are taken row by row, so neither
    grows with the number of vectors.
    """
    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for frame in frames:
            new = part(_matrix(frame["x"], width), frame["weight"].to_numpy())
            total = new if total is None else total + new
        if total is not None:
            yield pd.DataFrame({"row": range(len(total)), "cells": list(total)})

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": frame["row"][:1], "cells": [np.sum(frame["cells"].tolist(), axis=0)]})

    schema = f"row int, cells array<{kind}>"
    rows = distinct.select("x", "weight").mapInPandas(partial, schema).groupBy("row").applyInPandas(add, schema)
    return np.array([row.cells for row in sorted(rows.collect())])


def _identity_error(projected: DataFrame, components: int, n: int) -> float:
    """The largest difference of the whitened vectors' covariance from the identity, measured on the vectors."""
    coordinate = [F.get("coordinates", F.lit(i)) for i in range(components)]
    means = projected.agg(*[(F.sum(c * F.col("weight")) / n).alias(f"m{i}") for i, c in enumerate(coordinate)]).first()
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    found = projected.agg(*[
        (F.sum(F.col("weight") * (coordinate[i] - means[i]) * (coordinate[j] - means[j])) / n).alias(f"c{i}_{j}")
        for i, j in pairs
    ]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))
