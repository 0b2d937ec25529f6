"""Quality grades from an ordinal regression on rated documents.

Grades are ordered: all share one set of weights over hashed words, and each
step between two grades has its own threshold. The model gives the probability
of every grade, from which come the expected grade and the probability of the
best one, by which documents are selected.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from itertools import islice
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WIDTH = 1 << 18
SAMPLE = 10_000  # rated documents that the model is fitted on
STEPS = 300
RATE = 0.3
SPARSITY = 3.0

WORD = re.compile(r"\w+|[^\w\s]{1,3}")
STEM = 5  # letters of a word that count


class Hashes(dict):
    """Feature numbers by name, remembered for frequent names."""

    def __missing__(self, name: str) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[name] = number = crc32(name.encode("utf-8", "surrogatepass")) % WIDTH
        return number


HASHES = Hashes()


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, text: str | None) -> np.ndarray:
        """For each step between grades, the probability that the document is above it."""
        return _sigmoid(self.weights[features(text)].sum() - self.thresholds)


def features(text: str | None) -> np.ndarray:
    """Hashes of the word stems and symbols in the whole text.

    Stems let endings and compounds of a telling word count as that word; a
    stem with two or three different words has one or two features more. Two
    others say that a 20th and a 5th of the words repeat the one before.
    """
    words = WORD.findall((text or "").lower())
    repeats = sum(map(eq, words, islice(words, 1, None)))
    stems = Counter([w[:STEM] for w in set(words)])
    found = [f"repeats 1/{n}" for n in (20, 5) if repeats * n > len(words)]
    for stem, n in stems.items():
        if n > 1:
            found += [f"{stem} {level}" for level in range(2, min(n, 3) + 1)]
    return np.unique(np.array([HASHES[f] for f in (*stems, *found)], dtype=np.int64))


def fit(docs: DataFrame, ratings: DataFrame, sample: int = SAMPLE) -> GradeModel:
    """Fit on at most ``sample`` rated documents, picked by a hash of their id.

    ``ratings`` has ``doc_id`` and ``grade`` (0, 1, ...); rows without either
    are ignored. With fewer than two grades there is nothing to tell apart, and
    the model calls every document as good as the rated ones.
    """
    picked = (
        ratings.where("doc_id IS NOT NULL AND grade IS NOT NULL").select("doc_id", F.col("grade").cast("int"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(sample)
    )
    hashed = F.pandas_udf(lambda texts: pd.Series([features(t).astype("int32") for t in texts]), "array<int>")
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "grade", hashed("text").alias("ids"))
    rows = rows.toPandas().sort_values(["doc_id", "grade"])
    return fit_grades(rows["ids"].tolist(), rows["grade"].to_numpy())


def fit_grades(documents: list[np.ndarray], grades: np.ndarray) -> GradeModel:
    """Cumulative-link regression: P(grade > k) = sigmoid(weights of the words - threshold k).

    Weights start at 0 and are pulled back to it in every step, so that only
    words that tell grades apart keep one, however long a document is.
    """
    levels = int(grades.max()) if len(grades) else 0
    if len(np.unique(grades)) < 2:
        return GradeModel(np.zeros(WIDTH), np.full(max(levels, 1), -10.0))
    ids = np.concatenate(documents).astype(np.int64)
    doc = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    above = grades[:, None] > np.arange(levels)
    shares = np.clip(above.mean(axis=0), 1e-3, 1 - 1e-3)
    thresholds = np.log((1 - shares) / shares)
    weights, squares = np.zeros(WIDTH), np.full(WIDTH, 1e-8)
    threshold_squares = np.full(levels, 1e-8)
    for _ in range(STEPS):
        score = np.bincount(doc, weights[ids], len(documents))
        p = _sigmoid(score[:, None] - thresholds)
        # Probability of the given grade: above all steps below it, and not above its own.
        upper = np.where(np.arange(levels) == grades[:, None], p, 0).sum(axis=1)
        lower = np.where(np.arange(levels) == grades[:, None] - 1, p, 0).sum(axis=1)
        lower[grades == 0] = 1
        likely = np.maximum(lower - upper, 1e-9)
        slope = p * (1 - p) / likely[:, None]
        pull = np.where(np.arange(levels) == grades[:, None] - 1, slope, 0) - np.where(np.arange(levels) == grades[:, None], slope, 0)
        gradient = np.bincount(ids, pull.sum(axis=1)[doc], WIDTH)
        squares += gradient**2
        step = RATE / np.sqrt(squares)
        weights += step * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * SPARSITY, 0)
        threshold_gradient = -pull.sum(axis=0)
        threshold_squares += threshold_gradient**2
        thresholds = np.sort(thresholds + RATE * threshold_gradient / np.sqrt(threshold_squares))
    return GradeModel(weights, thresholds)


def grade(docs: DataFrame, model: GradeModel, least: float = 0.5) -> DataFrame:
    """``doc_id``, ``expected_grade``, ``top_probability`` and ``kept`` of every row.

    A document is kept if it has the best grade with probability ``least`` or
    more. Texts without words, NULL included, get the grade that the thresholds
    alone give. Repeated rows are graded alike.
    """
    scored = docs.select("doc_id", _scores(model)("text").alias("score"))
    return scored.select("doc_id", "score.*", (F.col("score.top_probability") >= least).alias("kept"))


def keep_good(docs: DataFrame, model: GradeModel, least: float = 0.5) -> DataFrame:
    """The documents that have the best grade with probability ``least`` or more, with all columns."""
    return docs.where(_scores(model)("text")["top_probability"] >= least)


def _scores(model: GradeModel):
    def score(texts: pd.Series) -> pd.DataFrame:
        above = np.array([model.above(t) for t in texts]).reshape(len(texts), -1)
        return pd.DataFrame({"expected_grade": above.sum(axis=1), "top_probability": above[:, -1]})

    return F.pandas_udf(score, "expected_grade double, top_probability double")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
