"""Whitened embeddings against numpy on one machine."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from clickflow.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def grid(vector, width=6):
    x = [math.floor(256 * float(np.float32(c))) for c in vector]
    return tuple(x + [0] * (width - len(x)))


@pytest.mark.parametrize("weigh", [False, True])
def test_against_numpy(spark, weigh):
    rng = random.Random(4)
    vectors = [[rng.gauss(0, s) for s in (1, 3, 0.2, 2, 0.5, 1.5)] for _ in range(300)]
    vectors += [vectors[0]] * 200 + [[c + 1e-6 for c in vectors[1]], [1.0, -2.0], [1.0, -2.0, 0.0], []]
    bad = [None, [None, 1.0], [math.nan, 0.0], [math.inf]]
    rows = [(i, v, "x") for i, v in enumerate(vectors + bad)] + [(0, vectors[5], None), (None, vectors[6], "y")]
    found = whiten(spark.createDataFrame(rows, SCHEMA), weigh_copies=weigh).collect()

    counts = Counter(grid(v) for _, v, _ in rows if v is not None and v not in bad)
    x = np.array(list(counts))
    w = np.array(list(counts.values())) if weigh else np.ones(len(x), dtype=int)
    n, total = w.sum(), (x * w[:, None]).sum(axis=0)
    centred = x - total / n
    values, directions = np.linalg.eigh((centred * w[:, None]).T @ centred / n)
    assert len(found) == 4 * (len(rows) - len(bad))
    assert Counter(r.vec_id for r in found) == {i: 4 * k for i, k in Counter(i for i, v, _ in rows if v not in bad).items()}
    signs = {}
    for r in found:
        if r.vec_id in (0, None):
            continue
        mine = np.array(grid(vectors[r.vec_id]))
        want = (mine - total / n) @ directions[:, -r.component] / math.sqrt(values[-r.component])
        sign = signs.setdefault(r.component, 1 if want * r.whitened > 0 else -1)
        assert r.whitened == pytest.approx(sign * want, abs=1e-8)
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        assert r.deviation == sum((int(n) * int(a) - int(b)) ** 2 for a, b in zip(mine, total))
        assert r.n == n and r.identity_error < 1e-9


def test_vectors_without_spread(spark):
    for rows in ([], [(1, None, "x")], [(1, [1.0, 2.0], "x")] * 3, [(1, [], "x"), (2, [0.0], "x")]):
        assert whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
    line = whiten(spark.createDataFrame([(i, [float(i), 2.0 * i], "x") for i in range(9)], SCHEMA))
    assert line.count() == 9 and line.where("component > 1").count() == 0


def test_squares_beyond_64_bits(spark):
    rows = [(i, [float(2**30 * i)], "x") for i in range(40)]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    total = sum(range(40))
    assert {r.vec_id: r.deviation for r in found} == {i: (2**38 * (40 * i - total)) ** 2 for i in range(40)}
