"""Column dependencies against a search through all sets of columns."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations
from clickflow.plans import quality


def brute(rows, columns):
    lines = set(rows)
    held = {}
    for size in range(1, len(columns)):
        for chosen in combinations(sorted(columns), size):
            at = [columns.index(c) for c in chosen]
            groups = defaultdict(list)
            for r in lines:
                key = tuple(r[i] for i in at)
                if None not in key:
                    groups[key].append(r)
            groups = [g for g in groups.values() if len(g) > 1]
            for b, dependent in enumerate(columns):
                if dependent in chosen or any(d == dependent and set(c) < set(chosen) for c, d in held):
                    continue
                counts = [Counter(r[b] for r in g if r[b] is not None) for g in groups]
                counts = [c for c in counts if c.total() > 1]
                judged, exceptions = sum(c.total() for c in counts), sum(c.total() - max(c.values()) for c in counts)
                if judged and 100 * judged >= len(lines) and 20 * exceptions <= judged:
                    held[chosen, dependent] = judged, exceptions
    return held


def check(rules, exceptions, rows, columns):
    found = {(tuple(r.determinants), r.dependent): (r.judged_lines, r.exceptions) for r in rules.collect()}
    assert found == brute(rows, columns)
    broken = Counter((tuple(r[0]), r[1]) for r in exceptions.collect())
    assert broken == {rule: n for rule, (_, n) in found.items() if n}


def test_exports(spark, odd_dir):
    log = spark.read.parquet(f"{odd_dir}/event_log.parquet").drop("row_id")
    rules = quality.column_dependencies(spark, odd_dir)
    found = {(tuple(r.determinants), r.dependent): (r.judged_lines, r.exceptions) for r in rules.collect()}
    assert found == brute([tuple(r) for r in log.collect()], log.columns)
