"""Causes of missing revenue, lasting shifts of volume, and channel journeys against brute force."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from clickflow.operators import gaps, journeys, levels

NAMES = gaps.ATTRIBUTES
GAP_SCHEMA = ", ".join(f"{n} string" for n in NAMES) + ", missing boolean, extra int"


def brute_gaps(rows):
    all_missing = sum(r[5] for r in rows)
    standing = {}
    for size in range(1, 6):
        for chosen in combinations(range(5), size):
            groups = defaultdict(lambda: [0, 0])
            for r in rows:
                if all(r[i] is not None for i in chosen):
                    group = groups[tuple(r[i] if i in chosen else None for i in range(5))]
                    group[0] += 1
                    group[1] += r[5]
            for key, (n, missing) in groups.items():
                parts = [p for p in standing if all(v is None or v == key[i] for i, v in enumerate(p))]
                usual = all_missing * (n - missing) * 3
                if missing and 100 * missing >= all_missing and missing * (len(rows) - all_missing) >= usual and all_missing < len(rows):
                    if not parts:
                        standing[key] = (n, missing)
    return {(*k, *v) for k, v in standing.items()}


def test_gap_causes(spark):
    rng = random.Random(8)
    rows = []
    for _ in range(3000):
        values = [rng.choice("abcdef") for _ in range(4)] + [rng.choice(["k", "k,l", "", None])]
        often = values[0] == "a" or values[1] == "b" and values[2] == "c" or values[3] == "f" and values[4] == ""
        rows.append((*values, rng.random() < (0.7 if often else 0.05), 1))
    found = gaps.revenue_gap_causes(spark.createDataFrame(rows, GAP_SCHEMA)).collect()
    expected = brute_gaps(rows)
    assert len(expected) > 3 and {tuple(r)[:7] for r in found} == expected and len(found) == len(expected)
    assert all(r.missing_share == r.missing_events / r.events for r in found)


@pytest.mark.parametrize("missing", [[], [True, True], [False, False]])
def test_nothing_stands_out(spark, missing):
    rows = [("a", "b", "c", "d", "e", m, 1) for m in missing]
    assert gaps.revenue_gap_causes(spark.createDataFrame(rows, GAP_SCHEMA)).count() == 0


def brute_levels(values, shortest):
    n = len(values)
    price = math.log(n) * np.mean(np.diff(values) ** 2)

    def divisions(start):
        yield [start]
        for nxt in range(start + shortest, n - shortest + 1):
            for rest in divisions(nxt):
                yield [start, *rest]

    def cost(starts):
        parts = [values[a:b] for a, b in zip(starts, [*starts[1:], n])]
        return round(sum(((p - p.mean()) ** 2).sum() for p in parts) + price * (len(parts) - 1), 6), len(starts), starts

    return min(map(cost, divisions(0)))[2]


def test_level_starts():
    rng = np.random.default_rng(1)
    for n in (1, 5, 6, 14, 20):
        for case in range(20):
            values = rng.integers(0, 3, n) + 4.0 * (np.arange(n) > rng.integers(0, n)) * (case % 3)
            expected = brute_levels(values, 3) if n >= 6 else [0]
            assert levels.level_starts(values, 3) == expected, values
    assert levels.level_starts(np.ones(30)) == [0] and levels.level_starts(np.array([])) == []


def test_volume_shifts(spark):
    rows = [(f"f{i:02}", 100 + i % 2 if i < 12 else 50 + i % 2, 1.0) for i in range(30)]
    schema = "source_file string, total_events long, tx_with_revenue_ratio double"
    found = levels.volume_shifts(spark.createDataFrame(rows, schema).repartition(4)).orderBy("measure", "level_number").collect()
    assert [tuple(r) for r in found] == [
        ("total_events", 1, "f00", "f11", 12, 100.5, None), ("total_events", 2, "f12", "f29", 18, 50.5, 100.5),
        ("tx_with_revenue_ratio", 1, "f00", "f29", 30, 1.0, None),
    ]
    assert levels.volume_shifts(spark.createDataFrame([], schema)).count() == 0


def brute_journeys(events, days=7):
    """Counted steps, with sessions split by gaps over half an hour."""
    clients = defaultdict(list)
    for row, client, ts, name, channel in events:
        if client is not None and ts is not None:
            clients[client].append((ts, row, channel, name == "purchase"))
    steps, visits = Counter(), Counter()
    for rows in clients.values():
        sessions = []
        for ts, _, channel, bought in sorted(rows):
            if not sessions or ts - sessions[-1][3] > timedelta(minutes=30):
                sessions.append([ts, channel, False, ts])
            sessions[-1][2] |= bought
            sessions[-1][3] = ts
        visits.update(s[1] for s in sessions)
        pending, paths = [], []
        for start, channel, bought, _ in sessions:
            pending.append((start, channel))
            if bought:
                near = [c for s, c in pending if s >= start - timedelta(days=days)]
                paths += [([c for s, c in pending if s < start - timedelta(days=days)], False), (near, True)]
                pending = []
        paths.append(([c for _, c in pending], False))
        for path, bought in paths:
            if path:
                steps.update((a, b, None) for a, b in zip([None, *path], path))
                steps[path[-1], None, bought] += 1
    return steps, visits


def test_channel_journeys(spark):
    rng = random.Random(6)
    start = datetime(2025, 9, 1)
    events = [
        (i, rng.choice(["a", "b", "c", None]), rng.choice([start + timedelta(hours=rng.randint(0, 1500))] * 20 + [None]),
         rng.choice(["purchase", "view", "view", None]), rng.choice(["ads", "mail", "direct", "blog"]))
        for i in range(600)
    ]
    table = spark.createDataFrame(events, "row_id long, client_id string, event_ts timestamp, event_name string, channel string")
    steps, visits = brute_journeys(events)
    found = {tuple(r)[:3]: r.steps for r in journeys.channel_steps(journeys.client_visits(table)).collect()}
    assert found == steps

    # Without a channel, all steps into it lead to nothing; solve again for each.
    def chance(removed=None):
        places = [None, *sorted(visits)]
        moves, buys = np.zeros((5, 5)), np.zeros(5)
        for (a, b, bought), n in steps.items():
            share = n / sum(m for (o, *_), m in steps.items() if o == a)
            if b is not None and b != removed:
                moves[places.index(a), places.index(b)] += share
            elif bought:
                buys[places.index(a)] += share
        return np.linalg.solve(np.eye(5) - moves, buys)[0]

    result = {r.channel: r for r in journeys.markov_attribution(table).collect()}
    assert {c: r.visits for c, r in result.items()} == visits
    for channel, row in result.items():
        assert row.removal_effect == pytest.approx(1 - chance(channel) / chance())
    assert sum(r.credit for r in result.values()) == pytest.approx(1)
    quiet = journeys.markov_attribution(table.where("event_name = 'view'")).collect()
    assert quiet and all((r.removal_effect, r.credit, r.purchases) == (0, 0, 0) for r in quiet)
    assert journeys.markov_attribution(table.limit(0)).count() == 0
