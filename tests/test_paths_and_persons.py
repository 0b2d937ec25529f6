"""Session paths and the persons behind ids, against brute-force answers."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from clickflow.operators.identity import identity_stitching
from clickflow.plans import model, quality
from tests import brute_force as ref


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_session_paths(spark, folder):
    raw = [ref.enrich(r.asDict()) for r in spark.read.parquet(f"{folder}/clickstream_raw.parquet").collect()]
    events = [e for e in raw if e["client_id"] is not None and e["event_ts"] is not None]
    seq, sessions = ref.session_seq(events), defaultdict(list)
    for e in sorted(events, key=lambda e: (e["event_ts"], e["row_id"])):
        sessions[e["client_id"], seq[e["row_id"]]].append(e)
    counts = defaultdict(Counter)
    for session in sessions.values():
        path = tuple(e["event_name"].strip().lower() for e in session if e["event_name"] is not None)
        if path:
            counts[max(e["channel"] for e in session)][path] += 1
    want = {}
    for channel, paths in counts.items():
        ranked = sorted(paths.items(), key=lambda p: (-p[1], len(p[0]), p[0]))
        want |= {(channel, i): p for i, p in enumerate(ranked[:10], 1)}
    got = model.session_paths(spark, folder).collect()
    assert {(r.channel, r.path_rank): (tuple(r.path), r.sessions) for r in got} == want
    assert len(got) == len(want)


def persons(rows):
    """Merge the sets of ids row by row."""
    person, first = {}, {}
    for row_id, *ids in sorted(rows):
        ids = [(kind, i) for kind, i in zip(("user", "client"), ids) if i is not None]
        merged = set(ids).union(*(person[i] for i in ids if i in person))
        person |= dict.fromkeys(merged, merged)
        first |= {i: min(first.get(i, row_id), row_id) for i in ids}
    return {
        i: (min(first[m] for m in members), *(sum(m[0] == kind for m in members) for kind in ("user", "client")))
        for i, members in person.items()
    }


def test_persons(spark, folder):
    log = spark.read.parquet(f"{folder}/event_log.parquet").select("row_id", "user_id", "client_id").collect()
    got = quality.identity_stitching(spark, folder).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in got} == persons(log)
    assert len({tuple(r[:2]) for r in got}) == len(got)


def test_long_chains_and_an_id_that_most_rows_share(spark):
    rng = random.Random(5)
    chain = [(i, f"u{i // 2}", f"c{(i + 1) // 2}") for i in range(400)]
    shared = [(1000 + i, "u9999", f"x{i}") for i in range(1500)]
    loose = [(5000 + i, rng.choice([None, f"v{i % 40}"]), rng.choice([None, f"w{i % 37}", "u0"])) for i in range(60)]
    rows = chain + shared + loose
    rng.shuffle(rows)
    schema = "row_id long, user_id string, client_id string"
    got = identity_stitching(spark.createDataFrame(rows, schema)).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in got} == persons(rows)
    assert identity_stitching(spark.createDataFrame([], schema)).count() == 0
