"""Enrichment, transactions, sessions and attribution against brute-force answers."""

from __future__ import annotations

import math

import pytest

from clickflow.plans import model
from tests import brute_force as ref


def _raw_rows(spark, folder):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/clickstream_raw.parquet").collect()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def expected(spark, folder):
    enriched = [ref.enrich(r) for r in _raw_rows(spark, folder)]
    tx = ref.transactions(enriched)
    return {"enriched": enriched, "tx": tx}


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def test_events_enriched_matches_row_by_row(spark, folder, expected):
    got = {r["row_id"]: r.asDict() for r in model.events_enriched(spark, folder).collect()}
    assert len(got) == len(expected["enriched"])
    mismatches = []
    for e in expected["enriched"]:
        g = got[e["row_id"]]
        for k, v in e.items():
            if not _same(g[k], v):
                mismatches.append((e["row_id"], k, g[k], v))
    assert not mismatches[:20]


def test_transactions_match(spark, folder, expected):
    got = {(r.transaction_id, r.client_id): r.asDict() for r in model.transactions(spark, folder).collect()}
    assert set(got) == set(expected["tx"])
    for key, e in expected["tx"].items():
        g = got[key]
        assert g["transaction_time"] == e["transaction_time"], key
        assert _same(g["revenue"], e["revenue"]) or (g["revenue"] is None and e["revenue"] is None), key
        assert (g["channel"], g["device"]) == (e["channel"], e["device"]), key


def test_session_assign_matches(spark, folder, expected):
    want = ref.session_seq(expected["enriched"])
    got = {r.row_id: r.session_seq for r in model.session_assign(spark, folder).collect()}
    assert got == want


def test_sessions_match(spark, folder, expected):
    seq, members = ref.session_seq(expected["enriched"]), {}
    for e in expected["enriched"]:
        members.setdefault((e["client_id"], seq[e["row_id"]]), []).append(e)
    want = set()
    for (client, n), events in members.items():
        times = [e["event_ts"] for e in events if e["event_ts"]]
        start, end = (min(times), max(times)) if times else (None, None)
        seconds = int((end.replace(microsecond=0) - start.replace(microsecond=0)).total_seconds()) if times else None
        pages = {e["page_url"] for e in events} - {None}
        want.add((f"{client or ''}_{n}", client, n, start, end, len(events), len(pages),
                  max(e["channel"] for e in events), max(e["device_category"] for e in events), seconds))
    rows = model.sessions(spark, folder).collect()
    assert len(rows) == len(want)
    assert set(map(tuple, rows)) == want


def test_attribution_matches(spark, folder, expected):
    want = ref.attribution(expected["enriched"], expected["tx"])
    got = {
        (r.transaction_id, r.client_id): (r.first_click_channel, r.last_click_channel)
        for r in model.attribution(spark, folder).collect()
    }
    assert got == want


def test_attribution_smaller_buckets_give_same_answer(spark, small_dir):
    from clickflow.operators.attribution import attribute
    from clickflow.operators.transactions import transactions
    from clickflow.plans.common import enriched_events

    en = enriched_events(spark, small_dir)
    tx = transactions(en)
    by_day = {tuple(r) for r in attribute(tx, en).collect()}
    by_hour = {tuple(r) for r in attribute(tx, en, fine_seconds=3600).collect()}
    by_second = {tuple(r) for r in attribute(tx, en, fine_seconds=1, coarse_seconds=3600).collect()}
    assert by_day == by_hour == by_second


def test_sessions_hour_buckets_give_same_numbers(spark, small_dir):
    from clickflow.operators.sessions import session_assign
    from clickflow.plans.common import enriched_events

    en = enriched_events(spark, small_dir)
    by_day = {(r.row_id, r.session_seq) for r in session_assign(en).collect()}
    by_hour = {(r.row_id, r.session_seq) for r in session_assign(en, bucket_seconds=3600).collect()}
    assert by_day == by_hour


def test_untimed_rows_ranked_across_row_buckets(spark, odd_dir):
    from clickflow.operators.sessions import session_assign
    from clickflow.plans.common import enriched_events

    en = enriched_events(spark, odd_dir)
    whole = {(r.row_id, r.session_seq) for r in session_assign(en).collect()}
    split = {(r.row_id, r.session_seq) for r in session_assign(en, row_bucket=7).collect()}
    assert whole == split


def test_channel_conversion_funnel(spark, folder, expected):
    from collections import defaultdict

    seq = ref.session_seq(expected["enriched"])
    per = defaultdict(list)
    for e in expected["enriched"]:
        per[(e["client_id"], seq[e["row_id"]])].append(e)
    want = defaultdict(lambda: [0, 0, 0, 0])
    for evs in per.values():
        channel = max(e["channel"] for e in evs)
        times = [e["event_ts"] for e in evs if e["event_ts"] is not None]
        day = min(times).date() if times else None
        cart = any("add_to_cart" in (e["event_name"] or "").lower() for e in evs)
        buy = any(ref.is_purchase(e["event_name"]) for e in evs)
        w = want[(channel, day)]
        w[0] += 1
        w[1] += cart
        w[2] += buy
        w[3] += cart and buy
    got = {
        (r.channel, r.session_date): [r.sessions, r.cart_sessions, r.purchase_sessions, r.cart_and_purchase_sessions]
        for r in model.channel_conversion_funnel(spark, folder).collect()
    }
    assert got == dict(want)
