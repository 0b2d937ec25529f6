"""Recovered and restated revenue against brute-force answers."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime

import pytest

from clickflow.operators import restatements
from clickflow.plans import model
from tests import brute_force as ref

RAW_SCHEMA = (
    "row_id long, source_file string, received_at timestamp, client_id string, page_url string, referrer string, "
    "timestamp string, event_name string, event_data string, user_agent string"
)


def line(row_id, file, landed, client, at, data, name="purchase"):
    return row_id, file, datetime(2025, 9, landed), client, None, None, at, name, data, None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def amount_of(text):
    ok, obj = ref.strict_json(text)
    obj = obj if ok and isinstance(obj, dict) else {}
    for key in ("total", "value", "amount"):
        number = ref.numeric(ref.scalar_text(obj, key))
        if number is not None:
            return key, number
    items = obj.get("items")
    if isinstance(items, list) and items:
        pairs = [[ref.numeric(ref.scalar_text(i, k)) for k in ("qty", "price")] for i in items]
        if all(None not in p for p in pairs):
            return "items", sum(q * p for q, p in pairs)
    return None


def brute_recovery(raw):
    enriched = [ref.enrich(r) for r in raw]
    events = defaultdict(list)
    for r, e in zip(raw, enriched):
        if ref.is_purchase(e["event_name"]):
            events[e["transaction_id"], e["client_id"]].append(amount_of(r["event_data"]))
    out = {}
    for key, t in ref.transactions(enriched).items():
        if t["revenue"] is None:
            found = [a for a in events[key] if a]
            used = [k for k in ("total", "value", "amount", "items") if k in {a[0] for a in found}]
            out[key] = (t["transaction_time"], len(events[key]), len(found), used, sum(a[1] for a in found) if found else None)
    return out


def check_recovery(found, raw):
    got = {(r.transaction_id, r.client_id): r for r in found.collect()}
    want = brute_recovery(raw)
    assert set(got) == set(want)
    for key, (*exact, revenue) in want.items():
        r = got[key]
        assert [r.transaction_time, r.purchase_events, r.recovered_events, r.recovered_from] == exact, key
        assert r.recovered_revenue == (revenue if revenue is None else pytest.approx(revenue)), key


def brute_restatements(raw):
    landed = {}
    for r in raw:
        landed[r["source_file"]] = min(landed.get(r["source_file"], r["received_at"]), r["received_at"])
    by_file = defaultdict(list)
    for r in raw:
        if ref.is_purchase(r["event_name"]):
            by_file[r["source_file"]].append(ref.enrich(r))

    def dates(tx):
        out = defaultdict(lambda: [0, 0.0])
        for t in tx.values():
            row = out[t["transaction_time"] and t["transaction_time"].date()]
            row[0] += 1
            row[1] += t["revenue"] or 0
        return out

    so_far, before, want = [], {}, {}
    for file in sorted(landed, key=lambda f: (landed[f], f)):
        so_far += by_file[file]
        after = ref.transactions(so_far)
        keys = {(e["transaction_id"], e["client_id"]) for e in by_file[file]}
        touched = {t[k]["transaction_time"] for t in (before, after) for k in keys if k in t}
        old, new = dates(before), dates(after)
        for day in {t and t.date() for t in touched}:
            want[file, day] = (*new[day], *old[day])
        before = after
    return want


def check_restatements(found, raw):
    rows = found.collect()
    got = {(r.source_file, r.transaction_date): tuple(r)[2:] for r in rows}
    want = brute_restatements(raw)
    assert len(rows) == len(got) and set(got) == set(want)
    for key, values in want.items():
        assert got[key] == pytest.approx(values, abs=1e-6), key


def test_tables(spark, folder):
    raw = [r.asDict() for r in spark.read.parquet(f"{folder}/clickstream_raw.parquet").collect()]
    check_recovery(model.revenue_recovery(spark, folder), raw)
    check_restatements(model.revenue_restatements(spark, folder), raw)


def test_amounts_from_odd_payloads(spark):
    payloads = [
        {"total": 5, "value": 7}, {"total": "n/a", "value": "7.5"}, {"amount": "1e2"}, {"amount": "1,299.00"},
        {"items": [{"qty": 2, "price": "3.5"}, {"qty": "1", "price": 1}]}, {"items": []}, {"items": [{"qty": 2}]},
        {"items": {"qty": 1, "price": 1}}, {"items": "x"}, {"items": [5]}, {"items": [None]}, {"items": None},
        {"total": {"value": 3}, "amount": 0}, {"revenue": 3, "total": 4}, {"revenue": None, "total": -4}, {},
    ]
    texts = [json.dumps({"transaction_id": f"t{i}"} | p) for i, p in enumerate(payloads)] + [None, "{", "[]", texts_of_one(), texts_of_one()]
    rows = [line(i, "f", 1, "c", "2025-09-01", t) for i, t in enumerate(texts)]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    check_recovery(restatements.revenue_recovery(raw), [r.asDict() for r in raw.collect()])
    assert restatements.revenue_recovery(raw.limit(0)).count() == 0


def texts_of_one():
    return '{"transaction_id": "again", "total": 2}'


def test_late_events_move_transactions(spark):
    def order(number, revenue):
        return json.dumps({"transaction_id": number, "revenue": revenue})

    rows = [
        line(1, "b", 3, "c", "2025-09-02 10:00:00", order("x", 0.1)),
        line(2, "b", 3, "c", "2025-09-02 11:00:00", order("y", None)),
        line(3, "a", 4, "c", "2025-09-01 10:00:00", order("x", 0.2)),
        line(4, "a", 4, "c", "junk", order("z", 1)),
        line(5, "c", 4, "c", "2025-09-05", order("z", 2)),
        line(6, "c", 4, "c", "2025-09-05", order("x", None)),
        line(7, "d", 5, None, None, None, "page_viewed"),
        line(8, "e", 6, None, None, None),
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    found = restatements.revenue_restatements(raw)
    check_restatements(found, [r.asDict() for r in raw.collect()])
    left = found.where("source_file = 'a' AND transaction_date = '2025-09-02'").first()
    assert (left.transactions, left.revenue, left.previous_transactions, left.previous_revenue) == (1, 0.0, 2, 0.1)
    assert restatements.revenue_restatements(raw.limit(0)).count() == 0
