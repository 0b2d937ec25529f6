"""The parts of the revenue report, row by row and in order, and the stored model build."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from clickflow.plans import model, revenue
from tests import brute_force as ref

AS_OF = datetime(2025, 12, 1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def tx(spark, folder):
    raw = spark.read.parquet(f"{folder}/clickstream_raw.parquet").collect()
    merged = ref.transactions([ref.enrich(r.asDict()) for r in raw])
    return [{"transaction_id": t, "client_id": c, **rest} for (t, c), rest in merged.items()]


def counts(rows):
    paid = [t["revenue"] for t in rows if t["revenue"] is not None]
    return len(rows), len(paid), ref.pct_half_up(len(paid), len(rows)), math.fsum(paid)


def kind(t):
    r = t["revenue"]
    return None if r is not None and r > 0 else "NULL_REVENUE" if r is None else "ZERO_REVENUE" if r == 0 else "NEGATIVE_REVENUE"


def newest_first(t):
    ts = t["transaction_time"]
    return (ts is None, -(ts or AS_OF).timestamp(), t["transaction_id"] is None, t["transaction_id"] or "",
            t["client_id"] is None, t["client_id"] or "")


def test_summary(spark, folder, tx):
    n, paid, pct, total = counts(tx)
    (row,) = revenue.report_summary(spark, folder).collect()
    status = "PASS" if pct >= 95 else "WARNING" if pct >= 90 else "FAIL"
    assert row[:7] == ("OVERALL SUMMARY", n, paid, n - paid, pct, status, Decimal(95) - pct)
    assert math.isclose(row.total_revenue, total)


def test_recent_trend(spark, folder, tx):
    days = defaultdict(list)
    for t in tx:
        if t["transaction_time"] and t["transaction_time"] >= AS_OF - timedelta(days=7):
            days[t["transaction_time"].date()].append(t)
    got = revenue.report_recent_trend(spark, folder).collect()
    assert [r.transaction_date for r in got] == sorted(days, reverse=True)
    for r in got:
        n, paid, pct, total = counts(days[r.transaction_date])
        assert r[1:5] == (n, paid, pct, "BELOW_THRESHOLD" if pct < 95 else "ACCEPTABLE")
        assert math.isclose(r.total_revenue, total, abs_tol=1e-6)


def test_weak_dimensions(spark, folder, tx):
    groups = defaultdict(list)
    for t in tx:
        ts = t["transaction_time"]
        groups["CHANNEL", t["channel"]].append(t)
        groups["DEVICE", t["device"]].append(t)
        groups["HOUR_OF_DAY", ts and str(ts.hour)].append(t)
        groups["DAY_OF_WEEK", ts and ts.strftime("%A")].append(t)
    want = []
    for key, rows in groups.items():
        n, paid, pct, _ = counts(rows)
        if pct < 95:
            want.append((*key, n, n - paid, pct, "BELOW_THRESHOLD"))
    want.sort(key=lambda r: (r[4], r[0], r[1] is not None, r[1] or ""))
    assert [tuple(r) for r in revenue.report_weak_dimensions(spark, folder).collect()] == want


def test_latest_issues_and_those_of_the_last_day(spark, folder, tx):
    issues = sorted((t for t in tx if kind(t)), key=newest_first)
    got = revenue.report_latest_issues(spark, folder).collect()
    names = ("transaction_id", "client_id", "transaction_time", "channel", "device")
    assert [r[:6] for r in got] == [(*(t[n] for n in names), kind(t)) for t in issues[:10]]
    hour = AS_OF - timedelta(hours=24)
    recent = {(t["transaction_id"], t["client_id"]) for t in issues if t["transaction_time"] and t["transaction_time"] >= hour}
    rows = revenue.revenue_issues_by_age(spark, folder).collect()
    assert {(r.transaction_id, r.client_id) for r in rows} == recent and len(rows) == len(recent)
    times = [r.transaction_time for r in rows]
    assert times == sorted(times, reverse=True)


def test_clients_by_status(spark, folder, tx):
    clients = defaultdict(list)
    for t in tx:
        clients[t["client_id"]].append(t)
    want = []
    for client, rows in clients.items():
        n, paid, pct, _ = counts(rows)
        if paid < n and pct < 50:
            want.append((client, n - paid, "MAJORITY_NULL_REVENUE" if paid else "ALL_TRANSACTIONS_NULL_REVENUE"))
    want.sort(key=lambda r: (-r[1], r[0] is None, r[0] or ""))
    got = revenue.clients_by_status(spark, folder).collect()
    assert [(r.client_id, r.transactions_with_null_revenue, r.client_status) for r in got] == want


def test_stored_build_equals_the_single_plan(spark, folder):
    built, planned = model.clickstream_model_build(spark, folder), model.attribution(spark, folder)
    assert built.columns == planned.columns
    assert sorted(map(str, built.drop("revenue").collect())) == sorted(map(str, planned.drop("revenue").collect()))
