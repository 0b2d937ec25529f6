"""Revenue completeness jobs against brute-force answers over the transactions."""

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
    return [r.asDict() for r in model.transactions(spark, folder).collect()]


def _hours(ts):
    return (ts - datetime(1970, 1, 1)) // timedelta(hours=1)


def test_summary(spark, folder, tx):
    s = revenue.revenue_completeness(spark, folder).first()
    revs = [t["revenue"] for t in tx if t["revenue"] is not None]
    pct = ref.pct_half_up(len(revs), len(tx))
    assert s.total_transactions == len(tx)
    assert s.transactions_with_revenue == len(revs)
    assert s.revenue_completeness_pct == pct
    assert s.transactions_with_zero_revenue == sum(r == 0 for r in revs)
    assert s.transactions_with_negative_revenue == sum(r < 0 for r in revs)
    assert math.isclose(s.total_revenue, sum(revs))
    assert s.validation_status_95pct == ("PASS" if pct >= 95 else "WARNING" if pct >= 90 else "FAIL")
    assert s.gap_from_95pct_threshold == Decimal("95") - pct


def test_issues_and_age(spark, folder, tx):
    got = {(r.transaction_id, r.client_id): r for r in revenue.revenue_issues(spark, folder).collect()}
    want = [t for t in tx if t["revenue"] is None or t["revenue"] <= 0]
    assert set(got) == {(t["transaction_id"], t["client_id"]) for t in want}
    for t in want:
        g = got[(t["transaction_id"], t["client_id"])]
        ts = t["transaction_time"]
        days = None if ts is None else (AS_OF.date() - ts.date()).days
        assert g.days_since_transaction == days
        if ts is not None and _hours(AS_OF) - _hours(ts) <= 24:
            band = "Last 24 hours"
        elif days is not None and days <= 7:
            band = "Last 7 days"
        elif days is not None and days <= 30:
            band = "Last 30 days"
        else:
            band = "Older than 30 days"
        assert g.transaction_age_category == band


def test_trend(spark, folder, tx):
    per_day = defaultdict(list)
    for t in tx:
        if t["transaction_time"] is not None and t["transaction_time"] >= AS_OF - timedelta(days=90):
            per_day[t["transaction_time"].date()].append(t["revenue"])
    days = sorted(per_day)
    pcts = [ref.pct_half_up(sum(v is not None for v in per_day[d]), len(per_day[d])) for d in days]
    got = {r.transaction_date: r for r in revenue.revenue_trend(spark, folder).collect()}
    assert sorted(got) == days
    for i, d in enumerate(days):
        window = [float(p) for p in pcts[max(0, i - 6): i + 1]]
        assert got[d].revenue_completeness_pct == pcts[i]
        assert math.isclose(got[d].rolling_7day_completeness_pct, sum(window) / len(window))


def test_dimensions_sum_to_total(spark, folder, tx):
    rows = revenue.revenue_by_dimension(spark, folder).collect()
    by_type = defaultdict(int)
    for r in rows:
        by_type[r.dimension_type] += r.total_transactions
    assert dict(by_type) == {t: len(tx) for t in ("CHANNEL", "DEVICE", "HOUR_OF_DAY", "DAY_OF_WEEK")}
    hours = {r.dimension_value for r in rows if r.dimension_type == "HOUR_OF_DAY"} - {None}
    assert hours <= {str(h) for h in range(24)}


def test_by_client_and_views(spark, folder, tx):
    per = defaultdict(list)
    for t in tx:
        per[t["client_id"]].append(t)
    want = {c: v for c, v in per.items() if any(t["revenue"] is None for t in v)}
    got = {r.client_id: r for r in revenue.revenue_by_client(spark, folder).collect()}
    assert set(got) == set(want)
    for c, v in want.items():
        nulls = sum(t["revenue"] is None for t in v)
        pct = ref.pct_half_up(len(v) - nulls, len(v))
        status = (
            "ALL_TRANSACTIONS_NULL_REVENUE" if nulls == len(v)
            else "MAJORITY_NULL_REVENUE" if pct < 50
            else "BELOW_THRESHOLD" if pct < 95 else "ACCEPTABLE"
        )
        assert (got[c].transactions_with_null_revenue, got[c].client_status) == (nulls, status)
    top = revenue.report_top_clients(spark, folder).collect()
    order = sorted(want, key=lambda c: (-sum(t["revenue"] is None for t in want[c]), c is None, c or ""))
    assert [r.client_id for r in top] == order[:20]


def test_alert_and_hourly(spark, folder, tx):
    a = revenue.revenue_alert(spark, folder).first()
    recent = [t for t in tx if t["transaction_time"] is not None and t["transaction_time"] >= AS_OF - timedelta(hours=24)]
    assert a.total_transactions == len(recent)
    pct = ref.pct_half_up(sum(t["revenue"] is not None for t in recent), len(recent))
    assert a.current_completeness_pct == pct
    assert a.alert_severity == ("CRITICAL" if pct is not None and pct < 95 else "INFO")
    hourly = revenue.hourly_revenue_alerts(spark, folder).collect()
    assert len(hourly) == 2184
    in_span = [t for t in tx if t["transaction_time"] is not None and datetime(2025, 9, 1) <= t["transaction_time"] < datetime(2025, 12, 1)]
    assert sum(r.total_transactions for r in hourly) == len(in_span)


def test_outliers_use_exact_quartiles(spark, folder, tx):
    vals = sorted(t["revenue"] for t in tx if t["revenue"] is not None)

    def q(p):
        pos = p * (len(vals) - 1)
        lo = math.floor(pos)
        hi = math.ceil(pos)
        return vals[lo] + (vals[hi] - vals[lo]) * (pos - lo)

    q1, q3 = q(0.25), q(0.75)
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    got = revenue.revenue_outliers(spark, folder).collect()
    assert {(r.transaction_id, r.client_id) for r in got} == {
        (t["transaction_id"], t["client_id"]) for t in tx if t["revenue"] is not None and (t["revenue"] < lo or t["revenue"] > hi)
    }
    for r in got:
        assert math.isclose(r.lower_fence, lo) and math.isclose(r.upper_fence, hi)


def test_attributed_channel_totals(spark, folder, tx):
    rows = model.revenue_by_attributed_channel(spark, folder).collect()
    for m in ("first_click", "last_click"):
        assert sum(r.transactions for r in rows if r.model == m) == len(tx)


def test_report_table_has_five_parts(spark, folder):
    parts = {r.part for r in revenue.revenue_completeness_report(spark, folder).collect()}
    assert parts <= {1, 2, 3, 4, 5} and 1 in parts
