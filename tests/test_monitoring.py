"""Load monitoring, history and delivery profiles against brute-force answers."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from clickflow.plans import model, monitoring
from tests import brute_force as ref

COLS = ("client_id", "page_url", "referrer", "timestamp", "event_name", "event_data", "user_agent")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def raw(spark, folder):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/clickstream_raw.parquet").collect()]


def _staging(r):
    ok, obj = ref.strict_json(r["event_data"])
    obj = obj if ok and isinstance(obj, dict) else None
    ids = [ref.scalar_text(obj, k) for k in ("transaction_id", "order_id", "orderId")]
    revs = [ref.scalar_text(obj, k) for k in ("revenue", "total", "value", "amount")]
    first_rev = next((v for v in revs if v is not None), None)
    rev_val = None
    if first_rev is not None and ref.NUMERIC.match(first_rev):
        rev_val = Decimal(first_rev).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    return {
        "tid": next((i for i in ids if i not in (None, "")), None),
        "rev": rev_val,
        "parsed": ref.parse_iso(r["timestamp"], wall_clock=True),
        "covered_extra": any(v is not None and ref.NUMERIC.match(v) for v in revs[:2]),
    }


def test_staging_rows(spark, folder, raw):
    got = {r.row_id: r for r in monitoring.load_staging(spark, folder).collect()}
    assert len(got) == len(raw)
    for r in raw:
        s = _staging(r)
        g = got[r["row_id"]]
        assert (g.transaction_id, g.revenue_val, g.timestamp_parsed) == (s["tid"], s["rev"], s["parsed"]), r["row_id"]
        assert g.timestamp_str == r["timestamp"] and g.session_id is None


def test_measures_status_and_alerts(spark, folder, raw):
    st = [(r, _staging(r)) for r in raw]
    bad = sum(s["parsed"] is None or (r["timestamp"] or "").strip() == "" for r, s in st)
    buy = [(r, s) for r, s in st if any(p in (r["event_name"] or "").lower() for p in ("checkout", "purchase", "order_complete"))]
    covered = sum(s["rev"] is not None or s["covered_extra"] for _, s in buy)
    ids = Counter(s["tid"] for _, s in st if s["tid"] is not None and s["tid"].strip() != "")
    dups = sum(n > 1 for n in ids.values())
    total_rev = sum((s["rev"] for _, s in st if s["rev"] is not None), Decimal(0)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    v = monitoring.monitor_volume(spark, folder).first()
    assert (v.total_events, v.bad_timestamps) == (len(raw), bad)
    c = monitoring.monitor_revenue_coverage(spark, folder).first()
    assert (c.tx_count, c.tx_with_revenue) == (len(buy), covered)
    assert monitoring.monitor_duplicate_ids(spark, folder).first().duplicate_tx_count == dups
    assert monitoring.monitor_total_revenue(spark, folder).first().total_revenue == total_rev
    ratio = covered / len(buy) if buy else 1.0
    warn = bad / len(raw) > 0.01 or (buy and ratio < 0.95) or dups > 0
    status = monitoring.monitor_status(spark, folder).first().overall_status
    assert status == ("warning" if warn else "ok")
    alerts = {r.severity: r for r in monitoring.monitor_alerts(spark, folder).collect()}
    crit = (buy and ratio < 0.80) or dups > 5
    assert set(alerts) == ({"warning"} if warn else set()) | ({"critical"} if crit else set())
    if warn:
        pct = (Decimal(repr(bad / len(raw))) * 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert alerts["warning"].detail.startswith(f"bad_ts_pct={pct}%; tx_with_rev_ratio=")
        assert alerts["warning"].detail.endswith(f"; dup_tx={dups}")


def test_reconciliation(spark, folder, raw):
    r = monitoring.monitor_session_reconciliation(spark, folder).first()
    assert (r.session_raw_count, r.session_events_sum, r.session_mismatch_pct) == (len(raw), len(raw), 0.0)


def test_daily_run_is_recorded_once(spark, folder, raw):
    hist_before = spark.read.parquet(f"{folder}/metrics_history.parquet")
    top = hist_before.agg({"run_id": "max"}).first()[0]
    row = monitoring.daily_load_and_monitor(spark, folder).first()
    assert row.total_events == len(raw) and row.run_date == datetime(2025, 12, 1).date()
    after = monitoring.append_history(spark, folder)
    assert after.count() == hist_before.count() + 1
    assert after.filter(f"run_id = {top + 1}").count() == 1
    old = {tuple(r) for r in hist_before.collect()}
    assert old <= {tuple(r) for r in after.filter(f"run_id <= {top}").collect()}


def test_history_queries(spark, folder):
    hist = [r.asDict() for r in spark.read.parquet(f"{folder}/metrics_history.parquet").collect()]
    alerts = [r.asDict() for r in spark.read.parquet(f"{folder}/alerts_history.parquet").collect()]
    latest = [r.run_id for r in monitoring.monitor_history(spark, folder).collect()]
    assert latest == [h["run_id"] for h in sorted(hist, key=lambda h: (h["run_time"], h["run_id"]), reverse=True)[:50]]
    ordered = sorted(hist, key=lambda h: (h["run_time"], h["run_id"]))
    got = {r.run_id: r for r in monitoring.volume_vs_history(spark, folder).collect()}
    for i, h in enumerate(ordered):
        prev = [p["total_events"] for p in ordered[max(0, i - 7): i]]
        g = got[h["run_id"]]
        assert (g.trailing_mean is None) == (not prev)
        if len(prev) >= 2:
            assert math.isclose(g.trailing_std, statistics.stdev(prev))
    ids = {h["run_id"] for h in hist}
    orphans = sorted(a["run_id"] for a in alerts if a["run_id"] not in ids)
    assert sorted(r.run_id for r in monitoring.orphan_alerts(spark, folder).collect()) == orphans
    since = datetime(2025, 8, 31, 1, 55)
    crit = [a for a in alerts if a["severity"] == "critical" and a["run_time"] >= since]
    assert len(monitoring.recent_critical_alerts(spark, folder).collect()) == len(crit)


def test_delivery_profile_and_duplicates(spark, folder, raw):
    files = defaultdict(list)
    groups = defaultdict(list)
    for r in raw:
        files[r["source_file"]].append(r)
        groups[tuple(r[c] for c in COLS)].append(r)
    got = {r.source_file: r for r in model.delivery_profile(spark, folder).collect()}
    assert set(got) == set(files)
    for f, rows in files.items():
        day = datetime.strptime(f[7:15], "%Y%m%d").date()
        ts = [ref.parse_iso(r["timestamp"]) for r in rows]
        g = got[f]
        assert g.line_count == len(rows)
        assert g.repeated_lines == len(rows) - len({tuple(r[c] for c in COLS) for r in rows})
        assert g.late_rows == sum(t is not None and t.date() < day for t in ts)
        assert g.future_rows == sum(t is not None and t > rows[0]["received_at"] for t in ts)
        assert g.unparsed_rows == sum(t is None for t in ts)
    dup = {r.first_row_id: r for r in model.duplicate_events(spark, folder).collect()}
    want = {min(x["row_id"] for x in v): v for v in groups.values() if len(v) > 1}
    assert set(dup) == set(want)
    for k, v in want.items():
        assert (dup[k].copies, dup[k].last_row_id, dup[k].files) == (len(v), max(x["row_id"] for x in v), len({x["source_file"] for x in v}))


def test_time_profiles(spark, folder, raw):
    lower = datetime(2025, 9, 1)
    by_key = defaultdict(list)
    want = {}
    for r in sorted(raw, key=lambda r: r["row_id"]):
        t = ref.parse_iso(r["timestamp"])
        if t is None:
            continue
        if t < lower or t > r["received_at"]:
            want[r["row_id"]] = "out_of_range"
        elif r["client_id"] is not None and by_key[(r["client_id"], r["source_file"])] and by_key[(r["client_id"], r["source_file"])][-1] > t:
            want[r["row_id"]] = "out_of_order"
        if r["client_id"] is not None:
            by_key[(r["client_id"], r["source_file"])].append(t)
    got = {r.row_id: r.issue for r in model.timestamp_order_issues(spark, folder).collect()}
    assert got == want
    zones = Counter()
    for r in raw:
        if ref.parse_iso(r["timestamp"]) is None:
            continue
        t = r["timestamp"].strip()
        zones["Z" if t.endswith("Z") else t[-6:] if t[-6] in "+-" and t[-3] == ":" else "none"] += 1
    assert {r.zone: r.events for r in model.timezone_offsets(spark, folder).collect()} == dict(zones)


def test_daily_active_clients(spark, folder, raw):
    days = defaultdict(set)
    events = Counter()
    for r in raw:
        t = ref.parse_iso(r["timestamp"])
        if r["client_id"] is None or t is None or not (datetime(2025, 9, 1) <= t < datetime(2025, 12, 1)):
            continue
        days[t.date()].add(r["client_id"])
        events[t.date()] += 1
    got = model.daily_active_clients_approx(spark, folder).collect()
    assert len(got) == 91
    for r in got:
        assert r.events == events.get(r.event_date, 0)
        exact = len(days.get(r.event_date, ()))
        assert abs(r.approx_clients - exact) <= 0.05 * exact


def test_order_issues_small_buckets_give_same_answer(spark, small_dir):
    from clickflow.operators.profiling import timestamp_order_issues
    from clickflow.sources.tables import read_clickstream

    raw = read_clickstream(spark, small_dir)
    whole = {tuple(r) for r in timestamp_order_issues(raw, datetime(2025, 9, 1)).collect()}
    split = {tuple(r) for r in timestamp_order_issues(raw, datetime(2025, 9, 1), bucket_size=97).collect()}
    assert whole == split and whole
