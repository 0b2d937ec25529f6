"""Checks of the flat export against brute-force answers over its rows."""

from __future__ import annotations

import json
import math
import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from clickflow.plans import quality
from tests import brute_force as ref


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def rows(spark, folder):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/event_log.parquet").collect()]


def _revenue_issue(v):
    n = ref.numeric(v, trim=True)
    if n is None:
        return "nan"
    if n < 0:
        return "negative"
    if n == 0:
        return "zero"
    return None


def _bad_ts(r):
    t = r["event_timestamp"]
    return t is not None and t != "" and ref.parse_export_time(t) is None


def _malformed(r):
    p = r["event_properties"]
    return p is not None and p != "" and not ref.strict_json(p)[0]


def _dup_ids(rows):
    c = Counter(r["transaction_id"] for r in rows if r["transaction_id"] is not None)
    return {k for k, n in c.items() if n > 1}


def test_parse_timestamps(spark, folder, rows):
    got = {r.row_id: r.parsed_ts for r in quality.dq_parse_timestamps(spark, folder).collect()}
    assert got == {r["row_id"]: ref.parse_export_time(r["event_timestamp"]) for r in rows}


def test_bad_timestamps(spark, folder, rows):
    got = {r.row_id for r in quality.dq_bad_timestamps(spark, folder).collect()}
    assert got == {r["row_id"] for r in rows if _bad_ts(r)}


def test_duplicate_transactions(spark, folder, rows):
    got = sorted(r.row_id for r in quality.dq_duplicate_transactions(spark, folder).collect())
    dup = _dup_ids(rows)
    assert got == sorted(r["row_id"] for r in rows if r["transaction_id"] in dup)


def test_revenue_issues(spark, folder, rows):
    got = {r.row_id: r.issue for r in quality.dq_revenue_issues(spark, folder).collect()}
    want = {r["row_id"]: _revenue_issue(r["value"]) for r in rows}
    assert got == {k: v for k, v in want.items() if v is not None}


def test_numeric_cast(spark, folder, rows):
    got = quality.dq_numeric_cast(spark, folder).first()
    bad = sorted((r["row_id"], r["value"]) for r in rows if r["value"] is not None and ref.numeric(r["value"], trim=True) is None)
    assert got.bad_values == len(bad)
    if bad:
        assert (got.first_row_id, got.first_value, got.issue) == (bad[0][0], bad[0][1], "value_parse_error")


def test_malformed_json(spark, folder, rows):
    got = {r.row_id for r in quality.dq_malformed_json(spark, folder).collect()}
    assert got == {r["row_id"] for r in rows if _malformed(r)}


def test_event_sequence(spark, folder, rows):
    carts = {"add_to_cart", "add_to_cart_item", "add_to_cart_event"}
    buys = {"purchase", "transaction", "order_complete"}
    by_user = defaultdict(list)
    for r in rows:
        if r["user_id"] is not None:
            by_user[r["user_id"]].append((ref.parse_export_time(r["event_timestamp"]), r))
    want = set()
    for evs in by_user.values():
        evs.sort(key=lambda p: (p[0] is None, p[0] or 0 if p[0] is None else p[0], p[1]["row_id"]) if p[0] is not None else (True, 0, p[1]["row_id"]))
        seen_cart = False
        for _, r in evs:
            name = (r["event_name"] or "").lower() if r["event_name"] is not None else None
            if name in carts:
                seen_cart = True
            elif name in buys and not seen_cart:
                want.add(r["row_id"])
    got = {r.row_id for r in quality.dq_event_sequence(spark, folder).collect()}
    assert got == want


def _daily(rows):
    days = Counter()
    users = defaultdict(set)
    for r in rows:
        t = ref.parse_export_time(r["event_timestamp"])
        if t is None:
            continue
        days[t.date()] += 1
        if r["user_id"] is not None:
            users[t.date()].add(r["user_id"])
    lo, hi = min(days), max(days)
    cal = [lo + timedelta(days=i) for i in range((hi - lo).days + 1)]
    return cal, days, users


def test_volume_and_anomalies(spark, folder, rows):
    cal, days, _ = _daily(rows)
    got = {r.period_start: r.events for r in quality.dq_volume_by_period(spark, folder).collect()}
    assert got == {d: days.get(d, 0) for d in cal}
    counts = [days.get(d, 0) for d in cal]
    mean, std = statistics.mean(counts), statistics.stdev(counts)
    want = {d for d in cal if abs(days.get(d, 0) - mean) > 3 * std}
    anomalies = quality.dq_volume_anomalies(spark, folder).collect()
    assert {r.period_start for r in anomalies} == want
    for r in anomalies:
        assert math.isclose(r.z_score, (r.events - mean) / std, rel_tol=1e-9)


def test_cardinality_and_spikes(spark, folder, rows):
    cal, _, users = _daily(rows)
    got = {r.period_start: r.distinct_users for r in quality.dq_daily_cardinality(spark, folder).collect()}
    assert got == {d: len(users.get(d, ())) for d in cal}
    want = set()
    for prev, day in zip(cal, cal[1:]):
        if len(users.get(day, ())) > 2 * len(users.get(prev, ())):
            want.add(day)
    assert {r.period_start for r in quality.dq_cardinality_spikes(spark, folder).collect()} == want


def test_issue_rows_cleaned_and_sample(spark, folder, rows):
    dup = _dup_ids(rows)
    want = {}
    for r in rows:
        flags = (_bad_ts(r), r["transaction_id"] in dup, _revenue_issue(r["value"]), _malformed(r))
        if flags[0] or flags[1] or flags[2] is not None or flags[3]:
            want[r["row_id"]] = flags
    got = {
        r.row_id: (r.bad_timestamp, r.duplicate_transaction, r.revenue_issue, r.malformed_json)
        for r in quality.dq_issue_rows(spark, folder).collect()
    }
    assert got == want
    clean = {r.row_id for r in quality.cleaned_events(spark, folder).collect()}
    assert clean.isdisjoint(got) and len(clean) + len(got) == len(rows)
    sample = [r.row_id for r in quality.dq_issue_sample(spark, folder).collect()]
    assert sorted(sample) == sorted(want)[:100]


def test_verdict_row(spark, folder, rows):
    v = quality.event_file_validation(spark, folder).first()
    assert v.total_rows == len(rows)
    assert v.missing_required == []
    issues = Counter(_revenue_issue(r["value"]) for r in rows)
    assert (v.negative_revenue, v.zero_revenue, v.nan_revenue) == (issues["negative"], issues["zero"], issues["nan"])
    assert v.currencies == sorted({r["currency"] for r in rows if r["currency"] is not None})
    assert v.failed == bool(v.fail_reasons)
    assert v.null_user_id == sum(r["user_id"] is None for r in rows)


def test_small_checks(spark, folder, rows):
    nulls = {r.field: r.null_count for r in quality.dq_null_counts(spark, folder).collect()}
    for f in ("user_id", "client_id", "transaction_id", "value", "currency", "product_id"):
        assert nulls[f] == sum(r[f] is None for r in rows)
    req = {r.field: r.present for r in quality.dq_required_fields(spark, folder).collect()}
    assert req == {"event_name": True, "event_timestamp": True}
    cur = {r.currency for r in quality.dq_currencies(spark, folder).collect()}
    assert cur == {r["currency"] for r in rows if r["currency"] is not None}
    missing = {r.row_id for r in quality.missing_product_info(spark, folder).collect()}
    assert missing == {
        r["row_id"] for r in rows
        if (r["event_name"] or "").lower() in ("purchase", "transaction", "order_complete")
        and (r["product_id"] is None or r["product_id"].strip() == "")
    }


def test_currency_inconsistency(spark, folder, rows):
    per = defaultdict(list)
    for r in rows:
        if r["transaction_id"] is not None and r["currency"] is not None:
            per[r["transaction_id"]].append(r["currency"].strip().upper())
    want = {k: (sorted(set(v)), len(v)) for k, v in per.items() if len(set(v)) > 1}
    got = {r.transaction_id: (r.currencies, r.rows) for r in quality.currency_inconsistency(spark, folder).collect()}
    assert got == want


def test_category_drift(spark, folder, rows):
    per_day = defaultdict(Counter)
    for r in rows:
        t = ref.parse_export_time(r["event_timestamp"])
        if t is not None:
            per_day[t.date()][(r["event_name"] or None) and r["event_name"].lower()] += 1
    d0 = min(per_day)
    base = Counter()
    for d, c in per_day.items():
        if d < d0 + timedelta(days=7):
            base.update(c)
    bt = sum(base.values())
    want = {}
    for d, c in per_day.items():
        if d < d0 + timedelta(days=7):
            continue
        total = sum(c.values())
        for cat in set(c) | set(base):
            want[(d, cat)] = (c.get(cat, 0) / total, base.get(cat, 0) / bt)
    got = {(r.period_start, r.category): (r.day_share, r.baseline_share) for r in quality.category_drift(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (a, b) in want.items():
        assert math.isclose(got[k][0], a) and math.isclose(got[k][1], b)


def test_export_round_trip_through_written_files(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    from clickflow.sources import exports
    from clickflow.sources.tables import EXPORT_COLUMNS, read_event_log

    text = read_event_log(spark, small_dir).select(*[F.col(c).cast("string").alias(c) for c in EXPORT_COLUMNS])
    original = {r.row_id: r.asDict() for r in text.collect()}
    exports.write_events_jsonl(text, str(tmp_path / "jsonl"))
    back = {r.row_id: r.asDict() for r in exports.read_events_jsonl(spark, str(tmp_path / "jsonl"), EXPORT_COLUMNS).collect()}
    assert back == original
    exports.write_events_csv(text, str(tmp_path / "csv"))
    csv_back = {r.row_id: r.asDict() for r in exports.read_events_csv(spark, str(tmp_path / "csv")).collect()}
    tokens = set(exports.MISSING_VALUE_TOKENS)
    assert csv_back == {k: {c: (None if v in tokens else v) for c, v in row.items()} for k, row in original.items()}


def test_csv_reader_keeps_quoted_json_and_blanks(spark, tmp_path):
    from clickflow.sources import exports

    # Made-up export lines for the test: quoted JSON with commas, a blank and tokens.
    p = tmp_path / "export.csv"
    p.write_text(
        'row_id,event_name,value,event_properties\n'
        '"1","purchase","1,299.00","{""a"":1,""b"":[1,2]}"\n'
        '"2","page_view"," ","N/A"\n'
        '"3","","inf",\n'
    )
    got = {r.row_id: r.asDict() for r in exports.read_events_csv(spark, str(p)).collect()}
    assert got["1"]["event_properties"] == '{"a":1,"b":[1,2]}' and got["1"]["value"] == "1,299.00"
    assert got["2"]["value"] == " " and got["2"]["event_properties"] is None
    assert got["3"]["event_name"] is None and got["3"]["value"] == "inf" and got["3"]["event_properties"] is None
    assert json.loads(got["1"]["event_properties"]) == {"a": 1, "b": [1, 2]}


def test_validate_csv_export_orders_rows_numerically(spark, tmp_path):
    from clickflow.plans.quality import validate_export
    from clickflow.sources import exports

    # Made-up export for the test: ten rows, every third with a bad time.
    lines = ["row_id,event_name,event_timestamp,user_id,transaction_id,value,event_properties"]
    for i in range(1, 11):
        ts = "not-a-time" if i % 3 == 0 else f"2025-09-{i:02d}T10:00:00Z"
        lines.append(f'"{i}","page_view","{ts}","u{i}","","5",""')
    path = tmp_path / "export.csv"
    path.write_text("\n".join(lines) + "\n")
    out = tmp_path / "report"
    verdict = validate_export(spark, exports.read_events_csv(spark, str(path)), str(out), sample_size=2)
    v = verdict.first()
    assert v.total_rows == 10 and v.bad_timestamps == 3 and not v.failed
    sample = spark.read.option("header", True).csv(str(out / "dq_issues_sample"))
    assert [r.row_id for r in sample.collect()] == ["3", "6"]


def test_validate_export_without_row_ids(spark, tmp_path):
    from clickflow.plans.quality import validate_export

    # Made-up rows for the test: no row_id column, one duplicate order id.
    df = spark.createDataFrame(
        [("purchase", "2025-09-01T10:00:00Z", "T1", "3"), ("purchase", "2025-09-02T10:00:00Z", "T1", "4")],
        "event_name string, event_timestamp string, transaction_id string, value string",
    )
    v = validate_export(spark, df, str(tmp_path / "r")).first()
    assert v.duplicate_tx_rows == 2 and v.fail_reasons == ["duplicate_transactions"]
