"""Order, product and payload views against brute-force answers."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from clickflow.plans import model, quality
from clickflow.sources.tables import RAW_EVENT_COLUMNS
from tests import brute_force as ref


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def raw(spark, folder):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/clickstream_raw.parquet").collect()]


@pytest.fixture(scope="module")
def enriched(raw):
    return [ref.enrich(r) for r in raw]


@pytest.fixture(scope="module")
def tx(enriched):
    return ref.transactions(enriched)


def day(ts):
    return ts and ts.date()


def same(got, want):
    assert set(got) == set(want)
    for key, values in want.items():
        for a, b in zip(got[key], values, strict=True):
            assert a == b or (None not in (a, b) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)), key


def test_revenue_by_currency(spark, folder, raw, enriched, tx):
    members, revenue = defaultdict(set), Counter()
    for r, e in zip(raw, enriched):
        if ref.is_purchase(e["event_name"]) and e["revenue"] is not None:
            code = ref.scalar_text(ref.strict_json(r["event_data"])[1], "currency")
            order = e["transaction_id"], e["client_id"]
            key = day(tx[order]["transaction_time"]), code and code.strip().upper()
            members[key].add(order)
            revenue[key] += e["revenue"]
    got = {(r.transaction_date, r.currency): (r.transactions, r.revenue) for r in model.revenue_by_currency(spark, folder).collect()}
    same(got, {k: (len(v), revenue[k]) for k, v in members.items()})


def test_revenue_reconciliation(spark, folder, raw, enriched, tx):
    want, seen = defaultdict(lambda: [0, 0, 0, 0.0, 0.0]), set()
    for t in tx.values():
        want[day(t["transaction_time"])][0] += 1
        want[day(t["transaction_time"])][3] += t["revenue"] or 0
    for r, e in sorted(zip(raw, enriched), key=lambda p: p[0]["row_id"]):
        if ref.is_purchase(e["event_name"]):
            row = want[day(tx[e["transaction_id"], e["client_id"]]["transaction_time"])]
            line = tuple(r[c] for c in RAW_EVENT_COLUMNS)
            row[1] += 1
            if line in seen:
                row[2] += 1
                row[4] += e["revenue"] or 0
            seen.add(line)
    same({r[0]: r[1:] for r in model.revenue_reconciliation(spark, folder).collect()}, want)


def test_product_funnel(spark, folder, enriched):
    events = defaultdict(list)
    for e in enriched:
        if e["product_id"] is not None:
            events[e["product_id"]].append(e)
    want = {}
    for product, rows in events.items():
        bought = [e for e in rows if ref.is_purchase(e["event_name"])]
        cart = [e for e in rows if (e["event_name"] or "").lower() in ("add_to_cart", "add_to_cart_item", "add_to_cart_event")]
        paid = [e["revenue"] for e in bought if e["revenue"] is not None]
        clients = [len({e["client_id"] for e in part} - {None}) for part in (rows, cart, bought)]
        want[product] = (len(rows), *clients, sum(paid) if paid else None)
    same({r[0]: r[1:] for r in model.product_funnel(spark, folder).collect()}, want)


def test_linear_attribution(spark, folder, enriched, tx):
    timed = [e for e in enriched if e["client_id"] is not None and e["event_ts"] is not None]
    seq, visits, starts = ref.session_seq(timed), {}, defaultdict(list)
    for e in sorted(timed, key=lambda e: (e["event_ts"], e["row_id"])):
        visits.setdefault((e["client_id"], seq[e["row_id"]]), e)
    for (client, _), e in visits.items():
        starts[client].append(e)
    want = defaultdict(lambda: [0, 0.0, 0.0])
    for (_, client), t in tx.items():
        at = t["transaction_time"]
        touches = [e["channel"] for e in starts[client] if at and at - timedelta(days=7) <= e["event_ts"] <= at]
        for channel in touches or [None]:
            share = 1 / max(len(touches), 1)
            want[channel][0] += bool(touches)
            want[channel][1] += share
            want[channel][2] += share * (t["revenue"] or 0)
    same({r[0]: r[1:] for r in model.linear_attribution(spark, folder).collect()}, want)


def test_payload_key_profile(spark, folder, raw):
    kinds = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}
    groups = defaultdict(list)
    for r in raw:
        ok, value = ref.strict_json(r["event_data"])
        if r["event_data"] is None or not ok or not isinstance(value, dict) or not value:
            keys = [(None, "missing" if r["event_data"] is None else "empty" if ok and value == {} else "invalid")]
        else:
            keys = [(k, kinds.get(type(v), "number")) for k, v in value.items()]
        for key in keys:
            groups[(r["event_name"], *key)].append(r["received_at"])
    got = {tuple(r[:3]): tuple(r[3:]) for r in model.payload_key_profile(spark, folder).collect()}
    assert got == {k: (len(v), min(v), max(v)) for k, v in groups.items()}


def test_volume_check_periods(spark, folder):
    log = spark.read.parquet(f"{folder}/event_log.parquet").select("event_timestamp").collect()
    times = [t for t in (ref.parse_export_time(r[0]) for r in log) if t]

    def start(ts, period):
        first = datetime(ts.year, ts.month, ts.day, ts.hour if period == "hour" else 0)
        return first - timedelta(days={"hour": 0, "week": ts.weekday(), "month": ts.day - 1}[period])

    want = {}
    for period in ("hour", "week", "month"):
        counts = Counter(start(t, period) for t in times)
        at, last = min(counts), max(counts)
        rows = {}
        while at <= last:
            rows[at] = counts[at]
            at += {"hour": timedelta(hours=1), "week": timedelta(days=7), "month": timedelta(days=32)}[period]
            at = start(at, period)
        mean, std = statistics.fmean(rows.values()), statistics.stdev(rows.values())
        want |= {(period, k): (n, mean, std, (n - mean) / std, abs(n - mean) > 3 * std) for k, n in rows.items()}
    same({(r[0], r[1]): r[2:] for r in quality.volume_check_periods(spark, folder).collect()}, want)
