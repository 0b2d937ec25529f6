"""Returning clients, ordered funnels, stored revenue summaries and purged tables. All events are made up for the test."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from clickflow.operators import quantiles, retention
from clickflow.sources.purge import purge

START = datetime(2025, 9, 1, tzinfo=timezone.utc)


def test_client_retention(spark):
    rng = random.Random(3)
    rows = []
    for i in range(900):
        ts = START + timedelta(days=rng.randint(-3, 60), seconds=rng.randint(0, 80_000))
        late = rng.choice([1, 1, 1, -1])
        rows.append((rng.choice([f"c{n}" for n in range(60)] + ["C1", None]), ts + timedelta(days=late), ts.strftime("%Y-%m-%dT%H:%M:%SZ")))
    rows += [("c1", START, None), ("c2", START, "junk"), *rows[:50]]
    weeks = defaultdict(set)
    for client, arrived, text in rows:
        if client and text and text != "junk":
            ts = datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc)
            if START <= ts <= arrived:
                weeks[client].add(ts.date() - timedelta(days=ts.weekday()))
    expected = defaultdict(int)
    for seen in weeks.values():
        for week in seen:
            expected[min(seen), (week - min(seen)).days // 7] += 1
    table = spark.createDataFrame(rows, "client_id string, received_at timestamp, timestamp string")
    found = retention.client_retention(table, START).collect()
    assert {(r.first_week, r.weeks_later): r.clients for r in found} == expected and len(found) == len(expected)
    assert all(r.retention == r.clients / expected[r.first_week, 0] and r.first_week_clients == expected[r.first_week, 0] for r in found)
    assert retention.client_retention(table.limit(0), START).count() == 0


def test_ordered_funnel(spark):
    rng = random.Random(5)
    names = ["product_viewed", "Product_Viewed", "add_to_cart", "purchase", "search", None]
    rows = [
        (rng.choice([f"c{n}" for n in range(80)] + [None]), rng.choice(["ads", "mail", "direct"]),
         rng.choice([START + timedelta(hours=6 * rng.randint(0, 300))] * 30 + [None]), rng.choice(names))
        for _ in range(1500)
    ]
    rows += rows[:100]
    week = timedelta(days=7)
    times = defaultdict(lambda: defaultdict(list))
    for client, channel, ts, name in sorted((r for r in rows if r[0] and r[2]), key=lambda r: r[2]):
        times[client][(name or "").lower()].append((ts, channel))
    clients = defaultdict(lambda: [set(), set(), set()])
    for client, steps in times.items():
        carts, buys = ([ts for ts, _ in steps[kind]] for kind in ("add_to_cart", "purchase"))
        for ts, channel in steps["product_viewed"]:
            clients[channel][0].add(client)
            for cart in carts[bisect_left(carts, ts) : bisect_right(carts, ts + week)]:
                clients[channel][1].add(client)
                if buys[bisect_left(buys, cart) : bisect_right(buys, ts + week)]:
                    clients[channel][2].add(client)
    table = spark.createDataFrame(rows, "client_id string, channel string, event_ts timestamp, event_name string")
    found = retention.ordered_funnel(table)
    assert found.columns == ["channel", "view_clients", "cart_clients", "buyer_clients"]
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {c: tuple(map(len, sets)) for c, sets in clients.items()}
    assert retention.ordered_funnel(table.limit(0)).count() == 0


def test_revenue_quantiles_of_any_period(spark, tmp_path):
    rng = random.Random(7)
    rows = [
        (rng.choice(["ads", "mail"]), rng.choice([START + timedelta(days=rng.randint(0, 80))] * 20 + [None]),
         rng.choice([rng.lognormvariate(3, 1)] * 20 + [None, 0.0, -5.0]))
        for _ in range(20_000)
    ]
    table = spark.createDataFrame(rows, "channel string, transaction_time timestamp, revenue double")
    path = str(tmp_path / "summaries")
    for _ in range(2):  # storing the same days again replaces them
        quantiles.store_daily_revenues(table, path)
    since, until = date(2025, 9, 10), date(2025, 11, 5)
    for period, bounds in ((None, {}), (F.lit("all"), {"since": since, "until": until})):
        groups = defaultdict(list)
        for channel, ts, revenue in rows:
            if ts is not None and revenue is not None and (period is None or since <= ts.date() < until):
                groups[channel, ts.date().replace(day=1) if period is None else "all"].append(revenue)
        found = quantiles.revenue_quantiles(spark, path, period, **bounds).collect()
        assert {(r.channel, r.period): r.transactions for r in found} == {k: len(v) for k, v in groups.items()}
        for r in found:
            values = sorted(groups[r.channel, r.period])
            for name, share in quantiles.SHARES.items():
                assert bisect_left(values, r[name]) <= (share + 0.01) * len(values)
                assert bisect_right(values, r[name]) >= (share - 0.01) * len(values)


def test_purge(spark, tmp_path):
    rows = [(i, None if i == 5 else START - timedelta(days=i), "x") for i in range(50)] + [(3, START + timedelta(days=9), "x")] * 2
    table = spark.createDataFrame(rows, "id long, at timestamp, other string")
    for source in (table, None):
        if source is None:
            source = spark.read.parquet(path)
        path, report = purge(source, "rows", "at", START, timedelta(days=30), str(tmp_path))
        kept = [r for r in rows if r[1] is None or r[1] >= START - timedelta(days=30)]
        assert sorted(r.id for r in spark.read.parquet(path).collect()) == sorted(r[0] for r in kept)
        row = report.first()
        assert (row.table_name, row.purged_rows, row.kept_rows) == ("rows", source.count() - len(kept), len(kept))
        assert row.oldest_kept == row.cutoff == (START - timedelta(days=30)).replace(tzinfo=None)
    _, report = purge(table.limit(0), "none", "at", START, timedelta(days=30), str(tmp_path))
    assert tuple(report.first())[2:] == (0, 0, None)
