"""Single extreme values, and checks that are counted by hand. All rows are made up for the test."""

import statistics
from datetime import datetime, timedelta, timezone

from clickflow.operators import monitoring, quality, revenue
from clickflow.operators.tables import likely_in
from clickflow.plans.monitoring import load_csv_delivery


def test_one_huge_order_leaves_the_quartiles_exact(spark):
    values = [float(v % 97) for v in range(400)] + [1e15, -1e15, None]
    rows = [(str(i), "c", v) for i, v in enumerate(values)]
    found = revenue.revenue_outliers(spark.createDataFrame(rows, "transaction_id string, client_id string, revenue double")).collect()
    low, _, high = statistics.quantiles([v for v in values if v is not None], n=4, method="inclusive")
    assert {r.revenue: r.side for r in found} == {1e15: "high", -1e15: "low"}
    assert found[0].lower_fence == low - 1.5 * (high - low) and found[0].upper_fence == high + 1.5 * (high - low)


def test_one_event_long_ago_fills_every_period_since(spark):
    times = ["1890-03-05T10:20:00Z", "2025-09-01T00:00:00Z", "2025-09-01T00:59:59Z", None, "N/A"]
    rows = [(i, t) for i, t in enumerate(times)]
    found = quality.volume_check_periods(spark.createDataFrame(rows, "row_id long, event_timestamp string"))
    first, last = datetime(1890, 3, 5, 10), datetime(2025, 9, 1)
    hours = (last - first) // timedelta(hours=1) + 1
    weeks = (last - datetime(1890, 3, 3)) // timedelta(days=7) + 1
    counts = {r.period: (r["count"], r["sum(events)"]) for r in found.groupBy("period").agg({"*": "count", "events": "sum"})
              .withColumnRenamed("count(1)", "count").collect()}
    assert counts == {"hour": (hours, 3), "week": (weeks, 3), "month": (12 * 135 + 7, 3)}
    assert found.select("period", "period_start").distinct().count() == found.count()
    busy = found.where("is_anomaly AND period = 'hour'").orderBy("period_start").collect()
    assert [r.events for r in busy] == [1, 2]


def test_filter_keeps_every_wanted_row(spark):
    rows = spark.range(20_000).selectExpr("IF(id % 50 = 0, NULL, id) AS id", "id AS word")
    wanted = spark.range(0, 20_000, 7)
    kept = likely_in(rows, wanted, "id")
    assert kept.columns == ["id", "word"]
    assert kept.join(wanted, "id").count() == rows.join(wanted, "id").count()
    assert kept.count() < 3000
    assert likely_in(rows, wanted.limit(0), "id").count() == 0


def test_rows_without_identity(spark):
    rows = [(1, None, None), (2, "u", None), (3, None, "c"), (4, "u", "c"), (4, "", " "), (5, "u", None)]
    found = quality.identity_nulls(spark.createDataFrame(rows, "row_id long, user_id string, client_id string")).collect()
    assert [tuple(r) for r in found] == [(2, 3)]


def test_latest_alerts(spark):
    start = datetime(2025, 9, 1, tzinfo=timezone.utc)
    rows = [(i, start + timedelta(hours=i // 2), "warning", "late" if i % 3 else "early", None) for i in range(70)]
    table = spark.createDataFrame(rows + rows[-1:], "run_id long, run_time timestamp, severity string, alert_name string, detail string")
    assert [r.run_id for r in monitoring.latest_alerts(table).collect()] == [69, *range(69, 20, -1)]


def test_csv_delivery(spark, tmp_path):
    delivery = tmp_path / "events.csv"
    delivery.write_text(
        "client_id,page_url,referrer,timestamp,event_name,event_data,user_agent\n"
        'c1,https://shop.example/a,,2025-09-01T10:00:00Z,purchase,"{""order_id"":""o1"",""total"":""7.50""}",agent\n'
        "c2,,,not-a-time,page_viewed,,\n"
    )
    rows = load_csv_delivery(spark, str(delivery), str(tmp_path / "staging")).orderBy("client_id").collect()
    assert [(r.client_id, r.timestamp_parsed, r.transaction_id) for r in rows] == [("c1", datetime(2025, 9, 1, 10), "o1"), ("c2", None, None)]
    assert float(rows[0].revenue_val) == 7.5 and rows[1].revenue_val is None
