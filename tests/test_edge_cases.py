"""Hand-derived edge cases on small made-up inputs."""

from __future__ import annotations

import re
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from clickflow.operators import attribution, enrich, monitoring, quality, revenue, sessions
from clickflow.operators.transactions import transactions

RAW = "row_id long, client_id string, page_url string, referrer string, timestamp string, event_name string, event_data string, user_agent string"
TX = "transaction_id string, client_id string, transaction_time timestamp, revenue double, channel string, device string"
AS_OF = datetime(2025, 12, 1)


def _raw(spark, rows):
    # Made-up tracking lines for the test.
    return spark.createDataFrame(rows, RAW)


def test_utm_and_channel_rules(spark):
    df = _raw(spark, [
        (1, "c", "https://s.example/p?utm_source=Google#top", None, None, "page_viewed", None, None),
        (2, "c", "https://s.example/p?utm_source=", "https://www.google.com/", None, "page_viewed", None, None),
        (3, "c", "https://s.example/p", "https://reddit.com/", None, "page_viewed", None, None),
        (4, "c", "https://s.example/p", None, None, "page_viewed", None, "Mozilla/5.0 (Linux; Android 14; Tablet)"),
        (5, "c", "/p?a=1&UTM-Source=News&utm_source=x", "https://plumbing.example/", None, "page_viewed", None, None),
    ])
    got = {r.row_id: r for r in enrich.events_enriched(df).collect()}
    assert (got[1].utm_source, got[1].channel) == ("Google#top", "google#top")
    assert got[2].channel == ""
    assert (got[3].channel, got[3].device_category) == ("social", "desktop")
    assert got[4].device_category == "mobile"
    assert (got[5].utm_source_param, got[5].channel) == ("UTM-Source=News", "news")


def test_payload_rules(spark):
    df = _raw(spark, [
        (1, "c", None, None, None, "purchase", "{'revenue':1}", None),
        (2, "c", None, None, None, "purchase", '{"revenue":1} junk', None),
        (3, "c", None, None, None, "purchase", '{"revenue":{"a":1}}', None),
        (4, "c", None, None, None, "purchase", '{"revenue":"12.5","revenue":"7"}', None),
        (5, "c", None, None, None, "purchase", '{"transaction_id":"T","revenue":"1,299.00"}', None),
    ])
    got = {r.row_id: r for r in enrich.event_payload(df).collect()}
    assert [got[i].revenue for i in (1, 2, 3)] == [None, None, None]
    assert got[4].revenue == 7.0
    assert (got[5].transaction_id, got[5].revenue) == ("T", None)


def _events(spark, times, client="c"):
    rows = [(i + 1, client, times[i]) for i in range(len(times))]
    return spark.createDataFrame(rows, "row_id long, client_id string, event_ts timestamp")


def test_session_gap_counts_minute_boundaries(spark):
    d = datetime(2025, 9, 1, 10, 0, 0)
    one = sessions.session_assign(_events(spark, [d, d.replace(minute=30, second=59)])).collect()
    assert {r.session_seq for r in one} == {1}
    two = sessions.session_assign(_events(spark, [d.replace(second=59), d.replace(minute=31)])).collect()
    assert sorted(r.session_seq for r in two) == [1, 2]
    nulls = sessions.session_assign(_events(spark, [None, None, d])).collect()
    assert sorted(r.session_seq for r in nulls) == [1, 2, 3]


def test_time_text_forms(spark):
    noon = datetime(2025, 9, 1, 12)
    forms = {
        "2025-09-01": datetime(2025, 9, 1), "2025-09-01T12:00": noon, "2025-09-01 12:00Z": noon,
        "2025-09-01T14:00+02:00": noon, "2025-09-01 12:00:00": noon, " 2025-09-01T10:30:00-01:30\t": noon,
        "2025-09-01T12:00:00.000250Z": noon.replace(microsecond=250), "2025-09-01Z": None, "2025-09-01T12": None,
        "2025-09-01T12:00:00.1234567Z": None, "2025-02-30T12:00": None, "2025-09-01T25:00Z": None, "2025": None, "": None,
    }
    df = _raw(spark, [(i, "c", None, None, text, None, None, None) for i, text in enumerate(forms)])
    got = {r.row_id: r.event_ts for r in enrich.event_timestamp(df).collect()}
    assert [got[i] for i in range(len(forms))] == list(forms.values())


def test_enrichment_is_short_enough_to_be_compiled(spark, tmp_path, capsys):
    # Java interprets methods over 8,000 bytes, which doubles the time of every line.
    _raw(spark, []).write.parquet(f"{tmp_path}/raw")
    enrich.events_enriched(spark.read.parquet(f"{tmp_path}/raw")).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000


def test_long_session_and_duration(spark):
    d = datetime(2025, 9, 1, 10, 0, 0)
    times = [d + timedelta(minutes=25 * i) for i in range(10)]
    ev = _events(spark, times).withColumns(
        {"page_url": F.lit("p"), "channel": F.lit("direct"), "device_category": F.lit("desktop")}
    )
    (s,) = sessions.sessions(ev).collect()
    assert (s.events_count, s.session_duration_seconds, s.unique_pages) == (10, 13500, 1)
    ev2 = spark.createDataFrame(
        [(1, "c", datetime(2025, 9, 1, 10, 0, 0, 900000), "direct"), (2, "c", datetime(2025, 9, 1, 10, 0, 1, 100000), "social")],
        "row_id long, client_id string, event_ts timestamp, channel string",
    ).withColumns({"page_url": F.lit(None).cast("string"), "device_category": F.lit("mobile")})
    (s2,) = sessions.sessions(ev2).collect()
    assert (s2.session_duration_seconds, s2.channel, s2.unique_pages) == (1, "social", 0)


def test_first_click_window_includes_exactly_seven_days(spark):
    t = datetime(2025, 9, 20, 12, 0, 0)
    ev = spark.createDataFrame(
        [
            (1, "c", t - timedelta(days=7, seconds=1), "too_early", "page_viewed"),
            (2, "c", t - timedelta(days=7), "edge", "page_viewed"),
            (3, "c", t - timedelta(days=2), "middle", "page_viewed"),
            (4, "c", t, "buy", "purchase"),
            (5, None, t, "nobody", "purchase"),
        ],
        "row_id long, client_id string, event_ts timestamp, channel string, event_name string",
    ).withColumns({"transaction_id": F.lit("T1"), "revenue": F.lit(10.0), "device_category": F.lit("desktop")})
    got = {r.client_id: r for r in attribution.attribute(transactions(ev), ev).collect()}
    assert (got["c"].first_click_channel, got["c"].last_click_channel) == ("edge", "buy")
    assert (got[None].first_click_channel, got[None].last_click_channel) == (None, None)


def test_repeated_purchase_adds_revenue(spark):
    ev = spark.createDataFrame(
        [(1, "c", datetime(2025, 9, 1), "purchase", "T", 10.0), (2, "c", datetime(2025, 9, 1), "PURCHASE ", "T", 10.0),
         (3, "c", datetime(2025, 9, 1), "checkout_started", "T", 5.0)],
        "row_id long, client_id string, event_ts timestamp, event_name string, transaction_id string, revenue double",
    ).withColumns({"channel": F.lit("direct"), "device_category": F.lit("desktop")})
    (t,) = transactions(ev).collect()
    assert t.revenue == 20.0


def _tx(spark, revs, t=datetime(2025, 11, 30, 12)):
    return spark.createDataFrame([(f"T{i}", "c", t, r, "direct", "desktop") for i, r in enumerate(revs)], TX)


def test_completeness_rounding_and_statuses(spark):
    s = revenue.completeness_summary(_tx(spark, [1.0] * 19 + [None]), AS_OF).first()
    assert (s.revenue_completeness_pct, s.validation_status_95pct, s.validation_status_98pct) == (Decimal("95.00"), "PASS", "WARNING")
    s = revenue.completeness_summary(_tx(spark, [1.0] + [None] * 31), AS_OF).first()
    assert s.revenue_completeness_pct == Decimal("3.13")
    empty = spark.createDataFrame([], TX)
    e = revenue.completeness_summary(empty, AS_OF).first()
    assert (e.total_transactions, e.transactions_with_revenue, e.revenue_completeness_pct, e.validation_status_95pct) == (0, None, None, "FAIL")
    a = revenue.revenue_alert(empty, AS_OF).first()
    assert (a.alert_severity, a.alert_message) == ("INFO", "Revenue completeness is % - Above threshold of 95.00%")
    b = revenue.revenue_alert(_tx(spark, [1.0, None]), AS_OF).first()
    assert (b.alert_severity, b.gap_from_threshold) == ("CRITICAL", Decimal("45.00"))
    assert b.alert_message == "Revenue completeness is 50.00% (threshold: 95.00%)"


def test_issue_age_and_trend(spark):
    tx = spark.createDataFrame(
        [("T1", "c", datetime(2025, 11, 30, 0, 0, 0), None, "direct", "desktop")], TX
    )
    (i,) = revenue.revenue_issues(tx, datetime(2025, 12, 1, 0, 59, 59)).collect()
    assert i.transaction_age_category == "Last 24 hours"
    days = spark.createDataFrame(
        [("T1", "c", datetime(2025, 11, 1, 10), 5.0, "d", "d"),
         ("T2", "c", datetime(2025, 11, 21, 10), 5.0, "d", "d"), ("T3", "c", datetime(2025, 11, 21, 11), None, "d", "d"),
         ("T4", "c", datetime(2025, 9, 1), None, "d", "d")],
        TX,
    )
    trend = revenue.revenue_trend(days, AS_OF).orderBy("transaction_date").collect()
    assert [r.rolling_7day_completeness_pct for r in trend] == [100.0, 75.0]


def test_spikes_and_malformed_json(spark):
    daily = spark.createDataFrame(
        [(datetime(2025, 9, d).date(), n) for d, n in zip(range(1, 7), [1, 2, 5, 0, 0, 1])],
        "period_start date, distinct_users long",
    )
    assert [r.period_start.day for r in quality.cardinality_spikes(daily).orderBy("period_start").collect()] == [3, 6]
    df = spark.createDataFrame(
        [(1, "5"), (2, "null"), (3, ""), (4, '{"a":'), (5, " "), (6, '{"a":NaN}'), (7, '{"a":1,}')],
        "row_id long, event_properties string",
    )
    assert sorted(r.row_id for r in quality.malformed_json(df).collect()) == [4, 5, 6, 7]


def test_monitoring_thresholds(spark):
    staged_rows = [
        (i, "c", None, None, "2025-09-01T10:00:00Z", "purchase", '{"transaction_id":"T%d","revenue":1}' % (i // 2), None)
        for i in range(12)
    ]
    st = monitoring.staging_rows(_raw(spark, staged_rows))
    m = monitoring.health_measures(st)
    row = m.first()
    assert (row.duplicate_tx_count, row.tx_with_revenue_ratio) == (6, 1.0)
    assert m.select(monitoring.status_column()).first()[0] == "warning"
    assert sorted(r.severity for r in monitoring.alerts(m).collect()) == ["critical", "warning"]
    covered = monitoring.staging_rows(_raw(spark, [(1, "c", None, None, "2025-09-01", "purchase", '{"revenue":"n/a","total":5}', None)]))
    c = monitoring.health_measures(covered).first()
    assert covered.first().revenue_val is None and (c.tx_count, c.tx_with_revenue) == (1, 1)
    empty = monitoring.health_measures(monitoring.staging_rows(_raw(spark, [])))
    e = empty.first()
    assert (e.total_events, e.tx_count, e.tx_with_revenue_ratio, e.total_revenue) == (0, 0, 1.0, Decimal("0.00"))
    assert empty.select(monitoring.status_column()).first()[0] == "critical"
    assert [(r.severity, r.detail) for r in monitoring.alerts(empty).collect()] == [
        ("critical", "total_events=0; tx_with_rev_ratio=100.00%; dup_tx=0")
    ]
