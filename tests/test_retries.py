"""Retried runs, deliveries in several files, and exports with missing or renamed columns."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from clickflow.functions.timestamps import parse_iso_wall_clock
from clickflow.operators import monitoring as mon
from clickflow.operators import profiling, quality
from clickflow.sources import history
from clickflow.sources.tables import read_clickstream
from clickflow.streaming import monitoring as stream


def test_a_good_retry_leaves_no_alert_of_the_failed_load(spark, small_dir, tmp_path):
    metrics, alerts = f"{tmp_path}/metrics", f"{tmp_path}/alerts"
    now = datetime(2025, 9, 1, 1, 40)
    readable = F.col("timestamp").rlike("^2025-[0-9-]{5}T[0-9:]{8}Z$") & (F.col("event_name") == "search")
    good = mon.staging_rows(read_clickstream(spark, small_dir).where(readable))
    for staged in (good.limit(0), good):
        measures = mon.health_measures(staged)
        raised = mon.alerts(measures).select(F.lit(now).cast("timestamp").alias("run_time"), "*")
        history.append_run(7, mon.metrics_row(measures, now), raised, metrics, alerts)
        stored = history.read_alerts(spark, alerts)
        assert stored.count() == raised.count()
    assert stored.count() == 0 and history.read_metrics(spark, metrics).count() == 1


def test_a_delivery_in_several_files_is_measured_as_a_whole(spark, small_dir, tmp_path):
    raw = read_clickstream(spark, small_dir)
    names = [r.source_file for r in raw.select("source_file").distinct().orderBy("source_file").limit(2).collect()]
    raw = raw.where(F.col("source_file").isin(names))
    landing, state = f"{tmp_path}/landing", f"{tmp_path}/state"
    for part in range(2):
        rows = raw.where(F.pmod("row_id", F.lit(2)) == part).repartition(2)
        rows.write.mode("append").partitionBy("source_file").parquet(landing)
        found = stream.incremental_monitoring(spark, landing, state, files_per_trigger=3)
    staged = mon.staging_rows(raw, keep=("source_file", "received_at"))
    expected = mon.delivery_metrics(staged).select(*stream.DELIVERY_METRIC_COLUMNS)
    assert sorted(found.collect()) == sorted(expected.collect())


def test_rows_without_an_order_id_stay_out_of_the_duplicate_join(spark):
    rows = [(i, None if i % 4 else f"t{i % 8}") for i in range(40)]
    df = spark.createDataFrame(rows, "row_id long, transaction_id string").withColumn("a.b", F.lit("x"))
    found = {r.row_id: r.duplicate_transaction for r in quality.flag_issues(df).collect()}
    assert found == {i: t is not None for i, t in rows}


@pytest.mark.parametrize("renamed", ["Event_Name", "other"])
def test_required_columns_are_matched_by_exact_name(spark, renamed):
    df = spark.createDataFrame([("a", None)], f"{renamed} string, user_id string")
    present = {r.field: r.present for r in quality.required_fields(df).collect()}
    assert not present["event_name"]


def test_wall_clock_needs_a_valid_offset(spark):
    times = ["2025-09-01T10:00:00+25:00", "2025-09-01T10:00:00+02:00"]
    found = spark.createDataFrame([(t,) for t in times], "t string").select(parse_iso_wall_clock(F.col("t"))).collect()
    assert [r[0] for r in found] == [None, datetime(2025, 9, 1, 10)]


def test_an_empty_client_id_is_a_client(spark):
    events = spark.createDataFrame([("", datetime(2025, 9, 1, 10))], "client_id string, event_ts timestamp")
    (day,) = profiling.daily_active_clients(events, date(2025, 9, 1), date(2025, 9, 2)).collect()
    assert (day.events, day.approx_clients) == (1, 1)
