"""Streams over deliveries that land again, in parts or in other batches. All lines are made up for the test."""

import os
import random
from datetime import datetime, timedelta

import pytest

from clickflow.sources.tables import RAW_EVENT_COLUMNS
from clickflow.streaming import deliveries, monitoring, resent
from clickflow.streaming.deliveries import RAW_SCHEMA

START = datetime(2025, 9, 2, 1, 40)


def lines(day, first_id, texts):
    """A delivery of ``day``: one purchase for each text, as rows in the order of RAW_SCHEMA."""
    return [
        (first_id + i, START + timedelta(days=day), "c", text, None, "2025-09-01T10:00:00Z", "purchase",
         f'{{"transaction_id": "{text}", "revenue": 5}}', None, f"events_{day:02}.csv")
        for i, text in enumerate(texts)
    ]


def land(spark, landing, rows, clock=[1_700_000_000]):
    """Add one data file; files are read in the order of their time."""
    before = {f for folder, _, files in os.walk(landing) for f in files}
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").partitionBy("source_file").parquet(landing)
    clock[0] += 60
    for folder, _, files in os.walk(landing):
        for f in set(files) - before:
            os.utime(os.path.join(folder, f), (clock[0], clock[0]))


def test_a_delivery_that_lands_again_changes_nothing(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    first, second = lines(0, 0, "abcdefa"), lines(1, 100, "xyz")
    for part in (first[:3], first[3:], second):
        land(spark, landing, part)

    def run():
        metrics = monitoring.incremental_monitoring(spark, landing, state, files_per_trigger=2).collect()
        return sorted(metrics), sorted(monitoring.read_delivery_alerts(spark, state).collect())

    before = run()
    assert [(r.source_file, r.total_events, r.duplicate_tx_count) for r in before[0]] == [("events_00.csv", 7, 1), ("events_01.csv", 3, 0)]
    for part in (first[:5], second, first[2:], first):
        land(spark, landing, part)
    assert run() == before


def brute_new_lines(rows, days):
    seen, new = {}, set()
    for row in sorted(rows, key=lambda r: (r[1], r[0])):
        text = row[2:9]
        if text not in seen or row[1] - seen[text] > timedelta(days=days):
            new.add(row)
        seen[text] = row[1]
    return new


@pytest.mark.parametrize("files_per_trigger", [1, 3])
def test_resent_lines(spark, tmp_path, files_per_trigger):
    rng = random.Random(files_per_trigger)
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    rows = []
    for day in (0, 1, 2, 5, 7, 9, 16, 17, 25):
        delivery = lines(day, 100 * day, [rng.choice("abcdefghijklmnopqrstuvwxyz") * rng.choice([1, 1, 2]) for _ in range(12)])
        rows += delivery
        rng.shuffle(delivery)
        for part in (delivery[:5], delivery[5:]):
            land(spark, landing, part)
        if day == 7:
            resent.drop_resent_lines(spark, landing, state, files_per_trigger=files_per_trigger)
    found = resent.drop_resent_lines(spark, landing, state, files_per_trigger=files_per_trigger)
    assert found.columns == ["row_id", "source_file", "received_at", *RAW_EVENT_COLUMNS]
    assert sorted(map(tuple, found.select(RAW_SCHEMA.names).collect())) == sorted(brute_new_lines(rows, 7))


def test_a_batch_takes_all_files_of_large_deliveries(spark, tmp_path):
    rows = spark.range(60, numPartitions=3).selectExpr("id AS row_id", "concat('day', id % 2) AS source_file")
    rows.write.partitionBy("source_file").parquet(f"{tmp_path}/landing")  # three files for each delivery
    assert deliveries.files_of_deliveries(spark, f"{tmp_path}/landing", 1) == 3
    assert deliveries.files_of_deliveries(spark, f"{tmp_path}/landing", 8) == 24
