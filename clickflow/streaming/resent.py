"""Passing on a stream's new lines without those that were delivered before.

A line is re-sent if the same line came at most ``days`` earlier, itself
re-sent or not. To know that, the job remembers for each line its digest and
when it came, in one small table for each micro-batch, which takes over from
the one before only what is recent enough to matter. Passed lines are stored by delivery. A delivery may come in
several batches and its lines in any order: the first of equal lines is then
found anew, and a line passed too early is taken back.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.functions.keys import row_digest
from clickflow.session import prepare_session
from clickflow.sources.tables import RAW_EVENT_COLUMNS
from clickflow.streaming.deliveries import (
    FILES_PER_TRIGGER, RAW_SCHEMA, StagedPublisher, delivery_stream, path_exists, run_until_caught_up,
)

MEMORY = "line binary, received_at timestamp, row_id long"


def first_lines(memory: DataFrame, days: int) -> DataFrame:
    """The ``row_id`` of remembered lines that no equal line precedes by ``days`` or less."""
    before = F.lag("received_at").over(Window.partitionBy("line").orderBy("received_at"))
    recent = before >= F.col("received_at") - F.lit(timedelta(days=days))
    return memory.withColumn("recent", F.coalesce(recent, F.lit(False))).where("NOT recent").select("row_id")


def recent_lines(memory: DataFrame, days: int) -> DataFrame:
    """The remembered lines that can still matter to deliveries after the newest one."""
    newest = memory.agg(F.max("received_at")).first()[0]
    return memory.where(F.col("received_at") >= F.lit(newest) - F.lit(timedelta(days=days)))


def drop_resent_lines(
    spark: SparkSession, landing_dir: str, state_dir: str, days: int = 7, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Pass on every landed line that is new; return all lines passed so far, with their columns unchanged.

    Lines are the same if their seven event columns are, NULL equal to NULL.
    Deliveries have to land once and in the order of ``received_at``, and
    ``row_id`` tells their lines apart. ``state_dir`` holds the stream's checkpoint, the
    memory of recent lines and the passed lines.
    """
    prepare_session(spark)
    passed = f"{state_dir}/passed"
    publisher = StagedPublisher(passed, f"{state_dir}/staged", "source_file")

    def batch(df: DataFrame, batch_id: int) -> None:
        s = df.sparkSession
        prepare_session(s)
        lines = df.select([f.name for f in RAW_SCHEMA.fields])
        memory, earlier = (f"{state_dir}/memory/batch={n}" for n in (batch_id, batch_id - 1))
        if not path_exists(s, f"{memory}/_SUCCESS"):
            known = lines.select(row_digest(*RAW_EVENT_COLUMNS).alias("line"), "received_at", "row_id")
            if path_exists(s, earlier):
                known = known.unionByName(recent_lines(s.read.schema(MEMORY).parquet(earlier), days))
            # Of equal lines that came at one time only the first can be new; a line sent very often leaves one row for each time.
            known.groupBy("line", "received_at").agg(F.min("row_id").alias("row_id")).write.mode("overwrite").parquet(memory)

        def content() -> DataFrame:
            # At most as many names as a batch takes files.
            touched = [r.source_file for r in lines.select("source_file").distinct().collect()]
            rows = lines
            if path_exists(s, passed):
                rows = rows.unionByName(s.read.schema(RAW_SCHEMA).parquet(passed).where(F.col("source_file").isin(touched)))
            firsts = first_lines(s.read.schema(MEMORY).parquet(memory), days)
            return rows.join(firsts, "row_id", "left_semi").select(lines.columns)

        publisher.publish(s, batch_id, content)

    run_until_caught_up(delivery_stream(spark, landing_dir, files_per_trigger), batch, f"{state_dir}/checkpoint")
    return spark.read.schema(RAW_SCHEMA).parquet(passed).select("row_id", "source_file", "received_at", *RAW_EVENT_COLUMNS)
