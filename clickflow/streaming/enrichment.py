"""Incremental enrichment: every landed delivery is enriched and appended once.

The enriched rows go to a Parquet table partitioned by ``source_file``
through Spark's file sink, whose commit log makes each micro-batch's output
visible exactly once: a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators.enrich import ENRICHED_COLUMNS, events_enriched
from clickflow.session import prepare_session
from clickflow.streaming.deliveries import FILES_PER_TRIGGER, delivery_stream


def streaming_enrichment(
    spark: SparkSession, landing_dir: str, state_dir: str, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Enrich all landed deliveries not yet processed; return the enriched events table."""
    prepare_session(spark)
    out = f"{state_dir}/events_enriched"
    enriched = events_enriched(delivery_stream(spark, landing_dir, files_per_trigger), extra_columns=("source_file",))
    query = (
        enriched.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .partitionBy("source_file")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    cols = ["row_id", "source_file"] + [c for c in ENRICHED_COLUMNS if c != "row_id"]
    return spark.read.parquet(out).select(*cols)
