"""Delivered raw files as a stream, and idempotent publishing of per-batch results.

Deliveries land as Parquet files under a landing folder (partitioned by
``source_file``); the file source picks them up oldest first. A micro-batch
takes about ``files_per_trigger`` deliveries: one when they arrive one at a
time, several when a backlog is caught up. Large deliveries come in several
files each, and a batch then takes as many more, so that the number of batches,
each of which reads or rewrites stored results, does not grow with their size. Every job keys its results by
``source_file`` (or merges commutatively), so how deliveries are grouped into
batches never changes a result. Progress lives in the query's checkpoint
folder, so a restarted job resumes after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("page_url", T.StringType()),
        T.StructField("referrer", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_data", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)


# Deliveries, of one file each, that a catch-up micro-batch may take at most.
FILES_PER_TRIGGER = 8


def files_of_deliveries(spark: SparkSession, landing_dir: str, deliveries: int) -> int:
    """How many files so many landed deliveries have on average; a file outside a delivery's folder is one of its own."""
    files = spark.read.schema(RAW_SCHEMA).parquet(landing_dir).inputFiles()
    folders = [f.rpartition("/")[0] for f in files]
    landed = {folder if "/source_file=" in folder else f for folder, f in zip(folders, files)}
    return max(deliveries, ceil(deliveries * len(files) / max(1, len(landed))))


def delivery_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Raw lines of newly landed delivery files, oldest file first."""
    return (
        spark.readStream.schema(RAW_SCHEMA)
        .option("maxFilesPerTrigger", files_of_deliveries(spark, landing_dir, files_per_trigger))
        .option("latestFirst", False)
        .parquet(landing_dir)
    )


def run_until_caught_up(stream: DataFrame, batch: Callable[[DataFrame, int], None], checkpoint_dir: str) -> None:
    """Process every delivery available now through ``batch``, then stop."""
    query = (
        stream.writeStream.foreachBatch(batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def write_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

    Rows are clustered by the partition column first, so each partition is
    written by one task as one file instead of one small file per task.
    """
    _replace_partitions(df.repartition(partition_col), path, partition_col)


def _replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


class StagedPublisher:
    """Replace partitions of a stored table exactly once per micro-batch.

    The new content of the touched partitions is first written to a staging
    folder named after the batch id; the staging write's success marker
    makes it final. Publishing then copies the staged partitions over the
    table. If the job stops at any point before Spark commits the batch, the
    rerun of the same batch finds the staged content, skips the computation
    (which would read a partly published table) and repeats only the copy,
    which is idempotent. A staging folder is therefore kept until a later
    batch starts - Spark starts batch n only after committing batch n - 1 -
    and only folders this object wrote are removed.
    """

    def __init__(self, table_path: str, stage_root: str, partition_col: str):
        self.table_path = table_path
        self.stage_root = stage_root.rstrip("/")
        self.partition_col = partition_col
        self._made: dict[int, str] = {}

    def _remove_committed(self, spark: SparkSession, batch_id: int) -> None:
        for done in [b for b in self._made if b < batch_id]:
            fs, hpath = _fs(spark, self._made.pop(done))
            fs.delete(hpath, True)

    def publish(self, spark: SparkSession, batch_id: int, compute: Callable[[], DataFrame]) -> None:
        """Stage (unless already staged) and publish the batch's partitions.

        ``compute`` builds the lazy DataFrame of the new partition contents; it
        is only executed when the batch has not been staged before.
        """
        self._remove_committed(spark, batch_id)
        stage = f"{self.stage_root}/batch={batch_id}"
        content = compute()
        if not path_exists(spark, f"{stage}/_SUCCESS"):
            content.repartition(self.partition_col).write.mode("overwrite").partitionBy(
                self.partition_col
            ).parquet(stage)
            self._made[batch_id] = stage
        staged = spark.read.schema(content.schema).parquet(stage)
        if not staged.isEmpty():
            # The staged files are clustered already.
            _replace_partitions(staged, self.table_path, self.partition_col)
