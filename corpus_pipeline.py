"""Corpus preparation: from raw documents to a training mix, in five stages.

Each stage takes (spark, docs, folder of the tables) and returns the documents
that it keeps; ``run`` stores each stage's result as Parquet and reads it for
the next one, so a lost executor or a later failure never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.llm import decontamination, exact_dedup, mixing, quality, queries, simhash
from clickflow.operators.tables import store
from clickflow.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model, fitted on the labelled ones, rejects."""
    return quality.keep_good(docs, queries.quality_model(spark, read_table(spark, data_dir, "documents"), data_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with nearly the same fingerprint."""
    return simhash.drop_near_copies(docs, queries.SHINGLE, queries.MAX_BITS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return decontamination.drop_leaking(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the training mix, with ``repeats``, how often to read each."""
    return mixing.take(docs, mixing.mix_plan(queries.word_sizes(docs), queries.cycling_weights(docs)))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), "stage")
    return docs
