"""The corpus operators applied to the tables of a folder, one function per job."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import (
    decontamination, exact_dedup, line_spread, mixing, pii, prefix_trie, quality, rule_list, secrets, simhash,
    token_counts, url_filter, whitening,
)
from clickflow.operators.tables import ranked
from clickflow.session import shared_work_dir
from clickflow.sources.tables import read_table

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
SHINGLE, MAX_BITS = 4, 4
CHUNK = 1000  # conversation numbers that are joined to one text before hashing


def word_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words of the whole text."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return docs.select("doc_id", "source", words.cast("long").alias("size"))


def cycling_weights(docs: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources in code point order, NULL last."""
    order = F.col("source").asc_nulls_last()
    return ranked(docs.select("source").distinct(), "place", order).select(
        "source", (F.col("place") % 3 + 1).alias("weight")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix by source weights takes of each document."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.mix_plan(word_sizes(docs), cycling_weights(docs))
    return plan.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source", "repeats"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and the passages found."""
    return decontamination.find_leaks(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def boilerplate_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that many sources share."""
    return line_spread.drop_common_lines(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of all its exact copies."""
    return exact_dedup.exact_groups(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and its group of near copies."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"), SHINGLE, MAX_BITS)
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    found = pii.find_personal_data(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        *[F.regexp_count("fixed", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in pii.KINDS],
        F.sha2("fixed", 256).alias("base_sha256"),
        _in_order(F.filter(F.concat(F.split("fixed", ","), F.split("added", ",")), lambda s: s != "")).alias("spans"),
    )


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quality grade of every document, and whether it is good enough to keep."""
    docs = read_table(spark, data_dir, "documents")
    return quality.grade(docs, quality_model(spark, docs, data_dir))


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> quality.GradeModel:
    """Grades from the labels: 0 for low quality, 1 for toxic, 2 for good documents."""
    labels = read_table(spark, data_dir, "labels")
    grades = labels.select("doc_id", (F.col("quality") * (2 - F.col("toxic"))).alias("grade"))
    return quality.fit(docs, grades)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, counted once per distinct text and kept for later runs.

    The tokenizer's file lies in the folder that TOKENIZER_DIR names.
    """
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents"),
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        shared_work_dir(spark, "corpus/token_counts"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials and random-looking strings in every document."""
    found = secrets.scan(read_table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select(
        "doc_id",
        count("assign"), count("access"), count("hex"),
        F.sha2(joined(F.col("known")), 256).alias("base_sha256"),
        joined(F.array_sort(F.concat("known", "random"))).alias("spans"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or drop every document by two fixed limits and by readable rules learned from the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    rules = rule_list.fit(docs, labels.select("doc_id", F.expr("quality = 1 AND toxic = 0").alias("good")))
    failed = F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    return rule_list.judge(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("reason").isNull()).alias("kept"), "reason",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the four strongest components of the distinct embeddings, with unit variance."""
    found = whitening.whiten(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS long)"))


def conversation_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations, with what sharing it saves and who ends there."""
    nodes, ends = prefix_trie.build_trie(turns, conversations)
    nothing = hashlib.sha256().hexdigest()
    return nodes.join(digest_of_ids(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"),
    )


def digest_of_ids(ends: DataFrame) -> DataFrame:
    """For each ``node``, the SHA-256 of its ``conv_id`` in rising order, joined by commas.

    Such a digest has to be taken in order. The ids are sorted and joined to
    texts by many tasks, so that a node with very many of them leaves little to
    the task that reads its texts, one at a time.
    """
    def join(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            place = frame.groupby("node").cumcount() // CHUNK
            yield frame.groupby(["node", place], sort=False)["conv_id"].agg(
                first="first", ids=lambda ids: ",".join(map(str, ids))
            ).reset_index()[["node", "first", "ids"]]

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, hashlib.sha256()
        for frame in frames:
            done = []
            for new, ids in zip(frame["node"], frame["ids"]):
                if new == node:
                    state.update(b",")
                else:
                    if node is not None:
                        done.append((node, state.hexdigest()))
                    node, state = new, hashlib.sha256()
                state.update(ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame({"node": [node], "ends_sha256": [state.hexdigest()]})

    id_type = ends.schema["conv_id"].dataType.simpleString()
    parts = ends.select("node", "conv_id").orderBy("node", "conv_id").mapInPandas(join, f"node binary, first {id_type}, ids string")
    return parts.repartition("node").sortWithinPartitions("node", "first").mapInPandas(digest, "node binary, ends_sha256 string")


def _in_order(spans: Column) -> Column:
    """Join ``kind:start:end`` texts by start, then in the order of the kinds."""
    kinds = F.array(*map(F.lit, pii.KINDS))
    keyed = F.transform(spans, lambda s: F.struct(
        F.split_part(s, F.lit(":"), F.lit(2)).cast("int").alias("start"),
        F.array_position(kinds, F.split_part(s, F.lit(":"), F.lit(1))).alias("order"), s.alias("span"),
    ))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: s.span), ",")
