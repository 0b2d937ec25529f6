"""Token counts with a stored cache, so that no text is encoded twice by one tokenizer.

The cache is a Parquet table with one folder per tokenizer version. Its rows
hold the digest of a text in normalised form and the number of its tokens.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickflow.operators.tables import lookup_every, store

CACHED_WORDS = 1_000_000
CACHED_CHARS = 64


def normalised(text: Column) -> Column:
    """Missing text is empty, and a run of ASCII white space is one space.

    Tokenizers that drop white space count the same tokens in either form.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+", " ")


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str, limit: int = 2048) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every row.

    ``tokenizer_file`` is a local file that every worker has, for a tokenizer
    that drops white space; no begin or end tokens are added, and the strings
    of special tokens inside a text count as those tokens. ``cache`` is a
    folder that all executors share; counts that it lacks are appended to it.
    Empty and missing texts have 0 tokens. Repeated rows count alike.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(Path(tokenizer_file).read_bytes()).hexdigest()
    folder = f"{cache.rstrip('/')}/version={version}"
    texts = docs.select("doc_id", "text", normalised(F.col("text")).alias("content"))
    digest = F.unhex(F.sha2("content", 256)).alias("digest")
    rows = store(texts.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), digest), "digests")

    schema = "digest binary, n_tokens long"
    misses = texts.select(digest, "content").dropDuplicates(["digest"])
    try:
        misses = misses.join(spark.read.schema(schema).parquet(folder), "digest", "left_anti")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[["digest"]].assign(n_tokens=[token_count(t, tokenizer_file) for t in frame["content"]])

    misses.mapInPandas(encode, schema).write.mode("append").parquet(folder)
    # Two runs at the same time may both have added a text.
    counts = spark.read.schema(schema).parquet(folder).dropDuplicates(["digest"])
    return lookup_every(rows, counts, "digest", "doc_id").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def token_count(text: str, tokenizer_file: str) -> int:
    """Tokens of a text for a tokenizer that drops white space.

    Nothing such a tokenizer does crosses a space, so a text has as many tokens
    as its words have one by one, and a worker encodes a frequent word once.
    """
    tokenizer, known = _tokenizer(tokenizer_file)
    words = text.split(" ")
    new = [w for w in set(words) if w not in known]
    counts = dict(zip(new, map(len, tokenizer.encode_batch_fast(new, add_special_tokens=False))))
    total = sum(known[w] if w in known else counts[w] for w in words)
    if len(known) + len(counts) > CACHED_WORDS:
        known.clear()
    known.update((w, n) for w, n in counts.items() if len(w) <= CACHED_CHARS)
    return total


@lru_cache(maxsize=2)
def _tokenizer(file: str) -> tuple[Tokenizer, dict[str, int]]:
    tokenizer = Tokenizer.from_file(file)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer, {}
