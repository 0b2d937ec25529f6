"""Removal of boilerplate lines, told by how many sites carry them.

A line that many distinct sites share (licence notes, cookie banners, menus)
says nothing about a document. The number of sites is estimated for all lines
with HyperLogLog sketches, which merge in partial aggregates; only lines whose
estimate is near the threshold are counted exactly.
"""

from __future__ import annotations

from math import ceil

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.operators.tables import free_name, lookup, store

# A line is common on this share of all sites, but never on fewer than FEWEST_SITES, and always on MOST_SITES.
SITE_SHARE = 0.15
FEWEST_SITES, MOST_SITES = 3, 10
MIN_CHARS = 20  # shorter lines are judged together with a neighbour
SPACES = " \t\v\f\r"
LOG_BUCKETS = 10
# Beyond this relative distance from the threshold the estimate decides: more than six standard errors.
NEAR = 0.2


def least_sites(lines: DataFrame) -> int:
    """From how many sites on a line is common, by the number of distinct ``site`` values."""
    sites = lines.select("site").distinct().count()
    return min(MOST_SITES, max(FEWEST_SITES, ceil(sites * SITE_SHARE)))


def common_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """The ``line`` hashes that at least ``min_sites`` distinct ``site`` values share."""
    estimates = store(
        lines.groupBy("line").agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", LOG_BUCKETS)).alias("sites")
        ).where(F.col("sites") >= min_sites * (1 - NEAR)),
        "line_spread",
    )
    near = estimates.where(F.col("sites") <= min_sites * (1 + NEAR)).select("line", F.lit(True).alias("near"))
    exact = (
        lookup(lines, near, "line", "doc_id").where("near").select("line", "site").distinct()
        .groupBy("line").count().where(F.col("count") >= min_sites)
    )
    return estimates.where(F.col("sites") > min_sites * (1 + NEAR)).select("line").unionByName(exact.select("line"))


def drop_common_lines(
    docs: DataFrame, site: str = "source", min_sites: int | None = None, min_chars: int = MIN_CHARS
) -> DataFrame:
    """The documents without the lines that at least ``min_sites`` sites share.

    Without ``min_sites``, it follows from the number of sites (``least_sites``).
    ``text`` is replaced and ``removed_lines`` added (with ``_`` behind its name
    if the documents have such a column); all other columns stay. Lines are
    compared without the white space around them. Short sentences recur by
    chance, so a line shorter than ``min_chars`` goes only if it is common
    together with a short line before or after it, and both have that length. A NULL
    site counts as one site. NULL and empty texts come back as they are. Rows with
    the same id are treated alike, and rows without an id keep all lines.
    """
    held = free_name(docs, "held")
    lines = store(
        docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
            "doc_id",
            F.xxhash64(F.coalesce(F.concat(F.lit("="), site), F.lit("none"))).alias("site"),
            F.explode(F.array_distinct(F.flatten(F.array(*_line_keys(min_chars))))).alias("line"),
        ).where("line != 0"),
        "lines",
    )
    if min_sites is None:
        min_sites = least_sites(lines)
    common = store(common_lines(lines, min_sites).withColumn("common", F.lit(True)), "common_lines")
    found = (
        lookup(lines, common, "line", "doc_id").where("common")
        .groupBy("doc_id").agg(F.collect_set("line").alias(held))
    )
    without = F.pandas_udf(_without, "text string, removed int")
    new = free_name(docs, "new")
    cut = docs.join(found, "doc_id", "left").withColumn(
        new, F.when(F.col(held).isNotNull(), without("text", held, *_line_keys(min_chars)))
    )
    return cut.select(
        *[F.when(F.col(new).isNull(), F.col("text")).otherwise(F.col(f"{new}.text")).alias("text")
          if c == "text" else F.col(c) for c in docs.columns],
        F.coalesce(F.col(f"{new}.removed"), F.lit(0)).alias(free_name(docs, "removed_lines")),
    )


def _without(texts: pd.Series, common: pd.Series, *keys: pd.Series) -> pd.DataFrame:
    """The texts without the lines of which one of the keys is common."""
    rows = []
    for text, known, forward, backward in zip(texts, common, *keys):
        known = set() if known is None else set(known.tolist())
        lines = (text or "").split("\n")
        stays = [line for line, a, b in zip(lines, forward, backward) if a not in known and b not in known] if known else lines
        rows.append(("\n".join(stays), len(lines) - len(stays)))
    return pd.DataFrame(rows, columns=["text", "removed"])


def _line_keys(min_chars: int) -> list[Column]:
    """Two keys for every line: hashes of the line itself, or of a short one with a short next and previous line.

    0 stands for lines that cannot be judged, such as empty ones.
    """
    lines = F.transform(F.split("text", "\n"), lambda line: F.trim(line, F.lit(SPACES)))

    def key(line: Column, other: Column, pair: Column) -> Column:
        both_short = F.length(line).between(1, min_chars - 1) & F.length(other).between(1, min_chars - 1)
        return (
            F.when(F.length(line) >= min_chars, F.xxhash64(line))
            .when(both_short & (F.length(pair) > min_chars), F.xxhash64(pair)).otherwise(0)
        )

    following = F.zip_with(lines, F.slice(lines, F.lit(2), F.size(lines)), lambda x, y: key(x, y, F.concat(x, F.lit("\n"), y)))
    previous = F.zip_with(lines, F.concat(F.array(F.lit("")), lines), lambda x, y: key(x, y, F.concat(y, F.lit("\n"), x)))
    return [following, previous]
