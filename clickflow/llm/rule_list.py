"""Quality rules that can be read: an ordered list of threshold conditions, learned from rated documents.

Each document is summed up by a few statistics. Sequential covering learns one
rule after another: a rule grows by the threshold that best separates the poor
documents left, is cut back on documents that it was not grown on, and takes
the documents that it covers out of the way for the next one. The list becomes
one Spark CASE expression, so judging a table is a plain scan.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = 10_000  # rated documents that the rules are learned from
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
WINDOW = 8  # words in a row that count as repeated text
WORD = re.compile(r"\w+")
STEM = 5  # letters of a word that count
TELLING = 100  # telling words at most
CUTS = 64  # thresholds tried for each statistic

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
SHARES = {
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "stutter_share": "n_stutters / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "dup_lines": "n_dup_lines",
    "telling_words": "n_telling",
}


@dataclass(frozen=True)
class Condition:
    """``name`` is at least ``value``, or less than it."""

    name: str
    least: bool
    value: float

    def holds(self, table: pd.DataFrame) -> np.ndarray:
        return (table[self.name].to_numpy() >= self.value) == self.least

    def __str__(self) -> str:
        return f"{self.name} {'>=' if self.least else '<'} {self.value!r}"


@dataclass(frozen=True)
class RuleList:
    """Rules for poor documents, tried in order, and the word stems that only those use."""

    rules: tuple[tuple[Condition, ...], ...]
    telling: tuple[str, ...] = ()

    def reason(self) -> Column:
        """The first rule that a row's statistics meet, as text; NULL for none."""
        out = F.lit(None).cast("string")
        for rule in reversed(self.rules):
            text = " and ".join(map(str, rule))
            out = F.when(F.expr(text), F.lit(text)).otherwise(out)
        return out


def measure(docs: DataFrame, telling: tuple[str, ...] = (), *keep: str) -> DataFrame:
    """``doc_id``, the columns ``keep`` and the statistics of every row's whole text.

    Words are runs of characters other than ASCII white space. Missing and
    empty texts have no words. Repeated rows are measured alike.
    """
    known = frozenset(telling)
    fields = f"{COUNTS}, n_stutters long, n_capitals long, n_telling long"
    counted = F.pandas_udf(lambda texts: pd.DataFrame([counts_of(t or "", known) for t in texts], columns=range(8)), fields)
    rows = docs.select("doc_id", *keep, counted("text").alias("counted")).select("doc_id", *keep, "counted.*")
    return rows.withColumns({name: F.expr(f"double({share})") for name, share in SHARES.items()})


def counts_of(text: str, telling: frozenset[str]) -> tuple[int, ...]:
    """The counts of one text, in the order of the columns that ``measure`` gives."""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.uint64)
    return (
        len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)), repeated_words(ids), int((ids[1:] == ids[:-1]).sum()),
        sum(map(str.isupper, text)), len(stems_of(text) & telling) if telling else 0,
    )


def stems_of(text: str) -> set[str]:
    """The first letters of the text's words; those that three or more different words share also with a +."""
    stems = Counter([word[:STEM] for word in set(WORD.findall(text.lower()))])
    return {*stems, *[f"{stem}+" for stem, words in stems.items() if words > 2]}


def repeated_words(ids: np.ndarray) -> int:
    """Words inside windows of WINDOW words that occur at least twice in the text."""
    windows = len(ids) - WINDOW + 1
    if windows < 2:
        return 0
    # Word numbers are scattered over 64 bits, then weighted by their place in the window.
    mixed = (ids + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    sums = np.zeros(windows, dtype=np.uint64)
    for place in range(WINDOW):
        sums = sums * np.uint64(0x94D049BB133111EB) + mixed[place : place + windows]
    order = np.argsort(sums, kind="stable")
    same = sums[order[1:]] == sums[order[:-1]]
    repeated = np.zeros(windows, dtype=bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    edges = np.zeros(len(ids) + 1, dtype=np.int64)
    edges[:windows] += repeated
    edges[WINDOW:] -= repeated
    return int((np.cumsum(edges) > 0).sum())


def fit(docs: DataFrame, ratings: DataFrame, sample: int = SAMPLE) -> RuleList:
    """Learn from at most ``sample`` rated documents, picked by a hash of their id.

    ``ratings`` has ``doc_id`` and ``good``; rows without either are ignored.
    Without poor or without good documents there are no rules.
    """
    picked = (
        ratings.where("doc_id IS NOT NULL AND good IS NOT NULL").select("doc_id", F.col("good").cast("boolean").alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(sample)
    )
    rated = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    stems = F.pandas_udf(lambda texts: texts.map(lambda t: sorted(stems_of(t or ""))), "array<string>")
    uses = (
        rated.select("good", F.explode(stems("text")).alias("stem")).groupBy("stem")
        .agg(F.count_if(~F.col("good")).alias("poor"), F.count_if("good").alias("fine"))
        .where("poor >= 5 AND poor >= 50 * fine").orderBy(F.desc("poor"), "stem").limit(TELLING)
    )
    telling = tuple(row.stem for row in uses.collect())
    table = measure(rated, telling, "good").toPandas().sort_values(["doc_id", "good"])
    return RuleList(learn(table[list(SHARES)], ~table["good"].to_numpy(dtype=bool)), telling)


def learn(table: pd.DataFrame, poor: np.ndarray, seed: int = 7) -> tuple[tuple[Condition, ...], ...]:
    """Sequential covering: rules for the rows marked ``poor``, the most useful first.

    It ends when a new rule, cut back on the third of the rows that it was not
    grown on, is wrong there more than once in ten times.
    """
    rules: list[tuple[Condition, ...]] = []
    random = np.random.default_rng(seed)
    while poor.any() and not poor.all():
        held = random.random(len(poor)) < 1 / 3
        rule = _prune(_grow(table[~held], poor[~held]), table[held], poor[held])
        covered = _covers(rule, table)
        if not rule or not _precise(covered, poor) or not _precise(covered & held, poor):
            break
        rules.append(rule)
        table, poor = table[~covered], poor[~covered]
    return tuple(rules)


def _precise(covered: np.ndarray, poor: np.ndarray) -> bool:
    return covered.any() and (covered & ~poor).sum() * 10 <= covered.sum()


def _covers(rule: tuple[Condition, ...], table: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([np.ones(len(table), dtype=bool), *[c.holds(table) for c in rule]])


def _grow(table: pd.DataFrame, poor: np.ndarray) -> tuple[Condition, ...]:
    """Add the condition with the highest information gain until no good row is covered."""
    rule: tuple[Condition, ...] = ()
    while poor.any() and not poor.all():
        before = np.log2(poor.mean())
        best, gain = None, 0.0
        for name in table.columns:
            values = table[name].to_numpy()
            for value in np.unique(np.quantile(values, np.linspace(0, 1, CUTS), method="nearest"))[1:]:
                above = values >= value
                for least, covered in ((True, above), (False, ~above)):
                    hits = (covered & poor).sum()
                    if hits and (new := hits * (np.log2(hits / covered.sum()) - before)) > gain:
                        best, gain = Condition(name, least, float(value)), new
        if best is None:
            break
        rule = (*[c for c in rule if (c.name, c.least) != (best.name, best.least)], best)
        covered = best.holds(table)
        table, poor = table[covered], poor[covered]
    return rule


def _prune(rule: tuple[Condition, ...], table: pd.DataFrame, poor: np.ndarray) -> tuple[Condition, ...]:
    """The beginning of the rule that does best on these rows: poor rows covered less good ones, by share."""
    def worth(length: int) -> float:
        covered = _covers(rule[:length], table)
        return ((covered & poor).sum() - (covered & ~poor).sum()) / max(covered.sum(), 1)

    return rule[: max(range(1, len(rule) + 1), key=worth, default=0)]


def judge(docs: DataFrame, rules: RuleList) -> DataFrame:
    """The statistics of every row, and ``reason``: the first rule it meets, NULL for good documents."""
    return measure(docs, rules.telling).withColumn("reason", rules.reason())
