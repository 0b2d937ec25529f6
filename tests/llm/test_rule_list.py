"""Readable quality rules: statistics against a brute-force count, and held-out accuracy."""

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from clickflow.llm import rule_list

WORD = re.compile(r"[^ \t-\r]+")


def brute_counts(text):
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
        sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated),
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "a", "a b\n a b\na b\r\na b", "é|x y z \x1c #", "x " * 3000]
    texts += [" ".join(rng.choices("ab\n|", k=n)) for n in (7, 8, 9, 30, 200)]
    texts += [" ".join(f"w{i % 40}" for i in range(100)), "one line\n" * 5]
    rows = spark.createDataFrame(list(enumerate(texts)) + [(3, "a")], "doc_id long, text string")
    found = rule_list.measure(rows).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        assert tuple(r)[1:6] == brute_counts(texts[r.doc_id] or ""), texts[r.doc_id]


def test_rules_cover_poor_rows_and_spare_good_ones():
    rng = np.random.default_rng(3)
    table = pd.DataFrame({"x": rng.random(3000), "y": rng.random(3000), "noise": rng.random(3000)})
    poor = ((table.x > 0.8) & (table.y < 0.5) | (table.y > 0.9)).to_numpy()
    rules = rule_list.learn(table[:2000], poor[:2000])
    found = np.logical_or.reduce([np.logical_and.reduce([c.holds(table[2000:]) for c in rule]) for rule in rules])
    assert (found == poor[2000:]).mean() > 0.97
    assert all(len({(c.name, c.least) for c in rule}) == len(rule) for rule in rules)


def test_nothing_to_tell_apart(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None), (2, "c")], "doc_id long, text string")
    for rated in ([], [(1, True)], [(1, False), (2, False)], [(None, True), (1, None)]):
        rules = rule_list.fit(docs, spark.createDataFrame(rated, "doc_id long, good boolean"))
        assert rules.rules == ()
        assert rule_list.judge(docs, rules).where("reason IS NULL").count() == 3
    assert rule_list.judge(docs.limit(0), rules).count() == 0


def test_the_first_rule_that_holds_is_the_reason(spark):
    long, short = rule_list.Condition("n_words", True, 3.0), rule_list.Condition("n_words", False, 5.0)
    rules = rule_list.RuleList(((long, short), (long,)))
    docs = spark.createDataFrame([(1, "a b"), (2, "a b c"), (3, "a b c d e")], "doc_id long, text string")
    reasons = {r.doc_id: r.reason for r in rule_list.judge(docs, rules).collect()}
    assert reasons == {1: None, 2: "n_words >= 3.0 and n_words < 5.0", 3: "n_words >= 3.0"}


def test_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").select("doc_id", F.expr("quality = 1 AND toxic = 0").alias("good"))
    rules = rule_list.fit(docs, labels.where("doc_id % 3 > 0"))
    held = labels.where("doc_id % 3 = 0")
    judged = rule_list.judge(docs.join(held, "doc_id"), rules).join(held, "doc_id")
    cases = ("good", "good AND reason IS NULL", "NOT good", "NOT good AND reason IS NOT NULL")
    good, spared, poor, caught = judged.agg(*[F.count_if(F.expr(case)) for case in cases]).first()
    assert spared >= 0.99 * good and caught >= 0.9 * poor
