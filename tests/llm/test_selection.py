"""Source mix, benchmark leaks, line spread and quality grades."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickflow.llm import decontamination, line_spread, mixing, quality, queries
from clickflow.sources.tables import read_table

DOCS = "doc_id long, text string, source string, target string"


def test_mix_reaches_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "b", "b", "b", "b", "b", "b", None]), int(rng.paretovariate(1.2) * 20)) for i in range(20_000)]
    rows += [(20_000 + i, "tiny", 5) for i in range(10)] + [(30_000, "silent", 0)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weights = spark.createDataFrame([("a", 3), ("b", 1), (None, 2), ("tiny", 9), ("silent", 1)], "source string, weight int")
    plan = mixing.mix_plan(sizes, weights).collect()
    assert len(plan) == len(rows)
    taken, target, size = Counter(), {}, Counter()
    for r in plan:
        taken[r.source] += r.size * r.repeats
        size[r.source] += r.size
        target[r.source] = r.target
        assert 0 <= r.repeats <= 3
    assert target["tiny"] == 150 and target["silent"] == 0
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    for source in target:
        assert target[source] <= 3 * size[source]
        assert taken[source] == pytest.approx(target[source], rel=0.01)
    again = mixing.mix_plan(sizes.repartition(7), weights).collect()
    assert sorted(map(str, plan)) == sorted(map(str, again))


def test_mix_of_odd_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, None, "t"), (None, "a b", "s", None), (2, "", "s", None), (2, "", "s", None)], DOCS)
    assert queries.cycling_weights(docs).collect() == [("s", 1), (None, 2)]
    assert mixing.mix_plan(queries.word_sizes(docs), queries.cycling_weights(docs)).count() == 4
    empty = docs.limit(0)
    assert mixing.mix_plan(queries.word_sizes(empty), queries.cycling_weights(empty)).count() == 0


def test_mix_keeps_the_columns_of_the_documents(spark):
    rows = [(i % 40 or None, "a b c", "s", f"t{i}", i) for i in range(60)] + [(50 + i, "", "s", None, None) for i in range(9)]
    docs = spark.createDataFrame(rows, f"{DOCS}, Size int")
    plan = mixing.mix_plan(queries.word_sizes(docs), queries.cycling_weights(docs), share=0.4)
    taken = mixing.take(docs, plan)
    assert taken.columns == [*docs.columns, "size_", "target_", "repeats"]
    ids = {r.doc_id for r in plan.collect() if r.repeats}
    assert sorted(r[3] for r in taken.collect()) == sorted(r[3] for r in rows if r[0] in ids)
    assert not any(r.repeats for r in plan.collect() if r.size == 0)


def test_weights_follow_code_points_over_many_ranges(spark):
    names = [f"{c}{i}" for c in "aZé~\U0001F600" for i in range(50)]
    docs = spark.createDataFrame([(n,) for n in names] + [(None,)], "source string").repartition(5)
    found = {r.source: r.weight for r in queries.cycling_weights(docs).collect()}
    assert found == {n: i % 3 + 1 for i, n in enumerate([*sorted(names), None])}


def test_closest_passage_equals_the_full_table():
    rng = random.Random(4)
    for _ in range(500):
        pattern = "".join(rng.choices("ab c", k=rng.randint(1, 80)))
        text = "".join(rng.choices("ab c", k=rng.randint(0, 90)))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(pattern, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        assert decontamination.closest(pattern, text) == (min(row), row.index(min(row)))


def test_leaks_with_few_edits_are_found_and_clean_documents_left(spark):
    rng = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyz     "

    def text(n):
        return decontamination.normalise("".join(rng.choices(letters, k=n)))

    items = {i: text(rng.randint(60, 400)) for i in range(60)}
    rows, expected = [], {}
    for doc_id in range(240):
        item = items[doc_id % 60]
        edits = rng.randint(0, int(len(item) * decontamination.EDIT_RATE))
        chars = list(item)
        for at in rng.sample(range(len(item)), edits):
            chars[at] = rng.choice(["", "q", chars[at] + "q"])
        passage = "".join(chars).upper() if doc_id % 4 != 3 else text(200)
        rows.append((doc_id, f"{text(900)}\n{passage}!! {text(300)}", None, None))
        # Taking out a whole word also closes the gap beside it, which is one edit more.
        found, _ = decontamination.closest(item, decontamination.normalise(rows[-1][1]))
        if found <= int(len(item) * decontamination.EDIT_RATE):
            expected[doc_id] = doc_id % 60
    assert len(expected) > 150
    rows += [(900, None, None, None), (901, "", None, None), (None, f"x {items[0]} y", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    table = [*items.items(), (98, None), (99, ""), (97, "the")]
    benchmark = spark.createDataFrame(table, "item_id long, text string")
    for block in (decontamination.BLOCK_CHARS, 3000):
        found = decontamination.find_leaks(docs, benchmark, block_chars=block).collect()
        assert {r.doc_id: r.item_id for r in found} == expected | {None: 0}
    kept = decontamination.drop_leaking(docs, benchmark).collect()
    assert {r.doc_id for r in kept} == {r[0] for r in rows} - set(expected) - {None}
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0
    assert decontamination.find_leaks(docs.limit(0), benchmark).count() == 0


def test_items_without_one_long_word_are_found():
    item = "the committee discussed responsibilities of every local member and then closed the first meeting of the year"
    rate = decontamination.EDIT_RATE
    pieces = decontamination.piece_index([item], rate)
    for word in ("committee ", "discussed ", "meeting "):
        passage = item.replace(word, "")
        found = list(decontamination.leaks_in(f"so {passage} again", [item], pieces, rate))
        assert [(i, edits) for i, edits, _ in found] == [(0, len(word))]


def test_leaks_equal_a_search_of_whole_texts():
    rng = random.Random(14)
    syllables = ["th", "er", "in", "ab", "le ", "on ", "a", "st"]
    items = ["".join(rng.choices(syllables, k=rng.randint(25, 150))).strip() for _ in range(12)]
    rate = decontamination.EDIT_RATE
    pieces = decontamination.piece_index(items, rate)
    seen = 0
    for n in range(150):
        item = list(items[n % 12])
        for at in rng.sample(range(len(item)), rng.randint(0, int(len(item) * rate * 1.2))):
            item[at] = rng.choice(["", "q", item[at] + "e"])
        text = "".join(rng.choices(syllables, k=rng.randint(0, 60))) + "".join(item) + "".join(rng.choices(syllables, k=rng.randint(0, 60)))
        nearest = {i: decontamination.closest(x, text)[0] for i, x in enumerate(items)}
        expected = {i: edits for i, edits in nearest.items() if edits <= int(len(items[i]) * rate)}
        assert {i: edits for i, edits, _ in decontamination.leaks_in(text, items, pieces, rate)} == expected
        seen += len(expected)
    assert seen > 100


def test_lines_of_many_sites_are_removed(spark):
    rng = random.Random(3)
    lines = [f"line number {i} of the small test" for i in range(40)]
    spread = {line: rng.randint(1, 25) for line in lines}
    texts = defaultdict(list)
    for line, sites in spread.items():
        for site in rng.sample(range(30), sites):
            texts[site].append(f" {line}")
    rows = [(s, "\n".join([f"own text of document {s}", "Yes.", *t, ""]), f"site{s}", "t") for s, t in texts.items()]
    rows += [(100 + i, lines[0], "site0", None) for i in range(50)] + [(200, None, "a", None), (201, "", None, None)]
    found = {r.doc_id: r for r in line_spread.drop_common_lines(spark.createDataFrame(rows, DOCS), min_sites=10).collect()}
    sites = Counter(line for line, n in spread.items() for _ in range(n))
    common = {line for line in lines if len({r[2] for r in rows if line in (r[1] or "")}) >= 10}
    assert 5 < len(common) < len(sites)
    for doc_id, text, *_ in rows:
        kept = None if text is None else "\n".join(x for x in text.split("\n") if x.strip() not in common)
        assert found[doc_id].text == kept
    assert line_spread.drop_common_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_few_sites_make_a_line_common_sooner(spark):
    shared = {2: "a line that two sites share", 3: "a line that three sites share", 9: "a line that nine sites share"}
    for sites, common in ((20, {3, 9}), (200, set())):
        rows = [(i, "\n".join([f"own text of document {i}", *(x for n, x in shared.items() if i < n)]), f"s{i}", None) for i in range(sites)]
        found = line_spread.drop_common_lines(spark.createDataFrame(rows, DOCS)).collect()
        assert {r.doc_id: r.removed_lines for r in found} == {i: sum(i < n for n in common) for i in range(sites)}


def test_grades_hold_on_documents_kept_out_of_the_fit(spark, small_dir):
    docs, labels = read_table(spark, small_dir, "documents"), read_table(spark, small_dir, "labels")
    fitted = labels.where("doc_id % 3 != 0").select("doc_id", (F.col("quality") * (2 - F.col("toxic"))).alias("grade"))
    graded = quality.grade(docs, quality.fit(docs, fitted))
    held = graded.join(labels.where("doc_id % 3 = 0"), "doc_id").collect()
    good = [r.kept for r in held if r.quality and not r.toxic]
    poor = [r.kept for r in held if not r.quality]
    assert np.mean(good) > 0.95 and np.mean(poor) < 0.3
    assert all(0 <= r.top_probability <= 1 and 0 <= r.expected_grade <= 2 for r in held)


def test_grades_without_ratings_or_words(spark):
    docs = spark.createDataFrame([(1, None, None, None), (None, "", None, None), (2, "a b", None, None)], DOCS)
    none = spark.createDataFrame([], "doc_id long, grade int")
    model = quality.fit(docs, none)
    assert [r.kept for r in quality.grade(docs, model).collect()] == [True] * 3
    assert quality.keep_good(docs.limit(0), model).count() == 0


def test_line_ends_short_lines_and_clashing_columns(spark):
    menu = ["Home", "Accept all cookies"]
    ends = ["", "\r", " \t", "\t\r"]
    rows = [
        (i, "\n".join([f"own text of document {i}{end}", *(f"{end}{line}{end}" for line in [*menu, "a line that all sites share"]), "And.", "", f"word {i}"]), f"s{i}", i)
        for i, end in enumerate(ends * 3)
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, removed_lines int")
    found = line_spread.drop_common_lines(table, min_sites=5).collect()
    assert len(found) == len(rows) and found[0].__fields__ == [*table.columns, "removed_lines_"]
    for r in found:
        end = ends[r.doc_id % 4]
        assert r.text == f"own text of document {r.doc_id}{end}\nAnd.\n\nword {r.doc_id}"
        assert (r.removed_lines, r.removed_lines_) == (r.doc_id, 3)


def test_short_benchmark_items_are_found_as_whole_words(spark):
    items = [(1, "What is 2 + 2?"), (2, "yes"), (3, ""), (4, None), (5, "what is 2 2"), (6, "Name the capital of Peru.")]
    docs = [(1, "So what is 2+2", None, None), (2, "what is 2 20", None, None), (3, "yes: name THE capital\nof peru", None, None), (4, None, None, None)]
    found = decontamination.find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.edits) for r in found.collect()} == {(1, 1, 0), (1, 5, 0), (3, 6, 0)}


def test_one_large_document_does_not_upset_a_mix(spark):
    rng = random.Random(4)
    rows = [(i, f"s{i % 4}", 5000 if i < 8 else rng.randint(1, 60)) for i in range(2000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weights = spark.createDataFrame([(f"s{i}", w) for i, w in enumerate((5, 6, 7, 8))], "source string, weight long")
    taken, targets = Counter(), {}
    for r in mixing.mix_plan(sizes, weights).collect():
        taken[r.source] += r.size * r.repeats
        targets[r.source] = r.target
    assert all(abs(taken[s] - t) < 0.01 * t for s, t in targets.items()), (taken, targets)
