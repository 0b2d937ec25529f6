"""Exact and near copies against brute-force answers on small, odd tables."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from clickflow.llm import exact_dedup, simhash
from clickflow.operators.components import smallest_reachable

SCHEMA = "doc_id long, text string, salt string, digest string"
SPACE = re.compile(r"[ \t\n\x0b\x0c\r]")


def words(rng, n):
    return " ".join(rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(n))


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(5)
    base = [words(rng, n) for n in (1, 3, 30, 200, 20_000)]
    texts = [None, "", " \n", *base, *base, base[2] + "  ", base[2].replace(" ", "\n"), "É a", "É  a", "é a"]
    near = [re.sub(r"\w+", "zz", base[3], count=1), base[3] + " zz"]
    return [(i, t, None, "x") for i, t in enumerate(texts + near + ["same text"] * 300)]


def test_exact_groups(spark, odd_rows):
    groups = defaultdict(list)
    for i, text, *_ in odd_rows:
        groups[SPACE.sub("", text or "")].append((-len(text or ""), i))
    expected = {i: (min(g)[1], len(g), i == min(g)[1]) for g in groups.values() for _, i in g}
    found = exact_dedup.exact_groups(spark.createDataFrame(odd_rows, SCHEMA)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected
    assert len(found) == len(odd_rows)


def test_one_row_of_each_text_stays_whatever_its_id(spark, odd_rows):
    rows = [*odd_rows, odd_rows[3], (None, "no id", None, None), (None, "other", None, None), (None, "no id", None, None)]
    kept = exact_dedup.drop_exact_copies(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "salt", "digest"]
    contents = [SPACE.sub("", r.text or "") for r in kept.collect()]
    assert sorted(contents) == sorted({SPACE.sub("", r[1] or "") for r in rows})


def test_fingerprint_follows_its_definition():
    rng = random.Random(2)
    for text in [None, "", "One", "A b C", words(rng, 4), words(rng, 300), "Ä ä\xa0b c d", words(rng, 40_000)]:
        parts = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(parts[i : i + 4]) for i in range(max(1, len(parts) - 3))] if parts else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text, 4) % 2**64 == bits


@pytest.mark.parametrize("list_rows", [1, 3, 1 << 17])
def test_links_connect_what_few_bits_connect(spark, list_rows):
    rng = random.Random(list_rows)
    prints = {0, 2**64 - 1}
    for _ in range(12):
        point = rng.getrandbits(64)
        for _ in range(8):
            prints.add(point)
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                point ^= 1 << bit
    prints = np.array(sorted(prints), dtype=np.uint64)
    rows = list(zip(prints.view(np.int64).tolist(), range(len(prints))))
    links = simhash.links(spark.createDataFrame(rows, "fingerprint long, node long"), 4, list_rows)
    root = {r.node: r.other for r in smallest_reachable(links).collect()}
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    expected = components(range(len(prints)), zip(*np.nonzero(near)))
    assert {n: root.get(n, n) for n in range(len(prints))} == expected


def test_near_duplicates_on_odd_rows(spark, odd_rows):
    rows = [*odd_rows, odd_rows[3], (None, "no id", None, None)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    group = {r.doc_id: r.component_id for r in found}
    assert group[0] == group[1] == group[2] == 0
    assert group[None] is None
    assert group[6] == group[11] == group[18] == group[19] == 6
    kept = simhash.drop_near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id for r in kept} == set(group.values())


def test_long_chains_find_their_smallest_node(spark):
    rng = random.Random(9)
    names = list(range(200))
    rng.shuffle(names)
    links = [*zip(names, names[1:150]), (names[150], names[151]), (3, 3), (4, None)]
    found = {r.node: r.other for r in smallest_reachable(spark.createDataFrame(links, "node long, other long")).collect()}
    expected = components(names, [e for e in links if None not in e])
    assert {n: found.get(n, n) for n in names} == expected


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.exact_groups(empty).count() == 0
    assert exact_dedup.drop_exact_copies(empty).count() == 0
    assert simhash.drop_near_copies(empty).count() == 0


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(int(a)), find(int(b))
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}
