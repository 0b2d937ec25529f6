"""The prefix trie of conversations against tries made of Python tuples. All turns are made up for the test."""

import random
from collections import defaultdict

import pytest

from clickflow.llm import prefix_trie
from clickflow.llm.queries import conversation_prefixes, digest_of_ids

SCHEMA = "conv_id long, turn long, role string, text string, position string"


def brute_nodes(rows, others=()):
    turns = defaultdict(list, {c: [] for c in others})
    for c, turn, role, text, _ in rows:
        if c is not None:
            turns[c].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple((role, text) for *_, role, text in sorted(t)) for c, t in turns.items()}
    members, children = defaultdict(list), defaultdict(set)
    for c, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(c)
            if depth:
                children[path[: depth - 1]].add(path[:depth])
    below, found = {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves = sum(below[c][0] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below[node] = leaves, own + sum(below[c][1] for c in children[node])
        parent = min(members[node[:-1]]) if node else None
        found.add((min(members[node]), len(node), parent, len(members[node]), len(children[node]), *below[node]))
    return found, len(members)


def nodes_of(spark, rows, others=None):
    listed = None if others is None else spark.createDataFrame([(c,) for c in others], "conv_id long")
    nodes, ends = prefix_trie.build_trie(spark.createDataFrame(rows, SCHEMA), listed)
    found = [(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes) for r in nodes.collect()]
    assert ends.count() == ends.distinct().count() == len({r[0] for r in rows if r[0] is not None} | set(others or ()))
    return found


@pytest.fixture
def branching():
    """Conversations that leave each other at many depths, with copies, gaps, ties and missing values."""
    rng = random.Random(2)
    rows, before = [], [[]]
    for c in range(120):
        base = rng.choice(before)
        path = base[: rng.randint(0, len(base))] + [rng.choice(["a", "b", None, "é" * 5, ""]) for _ in range(rng.choice([0, 1, 3, 9]))]
        before.append(path)
        rows += [(c, None if i == 0 else 2 * i, rng.choice(["user"] * 9 + [None]), text, "x") for i, text in enumerate(path)]
    return rows + [(7, 3, "user", "b", "x"), (7, 3, "user", "a", "x"), (None, 1, "user", "a", "x")]


@pytest.mark.parametrize("segment, held", [(256, 1_000_000), (3, 1_000_000), (2, 20)])
def test_against_tuples(spark, branching, monkeypatch, segment, held):
    monkeypatch.setattr(prefix_trie, "SEGMENT", segment)
    monkeypatch.setattr(prefix_trie, "HELD", held)
    found = nodes_of(spark, branching, range(130))
    expected, n_nodes = brute_nodes(branching, range(130))
    assert len(found) == n_nodes and set(found) == expected


def test_one_very_long_conversation_and_many_copies(spark):
    long = [(1, i, "user", str(i % 7), "x") for i in range(3000)]
    copies = [(c, i, "user", str(i % 7), "x") for c in range(2, 400) for i in range(2)]
    found = nodes_of(spark, long + copies)
    expected, n_nodes = brute_nodes(long + copies)
    assert len(found) == n_nodes and set(found) == expected


def test_no_conversations(spark):
    assert nodes_of(spark, []) == []
    assert nodes_of(spark, [], [4, 2]) == [(2, 0, None, 2, 0, 1, 0)]


def test_positions_run_across_tasks(spark):
    rows = [(c, i, "user", str(i), "x") for c in (1, 2) for i in range(500)]
    numbered = prefix_trie.number_turns(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()
    assert sorted((r.conv_id, r.position, r.text) for r in numbered) == sorted((c, i + 1, t) for c, i, _, t, _ in rows)


def test_handles():
    for low in range(40):
        for high in range(low + 1, 41):
            fattest = max(range(low + 1, high + 1), key=lambda n: n & -n)
            assert prefix_trie.handle(low, high) == fattest


def test_digests_of_ids(spark, monkeypatch):
    from hashlib import sha256

    monkeypatch.setattr("clickflow.llm.queries.CHUNK", 4)
    ends = [(bytes([n]), c) for n, count in enumerate((1, 4, 9, 300)) for c in range(5, 5 + count)]
    found = digest_of_ids(spark.createDataFrame(ends, "node binary, conv_id long").repartition(5)).collect()
    expected = {bytes([n]): sha256(",".join(str(c) for m, c in ends if m == bytes([n])).encode()).hexdigest() for n in range(4)}
    assert {bytes(r.node): r.ends_sha256 for r in found} == expected and len(found) == 4
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_prefixes(empty, empty).count() == 0
