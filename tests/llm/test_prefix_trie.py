"""The prefix tree against plain dictionaries, over conversations made up for the test."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from loanlens.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node int, depth int"


def plain_trie(conversations):
    """Rows of the tree for {id: [(role, text), ...]}."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    parents = {p[:-1] for p in members if p}
    for p, convs in members.items():
        children[p[:-1]] += bool(p)
        for d in range(len(p) + 1):
            leaves[p[:d]] += p not in parents
            saved[p[:d]] += (len(convs) - 1) * (len(p[-1][1]) if p else 0)
    digest = lambda p: hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest()
    return sorted(((m[0], len(p), members[p[:-1]][0] if p else -1, len(m), children[p], leaves[p], saved[p], digest(p))
                   for p, m in members.items()))


@pytest.mark.parametrize("piece", [10_000, 20])
def test_tree_equals_dictionaries(spark, piece, monkeypatch):
    monkeypatch.setattr(prefix_trie, "PIECE_NODES", piece)
    monkeypatch.setattr(prefix_trie, "IDS_AT_ONCE", 3)
    draw = random.Random(1)
    turns = {k: [("user", draw.choice("ab")) if i % 2 else ("x", draw.choice(["", "ü😀", "hello"])) for i in range(draw.randint(0, 5))]
             for k in range(120)}
    turns |= {200: [("u", str(i % 7)) for i in range(90)], 201: [("u", str(i % 7)) for i in range(60)] + [("v", "other")] * 9}
    turns |= {k: turns[201] for k in range(300, 310)}
    rows = [(k, i or None, r, t or None, 1, 2) for k, x in turns.items() for i, (r, t) in enumerate(x)] + [(None, 1, "lost", "x", 1, 2)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(k,) for k in [*turns, 5]], "conv_id long")
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(4), ids).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in got) == plain_trie(turns)


def test_no_conversation_no_root(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.prefix_trie(none).count() == 0
    assert prefix_trie.prefix_trie(none, spark.createDataFrame([(3,)], "conv_id long")).count() == 1


def test_totals_of_a_forest_by_centroids():
    draw = random.Random(3)
    parents = [-1 if draw.random() < 0.02 else draw.randrange(max(0, i - 5), i) for i in range(1, 500)]
    parents = [-1, *parents]
    values = np.array([[draw.randrange(9), 1] for _ in parents])
    want = values.copy()
    for i in reversed(range(len(parents))):
        if parents[i] >= 0:
            want[parents[i]] += want[i]
    assert (prefix_trie.piece_totals(parents, values) == want).all()
