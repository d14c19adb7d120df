"""Prefix trees against plain dictionaries of all openings. The conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from storagebench.llm import prefix_trie
from storagebench.llm.prefix_trie import DoubleArray, prefix_nodes

SCHEMA = "conv_id long, turn long, role string, text string, depth long, key string"


def plain_nodes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, ids in members.items():
        words = len(node[-1][1].encode().split()) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(ids) - 1) * words
    found = set()
    for node, ids in members.items():
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        found.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node], leaves[node], saved[node], digest))
    return found


def made_up(rng, n):
    """Conversations that share openings, whole copies, one very long one, and some without turns."""
    texts = ["hello", "hello there", "", "who are you", "a b c", "tell me more about it"]
    found = {}
    for i in range(n):
        conv_id = i * 37 - 500
        if found and rng.random() < 0.3:
            found[conv_id] = list(rng.choice(list(found.values())))
            if rng.random() < 0.5:
                found[conv_id] = found[conv_id][: rng.randint(0, 9)]
        else:
            found[conv_id] = [(rng.choice(["user", "bot"]), rng.choice(texts)) for _ in range(rng.choice([0, 1, 2, 3, 5, 8]))]
    found[n * 37] = [("user", "again and again")] * 300
    return found


@pytest.mark.parametrize("turns_per_trie", [1, 40, 1 << 18])
@pytest.mark.parametrize("broadcast", [0, 1000])
def test_nodes_equal_plain_search(spark, monkeypatch, turns_per_trie, broadcast):
    conversations = made_up(random.Random(turns_per_trie), 250)
    monkeypatch.setattr(prefix_trie, "BROADCAST_NODES", broadcast)
    monkeypatch.setattr(prefix_trie, "TURNS_PER_TRIE", turns_per_trie)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", broadcast > 0)  # else several partitions
    rows = [(c, i if i else None, role, text or None, 1, "k") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    rows += [(None, 1, "user", "nobody", 1, "k")]
    known = spark.createDataFrame([(c, "x") for c in conversations], "conv_id long, turn string")
    try:
        found = [tuple(r) for r in prefix_nodes(spark.createDataFrame(rows, SCHEMA), known).collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found) == len(set(found)) and set(found) == plain_nodes(conversations)


def test_few_and_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_nodes(none).count() == 0
    known = spark.createDataFrame([(4,), (3,)], "conv_id long")
    assert {tuple(r) for r in prefix_nodes(none, known).collect()} == plain_nodes({3: [], 4: []})


def test_double_array_finds_what_was_added():
    rng = np.random.default_rng(3)
    trie, known = DoubleArray(1), {0: set()}
    for _ in range(40):
        parents = [cell for cell in known if not known[cell]]
        pairs = np.unique([(p, i) for p in parents[:30] for i in rng.integers(1, 500, rng.choice([1, 1, 2, 5, 60]))], axis=0)
        trie.add(pairs[:, 0], pairs[:, 1])
        cells = trie.step(pairs[:, 0], pairs[:, 1])
        assert (cells > 0).all() and not set(cells.tolist()) & set(known)
        for (parent, i), cell in zip(pairs.tolist(), cells.tolist()):
            known[parent].add(i)
            known[cell] = set()
    for cell, ids in known.items():
        hits = trie.step(np.full(500, cell), np.arange(500))
        assert set(np.flatnonzero(hits >= 0).tolist()) == ids
