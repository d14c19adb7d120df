"""Fingerprints and their groups against pairwise comparison."""

import random

import pytest
import xxhash

from storagebench.llm.simhash import close_links, drop_near_duplicates, near_duplicate_groups
from storagebench.llm.components import connected_components
from tests.llm.rows import ODD, documents, sentence


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    values = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(v >> bit & 1 for v in values) > len(values))


def groups(values, distance):
    left, found = set(values), {}
    while left:
        todo, group = [left.pop()], set()
        while todo:
            value = todo.pop()
            group.add(value)
            near = {other for other in left if (value ^ other).bit_count() <= distance}
            left -= near
            todo += near
        found |= dict.fromkeys(group, frozenset(group))
    return found


def test_groups_equal_pairwise_comparison(spark):
    rows = ODD + [(100 + i, sentence(9, 400) + f" end{i}") for i in range(12)]
    found = near_duplicate_groups(documents(spark, rows)).collect()
    assert sorted(r.fingerprint for r in found) == sorted(f"{plain_fingerprint(t):016x}" for _, t in rows)
    group = groups({int(r.fingerprint, 16) for r in found}, 4)
    for r in found:
        same = [x.doc_id for x in found if int(x.fingerprint, 16) in group[int(r.fingerprint, 16)] and x.doc_id is not None]
        assert r.component_id == min(same)
    assert near_duplicate_groups(documents(spark, [])).count() == 0


@pytest.mark.parametrize("pairwise_limit", [1, 2048])
def test_links_connect_all_close_pairs(spark, pairwise_limit):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(40)}
    for value in list(values)[:8]:
        for _ in range(12):
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                value ^= 1 << bit
            values.add(value)
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = close_links(spark.createDataFrame(signed, "fp long"), 4, pairwise_limit)
    root = {r.node: r.root for r in connected_components(links).collect()}
    wanted = groups(values, 4)
    label = lambda v: root.get(v, v)
    for (a,) in signed:
        for (b,) in signed:
            assert (label(a) == label(b)) == (wanted[a % (1 << 64)] is wanted[b % (1 << 64)])


def test_one_row_of_each_group_stays(spark):
    docs = documents(spark, ODD + [(11, "ONE two three four five"), (None, None)])
    docs = docs.withColumnsRenamed({"source": "_row_key", "kept": "key"})
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r._row_key for r in kept.collect()} == {"src"}
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(3) == 1 and 11 not in ids and 1 in ids and 2 not in ids and None not in ids
