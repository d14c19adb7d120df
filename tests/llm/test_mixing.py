"""Mixtures against a plain water-filling of the targets, and repeated rows against the plan."""

from __future__ import annotations

from collections import Counter

import pytest

from storagebench.llm.mixing import cycled_weights, document_sizes, mix_documents, plan_mixture
from tests.llm.rows import ODD, sentence


def plain_targets(sizes, weights, most):
    """Share all words by weight; move what is above ``most`` times a size to the others, again and again."""
    target = {s: sum(sizes.values()) * weights[s] / sum(weights.values()) for s in sizes}
    while over := {s for s in sizes if target[s] > most * sizes[s] * (1 + 1e-12)}:
        excess = sum(target[s] - most * sizes[s] for s in over)
        target |= {s: most * sizes[s] for s in over}
        free = [s for s in sizes if target[s] < most * sizes[s]]
        target |= {s: target[s] + excess * weights[s] / sum(weights[x] for x in free) for s in free}
    return target


def corpus(spark, rows):
    return spark.createDataFrame([(i, text, source, 1, 2) for i, text, source in rows], "doc_id long, text string, source string, size long, copies long")


def many(source, first, n, words):
    return [(first + i, sentence(first + i, words), source) for i in range(n)]


def test_targets_and_copies(spark):
    rows = many("é", 0, 300, 20) + many("b", 1000, 40, 30) + many("a", 2000, 5, 3) + many(None, 3000, 100, 10) + many("", 4000, 60, 15)
    docs = corpus(spark, rows + [(5000, None, "void"), (5001, " \n", "void")]).repartition(7)
    sizes = document_sizes(docs)
    weights = cycled_weights(sizes, (1, 2, 3))
    order = ["", "a", "b", "void", "é", None]
    assert {r.source: r.weight for r in weights.collect()} == {s: i % 3 + 1 for i, s in enumerate(order)}
    planned = plan_mixture(sizes, weights).collect()
    assert len(planned) == docs.count()
    totals = Counter()
    for r in planned:
        totals[r.source] += r.size
    wanted = plain_targets(totals, {s: i % 3 + 1 for i, s in enumerate(order)}, 3)
    for source in order:
        rows_of = [r for r in planned if r.source == source]
        assert {r.source_size for r in rows_of} == {totals[source]}
        assert all(r.target == pytest.approx(wanted[source]) for r in rows_of)
        assert all(r.copies in (int(r.rate), int(r.rate) + (r.rate % 1 > 0)) and r.copies <= 3 for r in rows_of)
        taken = sum(r.copies * r.size for r in rows_of)
        assert abs(taken - wanted[source]) <= max(0.02 * wanted[source], 30)  # within one document
    again = plan_mixture(document_sizes(docs.repartition(2)), weights).collect()
    assert {(r.doc_id, r.copies, r.target) for r in again} == {(r.doc_id, r.copies, r.target) for r in planned}


def test_rows_are_emitted_as_often_as_planned(spark):
    docs = corpus(spark, [(i, text, f"s{(i or 0) % 3}") for i, text in ODD] + many("s9", 100, 50, 8))
    sizes = document_sizes(docs)
    weights = cycled_weights(sizes, (1, 5))
    mixed = mix_documents(docs, weights)
    assert mixed.columns == docs.columns
    planned = Counter()
    for r in plan_mixture(sizes, weights).collect():
        planned[r.doc_id] += r.copies
    assert Counter(r.doc_id for r in mixed.collect()) == +planned
    only = mix_documents(docs, spark.createDataFrame([("s9", 2.0)], "source string, weight double"))
    assert {r.source for r in only.collect()} == {"s9"}
    empty = docs.limit(0)
    assert mix_documents(empty, cycled_weights(document_sizes(empty), (1,))).count() == 0
