"""Language model and quality classifier: exact parts against plain counts, learned parts on held-out rows."""

import collections
import math

import numpy as np
from pyspark.sql import functions as F

from storagebench.llm.classifier import fit, score_quality, train
from storagebench.llm.language_model import learn_mixture, score_documents
from tests.llm.rows import ODD, documents, sentence


def test_scores_follow_word_counts(spark):
    rows = ODD + [(100 + i, sentence(i // 4, 80)) for i in range(80)]
    found = score_documents(documents(spark, rows), F.coalesce(F.col("doc_id") % 4 != 1, F.lit(True))).collect()
    tokens = lambda text: [*(text or "").encode().lower().split(), None]
    count = collections.Counter(w for i, t in rows if i is None or i % 4 != 1 for w in tokens(t))
    total, text = sum(count.values()), {i: t for i, t in rows}
    assert len(found) == len(rows)
    for r in found:
        own = tokens(text[r.doc_id])
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(count[w] > 0 for w in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    held_out = [r for r in found if not r.learned and r.doc_id >= 100]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert score_documents(documents(spark, []), F.lit(True)).count() == 0


def test_mixture_weights_maximise_the_likelihood():
    events = np.array([[3, 8.0, 30], [3, 0.0, 70], [5, 4.0, 90], [5, 0.1, 10]])
    weight = learn_mixture(events, 500)
    grid = np.linspace(0, 0.999, 1000)
    for bucket in (3, 5):
        own = events[events[:, 0] == bucket]
        best = grid[np.argmax([(own[:, 2] * np.log(w * own[:, 1] + 1 - w)).sum() for w in grid])]
        assert abs(weight[bucket] - best) < 0.01
    assert weight[4] == 0


def test_classifier_tells_held_out_kinds_apart(spark):
    good = [(i, sentence(i, 80)) for i in range(100)]
    bad = [(100 + i, " ".join(w + "###" for w in sentence(500 + i, 80).split())) for i in range(100)]
    docs = documents(spark, good + bad + [(None, None), (900, "")])
    labels = spark.createDataFrame([(i, int(i < 100)) for i in range(200) if i % 5], "doc_id long, label int")
    scores = {r.doc_id: r for r in score_quality(docs, train(docs, labels)).collect()}
    held_out = [scores[i] for i in range(0, 200, 5)]
    assert sum(r.predicted == (r.doc_id < 100) for r in held_out) >= 39
    assert all(0 <= r.score <= 1 for r in scores.values()) and len(scores) == 202
    blind = score_quality(docs, train(docs, labels.limit(0)))
    assert {r.score for r in blind.collect()} == {0.5}


def test_votes_equal_a_search_of_all_neighbours():
    rng = np.random.default_rng(1)
    terms = rng.random((60, 40)).astype(np.float32)
    model = fit(terms, (terms[:, 0] > 0.5).astype(float), rank=8)
    for row in rng.random((20, 40)).astype(np.float32):
        vector = (row * model.idf) @ model.basis
        cosines = [float(vector @ other / np.linalg.norm(vector)) for other in model.vectors]
        nearest = sorted(range(60), key=lambda i: -cosines[i])[:25]
        weights = [max(cosines[i], 0) ** 8 for i in nearest]
        share = sum(w * model.labels[i] for w, i in zip(weights, nearest)) / sum(weights)
        assert abs(model.score(row[None, :])[0] - share) < 1e-4


def test_scores_are_mixtures_of_two_estimates(spark):
    """The model learned from plain counts: held-out texts set the weights, all learned ones the estimates."""
    rows = [(i, sentence(i // 3, 60) if i % 7 else None) for i in range(90)]
    learned, held = lambda i: i % 4 != 1, lambda i: i % 5 == 0
    found = score_documents(documents(spark, rows), F.col("doc_id") % 4 != 1, F.col("doc_id") % 5 == 0).collect()
    tokens = {i: [*(text or "").encode().lower().split(), None] for i, text in rows}
    pairs = lambda i: zip([None, *tokens[i]], tokens[i])

    def estimates(ids):
        count = collections.Counter(w for i in ids for w in tokens[i])
        both = collections.Counter(p for i in ids for p in pairs(i))
        total = sum(count.values()) + 0.5 * (len(count) + 1)
        return lambda a, b: ((count[b] + 0.5) / total, both[a, b] / max(count[a], 1), int(np.log2(count[a])) + 1 if count[a] else 0)

    main = estimates([i for i, _ in rows if learned(i) and not held(i)])
    seen = collections.Counter()
    for i, _ in rows:
        if learned(i) and held(i):
            for a, b in pairs(i):
                word, pair, bucket = main(a, b)
                seen[bucket, pair / word] += 1
    weight = learn_mixture(np.array([(*cell, n) for cell, n in seen.items()], float))
    full = estimates([i for i, _ in rows if learned(i)])
    for r in found:
        parts = [full(a, b) for a, b in pairs(r.doc_id)]
        score = sum(math.log10(weight[bucket] * pair + (1 - weight[bucket]) * word) for word, pair, bucket in parts)
        assert math.isclose(r.score, score, rel_tol=2e-3)
