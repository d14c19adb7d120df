"""Benchmark items hidden in texts, copied and edited. All texts are made up."""

import random

from storagebench.llm.decontaminate import drop_leaks, find_leaks
from tests.llm.rows import ODD, documents, sentence


def edited(text, share, seed=0):
    rng = random.Random(seed)
    return " ".join("other" if rng.random() < share else word for word in text.split())


def test_copies_are_found_and_clean_texts_stay(spark):
    items = [(1, sentence(100, 40)), (2, sentence(101, 12)), (3, sentence(100, 40)), (4, "too short"), (5, None), (6, "")]
    benchmark = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, doc_id int")
    around = lambda text, k: f"{sentence(k, 50)} {text} {sentence(k + 1, 50)}"
    rows = ODD + [
        (50, around(items[0][1].upper(), 200)),
        (51, around(edited(items[0][1], 0.15), 210)),
        (52, items[1][1]),
        (53, sentence(300, 400)),
        (54, f"{items[0][1]} {items[1][1]}"),
    ]
    docs = documents(spark, rows)
    found = {(r.doc_id, r.item_id): r for r in find_leaks(docs, benchmark).collect()}
    assert set(found) == {(50, 1), (51, 1), (52, 2), (54, 1), (54, 2)}
    assert found[50, 1].score == 1 and (found[50, 1].first_word, found[50, 1].end_word) == (50, 90)
    assert 0.5 <= found[51, 1].score < 1
    clean = drop_leaks(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in clean.collect()) == sorted(i or 0 for i, _ in rows if i not in (50, 51, 52, 54))
    assert find_leaks(docs, benchmark.limit(0)).count() == 0 and find_leaks(docs.limit(0), benchmark).count() == 0


def test_copies_with_evenly_spaced_edits_are_found(spark):
    items = [(i, sentence(400 + i, 40)) for i in range(20)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    spaced = lambda text, step, k: " ".join(f"new{k}" if i % step == k % step else word for i, word in enumerate(text.split()))
    rows = [(i, f"{sentence(500 + i, 30)} {spaced(text, 4 + i % 3, i)} {sentence(600 + i, 30)}") for i, text in items]
    assert {(r.doc_id, r.item_id) for r in find_leaks(documents(spark, rows), benchmark).collect()} == {(i, i) for i, _ in items}


def test_short_items_must_be_there_word_for_word(spark):
    items = [(1, "which river runs past the old mill"), (2, "name three colours"), (3, "The capital?"), (4, "yes"), (5, " ")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [
        (1, f"{sentence(1, 30)} Which river runs past the old mill {sentence(2, 30)}"),
        (2, f"{sentence(1, 30)} which river runs past the new mill {sentence(2, 30)}"),
        (3, "please name three colours"),
        (4, "the\ncapital?"),
        (5, "the capital? yes"),
        (6, "YES"),
        (7, ""),
    ]
    found = {(r.doc_id, r.item_id, r.score) for r in find_leaks(documents(spark, rows), benchmark).collect()}
    assert found == {(1, 1, 1.0), (3, 2, 1.0), (4, 3, 1.0), (6, 4, 1.0)}
    tiny = benchmark.where("item_id = 4")
    assert [r.doc_id for r in drop_leaks(documents(spark, rows), tiny).collect()] == [1, 2, 3, 4, 5, 7]


def plain_score(item, text):
    """Best local alignment of two word lists, cell by cell."""
    above, best = [0] * (len(text) + 1), 0
    for word in item:
        row = [0]
        for j, other in enumerate(text):
            row.append(max(0, above[j] + (2 if word == other else -1), above[j + 1] - 1, row[j] - 1))
        best, above = max(best, *row), row
    return best / (2 * len(item))


def test_scores_equal_plain_alignments(spark):
    rng = random.Random(9)
    items = [(i, sentence(800 + i, rng.randint(8, 30)).split()) for i in range(12)]
    rows = []
    for k in range(120):
        words = list(rng.choice(items)[1])
        for _ in range(rng.randint(0, 12)):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 2)] = rng.choice([[], ["new"], ["two", "more"]])
            words = words or ["none"]
        rows.append((k, sentence(900 + k, 20).split() + words + sentence(1100 + k, 20).split()))
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in items], "item_id long, text string")
    docs = documents(spark, [(k, " ".join(words)) for k, words in rows])
    found = {(r.doc_id, r.item_id): r.score for r in find_leaks(docs, benchmark).collect()}
    grams = lambda words: {tuple(words[i : i + 3]) for i in range(len(words) - 2)}
    wanted = {(k, i): plain_score(item, text) for k, text in rows for i, item in items if grams(item) & grams(text)}
    assert found == {pair: score for pair, score in wanted.items() if score >= 0.5} and len(found) > 60


def test_excerpts_of_long_items_are_found(spark):
    words = sentence(700, 500).split()
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    excerpt = lambda a, b: f"{sentence(701, 90)} {' '.join(words[a:b])} {sentence(702, 400)}"
    rows = [(1, excerpt(0, 200)), (2, excerpt(150, 350)), (3, excerpt(440, 500)), (4, " ".join(words[300:400])), (5, excerpt(100, 120))]
    docs = documents(spark, rows)
    found = {r.doc_id: r for r in find_leaks(docs, benchmark).collect()}
    assert set(found) == {1, 2, 3, 4}
    assert abs(found[2].first_word - 90) < 5 and abs(found[2].end_word - 290) < 5
    assert [r.doc_id for r in drop_leaks(docs, benchmark).collect()] == [5]
