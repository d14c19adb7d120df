"""Repeated line runs against a plain search, on texts made up of a few lines."""

import random

import pytest

from storagebench.llm import line_dedup
from storagebench.llm.line_dedup import drop_repeated_lines
from tests.llm.rows import documents, sentence

LINES = ["a b", "c", "d e f", "", "  ", "g h", "c d e f g", "x\x0b"]


def plain(rows, min_words):
    """Deletes every run of enough words, however long, that occurs earlier without overlapping."""
    docs = sorted({row for row in rows if row[1] is not None}, key=lambda r: (r[0] is None, r[0] or 0))
    runs, first = [], {}
    for d, (_, text) in enumerate(docs):
        real = [(k, line) for k, line in enumerate(text.split("\n")) if line.encode().split()]
        for a in range(len(real)):
            words = 0
            for b in range(a, len(real)):
                words += len(real[b][1].encode().split())
                if words >= min_words:
                    run = tuple(line for _, line in real[a : b + 1])
                    runs.append((run, d, real[a][0], real[b][0] + 1))
                    first.setdefault(run, (d, real[b][0] + 1))
    gone = {d: set() for d in range(len(docs))}
    for run, d, a, b in runs:
        if not (first[run][0] == d and a < first[run][1]):
            gone[d].update(range(a, b))
    left = {row: "\n".join(line for k, line in enumerate(row[1].split("\n")) if k not in gone[d]) for d, row in enumerate(docs)}
    return [(i, left.get((i, text))) for i, text in rows]


@pytest.mark.parametrize("ranges", ["one range", "many ranges"])
@pytest.mark.parametrize("min_words", [1, 4, 9, 30])
def test_same_lines_as_a_plain_search(spark, monkeypatch, min_words, ranges):
    rng = random.Random(min_words)
    if ranges == "many ranges":
        split = line_dedup.range_parts
        monkeypatch.setattr(line_dedup, "range_parts", lambda df, *order: split(df.repartition(5), 23, *order))
    rows = [(i, "\n".join(rng.choice(LINES) for _ in range(rng.randint(0, 30)))) for i in range(40)]
    rows += [rows[3], (None, rows[4][1]), (99, None), (98, "")]
    docs = documents(spark, rows)
    found = drop_repeated_lines(docs, min_words)
    assert found.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in found.collect()), key=str) == sorted(plain(rows, min_words), key=str)


def test_first_copy_of_a_passage_stays(spark):
    passage = sentence(4, 51)
    rows = [(1, f"one\n{passage}\ntwo"), (2, f"three\n{passage}"), (3, sentence(5, 51))]
    found = {r.doc_id: (r.text, r.gone) for r in drop_repeated_lines(documents(spark, rows), removed="gone").collect()}
    assert found == {1: (rows[0][1], []), 2: ("three", [1]), 3: (rows[2][1], [])}
    assert drop_repeated_lines(documents(spark, [])).count() == 0


def test_short_last_lines_of_a_passage_go_too(spark):
    passage = f"{sentence(6, 60)}\n{sentence(7, 5)}"
    rows = [(1, passage), (2, f"{passage}\nown words"), (3, passage)]
    assert {r.doc_id: r.text for r in drop_repeated_lines(documents(spark, rows)).collect()} == {1: passage, 2: "own words", 3: ""}


def test_long_texts_and_any_column_names(spark):
    text = "\n".join(sentence(i, 4) for i in range(60_000))
    rows = [(i, t, "a", "b", "c", "d") for i, t in ((1, text), (2, text), (3, "x"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _cut_key string, flags string, gone string, doc_key string")
    found = drop_repeated_lines(docs).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [rows[0], (2, "", *rows[1][2:]), rows[2]]
