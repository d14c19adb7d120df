"""Runs against a search that compares all words at every period."""

from __future__ import annotations

import random

import numpy as np
import pytest

from storagebench.llm.periodic_runs import find_runs, periodic_runs
from storagebench.llm.text import mix
from tests.llm.rows import ODD, documents, sentence


def plain_runs(words, min_length=6, min_periods=4):
    """Longest stretches of each period, leaving out those that a smaller period explains."""
    found = {}
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                if i + period - start >= max(min_length, min_periods * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def made_up(rng):
    """Words with loops of all lengths, loops within loops, and single words changed."""
    words = []
    for _ in range(rng.randint(1, 6)):
        letters = "ab" if rng.random() < 0.4 else "abcdefghijklmnop"
        unit = [rng.choice(letters) for _ in range(rng.choice([1, 2, 3, 5, 8, 9, 13, 16, 17, 30, 33, 64, 70]))]
        if rng.random() < 0.4:
            unit = unit[: rng.randint(1, 3)] * rng.randint(3, 12) + unit
        size = rng.randint(1, 6 * len(unit))
        words += (unit * 7)[:size]
        if rng.random() < 0.3:
            words[rng.randrange(len(words))] = rng.choice("abz")
    return words


def test_runs_equal_plain_search():
    rng = random.Random(4)
    texts = [made_up(rng) for _ in range(600)]
    texts += [list("abaab" * 40), ["a"] * 500, list("ab" * 300), [format(i, "b").count("1") % 2 and "a" or "b" for i in range(600)]]
    for i in range(0, len(texts), 40):
        part = texts[i : i + 40]
        row = np.repeat(np.arange(len(part)) * 3, [len(words) for words in part])
        hashes = mix(np.array([ord(w) for words in part for w in words], np.uint64))
        found = [[] for _ in part]
        for start, end, period in find_runs(hashes, row).tolist():
            text = row[start] // 3
            first = int(np.searchsorted(row, row[start]))
            found[text].append((start - first, end - start, period))
        assert found == [plain_runs(words, 1) for words in part]


def test_columns_of_odd_texts(spark):
    loop = sentence(5, 90)
    rows = ODD + [(20, f"{loop} " * 5 + "end"), (21, "so\tso so  so so so\nso on and on and on and on and on")]
    found = periodic_runs(documents(spark, rows)).collect()
    by_words = {(r.doc_id, r.n_words, r.collapsed): [tuple(run) for run in r.runs] for r in found}
    for doc_id, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words) if len(words) < 5000 else []
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        left = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert by_words[doc_id, len(words), left] == runs
    assert len(found) == len(rows)
    assert periodic_runs(documents(spark, [])).count() == 0
    few = {r.doc_id: r.runs for r in periodic_runs(documents(spark, rows), min_periods=6).collect()}
    assert few[20] == [] and [run.period for run in few[21]] == [1]
    with pytest.raises(ValueError):
        periodic_runs(documents(spark, rows), min_periods=3)
