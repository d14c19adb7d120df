"""Rule-based quality filter built on repetition coverage.

Rolling hashes of several n-gram lengths mark the words that lie in n-grams a
text repeats; the share of characters they cover, and the share inside repeated
lines, tell generated or boilerplate text from prose. Texts that are mostly
symbols or capitals fail as well; letters of all alphabets count, also of those
without capitals.

Defined results: a null or empty text has no words and fails; repeated rows are
judged alike; other columns, whatever their names, play no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storagebench.llm.text import Block, ngrams, repeated, text_blocks

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CONTINUATION = (np.arange(256) & 0xC0) == 0x80

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"


@dataclass(frozen=True)
class Rules:
    """Limits of the filter; shares are of the characters in words."""

    min_words: int = 10
    repeat_length: int = 5
    max_repeat_percent: int = 20
    #: n-gram length in words -> largest share of characters inside repeated n-grams
    coverage: dict[int, float] = field(default_factory=lambda: {3: 0.35, 5: 0.20, 8: 0.15, 10: 0.10})
    max_line_coverage: float = 0.30
    max_symbols_per_word: float = 0.30
    max_upper_share: float = 0.50


@cache
def _letter_kinds() -> np.ndarray:
    """For every code point: 2 for a capital, 1 for another letter, else 0."""
    signs = np.arange(0x110000, dtype=np.uint32).view("U1")
    return np.char.isalpha(signs).astype(np.uint8) * (1 + np.char.isupper(signs).astype(np.uint8))


def _letters(data: np.ndarray) -> np.ndarray:
    """The letter kind of each character of UTF-8 text, at its first byte."""
    kinds = _letter_kinds()
    found = np.where(data < 0x80, kinds[data], np.uint8(0))
    first = np.flatnonzero(data >= 0xC0)
    lead = data[first]
    further = 1 + (lead >= 0xE0) + (lead >= 0xF0)
    code = (lead & (0x3F >> further)).astype(np.int64)
    for k in (1, 2, 3):
        longer = further >= k
        code[longer] = code[longer] << 6 | data[np.minimum(first[longer] + k, len(data) - 1)] & 0x3F
    found[first] = kinds[np.minimum(code, len(kinds) - 1)]
    return found


def _covered(starts: np.ndarray, n: int, total: int) -> np.ndarray:
    edge = np.zeros(total + 1, np.int64)
    edge[starts] += 1
    edge[starts + n] -= 1
    return np.cumsum(edge[:-1]) > 0


def _measure(block: Block, rules: Rules) -> dict[str, np.ndarray]:
    row, starts, ends, hashes = block.words()
    rows = block.rows
    visible = np.concatenate([[0], np.cumsum(~_CONTINUATION[block.data], dtype=np.int64)])
    chars = visible[ends] - visible[starts]
    per_row = lambda values: np.bincount(row, values, rows).astype(np.int64)
    n_words, word_chars = np.bincount(row, minlength=rows), per_row(chars)

    share = lambda part, whole: part / np.maximum(whole, 1)
    kept = np.ones(rows, bool)
    repeat_words = np.zeros(rows, np.int64)
    for n in sorted({*rules.coverage, rules.repeat_length}):
        first, grams = ngrams(row, hashes, n)
        twice = repeated(grams ^ (row[first].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)))
        inside = _covered(first[twice], n, len(row))
        if n == rules.repeat_length:
            repeat_words = per_row(inside)
        if n in rules.coverage:
            kept &= share(per_row(chars * inside), word_chars) <= rules.coverage[n]

    line_row, line_starts, line_ends, line_hashes = block.lines()
    word_total = np.searchsorted(starts, line_ends) - np.searchsorted(starts, line_starts)
    real = np.flatnonzero(word_total > 0)
    order = real[np.lexsort((line_starts[real], line_hashes[real], line_row[real]))]
    again = order[1:][(line_hashes[order[1:]] == line_hashes[order[:-1]]) & (line_row[order[1:]] == line_row[order[:-1]])]
    char_total = np.concatenate([[0], np.cumsum(chars)])
    line_chars = char_total[np.searchsorted(starts, line_ends[again])] - char_total[np.searchsorted(starts, line_starts[again])]
    kept &= share(np.bincount(line_row[again], line_chars, rows), word_chars) <= rules.max_line_coverage

    symbols = block.per_text(_SYMBOL[block.data])
    letters = _letters(block.data)
    kept &= share(symbols, n_words) <= rules.max_symbols_per_word
    kept &= share(block.per_text(letters == 2), block.per_text(letters > 0)) <= rules.max_upper_share
    failed = (n_words < rules.min_words) | (100 * repeat_words > rules.max_repeat_percent * n_words)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": symbols,
        "n_dup_lines": np.bincount(line_row[again], minlength=rows),
        "n_repeat_words": repeat_words,
        "base_failed": failed,
        "kept": kept & ~failed,
    }


def _measures(texts: pa.Array, rules: Rules) -> dict[str, np.ndarray]:
    parts = [_measure(block, rules) for block in text_blocks(texts)]
    return {name: np.concatenate([p[name] for p in parts]) for name in parts[0]} if parts else {}


def judge_quality(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Measures and verdict for each row's ``text``, with its ``doc_id``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = _measures(batch.column(1), rules)
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.values())], ["doc_id", *found])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, {MEASURES}")


def keep_good(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns."""
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(_measures(batch.column(place), rules)["kept"]))

    return docs.mapInArrow(run, docs.schema)
