"""Finding benchmark items inside training texts, also when they were edited.

All short word n-grams of the items are seeds, since nothing tells beforehand which of
them an edited copy still has. Where a text holds a seed, the item is aligned with the
words around it by the Smith-Waterman algorithm, which tolerates replaced, missing and
added words. A copy without ``SEED_WORDS`` unchanged words in a row is not found.

A text holds an item if the alignment reaches a share of an exact copy's score, or the
score of ``EXCERPT_WORDS`` matching words, so that excerpts of long items count too.

Items are taken in blocks of a bounded number of words. Each block is sent to all
tasks, so any number of items is searched for, one pass over the texts per block.

Short items occur by chance when they are edited, so those of fewer than
``MIN_ITEM_WORDS`` words must be there word for word, and those of fewer than
``SEED_WORDS`` words must be the whole text.

Defined results: A-Z match a-z; null and empty texts hold no item; items without a word
are not searched for; equal item texts count as one item, the one with the smallest
``item_id``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storagebench.llm.text import Block, ngrams, text_blocks

SEED_WORDS = 3
#: Shorter items are not searched for in edited form.
MIN_ITEM_WORDS = 8
#: Least alignment score, as a share of an exact copy's.
MIN_SCORE = 0.5
#: An alignment that scores like so many matching words counts, however long the item is.
EXCERPT_WORDS = 50
BLOCK_WORDS = 1_000_000
MATCH, MISMATCH, GAP = 2, -1, -1
_FILTER_BITS = np.uint64((1 << 24) - 1)


@dataclass
class Items:
    """A block of items: their words in a row, and where each n-gram occurs."""

    ids: list
    words: np.ndarray
    edges: np.ndarray
    grams: np.ndarray  # sorted hashes
    places: np.ndarray  # first word of each n-gram, in the order of ``grams``
    tiny: dict[tuple[int, ...], int]  # place in ``ids`` of each item too short for an n-gram, by its words

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexes into ``hashes`` and into ``grams`` of the first equal n-gram."""
        if not hasattr(self, "_filter"):
            self._filter = np.zeros(int(_FILTER_BITS) + 1, bool)
            self._filter[self.grams & _FILTER_BITS] = True
        if not len(self.grams):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        maybe = np.flatnonzero(self._filter[hashes & _FILTER_BITS])
        at = np.searchsorted(self.grams, hashes[maybe])
        same = np.flatnonzero(self.grams[np.minimum(at, len(self.grams) - 1)] == hashes[maybe])
        return maybe[same], at[same]


def _load(rows: list) -> Items | None:
    parts = [(block.first_row, *block.words(fold_case=True)) for block in text_blocks(pa.array([r["text"] for r in rows], pa.string()))]
    if not parts:
        return None
    row = np.concatenate([first + row for first, row, *_ in parts])
    words = np.concatenate([hashes for *_, hashes in parts])
    length = np.bincount(row, minlength=len(rows))
    seeded = length >= SEED_WORDS
    few = np.flatnonzero((length > 0) & ~seeded)
    edges = np.searchsorted(row, np.arange(len(rows) + 1))
    tiny = {tuple(words[edges[i] : edges[i + 1]].tolist()): int(seeded.sum()) + k for k, i in enumerate(few.tolist())}
    words, row = words[seeded[row]], (np.cumsum(seeded) - 1)[row[seeded[row]]]
    if not len(words) and not tiny:
        return None
    places, grams = ngrams(row, words, SEED_WORDS)
    order = np.argsort(grams, kind="stable")
    ids = [rows[i]["item_id"] for i in [*np.flatnonzero(seeded).tolist(), *few.tolist()]]
    return Items(ids, words, np.searchsorted(row, np.arange(seeded.sum() + 1)), grams[order], places[order], tiny)


def align(item: np.ndarray, passage: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment scores of rows of word hashes, and the last passage word of each; zero pads items."""
    rows, width = passage.shape
    slope = np.arange(width, dtype=np.int32) * -GAP
    score, best, end = np.zeros((rows, width + 1), np.int32), np.zeros(rows, np.int32), np.zeros(rows, np.int64)
    for i in range(item.shape[1]):
        word = item[:, i : i + 1]
        step = np.where(passage == word, np.int32(MATCH), np.int32(MISMATCH))
        now = np.maximum(np.maximum(score[:, :-1] + step, score[:, 1:] + GAP), 0)
        now = np.maximum.accumulate(now + slope, axis=1) - slope
        now[word[:, 0] == 0] = 0
        score[:, 1:] = now
        place = now.argmax(axis=1)
        top = now[np.arange(rows), place]
        end = np.where(top > best, place, end)
        best = np.maximum(best, top)
    return best, end


def _search(block: Block, items: Items, min_score: float) -> dict[tuple[int, int], tuple[float, int, int]]:
    """The best match of each (text, item): its score, and its first and end word."""
    row, _, _, words = block.words(fold_case=True)
    out: dict[tuple[int, int], tuple[float, int, int]] = {}
    if items.tiny:
        edges = np.searchsorted(row, np.arange(block.rows + 1))
        for i in np.flatnonzero(np.diff(edges) < SEED_WORDS).tolist():
            item = items.tiny.get(tuple(words[edges[i] : edges[i + 1]].tolist()))
            if item is not None:
                out[i, item] = (1.0, 0, int(edges[i + 1] - edges[i]))
    first, grams = ngrams(row, words, SEED_WORDS)
    at, gram = items.find(grams)
    if not len(at):
        return out
    times = np.searchsorted(items.grams, items.grams[gram], side="right") - gram
    at = np.repeat(first[at], times)
    place = items.places[np.repeat(gram, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)]
    item = np.searchsorted(items.edges, place, side="right") - 1
    length = items.edges[item + 1] - items.edges[item]
    text_start = np.searchsorted(row, row[at])
    begin = at - text_start - (place - items.edges[item])  # where the item would begin in the text
    half = length // 2 + 1
    found = np.unique(np.stack([row[at], item, begin // half], axis=1), axis=0)
    text, item, cell = found.T
    length = items.edges[item + 1] - items.edges[item]
    half = length // 2 + 1
    text_start, text_end = np.searchsorted(row, text), np.searchsorted(row, text, side="right")
    start = np.maximum(text_start + cell * half - half // 2, text_start)
    end = np.minimum(text_start + (cell + 1) * half + length + half // 2, text_end)
    order = np.argsort(length, kind="stable")
    while len(order):
        widest = int((end - start)[order[:256]].max(initial=1))
        part, order = order[: max(1, min(256, (1 << 20) // widest))], order[max(1, min(256, (1 << 20) // widest)) :]
        tall, wide = int(length[part].max()), int((end - start)[part].max())
        reach = lambda base, stop, n: (base[:, None] + np.arange(n), np.arange(n) < (stop - base)[:, None])
        place, real = reach(items.edges[item[part]], items.edges[item[part] + 1], tall)
        left = np.where(real, items.words[np.minimum(place, len(items.words) - 1)], np.uint64(0))
        place, real = reach(start[part], end[part], wide)
        right = np.where(real, words[np.minimum(place, len(words) - 1)], np.uint64(1))
        best, last = align(left, right)
        share = best / (MATCH * length[part])
        least = np.where(length[part] < MIN_ITEM_WORDS, 1.0, min_score)
        hits = np.flatnonzero((share >= least) | (best >= MATCH * EXCERPT_WORDS))
        if not len(hits):
            continue
        # Aligned backwards from its last word, a match ends at its first.
        before = np.where(np.arange(wide) <= last[hits, None], right[hits], np.uint64(1))
        first_word = wide - 1 - align(left[hits, ::-1], before[:, ::-1])[1]
        for i, begin in zip(hits.tolist(), first_word.tolist()):
            k = part[i]
            key, offset = (int(text[k]), int(item[k])), int(start[k] - text_start[k])
            out[key] = max(out.get(key, (0.0, 0, 0)), (float(share[i]), offset + begin, offset + int(last[i]) + 1))
    return out


def _blocks(benchmark: DataFrame) -> Iterator[Items]:
    text = F.col("text").cast("string")
    items = benchmark.select("item_id", text.alias("text")).where("text is not null").groupBy("text").agg(F.min("item_id").alias("item_id"))
    total = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    parts = total // BLOCK_WORDS + 1
    for part in range(parts):
        if loaded := _load(items.where(F.expr(f"pmod(xxhash64(text), {parts}) = {part}")).collect()):
            yield loaded


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The benchmark items found in each text.

    Returns ``doc_id``, ``item_id``, ``score`` (1 for an exact copy; excerpts of long
    items can be below ``min_score``), and the words
    ``first_word`` to ``end_word`` (exclusive) of the text that hold the match.
    """
    kinds = [frame.schema[name].dataType.simpleString() for frame, name in ((docs, "doc_id"), (benchmark, "item_id"))]
    shape = f"doc_id {kinds[0]}, item_id {kinds[1]}, score double, first_word long, end_word long"
    names = [part.split()[0] for part in shape.split(", ")]
    found = docs.sparkSession.createDataFrame([], shape)

    def search(items: Items):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in text_blocks(batch.column(1)):
                    if hits := _search(block, items, min_score):
                        rows = pa.array([block.first_row + text for text, _ in hits])
                        score, first, end = zip(*hits.values())
                        own = pa.array([items.ids[item] for _, item in hits])
                        yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), own, pa.array(score), pa.array(first), pa.array(end)], names)

        return run

    for items in _blocks(benchmark):
        found = found.union(docs.select("doc_id", F.col("text").cast("string")).mapInArrow(search(items), shape))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, with all their columns."""
    place = docs.columns.index("text")

    def clean(items: Items):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kept = np.ones(batch.num_rows, bool)
                for block in text_blocks(batch.column(place)):
                    kept[[block.first_row + text for text, _ in _search(block, items, min_score)]] = False
                yield batch.filter(pa.array(kept))

        return run

    left = docs
    for items in _blocks(benchmark):
        left = left.mapInArrow(clean(items), docs.schema)
    return left
