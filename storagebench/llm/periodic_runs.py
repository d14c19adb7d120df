"""Finding word sequences that repeat themselves, such as loops of a text generator.

A run is a longest stretch of words in which words ``period`` apart are the same, with
the smallest such period. Runs that hold their period often enough are reported.

Periods up to ``SMALL`` are found by comparing each word with the one that far ahead.
Longer ones are found scale by scale. At scale t, covering periods from t + 1 to 2t, a
string synchronising set picks positions by the hashes of the t-word windows around
them, so a position's choice depends only on the 2t words that follow it. Inside a run
the same choice recurs every period; neighbouring picks with equal context therefore
propose the period, and comparing words gives the run's ends. Windows inside the runs
already found, with at least four periods in t words, are left out of the choice: they
are all alike and would make the set as large as the text, and their periods are known.

Defined results: words are runs of characters other than ASCII white space; null and
empty texts have no run; repeated rows are treated alike; texts are handled whole,
however long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storagebench.llm.text import Block, mix, text_blocks

#: Longest period found by direct comparison.
SMALL = 8
MIN_LENGTH = 6
#: How many periods a run must hold. The scales need the runs of four periods, so no fewer.
MIN_PERIODS = 4
_NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


def _stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First position and end of each stretch of true values."""
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of ``width`` values from each position on; values past the end do not count."""
    padded = np.full(-(-(len(values) + width) // width) * width, _NEVER)
    padded[: len(values)] = values
    parts = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(parts, axis=1).ravel()
    behind = np.minimum.accumulate(parts[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values)], ahead[width - 1 :][: len(values)])


def _equal_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values two arrays share."""
    done, step, limit = 0, 32, min(len(a), len(b))
    while done < limit:
        differ = a[done : min(done + step, limit)] != b[done : min(done + step, limit)]
        if differ.any():
            return done + int(differ.argmax())
        done, step = min(done + step, limit), step * 2
    return limit


def _synchronising_set(windows: np.ndarray, scale: int) -> np.ndarray:
    """Positions whose window, or the one ``scale`` further on, has the smallest hash of all between them."""
    least = _sliding_min(windows, scale + 1)
    last = np.concatenate([windows[scale:], np.full(min(scale, len(windows)), _NEVER)])
    return np.flatnonzero((least != _NEVER) & ((windows == least) | (last == least)))


def _runs_at_scale(words: np.ndarray, windows: np.ndarray, contexts: np.ndarray, scale: int) -> Iterator[tuple[int, int, int]]:
    """Start, end and period of the repetitions with a period from ``scale`` + 1 to twice ``scale``."""
    picked = _synchronising_set(windows, scale)
    picked = picked[np.argsort(contexts[picked], kind="stable")]
    gaps = np.diff(picked)
    near = (contexts[picked[1:]] == contexts[picked[:-1]]) & (gaps > scale) & (gaps <= 2 * scale)
    first, periods = picked[:-1][near], gaps[near]
    order = np.lexsort([first, periods])
    known, end = 0, 0
    for at, period in zip(first[order].tolist(), periods[order].tolist()):
        if period == known and at + period < end:
            continue  # in the run just found
        known, end = period, at + period + _equal_ahead(words[at:], words[at + period :])
        start = at - _equal_ahead(words[:at][::-1], words[: at + period][::-1])
        yield start, end, period


def _with_breaks(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with a value of its own after each text, so nothing repeats across texts; and where the words went."""
    place = np.arange(len(hashes)) + row
    words = mix(np.arange(len(hashes) + (row[-1] + 1 if len(row) else 0), dtype=np.uint64) + np.uint64(1 << 40))
    words[place] = hashes
    return words, place


def find_runs(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Start, end and period of all runs of four periods or more, by start and period.

    ``row`` says which text each word belongs to.
    """
    _, row = np.unique(row, return_inverse=True)
    words, place = _with_breaks(hashes, row)
    found = [np.zeros((0, 3), np.int64)]
    for period in range(1, min(SMALL, len(words) - 1) + 1):
        start, end = _stretches(words[:-period] == words[period:])
        enough = end - start + period >= MIN_PERIODS * period
        found.append(np.stack([start[enough], end[enough] + period, np.full(enough.sum(), period)], axis=1))
    sizes = np.bincount(row) + 1
    at = np.arange(len(words))  # where the words under study come from
    windows, width, scale = words, 1, SMALL
    while len(sizes) and sizes.max() > MIN_PERIODS * scale:
        long = sizes > MIN_PERIODS * scale
        kept = np.repeat(long, sizes)
        at, windows, sizes = at[kept], windows[kept], sizes[long]
        here = words[at]
        while width < scale:
            windows, width = _double(windows, width), 2 * width
        alike = np.zeros(len(at) + 1, np.int64)  # windows that hold a known period at least four times
        runs = np.concatenate(found)
        runs = runs[(runs[:, 2] * MIN_PERIODS <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
        start = np.searchsorted(at, runs[:, 0])
        inside = at[np.minimum(start, len(at) - 1)] == runs[:, 0]
        start, length = start[inside], (runs[:, 1] - runs[:, 0])[inside]
        np.add.at(alike, start, 1)
        np.add.at(alike, start + length - scale + 1, -1)
        chosen = np.where(np.cumsum(alike[:-1]) > 0, _NEVER, windows)
        new = [(at[a], at[a] + b - a, p) for a, b, p in _runs_at_scale(here, chosen, _double(windows, width), scale) if b - a >= MIN_PERIODS * p]
        if new:
            found.append(np.array(new, np.int64))
        scale *= 2
    runs = np.concatenate(found)
    runs = runs[np.lexsort([runs[:, 2], runs[:, 1], runs[:, 0]])]
    again = (np.diff(runs[:, :2], axis=0, prepend=-1) == 0).all(axis=1)  # the same stretch with a multiple of its period
    runs = runs[~again]
    runs = runs[np.lexsort([runs[:, 2], runs[:, 0]])]
    first = np.searchsorted(place, runs[:, 0])
    return np.stack([first, first + runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1)


def _double(names: np.ndarray, width: int) -> np.ndarray:
    """Hashes of windows of twice the width."""
    beyond = mix(np.arange(width, dtype=np.uint64) + np.uint64(1 << 50))[: len(names)]
    return mix(names * np.uint64(3) + mix(np.concatenate([names[width:], beyond]) + np.uint64(width)))


def _collapsed(block: Block, row: np.ndarray, starts: np.ndarray, ends: np.ndarray, kept: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by single spaces."""
    row, starts, ends = row[kept], starts[kept], ends[kept]
    spaced = ends - starts + (np.append(row[1:] == row[:-1], False) if len(row) else 0)
    edges = np.concatenate([[0], np.cumsum(spaced)])
    source = np.repeat(starts - edges[:-1], spaced) + np.arange(edges[-1])
    data = np.append(block.data, np.uint8(32))[source]
    data[edges[1:][spaced > ends - starts] - 1] = 32
    offsets = edges[np.searchsorted(row, np.arange(block.rows + 1))]
    return pa.LargeStringArray.from_buffers(block.rows, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def _examine(block: Block, min_length: int, min_periods: int) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Number of words, runs and collapsed form of each text."""
    row, starts, ends, hashes = block.words()
    runs = find_runs(hashes, row)
    runs = runs[runs[:, 1] - runs[:, 0] >= np.maximum(min_length, min_periods * runs[:, 2])]
    covered = np.zeros(len(row) + 1, np.int64)
    np.add.at(covered, runs[:, 0] + runs[:, 2], 1)
    np.add.at(covered, runs[:, 1], -1)
    text = row[runs[:, 0]]
    first = np.searchsorted(row, np.arange(block.rows + 1))
    fields = [runs[:, 0] - first[text], runs[:, 1] - runs[:, 0], runs[:, 2]]
    structs = pa.StructArray.from_arrays([pa.array(values.astype(np.int64)) for values in fields], ["start", "length", "period"])
    listed = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(block.rows + 1)), pa.int32()), structs)
    return pa.array(np.diff(first).astype(np.int64)), listed, _collapsed(block, row, starts, ends, np.cumsum(covered[:-1]) == 0)


def periodic_runs(docs: DataFrame, min_length: int = MIN_LENGTH, min_periods: int = MIN_PERIODS) -> DataFrame:
    """The runs of each text with at least ``min_length`` words and ``min_periods`` periods (four or more).

    Returns ``doc_id``, ``n_words``, ``runs`` (``start`` as a word number from 0, ``length`` and
    ``period`` in words, by start and period) and ``collapsed``: the words, joined by single
    spaces, without those that lie in a run behind its first period.
    """
    if min_periods < MIN_PERIODS:
        raise ValueError("runs of fewer than four periods are not all found")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                keys = batch.column(0).slice(block.first_row, block.rows)
                yield pa.RecordBatch.from_arrays([keys, *_examine(block, min_length, min_periods)], ["doc_id", "n_words", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    shape = f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, shape)
