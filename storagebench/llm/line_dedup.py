"""Removing passages of whole lines that occur before in the corpus.

Lines become ids, and each text a sequence of them. Prefix doubling names every run
of 1, 2, 4, ... lines from the names of its two halves, so two suffixes have the same
name at a length exactly if they agree on that many lines. A run of any length has the
names of the two overlapping powers of two that cover it.

The suffixes of all texts are sorted across tasks, as deep as it takes to hold enough
words, and equal ones by their place in the corpus. Neighbours that agree have a common
prefix of enough words; a stretch of them is an interval of the suffix array. Its first
suffix is the earliest copy and stays, and the run is deleted at all others. A hot
passage fills several ranges of the sort; a table with two rows per range joins them up.

To reach the last lines of a repeated run too, the same is done for the runs that end at
each line. Each line of a longer repeated run has enough words from the run's start up to
it, or lies in the shortest run at that start, so maximal runs go as a whole. Two
neighbouring lines that each have enough words are looked up as a pair too, for the blank
lines between them.

Names are fingerprints of content, which every task derives by itself.

Defined results: lines without a word are kept and skipped when runs are compared;
null texts stay null; rows equal in ``doc_id`` and text count as one document; texts
that end up without a line become empty, and no row is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storagebench.llm.text import Block, mix, text_blocks
from storagebench.operators.aggregates import range_parts

MIN_WORDS = 50


def _suffix_runs(block: Block, min_words: int) -> tuple[np.ndarray, ...]:
    """Text, first line, end line (numbers in the text) and two names of the long-enough runs to look up."""
    row, starts, ends, ids = block.lines()
    word_starts = block.words()[1]
    words = np.searchsorted(word_starts, ends) - np.searchsorted(word_starts, starts)
    number = np.arange(len(row)) - np.searchsorted(row, row)
    real = np.flatnonzero(words > 0)
    row, number, ids, words = row[real], number[real], ids[real], words[real]
    total = np.concatenate([[0], np.cumsum(words)])
    lines = np.arange(len(row))
    end = np.searchsorted(total, total[:-1] + min_words)  # one past the last line of the run
    inside = end <= np.searchsorted(row, row, side="right")
    start = np.searchsorted(total, total[1:] - min_words, side="right") - 1
    new = start >= np.searchsorted(row, row)
    new[new] = end[start[new]] <= lines[new]  # else it is also the shortest run from its start
    pairs = np.flatnonzero((words[:-1] >= min_words) & (words[1:] >= min_words) & (row[:-1] == row[1:]))
    at, end = np.concatenate([lines[inside], start[new], pairs]), np.concatenate([end[inside], lines[new] + 1, pairs + 2])
    length = end - at
    names, first, second = ids, np.zeros(len(at), np.uint64), np.zeros(len(at), np.uint64)
    power = 1
    while len(at):
        now = np.flatnonzero((length >= power) & (length < 2 * power))
        first[now], second[now] = names[at[now]], names[end[now] - power]
        if power * 2 > length.max():
            break
        names = mix(names[:-power] * np.uint64(3) + mix(names[power:] + np.uint64(power)))
        power *= 2
    return row[at], number[at], number[end - 1] + 1, first, mix(second + length.astype(np.uint64))


def _key(docs: DataFrame) -> Column:
    """Tells documents apart, also where ``doc_id`` is null or repeated."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Line runs of at least ``min_words`` words that occur earlier: ``doc_key``, ``first_line`` and ``end_line``.

    Earlier means in a document with a smaller ``doc_id``, or further up in the same one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(2)):
                row, first, end, *names = _suffix_runs(block, min_words)
                rows = pa.array(row + block.first_row)
                columns = [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(first, pa.int32()), pa.array(end, pa.int32())]
                columns += [pa.array(name.view(np.int64)) for name in names]
                yield pa.RecordBatch.from_arrays(columns, ["doc_key", "doc_id", "first_line", "end_line", "a", "b"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    shape = f"doc_key long, doc_id {kind}, first_line int, end_line int, a long, b long"
    runs = docs.select(_key(docs).alias("doc_key"), "doc_id", F.col("text").cast("string")).mapInArrow(run, shape)
    own = ["last", "doc_id", "doc_key", "first_line", "end_line"]
    suffixes = range_parts(runs.withColumn("last", F.col("doc_id").isNull()), "a", "b", *own)
    above = Window.partitionBy("_part", "a", "b").orderBy(*own).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = suffixes.withColumn("kept", F.first(F.struct(*own)).over(above))
    edge = F.struct("a", "b", "kept")
    edges = placed.groupBy("_part").agg(F.min(edge).alias("low"), F.max(edge).alias("high")).select(F.inline(F.array("low", "high")))
    earliest = edges.groupBy("a", "b").agg(F.min("kept").alias("earliest"))  # at most two rows per range
    found = placed.join(F.broadcast(earliest), ["a", "b"], "left").withColumn("kept", F.coalesce("earliest", "kept"))
    overlaps = (F.col("doc_key") == F.col("kept.doc_key")) & (F.col("first_line") < F.col("kept.end_line"))
    return found.where(~overlaps).select("doc_key", "first_line", "end_line")


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, removed: str | None = None) -> DataFrame:
    """``docs`` with all columns, where ``text`` has lost the runs that occur earlier.

    ``removed`` names an additional column for the numbers (from 0) of the lines deleted.
    """
    runs = repeated_runs(docs, min_words).groupBy("doc_key").agg(F.collect_set(F.struct("first_line", "end_line")).alias("runs"))
    lines = F.flatten(F.transform("runs", lambda r: F.sequence(r["first_line"], r["end_line"] - 1)))
    gone = runs.select("doc_key", F.array_sort(F.array_distinct(lines)).alias("gone"))
    # One flag per line up to the last deleted one, so that a text is cut in a single pass.
    before = lambda i: F.coalesce(F.get("gone", i - 1), F.lit(-1))
    flags = F.flatten(F.transform("gone", lambda line, i: F.concat(F.array_repeat(F.lit(False), line - before(i) - 1), F.array(F.lit(True)))))
    cuts = gone.select(F.col("doc_key").alias("cut_key"), "gone", flags.alias("flags"))
    whole = docs.select(_key(docs).alias("doc_key"), F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row"))
    joined = whole.join(cuts, F.col("doc_key") == F.col("cut_key"), "left")
    left = F.array_join(F.filter(F.split("row.text", "\n", -1), lambda line, i: ~F.coalesce(F.get("flags", i), F.lit(False))), "\n")
    text = F.when(F.col("flags").isNull(), F.col("row.text")).otherwise(left)
    kept = [text.alias("text") if name == "text" else F.col(f"row.`{name}`") for name in docs.columns]
    if removed:
        kept.append(F.coalesce("gone", F.array().cast("array<int>")).alias(removed))
    return joined.select(kept)
