"""Packing token sequences into as few fixed-length training sequences as possible.

Only a text longer than a sequence is cut; everything else stays whole. Lengths
are small integers, so the whole instance is described by how many pieces have
each length, whatever the size of the corpus. That histogram is reduced first by
Martello and Toth's dominance test: a set of pieces that can take the place of
any other set around its largest piece is fixed for good. Best fit, longest first,
packs the remainder. The outcome is a short list of fill patterns, and every
piece finds its slot from its rank among the pieces of its length.

Defined results: null and empty texts become one piece that holds the end id
only; repeated rows are packed as often as they occur; an empty table gives an
empty result.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storagebench.llm.tokens import default_tokenizer, word_encoder
from storagebench.session import cut_lineage

PIECES_PER_RANKING = 10_000


def token_pieces(docs: DataFrame, capacity: int, tokenizer: str, end_id: int = 0) -> DataFrame:
    """The pieces of at most ``capacity`` tokens of each row's text, with checksums of their ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            row = 0
            for ids, edges in encoder.encode(batch.column(1), end_id):
                data = ids.astype("<u4")
                rows, starts, lengths, sums = [], [], [], []
                for i, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())):
                    for at in range(a, b, capacity):
                        end = min(at + capacity, b)
                        rows.append(row + i)
                        starts.append(at - a)
                        lengths.append(end - at)
                        sums.append(zlib.crc32(data[at:end]))
                row += len(edges) - 1
                starts = pa.array(starts, pa.int64())
                pieces = pa.array(np.array(starts) // capacity, pa.int32())
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                columns = [batch.column(0).take(pa.array(rows)), pieces, starts, pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    shape = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, shape)


class _Stock:
    """How many pieces of each length are left, and which lengths occur."""

    def __init__(self, counts: dict[int, int]):
        self.counts = {size: n for size, n in counts.items() if n}
        self.sizes = sorted(self.counts)

    def take(self, size: int, n: int) -> None:
        self.counts[size] -= n
        if not self.counts[size]:
            del self.counts[size]
            del self.sizes[bisect_left(self.sizes, size)]

    def smallest_two(self) -> int:
        first = self.sizes[0]
        return 2 * first if self.counts[first] > 1 else first + self.sizes[1] if len(self.sizes) > 1 else first


def _reduce(stock: _Stock, capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Fix every set that dominates all others around its largest piece; returns (times, set).

    The set of piece ``j`` and its partner ``k`` dominates when any other set with
    ``j`` has a rest no longer than ``k``: when both fill the sequence exactly, or
    when no two pieces fit beside ``j`` and ``k`` is the longest that does. If
    nothing fits beside ``j``, it stays alone.
    """
    fixed = []
    for size in sorted(stock.sizes, reverse=True):
        while left := stock.counts.get(size, 0):
            room = capacity - size
            others = stock.counts.get(room, 0) if room != size else left // 2
            if not stock.sizes or room < stock.sizes[0] or (left == 1 and stock.sizes == [size]):
                fixed.append((left, {size: 1}))
                stock.take(size, left)
            elif others and room != size:
                n = min(left, others)
                fixed.append((n, {size: 1, room: 1}))
                stock.take(size, n)
                stock.take(room, n)
            elif others:
                fixed.append((others, {size: 2}))
                stock.take(size, 2 * others)
            elif size > room and stock.smallest_two() > room:
                partner = stock.sizes[bisect_left(stock.sizes, room + 1) - 1]
                n = min(left, stock.counts[partner])
                fixed.append((n, {size: 1, partner: 1}))
                stock.take(size, n)
                stock.take(partner, n)
            else:
                break
    return fixed


def _best_fit(stock: _Stock, capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Best fit, longest piece first, over groups of sequences that are filled alike."""
    room: list[int] = []  # sorted free lengths of the open groups
    groups: dict[int, list[tuple[int, dict[int, int]]]] = {}

    def put(free: int, times: int, filled: dict[int, int]) -> None:
        if times:
            if free not in groups:
                groups[free] = []
                insort(room, free)
            groups[free].append((times, filled))

    for size in reversed(stock.sizes):
        left = stock.counts[size]
        while left:
            at = bisect_left(room, size)
            if at < len(room):
                free = room[at]
                times, filled = groups[free].pop()
                if not groups[free]:
                    del groups[free], room[at]
            else:
                free, times, filled = capacity, left, {}
            each = free // size
            full = min(times, left // each)
            put(free - full // max(full, 1) * each * size, full, filled | {size: each})
            left -= full * each
            if full < times and 0 < left < each:
                put(free - left * size, 1, filled | {size: left})
                full, left = full + 1, 0
            if filled:
                put(free, times - full, filled)
    return [group for same in groups.values() for group in same]


def fill_patterns(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """How to fill sequences with ``counts[length]`` pieces of each length: (times, pieces by length)."""
    stock = _Stock(counts)
    return _reduce(stock, capacity) + _best_fit(stock, capacity)


def _slots(patterns: list[tuple[int, dict[int, int]]]) -> dict[int, np.ndarray]:
    """By length: the first rank, first sequence, pieces per sequence and offset of each pattern that holds it."""
    slots: dict[int, list[tuple[int, int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for times, filled in patterns:
        offset = 0
        for size, each in filled.items():
            slots.setdefault(size, []).append((used.get(size, 0), sequence, each, offset))
            used[size] = used.get(size, 0) + times * each
            offset += size * each
        sequence += times
    return {size: np.array(rows, np.int64) for size, rows in slots.items()}


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of at most ``capacity``."""
    pieces = cut_lineage(pieces.select("*", F.xxhash64(*pieces.columns).alias("_order")))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    slots = _slots(fill_patterns(counts, capacity))

    parts = max(counts.values(), default=0) // PIECES_PER_RANKING + 1
    split = pieces.withColumn("_part", F.expr(f"pmod(_order, {parts})"))
    by_length = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = split.groupBy("length", "_part").count().select("length", "_part", F.coalesce(F.sum("count").over(by_length), F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_order")) - 1
    ranked = split.withColumn("_rank", rank).join(before, ["length", "_part"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, ranks = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
            for size in np.unique(length).tolist():
                own = np.flatnonzero(length == size)
                first, start, each, at = slots[size][np.searchsorted(slots[size][:, 0], ranks[own], side="right") - 1].T
                sequence[own] = start + (ranks[own] - first) // each
                offset[own] = at + (ranks[own] - first) % each * size
            kept = batch.select(names)
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sequence), pa.array(offset)], [*names, "sequence_id", "offset"])

    names = [c for c in pieces.columns if c != "_order"]
    shape = pieces.select(names).schema.add("sequence_id", "long").add("offset", "long")
    return ranked.select(*names, (F.col("_rank") + F.col("_before")).alias("_rank")).mapInArrow(run, shape)


def pack_documents(docs: DataFrame, capacity: int = 2048, tokenizer: str | None = None, end_id: int = 0) -> DataFrame:
    """Tokenize each row's ``text`` and place its pieces in training sequences.

    Returns per piece ``doc_id``, ``piece``, ``start`` (tokens of the text before
    it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.
    """
    return place_pieces(token_pieces(docs, capacity, tokenizer or default_tokenizer(), end_id), capacity)
