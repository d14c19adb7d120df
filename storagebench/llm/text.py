"""Byte-level text measures for Arrow batches, vectorised with numpy.

Words are runs of bytes other than ASCII white space; lines are split at line
feeds. Batches are cut into blocks of a few megabytes (at least one text), so
working memory does not depend on how many rows Spark puts into a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BREAK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that equal inputs, and only those, stay equal."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _span_hashes(data: np.ndarray, codes: np.ndarray, starts: np.ndarray, stop: int) -> np.ndarray:
    """Hash of ``data`` from each start to the next; bytes with code 0 do not count."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(starts, append=stop)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE), dtype=np.uint64)
    first = int(starts[0])
    place = np.arange(first, stop) - np.repeat(starts, lengths)
    return mix(np.add.reduceat(codes[data[first:stop]] * powers[place], starts - first))


class Block:
    """Some consecutive texts of a batch: their bytes, and where each begins."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first_row: int):
        self.data, self.offsets, self.first_row = data, offsets, first_row
        self.rows = len(offsets) - 1

    def strings(self) -> pa.Array:
        """The texts as an Arrow column."""
        return pa.LargeStringArray.from_buffers(self.rows, pa.py_buffer(self.offsets - self.offsets[0]), pa.py_buffer(self.data))

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def words(self, fold_case: bool = False, punctuation: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Row, first byte, end byte and hash of every word; ASCII punctuation can be treated as white space."""
        data = _FOLD[self.data] if fold_case else self.data
        breaks = _SPACE if punctuation else _BREAK
        space = breaks[data]
        before = np.concatenate([[True], space[:-1]]) if len(data) else space
        after = np.concatenate([space[1:], [True]]) if len(data) else space
        filled = self.offsets[:-1][np.diff(self.offsets) > 0]
        before[filled] = True
        after[self.offsets[1:][np.diff(self.offsets) > 0] - 1] = True
        starts = np.flatnonzero(~space & before)
        ends = np.flatnonzero(~space & after) + 1
        codes = np.where(breaks, np.uint64(0), _BYTE_CODES)
        row = np.searchsorted(self.offsets, starts, side="right") - 1
        return row, starts, ends, _span_hashes(data, codes, starts, len(data))

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Row, first byte, end byte and hash of every line, empty ones included."""
        feeds = np.flatnonzero(self.data == 10)
        starts = np.sort(np.concatenate([self.offsets[:-1], feeds + 1]), kind="stable")
        row = np.searchsorted(feeds, self.offsets[:-1])  # feeds before each text
        row = np.repeat(np.arange(self.rows), np.diff(np.append(row, len(feeds))) + 1)
        ends = np.append(starts[1:], len(self.data)) if len(starts) else starts
        is_last = np.append(row[1:] != row[:-1], True) if len(row) else np.zeros(0, bool)
        ends = np.where(is_last, self.offsets[1:][row], ends - 1) if len(row) else ends
        hashes = np.zeros(len(starts), np.uint64)
        some = ends > starts
        codes = _BYTE_CODES.copy()
        codes[10] = 0
        hashes[some] = _span_hashes(self.data, codes, starts[some], len(self.data))
        return row, starts, ends, hashes


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES, rows: int | None = None) -> Iterator[Block]:
    """Cut a string column into blocks of about ``limit`` bytes and at most ``rows`` texts; a null text counts as empty."""
    texts = pa.array([], pa.large_string()) if not len(texts) else texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        end = min(end, row + rows) if rows else end
        yield Block(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], row)
        row = end


def ngrams(row: np.ndarray, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``n`` words inside one text."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    value = np.zeros(count, np.uint64)
    for i in range(n):
        value = value * _BASE + hashes[i : i + count]
    first = np.flatnonzero(row[:count] == row[n - 1 :])
    return first, mix(value[first])


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def texts_as_bytes(texts: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text, one at a time; null counts as empty."""
    for block in text_blocks(texts):
        data = block.data.tobytes()
        for a, b in zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist()):
            yield data[a:b]


def pack_integers(values: np.ndarray) -> bytes:
    """Integers with their bytes of equal weight together, which compresses well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def unpack_integers(data: bytes | pa.Buffer, kind: type | str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()
