"""A binary store for token ids: frequent ids take one byte.

Ids are replaced by their frequency rank in the corpus and written in one to four
bytes. Two control bits per id hold its length; control bytes and data bytes lie in
separate runs, so a reader finds all lengths with one table lookup per control byte
and never branches on single ids.

A shard file holds, in this order: ``RVB1``, the sizes of the next two parts as
unsigned 64-bit integers, an Arrow stream with ``doc_id``, ``n_tokens`` and
``data_bytes`` of each text, the control bytes (each text's padded to whole bytes),
and the data bytes. ``vocabulary.bin`` holds the id of each rank as little-endian
unsigned 32-bit integers. Shards follow ``doc_id`` order.

Defined results: null and empty texts hold the end id only; rows with a null
``doc_id`` come first; repeated rows are stored as often as they occur; an empty
table makes a store without shards.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storagebench.llm.files import write_file
from storagebench.llm.text import pack_integers, unpack_integers
from storagebench.llm.tokens import default_tokenizer, release_words, word_encoder
from storagebench.session import new_run_dir

MAGIC = b"RVB1"
IDS_PER_SHARD = 8 << 20
#: Ids handled at once when shards are written and read.
IDS_PER_BLOCK = 1 << 20
#: Byte lengths of the four ids that a control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


def encode_ranks(ranks: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Control bytes and data bytes of unsigned 32-bit values, and where those of each text begin.

    ``edges`` says where each text's values begin and end.
    """
    ranks = ranks.astype("<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    groups = np.concatenate([[0], np.cumsum(-(-np.diff(edges) // 4))])
    padded = np.zeros(4 * groups[-1], np.uint8)
    padded[np.arange(len(ranks)) + np.repeat(4 * groups[:-1] - edges[:-1], np.diff(edges))] = extra
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return control, groups, data, np.concatenate([[0], np.cumsum(extra + 1, dtype=np.int64)])[edges]


def decode_ranks(control: np.ndarray, data: np.ndarray, used: np.ndarray) -> np.ndarray:
    """The values behind control and data bytes; ``used`` flags the slots that hold one."""
    lengths = LENGTHS[control].ravel()[used]
    ends = np.cumsum(lengths, dtype=np.int64)
    values = data[ends - lengths].astype(np.uint32)
    for i in range(1, 4):
        longer = np.flatnonzero(lengths > i)
        values[longer] |= data[ends[longer] - lengths[longer] + i].astype(np.uint32) << np.uint32(8 * i)
    return values


def _tokenize(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """The packed ids of each text, two or four bytes each; the rows with ``counts`` say how often a task saw each id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, total = word_encoder(tokenizer), np.zeros(0, np.int64)
        for batch in batches:
            row = 0
            for ids, edges in encoder.encode(batch.column(1), end_id):
                keys = batch.column(0).slice(row, len(edges) - 1)
                row += len(edges) - 1
                counts = np.bincount(ids, minlength=len(total))
                counts[: len(total)] += total
                total = counts
                ids = ids.astype(np.uint16 if ids.max(initial=0) <= 0xFFFF else np.uint32)
                packed = [pack_integers(ids[a:b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
                yield pa.RecordBatch.from_arrays([keys, pa.array(np.diff(edges)), pa.array(packed, pa.binary()), pa.nulls(len(keys), pa.binary())], names)
        if len(total):
            seen = np.flatnonzero(total)
            summary = [pa.nulls(1, keys.type), pa.array([0], pa.int64()), pa.array([pack_integers(seen.astype(np.int32))]), pa.array([pack_integers(total[seen])])]
            yield pa.RecordBatch.from_arrays(summary, names)

    names = ["doc_id", "n", "ids", "counts"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, n long, ids binary, counts binary")


def _by_frequency(summaries: DataFrame) -> np.ndarray:
    """All ids that occur, the most frequent first; as many as the vocabulary has at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, counts in zip(*batch.columns):
                columns = [pa.array(unpack_integers(ids.as_buffer(), np.int32)), pa.array(unpack_integers(counts.as_buffer(), np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n"])

    counts = summaries.select("ids", "counts").mapInArrow(run, "id int, n long").groupBy("id").agg(F.sum("n").alias("n"))
    ids = counts.toPandas().sort_values(["n", "id"], ascending=[False, True])["id"]
    return ids.to_numpy(np.int64)


def _blocks(counts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut texts with so many ids each into rows of about a million ids."""
    part = np.cumsum(counts) // IDS_PER_BLOCK
    starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
    yield from zip(starts, [*starts[1:], len(counts)])


class _ShardWriter:
    """Gathers encoded texts and writes them as files of the store."""

    def __init__(self, folder: str, number: int, kind: pa.DataType):
        self.folder, self.number, self.part = folder, number, 0
        self.shape = pa.schema({"doc_id": kind, "n_tokens": pa.int64(), "data_bytes": pa.int64()})
        self._clear()

    def _clear(self) -> None:
        self.index, self.control, self.data, self.held = [], [], [], 0

    def add(self, keys: pa.Array, ranks: np.ndarray, edges: np.ndarray) -> None:
        control, _, data, data_edges = encode_ranks(ranks, edges)
        self.index.append(pa.record_batch([keys, pa.array(np.diff(edges)), pa.array(np.diff(data_edges))], schema=self.shape))
        self.control.append(control.tobytes())
        self.data.append(data.tobytes())
        self.held += len(ranks)

    def flush(self) -> pa.RecordBatch:
        """Write what is held as one file and describe it."""
        index = pa.Table.from_batches(self.index).combine_chunks()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, self.shape) as stream:
            stream.write_table(index)
        table, size = sink.getvalue().to_pybytes(), sum(map(len, self.control))
        name = f"shard-{self.number}-{self.part}.rvb"
        write_file(f"{self.folder}/store", name, b"".join([MAGIC, struct.pack("<QQ", len(table), size), table, *self.control, *self.data]))
        numbers = [self.number, self.part, len(index), self.held]
        self.part += 1
        self._clear()
        return pa.RecordBatch.from_arrays([pa.array([name]), *(pa.array([n], pa.int64()) for n in numbers)], ["file", "range", "part", "docs", "n_ids"])


def write_store(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 1, ids_per_shard: int = IDS_PER_SHARD) -> DataFrame:
    """Tokenize each row's ``text`` and write the store to the new folder ``folder``.

    Returns one row per shard: ``file``, its place (``range``, then ``part``), ``docs`` and ``n_ids``.
    """
    spark = docs.sparkSession
    _tokenize(docs, tokenizer or default_tokenizer(), end_id).write.option("compression", "zstd").parquet(f"{folder}/tokens")
    stored = spark.read.parquet(f"{folder}/tokens")
    tokens, summaries = stored.where("counts is null"), stored.where("counts is not null")
    vocabulary = _by_frequency(summaries)
    write_file(f"{folder}/store", "vocabulary.bin", vocabulary.astype("<u4").tobytes())
    rank = np.zeros(int(vocabulary.max(initial=0)) + 1, np.uint32)
    rank[vocabulary] = np.arange(len(vocabulary))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_words()
        writer = None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, counts, texts = batch["doc_id"], batch["n"].to_numpy(), batch["ids"]
            writer = writer or _ShardWriter(folder, batch["range"][0].as_py(), keys.type)
            for a, b in _blocks(counts):
                edges = np.concatenate([[0], np.cumsum(counts[a:b])])
                packed = zip((ids.as_buffer() for ids in texts.slice(a, b - a)), counts[a:b].tolist())
                writer.add(keys.slice(a, b - a), rank[np.concatenate([unpack_integers(ids, f"u{ids.size // n}") for ids, n in packed])], edges)
                if writer.held > 2 * ids_per_shard:
                    yield writer.flush()
        if writer and writer.held:
            yield writer.flush()

    # Ranges of doc_id that hold about ``ids_per_shard`` ids each.
    total = tokens.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    ordered = tokens.select("doc_id", "n", "ids").repartitionByRange(total // ids_per_shard + 1, "doc_id").sortWithinPartitions("doc_id", "n", "ids")
    manifest = ordered.withColumn("range", F.spark_partition_id()).mapInArrow(write, "file string, range long, part long, docs long, n_ids long")
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_store(spark: SparkSession, folder: str, kind: str = "long") -> DataFrame:
    """One row per stored text: ``doc_id`` (of type ``kind``), ``start`` (ids before it), and its ``ids``."""
    return _read(spark, folder, kind, "ids array<int>", lambda ids, edges: [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids, pa.int32()))])


def _checksums(ids: np.ndarray, edges: np.ndarray) -> list[pa.Array]:
    data = ids.astype("<u4")
    sums = [zlib.crc32(data[a:b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
    return [pa.array(np.diff(edges)), pa.array(sums, pa.int64())]


def store_checksums(spark: SparkSession, folder: str, kind: str = "long") -> DataFrame:
    """One row per stored text: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, all from the files."""
    return _read(spark, folder, kind, "n_tokens long, ids_crc32 long", _checksums)


def _read(spark: SparkSession, folder: str, kind: str, shape: str, columns) -> DataFrame:
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.rvb")
    vocabulary = spark.read.format("binaryFile").load(f"{folder}/store/vocabulary.bin").first()
    if vocabulary is None:  # the file is empty, and so is the store
        return spark.createDataFrame([], f"doc_id {kind}, start long, {shape}")
    id_of = np.frombuffer(vocabulary["content"], "<u4").astype(np.int32)
    manifest = spark.read.parquet(f"{folder}/manifest")
    before = F.sum("n_ids").over(Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1))  # one row per shard
    starts = manifest.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    contents = files.load(f"{folder}/store").select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_words()
        for batch in batches:
            for before, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                shard = np.frombuffer(content.as_buffer(), np.uint8)
                table_size, control_size = struct.unpack("<QQ", shard[4:20].tobytes())
                index = pa.ipc.open_stream(shard[20 : 20 + table_size].tobytes()).read_all().combine_chunks()
                control, data = np.split(shard[20 + table_size :], [control_size])
                keys, counts = index["doc_id"].combine_chunks(), index["n_tokens"].to_numpy()
                groups = -(-counts // 4)  # control bytes of each text
                control_edges, data_edges = (np.concatenate([[0], np.cumsum(sizes)]) for sizes in (groups, index["data_bytes"].to_numpy()))
                for a, b in _blocks(counts):
                    slots, edges = 4 * groups[a:b], np.concatenate([[0], np.cumsum(counts[a:b])])
                    used = np.arange(slots.sum()) - np.repeat(np.cumsum(slots) - slots, slots) < np.repeat(counts[a:b], slots)
                    ranks = decode_ranks(control[control_edges[a] : control_edges[b]], data[data_edges[a] : data_edges[b]], used)
                    yield pa.RecordBatch.from_arrays([keys.slice(a, b - a), pa.array(edges[:-1] + before), *columns(id_of[ranks], edges)], names)
                    before += int(edges[-1])

    names = ["doc_id", "start", *(part.split()[0] for part in shape.split(", "))]
    return contents.join(starts, "file").select("before", "content").mapInArrow(run, f"doc_id {kind}, start long, {shape}")


def store_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Write a store for ``docs`` below the shared folder and return what its files hold (see ``store_checksums``)."""
    folder = new_run_dir(docs.sparkSession, "token-store")
    write_store(docs, folder, tokenizer, end_id)
    return store_checksums(docs.sparkSession, folder, docs.schema["doc_id"].dataType.simpleString())
