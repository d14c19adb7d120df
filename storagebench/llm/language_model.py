"""Scoring texts with a bigram model smoothed by deleted interpolation.

The probability of a word is a mixture of its maximum-likelihood estimate after the
word before it and its frequency in the corpus. How far the former can be trusted
depends on how often the context was seen, so contexts are put into buckets by
frequency, and each bucket has a mixture weight. The weights are learned by
expectation maximisation on counts from documents held out of the estimates, which
join the estimates afterwards.

The n-gram table grows with the corpus and is never in one place. Texts are kept in
batches; each batch asks for the counts of its distinct n-grams, sent in one packet per
range of n-gram hashes, and gets them back in the same order. What is shuffled is thus
at most one hash per distinct n-gram of a batch. A frequent n-gram costs one entry for
every batch of a few megabytes that holds it, and these meet in one task.

Defined results: a null or empty text is the end token alone; repeated rows are counted
as often as they occur and scored alike; if nothing is learned from, all words are
unknown, and the vocabulary is the end token's place alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storagebench.llm.text import mix, pack_integers, text_blocks, unpack_integers
from storagebench.session import new_run_dir

END = np.uint64(1)
BATCH_BYTES = 4 << 20
TOKENS_PER_RANGE = 2_000_000
#: Contexts seen 2**i times or more, but less than 2**(i + 1), share bucket i + 1; bucket 0 is for unseen ones.
BUCKETS = 40
RATIO_STEPS = 8


class _Batch:
    """The tokens of some texts, and their distinct n-grams in the order of their hashes."""

    def __init__(self, vocabulary: np.ndarray, words: np.ndarray):
        self.vocabulary, self.words = vocabulary, words
        end = int(np.searchsorted(vocabulary, END))
        before = np.concatenate([[end], words[:-1]]) if len(words) else words
        self.before = before
        pairs = mix(mix(vocabulary[before]) * np.uint64(5) + vocabulary[words])
        self.pairs, self.pair_of = np.unique(pairs, return_inverse=True)

    def orders(self) -> list[tuple[int, np.ndarray, np.ndarray]]:
        return [(1, self.vocabulary, self.words), (2, self.pairs, self.pair_of)]


def _tokenize(docs: DataFrame, learn: Column, held_out: Column) -> DataFrame:
    """Batches of texts. Those that train the weights have batches of their own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            weights = np.array(batch.column(3).fill_null(False))
            for held in (False, True):
                rows = np.flatnonzero(weights == held)
                keys, texts, learns = (batch.column(i).take(pa.array(rows)) for i in range(3))
                for block in text_blocks(texts, BATCH_BYTES):
                    row, _, _, hashes = block.words(fold_case=True)
                    counts = np.bincount(row, minlength=block.rows)
                    tokens = np.insert(hashes, np.cumsum(counts), END)
                    vocabulary, words = np.unique(tokens, return_inverse=True)
                    part = slice(block.first_row, block.first_row + block.rows)
                    learning = np.array(learns.fill_null(False))[part]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "batch": [f"{task}-{number}"],
                            "held": [held],
                            "n": pa.array([len(words)], pa.int64()),
                            "keys": pa.ListArray.from_arrays([0, block.rows], keys.slice(part.start, block.rows)),
                            "learning": [learning.tobytes()],
                            "sizes": [pack_integers(counts.astype(np.int32) + 1)],
                            "vocabulary": [pack_integers(vocabulary)],
                            "words": [pack_integers(words.astype(np.int32))],
                        }
                    )
                    number += 1

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("string"), learn.alias("learn"), (learn & held_out).alias("held"))
    shape = f"batch string, held boolean, n long, keys array<{kind}>, learning binary, sizes binary, vocabulary binary, words binary"
    return rows.mapInArrow(run, shape)


def _ask(batches: DataFrame, bits: int) -> DataFrame:
    """Packets with a batch's n-gram hashes in one range and how often it would add each to the model."""

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in stream:
            for row in rows.to_pylist():
                batch = _Batch(unpack_integers(row["vocabulary"], np.uint64), unpack_integers(row["words"], np.int32))
                learning = np.repeat(np.frombuffer(row["learning"], bool), unpack_integers(row["sizes"], np.int32))
                packets = []
                for order, grams, places in batch.orders():
                    counts = np.bincount(places[learning], minlength=len(grams)).astype(np.uint32)
                    ranges = (grams >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(grams), np.int64)
                    starts = np.flatnonzero(np.diff(ranges, prepend=-1))
                    for a, b in zip(starts.tolist(), np.append(starts[1:], len(grams)).tolist()):
                        steps = np.diff(grams[a:b], prepend=np.uint64(0))
                        packets.append((order, int(ranges[a]), row["batch"], row["held"], pack_integers(steps), pack_integers(counts[a:b])))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*packets), kinds)], names)

    names = ["order", "range", "batch", "held", "grams", "counts"]
    kinds = [pa.int32(), pa.int64(), pa.string(), pa.bool_(), pa.binary(), pa.binary()]
    columns = ["batch", "held", "learning", "sizes", "vocabulary", "words"]
    return batches.select(columns).mapInArrow(run, "order int, range long, batch string, held boolean, grams binary, counts binary")


def _answer(packets: pa.Table) -> pa.Table:
    """Add up the counts of one range, without (``main``) and with (``total``) the held-out documents."""
    grams = [np.cumsum(unpack_integers(x.as_buffer(), np.uint64), dtype=np.uint64) for x in packets["grams"]]
    counts = np.concatenate([unpack_integers(x.as_buffer(), np.uint32) for x in packets["counts"]]).astype(np.float64)
    sizes = np.array([len(x) for x in grams])
    held = np.repeat(np.array(packets["held"].to_pylist(), bool), sizes)
    _, place = np.unique(np.concatenate(grams), return_inverse=True)
    total = np.bincount(place, counts)
    main = total - np.bincount(place, counts * held, len(total))
    edges = np.concatenate([[0], np.cumsum(sizes)]).tolist()
    reply = lambda sums: [pack_integers(sums[place[a:b]].astype(np.int64)) for a, b in zip(edges[:-1], edges[1:])]
    first = np.arange(len(sizes)) == 0
    known = {"main_types": (main > 0).sum(), "main_tokens": main.sum(), "types": (total > 0).sum(), "tokens": total.sum()}
    columns = [packets[name] for name in ("order", "range", "batch", "held")]
    columns += [pa.array(reply(main), pa.binary()), pa.array(reply(total), pa.binary())]
    columns += [pa.array(np.where(first, int(value), 0), pa.int64()) for value in known.values()]
    return pa.Table.from_arrays(columns, ["order", "range", "batch", "held", "main", "total", *known])


_ANSWER = "order int, range long, batch string, held boolean, main binary, total binary, main_types long, main_tokens long, types long, tokens long"


def _events(row: dict, answers: pa.Table, which: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token: its count, its count after the token before it, and that token's count."""
    batch = _Batch(unpack_integers(row["vocabulary"], np.uint64), unpack_integers(row["words"], np.int32))
    replies = sorted(zip(answers["order"].to_pylist(), answers["range"].to_pylist(), answers[which].to_pylist()), key=lambda x: x[:2])
    count = {order: np.concatenate([unpack_integers(data, np.int64) for own, _, data in replies if own == order]) for order in (1, 2)}
    return count[1][batch.words], count[2][batch.pair_of], count[1][batch.before]


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.where(context > 0, np.log2(np.maximum(context, 1)).astype(np.int64) + 1, 0), BUCKETS - 1)


def _base(count: np.ndarray, types: int, tokens: int) -> np.ndarray:
    return (count + 0.5) / (tokens + 0.5 * (types + 1))


def learn_mixture(events: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Weight of the bigram estimate in each bucket, by expectation maximisation.

    ``events`` has rows of bucket, likelihood ratio of the bigram to the word estimate,
    and how many held-out tokens they stand for.
    """
    weight = np.full(BUCKETS, 0.5)
    bucket, ratio, n = events[:, 0].astype(int), events[:, 1], events[:, 2]
    total = np.bincount(bucket, n, BUCKETS)
    for _ in range(rounds):
        share = weight[bucket] * ratio / (weight[bucket] * ratio + 1 - weight[bucket])
        weight = np.clip(np.bincount(bucket, n * share, BUCKETS) / np.maximum(total, 1), 0, 0.999)
    return np.where(total > 0, weight, 0.0) * (np.arange(BUCKETS) > 0)


def score_documents(docs: DataFrame, learn: Column, held_out: Column | None = None) -> DataFrame:
    """Score each row's ``text`` with a model of the texts where ``learn`` holds.

    ``held_out`` marks the share of them that trains the mixture weights (a tenth by
    default). Returns ``doc_id``, ``learned``, ``n_tokens`` (with the end token),
    ``n_known`` (tokens that the model has seen), ``train_tokens``, ``base_score`` (log10
    probability by word frequencies alone) and ``score`` (by the mixture).
    """
    spark = docs.sparkSession
    if held_out is None:
        held_out = F.pmod(F.xxhash64("doc_id", F.lit("weights")), F.lit(10)) == 0
    folder = new_run_dir(spark, "language-model")
    _tokenize(docs, learn, held_out).write.option("compression", "zstd").parquet(f"{folder}/batches")
    batches = spark.read.parquet(f"{folder}/batches")
    size = batches.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    asked = _ask(batches, max(0, int(np.ceil(np.log2(max(size, 1) / TOKENS_PER_RANGE)))))
    asked.groupBy("order", "range").applyInArrow(_answer, _ANSWER).write.option("compression", "zstd").parquet(f"{folder}/counts")
    answers = spark.read.parquet(f"{folder}/counts")
    known = answers.where("order = 1").agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("main_types", "main_tokens", "types", "tokens"))).first()
    main_types, main_tokens, types, tokens = known

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        for row in left.to_pylist():
            count, pair, context = _events(row, right, "main")
            learning = np.repeat(np.frombuffer(row["learning"], bool), unpack_integers(row["sizes"], np.int32))
            ratio = pair / np.maximum(context, 1) / _base(count, main_types, main_tokens)
            step = np.where(ratio > 0, np.round(np.log2(np.maximum(ratio, 1e-30)) * RATIO_STEPS), -9999).astype(np.int64)
            found.append(np.stack([_bucket(context), step])[:, learning])
        cells, n = np.unique(np.concatenate(found, axis=1), axis=1, return_counts=True)
        return pa.table({"bucket": cells[0], "step": cells[1], "n": n})

    joined = lambda held: (
        batches.where(held).select("batch", "keys", "learning", "sizes", "vocabulary", "words").groupBy("batch")
        .cogroup(answers.where(held).select("batch", "order", "range", "main", "total").groupBy("batch"))
    )
    counted = joined("held").applyInArrow(compare, "bucket long, step long, n long").groupBy("bucket", "step").agg(F.sum("n").alias("n"))
    events = np.array([(r["bucket"], 0.0 if r["step"] == -9999 else 2 ** (r["step"] / RATIO_STEPS), r["n"]) for r in counted.collect()], float)
    weights = learn_mixture(events.reshape(-1, 3))

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        tables = []
        for row, keys in zip(left.drop_columns(["keys"]).to_pylist(), left["keys"]):
            count, pair, context = _events(row, right, "total")
            sizes = unpack_integers(row["sizes"], np.int32)
            base, weight = _base(count, types, tokens), weights[_bucket(context)]
            mixed = weight * pair / np.maximum(context, 1) + (1 - weight) * base
            starts = np.cumsum(sizes) - sizes
            sums = [np.add.reduceat(x, starts) for x in ((count > 0).astype(np.int64), np.log10(base), np.log10(mixed))]
            columns = [keys.values, pa.array(np.frombuffer(row["learning"], bool)), pa.array(sizes.astype(np.int64)), pa.array(sums[0])]
            columns += [pa.array(np.full(len(sizes), tokens, np.int64)), pa.array(sums[1]), pa.array(sums[2])]
            tables.append(pa.Table.from_arrays(columns, names))
        return pa.concat_tables(tables)

    names = ["doc_id", "learned", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    shape = f"doc_id {kind}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return joined("true").applyInArrow(score, shape)
