"""Text quality scored by the votes of labelled neighbours.

Texts are described by the frequencies of their byte trigrams and of a few kinds of
repetition. A truncated singular value decomposition of a labelled sample turns these
into short latent vectors. Every text is compared with every labelled vector, in blocks
of exact cosine products, and the nearest ones vote with their similarity as weight.

The labelled vectors are sent to all tasks; ``SAMPLE`` bounds their number, half of it
for each label. All texts are scored, whole.

Defined results: null and empty texts are scored like any other, by the sample's prior;
repeated rows get equal scores; without labelled rows of both kinds every score is the
share of good labels, or 0.5 if there are none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storagebench.llm.text import Block, ngrams, repeated, text_blocks

SAMPLE = 3000
TRIGRAMS = 4096
REPEATS = 4
RANK = 64
NEIGHBOURS = 25
THRESHOLD = 0.3
#: Texts whose features are held at once (about 16 kB each).
BLOCK_ROWS = 2048


def features(block: Block) -> np.ndarray:
    """Damped term frequencies, one row per text."""
    data = block.data.astype(np.uint32)
    counts = np.zeros((block.rows, TRIGRAMS + REPEATS), np.float32)
    if len(data) > 2:
        code = (data[:-2] * 0x9E3779B1 + data[1:-1] * 0x85EBCA6B + data[2:] * 0xC2B2AE35) >> np.uint32(20)
        owner = np.repeat(np.arange(block.rows), np.diff(block.offsets))
        inside = owner[:-2] == owner[2:]
        cells = owner[:-2][inside] * TRIGRAMS + code[inside]
        counts[:, :TRIGRAMS] = np.bincount(cells, minlength=block.rows * TRIGRAMS).reshape(block.rows, TRIGRAMS)
    row, _, _, words = block.words()
    total = np.maximum(np.bincount(row, minlength=block.rows), 1)
    size = np.maximum(counts.sum(axis=1), 1)
    again = np.flatnonzero((words[1:] == words[:-1]) & (row[1:] == row[:-1]))
    counts[:, TRIGRAMS] = np.bincount(row[again], minlength=block.rows) * size / total
    for i, n in enumerate((2, 4, 8), 1):
        first, grams = ngrams(row, words, n)
        twice = first[repeated(grams ^ (row[first].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)))]
        counts[:, TRIGRAMS + i] = np.bincount(row[twice], minlength=block.rows) * size / total
    return np.sqrt(counts / size[:, None])


@dataclass
class Neighbours:
    """Labelled unit vectors and the projection that makes such vectors."""

    idf: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    def project(self, terms: np.ndarray) -> np.ndarray:
        latent = (terms * self.idf) @ self.basis
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, terms: np.ndarray, k: int = NEIGHBOURS) -> np.ndarray:
        """Similarity-weighted share of good labels among the ``k`` nearest."""
        if not len(self.vectors):
            return np.full(len(terms), self.prior)
        cosine = self.project(terms) @ self.vectors.T
        k = min(k, len(self.vectors))
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 0) ** 8
        votes = (weight * self.labels[near]).sum(axis=1) + 1e-6 * self.prior
        return np.clip(votes / (weight.sum(axis=1) + 1e-6), 0, 1)


def fit(terms: np.ndarray, labels: np.ndarray, rank: int = RANK) -> Neighbours:
    """Latent vectors of labelled term frequencies, by a randomised singular value decomposition."""
    prior = float(labels.mean()) if len(labels) else 0.5
    if not 0 < prior < 1:
        return Neighbours(np.zeros(0), np.zeros((0, 0)), np.zeros((0, 0)), labels, prior)
    idf = np.log((1 + len(terms)) / (1 + (terms > 0).sum(axis=0))).astype(np.float32) + 1
    weighted = terms * idf
    rank = min(rank, *weighted.shape)
    probe = weighted @ np.random.default_rng(0).standard_normal((weighted.shape[1], min(rank + 16, len(terms))), np.float32)
    for _ in range(4):
        probe = np.linalg.qr(weighted @ (weighted.T @ probe))[0]
    basis = np.linalg.svd(probe.T @ weighted, full_matrices=False)[2][:rank].T.astype(np.float32)
    model = Neighbours(idf, basis, np.zeros((0, 0)), labels.astype(np.float32), prior)
    model.vectors = model.project(terms)
    return model


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Neighbours:
    """Learn from at most ``sample`` rows of ``labels`` (``doc_id`` and a 0/1 ``label``), half of each kind where there are enough."""
    known = labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.min("label").alias("label"))
    order = F.xxhash64(F.col("doc_id"), F.lit("sample"))
    halves = [known.where(F.col("label") == kind).orderBy(order, "doc_id").limit(sample // 2) for kind in (0, 1)]
    chosen = halves[0].union(halves[1])  # at most ``sample`` rows, so it may be broadcast

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for block in text_blocks(batch.column(1), rows=BLOCK_ROWS):
                terms = features(block).astype(np.float16)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, block.rows), pa.array([t.tobytes() for t in terms], pa.binary())], ["label", "terms"])
                row += block.rows

    rows = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    found = rows.select(F.col("label").cast("int"), "text").mapInArrow(run, "label int, terms binary").collect()
    terms = np.frombuffer(b"".join(bytes(r["terms"]) for r in found), np.float16).reshape(len(found), TRIGRAMS + REPEATS).astype(np.float32)
    return fit(terms, np.array([r["label"] for r in found], float))


def score_quality(docs: DataFrame, model: Neighbours, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` of each row's text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1), rows=BLOCK_ROWS):
                score = np.concatenate([model.score(part) for part in np.array_split(features(block), block.rows // 512 + 1)])
                keys = batch.column(0).slice(block.first_row, block.rows)
                yield pa.RecordBatch.from_arrays([keys, pa.array(score.astype(float)), pa.array((score >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, score double, predicted int")
