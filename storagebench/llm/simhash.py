"""Near-duplicate detection by SimHash fingerprints.

A fingerprint holds, bit by bit, the majority of the hashes of a text's word
shingles, so near copies differ in few bits. Fingerprints are cut into blocks:
with ``k`` differing bits and ``n`` blocks, at least ``n - k`` blocks agree, so
every close pair shares one of the keys made of ``n - k`` blocks. Candidates that
share a key are checked by their Hamming distance, and the components of the
links are the groups of near duplicates.

Equal fingerprints are merged before anything is compared, so copies cost no
pairs. Keys shared by very many fingerprints are never expanded into pairs
either: two fingerprints within ``k`` bits have a common neighbour that is at
most half of that away from both, so each is linked to such neighbours instead.

Defined results: a text without words (null, empty) has fingerprint zero and is
linked like any other; repeated rows share a component; a null ``doc_id`` is
never the representative unless a component has no other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storagebench.llm.components import connected_components
from storagebench.llm.text import texts_as_bytes
from storagebench.session import cut_lineage

SEED = 42
#: Fingerprints under one key that are compared pair by pair inside a task.
PAIRWISE_LIMIT = 2048
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: bytes, shingle: int) -> int:
    """Majority bits of the XXH64 values of all ``shingle``-word runs, A-Z in lower case."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda total, n: total + n + 1))
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return digest(joined, SEED)
    starts = [0, *(end + 1 for end in ends)]
    values = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle - 1 :])], np.uint64)
    columns = values.astype(">u8").view(np.uint8).reshape(-1, 8)
    if len(values) < 256:
        ones = np.unpackbits(columns, axis=1).sum(axis=0, dtype=np.int64)
    else:
        ones = np.concatenate([np.bincount(columns[:, i], minlength=256) @ _BITS for i in range(8)])
    return int.from_bytes(np.packbits(2 * ones > len(values)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and the 64-bit fingerprint ``fp`` (as a signed long) of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(text, shingle) for text in texts_as_bytes(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, fp long")


def block_masks(count: int, distance: int) -> list[int]:
    """One mask per set of blocks that must agree, as signed longs.

    The number of blocks rises with the number of fingerprints, so that a key
    stays about as selective as there are fingerprints. Any number finds every pair.
    """
    for blocks in range(distance + 1, 2 * distance + 2):
        edges = [64 * i // blocks for i in range(blocks + 1)]
        if min(b - a for a, b in zip(edges, edges[1:])) * (blocks - distance) >= np.log2(max(count, 2)):
            break
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _group_links(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is within ``distance`` bits, directly or in steps."""
    near = np.bitwise_count((values[:, None] ^ values[None, :]).view(np.uint64)) <= distance
    label = np.arange(len(values))
    while True:
        lowest = np.where(near, label[None, :], len(values)).min(axis=1)
        lowest = lowest[lowest]
        if (lowest == label).all():
            moved = np.flatnonzero(label != np.arange(len(values)))
            return values[moved], values[label[moved]]
        label = lowest


def close_links(fps: DataFrame, distance: int, pairwise_limit: int = PAIRWISE_LIMIT) -> DataFrame:
    """Links ``u``, ``v`` whose components are those of all pairs within ``distance`` bits.

    ``fps`` holds distinct fingerprints in column ``fp``; ``distance`` must be even.
    """
    if distance % 2:
        raise ValueError("the two sides of a link each go half of the distance to a common neighbour; it must be even")
    masks = F.array(*(F.struct(F.lit(i).alias("part"), F.lit(m).alias("mask")) for i, m in enumerate(block_masks(fps.count(), distance))))
    keys = fps.select("fp", F.explode(masks).alias("m")).select("fp", "m.part", F.expr("fp & m.mask").alias("bits"))
    sizes = cut_lineage(keys.groupBy("part", "bits").count().where("count > 1"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column(0)
            flat, edges = groups.flatten().to_numpy(), np.concatenate([[0], np.cumsum(groups.value_lengths().to_numpy())])
            two = edges[:-1][np.diff(edges) == 2]
            a, b = flat[two], flat[two + 1]
            near = np.bitwise_count((a ^ b).view(np.uint64)) <= distance
            found = [(a[near], b[near])]
            for i in np.flatnonzero(np.diff(edges) > 2).tolist():
                found.append(_group_links(flat[edges[i] : edges[i + 1]], distance))
            yield pa.RecordBatch.from_arrays([np.concatenate(side) for side in zip(*found)], ["u", "v"])

    few = keys.join(sizes.where(F.col("count") <= pairwise_limit), ["part", "bits"])
    links = few.groupBy("part", "bits").agg(F.collect_list("fp").alias("fps")).select("fps").mapInArrow(run, "u long, v long")

    many = keys.join(sizes.where(F.col("count") > pairwise_limit), ["part", "bits"], "left_semi").select("fp").distinct()
    flips = [sum(1 << bit for bit in bits) for n in range(distance // 2 + 1) for bits in combinations(range(64), n)]
    flips = [m - (1 << 64) if m >> 63 else m for m in flips]
    around = many.select("fp", F.explode(F.lit(np.array(flips, np.int64))).alias("flip")).select("fp", F.expr("fp ^ flip").alias("near"))
    hubs = around.groupBy("near").agg(F.min("fp").alias("hub"), F.count("*").alias("n")).where("n > 1")
    return links.union(around.join(hubs, "near").where("fp != hub").select("fp", "hub")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Each row's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest ``doc_id`` reachable over links of at most ``distance`` bits."""
    prints = cut_lineage(fingerprints(docs, shingle))
    classes = cut_lineage(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(close_links(classes.select("fp"), distance))
    rooted = classes.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    least = cut_lineage(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")))  # stored, so a large group's join can be split
    known = rooted.join(least, "root").select("fp", "component_id")
    return prints.join(known, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row of each group of near duplicates, with all columns: the one with the smallest ``doc_id``."""
    key = F.xxhash64(docs["doc_id"], docs["text"])
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", key.alias("key"))
    groups = near_duplicate_groups(docs.select(place.alias("doc_id"), "text"), shingle, distance)
    kept = groups.where("doc_id <=> component_id").select(F.col("doc_id.key").alias("_kept_key")).distinct()
    whole = docs.select(key.alias("key"), F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row"))
    left = whole.join(kept, F.col("key") == F.col("_kept_key"), "left_semi")
    return left.dropDuplicates(["key"]).select("row.*")
