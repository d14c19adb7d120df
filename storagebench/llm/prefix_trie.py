"""The tree of conversation openings: which conversations begin with the same turns.

Every distinct sequence of first turns is a node. Turns are compared by a 128-bit hash
of role and text, so texts are read once and never shuffled. Equal conversations are
counted and merged first. The distinct ones are sorted and cut into shards of similar
prefixes. Each shard packs its conversations into a double-array trie over dense turn
ids (a child lies at BASE[parent] + id, and CHECK there names the parent), walks it to
assign every turn to a node, and adds up the subtrees. Only nodes on the path between
two neighbouring shards exist in both; the first one owns them, and their sums are
merged at the end.

Defined results: null roles and texts count as empty; turns go by ``turn``, null first,
and equal numbers in an order that depends on the turns alone; repeated rows are
repeated turns; rows without a ``conv_id`` belong to no conversation and are left out;
without any conversation there is no node. The turn hashes of one conversation (24 bytes
each) are handled as one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storagebench.llm.columns import word_count
from storagebench.llm.text import mix
from storagebench.session import cut_lineage

#: Turns a shard takes into one trie.
TURNS_PER_TRIE = 1 << 18
#: Up to so many nodes of several shards, they are sent to every executor.
BROADCAST_NODES = 100_000
_NODE = {
    "conv_id": pa.int64(),
    "depth": pa.int64(),
    "parent_conv_id": pa.int64(),
    "n_convs": pa.int64(),
    "n_children": pa.int64(),
    "n_leaves": pa.int64(),
    "saved_tokens": pa.int64(),
    "ends_sha256": pa.string(),
    "key": pa.binary(),
    "parent_key": pa.binary(),
}


class DoubleArray:
    """BASE and CHECK arrays of a trie; cell 0 is the root, and ids start at 1."""

    def __init__(self, size: int):
        self.base, self.check = np.zeros(size, np.int64), np.full(size, -1, np.int64)
        self.check[0] = 0
        self._low = 1  # no free cell lies before it

    def _reach(self, size: int) -> None:
        if size > len(self.check):
            more = max(size - len(self.check), len(self.check))
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])

    def _free(self, count: int, start: int) -> np.ndarray:
        """The next ``count`` free cells."""
        width = 2 * count + 64
        while True:
            self._reach(start + width)
            cells = start + np.flatnonzero(self.check[start : start + width] < 0)
            if len(cells) >= count:
                if start == self._low:
                    self._low = int(cells[0])
                return cells[:count]
            width *= 2

    def _place(self, ids: np.ndarray) -> int:
        """A base at which the cells of all ``ids`` (ascending) are free."""
        start = self._low
        while True:
            cells = self._free(64, start)
            bases = cells - ids[0]
            self._reach(int(bases[-1] + ids[-1]) + 1)
            fits = (self.check[bases[:, None] + ids] < 0).all(axis=1)
            if fits.any():
                return int(bases[fits.argmax()])
            start = int(cells[-1]) + 1

    def add(self, parents: np.ndarray, ids: np.ndarray) -> None:
        """Add all children of some cells; sorted by parent, then id."""
        first = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(first, append=len(parents))
        for at, size in zip(first[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            base = self._place(ids[at : at + size])
            self.base[parents[at]] = base
            self.check[base + ids[at : at + size]] = parents[at]
        single = first[sizes == 1]
        if len(single):
            cells = self._free(len(single), self._low)
            self.base[parents[single]] = cells - ids[single]
            self.check[cells] = parents[single]
            self._low = int(cells[-1]) + 1

    def step(self, cells: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The child of each cell under an id; -1 where there is none."""
        found = self.base[cells] + ids
        inside = (found > 0) & (found < len(self.check))
        found = np.where(inside, found, 0)
        return np.where(inside & (self.check[found] == cells), found, -1)


def _walk(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[DoubleArray, np.ndarray]:
    """Build the trie level by level; returns it and the cell of every turn."""
    trie = DoubleArray(len(ids) + int(ids.max(initial=0)) + 64)
    cells = np.zeros(len(ids), np.int64)
    active, at, depth = np.flatnonzero(lengths > 0), np.zeros(len(lengths), np.int64), 0
    width = int(ids.max(initial=0)) + 1
    while len(active):
        turn = starts[active] + depth
        pairs = np.unique(at[active] * width + ids[turn])
        trie.add(pairs // width, pairs % width)
        at[active] = cells[turn] = trie.step(at[active], ids[turn])
        depth += 1
        active = active[lengths[active] > depth]
    return trie, cells


def _path_keys(path: np.ndarray, depth: int) -> list[bytes]:
    """Names of the nodes on a path down to ``depth``, equal in all shards."""
    state = hashlib.blake2b(digest_size=16)
    keys = [state.digest()]
    for turn in path[:depth]:
        state.update(turn.tobytes())
        keys.append(state.digest())
    return keys


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """Turns that two paths share at the beginning."""
    size = min(len(a), len(b))
    differ = (a[:size] != b[:size]).any(axis=1)
    return int(differ.argmax()) if differ.any() else size


class _Shard:
    """Sorted distinct conversations: hashes and words of their turns, copies, and digests of their ids."""

    def __init__(self, rows: pa.Table):
        rows = rows.combine_chunks()
        paths, words = rows["path"].combine_chunks(), rows["words"].combine_chunks()
        self.turns = paths.flatten().to_numpy(zero_copy_only=False).reshape(-1, 2)
        self.words = words.flatten().to_numpy(zero_copy_only=False)
        self.lengths = words.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.ids, self.copies = rows["conv_id"].to_numpy(), rows["copies"].to_numpy()
        self.ends = rows["ends_sha256"].combine_chunks()

    def path(self, row: int) -> np.ndarray:
        start = self.starts[row]
        return self.turns[start : start + self.lengths[row]]

    def nodes(self, before: int, after: int) -> pa.RecordBatch:
        """One row per node. Those down to depth ``before`` on the first path also lie in the last
        shard, those down to ``after`` on the last path in the next one; -1 means no such shard."""
        codes = self.turns.view(np.uint64)
        _, dense = np.unique(mix(codes[:, 0]) + codes[:, 1], return_inverse=True)
        trie, cells = _walk(dense + 1, self.starts, self.lengths)
        size = len(trie.check)
        owner = np.repeat(np.arange(len(self.lengths)), self.lengths)
        last = np.zeros(len(self.lengths), np.int64)  # where each conversation ends
        some = self.lengths > 0
        last[some] = cells[(self.starts + self.lengths - 1)[some]]

        copies, least, words, depth = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max), np.zeros(size, np.int64), np.zeros(size, np.int64)
        np.add.at(copies, cells, self.copies[owner])
        np.minimum.at(least, cells, self.ids[owner])
        copies[0], least[0] = self.copies.sum(), self.ids.min()
        words[cells] = self.words
        depth[cells] = np.arange(len(cells)) - self.starts[owner] + 1

        first_path = np.concatenate([[0], cells[: self.lengths[0]]])
        last_path = np.concatenate([[0], cells[self.starts[-1] :]]) if self.lengths[-1] else np.zeros(1, np.int64)
        own = np.ones(size, np.int64)
        own[first_path[: before + 1]] = 0
        found = np.flatnonzero(trie.check >= 0)
        below = found[1:]
        parents = trie.check
        children, inner = np.zeros(size, np.int64), np.zeros(size, bool)
        np.add.at(children, parents[below], own[below])
        inner[parents[below]] = True
        if after == len(last_path) - 1:
            inner[last_path[-1]] = True  # the next shard goes on from here
        leaves, saved = (~inner).astype(np.int64), (copies - own) * words
        order = below[np.argsort(depth[below], kind="stable")]
        levels = np.flatnonzero(np.diff(depth[order], prepend=0))
        for a, b in zip(levels[::-1].tolist(), [len(order), *levels[:0:-1].tolist()]):
            level = order[a:b]
            np.add.at(leaves, parents[level], leaves[level])
            np.add.at(saved, parents[level], saved[level])

        keys: dict[int, bytes] = {}
        for path, at, shared in ((self.path(0), first_path, before), (self.path(-1), last_path, after)):
            if shared >= 0:
                keys |= zip(at[: shared + 1].tolist(), _path_keys(path, shared))
        numbers = np.full(size, -1, np.int64)
        numbers[list(keys)] = np.arange(len(keys))
        names = pa.array(list(keys.values()), pa.binary())
        named = lambda at, hidden: names.take(pa.array(numbers[at], mask=hidden | (numbers[at] < 0)))
        up = parents[found]
        root = found == 0  # its parent's key and id are null
        end_row = np.full(size, -1, np.int64)
        end_row[last] = np.arange(len(last))
        columns = [
            pa.array(least[found]),
            pa.array(depth[found]),
            pa.array(least[up], mask=root | (numbers[up] >= 0)),
            *(pa.array(values[found]) for values in (copies, children, leaves, saved)),
            self.ends.take(pa.array(end_row[found], mask=end_row[found] < 0)),
            named(found, False),
            named(up, root),
        ]
        return pa.RecordBatch.from_arrays(columns, list(_NODE))


def _tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of the sorted conversations of a partition, a bounded number at a time."""

    def shards() -> Iterator[tuple[_Shard, int, int]]:
        held, turns = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            turns += len(batch["words"].flatten())
            if turns >= TURNS_PER_TRIE:
                yield _Shard(pa.Table.from_batches(held)), held[0]["before"][0].as_py(), held[0]["after"][0].as_py()
                held, turns = [], 0
        if held:
            yield _Shard(pa.Table.from_batches(held)), held[0]["before"][0].as_py(), held[0]["after"][0].as_py()

    waiting, shared = None, -1
    for shard, before, after in shards():
        if waiting is None:
            shared = before
        else:
            common = _common(waiting.path(-1), shard.path(0))
            yield waiting.nodes(shared, common)
            shared = common
        waiting = shard
    if waiting is not None:
        yield waiting.nodes(shared, after)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per conversation class, from its ids in order: the smallest, their number, and the digest of their list."""
    key, done = None, []
    for batch in batches:
        for a, b, ids in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), batch["ids"].to_pylist()):
            text = ",".join(map(str, ids)).encode()
            if (a, b) == key:
                state.update(b"," + text)
                count += len(ids)
                continue
            if key is not None:
                done.append((first, count, state.hexdigest()))
            key, first, count, state = (a, b), ids[0], len(ids), hashlib.sha256(text)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(values) for values in zip(*done)], ["first_id", "copies", "ends_sha256"])
            done = []
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([first]), pa.array([count]), pa.array([state.hexdigest()])], ["first_id", "copies", "ends_sha256"])


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's ``path`` (two hashes per turn) and the ``words`` of its turns."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    place = [F.col("turn").isNotNull().alias("numbered"), F.col("turn").alias("turn")]
    hashes = [F.xxhash64(F.lit(seed), role, text).alias(name) for seed, name in enumerate("ab")]
    turn = F.struct(*place, *hashes, word_count("text").alias("words"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    path = F.flatten(F.transform("turns", lambda t: F.array(t["a"], t["b"])))
    return ordered.select("conv_id", path.alias("path"), F.col("turns.words").alias("words"))


def _shared_turns(a: Column, b: Column) -> Column:
    """Turns that two paths share at the beginning; -1 if one of them is missing."""
    differ = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.coalesce(F.floor((differ - 1) / 2), F.lit(-1)).cast("int")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of conversations, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` can name further
    ``conv_id`` values, of conversations without turns. Returns, per node: ``conv_id``, the
    smallest that begins with it; ``depth``, its turns; ``parent_conv_id``; ``n_convs``, how many
    begin with it; ``n_children``; ``n_leaves`` of its subtree; ``saved_tokens``, the words that need
    no second reading if equal openings are read once, in its subtree; and ``ends_sha256``, the
    digest of the ids of conversations that end with it, ascending and joined by commas.
    """
    sequences = cut_lineage(_sequences(turns, conversations))
    keys = [F.xxhash64(F.lit(seed), F.col("path")).alias(name) for seed, name in enumerate("ab")]
    # A common conversation's ids travel as short sorted lists, not row by row.
    lists = sequences.select(*keys, "conv_id").groupBy("a", "b", F.expr("conv_id div 1024").alias("part")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    ordered = lists.repartition("a", "b").sortWithinPartitions("a", "b", "part")
    classes = ordered.mapInArrow(_digests, "first_id long, copies long, ends_sha256 string")
    distinct = sequences.join(classes, F.col("conv_id") == F.col("first_id")).drop("first_id")

    shards = cut_lineage(distinct.repartitionByRange("path").sortWithinPartitions("path").withColumn("shard", F.spark_partition_id()))
    edges = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    row = Window.orderBy("shard")  # one row per shard
    edges = edges.select("shard", "first", "last", F.lag("last").over(row).alias("previous"), F.lead("first").over(row).alias("next"))
    edges = edges.select("shard", _shared_turns(F.col("previous"), F.col("first")).alias("before"), _shared_turns(F.col("last"), F.col("next")).alias("after"))
    shape = ", ".join(f"{name} {'long' if kind == pa.int64() else kind}" for name, kind in _NODE.items())
    nodes = cut_lineage(shards.join(F.broadcast(edges), "shard").mapInArrow(_tries, shape))

    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = nodes.where("key is not null").groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), *sums, F.max("ends_sha256").alias("ends_sha256"), F.max("parent_key").alias("parent_key")
    )
    shared = cut_lineage(shared)
    parents = shared.select(F.col("key").alias("upper_key"), F.col("conv_id").alias("upper_conv_id"))
    parents = F.broadcast(parents) if shared.count() <= BROADCAST_NODES else parents
    whole = nodes.where("key is null")
    below = whole.where("parent_key is not null").drop("parent_conv_id").unionByName(shared)
    placed = below.join(parents, F.col("parent_key") == F.col("upper_key"), "left").withColumn("parent_conv_id", F.col("upper_conv_id"))
    columns = [name for name in _NODE if not name.endswith("key")]
    result = placed.select(*columns).unionByName(whole.where("parent_key is null").select(*columns))
    return result.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)))
