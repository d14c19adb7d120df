"""Packing: nothing lost, nothing too long, near the least number of sequences."""

import math
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from storagebench.llm.packing import fill_patterns, pack_documents
from storagebench.llm.token_store import store_documents, write_store, read_store
from storagebench.llm.tokens import default_tokenizer
from storagebench.session import new_run_dir
from tests.llm.rows import ODD, documents


def plain_ids(text, end):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [end], "<u4")


def fewest(sizes, capacity):
    """Least number of sequences, by trying all placements."""
    best = len(sizes)

    def place(i, room):
        nonlocal best
        if len(room) >= best:
            return
        if i == len(sizes):
            best = len(room)
            return
        for k in {r: k for k, r in enumerate(room) if r >= sizes[i]}.values():
            place(i + 1, [*room[:k], room[k] - sizes[i], *room[k + 1 :]])
        place(i + 1, [*room, capacity - sizes[i]])

    place(0, [])
    return best


@pytest.mark.parametrize("seed", range(40))
def test_patterns_use_every_piece_once(seed):
    rng = random.Random(seed)
    capacity = rng.choice([10, 30, 100])
    sizes = sorted((rng.randint(1, capacity) for _ in range(rng.randint(0, 8))), reverse=True)
    patterns = fill_patterns({s: sizes.count(s) for s in sizes}, capacity)
    used = [s for times, filled in patterns for s, n in filled.items() for _ in range(times * n)]
    assert sorted(used, reverse=True) == sizes
    assert all(sum(s * n for s, n in filled.items()) <= capacity for _, filled in patterns)
    assert sum(times for times, _ in patterns) <= fewest(sizes, capacity) + 1


def test_pieces_fill_sequences_without_gaps(spark):
    pieces = pack_documents(documents(spark), capacity=256).toPandas()
    wanted = sorted(
        (-1 if i is None else i, at // 256, at, len(ids[at : at + 256]), zlib.crc32(ids[at : at + 256].tobytes()))
        for i, text in ODD
        for ids in [plain_ids(text, 0)]
        for at in range(0, len(ids), 256)
    )
    pieces["doc_id"] = pieces["doc_id"].fillna(-1).astype(int)
    assert sorted(pieces[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None)) == wanted
    ordered = pieces.sort_values(["sequence_id", "offset"])
    ends = ordered.groupby("sequence_id")["length"].cumsum()
    assert (ends - ordered["length"] == ordered["offset"]).all() and ends.max() <= 256
    assert pieces["sequence_id"].nunique() <= math.ceil(pieces["length"].sum() / 256) + 1
    assert pack_documents(documents(spark, [])).count() == 0


def test_token_store_round_trip(spark):
    docs = documents(spark)
    found = store_documents(docs).orderBy("start").collect()
    wanted = sorted((-1 if i is None else i, len(ids), zlib.crc32(ids.tobytes())) for i, t in ODD for ids in [plain_ids(t, 1)])
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == wanted
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:k]) for k in range(len(found))]
    assert [r.doc_id or -1 for r in found] == sorted(r.doc_id or -1 for r in found)
    assert store_documents(docs.limit(0)).count() == 0


def test_token_store_of_many_shards(spark):
    folder = new_run_dir(spark, "store-test")
    rows = [(i, " ".join(["word"] * i)) for i in range(50)]
    assert write_store(documents(spark, rows), folder, ids_per_shard=100).count() > 3
    found = read_store(spark, folder).orderBy("start").collect()
    assert [(r.doc_id, len(r.ids)) for r in found] == [(i, i + 1) for i in range(50)]
