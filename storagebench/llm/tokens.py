"""Token ids of whole texts, with each distinct word encoded once per worker.

For tokenizers that never join characters across white space, a text's ids are
its words' ids in a row. Natural text repeats its words, so looking them up is
several times faster than running the tokenizer over every text.
"""

from __future__ import annotations

import gc
import os
import re
from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from storagebench.llm.text import text_blocks

#: Distinct words a worker remembers before it starts afresh (about 250 MB).
WORDS_KEPT = 900_000
#: Words per call of the tokenizer; it slows down on long strings.
WORDS_PER_CALL = 50
#: A word of one token that texts hardly ever hold.
MARK = "\0"


def default_tokenizer() -> str:
    """The word-level BPE file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


#: Byte-level vocabularies write bytes that are not printable as the characters from 256 on.
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARACTERS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _PRINTED)}
#: The character for each byte of a text of letters and spaces.
_SPELLING = "".join(chr(b if b < 128 else _BYTE_CHARACTERS.get(b, b)) for b in range(256))


class _Numbering(dict):
    """Numbers words in order of first sight and lists those not yet encoded."""

    def __init__(self) -> None:
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


def _listed(words: pa.Array) -> list[bytes]:
    """Words without white space as a list, much faster than value by value."""
    if not len(words):
        return []
    row = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words.cast(pa.large_binary()))
    return pc.binary_join(row, pa.scalar(b" ", pa.large_binary()))[0].as_py().split(b" ")


def _runs(values: np.ndarray, starts: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen runs of ``values`` in a row, and where each begins and ends."""
    lengths = starts[chosen + 1] - starts[chosen]
    edges = np.concatenate([[0], np.cumsum(lengths)])
    return values[np.repeat(starts[chosen] - edges[:-1], lengths) + np.arange(edges[-1])], edges


class _Runs:
    """Growing list of runs of ids."""

    def __init__(self) -> None:
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def add(self, ids: np.ndarray, edges: np.ndarray) -> None:
        self.starts = np.concatenate([self.starts, self.starts[-1] + edges[1:]])
        self.ids = np.concatenate([self.ids, ids])


class WordEncoder:
    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        control = [re.escape(token.content) for token in self._tokenizer.get_added_tokens_decoder().values()]
        # Words that may hold a control word, which the tokenizer tells by its case.
        self._control = re.compile("|".join(control) or "(?!)", re.IGNORECASE)
        self._model = self._tokenizer.model
        (self._mark,) = self._ids_of(MARK)
        self._stops = {stop: self._ids_of(stop)[0] for stop in (".", ",")}
        # Whether case is ignored, letters go to the model as they are, and a final stop is a token of its own.
        samples = [(word, stop) for word in ("Abc", "Élan", "Über", "ночь") for stop in self._stops]
        self._regular = all(self._ids_of(w + stop) == [*self._letters([w.lower()])[0], self._stops[stop]] for w, stop in samples)
        self._forget()

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _letters(self, words: list[str]) -> list[list[int]]:
        """Ids of words that consist of letters only."""
        spelled, _ = charmap_decode(" ".join(words).encode(), "strict", _SPELLING)
        tokenize = self._model.tokenize
        return [[token.id for token in tokenize(word)] for word in spelled.split()]

    def _forget(self) -> None:
        self._number, self._stems = _Numbering(), {}
        self._word_runs, self._stem_runs = _Runs(), _Runs()
        self._number[b""] = 0  # white space at either end of a text leaves an empty word, which has no ids
        self._word_runs.add(np.zeros(0, np.int32), np.zeros(2, np.int64))

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of each word; a mark between words tells them apart in a single call."""
        if any(MARK in w for w in words):
            return [self._ids_of(w) for w in words]
        ids = self._tokenizer.encode_batch_fast([f" {MARK} ".join(words)], add_special_tokens=False)[0].ids
        found: list[list[int]] = [[]]
        for i in ids:
            if i == self._mark:
                found.append([])
            else:
                found[-1].append(i)
        return found

    def _learn(self) -> None:
        """Encode the new words; those that differ in case or a final stop only are encoded once."""
        stems, own, stops = self._stems, [], []
        for word in b" ".join(self._number.new).decode("utf-8", "replace").split(" "):
            stop = self._regular and word[-1] in ".," and word[-2:-1].isascii() and word[-2:-1].isalpha()
            stem = word[:-1] if stop else word
            low = stem.lower()
            plain = stem.isascii() or ("Σ" not in stem and is_normalized("NFC", stem) and is_normalized("NFC", low))
            plain = plain and (low.isalpha() or not self._control.search(low))
            own.append(low if self._regular and plain else stem)
            stops.append(self._stops[word[-1]] if stop else -1)
        self._number.new.clear()
        new = list({stem for stem in own if stem not in stems})
        simple = [self._regular and w.isalpha() and (w.isascii() or is_normalized("NFC", w) and w == w.lower()) for w in new]
        found = self._letters([w for w, plain in zip(new, simple) if plain])
        other = [w for w, plain in zip(new, simple) if not plain]
        for i in range(0, len(other), WORDS_PER_CALL):
            found += self._encode_words(other[i : i + WORDS_PER_CALL])
        stems.update(zip([w for w, plain in zip(new, simple) if plain] + other, range(len(stems), len(stems) + len(new))))
        edges = np.concatenate([[0], np.cumsum([len(ids) for ids in found], dtype=np.int64)])
        self._stem_runs.add(np.fromiter(chain.from_iterable(found), np.int32), edges)
        ids, edges = _runs(self._stem_runs.ids, self._stem_runs.starts, np.array([stems[stem] for stem in own], np.int64))
        stops = np.array(stops, np.int32)
        ends = edges[1:][stops >= 0]
        edges[1:] += np.cumsum(stops >= 0)
        self._word_runs.add(np.insert(ids, ends, stops[stops >= 0]), edges)

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each block of texts: all ids, ``end_id`` after each text, and where each text's ids begin and end."""
        for block in text_blocks(texts):
            if len(self._number) > WORDS_KEPT:
                self._forget()
            number = self._number
            words = pc.ascii_split_whitespace(block.strings())
            coded = words.values.dictionary_encode()
            distinct = _listed(coded.dictionary)
            place = np.fromiter(map(number.__getitem__, distinct), np.int64, len(distinct))
            if number.new:
                gc.disable()  # very many short lists, none of them in a cycle
                try:
                    self._learn()
                finally:
                    gc.enable()
            ids, edges = _runs(self._word_runs.ids, self._word_runs.starts, place[coded.indices.to_numpy()])
            ends = edges[words.offsets.to_numpy()[1:]]
            yield np.insert(ids, ends, end_id), np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """This worker's encoder for the tokenizer file at ``path``."""
    return WordEncoder(path)


def release_words() -> None:
    """Free the memory of this worker's encoder, for tasks that follow those that tokenize."""
    if word_encoder.cache_info().currsize:
        word_encoder.cache_clear()
        gc.collect()
        pa.default_memory_pool().release_unused()
