"""Ids from remembered words against the tokenizer run over whole texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from storagebench.llm.tokens import WordEncoder, default_tokenizer

CONTROL = ["a <|endoftext|> b", "x<|endoftext|>y. <|ENDOFTEXT|>", "<|startoftext|>. É<|endoftext|>", "<|endoftext|><|endoftext|>, <|endof text|>"]
ODD = ["", None, " ", "\n\n a  b\x0bc\x0c\x1cd \t", "Ünï. \"x\" don't\x00 z", "ΣΑΣ. x", "STOP!!&&& stop, Stop.", "a b　c", " x"]


@pytest.mark.parametrize("texts", [ODD, CONTROL, ODD[3:6], ["", ""], [None], []])
def test_ids_equal_those_of_whole_texts(texts):
    encoder = WordEncoder(default_tokenizer())
    whole = Tokenizer.from_file(default_tokenizer()).encode_batch([text or "" for text in texts], add_special_tokens=False)
    for _ in range(2):  # the second time, all words are remembered
        parts = [part.tolist() for ids, edges in encoder.encode(pa.array(texts, pa.string()), 0) for part in np.split(ids, edges[1:-1])]
        assert parts == [[*one.ids, 0] for one in whole]
