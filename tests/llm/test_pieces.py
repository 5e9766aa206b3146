"""Piecewise token ids against the tokenizers library, on texts made up of odd fragments."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidemark.llm import pieces, token_counts, token_files

FRAGMENTS = ["a", "Word", "it's", "'S", "é", "é", "H̱", "İ", "K", "Й", "ΟΔΟΣ", "日本", "12", "½", "×", "ª", " ", "  ",
             "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", " ", "　", ",", "...", "”", "<", "|", ">", "≠", "👍🏽",
             "<|endoftext|>", "<|ENDOFTEXT|>", "\x01", "\x02", "\0"]


def counter(tokenizer: Tokenizer) -> token_counts.TokenCounter:
    return token_counts.TokenCounter(tokenizer, token_counts.whole_tokens(tokenizer))


@pytest.fixture(params=[("word_bpe_49k.json", token_files.WordEncoder), ("byte_bpe_50k.json", counter)])
def made(request, tokenizer_folder):
    """A tokenizer and the encoder made from it."""
    name, encoder = request.param
    tokenizer = Tokenizer.from_file(token_files.tokenizer_path(name, tokenizer_folder))
    return tokenizer, encoder(tokenizer)


def test_ids_equal_the_library_while_pieces_are_forgotten(made, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_BYTES", 20_000)
    tokenizer, encoder = made
    rng = random.Random(8)
    for _ in range(60):
        texts = [None, ""] + ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(50)]
        want = [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
        ids, counts = encoder.encode(pa.array(texts))
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == want
        assert encoder.count(pa.array(texts)).tolist() == [len(x) for x in want]


def test_known_words_cost_nothing_with_new_punctuation(made, monkeypatch):
    _, encoder = made
    before = encoder.count(pa.array(["x zyxomat, qwertzel; x"]))
    monkeypatch.setattr(encoder, "_ids", lambda *_: pytest.fail("the tokenizer was called again"))
    assert encoder.count(pa.array(["x qwertzel, zyxomat; x"])) == before


def test_remembered_bytes_are_bounded_for_long_words(made, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_BYTES", 1 << 21)
    _, encoder = made
    for i in range(40):
        encoder.count(pa.array([f"{i} " + chr(97 + i % 26) * 100_000 + str(i)]))
    assert encoder.pieces.nbytes < 1 << 22
