"""Words of long texts, hashed in pieces."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import text


@pytest.mark.parametrize("size", [1, 7, 64])
def test_pieces_give_the_hashes_of_whole_texts(monkeypatch, size):
    texts = ["", None, "one two  three", " \n ", "a" * 200 + " b", "ß É é x", None, "last"]
    whole, counts = text.word_hashes(pa.array(texts))
    monkeypatch.setattr(text, "SLICE_BYTES", size)
    pieces, same = text.word_hashes(pa.array(texts))
    assert counts.tolist() == same.tolist() == [0, 0, 3, 0, 2, 4, 0, 1]
    assert np.array_equal(whole, pieces)
