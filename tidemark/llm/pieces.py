"""Token ids of texts from the ids of their pieces.

A tokenizer that cuts texts into words gives every word the same ids wherever it
stands.  So texts are cut where the tokenizer cuts them too, Arrow lists the
distinct pieces, and the tokenizer gets only those not met before.
"""

from __future__ import annotations

import re
import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from .text import WHITESPACE

#: Bytes of pieces and ids that a worker remembers before it starts afresh.
REMEMBERED_BYTES = 32 << 20

#: Pieces encoded in one call, and the character between them; it has a token of its own.
TOGETHER = 100
MARK = "\x01"


def _bytes_of(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    return table


_SPACE = _bytes_of(WHITESPACE)
_PUNCTUATION = _bytes_of(string.punctuation)
_WORD = _bytes_of(string.ascii_letters + string.digits)
_WIDE_SPACES = re.compile(
    rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2(?:\x80[\x80-\x8a\xa8\xa9\xaf]|\x81\x9f)|\xe3\x80\x80")

#: Lower case for A-Z and a space for ASCII white space.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[_SPACE] = 32


def _cuts(data: np.ndarray) -> np.ndarray:
    """Where white space starts, and where ASCII punctuation follows a Latin letter or a digit."""
    space = _SPACE[data]
    for wide in _WIDE_SPACES.finditer(data):
        space[wide.start():wide.end()] = True
    cuts = space.copy()
    cuts[1:] &= ~space[:-1]
    word = _WORD[data]
    # U+00C0 to U+00FF are letters but for the signs of multiplication and division.
    word[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    cuts[1:] |= _PUNCTUATION[data[1:]] & word[:-1]
    return cuts


class PieceEncoder:
    """Encodes texts piece by piece, remembering the pieces in Arrow and NumPy arrays.

    The tokenizer must cut texts before white space, and between a letter or digit and the
    punctuation after it.  Texts with one of its special strings stay whole.
    ``ignores_case`` says that A-Z and the kind of white space make no difference to it.
    """

    ignores_case = False

    #: Separates the words that ``merger`` gets.
    delimiter = " "

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.whole = "(?i)" + "|".join(map(re.escape, [*special, MARK, *self.delimiter.strip()]))
        self.mark, = self._ids(tokenizer, MARK)
        self.forget()

    @cached_property
    def merger(self) -> Tokenizer:
        """The tokenizer's model alone, for words that need no normalising and no further cuts."""
        merger = Tokenizer(self.tokenizer.model)
        merger.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.CharDelimiterSplit(self.delimiter),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        return merger

    @staticmethod
    def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def forget(self) -> None:
        """Start afresh."""
        self.pieces = pa.array([], pa.large_string())
        self.ids, self.sizes = np.empty(0, "<u4"), np.empty(0, np.int64)

    def learn(self, pieces: pa.Array) -> None:
        """Add new pieces, none of which holds a special string or a mark."""
        raise NotImplementedError

    def add(self, pieces: pa.Array, words: list[str], tokenizer: Tokenizer) -> None:
        """Add pieces with the ids that ``tokenizer`` gives for ``words``, many in one text with marks between them."""
        between, ids = f"{self.delimiter}{MARK}{self.delimiter}", []
        for start in range(0, len(words), TOGETHER):
            ids.append(self._ids(tokenizer, between.join([*words[start:start + TOGETHER], ""])))
        if ids:
            found = np.concatenate(ids)
            marks = np.flatnonzero(found == self.mark)
            self._store(pieces, found[found != self.mark], np.diff(marks, prepend=-1) - 1)

    def _store(self, pieces: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.pieces = pa.concat_arrays([self.pieces, pieces])
        self.ids, self.sizes = np.concatenate((self.ids, ids)), np.concatenate((self.sizes, sizes))

    def _cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The pieces of all texts in order, and how many each text has."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        bounds = offsets - offsets[0]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        whole = np.flatnonzero(pc.match_substring_regex(texts, self.whole).to_numpy(zero_copy_only=False))
        cuts = _cuts(data)
        for i in whole:
            cuts[bounds[i]:bounds[i + 1]] = False
        # A combining mark may join a small letter where it doesn't join the capital.
        if self.ignores_case and not len(whole) and not ((data == 0xCC) | (data == 0xCD)).any():
            data = _PLAIN[data]
        cuts[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
        at = np.flatnonzero(cuts)
        pieces = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(np.append(at, len(data))), pa.py_buffer(data))
        return pieces.dictionary_encode(), np.diff(np.searchsorted(at, bounds))

    def _places(self, pieces: pa.Array) -> np.ndarray:
        """Where each of the distinct pieces is remembered; learns those that are new."""
        if self.pieces.nbytes + self.ids.nbytes + self.sizes.nbytes > REMEMBERED_BYTES:
            self.forget()
        new = pieces.filter(pc.invert(pc.is_in(pieces, value_set=self.pieces)))
        whole = pc.match_substring_regex(new, self.whole)
        for piece in new.filter(whole):
            ids = self._ids(self.tokenizer, piece.as_py())
            self._store(pa.array([piece.as_py()], pa.large_string()), ids, np.array([len(ids)]))
        self.learn(new.filter(pc.invert(whole)))
        return pc.index_in(pieces, value_set=self.pieces).to_numpy()

    def count(self, texts: pa.Array) -> np.ndarray:
        """How many ids each text has."""
        coded, counts = self._cut(texts)
        place = self._places(coded.dictionary)
        sizes = self.sizes[place][coded.indices.to_numpy()]
        return np.diff(np.concatenate(([0], np.cumsum(sizes)))[np.concatenate(([0], np.cumsum(counts)))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and how many each text has."""
        coded, counts = self._cut(texts)
        place = self._places(coded.dictionary)[coded.indices.to_numpy()]
        sizes = self.sizes[place]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        at = np.repeat((np.cumsum(self.sizes) - self.sizes)[place] - ends[:-1], sizes) + np.arange(ends[-1])
        return self.ids[at], np.diff(ends[np.concatenate(([0], np.cumsum(counts)))])


def strings(array: pa.Array) -> list[str]:
    """An Arrow array without NULLs as Python strings."""
    return array.to_numpy(zero_copy_only=False).tolist()
