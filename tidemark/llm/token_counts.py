"""Token counts of whole texts without tokenizing most of them.

Most pre-tokens of a byte-level BPE tokenizer are whole vocabulary entries.
Before the job starts, every vocabulary string is encoded on its own; those that
give exactly one token are known to cost one wherever they occur as a pre-token.
Other pieces of text are merged by the tokenizer once and remembered.

A NULL or empty text has no tokens.  A text with one of the tokenizer's special
strings in it goes to the tokenizer whole, so those count as the library counts them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from .pieces import PieceEncoder, strings
from .text import text_slices

#: How the tokenizer cuts a text before merging.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of text whose distinct pieces are listed at once.
COUNTED_BYTES = 4 << 20


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """The vocabulary strings that encode alone as one token."""
    ids = sorted(tokenizer.get_vocab(with_added_tokens=False).values())
    texts = [t for t in tokenizer.decode_batch([[i] for i in ids]) if t and "�" not in t]
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return [t for t, e in zip(texts, encoded) if len(e.ids) == 1]


class TokenCounter(PieceEncoder):
    """Counts tokens of texts from the costs of their pieces."""

    delimiter = "\x02"

    def __init__(self, tokenizer: Tokenizer, whole: list[str]):
        self.vocabulary = pa.array(whole, pa.large_string())
        self.vocabulary_ids = np.array(
            [e.ids[0] for e in tokenizer.encode_batch_fast(whole, add_special_tokens=False)], "<u4")
        self.split = regex.compile(PRE_TOKENS).findall
        super().__init__(tokenizer)

    def forget(self) -> None:
        self.pieces, self.ids = self.vocabulary, self.vocabulary_ids
        self.sizes = np.ones(len(self.vocabulary), np.int64)

    def learn(self, pieces: pa.Array) -> None:
        self.add(pieces, [self.delimiter.join(self.split(piece)) for piece in strings(pieces)], self.merger)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, n_tokens (long) and over_limit (more than ``limit``).

    The tokenizer file is read here and shipped with the job, so executors need
    no copy of it.  It must be a byte-level BPE tokenizer without a normaliser.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    # A worker process loads a broadcast counter once, so it remembers pieces from task to task.
    shipped = docs.sparkSession.sparkContext.broadcast(TokenCounter(tokenizer, whole_tokens(tokenizer)))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=COUNTED_BYTES):
            texts = batch.column("text")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()),
                 pa.array(shipped.value.count(texts), pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return docs.select("doc_id", "text").mapInArrow(counted, schema).withColumn(
        "over_limit", F.col("n_tokens") > limit)
