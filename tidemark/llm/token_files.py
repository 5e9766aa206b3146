"""Token ids in files of directly addressable codes.

Ids are cut into chunks of eight bits.  Level 0 holds the lowest chunk of every
id; a bitmap marks the ids that go on, and level 1 holds the next chunk of just
those, and so forth.  A rank directory counts the marks before every 512th bit,
so any token is read from its position alone, without decoding its neighbours.

A dataset is a folder of Parquet files.  Each row is one segment: consecutive
documents with their ids, lengths and codes.  Documents lie in ascending doc_id
order (NULL first, equal ids by text), so a position in the whole corpus
identifies a token.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .pieces import PieceEncoder, strings
from .text import text_slices

#: Marks between two entries of a rank directory.
RANK_BITS = 512

#: A segment is closed at the first document end after this many tokens.
SEGMENT_TOKENS = 1 << 20

#: Bytes of text whose distinct words are listed at once.
ENCODED_BYTES = 4 << 20

#: A run of lower-case Latin or Cyrillic letters, which Unicode's composed form leaves as they are.
LETTERS = "^ *[a-zß-öø-ÿа-џ]+$"

SEGMENT = ("part int, seq int, start_in_part long, n_tokens long, doc_ids binary, null_ids binary, "
           "lengths binary, levels array<binary>, marks array<binary>, ranks array<binary>")


@dataclass
class DirectCodes:
    """One sequence of ids as chunk levels, continuation bitmaps and rank directories."""

    levels: list[bytes]
    marks: list[bytes]
    ranks: list[bytes]

    @classmethod
    def encode(cls, ids: np.ndarray) -> DirectCodes:
        levels, marks, ranks = [], [], []
        rest = ids.astype(np.uint32)
        while True:
            levels.append((rest & 0xFF).astype(np.uint8).tobytes())
            rest = rest >> 8
            on = rest > 0
            if not on.any():
                return cls(levels, marks, ranks)
            sums = np.add.reduceat(on, np.arange(0, len(on), RANK_BITS), dtype=np.int64)
            marks.append(np.packbits(on, bitorder="little").tobytes())
            ranks.append((np.cumsum(sums) - sums).astype("<u4").tobytes())
            rest = rest[on]

    def decode(self) -> np.ndarray:
        """All ids in order."""
        out = np.frombuffer(self.levels[0], np.uint8).astype(np.uint32)
        at = np.arange(len(out))
        for k, bits in enumerate(self.marks):
            at = at[np.unpackbits(np.frombuffer(bits, np.uint8), count=len(at), bitorder="little") > 0]
            out[at] |= np.frombuffer(self.levels[k + 1], np.uint8).astype(np.uint32) << np.uint32(8 * (k + 1))
        return out

    def __getitem__(self, i: int) -> int:
        """The id at position ``i``, read level by level."""
        value = self.levels[0][i]
        for k, bits in enumerate(self.marks):
            if not bits[i >> 3] >> (i & 7) & 1:
                break
            block = i // RANK_BITS
            before = int.from_bytes(bits[block * RANK_BITS // 8:i // 8 + 1], "little")
            before &= (1 << (i - block * RANK_BITS)) - 1
            i = int.from_bytes(self.ranks[k][4 * block:4 * block + 4], "little") + before.bit_count()
            value |= self.levels[k + 1][i] << 8 * (k + 1)
        return value


class WordEncoder(PieceEncoder):
    """Encodes texts with a tokenizer that ignores case and white space.

    It must merge the bytes of a run of lower-case letters as they are.
    """

    ignores_case = True

    def learn(self, pieces: pa.Array) -> None:
        plain = pc.match_substring_regex(pieces, LETTERS)
        for some, tokenizer in ((pieces.filter(plain), self.merger), (pieces.filter(pc.invert(plain)), self.tokenizer)):
            self.add(some, strings(some), tokenizer)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every text (NULL: empty), append ``end_id`` to each and write the dataset to ``path``.

    ``doc_id`` must be a long.  An empty table gives a dataset without segments.
    """
    # A worker process loads a broadcast encoder once, so it remembers words from task to task.
    shipped = docs.sparkSession.sparkContext.broadcast(WordEncoder(Tokenizer.from_file(tokenizer_file)))
    end = np.array([end_id], "<u4")

    def segment(part: int, seq: int, start: int, doc_ids: list, ids: list[np.ndarray]) -> dict:
        codes = DirectCodes.encode(np.concatenate(ids))
        return {"part": part, "seq": seq, "start_in_part": start, "n_tokens": sum(map(len, ids)),
                "doc_ids": np.array([d or 0 for d in doc_ids], "<i8").tobytes(),
                "null_ids": np.packbits([d is None for d in doc_ids], bitorder="little").tobytes(),
                "lengths": np.array([len(x) for x in ids], "<i8").tobytes(),
                "levels": codes.levels, "marks": codes.marks, "ranks": codes.ranks}

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = shipped.value, TaskContext.get().partitionId()
        seq = start = size = 0
        doc_ids: list = []
        ids: list[np.ndarray] = []
        for rows in text_slices(batches, size=ENCODED_BYTES):
            encoded, counts = encoder.encode(rows.column("text"))
            for doc_id, one in zip(rows.column("doc_id").to_pylist(), np.split(encoded, np.cumsum(counts)[:-1])):
                doc_ids.append(doc_id)
                ids.append(np.concatenate((one, end)))
                size += len(ids[-1])
                if size >= SEGMENT_TOKENS:
                    yield pa.RecordBatch.from_pylist([segment(part, seq, start, doc_ids, ids)], layout)
                    seq, start, size, doc_ids, ids = seq + 1, start + size, 0, [], []
        if ids:
            yield pa.RecordBatch.from_pylist([segment(part, seq, start, doc_ids, ids)], layout)

    many = pa.list_(pa.binary())
    layout = pa.schema([("part", pa.int32()), ("seq", pa.int32()), ("start_in_part", pa.int64()),
                        ("n_tokens", pa.int64()), ("doc_ids", pa.binary()), ("null_ids", pa.binary()),
                        ("lengths", pa.binary()), ("levels", many), ("marks", many), ("ranks", many)])
    (docs.select("doc_id", "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(segments, SEGMENT).write.parquet(path))


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments with ``start``: how many ids of the corpus lie before each.

    Only one row per written file is brought together to add up the starts.
    """
    segments = spark.read.schema(SEGMENT).parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return (segments.join(F.broadcast(starts), "part")
            .withColumn("start", F.col("before") + F.col("start_in_part")).drop("before"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a dataset: doc_id, start, n_tokens (end id included) and ids_crc32.

    ``ids_crc32`` is the CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = DirectCodes(row["levels"], row["marks"], row["ranks"]).decode().astype("<u4").tobytes()
                lengths = np.frombuffer(row["lengths"], "<i8")
                ends = np.cumsum(lengths)
                nulls = np.unpackbits(np.frombuffer(row["null_ids"], np.uint8), count=len(ends), bitorder="little")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(row["doc_ids"], "<i8"), mask=nulls > 0),
                     pa.array(row["start"] + ends - lengths), pa.array(lengths),
                     pa.array([zlib.crc32(ids[4 * (b - n):4 * b]) for b, n in zip(ends.tolist(), lengths.tolist())],
                              pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_segments(spark, path).drop("part", "seq", "start_in_part").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
