"""Katz backoff language model, counted and evaluated over blocks of documents.

A word sequence's probability is the product over its tokens of P(w | h), where h
are the words before it:

* seen after h: the Good-Turing discounted count over the count of h;
* otherwise: alpha(h) * P(w | h without its first word), recursively, where alpha(h) is the
  probability that the discounts left over, shared out exactly over the words not seen after h;
* at the end, the add-one estimate (c + 1) / (N + V + 1), in which all unknown words are one.

Texts are lower-cased (A-Z); each ends with an end token.  NULL and empty texts are just that token.

Documents are encoded once into blocks with a word list of their own, stored in a
bucketed table.  A block sends every distinct n-gram once, whatever its frequency, to the partition
of its hash; there the counts are summed, and the sums go back in the same order.  The
same exchange sums discounts and backoff mass per context.  So no n-gram, however frequent,
gathers more than one row per block, and nothing but the counts of counts reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import run_id
from .storage import written
from .text import mix, text_slices, word_hashes

#: Counts above this are taken as they are.
DISCOUNTED = 5

#: Tokens planned for each partition of the n-gram tables.
PART_TOKENS = 1_000_000

#: Bytes of text in a block.
BLOCK_BYTES = 6 << 20

END = np.uint64(0x5E5E5E5E5E5E5E5E)


def pack(values: np.ndarray) -> bytes:
    """Numbers byte plane by byte plane, which compresses well when high bytes repeat."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpack(data: bytes, kind: str) -> np.ndarray:
    kind = np.dtype(kind)
    planes = np.frombuffer(data, np.uint8).reshape(kind.itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys as packed differences."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, "<u8"), dtype=np.uint64)


class Block:
    """The n-grams of a block.

    ``keys[k]`` are the distinct k-grams, ``at[k]`` the one that ends at each token (-1 near
    a document's start); ``counts[k]`` and ``owned[k]`` come back from the exchange.
    """

    def __init__(self, row: dict, order: int):
        self.lengths, self.held = unpack(row["lengths"], "<i8"), np.frombuffer(row["held"], np.bool_)
        words = unpack_keys(row["words"])[unpack(row["tokens"], "<u4")]
        place = np.arange(len(words)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        self.train = np.repeat(~self.held, self.lengths)
        self.keys, self.at = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        grams = words
        for k in range(1, order + 1):
            if k > 1:
                grams = mix(grams * np.uint64(3) + np.roll(words, k - 1))
            full = place >= k - 1
            keys, inverse = np.unique(grams[full], return_inverse=True)
            at = np.full(len(words), -1)
            at[full] = inverse
            self.keys.append(keys)
            self.at.append(at)
        self.counts: dict[int, np.ndarray] = {}
        self.owned: dict[int, np.ndarray] = {}
        self.contexts: dict[int, np.ndarray] = {}
        for a in sorted(row.get("answers") or [], key=lambda a: (a["level"], a["part"])):
            if a["level"] < 0:
                self._append(self.contexts, -a["level"], unpack(a["sums"], "<f8").reshape(-1, 3))
            else:
                self._append(self.counts, a["level"], unpack(a["sums"], "<i8"))
                self._append(self.owned, a["level"], np.frombuffer(a["owned"], np.bool_))

    @staticmethod
    def _append(to: dict, level: int, values: np.ndarray) -> None:
        to[level] = np.concatenate((to[level], values)) if level in to else values

    def context_of(self, k: int) -> np.ndarray:
        """For each distinct k-gram the (k-1)-gram that it starts with."""
        here = np.flatnonzero(self.at[k] >= 0)
        out = np.zeros(len(self.keys[k]), np.int64)
        out[self.at[k][here]] = self.at[k - 1][here - 1]
        return out

    def shorter(self, k: int) -> np.ndarray:
        """For each distinct k-gram the (k-1)-gram that it ends with."""
        here = np.flatnonzero(self.at[k] >= 0)
        out = np.zeros(len(self.keys[k]), np.int64)
        out[self.at[k][here]] = self.at[k - 1][here]
        return out

    def probabilities(self, k: int, model: dict) -> np.ndarray:
        """P(last word | words before) of every distinct k-gram."""
        counts = self.counts[k]
        if k == 1:
            return (counts + 1) / (model["tokens"] + model["words"] + 1)
        total, discounted, below = self.contexts[k][self.context_of(k)].T
        # A context without small counts has nothing to discount; it leaves one count over.
        total = total + (discounted >= total)
        left = (1 - discounted / total) / np.maximum(1 - below, 1e-12)
        return np.where(counts > 0, discount(counts, model["discounts"][k]) / total,
                        left * self.probabilities(k - 1, model)[self.shorter(k)])


def good_turing(seen: list[int]) -> np.ndarray:
    """Discount factors for counts 1 to DISCOUNTED from the numbers of n-grams seen 1, 2, ... times.

    Where the numbers are too few or uneven for a factor between 0 and 1, half a count is taken off.
    """
    r = np.arange(1, DISCOUNTED + 1)
    n = np.array(seen, float)
    with np.errstate(all="ignore"):
        tail = (DISCOUNTED + 1) * n[DISCOUNTED] / n[0]
        factors = ((r + 1) * n[1:DISCOUNTED + 1] / n[:DISCOUNTED] / r - tail) / (1 - tail)
    return np.where((factors > 0) & (factors < 1), factors, (r - 0.5) / r)


def discount(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * np.concatenate(([1.0], factors, [1.0]))[np.minimum(counts, DISCOUNTED + 1)]


def _blocks(docs: DataFrame, held_out: Column, parts: int) -> DataFrame:
    """Encode the documents and store the blocks, bucketed by block."""
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size, number = 0, TaskContext.get().partitionId() << 32

        def block() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks()
            hashes, counts = word_hashes(pa.concat_arrays(rows.column("text").chunks))
            tokens = np.insert(hashes, np.cumsum(counts), END)
            words, index = np.unique(tokens, return_inverse=True)
            ids = rows.column("doc_id").to_pandas(integer_object_nulls=True)
            return pa.RecordBatch.from_pylist([{
                "block": number, "doc_ids": ids.where(ids.notna(), None).tolist(),
                "held": rows.column("held").to_numpy().astype(np.bool_).tobytes(),
                "lengths": pack(counts.astype("<i8") + 1), "words": pack_keys(words), "tokens": pack(index.astype("<u4"))}],
                pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held", pa.binary()),
                           ("lengths", pa.binary()), ("words", pa.binary()), ("tokens", pa.binary())]))

        for rows in text_slices(batches):
            held.append(rows)
            size += rows.column("text").nbytes
            if size >= BLOCK_BYTES:
                yield block()
                held, size, number = [], 0, number + 1
        if held:
            yield block()

    name = f"katz_blocks_{run_id()}"
    (docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held"))
     .mapInArrow(encoded, "block long, doc_ids array<long>, held binary, lengths binary, words binary, tokens binary")
     .write.option("compression", "zstd").bucketBy(parts, "block").saveAsTable(name))
    return docs.sparkSession.table(name)


def _sum_counts(rows: pd.DataFrame) -> pd.DataFrame:
    """Sum one part of the n-grams over all blocks; its last row has the counts of counts."""
    rows = rows.sort_values("block")
    keys = [unpack_keys(k) for k in rows["keys"]]
    ends = np.cumsum([len(k) for k in keys])[:-1]
    values = np.concatenate([unpack(v, "<u4") for v in rows["sums"]]).astype(np.int64)
    keys = np.concatenate(keys)
    _, inverse = np.unique(keys, return_inverse=True)
    totals = np.bincount(inverse, values).astype("<i8")
    # One block owns each n-gram seen in training, so that it is counted once per context.
    owned = np.zeros(len(keys), bool)
    trained = np.flatnonzero(values)
    owned[trained[np.unique(keys[trained], return_index=True)[1]]] = True
    seen = [int((totals == r).sum()) for r in range(1, DISCOUNTED + 2)]
    out = rows[["level", "part", "block"]].assign(
        sums=[pack(x) for x in np.split(totals[inverse], ends)], owned=[x.tobytes() for x in np.split(owned, ends)],
        seen=None)
    last = out.head(1).assign(block=-1, sums=None, owned=None,
                              seen=[[*seen, int((totals > 0).sum()), int(totals.sum())]])
    return pd.concat([out, last])


def _sum_contexts(rows: pd.DataFrame) -> pd.DataFrame:
    """Sum count, discounted count and backoff mass of one part of the contexts over all blocks."""
    rows = rows.sort_values("block")
    keys = [unpack_keys(k) for k in rows["keys"]]
    ends = np.cumsum([len(k) for k in keys])[:-1]
    values = np.concatenate([unpack(v, "<f8").reshape(-1, 3) for v in rows["sums"]])
    _, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.stack([np.bincount(inverse, v) for v in values.T], axis=1)
    return rows[["level", "part", "block"]].assign(
        sums=[pack(x.ravel()) for x in np.split(totals[inverse], ends)], owned=None, seen=None)


_SENT = "level int, part int, block long, keys binary, sums binary"
_ANSWER = "level int, part int, block long, sums binary, owned binary, seen array<long>"


def _sent(level: int, block: int, keys: np.ndarray, values: np.ndarray, parts: int) -> Iterator[dict]:
    """Keys and their values by part: parts are equal ranges of the hash."""
    cuts = np.searchsorted(keys, np.array([(p << 64) // parts for p in range(1, parts)], np.uint64))
    for part, (k, v) in enumerate(zip(np.split(keys, cuts), np.split(values, cuts))):
        if len(k):
            yield {"level": level, "part": part, "block": block, "keys": pack_keys(k), "sums": pack(v.ravel())}


def _each_block(blocks: DataFrame, order: int, made, schema: str) -> DataFrame:
    """Rows that ``made`` gives for each block, one block in memory at a time."""
    sent = pa.schema([("level", pa.int32()), ("part", pa.int32()), ("block", pa.int64()),
                      ("keys", pa.binary()), ("sums", pa.binary())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                out = made(row, Block(row, order))
                yield out if isinstance(out, pa.RecordBatch) else pa.RecordBatch.from_pylist(list(out), sent)

    return blocks.mapInArrow(rows, schema)


def _answered(blocks: DataFrame, answers: list[DataFrame]) -> DataFrame:
    every = answers[0]
    for more in answers[1:]:
        every = every.union(more)
    lists = every.filter("block >= 0").groupBy("block").agg(
        F.collect_list(F.struct("level", "part", "sums", "owned")).alias("answers"))
    return blocks.join(lists, "block")


def score_documents(docs: DataFrame, held_out: Column, order: int = 2) -> DataFrame:
    """Train on the rows that are not ``held_out`` and score all rows.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (add-one
    unigrams) and score (the model), both log10.  ``doc_id`` is a long and may be NULL or
    repeated; every row counts.
    """
    spark = docs.sparkSession
    blocks = _blocks(docs, held_out, int(spark.conf.get("spark.sql.shuffle.partitions")))
    size = blocks.agg(F.sum(F.length("tokens")) / 4).first()[0] or 0
    parts = max(16, int(size // PART_TOKENS) + 1)

    def counted(row: dict, block: Block) -> Iterator[dict]:
        for k in range(1, order + 1):
            here = (block.at[k] >= 0) & block.train
            counts = np.bincount(block.at[k][here], minlength=len(block.keys[k])).astype("<u4")
            yield from _sent(k, row["block"], block.keys[k], counts, parts)

    answers = [written(_each_block(blocks, order, counted, _SENT).groupBy("level", "part").applyInPandas(
        _sum_counts, _ANSWER), "ngram-counts")]
    seen = {r["level"]: r["seen"] for r in answers[0].filter("block < 0").groupBy("level").agg(
        F.array(*(F.sum(F.col("seen")[i]) for i in range(DISCOUNTED + 3))).alias("seen")).collect()}
    model = {"words": seen[1][-2] if seen else 0, "tokens": seen[1][-1] if seen else 0,
             "discounts": {k: good_turing(v[:DISCOUNTED + 1]) for k, v in seen.items() if k > 1}}

    for k in range(2, order + 1):
        def context_sums(row: dict, block: Block, k: int = k) -> Iterator[dict]:
            own, counts = block.owned[k], block.counts[k]
            context = block.context_of(k)[own]
            below = block.probabilities(k - 1, model)[block.shorter(k)][own]
            sums = [np.bincount(context, v, len(block.keys[k - 1])) for v in (
                counts[own], discount(counts[own], model["discounts"][k]), below)]
            yield from _sent(-k, row["block"], block.keys[k - 1], np.stack(sums, axis=1), parts)

        answers.append(written(_each_block(_answered(blocks, answers), order, context_sums, _SENT).groupBy(
            "level", "part").applyInPandas(_sum_contexts, _ANSWER), "ngram-contexts"))

    def scored(row: dict, block: Block) -> pa.RecordBatch:
        starts = np.cumsum(block.lengths) - block.lengths
        known = block.counts[1][block.at[1]]
        base = np.log10(block.probabilities(1, model))[block.at[1]]
        best = base
        for k in range(2, order + 1):
            if len(block.keys[k]):
                best = np.where(block.at[k] >= 0, np.log10(block.probabilities(k, model))[block.at[k]], best)
        return pa.RecordBatch.from_arrays(
            [pa.array(row["doc_ids"], pa.int64()), pa.array(block.held), pa.array(block.lengths),
             pa.array(np.add.reduceat((known > 0).astype(np.int64), starts)),
             pa.array(np.full(len(starts), model["tokens"], np.int64)),
             pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(best, starts))],
            ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return _each_block(_answered(blocks, answers), order, scored,
                       "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                       "base_score double, score double")
