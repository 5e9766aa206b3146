"""Reversible line deduplication over a growing corpus.

A line's key is the line without white space at its ends and with A-Z in lower
case; keys of fewer than ``MIN_CHARS`` characters are left alone.  A key found in
several documents keeps its lines in the smallest doc_id only.

``LineIndex`` keeps two kinds of tables, both sharded by key:

* references: one row per key and document, +1 when the document comes and -1
  when it is deleted.  Their sums are exact reference counts, and every change is an append.
* cuckoo filters: the fingerprints of all referenced keys, one filter per shard.

A new batch asks the filters first.  A key they don't know is new, so the batch
alone decides about it; only keys they may know are looked up in the
references.  Several keys may stand behind one fingerprint, so a deletion doesn't take
fingerprints out: shards that lose a key get a new filter of the keys still referenced.

Rows without a doc_id take no part and lose no lines.  Rows that share a doc_id count as
one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import new_folder

MIN_CHARS = 10

#: Fingerprints per bucket, and the greatest share of all places that a filter fills.
BUCKET = 4
FILL = 0.85

#: Moves of displaced fingerprints before a shard gets a further filter.
MAX_MOVES = 500

#: Keys that a shard is planned for, and the least number of shards.
SHARD_KEYS = 200_000
LEAST_SHARDS = 64


class CuckooFilter:
    """A set of 64-bit keys kept as 16-bit fingerprints, with removal.

    A key has two buckets, each found from the other and the fingerprint.
    Several keys are handled at once where they don't compete for a place.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def of_size(cls, keys: int) -> CuckooFilter:
        buckets = 1 << max(4, int(np.ceil(np.log2(max(keys, 1) / BUCKET / FILL))))
        return cls(np.zeros((buckets, BUCKET), np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, BUCKET).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        return bucket ^ (mark.astype(np.int64) * 0x5BD1E995 & len(self.table) - 1)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mark = np.maximum(keys & np.uint64(0xFFFF), np.uint64(1)).astype(np.uint16)
        first = ((keys >> np.uint64(16)) & np.uint64(len(self.table) - 1)).astype(np.int64)
        return mark, first, self._other(first, mark)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        mark, a, b = self._places(keys)
        return ((self.table[a] == mark[:, None]) | (self.table[b] == mark[:, None])).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Add distinct keys; False if some found no room, and a larger filter must take them all."""
        mark, a, b = self._places(keys)
        left = np.arange(len(keys))
        for bucket in (a, b):
            for place in range(BUCKET):
                free = left[self.table[bucket[left], place] == 0]
                _, one = np.unique(bucket[free], return_index=True)
                self.table[bucket[free[one]], place] = mark[free[one]]
                left = np.setdiff1d(left, free[one], assume_unique=True)
        return all(self._displace(int(mark[i]), int(b[i])) for i in left)

    def _displace(self, mark: int, bucket: int) -> bool:
        for move in range(MAX_MOVES):
            row = self.table[bucket]
            if (free := np.flatnonzero(row == 0)).size:
                row[free[0]] = mark
                return True
            place = (move + mark) % BUCKET
            mark, row[place] = int(row[place]), mark
            bucket = int(self._other(np.int64(bucket), np.uint16(mark)))
        return False

    def remove(self, keys: np.ndarray) -> None:
        """Take out keys that were inserted, one fingerprint each."""
        for mark, a, b in zip(*self._places(keys)):
            for bucket in (a, b):
                if (at := np.flatnonzero(self.table[bucket] == mark)).size:
                    self.table[bucket, at[0]] = 0
                    break


def line_keys(text: str | None) -> list[int]:
    """The key of each line as a signed 64-bit hash; 0 for lines too short to count."""
    out = []
    for line in (text or "").encode().lower().split(b"\n"):
        line = line.strip()
        counts = len(line) >= MIN_CHARS and (len(line) >= 4 * MIN_CHARS or len(line.decode()) >= MIN_CHARS)
        out.append(xxhash.xxh3_64_intdigest(line) - (1 << 63) if counts else 0)
    return out


def _references(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [list(set(line_keys(t.as_py())) - {0}) for t in batch.column("text")]
        sizes = np.fromiter(map(len, keys), np.int64, len(keys))
        yield pa.RecordBatch.from_arrays(
            [pa.array([k for ks in keys for k in ks], pa.int64()),
             batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(keys)), sizes))),
             pa.array(np.ones(sizes.sum(), np.int64))], ["key", "doc_id", "n"])


def _unsigned(keys: pd.Series) -> np.ndarray:
    return keys.to_numpy(np.int64).view(np.uint64)


def _filter_of(keys: np.ndarray) -> CuckooFilter:
    size = len(keys)
    while not (table := CuckooFilter.of_size(size)).insert(keys):
        size *= 2
    return table


def _probe(keys: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
    """Ask a shard's filters for its keys, then add those they don't know."""
    values = _unsigned(keys["key"])
    tables = [CuckooFilter.from_bytes(t) for ts in stored["filters"] for t in ts]
    known = np.zeros(len(values), bool)
    for table in tables:
        known |= table.contains(values)
    new = values[~known]
    if len(new):
        tables.append(_filter_of(new))
    shard = (keys if len(keys) else stored)["shard"].iloc[0]
    # Nullable types from the start: a detour through floats would lose bits of the keys.
    out = keys.astype({"key": "Int64", "first": "Int64", "last": "Int64"}).assign(
        known=pd.array(known, "boolean"), filters=None)
    row = out.head(0).reindex([0]).assign(shard=shard, filters=[[t.to_bytes() for t in tables]])
    return pd.concat([out, row], ignore_index=True)[["shard", "key", "first", "last", "known", "filters"]]


def _rebuilt(keys: pd.DataFrame) -> pd.DataFrame:
    """One new filter of all keys of a shard."""
    return pd.DataFrame({"shard": keys["shard"].head(1), "filters": [[_filter_of(_unsigned(keys["key"])).to_bytes()]]})


@dataclass(frozen=True)
class LineIndex:
    """The stored state: folders of reference tables and of the current filters.

    ``insert`` and ``delete`` write new folders and return a new index; the old
    one stays valid, so any change can be undone by going back to it.
    """

    references: tuple[str, ...] = ()
    filters: str | None = None
    shards: int = 0

    def _stored_filters(self, spark: SparkSession) -> DataFrame:
        if self.filters is None:
            return spark.createDataFrame([], "shard int, filters array<binary>")
        return spark.read.parquet(self.filters).filter("filters is not null").select("shard", "filters")

    def insert(self, docs: DataFrame) -> tuple[LineIndex, DataFrame]:
        """Add documents.  Also returns the repeated keys of the batch: key and first (its smallest doc_id)."""
        spark = docs.sparkSession
        folder = new_folder(docs, "line-references")
        (docs.filter("doc_id is not null").select("doc_id", "text")
         .mapInArrow(_references, "key long, doc_id long, n long").write.parquet(folder))
        batch = spark.read.parquet(folder)
        shards = self.shards or max(LEAST_SHARDS, -(-batch.count() // SHARD_KEYS))
        keys = batch.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        keys = keys.withColumn("shard", F.pmod(F.hash("key"), F.lit(shards)).cast("int"))
        filters = new_folder(docs, "line-filters")
        (keys.groupBy("shard").cogroup(self._stored_filters(spark).groupBy("shard"))
         .applyInPandas(_probe, "shard int, key long, first long, last long, known boolean, filters array<binary>")
         .write.parquet(filters))
        probed = spark.read.parquet(filters).filter("key is not null").select("key", "first", "last", "known")
        if self.references:
            known = probed.filter("known").select("key")
            held = self.stored(spark).join(known, "key", "left_semi").groupBy("key").agg(
                F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
            probed = probed.drop("known").unionByName(held).groupBy("key").agg(
                F.min("first").alias("first"), F.max("last").alias("last"))
        return (LineIndex((*self.references, folder), filters, shards),
                probed.filter("first < last").select("key", "first"))

    def stored(self, spark: SparkSession) -> DataFrame:
        """Exact reference counts: key, doc_id and n, without deleted documents."""
        rows = spark.read.parquet(*self.references)
        return rows.groupBy("key", "doc_id").agg(F.sum("n").alias("n")).filter("n > 0")

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """Take documents (a table with doc_id) back; unknown ids change nothing."""
        spark = doc_ids.sparkSession
        folder = new_folder(doc_ids, "line-references")
        stored = self.stored(spark)
        (stored.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi")
         .select("key", "doc_id", (-F.col("n")).alias("n")).write.parquet(folder))
        left = replace(self, references=(*self.references, folder))
        shard = F.pmod(F.hash("key"), F.lit(self.shards)).cast("int").alias("shard")
        held = left.stored(spark).select("key").distinct()
        changed = (spark.read.parquet(folder).select("key").distinct().join(held, "key", "left_anti")
                   .select(shard).distinct())
        filters = new_folder(doc_ids, "line-filters")
        (held.select("key", shard).join(changed, "shard", "left_semi").groupBy("shard")
         .applyInPandas(_rebuilt, "shard int, filters array<binary>")
         .union(self._stored_filters(spark).join(changed, "shard", "left_anti")).write.parquet(filters))
        return replace(left, filters=filters)


def drop_lines(docs: DataFrame, index: LineIndex, repeated: DataFrame) -> DataFrame:
    """``docs`` without the lines whose key belongs to a smaller doc_id.

    ``index`` has just taken ``docs`` in and returned ``repeated``.  Adds n_lines, n_dropped and
    clean_text; input columns of these names are replaced.
    """
    batch = docs.sparkSession.read.parquet(index.references[-1])
    drops = (batch.join(repeated, "key").filter("doc_id > first")
             .groupBy("doc_id").agg(F.collect_set("key").alias("_drops")))
    docs = docs.drop("n_lines", "n_dropped", "clean_text")
    given = docs.join(drops, "doc_id", "left").select(*(f"`{c}`" for c in docs.columns), "_drops")

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            counts, dropped, texts = [], [], []
            for text, drop in zip(rows.column("text"), rows.column("_drops")):
                text, drop = text.as_py() or "", drop.as_py()
                lines = text.split("\n")
                if drop:
                    drop = set(drop)
                    left = [x for x, k in zip(lines, line_keys(text)) if k not in drop]
                    text = "\n".join(left)
                counts.append(len(lines))
                dropped.append(len(lines) - len(left) if drop else 0)
                texts.append(text)
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:-1], pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()), pa.array(texts)],
                [*rows.schema.names[:-1], "n_lines", "n_dropped", "clean_text"])

    schema = given.drop("_drops").withColumns({
        "n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long"), "clean_text": F.lit("")}).schema
    return given.mapInArrow(cleaned, schema)


def clean_in_batches(docs: DataFrame, batches: int = 4) -> DataFrame:
    """``drop_lines`` over a corpus that enters a new index in ``batches`` of ascending doc_id.

    The filters tell each batch which of its lines earlier ones may hold, and only those are looked up.  As ids ascend,
    no later batch changes an earlier result.  The bounds are approximate quantiles; they only balance the batches.
    """
    bounds = sorted(set(docs.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []))
    place = F.coalesce(sum((F.col("doc_id") > bound).cast("int") for bound in bounds) if bounds else F.lit(0), F.lit(0))
    index, cleaned = LineIndex(), []
    for number in range(len(bounds) + 1):
        batch = docs.filter(place == number)
        index, repeated = index.insert(batch)
        cleaned.append(drop_lines(batch, index, repeated))
    return reduce(DataFrame.union, cleaned)
