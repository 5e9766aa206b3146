"""Similarity search: exact top-k by dot product, and a quantised approximation.

Exact search scores every stored vector.  Queries and corpus are joined in blocks: a row of the join
holds one block of each, scored as a matrix product that keeps the best ``k`` per query.  So one
plan serves any number of queries, none of them passes through the driver, and a task's memory
depends on the block sizes only.  Spark broadcasts the query blocks if they are small.  Otherwise
both sides are shuffled by shard.  The final top-k is a window over ``k`` rows per query and corpus block; no
(query, vector) pair is ever materialised as a row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.vectors import dot
from ..session import run_id, shared_root

TOP_K = 5
# Matrix products of unit vectors differ by less than this with a vector's place in its batch.
ROUNDING = 1e-9
# Queries in a block: 4,096 x 384 doubles is 12 MiB.
QUERY_CHUNK = 4096
# Vectors in a corpus block: 4,096 x 384 floats is 6 MiB.  Every Python worker holds several copies of a block.
CORPUS_CHUNK = 4096
# Scores computed at once: 8 MiB of doubles, however many queries and vectors the blocks hold.
SCORES_AT_ONCE = 1 << 20
# Up to this many blocks of queries go to every corpus block at once; more are dealt to shards.
WHOLE_BLOCKS = 2
SHARDS = 64

MATCH_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("vector_id", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("title", T.StringType()),
])


def _top_k_rows(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Indices of the best ``k`` candidates per row: score descending, then id ascending."""
    _, id_rank = np.unique(ids, return_inverse=True)
    order = np.lexsort((id_rank, -scores, rows))
    rows_sorted = rows[order]
    starts = np.searchsorted(rows_sorted, rows_sorted, side="left")
    position = np.arange(len(order)) - starts
    return order[position < k]


def _float_batch(pdf: pd.DataFrame, query_matrix: np.ndarray) -> np.ndarray:
    """Exact scores of one batch: float vectors, accumulated in double."""
    matrix = np.stack(pdf["values"].to_numpy()).astype(np.float64)
    return query_matrix @ matrix.T


def _row_scores(values: np.ndarray, cols: np.ndarray, query_matrix: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Dot products of single pairs, summed in the same order wherever a vector lies in its
    batch, so equal vectors have equal scores and rank by id."""
    out = np.empty(len(rows))
    for a in range(0, len(rows), 1024):
        part = slice(a, a + 1024)
        out[part] = (query_matrix[rows[part]] * values[cols[part]].astype(np.float64)).sum(axis=1)
    return out


def _partition_top_k(query_ids: np.ndarray, query_matrix: np.ndarray, k: int, score=_float_batch):
    """A ``mapInPandas`` function keeping each query's best ``k`` within one partition.

    ``score(batch, query_matrix)`` gives the (queries x rows) score matrix of an
    Arrow batch.
    """

    def run(batches):
        kept_rows = np.empty(0, dtype=np.int64)
        kept_scores = np.empty(0, dtype=np.float64)
        kept_ids = np.empty(0, dtype=object)
        kept_titles = np.empty(0, dtype=object)
        for pdf in batches:
            if pdf.empty:
                continue
            scores = score(pdf, query_matrix)
            n = scores.shape[1]
            if n > k:
                kth = np.partition(scores, n - k, axis=1)[:, n - k]
                rows, cols = np.nonzero(scores >= kth[:, None] - ROUNDING)
            else:
                rows, cols = np.nonzero(np.ones_like(scores, dtype=bool))
            ids = pdf["vector_id"].to_numpy(dtype=object)
            titles = pdf["title"].to_numpy(dtype=object)
            all_rows = np.concatenate([kept_rows, rows])
            found = scores[rows, cols]
            if score is _float_batch:
                found = _row_scores(np.stack(pdf["values"].to_numpy()), cols, query_matrix, rows)
            all_scores = np.concatenate([kept_scores, found])
            all_ids = np.concatenate([kept_ids, ids[cols]])
            all_titles = np.concatenate([kept_titles, titles[cols]])
            keep = _top_k_rows(all_rows, all_scores, all_ids, k)
            kept_rows, kept_scores = all_rows[keep], all_scores[keep]
            kept_ids, kept_titles = all_ids[keep], all_titles[keep]
        if len(kept_rows):
            yield pd.DataFrame({"request_id": query_ids[kept_rows], "vector_id": kept_ids,
                                "score": kept_scores, "title": kept_titles})

    return run


def _rank(matches: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("request_id").orderBy(F.col("score").desc(), F.col("vector_id"))
    return (matches.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("request_id", "rank", "vector_id", "score", "title"))


def corpus_blocks(corpus: DataFrame, shards: int, chunk: int | None = None) -> DataFrame:
    """Each Arrow batch of the corpus, or each ``chunk`` rows of it, as one row of arrays with the shard it belongs to."""
    names = corpus.columns

    def packed(batches):
        part = TaskContext.get().partitionId()
        parts = (b.slice(at, chunk) for b in batches if b.num_rows for at in range(0, b.num_rows, chunk or b.num_rows))
        for seq, batch in enumerate(parts):
            whole = pa.array([0, batch.num_rows], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array([(part + seq) % shards], pa.int32()), *(pa.ListArray.from_arrays(whole, c) for c in batch.columns)],
                ["shard", *names])

    columns = ", ".join(f"`{f.name}` array<{f.dataType.simpleString()}>" for f in corpus.schema)
    return corpus.mapInArrow(packed, f"shard int, {columns}")


def query_blocks(queries: DataFrame, chunk: int) -> tuple[DataFrame, int]:
    """Written rows of about ``chunk`` queries each, one per shard, and the number of shards.

    The first column of ``queries`` is their key.
    """
    spark = queries.sparkSession
    n_blocks = max(1, -(-queries.count() // chunk))
    shards = 1 if n_blocks <= WHOLE_BLOCKS else SHARDS
    block = F.pmod(F.xxhash64(queries.columns[0]), F.lit(n_blocks))
    packed = queries.groupBy(block.alias("block")).agg(F.collect_list(F.struct(*queries.columns)).alias("asked"))
    path = f"{shared_root(spark)}/tidemark/query-blocks/{run_id()}"
    packed.select("asked").write.parquet(path)
    # Spark knows the size of a written table, so it broadcasts it only if that is small.
    return spark.read.parquet(path).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))), shards


def _block_matches(corpus: DataFrame, queries: DataFrame, k: int, chunk: int, score=_float_batch) -> DataFrame:
    """Each query's best ``k`` rows of every corpus block."""
    blocks, shards = query_blocks(queries, chunk)
    names = corpus.columns

    def scored(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                asked = batch.column("asked")[i].values
                ids = asked.field("request_id").to_numpy(zero_copy_only=False)
                vectors = asked.field("query_vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                rows = pa.Table.from_arrays([batch.column(c)[i].values for c in names], names).to_pandas()
                vectors, some = vectors.reshape(len(ids), -1), max(1, SCORES_AT_ONCE // len(rows))
                for at in range(0, len(ids), some):
                    for found in _partition_top_k(ids[at:at + some], vectors[at:at + some], k, score)([rows]):
                        yield pa.RecordBatch.from_pandas(found, preserve_index=False).select(MATCH_SCHEMA.names)

    return corpus_blocks(corpus, shards, CORPUS_CHUNK).join(blocks, "shard").mapInArrow(scored, MATCH_SCHEMA)


def exact_top_k(spark: SparkSession, corpus: DataFrame, queries: DataFrame, k: int = TOP_K,
                chunk: int = QUERY_CHUNK) -> DataFrame:
    """The ``k`` highest dot products per query over the whole corpus; ties to the smaller id.

    ``corpus``: ``vector_id``, ``values`` (array<float>), ``title``.
    ``queries``: ``request_id``, ``query_vector``.  ``chunk`` is the number of queries in a block.
    """
    return _rank(_block_matches(corpus.select("vector_id", "values", "title"),
                                queries.select("request_id", "query_vector"), k, chunk), k)


# Scalar quantisation: each stored vector becomes 8-bit codes and one scale.
CODE_LEVELS = 127
# Candidates kept per query by the quantised scan before exact re-scoring.
CANDIDATES_PER_RESULT = 10


def quantized_index(vectors: DataFrame, buckets: int) -> DataFrame:
    """The compact search index: ``vector_id``, ``bucket``, ``scale`` and ``codes``.

    ``codes`` packs ``round(x / scale)`` of every element into one signed byte
    (``scale = max |x| / 127``), so a 384-dimension vector takes 384 bytes
    instead of 1,536 and the scan reads a quarter of the data.  ``bucket`` is
    a hash of the id; the full vector table is partitioned the same way so the
    re-scoring step reads only the buckets that hold candidates.
    """
    scale = F.aggregate("values", F.lit(0.0).cast("double"),
                        lambda acc, x: F.greatest(acc, F.abs(x.cast("double")))) / CODE_LEVELS

    def pack(s):
        return F.unhex(F.array_join(F.transform(
            "values", lambda x: F.lpad(F.hex(F.when(s > 0, F.round(x.cast("double") / s))
                                             .otherwise(0).cast("int").bitwiseAND(255)), 2, "0")), ""))

    bound = F.transform(F.array(scale), lambda s: F.struct(s.alias("scale"), pack(s).alias("codes")))[0]
    return vectors.select("vector_id", bucket_of("vector_id", buckets).alias("bucket"),
                          bound["scale"].alias("scale"), bound["codes"].alias("codes"))


def bucket_of(vector_id, buckets: int):
    return F.pmod(F.xxhash64(vector_id), F.lit(buckets)).cast("int")


def _quantized_batch(dim: int):
    def score(pdf: pd.DataFrame, query_matrix: np.ndarray) -> np.ndarray:
        codes = np.frombuffer(b"".join(pdf["codes"].to_numpy()), dtype=np.int8)
        matrix = codes.reshape(len(pdf), dim).astype(np.float32)
        scales = pdf["scale"].to_numpy(dtype=np.float32)
        return (query_matrix.astype(np.float32) @ matrix.T) * scales[None, :]
    return score


def approx_top_k(spark: SparkSession, index: DataFrame, vectors: DataFrame, queries: DataFrame,
                 buckets: int, k: int = TOP_K, dim: int = 384, candidates: int | None = None,
                 chunk: int = QUERY_CHUNK) -> DataFrame:
    """Approximate top-k: a quantised scan picks candidates, exact scores rank them.

    1. Scan the 8-bit ``index`` (``quantized_index``) and keep each query's
       ``candidates`` best approximate scores per partition, then overall.
    2. Join the candidates with ``vectors`` on (bucket, vector_id); with ``vectors``
       partitioned by bucket, dynamic partition pruning can read only the buckets
       that hold candidates.
    3. Score the candidates exactly (in double) and keep the best ``k``.

    A true neighbour is lost only if quantisation noise pushes it below
    ``candidates`` others, so recall stays near one while the full-precision
    vectors are read for the candidates alone.
    """
    c = candidates or k * CANDIDATES_PER_RESULT
    q = queries.select("request_id", "query_vector")
    codes = index.select("vector_id", "bucket", "scale", "codes", F.lit("").alias("title"))
    w = Window.partitionBy("request_id").orderBy(F.col("score").desc(), F.col("vector_id"))
    best = (_block_matches(codes, q, c, chunk, _quantized_batch(dim))
            .withColumn("r", F.row_number().over(w)).filter(F.col("r") <= c)
            .select("request_id", "vector_id", bucket_of("vector_id", buckets).alias("bucket")))
    scored = best.join(vectors, ["bucket", "vector_id"]).join(q, "request_id").select(
        "request_id", "vector_id", dot("query_vector", "values").alias("score"), "title")
    return _rank(scored, k)
