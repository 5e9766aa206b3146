"""Hard negatives: vectors of another label that score almost as high as an anchor's positives.

The vectors are packed into R-trees by sort-tile-recursive order: Spark range-sorts them by one component
and then another, and every run of ``TREE_ROWS`` vectors is halved along its widest components down to
leaves.  Each node keeps its minimum bounding box.  A box gives an interval for every component and
thus an interval for the inner product with an anchor.

Anchors are searched in blocks.  A block passes through the trees of a shard one after another with a
queue per tree: the node with the highest possible score comes first, and boxes outside all
score windows, or strictly below the k-th best score found so far, are skipped.  A block of anchors and a
shard of trees are one cell, so memory depends on neither the number of anchors nor of vectors.

Scores are exact inner products of integer vectors.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import written
from .vector_codes import matrix, scaled, usable_vector

SCALE = 256

#: Larger components could make a score inexact.
COMPONENT_LIMIT = 2 ** 13

#: Vectors in a tree and in a leaf.
TREE_ROWS = 1024
LEAF_ROWS = 128

#: Anchors in a block, and shards that the trees are dealt to; a cell returns its best matches once.
BLOCK_ANCHORS = 2048
SHARDS = 16

POSITIVES = 5
NEGATIVES = 10

#: A negative's score lies between these percentages of the positive's.
LOW_PERCENT, HIGH_PERCENT = 30, 90

#: A block of queries (seq -1) or a packed tree, as a row of the cell that searches it.
CELL = "block int, shard int, seq long, ids binary, labels binary, vectors binary, tags binary, lows binary, highs binary"
MATCH = "vec_id long, tag long, match_id long, score long"


class PackedTree:
    """Vectors in leaf order under bounding boxes; node i has the children 2i + 1 and 2i + 2."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        leaves = [slice(a, a + LEAF_ROWS) for a in range(0, len(ids), LEAF_ROWS)]
        # Missing leaves of the last level stay empty: no score fits their boxes.
        width = 1 << (len(leaves) - 1).bit_length()
        low = np.full((width, vectors.shape[1]), np.inf)
        high = np.full_like(low, -np.inf)
        for i, leaf in enumerate(leaves):
            low[i], high[i] = vectors[leaf].min(axis=0), vectors[leaf].max(axis=0)
        lows, highs = [low], [high]
        while len(lows[0]) > 1:
            lows.insert(0, np.minimum(lows[0][::2], lows[0][1::2]))
            highs.insert(0, np.maximum(highs[0][::2], highs[0][1::2]))
        self.low, self.high = np.concatenate(lows), np.concatenate(highs)
        self.ids, self.labels, self.vectors, self.leaves, self.first_leaf = ids, labels, vectors, leaves, width - 1


def leaf_order(vectors: np.ndarray) -> np.ndarray:
    """Positions of the vectors so that each run of ``LEAF_ROWS`` forms a tile: halved along the widest component."""
    parts, done = [np.arange(len(vectors))], []
    while parts:
        part = parts.pop()
        if len(part) <= LEAF_ROWS:
            done.append(part)
            continue
        widest = int(np.ptp(vectors[part], axis=0).argmax())
        part = part[np.argsort(vectors[part, widest], kind="stable")]
        half = LEAF_ROWS * -(-len(part) // (2 * LEAF_ROWS))
        parts += [part[half:], part[:half]]
    return np.concatenate(done)


class BlockSearch:
    """The best matches of a block of queries among all trees it has visited.

    A query is an anchor with a tag and a score window.
    """

    def __init__(self, row: dict, k: int, same_label: bool):
        self.k, self.same_label = k, same_label
        self.ids, self.tags = (np.frombuffer(row[c], np.int64) for c in ("ids", "tags"))
        self.labels = np.frombuffer(row["labels"], np.int32)
        self.low, self.high = (np.frombuffer(row[c], np.float64) for c in ("lows", "highs"))
        # Queries of one anchor share its scores.
        _, first, self.anchor = np.unique(self.ids, return_index=True, return_inverse=True)
        self.vectors = np.frombuffer(row["vectors"], np.int32).reshape(len(self.ids), -1)[first].astype(np.float64)
        self.scores = np.full((len(self.ids), k), -np.inf)
        self.found = np.full((len(self.ids), k), np.iinfo(np.int64).max)

    def visit(self, tree: PackedTree) -> None:
        """Search a tree, the most promising nodes first."""
        up, down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        real = np.isfinite(tree.low[:, 0])
        most = np.full((len(self.vectors), len(real)), -np.inf)
        least = np.full_like(most, np.inf)
        most[:, real] = up @ tree.high[real].T + down @ tree.low[real].T
        least[:, real] = up @ tree.low[real].T + down @ tree.high[real].T
        queue = [(0.0, 0)]
        while queue:
            node = heapq.heappop(queue)[1]
            possible = most[self.anchor, node]
            queries = np.flatnonzero((possible >= np.maximum(self.low, self.scores[:, -1]))
                                     & (least[self.anchor, node] <= self.high))
            if not len(queries):
                continue
            if node >= tree.first_leaf:
                self._scan(tree, tree.leaves[node - tree.first_leaf], queries)
            else:
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(queue, (-most[self.anchor[queries], child].max(), child))

    def _scan(self, tree: PackedTree, leaf: slice, queries: np.ndarray) -> None:
        """Evaluate a leaf for the queries that it may serve."""
        anchors, mine = np.unique(self.anchor[queries], return_inverse=True)
        scores = (self.vectors[anchors] @ tree.vectors[leaf].T)[mine]
        ids, labels = tree.ids[leaf], tree.labels[leaf]
        last, last_id = self.scores[queries, -1, None], self.found[queries, -1, None]
        fits = (scores >= last) & ((scores > last) | (ids < last_id))
        fits &= (scores >= self.low[queries, None]) & (scores <= self.high[queries, None])
        fits &= (labels == self.labels[queries, None]) == self.same_label
        fits &= ids != self.ids[queries, None]
        row, column = np.nonzero(fits)
        if not len(row):
            return
        better = np.unique(row)
        query = np.concatenate([np.repeat(better, self.k), row])
        score = np.concatenate([self.scores[queries[better]].ravel(), scores[row, column]])
        found = np.concatenate([self.found[queries[better]].ravel(), ids[column]])
        order = np.lexsort((found, -score, query))
        starts = np.searchsorted(query[order], better)
        best = order[starts[:, None] + np.arange(self.k)]
        self.scores[queries[better]], self.found[queries[better]] = score[best], found[best]

    def matches(self) -> pa.RecordBatch:
        query, rank = np.nonzero(np.isfinite(self.scores))
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[query]), pa.array(self.tags[query]), pa.array(self.found[query, rank]),
             pa.array(self.scores[query, rank].astype(np.int64))], ["vec_id", "tag", "match_id", "score"])


def _packed(rows: dict[str, np.ndarray], block: int | None, shard: int | None, seq: int) -> pa.RecordBatch:
    """One row of the ``CELL`` layout."""
    return pa.RecordBatch.from_arrays(
        [pa.array([block], pa.int32()), pa.array([shard], pa.int32()), pa.array([seq], pa.int64()),
         *(pa.array([rows[c].tobytes() if c in rows else None], pa.binary())
           for c in ("ids", "labels", "vectors", "tags", "lows", "highs"))],
        ["block", "shard", "seq", "ids", "labels", "vectors", "tags", "lows", "highs"])


def packed_trees(vectors: DataFrame) -> DataFrame:
    """The vectors (vec_id, label, v) packed into trees, written once for all searches."""
    n_trees = -(-vectors.count() // TREE_ROWS)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, seq = TaskContext.get().partitionId(), [], 0

        def tree() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks()
            table = matrix(rows.column("v").combine_chunks(), rows.num_rows)
            order = leaf_order(table)
            return _packed({"ids": rows.column("vec_id").to_numpy()[order], "vectors": table[order],
                            "labels": rows.column("label").to_numpy()[order]},
                           None, (part + seq) % SHARDS, (part << 32) + seq)

        for batch in batches:
            while batch.num_rows:
                room = TREE_ROWS - sum(b.num_rows for b in held)
                held.append(batch.slice(0, room))
                batch = batch.slice(room)
                if sum(b.num_rows for b in held) == TREE_ROWS:
                    yield tree()
                    held, seq = [], seq + 1
        if held:
            yield tree()

    # Slabs by the first component, runs by the second, halves inside a run by the widest ones.
    slabs = max(1, math.ceil(math.sqrt(n_trees)))
    ranged = vectors.select("vec_id", "label", "v").repartitionByRange(slabs, F.get("v", F.lit(0)), "vec_id")
    return written(ranged.sortWithinPartitions(F.get("v", F.lit(1)), "vec_id").mapInArrow(packed, CELL), "vector-trees")


def best_matches(trees: DataFrame, queries: DataFrame, n_anchors: int, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best vectors per query: vec_id, tag, match_id, score and rank (ties to the smaller match_id).

    ``queries`` has vec_id, label, v, tag, low and high.  Matches have the anchor's label or, without
    ``same_label``, another one, and scores from low to high.
    """
    blocks = max(1, -(-n_anchors // BLOCK_ANCHORS))

    def block_of_queries(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        plain = {name: rows.column(c).to_numpy() for name, c in
                 (("ids", "vec_id"), ("labels", "label"), ("tags", "tag"), ("lows", "low"), ("highs", "high"))}
        return pa.Table.from_batches([_packed({**plain, "vectors": matrix(rows.column("v").combine_chunks(), len(rows))},
                                              key[0].as_py(), None, -1)])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, cell = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: v[0] for c, v in batch.slice(i, 1).to_pydict().items()}
                if (row["block"], row["shard"]) != cell:
                    if search:
                        yield search.matches()
                    search, cell = None, (row["block"], row["shard"])
                if row["seq"] == -1:
                    search = BlockSearch(row, k, same_label)
                elif search:
                    ids = np.frombuffer(row["ids"], np.int64)
                    search.visit(PackedTree(ids, np.frombuffer(row["labels"], np.int32), np.frombuffer(
                        row["vectors"], np.int32).reshape(len(ids), -1).astype(np.float64)))
        if search:
            yield search.matches()

    asked = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).groupBy(
        "block").applyInArrow(block_of_queries, CELL)
    cells = (asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(SHARDS - 1))))
             .unionByName(trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))))
    found = (cells.repartition(2 * blocks * SHARDS, "block", "shard").sortWithinPartitions("block", "shard", "seq")
             .mapInArrow(searched, MATCH))
    best = Window.partitionBy("vec_id", "tag").orderBy(F.desc("score"), "match_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Hard negatives of all anchors among ``vectors`` (vec_id, embedding, label).

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    An anchor's positives are the ``POSITIVES`` best other vectors of its label.  The negatives of a
    positive are the ``NEGATIVES`` best vectors of other labels in its score window.  Equal scores rank
    by the smaller vec_id.  A window below a negative positive score is empty.

    Rows take no part if vec_id, label or vector is NULL, if a component is NULL, not finite or
    ``COMPONENT_LIMIT`` or more, or if the vector's length differs from that of the smallest vec_id.
    Rows that share a vec_id count once, the one with the smallest label and vector.  Without
    anchors, positives or negatives there are no rows.
    """
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull()
                            & usable_vector("embedding", limit=COMPONENT_LIMIT))
    rows = written(
        usable.select(F.col("vec_id").cast("long").alias("vec_id"), is_anchor.alias("anchor"), F.struct(
            F.col("label").cast("int").alias("label"), scaled("embedding", SCALE).alias("v")).alias("row"))
        .groupBy("vec_id").agg(F.min("row").alias("row"), F.bool_or("anchor").alias("anchor"))
        .select("vec_id", "row.label", "row.v", "anchor"), "usable-vectors")
    smallest = rows.select("vec_id", F.size("v").alias("n")).orderBy("vec_id").limit(1).collect()
    rows = rows.filter(F.size("v") == (smallest[0]["n"] if smallest else 0))
    anchors = rows.filter("anchor").select("vec_id", "label", "v")
    n_anchors = anchors.count()
    trees = packed_trees(rows)
    anywhere = anchors.withColumns({"tag": F.lit(0).cast("long"), "low": F.lit(float("-inf")), "high": F.lit(float("inf"))})
    positives = written(best_matches(trees, anywhere, n_anchors, POSITIVES, True).select(
        "vec_id", F.col("match_id").alias("tag"), F.col("score").alias("positive_score")), "positives")
    windows = anchors.join(positives, "vec_id").select(
        "vec_id", "label", "v", "tag", F.ceil(LOW_PERCENT * F.col("positive_score") / 100).cast("double").alias("low"),
        F.floor(HIGH_PERCENT * F.col("positive_score") / 100).cast("double").alias("high"))
    negatives = best_matches(trees, windows, n_anchors, NEGATIVES, False)
    return negatives.join(positives, ["vec_id", "tag"]).select(
        F.col("vec_id").alias("anchor_id"), F.col("tag").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("match_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
