"""A text encoder learned from a catalogue.

Two things are learned, both over all documents:

* word weights: a word that most documents hold counts next to nothing;
* a projection to ``DIMENSION`` numbers by a randomised singular value decomposition
  (Halko, Martinsson and Tropp 2011), which brings words together that occur in the same documents.

Words are hashed to ``FEATURES`` places, so the model has one size however large the catalogue is, and
words that the catalogue lacks still get a vector.  Sums over documents are made in whole numbers:
the model doesn't depend on how Spark splits the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .encoders import DIMENSION, word_tokens

FEATURES = 1 << 15

#: Rounds of multiplying the projection with the documents; each one separates common topics from noise further.
ROUNDS = 2

#: Share of the random start that stays in the projection, for words that the catalogue lacks.
UNSEEN = 1e-3

#: Fractions of one are summed as multiples of 2 ** -FRACTION_BITS.
FRACTION_BITS = 24

#: Rows of the projection that a task returns at once.
ROWS_AT_ONCE = 1024


def text_features(text: Column | str) -> Column:
    """The hashed words of a text, with repeats; a NULL text counts as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.transform(word_tokens(F.coalesce(column, F.lit(""))),
                       lambda word: F.pmod(F.xxhash64(word), F.lit(FEATURES)).cast("int"))


def _weighted(features: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of a text and their weights, scaled to length 1."""
    places, counts = np.unique(features, return_counts=True)
    values = (1 + np.log(counts)) * weights[places]
    return places, values / np.sqrt((values * values).sum())


def _project(features: np.ndarray, weights: np.ndarray, projection: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    places, values = _weighted(features, weights)
    return places, values, (values[:, None] * projection[places]).sum(axis=0)


def _rows(features: np.ndarray, sums: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``sums`` (one row per feature) in batches."""
    for at in range(0, len(features), ROWS_AT_ONCE):
        some = features[at:at + ROWS_AT_ONCE]
        offsets = pa.array(np.arange(len(some) + 1, dtype=np.int32) * DIMENSION)
        values = pa.array(sums[at:at + ROWS_AT_ONCE].ravel())
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.ListArray.from_arrays(offsets, values)],
                                         ["feature", "sums"])


def _rows_of(features: np.ndarray, sums: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows of ``features`` in the whole matrix ``sums``, copied batch by batch."""
    for at in range(0, len(features), ROWS_AT_ONCE):
        some = features[at:at + ROWS_AT_ONCE]
        yield from _rows(some, sums[some])


def _multiplied(documents: DataFrame, weights: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """One round: each feature's row becomes the weighted sum of the projected documents that hold it."""
    model = documents.sparkSession.sparkContext.broadcast((weights, projection))

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, projection = model.value
        sums, seen = np.zeros((FEATURES, DIMENSION), np.int64), np.zeros(FEATURES, bool)
        for batch in batches:
            for row in batch.column("features"):
                places, values, projected = _project(row.values.to_numpy(), weights, projection)
                sums[places] += np.rint(np.outer(values, projected) * 2.0 ** FRACTION_BITS).astype(np.int64)
                seen[places] = True
        yield from _rows_of(np.flatnonzero(seen), sums)

    def added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for feature, row in zip(batch.column("feature").to_pylist(), batch.column("sums")):
                values = row.values.to_numpy()
                sums[feature] = sums[feature] + values if feature in sums else values.copy()
        if sums:
            yield from _rows(np.array(list(sums)), np.array(list(sums.values()), np.float32))

    total = (documents.mapInArrow(per_task, "feature int, sums array<long>").repartition("feature")
             .mapInArrow(added_up, "feature int, sums array<float>").toArrow())
    result = np.zeros((FEATURES, DIMENSION))
    for batch in total.to_batches():
        if batch.num_rows:
            result[batch.column("feature").to_numpy()] = batch.column("sums").flatten().to_numpy().reshape(-1, DIMENSION)
    return result


@dataclass(frozen=True)
class TrainedEncoder:
    """Word weights (one per feature) and the projection (one row per feature)."""

    weights: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame, text_col: str = "text") -> TrainedEncoder:
        """Learn from all ``documents``; they are read once per round and once for the word weights.

        The driver holds the model, whose size is fixed, and nothing per document.
        """
        hashed = documents.select(text_features(text_col).alias("features"))
        total = documents.count()
        held = np.zeros(FEATURES)
        counts = hashed.select(F.explode(F.array_distinct("features")).alias("feature")).groupBy("feature").count().toPandas()
        held[counts["feature"].to_numpy(int)] = counts["count"]
        weights = np.log1p((total - held + 0.5) / (held + 0.5))
        start = np.linalg.qr(np.random.default_rng(0).standard_normal((FEATURES, DIMENSION)))[0]
        projection = start
        for _ in range(ROUNDS):
            found = _multiplied(hashed, weights, projection.astype(np.float32))
            scale = np.sqrt(np.linalg.norm(found.T @ found, 2)) or 1.0  # the largest singular value
            projection = np.linalg.qr(found / scale + UNSEEN * start)[0]
        return cls(weights, projection.astype(np.float32))

    def encode(self, df: DataFrame, text_col: str, out_col: str = "values") -> DataFrame:
        """Add ``out_col``: the unit vector of ``text_col``.  Equal texts get equal vectors."""
        model = df.sparkSession.sparkContext.broadcast((self.weights, self.projection))

        def vectors(features: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in features:
                found = [_project(np.asarray(text), *model.value)[2] for text in texts]
                yield pd.Series([(v / np.linalg.norm(v)).astype(np.float32) for v in found], dtype=object)

        return df.withColumn(out_col, F.pandas_udf(vectors, T.ArrayType(T.FloatType()))(text_features(text_col)))

    def table(self, spark: SparkSession) -> DataFrame:
        """The model as rows (feature, weight, projection), to be written and read back with ``from_table``."""
        rows = pa.ListArray.from_arrays(pa.array(np.arange(FEATURES + 1, dtype=np.int32) * DIMENSION),
                                        pa.array(self.projection.ravel()))
        return spark.createDataFrame(pa.table({"feature": pa.array(np.arange(FEATURES, dtype=np.int32)),
                                               "weight": pa.array(self.weights), "projection": rows}))

    @classmethod
    def from_table(cls, table: DataFrame) -> TrainedEncoder:
        rows = table.toArrow().combine_chunks().sort_by("feature")
        values = np.concatenate([chunk.flatten().to_numpy() for chunk in rows["projection"].chunks])
        return cls(rows["weight"].to_numpy(), values.reshape(FEATURES, DIMENSION))
