"""Product quantisation of vectors with codebooks learned by exact integer k-means.

Vectors become integers and are cut into ``PARTS`` parts.  Each part has a codebook; a vector's code
is the nearest entry of each part.  Nearest entries are found with fixed pivots: every part's
distances to the pivots are computed once and stored, each round computes the few distances between
pivots and entries, and the differences of the two bound the distance to an entry from below.
Only entries whose bound lies below the best distance so far are evaluated exactly.

The codebooks (``PARTS`` times ``ENTRIES`` entries) are all that passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import written

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024

#: Pivots per part.
PIVOTS = 8

#: Larger components could make a squared distance exceed 64 bits.
COMPONENT_LIMIT = 2 ** 15

#: Parts compared at once, and entries evaluated first for each.
ROWS_AT_ONCE = 2048
FIRST = 4

#: Rounding of the stored pivot distances, relative to the largest one.
ROUNDING = 1e-5


def usable_vector(vector: str, dimension: int | None = None, limit: float = COMPONENT_LIMIT) -> Column:
    """True for vectors whose components are all present, finite and below ``limit``."""
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x) < limit, F.lit(False)))
    return F.coalesce(fits & (F.size(vector) > 0 if dimension is None else F.size(vector) == dimension), F.lit(False))


def scaled(vector: str, scale: int) -> Column:
    """The components as integers: floor(scale * x)."""
    return F.transform(vector, lambda x: F.floor(scale * x.cast("double")).cast("int"))


def matrix(column: pa.Array, rows: int) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


@dataclass
class Codebook:
    """The entries of one part with their distances to its pivots."""

    entries: np.ndarray
    pivots: np.ndarray

    def __post_init__(self):
        self.to_pivots = distances(self.pivots, self.entries)

    def nearest(self, parts: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part (ties to the lower index) and its squared distance."""
        found = [self._nearest(parts[a:a + ROWS_AT_ONCE], to_pivots[a:a + ROWS_AT_ONCE])
                 for a in range(0, len(parts), ROWS_AT_ONCE)]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _nearest(self, parts: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bound = np.zeros((len(parts), len(self.entries)), np.float32)
        for mine, theirs in zip(to_pivots.T, self.to_pivots.T):
            np.maximum(bound, np.abs(mine[:, None] - theirs), out=bound)
        slack = ROUNDING * max(float(to_pivots.max()), float(self.to_pivots.max()))
        rows = np.arange(len(parts))
        first = min(FIRST, len(self.entries))
        likely = np.argpartition(bound, first - 1, axis=1)[:, :first]
        best = np.min([self._exact(parts, rows, column) for column in likely.T], axis=0)
        row, entry = np.nonzero(bound <= (np.sqrt(best.astype(np.float64)) + slack).astype(np.float32)[:, None])
        exact = self._exact(parts, row, entry)
        starts = np.searchsorted(row, rows)
        best = np.minimum.reduceat(exact, starts)
        hits = np.flatnonzero(exact == best[row])
        return entry[hits[np.searchsorted(row[hits], rows)]], best

    def _exact(self, parts: np.ndarray, row: np.ndarray, entry: np.ndarray) -> np.ndarray:
        away = parts[row] - self.entries[entry]
        return np.einsum("ij,ij->i", away, away, dtype=np.int64)


def distances(pivots: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Distances of each part to each pivot."""
    return np.stack([np.sqrt(np.square(parts - p, dtype=np.float64).sum(axis=1)) for p in pivots], 1).astype(np.float32)


def chosen_pivots(entries: np.ndarray) -> np.ndarray:
    """Entries far from each other: each next pivot is the one farthest from those before it."""
    chosen = [0]
    near = distances(entries[:1], entries)[:, 0]
    while len(chosen) < min(PIVOTS, len(entries)):
        chosen.append(int(near.argmax()))
        near = np.minimum(near, distances(entries[chosen[-1:]], entries)[:, 0])
    return entries[chosen]


def _assigned(vectors: DataFrame, codebooks: list[Codebook]):
    """Batches of ``vectors`` with their integer matrix, codes and squared distances per part."""
    shipped = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for rows in batches:
            if not rows.num_rows:
                continue
            table = matrix(rows.column("parts"), rows.num_rows)
            to_pivots = np.split(matrix(rows.column("to_pivots"), rows.num_rows), len(shipped.value), axis=1)
            found = [book.nearest(part, near) for book, part, near in
                     zip(shipped.value, np.split(table, len(shipped.value), axis=1), to_pivots)]
            yield rows, table, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)

    return assigned


def _improved(vectors: DataFrame, codebooks: list[Codebook]) -> list[Codebook]:
    """The codebooks with each entry moved to the mean of its parts; unused entries stay."""
    assigned = _assigned(vectors, codebooks)
    width = codebooks[0].entries.shape[1]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(codebooks), ENTRIES, width), np.int64)
        counts = np.zeros((len(codebooks), ENTRIES), np.int64)
        for _, table, codes, _ in assigned(batches):
            for k, part in enumerate(np.split(table, len(codebooks), axis=1)):
                order = np.argsort(codes[:, k], kind="stable")
                used, starts = np.unique(codes[order, k], return_index=True)
                sums[k, used] += np.add.reduceat(part[order].astype(np.int64), starts, axis=0)
                counts[k] += np.bincount(codes[:, k], minlength=ENTRIES)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]),
             pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])

    sums = vectors.mapInArrow(summed, "part int, entry int, n long, sums array<long>")
    totals = sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), *(
        F.sum(F.col("sums")[i]).alias(f"sum_{i}") for i in range(width))).toPandas()
    entries = [book.entries.copy() for book in codebooks]
    for part, entry, n, *total in totals.itertuples(index=False):
        entries[part][entry] = np.array(total, np.int64) // n
    return [Codebook(e, book.pivots) for e, book in zip(entries, codebooks)]


def learn_codes(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """Learn codebooks from ``rows`` (vec_id, embedding, label) and encode them all.

    Returns a table of vec_id, label, codes (an entry index per part) and error (squared distance
    between the integer vector and what its code stands for), and the integer codebooks.

    The codebooks start from the vectors with the smallest vec_ids (NULL last, equal ones by vector).
    Rows take no part if their vector is NULL or empty, holds a component that is NULL, not finite or
    ``COMPONENT_LIMIT`` or more, or differs in length from the first vector that can be cut into
    ``parts``.  Repeated rows count once each.  Without usable rows the table and the codebooks are empty.
    """
    if not 0 < entries <= ENTRIES:
        raise ValueError(f"a codebook has 1 to {ENTRIES} entries")
    vectors = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label").filter(
        usable_vector("embedding") & (F.size("embedding") % parts == 0)).withColumn("parts", scaled("embedding", SCALE))
    order = [F.col("vec_id").asc_nulls_last(), F.col("parts")]
    first = vectors.select("vec_id", "parts").orderBy(*order).limit(1).collect()
    if not first:
        return vectors.select("vec_id", "label", F.lit(None).cast("array<int>").alias("codes"),
                              F.lit(0).cast("long").alias("error")), []
    vectors = vectors.filter(F.size("parts") == len(first[0]["parts"]))
    start = np.array([r["parts"] for r in vectors.select("vec_id", "parts").orderBy(*order).limit(entries).collect()],
                     np.int32)
    codebooks = [Codebook(e.copy(), chosen_pivots(e)) for e in np.split(start, parts, axis=1)]
    pivots = [book.pivots for book in codebooks]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                table = np.split(matrix(batch.column("parts"), batch.num_rows), len(pivots), axis=1)
                near = np.concatenate([distances(p, part) for p, part in zip(pivots, table)], axis=1)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(near.ravel()), near.shape[1])
                yield pa.RecordBatch.from_arrays([*batch.columns, lists.cast(pa.list_(pa.float32()))],
                                                 [*batch.schema.names, "to_pivots"])

    label_type = vectors.schema["label"].dataType.simpleString()
    vectors = written(vectors.select("vec_id", "label", "parts").mapInArrow(
        measured, f"vec_id long, label {label_type}, parts array<int>, to_pivots array<float>"), "vector-parts")
    for _ in range(rounds):
        codebooks = _improved(vectors, codebooks)
    assigned = _assigned(vectors, codebooks)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, codes, errors in assigned(batches):
            lists = pa.FixedSizeListArray.from_arrays(pa.array(codes.astype(np.int32).ravel()), codes.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), lists.cast(pa.list_(pa.int32())),
                 pa.array(errors.sum(axis=1))], ["vec_id", "label", "codes", "error"])

    codes = vectors.mapInArrow(encoded, f"vec_id long, label {label_type}, codes array<int>, error long")
    return codes, [book.entries for book in codebooks]
