"""The document vector table: rebuild from the upsert log, normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.vectors import l2_norm, scaled_by_norm
from .upsert import latest_per_key

DIMENSION = 384
VECTOR_COLUMNS = ("vector_id", "values", "metadata", "upserted_at")


def accepted(upserts: DataFrame, dim: int = DIMENSION):
    """Condition for a storable write: values present with exactly ``dim`` elements."""
    return F.col("values").isNotNull() & (F.size("values") == dim)


def rebuild_index(upserts: DataFrame, dim: int = DIMENSION) -> DataFrame:
    """One row per id from its newest accepted write; rejected writes change nothing.

    The newest write is chosen by a hash aggregate with map-side reduction, so
    an id rewritten many times crosses the shuffle once per task.
    """
    ok = upserts.filter(accepted(upserts, dim)).select(*VECTOR_COLUMNS)
    newest = latest_per_key(ok, keys=("vector_id",), order=("upserted_at",), ties_are_copies=True)
    return newest.select(*VECTOR_COLUMNS)


def reject_reason(dim: int = DIMENSION):
    """Why a write can't be stored: NULL values or a wrong dimension; NULL if it can."""
    return (F.when(F.col("values").isNull(), "null_values")
            .when(F.size("values") != dim, "wrong_dimension"))


def rejected_counts(upserts: DataFrame, dim: int = DIMENSION) -> DataFrame:
    """Writes rejected by reason: NULL values or a wrong dimension."""
    return (upserts.select(reject_reason(dim).alias("reason")).filter(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count(F.lit(1)).alias("rows")))


def normalized(index: DataFrame) -> DataFrame:
    """Norm (in double) and the unit-length vector; a zero vector stays zero."""
    bound = index.select("vector_id", F.transform(F.array(l2_norm("values")), lambda n: F.struct(
        n.alias("norm"), scaled_by_norm("values", n).alias("values")))[0].alias("v"))
    return bound.select("vector_id", "v.norm", "v.values")
