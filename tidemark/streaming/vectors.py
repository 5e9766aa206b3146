"""Applying vector upserts to the document vector table as they arrive.

The newest accepted write per id is live.  Rejected writes (NULL values or a wrong dimension) are kept by id
and time in a table of their own, so a write that arrives twice counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import vectors
from ..plans.store import ChangeTable
from .upserts import run_upsert_stream


class VectorTables:
    """The streamed vector table and its table of rejected writes."""

    def __init__(self, spark: SparkSession, root: str):
        self.vectors = ChangeTable(
            spark, f"{root.rstrip('/')}/movie_vectors", "vector_id string, values array<float>, metadata struct<title: string, "
            "release_date: string, movie_id: string>, upserted_at timestamp_ntz", ("vector_id",), ("upserted_at",))
        keys = ("vector_id", "upserted_at", "reason")
        self.rejects = ChangeTable(spark, f"{root.rstrip('/')}/rejected_writes",
                                   "vector_id string, upserted_at timestamp_ntz, reason string", keys, keys)

    def read(self) -> DataFrame:
        return self.vectors.live().select(*vectors.VECTOR_COLUMNS)


def accepted_writes(writes: DataFrame) -> DataFrame:
    return writes.filter(vectors.accepted(writes)).select(*vectors.VECTOR_COLUMNS)


def rejected_writes(writes: DataFrame) -> DataFrame:
    return writes.select("vector_id", "upserted_at", vectors.reject_reason().alias("reason")).filter("reason is not null")


def run_vector_stream(source: str, tables: VectorTables, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Apply every landed file not yet applied; accepted and rejected writes have a query each."""
    run_upsert_stream(tables.vectors, source, f"{checkpoint}/accepted", accepted_writes, max_files_per_trigger)
    run_upsert_stream(tables.rejects, source, f"{checkpoint}/rejected", rejected_writes, max_files_per_trigger)


def rejected_total(tables: VectorTables) -> DataFrame:
    """Rejected writes per reason."""
    return tables.rejects.changes().distinct().groupBy("reason").agg(F.count("*").alias("rows"))
