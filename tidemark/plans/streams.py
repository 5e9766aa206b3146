"""Streaming jobs over a folder of landed tables: each runs until it has applied every
landed file, then returns the table it maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import table_path
from ..streaming import bars, quotes, vectors
from .models import raw_price_changes
from .store import job_root


def incremental_bar_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream landed vendor bars into the raw price table by upsert."""
    source = table_path(root, "vendor_bars")
    folder = job_root(spark, "bar_stream", source)
    table = raw_price_changes(spark, folder)
    bars.run_bar_stream(source, table, f"{folder}/_checkpoint")
    return bars.raw_table(table)


def quote_payload_stream(spark: SparkSession, root: str) -> DataFrame:
    """Keep the market table on each symbol's newest usable payload as payloads arrive."""
    source = table_path(root, "quote_payloads")
    folder = job_root(spark, "quote_stream", source)
    table = quotes.payload_table(spark, folder)
    quotes.run_quote_stream(source, table, f"{folder}/_checkpoint")
    return quotes.market_table(table)


def vector_upsert_stream(spark: SparkSession, root: str) -> DataFrame:
    """Apply vector upserts as they arrive, the newest write per id winning."""
    source = table_path(root, "vector_upserts")
    folder = job_root(spark, "vector_stream", source)
    tables = vectors.VectorTables(spark, folder)
    vectors.run_vector_stream(source, tables, f"{folder}/_checkpoint")
    return tables.read()
