"""Readers for the landed input tables (one Parquet dataset per table under a root folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_INPUT_TABLES = ("vendor_bars", "quote_payloads", "ticker_histories", "watchlists",
                    "user_session_channel", "session_timestamp", "movies", "vector_upserts",
                    "search_requests")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a landed table.  Parquet keeps the schema, so nothing is inferred, and
    column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(root, name))
