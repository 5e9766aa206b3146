"""Continuous refresh of the market table from arriving quote payloads.

The table keeps the parsed series of each symbol's newest usable payload; an older payload arriving later
never replaces a newer one.  The market table is read from these series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quotes
from ..plans.store import ChangeTable
from .upserts import run_upsert_stream


def payload_table(spark: SparkSession, root: str) -> ChangeTable:
    schema = ("symbol string, requested_at timestamp_ntz, payload_id bigint, "
              "series map<string, map<string, string>>")
    return ChangeTable(spark, f"{root}/latest_payloads", schema, ("symbol",), ("requested_at", "payload_id"))


def usable_series(payloads: DataFrame) -> DataFrame:
    series = quotes.series_map("body").alias("series")
    return payloads.select("symbol", "requested_at", "payload_id", series).filter(F.size("series") > 0)


def run_quote_stream(source: str, table: ChangeTable, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    run_upsert_stream(table, source, checkpoint, usable_series, max_files_per_trigger)


def market_table(table: ChangeTable) -> DataFrame:
    """The newest bars of every symbol whose newest usable payload has readable values."""
    return quotes.refresh_rows(table.live()).filter("symbol_ok").select(*quotes.MARKET_COLUMNS)
