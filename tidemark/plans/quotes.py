"""Quote-payload jobs: explode, type, diagnose, refresh the market table, preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import quality, quotes
from ..sources.tables import read_table, table_path
from .forecasting import full_refresh
from .price import raw_price_table
from .store import TableStore, job_root

MARKET_TABLE = "market_data"


def payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quote_payloads")


def daily_series_json(spark: SparkSession, root: str) -> DataFrame:
    return quotes.daily_series_json(payloads(spark, root))


def typed_quote_bars(spark: SparkSession, root: str) -> DataFrame:
    return quotes.typed_quote_bars(payloads(spark, root))


def quote_payload_errors(spark: SparkSession, root: str) -> DataFrame:
    return quotes.payload_errors(payloads(spark, root))


def market_store(spark: SparkSession, root: str) -> TableStore:
    return TableStore(spark, job_root(spark, "quotes", table_path(root, "quote_payloads")))


def quote_refresh_job(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Refresh the market table in full from each symbol's newest usable payload.

    Returns the live table, the refused symbols, the row count and the preview.
    An empty refresh raises and keeps the old table.
    """
    store = market_store(spark, root)
    rows, refused = quotes.quote_refresh(payloads(spark, root))
    table = full_refresh(store, MARKET_TABLE, rows)
    store.write_version("refused_symbols", refused)
    return {"table": table, "refused": store.read("refused_symbols"),
            "row_count": table.groupBy().count(), "preview": quotes.table_preview(table)}


def quote_refresh(spark: SparkSession, root: str) -> DataFrame:
    return quote_refresh_job(spark, root)["table"]


def table_preview(spark: SparkSession, root: str) -> DataFrame:
    return quote_refresh_job(spark, root)["preview"]


def price_feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """The raw price table against the refreshed market table, day by day."""
    return quality.feed_differences(raw_price_table(spark, root), quote_refresh(spark, root))


def refused_quote_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Symbols whose newest usable payload has unreadable values among its kept dates."""
    return quotes.quote_refresh(payloads(spark, root))[1]


def gap_filled_prices(spark: SparkSession, root: str) -> DataFrame:
    """The price history with its missing days filled from the quote feed, written as a table of its own."""
    store = market_store(spark, root)
    store.write_version("repaired_prices", quotes.fill_gaps(raw_price_table(spark, root), quotes.fill_bars(payloads(spark, root))))
    return store.read("repaired_prices")
