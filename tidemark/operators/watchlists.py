"""Watchlist expansion and look-back windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.symbols import symbol_list

DEFAULT_LOOKBACK_DAYS = 180


def watchlist_symbols(watchlists: DataFrame) -> DataFrame:
    """One row per watchlist and distinct symbol, with the 1-based place of its first
    occurrence among the non-empty pieces (a repeat is kept only at its first place)."""
    pieces = watchlists.select("watchlist_id", symbol_list("symbols_csv").alias("pieces"))
    exploded = pieces.select("watchlist_id", "pieces", F.posexplode("pieces").alias("pos", "symbol"))
    first = F.array_position("pieces", F.col("symbol")) == F.col("pos") + 1
    return exploded.filter(first).select("watchlist_id", "symbol",
                                         (F.col("pos") + 1).cast("int").alias("position"))


def window_days(watchlists: DataFrame) -> DataFrame:
    """Each watchlist symbol with every calendar date of its look-back window.

    The window ``as_of - lookback_days < date <= as_of`` is expanded to dates so
    the bars join is an equi-join on (symbol, date): no symbol-only join that
    would pair every bar of a popular symbol with every list holding it.  The
    expansion is at most ``lookback_days`` rows per list entry, the same order as
    the output.
    """
    days = F.coalesce(F.col("lookback_days"), F.lit(DEFAULT_LOOKBACK_DAYS))
    syms = watchlist_symbols(watchlists.select("watchlist_id", "symbols_csv"))
    spans = watchlists.select("watchlist_id", "as_of", days.alias("days"))
    dates = F.when(F.col("days") > 0,
                   F.sequence(F.date_sub("as_of", F.col("days") - 1), F.col("as_of")))
    return (syms.join(spans, "watchlist_id")
            .select("watchlist_id", "symbol", F.explode(dates).alias("date")))


def in_lookback(watchlists: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of ``rows`` (keyed by symbol and date) inside each watchlist's window."""
    return window_days(watchlists).join(rows, ["symbol", "date"])
