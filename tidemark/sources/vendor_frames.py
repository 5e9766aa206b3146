"""Per-symbol vendor frames (one DataFrame per symbol, vendor column names) to bar rows.

Some vendors deliver one frame per symbol with headers such as ``Date``, ``Open``,
``Adj Close`` or two-level headers like ``("Close", "AAA")``.  These helpers
keep the first header level, rename to the bar columns, add the symbol, and
skip frames that are empty or lack a required column, then union the rest into
one DataFrame; the union is lazy and nothing is collected.

Thousands of frames come as one table instead, a row per frame row with the frame's
header; ``frame_bars`` maps all of them in one scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Vendor header -> bar column.
VENDOR_COLUMNS = {"Date": "bar_date", "Open": "open", "High": "high", "Low": "low",
                  "Close": "close", "Adj Close": "adj_close", "Volume": "volume"}
REQUIRED = tuple(VENDOR_COLUMNS)


def first_level(name: str) -> str:
    """``('Close', 'AAA')`` flattened as ``Close_AAA`` or ``"('Close', 'AAA')"`` keeps ``Close``."""
    text = name.strip()
    if text.startswith("(") and "," in text:
        return text[1:].split(",")[0].strip().strip("'\"")
    flat = [c for c in VENDOR_COLUMNS if text.startswith(f"{c}_")]
    return flat[0] if flat else text


def has_required(frame: DataFrame, required=REQUIRED) -> bool:
    """True when the frame has every required column (after flattening headers)."""
    present = {first_level(c) for c in frame.columns}
    return set(required) <= present


def normalize_columns(frame: DataFrame, symbol: str) -> DataFrame:
    """Rename vendor headers to bar columns, add the symbol and fix the column order."""
    renamed = frame.select(*[F.col(f"`{c}`").alias(VENDOR_COLUMNS.get(first_level(c), first_level(c)))
                             for c in frame.columns])
    return renamed.select(F.lit(symbol).alias("symbol"), "bar_date",
                          *[F.col(c).cast("double") for c in
                            ("open", "high", "low", "close", "adj_close", "volume")])


def union_usable(frames: dict[str, DataFrame]) -> DataFrame | None:
    """Normalised union of the frames that have every required column and at least one row.

    A frame that is empty or lacks a column adds no rows; the others are kept.
    Emptiness is checked with ``isEmpty`` (one row read), never by collecting.
    """
    usable = [normalize_columns(df, sym) for sym, df in frames.items()
              if has_required(df) and not df.isEmpty()]
    return reduce(DataFrame.unionByName, usable) if usable else None


def frame_bars(frames: DataFrame) -> DataFrame:
    """Bar rows of many frames with headers of their own, in one scan without a shuffle.

    ``frames`` has one row per frame row: run_id, symbol, fetched_at, ``header`` (for each column its header
    levels) and ``cells`` (the values as text).  The first header level names a column, exactly.
    Column order and extra columns don't matter; of repeated names the first counts.  Frames that lack a
    required column give no rows.
    """
    names = F.transform("header", lambda levels: levels[0])
    complete = F.size(F.array_except(F.array(*map(F.lit, REQUIRED)), names)) == 0

    def cell(name: str):
        return F.get("cells", (F.array_position(names, name) - 1).cast("int"))

    return frames.filter(complete).select(
        "run_id", "symbol", "fetched_at",
        *(cell(name).cast("string" if column == "bar_date" else "double").alias(column)
          for name, column in VENDOR_COLUMNS.items()))
