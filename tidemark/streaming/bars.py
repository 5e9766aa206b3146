"""Incremental upsert of landed vendor bars into the raw price table.

Every bar is cleaned and typed; the newest delivery per (symbol, date) is live.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..operators import cleaning, upsert
from ..plans.store import ChangeTable
from .upserts import run_upsert_stream


def price_rows(bars: DataFrame) -> DataFrame:
    """Landed bars as rows of the raw price table."""
    clean = cleaning.measurable_bars(cleaning.clean_bars_with_order(bars))
    return upsert.raw_price_rows(clean, keep_order=True)


def run_bar_stream(source: str, table: ChangeTable, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Upsert every landed vendor file not yet applied into the raw price table."""
    run_upsert_stream(table, source, checkpoint, price_rows, max_files_per_trigger)


def raw_table(table: ChangeTable) -> DataFrame:
    """The live raw price table without the delivery-order columns."""
    return table.live().select(*upsert.RAW_COLUMNS)
