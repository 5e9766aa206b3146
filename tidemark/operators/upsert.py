"""Keyed upserts: newest delivery per key, the typed raw price table, and MERGE-like upserts.

Spark's file tables have no ``MERGE``.  The next state of a table is computed as
a pure DataFrame and written as a new version (see ``plans.store``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .cleaning import MEASURE_COLUMNS

KEY = ("symbol", "date")
# Deliveries of one key are ordered by fetch time, then run id, then vendor date text.
DELIVERY_ORDER = ("fetched_at", "run_id", "bar_date")
PRICE_TYPE = "decimal(18,6)"
VOLUME_TYPE = "decimal(38,0)"
# Value of the source column on every row the loads write.
SOURCE_NAME = "yfinance"
RAW_COLUMNS = ("symbol", "date", "open", "high", "low", "close", "volume", "adj_close",
               "source", "load_ts")


def latest_per_key(df: DataFrame, keys=KEY, order=DELIVERY_ORDER,
                   ties_are_copies: bool = False) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Written as ``max_by`` in an aggregate, so each task first reduces its own
    rows per key (partial aggregation) before the shuffle: a key delivered many
    times, such as a symbol polled all day, crosses the network once per task.

    When rows that tie on ``order`` are copies of each other (or ``order`` is
    unique), each column is taken with its own ``max_by``: columns a query does
    not use are then pruned from the scan and the shuffle.  Otherwise the row is
    packed into one struct so all its values come from the same row.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order])
    if ties_are_copies:
        return df.groupBy(*keys).agg(*[F.max_by(F.col(c), ordering).alias(c) for c in others])
    packed = F.struct(*[F.col(c) for c in others])
    return (df.groupBy(*keys).agg(F.max_by(packed, ordering).alias("_row"))
            .select(*keys, *[F.col("_row")[c].alias(c) for c in others]))


def to_price(c: Column | str) -> Column:
    """A price rounded half up to 6 places; values that do not fit the type give NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast(PRICE_TYPE)


def to_volume(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast(VOLUME_TYPE)


def typed_measures(df: DataFrame) -> DataFrame:
    """Measures in the raw table's types: prices ``decimal(18,6)``, volume ``decimal(38,0)``."""
    return df.withColumns({c: (to_volume(c) if c == "volume" else to_price(c))
                           for c in MEASURE_COLUMNS})


def raw_price_rows(latest: DataFrame, load_ts: Column | None = None,
                   keep_order: bool = False) -> DataFrame:
    """Shape newest-per-key clean bars as raw price table rows.

    ``load_ts`` defaults to the current timestamp of the query.  With
    ``keep_order`` the delivery-order columns stay, so later upserts can tell an
    older delivery from a newer one.
    """
    ts = F.localtimestamp() if load_ts is None else load_ts
    df = typed_measures(latest).withColumns({"source": F.lit(SOURCE_NAME), "load_ts": ts})
    extra = [c for c in DELIVERY_ORDER if keep_order and c in df.columns]
    return df.select(*RAW_COLUMNS, *extra)


def merge_upsert(target: DataFrame, batch: DataFrame, keys=KEY,
                 measures=MEASURE_COLUMNS, origin: bool = False) -> DataFrame:
    """Upsert ``batch`` into ``target`` on ``keys``.

    A matched key takes every batch measure, NULLs included (a NULL never keeps
    the old value) and the batch's ``source`` and ``load_ts``; a batch-only key
    is inserted; other target rows stay as they are.  The batch must hold one
    row per key (use ``latest_per_key``).  One full outer join on the key.
    With ``origin`` a column tells 'target', 'updated' or 'inserted'.
    """
    keys = list(keys)
    cols = [c for c in target.columns if c not in keys]
    t = target.select(*keys, *[F.col(c).alias("t_" + c) for c in cols], F.lit(True).alias("_in_t"))
    b = batch.select(*keys, *[F.col(c).alias("b_" + c) for c in cols if c in batch.columns],
                     F.lit(True).alias("_in_b"))
    joined = t.join(b, keys, "full_outer")
    in_b = F.col("_in_b").isNotNull()
    picked = [F.when(in_b, F.col("b_" + c) if c in batch.columns else F.lit(None))
              .otherwise(F.col("t_" + c)).alias(c) for c in cols]
    out = [*keys, *picked]
    if origin:
        out.append(F.when(~in_b, "target").when(F.col("_in_t").isNotNull(), "updated")
                   .otherwise("inserted").alias("origin"))
    return joined.select(*out)


def newer_wins_upsert(target: DataFrame, batch: DataFrame, keys=KEY,
                      order=DELIVERY_ORDER) -> DataFrame:
    """Upsert where a batch row replaces the stored one only if its delivery is newer.

    Both sides carry the ``order`` columns.  Replaying a batch, or applying
    batches out of arrival order, gives the same table.
    """
    cols = target.columns
    return latest_per_key(target.unionByName(batch.select(*cols)), keys, order)
