"""Vendor frames, guarded batch loads and full refreshes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import cleaning
from tidemark.plans.forecasting import full_refresh
from tidemark.plans.price import RAW_TABLE, load_batch
from tidemark.plans.store import TableStore
from tidemark.sources.vendor_frames import frame_bars, union_usable

VENDOR = "`Date` string, `Open` double, `High` double, `Low` double, `Close` double, " \
         "`Adj Close` double, `Volume` double"
SCHEMA = ("symbol string, bar_date string, open double, high double, low double, close double, "
          "adj_close double, volume double, run_id bigint, fetched_at timestamp_ntz")


def test_vendor_frames_union_skips_unusable(spark):
    good = spark.createDataFrame([("2024-01-02", 1.0, 2.0, 0.5, 1.5, 1.4, 10.0)], VENDOR)
    empty = spark.createDataFrame([], VENDOR)
    no_adj = good.drop("Adj Close")
    out = union_usable({"AAA": good, "BBB": empty, "CCC": no_adj})
    rows = out.collect()
    assert [(r["symbol"], r["close"], r["adj_close"]) for r in rows] == [("AAA", 1.5, 1.4)]
    assert union_usable({"BBB": empty}) is None


def test_frames_of_any_layout_in_one_scan(spark):
    plain = ["Date", "Open", "High", "Low", "Close", "Adj Close", "Volume"]
    day, t = ["2024-01-02", "1.0", "2.0", "0.5", "1.5", "1.4", "10.0"], dt.datetime(2024, 1, 3)
    frames = [
        ("plain", [[c] for c in plain], day), ("levels", [[c, "AAA"] for c in plain], day),
        ("reversed", [["Dividends"], *([c] for c in plain[::-1])], ["9.0", *day[::-1]]),
        ("no adj", [[c] for c in plain if c != "Adj Close"], day[:5] + day[6:]),
        ("case", [[c.lower()] for c in plain], day), ("nan", [[c] for c in plain], [*day[:5], "NaN", None]),
        ("short row", [[c] for c in plain], day[:2]), ("no header", [], []), ("null", None, None)]
    rows = [(i, name, t, header, cells) for i, (name, header, cells) in enumerate(frames)]
    got = frame_bars(spark.createDataFrame(
        rows, "run_id long, symbol string, fetched_at timestamp_ntz, header array<array<string>>, cells array<string>"))
    values = {r["symbol"]: tuple(r)[3:] for r in got.collect()}
    whole = ("2024-01-02", 1.0, 2.0, 0.5, 1.5, 1.4, 10.0)
    assert [values.pop(name) for name in ("plain", "levels", "reversed")] == [whole] * 3
    assert values.pop("short row") == ("2024-01-02", 1.0, None, None, None, None, None)
    (last,) = values.values()
    assert last[:5] == whole[:5] and last[5] != last[5] and last[6] is None


def test_one_bad_row_refuses_a_batch(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    good = ("AAA", "2024-01-02", 1.0, 2.0, 0.5, 1.5, 1.4, 10.0, 1, dt.datetime(2024, 1, 3))
    batch = spark.createDataFrame([good, ("A" * 17, *good[1:])], SCHEMA)
    assert load_batch(store, cleaning.clean_bars_with_order(batch)) == 0
    assert store.read(RAW_TABLE) is None


def test_load_batch_guards_and_counts(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    t = dt.datetime(2024, 1, 3)
    rows = [("AAA", "2024-01-02", 1.0, 2.0, 0.5, 1.5, 1.4, 10.0, 1, t),
            ("AAA", "2024-01-02", 1.0, 2.0, 0.5, 1.6, 1.4, 10.0, 2, t + dt.timedelta(hours=1)),
            ("AAA", "2024-01-03", 1.0, 2.0, 0.5, 1.7, None, 10.0, 2, t)]
    clean = cleaning.clean_bars_with_order(spark.createDataFrame(rows, SCHEMA))
    assert load_batch(store, clean.limit(0)) == 0
    assert store.read(RAW_TABLE) is None
    assert load_batch(store, clean, load_ts="2024-01-04 00:00:00") == 2
    stored = {r["date"].day: r for r in store.read(RAW_TABLE).collect()}
    assert float(stored[2]["close"]) == 1.6 and stored[3]["adj_close"] is None
    update = spark.createDataFrame([("AAA", "2024-01-03", 1.0, 2.0, 0.5, 1.8, None, 11.0, 3, t)], SCHEMA)
    assert load_batch(store, cleaning.clean_bars_with_order(update), load_ts="2024-01-05 00:00:00") == 1
    stored = {r["date"].day: r for r in store.read(RAW_TABLE).collect()}
    assert float(stored[3]["close"]) == 1.8
    assert stored[2]["load_ts"] == dt.datetime(2024, 1, 4)


def test_full_refresh_refuses_empty(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    first = spark.createDataFrame([("AAA", 1.0)], "symbol string, close double")
    full_refresh(store, "stock_price", first)
    with pytest.raises(ValueError):
        full_refresh(store, "stock_price", first.limit(0))
    assert [tuple(r) for r in store.read("stock_price").collect()] == [("AAA", 1.0)]


def test_failed_write_publishes_nothing(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    good = spark.createDataFrame([("AAA", 1.0)], "symbol string, close double")
    full_refresh(store, "stock_price", good)
    failing = good.withColumn("close", F.when(F.col("close") > 0, F.raise_error(F.lit("vendor outage")))
                              .otherwise(F.col("close")).cast("double"))
    with pytest.raises(Exception):
        full_refresh(store, "stock_price", failing)
    with pytest.raises(Exception):
        store.write_version("stock_price", failing)
    assert store.versions("stock_price") == [1]
    assert [tuple(r) for r in store.read("stock_price").collect()] == [("AAA", 1.0)]
