"""Properties over generated inputs: idempotent upserts and snapshots, one open version per
key, RSI range, forecast bounds, and results that do not depend on partitioning."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators import cleaning, forecast, history, indicators, upsert

SCHEMA = ("symbol string, bar_date string, open double, high double, low double, close double, "
          "adj_close double, volume double, run_id bigint, fetched_at timestamp_ntz")
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

prices = st.decimals(min_value=Decimal("0.01"), max_value=Decimal("500"), places=2)
deliveries = st.lists(st.tuples(st.sampled_from(["AAA", "BBB"]), st.integers(2, 6), prices,
                                st.integers(1, 4), st.integers(0, 3)), min_size=1, max_size=25)


def vendor_rows(spark, items):
    rows = []
    for sym, day, close, run, hour in items:
        c = float(close)
        rows.append((sym, f"2024-01-{day:02d}", c, c + 1, c - 0.01, c, c, 100.0, run,
                     dt.datetime(2024, 2, run, hour)))
    return spark.createDataFrame(rows, SCHEMA)


def as_set(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@SETTINGS
@given(items=deliveries)
def test_upsert_is_idempotent_and_order_free(spark, items):
    vb = vendor_rows(spark, items)
    staged = upsert.raw_price_rows(upsert.latest_per_key(cleaning.clean_bars_with_order(vb)),
                                   keep_order=True)
    once = upsert.newer_wins_upsert(staged, staged)
    cols = ["symbol", "date", "open", "close", "volume"]
    assert as_set(once, cols) == as_set(staged, cols)
    halves = [vb.filter(F.col("run_id") <= 2), vb.filter(F.col("run_id") > 2)]
    parts = [upsert.raw_price_rows(upsert.latest_per_key(cleaning.clean_bars_with_order(h)),
                                   keep_order=True) for h in halves]
    forward = upsert.newer_wins_upsert(parts[0], parts[1])
    backward = upsert.newer_wins_upsert(parts[1], parts[0])
    assert as_set(forward, cols) == as_set(backward, cols) == as_set(staged, cols)


@SETTINGS
@given(items=deliveries)
def test_history_has_one_open_version_per_key(spark, items):
    vb = vendor_rows(spark, items)
    hist = history.history_from_runs(cleaning.clean_bars_with_order(vb), vb)
    open_counts = hist.filter("valid_to IS NULL").groupBy("symbol_date_key").count().collect()
    assert all(r["count"] == 1 for r in open_counts)
    keys = hist.select("symbol_date_key").distinct().count()
    assert len(open_counts) == keys
    bad = hist.filter("valid_to IS NOT NULL AND valid_to <= valid_from").count()
    assert bad == 0


@SETTINGS
@given(items=deliveries)
def test_snapshot_repeat_adds_nothing(spark, items):
    vb = vendor_rows(spark, items)
    state = upsert.raw_price_rows(upsert.latest_per_key(cleaning.clean_bars_with_order(vb)))
    t = F.lit("2024-03-01 00:00:00").cast("timestamp_ntz")
    first = history.snapshot_step(None, state, t)
    again = history.snapshot_step(first, state, F.lit("2024-03-02 00:00:00").cast("timestamp_ntz"))
    assert again.count() == first.count()


closes = st.lists(prices, min_size=1, max_size=40)


@SETTINGS
@given(series=closes)
def test_rsi_in_range_and_partition_free(spark, series):
    rows = [("AAA", dt.date(2024, 1, 1) + dt.timedelta(days=i), c, c, c, c, Decimal(1))
            for i, c in enumerate(series)]
    stg = spark.createDataFrame(rows, "symbol string, date date, open decimal(18,6), "
                                "high decimal(18,6), low decimal(18,6), close decimal(18,6), "
                                "volume decimal(38,0)")
    one = indicators.fct_stock_metrics(stg)
    many = indicators.fct_stock_metrics(stg.repartition(5))
    assert all(0 <= r["rsi_14"] <= 100 for r in one.collect())
    cols = ["date", "moving_avg_7d", "moving_avg_30d", "pct_change", "rsi_14"]
    assert as_set(one, cols) == as_set(many, cols)


@SETTINGS
@given(series=st.lists(prices, min_size=3, max_size=30))
def test_forecast_bounds_hold(spark, series):
    rows = [("AAA", dt.date(2024, 1, 1) + dt.timedelta(days=i), float(c)) for i, c in enumerate(series)]
    p = spark.createDataFrame(rows, "symbol string, date date, close double")
    fc = forecast.drift_forecast(forecast.drift_fit(p)).collect()
    assert len(fc) == 7
    assert all(r["lower_bound"] <= r["forecast"] <= r["upper_bound"] for r in fc)
    assert all(r["ts"].weekday() < 5 for r in fc)


@SETTINGS
@given(items=deliveries)
def test_history_does_not_depend_on_partitioning(spark, items):
    vb = vendor_rows(spark, items)
    cols = ["symbol_date_key", "open", "close", "volume", "valid_from", "valid_to"]
    one = history.history_from_runs(cleaning.clean_bars_with_order(vb.coalesce(1)), vb.coalesce(1))
    many = history.history_from_runs(cleaning.clean_bars_with_order(vb.repartition(7)), vb.repartition(3))
    assert as_set(one, cols) == as_set(many, cols)


def test_ordered_metrics_are_sorted(spark):
    rows = [(sym, dt.date(2024, 1, 1) + dt.timedelta(days=i), Decimal(i + 1), Decimal(i + 1),
             Decimal(i + 1), Decimal(i + 1), Decimal(1)) for sym in ("BBB", "AAA") for i in range(5)]
    stg = spark.createDataFrame(rows, "symbol string, date date, open decimal(18,6), "
                                "high decimal(18,6), low decimal(18,6), close decimal(18,6), "
                                "volume decimal(38,0)").repartition(4)
    out = [(r["symbol"], r["date"]) for r in indicators.fct_stock_metrics(stg, ordered=True).collect()]
    assert out == sorted(out)
