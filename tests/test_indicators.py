"""Indicator values on small series built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tidemark.operators import indicators

D = dt.date


def stg_frame(spark, closes, symbol="AAA", start=D(2024, 1, 1)):
    rows = []
    day = start
    for c in closes:
        day = day + dt.timedelta(days=1)
        while day.weekday() >= 5:
            day = day + dt.timedelta(days=1)
        close = None if c is None else Decimal(str(c))
        rows.append((symbol, day, close, close, close, close, Decimal(100)))
    return spark.createDataFrame(
        rows, "symbol string, date date, open decimal(18,6), high decimal(18,6), low decimal(18,6), "
              "close decimal(18,6), volume decimal(38,0)")


def by_date(df):
    return [r.asDict() for r in df.orderBy("symbol", "date").collect()]


def test_golden_series(spark):
    rows = by_date(indicators.fct_stock_metrics(stg_frame(spark, [10, 11, 10.5, 10.5, 12])))
    assert [r["date"] for r in rows] == [D(2024, 1, 2), D(2024, 1, 3), D(2024, 1, 4), D(2024, 1, 5),
                                         D(2024, 1, 8)]
    assert [float(r["moving_avg_7d"]) for r in rows] == [10.00, 10.50, 10.50, 10.50, 10.80]
    assert rows[0]["pct_change"] is None
    assert [round(r["pct_change"], 6) for r in rows[1:]] == [0.1, -0.045455, 0.0, 0.142857]
    assert [round(r["rsi_14"], 6) for r in rows] == [100.0, 100.0, 66.666667, 66.666667, 83.333333]


def test_moving_average_frames_count_rows(spark):
    rows = by_date(indicators.fct_stock_metrics(stg_frame(spark, list(range(1, 41)))))
    assert float(rows[39]["moving_avg_7d"]) == 37.00
    assert float(rows[39]["moving_avg_30d"]) == 25.50


def test_half_cent_rounds_up(spark):
    rows = by_date(indicators.moving_averages(stg_frame(spark, [1.00, 1.01])))
    assert rows[1]["moving_avg_7d"] == Decimal("1.01")


def test_rsi_loss_leaving_the_frame(spark):
    closes = [100, 90] + [91 + i for i in range(20)]
    rows = by_date(indicators.rsi_14(stg_frame(spark, closes)))
    assert rows[1]["rsi_14"] == 0.0
    assert round(rows[14]["rsi_14"], 6) == 56.521739
    assert rows[15]["rsi_14"] == 100.0


def test_flat_series_and_zero_previous_close(spark):
    flat = by_date(indicators.rsi_14(stg_frame(spark, [5, 5, 5])))
    assert [r["rsi_14"] for r in flat] == [100.0, 100.0, 100.0]
    zero = by_date(indicators.pct_change(stg_frame(spark, [0, 1])))
    assert [r["pct_change"] for r in zero] == [None, None]


def test_gain_and_loss(spark):
    rows = by_date(indicators.gain_loss(stg_frame(spark, [10, 11, 10.5])))
    assert rows[0]["price_change"] is None and rows[0]["gain"] == 0 and rows[0]["loss"] == 0
    assert rows[1]["gain"] == Decimal("1") and rows[1]["loss"] == 0
    assert rows[2]["gain"] == 0 and rows[2]["loss"] == Decimal("0.5")


@pytest.mark.parametrize("closes,band", [
    ([10, 13, 6], "neutral"),      # G = 3, L = 7: exactly 30
    ([10, 17, 14], "neutral"),     # G = 7, L = 3: exactly 70
    ([10, 12, 7], "oversold"),     # G = 2, L = 5
    ([10, 18, 16], "overbought"),  # G = 8, L = 2
])
def test_bands_at_the_lines(spark, closes, band):
    rows = by_date(indicators.rsi_bands(stg_frame(spark, closes)))
    assert rows[-1]["band"] == band


def test_band_thresholds_survive_decimal_fractions(spark):
    # G = 0.3 and L = 0.7 give exactly 30, which a chained double division can miss.
    rows = by_date(indicators.rsi_bands(stg_frame(spark, [1.0, 1.3, 0.6])))
    assert rows[-1]["band"] == "neutral"
    assert abs(rows[-1]["rsi_14"] - 30.0) < 1e-9


def test_monthly_volume(spark):
    df = stg_frame(spark, [1, 2, 3])
    rows = indicators.monthly_volume(df).collect()
    assert len(rows) == 1 and rows[0]["volume"] == Decimal(300) and rows[0]["trading_days"] == 3


def test_model_uses_one_shuffle(spark):
    plan = indicators.fct_stock_metrics(stg_frame(spark, [1, 2, 3]))._jdf.queryExecution() \
        .executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 1
    assert "Python" not in plan


def test_index_compounds_mean_returns_and_measures_the_fall(spark):
    day = [D(2024, 1, d) for d in range(1, 6)]
    rows = [(1, day[0], None), (1, day[0], 0.1), (1, day[1], 0.5), (1, day[1], -0.1), (1, day[2], None), (1, day[3], -0.5),
            (2, day[0], -0.5), (2, day[1], -1.0), (2, day[2], 3.0)]
    got = {}
    for r in indicators.equal_weight_index(spark.createDataFrame(rows, "watchlist_id long, date date, pct_change double")).collect():
        got[r["watchlist_id"], r["date"].day] = tuple(r)[2:]
    want = {(1, 1): (1, 0.1, 110, 0), (1, 2): (2, 0.2, 132, 0), (1, 3): (0, 0, 132, 0), (1, 4): (1, -0.5, 66, -0.5),
            (2, 1): (1, -0.5, 50, -0.5), (2, 2): (1, -1, 0, -1), (2, 3): (1, 3, 0, -1)}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values), key
