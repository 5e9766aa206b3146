"""Drift model, forecast calendar, evaluation and refresh on series built here."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tidemark.operators import forecast

D = dt.date
PRICES = "symbol string, date date, open double, high double, low double, close double, volume double"


def prices(spark, series):
    rows = []
    for sym, closes in series.items():
        day = D(2024, 1, 1)
        for c in closes:
            day += dt.timedelta(days=1)
            while day.weekday() >= 5:
                day += dt.timedelta(days=1)
            rows.append((sym, day, None, None, None, None if c is None else float(c), 1.0))
    return spark.createDataFrame(rows, PRICES)


def test_golden_fit_and_forecast(spark):
    p = prices(spark, {"AAA": [10, 11, 10.5, 10.5, 12], "BBB": [1, 2]})
    fit = {r["symbol"]: r for r in forecast.drift_fit(p).collect()}
    assert set(fit) == {"AAA"}
    assert fit["AAA"]["n_points"] == 5 and fit["AAA"]["drift"] == pytest.approx(0.5)
    assert fit["AAA"]["sigma"] == pytest.approx(0.912871, abs=1e-6)
    fc = sorted(forecast.drift_forecast(forecast.drift_fit(p)).collect(), key=lambda r: r["ts"])
    assert len(fc) == 7 and fc[0]["ts"] == D(2024, 1, 9) and fc[-1]["ts"] == D(2024, 1, 17)
    assert fc[0]["forecast"] == pytest.approx(12.5)
    assert (round(fc[0]["lower_bound"], 4), round(fc[0]["upper_bound"], 4)) == (10.4996, 14.5004)
    assert (round(fc[1]["lower_bound"], 4), round(fc[1]["upper_bound"], 4)) == (9.9010, 16.0990)
    union = forecast.actuals_with_forecast(p.filter("symbol = 'AAA'"), forecast.drift_forecast(
        forecast.drift_fit(p)))
    assert union.count() == 12
    status = {r["symbol"]: (r["status"], r["reason"]) for r in forecast.fit_status(p).collect()}
    assert status == {"AAA": ("fitted", None), "BBB": ("skipped", "too_few_points")}


def test_null_closes_are_ignored(spark):
    p = prices(spark, {"AAA": [10, None, 11, 12, None]})
    fit = forecast.drift_fit(p).collect()[0]
    assert fit["n_points"] == 3 and fit["last_close"] == 12.0


def test_metrics_match_numpy(spark):
    rng = np.random.default_rng(3)
    closes = list(np.round(100 + np.cumsum(rng.normal(0, 1, 30)), 2))
    p = prices(spark, {"AAA": closes, "SHORT": closes[:9]})
    got = {r["symbol"]: r for r in forecast.drift_metrics(p).collect()}
    assert set(got) == {"AAA"}
    train, test = np.array(closes[:-7]), np.array(closes[-7:])
    drift = (train[-1] - train[0]) / (len(train) - 1)
    sigma = np.std(np.diff(train), ddof=1)
    h = np.arange(1, 8)
    fc = train[-1] + h * drift
    half = forecast.z_value() * sigma * np.sqrt(h * (1 + h / (len(train) - 1)))
    e = test - fc
    assert got["AAA"]["n_test"] == 7
    assert got["AAA"]["mae"] == pytest.approx(np.mean(np.abs(e)))
    assert got["AAA"]["mse"] == pytest.approx(np.mean(e ** 2))
    assert got["AAA"]["mape"] == pytest.approx(np.mean(np.abs(e) / np.abs(test)))
    assert got["AAA"]["smape"] == pytest.approx(np.mean(2 * np.abs(e) / (np.abs(test) + np.abs(fc))))
    assert got["AAA"]["coverage"] == pytest.approx(np.mean((test >= fc - half) & (test <= fc + half)))


def test_caller_model_in_pandas(spark):
    p = prices(spark, {"AAA": [10, 11, 10.5, 10.5, 12], "BBB": [1, 2]})

    def mean_model(dates, closes, horizon):
        m = float(np.mean(closes))
        return [m] * horizon, [m - 1] * horizon, [m + 1] * horizon

    rows = forecast.fit_predict_in_pandas(p, mean_model).collect()
    assert len(rows) == 7 and {r["series"] for r in rows} == {"AAA"}
    assert all(r["lower_bound"] <= r["forecast"] <= r["upper_bound"] for r in rows)
    assert min(r["ts"] for r in rows) == D(2024, 1, 9)


def test_refresh_uses_newest_history(spark):
    bar = "struct<ts:string,open:double,high:double,low:double,close:double,volume:double," \
          "dividends:double,stock_splits:double>"
    schema = f"history_id bigint, symbol string, requested_at timestamp_ntz, period string, bars array<{bar}>"

    def b(day, close):
        return (f"2024-01-{day:02d} 00:00:00-05:00", 1.0, 1.0, 1.0, close, 5.0, 0.0, 0.0)

    h = spark.createDataFrame([
        (1, "AAA", dt.datetime(2024, 1, 10), "180d", [b(2, 1.0), b(3, 2.0)]),
        (2, "AAA", dt.datetime(2024, 1, 11), "180d", [b(3, 3.0), b(4, 4.0), b(4, 4.5)]),
        (3, "BBB", dt.datetime(2024, 1, 11), "180d", [b(2, 1.0)]),
        (4, "BBB", dt.datetime(2024, 1, 12), "180d", []),
    ], schema)
    rows = sorted((r["symbol"], r["date"].day, r["close"]) for r in forecast.refreshed_prices(h).collect())
    assert rows == [("AAA", 3, 3.0), ("AAA", 4, 4.5)]
    flat = forecast.history_flatten(h).collect()
    assert len(flat) == 6 and {r["position"] for r in flat if r["history_id"] == 2} == {1, 2, 3}


def test_forecast_job_writes_its_tables(spark, data_root):
    import os

    from tidemark.plans import forecasting
    from tidemark.plans.store import TableStore, job_root
    from tidemark.sources.tables import table_path

    root = os.path.join(data_root, "sf0.001")
    final = forecasting.forecast_job(spark, root).collect()
    store = TableStore(spark, job_root(spark, "forecast", table_path(root, "ticker_histories")))
    for table in ("stock_price", "forecast_metrics", "stock_forecast", "stock_final"):
        assert store.latest_version(table) is not None
    assert spark.catalog.tableExists("stock_price_view")
    fc = [r for r in final if r["forecast"] is not None]
    assert fc and all(r["lower_bound"] <= r["forecast"] <= r["upper_bound"] for r in fc)
    assert all(r["actual"] is None for r in fc)
    assert len(final) - len(fc) == store.read("stock_price").count()


def test_backtest_equals_fits_on_each_past_day(spark):
    rng = np.random.default_rng(3)
    series = {"TINY": [10, 11, 10.5, 10.5], "SHORT": [1, 2, 3], "FLAT": [5] * 12, "LONG": list(50 + rng.normal(0, 1, 40).cumsum())}
    got = {(r["symbol"], r["step"]): tuple(r)[2:] for r in forecast.drift_backtest(prices(spark, series)).collect()}
    want = {}
    for symbol, closes in series.items():
        pairs = {}
        for n in range(3, len(closes)):
            past = np.array(closes[:n], float)
            drift, sigma = (past[-1] - past[0]) / (n - 1), np.diff(past).std(ddof=1)
            for h in range(1, min(7, len(closes) - n) + 1):
                error = abs(closes[n + h - 1] - past[-1] - h * drift)
                half = 1.959963984540054 * sigma * np.sqrt(h * (1 + h / (n - 1)))
                pairs.setdefault(h, []).append((error, abs(closes[n + h - 1] - past[-1]), error <= half + 1e-6))
        want |= {(symbol, h): (len(p), *np.mean(p, axis=0)) for h, p in pairs.items()}
    assert got[("TINY", 1)] == pytest.approx((1, 0.25, 0, 1))
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values), key
