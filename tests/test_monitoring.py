"""Reports on the price tables: missing days, the two feeds side by side, the nightly test report."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from tidemark.operators.quality import feed_differences, missing_ranges
from tidemark.plans.forecasting import forecast_job_metrics
from tidemark.plans.price import price_elt_test_report

VENDOR_BARS = ("symbol string, bar_date string, open double, high double, low double, close double, "
               "adj_close double, volume double, run_id bigint, fetched_at timestamp_ntz")


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def test_missing_ranges(spark):
    held = {"ALL": (2, 3, 4, 5, 8, 9), "GAP": (2, 5, 9), "LATE": (5, 8), "ONE": (4,)}
    bars = spark.createDataFrame([(s, day(n)) for s, days in held.items() for n in days],
                                 "symbol string, date date")
    got = {tuple(r) for r in missing_ranges(bars).collect()}
    assert got == {("GAP", day(3), day(4), 2), ("GAP", day(8), day(8), 1)}
    assert missing_ranges(bars.limit(0)).count() == 0


def test_feed_differences(spark):
    vendor = spark.createDataFrame(
        [("A", day(n), Decimal(close), Decimal(100)) for n, close in ((1, "9"), (2, "10.5"), (3, "11"), (5, "12"))]
        + [("B", day(2), Decimal(1), Decimal(1))],
        "symbol string, date date, close decimal(18,6), volume decimal(38,0)")
    market = spark.createDataFrame([("A", day(2), 10.25, 90), ("A", day(4), 7.0, 5)],
                                   "symbol string, date date, close double, volume bigint")
    got = {r["date"]: r for r in feed_differences(vendor, market).collect()}
    assert set(got) == {day(2), day(3), day(4)}
    assert (got[day(2)]["close_diff"], got[day(2)]["volume_diff"]) == (Decimal("0.25"), 10)
    assert got[day(3)]["quote_close"] is None and got[day(3)]["close_diff"] is None
    assert got[day(4)]["vendor_close"] is None and got[day(4)]["quote_close"] == 7


def test_nightly_report(spark, scratch_dir):
    landed = dt.datetime(2024, 2, 1)
    rows = [("A", f"2024-01-0{n}", 5.0, 6.0, 4.0, 5.0, 5.0, 10.0, 1, landed) for n in (2, 3, 4)]
    for name, some, versions in (("full", rows, 3), ("empty", [], 0)):
        folder = os.path.join(scratch_dir, name)
        spark.createDataFrame(some, VENDOR_BARS).write.parquet(f"{folder}/vendor_bars.parquet")
        for _ in range(2):
            report = price_elt_test_report(spark, folder).collect()
            assert len(report) == 8
            assert {(r["failures"], r["snapshot_run"], r["open_versions"]) for r in report} == {(0, True, versions)}


def test_forecast_job_metrics(spark, data_root):
    rows = forecast_job_metrics(spark, f"{data_root}/sf0.001").collect()
    assert rows
    for r in rows:
        errors = [abs(a - f) for a, f in zip(r["actuals"], r["forecasts"])]
        assert r["n_test"] == len(errors) == 7
        assert abs(sum(errors) / 7 - r["mae"]) < 1e-9 * max(1, r["mae"])
        assert all(lo <= f <= hi for lo, f, hi in zip(r["lower_bounds"], r["forecasts"], r["upper_bounds"]))
