"""Cleaning rules on rows built here, NaN and NULL cases included."""

from __future__ import annotations

import datetime as dt

from tidemark.operators import cleaning

NAN = float("nan")
SCHEMA = ("symbol string, bar_date string, open double, high double, low double, close double, "
          "adj_close double, volume double, run_id bigint, fetched_at timestamp_ntz")
T0 = dt.datetime(2024, 1, 3, 2, 30)


def _f(x):
    return None if x is None else float(x)


def bars(spark, rows):
    return spark.createDataFrame(
        [("AAA", d, _f(o), _f(h), _f(lo), _f(c), _f(c), _f(v), 1, T0) for d, o, h, lo, c, v in rows],
        SCHEMA)


CASES = [
    ("2024-01-02", 10, 11, 9, 10, 0, True),
    ("2024-01-02", NAN, 11, 9, 10, 5, True),
    ("2024-01-02", 10, 11, 9, 50, 5, True),
    ("2024-01-02", 10, 11, 9, NAN, 5, False),
    ("2024-01-02", 10, 9, 11, 10, 5, False),
    ("2024-01-02", 10, 11, 9, 10, -1, False),
    ("2024-01-02", 10, NAN, 9, 10, 5, False),
    ("2024-01-02", 10, 11, 9, 10, NAN, False),
    ("2024-01-02", 10, 11, None, 10, 5, False),
    ("2024-01-02", 10, 11, 9, None, 5, False),
]


def test_clean_rules(spark):
    df = bars(spark, [c[:-1] for c in CASES])
    kept = cleaning.clean_bars(df).collect()
    assert len(kept) == sum(1 for c in CASES if c[-1])
    assert sum(1 for r in kept if r["open"] is None) == 1


def test_rejects_complement_clean_rows(spark):
    df = bars(spark, [c[:-1] for c in CASES])
    rejects = cleaning.bar_rejects(df).collect()
    assert len(rejects) + cleaning.clean_bars(df).count() == len(CASES)
    reasons = sorted(r["reason"] for r in rejects)
    assert reasons == sorted(["close_missing", "high_below_low", "volume_negative",
                              "high_low_missing", "volume_missing", "high_low_missing",
                              "close_missing"])


def test_trading_date_drops_offset(spark):
    df = bars(spark, [("2024-01-02T23:30:00-05:00", 1, 2, 1, 1, 1), ("2024-13-02", 1, 2, 1, 1, 1),
                      ("junk", 1, 2, 1, 1, 1)])
    rows = {r["bar_date"]: r["date"] for r in cleaning.trading_dates(df).collect()}
    assert rows == {"2024-01-02T23:30:00-05:00": dt.date(2024, 1, 2), "2024-13-02": None,
                    "junk": None}


def test_valid_flag_ignores_close(spark):
    df = bars(spark, [("2024-01-02", None, 11, 9, NAN, 5)])
    assert cleaning.valid_bars(df).collect()[0]["keep"] is True


def _fraction_digits(x: float) -> int:
    """Digits after the point in the shortest text that reads back as ``x`` (Python's repr)."""
    from decimal import Decimal
    exponent = Decimal(repr(x)).normalize().as_tuple().exponent
    return max(0, -exponent)


def test_price_precision_rule_matches_shortest_text(spark, data_root):
    import math
    import os

    from tidemark.operators import quality
    landed = spark.read.parquet(os.path.join(data_root, "sf0.01", "vendor_bars.parquet"))
    bars_df = cleaning.clean_bars(landed)
    got = {r["rule"]: r["rows_affected"] for r in quality.conform_bars_contract(bars_df).collect()}
    prices = ("open", "high", "low", "close", "adj_close")
    want = sum(1 for r in bars_df.select(*prices).collect()
               if any(r[c] is not None and not math.isnan(r[c]) and _fraction_digits(r[c]) > 6
                      for c in prices))
    assert got["price_precision"] == want
