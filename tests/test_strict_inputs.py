"""Inputs that look right at first sight: expected values written by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from tidemark.operators.cleaning import clean_bars_with_order, storable_bars
from tidemark.operators.encoders import hashed_embedding
from tidemark.operators.quotes import daily_series_json
from tidemark.operators.search import exact_top_k
from tidemark.operators.upsert import latest_per_key, raw_price_rows
from tidemark.sources.vendor_frames import first_level

DAY = '{"Time Series (Daily)": {"2024-01-02": {"4. close": "5.0"}}}'


def test_text_after_a_payload_makes_it_unusable(spark):
    rows = [(1, "A", DAY), (2, "B", DAY + " extra"), (3, "C", DAY + ", " + DAY), (4, "D", "[]"), (5, "E", None)]
    got = daily_series_json(spark.createDataFrame(rows, "payload_id long, symbol string, body string"))
    assert [r["payload_id"] for r in got.collect()] == [1]


def test_equal_vectors_rank_by_id(spark):
    rng = np.random.default_rng(2)
    same, query = rng.normal(size=384), rng.normal(size=384)
    query *= np.sign(same @ query) / np.linalg.norm(query)
    other = [(f"x{i:03d}", (rng.normal(size=384) / 1000).tolist(), "") for i in range(40)]
    rows = sorted(other + [(f"id-{i:02d}", (same / np.linalg.norm(same)).tolist(), "") for i in range(30)],
                  key=lambda r: hash(r[0]))
    corpus = spark.createDataFrame(rows, "vector_id string, values array<float>, title string").coalesce(1)
    queries = spark.createDataFrame([(1, query.tolist())], "request_id long, query_vector array<float>")
    got = exact_top_k(spark, corpus, queries, 5).orderBy("rank").collect()
    assert [r["vector_id"] for r in got] == [f"id-{i:02d}" for i in range(5)]


def test_texts_without_letters_have_unit_vectors(spark):
    rows = hashed_embedding(spark.createDataFrame([("???",), ("a b",), ("",)], "t string"), "t").collect()
    assert [round(float(np.linalg.norm(r["values"])), 5) for r in rows] == [1.0, 1.0, 1.0]


def test_flattened_headers_keep_their_first_level():
    assert [first_level(h) for h in ("Close_AAA", "Adj Close_B_C", "('Open', 'AAA')", "Volume", "Closed")] == [
        "Close", "Adj Close", "Open", "Volume", "Closed"]


def test_a_bar_that_does_not_fit_never_replaces_a_good_one(spark):
    day, row = "2024-01-02", (1.0, 2.0, 1.0)
    rows = [("AAA", day, *row, 2.0, 2.0, 10.0, 1, dt.datetime(2024, 1, 3)), ("AAA", day, *row, 1e12, 2.0, 10.0, 2, dt.datetime(2024, 1, 4)),
            (None, day, *row, 2.0, 2.0, 10.0, 1, dt.datetime(2024, 1, 3)), ("A" * 17, day, *row, 2.0, 2.0, 10.0, 1, dt.datetime(2024, 1, 3))]
    bars = spark.createDataFrame(rows, "symbol string, bar_date string, open double, high double, low double, close double, "
                                       "adj_close double, volume double, run_id long, fetched_at timestamp_ntz")
    stored = raw_price_rows(latest_per_key(storable_bars(clean_bars_with_order(bars)))).collect()
    assert [(r["symbol"], float(r["close"])) for r in stored] == [("AAA", 2.0)]
