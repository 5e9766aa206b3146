"""Quote payload parsing, diagnosis, typing and refresh on payloads built here."""

from __future__ import annotations

import datetime as dt
import json

from tidemark.operators import quotes

SCHEMA = "payload_id bigint, symbol string, requested_at timestamp_ntz, http_status int, body string"


def series(days, close="10.0"):
    return {d: {"1. open": "9.5", "2. high": "10.5", "3. low": "9.0", "4. close": close,
                "5. volume": "100"} for d in days}


def body(days, close="10.0"):
    return json.dumps({"Meta Data": {"2. Symbol": "AAA"}, "Time Series (Daily)": series(days, close)})


def payloads(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


T = dt.datetime(2024, 1, 10)


def test_errors_and_messages(spark):
    # Made-up API responses, including error bodies and a truncated one.
    df = payloads(spark, [
        (1, "AAA", T, 200, body(["2024-01-02"])),
        (2, "AAA", T, 200, None),
        (3, "AAA", T, 200, "  \t "),
        (4, "AAA", T, 200, '{"Meta Data": {"1. Information": "x"}, "Time Series (Daily)": {"2024-'),
        (5, "AAA", T, 429, '{"Note": "slow down", "Information": "later"}'),
        (6, "AAA", T, 503, '{"Error Message": "bad call", "Note": "n"}'),
        (7, "AAA", T, 200, '["not", "an", "object"]'),
        (8, "AAA", T, 200, '{"Time Series (Daily)": {}}'),
    ])
    got = {r["payload_id"]: (r["reason"], r["message"]) for r in quotes.payload_errors(df).collect()}
    assert got == {2: ("empty", None), 3: ("empty", None), 4: ("unparseable", None),
                   5: ("no_series", "slow down"), 6: ("no_series", "bad call"),
                   7: ("unparseable", None), 8: ("no_series", None)}
    rows = quotes.daily_series_json(df).collect()
    assert [(r["payload_id"], r["date_text"], r["close_text"]) for r in rows] == [(1, "2024-01-02", "10.0")]


def test_typing_flags_unreadable_values(spark):
    df = payloads(spark, [(1, "AAA", T, 200, body(["2024-01-02"], close="None")),
                          (2, "BBB", T, 200, body(["2024-01-03"], close=" 12.5 "))])
    rows = {r["payload_id"]: r for r in quotes.typed_quote_bars(df).collect()}
    assert rows[1]["close"] is None and rows[1]["parse_ok"] is False
    assert rows[2]["close"] == 12.5 and rows[2]["parse_ok"] is True and int(rows[2]["volume"]) == 100


def test_refresh_takes_newest_usable_payload_and_keeps_90_dates(spark):
    days = [(dt.date(2024, 1, 1) + dt.timedelta(days=i)).isoformat() for i in range(100)]
    df = payloads(spark, [
        (1, "AAA", T, 200, body(days[:5])),
        (2, "AAA", T + dt.timedelta(days=1), 200, body(days)),
        (3, "AAA", T + dt.timedelta(days=2), 429, '{"Note": "slow down"}'),   # newer but unusable
        (4, "BBB", T, 200, body(days[:3], close="None")),                    # refused symbol
    ])
    table, refused = quotes.quote_refresh(df)
    rows = table.collect()
    assert len(rows) == 90 and {r["symbol"] for r in rows} == {"AAA"}
    assert min(r["date"] for r in rows) == dt.date(2024, 1, 11)
    assert [(r["symbol"], r["bad_rows"]) for r in refused.collect()] == [("BBB", 3)]
    preview = quotes.table_preview(table).collect()
    assert len(preview) == 5 and all(r["total_rows"] == 90 for r in preview)
    assert [r["date"] for r in preview] == sorted(r["date"] for r in preview)


def test_gaps_take_the_newest_usable_bar_and_stored_bars_stay(spark):
    # Made-up payloads: the newest one lacks a readable close on one day and has a senseless price on another.
    newest = json.dumps({"Time Series (Daily)": series(["2024-01-02", "2024-01-03"], "13")
                         | series(["2024-01-04"], "None") | series(["2024-01-05"], "1e12") | series(["2024-01-08"], "7.1234567")})
    days = ["2024-01-02", "2024-01-04", "2024-01-05"]
    fills = quotes.fill_bars(payloads(spark, [
        (1, "AAA", T, 200, body(days, "11")), (2, "AAA", T, 200, body(days, "12")),
        (3, "AAA", T + dt.timedelta(days=1), 200, newest), (4, "NEW", T, 200, body(["2024-01-02"])), (5, "AAA", T, 503, "")]))
    stored = spark.createDataFrame(
        [("AAA", dt.date(2024, 1, 2), 1, 1, 1, 1, 1, 1, "yfinance")],
        "symbol string, date date, open int, high int, low int, close int, volume int, adj_close int, source string").selectExpr(
        "symbol", "date", *(f"cast({c} as decimal(18,6)) {c}" for c in ("open", "high", "low", "close")),
        "cast(volume as decimal(38,0)) volume", "cast(adj_close as decimal(18,6)) adj_close", "source")
    repaired = quotes.fill_gaps(stored, fills)
    got = sorted((r["symbol"], r["date"].day, float(r["close"]), r["source"]) for r in repaired.collect())
    assert got == [("AAA", 2, 1.0, "yfinance"), ("AAA", 3, 13.0, "quotes"), ("AAA", 4, 12.0, "quotes"), ("AAA", 5, 12.0, "quotes"),
                   ("AAA", 8, 7.123457, "quotes"), ("NEW", 2, 10.0, "quotes")]
    assert quotes.fill_gaps(repaired, fills).exceptAll(repaired).count() == 0
