"""Daily-quote API payloads: explode, type, diagnose and refresh.

A payload body is JSON: ``{"Meta Data": {...}, "Time Series (Daily)": {date:
{"1. open": "..", ...}}}`` with every value a string.  Parsing happens once, in
the JVM (``from_json`` to a map), and the newest usable payload per symbol is
picked by a hash aggregate that carries the parsed series, so the raw body is
never re-read or shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import iso_date
from ..functions.numbers import parse_double, parse_whole
from .cleaning import bar_sanity, storable_bars
from .upsert import latest_per_key, typed_measures

SERIES_KEY = "Time Series (Daily)"
# Field names of one daily entry, in payload order, and the columns they become.
FIELDS = (("1. open", "open"), ("2. high", "high"), ("3. low", "low"), ("4. close", "close"),
          ("5. volume", "volume"))
# Message keys an error body may carry, in the order they are reported.
MESSAGE_KEYS = ("Error Message", "Note", "Information")
KEEP_DATES = 90
REPAIRED_COLUMNS = ("symbol", "date", "open", "high", "low", "close", "volume", "adj_close", "source")
MARKET_COLUMNS = ("symbol", "date", "open", "high", "low", "close", "volume")


def series_map(body: Column | str = "body") -> Column:
    """The daily series object as ``map<date text, map<field, text>>``; NULL when the
    body is not a JSON object or has no such object."""
    b = F.col(body) if isinstance(body, str) else body
    # As the only element of an array: text after the object then fails to parse or adds an element.
    parsed = F.from_json(F.concat(F.lit("["), b, F.lit("]")),
                         f"array<struct<`{SERIES_KEY}`: map<string, map<string, string>>>>")
    return F.when(F.json_object_keys(b).isNotNull() & (F.size(parsed) == 1), parsed[0][SERIES_KEY])


def daily_series_json(payloads: DataFrame) -> DataFrame:
    """One text row per date of each payload's daily series; unusable bodies give no rows."""
    exploded = payloads.select("payload_id", "symbol",
                               F.explode(series_map("body")).alias("date_text", "f"))
    return exploded.select("payload_id", "symbol", "date_text",
                           *[F.col("f")[k].alias(f"{c}_text") for k, c in FIELDS])


def typed_quote_fields(rows: DataFrame, *carried: str) -> DataFrame:
    """Text fields to a date, double prices and a whole volume, with ``parse_ok``; ``carried`` columns come along."""
    typed = rows.select(
        "payload_id", "date_text", "symbol", iso_date("date_text").alias("date"),
        *[parse_double(f"{c}_text").alias(c) for _, c in FIELDS[:4]],
        parse_whole("volume_text").alias("volume"), *carried)
    ok = F.lit(True)
    for c in ("date", "open", "high", "low", "close", "volume"):
        ok = ok & F.col(c).isNotNull()
    return typed.withColumn("parse_ok", ok)


def typed_quote_bars(payloads: DataFrame) -> DataFrame:
    return typed_quote_fields(daily_series_json(payloads))


def payload_errors(payloads: DataFrame) -> DataFrame:
    """Payloads with no usable daily series, with a reason and the API's message."""
    body = F.col("body")
    series = series_map(body)
    is_object = F.json_object_keys(body).isNotNull()
    reason = (F.when(body.isNull() | (F.regexp_replace(body, r"(?U)\s", "") == ""), "empty")
              .when(~is_object, "unparseable")
              .when(F.coalesce(F.size(series), F.lit(0)) <= 0, "no_series"))
    message = F.when(is_object, F.coalesce(*[F.get_json_object(body, f"$['{k}']")
                                             for k in MESSAGE_KEYS]))
    return (payloads.select("payload_id", "symbol", "http_status", reason.alias("reason"),
                            message.alias("message"))
            .filter(F.col("reason").isNotNull()))


def newest_usable_series(payloads: DataFrame) -> DataFrame:
    """Per symbol, the parsed series of its newest payload that has one
    (latest ``requested_at``, then larger ``payload_id``)."""
    parsed = (payloads.select("symbol", "requested_at", "payload_id", series_map("body").alias("series"))
              .filter(F.size("series") > 0))
    return latest_per_key(parsed, keys=("symbol",), order=("requested_at", "payload_id"),
                          ties_are_copies=True)


def refresh_rows(latest: DataFrame, keep: int = KEEP_DATES) -> DataFrame:
    """Typed rows of the newest usable series per symbol: its ``keep`` latest dates,
    with every row of a symbol flagged when any kept row failed to parse."""
    exploded = latest.select("payload_id", "symbol",
                             F.explode("series").alias("date_text", "f"))
    rows = typed_quote_fields(exploded.select(
        "payload_id", "symbol", "date_text", *[F.col("f")[k].alias(f"{c}_text") for k, c in FIELDS]))
    w = Window.partitionBy("symbol").orderBy(F.col("date_text").desc())
    kept = rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= keep)
    return kept.withColumn("symbol_ok", F.min(F.col("parse_ok").cast("int"))
                           .over(Window.partitionBy("symbol")) == 1)


def quote_refresh(payloads: DataFrame, keep: int = KEEP_DATES) -> tuple[DataFrame, DataFrame]:
    """The refreshed market table and the symbols refused for unreadable values."""
    rows = refresh_rows(newest_usable_series(payloads), keep)
    table = rows.filter("symbol_ok").select(*MARKET_COLUMNS)
    refused = (rows.filter(~F.col("symbol_ok")).groupBy("symbol", "payload_id")
               .agg(F.count_if(~F.col("parse_ok")).alias("bad_rows")))
    return table, refused


def table_preview(table: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest (symbol, date), each with the table's row count."""
    total = table.agg(F.count(F.lit(1))).scalar()
    return table.orderBy("symbol", "date").limit(n).withColumn("total_rows", total)


def fill_bars(payloads: DataFrame) -> DataFrame:
    """The newest bar per symbol and date that the raw price table can hold, from all payloads, old ones too.

    A date whose newest bar can't be used falls back to the next newest usable one.  Columns are those of clean
    bars; the quote feed has no adjusted close.
    """
    rows = payloads.select("payload_id", "symbol", "requested_at", F.explode(series_map("body")).alias("date_text", "f"))
    bars = typed_quote_fields(rows.select("payload_id", "symbol", "requested_at", "date_text",
                                          *[F.col("f")[k].alias(f"{c}_text") for k, c in FIELDS]), "requested_at")
    usable = storable_bars(bars.filter(F.col("parse_ok") & bar_sanity()).withColumn("adj_close", F.lit(None).cast("double")))
    return latest_per_key(usable.drop("date_text", "parse_ok"), order=("requested_at", "payload_id"), ties_are_copies=True)


def fill_gaps(stored: DataFrame, fills: DataFrame) -> DataFrame:
    """``stored`` price rows, unchanged, and the ``fills`` for symbols and dates that it lacks, marked as from the quote feed."""
    missing = typed_measures(fills).join(stored.select("symbol", "date"), ["symbol", "date"], "left_anti")
    return stored.select(*REPAIRED_COLUMNS).unionByName(
        missing.withColumn("source", F.lit("quotes")).select(*REPAIRED_COLUMNS))
