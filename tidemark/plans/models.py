"""The price models as catalog views over the raw price table.

The table is a catalog table of appended bars.  The views are SQL over it, so every later insert
shows in them without publishing them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.indicators import LONG_MA_ROWS, RSI_ROWS, SHORT_MA_ROWS
from ..operators.upsert import DELIVERY_ORDER, KEY
from .store import ChangeTable

BARS = "raw_price_changes"
STAGING = "stg_stock_data"
METRICS = "fct_stock_metrics"

_STAGING_SQL = """
SELECT symbol, date, bar.open, bar.high, bar.low, bar.close, bar.volume
FROM (SELECT symbol, date,
             max_by(struct(open, high, low, close, volume), struct({order})) AS bar
      FROM {database}.{bars} GROUP BY symbol, date)
WHERE bar.close IS NOT NULL
"""

_METRICS_SQL = """
WITH changes AS (
    SELECT symbol, date, close, lag(close) OVER series AS before
    FROM {database}.{staging} WINDOW series AS (PARTITION BY symbol ORDER BY date)),
moves AS (
    SELECT *, greatest(coalesce(close - before, 0), 0) AS gain, greatest(coalesce(before - close, 0), 0) AS loss
    FROM changes),
sums AS (
    SELECT *, sum(gain) OVER recent AS gains, sum(loss) OVER recent AS losses,
           avg(close) OVER short AS short_mean, avg(close) OVER long AS long_mean
    FROM moves
    WINDOW recent AS (PARTITION BY symbol ORDER BY date ROWS {rsi} PRECEDING),
           short AS (PARTITION BY symbol ORDER BY date ROWS {short} PRECEDING),
           long AS (PARTITION BY symbol ORDER BY date ROWS {long} PRECEDING))
SELECT symbol, date, close,
       CAST(round(short_mean, 2) AS decimal(18,2)) AS moving_avg_7d,
       CAST(round(long_mean, 2) AS decimal(18,2)) AS moving_avg_30d,
       CASE WHEN before != 0 THEN CAST(close - before AS double) / CAST(before AS double) END AS pct_change,
       CASE WHEN losses = 0 THEN 100D
            ELSE 100D * CAST(gains AS double) / CAST(gains + losses AS double) END AS rsi_14
FROM sums
"""


def publish_models(table: ChangeTable, database: str) -> None:
    """Name the raw price table and both models in the catalog, once for all later inserts."""
    spark = table.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{BARS} ({table.schema}) USING parquet LOCATION '{table.path}'")
    names = {"database": database, "bars": BARS, "staging": STAGING, "order": ", ".join(DELIVERY_ORDER),
             "rsi": RSI_ROWS - 1, "short": SHORT_MA_ROWS - 1, "long": LONG_MA_ROWS - 1}
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{STAGING} AS {_STAGING_SQL.format(**names)}")
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{METRICS} AS {_METRICS_SQL.format(**names)}")


def insert_bars(rows: DataFrame, database: str) -> None:
    """Add bars to the published table; its views show them at once."""
    name = f"{database}.{BARS}"
    rows.select(*rows.sparkSession.table(name).columns).write.insertInto(name)


def read_model(spark: SparkSession, database: str, name: str) -> DataFrame:
    return spark.table(f"{database}.{name}")


def raw_price_changes(spark: SparkSession, root: str) -> ChangeTable:
    """The raw price table under ``root``: appended bars, the newest delivery per symbol and date is live."""
    schema = ("symbol string, date date, open decimal(18,6), high decimal(18,6), low decimal(18,6), close decimal(18,6), "
              "volume decimal(38,0), adj_close decimal(18,6), source string, load_ts timestamp_ntz, "
              "fetched_at timestamp_ntz, run_id bigint, bar_date string")
    return ChangeTable(spark, f"{root}/raw_prices", schema, KEY, DELIVERY_ORDER).create()
