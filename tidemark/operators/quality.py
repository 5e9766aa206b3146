"""Data-quality checks.  Each returns a small DataFrame of counts; no data rows
reach the driver, and every check is one partial + final aggregate."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .cleaning import PRICE_LIMIT

NOT_NULL_COLUMNS = ("symbol", "date")
UNIQUE_TEST = "unique_symbol_date"


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def unique_combination(df: DataFrame, keys=("symbol", "date")) -> DataFrame:
    """Key combinations that occur more than once, with their row count.  NULLs group together."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))
            .filter(F.col("cnt") > 1))


def null_failures(df: DataFrame, table_name: str, columns=NOT_NULL_COLUMNS) -> DataFrame:
    """One row per column: how many rows hold NULL there (one aggregate for all columns)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {stacked}) as (column_name, failures)") \
        .select(F.lit(table_name).alias("table_name"), "column_name", "failures")


def not_null_check(tables: dict[str, DataFrame], columns=NOT_NULL_COLUMNS) -> DataFrame:
    """NULL-key tests over several tables: one row per table and column."""
    frames = [null_failures(df, name, columns) for name, df in tables.items()]
    return _union_all(frames).withColumn("passed", F.col("failures") == 0)


def data_test_report(raw: DataFrame, stg: DataFrame, fct: DataFrame,
                     keys=("symbol", "date")) -> DataFrame:
    """All eight tests of the price models, with a gate flag shared by every row."""
    nn = not_null_check({"raw": raw, "stg_stock_data": stg, "fct_stock_metrics": fct})
    nn = nn.select("table_name", F.lit("not_null").alias("test"),
                   F.col("column_name").alias("columns"), "failures")
    uniq = [unique_combination(df, keys).agg(F.count(F.lit(1)).alias("failures"))
            .select(F.lit(name).alias("table_name"), F.lit(UNIQUE_TEST).alias("test"),
                    F.lit(",".join(keys)).alias("columns"), "failures")
            for name, df in (("stg_stock_data", stg), ("fct_stock_metrics", fct))]
    report = _union_all([nn, *uniq]).withColumn("passed", F.col("failures") == 0)
    gate = report.agg(F.bool_and("passed")).scalar()
    return report.withColumn("all_passed", gate)


def most_repeated_key(df: DataFrame, key: str) -> DataFrame:
    """The most frequent key value with its count; ties go to the smallest value,
    NULL first.  One row always: an empty input gives NULL, 0 and a pass."""
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("cnt"))
    best = counted.agg(F.min(F.struct((-F.col("cnt")).alias("neg"),
                                      F.col(key).isNotNull().alias("present"),
                                      F.col(key).alias("k"))).alias("b"))
    cnt = F.coalesce(-F.col("b.neg"), F.lit(0)).cast("bigint")
    return best.select(F.col("b.k").alias(key), cnt.alias("cnt"), (cnt <= 1).alias("passed"))


def duplicate_key_count(df: DataFrame, key: str) -> DataFrame:
    """How many key values (NULLs as one) occur in more than one row, and the rows they
    cover.  One row always."""
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("cnt"))
    dup = F.col("cnt") > 1
    agg = counted.agg(F.count_if(dup).alias("duplicate_keys"),
                      F.coalesce(F.sum(F.when(dup, F.col("cnt"))), F.lit(0)).cast("bigint")
                      .alias("duplicated_rows"))
    return agg.withColumn("passed", F.col("duplicate_keys") == 0)


def rule_counts(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Count the rows breaking each rule in one pass; one output row per rule."""
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name)
                      for name, cond in rules.items()])
    stacked = ", ".join(f"'{name}', `{name}`" for name in rules)
    return counts.selectExpr(f"stack({len(rules)}, {stacked}) as (rule, rows_affected)")


def conform_session_channel(df: DataFrame) -> DataFrame:
    """Rows breaking the typed session-channel contract, per rule (lengths in characters)."""
    rules = {
        "user_id_not_null": F.col("user_id").isNull(),
        "session_id_not_null": F.col("session_id").isNull(),
        "session_id_max_32": F.char_length("session_id") > 32,
        "channel_max_32": F.char_length("channel") > 32,
    }
    return (rule_counts(df, rules).withColumnRenamed("rows_affected", "violations")
            .withColumn("passed", F.col("violations") == 0))


def conform_bars_contract(clean: DataFrame) -> DataFrame:
    """Clean bars against the raw price table's contract: rows each rule rejects or rounds.

    A price needs rounding when its 6-place rounding reads back as another
    double, i.e. its shortest decimal text has more than 6 fraction digits.
    """
    prices = ("open", "high", "low", "close", "adj_close")
    too_big = reduce(lambda a, b: a | b,
                     [F.coalesce(F.abs(F.col(c)) >= PRICE_LIMIT, F.lit(False)) for c in prices])
    fine = reduce(lambda a, b: a | b,
                  [F.coalesce(F.round(F.col(c), 6) != F.col(c), F.lit(False)) for c in prices])
    rules = {
        "symbol_not_null": F.col("symbol").isNull(),
        "symbol_max_16": F.char_length("symbol") > 16,
        "date_not_null": F.col("date").isNull(),
        "price_range": too_big,
        "price_precision": fine,
        "volume_integral": F.col("volume") != F.round("volume", 0),
    }
    action = F.when(F.col("rule").isin("price_precision", "volume_integral"), "round") \
        .otherwise("reject")
    return rule_counts(clean, rules).select("rule", action.alias("action"), "rows_affected")


def missing_ranges(bars: DataFrame) -> DataFrame:
    """Unbroken runs of trading days on which a symbol has no bar, between its first and last.

    A trading day is a date with a bar of any symbol.  ``bars`` has one row per symbol and
    date.  The trading days are numbered in one task, which sees one row per calendar date.
    """
    calendar = Window.orderBy("date")
    days = bars.select("date").distinct().select(
        "date", F.row_number().over(calendar).alias("day"),
        F.lag("date").over(calendar).alias("day_before"), F.lead("date").over(calendar).alias("day_after"))
    series = Window.partitionBy("symbol").orderBy("date")
    gaps = bars.select("symbol", "date").join(days, "date").select(
        "symbol", F.col("day_after").alias("first_date"),
        F.lead("day_before").over(series).alias("last_date"),
        (F.lead("day").over(series) - F.col("day") - 1).cast("bigint").alias("missing_days"))
    return gaps.filter(F.col("missing_days") > 0)


def feed_differences(vendor: DataFrame, market: DataFrame) -> DataFrame:
    """Bars of two price tables side by side, for the symbols and date spans of ``market``."""
    spans = market.groupBy("symbol").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    ours = vendor.join(spans, "symbol").filter(F.col("date").between(F.col("first"), F.col("last"))).select(
        "symbol", "date", F.col("close").alias("vendor_close"), F.col("volume").alias("vendor_volume"))
    theirs = market.select("symbol", "date", F.col("close").cast("decimal(38,6)").alias("quote_close"),
                           F.col("volume").cast("decimal(38,0)").alias("quote_volume"))
    return ours.join(theirs, ["symbol", "date"], "full_outer").select(
        "symbol", "date", "vendor_close", "quote_close",
        (F.col("vendor_close") - F.col("quote_close")).cast("decimal(38,6)").alias("close_diff"),
        "vendor_volume", "quote_volume",
        (F.col("vendor_volume") - F.col("quote_volume")).cast("decimal(38,0)").alias("volume_diff"))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table, one row per table."""
    return _union_all([df.agg(F.count(F.lit(1)).alias("row_count"))
                       .select(F.lit(name).alias("table_name"), "row_count")
                       for name, df in tables.items()])
