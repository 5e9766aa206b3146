"""Price indicators over each symbol's stored bars, ordered by date.

Every window shares ``partitionBy(symbol).orderBy(date)``, so the whole model
needs one shuffle on symbol and one sort; Spark stacks the window operators on
that single exchange.  A symbol's partition holds one row per trading date, so
its size is bounded by the calendar, not by how often the vendor delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Frame lengths in rows (not days): short and long moving averages, RSI look-back.
SHORT_MA_ROWS = 7
LONG_MA_ROWS = 30
RSI_ROWS = 14
# RSI reference lines.
OVERSOLD_BELOW = 30
OVERBOUGHT_ABOVE = 70

STG_COLUMNS = ("symbol", "date", "open", "high", "low", "close", "volume")
METRIC_COLUMNS = ("symbol", "date", "close", "moving_avg_7d", "moving_avg_30d", "pct_change",
                  "rsi_14")


def series_window(symbol: str = "symbol", date: str = "date"):
    return Window.partitionBy(symbol).orderBy(date)


def trailing(rows: int, symbol: str = "symbol", date: str = "date"):
    """The row and up to ``rows - 1`` rows before it."""
    return series_window(symbol, date).rowsBetween(-(rows - 1), Window.currentRow)


def stg_stock_data(raw: DataFrame) -> DataFrame:
    """Staging model: stored bars with a close, seven columns."""
    return raw.filter(F.col("close").isNotNull()).select(*STG_COLUMNS)


def with_price_change(df: DataFrame) -> DataFrame:
    """Close minus the previous row's close (exact decimal); NULL on a symbol's first row."""
    w = series_window()
    return (df.withColumn("prev_close", F.lag("close").over(w))
            .withColumn("price_change", F.col("close") - F.col("prev_close")))


def gain_of(change: Column) -> Column:
    zero = F.lit(0).cast("decimal(19,6)")
    return F.when(change > 0, change).otherwise(zero)


def loss_of(change: Column) -> Column:
    zero = F.lit(0).cast("decimal(19,6)")
    return F.when(change < 0, -change).otherwise(zero)


def with_gain_loss(df: DataFrame) -> DataFrame:
    """Non-negative gain and loss of each change; a NULL change gives 0 for both."""
    pc = F.col("price_change")
    return df.withColumns({"gain": gain_of(pc).cast("decimal(19,6)"),
                           "loss": loss_of(pc).cast("decimal(19,6)")})


def with_gain_loss_sums(df: DataFrame, rows: int = RSI_ROWS) -> DataFrame:
    """Exact trailing sums and row counts of gain and loss."""
    w = trailing(rows)
    return df.withColumns({"sum_gain": F.sum("gain").over(w),
                           "sum_loss": F.sum("loss").over(w),
                           "n_rsi": F.count(F.lit(1)).over(w)})


def rsi_value() -> Column:
    """RSI as a double: 100 when the loss sum L is 0, else ``100 G / (G + L)``.

    ``100 - 100 / (1 + avg_gain / avg_loss)`` equals ``100 G / (G + L)`` because
    the row counts of the two means cancel; working from the exact decimal sums
    avoids chained divisions.
    """
    g, lo = F.col("sum_gain"), F.col("sum_loss")
    return F.when(lo == 0, F.lit(100.0)).otherwise(
        F.lit(100.0) * g.cast("double") / (g + lo).cast("double"))


def rsi_band() -> Column:
    """'oversold' below 30, 'overbought' above 70, else 'neutral', decided exactly.

    ``100 G / (G + L) < 30`` is ``7 G < 3 L`` and ``> 70`` is ``3 G > 7 L``: decimal
    products of the exact sums, so no rounding can move a value across a line.
    """
    g, lo = F.col("sum_gain"), F.col("sum_loss")
    return (F.when(lo == 0, "overbought")
            .when(g * (100 - OVERSOLD_BELOW) < lo * OVERSOLD_BELOW, "oversold")
            .when(g * (100 - OVERBOUGHT_ABOVE) > lo * OVERBOUGHT_ABOVE, "overbought")
            .otherwise("neutral"))


def moving_average(rows: int) -> Column:
    """Mean close over the trailing ``rows`` rows, exact in decimal, rounded half up to cents."""
    return F.round(F.avg("close").over(trailing(rows)), 2).cast("decimal(18,2)")


def pct_change_of(change: Column, prev_close: Column) -> Column:
    """Change as a fraction of the previous close; NULL on a first row or a zero close."""
    return F.when(prev_close != 0, change.cast("double") / prev_close.cast("double"))


def price_change(stg: DataFrame) -> DataFrame:
    return with_price_change(stg).select("symbol", "date", "close", "price_change")


def gain_loss(stg: DataFrame) -> DataFrame:
    return with_gain_loss(with_price_change(stg)).select("symbol", "date", "price_change",
                                                         "gain", "loss")


def avg_gain_loss_14(stg: DataFrame, rows: int = RSI_ROWS) -> DataFrame:
    df = with_gain_loss_sums(with_gain_loss(with_price_change(stg)), rows)
    n = F.col("n_rsi").cast("double")
    return df.select("symbol", "date",
                     (F.col("sum_gain").cast("double") / n).alias("avg_gain_14"),
                     (F.col("sum_loss").cast("double") / n).alias("avg_loss_14"))


def moving_averages(stg: DataFrame) -> DataFrame:
    return stg.select("symbol", "date", moving_average(SHORT_MA_ROWS).alias("moving_avg_7d"),
                      moving_average(LONG_MA_ROWS).alias("moving_avg_30d"))


def pct_change(stg: DataFrame) -> DataFrame:
    df = with_price_change(stg)
    return df.select("symbol", "date",
                     pct_change_of(F.col("price_change"), F.col("prev_close")).alias("pct_change"))


def rsi_14(stg: DataFrame, rows: int = RSI_ROWS) -> DataFrame:
    df = with_gain_loss_sums(with_gain_loss(with_price_change(stg)), rows)
    return df.select("symbol", "date", rsi_value().alias("rsi_14"))


def fct_stock_metrics(stg: DataFrame, ordered: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """The flagship indicator model: close, 7- and 30-row moving averages, return and RSI.

    Early rows average over shorter frames (no warm-up NULLs, no gap filling).
    ``ordered`` adds a sort by symbol and date, which costs a second shuffle, so
    it is off unless a caller needs ordered output.  ``extra`` columns of ``stg`` are passed on.
    """
    df = with_gain_loss_sums(with_gain_loss(with_price_change(stg)))
    out = df.select("symbol", "date", "close",
                    moving_average(SHORT_MA_ROWS).alias("moving_avg_7d"),
                    moving_average(LONG_MA_ROWS).alias("moving_avg_30d"),
                    pct_change_of(F.col("price_change"), F.col("prev_close")).alias("pct_change"),
                    rsi_value().alias("rsi_14"), *extra)
    return out.orderBy("symbol", "date") if ordered else out


def metrics_around_changes(stg: DataFrame) -> DataFrame:
    """The metric rows that changed bars can have moved, equal to those of a full run.

    ``stg`` has a boolean column ``moved``: the bar is new or has another close.  A bar moves the rows whose
    trailing frame holds it, so the model runs on the rows near a moved bar only.  All windows share one
    shuffle on symbol.
    """
    reach = LONG_MA_ROWS - 1
    before = series_window().rowsBetween(-reach, Window.currentRow)
    around = series_window().rowsBetween(-reach, reach)
    near = stg.withColumns({"affected": F.max("moved").over(before), "near": F.max("moved").over(around)}).filter("near")
    return fct_stock_metrics(near, extra=("affected",)).filter("affected").drop("affected")


def rsi_bands(stg: DataFrame) -> DataFrame:
    """Each day's RSI labelled 'oversold' (< 30), 'overbought' (> 70) or 'neutral'.

    The test runs on the exact decimal sums, so 30 and 70 stay neutral.
    """
    df = with_gain_loss_sums(with_gain_loss(with_price_change(stg)))
    return df.select("symbol", "date", rsi_value().alias("rsi_14"), rsi_band().alias("band"))


def monthly_volume(stg: DataFrame) -> DataFrame:
    """Volume per symbol and calendar month with the month's row count (one partial+final aggregate)."""
    return (stg.groupBy("symbol", F.trunc("date", "month").alias("month"))
            .agg(F.sum("volume").cast("decimal(38,0)").alias("volume"),
                 F.count(F.lit(1)).alias("trading_days")))


def equal_weight_index(metrics: DataFrame, group: str = "watchlist_id", start: float = 100.0) -> DataFrame:
    """The value of ``start`` spread evenly over each group's symbols every day, and its fall from the last peak.

    ``metrics`` has the group, date and pct_change, one row per symbol.  A day without a return leaves the index as it is;
    at 0 it stays there.  The running product is a sum of logarithms, over one row per date.
    """
    days = metrics.groupBy(group, "date").agg(F.count("pct_change").alias("members"),
                                              F.coalesce(F.avg("pct_change"), F.lit(0.0)).alias("index_return"))
    so_far = Window.partitionBy(group).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    factor = 1 + F.col("index_return")
    alive = F.min(F.abs(factor)).over(so_far) > 0
    sign = 1 - 2 * (F.count_if(factor < 0).over(so_far) % 2)
    # ln of 0 is NULL, which the sum leaves out.
    level = F.when(alive, F.lit(start) * sign * F.exp(F.coalesce(F.sum(F.log(F.abs(factor))).over(so_far), F.lit(0.0))))
    days = days.withColumn("index_level", F.coalesce(level, F.lit(0.0)))
    peak = F.greatest(F.max("index_level").over(so_far), F.lit(start))
    return days.withColumn("drawdown", F.col("index_level") / peak - 1)
