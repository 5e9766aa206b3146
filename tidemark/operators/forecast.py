"""Per-symbol forecasting: the input refresh, a random walk with drift, evaluation.

The stand-in model is the random walk with drift (Hyndman and Athanasopoulos,
*Forecasting: Principles and Practice*, ch. 5): with closes ``y1..yT``,
``drift = (yT - y1) / (T - 1)`` and ``sigma`` the sample deviation of the
first differences.  Its fit is a few aggregates per symbol, so it runs as one
window plus one hash aggregate, with no Python.  Any other model can be run
per symbol through ``fit_predict_in_pandas``.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import next_weekdays, trading_date
from .upsert import latest_per_key

HORIZON = 7
LEVEL = 0.95
MIN_POINTS = 3
HOLDOUT = 7
MIN_EVAL_POINTS = 10
FORECAST_COLUMNS = ("series", "ts", "forecast", "lower_bound", "upper_bound")
BAR_FIELDS = ("open", "high", "low", "close", "volume", "dividends", "stock_splits")


def z_value(level: float = LEVEL) -> float:
    """Two-sided normal quantile for a central interval (1.959963984540054 at 95 %)."""
    return NormalDist().inv_cdf(0.5 + level / 2)


def history_flatten(histories: DataFrame) -> DataFrame:
    """One row per history and bar, position 1-based, the trading date from ``ts``."""
    exploded = histories.select("history_id", "symbol", "requested_at",
                                F.posexplode("bars").alias("pos", "bar"))
    return exploded.select("history_id", (F.col("pos") + 1).cast("int").alias("position"),
                           "symbol", "requested_at", trading_date("bar.ts").alias("date"),
                           *[F.col("bar")[c].alias(c) for c in BAR_FIELDS])


def newest_histories(histories: DataFrame) -> DataFrame:
    """Each symbol's newest history (latest request, then larger id).

    The winner is found over the three small columns first, then joined back,
    so the bar arrays are read but never shuffled through the aggregate.
    """
    winners = latest_per_key(histories.select("symbol", "requested_at", "history_id"),
                             keys=("symbol",), order=("requested_at", "history_id"),
                             ties_are_copies=True)
    return histories.join(winners.select("history_id"), "history_id", "left_semi")


def refreshed_prices(histories: DataFrame) -> DataFrame:
    """The forecast input: bars of each symbol's newest history, one row per date
    (a date repeated inside a history keeps its later element)."""
    flat = history_flatten(newest_histories(histories))
    best = flat.groupBy("symbol", "date").agg(
        F.max_by(F.struct("open", "high", "low", "close", "volume"), F.col("position")).alias("b"))
    return best.select("symbol", "date", "b.open", "b.high", "b.low", "b.close", "b.volume")


def fit_status(prices: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """Per symbol: non-NULL closes, and whether a model is fitted or why it was skipped."""
    counted = prices.groupBy("symbol").agg(F.count("close").alias("n_points"))
    fitted = F.col("n_points") >= min_points
    return counted.select("symbol", "n_points",
                          F.when(fitted, "fitted").otherwise("skipped").alias("status"),
                          F.when(~fitted, "too_few_points").alias("reason"))


def _diffs(train: DataFrame) -> DataFrame:
    w = Window.partitionBy("symbol").orderBy("date")
    return train.withColumn("diff", F.col("close") - F.lag("close").over(w))


def drift_fit(prices: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """One parameter row per symbol with at least ``min_points`` non-NULL closes."""
    train = prices.filter(F.col("close").isNotNull()).select("symbol", "date", "close")
    fit = _diffs(train).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.max("date").alias("last_date"),
        F.max_by("close", "date").alias("last_close"),
        F.min_by("close", "date").alias("first_close"),
        F.stddev_samp("diff").alias("sigma"))
    return (fit.filter(F.col("n_points") >= min_points)
            .select("symbol", "n_points", "last_date", "last_close",
                    ((F.col("last_close") - F.col("first_close")) / (F.col("n_points") - 1))
                    .alias("drift"), "sigma"))


def _interval(h: Column, level: float) -> tuple[Column, Column, Column]:
    forecast = F.col("last_close") + h * F.col("drift")
    half = F.lit(z_value(level)) * F.col("sigma") * F.sqrt(
        h * (F.lit(1.0) + h / (F.col("n_points") - 1)))
    return forecast, forecast - half, forecast + half


def drift_forecast(fit: DataFrame, horizon: int = HORIZON, level: float = LEVEL) -> DataFrame:
    """``horizon`` weekday forecasts per fitted symbol with a central ``level`` interval."""
    steps = fit.select("*", F.posexplode(next_weekdays("last_date", horizon)).alias("pos", "ts"))
    h = (F.col("pos") + 1).cast("double")
    forecast, lower, upper = _interval(h, level)
    return steps.select(F.translate("symbol", '"', "").alias("series"), "ts", forecast.alias("forecast"),
                        lower.alias("lower_bound"), upper.alias("upper_bound"))


def fit_predict_in_pandas(prices: DataFrame, model, horizon: int = HORIZON,
                          min_points: int = MIN_POINTS) -> DataFrame:
    """Run a caller's model per symbol with ``applyInPandas``.

    ``model(dates, closes, horizon)`` gets one symbol's non-NULL closes in date
    order and returns ``(forecast, lower, upper)`` sequences of length
    ``horizon``.  Each group is one symbol's series, whose size is bounded by its
    history window, not by the table.
    """
    import numpy as np
    import pandas as pd

    schema = T.StructType([T.StructField("series", T.StringType()),
                           T.StructField("ts", T.DateType()),
                           T.StructField("forecast", T.DoubleType()),
                           T.StructField("lower_bound", T.DoubleType()),
                           T.StructField("upper_bound", T.DoubleType())])

    def per_symbol(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        if len(pdf) < min_points:
            return pd.DataFrame(columns=[f.name for f in schema.fields])
        fc, lo, hi = model(pdf["date"].to_numpy(), pdf["close"].to_numpy(dtype=float), horizon)
        last = pd.Timestamp(pdf["date"].iloc[-1])
        ts = pd.bdate_range(last + pd.Timedelta(days=1), periods=horizon).date
        return pd.DataFrame({"series": pdf["symbol"].iloc[0], "ts": ts,
                             "forecast": np.asarray(fc, float), "lower_bound": np.asarray(lo, float),
                             "upper_bound": np.asarray(hi, float)})

    train = prices.filter(F.col("close").isNotNull()).select("symbol", "date", "close")
    return train.groupBy("symbol").applyInPandas(per_symbol, schema)


def drift_metrics(prices: DataFrame, holdout: int = HOLDOUT, min_points: int = MIN_EVAL_POINTS,
                  level: float = LEVEL, keep_values: bool = False) -> DataFrame:
    """Hold out each symbol's last ``holdout`` closes, refit the drift model on the
    rest and score the forecasts: MAE, MSE, MAPE, sMAPE and interval coverage.
    With ``keep_values`` the held-out closes, forecasts and bounds come along as lists in step order.

    One window pass numbers the rows from the end; the fit and the scoring are
    aggregates keyed by symbol, so the whole evaluation is two shuffles at most.
    """
    train_all = prices.filter(F.col("close").isNotNull()).select("symbol", "date", "close")
    w_desc = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    w_all = Window.partitionBy("symbol")
    numbered = train_all.withColumns({"from_end": F.row_number().over(w_desc),
                                      "n_all": F.count(F.lit(1)).over(w_all)})
    eligible = numbered.filter(F.col("n_all") >= min_points)
    fit = drift_fit(eligible.filter(F.col("from_end") > holdout).drop("from_end", "n_all"),
                    min_points=2)
    test = eligible.filter(F.col("from_end") <= holdout).select(
        "symbol", (F.lit(holdout + 1) - F.col("from_end")).alias("h"), F.col("close").alias("actual"))
    scored = test.join(fit, "symbol")
    forecast, lower, upper = _interval(F.col("h").cast("double"), level)
    e = F.col("actual") - forecast
    denom = F.abs(F.col("actual")) + F.abs(forecast)
    steps = F.sort_array(F.collect_list(F.struct(
        "h", F.col("actual").alias("actuals"), forecast.alias("forecasts"), lower.alias("lower_bounds"),
        upper.alias("upper_bounds"))))
    values = ("actuals", "forecasts", "lower_bounds", "upper_bounds") if keep_values else ()
    return scored.groupBy("symbol").agg(
        *(steps[name].alias(name) for name in values),
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.avg(F.when(F.col("actual") != 0, F.abs(e) / F.abs(F.col("actual")))).alias("mape"),
        F.avg(F.when(denom != 0, 2 * F.abs(e) / denom)).alias("smape"),
        F.avg(F.when((F.col("actual") >= lower) & (F.col("actual") <= upper), 1.0)
              .otherwise(0.0)).alias("coverage"))


def drift_backtest(prices: DataFrame, horizon: int = HORIZON, level: float = LEVEL) -> DataFrame:
    """Replay the drift forecast from every past row: accuracy per symbol and number of rows ahead.

    ``prices`` has symbol, date and close, one row per symbol and date.  A row with two earlier ones is an
    origin; its model sees the closes up to it only.  One window per symbol yields each fit from running
    aggregates, so no origin is fitted anew.  Returns symbol, step, n_forecasts, mae, naive_mae (error of the
    last price as the forecast) and coverage of the ``level`` interval.
    """
    series = Window.partitionBy("symbol").orderBy("date")
    so_far = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closes = prices.filter("close is not null").select("symbol", "date", F.col("close").cast("double").alias("last_close"))
    closes = closes.withColumn("change", F.col("last_close") - F.lag("last_close").over(series))
    fits = closes.select(
        "symbol", "last_close", F.row_number().over(series).alias("n_points"),
        F.first("last_close").over(so_far).alias("first_close"), F.stddev_samp("change").over(so_far).alias("sigma"),
        F.array(*(F.lead("last_close", h).over(series) for h in range(1, horizon + 1))).alias("later"))
    fits = fits.filter("n_points > 2").withColumn("drift", (F.col("last_close") - F.col("first_close")) / (F.col("n_points") - 1))
    pairs = fits.select("*", F.posexplode("later").alias("pos", "actual")).filter("actual is not null")
    forecast, _, upper = _interval((F.col("pos") + 1).cast("double"), level)
    scored = pairs.select("symbol", (F.col("pos") + 1).cast("int").alias("step"), F.abs(F.col("actual") - forecast).alias("error"),
                          F.abs(F.col("actual") - F.col("last_close")).alias("naive_error"), (upper - forecast).alias("half"))
    # A flat series has a half-width of 0: its errors are rounding only.
    inside = (F.col("error") <= F.col("half") + 1e-6).cast("double")
    return scored.groupBy("symbol", "step").agg(
        F.count(F.lit(1)).alias("n_forecasts"), F.avg("error").alias("mae"), F.avg("naive_error").alias("naive_mae"),
        F.avg(inside).alias("coverage"))


def actuals_with_forecast(prices: DataFrame, forecasts: DataFrame) -> DataFrame:
    """History and forecasts stacked (duplicates kept), padded with NULLs."""
    actual = prices.select("symbol", "date", F.col("close").alias("actual"))
    fc = forecasts.select(F.regexp_replace("series", '"', "").alias("symbol"),
                          F.col("ts").alias("date"), "forecast", "lower_bound", "upper_bound")
    return actual.unionByName(fc, allowMissingColumns=True).select(
        "symbol", "date", "actual", "forecast", "lower_bound", "upper_bound")
