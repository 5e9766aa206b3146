"""Forecast jobs: refresh the input from ticker histories, fit, forecast, evaluate, combine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import forecast
from ..sources.tables import read_table, table_path
from .store import TableStore, job_root

INPUT_TABLE = "stock_price"
FORECAST_TABLE = "stock_forecast"
FINAL_TABLE = "stock_final"
METRICS_TABLE = "forecast_metrics"


def histories(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ticker_histories")


def history_flatten(spark: SparkSession, root: str) -> DataFrame:
    return forecast.history_flatten(histories(spark, root))


def refreshed_prices(spark: SparkSession, root: str) -> DataFrame:
    return forecast.refreshed_prices(histories(spark, root))


def forecast_fit_status(spark: SparkSession, root: str) -> DataFrame:
    return forecast.fit_status(refreshed_prices(spark, root))


def forecast_fit(spark: SparkSession, root: str) -> DataFrame:
    return forecast.drift_fit(refreshed_prices(spark, root))


def drift_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.drift_forecast(forecast.drift_fit(refreshed_prices(spark, root)))


def forecast_metrics(spark: SparkSession, root: str) -> DataFrame:
    return forecast.drift_metrics(refreshed_prices(spark, root))


def actuals_with_forecast(spark: SparkSession, root: str) -> DataFrame:
    """History stacked with drift forecasts, written as the final table and read back."""
    store = TableStore(spark, job_root(spark, "forecast", table_path(root, "ticker_histories")))
    prices = refreshed_prices(spark, root)
    union = forecast.actuals_with_forecast(prices, forecast.drift_forecast(forecast.drift_fit(prices)))
    store.write_version(FINAL_TABLE, union)
    return store.read(FINAL_TABLE)


def full_refresh(store: TableStore, name: str, rows: DataFrame) -> DataFrame:
    """Replace a table as a whole with ``rows``; an empty result is refused.

    The rows are written as a candidate and counted from the written files; only
    a non-empty candidate is published, so a failed or empty refresh leaves the
    old table live.
    """
    candidate = store.write_candidate(name, rows)
    written = store.spark.read.parquet(candidate)
    if written.isEmpty():
        raise ValueError(f"refusing to replace {name} with an empty result")
    store.publish_candidate(name, candidate)
    return store.read(name)


def full_refresh_stock_price(spark: SparkSession, root: str) -> DataFrame:
    """Replace the forecast input table with the newest histories' bars and read it back."""
    store = TableStore(spark, job_root(spark, "forecast", table_path(root, "ticker_histories")))
    return full_refresh(store, INPUT_TABLE, refreshed_prices(spark, root))


def forecast_predict(spark: SparkSession, root: str) -> DataFrame:
    """Fit per symbol, forecast seven weekdays with 95 % bounds, save the forecast table."""
    store = TableStore(spark, job_root(spark, "forecast", table_path(root, "ticker_histories")))
    prices = refreshed_prices(spark, root)
    predictions = forecast.drift_forecast(forecast.drift_fit(prices))
    store.write_version(FORECAST_TABLE, predictions)
    return store.read(FORECAST_TABLE)


def forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole forecast flow with its tables.

    Refresh the input (empty refused), publish the training view, fit, keep the
    evaluation metrics, write the forecast table, then write and return the
    union of actuals and forecasts.
    """
    store = TableStore(spark, job_root(spark, "forecast", table_path(root, "ticker_histories")))
    prices = full_refresh(store, INPUT_TABLE, refreshed_prices(spark, root))
    prices.select("date", "close", "symbol").createOrReplaceTempView("stock_price_view")
    training = spark.table("stock_price_view")
    store.write_version(METRICS_TABLE, forecast.drift_metrics(training, keep_values=True))
    predictions = forecast.drift_forecast(forecast.drift_fit(training))
    store.write_version(FORECAST_TABLE, predictions)
    final = forecast.actuals_with_forecast(prices, store.read(FORECAST_TABLE)).withColumn(
        "symbol", F.translate("symbol", '"', ""))
    store.write_version(FINAL_TABLE, final)
    return store.read(FINAL_TABLE)


def forecast_job_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Run the forecast job and return the evaluation it wrote, with the held-out values."""
    forecast_job(spark, root)
    store = TableStore(spark, job_root(spark, "forecast", table_path(root, "ticker_histories")))
    return store.read(METRICS_TABLE).select(
        "symbol", "n_test", "actuals", "forecasts", "lower_bounds", "upper_bounds",
        "mae", "mse", "mape", "smape", "coverage")


def fitted_in_pandas(spark: SparkSession, root: str, model) -> DataFrame:
    """Forecast with a caller's per-symbol model instead of the drift model."""
    return forecast.fit_predict_in_pandas(refreshed_prices(spark, root), model)
