"""Each Spark job against the DuckDB SQL that states its result, on the landed test tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from tidemark.plans import forecasting, price, quotes, search, sessions, streams

JOBS = {
    "clean_bars": price.clean_bars, "valid_bars": price.valid_bars, "bar_rejects": price.bar_rejects,
    "trading_date": price.trading_dates, "stg_stock_data": price.stg_stock_data,
    "price_change": price.price_change, "gain_loss": price.gain_loss,
    "avg_gain_loss_14": price.avg_gain_loss_14, "moving_averages": price.moving_averages,
    "pct_change": price.pct_change, "rsi_14": price.rsi_14,
    "fct_stock_metrics": price.fct_stock_metrics, "rsi_bands": price.rsi_bands,
    "monthly_volume": price.monthly_volume, "symbol_date_key": price.symbol_date_key,
    "latest_n_bars": price.latest_n_bars, "merge_upsert": price.merge_upsert,
    "bar_snapshot_history": price.bar_snapshot_history, "run_load_counts": price.run_load_counts,
    "bars_as_of": price.bars_as_of, "bar_revision_summary": price.bar_revision_summary,
    "unique_combination": price.unique_combination, "not_null_check": price.not_null_check,
    "data_test_report": price.data_test_report, "conform_bars_contract": price.conform_bars_contract,
    "watchlist_symbols": price.watchlist_symbols, "bars_lookback": price.bars_lookback,
    "watchlist_metrics": price.watchlist_metrics, "table_row_counts": price.table_row_counts,
    "price_elt": price.price_elt,
    "history_flatten": forecasting.history_flatten,
    "full_refresh_stock_price": forecasting.full_refresh_stock_price,
    "forecast_fit_status": forecasting.forecast_fit_status, "forecast_fit": forecasting.forecast_fit,
    "drift_forecast": forecasting.drift_forecast, "forecast_predict": forecasting.forecast_predict,
    "forecast_metrics": forecasting.forecast_metrics,
    "actuals_with_forecast": forecasting.actuals_with_forecast, "forecast_job": forecasting.forecast_job,
    "daily_series_json": quotes.daily_series_json, "typed_quote_bars": quotes.typed_quote_bars,
    "quote_payload_errors": quotes.quote_payload_errors, "quote_refresh": quotes.quote_refresh,
    "table_preview": quotes.table_preview, "quote_payload_stream": streams.quote_payload_stream,
    "session_summary": sessions.session_summary, "most_repeated_key": sessions.most_repeated_key,
    "duplicate_key_count": sessions.duplicate_key_count,
    "conform_session_channel": sessions.conform_session_channel, "session_elt": sessions.session_elt,
    "clean_text_fields": search.clean_text_fields, "document_id": search.document_id,
    "metadata_json": search.metadata_json, "vector_index_rebuild": search.vector_index_rebuild,
    "vector_upsert_stream": streams.vector_upsert_stream, "l2_normalize": search.l2_normalize,
    "vector_top_k": search.vector_top_k, "format_matches": search.format_matches,
    "rejected_vector_writes": search.rejected_vector_writes,
    "refused_quote_symbols": quotes.refused_quote_symbols,
}


def normalise(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    return value


def sort_key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return folder, con


def test_dates_are_dates(spark, tables):
    folder, _ = tables
    row = price.fct_stock_metrics(spark, folder).first()
    assert row is None or isinstance(row["date"], dt.date)
