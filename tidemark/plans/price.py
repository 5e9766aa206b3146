"""Price ELT jobs over a folder of landed tables.

Each function takes ``(spark, root)`` where ``root`` holds the landed tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import cleaning, history, indicators, quality, upsert
from ..operators.forecast import drift_backtest
from ..operators.ranking import latest_n
from ..operators.watchlists import in_lookback
from ..operators.watchlists import watchlist_symbols as list_symbols
from ..session import run_id
from ..sources.tables import RAW_INPUT_TABLES, read_table, table_path
from . import models
from .models import raw_price_changes
from .store import ChangeTable, TableStore, job_root

# Names of the tables the price jobs maintain.
RAW_TABLE = "raw_prices"
TEST_REPORT = "data_test_report"
SNAPSHOT_TABLE = "stock_prices_snapshot"


def vendor_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vendor_bars")


def clean_bars(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_bars(vendor_bars(spark, root))


def valid_bars(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.valid_bars(vendor_bars(spark, root))


def bar_rejects(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.bar_rejects(vendor_bars(spark, root))


def trading_dates(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.trading_dates(vendor_bars(spark, root))


def raw_price_table(spark: SparkSession, root: str, keep_order: bool = False) -> DataFrame:
    """The raw price table every incremental load converges to: the newest clean
    delivery per (symbol, date), typed to the table contract."""
    # Deliveries that tie on fetch time, run and date text are copies of one row.
    latest = upsert.latest_per_key(cleaning.measurable_bars(clean_with_order(spark, root)), ties_are_copies=True)
    return upsert.raw_price_rows(latest, keep_order=keep_order)


def stg_stock_data(spark: SparkSession, root: str) -> DataFrame:
    return indicators.stg_stock_data(raw_price_table(spark, root))


def price_change(spark: SparkSession, root: str) -> DataFrame:
    return indicators.price_change(stg_stock_data(spark, root))


def gain_loss(spark: SparkSession, root: str) -> DataFrame:
    return indicators.gain_loss(stg_stock_data(spark, root))


def avg_gain_loss_14(spark: SparkSession, root: str) -> DataFrame:
    return indicators.avg_gain_loss_14(stg_stock_data(spark, root))


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    return indicators.moving_averages(stg_stock_data(spark, root))


def pct_change(spark: SparkSession, root: str) -> DataFrame:
    return indicators.pct_change(stg_stock_data(spark, root))


def rsi_14(spark: SparkSession, root: str) -> DataFrame:
    return indicators.rsi_14(stg_stock_data(spark, root))


def fct_stock_metrics(spark: SparkSession, root: str) -> DataFrame:
    return indicators.fct_stock_metrics(stg_stock_data(spark, root))


def rsi_bands(spark: SparkSession, root: str) -> DataFrame:
    return indicators.rsi_bands(stg_stock_data(spark, root))


def monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    return indicators.monthly_volume(stg_stock_data(spark, root))


def symbol_date_key(spark: SparkSession, root: str) -> DataFrame:
    raw = raw_price_table(spark, root)
    key = history.symbol_date_key("symbol", "date")
    return raw.select("symbol", "date", key.alias("symbol_date_key"))


def latest_n_bars(spark: SparkSession, root: str, n: int = 90) -> DataFrame:
    return latest_n(raw_price_table(spark, root), n).select("symbol", "date", "rank", "close",
                                                            "volume")


def merge_upsert_job(spark: SparkSession, root: str,
                     cutoff: str = "2025-07-01 00:00:00") -> dict[str, object]:
    """Upsert the deliveries fetched at or after ``cutoff`` into the table built from
    those fetched before it.

    The target is written as the raw price table; the batch (newest delivery per
    key) is staged as a written candidate before anything else happens, so the
    merge reads both from storage.  An empty batch changes nothing.  Returns the
    merged rows with their origin ('target', 'updated', 'inserted'), the batch
    row count, and the raw table version written.
    """

    store = TableStore(spark, job_root(spark, "merge_upsert", table_path(root, "vendor_bars")))
    target_rows, batch_rows = _target_and_batch(spark, root, cutoff)
    target = spark.read.parquet(store.write_version(RAW_TABLE, target_rows))
    staged = spark.read.parquet(store.write_candidate("staged_bars", batch_rows))
    batch_count = staged.count()
    if batch_count:
        merged = store.write_version(RAW_TABLE, upsert.merge_upsert(target, staged, origin=True))
        table = spark.read.parquet(merged)
    else:
        table = target.withColumn("origin", F.lit("target"))
    columns = ["symbol", "date", "open", "high", "low", "close", "volume", "adj_close", "source",
               "origin"]
    return {"table": table.select(*columns), "batch_rows": batch_count,
            "version": store.latest_version(RAW_TABLE)}


def _target_and_batch(spark: SparkSession, root: str, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """The raw price table of the deliveries fetched before ``cutoff``, and the newest later ones, with their order."""
    clean = cleaning.storable_bars(clean_with_order(spark, root))
    c = F.lit(cutoff).cast("timestamp_ntz")
    return tuple(upsert.raw_price_rows(upsert.latest_per_key(rows, ties_are_copies=True), keep_order=True)
                 for rows in (clean.filter(F.col("fetched_at") < c), clean.filter(F.col("fetched_at") >= c)))


def merge_upsert(spark: SparkSession, root: str, cutoff: str = "2025-07-01 00:00:00") -> DataFrame:
    """The raw price table after upserting the late deliveries, with each row's origin."""
    return merge_upsert_job(spark, root, cutoff)["table"]


def clean_with_order(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_bars_with_order(vendor_bars(spark, root))


def bar_snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history with a snapshot after every extract run, rebuilt from the log in
    one pass and written as the snapshot table."""

    store = TableStore(spark, job_root(spark, "snapshot_history", table_path(root, "vendor_bars")))
    store.write_version(SNAPSHOT_TABLE, history.history_from_runs(clean_with_order(spark, root),
                                                          vendor_bars(spark, root)))
    return store.read(SNAPSHOT_TABLE)


def run_load_counts(spark: SparkSession, root: str) -> DataFrame:
    return history.run_load_counts(clean_with_order(spark, root), vendor_bars(spark, root))


def bars_as_of(spark: SparkSession, root: str, as_of: str = "2024-01-01 00:00:00") -> DataFrame:
    """Each stored bar as known at ``as_of``; runs after that moment are never read."""
    moment = F.lit(as_of).cast("timestamp_ntz")
    hist = history.history_from_runs(clean_with_order(spark, root), vendor_bars(spark, root),
                                     until=moment)
    return history.bars_as_of(hist, moment)


def bar_revision_summary(spark: SparkSession, root: str) -> DataFrame:
    return history.bar_revision_summary(bar_snapshot_history(spark, root))


def unique_combination(spark: SparkSession, root: str) -> DataFrame:
    return quality.unique_combination(clean_bars(spark, root))


def not_null_check(spark: SparkSession, root: str) -> DataFrame:
    raw = raw_price_table(spark, root)
    stg = indicators.stg_stock_data(raw)
    return quality.not_null_check({"raw": raw, "stg_stock_data": stg,
               "fct_stock_metrics": indicators.fct_stock_metrics(stg)})


def data_test_report(spark: SparkSession, root: str) -> DataFrame:
    raw = raw_price_table(spark, root)
    stg = indicators.stg_stock_data(raw)
    return quality.data_test_report(raw, stg, indicators.fct_stock_metrics(stg))


def conform_bars_contract(spark: SparkSession, root: str) -> DataFrame:
    return quality.conform_bars_contract(clean_bars(spark, root))


def watchlists(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "watchlists")


def watchlist_symbols(spark: SparkSession, root: str) -> DataFrame:
    return list_symbols(watchlists(spark, root))


def bars_lookback(spark: SparkSession, root: str) -> DataFrame:
    """Stored bars of each watchlist's symbols over its look-back window."""
    raw = raw_price_table(spark, root)
    rows = in_lookback(watchlists(spark, root), raw)
    return rows.select("watchlist_id", "symbol", "date", "open", "high", "low", "close",
                       "adj_close", "volume")


def watchlist_monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Volume and trading days of each watchlist per month of its look-back window."""
    rows = in_lookback(watchlists(spark, root), stg_stock_data(spark, root).select("symbol", "date", "volume"))
    return rows.groupBy("watchlist_id", F.trunc("date", "month").alias("month")).agg(
        F.sum("volume").cast("decimal(38,0)").alias("volume"), F.countDistinct("date").alias("trading_days"))


def watchlist_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Indicator rows (computed on full histories) inside each watchlist's window.

    Indicators of a symbol depend only on its own rows, so the staged bars are
    first reduced to symbols some watchlist names (a semi join on the window's
    partition key); the model then runs only for those symbols.
    """
    lists = watchlists(spark, root)
    wanted = list_symbols(lists).select("symbol")
    stg = stg_stock_data(spark, root).join(wanted, "symbol", "left_semi")
    rows = in_lookback(lists, indicators.fct_stock_metrics(stg))
    return rows.select("watchlist_id", "symbol", "date", "close", "moving_avg_7d",
                       "moving_avg_30d", "pct_change", "rsi_14")


def watchlist_index(spark: SparkSession, root: str) -> DataFrame:
    """Each watchlist as one equally weighted index over its look-back window."""
    return indicators.equal_weight_index(watchlist_metrics(spark, root).select("watchlist_id", "date", "pct_change"))


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How well the drift forecast did from every past trading day, per symbol and days ahead."""
    return drift_backtest(stg_stock_data(spark, root))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.row_counts({name: read_table(spark, root, name) for name in RAW_INPUT_TABLES})


def fetch_span(deliveries: DataFrame) -> Column:
    """Whether a row was fetched between the first and the last of ``deliveries``."""
    first, last = deliveries.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    return F.col("fetched_at").between(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz"))


def pending_bars(landed: DataFrame, ledger: ChangeTable, store: TableStore) -> tuple[DataFrame, DataFrame]:
    """The landed rows whose delivery is not in ``ledger``, and the list of those deliveries.

    A delivery is one fetch of a symbol.  Finding the new ones reads three columns; their fetch times
    then bound the scan of the rows themselves.  Only if a known delivery falls between them are the
    rows also joined with the list.
    """
    known = ledger.changes()
    same = [F.col(f"landed.{c}").eqNullSafe(F.col(f"known.{c}")) for c in ledger.keys]
    new = landed.select(*ledger.keys).distinct().alias("landed").join(known.alias("known"), same, "left_anti")
    new = spark_read(store, store.write_candidate("new_deliveries", new))
    fetched = fetch_span(new)
    if known.filter(fetched).isEmpty():
        return landed.filter(fetched), new
    same = [F.col(f"landed.{c}").eqNullSafe(F.col(f"new.{c}")) for c in ledger.keys]
    return landed.filter(fetched).alias("landed").join(new.alias("new"), same, "left_semi"), new


def bars_of_others(raw: ChangeTable, applied: ChangeTable, deliveries: DataFrame) -> DataFrame:
    """The stored bars, replaced ones included, that came with none of ``deliveries``.

    ``applied`` lists the deliveries of all stored bars.  If no other one was fetched between the first and the last of
    ``deliveries``, the fetch times tell the bars apart without a join.
    """
    keys, fetched = list(applied.keys), fetch_span(deliveries)
    if applied.changes().filter(fetched).join(deliveries, keys, "left_anti").isEmpty():
        return raw.changes().filter(~F.coalesce(fetched, F.lit(False)))
    return raw.changes().join(deliveries, keys, "left_anti")


def spark_read(store: TableStore, path: str) -> DataFrame:
    return store.spark.read.parquet(path)


def delivery_ledger(spark: SparkSession, path: str) -> ChangeTable:
    keys = ("run_id", "symbol", "fetched_at")
    return ChangeTable(spark, path, "run_id bigint, symbol string, fetched_at timestamp_ntz", keys, keys).create()


def metric_changes(spark: SparkSession, path: str) -> ChangeTable:
    """The stored indicator model: appended rows, the newest per symbol and date is live."""
    schema = ("symbol string, date date, close decimal(18,6), moving_avg_7d decimal(18,2), moving_avg_30d decimal(18,2), "
              "pct_change double, rsi_14 double, refreshed_at timestamp_ntz")
    return ChangeTable(spark, path, schema, upsert.KEY, ("refreshed_at",)).create()


def version_changes(spark: SparkSession, path: str) -> ChangeTable:
    """The price history as appended versions without end dates."""
    schema = ("symbol string, date date, open decimal(18,6), high decimal(18,6), low decimal(18,6), close decimal(18,6), "
              "volume decimal(38,0), valid_from timestamp_ntz")
    keys = (*upsert.KEY, "valid_from")
    return ChangeTable(spark, path, schema, keys, keys).create()


def upsert_and_refresh(raw: ChangeTable, metrics: ChangeTable, staged: DataFrame, now: Column) -> DataFrame:
    """Bring the raw price table and the stored indicator model up to date with ``staged`` bars.

    ``staged`` is a written table with one row per key.  Only bars newer than the stored ones are
    appended, and only metric rows whose trailing frame holds a new or corrected close are
    computed.  Returns those metric rows.  They are appended before the bars: a run
    that stops in between is repeated whole by the next one.  The bars to append are found among the files
    listed before, so they need no copy of their own.
    """
    touched = staged.select("symbol").distinct()
    stored = raw.live().join(touched, "symbol", "left_semi")
    order = F.struct(*upsert.DELIVERY_ORDER)
    before = stored.select(*upsert.KEY, order.alias("stored_order"), F.col("close").alias("stored_close"))
    news = staged.join(before, list(upsert.KEY), "left").filter(
        F.col("stored_order").isNull() | (order > F.col("stored_order")))
    moved = ~F.col("close").eqNullSafe(F.col("stored_close"))
    after = stored.withColumn("moved", F.lit(False)).join(news, list(upsert.KEY), "left_anti").unionByName(
        news.withColumn("moved", moved).select(*stored.columns, "moved"))
    bars = after.filter(F.col("close").isNotNull()).select(*indicators.STG_COLUMNS, "moved")
    store = TableStore(raw.spark, f"{raw.path}-staging")
    refreshed = spark_read(store, store.write_candidate("metrics", indicators.metrics_around_changes(bars)))
    metrics.append(refreshed.withColumn("refreshed_at", now))
    raw.append(news)
    return refreshed


def price_elt_job(spark: SparkSession, root: str, store=None,
                  snapshot_at: str | None = None) -> dict[str, DataFrame]:
    """The nightly price ELT over the landed vendor bars.

    1. Find the deliveries that no earlier night has applied; without any, nothing is written, except
       that the first run creates its tables.
    2. Clean them, stage the newest bar per (symbol, date), upsert those into the raw price table and
       refresh the metric rows that they move.  Refused bars go to the quarantine table.
    3. Run the eight data tests on the table and both models and write the report.
    4. Only if every test passes, append the versions that the deliveries open to the price
       history, one snapshot per run at its latest fetch.  Deliveries of a night whose tests
       failed wait for the next snapshot.

    A night reads the new deliveries and the stored bars; it writes changes only.  ``snapshot_at`` is
    the load time to store instead of the current time.  Returns the live tables and models as DataFrames.
    """
    store = store or TableStore(spark, job_root(spark, "price_elt", table_path(root, "vendor_bars")))
    when = snapshot_at or datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    now = F.lit(when).cast("timestamp_ntz")
    landed = vendor_bars(spark, root)
    raw, metrics = raw_price_changes(spark, store.root), metric_changes(spark, f"{store.root}/metrics")
    versions = version_changes(spark, f"{store.root}/{SNAPSHOT_TABLE}")
    applied = delivery_ledger(spark, f"{store.root}/applied_deliveries")
    snapshotted = delivery_ledger(spark, f"{store.root}/snapshotted_deliveries")

    rows, deliveries = pending_bars(landed, applied, store)
    news = not deliveries.isEmpty()
    if news:
        clean = cleaning.measurable_bars(cleaning.clean_bars_with_order(rows))
        # Every column is stored, so one maximum over whole rows is smaller than one per column.
        staged = upsert.raw_price_rows(upsert.latest_per_key(clean), load_ts=now, keep_order=True)
        upsert_and_refresh(raw, metrics, spark_read(store, store.write_candidate("staged_bars", staged)), now)
        applied.append(deliveries)
    live = raw.live()
    stg, fct = indicators.stg_stock_data(live), metrics.live().select(*indicators.METRIC_COLUMNS)
    if news or store.read(TEST_REPORT) is None:
        tested = raw.live("close")
        store.write_version(TEST_REPORT, quality.data_test_report(tested, tested.filter(F.col("close").isNotNull()), metrics.live("close")))
    report = store.read(TEST_REPORT)
    if news and report.filter(~F.col("passed")).isEmpty():
        rows, deliveries = pending_bars(landed, snapshotted, store)
        clean = cleaning.measurable_bars(cleaning.clean_bars_with_order(rows))
        known = bars_of_others(raw, applied, deliveries).join(clean.select("symbol").distinct(), "symbol", "left_semi")
        versions.append(history.new_versions(clean, history.run_times(rows), upsert.latest_per_key(known)))
        snapshotted.append(deliveries)
    taken = not snapshotted.changes().isEmpty()
    return {"raw": live.select(*upsert.RAW_COLUMNS), "stg_stock_data": stg, "fct_stock_metrics": fct,
            "data_test_report": report, "snapshot": history.history_of(versions.live()) if taken else None}


def price_elt(spark: SparkSession, root: str) -> DataFrame:
    """Run the nightly price ELT and return the metric rows of the final raw table."""
    return price_elt_job(spark, root)["fct_stock_metrics"]


def price_elt_test_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the nightly price ELT and return the test report it wrote, with whether the
    snapshot ran and how many versions are open after it."""
    tables = price_elt_job(spark, root)
    open_versions = F.lit(0).cast("bigint")
    if tables["snapshot"] is not None:
        open_versions = tables["snapshot"].agg(F.count_if(F.col("valid_to").isNull())).scalar()
    return tables["data_test_report"].select(
        "table_name", "test", "columns", "failures", "passed", F.col("all_passed").alias("snapshot_run"),
        open_versions.alias("open_versions"))


def missing_bar_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Trading days that a symbol lacks between its first and last bar, as ranges to fetch again."""
    return quality.missing_ranges(raw_price_table(spark, root))


def load_batch(store, batch: DataFrame, load_ts: str | None = None) -> int:
    """Stage one batch of clean bars and upsert it into the raw price table.

    One row that the table can't hold refuses the whole batch.  The others are reduced to
    the newest delivery per key and written as a staged candidate first.  A refused or empty batch
    leaves the table untouched and returns 0.  Otherwise the staged rows are upserted (NULLs
    overwrite, unrelated rows keep their load time) into a new table version and their count is returned.
    """
    if not batch.filter(cleaning.refusal().isNotNull()).isEmpty():
        return 0
    when = load_ts or datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    staged_rows = upsert.raw_price_rows(upsert.latest_per_key(batch, ties_are_copies=True),
                                        load_ts=F.lit(when).cast("timestamp_ntz"), keep_order=True)
    candidate = store.write_candidate("staged_bars", staged_rows)
    staged = store.spark.read.parquet(candidate)
    count = staged.count()
    if count == 0:
        return 0
    current = store.read(RAW_TABLE)
    if current is None:
        store.write_version(RAW_TABLE, staged)
    else:
        store.write_version(RAW_TABLE, upsert.merge_upsert(current, staged))
    return count


def guarded_batch_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every extract run as one guarded batch and tell what became of each.

    The verdicts of all runs come from one pass.  The rows of the accepted batches are staged, then
    appended to the raw price table, where the newest delivery per key is live, so loading them again
    changes nothing.
    """
    store = TableStore(spark, job_root(spark, "guarded_load", table_path(root, "vendor_bars")))
    clean = clean_with_order(spark, root)
    outcomes = history.batch_outcomes(clean, vendor_bars(spark, root), cleaning.refusal().isNotNull())
    outcomes = spark_read(store, store.write_version("batch_outcomes", outcomes))
    accepted = clean.join(outcomes.filter("outcome = 'loaded'").select("run_id"), "run_id", "left_semi")
    staged = upsert.raw_price_rows(upsert.latest_per_key(accepted, ties_are_copies=True), keep_order=True)
    staged = spark_read(store, store.write_candidate("staged_bars", staged))
    raw_price_changes(spark, store.root).append(staged)
    return outcomes


def bar_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every landed bar that the load refuses, with its reason, written as the quarantine table."""
    store = TableStore(spark, job_root(spark, "quarantine", table_path(root, "vendor_bars")))
    return spark_read(store, store.write_version("quarantined_bars", cleaning.quarantined_bars(vendor_bars(spark, root))))


def live_model_views(spark: SparkSession, root: str, cutoff: str = "2025-07-01 00:00:00") -> DataFrame:
    """What the views of both price models show before and after the late deliveries are upserted.

    The views are published once, over the raw price table as it was at ``cutoff``.
    """
    store = TableStore(spark, f"{job_root(spark, 'model_views', table_path(root, 'vendor_bars'))}/{run_id()}")
    database = f"price_models_{run_id()}"
    target, batch = _target_and_batch(spark, root, cutoff)
    table = models.raw_price_changes(spark, store.root)
    table.append(target)
    models.publish_models(table, database)

    def readings(stage: str) -> DataFrame:
        seen = [models.read_model(spark, database, name).agg(
            F.count("*").alias("row_count"), F.max("date").alias("last_date"),
            F.sum("close").cast("decimal(38,6)").alias("close_total")).select(
                F.lit(name).alias("view_name"), F.lit(stage).alias("stage"), "*")
            for name in (models.STAGING, models.METRICS)]
        return spark_read(store, store.write_version(f"readings_{stage}", seen[0].union(seen[1])))

    before = readings("before")
    models.insert_bars(spark_read(store, store.write_candidate("staged_bars", batch)), database)
    return before.union(readings("after"))


def nightly_metrics_refresh(spark: SparkSession, root: str, cutoff: str = "2025-07-01 00:00:00") -> DataFrame:
    """Upsert the late deliveries and return the rows of the stored indicator model that they add or change."""
    store = TableStore(spark, f"{job_root(spark, 'metrics_refresh', table_path(root, 'vendor_bars'))}/{run_id()}")
    raw, metrics = raw_price_changes(spark, store.root), metric_changes(spark, f"{store.root}/metrics")
    target, batch = (spark_read(store, store.write_candidate("bars", rows)) for rows in _target_and_batch(spark, root, cutoff))
    upsert_and_refresh(raw, metrics, target, F.lit("2000-01-01").cast("timestamp_ntz"))
    before = spark_read(store, store.write_candidate("model", metrics.live()))
    refreshed = upsert_and_refresh(raw, metrics, batch, F.lit("2000-01-02").cast("timestamp_ntz"))
    values = indicators.METRIC_COLUMNS[2:]
    old = before.select(*upsert.KEY, F.struct(*values).alias("old"))
    compared = refreshed.join(old, list(upsert.KEY), "left").filter(~F.struct(*values).eqNullSafe(F.col("old")))
    return compared.select(*upsert.KEY, F.when(F.col("old").isNull(), "added").otherwise("changed").alias("change"), *values)


def ordered_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Export the indicator model as files in one global order by symbol and date, and read them back.

    Every export is a new version of the table.  The positions come from the order of the files
    and of the rows in them: one row per file is brought together to add up where each file starts.
    """
    store = TableStore(spark, job_root(spark, "ordered_metrics", table_path(root, "vendor_bars")))
    model = indicators.fct_stock_metrics(stg_stock_data(spark, root))
    ordered = spark_read(store, store.write_candidate("metrics", model)).orderBy("symbol", "date")
    in_part = F.monotonically_increasing_id()
    numbered = ordered.select("*", F.shiftright(in_part, 33).alias("part"), in_part.bitwiseAND((1 << 33) - 1).alias("row"))
    rows = spark_read(store, store.write_candidate("numbered_metrics", numbered))
    sizes = rows.groupBy("part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    placed = rows.join(starts, "part").select(
        (F.col("before") + F.col("row") + 1).alias("position"), *indicators.METRIC_COLUMNS)
    return spark_read(store, store.write_version("ordered_metrics", placed.orderBy("position")))
