"""The nightly price ELT end to end on landed rows built here: replays change nothing and a
failed data test blocks the history snapshot."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tidemark.operators import cleaning, indicators, upsert
from tidemark.plans import models, price
from tidemark.plans.price import price_elt_job
from tidemark.plans.store import TableStore

SCHEMA = ("symbol string, bar_date string, open double, high double, low double, close double, "
          "adj_close double, volume double, run_id bigint, fetched_at timestamp_ntz")

LATE = dt.datetime(2026, 1, 1)


def land(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(folder, "vendor_bars.parquet"))


def bar(date, close, run_id, day):
    return ("AAA", date, close, close + 1, close - 1, close, close, 100.0, run_id,
            dt.datetime(2024, 2, day, 2, 30))


def test_replay_changes_nothing(spark, scratch_dir):
    landed = os.path.join(scratch_dir, "landed")
    land(spark, landed, [bar("2024-01-02", 10.0, 1, 1), bar("2024-01-03", 11.0, 1, 1),
                         bar("2024-01-03", 11.5, 2, 2)])
    store = TableStore(spark, os.path.join(scratch_dir, "tables"))
    first = price_elt_job(spark, landed, store=store, snapshot_at="2024-02-03 00:00:00")
    metrics = sorted(tuple(r) for r in first["fct_stock_metrics"].collect())
    snapshot = sorted(tuple(r) for r in first["snapshot"].collect())
    report = first["data_test_report"].collect()
    assert len(report) == 8 and all(r["all_passed"] for r in report)
    assert [float(r[2]) for r in metrics] == [10.0, 11.5]
    again = price_elt_job(spark, landed, store=store, snapshot_at="2024-02-04 00:00:00")
    assert sorted(tuple(r) for r in again["fct_stock_metrics"].collect()) == metrics
    assert sorted(tuple(r) for r in again["snapshot"].collect()) == snapshot


def test_failed_test_blocks_snapshot(spark, scratch_dir):
    landed = os.path.join(scratch_dir, "landed")
    # A made-up delivery whose date text cannot be read, so the stored date is NULL.
    land(spark, landed, [bar("2024-01-02", 10.0, 1, 1), bar("not-a-date", 12.0, 1, 1)])
    store = TableStore(spark, os.path.join(scratch_dir, "tables"))
    out = price_elt_job(spark, landed, store=store, snapshot_at="2024-02-03 00:00:00")
    failed = [r for r in out["data_test_report"].collect() if not r["passed"]]
    assert failed and all(not r["all_passed"] for r in out["data_test_report"].collect())
    assert out["snapshot"] is None
    assert out["raw"].count() == 2


def rows_of(df, columns=None):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_two_nights_equal_a_full_run_and_write_only_changes(spark, scratch_dir, data_root):
    """The last deliveries come in a second night."""
    landed = spark.read.parquet(os.path.join(data_root, "sf0.01", "vendor_bars.parquet"))
    folder, whole = os.path.join(scratch_dir, "landed"), os.path.join(data_root, "sf0.01")
    table = os.path.join(folder, "vendor_bars.parquet")
    late = landed.fetched_at >= LATE
    landed.filter(~late).write.parquet(table)
    store = TableStore(spark, os.path.join(scratch_dir, "tables"))
    price_elt_job(spark, folder, store=store)
    metrics = price.metric_changes(spark, f"{store.root}/metrics").changes()
    first_night = metrics.count()
    landed.filter(late).write.mode("append").parquet(table)
    out = price_elt_job(spark, folder, store=store)
    full = price.fct_stock_metrics(spark, whole)
    assert rows_of(out["fct_stock_metrics"]) == rows_of(full)
    assert rows_of(out["snapshot"]) == rows_of(price.bar_snapshot_history(spark, whole))
    assert first_night < price.metric_changes(spark, f"{store.root}/metrics").changes().count() < first_night + full.count() / 2
    # A third night without deliveries writes nothing.
    changes = price.metric_changes(spark, f"{store.root}/metrics").changes().count()
    price_elt_job(spark, folder, store=store)
    assert price.metric_changes(spark, f"{store.root}/metrics").changes().count() == changes


def test_a_senseless_close_keeps_the_good_bar(spark, scratch_dir):
    land(spark, scratch_dir, [bar("2024-01-02", 10.0, 1, 1), bar("2024-01-02", 1e12, 2, 2)])
    assert [float(r["close"]) for r in price.price_elt(spark, scratch_dir).collect()] == [10.0]
    assert [float(r["close"]) for r in price.fct_stock_metrics(spark, scratch_dir).collect()] == [10.0]


def test_one_bad_row_refuses_its_batch(spark, scratch_dir):
    land(spark, scratch_dir, [
        bar("2024-01-02", 10.0, 1, 1), bar("2024-01-03", 11.0, 1, 1), bar("2024-01-03", 11.0, 1, 1),
        bar("2024-01-04", 12.0, 2, 2), bar("no date", 12.0, 2, 2),
        bar("2024-01-05", float("nan"), 3, 3),
        bar("2024-01-03", 13.0, 4, 4), bar("2024-01-04", 14.0, 4, 4)])
    for _ in range(2):
        got = price.guarded_batch_load(spark, scratch_dir).orderBy("run_id").collect()
        assert [tuple(r) for r in got] == [
            (1, 3, 0, "loaded", 3, 2), (2, 2, 1, "refused", 0, 2), (3, 0, 0, "empty", 0, 2), (4, 2, 0, "loaded", 2, 3)]


def test_quarantine_keeps_refused_bars_whole(spark, scratch_dir):
    nan = float("nan")
    rows = [bar("2024-01-02", nan, 1, 1), bar("2024-01-02", 10.0, 2, 2), bar("2024-01-03", 10.0, 1, 1),
            bar("2024-01-03", 1e12, 2, 2), bar("no date", 5.0, 1, 1), bar("no date", 5.0, 1, 1),
            ("A" * 17, *bar("2024-01-02", 5.0, 1, 1)[1:]), (*bar("2024-01-09", 5.0, 1, 1)[:7], 1e38, 1, dt.datetime(2024, 2, 1))]
    land(spark, scratch_dir, rows)
    got = price.bar_quarantine(spark, scratch_dir)
    assert got.columns[:10] == [c.split()[0] for c in SCHEMA.split(", ")]
    assert sorted((r["bar_date"], r["reason"], r["resolved"]) for r in got.collect()) == [
        ("2024-01-02", "close_missing", True), ("2024-01-02", "symbol_max_16", False), ("2024-01-03", "price_range", False),
        ("2024-01-09", "volume_range", False), ("no date", "date_not_null", False), ("no date", "date_not_null", False)]


def test_views_follow_the_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = {(r["view_name"], r["stage"]): tuple(r)[2:] for r in price.live_model_views(spark, folder).collect()}
    merged = price.merge_upsert(spark, folder).collect()
    after = (len(merged), max(r["date"] for r in merged), sum(r["close"] for r in merged))
    before = sum(r["origin"] != "inserted" for r in merged)
    for view in ("stg_stock_data", "fct_stock_metrics"):
        assert got[view, "after"] == after
        assert got[view, "before"][0] == before < after[0]


def test_view_of_the_indicator_model_equals_the_model(spark, scratch_dir, data_root):
    table = models.raw_price_changes(spark, scratch_dir)
    raw = price.raw_price_table(spark, os.path.join(data_root, "sf0.001"), keep_order=True)
    table.append(raw)
    models.publish_models(table, "view_test")
    stg = indicators.stg_stock_data(table.live())
    assert rows_of(models.read_model(spark, "view_test", models.STAGING)) == rows_of(stg)
    assert rows_of(models.read_model(spark, "view_test", models.METRICS)) == rows_of(indicators.fct_stock_metrics(stg))


def test_metrics_refresh_returns_what_a_full_rebuild_changes(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    merged = price.merge_upsert(spark, folder, str(LATE))
    old = cleaning.clean_bars_with_order(price.vendor_bars(spark, folder)).filter(F.col("fetched_at") < LATE)
    before = indicators.fct_stock_metrics(indicators.stg_stock_data(upsert.raw_price_rows(upsert.latest_per_key(old))))
    stored = {(r["symbol"], r["date"]): tuple(r)[2:] for r in before.collect()}
    after = indicators.fct_stock_metrics(indicators.stg_stock_data(merged)).collect()
    want = {(*key, "changed" if key in stored else "added", *values) for key, values in
            (((r["symbol"], r["date"]), tuple(r)[2:]) for r in after) if stored.get(key) != values}
    got = [tuple(r) for r in price.nightly_metrics_refresh(spark, folder, str(LATE)).collect()]
    assert set(got) == want and len(got) == len(want) < len(after)
    assert {r[2] for r in want} == {"added", "changed"}


def test_export_in_global_order(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    exported = price.ordered_metrics(spark, folder)
    files = sorted(exported.inputFiles())
    rows = [r for f in files for r in spark.read.parquet(f).coalesce(1).collect()]
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r["symbol"], r["date"]) for r in rows]
    assert keys == sorted(keys)
    assert rows_of(exported.drop("position")) == rows_of(price.fct_stock_metrics(spark, folder))


def test_deliveries_are_told_apart_by_fetch_time_or_by_join(spark, scratch_dir):
    """A delivery that is fetched between known ones is found; without any, no join is planned."""
    landed = os.path.join(scratch_dir, "landed")
    land(spark, landed, [bar("2024-01-02", 10.0, 1, 1), bar("2024-01-03", 11.0, 2, 2), bar("2024-01-04", 12.0, 3, 3)])
    store = TableStore(spark, os.path.join(scratch_dir, "tables"))
    bars = price.vendor_bars(spark, landed)
    ledger = price.delivery_ledger(spark, f"{store.root}/ledger")
    rows, new = price.pending_bars(bars, ledger, store)
    assert rows.count() == new.count() == 3
    assert "Join" not in rows._jdf.queryExecution().optimizedPlan().toString()
    ledger.append(new.filter("run_id = 2"))
    rows, new = price.pending_bars(bars, ledger, store)
    assert rows_of(rows, ["run_id"]) == rows_of(new, ["run_id"]) == [(1,), (3,)]
    raw = models.raw_price_changes(spark, store.root)
    raw.append(price.raw_price_table(spark, landed, keep_order=True))
    applied = price.delivery_ledger(spark, f"{store.root}/applied")
    applied.append(bars.select(*applied.keys))
    assert rows_of(price.bars_of_others(raw, applied, new), ["run_id"]) == [(2,)]
    assert rows_of(price.bars_of_others(raw, applied, new.filter("run_id = 3")), ["run_id"]) == [(1,), (2,)]
