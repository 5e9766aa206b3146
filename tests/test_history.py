"""Upserts, type-2 history and per-run counts on deliveries built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tidemark.operators import cleaning, history, upsert

SCHEMA = ("symbol string, bar_date string, open double, high double, low double, close double, "
          "adj_close double, volume double, run_id bigint, fetched_at timestamp_ntz")


def ts(day, hour=2):
    return dt.datetime(2024, 2, day, hour, 30)


def delivery(date, close, run_id, fetched, adj=None, volume=100.0):
    close = float(close)
    return ("AAA", date, close, close + 1, close - 1, close, float(adj if adj is not None else close),
            float(volume), run_id, fetched)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def table(df, keys=("symbol", "date")):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def raw_rows(spark, rows, load_ts="2024-02-01 00:00:00"):
    clean = cleaning.clean_bars_with_order(frame(spark, rows))
    return upsert.raw_price_rows(upsert.latest_per_key(clean),
                                 load_ts=F.lit(load_ts).cast("timestamp_ntz"))


def test_upsert_golden(spark):
    target = raw_rows(spark, [delivery("2024-01-02", 10, 1, ts(1)), delivery("2024-01-03", 11, 1, ts(1))])
    batch = raw_rows(spark, [delivery("2024-01-03", 11.5, 2, ts(2)), delivery("2024-01-04", 12, 2, ts(2))],
                     load_ts="2024-02-02 00:00:00")
    merged = table(upsert.merge_upsert(target, batch, origin=True))
    d = dt.date
    assert {k[1]: float(v["close"]) for k, v in merged.items()} == {
        d(2024, 1, 2): 10.0, d(2024, 1, 3): 11.5, d(2024, 1, 4): 12.0}
    assert merged[("AAA", d(2024, 1, 2))]["load_ts"] == dt.datetime(2024, 2, 1)
    assert {k[1]: v["origin"] for k, v in merged.items()} == {
        d(2024, 1, 2): "target", d(2024, 1, 3): "updated", d(2024, 1, 4): "inserted"}


def test_upsert_null_overwrites_and_empty_batch(spark):
    target = raw_rows(spark, [delivery("2024-01-02", 10, 1, ts(1), adj=9.0)])
    nulled = target.withColumn("adj_close", F.lit(None).cast("decimal(18,6)"))
    merged = upsert.merge_upsert(target, nulled).collect()
    assert merged[0]["adj_close"] is None
    empty = target.limit(0)
    assert table(upsert.merge_upsert(target, empty)) == table(target)


def test_newest_delivery_wins_in_any_order(spark):
    rows = [delivery("2024-01-02", 10, 1, ts(1)), delivery("2024-01-02", 12, 3, ts(3)),
            delivery("2024-01-02", 11, 2, ts(2))]
    staged = [raw_rows(spark, [r]).transform(lambda df: df) for r in rows]
    with_order = [upsert.raw_price_rows(upsert.latest_per_key(cleaning.clean_bars_with_order(
        frame(spark, [r]))), keep_order=True) for r in rows]
    forward = with_order[0]
    for b in with_order[1:]:
        forward = upsert.newer_wins_upsert(forward, b)
    backward = with_order[2]
    for b in (with_order[1], with_order[0]):
        backward = upsert.newer_wins_upsert(backward, b)
    replayed = upsert.newer_wins_upsert(forward, with_order[1])
    for df in (forward, backward, replayed):
        assert [float(r["close"]) for r in df.collect()] == [12.0]
    assert len(staged) == 3


def test_snapshot_step_golden(spark):
    t0 = F.lit("2024-02-01 00:00:00").cast("timestamp_ntz")
    t1 = F.lit("2024-02-02 00:00:00").cast("timestamp_ntz")
    first = raw_rows(spark, [delivery("2024-01-02", 10, 1, ts(1)), delivery("2024-01-03", 11, 1, ts(1))])
    hist = history.snapshot_step(None, first, t0)
    second = raw_rows(spark, [delivery("2024-01-02", 10, 1, ts(1)), delivery("2024-01-03", 11.5, 2, ts(2)),
                              delivery("2024-01-04", 12, 2, ts(2))])
    hist = history.snapshot_step(hist, second, t1)
    rows = sorted((r["date"].day, float(r["close"]), r["valid_from"].day, r["valid_to"] and r["valid_to"].day)
                  for r in hist.collect())
    assert rows == [(2, 10.0, 1, None), (3, 11.0, 1, 2), (3, 11.5, 2, None), (4, 12.0, 2, None)]
    again = history.snapshot_step(hist, second, t1)
    assert again.count() == hist.count()
    adj_only = second.withColumn("adj_close", F.lit(Decimal("1.0")).cast("decimal(18,6)"))
    assert history.snapshot_step(hist, adj_only, F.lit("2024-02-03").cast("timestamp_ntz")).count() == 4
    vanished = history.snapshot_step(hist, second.filter(F.col("date") != dt.date(2024, 1, 2)),
                                     F.lit("2024-02-03").cast("timestamp_ntz"))
    open_keys = {r["date"].day for r in vanished.filter("valid_to IS NULL").collect()}
    assert open_keys == {2, 3, 4}


def replay(spark, rows):
    """Brute force: apply runs one by one with explicit snapshots."""
    vb = frame(spark, rows)
    runs = sorted({(r[9], r[8]) for r in rows})
    run_ts = {}
    for fetched, run in runs:
        run_ts[run] = max(run_ts.get(run, fetched), fetched)
    order = sorted(run_ts, key=lambda r: (run_ts[r], r))
    hist, applied = None, []
    for run in order:
        applied.append(run)
        upto = vb.filter(F.col("run_id").isin(applied))
        state = upsert.raw_price_rows(upsert.latest_per_key(cleaning.clean_bars_with_order(upto)))
        hist = history.snapshot_step(hist, state, F.lit(run_ts[run]).cast("timestamp_ntz"))
    return hist


def test_history_from_runs_matches_replay(spark):
    rows = [
        delivery("2024-01-02", 10, 1, ts(1)),
        delivery("2024-01-03", 11, 1, ts(1)),
        delivery("2024-01-03", 11, 1, ts(1)),          # exact copy
        delivery("2024-01-03", 11.25, 2, ts(2)),       # revision
        delivery("2024-01-02", 10, 2, ts(2), adj=5.0),  # adjusted close alone
        delivery("2024-01-03", 9, 3, ts(1, 1)),        # older fetch arriving in a later run
        delivery("2024-01-04", 12, 3, ts(3)),
        delivery("2024-01-03", 11.25, 4, ts(4), volume=float("nan")),  # rejected row
        delivery("2024-01-02", 10.5, 5, ts(5)),
    ]
    got = history.history_from_runs(cleaning.clean_bars_with_order(frame(spark, rows)), frame(spark, rows))
    want = replay(spark, rows)
    cols = ["symbol_date_key", "open", "high", "low", "close", "volume", "valid_from", "valid_to"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == \
        sorted(tuple(r) for r in want.select(*cols).collect())
    assert got.filter("valid_to IS NULL").groupBy("symbol_date_key").count() \
        .filter("count > 1").count() == 0


def test_run_load_counts(spark):
    rows = [
        delivery("2024-01-02", 10, 1, ts(1)),
        delivery("2024-01-02", 10, 1, ts(1)),
        delivery("2024-01-03", 11, 2, ts(2)),
        delivery("2024-01-02", 10, 2, ts(2)),        # same values again
        delivery("2024-01-02", 10.5, 3, ts(3)),
        delivery("2024-01-04", 12, 4, ts(4), volume=-1.0),  # all rejected
    ]
    vb = frame(spark, rows)
    got = {r["run_id"]: tuple(r)[1:] for r in
           history.run_load_counts(cleaning.clean_bars_with_order(vb), vb).collect()}
    assert got == {1: (2, 1, 1, 0, 0), 2: (2, 2, 1, 1, 0), 3: (1, 1, 0, 1, 1), 4: (0, 0, 0, 0, 0)}


def test_as_of_and_revision_summary(spark):
    rows = [delivery("2024-01-02", 10, 1, ts(1)), delivery("2024-01-02", 11, 2, ts(2)),
            delivery("2024-01-03", 12, 2, ts(2))]
    vb = frame(spark, rows)
    hist = history.history_from_runs(cleaning.clean_bars_with_order(vb), vb)
    at = history.bars_as_of(hist, F.lit(ts(2)).cast("timestamp_ntz")).collect()
    assert sorted(float(r["close"]) for r in at) == [11.0, 12.0]
    before = history.bars_as_of(hist, F.lit(ts(1)).cast("timestamp_ntz")).collect()
    assert [float(r["close"]) for r in before] == [10.0]
    summary = history.bar_revision_summary(hist).collect()[0]
    assert (summary["bars"], summary["revised_bars"], summary["versions"]) == (2, 1, 3)
    assert summary["last_revision"] == ts(2)


def test_as_of_reads_only_earlier_runs(spark):
    rows = [delivery("2024-01-02", 10, 1, ts(1)), delivery("2024-01-02", 11, 2, ts(2)),
            delivery("2024-01-03", 12, 2, ts(2)), delivery("2024-01-02", 9, 3, ts(1, 5)),
            delivery("2024-01-03", 13, 3, ts(3)), delivery("2024-01-04", 14, 4, ts(4))]
    vb = frame(spark, rows)
    clean = cleaning.clean_bars_with_order(vb)
    full = history.history_from_runs(clean, vb)
    for day, hour in [(1, 1), (1, 2), (2, 2), (2, 3), (3, 2), (4, 2), (5, 0)]:
        moment = F.lit(ts(day, hour)).cast("timestamp_ntz")
        pruned = history.history_from_runs(clean, vb, until=moment)
        a = sorted(tuple(r) for r in history.bars_as_of(full, moment).collect())
        b = sorted(tuple(r) for r in history.bars_as_of(pruned, moment).collect())
        assert a == b
