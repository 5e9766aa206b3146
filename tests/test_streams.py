"""Streaming upserts: restarts, replays and late arrivals give the batch result."""

from __future__ import annotations

import datetime as dt
import os

from tidemark.operators import cleaning, upsert
from tidemark.plans import streams
from tidemark.plans.models import raw_price_changes
from tidemark.streaming import bars, vectors

SCHEMA = ("symbol string, bar_date string, open double, high double, low double, close double, "
          "adj_close double, volume double, run_id bigint, fetched_at timestamp_ntz")
WRITES = ("vector_id string, values array<float>, "
          "metadata struct<title:string,release_date:string,movie_id:string>, upserted_at timestamp_ntz")


def bar(day, close, run_id, hour):
    return ("AAA", f"2024-01-{day:02d}", close, close + 1, close - 1, close, close, 10.0, run_id,
            dt.datetime(2024, 1, 20, hour))


def batch_table(spark, rows):
    clean = cleaning.clean_bars_with_order(spark.createDataFrame(rows, SCHEMA))
    return upsert.raw_price_rows(upsert.latest_per_key(clean))


def measures(df):
    return sorted((r["symbol"], r["date"], r["open"], r["close"], r["volume"]) for r in df.collect())


def closes(table):
    return sorted(float(r["close"]) for r in bars.raw_table(table).collect())


class Feed:
    """A landing folder and the stream that applies it."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.files = spark, folder, 0
        self.table = raw_price_changes(spark, os.path.join(folder, "tables"))

    def land(self, *rows):
        self.files += 1
        self.spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{self.folder}/landing/run{self.files}")

    def apply(self, checkpoint="checkpoint"):
        bars.run_bar_stream(f"{self.folder}/landing/*", self.table, f"{self.folder}/{checkpoint}")


def test_restart_and_late_files(spark, scratch_dir):
    feed = Feed(spark, scratch_dir)
    first = [bar(2, 10.0, 1, 3), bar(3, 11.0, 1, 3)]
    second = [bar(3, 12.0, 2, 5), bar(4, 13.0, 2, 5), bar(2, 9.0, 3, 1)]   # late, older fetch for day 2
    feed.land(*first)
    feed.apply()
    assert measures(bars.raw_table(feed.table)) == measures(batch_table(spark, first))
    feed.land(*second)
    feed.apply()                                                    # restart: new file only
    want = measures(batch_table(spark, first + second))
    assert measures(bars.raw_table(feed.table)) == want
    feed.apply()                                                    # nothing new: unchanged
    assert measures(bars.raw_table(feed.table)) == want


def test_only_news_are_appended(spark, scratch_dir):
    feed = Feed(spark, scratch_dir)
    feed.land(bar(2, 10.0, 1, 3), bar(2, 10.5, 2, 4))
    feed.apply()
    assert feed.table.changes().count() == 1
    # A replayed file, an older delivery of day 2 and a bar that cleaning drops are no news; day 3 is.
    feed.land(bar(2, 10.0, 1, 3), bar(2, 10.5, 2, 4))
    feed.apply()
    feed.land(bar(2, 9.0, 0, 1), bar(3, 8.0, 0, 1), bar(5, float("nan"), 3, 5))
    feed.apply()
    assert feed.table.changes().count() == 2
    assert closes(feed.table) == [8.0, 10.5]
    feed.land()
    feed.apply()
    assert closes(feed.table) == [8.0, 10.5]


def test_a_new_checkpoint_changes_nothing(spark, scratch_dir):
    feed = Feed(spark, scratch_dir)
    for day, close in ((2, 10.0), (3, 11.0)):
        feed.land(bar(day, close, 1, 5))
        feed.apply()
    feed.apply("second-checkpoint")
    assert closes(feed.table) == [10.0, 11.0]
    copied = feed.table.copy_live_rows(os.path.join(scratch_dir, "copied"))
    assert copied.changes().count() == 2 < feed.table.changes().count()
    assert closes(copied) == [10.0, 11.0]


def test_a_close_that_does_not_fit_erases_nothing(spark, scratch_dir):
    feed = Feed(spark, scratch_dir)
    feed.land(bar(2, 10.0, 1, 3))
    feed.land(bar(2, 1e12, 2, 4))
    feed.apply()
    assert closes(feed.table) == [10.0]


def test_streams_over_empty_tables_return_typed_tables(spark, scratch_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch_dir}/vendor_bars.parquet")
    spark.createDataFrame([], WRITES).write.parquet(f"{scratch_dir}/vector_upserts.parquet")
    spark.createDataFrame([], "payload_id long, symbol string, requested_at timestamp_ntz, http_status int, body string"
                          ).write.parquet(f"{scratch_dir}/quote_payloads.parquet")
    for job, columns in ((streams.incremental_bar_upsert, list(upsert.RAW_COLUMNS)),
                         (streams.vector_upsert_stream, ["vector_id", "values", "metadata", "upserted_at"]),
                         (streams.quote_payload_stream, ["symbol", "date", "open", "high", "low", "close", "volume"])):
        table = job(spark, scratch_dir)
        assert (table.columns, table.count()) == (columns, 0)


def test_vector_stream_late_write_loses(spark, scratch_dir):
    t = dt.datetime(2025, 1, 1)
    tables = vectors.VectorTables(spark, f"{scratch_dir}/tables")
    a, b = [1.0] + [0.0] * 383, [0.0, 1.0] + [0.0] * 382
    newer = [("m-1", a, None, t + dt.timedelta(hours=1))]
    older = [("m-1", b, None, t), ("m-2", None, None, t), ("m-3", [1.0, 2.0], None, t)]
    for i, rows in enumerate((newer, older, older)):
        spark.createDataFrame(rows, WRITES).write.parquet(f"{scratch_dir}/landing/{i}")
        vectors.run_vector_stream(f"{scratch_dir}/landing/*", tables, f"{scratch_dir}/checkpoint")
    vectors.run_vector_stream(f"{scratch_dir}/landing/*", tables, f"{scratch_dir}/second-checkpoint")
    rows = tables.read().collect()
    assert [(r["vector_id"], r["values"]) for r in rows] == [("m-1", a)]
    rejected = {r["reason"]: r["rows"] for r in vectors.rejected_total(tables).collect()}
    assert rejected == {"null_values": 1, "wrong_dimension": 1}
