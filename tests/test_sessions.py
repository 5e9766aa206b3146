"""Session join, key audits and audited publishing on rows built here."""

from __future__ import annotations

import datetime as dt
import os

from tidemark.operators import quality, sessions
from tidemark.operators.sessions import session_summary
from tidemark.plans.sessions import audit_and_publish, load_session_csvs, repair_and_publish
from tidemark.plans.store import TableStore

CH = "user_id bigint, session_id string, channel string"
TS = "session_id string, ts timestamp_ntz"
T = dt.datetime(2025, 3, 1, 12)


def test_join_drops_unmatched(spark):
    ch = spark.createDataFrame([(1, "s1", "web"), (2, "s2", "ads"), (3, "s3", "web")], CH)
    ts = spark.createDataFrame([("s1", T), ("s2", T), ("s4", T)], TS)
    assert sorted(r["session_id"] for r in session_summary(ch, ts).collect()) == ["s1", "s2"]


def test_audits_and_publish(spark, scratch_dir):
    ch = spark.createDataFrame([(1, "s1", "web"), (2, "s2", "ads"), (3, "s3", "web")], CH)
    good = session_summary(ch, spark.createDataFrame([("s1", T), ("s2", T), ("s4", T)], TS))
    store = TableStore(spark, scratch_dir)
    first = audit_and_publish(store, "session_summary", good, "session_id").collect()[0]
    assert first["published"] and first["candidate_rows"] == 2 and first["duplicate_ids"] == 0
    live_before = sorted(tuple(r) for r in store.read("session_summary").collect())

    bad = session_summary(ch, spark.createDataFrame([("s1", T), ("s1", T), ("s2", T)], TS))
    top = quality.most_repeated_key(bad, "session_id").collect()[0]
    assert (top["session_id"], top["cnt"], top["passed"]) == ("s1", 2, False)
    dup = quality.duplicate_key_count(bad, "session_id").collect()[0]
    assert (dup["duplicate_keys"], dup["duplicated_rows"], dup["passed"]) == (1, 2, False)
    second = audit_and_publish(store, "session_summary", bad, "session_id").collect()[0]
    assert not second["published"]
    assert sorted(tuple(r) for r in store.read("session_summary").collect()) == live_before


def test_empty_input_audits(spark):
    empty = spark.createDataFrame([], "session_id string")
    top = quality.most_repeated_key(empty, "session_id").collect()[0]
    assert (top["session_id"], top["cnt"], top["passed"]) == (None, 0, True)
    dup = quality.duplicate_key_count(empty, "session_id").collect()
    assert [tuple(r) for r in dup] == [(0, 0, True)]


def test_null_ids_group_together(spark):
    df = spark.createDataFrame([(None,), (None,), ("b",), ("a",), ("a",)], "session_id string")
    top = quality.most_repeated_key(df, "session_id").collect()[0]
    assert (top["session_id"], top["cnt"]) == (None, 2)


def test_contract_counts(spark):
    df = spark.createDataFrame([(None, "s" * 33, "c" * 33), (1, None, None), (2, "ok", " Bing ")], CH)
    got = {r["rule"]: r["violations"] for r in quality.conform_session_channel(df).collect()}
    assert got == {"user_id_not_null": 1, "session_id_not_null": 1, "session_id_max_32": 1,
                   "channel_max_32": 1}


def write_csv(path, header, lines):
    import os
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write(header + "\n" + "".join(line + "\n" for line in lines))


def test_csv_load_once_and_all_or_nothing(spark, scratch_dir):
    ch_dir, ts_dir = f"{scratch_dir}/in/ch", f"{scratch_dir}/in/ts"
    write_csv(ch_dir, "user_id,session_id,channel", ['1,s1,"web, paid"', "2,s2,", "2,s2,"])
    write_csv(ts_dir, "session_id,ts", ["s1,2025-03-01 12:00:00", "s2,"])
    store = TableStore(spark, f"{scratch_dir}/tables")
    files = {"user_session_channel": ch_dir, "session_timestamp": ts_dir}
    first = {r["table_name"]: tuple(r)[1:] for r in load_session_csvs(spark, store, files).collect()}
    assert first == {"user_session_channel": (3, 0, 3, True), "session_timestamp": (2, 0, 2, True)}
    again = {r["table_name"]: tuple(r)[1:] for r in load_session_csvs(spark, store, files).collect()}
    assert again["user_session_channel"] == (0, 0, 0, True)
    from tidemark.plans.sessions import read_loaded
    channels = read_loaded(store, "user_session_channel").collect()
    assert len(channels) == 3 and {r["channel"] for r in channels} == {"web, paid", None}

    bad_dir = f"{scratch_dir}/in/bad"
    write_csv(bad_dir, "user_id,session_id,channel", [",s9,web", "5,s5,web"])
    third = {r["table_name"]: tuple(r)[1:] for r in
             load_session_csvs(spark, store, {"user_session_channel": bad_dir,
                                              "session_timestamp": ts_dir}).collect()}
    assert third["user_session_channel"] == (2, 1, 0, False)
    assert read_loaded(store, "user_session_channel").count() == 3


def test_conform_channels_defaults_only_absent_columns(spark):
    from tidemark.operators.sessions import conform_channels
    no_channel = spark.createDataFrame([("1", "s1")], "user_id string, session_id string")
    assert [tuple(r) for r in conform_channels(no_channel).collect()] == [(1, "s1", "direct")]
    with_null = spark.createDataFrame([("x", "s2", None)], "user_id string, session_id string, channel string")
    assert [tuple(r) for r in conform_channels(with_null).collect()] == [(None, "s2", None)]


def test_weekly_channel_users(spark):
    monday, sunday = dt.datetime(2025, 3, 3), dt.datetime(2025, 3, 2, 23)
    ch = spark.createDataFrame([(1, "a", " Google "), (1, "b", "google"), (2, "b", "google"), (None, "c", " "),
                                (3, "c", None), (4, "d", "google"), (1, "a", " Google ")], CH)
    ts = spark.createDataFrame([("a", monday), ("b", monday), ("b", sunday), ("c", monday), ("d", None)], TS)
    got = {(str(r["week"]), r["channel"]): (r["users"], r["sessions"])
           for r in sessions.weekly_channel_users(session_summary(ch, ts)).collect()}
    assert got == {("2025-03-03", "google"): (2, 2), ("2025-02-24", "google"): (2, 1), ("2025-03-03", None): (1, 1)}


def test_a_load_that_stops_half_way_is_not_seen(spark, scratch_dir):
    from tidemark.plans.sessions import read_loaded
    store = TableStore(spark, scratch_dir)
    for name, rows in (("a", "1,s1,Google\n"), ("b", "s1,2025-01-01 00:00:00\n")):
        os.makedirs(f"{scratch_dir}/in/{name}")
        with open(f"{scratch_dir}/in/{name}/1.csv", "w") as out:
            out.write("header,line,x\n" if name == "a" else "header,line\n")
            out.write(rows)
    files = {"user_session_channel": f"{scratch_dir}/in/a", "session_timestamp": f"{scratch_dir}/in/b"}
    load_session_csvs(spark, store, files)
    read_loaded(store, "user_session_channel").selectExpr("*", "'unfinished' AS load_id").write.mode("append").parquet(
        store.table_dir("user_session_channel"))
    assert [read_loaded(store, table).count() for table in files] == [1, 1]


def test_retention_counts_users_once_per_month(spark):
    at = dt.datetime
    rows = [(1, "a", "web", at(2024, 12, 31, 23)), (1, "b", "ads", at(2025, 2, 1)), (1, "c", None, at(2025, 2, 9)),
            (2, "d", "web", at(2024, 12, 1)), (2, "d", "web", at(2024, 12, 1)), (3, "b", "web", at(2025, 2, 1)),
            (None, "e", "web", at(2024, 1, 1)), (2, "f", "web", None)]
    got = sessions.user_retention(spark.createDataFrame(rows, CH + ", ts timestamp_ntz")).collect()
    december, february = dt.date(2024, 12, 1), dt.date(2025, 2, 1)
    assert sorted(map(tuple, got)) == [(december, 0, 2, 2, 1.0), (december, 2, 2, 1, 0.5), (february, 0, 1, 1, 1.0)]


def test_repair_publishes_sound_rows_and_holds_back_the_rest(spark, scratch_dir):
    rows = [(1, "same", "web", T), (1, "same", "web", T), (1, "both", "web", T), (2, "both", "web", T),
            (3, "null", None, None), (3, "null", None, None), (4, "ok", "web", T), (None, "ok", "web", T),
            (5, "long", "é" * 32, T), (5, "too long", "é" * 33, T), (6, "x" * 33, None, T), (7, "time", "web", T), (7, "time", "web", None)]
    store = TableStore(spark, scratch_dir)
    summary = spark.createDataFrame(rows, CH + ", ts timestamp_ntz")
    for _ in range(2):
        judged = repair_and_publish(store, summary).collect()
        assert len(judged) == len(set(rows))
        outcomes = {(r["user_id"], r["session_id"]): r["outcome"] for r in judged}
        assert outcomes == {(1, "same"): "published", (1, "both"): "conflict", (2, "both"): "conflict", (3, "null"): "published",
                            (4, "ok"): "published", (None, "ok"): "invalid", (5, "long"): "published", (5, "too long"): "invalid",
                            (6, "x" * 33): "invalid", (7, "time"): "conflict"}
        assert sorted(r["session_id"] for r in store.read("session_summary").collect()) == ["long", "null", "ok", "same"]
        assert store.read("quarantined_sessions").count() == 7
