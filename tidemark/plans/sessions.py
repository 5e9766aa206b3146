"""Session jobs: typed loads, the joined summary, key audits and audited publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import quality
from ..operators.sessions import publishing_outcomes
from ..operators.sessions import session_summary as join_sessions
from ..operators.sessions import user_retention as cohort_retention
from ..operators.sessions import weekly_channel_users as channel_weeks
from ..session import run_id
from ..sources.csv_files import SESSION_TABLE_SCHEMAS, read_typed_csv, session_violations
from ..sources.tables import read_table
from .store import TableStore, job_root

SUMMARY_TABLE = "session_summary"


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    return join_sessions(read_table(spark, root, "user_session_channel"),
                         read_table(spark, root, "session_timestamp"))


def weekly_channel_users(spark: SparkSession, root: str) -> DataFrame:
    """Weekly users and sessions of every marketing channel."""
    return channel_weeks(session_summary(spark, root))


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Returning users per monthly cohort."""
    return cohort_retention(session_summary(spark, root))


def most_repeated_key(spark: SparkSession, root: str) -> DataFrame:
    return quality.most_repeated_key(session_summary(spark, root), "session_id")


def duplicate_key_count(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_key_count(session_summary(spark, root), "session_id")


def conform_session_channel(spark: SparkSession, root: str) -> DataFrame:
    """Contract violations of the channel extract; the typed target tables are created if absent."""
    store = TableStore(spark, job_root(spark, "sessions", root))
    for name, schema in SESSION_TABLE_SCHEMAS.items():
        store.ensure_exists(name, spark.createDataFrame([], schema))
    return quality.conform_session_channel(read_table(spark, root, "user_session_channel"))


def audit_and_publish(store: TableStore, name: str, candidate_rows: DataFrame,
                      key: str) -> DataFrame:
    """Write a candidate under a per-run name, audit its key on the written rows, and
    publish it only when no key repeats.  The published table is created empty if
    absent; a failed audit leaves it as it was.  Returns one audit row."""
    store.ensure_exists(name, candidate_rows)
    path = store.write_candidate(name, candidate_rows)
    written = store.spark.read.parquet(path)
    top = quality.most_repeated_key(written, key)
    dups = quality.duplicate_key_count(written, key)
    audit = (written.agg(F.count(F.lit(1)).alias("candidate_rows"))
             .select("candidate_rows", top.select(key).scalar().alias("top_session_id"),
                     top.select("cnt").scalar().alias("top_count"),
                     dups.select("duplicate_keys").scalar().alias("duplicate_ids"))
             .withColumn("published", F.col("duplicate_ids") == 0))
    result = audit.collect()[0]
    if result["published"]:
        store.publish_candidate(name, path)
    return audit.sparkSession.createDataFrame([result], audit.schema)


def session_elt(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, job_root(spark, "sessions", root))
    return audit_and_publish(store, SUMMARY_TABLE, session_summary(spark, root), "session_id")


def repair_and_publish(store: TableStore, summary: DataFrame) -> DataFrame:
    """Publish what is sound of a summary and write the rest to the table ``quarantined_sessions``.

    Returns all distinct rows with their outcome.  The published rows still pass the key audit
    before they replace the table; if it fails, the table stays and an error is raised.
    """
    judged = store.spark.read.parquet(store.write_candidate("session_outcomes", publishing_outcomes(summary)))
    store.write_version("quarantined_sessions", judged.filter("outcome != 'published'"))
    sound = judged.filter("outcome = 'published'").drop("outcome")
    if not audit_and_publish(store, SUMMARY_TABLE, sound, "session_id").collect()[0]["published"]:
        raise RuntimeError("the repaired session summary still repeats a session id")
    return judged


def session_repair_publish(spark: SparkSession, root: str) -> DataFrame:
    """The session summary's rows with their outcome; sound ones are published although others conflict."""
    store = TableStore(spark, job_root(spark, "repaired_sessions", root))
    return repair_and_publish(store, session_summary(spark, root))


COMMITS = "committed_loads"
COMMITS_SCHEMA = "load_id string, table_name string, file string"


def _commits(store: TableStore) -> DataFrame:
    return store.spark.read.schema(COMMITS_SCHEMA).parquet(store.table_dir(COMMITS))


def read_loaded(store: TableStore, table: str) -> DataFrame:
    """The rows of a session table that committed loads brought."""
    schema = SESSION_TABLE_SCHEMAS[table]
    rows = store.spark.read.schema(T.StructType([*schema, T.StructField("load_id", T.StringType())])).parquet(
        store.table_dir(table))
    return rows.join(_commits(store).select("load_id").distinct(), "load_id", "left_semi").select(*schema.names)


def load_session_csvs(spark: SparkSession, store: TableStore,
                      files: dict[str, str]) -> DataFrame:
    """Bulk-load headered CSV extracts into the typed session tables, all or nothing.

    ``files`` maps a table name to a CSV file or folder.  Files that a committed load
    has brought are skipped.  If any new row breaks the contract (NULL user or session id, a text over 32
    characters) neither table changes.  Otherwise the new rows are appended to both tables under
    one load id, and one record of the load, written last, makes them visible together.  A load that
    dies half-way leaves both tables as before, and is done again from its files.
    Returns one row per table: file_rows, violations, loaded_rows, loaded.
    """
    for name, schema in SESSION_TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).withColumn("load_id", F.lit("")).write.mode("ignore").parquet(store.table_dir(name))
    spark.createDataFrame([], COMMITS_SCHEMA).write.mode("ignore").parquet(store.table_dir(COMMITS))
    load_id, staged, stats = run_id(), {}, {}
    for table, path in files.items():
        schema = SESSION_TABLE_SCHEMAS[table]
        found = [(load_id, table, f) for f in read_typed_csv(spark, path, schema).inputFiles()]
        new = [r["file"] for r in spark.createDataFrame(found, COMMITS_SCHEMA).join(_commits(store), "file", "left_anti").collect()]
        rows = read_typed_csv(spark, new, schema) if new else spark.createDataFrame([], schema)
        counts = rows.agg(F.count(F.lit(1)).alias("n"),
                          F.count_if(session_violations(rows, table)).alias("bad")).collect()[0]
        staged[table] = (rows, new)
        stats[table] = (int(counts["n"]), int(counts["bad"]))
    ok = all(bad == 0 for _, bad in stats.values())
    commits = [(load_id, table, f) for table, (_, new) in staged.items() for f in new]
    if ok and commits:
        for table, (rows, new) in staged.items():
            if new:
                rows.withColumn("load_id", F.lit(load_id)).write.mode("append").parquet(store.table_dir(table))
        spark.createDataFrame(commits, COMMITS_SCHEMA).coalesce(1).write.mode("append").parquet(store.table_dir(COMMITS))
    out = [(t, n, bad, n if ok else 0, ok) for t, (n, bad) in stats.items()]
    return spark.createDataFrame(
        out, "table_name string, file_rows bigint, violations bigint, loaded_rows bigint, "
             "loaded boolean")
