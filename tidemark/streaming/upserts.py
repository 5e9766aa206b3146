"""Keyed upserts of landed files with Structured Streaming.

Landed files are read as a stream; progress and the newest row of every key live in the query's
checkpoint.  Spark's state decides per batch which rows are news: a row that is older than the
newest one of its key, or a copy of it, is not passed on.  The news are appended to a change table,
whose live rows are the newest per key, so replays, restarts and late files give the same
table, also with a new checkpoint.  No watermark is used: late corrections must still win.

At scale, set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider, which keeps the
state on disk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.store import ChangeTable


def landed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files under ``source`` as a stream."""
    schema = spark.read.parquet(source).schema
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isFile(path):
        # A single landed file is watched through a one-name glob, so the file
        # source treats its folder, not the file, as the base path.
        source = f"{path.getParent().toString()}/{{{path.getName()}}}"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def news(rows: DataFrame, keys: tuple[str, ...], order: tuple[str, ...]) -> DataFrame:
    """Of a stream, the rows that are newer than all earlier ones of their key; one per key and batch."""
    others = [c for c in rows.columns if c not in keys]
    # Of equal rows the first to arrive stays, so a copy in a later batch is no news.
    now = F.unix_micros(F.current_timestamp())
    newest = F.max_by(F.struct(*others, "_arrival"), F.struct(*order, -F.col("_arrival")))
    found = rows.withColumn("_arrival", now).groupBy(*keys).agg(newest.alias("row")).filter(F.col("row._arrival") == now)
    return found.select(*keys, *(F.col("row")[c].alias(c) for c in others))


def run_upsert_stream(table: ChangeTable, source: str, checkpoint: str, prepare: Callable[[DataFrame], DataFrame],
                      max_files_per_trigger: int | None = None) -> None:
    """Upsert all landed files not yet applied into ``table``, then stop.

    ``prepare`` turns landed rows into rows of the table, one by one.
    """
    rows = prepare(landed_stream(table.spark, source, max_files_per_trigger))
    table.create()
    query = (news(rows, table.keys, table.order).writeStream.outputMode("update")
             .foreachBatch(lambda batch, _: table.append(batch))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
