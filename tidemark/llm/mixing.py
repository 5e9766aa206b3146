"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in a shuffled order that only depends on
the documents.  A document's virtual finish time is the number of words that its
source has sent when it counts as sent, divided by the source's weight.  It counts as sent once
most of it is, so a source misses its share by half a document at most, not by a whole one.  A source that
runs out starts again, at most ``MAX_PASSES`` times in all.  All documents are sorted by that time
over the cluster, and the order is cut where the total budget is spent.  Each source has then sent its
weighted share, and what an exhausted source cannot send has gone to the others by weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .storage import put_back, set_aside, written
from .text import words

#: How often a source's documents may be used.
MAX_PASSES = 3

#: Parts into which each source's queue is cut by its shuffled order, so that the
#: running word count of a large source is not made in one task.
QUEUE_PARTS = 1024


def cycled_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """``sources`` with weights 1, 2, ... ``cycle``, repeating, in code-point order, NULL last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", (rank - 1) % cycle + 1)


def source_targets(sources: DataFrame) -> DataFrame:
    """Words each source sends: source, source_size, weight and target.

    ``sources`` has source, source_size and weight; all sizes together are the budget.
    A source's queue is exhausted at time MAX_PASSES * source_size / weight.
    If the sources before one in that order are exhausted and the rest send by weight, the
    budget lasts until ``spent_at``; no assumption can overstate it, so the largest value is
    the true time.  The running sums see one row per source in one task.
    """
    cap = MAX_PASSES * F.col("source_size")
    order = Window.orderBy(cap / F.col("weight"), F.col("source"))
    before, after = (order.rowsBetween(Window.unboundedPreceding, -1),
                     order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sources = (sources.withColumn("budget", F.sum("source_size").over(everything))
               .withColumn("spent_at", (F.col("budget") - F.coalesce(F.sum(cap).over(before), F.lit(0)))
                           / F.sum("weight").over(after))
               .withColumn("end", F.max("spent_at").over(everything)))
    return sources.select("source", "source_size", "weight", F.least(
        cap.cast("double"), F.col("weight") * F.coalesce(F.col("end"), F.lit(0.0))).alias("target"))


def _finish(turn: Column | int) -> Column:
    """The time at which a document is sent in its source's pass number ``turn``, from 0."""
    return (turn * F.col("source_size") + F.col("sent") - F.col("size") / 2) / F.col("weight")


def _times() -> list[Column]:
    """A document's finish times with its key, pass by pass; a source without words makes one pass only."""
    return [F.when(F.lit(turn == 0) | (F.col("source_size") > 0), F.struct(_finish(turn).alias("finish"), F.col("_key")))
            for turn in range(MAX_PASSES)]


def _last_served(queued: DataFrame) -> Column:
    """Finish time and key of the last document before the budget is spent, all sources together.

    Documents are sorted into ranges of finish time.  Whole ranges are added up first, so only the one in
    which the budget runs out is sorted within.
    """
    served = queued.select("size", F.explode(F.array_compact(F.array(*_times()))).alias("time")).select("size", "time.*")
    served = written(served.repartitionByRange("finish", "_key").withColumn("range", F.spark_partition_id()), "served-documents")
    ranges = served.groupBy("range").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("words")
    budget = queued.groupBy("source").agg(F.first("source_size").alias("words")).agg(F.sum("words")).scalar()
    ranges = ranges.select("range", before.alias("before"), "words", budget.alias("budget"))
    last = ranges.filter("before <= budget").agg(F.max("range")).scalar()
    so_far = Window.partitionBy("range").orderBy("finish", "_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cut = (served.filter(F.col("range") == last).join(F.broadcast(ranges), "range")
           .withColumn("sent", F.col("before") + F.sum("size").over(so_far) - F.col("size") / 2)
           .filter("sent <= budget").select("finish", "_key"))
    # If the first document of that range is already beyond the budget, the one before it is the last.
    earlier = served.filter(F.col("range") < last).select("finish", "_key")
    return cut.union(earlier).agg(F.max(F.struct("finish", "_key"))).scalar()


def schedule(docs: DataFrame, weights: DataFrame | None = None, size: Column | None = None,
             seed: int = 0) -> DataFrame:
    """``docs`` with size, source_size, weight, target, sent (words its source has sent at
    its end in the first pass) and copies (how often the mix takes it).

    Documents without words are taken as often as their place in the queue says and add
    nothing.  ``target`` says what a source's share is; the choice comes from the global order alone.  ``size`` defaults to
    the words of the text.  A NULL source is a source.  ``weights`` has source and weight, one
    row per source; without it all weights follow ``cycled_weights``.  Input columns
    with the names of the added ones are replaced.
    """
    queued = _queues(docs, weights, size, seed)
    last = _last_served(queued)
    queued = queued.withColumn("_last", last)
    copies = sum(F.coalesce(time <= F.col("_last"), F.lit(False)).cast("int") for time in _times())
    return queued.withColumn("copies", copies).drop("_key", "_last")


def _queues(docs: DataFrame, weights: DataFrame | None, size: Column | None, seed: int) -> DataFrame:
    """``docs`` with size, source_size, weight, target, sent and the shuffled order's ``_key``."""
    size = F.size(words(F.col("text"))) if size is None else size
    key = F.xxhash64("doc_id", "text", F.lit(seed))
    added = ("size", "source_size", "weight", "target", "sent", "copies")
    rows = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c.lower() not in added),
                       size.cast("long").alias("size"), key.alias("_key"),
                       F.pmod(key, F.lit(QUEUE_PARTS)).cast("int").alias("_part"))
    parts = rows.groupBy("source", "_part").agg(F.sum("size").alias("part_size"))
    totals = parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    if weights is None:
        totals = cycled_weights(totals)
    else:
        given = weights.select(F.col("source").alias("_given"), F.col("weight").cast("double"))
        totals = totals.join(given, F.col("source").eqNullSafe(F.col("_given"))).drop("_given")
    targets = source_targets(totals).withColumnRenamed("source", "_of")
    queue = Window.partitionBy("source").orderBy("_part")
    parts = parts.withColumn("before", F.sum("part_size").over(
        queue.rowsBetween(Window.unboundedPreceding, 0)) - F.col("part_size"))
    parts = parts.join(targets, F.col("source").eqNullSafe(F.col("_of"))).select(
        F.coalesce("source", F.lit("")).alias("_source"), F.col("source").isNull().alias("_null"),
        F.col("_part"), "before", "source_size", "weight", "target")
    within = Window.partitionBy("_source", "_null", "_part").orderBy("_key", "size")
    rows = (rows.withColumns({"_source": F.coalesce("source", F.lit("")), "_null": F.col("source").isNull()})
            .withColumn("_sent", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
            .join(parts, ["_source", "_null", "_part"]))
    return rows.withColumn("sent", F.col("before") + F.col("_sent")).drop("_source", "_null", "_part", "_sent", "before")


def mix(docs: DataFrame, weights: DataFrame | None = None, seed: int = 0) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, one row per copy taken, in serving order."""
    used = ("doc_id", "text", "source")
    taken = schedule(set_aside(docs, *used), weights, seed=seed).filter(F.col("copies") > 0)
    served = taken.withColumn("_pass", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    return served.orderBy(_finish(F.col("_pass")), "source", "doc_id").select(*put_back(served, docs.columns, *used))
