"""URL filters with a history: every capture is judged by the lists of its own time.

A list entry names a host (and with it all hosts below it) and says from which
moment on it is listed or no longer listed.  Each entry's changes become validity
intervals, and a capture is blocked if any interval that holds its fetch time covers its
host or a parent of it.  Everything is a Spark expression; intervals and captures meet in an
equi-join on the host, in which adaptive execution splits busy hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """The lower-cased host of a URL, without user, port or final dot; NULL if it has none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Entries (host, listed, changed_at) as intervals (host, valid_from, valid_to) in which the host is listed.

    An interval holds its start but not its end; an open one has no end.  Of changes of a
    host at one moment, a listing wins.  Entries without host, state or time are ignored.
    """
    changes = (entries.filter("host is not null and listed is not null and changed_at is not null")
               .groupBy(F.lower("host").alias("host"), "changed_at").agg(F.max("listed").alias("listed")))
    order = Window.partitionBy("host").orderBy("changed_at")
    return (changes.withColumn("valid_to", F.lead("changed_at").over(order)).filter("listed")
            .select("host", F.col("changed_at").alias("valid_from"), "valid_to"))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Per distinct capture (page_id, url, fetched_at): host, blocked, n_listings and listed_host.

    ``listed_host`` is the longest listed host that covers the capture.  A capture without host or
    fetch time is not blocked.
    """
    seen = captures.select("page_id", "url", "fetched_at").distinct().withColumn("host", host_of(F.col("url")))
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = seen.filter("host is not null and fetched_at is not null").withColumn("covering", F.explode(above))
    intervals = validity_intervals(entries).withColumnRenamed("host", "covering")
    found = (asked.join(intervals, "covering")
             .filter("fetched_at >= valid_from and (valid_to is null or fetched_at < valid_to)")
             .groupBy("page_id", "url", "fetched_at")
             .agg(F.count("*").alias("n_listings"), F.max_by("covering", F.length("covering")).alias("listed_host")))
    on = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("page_id", "url", "fetched_at")]
    return seen.alias("a").join(found.alias("b"), on, "left").select(
        "a.page_id", "a.url", "a.fetched_at", "a.host", F.col("n_listings").isNotNull().alias("blocked"),
        F.coalesce("n_listings", F.lit(0)).alias("n_listings"), "listed_host")
