"""Session summary: channels joined to session start times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUMMARY_COLUMNS = ("user_id", "session_id", "channel", "ts")


def session_summary(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Inner equi-join on the exact session id text.

    Every matching pair of rows is kept, so repeated ids multiply and NULL ids
    never match.  Spark picks broadcast or sort-merge from the sizes it sees at
    run time, and adaptive execution splits a skewed session id.
    """
    return (channels.select("user_id", "session_id", "channel")
            .join(timestamps.select("session_id", "ts"), "session_id", "inner")
            .select(*SUMMARY_COLUMNS))


# Typed contract of the session-channel table: column, type, default when the column is absent.
CHANNEL_CONTRACT = (("user_id", "bigint", None), ("session_id", "string", None),
                    ("channel", "string", "direct"))


def conform_channels(df: DataFrame) -> DataFrame:
    """Rows in the session-channel table's types.

    A column missing from the extract takes its default ('direct' for channel);
    a NULL value in a present column stays NULL.  Values that do not fit the
    type become NULL and are then counted by the contract check.
    """
    cols = []
    for name, dtype, default in CHANNEL_CONTRACT:
        if name in df.columns:
            cols.append(F.col(name).try_cast(dtype).alias(name))
        else:
            cols.append(F.lit(default).cast(dtype).alias(name))
    return df.select(*cols)


def weekly_channel_users(summary: DataFrame) -> DataFrame:
    """Distinct users and sessions per week (from Monday) and channel.

    Channels differ by neither case nor white space around them; NULL and blank ones are one
    group, shown as NULL.  Sessions without a time are left out.
    """
    channel = F.nullif(F.lower(F.regexp_replace("channel", r"(?U)^\s+|\s+$", "")), F.lit(""))
    return (summary.filter("ts is not null")
            .groupBy(F.trunc(F.to_date("ts"), "week").alias("week"), channel.alias("channel"))
            .agg(F.countDistinct("user_id").alias("users"), F.countDistinct("session_id").alias("sessions")))


def user_retention(summary: DataFrame) -> DataFrame:
    """How many users of each monthly cohort have a session in each later month.

    A user's cohort is the month of their earliest session.  Sessions without a user or time are left out.  Each task reduces
    a user's sessions to their months before the shuffle.
    """
    months = (summary.filter("user_id is not null and ts is not null")
              .groupBy("user_id").agg(F.collect_set(F.trunc(F.to_date("ts"), "month")).alias("months")))
    active = (months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
              .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_users")))
    # In the cohort's own month all of its users are active.
    users = F.first("active_users").over(Window.partitionBy("cohort_month").orderBy("month"))
    since = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    return active.select("cohort_month", since.cast("int").alias("months_since"), users.alias("cohort_users"),
                         "active_users", (F.col("active_users") / users).alias("retention"))


def publishing_outcomes(summary: DataFrame, max_chars: int = 32) -> DataFrame:
    """The distinct rows of the summary, each with its outcome.

    ``invalid``: no user, or a session id or channel over ``max_chars`` characters.  ``conflict``: another
    valid row has the session id; none of them is preferred.  ``published``: the rest.
    """
    long = F.greatest(F.char_length("session_id"), F.char_length("channel")) > max_chars
    rows = summary.select(*SUMMARY_COLUMNS).distinct().withColumn(
        "valid", F.col("user_id").isNotNull() & ~F.coalesce(long, F.lit(False)))
    repeated = rows.filter("valid").groupBy("session_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    outcome = F.when(~F.col("valid"), "invalid").when(F.col("n").isNotNull(), "conflict").otherwise("published")
    return rows.join(repeated, "session_id", "left").select(*SUMMARY_COLUMNS, outcome.alias("outcome"))
