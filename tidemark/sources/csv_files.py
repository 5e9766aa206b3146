"""Headered CSV extracts: typed bulk loads that load each file once, and exports that
read back unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SESSION_TABLE_SCHEMAS = {
    "user_session_channel": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("channel", T.StringType()),
    ]),
    "session_timestamp": T.StructType([
        T.StructField("session_id", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
    ]),
}
# Most characters a text column of the session tables may hold.
MAX_TEXT = 32


def read_typed_csv(spark: SparkSession, paths: list[str] | str, schema: T.StructType) -> DataFrame:
    """Read headered CSV by column position into ``schema``.

    Fields may be quoted with ``"``; an empty field is NULL.  A value that does
    not fit its type fails the read (FAILFAST) instead of becoming NULL.
    """
    return (spark.read.schema(schema)
            .option("header", True).option("quote", '"').option("escape", '"')
            .option("multiLine", True).option("mode", "FAILFAST")
            .option("enforceSchema", True)
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
            .csv(paths))


def write_csv(df: DataFrame, path: str) -> None:
    """Write headered CSV; fields with commas, quotes, line breaks or edge spaces are quoted."""
    (df.write.mode("errorifexists").option("header", True)
     .option("quote", '"').option("escape", '"').option("quoteAll", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", '""').csv(path))


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headered CSV with inferred types, keeping quoted line breaks and edge spaces."""
    return (spark.read.option("header", True).option("inferSchema", True)
            .option("multiLine", True).option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def session_violations(df: DataFrame, table: str) -> F.Column:
    """Condition for a row breaking the typed session table contract."""
    if table == "user_session_channel":
        return (F.col("user_id").isNull() | F.col("session_id").isNull()
                | (F.char_length("session_id") > MAX_TEXT) | (F.char_length("channel") > MAX_TEXT))
    return F.col("session_id").isNull() | (F.char_length("session_id") > MAX_TEXT)
