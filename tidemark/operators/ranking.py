"""Top-n per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_n(df: DataFrame, n: int, group: str = "symbol", order: str = "date") -> DataFrame:
    """Each group's ``n`` newest rows with ``rank`` 1 for the newest.

    ``row_number() <= n`` over a window is planned with a group limit on both
    sides of the shuffle, so at most ``n`` rows per group and task are moved.
    """
    w = Window.partitionBy(group).orderBy(F.col(order).desc())
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
