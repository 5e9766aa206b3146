"""Intermediate tables of the corpus jobs, written under the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import run_id, shared_root


def new_folder(df: DataFrame, name: str) -> str:
    """A fresh folder in the shared folder for one table of one run."""
    return f"{shared_root(df.sparkSession)}/tidemark/llm/{name}-{run_id()}"


def written(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet and read it back.

    The result depends on files only, so losing an executor afterwards repeats
    none of the work before the write.
    """
    path = new_folder(df, name)
    writer = df.write.option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_aside(df: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns, with all others in the column ``_aside``, where no added column can overwrite them."""
    others = [F.col(f"`{c}`") for c in df.columns if c not in used]
    return df.select(*used, (F.struct(*others) if others else F.lit(None)).alias("_aside"))


def put_back(df: DataFrame, columns: list[str], *used: str) -> list[Column]:
    """The ``columns`` that ``set_aside`` was given, in their order."""
    return [df[c] if c in used else F.col("_aside")[c].alias(c) for c in columns]
