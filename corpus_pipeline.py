"""The corpus pipeline: raw documents in, training token files out.

Each stage is a function of (spark, docs, folder of landed tables).  ``run`` writes
every stage's result as Parquet and hands the written table to the next one, so a
later stage never repeats an earlier one's work.  All stages but the last return the columns
of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, mixing, near_duplicates, quality, token_files
from tidemark.llm.jobs import END_OF_DOCUMENT
from tidemark.llm.storage import new_folder, written
from tidemark.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules, without their bad lines."""
    good = quality.keep_good(docs)
    if "n_chars" in docs.columns:
        good = good.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return good


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, similarity 0.8 or more."""
    return near_duplicates.deduplicate(docs, shingle=5)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that don't repeat benchmark items, with lesser matches cut out."""
    return decontamination.decontaminate(docs, read_table(spark, root, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents in the proportions of the source weights; some come more than once."""
    return mixing.mix(docs)


def token_output(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token-id files of the mix; returns what they hold per document."""
    path = new_folder(docs, "pipeline-token-ids")
    token_files.write_tokens(docs, path, token_files.tokenizer_path("word_bpe_49k.json"), END_OF_DOCUMENT)
    return token_files.read_documents(spark, path)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_duplicate_removal),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
    ("token output", token_output),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
