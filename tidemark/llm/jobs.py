"""The corpus jobs: each reads landed tables from a folder and applies one operator to all rows."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (decontamination, hard_negatives, katz, licenses, line_dedup, mixing, near_duplicates, quality, token_counts,
               token_files, vector_codes, warc)
from .storage import new_folder, written

END_OF_DOCUMENT = 1

#: Notices that the licence report counts; the others only add labels.
COUNTED_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of the line-first quality rules for every document."""
    return quality.clean_documents(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_lines_removed", "n_words_removed")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and which exceed 1,024 tokens."""
    return token_counts.count_tokens(read_table(spark, root, "documents"),
                                     token_files.tokenizer_path("byte_bpe_50k.json"))


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token-id files and list what the files hold."""
    docs = read_table(spark, root, "documents")
    path = new_folder(docs, "token-ids")
    token_files.write_tokens(docs, path, token_files.tokenizer_path("word_bpe_49k.json"), END_OF_DOCUMENT)
    return token_files.read_documents(spark, path)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    docs = read_table(spark, root, "documents")
    return mixing.schedule(docs).select("doc_id", "size", "source_size", "target",
                                        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which benchmark items every document repeats, and whether it is contaminated."""
    marked = decontamination.mark_contaminated(read_table(spark, root, "documents").select("doc_id", "text"),
                                               read_table(spark, root, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def line_deduplication(spark: SparkSession, root: str) -> DataFrame:
    """Lines that every document loses because a document with a smaller id has them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return line_dedup.clean_in_batches(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("clean_text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, by two-word shingles."""
    return near_duplicates.near_duplicate_groups(read_table(spark, root, "documents"), shingle=2).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def katz_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of all documents; a seventh of them is held out of training."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return katz.score_documents(docs, held_out)


def warc_derivatives(spark: SparkSession, root: str) -> DataFrame:
    """Metadata and plain-text records of all archived pages."""
    return warc.derivatives(read_table(spark, root, "pages"))


def mined_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth vector; a seventh of all vectors goes by the next label."""
    vectors = read_table(spark, root, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)


def quantized_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's code in hexadecimal digits, its error, and the errors added up per label."""
    codes, codebooks = vector_codes.learn_codes(read_table(spark, root, "embeddings"))
    codes = written(codes, "vector-codes")
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    components = ",".join(str(x) for book in codebooks for x in book.ravel().tolist())
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", code.alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(components.encode()).hexdigest()).alias("codebooks_sha256"))


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document, where they stand, and the licences they name."""
    found = licenses.license_statements(read_table(spark, root, "documents"))
    counted = F.filter("places", lambda p: p["phrase"].isin(*COUNTED_NOTICES))
    return found.withColumn("counted", counted).select(
        "doc_id", "n_words", F.size("counted").cast("long").alias("n_base"),
        F.array_min("counted.word").alias("first_word"), F.array_max("counted.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("counted.label")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score", "terms")
