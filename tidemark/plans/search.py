"""Document and vector jobs: prepare catalogue rows, export and re-read them, embed,
rebuild the vector table, search exactly or approximately, and render matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import decode_metadata
from ..operators import documents, encoders, keywords, search, vectors
from ..operators.trained_encoder import TrainedEncoder
from ..sources.csv_files import read_inferred_csv, write_csv
from ..sources.tables import read_table, table_path
from ..session import run_id
from .store import TableStore, job_root

VECTOR_TABLE = "movie_vectors"


def movies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "movies")


def json_name_list(spark: SparkSession, root: str) -> DataFrame:
    return documents.json_name_lists(movies(spark, root))


def clean_text_fields(spark: SparkSession, root: str) -> DataFrame:
    return documents.clean_text_fields(movies(spark, root))


def labelled_text(spark: SparkSession, root: str) -> DataFrame:
    return documents.labelled_texts(movies(spark, root))


def document_id(spark: SparkSession, root: str) -> DataFrame:
    return documents.document_ids(movies(spark, root))


def prepared(spark: SparkSession, root: str) -> DataFrame:
    return documents.prepare_documents(movies(spark, root))


def metadata_json(spark: SparkSession, root: str) -> DataFrame:
    return documents.decoded_metadata(prepared(spark, root))


def _export_folder(spark: SparkSession, root: str) -> str:
    return job_root(spark, "documents", table_path(root, "movies")) + f"/prepared-{run_id()}"


def movie_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the prepared documents as headered CSV and read them back with inferred types."""
    folder = _export_folder(spark, root)
    write_csv(prepared(spark, root), folder)
    return read_inferred_csv(spark, folder).select("id", "text", "metadata")


def prepare_documents(spark: SparkSession, root: str) -> DataFrame:
    """Prepared documents, written as headered CSV and returned as read back."""
    return movie_csv_roundtrip(spark, root)


def embed_text(spark: SparkSession, root: str) -> DataFrame:
    """One unit vector per document id (the greatest text for a repeated id), written
    with the document's metadata and read back."""
    store = TableStore(spark, job_root(spark, "embeddings", table_path(root, "movies")))
    docs = documents.documents_to_index(prepared(spark, root))
    encoded = encoders.hashed_embedding(docs, "text").select("id", "values", "metadata")
    store.write_version("document_vectors", encoded)
    return store.read("document_vectors").select("id", "values")


def upserts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vector_upserts")


def vector_index(spark: SparkSession, root: str) -> DataFrame:
    return vectors.rebuild_index(upserts(spark, root))


def vector_index_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the vector table from the upsert log, replacing it as a whole."""
    store = TableStore(spark, job_root(spark, "vectors", table_path(root, "vector_upserts")))
    log = upserts(spark, root)
    store.write_version(VECTOR_TABLE, vectors.rebuild_index(log))
    store.write_version("rejected_writes", vectors.rejected_counts(log))
    return store.read(VECTOR_TABLE)


def rejected_vector_writes(spark: SparkSession, root: str) -> DataFrame:
    """Vector upserts that the table rebuild rejects, counted per reason."""
    return vectors.rejected_counts(upserts(spark, root))


def l2_normalize(spark: SparkSession, root: str) -> DataFrame:
    return vectors.normalized(vector_index(spark, root))


def _corpus(index: DataFrame) -> DataFrame:
    title = F.coalesce(F.col("metadata.title"), F.lit(""))
    return index.select("vector_id", "values", title.alias("title"))


def search_queries(spark: SparkSession, root: str, dim: int = vectors.DIMENSION) -> DataFrame:
    req = read_table(spark, root, "search_requests")
    return req.filter(F.col("query_vector").isNotNull() & (F.size("query_vector") == dim)) \
        .select("request_id", "query_vector")


def vector_top_k(spark: SparkSession, root: str) -> DataFrame:
    return search.exact_top_k(spark, _corpus(vector_index(spark, root)), search_queries(spark, root))


def approx_vector_top_k(spark: SparkSession, root: str, buckets: int = 64) -> DataFrame:
    """Approximate search: rebuild the vector table partitioned by id bucket, write
    its 8-bit index, scan the index for candidates and re-score them exactly."""
    store = TableStore(spark, job_root(spark, "vector_search", table_path(root, "vector_upserts")))
    corpus = _corpus(vector_index(spark, root)).withColumn(
        "bucket", search.bucket_of("vector_id", buckets))
    stored = spark.read.parquet(store.write_version(VECTOR_TABLE, corpus.repartition("bucket"),
                                                    partition_by="bucket"))
    store.write_version("vector_codes", search.quantized_index(stored, buckets))
    return search.approx_top_k(spark, store.read("vector_codes"), stored,
                               search_queries(spark, root), buckets)


def format_matches(spark: SparkSession, root: str) -> DataFrame:
    return render_matches(vector_top_k(spark, root))


def render_matches(matches: DataFrame, title_chars: int = 70) -> DataFrame:
    """Display form of matches: id, score to four places, title cut to ``title_chars``."""
    score_4 = F.round("score", 4)
    title_70 = F.substring(F.coalesce(F.col("title"), F.lit("")), 1, title_chars)
    line = F.concat(F.lit("ID: "), F.col("vector_id"), F.lit(", Score: "),
                    F.format_string("%.4f", score_4), F.lit(", Title: "), title_70, F.lit("..."))
    return matches.select("request_id", "rank", "vector_id", score_4.alias("score_4"),
                          title_70.alias("title_70"), line.alias("line"))


def semantic_search(spark: SparkSession, root: str) -> DataFrame:
    """Prepare documents (written as CSV), encode documents and query texts with one
    encoder, rebuild the vector table and return each query's five best documents."""
    store = TableStore(spark, job_root(spark, "semantic_search", table_path(root, "movies")))
    docs = documents.documents_to_index(prepare_documents(spark, root))
    encoded = encoders.hashed_embedding(docs, "text")
    meta = F.from_json("metadata", "struct<title:string,release_date:string,movie_id:string>")
    table = encoded.select(F.col("id").alias("vector_id"), "values", meta.alias("metadata"))
    store.write_version(VECTOR_TABLE, table.filter(F.size("values") == vectors.DIMENSION))
    index = store.read(VECTOR_TABLE)
    req = read_table(spark, root, "search_requests").select("request_id", "query_text")
    queries = encoders.hashed_embedding(req, "query_text", "query_vector")
    found = search.exact_top_k(spark, _corpus(index), queries)
    return found.select("request_id", "rank", F.col("vector_id").alias("id"), "score", "title")


def trained_text_encoder(spark: SparkSession, root: str) -> DataFrame:
    """Search with an encoder learned from the catalogue: each request's five best documents.

    Against ``semantic_search``, words that most documents share no longer decide the ranking, and documents can match by words
    that often occur together with those asked for.  The model is stored beside the vectors, so later requests are encoded
    by the same one.
    """
    store = TableStore(spark, job_root(spark, "trained_search", table_path(root, "movies")))
    store.write_version("documents", documents.documents_to_index(prepared(spark, root)))
    docs = store.read("documents")
    encoder = TrainedEncoder.fit(docs)
    store.write_version("text_encoder", encoder.table(spark))
    title = F.coalesce(decode_metadata("metadata")["title"], F.lit(""))
    store.write_version(VECTOR_TABLE, encoder.encode(docs, "text").select(
        F.col("id").alias("vector_id"), "values", title.alias("title")))
    requests = encoder.encode(read_table(spark, root, "search_requests").select("request_id", "query_text"),
                              "query_text", "query_vector")
    found = search.exact_top_k(spark, store.read(VECTOR_TABLE), requests.select("request_id", "query_vector"))
    return found.select("request_id", "rank", F.col("vector_id").alias("id"), "score", "title")


def keyword_search(spark: SparkSession, root: str) -> DataFrame:
    """Each request's five best documents by its words; the documents' inverted index is written first."""
    store = TableStore(spark, job_root(spark, "keyword_search", table_path(root, "movies")))
    store.write_version("documents", documents.documents_to_index(prepared(spark, root)))
    docs = store.read("documents")
    store.write_version("word_counts", keywords.word_counts(docs))
    found = keywords.best_matches(store.read("word_counts"), docs.count(), read_table(spark, root, "search_requests"))
    titles = docs.select("id", F.coalesce(decode_metadata("metadata")["title"], F.lit("")).alias("title"))
    return found.join(titles, "id").select("request_id", "rank", "id", "score", "title")
