"""Ranked keyword search over documents (BM25, Robertson and Zaragoza 2009).

A word found in few documents counts more than one found in many, further occurrences add less and
less, and long documents are held to a higher count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .search import corpus_blocks, query_blocks

# How soon further occurrences of a word stop counting, and how much a document's length matters.
SATURATION = 1.2
LENGTH_SHARE = 0.75

# Decimal places to which scores are compared, so that the order of additions decides no rank.
SCORE_PLACES = 9

# Searches in a block; each is scored against one block of documents at a time.
SEARCH_CHUNK = 4096


def words(text: Column | str) -> Column:
    """The lower-cased runs of letters and digits of a text, in order; none for NULL."""
    found = F.regexp_extract_all(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")),
                                 F.lit(r"([\p{L}\p{N}]+)"))
    return F.transform(found, F.lower)


def rarity(documents: Column, total: Column) -> Column:
    """Weight of a word that ``documents`` of ``total`` documents hold: near 0 if nearly all do."""
    return F.log1p((total - documents + 0.5) / (documents + 0.5))


def word_counts(documents: DataFrame) -> DataFrame:
    """The inverted index of ``documents`` (id, text; one row per id): word, id, n and length (words of the document)."""
    found = documents.select("id", words("text").alias("words"))
    return (found.select("id", F.size("words").alias("length"), F.explode("words").alias("word"))
            .groupBy("word", "id").agg(F.count(F.lit(1)).alias("n"), F.first("length").alias("length")))


def _best_in_block(asked: pa.StructArray, ids: pa.Array, held: pa.ListArray, k: int) -> pa.RecordBatch:
    """The ``k`` best documents of one block for each search: search, id, score and the rounded score.

    ``asked`` has each search with its weighted words and ``held`` each document's words with their parts of the score.
    """
    found = held.flatten()
    words = found.field("word").dictionary_encode()
    codes = words.indices.to_numpy()
    by_word = np.argsort(codes, kind="stable")
    starts = np.searchsorted(codes[by_word], np.arange(len(words.dictionary) + 1))
    holders = np.repeat(np.arange(len(ids)), held.value_lengths().to_numpy())[by_word]
    parts = found.field("part").to_numpy()[by_word]
    id_rank = np.unique(ids.to_numpy(zero_copy_only=False), return_inverse=True)[1]
    terms = asked.field("terms")
    ends = np.cumsum(terms.value_lengths().to_numpy())
    terms = terms.flatten()
    places = pc.fill_null(pc.index_in(terms.field("word"), value_set=words.dictionary), -1).to_numpy()
    weights = terms.field("weight").to_numpy()
    searches, documents, best = [], [], []
    for search, (start, end) in enumerate(zip(np.append(0, ends[:-1]), ends)):
        scores = np.zeros(len(ids))
        for term in np.flatnonzero(places[start:end] >= 0) + start:
            part = slice(starts[places[term]], starts[places[term] + 1])
            scores[holders[part]] += weights[term] * parts[part]
        rows = np.flatnonzero(scores)
        rounded = np.round(scores[rows], SCORE_PLACES)
        if len(rows) > k:
            good = rounded >= np.partition(rounded, len(rows) - k)[len(rows) - k]
            rows, rounded = rows[good], rounded[good]
        rows = rows[np.lexsort((id_rank[rows], -rounded))[:k]]
        searches.append(np.full(len(rows), search))
        documents.append(rows)
        best.append(scores[rows])
    scores = np.concatenate(best)
    return pa.RecordBatch.from_arrays(
        [asked.field("search").take(pa.array(np.concatenate(searches))), ids.take(pa.array(np.concatenate(documents))),
         pa.array(scores), pa.array(np.round(scores, SCORE_PLACES))], ["search", "id", "score", "rounded"])


def best_matches(index: DataFrame, n_documents: int, requests: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best documents of each request: request_id, rank, id and score.

    ``index`` comes from ``word_counts`` (read from a table, as it is used three times) and
    ``n_documents`` also counts documents without words.  ``requests`` has request_id and query_text.  Requests that
    ask for the same words are searched once.  Scores that agree to ``SCORE_PLACES`` tie, and the
    smaller id wins.  Requests without a known word give no rows.

    Searches and documents meet in blocks, of which only the ``k`` best documents per search leave a task: no
    pair of a search and a document becomes a row, however common the words are.
    """
    asked = requests.select("request_id", F.array_sort(F.array_distinct(words("query_text"))).alias("words"))
    asked = asked.select("request_id", "words", F.array_join("words", " ").alias("search"))
    terms = asked.select("search", "words").distinct().select("search", F.explode("words").alias("word"))
    held = index.join(terms.select("word").distinct(), "word", "left_semi")
    weights = held.groupBy("word").agg(rarity(F.count(F.lit(1)), F.lit(float(n_documents))).alias("weight"))
    mean_length = index.groupBy("id").agg(F.first("length").alias("length")).agg(
        F.sum("length") / F.lit(float(max(n_documents, 1)))).scalar()
    penalty = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / mean_length)
    parts = held.select("word", "id", ((SATURATION + 1) * F.col("n") / (F.col("n") + penalty)).alias("part"))
    scored = parts.groupBy("id").agg(F.collect_list(F.struct("word", "part")).alias("held"))
    searches = terms.join(weights, "word").groupBy("search").agg(F.array_sort(F.collect_list(F.struct("word", "weight"))).alias("terms"))
    blocks, shards = query_blocks(searches, SEARCH_CHUNK)

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, ids, held in zip(*(batch.column(name) for name in ("asked", "id", "held"))):
                yield _best_in_block(asked.values, ids.values, held.values, k)

    found = corpus_blocks(scored, shards).join(blocks, "shard").mapInArrow(
        matched, "search string, id string, score double, rounded double")
    best = Window.partitionBy("search").orderBy(F.col("rounded").desc(), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return asked.select("request_id", "search").join(ranked, "search").select("request_id", "rank", "id", "score")
