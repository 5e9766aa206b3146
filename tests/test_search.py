"""Vector table rebuild, normalisation, exact and approximate top-k, encoders."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tidemark.operators import encoders, search, vectors
from tidemark.plans import search as plans

UPSERTS = ("vector_id string, values array<float>, "
           "metadata struct<title:string,release_date:string,movie_id:string>, upserted_at timestamp_ntz")


def corpus_frame(spark, vecs, titles=None):
    rows = [(vid, [float(x) for x in v], (titles or {}).get(vid, vid)) for vid, v in vecs.items()]
    return spark.createDataFrame(rows, "vector_id string, values array<float>, title string")


def queries_frame(spark, qs):
    return spark.createDataFrame([(rid, [float(x) for x in q]) for rid, q in qs.items()],
                                 "request_id bigint, query_vector array<float>")


def brute_force(vecs, qs, k):
    out = {}
    for rid, q in qs.items():
        qd = np.asarray(q, np.float64)
        scored = sorted((-float(np.dot(qd, np.asarray(v, np.float32).astype(np.float64))), vid)
                        for vid, v in vecs.items())
        out[rid] = [vid for _, vid in scored[:k]]
    return out


def test_golden_top3(spark):
    vecs = {"a": [1, 0], "b": [0.6, 0.8], "c": [0, 1], "d": [1, 0]}
    got = search.exact_top_k(spark, corpus_frame(spark, vecs), queries_frame(spark, {1: [1, 0]}), k=3)
    rows = sorted(got.collect(), key=lambda r: r["rank"])
    assert [(r["vector_id"], round(r["score"], 6)) for r in rows] == [("a", 1.0), ("d", 1.0), ("b", 0.6)]


@pytest.mark.parametrize("chunk", [1, 2, 1000])
def test_exact_matches_brute_force(spark, chunk):
    rng = np.random.default_rng(11)
    vecs = {f"v{i:03d}": rng.normal(size=16) for i in range(300)}
    vecs.update({f"z{i}": np.zeros(16) for i in range(20)})       # many exact ties at 0
    vecs["dup"] = vecs["v001"]                                      # tie with v001
    qs = {i: rng.normal(size=16) for i in range(5)}
    qs[99] = np.zeros(16)                                           # every score ties
    corpus = corpus_frame(spark, vecs).repartition(7)
    got = search.exact_top_k(spark, corpus, queries_frame(spark, qs), k=5, chunk=chunk)
    ranked = {}
    for r in got.collect():
        ranked.setdefault(r["request_id"], []).append((r["rank"], r["vector_id"]))
    assert {k: [v for _, v in sorted(x)] for k, x in ranked.items()} == brute_force(vecs, qs, 5)


def test_fewer_vectors_than_k(spark):
    got = search.exact_top_k(spark, corpus_frame(spark, {"a": [1.0, 0.0]}),
                             queries_frame(spark, {1: [1, 0]}), k=5)
    assert got.count() == 1


def test_approximate_recall_and_exact_scores(spark, scratch_dir):
    rng = np.random.default_rng(5)
    vecs = {f"v{i:04d}": rng.normal(size=32) / 6 for i in range(2000)}     # no cluster structure
    vecs["z"] = np.zeros(32)
    qs = {i: rng.normal(size=32) / 6 for i in range(30)}
    corpus = corpus_frame(spark, vecs).withColumn("bucket", search.bucket_of("vector_id", 8))
    corpus.write.partitionBy("bucket").parquet(f"{scratch_dir}/vectors")
    stored = spark.read.parquet(f"{scratch_dir}/vectors")
    index = search.quantized_index(stored, 8)
    got = search.approx_top_k(spark, index, stored, queries_frame(spark, qs), buckets=8, dim=32)
    want = brute_force(vecs, qs, 5)
    rows = got.collect()
    assert len(rows) == 5 * len(qs)
    hits = sum(1 for r in rows if r["vector_id"] in want[r["request_id"]])
    assert hits / len(rows) >= 0.9
    for r in rows:
        exact = float(np.dot(np.asarray(qs[r["request_id"]], np.float32).astype(np.float64),
                             np.asarray(vecs[r["vector_id"]], np.float32).astype(np.float64)))
        assert r["score"] == pytest.approx(exact, rel=1e-6, abs=1e-12)


def test_quantized_codes_round_trip(spark):
    df = spark.createDataFrame([("a", [0.5, -1.0, 0.25]), ("z", [0.0, 0.0, 0.0])],
                               "vector_id string, values array<float>")
    rows = {r["vector_id"]: r for r in search.quantized_index(df, 4).collect()}
    codes = np.frombuffer(bytes(rows["a"]["codes"]), dtype=np.int8)
    assert list(codes) == [64, -127, 32] and rows["a"]["scale"] == pytest.approx(1 / 127)
    assert list(np.frombuffer(bytes(rows["z"]["codes"]), dtype=np.int8)) == [0, 0, 0]


def test_rebuild_and_normalise(spark):
    t = dt.datetime(2025, 1, 1)
    meta = ("T", "2000", "1")
    log = spark.createDataFrame([
        ("movie-1", [3.0, 4.0], meta, t),
        ("movie-1", [0.0, 1.0], meta, t + dt.timedelta(days=1)),
        ("movie-1", [1.0, 2.0, 3.0], meta, t + dt.timedelta(days=2)),   # wrong dimension
        ("movie-2", None, meta, t),                                      # no values
        ("movie-3", [0.0, 0.0], None, t),                                # zero vector
    ], UPSERTS)
    index = {r["vector_id"]: r for r in vectors.rebuild_index(log, dim=2).collect()}
    assert set(index) == {"movie-1", "movie-3"} and index["movie-1"]["values"] == [0.0, 1.0]
    rejected = {r["reason"]: r["rows"] for r in vectors.rejected_counts(log, dim=2).collect()}
    assert rejected == {"wrong_dimension": 1, "null_values": 1}
    scaled = {r["vector_id"]: r for r in vectors.normalized(
        spark.createDataFrame([("a", [3.0, 4.0]), ("z", [0.0, 0.0])],
                              "vector_id string, values array<float>"))
        .collect()}
    assert scaled["a"]["norm"] == 5.0 and scaled["a"]["values"] == pytest.approx([0.6, 0.8])
    assert scaled["z"]["values"] == [0.0, 0.0]


def test_hashed_encoder_is_deterministic_unit_length(spark):
    texts = spark.createDataFrame([(1, "Title: Orbit | Genres: Drama"), (2, "Title: Orbit | Genres: Drama"),
                                   (3, "Ünïcödé 漢字 words")], "id int, text string")
    rows = {r["id"]: np.array(r["values"]) for r in
            encoders.hashed_embedding(texts.repartition(3), "text").collect()}
    assert all(len(v) == 384 and abs(np.linalg.norm(v) - 1) < 1e-5 for v in rows.values())
    assert np.array_equal(rows[1], rows[2])


def test_caller_encoder_hook(spark):
    def make():
        def encode(texts):
            return np.array([[len(t), 1.0, 0.0] for t in texts])
        return encode
    df = spark.createDataFrame([("ab",), ("",)], "text string")
    rows = [np.array(r["values"]) for r in encoders.encode_with(df, "text", make, batch_size=1).collect()]
    assert all(abs(np.linalg.norm(v) - 1) < 1e-6 for v in rows)


def test_normalised_vectors_have_unit_length(spark, data_root):
    import os

    log = spark.read.parquet(os.path.join(data_root, "odd", "vector_upserts.parquet"))
    rows = vectors.normalized(vectors.rebuild_index(log)).collect()
    assert rows
    for r in rows:
        length = float(np.linalg.norm(np.asarray(r["values"], np.float64)))
        assert (r["norm"] == 0 and length == 0) or abs(length - 1) < 1e-6
        assert len(r["values"]) == 384


def test_scores_are_computed_in_bounded_parts(spark, monkeypatch):
    """However many queries and vectors meet in a block, only so many scores exist at once."""
    limit = 600
    monkeypatch.setattr(search, "SCORES_AT_ONCE", limit)
    rng = np.random.default_rng(3)
    vecs = {f"v{i:03d}": rng.standard_normal(4) for i in range(100)}
    qs = {i: rng.standard_normal(4) for i in range(50)}

    def score(batch, query_matrix):
        assert len(batch) * len(query_matrix) <= limit
        return query_matrix @ np.stack(batch["values"].to_numpy()).astype(np.float64).T

    corpus, queries = corpus_frame(spark, vecs).coalesce(1), queries_frame(spark, qs)
    assert search._block_matches(corpus, queries, 3, 4096, score).count() == 150
    got = {}
    for r in search.exact_top_k(spark, corpus, queries, k=3).orderBy("rank").collect():
        got.setdefault(r["request_id"], []).append(r["vector_id"])
    assert got == brute_force(vecs, {i: np.float32(q) for i, q in qs.items()}, 3)


def test_rendered_matches_come_from_bounded_scores(spark, scratch_dir, monkeypatch):
    """Matches are rendered the same however few scores may exist at once."""
    rng = np.random.default_rng(5)
    when = dt.datetime(2024, 1, 1)
    unit = [[float(x) for x in row] for row in rng.standard_normal((20, vectors.DIMENSION))]
    spark.createDataFrame([(f"v{i:02d}", v, (f"Title {i}", "", str(i)), when) for i, v in enumerate(unit)],
                          UPSERTS).write.parquet(f"{scratch_dir}/vector_upserts.parquet")
    spark.createDataFrame([(i, "", v, when) for i, v in enumerate(unit)],
                          "request_id bigint, query_text string, query_vector array<float>, requested_at timestamp_ntz"
                          ).write.parquet(f"{scratch_dir}/search_requests.parquet")
    whole = sorted(plans.format_matches(spark, scratch_dir).collect())
    monkeypatch.setattr(search, "SCORES_AT_ONCE", 30)
    assert sorted(plans.format_matches(spark, scratch_dir).collect()) == whole and len(whole) == 100


def test_large_batches_of_vectors_are_cut_into_blocks(spark):
    """A block has a fixed size however many vectors arrive at once, and no vector is lost."""
    corpus = corpus_frame(spark, {f"v{i:03d}": [i] for i in range(95)}).coalesce(1)
    blocks = search.corpus_blocks(corpus, 4, 10).select("vector_id").collect()
    assert max(len(r["vector_id"]) for r in blocks) == 10
    assert sorted(v for r in blocks for v in r["vector_id"]) == [f"v{i:03d}" for i in range(95)]
