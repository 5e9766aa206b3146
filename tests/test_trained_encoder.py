"""The encoder learned from a catalogue, and keyword search against a plain version."""

from __future__ import annotations

import math
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tidemark.operators import keywords, trained_encoder
from tidemark.operators.encoders import hashed_embedding
from tidemark.operators.trained_encoder import TrainedEncoder

TOPICS = ["harbour ship captain storm", "violin concert orchestra stage", "desert camel caravan dune"]


@pytest.fixture(scope="module")
def catalogue(spark):
    """Sixty texts: common words in all of them, topic words in a third, one name of its own in each."""
    rows = [(f"d{i:02}", f"the story of a man and the city, {TOPICS[i % 3]} name{i}" + " the man of the city" * (i % 4))
            for i in range(60)]
    return spark.createDataFrame(rows, "id string, text string").repartition(3)


@pytest.fixture(scope="module")
def encoder(catalogue):
    return TrainedEncoder.fit(catalogue)


def vectors(df, key="id"):
    return {r[key]: np.array(r["values"]) for r in df.collect()}


def test_rare_words_decide_and_common_ones_do_not(spark, catalogue, encoder):
    asked = spark.createDataFrame([(i, f"the story of the man and the city of name{i}") for i in range(60)], "id int, text string")
    right = {}
    for name, encode in (("trained", encoder.encode), ("counts", hashed_embedding)):
        documents, requests = vectors(encode(catalogue, "text")), vectors(encode(asked, "text"))
        right[name] = sum(max(documents, key=lambda d: documents[d] @ requests[i]) == f"d{i:02}" for i in range(60))
    assert right["trained"] == 60
    assert right["counts"] < 60


def test_words_of_one_topic_come_together(spark, encoder):
    words = vectors(encoder.encode(spark.createDataFrame([(w, w) for w in ("ship", "storm", "violin")], "id string, text string"), "text"))
    assert words["ship"] @ words["storm"] > words["ship"] @ words["violin"] + 0.5


def test_model_is_the_same_for_any_partitioning_and_after_storing(spark, catalogue, encoder, scratch_dir):
    again = TrainedEncoder.fit(catalogue.repartition(7))
    assert np.array_equal(again.projection, encoder.projection)
    encoder.table(spark).write.parquet(f"{scratch_dir}/model")
    stored = TrainedEncoder.from_table(spark.read.parquet(f"{scratch_dir}/model"))
    assert np.array_equal(stored.projection, encoder.projection) and np.array_equal(stored.weights, encoder.weights)


def test_odd_texts_and_an_empty_catalogue_give_unit_vectors(spark, encoder):
    odd = spark.createDataFrame([(0, None), (1, ""), (2, "?!"), (3, "unheard"), (4, "the " * 50_000)], "id int, text string")
    for model in (encoder, TrainedEncoder.fit(odd.limit(0))):
        for vector in vectors(model.encode(odd, "text")).values():
            assert vector.shape == (384,) and abs(np.linalg.norm(vector) - 1) < 1e-5


def test_keyword_search_equals_a_plain_version(spark):
    texts = {"a": "The ship, the SHIP and the storm", "b": "A storm of É1 and é1", "c": "the the the", "d": "", "e": "storm ship",
             "f": "ship storm", "g": None}
    requests = {1: "storm SHIP ship", 2: "the é1", 3: "nothing known", 4: "", 5: "ship storm", 6: None}
    docs = spark.createDataFrame(list(texts.items()), "id string, text string")
    asked = spark.createDataFrame(list(requests.items()), "request_id long, query_text string")
    found = {d: re.findall(r"[^\W_]+", (t or "").lower()) for d, t in texts.items()}
    mean = sum(map(len, found.values())) / len(found)
    want = []
    for request, query in requests.items():
        scores = {}
        for word in set(re.findall(r"[^\W_]+", (query or "").lower())):
            n = sum(word in ws for ws in found.values())
            for doc, ws in found.items():
                if f := Counter(ws)[word]:
                    part = math.log(1 + (7 - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(ws) / mean))
                    scores[doc] = scores.get(doc, 0) + part
        best = sorted(scores, key=lambda d: (-round(scores[d], 9), d))[:3]
        want += [(request, rank, doc, pytest.approx(scores[doc])) for rank, doc in enumerate(best, 1)]
    got = keywords.best_matches(keywords.word_counts(docs), 7, asked, k=3).collect()
    assert sorted(map(tuple, got)) == want


def test_a_common_word_leaves_a_block_with_few_documents():
    """Two searches for a word that all 1,000 documents hold bring back k documents each, ties by id."""
    ids = pa.array([f"d{i:04d}" for i in reversed(range(1000))])
    held = pa.array([[{"word": "the", "part": 1.0}, {"word": f"w{i}", "part": 1.0}] for i in reversed(range(1000))])
    asked = pa.array([{"search": "the", "terms": [{"word": "the", "weight": 0.5}]},
                      {"search": "the w7", "terms": [{"word": "the", "weight": 0.5}, {"word": "w7", "weight": 2.0}]},
                      {"search": "unknown", "terms": [{"word": "unknown", "weight": 2.0}]}])
    got = keywords._best_in_block(asked, ids, held, 2).to_pylist()
    assert [(r["search"], r["id"], r["score"]) for r in got] == [
        ("the", "d0000", 0.5), ("the", "d0001", 0.5), ("the w7", "d0007", 2.5), ("the w7", "d0000", 0.5)]


def test_sums_leave_a_task_without_a_second_copy():
    sums = np.arange(8192 * trained_encoder.DIMENSION).reshape(8192, -1)
    features = np.arange(1, 8192)
    tracemalloc.start()
    seen = 0
    for batch in trained_encoder._rows_of(features, sums):
        assert batch.column("sums")[0].as_py()[0] == sums[batch.column("feature")[0].as_py(), 0]
        seen += batch.num_rows
        del batch
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert seen == len(features) and peak < sums.nbytes / 2
