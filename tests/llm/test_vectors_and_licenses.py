"""Hard negatives, vector codes and licence statements against brute force on rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import hard_negatives, vector_codes
from tidemark.llm.licenses import TERMS, evaluate, expression_tokens, license_statements

SCHEMA = "vec_id long, embedding array<float>, label int, score string"
ODD = [(None, [0.5] * 8, 1, "mine"), (9001, None, 2, "mine"), (9002, [0.5] * 7 + [None], 1, "mine"),
       (9003, [0.5] * 7 + [float("nan")], 1, "mine"), (9004, [float("inf")] * 8, 1, "mine"), (9005, [], 0, "mine"),
       (9006, [0.1] * 4, 0, "mine"), (9007, [1e30] * 8, 0, "mine")]


@pytest.fixture(scope="module")
def vector_rows() -> list[tuple]:
    """Vectors in groups, many equal ones, and ties by construction."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 8))
    rows = [(i, (centres[i % 5] + 0.6 * rng.normal(size=8)).astype(np.float32).tolist(), int(i % 3)) for i in range(1500)]
    rows += [(2000 + i, [0.25] * 8, i % 2) for i in range(300)]
    return [(*r, "mine") for r in rows]


def mined_by_hand(rows: list[tuple]) -> set[tuple]:
    ids, labels = (np.array([r[c] for r in rows]) for c in (0, 2))
    table = np.floor(256 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int)
    out = set()
    for i in np.flatnonzero(ids % 100 == 0):
        scores = table @ table[i]
        ranked = np.lexsort((ids, -scores)).tolist()
        for p in [j for j in ranked if labels[j] == labels[i] and j != i][:5]:
            near = [j for j in ranked if labels[j] != labels[i] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]]
            out |= {(int(ids[i]), int(ids[p]), rank, int(ids[j]), int(scores[p]), int(scores[j]))
                    for rank, j in enumerate(near[:10], 1)}
    return out


def test_hard_negatives_equal_an_exhaustive_search(spark, vector_rows):
    anchor = F.col("vec_id") % 100 == 0
    rows = spark.createDataFrame(vector_rows + ODD + vector_rows[:3], SCHEMA).repartition(3)
    got = [tuple(r) for r in hard_negatives.mine(rows, anchor).collect()]
    assert len(got) == len(set(got))
    assert set(got) == mined_by_hand(vector_rows)


def test_a_tree_search_skips_boxes_that_cannot_matter():
    rng = np.random.default_rng(1)
    vectors = np.sort(rng.integers(-500, 500, (1024, 2)), axis=0)
    order = hard_negatives.leaf_order(vectors)
    assert sorted(order.tolist()) == list(range(1024))
    tree = hard_negatives.PackedTree(np.arange(1024), np.zeros(1024, np.int32), vectors[order].astype(float))
    row = {"ids": np.array([-1]).tobytes(), "tags": np.array([0]).tobytes(), "labels": np.zeros(1, np.int32).tobytes(),
           "vectors": np.array([[300, 300]], np.int32).tobytes(), "lows": np.array([-np.inf]).tobytes(),
           "highs": np.array([np.inf]).tobytes()}
    search, scanned = hard_negatives.BlockSearch(row, 3, True), []
    scan = search._scan
    search._scan = lambda tree, leaf, queries: (scanned.append(leaf), scan(tree, leaf, queries))
    search.visit(tree)
    assert len(scanned) < len(tree.leaves) / 2
    assert search.matches().column("score").to_pylist() == sorted((vectors @ [300, 300]).tolist())[:-4:-1]


def test_hard_negatives_without_vectors_or_anchors(spark, vector_rows):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine(none, F.lit(True)).count() == 0
    assert hard_negatives.mine(spark.createDataFrame(vector_rows[:20], SCHEMA), F.lit(False)).count() == 0


def learned_by_hand(rows: list[tuple], entries: int) -> tuple[dict, list[np.ndarray]]:
    rows = sorted(rows, key=lambda r: r[0])
    parts = np.split(np.floor(1024 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int), 4, axis=1)
    books = [p[:entries].copy() for p in parts]

    def nearest(part, book):
        away = np.square(part[:, None] - book).sum(axis=2)
        return away.argmin(axis=1), away.min(axis=1)

    for _ in range(4):
        for part, book in zip(parts, books):
            codes = nearest(part, book)[0]
            for entry in np.unique(codes):
                book[entry] = part[codes == entry].sum(axis=0) // (codes == entry).sum()
    found = [nearest(part, book) for part, book in zip(parts, books)]
    return {r[0]: ([int(f[0][i]) for f in found], int(sum(f[1][i] for f in found))) for i, r in enumerate(rows)}, books


@pytest.mark.parametrize("entries", [256, 5])
def test_vector_codes_equal_plain_k_means(spark, vector_rows, entries):
    odd = [r for r in ODD if r[0]]
    codes, books = vector_codes.learn_codes(spark.createDataFrame(vector_rows + odd, SCHEMA).repartition(4), entries=entries)
    want, want_books = learned_by_hand(vector_rows, entries)
    assert {r["vec_id"]: (r["codes"], r["error"]) for r in codes.collect()} == want
    assert all((a == b).all() for a, b in zip(books, want_books))


def test_vector_codes_of_few_and_no_vectors(spark, vector_rows):
    codes, books = vector_codes.learn_codes(spark.createDataFrame(vector_rows[:3], SCHEMA))
    assert [(r["vec_id"], r["codes"], r["error"]) for r in codes.orderBy("vec_id").collect()] == [
        (i, [i] * 4, 0) for i in range(3)]
    assert [len(b) for b in books] == [3] * 4
    codes, books = vector_codes.learn_codes(spark.createDataFrame(ODD[1:6], SCHEMA))
    assert (codes.count(), books) == (0, [])


# Licence lines made up for the test.
STATEMENTS = {
    1: ("Released under the MIT\nLicense.", ["mit"], "permissive"),
    2: ("under the MIT license or the GNU General Public License, version 3.", ["gpl-3", "mit"], "permissive"),
    3: ("under the MIT license. Text: GNU General Public License, version 3.", ["gpl-3", "mit"], "copyleft"),
    4: ("# SPDX-License-Identifier: (MIT OR Apache-2.0) AND CC-BY-NC-4.0 */ x", ["apache-2", "cc-by-nc", "mit"], "restricted"),
    5: ("SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0\nMIT", ["gpl-2"], "weak copyleft"),
    6: ("the mit license under", [], None),
    7: (None, [], None),
    8: ("", [], None),
    9: ("SPDX-License-Identifier:", [], None),
    10: ("SPDX-License-Identifier: " + "(" * 5000 + "MIT", ["mit"], "permissive"),
    11: ("word " * 300_000 + "apache license version 2 " * 2000, ["apache-2"], "permissive"),
}


def test_licence_statements(spark):
    rows = [(i, text, "mine") for i, (text, *_) in STATEMENTS.items()] + [(None, "CC BY-NC", "mine")]
    got = {r["doc_id"]: r for r in license_statements(spark.createDataFrame(rows, "doc_id long, text string, labels string")).collect()}
    assert {i: (got[i]["labels"], got[i]["terms"]) for i in STATEMENTS} == {i: tuple(s[1:]) for i, s in STATEMENTS.items()}
    assert got[None]["labels"] == ["cc-by-nc"]
    assert [got[i]["n_words"] for i in (1, 7, 8, 11)] == [5, 0, 0, 308_000]
    assert [p["word"] for p in got[11]["places"]] == list(range(300_000, 308_000, 4))
    assert got[7]["score"] == 0 < got[1]["score"] < got[4]["score"] <= got[11]["score"] <= 1
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert license_statements(empty).count() == 0


def test_expressions_follow_their_operators():
    """Random expressions against Python's own precedence: 'or' is min, 'and' is max."""
    rng = random.Random(2)
    names = {"mit": 0, "mpl": 1, "gpl": 2, "cc-by-nc": 3}

    def random_expression(depth: int) -> tuple[str, int]:
        if depth == 0 or rng.random() < 0.3:
            return rng.choice(list(names.items()))
        (a, x), (b, y) = random_expression(depth - 1), random_expression(depth - 1)
        operator = rng.choice(["or", "and"])
        return f"({a}) {operator.upper()} ({b})", min(x, y) if operator == "or" else max(x, y)

    for _ in range(300):
        text, want = random_expression(4)
        assert evaluate(expression_tokens(text)) == want
    assert TERMS[evaluate(expression_tokens("mit or gpl and cc-by-nc"))] == "permissive"
    assert expression_tokens("MIT OR and so on") == ["MIT"]
    assert evaluate([]) is None
