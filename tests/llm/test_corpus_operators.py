"""Language model, deduplication, web archive records and URL lists against plain Python."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import katz, line_dedup, near_duplicates, storage, url_lists, warc


@pytest.mark.parametrize("order", [2, 3])
def test_scores_equal_a_recursive_model_that_sums_to_one(spark, order):
    texts = ["a b a c", "a b b", "c a b a", "a b a b a", "B c", "", None, "c c a"]
    unseen = ["a", "b", "a b", "a zz", "a b a", "a b c", "a b zz", "zz a b"]
    rows = [(i, t, i >= len(texts)) for i, t in enumerate(texts + unseen)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, out boolean")
    got = {r["doc_id"]: r for r in katz.score_documents(docs, F.col("out"), order).collect()}

    split = [[*(t or "").lower().split(), "</s>"] for _, t, _ in rows]
    trained = split[:len(texts)]
    grams = [Counter(tuple(t[i:i + k]) for t in trained for i in range(len(t) - k + 1)) for k in range(order + 1)]
    vocabulary = {w for t in trained for w in t}
    tokens = sum(map(len, trained))

    def taken(gram: tuple) -> float:
        seen = Counter(grams[len(gram)].values())
        r = grams[len(gram)][gram]
        return r * (1 if r > katz.DISCOUNTED else katz.good_turing([seen[i] for i in range(1, 7)])[r - 1])

    def chance(before: tuple, word: str) -> float:
        if not before:
            return (grams[1][(word,)] + 1) / (tokens + len(vocabulary) + 1)
        after = [w for w in vocabulary if grams[len(before) + 1][(*before, w)]]
        if not after:
            return chance(before[1:], word)
        total, kept = sum(grams[len(before) + 1][(*before, w)] for w in after), sum(taken((*before, w)) for w in after)
        total += kept >= total
        if word in after:
            return taken((*before, word)) / total
        return (1 - kept / total) / (1 - sum(chance(before[1:], w) for w in after)) * chance(before[1:], word)

    for before in [("a",), ("b",), ("zz",), ("a", "b")][:order + 1]:
        assert sum(chance(before, w) for w in [*vocabulary, "unknown"]) == pytest.approx(1)
    for i, ws in enumerate(split):
        row = got[i]
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (i >= len(texts), len(ws), tokens)
        assert row["n_known"] == sum(w in vocabulary for w in ws)
        assert row["base_score"] == pytest.approx(sum(math.log10(chance((), w)) for w in ws))
        assert row["score"] == pytest.approx(
            sum(math.log10(chance(tuple(ws[max(0, j - order + 1):j]), w)) for j, w in enumerate(ws)))


def test_good_turing_factors_lie_between_zero_and_one():
    for seen in ([100, 40, 20, 12, 8, 6], [0] * 6, [5, 50, 1, 0, 3, 9]):
        assert ((katz.good_turing(seen) > 0) & (katz.good_turing(seen) < 1)).all()


def expected_lines(rows: list[tuple]) -> dict[int, str]:
    keys = {d: [x.strip(" \t\n\x0b\f\r").encode().lower() for x in (t or "").split("\n")] for d, t, *_ in rows}
    first: dict[bytes, int] = {}
    for doc_id in sorted(keys, reverse=True):
        first.update((k, doc_id) for k in keys[doc_id] if len(k.decode()) >= 10)
    return {d: "\n".join(x for x, k in zip((t or "").split("\n"), keys[d]) if first.get(k, d) == d)
            for d, t, *_ in rows}


def test_lines_dropped_in_batches_equal_a_plain_search(spark):
    lines = [f"line number {i % 9} of many" for i in range(40)]
    texts = {i: "\n".join([lines[i], " " + lines[i * 3 % 40].upper() + "\t", "short", f"only in {i} here"]) for i in range(40)} | {40: None, 41: ""}
    first = {}
    for doc, text in texts.items():
        for line in (text or "").split("\n"):
            first.setdefault(line.strip().lower(), doc)
    for batches in (1, 4):
        docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
        got = {r["doc_id"]: r for r in line_dedup.clean_in_batches(docs, batches).collect()}
        assert got.keys() == texts.keys()
        for doc, text in texts.items():
            every = (text or "").split("\n")
            kept = [x for x in every if len(x.strip()) < 10 or first[x.strip().lower()] == doc]
            assert (got[doc]["n_lines"], got[doc]["n_dropped"], got[doc]["clean_text"]) == (
                len(every), len(every) - len(kept), "\n".join(kept)), doc
    assert line_dedup.clean_in_batches(docs.limit(0)).count() == 0


def test_repeated_lines_stay_in_the_smallest_document(docs, doc_rows):
    index, repeated = line_dedup.LineIndex().insert(docs)
    got = {r["doc_id"]: r["clean_text"] for r in line_dedup.drop_lines(docs, index, repeated).collect()}
    assert got == expected_lines(doc_rows)


def test_deleted_documents_give_their_lines_back(spark):
    old = spark.createDataFrame([(1, "a line of its own\nshared by all"), (2, "shared by all")], "doc_id long, text string")
    new = spark.createDataFrame([(3, "Shared by all \nnew in the third"), (4, "new in the third")], "doc_id long, text string")
    index, _ = line_dedup.LineIndex().insert(old)
    both, repeated = index.insert(new)
    got = {r["doc_id"]: r["clean_text"] for r in line_dedup.drop_lines(new, both, repeated).collect()}
    assert got == {3: "new in the third", 4: ""}
    left = index.delete(old.select("doc_id"))
    assert left.stored(spark).count() == 0
    again, repeated = left.insert(new)
    got = {r["doc_id"]: r["clean_text"] for r in line_dedup.drop_lines(new, again, repeated).collect()}
    assert got == {3: "Shared by all \nnew in the third", 4: ""}


def test_a_line_stays_known_when_one_with_its_fingerprint_is_deleted(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "LEAST_SHARDS", 1)
    seen = {}
    for i in range(100_000):
        line = f"made-up line {i}"
        # The low 20 bits are the fingerprint and the bucket in the smallest filter.
        other = seen.setdefault(line_dedup.line_keys(line)[0] & 0xFFFFF, line)
        if other != line:
            break
    index = line_dedup.LineIndex()
    one, two, three = (spark.createDataFrame([row], "doc_id long, text string")
                       for row in [(1, other), (2, line), (3, line)])
    index, _ = index.insert(one)
    index, _ = index.insert(two)
    _, repeated = index.delete(one).insert(three)
    assert [r["first"] for r in repeated.collect()] == [2]


def test_cuckoo_filter_finds_what_it_holds_and_forgets_what_is_removed():
    keys = np.random.default_rng(3).integers(0, 2**63, 20_000).astype(np.uint64)
    table = line_dedup.CuckooFilter.of_size(10_000)
    assert table.insert(keys[:10_000]) and table.contains(keys[:10_000]).all()
    assert table.contains(keys[10_000:]).mean() < 0.01
    table.remove(keys[:5_000])
    assert table.contains(keys[5_000:10_000]).all() and table.contains(keys[:5_000]).mean() < 0.01


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_all_pairs(docs, doc_rows, size):
    sets = {}
    for doc_id, text, *_ in doc_rows:
        ws = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(ws[i:i + size]) for i in range(max(1, len(ws) - size + 1))} if ws else set()
    group = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    got = near_duplicates.near_duplicate_groups(docs, size).collect()
    assert len(got) == len(doc_rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {d: (len(s), group[d]) for d, s in sets.items()}
    assert {r["doc_id"] for r in near_duplicates.deduplicate(docs, size).collect()} == set(group.values())


def test_large_groups_of_variants_are_joined(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LEAF", 10)
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(w if j != i else "changed" for j, w in enumerate(base))) for i in range(150)]
    rows.append((999, " ".join(f"other{i}" for i in range(200))))
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert {r["component_id"] for r in got} == {0, 999}


def test_pairs_in_a_large_family_of_similar_pages_are_found(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LEAF", 20)
    template = [f"menu{i}" for i in range(150)]
    texts = {2 * i: template + [f"page{i}x{j}" for j in range(50)] for i in range(400)}
    # The second page of each pair differs in 20 of 200 words: 180 of 220 shingles are common.
    texts |= {d + 1: words[:180] + [f"new{d}x{j}" for j in range(20)] for d, words in texts.items()}
    sets = {d: set(words) for d, words in texts.items()}
    linked = {(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert linked == {(d, d + 1) for d in range(0, 800, 2)}
    docs = spark.createDataFrame([(d, " ".join(words)) for d, words in texts.items()], "doc_id long, text string")
    got = near_duplicates.near_duplicate_groups(docs, 1).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {d: d - d % 2 for d in texts}


def test_a_family_of_similar_pages_takes_rows_in_proportion_to_its_size(spark, monkeypatch):
    """Pages that are almost near duplicates of each other don't become a row per pair."""
    counts = []

    def counted(df, name):
        table = storage.written(df, name)
        counts.append(table.count())
        return table

    monkeypatch.setattr(near_duplicates, "written", counted)
    # Two pages share 172 of 228 words: a similarity of 0.75.
    template = [f"menu{i}" for i in range(172)]
    rows = [(d, " ".join(template + [f"page{d}x{j}" for j in range(28)])) for d in range(600)]
    rows.append((600, rows[0][1] + " more"))
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 1).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {d: d % 600 for d in range(601)}
    assert max(counts) <= 601 * near_duplicates.trees_at(near_duplicates.DEPTHS[0])


@pytest.mark.parametrize("two_blocks", [False, True])
def test_links_within_a_family_join_what_all_pairs_join(two_blocks):
    rng = np.random.default_rng(4)
    for _ in range(100):
        doc = rng.integers(0, 25, 20)
        second = (rng.random(20) < 0.5) & two_blocks
        sets = [np.unique(np.append(rng.choice(12, 10), 99)).astype(np.uint64) for _ in doc]
        pairs = [(a, b) for a in range(20) for b in range(a) if not second.any() or second[a] != second[b]]
        both = {(a, b): len(np.intersect1d(sets[a], sets[b])) for a, b in pairs}
        linked = [(doc[a], doc[b]) for (a, b), n in both.items() if 100 * n >= 80 * (len(sets[a]) + len(sets[b]) - n)]
        links = near_duplicates.linked_sets(doc, sets, second)
        assert len(links) < len(set(doc.tolist()))
        groups = []
        for found in (linked, links):
            group = {d: d for d in doc.tolist()}
            for a, b in found:
                low, high = sorted((group[int(a)], group[int(b)]))
                group = {d: low if g == high else g for d, g in group.items()}
            groups.append(group)
        assert groups[0] == groups[1]


def test_no_documents(no_docs):
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0
    assert katz.score_documents(no_docs, F.lit(False)).count() == 0
    index, repeated = line_dedup.LineIndex().insert(no_docs)
    assert line_dedup.drop_lines(no_docs, index, repeated).count() == 0


def test_archive_records_refer_to_each_other(spark):
    page = "<html><head><title>A &amp; B</title><style>p{}</style></head><body><p>One<br>two &lt;3</p><a href='/x'>go</a></body>"
    rows = [("http://a.example/", page, "Server: t\nX-Two: 2"), (None, None, None), ("http://b.example/", "", "")]
    got = warc.derivatives(spark.createDataFrame(rows, "url string, html string, head string"), headers="head").collect()
    assert len(got) == 6
    meta, text = got[0], got[1]
    assert text["block"] == "One\ntwo <3\ngo" and meta["refers_to"] == text["refers_to"]
    assert f"converted-to: {text['record_id']}" in meta["block"] and "title: A & B" in meta["block"]
    assert "source-header-x-two: 2" in meta["block"] and "outlink: /x" in meta["block"]
    for row in got:
        head, _, rest = bytes(row["record"]).partition(b"\r\n\r\n")
        assert rest == row["block"].encode() + b"\r\n\r\n" and f"Content-Length: {len(rest) - 4}".encode() in head
    assert meta["source_digest"].startswith("sha1:") and len({r["record_id"] for r in got}) == 6


def test_captures_are_judged_by_the_lists_of_their_time(spark):
    day = lambda n: datetime(2024, 1, n)
    entries = [("bad.example", True, day(5)), ("bad.example", False, day(10)), ("www.bad.example", True, day(8)),
               ("x.example", False, day(1)), ("x.example", True, day(1)), (None, True, day(1)), ("y.example", None, day(1))]
    urls = ["http://www.bad.example/a", "https://u@BAD.example:8/", "http://notbad.example/", "x", None, "http://x.example."]
    captures = [(i, u, day(d)) for i, u in enumerate(urls) for d in (1, 5, 9, 10)] + [(9, urls[0], None)]
    got = url_lists.judge_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
                                   spark.createDataFrame(entries, "host string, listed boolean, changed_at timestamp"))
    seen = {(r["page_id"], r["fetched_at"] and r["fetched_at"].day): (r["n_listings"], r["listed_host"]) for r in got.collect()}
    assert len(seen) == len(captures)
    assert {k: v for k, v in seen.items() if v[0]} == {
        (0, 5): (1, "bad.example"), (0, 9): (2, "www.bad.example"), (0, 10): (1, "www.bad.example"),
        (1, 5): (1, "bad.example"), (1, 9): (1, "bad.example"), **{(5, d): (1, "x.example") for d in (1, 5, 9, 10)}}
