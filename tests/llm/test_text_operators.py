"""Quality rules, token counts, token files, mixing and decontamination against plain Python."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import decontamination, mixing, quality, token_counts, token_files


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_quality_measures_equal_plain_counts(docs, doc_rows):
    got = by_id(quality.clean_documents(docs))
    for doc_id, text, _ in doc_rows:
        words = (text or "").encode().split()
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if x.encode().split()]
        row = got[doc_id]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), len(b"".join(words).decode()), len(lines) - len(set(lines)), len(repeated)), doc_id
        assert row["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_bad_lines_go_and_so_do_documents_made_of_them(spark):
    prose = "The miller counted his sacks before the long winter came, and he was content."
    more = "Next morning a boat brought twelve barrels of salt, which nobody had asked for."
    menu = "Home | News | Sport | Weather | Contact"
    rows = [(1, f"{prose}\n{menu}\n{more}\nAll rights reserved."), (2, "\n".join([menu] * 9 + [prose])),
            (3, f"Chapter one\n{prose}\n{more}")]
    got = by_id(quality.clean_documents(spark.createDataFrame(rows, "doc_id long, text string")))
    assert got[1]["clean_text"] == f"{prose}\n{more}" and got[1]["kept"]
    assert not got[2]["kept"]
    assert got[3]["clean_text"] == rows[2][1] and got[3]["kept"]


def test_token_counts_equal_the_library(docs, doc_rows, tokenizer_folder):
    path = token_files.tokenizer_path("byte_bpe_50k.json", tokenizer_folder)
    library, got = Tokenizer.from_file(path), by_id(token_counts.count_tokens(docs, path, limit=100))
    for doc_id, text, _ in doc_rows:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[doc_id]["n_tokens"], got[doc_id]["n_bytes"], got[doc_id]["over_limit"]) == (
            n, len((text or "").encode()), n > 100)


def test_direct_codes_give_every_id_by_position():
    ids = np.random.default_rng(1).choice([0, 1, 255, 256, 49407, 65536, 2**32 - 1], 3000)
    codes = token_files.DirectCodes.encode(ids)
    assert codes.decode().tolist() == ids.tolist()
    assert [codes[i] for i in range(0, 3000, 7)] == ids[::7].tolist()


def test_token_files_round_trip(spark, docs, doc_rows, tokenizer_folder, scratch_dir, monkeypatch):
    path = token_files.tokenizer_path("word_bpe_49k.json", tokenizer_folder)
    library = Tokenizer.from_file(path)
    token_files.write_tokens(docs, f"{scratch_dir}/ids", path, end_id=1)
    got = token_files.read_documents(spark, f"{scratch_dir}/ids").orderBy("start").collect()
    start = 0
    assert len(got) == len(doc_rows)
    for row, (doc_id, text, _) in zip(got, sorted(doc_rows, key=lambda r: r[0])):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_empty_tables(spark, no_docs, tokenizer_folder, scratch_dir):
    assert quality.clean_documents(no_docs).count() == 0
    assert mixing.mix(no_docs).count() == 0
    token_files.write_tokens(no_docs, f"{scratch_dir}/none",
                             token_files.tokenizer_path("word_bpe_49k.json", tokenizer_folder), 1)
    assert token_files.read_documents(spark, f"{scratch_dir}/none").count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.mark_contaminated(no_docs, items).count() == 0


def test_mix_meets_targets_and_budget(spark):
    rows = [(i, "w " * (1 + i % 40), s) for i, s in enumerate(["a"] * 900 + ["b"] * 500 + ["c"] * 60 + [None] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    planned = mixing.schedule(docs).withColumn("taken", F.col("copies") * F.col("size"))
    got = planned.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"),
                                        F.first("source_size").alias("size")).collect()
    size = defaultdict(int)
    for _, text, source in rows:
        size[source] += len(text.split())
    # Weights are 1, 2, 3, 1.  Source c and the NULL source run out after three passes; a and b share the rest.
    rest = sum(size.values()) - 3 * size["c"] - 3 * size[None]
    want = {"a": rest / 3, "b": 2 * rest / 3, "c": 3 * size["c"], None: 3 * size[None]}
    if want["b"] > 3 * size["b"]:
        pytest.fail("the made-up sizes must leave b below its limit")
    for row in got:
        assert row["size"] == size[row["source"]]
        assert row["target"] == pytest.approx(want[row["source"]])
        assert abs(row["taken"] - row["target"]) <= 40
    assert planned.agg(F.max("copies")).first()[0] == 3
    assert mixing.mix(docs).count() == planned.agg(F.sum("copies")).first()[0]


def test_mix_is_the_start_of_one_order_up_to_the_budget(spark):
    rows = [(i, "w " * (i * 7 % 50), "abc"[i % 3] if i % 5 else None) for i in range(600)] + [(600, None, "a"), (601, "", "empty")]
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string, source string").repartition(5)
    planned = mixing.schedule(docs).collect()
    assert len(planned) == 2 * len(rows)
    served = sorted(((turn * r["source_size"] + r["sent"] - r["size"] / 2) / r["weight"], r["size"], turn < r["copies"])
                    for r in planned for turn in range(3) if r["size"])
    budget, total = sum(r["size"] for r in planned), 0
    for finish, size, taken in served:
        total += size
        assert taken == (total - size / 2 <= budget) or abs(total - budget) <= 100, finish
    assert abs(sum(size for _, size, taken in served if taken) - budget) <= 50
    assert [r["copies"] for r in planned if r["source"] == "empty"] == [1, 1]
    again = mixing.schedule(docs.repartition(2)).collect()
    assert sorted((r["doc_id"], r["copies"]) for r in again) == sorted((r["doc_id"], r["copies"]) for r in planned)


@pytest.mark.parametrize("block_words", [50_000, 20])
def test_contamination_equals_a_window_search(spark, docs, doc_rows, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    words = decontamination.item_words
    items = [(1, doc_rows[3][1][:300]), (2, "the"), (3, None), (4, "..."), (5, doc_rows[60][1][40:400]),
             (6, doc_rows[60][1][40:400]), (7, "of and"), (8, "never seen anywhere at all")]
    got = by_id(decontamination.mark_contaminated(docs, spark.createDataFrame(items, "item_id long, text string")))
    windows = defaultdict(set)
    for item, text in items:
        ws = words(text)
        for i in range(max(1, len(ws) - 12) if ws else 0):
            windows[tuple(ws[i:i + 13])].add(str(item))
    for doc_id, text, _ in doc_rows:
        ws, hit, found = words(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(ws) - n + 1):
                if ids := windows.get(tuple(ws[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= ids
        row = got[doc_id]
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(ws), len(hit), sorted(found)), doc_id


def test_lesser_matches_are_cut_out():
    assert decontamination.cut_words("One two, three four.", [{"start": 1, "end": 3}]) == "One  four."


def test_capitals_before_a_match_do_not_move_the_cut():
    text = "I met McDonald in the US: one TWO Three, and É left."
    words = decontamination.item_words(text)
    at = words.index(b"one")
    assert decontamination.cut_words(text, [{"start": at, "end": at + 3}]) == "I met McDonald in the US: , and É left."
