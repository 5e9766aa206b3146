"""Filtering stages return the caller's columns as they were, whatever their names."""

from __future__ import annotations

import pytest

from tidemark.llm import decontamination, mixing, near_duplicates, quality

NAMES = ("kept", "items", "n_words", "spans", "contaminated", "weight", "size", "target", "copies", "sent", "clean_text", "_of")


@pytest.mark.parametrize("stage", ["quality", "near duplicates", "decontamination", "mixing"])
def test_clashing_columns_are_returned_unchanged(spark, stage):
    text = "The river runs past the old mill and the bread is warm in the winter morning, said the miller to his lamp today. "
    rows = [(text + f"Number {i} is the only page that tells of the {i}th winter in the valley of the seven lamps.", i, "s",
             *(f"{name}{i}" for name in NAMES)) for i in range(4)]
    docs = spark.createDataFrame(rows, ["text", "doc_id", "source", *NAMES])
    items = spark.createDataFrame([("q1", "an item that no page repeats in any way at all, of more than thirteen words in one row")], "item_id string, text string")
    out = {"quality": lambda: quality.keep_good(docs), "near duplicates": lambda: near_duplicates.deduplicate(docs),
           "decontamination": lambda: decontamination.decontaminate(docs, items), "mixing": lambda: mixing.mix(docs)}[stage]()
    assert out.columns == docs.columns
    got = {tuple(r) for r in out.collect()}
    assert got and got <= {tuple(r) for r in rows}
