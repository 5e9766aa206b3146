"""Licence statements in texts: notices, identifier tags and the terms they leave.

An Aho-Corasick automaton finds notice phrases and the words of identifier tags
(``SPDX-License-Identifier: MIT OR Apache-2.0``) in one pass over a text's words.  A
shunting-yard parser evaluates the licence expressions: those after the tags, and those that the
notices form ("under the MIT license or the Apache License, Version 2.0").

A text is read as words, that is runs of digits, letters A-Z in lower case and non-ASCII characters, so
line breaks and punctuation inside a notice don't matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from .text import text_slices

#: Notice phrases and the licence that each one names.
NOTICES = {
    "under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license version 2": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "under the bsd license": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu lesser general public license": "lgpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu affero general public license": "agpl",
    "cc by 4": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution 4": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "released into the public domain": "public-domain",
}
TAG_WORDS = "spdx license identifier"

#: Terms from the freest to the strictest.
TERMS = ("permissive", "weak copyleft", "copyleft", "restricted")

#: First parts of licence labels and their terms; the longest that fits counts, any other licence is restricted.
FAMILIES = {
    "mit": "permissive", "apache": "permissive", "bsd": "permissive", "isc": "permissive", "zlib": "permissive",
    "0bsd": "permissive", "unlicense": "permissive", "public-domain": "permissive", "cc0": "permissive", "cc-by": "permissive",
    "mpl": "weak copyleft", "epl": "weak copyleft", "lgpl": "weak copyleft",
    "gpl": "copyleft", "agpl": "copyleft", "cc-by-sa": "copyleft",
    "cc-by-nc": "restricted", "cc-by-nd": "restricted",
}

_SPACES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_TAG = re.compile(r"spdx-license-identifier:[ \t]*", re.IGNORECASE)
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9][a-z0-9.+-]*)", re.IGNORECASE)
_BINDING = {"or": 1, "and": 2, "with": 3}


def plain_words(text: str) -> str:
    """The words of a text, each with one space before and one after it; one character per UTF-8 byte."""
    data = b" " + text.encode().lower().translate(_SPACES) + b" "
    return re.sub(rb" {2,}", b" ", data).decode("latin-1")


def label_of(identifier: str) -> str:
    """``GPL-3.0-or-later`` gives ``gpl-3``, ``CC-BY-NC-4.0`` gives ``cc-by-nc``."""
    label = re.sub(r"(-only|-or-later|\+)$", "", identifier.lower())
    label = re.sub(r"\.0$", "", label)
    return re.sub(r"-[0-9.]+$", "", label) if label.startswith("cc-") else label


def family_of(label: str) -> str | None:
    parts = label.split("-")
    heads = ("-".join(parts[:n]) for n in range(len(parts), 0, -1))
    return next((head for head in heads if head in FAMILIES), None)


def expression_tokens(text: str, at: int = 0) -> list[str]:
    """The tokens of the licence expression that starts at ``at``; what can't continue it ends it."""
    tokens: list[str] = []
    depth, operand_next = 0, True
    while found := _TOKEN.match(text, at):
        token = found[1]
        operator = token.lower() in _BINDING
        if token == "(" and operand_next:
            depth += 1
        elif token == ")" and not operand_next and depth:
            depth -= 1
        elif token in "()" or operator == operand_next:
            break
        else:
            operand_next = operator
        tokens.append(token)
        at = found.end()
    while tokens and (tokens[-1] == "(" or tokens[-1].lower() in _BINDING):
        depth -= tokens.pop() == "("
    return tokens + [")"] * depth


def evaluate(tokens: list[str]) -> int | None:
    """The position in ``TERMS`` of the terms that an expression leaves; None for an empty one.

    ``a or b`` lets the user choose the freer terms, ``a and b`` imposes the stricter ones, and an
    exception (``a with b``) loosens copyleft to weak copyleft.
    """
    terms: list[int] = []
    operators: list[str] = []

    def apply() -> None:
        operator, b, a = operators.pop(), terms.pop(), terms.pop()
        terms.append(min(a, b) if operator == "or" else max(a, b) if operator == "and" else min(a, 1) if a == 2 else a)

    for token in tokens:
        if token == "(":
            operators.append(token)
        elif token == ")":
            while operators[-1] != "(":
                apply()
            operators.pop()
        elif binding := _BINDING.get(token.lower()):
            while operators and _BINDING.get(operators[-1], 0) >= binding:
                apply()
            operators.append(token.lower())
        else:
            terms.append(TERMS.index(FAMILIES.get(family_of(label_of(token)), "restricted")))
    while operators:
        apply()
    return terms[0] if terms else None


class LicenseScanner:
    """Finds the statements of one text after another."""

    def __init__(self, notices: dict[str, str]):
        self.notices = notices
        self.automaton = ahocorasick.Automaton()
        for phrase in (*notices, TAG_WORDS):
            self.automaton.add_word(f" {phrase} ", phrase)
        self.automaton.make_automaton()

    def scan(self, text: str | None) -> dict:
        """The columns that ``license_statements`` adds for a text."""
        text = text or ""
        words = plain_words(text)
        places, tagged = [], False
        notices: list[str] = []
        spaces = counted = last = 0
        for end, phrase in self.automaton.iter(words):
            spaces += words.count(" ", counted, end + 1)
            counted = end + 1
            if phrase == TAG_WORDS:
                tagged = True
                continue
            places.append({"word": spaces - phrase.count(" ") - 2, "phrase": phrase, "label": self.notices[phrase]})
            # Notices with "or" between them are one expression; otherwise each of them holds.
            between = words[last:end - len(phrase)].split() if end - len(phrase) - last < 24 else []
            linked = "or" in between and {"0", "or", "either", "the"}.issuperset(between)
            notices += [*(["or"] if linked else [")", "and", "("] if notices else ["("]), self.notices[phrase]]
            last = end
        expressions = [[*notices, ")"]] if notices else []
        labels = {place["label"] for place in places}
        tags = [expression_tokens(text, tag.end()) for tag in _TAG.finditer(text)] if tagged else []
        for tokens in filter(None, tags):
            expressions.append(tokens)
            after = ["", *(token.lower() for token in tokens)]
            named = {label_of(token) for token, before in zip(tokens, after) if before != "with"}
            labels |= {label for label in named if family_of(label)}
        terms = [evaluate(tokens) for tokens in expressions]
        return {"n_words": words.count(" ") - 1, "places": places, "labels": sorted(labels),
                "terms": TERMS[max(terms)] if terms else None,
                "score": 1 - 0.5 ** (len(places) + 2 * (len(expressions) - bool(notices)))}


def license_statements(docs: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """Per row of ``docs``: doc_id and what its text says about its licence.

    * n_words: words of the text; NULL and empty texts have none.
    * places: every notice as (word, phrase, label) in text order, words counted from 0.
    * labels: the sorted licences of all notices and tags.
    * terms: the terms that all statements together leave, one of ``TERMS``; NULL without statements.
    * score: how strong the evidence is, from 0 (no statement) to 1; a tag counts as two notices.

    Other columns of ``docs`` are not read.  Repeated rows give repeated results.
    """
    notices = notices or NOTICES
    layout = pa.schema([
        ("doc_id", pa.int64()), ("n_words", pa.int64()),
        ("places", pa.list_(pa.struct([("word", pa.int64()), ("phrase", pa.string()), ("label", pa.string())]))),
        ("labels", pa.list_(pa.string())), ("terms", pa.string()), ("score", pa.float64())])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(notices)
        for rows in text_slices(batches):
            found = [{"doc_id": doc_id, **scanner.scan(text.as_py())}
                     for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text"))]
            yield pa.RecordBatch.from_pylist(found, layout)

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(
        scanned, "doc_id long, n_words long, places array<struct<word long, phrase string, label string>>, "
                 "labels array<string>, terms string, score double")
