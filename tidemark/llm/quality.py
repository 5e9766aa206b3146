"""Line-first quality rules for documents, in Spark expressions only.

Every line is judged first: lines without sentence punctuation, navigation
lines and boilerplate lines are removed.  A document that loses too much of its
text this way is rejected, as is one that is too short or repeats itself.

The columns the functions add replace input columns of the same names.  A NULL
or empty text has no words and is rejected.  Repeated rows are judged alike.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import put_back, set_aside
from .text import WHITESPACE, let, words

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: A document is rejected when its removed lines hold more than this share of its words.
MAX_REMOVED_SHARE = 0.5

#: A line of at least this many characters must hold a sentence end somewhere; a
#: shorter one may be a heading.
PUNCTUATED_CHARS = 80

#: A line with this many menu marks, one for at most MENU_SPACING characters each, is navigation.
MENU_MARKS_LEAST = 3
MENU_SPACING = 35

SENTENCE_ENDS = ".!?;:…。！？؟।"
MENU_MARKS = "|»›•·→"

#: Phrases of page furniture, looked for in lower-cased lines of up to BOILERPLATE_CHARS characters.
BOILERPLATE = ("all rights reserved", "accept cookies", "cookie policy", "enable javascript",
               "javascript is disabled", "privacy policy", "terms of service", "terms of use",
               "lorem ipsum", "click here to", "sign up for our newsletter", "skip to content",
               "share on facebook", "share on twitter", "back to top")
BOILERPLATE_CHARS = 200


#: Columns that ``clean_documents`` adds.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            "clean_text", "n_lines_removed", "n_words_removed", "kept")


def _count_chars(text: Column, chars: str) -> Column:
    return F.size(F.split(text, f"[{chars}]")) - 1


def repeated_words(tokens: Column, window: int = REPEAT_WINDOW) -> Column:
    """Words inside windows of ``window`` consecutive words that occur at least twice.

    Windows are compared by 64-bit hashes, built by doubling; ``window`` is a power of two.
    """
    def doubled(hashes: Column, step: int) -> Column:
        return let(hashes, lambda h: F.transform(
            F.slice(h, F.lit(1), F.greatest(F.size(h) - step, F.lit(0))),
            lambda x, i: F.xxhash64(x, h[i + step])))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        repeats = let(placed, lambda s: F.filter(s, lambda x, k: (
            (F.get(s, k - 1)["h"] == x["h"]) & (k > 0)) | F.coalesce(
                F.get(s, k + 1)["h"] == x["h"], F.lit(False))))
        at = F.sort_array(F.transform(repeats, lambda x: x["i"]))
        return F.aggregate(at, F.struct(F.lit(-window).alias("last"), F.lit(0).alias("n")),
                           lambda acc, i: F.struct(i.alias("last"), (
                               acc["n"] + F.least(i - acc["last"], F.lit(window))).alias("n")))["n"]

    windows = F.transform(tokens, lambda w: F.xxhash64(w))
    step = 1
    while step < window:
        windows = doubled(windows, step)
        step *= 2
    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0))
               .otherwise(covered(h)))


def line_fails(line: Column) -> Column:
    """Whether a line is removed: unpunctuated, navigation or boilerplate.  Blank lines stay."""
    def judged(n: Column) -> Column:
        navigation = F.rlike(line, F.lit(f"[{MENU_MARKS}]")) & let(
            _count_chars(line, MENU_MARKS),
            lambda marks: (marks >= MENU_MARKS_LEAST) & (marks * MENU_SPACING >= n))
        furniture = let(F.lower(line), lambda x: reduce(
            or_, (F.contains(x, F.lit(phrase)) for phrase in BOILERPLATE)))
        return (((n >= PUNCTUATED_CHARS) & ~F.rlike(line, F.lit(f"[{SENTENCE_ENDS}]")))
                | ((n <= BOILERPLATE_CHARS) & furniture) | navigation)

    return let(F.length(line), judged)


def clean_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with its measures, its cleaned text and the verdict.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (long),
    base_failed, clean_text (the lines that stay, joined by line feeds), n_lines_removed,
    n_words_removed and kept.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def of_words(w: Column) -> Column:
        return F.struct(F.size(w).cast("long").alias("n_words"),
                        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                        repeated_words(w).cast("long").alias("n_repeat_words"))

    def of_lines(lines: Column) -> Column:
        written = F.filter(lines, lambda x: F.rlike(x, F.lit(f"[^{WHITESPACE}]")))
        good = F.filter(lines, lambda x: ~line_fails(x))
        return F.struct(
            let(written, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            let(good, lambda x: F.struct(F.array_join(x, "\n").alias("text"),
                                         (F.size(lines) - F.size(x)).cast("long").alias("removed"))).alias("good"))

    def verdict(w: Column, x: Column) -> Column:
        removed = w["n_words"] - F.when(x["good"]["removed"] == 0, w["n_words"]).otherwise(
            F.size(words(x["good"]["text"])))
        failed = (w["n_words"] < MIN_WORDS) | (
            100 * w["n_repeat_words"] > MAX_REPEAT_PERCENT * w["n_words"])
        return let(removed, lambda gone: F.struct(
            w["n_words"].alias("n_words"), w["word_chars"].alias("word_chars"),
            _count_chars(text, SYMBOLS).cast("long").alias("n_symbols"),
            x["n_dup_lines"].alias("n_dup_lines"), w["n_repeat_words"].alias("n_repeat_words"),
            failed.alias("base_failed"), x["good"]["text"].alias("clean_text"),
            x["good"]["removed"].alias("n_lines_removed"), gone.alias("n_words_removed"),
            (~failed & (gone <= MAX_REMOVED_SHARE * w["n_words"])).alias("kept")))

    judged = let(of_words(words(text)), lambda w: let(
        of_lines(F.split(text, "\n")), lambda x: verdict(w, x)))
    # A generator computes the struct once, however many of its fields are used.
    return docs.select(*(F.col(f"`{c}`") for c in docs.columns if c.lower() not in MEASURES),
                       F.inline(F.array(judged)))


def keep_good(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` for the documents that are kept, with their cleaned texts."""
    good = clean_documents(set_aside(docs, "text")).filter("kept").withColumn("text", F.col("clean_text"))
    return good.select(*put_back(good, docs.columns, "text"))
