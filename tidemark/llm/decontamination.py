"""Benchmark decontamination with a generalised suffix automaton of the test items.

The automaton holds every run of consecutive words of every item.  Documents are
streamed through it word by word, so at each word the length of the longest run
shared with some item is known.  Where it reaches the window length, the document
repeats that window of the item.

Items are the query set: they are read in blocks of at most ``BLOCK_WORDS`` words, one automaton per
block, and all documents pass every block within the same task.  Memory thus
depends on the block only, whatever the size of the benchmark.

Words are runs of digits, lower-cased letters and non-ASCII characters.  NULL texts
and items have none.  Repeated items are reported under each of their ids.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .storage import put_back, set_aside

#: Consecutive item words that make a match; a shorter item must match whole.
WINDOW = 13

#: A document is contaminated when at least this share of its words, in percent, is matched.
COVERAGE_PERCENT = 5

#: Item words per automaton; one takes about a kilobyte a word.
BLOCK_WORDS = 50_000

_SEPARATORS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: The same words in a text as written, with capitals.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def item_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().translate(_SEPARATORS).split()


class ItemAutomaton:
    """Suffix automaton of several items, with the items behind each window."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(i, [self.ids.setdefault(w, len(self.ids)) for w in ws]) for i, ws in items if ws]
        for _, word_ids in coded:
            last = 0
            for c in word_ids:
                last = self._extend(last, c)
        self.least = min((min(len(ws), window) for _, ws in coded), default=window)
        #: Items by the state that their windows end in; a short item by its length too.
        self.full: dict[int, set[str]] = {}
        self.short: dict[int, dict[int, set[str]]] = {}
        for item, word_ids in coded:
            for at, state, n in self.matches(word_ids):
                if len(word_ids) >= window and n >= window:
                    self.full.setdefault(self._holding(state, window), set()).add(item)
                elif len(word_ids) < window and at == len(word_ids) - 1:
                    state = self._holding(state, len(word_ids))
                    self.short.setdefault(state, {}).setdefault(len(word_ids), set()).add(item)

    def _extend(self, last: int, c: int) -> int:
        nxt, link, length = self.next, self.link, self.length
        if c in nxt[last]:
            q = nxt[last][c]
            return q if length[q] == length[last] + 1 else self._split(last, c, q)
        cur = len(nxt)
        nxt.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in nxt[p]:
            nxt[p][c] = cur
            p = link[p]
        if p >= 0:
            q = nxt[p][c]
            link[cur] = q if length[q] == length[p] + 1 else self._split(p, c, q)
        return cur

    def _split(self, p: int, c: int, q: int) -> int:
        clone = len(self.next)
        self.next.append(dict(self.next[q]))
        self.length.append(self.length[p] + 1)
        self.link.append(self.link[q])
        self.link[q] = clone
        while p >= 0 and self.next[p].get(c) == q:
            self.next[p][c] = clone
            p = self.link[p]
        return clone

    def _holding(self, state: int, n: int) -> int:
        """The state of the last ``n`` matched words."""
        while self.length[self.link[state]] >= n:
            state = self.link[state]
        return state

    def matches(self, word_ids: list[int], offset: int = 0) -> Iterator[tuple[int, int, int]]:
        """Position, state and longest matched length after each word."""
        nxt, link, length = self.next, self.link, self.length
        state = n = 0
        for at, c in enumerate(word_ids, offset):
            while state and c not in nxt[state]:
                state = link[state]
                n = length[state]
            if c in nxt[state]:
                state = nxt[state][c]
                n += 1
            yield at, state, n

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word spans of ``words`` that repeat windows, and the items they come from.

        Matches end at a word that no item has, so only longer runs of item words are streamed.
        """
        get = self.ids.get
        ids = np.fromiter((get(w, -1) for w in words), np.int64, len(words))
        edge = np.flatnonzero(np.diff(np.concatenate(([0], ids >= 0, [0]))))
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        for a, b in edge.reshape(-1, 2)[np.diff(edge.reshape(-1, 2), axis=1)[:, 0] >= self.least].tolist():
            for at, state, n in self.matches(ids[a:b].tolist(), a):
                if n < self.least:
                    continue
                found = 0
                if n >= self.window and (hit := self.full.get(self._holding(state, self.window))):
                    items |= hit
                    found = self.window
                while self.short and state:
                    for size, hit in self.short.get(state, {}).items():
                        if size <= n:
                            items |= hit
                            found = max(found, size)
                    state = self.link[state]
                if found:
                    spans.append((at - found + 1, at + 1))
        return merged(spans), items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans without overlaps; touching ones are joined."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def item_blocks(items: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """Items as (id, text) in blocks of at most ``BLOCK_WORDS`` words, or one longer item each.

    One partition of the benchmark at a time is read to the driver.
    """
    block, size = [], 0
    for row in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        n = len(item_words(row["text"]))
        if block and size + n > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append((row["item_id"] or "", row["text"]))
        size += n
    yield block


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with n_words, spans (matched word spans, end exclusive, merged) and items.

    ``items`` of the result is the sorted array of the ids, as text, of benchmark items with a window in the
    document.  Input columns named n_words, spans or items are replaced.
    """
    docs = docs.drop("n_words", "spans", "items")
    span = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    out = docs.withColumns({"n_words": F.lit(0).cast("long"), "spans": F.array().cast(T.ArrayType(span)),
                            "items": F.array().cast("array<string>")})
    schema = out.schema
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    for block in item_blocks(items):
        shipped = docs.sparkSession.sparkContext.broadcast(block)

        def matched(batches: Iterator[pa.RecordBatch], shipped=shipped) -> Iterator[pa.RecordBatch]:
            automaton = ItemAutomaton([(i, item_words(t)) for i, t in shipped.value], window)
            for batch in batches:
                counts, spans, found = [], [], []
                for text, old_spans, old_items in zip(batch.column("text"), batch.column("spans"), batch.column("items")):
                    words = item_words(text.as_py())
                    new_spans, new_items = automaton.find(words)
                    if new_items and len(old_items):
                        new_spans = merged(new_spans + [(s["start"], s["end"]) for s in old_spans.as_py()])
                    counts.append(len(words))
                    spans.append([{"start": a, "end": b} for a, b in new_spans] if new_items else old_spans.as_py())
                    found.append(sorted(new_items.union(old_items.as_py())) if new_items else old_items.as_py())
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-3], pa.array(counts, pa.int64()), pa.array(spans, spans_type),
                     pa.array(found, pa.list_(pa.string()))], batch.schema.names)

        out = out.mapInArrow(matched, schema)
    return out


def mark_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``find_items`` with n_hit (matched words) and contaminated (coverage limit reached)."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return (find_items(docs, items).withColumn("n_hit", hit).withColumn("contaminated", (
        F.col("n_hit") > 0) & (100 * F.col("n_hit") >= COVERAGE_PERCENT * F.col("n_words"))))


def cut_words(text: str, spans: list) -> str:
    """``text`` without the words of the spans and what lies between them."""
    words = list(_WORD.finditer(text))
    out, at = [], 0
    for span in spans:
        out.append(text[at:words[span["start"]].start()])
        at = words[span["end"] - 1].end()
    return "".join([*out, text[at:]])


def decontaminate(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The columns of ``docs`` without contaminated documents; lesser matches are cut from the texts."""
    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([cut_words(t, s) for t, s in zip(texts, spans)], dtype=object)

    marked = mark_contaminated(set_aside(docs, "text"), items).filter(~F.col("contaminated"))
    clean = marked.withColumn("text", F.when(F.size("spans") == 0, F.col("text")).otherwise(cut("text", "spans")))
    return clean.select(*put_back(clean, docs.columns, "text"))
