"""Near-duplicate documents by a chosen-path similarity join.

A document is the set of its word shingles; two documents are linked when the
Jaccard similarity of their sets reaches the threshold.  Groups are the
connected components of the links.

Finding the links:

1. Documents with equal sets form a class; only its smallest doc_id goes on.
2. Each class follows several paths through random trees.  At a node, the node's own
   choice among ``MINIMA`` minwise hashes decides to which child a set goes.  Similar
   sets share nodes with a probability that grows with their similarity.
3. Nodes of up to ``LEAF`` sets are compared exhaustively by the hashes.  The sets of larger
   nodes go deeper, where nodes are smaller.  A pair at the threshold shares fewer nodes there,
   so the number of paths grows with the depth: at each depth all but ``MISSED`` of these
   pairs meet.  At the last depth, nodes of any size are compared.
4. Sets joined by pairs that may reach the threshold form a family.  Full sets are compared only within
   families, and there every pair is decided.

A first round follows few paths.  In its large nodes everyone is compared with the member with the
smallest doc_id (copies mostly come after their original).  The second round takes all paths, but only
looks for pairs between different families.

No step makes a row for every pair of a family.  A leaf passes on one pair per set that it joins to
others.  A large family is cut into blocks, and each task compares the full sets of two blocks.

A set without words is linked with nothing.  Rows without doc_id are their own group and
always stay.  Rows that share a doc_id are one document: the union of their pairs counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .storage import written
from .text import mix, text_slices, word_hashes

THRESHOLD_PERCENT = 80

#: Share of the pairs at the threshold that may have no common node at a depth.
MISSED = 0.0002

#: Paths per set in the first round.
FIRST_TREES = 2

#: Minwise hashes per set, 8 bits each.
MINIMA = 256

#: Path lengths at which sets are compared.
DEPTHS = (3, 6, 9)

#: Sets in a node that is compared exhaustively; a tenth of it in the first round.  A node with
#: large groups may have more sets, but no more pairs between groups.
LEAF = 2000

#: A family of four times as many sets has twice as many blocks; up to this many sets are one block.
BLOCK_SETS = 256

#: Shingles in a block of a family, about.
BLOCK_SHINGLES = 1 << 20

#: Pairs whose share of equal minwise hashes is below this can't be expected to reach the
#: threshold: at 0.8 the share has a standard deviation of 0.025.
LIKELY = 0.7

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(0, 2**31, MINIMA).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, MINIMA).astype(np.uint32)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes."""
    hashes, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    joined = hashes.copy()
    for k in range(1, size):
        joined[:-k or None] = mix(joined[:-k or None] * np.uint64(3) + np.roll(hashes, -k)[:-k or None])
    out = []
    for n, end in zip(counts.tolist(), ends.tolist()):
        if n >= size:
            out.append(np.unique(joined[end - n:end - size + 1]))
        elif n:
            whole = np.uint64(n)
            for h in hashes[end - n:end]:
                whole = mix(np.array([whole ^ h]))[0]
            out.append(np.array([whole]))
        else:
            out.append(np.empty(0, np.uint64))
    return out


def minima(shingles: np.ndarray) -> np.ndarray:
    """Minwise hashes of a set.

    Each hash is scrambled before the minimum is taken: the minima of plain linear functions depend on each other.
    """
    low = np.full(MINIMA, 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for a in range(0, len(short), 1024):
        hashes = short[a:a + 1024, None] * _FACTORS
        hashes += _SHIFTS
        hashes ^= hashes >> np.uint32(15)
        hashes *= np.uint32(0x85EBCA6B)
        np.minimum(low, hashes.min(axis=0), out=low)
    low ^= low >> np.uint32(16)
    return (low ^ (low >> np.uint32(8))).astype(np.uint8)


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """Per document: doc_id, n_shingles, set_key (equal for equal sets) and sketch."""
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            sets = shingle_sets(rows.column("text"), size)
            keys = [s.sum().tobytes() + mix(s ^ np.uint64(77)).sum().tobytes() + len(s).to_bytes(8) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()),
                 pa.array([minima(s).tobytes() for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "set_key", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        sketched, "doc_id long, n_shingles long, set_key binary, sketch binary")


def trees_at(depth: int) -> int:
    """Paths per set with which all but ``MISSED`` of the pairs at the threshold share a node.

    All trees choose among the same hashes, so a pair with few equal ones needs more trees.
    """
    likeness, equal = THRESHOLD_PERCENT / 100, np.arange(MINIMA + 1)
    chance = np.array([math.comb(MINIMA, k) * likeness ** k * (1 - likeness) ** (MINIMA - k) for k in equal.tolist()])
    apart = 1 - (equal / MINIMA) ** depth
    return next(n for n in count(1) if chance @ apart ** n <= MISSED)


def _paths(classes: DataFrame, depth: int, trees: int) -> DataFrame:
    """Per class and tree: doc_id, label and its node at ``depth``."""
    def walked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            table = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint8).reshape(-1, MINIMA)
            at = np.arange(len(table))
            for tree in range(trees):
                node = np.full(len(table), mix(np.array([tree + 1], np.uint64))[0])
                for _ in range(depth):
                    chosen = (mix(node) % np.uint64(MINIMA)).astype(np.int64)
                    node = mix(node * np.uint64(5) + table[at, chosen])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("label"), pa.array(node.view(np.int64))],
                    ["doc_id", "label", "node"])

    return classes.select("doc_id", "label", "sketch").mapInArrow(walked, "doc_id long, label long, node long")


def _nodes(classes: DataFrame, forest: bool) -> tuple[DataFrame, DataFrame | None]:
    """The nodes to compare (node, doc_id) and, for a ``forest``, pairs (a, b) of larger nodes.

    Nodes within one group (``label``) have nothing to find and are left out.  The pairs are
    those of each member of a large node with its smallest doc_id.
    """
    leaf = LEAF // 10 if forest else LEAF
    leaves, pairs, rest = [], None, classes
    for depth in DEPTHS:
        rows = written(_paths(rest, depth, FIRST_TREES if forest else trees_at(depth)), "paths")
        # n_pairs counts each pair of sets of different groups once.
        sizes = (rows.groupBy("node", "label").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
                 .groupBy("node").agg(((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("n_pairs"),
                                      F.min("first").alias("first")).filter("n_pairs > 0"))
        shared = written(rows.join(sizes, "node"), "nodes")
        small = F.col("n_pairs") <= leaf * (leaf - 1) / 2
        large = shared.filter(~small)
        if depth == DEPTHS[-1] and not forest:
            leaves.append(shared.select("node", "doc_id"))
            break
        leaves.append(shared.filter(small).select("node", "doc_id"))
        if forest and pairs is None:
            pairs = large.filter("doc_id != first").select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
        if large.isEmpty():
            break
        rest = classes.join(large.select("doc_id").distinct(), "doc_id", "left_semi")
    return reduce(DataFrame.union, leaves), pairs


def _whole_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by node, regrouped so that no node is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        node = batch.column("node").to_numpy()
        cut = len(node) - int(np.argmax(node[::-1] != node[-1]))
        if held and held[-1].column("node")[-1].as_py() != node[0]:
            yield pa.Table.from_batches(held)
            held = []
        if node[0] != node[-1]:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
            batch = batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _equal_share(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The share of equal minwise hashes in each row."""
    return np.bitwise_count((x == y).view(np.uint64)).sum(axis=1) / MINIMA


def _joined(parent: np.ndarray, pairs: Iterable[tuple[int, int]]) -> np.ndarray:
    """The smallest member of everyone's group after joining ``pairs``; ``parent`` has it from before."""
    parent = parent.copy()

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for x, y in pairs:
        x, y = root(x), root(y)
        parent[max(x, y)] = min(x, y)
    while not np.array_equal(up := parent[parent], parent):
        parent = up
    return parent


def _likely_pairs(leaves: DataFrame, sketches: DataFrame) -> DataFrame:
    """Pairs (a, b) that join all sets of different groups in one leaf that may reach the threshold.

    ``sketches`` has doc_id, label (its group) and sketch.  Likely pairs that others already join are left out.
    """
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_nodes(batches):
            node, doc, label = (rows.column(c).to_numpy() for c in ("node", "doc_id", "label"))
            table = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint8).reshape(-1, MINIMA)
            ids, at = np.unique(doc, return_inverse=True)
            first = np.arange(len(ids))
            for d in range(1, len(node)):
                same = np.flatnonzero(node[:-d] == node[d:])
                if not len(same):
                    break
                same = same[(label[same] != label[same + d]) & (first[at[same]] != first[at[same + d]])]
                same = same[_equal_share(table[same], table[same + d]) >= LIKELY]
                if len(same):
                    first = _joined(first, zip(at[same].tolist(), at[same + d].tolist()))
            more = np.flatnonzero(first != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[first[more]]), pa.array(ids[more])], ["a", "b"])

    return (leaves.join(sketches, "doc_id").select("node", "doc_id", "label", "sketch")
            .repartition("node").sortWithinPartitions("node", "doc_id").mapInArrow(compared, "a long, b long"))


def _likely_of(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Those pairs (a, b) of large nodes that may reach the threshold."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            x, y = (np.frombuffer(b"".join(rows.column(c).to_pylist()), np.uint8).reshape(-1, MINIMA)
                    for c in ("sketch_a", "sketch_b"))
            yield rows.select(["a", "b"]).filter(pa.array(_equal_share(x, y) >= LIKELY))

    ends = [sketches.select(F.col("doc_id").alias(c), F.col("sketch").alias(f"sketch_{c}")) for c in "ab"]
    both = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return (both.join(ends[0], "a").join(ends[1], "b")
            .select("a", "b", "sketch_a", "sketch_b").mapInArrow(compared, "a long, b long"))


def linked_sets(doc: np.ndarray, sets: list[np.ndarray], second: np.ndarray) -> list[tuple[int, int]]:
    """Links (a, b) that join all documents whose sets reach the threshold.

    With ``second`` true for some of the sets, these are compared with the others only.  Links between
    documents that others already join are left out.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    left, right = (order[~second[order]], order[second[order]]) if second.any() else (order, order)
    shingles, number = np.unique(np.concatenate(sets), return_inverse=True)
    numbers = np.split(number, np.cumsum(sizes)[:-1])
    all_right, ends = np.concatenate([numbers[j] for j in right]), np.cumsum(sizes[right])
    starts, size = ends - sizes[right], sizes[right]
    ids, at = np.unique(doc, return_inverse=True)
    first, links = np.arange(len(ids)), []
    held = np.zeros(len(shingles), bool)
    for k, i in enumerate(left.tolist()):
        # Sets of too different sizes can't reach the threshold.
        a = np.searchsorted(100 * size, THRESHOLD_PERCENT * sizes[i])
        b = np.searchsorted(THRESHOLD_PERCENT * size, 100 * sizes[i], "right")
        a = a if second.any() else max(a, k + 1)
        if a >= b or (first[at[right[a:b]]] == first[at[i]]).all():
            continue
        held[numbers[i]] = True
        both = np.add.reduceat(held[all_right[starts[a]:ends[b - 1]]], starts[a:b] - starts[a], dtype=np.int32)
        held[numbers[i]] = False
        near = right[a:b][100 * both >= THRESHOLD_PERCENT * (sizes[i] + size[a:b] - both)]
        groups, one = np.unique(first[at[near]], return_index=True)
        near = near[one[groups != first[at[i]]]]
        if len(near):
            links += [(int(doc[i]), int(doc[j])) for j in near]
            first = _joined(first, ((int(at[i]), int(at[j])) for j in near))
    return links


def _links(families: DataFrame, sizes: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """Links (a, b) that join all documents of a family whose full sets reach the threshold.

    ``families`` has id and component, ``sizes`` has doc_id and n_shingles.
    """
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            shingles = pa.array([s.tobytes() for s in shingle_sets(rows.column("text"), size)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in ("family", "n_blocks", "doc_id")), shingles],
                                             ["family", "n_blocks", "doc_id", "shingles"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_nodes(batches):
            node, doc = rows.column("node").to_numpy(), rows.column("doc_id").to_numpy()
            second = rows.column("second").to_numpy()
            shingles = [np.frombuffer(s.as_buffer(), np.uint64) for s in rows.column("shingles")]
            cuts = [0, *(np.flatnonzero(np.diff(node)) + 1).tolist(), len(node)]
            links = [x for a, b in zip(cuts[:-1], cuts[1:]) for x in linked_sets(doc[a:b], shingles[a:b], second[a:b])]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    members = families.select(F.col("id").alias("doc_id"), F.col("component").alias("family"))
    blocks = members.join(sizes, "doc_id").groupBy("family").agg(F.greatest(
        F.ceil(F.sqrt(F.count("*") / BLOCK_SETS)), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("n_blocks"))
    members = written(members.join(blocks, "family"), "families")
    low, high = F.least("block", "other"), F.greatest("block", "other")
    return (docs.select("doc_id", "text").join(members, "doc_id").select("family", "n_blocks", "doc_id", "text")
            .mapInArrow(sets, "family long, n_blocks int, doc_id long, shingles binary").filter(F.length("shingles") > 0)
            .withColumn("block", F.pmod(F.xxhash64("doc_id"), "n_blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
            .select(F.xxhash64("family", low, high).alias("node"), "doc_id", (F.col("block") > F.col("other")).alias("second"),
                    "shingles")
            .repartition("node").sortWithinPartitions("node", "doc_id").mapInArrow(linked, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 5) -> DataFrame:
    """Per row of ``docs`` with a doc_id: doc_id, n_shingles and component_id (smallest doc_id of its group)."""
    sets = written(_sketches(docs.filter("doc_id is not null"), shingle), "sketches")
    classes = written(sets.filter("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), "classes")
    sizes = classes.select("doc_id", "n_shingles")

    alone = classes.withColumn("label", F.col("doc_id"))
    leaves, pairs = _nodes(alone, forest=True)
    families = components(_likely_pairs(leaves, alone).union(_likely_of(pairs, alone)))
    links = written(_links(families, sizes, docs, shingle), "links")

    labelled = written(classes.join(families.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("label"), "sketch"), "groups")
    leaves, _ = _nodes(labelled, forest=False)
    more = _links(components(_likely_pairs(leaves, labelled)), sizes, docs, shingle)

    groups = components(links.union(more)).withColumnRenamed("id", "first_id")
    classes = classes.select("set_key", F.col("doc_id").alias("first_id")).join(groups, "first_id", "left").select(
        "set_key", F.coalesce("component", "first_id").alias("component_id"))
    return sets.join(classes, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def deduplicate(docs: DataFrame, shingle: int = 5) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest doc_id."""
    groups = near_duplicate_groups(docs, shingle)
    gone = groups.filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*(f"`{c}`" for c in docs.columns))
