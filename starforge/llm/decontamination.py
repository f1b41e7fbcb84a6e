"""Passages of test sets inside training documents, by a distributed positional index.

The index is split by document. Each row holds a document's postings: the test
terms it has and the places where they stand, as far as they can belong to a
match, which a run of test terms as long as the shortest match shows. Indexes are
written to the shared checkpoint folder. Their counts tell how common each test
term is in the corpus. To find a test item, the search starts at the rarest term
of each of its windows; every posting of that term, less the term's offset, is a
place where the item could begin. All other terms' lists, adjusted by their own
offsets, are then intersected there. What stands in place for a whole window is an
exact match; an item with half of its terms in place but no whole window is a near
one.

Test items go to every task. They are handled in blocks of bounded size, so that
this holds for test sets of any size. Null and empty texts have no words and no
matches; repeated rows get equal results; extra columns pass through.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from starforge.llm.arrays import lists, slices, with_columns, word_hashes
from starforge.session import cut_lineage

PLACES_AT_ONCE = 1 << 21


class Items(NamedTuple):
    """A block of test items: their ids, and the hashes of all their words with each item's offset."""

    ids: list[str | None]
    words: np.ndarray
    offsets: np.ndarray


def runs(held: np.ndarray, least: int) -> np.ndarray:
    """Marks the entries that stand in a run of at least ``least`` true ones."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], held, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= least
    change = np.zeros(len(held) + 1, np.int32)
    np.add.at(change, starts[long], 1)
    np.add.at(change, ends[long], -1)
    return np.cumsum(change[:-1]) > 0


def is_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Whether each value is in a sorted array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def posting_rows(batch: pa.RecordBatch, text: str, groups: list[tuple[np.ndarray, int]]) -> pa.RecordBatch:
    """A document's words as postings. groups: sorted terms, with the shortest run that can match."""
    words, offsets = word_hashes(batch.column(text))
    row = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
    kept = np.zeros(len(words), bool)
    for terms, least in groups:
        # A false entry after each text keeps runs inside it.
        held = np.zeros(len(words) + batch.num_rows, bool)
        held[np.arange(len(words)) + row] = is_in(words, terms)
        kept |= runs(held, least)[np.arange(len(words)) + row]
    at = np.flatnonzero(kept)
    cut = np.searchsorted(at, offsets)
    return with_columns(batch, text, n_words=pa.array(np.diff(offsets), pa.int64()),
                        terms=lists(words[at].view(np.int64), cut, pa.int64()),
                        places=lists((at - offsets[row[at]]).astype(np.int32), cut, pa.int32()))


def anchors(items: Items, common: dict[int, int], window: int) -> np.ndarray:
    """Places, in the items' words, of the rarest term of each window."""
    counts = np.array([common.get(w, 0) for w in items.words.view(np.int64).tolist()], np.int64)
    found = []
    for a, b in zip(items.offsets[:-1].tolist(), items.offsets[1:].tolist(), strict=True):
        size = min(window, b - a)
        if size:
            views = np.lib.stride_tricks.sliding_window_view(counts[a:b], size)
            found.append(np.unique(views.argmin(axis=1) + np.arange(len(views))) + a)
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def aligned(terms: np.ndarray, items: Items, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(posting, place in the items' words) for each posting of an anchor's term."""
    order = anchor[np.argsort(items.words[anchor], kind="stable")]
    low = np.searchsorted(items.words[order], terms, "left")
    sizes = np.searchsorted(items.words[order], terms, "right") - low
    posting = np.repeat(np.arange(len(terms)), sizes)
    within = np.arange(len(posting)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return posting, order[np.repeat(low, sizes) + within]


def match_rows(batch: pa.RecordBatch, items: Items, anchor: np.ndarray, window: int) -> pa.RecordBatch:
    """Adds each document's matches with a block of items to those found before."""
    lists_of = {n: batch.column(n) for n in ("terms", "places")}
    terms = lists_of["terms"].flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    places = lists_of["places"].flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    sizes = lists_of["terms"].value_lengths().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(batch.num_rows), sizes)
    key = (row << 40) + places
    hits: list[set[int]] = [set() for _ in range(batch.num_rows)]
    found: list[set[str | None]] = [set() for _ in range(batch.num_rows)]
    near: list[set[str | None]] = [set() for _ in range(batch.num_rows)]
    posting, at = aligned(terms, items, anchor)
    item = np.searchsorted(items.offsets, at, "right") - 1
    start = key[posting] - (at - items.offsets[item])  # where the item's first word would stand
    _, once = np.unique(np.stack([start, item]), axis=1, return_index=True) if len(start) else (None, np.zeros(0, int))
    length = np.diff(items.offsets)
    for some in np.array_split(once, max(1, math.ceil(length[item[once]].sum() / PLACES_AT_ONCE))):
        size = length[item[some]]
        which = np.repeat(np.arange(len(some)), size)
        step = np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size)
        wanted = start[some][which] + step
        there = np.minimum(np.searchsorted(key, wanted), max(len(key) - 1, 0))
        same = (key[there] == wanted) & (terms[there] == items.words[items.offsets[item[some]][which] + step])
        padded = np.zeros(len(same) + len(some), bool)
        padded[np.arange(len(same)) + which] = same
        whole = np.zeros(len(same), bool)
        for least in np.unique(np.minimum(size, window)).tolist():
            own = (np.minimum(size, window) == least)[which]
            whole |= own & runs(padded, least)[np.arange(len(same)) + which]
        for r, p in zip(row[posting[some]][which][whole].tolist(), places[there][whole].tolist(), strict=True):
            hits[r].add(p)
        share = np.bincount(which, same, len(some)) / np.maximum(size, 1)
        exact = np.bincount(which, whole, len(some)) > 0
        for r, i, e in zip(row[posting[some]].tolist(), item[some].tolist(), exact.tolist(), strict=True):
            if e:
                found[r].add(items.ids[i])
        for r, i in zip(row[posting[some]][share >= 0.5].tolist(), item[some][share >= 0.5].tolist(), strict=True):
            near[r].add(items.ids[i])
    new = {"hits": (hits, pa.list_(pa.int32())), "items": (found, pa.list_(pa.string())),
           "near_items": (near, pa.list_(pa.string()))}
    made = {}
    for name, (sets, kind) in new.items():
        old = batch.column(name).to_pylist()
        made[name] = pa.array([sorted(x for x in s.union(o) if x is not None) if s else o
                               for s, o in zip(sets, old, strict=True)], kind)
    return with_columns(batch, "", **made)


def item_blocks(benchmark: DataFrame, item_id: str, text: str, block_chars: int) -> Iterator[Items]:
    """The test items in blocks of some ``block_chars`` characters; each comes to the driver by itself."""
    rows = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(text).alias("text"))
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = math.ceil(total / block_chars)
    for part in range(parts):
        block = rows.filter(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).toArrow()
        words, offsets = word_hashes(block.column("text").combine_chunks())
        yield Items(block.column("id").to_pylist(), words, offsets)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                        item_text: str = "text", window: int = 10, block_chars: int = 50_000_000) -> DataFrame:
    """Finds test items in documents by windows of ``window`` words; a shorter item is one window.

    Returns the columns of ``docs`` but the text, and ``n_words``; ``hits``, the
    places (from 0) of words inside matching windows; ``items`` and ``near_items``,
    the ids of items with such a window, and of those with half of their words in
    place. Columns of those names are replaced. Items without an id give hits only.
    """
    kept = [f for f in docs.schema if f.name not in (text, "n_words", "hits", "items", "near_items", "terms", "places")]
    docs = docs.select(*[f.name for f in kept], text)
    spark, base = docs.sparkSession, StructType(kept)
    matches = {"hits": ArrayType(IntegerType()), "items": ArrayType(StringType()), "near_items": ArrayType(StringType())}
    blocks = list(item_blocks(benchmark, item_id, item_text, block_chars))
    size = [np.repeat(np.diff(b.offsets), np.diff(b.offsets)) for b in blocks]
    groups = []
    for short in (False, True):
        of = [(b.words[(n < window) == short], n[(n < window) == short]) for b, n in zip(blocks, size, strict=True)]
        if sum(len(w) for w, _ in of):
            groups.append((np.unique(np.concatenate([w for w, _ in of])),
                           min(window, *(int(n.min()) for _, n in of if len(n)))))
    terms = spark.sparkContext.broadcast(groups)

    def index(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for part in slices(batch, text):
                yield posting_rows(part, text, terms.value)

    schema = StructType([*base, *StructType().add("n_words", LongType()).add("terms", ArrayType(LongType()))
                         .add("places", ArrayType(IntegerType()))])
    out = cut_lineage(docs.mapInArrow(index, schema))
    counts = out.select(F.explode("terms").alias("t")).groupBy("t").count()
    out = out.withColumns({n: F.array().cast(kind) for n, kind in matches.items()})
    common = dict(counts.collect())  # as many rows at most as the test items have terms
    for block in blocks:
        shared = spark.sparkContext.broadcast((tuple(block), anchors(block, common, window)))

        def search(stream: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            block, anchor = shared.value
            for batch in stream:
                yield match_rows(batch, Items(*block), anchor, window)

        schema = StructType([f for f in out.schema if f.name not in matches])
        for name, kind in matches.items():
            schema = schema.add(name, kind)
        out = out.mapInArrow(search, schema)
    return out.drop("terms", "places")
