"""Similarity join of texts on their word n-grams: all pairs above a Jaccard threshold.

Equal texts are one node. MinHash signatures are cut into bands whose number
follows from the wanted recall; texts that share a band's hash are candidates.
Candidates are shuffled by band hash as links to the lowest text of each bucket, so
that a bucket of any size yields no more links than it has texts. The components
of those links are then verified on the full n-gram sets, in blocks of bounded
size: a large component is cut into parts, and each pair of parts is a task of its
own. Tasks return each text's number of links and its local component, never the
pairs themselves.

Texts with fewer words than an n-gram are one n-gram of all their words. Null
texts count as empty, and empty texts equal each other. Capitals and punctuation
don't matter to the n-grams. Extra columns pass through.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.arrays import lists, mix, shingle_hashes, slices, word_hashes
from starforge.llm.expressions import or_empty, temp, text_key
from starforge.operators.graph import component_roots
from starforge.session import cut_lineage

ROWS = 5
COLUMNS_AT_ONCE = 4096


def bands_for(threshold: float, recall: float, rows: int = ROWS) -> int:
    """Number of bands of ``rows`` hashes that find a pair at the threshold with the wanted probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows))


def band_hashes(texts: pa.Array, size: int, bands: int, rows: int = ROWS) -> np.ndarray:
    """A hash for each text and band; texts without words have zeros."""
    shingles, before = shingle_hashes(*word_hashes(texts), size)
    full = np.flatnonzero(np.diff(before))
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.zeros((len(texts), bands), np.uint64)
    for i, factor in enumerate(factors if len(full) else ()):
        lowest = np.minimum.reduceat(shingles * factor, before[full])
        out[full, i // rows] = mix(out[full, i // rows] + lowest + np.uint64(i))
    return out


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the common part of each pair of sets, some elements at a time."""
    values = np.concatenate([*left, *right])
    owner = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in left] + [len(x) for x in right])
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    shared = count > 1
    column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    total = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [start, start + COLUMNS_AT_ONCE])
        held = np.zeros((len(left) + len(right), min(COLUMNS_AT_ONCE, int(shared.sum()) - start)), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        total += held[:len(left)] @ held[len(left):].T
    return total


def lowest_reached(links: np.ndarray) -> np.ndarray:
    """The lowest index in the component of each node of a symmetric boolean matrix."""
    label = np.arange(len(links))
    while True:
        near = np.where(links, label[None, :], len(links)).min(axis=1, initial=len(links))
        new = np.minimum(label, near)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def verify(table: pa.Table, size: int, threshold: float) -> Iterator[tuple[bytes, int, bytes]]:
    """(key, number of links, lowest key linked) for texts of one task: whole components, or two parts of one."""
    words, offsets = word_hashes(table.column("text").combine_chunks())
    shingles, before = shingle_hashes(words, offsets, size)
    sets = [np.unique(shingles[a:b]) for a, b in zip(before[:-1].tolist(), before[1:].tolist(), strict=True)]
    keys, side = table.column("key").to_pylist(), table.column("side").to_numpy()
    component = table.column("component").to_numpy()
    order = np.lexsort((np.array(keys, object), component))
    for rows in np.split(order, np.flatnonzero(np.diff(component[order])) + 1):
        left, right = rows[side[rows] <= 0], rows[side[rows] >= 0]
        if not len(left) or not len(right):
            continue
        common = overlaps([sets[i] for i in left], [sets[i] for i in right])
        sizes = np.array([len(s) for s in sets])
        linked = (common > 0) & (common >= threshold * (sizes[left][:, None] + sizes[right][None, :] - common) - 1e-3)
        both = np.isin(rows, left)[:, None] & np.isin(rows, right)[None, :]
        links = np.zeros((len(rows), len(rows)), bool)
        links[both] = linked.ravel()
        links |= links.T
        np.fill_diagonal(links, False)
        root = lowest_reached(links)
        for i, n, r in zip(rows.tolist(), links.sum(axis=1).tolist(), rows[root].tolist(), strict=True):
            if n:
                yield keys[i], n, keys[r]


def linked_texts(docs: DataFrame, text: str = "text", size: int = 5, threshold: float = 0.8,
                 recall: float = 0.999, block: int = 1000) -> DataFrame:
    """(key, n_links, root) of each text that is similar to a different one.

    ``key`` is the text's :func:`~starforge.llm.expressions.text_key`, ``n_links`` the
    number of different texts whose n-grams have a Jaccard similarity of at least
    ``threshold``, and ``root`` the lowest key among all texts linked directly or
    through others.
    """
    bands = bands_for(threshold, recall)
    texts = docs.select(text_key(F.col(text)).alias("key"), or_empty(F.col(text)).alias("text"))

    def sign(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for part in slices(batch, "text", 1 << 20):
                hashes = band_hashes(part.column("text"), size, bands).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), lists(hashes.ravel(), np.arange(part.num_rows + 1) * bands, pa.int64())],
                    ["key", "bands"])

    # Candidates are found by short keys; a clash of those costs a comparison, not a wrong link.
    signed = cut_lineage(texts.mapInArrow(sign, "key binary, bands array<long>")
                         .dropDuplicates(["key"]).withColumn("node", F.xxhash64("key")))
    buckets = signed.select("node", F.explode("bands").alias("band")).filter(F.col("band") != 0)
    lowest = buckets.groupBy("band").agg(F.min("node").alias("dst"), F.count("*").alias("n")).filter("n > 1")
    near = component_roots(buckets.join(lowest, "band").select(F.col("node").alias("src"), "dst"))
    sizes = near.groupBy("component_id").agg(F.count("*").alias("n"))
    near = cut_lineage(near.join(sizes, "component_id").join(signed.select("node", "key"), "node").select(
        "key", F.col("component_id").alias("component"), F.ceil(F.col("n") / block).alias("parts")))

    # Small components share tasks; parts of a large one meet in pairs.
    tasks = max(1, math.ceil(near.count() / block))
    held = (texts.groupBy("key").agg(F.first("text").alias("text"))
            .join(near, "key").withColumn("part", F.pmod(F.xxhash64("key", F.lit(1)), "parts")))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: F.struct(
        F.least("part", other).alias("low"), F.greatest("part", other).alias("high"),
        F.signum(F.col("part") - other).cast("int").alias("side")))
    held = held.select("key", "text", "component", "parts", F.inline(pairs))
    task = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks))).otherwise(
        F.xxhash64("component", "low", "high"))

    def compare(table: pa.Table) -> pa.Table:
        found = list(verify(table, size, threshold))
        parts = dict(zip(table.column("key").to_pylist(), table.column("parts").to_pylist(), strict=True))
        keys, links, roots = zip(*found, strict=True) if found else ((), (), ())
        return pa.table({"key": pa.array(keys, pa.binary()), "n_links": pa.array(links, pa.int64()),
                         "root": pa.array(roots, pa.binary()), "whole": pa.array([parts[k] == 1 for k in keys], pa.bool_())})

    found = cut_lineage(held.withColumn("task", task).groupBy("task").applyInArrow(
        compare, "key binary, n_links long, root binary, whole boolean"))
    split = found.filter(~F.col("whole"))
    if split.isEmpty():
        return found.drop("whole")
    roots = component_roots(split.select(F.col("key").alias("src"), F.col("root").alias("dst")))
    joined = (split.groupBy("key").agg(F.sum("n_links").alias("n_links"))
              .join(roots.toDF("key", "root"), "key"))
    return found.filter("whole").drop("whole").unionByName(joined)


def add_similar_classes(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", **settings) -> DataFrame:
    """Adds ``class_id``, the lowest id among a document's copies and all texts linked to it, and ``n_links``.

    Copies aren't counted as links. Ids that are null don't count for the lowest.
    """
    key, root = temp("key"), temp("root")
    links = linked_texts(docs, text, **settings).toDF(key, "n_links", root)
    rows = (docs.drop("class_id", "n_links").withColumn(key, text_key(F.col(text))).join(links, key, "left")
            .withColumns({root: F.coalesce(root, key), "n_links": F.coalesce("n_links", F.lit(0))}))
    lowest = rows.groupBy(root).agg(F.min(doc_id).alias("class_id"))
    return rows.join(lowest, root).drop(key, root)


def drop_similar(docs: DataFrame, text: str = "text", **settings) -> DataFrame:
    """One document of each class of copies and linked texts."""
    key = temp("key")
    links = linked_texts(docs, text, **settings)
    others = links.filter(F.col("key") != F.col("root")).select(F.col("key").alias(key))
    return (docs.withColumn(key, text_key(F.col(text))).join(others, key, "left_anti")
            .dropDuplicates([key]).drop(key))
