"""Passages that several documents share, exactly or nearly, by compact windows.

A document is a sequence of word shingles. Under one hash function every stretch of
it has a lowest shingle; all stretches with the same one form a compact window,
which a Cartesian tree over the hashes finds: the shingle, and how far a stretch may
reach to either side before it holds a lower one. Only windows as long as the
shortest passage matter, and there are few of them. Equal passages have the same
lowest shingle under any function, similar ones under most, so that windows with
equal signatures are candidates.

A signature joins the windows of two hash functions: it holds the lowest shingles
of every stretch that lies in both. A short line in many documents thus rarely ties
unrelated ones together, and a missing or inserted word moves no signature that
doesn't hold it. Shared shingles of two candidates are verified, and the stretch that
agrees is a passage.

The few texts of most signatures are all compared with each other. Where many have
one, the shingles around it tell which of them share a passage there. Those are
compared with a central text that holds all that they share, and directly where no
such text exists, so that a common passage needs no comparison of all its holders.

Null texts and those shorter than a passage share none. Copies of a whole document
share all of it. Extra columns pass through.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.arrays import lists, mix, shingle_hashes, slices, word_hashes
from starforge.llm.collocations import bitmap_of, holds
from starforge.llm.expressions import or_empty, text_key
from starforge.session import cut_lineage

COLUMNS_AT_ONCE = 4096


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Lowest or highest of each ``width`` values in a row, by doubling."""
    span = 1
    while 2 * span <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return pick(values[:len(values) - rest], values[rest:])


def compact_windows(hashes: np.ndarray, before: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, lowest, last) of the windows of at least ``width`` shingles, over all texts of a slice.

    A shingle has such a window only if it is the lowest of some ``width`` in a row,
    and so are the nearest lower ones to both sides. The tree is built of those alone.
    """
    nothing = np.zeros(0, np.int64)
    if len(hashes) < width:
        return nothing, nothing, nothing
    low = sliding(hashes, width, np.minimum)
    row = np.repeat(np.arange(len(before) - 1), np.diff(before))
    low[row[:len(low)] != row[width - 1:]] = 0
    edge = np.zeros(width - 1, np.uint64)
    nodes = np.flatnonzero((sliding(np.concatenate([edge, low, edge]), width, np.maximum) == hashes) & (hashes > 0))
    heights, owners = hashes[nodes].tolist(), row[nodes].tolist()
    left, right, stack = before[row[nodes]].tolist(), (before[row[nodes] + 1] - 1).tolist(), []
    places = nodes.tolist()
    for i, height in enumerate(heights):
        while stack and owners[stack[-1]] == owners[i] and heights[stack[-1]] >= height:
            right[stack.pop()] = places[i] - 1
        if stack and owners[stack[-1]] == owners[i]:
            left[i] = places[stack[-1]] + 1
        stack.append(i)
    return np.array(left, np.int64), nodes, np.array(right, np.int64)


def lowest_by_start(hashes: np.ndarray, before: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, lowest): from each ``start`` to the next, stretches of ``width`` shingles have the same lowest one."""
    first, lowest, last = compact_windows(hashes, before, width)
    start = np.maximum(first, lowest - width + 1)
    some = start <= np.minimum(lowest, last - width + 1)
    return start[some], lowest[some]


def signed(shingles: np.ndarray, before: np.ndarray, width: int, pairs: int) -> np.ndarray:
    """Rows of text, signature and place of the first lowest shingle, for all compact windows."""
    row, found = np.repeat(np.arange(len(before) - 1), np.diff(before)), [np.zeros((3, 0), np.int64)]
    factors = mix(np.arange(1, 2 * pairs + 1, dtype=np.uint64)) | np.uint64(1)
    for factor, other in factors.reshape(-1, 2):
        sides = [lowest_by_start(shingles * f, before, width) for f in (factor, other)]
        starts = np.union1d(sides[0][0], sides[1][0])
        one, two = (lowest[np.searchsorted(start, starts, "right") - 1] for start, lowest in sides)
        found.append(np.stack([row[starts], mix(shingles[one] + mix(shingles[two])).view(np.int64), one]))
    return np.concatenate(found, axis=1)


def signatures(texts: pa.Array, size: int, width: int, pairs: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of all compact windows, the number of them before each text, and each text's words."""
    words, offsets = word_hashes(texts)
    every = signed(*shingle_hashes(words, offsets, size), width, pairs)[:2]
    every = every[:, np.lexsort(every[::-1])]
    every = every[:, np.append(True, np.diff(every).any(axis=0))[:every.shape[1]]]
    return every[1], np.searchsorted(every[0], np.arange(len(texts) + 1)), np.diff(offsets)


def surroundings(texts: pa.Array, size: int, width: int, pairs: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Text, signature and near shingles of the windows whose signatures are in the bitmap ``wanted``.

    Near are all shingles that a stretch with this signature can hold, as 32 bits of each.
    """
    shingles, before = shingle_hashes(*word_hashes(texts), size)
    row, signature, place = signed(shingles, before, width, pairs)
    held = np.flatnonzero(holds(wanted, signature.view(np.uint64)))
    row, signature, place = row[held], signature[held], place[held]
    first, end = np.maximum(before[row], place - width + 1), np.minimum(before[row + 1], place + width)
    order = np.lexsort((first, signature, row))
    row, signature, first, end = row[order], signature[order], first[order], end[order]
    new = np.append(True, (np.diff(row) != 0) | (np.diff(signature) != 0))[:len(row)]
    # A text that repeats itself has a signature at several places, which may overlap.
    first = np.where(new, first, np.maximum(first, np.append(0, end[:-1])[:len(row)]))
    sizes = np.maximum(end - first, 0)
    inner = np.arange(sizes.sum()) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)
    group = np.repeat(np.cumsum(new) - 1, sizes).astype(np.uint64) << np.uint64(32)
    near, times = np.unique(group | shingles[inner] >> np.uint64(32), return_counts=True)
    near = np.repeat(near, np.minimum(times, width))
    offsets = np.searchsorted(near, np.arange(new.sum() + 1, dtype=np.uint64) << np.uint64(32))
    return row[new], signature[new], lists(near.astype(np.uint32).view(np.int32), offsets, pa.int32())


def central_pairs(near: np.ndarray, sizes: np.ndarray, need: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs to compare among texts with one signature, given each one's near shingles.

    Two texts with ``need`` common shingles are a pair themselves, or each is one with a
    third text that holds all those shingles.
    """
    n, owner = len(sizes), np.repeat(np.arange(len(sizes)), sizes)
    _, column, times = np.unique(near, return_inverse=True, return_counts=True)
    common = times > 1
    column, owner = (np.cumsum(common) - 1)[column[common[column]]], owner[common[column]]
    order = np.argsort(column, kind="stable")
    column, owner, width = column[order], owner[order], int(common.sum())
    shared = np.zeros((n, n), np.float32)
    for start in range(0, width, COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [start, start + COLUMNS_AT_ONCE])
        some = min(COLUMNS_AT_ONCE, width - start)
        counts = np.bincount(owner[a:b] * some + column[a:b] - start, minlength=n * some).reshape(n, some).astype(np.float32)
        shared += counts @ (counts > 0).astype(np.float32).T
    linked = np.maximum(shared, shared.T) >= need
    np.fill_diagonal(linked, False)
    left, weight, found = linked.copy(), shared.sum(axis=1), [np.zeros((2, 0), np.int64)]
    while (open_ones := left.any(axis=1)).any():
        # The first of those that share about the most, so that neighbouring signatures agree on it.
        score = np.where(open_ones, weight, 0)
        centre = int(np.argmax(score >= 0.97 * score.max()))
        around = np.flatnonzero(linked[centre] & open_ones)
        own = np.unique(column[owner == centre])
        at = np.minimum(np.searchsorted(own, column), len(own) - 1)
        inside = own[at] == column
        counts = np.bincount(owner[inside] * len(own) + at[inside], minlength=n * len(own)).reshape(n, -1)[around].astype(np.float32)
        square = np.ix_(around, around)
        settled = left[square] & (counts @ (counts > 0).astype(np.float32).T == shared[square])
        members = around[left[centre, around] | settled.any(axis=1)]
        found.append(np.stack([members, np.full(len(members), centre)]))
        left[square] &= ~settled
        left[centre] = left[:, centre] = False
    return tuple(np.concatenate(found, axis=1))


def shared_stretches(own: np.ndarray, other: np.ndarray, size: int, width: int, need: int) -> list[tuple[int, int]]:
    """(first word, end) of stretches whose every ``width`` shingles hold at least ``need`` of another text's."""
    if len(own) < width:
        return []
    hits = np.concatenate([[0], np.cumsum(np.isin(own, other))])
    good = np.flatnonzero(hits[width:] - hits[:-width] >= need)
    if not len(good):
        return []
    cuts = np.flatnonzero(np.diff(good) > width)
    starts, ends = good[np.concatenate([[0], cuts + 1])], good[np.concatenate([cuts, [len(good) - 1]])]
    return list(zip(starts.tolist(), (ends + width + size - 1).tolist(), strict=True))


def pairs_in_large_groups(rows: DataFrame, large: DataFrame, members: int, size: int, width: int, pairs: int,
                          need: int, block: int) -> DataFrame:
    """(node, other): texts to compare among those with a signature of ``large``, which have ``members`` in all."""
    wanted = rows.sparkSession.sparkContext.broadcast(bitmap_of(large.select(F.col("signature").alias("key"))))

    def cut(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in stream:
            for part in slices(batch, "text", 1 << 21):
                nodes = dict(zip(part.column("node").to_pylist(), range(part.num_rows), strict=True))
                part = part.take(pa.array([i for node, i in nodes.items() if node not in seen], pa.int64()))
                seen.update(nodes)
                row, signature, near = surroundings(part.column("text"), size, width, pairs, wanted.value)
                yield pa.RecordBatch.from_arrays([part.column("node").take(pa.array(row)), pa.array(signature), near],
                                                 ["node", "signature", "near"])

    # Small groups share tasks; parts of a larger one meet in pairs.
    split = large.filter(F.col("n") > block).select("signature", F.ceil(F.col("n") / block).alias("parts"))
    held = (rows.select(F.xxhash64("key").alias("node"), "text").mapInArrow(cut, "node long, signature long, near array<int>")
            .join(F.broadcast(split), "signature", "left").withColumn("part", F.pmod("node", "parts")))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: other != F.col("part"))
    tasks = F.when(F.col("parts").isNull(), F.array(F.pmod("signature", F.lit(math.ceil(members / block))))).otherwise(
        F.transform(others, lambda other: F.xxhash64("signature", F.least("part", other), F.greatest("part", other))))

    def choose(table: pa.Table) -> pa.Table:
        table = table.sort_by([("signature", "ascending"), ("node", "ascending")]).combine_chunks()
        signature, node = table.column("signature").to_numpy(), table.column("node").to_numpy()
        near = table.column("near").combine_chunks()
        offsets, values = near.offsets.to_numpy(), near.values.to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(signature)) + 1).tolist(), len(node)]
        found = [np.zeros((2, 0), np.int64)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            one, two = central_pairs(values[offsets[a]:offsets[b]], np.diff(offsets[a:b + 1]), need)
            found.append(np.stack([node[a:b][one], node[a:b][two]]))
        one, two = np.unique(np.sort(np.concatenate(found, axis=1), axis=0), axis=1)
        return pa.table({"node": two[one < two], "other": one[one < two]})

    return (held.select("node", "signature", "near", F.explode(tasks).alias("task"))
            .groupBy("task").applyInArrow(choose, "node long, other long"))


def shared_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_words: int = 50,
                    size: int = 5, threshold: float = 0.8, recall: float = 0.95, few: int = 8, block: int = 500) -> DataFrame:
    """(doc_id, start_word, end_word, other_id): passages of each document that another one shares.

    Passages have ``min_words`` words or more, and each stretch of that length has a
    Jaccard similarity of ``threshold`` or more to the other document's. Words count
    from 0, the end is exclusive. ``other_id`` is a document that has the passage; a
    passage in many documents is listed once for each, not for each pair. ``recall`` is
    the share of passages just at the threshold that become candidates; equal ones all do.
    Up to ``few`` texts of a signature are all compared; more than ``block`` are dealt to several tasks.
    """
    width = min_words - size + 1
    pairs_of_functions = math.ceil(math.log(1 - recall) / math.log(1 - threshold**2))
    need = math.ceil(width * 2 * threshold / (1 + threshold))
    rows = docs.select(F.col(doc_id).alias("doc_id"), text_key(F.col(text)).alias("key"), or_empty(F.col(text)).alias("text"))

    def sign(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for part in slices(batch, "text", 1 << 21):
                found, before, words = signatures(part.column("text"), size, width, pairs_of_functions)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("key"), pa.array(words), lists(found, before, pa.int64())],
                    ["doc_id", "key", "words", "signatures"])

    # One row for each different text; its copies share all of it.
    id_type = rows.schema["doc_id"].dataType.simpleString()
    texts = cut_lineage(rows.mapInArrow(sign, f"doc_id {id_type}, key binary, words long, signatures array<long>")
                        .groupBy("key").agg(F.min("doc_id").alias("low_id"), F.max("doc_id").alias("high_id"),
                                            F.count("*").alias("copies"), F.first("words").alias("words"),
                                            F.first("signatures").alias("signatures"))
                        .withColumn("node", F.xxhash64("key")))
    windows = texts.select("node", F.explode("signatures").alias("signature")).repartition("signature")
    # As this uses the same columns as the join, windows are shuffled once for both.
    sizes = windows.groupBy("signature").agg(F.count("*").alias("n"), F.min("node").alias("low"), F.max("node").alias("high"))
    sizes = sizes.filter("low < high").select("signature", "n")
    groups = windows.join(sizes, "signature").groupBy("signature", "n").agg(
        F.collect_list(F.when(F.col("n") <= few, F.col("node"))).alias("nodes"))
    none = F.lit(None).cast("long")
    all_pairs = F.flatten(F.transform("nodes", lambda a: F.transform(F.filter("nodes", lambda b: b < a), lambda b: F.struct(
        a.alias("node"), b.alias("other"), none.alias("signature"), none.alias("n")))))
    large = F.array(F.struct(none.alias("node"), none.alias("other"), F.col("signature"), F.col("n")))
    groups = cut_lineage(groups.select(F.inline(F.when(F.col("n") <= few, all_pairs).otherwise(large))).distinct())
    pairs = groups.filter("signature IS NULL").select("node", "other")
    large = groups.filter("signature IS NOT NULL").select("signature", "n")
    if members := large.agg(F.sum("n")).first()[0]:
        pairs = cut_lineage(pairs.unionByName(pairs_in_large_groups(
            rows, large, members, size, width, pairs_of_functions, need, block)).distinct())

    used = pairs.select("node").unionByName(pairs.select(F.col("other").alias("node"))).distinct()
    held = (rows.groupBy("key").agg(F.first("text").alias("text"))
            .join(texts.select("key", "node").join(used, "node"), "key").select("node", "text"))
    both = (pairs.join(held, "node").join(held.toDF("other", "other_text"), "other"))

    def compare(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for part in slices(batch, "text", 1 << 21):
                sides = [shingle_hashes(*word_hashes(part.column(c)), size) for c in ("text", "other_text")]
                nodes = [part.column(c).to_pylist() for c in ("node", "other")]
                found = []
                for i in range(part.num_rows):
                    a, b = (np.unique(s[n[i]:n[i + 1]]) for s, n in sides)
                    for side, other in ((0, b), (1, a)):
                        own = sides[side][0][sides[side][1][i]:sides[side][1][i + 1]]
                        found += [(nodes[side][i], s, e, nodes[1 - side][i])
                                  for s, e in shared_stretches(own, other, size, width, need)]
                columns = list(zip(*found, strict=True)) or [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 ["node", "start_word", "end_word", "other"])

    found = (both.mapInArrow(compare, "node long, start_word long, end_word long, other long")
             .groupBy("node", "start_word", "end_word").agg(F.min("other").alias("other")))
    ids = texts.select("node", "key", "low_id")
    passages = (found.join(ids.select("node", "key"), "node")
                .join(ids.select(F.col("node").alias("other"), F.col("low_id").alias("other_id")), "other")
                .select("key", "start_word", "end_word", "other_id"))
    copied = rows.select("doc_id", "key").join(
        texts.filter((F.col("copies") > 1) & (F.col("words") >= min_words)).select("key", "words", "low_id", "high_id"), "key")
    whole = copied.select("doc_id", F.lit(0).cast("long").alias("start_word"), F.col("words").alias("end_word"),
                          F.when(F.col("doc_id") == F.col("low_id"), F.col("high_id")).otherwise(F.col("low_id")).alias("other_id"))
    return (rows.select("doc_id", "key").join(passages, "key").drop("key").unionByName(whole)
            .select("doc_id", "start_word", "end_word", "other_id"))
