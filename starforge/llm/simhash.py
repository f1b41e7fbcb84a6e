"""Near-duplicate texts by SimHash: groups of texts whose 64-bit fingerprints differ in few bits.

A fingerprint's bits are the majority over the hashes of a text's word shingles.
Each distinct fingerprint is handled once. Two that differ in at most ``k`` bits
agree in one of ``k + 1`` blocks of bits, so fingerprints are shuffled by the value
of each block. Within such a bucket they are sorted by their rank in Gray order,
which puts codes that differ in few bits side by side, and runs of them form the
nodes of a tree: a node holds the bits that all codes below it share. The search
compares node with node from the top. Differences in shared bits only add up on the
way down, so two nodes with too many of them are dropped with all their codes; two
nodes whose codes can't differ in too many bits are linked as a whole. Tasks return
links to one code of each local group, never all pairs. A large bucket is cut into
parts, and each two of them are a task of its own.

Null texts count as empty. Texts without words have fingerprint zero, and are linked
like any other. Null ids don't count as a group's lowest. Extra columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.llm.arrays import with_columns
from starforge.llm.expressions import temp
from starforge.operators.graph import component_roots
from starforge.session import cut_lineage

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
HASHES_AT_ONCE = 1 << 16
FANOUT = 8
PAIRS_AT_ONCE = 1 << 15


# ---------------------------------------------------------------- fingerprints


def fingerprint(text: str | None, size: int = 4, seed: int = 42) -> int:
    """Majority of each bit over the XXH64 hashes of the text's runs of ``size`` words, repeats included.

    Words stand between white space; capitals of ASCII equal small letters. A text
    of fewer words has one run of all its words; one without words gives zero.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    runs = max(1, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for i in range(0, runs, HASHES_AT_ONCE):
        until = min(i + HASHES_AT_ONCE, runs)
        last = ends[min(size, len(words)) - 1:][i:until]
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed)
                           for a, b in zip(starts[i:until].tolist(), last.tolist(), strict=True)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > runs, bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, text: str = "text", **settings: int) -> DataFrame:
    """Replaces the text by its ``fingerprint``, an unsigned 64-bit number held in a long."""
    docs = docs.drop("fingerprint")
    schema = StructType([f for f in docs.schema if f.name != text]).add("fingerprint", "long")

    def add(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            found = np.array([fingerprint(t.as_py(), **settings) for t in batch.column(text)], np.uint64)
            yield with_columns(batch, text, fingerprint=pa.array(found.view(np.int64)))

    return docs.mapInArrow(add, schema)


# ---------------------------------------------------------------- index


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in Gray order, in which neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def index_levels(codes: np.ndarray, buckets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Levels of nodes over codes sorted by bucket and Gray rank, from single codes to one node for each bucket.

    A level has the number of the first node below each of its nodes (and the end),
    the bits that all codes below a node share, and their values.
    """
    levels = [(np.arange(len(codes) + 1), np.full(len(codes), -1, np.int64).view(np.uint64), codes)]
    while True:
        begins = np.flatnonzero(np.diff(buckets, prepend=buckets[:1] - 1))
        place = np.arange(len(buckets)) - np.repeat(begins, np.diff(begins, append=len(buckets)))
        if not place.any():
            return levels
        starts = np.flatnonzero(place % FANOUT == 0)
        _, shared, values = levels[-1]
        first = np.repeat(values[starts], np.diff(starts, append=len(values)))
        same = np.bitwise_and.reduceat(shared & ~(values ^ first), starts)
        levels.append((np.append(starts, len(values)), same, values[starts] & same))
        buckets = buckets[starts]


def join(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the groups of each two linked codes; ``roots`` leads each code to the first of its group."""
    while len(a):
        one, other = roots[a], roots[b]
        apart = one != other
        a, b, one, other = a[apart], b[apart], one[apart], other[apart]
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def near_groups(codes: np.ndarray, buckets: np.ndarray, differences: int) -> np.ndarray:
    """For each code, the first one of its group: codes of a bucket linked directly or through others.

    Codes are sorted by bucket and Gray rank.
    """
    levels, roots = index_levels(codes, buckets), np.arange(len(codes))
    first = [np.arange(len(codes))]  # the first code below each node
    for starts, _, _ in levels[1:]:
        first.append(first[-1][starts[:-1]])
    top = np.arange(len(levels[-1][1]))
    waiting = [(len(levels) - 1, top, top)]
    while waiting:
        level, a, b = waiting.pop()
        if len(a) > PAIRS_AT_ONCE:
            waiting.append((level, a[PAIRS_AT_ONCE:], b[PAIRS_AT_ONCE:]))
            a, b = a[:PAIRS_AT_ONCE], b[:PAIRS_AT_ONCE]
        starts, shared, values = levels[level]
        both = shared[a] & shared[b]
        least = np.bitwise_count((values[a] ^ values[b]) & both).astype(np.int64)
        close = least + np.bitwise_count(~both) <= differences
        join(roots, first[level][a[close]], first[level][b[close]])
        if not level:
            continue
        # Codes of a node that is close to itself are all linked; between two such nodes one link is enough.
        whole = a[close & (a == b)]
        ends = np.append(first[level], len(codes))
        sizes = ends[whole + 1] - ends[whole]
        below = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(ends[whole], sizes)
        join(roots, np.repeat(ends[whole], sizes), below)
        open_ = ~close & (least <= differences)
        a, b = a[open_], b[open_]
        wide, high = np.diff(starts)[a], np.diff(starts)[b]
        pair = np.repeat(np.arange(len(a)), wide * high)
        place = np.arange(len(pair)) - np.repeat(np.cumsum(wide * high) - wide * high, wide * high)
        one, other = starts[a[pair]] + place // high[pair], starts[b[pair]] + place % high[pair]
        once = one <= other
        waiting.append((level - 1, one[once], other[once]))
    return roots


# ---------------------------------------------------------------- groups of documents


def near_fingerprints(codes: DataFrame, differences: int = 4, block: int = 50_000) -> DataFrame:
    """Links (src, dst) that connect all distinct ``fingerprint`` values differing in ``differences`` bits at most."""
    edges = [round(64 * i / (differences + 1)) for i in range(differences + 2)]
    blocks = F.array(*[F.shiftrightunsigned("fingerprint", a).bitwiseAND((1 << b - a) - 1) * (differences + 1) + i
                       for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True))])
    rows = codes.select("fingerprint", F.explode(blocks).alias("bucket"))
    sizes = (rows.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
             .select("bucket", F.ceil(F.col("n") / block).alias("parts")))
    tasks = max(1, codes.count() * (differences + 1) // block)
    part = F.pmod(F.xxhash64("fingerprint"), "parts")
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda i: (F.col("parts") == 1) | (i != part))
    task = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("bucket"), F.lit(tasks))).otherwise(
        F.xxhash64("bucket", F.least(part, "other"), F.greatest(part, "other")))
    dealt = (rows.join(sizes, "bucket").withColumn("other", F.explode(others))
             .select("fingerprint", "bucket", task.alias("task")))

    def search(table: pa.Table) -> pa.Table:
        found, buckets = table["fingerprint"].to_numpy().view(np.uint64), table["bucket"].to_numpy()
        order = np.lexsort((gray_rank(found), buckets))
        found, buckets = found[order], buckets[order]
        roots = near_groups(found, buckets, differences)
        linked = roots != np.arange(len(roots))
        return pa.table({"src": found[linked].view(np.int64), "dst": found[roots[linked]].view(np.int64)})

    return dealt.groupBy("task").applyInArrow(search, "src long, dst long")


def add_near_groups(docs: DataFrame, doc_id: str = "doc_id", differences: int = 4, **settings: int) -> DataFrame:
    """Adds ``component_id``: the lowest id among all documents reached by links between near fingerprints.

    ``docs`` has a column ``fingerprint`` (see :func:`add_fingerprints`).
    """
    root = temp("root")
    docs = cut_lineage(docs.drop("component_id"))
    codes = cut_lineage(docs.groupBy("fingerprint").agg(F.min(doc_id).alias("component_id")))
    groups = component_roots(near_fingerprints(codes.select("fingerprint"), differences, **settings))
    codes = (codes.join(groups.toDF("fingerprint", root), "fingerprint", "left")
             .withColumn(root, F.coalesce(root, "fingerprint")))
    lowest = codes.groupBy(root).agg(F.min("component_id").alias("component_id"))
    return docs.join(codes.drop("component_id").join(lowest, root).drop(root), "fingerprint")
