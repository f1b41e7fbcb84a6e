"""Collocations: phrases of two to four words that stand together more often than apart, for each language.

Frequent phrases are found by partitioning. Texts are dealt into shards, and each
shard is mined completely at a support lowered in proportion: a phrase with ``s``
occurrences has at least ``s / n`` in one of ``n`` shards. Longer phrases are counted
in a shard only where all their word pairs are frequent there. The phrases frequent
in any shard are then counted over all texts, exactly and by their words.

Mining works on 61-bit hashes, and the frequent ones reach the tasks as bitmaps of
fixed size. Both can only add phrases to the final count, never lose one. Each task
adds up its phrases in slices of texts before they are shuffled.

Null texts count as empty, and a null language as ``und``. Repeated rows count
repeatedly. Other columns are not used.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.arrays import BYTE_CODES, STEP, mix, slices, text_bytes
from starforge.llm.expressions import or_empty
from starforge.session import cut_lineage

#: Bytes that end a piece of text; phrases don't reach across them.
IS_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
IS_WORD = ~IS_BREAK & ~np.isin(np.arange(256), list(b" \t"))
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

SHARD_BITS = 3
BITMAP_BITS = 27
SLICE_BYTES = 1 << 22
WORDS_AT_ONCE = 1 << 17


class Slice:
    """Words of some texts: where they stand, their hashes, and the piece and text each belongs to."""

    def __init__(self, batch: pa.RecordBatch):
        self.data, offsets = text_bytes(batch.column("text"))
        held = IS_WORD[self.data]
        begins = np.zeros(len(self.data) + 1, bool)
        begins[offsets] = True
        starts = held.copy()
        starts[1:] &= ~held[:-1] | begins[1:-1]
        ends = held.copy()
        ends[:-1] &= ~held[1:] | begins[1:-1]
        self.starts, self.ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        self.text = np.searchsorted(offsets, self.starts, "right") - 1
        self.piece = np.searchsorted(np.flatnonzero(IS_BREAK[self.data]), self.starts) + self.text
        self.hashes = np.empty(len(self.starts), np.uint64)
        for i in range(0, len(self.starts), WORDS_AT_ONCE):
            first, sizes = self.starts[i:i + WORDS_AT_ONCE], (self.ends - self.starts)[i:i + WORDS_AT_ONCE]
            into = np.cumsum(sizes) - sizes
            place = np.arange(sizes.sum()) - np.repeat(into, sizes)
            factors = mix(np.arange(sizes.max(), dtype=np.uint64) + STEP) | np.uint64(1)
            codes = BYTE_CODES[self.data[place + np.repeat(first, sizes)]] * factors[place]
            self.hashes[i:i + len(first)] = mix(np.add.reduceat(codes, into) + sizes.astype(np.uint64))
        langs = batch.column("lang").dictionary_encode()
        self.langs = langs.dictionary.to_pylist()
        self.lang = langs.indices.to_numpy()[self.text]
        self.seeds = np.array([xxhash.xxh64_intdigest(name) for name in self.langs], np.uint64)[self.lang]

    def phrases(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(words, hash, whether it lies within a piece) of the phrase from each word on, for each length from one."""
        total = mix(self.hashes + self.seeds)
        yield 1, total, np.ones(len(total), bool)
        for size in range(2, longest + 1):
            total = mix(total[:len(self.hashes) - size + 1] * STEP + self.hashes[size - 1:])
            yield size, total, self.piece[:len(total)] == self.piece[size - 1:]

    def words(self, first: int, size: int) -> str:
        """The phrase of ``size`` words from word ``first`` on, with single spaces."""
        held = self.data[self.starts[first]:self.ends[first + size - 1]].tobytes()
        return b" ".join(held.translate(LOWER).split()).decode()


def bitmap_of(keys: DataFrame) -> np.ndarray:
    """The hashes in a column ``key`` as a set of bits, in words of 64, that Spark sets.

    It may hold other hashes, too, but lacks none of its own.
    """
    at = F.col("key").bitwiseAND((1 << BITMAP_BITS) - 1)
    found = keys.groupBy(F.shiftright(at, 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(key & 63 AS int)))").alias("bits")).toArrow()
    words = np.zeros(1 << BITMAP_BITS - 6, np.int64)
    words[found["word"].to_numpy()] = found["bits"].to_numpy()
    return words.view(np.uint64)


def holds(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & np.uint64((1 << BITMAP_BITS) - 1)
    words = bitmap[(at >> np.uint64(6)).astype(np.int64)]
    return (words >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def hashed(keys: list[np.ndarray]) -> pa.RecordBatch:
    """Each hash once, with its number."""
    found, counts = np.unique(np.concatenate(keys), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["key", "n"])


def frequent_in_shards(texts: DataFrame, support: int, longest: int) -> DataFrame:
    """``key`` (61 bits of a phrase's hash, then the shard) of each phrase that is frequent in a shard."""
    local = -(-support >> SHARD_BITS)  # rounded up
    three = np.uint64(SHARD_BITS)

    def sharded(part: Slice, batch: pa.RecordBatch, keys: np.ndarray) -> np.ndarray:
        shards = batch.column("shard").to_numpy().astype(np.uint64)
        return keys >> three << three | shards[part.text[:len(keys)]]

    def pairs(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in stream:
            for batch in slices(whole, "text", SLICE_BYTES):
                part = Slice(batch)
                yield hashed([sharded(part, batch, keys)[inside] for size, keys, inside in part.phrases(2) if size == 2])

    def frequent(counted: DataFrame) -> DataFrame:
        # Few hashes of a task are equal after its slices are added up, so they are only grouped behind the shuffle.
        return cut_lineage(counted.repartition("key").groupBy("key").agg(F.sum("n").alias("n")).filter(F.col("n") >= local).select("key"))

    two = frequent(texts.mapInArrow(pairs, "key long, n long"))
    if longest == 2:
        return two
    known = texts.sparkSession.sparkContext.broadcast(bitmap_of(two))

    def longer(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in stream:
            for batch in slices(whole, "text", SLICE_BYTES):
                part, keys = Slice(batch), []
                for size, hashes, inside in part.phrases(longest):
                    if size == 2:
                        pair = inside & holds(known.value, sharded(part, batch, hashes))
                        held = pair
                    elif size > 2:
                        held = held[:len(hashes)] & pair[size - 2:]
                        keys.append(sharded(part, batch, hashes)[held])
                yield hashed(keys)

    return two.unionByName(frequent(texts.mapInArrow(longer, "key long, n long")))


def count_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", support: int = 30, longest: int = 4) -> DataFrame:
    """(lang, phrase, words, n): all single words, and phrases of up to ``longest`` words with ``support`` occurrences.

    Words are lower-cased in ASCII and stand between spaces, tabs and breaks; a
    phrase lies within a piece of text between two breaks. Overlaps count.
    """
    texts = docs.select(or_empty(F.col(text)).alias("text"), F.coalesce(lang, F.lit("und")).alias("lang"))
    texts = texts.withColumn("shard", F.pmod(F.xxhash64("text"), F.lit(1 << SHARD_BITS)).cast("int"))
    frequent = frequent_in_shards(texts, support, longest)
    known = texts.sparkSession.sparkContext.broadcast(
        bitmap_of(frequent.select(F.shiftrightunsigned("key", SHARD_BITS).alias("key")).distinct()))

    def count(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in stream:
            for batch in slices(whole, "text", SLICE_BYTES):
                part = Slice(batch)
                for size, hashes, inside in part.phrases(longest):
                    held = np.flatnonzero(inside if size == 1 else inside & holds(known.value, hashes >> np.uint64(SHARD_BITS)))
                    _, first, counts = np.unique(hashes[held], return_index=True, return_counts=True)
                    first = held[first]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part.langs[i] for i in part.lang[first].tolist()], pa.string()),
                         pa.array([part.words(i, size) for i in first.tolist()], pa.string()),
                         pa.array(np.full(len(first), size)), pa.array(counts)], ["lang", "phrase", "words", "n"])

    return (texts.mapInArrow(count, "lang string, phrase string, words long, n long")
            .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
            .filter((F.col("words") == 1) | (F.col("n") >= support)))


def score_phrases(counts: DataFrame, covered: int = 80) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of each phrase that no longer one stands for.

    Of all places where a phrase of ``a`` occurrences can be cut in two parts of ``l``
    and ``r``, the one with the lowest ``2000000 * a / (l + r)`` counts, rounded down;
    of equal ones, the first. Phrases are dropped if one that holds them has at least
    ``covered`` percent of their occurrences. ``n`` is the language's number of words.
    """
    total = counts.filter("words = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    long = counts.filter("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    long = long.withColumn("parts", F.split("phrase", " "))
    cut = long.withColumn("k", F.explode(F.expr("sequence(1, int(words) - 1)"))).select(
        "lang", "phrase", "a", "k", F.expr("array_join(slice(parts, 1, k), ' ')").alias("left"),
        F.expr("array_join(slice(parts, k + 1, int(words) - k), ' ')").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("(2000000 * cast(a AS decimal(20, 0))) div (cast(l AS decimal(20, 0)) + r)").alias("score")
    best = (cut.select("lang", "phrase", "a", score, "k", "l", "r").groupBy("lang", "phrase", "a")
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    inner = F.expr("""flatten(transform(sequence(2, int(words) - 1), size ->
        transform(sequence(1, int(words) - size + 1), start -> array_join(slice(parts, start, size), ' '))))""")
    held = (long.filter("words > 2").select("lang", F.explode(inner).alias("phrase"), "a")
            .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (best.join(held, ["lang", "phrase"], "left")
            .filter(F.col("longer").isNull() | F.expr(f"100 * cast(longer AS decimal(20, 0)) < {covered} * cast(a AS decimal(20, 0))")))
    return kept.join(total, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def leading_collocations(docs: DataFrame, top: int = 2000, **settings: int | str) -> DataFrame:
    """The ``top`` collocations of each language, with their ``rank``; equal scores by occurrences, then by phrase."""
    scored = score_phrases(cut_lineage(count_phrases(docs, **settings)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
