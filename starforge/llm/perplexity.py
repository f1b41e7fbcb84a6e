"""Text quality by the perplexity of a language model trained on trusted text.

The model is an interpolated n-gram model of characters with modified Kneser-Ney
discounts, so that its vocabulary is open and no word is unknown. Counts come from
all trusted documents. Every n-gram that the corpus holds is joined with those
counts, order by order, by shuffles on the n-grams; the result is a table with the
probability of each. Documents are then scored against that table in shards of
bounded size, whose sums add up. A document is kept if its perplexity is not above
a high quantile of the trusted documents of its language.

A few words of abuse hardly change the perplexity of a long text. Given texts that are
known to be unwanted, the table also marks telltale n-grams: those that stand in
several of these texts and, for their number, in next to no trusted one. A document
with two of them or more is not kept.

Null texts and those with fewer characters than an n-gram have no perplexity and
aren't kept. A language without trusted documents is held against those of all.
Repeated rows get equal results; extra columns pass through.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from starforge.llm.arrays import mix, slices, text_bytes, with_columns
from starforge.session import cut_lineage

ORDER = 4
#: Bits of a character's code. Characters beyond the first 2,048 share the other 2,048 codes by a hash.
BITS = 12
SLICE = 1 << 21


def ngram_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each n-gram of ORDER characters as one number, and how many of them stand before each text."""
    data, offsets = text_bytes(texts)
    chars = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32).astype(np.int64)
    far = chars >= 2048
    chars[far] = 2048 + (mix(chars[far].astype(np.uint64)) % np.uint64(2048)).astype(np.int64)
    before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    codes = np.zeros(max(len(chars) - ORDER + 1, 0), np.int64)
    for k in range(ORDER):
        codes = codes << BITS | chars[k:len(codes) + k]
    inside = np.ones(len(codes), bool)
    for back in range(1, ORDER):
        ends = before[1:-1] - back
        inside[ends[(ends >= 0) & (ends < len(codes))]] = False
    return codes[inside], np.concatenate([[0], np.cumsum(inside)])[np.minimum(before, len(codes))]


def ngram_counts(texts: DataFrame, text: str, once: bool = False) -> DataFrame:
    """(code, n) of all n-grams, or of the texts that hold them if ``once``; each task adds up its own first."""
    def count(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in stream:
            for part in slices(batch, text, SLICE):
                new, before = ngram_codes(part.column(text))
                if once:
                    new = np.concatenate([new[:0], *[np.unique(new[a:b]) for a, b in pairwise(before.tolist())]])
                new, n = np.unique(new, return_counts=True)
                codes, at = np.unique(np.concatenate([codes, new]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([counts, n]), len(codes)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], ["code", "n"])

    return texts.select(text).mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def shorter(code: Column, order: int) -> Column:
    """The n-gram without its first character."""
    return code.bitwiseAND(F.lit((1 << BITS * (order - 1)) - 1))


def discounts(counts: DataFrame) -> list[float]:
    """What to take off counts of one, two, and three or more."""
    seen = dict(counts.filter("n <= 4").groupBy("n").count().collect())
    a, b, c, d = (seen.get(i, 0) for i in (1, 2, 3, 4))
    if not (a and b and c):
        return [0.5, 0.5, 0.5]
    y = a / (a + 2 * b)
    return [min(max(x, 0.05), i + 0.95) for i, x in enumerate((1 - 2 * y * b / a, 2 - 3 * y * c / b, 3 - 4 * y * d / c))]


def ngram_chances(counts: DataFrame, wanted: DataFrame) -> DataFrame:
    """(code, chance): probability of the last character of each wanted n-gram, given those before it."""
    tables, needs = {ORDER: counts}, {ORDER: wanted.select("code")}
    for order in range(ORDER - 1, 0, -1):
        # Lower orders count in how many different places an n-gram stands, not how often.
        tables[order] = cut_lineage(tables[order + 1].groupBy(shorter(F.col("code"), order + 1).alias("code"))
                                    .agg(F.count("*").alias("n")))
        needs[order] = needs[order + 1].select(shorter(F.col("code"), order + 1).alias("code")).distinct()
    lower = None
    for order in range(1, ORDER + 1):
        d = discounts(tables[order])
        off = F.when(F.col("n") == 1, d[0]).when(F.col("n") == 2, d[1]).otherwise(d[2])
        places = (tables[order].groupBy(F.shiftright("code", BITS).alias("context"))
                  .agg(F.sum("n").alias("total"), F.sum(off).alias("spare")))
        rows = (needs[order].join(tables[order].withColumn("own", F.col("n") - off).select("code", "own"), "code", "left")
                .withColumn("context", F.shiftright("code", BITS)).join(places, "context", "left")
                .withColumn("rest", shorter(F.col("code"), order)))
        if lower is None:
            rows = rows.withColumn("low", F.lit(1.0 / (1 << BITS)))
        else:
            rows = rows.join(lower.toDF("rest", "low"), "rest")
        chance = (F.coalesce("own", F.lit(0.0)) + F.col("spare") * F.col("low")) / F.col("total")
        lower = cut_lineage(rows.select("code", F.coalesce(chance, "low").alias("chance")))
    return lower


def telltale_ngrams(unwanted: DataFrame, counts: DataFrame, n_trusted: int, text: str,
                    min_texts: int = 5, lift: float = 20) -> DataFrame:
    """(code): n-grams in ``min_texts`` different unwanted texts, ``lift`` times as common there as in trusted text.

    ``counts`` has the n-grams of the trusted texts, of which there are ``n_trusted``.
    """
    texts = cut_lineage(unwanted.select(text).dropDuplicates())
    share = F.col("n_texts") / max(texts.count(), 1)
    return (ngram_counts(texts, text, once=True).withColumnRenamed("n", "n_texts").filter(F.col("n_texts") >= min_texts)
            .join(counts, "code", "left")
            .filter(share >= lift * (F.coalesce("n", F.lit(0)) + 0.5) / max(n_trusted, 1)).select("code"))


def score_perplexity(docs: DataFrame, chances: DataFrame, text: str, shard_rows: int = 4_000_000) -> DataFrame:
    """Replaces the text by ``perplexity`` and ``n_telltale``; the table of chances goes to tasks shard by shard.

    ``chances`` may have a column ``telltale``, which marks the n-grams to count.
    """
    if "telltale" not in chances.columns:
        chances = chances.withColumn("telltale", F.lit(False))
    shards = max(1, math.ceil(chances.count() / shard_rows))
    kept = [f for f in docs.schema if f.name not in (text, "perplexity", "n_telltale", "log_sum", "n_grams")]
    out = docs.select(*[f.name for f in kept], text, F.lit(0.0).alias("log_sum"), F.lit(0).cast("long").alias("n_grams"),
                      F.lit(0).cast("long").alias("n_telltale"))
    for shard in range(shards):
        rows = chances.filter(F.pmod(F.xxhash64("code"), F.lit(shards)) == shard).toArrow().sort_by("code")
        shared = docs.sparkSession.sparkContext.broadcast(
            (rows.column("code").to_numpy(), np.log(rows.column("chance").to_numpy()).astype(np.float32),
             rows.column("telltale").to_numpy()))
        last = shard == shards - 1

        def score(stream: Iterator[pa.RecordBatch], shared=shared, last=last) -> Iterator[pa.RecordBatch]:
            known, logs, telltale = shared.value
            for batch in stream:
                for part in slices(batch, text, SLICE):
                    codes, before = ngram_codes(part.column(text))
                    sums, signs = (part.column(c).to_numpy().copy() for c in ("log_sum", "n_telltale"))
                    full = np.flatnonzero(np.diff(before))
                    if len(full) and len(known):
                        at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
                        held = known[at] == codes
                        found = np.where(held, logs[at], np.float32(0))
                        marks = np.flatnonzero(held & telltale[at])
                        signs += np.diff(np.searchsorted(marks, before))
                        sums[full] += np.add.reduceat(found, before[full], dtype=np.float64)
                    yield with_columns(part, text if last else "", log_sum=pa.array(sums),
                                       n_grams=pa.array(np.diff(before)), n_telltale=pa.array(signs))

        fields = [f for f in out.schema if f.name not in ("log_sum", "n_grams", "n_telltale") and not (last and f.name == text)]
        out = out.mapInArrow(score, StructType(fields).add("log_sum", DoubleType()).add("n_grams", LongType())
                             .add("n_telltale", LongType()))
    return out.withColumn("perplexity", F.when(F.col("n_grams") > 0, F.exp(-F.col("log_sum") / F.col("n_grams")))
                          ).drop("log_sum", "n_grams")


def texts_of(docs: DataFrame, ids: DataFrame, doc_id: str, text: str, shard_rows: int = 1_000_000) -> DataFrame:
    """Texts of the documents whose id is in ``ids``, without a shuffle of texts.

    The ids go to all tasks, in shards of at most some ``shard_rows``; each takes a scan.
    """
    shards = max(1, math.ceil(ids.count() / shard_rows))
    name = ids.columns[0]
    found = [docs.select(doc_id, text).join(
        F.broadcast(ids.filter(F.pmod(F.xxhash64(name), F.lit(shards)) == shard)), F.col(doc_id) == F.col(name), "left_semi")
        for shard in range(shards)]
    return reduce(DataFrame.unionByName, found)


def classify_quality(docs: DataFrame, trusted: DataFrame, unwanted: DataFrame | None = None, text: str = "text",
                     lang: str = "lang", doc_id: str = "doc_id", quantile: float = 0.995,
                     max_telltale: int = 1) -> DataFrame:
    """Replaces the text by ``perplexity``, ``n_telltale``, ``max_perplexity`` (of its language) and ``kept``.

    ``trusted`` has the ids of the documents that the model learns from, in a column
    named as in ``docs``, and ``unwanted`` those whose telltale n-grams mark others.
    """
    sure = trusted.select(F.col(doc_id).alias("sure_id")).distinct()
    is_sure = F.col(doc_id) == F.col("sure_id")
    counts = cut_lineage(ngram_counts(texts_of(docs, sure, doc_id, text), text))
    chances = ngram_chances(counts, ngram_counts(docs, text))
    if unwanted is not None:
        bad = unwanted.select(F.col(doc_id).alias("bad_id")).distinct()
        marks = telltale_ngrams(texts_of(docs, bad, doc_id, text), counts, sure.count(), text)
        chances = cut_lineage(chances.join(marks.withColumn("marked", F.lit(True)), "code", "left").select(
            "code", "chance", F.coalesce("marked", F.lit(False)).alias("telltale")))
    scored = cut_lineage(score_perplexity(docs.drop("max_perplexity", "kept"), chances, text))
    known = scored.join(sure, is_sure, "left_semi")
    limit = F.percentile_approx("perplexity", quantile, 10_000)
    limits = known.groupBy(F.col(lang).alias("of")).agg(limit.alias("own"))
    everywhere = known.agg(limit).first()[0]
    return (scored.join(limits, F.col(lang).eqNullSafe(F.col("of")), "left")
            .withColumn("max_perplexity", F.coalesce("own", F.lit(everywhere).cast("double"))).drop("of", "own")
            .withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("max_perplexity"), F.lit(False))
                        & (F.col("n_telltale") <= max_telltale)))
