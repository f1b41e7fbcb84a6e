"""Language identification by naive Bayes over hashed character n-grams.

Texts are reduced to small letters and single spaces. A multinomial model counts
pairs and triples of characters by hash bucket for each language; its matrix of
log probabilities, a row of fixed length for each language, goes to all tasks,
which score whole texts in batches.

Null texts and texts without a letter get ``und`` and score 0, as does every text
if no labelled one is given. Rows without a label are not learned from. Repeated
rows get equal results; extra columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from starforge.llm.arrays import mix, slices, text_bytes, with_columns
from starforge.llm.expressions import or_empty, temp

BUCKETS = 1 << 16
SIZES = (2, 3)
SLICE = 1 << 21


class Model(NamedTuple):
    """Languages, and for each the log of its share of texts and of each bucket's probability."""

    languages: list[str]
    priors: np.ndarray
    chances: np.ndarray


def letters(text: Column) -> Column:
    """Small letters, with a space for all that stands between, before and after them."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(or_empty(text)), "\\P{L}+", " ")), F.lit(" "))


def ngram_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: buckets of all n-grams, and the number of n-grams before each text."""
    data, offsets = text_bytes(texts)
    chars = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32).astype(np.uint64)
    before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    for size in SIZES:
        total = np.zeros(max(len(chars) - size + 1, 0), np.uint64)
        for k in range(size):
            total = total * np.uint64(0x10FFFF) + chars[k:len(chars) - size + 1 + k]
        inside = np.ones(len(total), bool)
        for back in range(1, size):
            ends = before[1:-1] - back
            inside[ends[(ends >= 0) & (ends < len(total))]] = False
        buckets = (mix(total + np.uint64(size)) % np.uint64(BUCKETS)).astype(np.int64)[inside]
        yield buckets, np.concatenate([[0], np.cumsum(inside)])[np.minimum(before, len(total))]


def train_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang",
                         max_documents: int = 50_000, smoothing: float = 0.5) -> Model:
    """Learns from a random sample of some ``max_documents`` labelled texts, or from all if there are fewer."""
    rows = labelled.filter(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), letters(F.col(text)).alias("text"))
    total = rows.count()
    rows = rows.sample(max_documents / total, seed=11) if total > max_documents else rows

    def count(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in stream:
            for part in slices(batch, "text", SLICE):
                names = part.column("lang").to_pylist()
                for name in set(names):
                    held = pa.array([n == name for n in names])
                    table = seen.setdefault(name, np.zeros(BUCKETS + 1, np.int64))
                    table[-1] += held.true_count
                    for buckets, _ in ngram_buckets(part.column("text").filter(held)):
                        table[:-1] += np.bincount(buckets, minlength=BUCKETS)
        for name, table in seen.items():
            at = np.flatnonzero(table)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at)), pa.array(at), pa.array(table[at])],
                                             ["lang", "bucket", "n"])

    counts = (rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket")
              .agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), BUCKETS + 1))
    table[np.searchsorted(languages, counts["lang"]) if languages else [], counts["bucket"].astype(int)] = counts["n"]
    chances = table[:, :-1] + smoothing
    return Model(languages, np.log(table[:, -1] / max(table[:, -1].sum(), 1)),
                 np.log(chances / chances.sum(axis=1, keepdims=True)).astype(np.float32))


def predict_language(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Replaces the text by ``lang_pred`` and ``score``, the model's probability of that language."""
    kept = [f for f in docs.schema if f.name not in (text, "lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    body = temp("letters")

    def predict(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, priors, chances = shared.value
        names = np.array([*languages, "und"], object)
        for batch in stream:
            for part in slices(batch, body, SLICE):
                totals = np.tile(priors, (part.num_rows, 1))
                for buckets, before in ngram_buckets(part.column(body)):
                    full = np.flatnonzero(np.diff(before))
                    for i, row in enumerate(chances if len(full) else ()):
                        totals[full, i] += np.add.reduceat(row[buckets], before[full], dtype=np.float64)
                has = np.diff(text_bytes(part.column(body))[1]) > 2
                best, score = np.full(part.num_rows, -1), np.zeros(part.num_rows)
                if languages:
                    best = np.where(has, totals.argmax(axis=1), -1)
                    score = np.where(has, 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1), 0.0)
                yield with_columns(part, body, lang_pred=pa.array(names[best], pa.string()), score=pa.array(score))

    schema = StructType([*kept]).add("lang_pred", StringType()).add("score", DoubleType())
    return docs.select(*[f.name for f in kept], letters(F.col(text)).alias(body)).mapInArrow(predict, schema)
