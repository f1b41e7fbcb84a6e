"""Token ids of a corpus in compact binary files, in the order of the documents' ids.

A file is Parquet; each of its rows is a segment of some hundred thousand ids with
the documents they belong to. The ids are packed in 64-bit words by Simple-8b
coding: four bits select how many ids of which width share the other sixty. An id
that is too large for that takes an escape word, which points into a list of plain
numbers. Ids are packed in blocks; each block's first word is noted, so that any
block can be decoded by itself, and all words at once in numpy.

Texts are dealt out by ranges of their ids, with ties broken by a hash of the
text, so that neither many rows with one id nor any order of the input matters.
Null ids come first. Null texts count as empty; extra columns are ignored.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starforge.llm.arrays import lists, slices

#: Ids in a word and bits of each, by selector; selector 0 is the escape.
COUNTS = np.array([1, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15], np.int64)
WIDTHS = np.array([60, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4], np.uint64)
LIMITS = np.uint64(1) << WIDTHS
#: For each id of 16 bits, the largest selector whose width it fits.
SMALL_FITS = (np.arange(1 << 16)[:, None] < LIMITS[None, 1:].astype(np.int64)).sum(axis=1).astype(np.int8)
MOST = int(COUNTS[-1])
#: For each number of ids, the selector for so many; no id fits the one of numbers without any.
SELECTORS = np.array([COUNTS.tolist().index(n, 1) if n in COUNTS else 127 for n in range(1, MOST + 1)], np.int8)
BLOCK = 256
SEGMENT_IDS = 1 << 18
AT_ONCE = 256
JOINED = 256
#: How byte-level vocabularies write a space.
SPACE = "\u0120"

SEGMENTS = ("part int, part_start long, doc_ids array<long>, lengths array<long>, words binary, "
            "block_words array<int>, escapes array<long>")


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit words for unsigned ids, the first word of each block, and the numbers behind escapes."""
    small = ids < SMALL_FITS.size
    fits = SMALL_FITS[np.where(small, ids, 0).astype(np.int64)]
    fits[~small] = (ids[~small, None] < LIMITS[None, 1:]).sum(axis=1)
    blocks = -(-len(ids) // BLOCK)
    table = np.full((blocks, BLOCK + MOST), -1, np.int8)  # what follows a block fits nothing
    table[:, :BLOCK].flat[:len(ids)] = fits
    flat, width = table.ravel(), BLOCK + MOST

    # All blocks advance together, a word in each at a time; each takes as many ids as fit.
    cursor, used, chosen = np.arange(blocks) * width, [], []
    ahead = np.lib.stride_tricks.sliding_window_view(np.append(flat, np.full(MOST, -1, np.int8)), MOST)
    while len(cursor):
        lowest = np.minimum.accumulate(ahead[cursor], axis=1)
        count = MOST - (lowest >= SELECTORS)[:, ::-1].argmax(axis=1)
        selector = np.where(lowest[:, 0] == 0, 0, SELECTORS[count - 1])
        used.append(cursor)
        chosen.append(selector)
        cursor = cursor + COUNTS[selector]
        cursor = cursor[flat[cursor] >= 0]
    starts = np.concatenate(used) if used else np.zeros(0, np.int64)
    order = np.argsort(starts)
    starts, chosen = starts[order], np.concatenate(chosen)[order] if chosen else starts
    starts -= starts // width * MOST
    words = chosen.astype(np.uint64)
    escapes = ids[starts[chosen == 0]]
    words[chosen == 0] |= np.arange(len(escapes), dtype=np.uint64) << np.uint64(4)
    counts, widths = np.where(chosen > 0, COUNTS[chosen], 0), WIDTHS[chosen]
    for k in range(int(counts.max(initial=0))):
        has = np.flatnonzero(counts > k)
        words[has] |= ids[starts[has] + k] << (np.uint64(4) + np.uint64(k) * widths[has])
    return words, np.searchsorted(starts, np.arange(blocks) * BLOCK), escapes


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The ids behind all given words, which may begin at any block."""
    chosen = (words & np.uint64(15)).astype(np.int64)
    counts, widths = COUNTS[chosen], WIDTHS[chosen]
    starts = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint64)
    masks = LIMITS[chosen] - np.uint64(1)
    for k in range(int(counts.max(initial=0))):
        has = np.flatnonzero(counts > k)
        out[starts[has] + k] = words[has] >> (np.uint64(4) + np.uint64(k) * widths[has]) & masks[has]
    plain = chosen == 0
    out[starts[plain]] = escapes[out[starts[plain]].astype(np.int64)]
    return out


class Encoder:
    """Encodes batches of texts by a tokenizer that never joins characters across a word's leading space.

    Byte-level vocabularies do so. Each distinct piece from one space to the next is
    encoded once and remembered. Only texts with longer runs of white space, where
    the cut would matter, go to the tokenizer as a whole.
    """

    def __init__(self, definition: str, remembered: int = 400_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        ids = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(ids.values()) + 1, bool)  # ids of tokens that begin with a space
        self.opens[[i for token, i in ids.items() if token.startswith(SPACE)]] = True
        self.known: dict[str, bytes] = {}
        self.remembered = remembered

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for start in range(0, len(texts), AT_ONCE):  # what the tokenizer returns is far larger than the ids
            for found in self.tokenizer.encode_batch_fast(texts[start:start + AT_ONCE], add_special_tokens=False):
                yield array("I", found.ids).tobytes()

    def spaced(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece with a space in front; it holds no other. Many new ones go to the tokenizer as one text."""
        if len(self.known) > self.remembered:
            self.known.clear()
        new = [p for p in pieces if p not in self.known]
        start = 0
        for ids in self.encode([" " + " ".join(new[i:i + JOINED]) for i in range(0, len(new), JOINED)]):
            cuts = [*(4 * np.flatnonzero(self.opens[np.frombuffer(ids, np.uint32)])).tolist(), len(ids)]
            found = [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            self.known.update(zip(new[start:start + JOINED], found, strict=True))
            start += JOINED
        return [self.known[p] for p in pieces]

    def __call__(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, with ``end`` after each text, and the number of ids of each text."""
        split = pc.split_pattern(texts, " ")
        sizes = split.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        firsts = np.cumsum(sizes) - sizes
        flat = split.flatten()
        later = flat.dictionary_encode()
        first = flat.take(pa.array(firsts)).dictionary_encode()
        ordinary, opening = later.dictionary, first.dictionary
        code = later.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        code[firsts] = first.indices.to_numpy(zero_copy_only=False) + len(ordinary)
        every = pa.concat_arrays([ordinary, opening])
        length, trimmed = [pc.binary_length(p).to_numpy() for p in (every, pc.utf8_trim_whitespace(every))]
        whole = (length == 0) | (trimmed < length)
        odd = np.flatnonzero(np.add.reduceat(whole[code], firsts) > 0)

        # Texts that are encoded as a whole become one piece each; the end id is a piece of its own.
        keep = np.ones(len(texts), bool)
        keep[odd] = False
        parts = self.spaced(ordinary.to_numpy(zero_copy_only=False).tolist())
        parts += [*self.encode(opening.to_pylist()), *self.encode(texts.take(pa.array(odd)).to_pylist()),
                  np.array([end], np.uint32).tobytes()]
        new_sizes = np.where(keep, sizes, 1) + 1
        begins = np.cumsum(new_sizes) - new_sizes
        order = np.full(int(new_sizes.sum()), len(parts) - 1)
        row = np.repeat(np.arange(len(texts)), sizes)
        inner = np.arange(len(code)) - firsts[row] + begins[row]
        order[inner[keep[row]]] = code[keep[row]]
        order[begins[odd]] = len(ordinary) + len(opening) + np.arange(len(odd))

        table = np.frombuffer(b"".join(parts), np.uint32)
        lengths = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        starts = np.cumsum(lengths) - lengths
        counts = lengths[order]
        place = np.arange(int(counts.sum())) + np.repeat(starts[order] - (np.cumsum(counts) - counts), counts)
        return table[place], np.add.reduceat(counts, begins)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                 end: int = 0) -> None:
    """Encodes whole texts and writes their ids, each text's followed by ``end``, to a new folder ``path``.

    ``tokenizer`` is the definition itself (JSON) of a byte-level tokenizer.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)
    body = F.coalesce(F.col(text), F.lit(""))
    dealt = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), body.alias("text"), F.xxhash64(body).alias("tie"))
             .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
             .select("doc_id", "text", F.spark_partition_id().alias("part")))

    def encode(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # other tasks need the other cores
        encoder, done = None, 0
        for batch in stream:
            encoder = encoder or Encoder(definition.value)
            for rows in slices(batch, "text", 1 << 21):
                ids, lengths = encoder(rows.column("text"), end)
                stops = np.cumsum(lengths)
                cuts = np.flatnonzero(np.diff(stops // SEGMENT_IDS, append=-1)) + 1
                for a, b in zip([0, *cuts[:-1].tolist()], cuts.tolist(), strict=True):
                    low = int(stops[a - 1]) if a else 0
                    words, blocks, escapes = pack(ids[low:stops[b - 1]].astype(np.uint64))
                    one = lambda x, kind: lists(x, np.array([0, len(x)]), kind)
                    yield pa.RecordBatch.from_arrays([
                        rows.column("part")[:1], pa.array([done + low]),
                        pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), rows.column("doc_id")[a:b]),
                        one(lengths[a:b], pa.int64()), pa.array([words.tobytes()]),
                        one(blocks.astype(np.int32), pa.int32()), one(escapes.view(np.int64), pa.int64())],
                        ["part", "part_start", "doc_ids", "lengths", "words", "block_words", "escapes"])
                done += len(ids)

    dealt.mapInArrow(encode, SEGMENTS).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents in the files of :func:`write_tokens`: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before this one. The checksum covers
    the decoded ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(SEGMENTS).parquet(path)
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)
    # A row for each part, of which there are as many as tasks that wrote.
    parts = files.groupBy("part").agg(F.sum(size).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    rows = files.join(F.broadcast(parts), "part").select(
        (F.col("before") + F.col("part_start")).alias("start"), "doc_ids", "lengths", "words", "escapes")

    def decode(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for i in range(batch.num_rows):
                start, doc_ids, lengths, words, escapes = (batch.column(c)[i] for c in range(5))
                ids = unpack(np.frombuffer(words.as_py(), np.uint64), np.array(escapes.as_py(), np.int64).view(np.uint64))
                stops = np.cumsum(np.array(lengths.as_py(), np.int64))
                data = memoryview(ids.astype("<u4").tobytes())
                starts = np.concatenate([[0], stops[:-1]])
                crcs = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts.tolist(), stops.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(starts + start.as_py()), pa.array(stops - starts), pa.array(crcs, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")
