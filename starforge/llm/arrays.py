"""Words, shingles and their hashes for whole Arrow batches of texts, in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: For each byte: whether it is part of a word. Letters, digits and all bytes of characters outside ASCII are.
IS_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

_random = np.random.default_rng(20)
#: A random number for each byte; capitals of ASCII share those of small letters.
BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)
BYTE_CODES[65:91] = BYTE_CODES[97:123]
STEP = np.uint64(0x9E3779B97F4A7C15)
WORDS_AT_ONCE = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers, so that sums and products become usable hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and the offset of each text in them; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of a column, and the number of words before each text.

    Words are runs of letters, digits and characters outside ASCII; capitals of
    ASCII equal small letters. Long texts are hashed some words at a time.
    """
    data, offsets = text_bytes(texts)
    held = IS_WORD[data]
    first = held.copy()
    first[1:] &= ~held[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    first[begins] = held[begins]
    starts = np.flatnonzero(first)
    last = held.copy()
    last[:-1] &= ~held[1:] | first[1:]
    ends = np.flatnonzero(last) + 1
    out = np.empty(len(starts), np.uint64)
    for a in range(0, len(starts), WORDS_AT_ONCE):
        s, e = starts[a:a + WORDS_AT_ONCE], ends[a:a + WORDS_AT_ONCE]
        sizes = e - s
        into = np.cumsum(sizes) - sizes
        place = np.arange(sizes.sum()) - np.repeat(into, sizes)
        codes = BYTE_CODES[data[place + np.repeat(s, sizes)]]
        factors = mix(np.arange(sizes.max(), dtype=np.uint64) + STEP) | np.uint64(1)
        out[a:a + len(s)] = mix(np.add.reduceat(codes * factors[place], into))
    return out, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``size`` words inside a text, and the number of them before each text.

    A text of fewer words, but not none, has one shingle of all its words.
    """
    counts = np.diff(offsets)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    before = np.concatenate([[0], np.cumsum(runs)])
    starts = np.arange(before[-1]) + np.repeat(offsets[:-1] - before[:-1], runs)
    left = np.repeat(offsets[1:], runs) - starts
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(len(starts), np.uint64)
    for k in range(size):
        total = mix(total + np.where(left > k, padded[starts + k], np.uint64(k + 1)) + STEP)
    return total, before


def slices(batch: pa.RecordBatch, text: str, max_bytes: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with texts of some 16 MB at most; a longer text stands alone in its slice."""
    _, offsets = text_bytes(batch.column(text))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def lists(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column: row ``i`` holds the values from ``offsets[i]`` up to ``offsets[i + 1]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))


def with_columns(batch: pa.RecordBatch, drop: str, **columns: pa.Array) -> pa.RecordBatch:
    """``batch`` without the column ``drop`` and with new columns, which replace those of the same names."""
    kept = [n for n in batch.schema.names if n != drop and n not in columns]
    return pa.RecordBatch.from_arrays([batch.column(n) for n in kept] + list(columns.values()), [*kept, *columns])
