"""Best-fit packing of documents into training sequences of a fixed length.

Documents are packed chunk by chunk where they lie, without a shuffle; only their
lengths, sources and duplicate clusters reach the packer. A document longer than a
sequence fills whole ones first, and its rest is packed with the others. Open
sequences are kept in the order of the room they have left, and each carries
bitmaps of its sources and clusters. For each document, longest first, the search
starts at the tightest sequence with room and goes on until one is compatible. Two
documents of one cluster never share a sequence. Two of one source do so only if
no sequence with room is free of that source, so that a source with a large part
of all documents can't leave sequences half empty.

Documents of no length, or null, get no place and are returned with a null one.
Null sources and clusters conflict with nothing. Repeated rows are packed one by
one; extra columns pass through with each piece.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from starforge.llm.expressions import temp

PLACES = ("sequence_id", "place", "piece_start", "piece_length")


def bits(values: list) -> list[int]:
    """A bitmap with one bit for each value; equal values share it, null has none."""
    known: dict[object, int] = {}
    return [0 if v is None else 1 << known.setdefault(v, len(known)) for v in values]


def pack_chunk(lengths: list[int], sources: list, clusters: list, capacity: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, sequence, start in the sequence, start in the document, length) of each piece."""
    source, cluster = bits(sources), bits(clusters)
    room: list[tuple[int, int]] = []  # (tokens left, sequence), in order
    held: list[tuple[int, int]] = []  # sources and clusters of each sequence
    for i in sorted(range(len(lengths)), key=lambda i: (-(lengths[i] % capacity), i)):
        for start in range(0, lengths[i] - lengths[i] % capacity, capacity):
            held.append((source[i], cluster[i]))
            yield i, len(held) - 1, 0, start, capacity
        rest = lengths[i] % capacity
        if not rest:
            continue
        best = other = None
        for at in range(bisect_left(room, (rest, -1)), len(room)):
            in_source, in_cluster = held[room[at][1]]
            if in_cluster & cluster[i]:
                continue
            if not in_source & source[i]:
                best = at
                break
            other = at if other is None else other
        best = other if best is None else best
        if best is None:
            left, sequence = capacity, len(held)
            held.append((0, 0))
        else:
            left, sequence = room.pop(best)
        held[sequence] = (held[sequence][0] | source[i], held[sequence][1] | cluster[i])
        if left > rest:
            insort(room, (left - rest, sequence))
        yield i, sequence, capacity - left, lengths[i] - rest, rest


def pack_documents(docs: DataFrame, length: str, source: str, cluster: str, capacity: int = 2048,
                   chunk_rows: int = 8192) -> DataFrame:
    """A row for each piece of each document, with its sequence and its place there.

    New columns: ``sequence_id``, ``place`` (where the piece begins in the sequence),
    ``piece_start`` (where it begins in the document) and ``piece_length``, all in the
    unit of ``length``. Columns of those names are replaced.
    """
    kept = [f for f in docs.schema if f.name not in PLACES]
    part = temp("part")

    def pack(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, waiting = 0, []

        def flush() -> pa.RecordBatch:
            nonlocal done
            rows = pa.Table.from_batches(waiting).combine_chunks()
            sizes = rows.column(length).fill_null(0).to_pylist()
            pieces = np.array(list(pack_chunk(sizes, rows.column(source).to_pylist(), rows.column(cluster).to_pylist(),
                                              capacity)), np.int64).reshape(-1, 5)
            placed = rows.take(pa.array(pieces[:, 0]))
            first = (rows.column(part)[0].as_py() << 40) + done
            done += int(pieces[:, 1].max(initial=-1)) + 1
            new = [pa.array(first + pieces[:, 1]), *[pa.array(pieces[:, k]) for k in (2, 3, 4)]]
            empty = rows.filter(pa.array([not n or n < 0 for n in sizes]))
            names = [f.name for f in kept]
            out = pa.Table.from_arrays([placed.column(n) for n in names] + new, [*names, *PLACES])
            rest = pa.Table.from_arrays([empty.column(n) for n in names]
                                        + [pa.nulls(len(empty), pa.int64())] * len(PLACES), [*names, *PLACES])
            waiting.clear()
            return pa.concat_tables([out, rest]).combine_chunks().to_batches()

        for batch in stream:
            for start in range(0, batch.num_rows, chunk_rows):
                some = batch.slice(start, chunk_rows)
                if waiting and sum(b.num_rows for b in waiting) + some.num_rows > chunk_rows:
                    yield from flush()
                waiting.append(some)
        if sum(b.num_rows for b in waiting):
            yield from flush()

    schema = StructType([*kept])
    for name in PLACES:
        schema = schema.add(name, LongType())
    return (docs.select(*[f.name for f in kept], F.spark_partition_id().cast("long").alias(part))
            .mapInArrow(pack, schema))
