"""Splitting many texts into words at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 8 << 20
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
_MIX = np.uint64(0x9E3779B97F4A7C15)


def byte_kinds(gaps: bytes, breaks: bytes = b"") -> np.ndarray:
    """What each byte is to ``split``: part of a word (0), a gap between words (1) or the end of a run of words (2)."""
    kinds = np.zeros(256, np.uint8)
    kinds[list(gaps)] = 1
    kinds[list(breaks)] = 2
    return kinds


@dataclass
class Words:
    """All words of some texts, in order: each by its number in ``distinct``, with its text and its run."""

    word: np.ndarray
    text: np.ndarray
    run: np.ndarray
    distinct: pa.Array


def split(texts: pa.Array, kinds: np.ndarray) -> Words:
    """The words of ``texts`` (large_binary without nulls), A-Z in lower case; no word or run crosses two texts."""
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    size = int(ends[-1] - ends[0])
    if not size:
        none = np.empty(0, np.int64)
        return Words(none, none, none, pa.array([], pa.large_binary()))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    kind = kinds[data]
    inside = kind == 0
    edge = np.zeros(size + 1, bool)  # a text begins here
    edge[ends] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last[:-1] &= ~inside[1:] | edge[1:-1]
    begin = np.flatnonzero(first)
    lengths = np.flatnonzero(last) - begin + 1
    run = np.cumsum((kind == 2) | edge[:-1], dtype=np.int32)[begin]
    offsets = np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths)])
    coded = pa.Array.from_buffers(pa.large_binary(), len(begin), [
        None, pa.py_buffer(offsets), pa.py_buffer(LOWER[data[inside]])]).dictionary_encode()
    return Words(coded.indices.to_numpy().astype(np.int64), np.searchsorted(ends, begin, "right") - 1, run, coded.dictionary)


def chunks(batches: Iterator[pa.RecordBatch], text: int = 1,
           size: int = CHUNK_BYTES) -> Iterator[tuple[pa.Table, pa.Array]]:
    """Rows gathered until their texts reach ``size`` bytes, with the texts as bytes (NULL as empty).

    The text column must be the batches' only large one: it is cut into slices before it is held.
    """
    held, held_size = [], 0

    def out() -> tuple[pa.Table, pa.Array]:
        rows = pa.Table.from_batches(held).combine_chunks()
        texts = rows.column(text).combine_chunks()
        return rows.drop_columns(rows.column_names[text]), texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts

    for batch in batches:
        total = np.cumsum(pa.compute.binary_length(batch.column(text)).fill_null(0).to_numpy(), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = total[start - 1] if start else 0
            stop = min(batch.num_rows, int(np.searchsorted(total, done + size - held_size, "left")) + 1)
            part = batch.slice(start, stop - start)
            held.append(part.set_column(text, "text", part.column(text).cast(pa.large_binary()).fill_null(b"")))
            held_size += int(total[stop - 1] - done)
            start = stop
            if held_size >= size:
                yield out()
                held, held_size = [], 0
    if held:
        yield out()


def hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each of ``strings`` (large_binary without nulls), by their bytes."""
    ends = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset:strings.offset + len(strings) + 1]
    lengths = np.diff(ends)
    h = lengths.astype(np.uint64) * _MIX
    if len(strings) and ends[-1] > ends[0]:
        data = np.frombuffer(strings.buffers()[2], np.uint8)[ends[0]:ends[-1]].astype(np.uint64) + np.uint64(1)
        begin = ends[:-1] - ends[0]
        place = (np.arange(len(data)) - np.repeat(begin, lengths)).astype(np.uint64)
        some = lengths > 0
        h[some] += np.add.reduceat(mixed(data + (place << np.uint64(9))), begin[some])
    return mixed(h)


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))
