"""Removal of repeated passages, found with suffix arrays.

A byte goes when a string of ``length`` bytes that covers it also starts earlier in the
corpus: in a document with a smaller id, or further up in the same one.  Documents without an
id come after all others.

Places that can hold the same string must meet in one task.  Every window of ``length``
bytes names an anchor: the ``GRAM``-byte string in it with the smallest hash.  Equal
windows name equal anchors at equal places, so the runs of windows that share an anchor are
grouped by it.  Runs that repeat an earlier run from end to end are settled by their
hashes.  The different runs of one anchor go, with their text, into an enhanced suffix
array.  A stack scan over its common-prefix lengths gives the interval tree; an interval
whose members are preceded by different bytes is a maximal repeat, reported with all its
occurrences, of which the earliest stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.common import byte_rows, with_row_keys
from emberline.sources.tables import materialize

GRAM = 32  # a power of two, below the length of a repeat
_PLACE_BITS = 20
_PLACE = np.uint64((1 << _PLACE_BITS) - 1)
_random = np.random.default_rng(20)
_BYTE = _random.integers(0, 1 << 64, 256, dtype=np.uint64)
_STEP = _random.integers(0, 1 << 63, 16, dtype=np.uint64) | np.uint64(1)


def window_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each window of ``length`` bytes, put together from windows of powers of two."""
    power, level = _BYTE[text], 0
    out, covered = None, 0
    while True:
        if length >> level & 1:
            if out is None:
                out = power
            else:
                n = len(power) - covered
                out = out[:n] * _STEP[level] + power[covered:]
            covered += 1 << level
        if covered == length:
            break
        power = power[:-(1 << level)] * _STEP[level] + power[1 << level:]
        level += 1
    out = out ^ (out >> np.uint64(29))
    return out * _STEP[15]


def anchored_runs(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor hash, first, last) for every run of windows that share an anchor; places are window starts."""
    found = []
    stride = (1 << _PLACE_BITS) - length
    for base in range(0, len(text) - length + 1, stride):
        part = np.frombuffer(text, np.uint8, min(stride + length - 1, len(text) - base), base)
        gram = window_hashes(part, GRAM)
        least = (gram & ~_PLACE) | np.arange(len(gram), dtype=np.uint64)  # of equal hashes, the first
        width, wanted = 1, length - GRAM + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        anchor = (least & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        last = np.r_[first[1:], len(anchor)] - 1
        found.append((gram[anchor[first]].view(np.int64), base + first, base + last))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.empty(0, np.int64),) * 3


def merged(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of intervals as maximal ones, in order; touching ones join."""
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.r_[True, start[1:] > reach[:-1]]) if len(start) else np.empty(0, np.int64)
    return start[new], reach[np.r_[new[1:], len(start)] - 1] if len(start) else reach


def maximal_repeats(common: np.ndarray, left: np.ndarray, length: int) -> Iterator[tuple[int, int, int]]:
    """(first, last, common length) of the interval-tree nodes that are maximal repeats of at least ``length``.

    ``common[i]`` is the common prefix length of the sorted suffixes i - 1 and i.  ``left[i]`` is the
    byte before suffix i, or a negative number of its own where nothing known precedes it.
    """
    differs = np.cumsum(np.r_[0, left[1:] != left[:-1]]).tolist()
    stack: list[tuple[int, int]] = []  # (common length, first suffix), lengths rising
    for i, shared in enumerate([*common.tolist()[1:], 0], 1):
        begin = i - 1
        while stack and stack[-1][0] > shared:
            depth, begin = stack.pop()
            if differs[i - 1] > differs[begin]:
                yield begin, i - 1, depth
        if shared >= length and (not stack or stack[-1][0] < shared):
            stack.append((shared, begin))


def repeated_spans(texts: list[bytes], doc: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(doc, start, end) of all bytes under repeats among ``texts`` but for each repeat's earliest occurrence.

    Text i lies at ``first[i]`` in document ``doc[i]``.
    """
    none = (np.empty(0, np.int64),) * 3
    sizes = np.array([len(t) for t in texts])
    joined = b"".join(texts)
    buffer = np.frombuffer(joined, np.uint8)
    owner = np.repeat(np.arange(len(texts)), sizes)
    begin = np.cumsum(sizes) - sizes
    stop = begin + sizes
    if len(buffer) < length:
        return none
    # Only windows whose hash comes twice can repeat; the suffix array holds no others.
    inside = np.flatnonzero(np.arange(len(buffer) - length + 1) + length <= stop[owner[:len(buffer) - length + 1]])
    hashes = window_hashes(buffer, length)[inside]
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    at = np.sort(inside[order[np.r_[False, same] | np.r_[same, False]]])
    if not len(at):
        return none
    text = owner[at]
    ends = stop[text]
    suffixes = [joined[a:b] for a, b in zip(at.tolist(), ends.tolist())]
    rank = np.array(sorted(range(len(at)), key=suffixes.__getitem__))
    at, text, ends = at[rank], text[rank], ends[rank]

    longest = int((ends - at).max())
    padded = np.concatenate([buffer, np.zeros(longest, np.uint8)])
    rows = np.lib.stride_tricks.sliding_window_view(padded, longest)
    common = np.zeros(len(at), np.int64)
    for start in range(1, len(at), 16384):
        stop_ = min(start + 16384, len(at))
        block = rows[at[start - 1:stop_]]
        unequal = block[1:] != block[:-1]
        common[start:stop_] = np.where(unequal.any(axis=1), unequal.argmax(axis=1), longest)
    common[1:] = np.minimum(common[1:], np.minimum((ends - at)[1:], (ends - at)[:-1]))

    place = first[text] + at - begin[text]
    left = np.where(at > begin[text], buffer[at - 1].astype(np.int64), -1 - np.arange(len(at)))
    # The order of occurrences; one place may come twice where a document does.
    by_place = np.lexsort((place, doc[text]))
    new = np.r_[True, (np.diff(doc[text][by_place]) != 0) | (np.diff(place[by_place]) != 0)]
    turn = np.empty(len(at), np.int64)
    turn[by_place] = np.cumsum(new)
    covered = np.zeros(len(at), np.int64)
    for a, b, depth in maximal_repeats(common, left, length):
        turns, some = turn[a:b + 1], covered[a:b + 1]
        np.maximum(some, depth, out=some, where=turns != turns.min())
    hit = covered > 0
    # Texts lie apart in the buffer but for touching ends; a gap of one byte each keeps them apart.
    start, end = merged((at + text)[hit], (at + text + covered)[hit])
    text = np.searchsorted(begin + np.arange(len(texts)), start, side="right") - 1
    shift = first[text] - begin[text] - text
    return doc[text], start + shift, end + shift


def by_whole_keys(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Batches sorted by their first column, put together so that each value's rows stay in one table."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            table = pa.Table.from_batches(held)
            keys = table.column(0).to_numpy()
            cut = int(np.flatnonzero(keys == keys[-1])[0])
            if cut:
                yield table.slice(0, cut)
                held = table.slice(cut).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _spans(doc, start, end, kind: int | np.ndarray = 0, key=None) -> pa.RecordBatch:
    kind = np.broadcast_to(kind, len(doc)).astype(np.int8)
    return pa.record_batch([pa.array(np.zeros(len(doc), np.int64) if key is None else key), pa.array(doc), pa.array(start),
                            pa.array(end), pa.array(kind)], names=["key", "doc_id", "start", "end", "kind"])


SPAN_SCHEMA = "key long, doc_id long, start long, end long, kind byte"
COVERED, COMPARE, CROWDED = 0, 1, 2


def remove_repeats(documents: DataFrame, length: int = 100, crowd: int = 20_000) -> DataFrame:
    """Remove repeated passages of at least ``length`` bytes from ``documents`` (doc_id, text).

    Returns one row per input row: doc_id, n_bytes, n_removed, n_spans (maximal removed runs),
    kept (the remaining bytes) and kept_sha256.  Texts are UTF-8 bytes, so a cut may split a
    character.  NULL texts count as empty; other columns are ignored.  Repeats never run across
    documents.  Rows that share an id or lack one are documents of their own.

    Repeats found inside a batch of documents are settled before the shuffle, so a passage in a
    third of all documents sends few rows to its task.  An anchor with more than ``crowd``
    different runs is not gathered: its windows are compared by hash in plain aggregates.
    """
    keyed = with_row_keys(documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")))
    # From here to the end, a document goes by its row's key.
    texts = keyed.select(F.col("row_key").alias("doc_id"), "text", F.col("doc_id").alias("given_id"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, bodies in byte_rows(batches):
            found = []
            ids = part.column(0).to_numpy()
            for doc_id, text in zip(ids.tolist(), bodies):
                if len(text) < length:
                    continue
                key, first, last = anchored_runs(text, length)
                view, digest = memoryview(text), xxhash.xxh3_64_intdigest
                whole = np.array([digest(view[a:b]) for a, b in zip(first.tolist(), (last + length).tolist())], np.uint64)
                found.append((key, whole.view(np.int64), np.full(len(key), doc_id), first, last))
            if not found:
                continue
            key, whole, doc, first, last = map(np.concatenate, zip(*found))
            order = np.lexsort((first, doc, whole, key))
            key, whole, doc, first, last = (c[order] for c in (key, whole, doc, first, last))
            repeat = _repeats_earlier(key, whole, doc, first)
            # Settled spans travel under their document's id, anything else under its anchor.
            d, a, b = _joined(doc[repeat], first[repeat], last[repeat] + length)
            rows = (np.r_[key[~repeat], d * 0x5851F42D4C957F2D], np.r_[whole[~repeat], np.zeros(len(d), np.int64)],
                    np.r_[doc[~repeat], d], np.r_[first[~repeat], a], np.r_[last[~repeat], b],
                    np.r_[np.zeros((~repeat).sum(), bool), np.ones(len(d), bool)])
            order = np.lexsort((rows[3], rows[2]))  # neighbours that look alike take less room in the shuffle
            yield pa.record_batch([pa.array(c[order]) for c in rows],
                                  names=["key", "whole", "doc_id", "first", "last", "settled"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in by_whole_keys(batches, 100_000):
            key, whole, doc, first, last, settled = (table.column(k).to_numpy() for k in range(6))
            yield _spans(doc[settled], first[settled], last[settled])
            key, whole, doc, first, last = (c[~settled] for c in (key, whole, doc, first, last))
            order = np.lexsort((first, doc, whole, key))
            key, whole, doc, first, last = (c[order] for c in (key, whole, doc, first, last))
            repeat = _repeats_earlier(key, whole, doc, first)
            yield _spans(*_joined(doc[repeat], first[repeat], last[repeat] + length))
            key, doc, first, last = (c[~repeat] for c in (key, doc, first, last))
            _, number, different = np.unique(key, return_inverse=True, return_counts=True)
            different = different[number]
            some = different > 1
            yield _spans(doc[some], first[some], last[some] + length,
                         np.where(different[some] > crowd, CROWDED, COMPARE), key[some])

    anchored = texts.mapInArrow(runs, "key long, whole long, doc_id long, first long, last long, settled boolean")
    found = materialize(anchored.repartition("key").sortWithinPartitions("key").mapInArrow(settle, SPAN_SCHEMA), "runs")

    def per_document(spans: DataFrame) -> DataFrame:
        return spans.groupBy(F.col("doc_id").alias("_id")).agg(
            F.collect_list(F.struct("key", "start", "end", "kind")).alias("spans"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3).compress
        for part, bodies in byte_rows(batches):
            yield pa.record_batch([part.column(0), pa.array(map(press, bodies), pa.binary()), part.column(2)],
                                  names=["doc_id", "text", "given_id"])

    def with_text(spans: DataFrame) -> DataFrame:
        """Every document with its list of spans; documents without any keep a NULL.

        Texts cross the shuffle compressed: they are most of what this operator moves.
        """
        return texts.mapInArrow(packed, "doc_id long, text binary, given_id long").join(
            per_document(spans), F.col("doc_id") == F.col("_id"), "left").select("doc_id", "text", "spans", "given_id")

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
        expand = zstandard.ZstdDecompressor().decompress
        for part, bodies in byte_rows(batches):
            yield part, list(map(expand, bodies))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, bodies in unpacked(batches):
            rows = [(s["key"], d, s["start"], s["kind"], text[s["start"]:s["end"]])
                    for d, text, spans in zip(part.column(0).to_pylist(), bodies, part.column(2).to_pylist())
                    for s in spans or ()]
            key, doc, start, kind, text = zip(*rows) if rows else [()] * 5
            yield pa.record_batch([pa.array(key, pa.int64()), pa.array(doc, pa.int64()), pa.array(start, pa.int64()),
                                   pa.array(kind, pa.int8()), pa.array(text, pa.binary())],
                                  names=["key", "doc_id", "start", "kind", "text"])

    pieces = with_text(found.where(F.col("kind") != COVERED)).mapInArrow(
        cut_out, "key long, doc_id long, start long, kind byte, text binary")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in by_whole_keys(batches, 20_000):
            yield _spans(*repeated_spans(table.column(3).to_pylist(), table.column(1).to_numpy(),
                                         table.column(2).to_numpy(), length))

    compared = materialize(pieces.where(F.col("kind") == COMPARE).select("key", "doc_id", "start", "text")
                           .repartition("key").sortWithinPartitions("key").mapInArrow(compare, SPAN_SCHEMA), "repeats")
    spans = found.where(F.col("kind") == COVERED).unionByName(compared)
    if not found.where(F.col("kind") == CROWDED).isEmpty():
        spans = spans.unionByName(_crowded_spans(pieces.where(F.col("kind") == CROWDED), length))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, bodies in unpacked(batches):
            rows = []
            for text, spans in zip(bodies, part.column(2).to_pylist()):
                start, end = merged(*(np.array([s[k] for s in spans or ()], np.int64) for k in ("start", "end")))
                cuts = zip([0, *end.tolist()], [*start.tolist(), len(text)])
                kept = b"".join(text[a:b] for a, b in cuts)
                rows.append((len(text), len(text) - len(kept), len(start), kept, hashlib.sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_arrays([part.column(3), *(pa.array(c, t) for c, t in zip(
                zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return with_text(spans).mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")


def _repeats_earlier(key, whole, doc, first) -> np.ndarray:
    """Marks the rows, sorted by all four, that equal an earlier place in key and whole text."""
    if not len(key):
        return np.zeros(0, bool)
    new = np.r_[True, (key[1:] != key[:-1]) | (whole[1:] != whole[:-1])]
    head = np.flatnonzero(new)[np.cumsum(new) - 1]
    return (doc != doc[head]) | (first != first[head])


def _joined(doc, start, end) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The spans with overlapping ones of a document merged."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    if not len(doc):
        return doc, start, end
    # Ends rise with starts inside a document, as all windows have one length.
    new = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] > end[:-1])])
    return doc[new], start[new], end[np.r_[new[1:], len(doc)] - 1]


def _crowded_spans(pieces: DataFrame, length: int) -> DataFrame:
    """The repeated windows of runs too many to gather, by aggregates over 128-bit window hashes."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in byte_rows(batches, 2):
            found = [(xxhash.xxh3_128_digest(text[k:k + length]), doc, start + k)
                     for doc, start, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), texts)
                     for k in range(len(text) - length + 1)]
            window, doc, start = zip(*found) if found else [()] * 3
            yield pa.record_batch([pa.array(window, pa.binary()), pa.array(doc, pa.int64()), pa.array(start, pa.int64())],
                                  names=["window", "doc_id", "start"])

    every = materialize(pieces.select("doc_id", "start", "text").mapInArrow(
        windows, "window binary, doc_id long, start long"), "windows")
    earliest = every.groupBy("window").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"))
    return every.join(earliest.where("n > 1"), "window").where(F.struct("doc_id", "start") != F.col("first")).select(
        F.lit(0).cast("long").alias("key"), "doc_id", "start", (F.col("start") + length).alias("end"),
        F.lit(COVERED).cast("byte").alias("kind"))
