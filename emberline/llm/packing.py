"""Best-fit packing of documents into sequences of fixed length, under conflicts.

No two documents of one source, and no two copies of one text, may share a bin.
Documents are placed largest first.  Open bins lie in order of their free room, and
each carries a bitmap of its sources and one of its duplicate clusters.  The search
starts at the smallest bin with enough room and goes on to the next larger ones until
the bitmaps allow one: the tightest compatible bin.  Without one, a new bin opens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.common import WORD_PATTERN, byte_rows

SCAN = 256  # bins compared at a time while the search goes on
CAPACITY = 2048


class _Bitmaps:
    """One bitmap per bin over the values that can conflict in a shard."""

    def __init__(self, bins: int, values: pd.Series):
        codes, names = pd.factorize(values, use_na_sentinel=False)
        count = np.bincount(codes, minlength=len(names))
        # A value that occurs once meets nothing: it needs no bit.
        number = np.where(count > 1, np.cumsum(count > 1) - 1, -1)
        self.code = number[codes]
        self.bits = np.zeros((bins, max(1, -(-int((count > 1).sum()) // 64))), dtype=np.uint64)

    def free(self, bins: np.ndarray, item: int) -> np.ndarray:
        code = self.code[item]
        if code < 0:
            return np.ones(len(bins), dtype=bool)
        return (self.bits[bins, code >> 6] >> np.uint64(code & 63)) & np.uint64(1) == 0

    def add(self, bin_: int, item: int) -> None:
        code = self.code[item]
        if code >= 0:
            self.bits[bin_, code >> 6] |= np.uint64(1 << (int(code) & 63))


def pack_shard(size: np.ndarray, source: pd.Series, cluster: pd.Series, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin number, offset in the bin) of each item; items come largest first and fit a bin."""
    n = len(size)
    bin_of, offset = np.empty(n, np.int64), np.empty(n, np.int64)
    sources, clusters = _Bitmaps(n, source), _Bitmaps(n, cluster)
    room, bins, opened = np.empty(n, np.int64), np.empty(n, np.int64), 0  # sorted by free room
    for item in range(n):
        at, spot = int(np.searchsorted(room[:opened], size[item])), -1
        while at < opened and spot < 0:
            some = bins[at:min(at + SCAN, opened)]
            fits = np.flatnonzero(sources.free(some, item) & clusters.free(some, item))
            spot = at + int(fits[0]) if len(fits) else -1
            at += SCAN
        if spot < 0:
            target, free = opened, capacity
            spot, opened = opened, opened + 1
        else:
            target, free = int(bins[spot]), int(room[spot])
        left = free - int(size[item])
        # The bin moves down to its new place in the order.
        new = int(np.searchsorted(room[:spot], left))
        room[new + 1:spot + 1], bins[new + 1:spot + 1] = room[new:spot].copy(), bins[new:spot].copy()
        room[new], bins[new] = left, target
        sources.add(target, item)
        clusters.add(target, item)
        bin_of[item], offset[item] = target, capacity - free
    return bin_of, offset


def pack(items: DataFrame, capacity: int = CAPACITY, items_per_shard: int = 8192, seed: int = 11) -> DataFrame:
    """Pack ``items`` (doc_id, size, source, cluster; other columns are ignored) into bins of ``capacity``.

    Returns one row per piece: doc_id, piece (from 0), size, source, bin_id, bin_offset.  An
    item longer than a bin is cut: all but its last piece fill a bin each.  NULL sources
    count as one source, and so do NULL clusters; a NULL size is 0.  Repeated rows are
    packed like other copies, into different bins.

    Shards are random samples of bounded size, so a source or cluster that holds a third of
    all rows spreads over all of them.
    """
    pieces = (items.select(F.col("doc_id").cast("long").alias("doc_id"),
                           F.coalesce(F.col("size").cast("long"), F.lit(0)).alias("total"),
                           F.col("source").cast("string").alias("source"), F.col("cluster"))
              .withColumn("piece", F.explode(F.sequence(
                  F.lit(0).cast("long"), F.greatest(F.ceil(F.col("total") / capacity) - 1, F.lit(0)))))
              .withColumn("size", F.least(F.col("total") - F.col("piece") * capacity, F.lit(capacity)).cast("long")))
    full = pieces.where(F.col("size") == capacity).select(
        "doc_id", "piece", "size", "source",
        F.concat_ws("-", F.lit("full"), "doc_id", "piece", F.hex(F.monotonically_increasing_id())).alias("bin_id"),
        F.lit(0).cast("long").alias("bin_offset"))
    shards = max(1, round(items.count() / items_per_shard))

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id", "piece", "source", "cluster"], ascending=[False] + [True] * 4,
                                ignore_index=True)
        bin_of, offset = pack_shard(rows["size"].to_numpy(), rows["source"], rows["cluster"], capacity)
        return rows[["doc_id", "piece", "size", "source"]].assign(
            bin_id=[f"{key[0]}-{b}" for b in bin_of], bin_offset=offset)

    part = (pieces.where(F.col("size") < capacity)
            .select("doc_id", "piece", "size", "source", "cluster",
                    F.pmod(F.xxhash64("doc_id", "piece", F.lit(seed)), F.lit(shards)).alias("shard"))
            .groupBy("shard").applyInPandas(
                run, "doc_id long, piece long, size long, source string, bin_id string, bin_offset long"))
    return part.unionByName(full)


def piece_texts(rows: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """(row, doc_id, piece, text) for ``rows`` (row, doc_id, text), cut where ``pack`` cuts them.

    A piece keeps the white space behind its words, and the first one what stands before them.
    """
    word = re.compile(WORD_PATTERN.encode())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in byte_rows(batches, 2):
            owner, piece, out = [], [], []
            for k, text in enumerate(texts):
                cuts = [0, *[m.start() for m in word.finditer(text)][capacity::capacity], len(text)]
                owner += [k] * (len(cuts) - 1)
                piece += range(len(cuts) - 1)
                out += [text[a:b] for a, b in zip(cuts, cuts[1:])]
            own = pa.array(owner, pa.int64())
            yield pa.record_batch([part.column(0).take(own), part.column(1).take(own), pa.array(piece, pa.int64()),
                                   pa.array(out, pa.binary()).cast(pa.string())], names=["row", "doc_id", "piece", "text"])

    return rows.select("row", F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "row long, doc_id long, piece long, text string")
