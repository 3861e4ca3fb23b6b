"""Near-duplicate detection with SimHash fingerprints and BK-trees.

A text's fingerprint has bit i set where more than half of its shingle hashes have
it set.  Two fingerprints are linked when they differ in few bits.

Finding links: with the 64 bits cut into ``distance + 2`` blocks, two fingerprints
within ``distance`` bits agree in at least two blocks.  So every fingerprint joins
one shard per pair of blocks, named by the bits of both.  Each shard holds a
BK-tree: a node's children are keyed by their Hamming distance to it, and by the
triangle inequality a search at distance d need only follow the edges d - radius to
d + radius.  A shard reports each of its linked sets as links to the set's smallest
member, never as all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.common import byte_rows
from emberline.operators.components import connected_components
from emberline.sources.tables import materialize

SEED = 42
BITS = 64


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the ASCII-lower-cased words of a UTF-8 text; no words: 0."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 15):
        part = hashes[start:start + (1 << 15)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fp): fp holds the 64 bits as a signed integer."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in byte_rows(batches):
            fps = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
            yield pa.record_batch([part.column(0), pa.array(fps.view(np.int64))], names=["doc_id", "fp"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, fp long")


class BKForest:
    """BK-trees of many shards at once, built and searched level by level in numpy."""

    def __init__(self, shard: np.ndarray, fp: np.ndarray):
        """``shard``: a number per item, equal for items of one tree."""
        self.fp, n = fp, len(fp)
        active = np.arange(n)
        slot = np.unique(shard, return_inverse=True)[1].astype(np.int64)
        edge, child = [], []
        self.root = np.zeros(n, dtype=np.int64)
        first_level = True
        while len(active):
            names, first, place = np.unique(slot, return_index=True, return_inverse=True)
            node = active[first]  # the first item at a place becomes its node
            if first_level:
                self.root[active] = node[place]
                first_level = False
            else:
                edge.append(names)
                child.append(node)
            rest = np.ones(len(active), dtype=bool)
            rest[first] = False
            parent = node[place][rest]
            active = active[rest]
            slot = parent * (BITS + 1) + np.bitwise_count(fp[active] ^ fp[parent])
        edges = np.concatenate([*edge, np.empty(0, np.int64)])
        order = np.argsort(edges)
        self.edge = edges[order]
        self.child = np.concatenate([*child, np.empty(0, np.int64)])[order]

    def near(self, query: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (item, other item) within ``radius``, for the items ``query``."""
        node = self.root[query]
        while len(query):
            gap = np.bitwise_count(self.fp[query] ^ self.fp[node]).astype(np.int64)
            hit = (gap <= radius) & (query != node)
            yield query[hit], node[hit]
            next_query, next_node = [], []
            if len(self.edge):
                for step in range(-radius, radius + 1):
                    want = node * (BITS + 1) + gap + step
                    ok = (gap + step >= 0) & (gap + step <= BITS)
                    at = np.minimum(np.searchsorted(self.edge, want), len(self.edge) - 1)
                    ok &= self.edge[at] == want
                    next_query.append(query[ok])
                    next_node.append(self.child[at[ok]])
            query = np.concatenate([*next_query, np.empty(0, np.int64)])
            node = np.concatenate([*next_node, np.empty(0, np.int64)])


def _merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Unite the sets of a[i] and b[i]; ``parent`` points straight to each set's smallest item."""
    while True:
        a, b = parent[a], parent[b]
        apart = a != b
        a, b = a[apart], b[apart]
        if not len(a):
            return
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while True:
            up = parent[parent]
            if (up == parent).all():
                break
            parent[:] = up


def shard_links(shard: np.ndarray, fp: np.ndarray, rep: np.ndarray, distance: int,
                block: int = 2048) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the near fingerprints of each shard, one per item that is not its set's smallest."""
    order = np.lexsort((rep, shard))
    shard, fp, rep = shard[order], fp[order].view(np.uint64), rep[order]
    forest, parent = BKForest(shard, fp), np.arange(len(fp))
    for start in range(0, len(fp), block):
        for a, b in forest.near(np.arange(start, min(start + block, len(fp))), distance):
            _merge(parent, a, b)
    linked = np.flatnonzero(parent != np.arange(len(fp)))
    return rep[linked], rep[parent[linked]]


def near_duplicates(documents: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """Near-duplicate classes of ``documents`` (doc_id, text; other columns are ignored).

    Returns one row per input row: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id that can be reached over links.  NULL and empty
    texts have the fingerprint 0 and are linked like any other.  A text of fewer words
    than a shingle is one shingle.  A row without a doc_id links nothing; it gets the class of
    the rows with its fingerprint, or NULL.
    """
    prints = materialize(fingerprints(documents, shingle_words), "fingerprints")
    nodes = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("rep")), "distinct-fingerprints")

    cuts = np.linspace(0, BITS, distance + 3).round().astype(int)
    masks = [sum(((1 << int(cuts[k + 1] - cuts[k])) - 1) << int(cuts[k]) for k in pair)
             for pair in combinations(range(distance + 2), 2)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    shards = nodes.where(F.col("rep").isNotNull()).select("fp", "rep", F.explode(F.array(*[
        F.struct(F.lit(k).alias("blocks"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits"))
        for k, m in enumerate(signed)])).alias("s")).select(F.xxhash64("s.blocks", "s.bits").alias("shard"), "fp", "rep")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted by shard: handle whole shards, some ten thousand rows at a time.
        held: list[np.ndarray] = []
        count = 0

        def links(rows: np.ndarray) -> pa.RecordBatch:
            new = np.r_[True, rows[0, 1:] != rows[0, :-1]]
            number = np.cumsum(new) - 1
            several = np.bincount(number)[number] > 1
            a, b = shard_links(number[several], rows[1, several], rows[2, several], distance)
            return pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            held.append(np.stack([batch.column(k).to_numpy() for k in range(3)]))
            count += batch.num_rows
            if count >= 50_000:
                rows = np.concatenate(held, axis=1)
                cut = int(np.searchsorted(rows[0], rows[0, -1]))
                if cut:
                    yield links(rows[:, :cut])
                held, count = [rows[:, cut:]], rows.shape[1] - cut
        if count:
            yield links(np.concatenate(held, axis=1))

    links = shards.repartition("shard").sortWithinPartitions("shard").mapInArrow(run, "a long, b long")
    found = connected_components(links).withColumnRenamed("node", "rep")
    classes = nodes.join(found, "rep", "left").select("fp", F.coalesce("component", "rep").alias("component_id"))
    return prints.join(classes, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
