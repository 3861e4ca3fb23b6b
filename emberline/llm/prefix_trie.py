"""The trie of all conversations: which beginnings they share, and how much text that saves.

Conversations are ordered by their turns and dealt to shards of about equal size, cut at
splitters drawn from a sample.  A beginning whose conversations lie in more than one shard is
always the beginning of a splitter, so the trie of the splitters is a skeleton that every shard knows.
Each shard walks its conversations in order and finishes all other nodes by itself.  Of the
skeleton's nodes it gives the part that it saw; these parts are added up, and then
carried from each node to the one above.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.common import partitions
from emberline.sources.tables import materialize

DIGEST = 16  # bytes that stand for a turn
SHARD_ROWS = 100_000
SAMPLED_PER_SHARD = 64
FOUND = pa.schema([("node", pa.int64()), ("skeleton", pa.int64()), ("part", pa.int64()), ("depth", pa.int64()),
                   ("conv_id", pa.int64()), ("parent", pa.int64()), ("parent_conv_id", pa.int64()), ("size", pa.int64()),
                   ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
                   ("saved_bytes", pa.int64()), ("ends", pa.list_(pa.int64()))])


class Skeleton:
    """The trie of some paths; node 0 is the root, and every node has a higher number than its parent."""

    def __init__(self, paths: Iterable[bytes]):
        self.child: dict[tuple[int, bytes], int] = {}
        self.parent = [-1]
        for path in paths:
            at = 0
            for k in range(0, len(path), DIGEST):
                step = (at, path[k:k + DIGEST])
                if step not in self.child:
                    self.child[step] = len(self.parent)
                    self.parent.append(at)
                at = self.child[step]


@dataclass(slots=True)
class _Node:
    depth: int
    size: int
    skeleton: int | None
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: list[int] = field(default_factory=list)
    waiting: list[dict] = field(default_factory=list)  # finished children, which need this node's conv_id


def walk(rows: Iterable[tuple[int, bytes, list[int]]], skeleton: Skeleton, shard: int) -> Iterator[dict]:
    """The nodes of one shard's (conv_id, path, bytes of each text), which come ordered by path and conv_id.

    Skeleton nodes come with what this shard adds to them, not counting what hangs under
    other skeleton nodes.
    """
    made = 0

    def close(node: _Node, parent: _Node | None) -> Iterator[dict]:
        nonlocal made
        if node.skeleton is None:
            node.n_leaves += not node.n_children
            node.saved += (node.n_convs - 1) * node.size
        for row in node.waiting:
            yield row | {"parent_conv_id": node.conv_id}
        row = {"node": shard << 40 | made, "skeleton": node.skeleton, "part": shard, "depth": node.depth,
               "conv_id": node.conv_id, "parent": None, "parent_conv_id": None, "size": node.size, "n_convs": node.n_convs,
               "n_children": node.n_children, "n_leaves": node.n_leaves, "saved_bytes": node.saved, "ends": node.ends}
        made += 1
        if parent:
            parent.n_convs += node.n_convs
            parent.conv_id = node.conv_id if parent.conv_id is None else min(parent.conv_id, node.conv_id)
        if node.skeleton is not None:
            yield row
            return
        parent.n_children += 1
        parent.n_leaves += node.n_leaves
        parent.saved += node.saved
        if parent.skeleton is None:
            parent.waiting.append(row)
        else:
            yield row | {"parent": parent.skeleton}

    stack, last = [_Node(0, 0, 0)], b""
    for conv_id, path, sizes in rows:
        shared, most = 0, min(len(path), len(last))
        while shared < most and path[shared:shared + DIGEST] == last[shared:shared + DIGEST]:
            shared += DIGEST
        while len(stack) > shared // DIGEST + 1:
            node = stack.pop()
            yield from close(node, stack[-1])
        for k in range(shared, len(path), DIGEST):
            above = stack[-1]
            known = None if above.skeleton is None else skeleton.child.get((above.skeleton, path[k:k + DIGEST]))
            stack.append(_Node(above.depth + 1, sizes[k // DIGEST], known))
        node, last = stack[-1], path
        node.n_convs += 1
        node.conv_id = conv_id if node.conv_id is None else min(node.conv_id, conv_id)
        node.ends.append(conv_id)
    while stack:
        node = stack.pop()
        yield from close(node, stack[-1] if stack else None)


def _finished(rows: list, skeleton: Skeleton) -> list[tuple]:
    """Skeleton nodes with their whole subtrees, from each node's own sums; children come before their parents."""
    nodes = {r["skeleton"]: r.asDict() for r in rows}
    for number in sorted(nodes, reverse=True):
        node = nodes[number]
        node["n_leaves"] += not node["n_children"]
        node["saved_bytes"] += (node["n_convs"] - 1) * node["size"]
        if above := nodes.get(skeleton.parent[number]):
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_bytes"] += node["saved_bytes"]
    return [(-1 - number, number, n["depth"], n["conv_id"], nodes[skeleton.parent[number]]["conv_id"] if number else None,
             n["n_convs"], n["n_children"], n["n_leaves"], n["saved_bytes"]) for number, n in nodes.items()]


def prefix_trie(conversations: DataFrame, shards: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of ``conversations`` (conv_id, turns: array of role and text), as nodes and ends.

    Nodes: node, conv_id (the smallest among its conversations), depth, parent_conv_id, n_convs,
    n_children, n_leaves (nodes below it, or itself, without children) and saved_bytes: what writing each
    text of its subtree once saves against writing it for every conversation.  The root, at
    depth 0, has no text.  A node's own text is turn ``depth`` of conversation ``conv_id``.
    Ends: node, part, conv_ids: the conversations that end there, ascending over the parts in order.

    NULL roles and texts are empty; a NULL or empty array is a conversation without turns, which ends at
    the root.  Repeated rows are conversations of their own.  Rows without a conv_id are left out, as
    nothing could name them.  Without conversations there are no nodes.
    The driver holds one path per shard, and the sample they come from.
    """
    spark = conversations.sparkSession

    def said(turn, name: str):
        return F.coalesce(turn[name].cast("string"), F.lit(""))

    turns = F.coalesce("turns", F.array())
    paths = materialize(conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.unhex(F.array_join(F.transform(turns, lambda t: F.md5(F.concat(
            F.md5(said(t, "role").cast("binary")), F.md5(said(t, "text").cast("binary"))))), "")).alias("path"),
        F.transform(turns, lambda t: F.octet_length(said(t, "text")).cast("long")).alias("sizes")), "conversation-paths")
    rows = paths.count()
    shards = shards or max(partitions(spark), rows // SHARD_ROWS)
    sample = sorted((bytes(r.path), r.conv_id) for r in paths.select("path", "conv_id").sample(
        min(1.0, SAMPLED_PER_SHARD * shards / max(1, rows)), seed=1).collect())
    # The id takes part, so that equal conversations are split like any others.
    splitters = sorted({sample[len(sample) * k // shards] for k in range(1, shards)}) if sample else []
    skeleton = Skeleton(path for path, _ in splitters)
    shared = spark.sparkContext.broadcast((splitters, skeleton))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts, _ = shared.value
        for batch in batches:
            keys = zip(batch.column(1).to_pylist(), batch.column(0).to_pylist())
            yield batch.append_column("shard", pa.array([bisect_right(cuts, k) for k in keys], pa.int64()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, known = shared.value
        held = []
        for row in _by_shard(batches, known):
            held.append(row)
            if len(held) == 10_000:
                yield pa.RecordBatch.from_pylist(held, FOUND)
                held = []
        yield pa.RecordBatch.from_pylist(held, FOUND)

    found = materialize(paths.mapInArrow(deal, "conv_id long, path binary, sizes array<long>, shard long")
                        .repartition(shards, "shard").sortWithinPartitions("shard", "path", "conv_id")
                        .mapInArrow(run, """node long, skeleton long, part long, depth long, conv_id long, parent long,
                            parent_conv_id long, size long, n_convs long, n_children long, n_leaves long,
                            saved_bytes long, ends array<long>"""), "trie-nodes")
    sums = found.where("skeleton is not null").groupBy("skeleton").agg(
        F.min("conv_id").alias("conv_id"), *[F.max(c).alias(c) for c in ("depth", "size")],
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]).collect()
    top = spark.createDataFrame(_finished(sums, skeleton), """node long, skeleton long, depth long, conv_id long,
        parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long""")
    columns = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    # The skeleton has at most the turns of one conversation per shard.
    above = F.broadcast(top.select(F.col("skeleton").alias("parent"), F.col("conv_id").alias("_above")))
    rest = found.where("skeleton is null").join(above, "parent", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "_above"))
    ends = found.where(F.size("ends") > 0).select(
        F.coalesce(-1 - F.col("skeleton"), "node").alias("node"), "part", F.col("ends").alias("conv_ids"))
    return rest.select(*columns).unionByName(top.select(*columns)), ends


def _by_shard(batches: Iterator[pa.RecordBatch], skeleton: Skeleton) -> Iterator[dict]:
    """``walk`` over each shard in rows that come ordered by shard."""
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
    for shard, part in groupby(rows, key=lambda r: r[3]):
        yield from walk(((conv_id, path, sizes) for conv_id, path, sizes, _ in part), skeleton, shard)


def end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): the digest of the ids that end at each node, ascending and joined by commas.

    A SHA-256 digest is made in one go, so one task reads a node's ids, a part at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, digest = None, None

        def out(nodes: list, digests: list) -> pa.RecordBatch:
            return pa.record_batch([pa.array(nodes, pa.int64()), pa.array(digests, pa.string())], names=["node", "ends_sha256"])

        for batch in batches:
            nodes, digests = [], []
            for node, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                text = ",".join(map(str, ids)).encode()
                if node == at:
                    digest.update(b"," + text)
                    continue
                if digest:
                    nodes.append(at)
                    digests.append(digest.hexdigest())
                at, digest = node, hashlib.sha256(text)
            yield out(nodes, digests)
        if digest:
            yield out([at], [digest.hexdigest()])

    return ends.repartition("node").sortWithinPartitions("node", "part").select("node", "conv_ids").mapInArrow(
        run, "node long, ends_sha256 string")
