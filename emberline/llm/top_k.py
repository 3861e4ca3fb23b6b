"""Exact top-k search by inner product, with vectors grouped by length.

Candidates are cut into buckets of similar length (Euclidean norm), longest first.  The
longest vectors give every query a first bound: its k-th best score so far.  For a
query and a bucket, bound / (query length * bucket's greatest length) is the least
cosine a vector of the bucket needs to matter.  Above 1 the whole bucket is skipped.
Where it is high, a vector must also agree with the query's largest coordinate, which
rules out most of the bucket (coordinate pruning).  Where it is low, only the vectors too
short to reach the bound are left out (length pruning).  What remains is verified with
exact inner products.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.sources.tables import materialize

HIGH_COSINE = 0.7
PRODUCT_QUERIES = 128
SENT_BYTES = 32 << 20  # queries that every executor holds at a time


def search_bucket(queries: np.ndarray, bounds: np.ndarray, vectors: np.ndarray,
                  lengths: np.ndarray) -> Iterator[tuple[int, int | np.ndarray]]:
    """For each query, which of ``vectors``, longest first, may reach its bound: the first so many, or these positions."""
    longest = float(lengths.max(initial=0.0))
    units = vectors / np.where(lengths > 0, lengths, 1)[:, None]
    for k, (query, bound) in enumerate(zip(queries, bounds)):
        size = float(np.sqrt(query @ query))
        if not np.isfinite(bound) or bound <= 0 or size == 0:
            yield k, len(vectors)  # any vector may reach a bound that is not positive
            continue
        slack = 1e-9  # rounding must never rule out an equal score
        cosine = bound / (size * longest) if longest else np.inf
        if cosine > 1 + slack:
            continue
        # Length pruning: |v| >= bound / |q|.
        near = int(np.searchsorted(-lengths, -bound / size * (1 - slack), side="right"))
        if cosine < HIGH_COSINE:
            yield k, near
            continue
        # Coordinate pruning: with unit vectors, q.v <= q_f v_f + sqrt(1 - q_f^2) sqrt(1 - v_f^2).
        unit = query / size
        f = int(np.argmax(np.abs(unit)))
        v = units[:near, f]
        most = unit[f] * v + np.sqrt(max(0.0, 1 - unit[f] ** 2)) * np.sqrt(np.maximum(0.0, 1 - v * v))
        yield k, np.flatnonzero(most * lengths[:near] * size >= bound * (1 - slack) - slack)


def inner_products(queries: np.ndarray, bounds: np.ndarray, vectors: np.ndarray,
                   lengths: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query, positions, scores) of the vectors that ``search_bucket`` leaves and that reach the query's bound."""
    first = []
    for q, near in search_bucket(queries, bounds, vectors, lengths):
        if isinstance(near, int):
            first.append((near, q))
        else:
            scores = vectors[near] @ queries[q]
            keep = scores >= bounds[q]
            yield q, near[keep], scores[keep]
    # Queries that look at about as many of the longest vectors share one matrix product.
    first.sort()
    for start in range(0, len(first), PRODUCT_QUERIES):
        group = first[start:start + PRODUCT_QUERIES]
        products = queries[[q for _, q in group]] @ vectors[:group[-1][0]].T
        for (near, q), scores in zip(group, products):
            keep = np.flatnonzero(scores[:near] >= bounds[q])
            yield q, keep, scores[keep]


def best(query_ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
         k: int) -> pd.DataFrame:
    """The k best of one bucket for each query that it can matter to, ties to the smaller id."""
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    out = []
    for q, near, scores in inner_products(queries, bounds, vectors, lengths):
        keep = ids[near] != query_ids[q]
        near, scores = near[keep], scores[keep]
        if len(near) > k:
            keep = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
            near, scores = near[keep], scores[keep]
        top = np.lexsort((ids[near], -scores))[:k]
        out.append((np.full(len(top), query_ids[q]), ids[near][top], scores[top].astype(np.int64)))
    columns = [np.concatenate(c) if out else np.empty(0, np.int64) for c in (zip(*out) if out else [[]] * 3)]
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10, bucket_rows: int = 8192,
          query_rows: int = 1024) -> DataFrame:
    """The k best candidates of each query: query_id, rank (from 1), vec_id, score.

    Both frames hold vec_id and vector, an array of whole numbers as doubles; other columns are
    ignored.  Missing components of a shorter vector count as 0.  Inner products up to 2**53 are
    exact.  A candidate with the query's own id is left out.  Ties go to the smaller vec_id;
    repeated rows count separately.  Without queries or candidates there are no rows.

    Vectors travel as matrices: a bucket of candidates meets a block of queries, never row by
    row.  The queries are a stated set, and each of their blocks visits each bucket.
    """
    rows = materialize(candidates.select(
        F.col("vec_id").cast("long").alias("vec_id"), "vector",
        F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x).alias("length")), "candidates")
    asked = materialize(queries.select(F.col("vec_id").cast("long").alias("vec_id"), "vector"), "queries")
    n, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    m, query_width = asked.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 1, query_width or 1, 1)

    def matrices(df: DataFrame, label: str) -> DataFrame:
        """(part, ids, bounds, matrix): the vectors of each batch of a partition as bytes."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    flat = batch.column(2).flatten().to_numpy(zero_copy_only=False)
                    yield pa.record_batch([pa.array([a.tobytes()], pa.binary()) for a in (
                        batch.column(0).to_numpy(), batch.column(1).to_numpy(), flat)], names=["ids", "bounds", "matrix"])

        full = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")))
        return materialize(df.select("vec_id", "bound", full.alias("vector")).mapInArrow(
            run, "ids binary, bounds binary, matrix binary").withColumn("part", F.spark_partition_id()), label)

    def search(blocks: DataFrame, buckets: DataFrame, sent: str) -> DataFrame:
        """Every block against every bucket.  The side named by ``sent`` goes whole to each executor, the other stays put."""
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for r in batch.itertuples():
                    query_ids, ids = np.frombuffer(r.query_ids, "<i8"), np.frombuffer(r.ids, "<i8")
                    yield best(query_ids, np.frombuffer(r.queries, "<f8").reshape(-1, width),
                               np.frombuffer(r.query_bounds, "<f8"), ids,
                               np.frombuffer(r.matrix, "<f8").reshape(-1, width), k)

        blocks = blocks.select(F.col("ids").alias("query_ids"), F.col("bounds").alias("query_bounds"),
                               F.col("matrix").alias("queries"))
        buckets = buckets.select("ids", "matrix")
        pairs = blocks.crossJoin(F.broadcast(buckets)) if sent == "buckets" else buckets.crossJoin(F.broadcast(blocks))
        return pairs.mapInPandas(run, "query_id long, vec_id long, score long")

    # Range partitions on the length are the buckets; equal lengths are spread by id.
    unbounded = F.lit(float("-inf")).alias("bound")
    buckets = matrices(rows.repartitionByRange(max(1, -(-n // bucket_rows)), F.desc("length"), F.asc("vec_id"))
                       .select("vec_id", "vector", unbounded), "buckets")
    blocks = max(1, -(-m // query_rows))

    # The bucket of the longest vectors bounds what the others must reach.
    longest = buckets.agg(F.min("part")).first()[0] or 0
    first = search(matrices(asked.repartition(blocks, "vec_id").select("vec_id", "vector", unbounded), "query-blocks"),
                   buckets.where(F.col("part") == longest), "buckets")
    bounds = first.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") >= k, F.min("score").cast("double")).alias("found"))
    bounded = matrices(asked.join(bounds, "vec_id", "left").repartition(blocks, "vec_id").select(
        "vec_id", "vector", F.coalesce("found", F.lit(float("-inf"))).alias("bound")), "bounded-blocks")
    # The queries go out in rounds of a fixed size, so no process ever holds more of them, however many there are.
    rounds = max(1, -(-m * width * 8 // SENT_BYTES))
    found = [search(bounded.where(F.col("part") % rounds == r), buckets, "blocks") for r in range(rounds)]
    if rounds > 1:
        found = [materialize(matches, "matches") for matches in found]
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (reduce(DataFrame.unionByName, found)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def quantized(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """(vec_id, vector) with each component as floor(scale * x).

    Leaves out vectors that are NULL or hold a NULL, NaN or infinite component.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))
