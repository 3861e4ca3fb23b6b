"""Mixing sources to target weights, in equal blocks of words.

Sainte-Laguë apportionment hands out blocks one by one to the source with the
highest quotient target / (2 * blocks held + 1).  A source's blocks are dealt to its
shards by the same rule.  In a shard the documents lie in a seeded random order; the
mix takes the whole shard as often as its quota allows and, for the rest, a run of
blocks that begins at a seeded place.  Only the documents at the two ends of that
run are cut.
"""

from __future__ import annotations

import heapq
import random

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.llm.common import WORD_PATTERN, text_or_empty, word_count
from emberline.sources.tables import materialize

MAX_REPEATS = 3


def capped_targets(sizes: dict, weights: dict, repeats: int = MAX_REPEATS) -> dict:
    """Share the sum of ``sizes`` by weight; no target above ``repeats`` times its size, the excess reshared."""
    left, total, target = {k for k in sizes if weights[k] > 0}, float(sum(sizes.values())), dict.fromkeys(sizes, 0.0)
    while left:
        unit = total / sum(weights[k] for k in left)
        full = {k for k in left if unit * weights[k] > repeats * sizes[k]}
        for k in full or left:
            target[k] = float(repeats * sizes[k]) if full else unit * weights[k]
        if not full:
            break
        total -= sum(target[k] for k in full)
        left -= full
    return target


def sainte_lague(weights: np.ndarray, seats: int, most: np.ndarray) -> np.ndarray:
    """Seats per party by highest quotients weight / (2 * seats + 1), at most ``most`` each.

    Every quotient above some divisor gets a seat, so a search for the divisor places
    nearly all seats at once, and a heap of quotients places the last ones.  Ties go to
    the earlier party.  Fewer seats are given when all parties are full.
    """
    weights, most = np.asarray(weights, float), np.asarray(most, np.int64)
    seats = min(int(seats), int(most[weights > 0].sum()))

    def held(divisor: float) -> np.ndarray:
        return np.minimum(np.floor(weights / (2 * divisor) + 0.5).astype(np.int64), most)

    if seats <= 0:
        return np.zeros(len(weights), np.int64)
    low, high = weights[weights > 0].min() / (2.0 * seats + 2) / 2, weights.max() * 2
    for _ in range(200):
        middle = (low * high) ** 0.5
        if held(middle).sum() > seats:
            low = middle
        else:
            high = middle
    out = held(high)
    quotients = [(-w / (2 * n + 1), k) for k, (w, n, m) in enumerate(zip(weights, out, most)) if w > 0 and n < m]
    heapq.heapify(quotients)
    for _ in range(seats - int(out.sum())):
        _, k = heapq.heappop(quotients)
        out[k] += 1
        if out[k] < most[k]:
            heapq.heappush(quotients, (-weights[k] / (2 * out[k] + 1), k))
    return out


def mix(documents: DataFrame, weights=None, block_words: int = 16, shard_words: int = 250_000,
        max_shards: int = 50_000, seed: int = 7) -> DataFrame:
    """Plan a mix of ``documents`` (doc_id, source, text; other columns are ignored).

    ``weights`` maps the ordered list of sources to a weight each; by default they weigh
    1, 2, 3 in turn, in code point order with the NULL source last.  The mix is as large
    as the input.  A source's target is at most three times its size.

    Returns one row per input row: doc_id, size (words; NULL text: 0), source_size, target
    (of its source), taken (words the mix takes, repeats counted), copies (how often the
    whole document is taken) and parts, an array of word ranges (from, to) taken besides.
    Rows that share a doc_id are separate documents.  Reruns give the same plan.

    The Spark driver sees one row per source and shard.  There are at most
    ``max_shards`` shards beside one per source: shards grow with the corpus, and the
    list of sources is taken to be short enough for a person to weigh.
    """
    spark = documents.sparkSession
    sizes = materialize(documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        word_count(F.col("text").cast("string")).alias("size"), F.xxhash64("text").alias("digest")), "sizes")
    total = {r.source: r.n for r in sizes.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    sources = sorted(total, key=lambda s: (s is None, s or ""))
    weight = dict(zip(sources, weights(sources) if weights else [k % 3 + 1 for k in range(len(sources))]))
    target = capped_targets(total, weight)
    per_shard = max(shard_words, sum(total.values()) // max_shards)

    def per_source(rows, schema):
        """A small table by source, joined with NULL equal to NULL."""
        return F.broadcast(spark.createDataFrame(rows, schema))

    shards = per_source([(s, k, total[s], target[s], max(1, round(total[s] / per_shard))) for k, s in enumerate(sources)],
                        "name string, source_no int, source_size long, target double, shards int")
    known = F.coalesce("doc_id", "digest")  # rows without an id spread over the shards by their text
    dealt = sizes.join(shards, F.col("source").eqNullSafe(F.col("name"))).withColumn(
        "shard", F.pmod(F.xxhash64(known, F.lit(seed)), F.col("shards")).cast("int"))
    found = dealt.groupBy("source_no", "shard").agg(F.sum("size").alias("words")).orderBy("source_no", "shard").toPandas()

    blocks = sainte_lague(np.array([target[s] for s in sources]), round(sum(target.values()) / block_words),
                          np.array([-(-MAX_REPEATS * total[s] // block_words) for s in sources]))
    plan = []
    for k, group in found.groupby("source_no"):
        words = group["words"].to_numpy()
        quota = sainte_lague(words, blocks[k], -(-MAX_REPEATS * words // block_words))
        for shard, n, q in zip(group["shard"], words, quota):
            take = min(int(q) * block_words, MAX_REPEATS * int(n))
            start = random.Random(f"{seed}/{k}/{shard}").randrange(max(1, -(-int(n) // block_words))) * block_words
            plan.append((int(k), int(shard), int(n), take // max(1, int(n)), take % max(1, int(n)), start))
    quotas = F.broadcast(spark.createDataFrame(
        pd.DataFrame(plan, columns=["source_no", "shard", "words", "whole", "rest", "start"]),
        "source_no int, shard int, words long, whole int, rest long, start long")) if plan else None
    if quotas is None:
        return sizes.selectExpr("doc_id", "size", "0L source_size", "0D target", "0L taken", "0 copies",
                                "cast(array() as array<struct<from: bigint, to: bigint>>) parts", "digest")

    # Documents of a shard lie end to end, in seeded order; [begin, begin + size) is a document's place.
    ordered = Window.partitionBy("source_no", "shard").orderBy(
        F.xxhash64(known, F.lit(seed + 1)), "doc_id", "size", "digest").rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.withColumn("begin", F.sum("size").over(ordered) - F.col("size")).join(quotas, ["source_no", "shard"])

    def overlap(start, end):
        """The words of a document inside [start, end), counted from its first word."""
        return F.struct(F.greatest(start - F.col("begin"), F.lit(0)).cast("long").alias("from"),
                        F.least(end - F.col("begin"), F.col("size")).cast("long").alias("to"))

    end = F.col("start") + F.col("rest")
    runs = F.array(overlap(F.lit(0), end - F.col("words")), overlap(F.col("start"), F.least(end, F.col("words"))))
    return placed.withColumn("parts", F.filter(runs, lambda p: p["to"] > p["from"])).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("whole")
         + F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["to"] - p["from"])).alias("taken"),
        F.col("whole").alias("copies"), "parts", "digest")


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """The mixed corpus: ``documents`` with each row as often as the plan takes it, cut rows cut.

    Keeps the columns of ``documents``.  White space inside a part stays as it was; a
    ``n_chars`` column is set anew for parts.  A document without words comes once, as it
    costs the mix nothing.
    """
    takes = plan.groupBy(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest")).agg(
        F.max("size").alias("_size"), F.first(F.struct("copies", "parts")).alias("_take"))
    whole = F.when(F.col("_size") == 0, F.lit(1)).otherwise(F.col("_take.copies"))
    nothing = F.struct(F.lit(0).cast("long").alias("from"), F.col("_size").alias("to"))
    joined = documents.join(takes, F.col("doc_id").cast("long").eqNullSafe(F.col("_id"))
                            & (F.xxhash64(F.col("text")) == F.col("_digest")))
    pieces = joined.withColumn("_part", F.explode(F.concat(F.array_repeat(nothing, whole), F.col("_take.parts"))))
    cut = (F.col("_part.to") - F.col("_part.from")) < F.col("_size")
    words = F.regexp_extract_all(text_or_empty(), F.lit(f"{WORD_PATTERN}[\\x20\\x09-\\x0D]*"), F.lit(0))
    part = F.array_join(F.slice(words, F.col("_part.from").cast("int") + 1,
                                (F.col("_part.to") - F.col("_part.from")).cast("int")), "")
    columns = []
    for name, kind in documents.dtypes:
        if name == "text":
            columns.append(F.when(cut, part).otherwise(F.col("text")).alias("text"))
        elif name == "n_chars":
            columns.append(F.when(cut, F.length(part)).otherwise(F.col(name)).cast(kind).alias(name))
        else:
            columns.append(F.col(f"`{name}`"))
    return pieces.select(*columns)
