"""Exact deduplication against a corpus that is already held.

The distinct text digests of the held corpus ("history") go into shards.  Each
shard has a minimal perfect hash: n digests take exactly n slots, and a slot
holds the full digest, the id of the row that stays, and the number of copies.
A new digest is hashed to its one possible slot and compared byte for byte with
what lies there.  Equal: the new rows repeat a held text.  Unequal: the text is
new, and its copies form a group of their own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.common import text_or_empty
from emberline.sources.tables import materialize

DIGEST_BYTES = 32
NO_ID = -(1 << 63)  # a missing doc_id inside a shard: whole numbers stay exact, and any id is larger
_MIX = np.uint64(0x9E3779B97F4A7C15)


class MinimalPerfectHash:
    """Maps n distinct 32-byte digests to 0..n-1, with about three bits a digest.

    Level by level, every digest not placed yet picks a position in a bit array
    twice as long as their number; digests alone at their position are placed
    there, the others go on.  A digest's slot is the number of set bits before
    its own.  A digest that is not a member gets some slot or -1.
    """

    def __init__(self, words: np.ndarray):
        """``words``: array (n, 4) of unsigned 64-bit integers, rows distinct."""
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        placed, rest = 0, words
        while len(rest):
            size = 2 * len(rest) + 1
            at = self._position(rest, len(self.levels), size)
            alone = np.bincount(at, minlength=size) == 1
            ranks = placed + np.cumsum(alone) - 1
            self.levels.append((alone, ranks))
            placed += int(alone.sum())
            rest = rest[~alone[at]]

    @staticmethod
    def _position(words: np.ndarray, level: int, size: int) -> np.ndarray:
        # Every level mixes all four words anew, so digests that met once part later.
        h = np.full(len(words), level + 1, dtype=np.uint64) * _MIX
        for k in range(4):
            h = (h ^ words[:, k]) * _MIX
            h ^= h >> np.uint64(32)
        return (h % np.uint64(size)).astype(np.int64)

    def slots(self, words: np.ndarray) -> np.ndarray:
        out = np.full(len(words), -1, dtype=np.int64)
        left = np.arange(len(words))
        for level, (alone, ranks) in enumerate(self.levels):
            if not len(left):
                break
            at = self._position(words[left], level, len(alone))
            hit = alone[at]
            out[left[hit]] = ranks[at[hit]]
            left = left[~hit]
        return out


def _as_words(digests) -> np.ndarray:
    return np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, DIGEST_BYTES // 8)


def merge_shard(groups: pd.DataFrame) -> pd.DataFrame:
    """Groups of one shard after the incoming digests are looked up among the held ones."""
    history, incoming = groups[groups["held"]], groups[~groups["held"]]
    held = _as_words(history["digest"])
    index = MinimalPerfectHash(held)
    order = index.slots(held)
    slot_digest = np.empty_like(held)
    slot_digest[order] = held
    winner, copies = np.empty(len(held), np.int64), np.empty(len(held), np.int64)
    winner[order], copies[order] = history["keep_id"], history["group_size"]

    asked = _as_words(incoming["digest"])
    slot = index.slots(asked)
    member = slot >= 0
    member[member] = (slot_digest[slot[member]] == asked[member]).all(axis=1)
    at = slot[member]  # incoming digests are distinct, so no slot comes twice
    winner[at] = np.maximum(winner[at], incoming["keep_id"].to_numpy()[member])
    copies[at] += incoming["group_size"].to_numpy()[member]
    found = pd.DataFrame({"digest": [d.tobytes() for d in slot_digest], "keep_id": winner, "group_size": copies})
    new = incoming.loc[~member, ["digest", "keep_id", "group_size"]]
    return pd.concat([part for part in (found, new) if len(part)])


def deduplicate(history: DataFrame, incoming: DataFrame, digests_per_shard: int = 2048) -> DataFrame:
    """Groups of equal texts over a held corpus and an incoming one.

    Both frames need ``doc_id`` (integer) and ``text``; other columns are ignored.
    Returns one row per input row: doc_id, keep_id (largest doc_id of the equal
    texts), group_size, kept and text_sha256.  A NULL text counts as empty, and all
    empty texts form one group.  Where a doc_id comes several times with the text
    that stays, each of its rows is returned as kept.  A NULL doc_id stays only where no copy
    has one.  Empty inputs give no rows.

    Copies are counted per digest before any shuffle, so a text that makes up a
    third of the corpus sends one row per task to its shard.
    """
    def digests(df: DataFrame, held: bool) -> DataFrame:
        return df.select(F.col("doc_id").cast("long").alias("doc_id"),
                         F.unhex(F.sha2(text_or_empty(), 256)).alias("digest"), F.lit(held).alias("held"))

    rows = materialize(digests(history, True).unionByName(digests(incoming, False)), "digests")
    shards = max(1, rows.count() // digests_per_shard)

    groups = rows.groupBy("digest", "held").agg(
        F.coalesce(F.max("doc_id"), F.lit(NO_ID)).alias("keep_id"), F.count("*").alias("group_size"))
    merged = groups.groupBy(F.pmod(F.xxhash64("digest"), F.lit(shards))).applyInPandas(
        merge_shard, "digest binary, keep_id long, group_size long").withColumn("keep_id", F.nullif("keep_id", F.lit(NO_ID)))
    return rows.join(merged, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def deduplicate_by_age(documents: DataFrame) -> DataFrame:
    """``deduplicate`` for one table: the lower half of the id range is the held corpus, the rest is new."""
    low, high = documents.agg(F.min("doc_id"), F.max("doc_id")).first()
    old = F.coalesce(F.col("doc_id") < ((low or 0) + (high or 0)) // 2, F.lit(False))
    return deduplicate(documents.where(old), documents.where(~old))
