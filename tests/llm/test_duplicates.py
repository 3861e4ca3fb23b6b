"""Exact copies, near copies and repeated passages against brute force."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from emberline.llm import exact_dedup, repeats, simhash


def by_id(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def texts_of(documents):
    return {r.doc_id: r.text or "" for r in documents.collect()}


@pytest.mark.parametrize("held", ["doc_id < 300", "doc_id < 0", "doc_id >= 0"])
@pytest.mark.parametrize("per_shard", [10, 2048])
def test_exact_copies(documents, held, per_shard):
    got = by_id(exact_dedup.deduplicate(documents.where(held), documents.where(f"not ({held})"), per_shard))
    groups: dict = {}
    for doc_id, text in texts_of(documents).items():
        groups.setdefault(hashlib.sha256(text.encode()).hexdigest(), []).append(doc_id)
    want = {d: (max(g), len(g), d == max(g), digest) for digest, g in groups.items() for d in g}
    assert got == want


def test_copies_without_an_id_give_way_to_those_with_one(spark):
    big = (1 << 62) + 1  # not a whole number as a double
    held = spark.createDataFrame([(big, "a"), (None, "b"), (None, "c")], "doc_id long, text string")
    new = spark.createDataFrame([(None, "a"), (7, "b"), (None, "c"), (None, "d")], "doc_id long, text string")
    got = {tuple(r) for r in exact_dedup.deduplicate(held, new).drop("text_sha256").collect()}
    assert got == {(big, big, 2, True), (None, big, 2, False), (None, 7, 2, False), (7, 7, 2, True),
                   (None, None, 2, True), (None, None, 1, True)}


def test_perfect_hash_is_minimal_and_foreign_digests_fail_the_byte_check():
    words = np.random.default_rng(1).integers(0, 1 << 64, (5000, 4), dtype=np.uint64)
    index = exact_dedup.MinimalPerfectHash(words[:4000])
    assert sorted(index.slots(words[:4000])) == list(range(4000))
    assert index.slots(words[4000:]).max() < 4000


def plain_fingerprint(text: str) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text).encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(documents):
    got = by_id(simhash.near_duplicates(documents))
    prints = {d: plain_fingerprint(t) for d, t in texts_of(documents).items()}
    component = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            best = min(component[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
            if best < component[a]:
                component[a], changed = best, True
    assert got == {d: (f"{prints[d]:016x}", component[d]) for d in prints}


def test_trees_find_every_near_fingerprint():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 64, 6, dtype=np.uint64)
    fp = np.unique(np.repeat(centres, 50) ^ (np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64)))
    forest = simhash.BKForest(np.zeros(len(fp), np.int64), fp)
    found = {(int(a), int(b)) for x, y in forest.near(np.arange(len(fp)), 2) for a, b in zip(x, y)}
    gaps = np.bitwise_count(fp[:, None] ^ fp[None, :])
    assert found == {(int(a), int(b)) for a, b in np.argwhere(gaps <= 2) if a != b}


@pytest.mark.parametrize("crowd", [1, 20_000])
def test_repeated_passages(documents, crowd):
    seen, want = set(), {}
    for doc_id, text in sorted(texts_of(documents).items()):
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - 99):
            window = data[start:start + 100]
            if window in seen:
                gone[start:start + 100] = True
            seen.add(window)
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        runs = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        want[doc_id] = (len(data), int(gone.sum()), runs, kept, hashlib.sha256(kept).hexdigest())
    got = by_id(repeats.remove_repeats(documents, crowd=crowd))
    assert {d: (*r[:3], bytes(r[3]), r[4]) for d, r in got.items()} == want


def test_a_text_longer_than_one_stretch_of_anchors():
    text = np.random.default_rng(2).integers(97, 123, (1 << 20) + 5000, dtype=np.uint8).tobytes()
    _, first, last = repeats.anchored_runs(text, 100)
    assert first[0] == 0 and last[-1] == len(text) - 100 and (first[1:] == last[:-1] + 1).all()


def test_empty_tables_give_no_rows(nothing):
    assert exact_dedup.deduplicate(nothing, nothing).isEmpty()
    assert simhash.near_duplicates(nothing).isEmpty()
    assert repeats.remove_repeats(nothing).isEmpty()


def test_rows_without_ids_do_not_stop_a_run(documents):
    odd = documents.withColumn("doc_id", F.when(F.col("doc_id") % 5 > 0, F.col("doc_id")))
    n = odd.count()
    assert exact_dedup.deduplicate_by_age(odd).count() == n
    assert simhash.near_duplicates(odd).count() == n
    assert repeats.remove_repeats(odd).count() == n


def test_repeats_among_rows_that_share_an_id_or_lack_one(spark):
    # Made-up texts of random letters; only ``passage`` repeats, at one place in each text.
    rng = np.random.default_rng(8)
    passage, *own = (bytes(rng.integers(97, 123, 150, dtype=np.uint8)).decode() for _ in range(8))
    texts = [(None, own[0] + passage), (None, own[1] + passage), (None, own[2] + own[3]), (5, own[4] + passage),
             (9, own[5] + passage), (9, own[6] + own[6])]
    got = repeats.remove_repeats(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    left = sorted(((r.doc_id or 0, bytes(r.kept).decode()) for r in got))
    assert [d for d, _ in left] == [0, 0, 0, 5, 9, 9]
    assert (5, own[4] + passage) in left and (0, own[2] + own[3]) in left and (9, own[6]) in left
    # A byte or two beside the passage may repeat by chance.
    assert all(any(d == doc and o.startswith(t) and len(t) > 145 for d, t in left) for doc, o in
               ((0, own[0]), (0, own[1]), (9, own[5])))
