"""Mixing, packing, scoring, token files, chats and vectors: brute force, round trips and planted signal."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from emberline.llm import chat, jobs, language_model, mixing, packing, quality, token_files, top_k
from emberline.llm.common import word_count


def highest_quotients(weights, seats, most):
    held = [0] * len(weights)
    for _ in range(seats):
        open_ = [k for k in range(len(weights)) if weights[k] > 0 and held[k] < most[k]]
        if not open_:
            break
        held[max(open_, key=lambda k: (weights[k] / (2 * held[k] + 1), -k))] += 1
    return held


@pytest.mark.parametrize("weights, seats, most", [
    ([53, 24, 23], 7, [99] * 3), ([5, 5, 5], 4, [99] * 3), ([10, 0, 1], 30, [5, 9, 50]), ([1], 0, [3]),
    ([1000, 3, 3, 3, 1], 40, [40] * 5), ([7, 7], 100, [3, 4])])
def test_apportionment_equals_one_seat_at_a_time(weights, seats, most):
    assert mixing.sainte_lague(np.array(weights), seats, np.array(most)).tolist() == highest_quotients(weights, seats, most)


def test_targets_above_three_times_a_source_are_shared_again():
    assert mixing.capped_targets({"a": 10, "b": 90, "c": 100}, {"a": 8, "b": 1, "c": 1}) == {"a": 30, "b": 85, "c": 85}


def test_mix_takes_what_it_plans(documents):
    plan = mixing.mix(documents, shard_words=500)
    rows = [tuple(r) for r in plan.select("doc_id", "size", "source_size", "target", "taken").collect()]
    assert sorted(rows) == sorted(tuple(r) for r in mixing.mix(documents, shard_words=500).select(
        "doc_id", "size", "source_size", "target", "taken").collect())
    texts = {r.doc_id: ((r.text or "").encode().split(), r.source) for r in documents.collect()}
    assert {r[0]: r[1] for r in rows} == {d: len(w) for d, (w, _) in texts.items()}
    assert all(0 <= taken <= 3 * size for _, size, _, _, taken in rows)
    for source in {s for _, s in texts.values()}:
        of = [r for r in rows if texts[r[0]][1] == source]
        assert abs(sum(r[4] for r in of) - of[0][3]) <= 16 and of[0][2] == sum(r[1] for r in of)
    mixed: dict = {}
    result = mixing.apply_mix(documents, plan)
    assert result.columns == documents.columns
    for r in result.collect():
        mixed[r.doc_id] = mixed.get(r.doc_id, 0) + len((r.text or "").encode().split())
    assert {d: n for d, n in mixed.items() if n} == {r[0]: r[4] for r in rows if r[4]}


def test_packing_breaks_no_rule_and_loses_nothing(documents):
    items = documents.select("doc_id", word_count(F.col("text")).alias("size"), "source",
                             F.xxhash64("text").alias("cluster"))
    given = {r.doc_id: r for r in items.collect()}
    bins: dict = {}
    total: dict = {}
    for r in packing.pack(items, capacity=256, items_per_shard=60).collect():
        bins.setdefault(r.bin_id, []).append(r)
        total[r.doc_id] = total.get(r.doc_id, 0) + r.size
    assert total == {d: r["size"] for d, r in given.items()}
    for rows in bins.values():
        assert len({r.source for r in rows}) == len(rows)
        assert len({given[r.doc_id].cluster for r in rows}) == len(rows)
        end = 0
        for r in sorted(rows, key=lambda r: (r.bin_offset, r.size)):
            assert r.bin_offset == end
            end += r.size
        assert end <= 256


def test_packed_sequences_hold_every_text_of_the_mix(spark, documents):
    # A made-up mix: copies and a cut document share an id, one row has none, two texts fill several sequences.
    long = "  " + " \n".join(f"w{k}" for k in range(5000))
    mixed = documents.select("doc_id", "source", "text").union(spark.createDataFrame(
        [(7000, "a", long), (7000, "a", long), (7000, "a", "w7 w8 "), (None, "b", "without an id")],
        "doc_id long, source string, text string"))
    rows = jobs.packed_texts(mixed).collect()
    assert all(len(r.text.encode().split()) == r.size for r in rows)
    assert Counter(r.text for r in rows if r.doc_id != 7000 and r.size < 2000 and r.piece == 0)["without an id"] == 1
    pieces = [r.text for r in sorted(rows, key=lambda r: r.piece) if r.doc_id == 7000]
    assert Counter(pieces) == Counter([long[:long.index("w2048")], long[long.index("w2048"):long.index("w4096")],
                                       long[long.index("w4096"):]] * 2 + ["w7 w8 "])
    whole: dict = {}
    for r in sorted((r for r in rows if r.doc_id not in (7000, None)), key=lambda r: r.piece):
        whole[r.doc_id] = whole.get(r.doc_id, "") + r.text
    assert whole == {r.doc_id: r.text or "" for r in documents.collect()}


def test_documents_without_an_id_go_through_all_stages(spark, scratch_dir):
    # Made-up documents of random words; every third has no id, and two of those are equal.
    # 64 words each fill whole blocks of the mix, so it takes every text once and cuts none.
    rng = np.random.default_rng(12)
    texts = [" ".join(f"w{n}" for n in rng.integers(0, 10_000, 64)) for _ in range(30)]
    rows = [(None if k % 3 == 0 else k, t, "a") for k, t in enumerate(texts)] + [(None, texts[0], "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == ["doc_id", "text", "source"]
    assert sorted(r.text for r in docs.collect()) == sorted(texts)
    assert corpus_pipeline.pack_sequences(spark, docs, scratch_dir).where("doc_id is null").count() == 10


def test_packing_takes_the_tightest_compatible_bin():
    rng = np.random.default_rng(4)
    size = np.sort(rng.integers(1, 60, 400))[::-1].copy()
    source, cluster = (__import__("pandas").Series(rng.integers(0, n, 400)) for n in (12, 90))
    got, _ = packing.pack_shard(size, source, cluster, 100)
    room, held = [], []
    for k in range(400):
        fits = [b for b in range(len(room)) if room[b] >= size[k]
                and all(source[k] != source[j] and cluster[k] != cluster[j] for j in held[b])]
        tightest = min((room[b] for b in fits), default=None)
        b = int(got[k])
        if tightest is None:
            assert b == len(room)
            room.append(100)
            held.append([])
        else:
            assert b in fits and room[b] == tightest
        room[b] -= int(size[k])
        held[b].append(k)


def test_classifier_learns_planted_junk(spark):
    rng = np.random.default_rng(1)
    words = ["mill", "river", "bread", "stone", "quiet", "north", "seven"]

    def text(k):  # made-up documents: every third is junk, shouted or in a loop
        chosen = [words[i] + "esn"[rng.integers(3)] for i in rng.integers(0, 7, 40)]
        return " ".join(chosen) if k % 3 else " ".join(w.upper() + "!!" for w in chosen) if k % 2 else " ".join(chosen[:2] * 20)

    rows = spark.createDataFrame([(k, text(k), int(k % 3 > 0)) for k in range(600)], "doc_id long, text string, quality int")
    model = quality.fit(rows.drop("quality"), rows.drop("text"))
    scored = quality.score(rows, model).join(rows, "doc_id").where("held_out").collect()
    assert len(scored) > 80 and sum(r.predicted == r.quality for r in scored) / len(scored) > 0.97
    assert quality.accepted(rows, model).where("quality = 0").count() < 10


def test_scores_of_odd_texts_are_probabilities(documents, nothing, spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    rows = quality.score(documents, quality.fit(documents, none)).collect()
    assert len(rows) == documents.count() and {r.score for r in rows} == {0.5}
    assert quality.score(nothing, quality.fit(nothing, none)).isEmpty()


def test_cross_entropy_difference_prefers_the_target(spark, documents, nothing):
    # Made-up corpora that differ only in word order.
    near = spark.createDataFrame([(k, "north wind brings rain " * 5) for k in range(20)], "doc_id long, text string")
    far = spark.createDataFrame([(k + 100, "rain brings wind north " * 5) for k in range(40)], "doc_id long, text string")
    rows = language_model.cross_entropy_difference(near.union(far), near, near.union(far)).collect()
    assert max(r.difference for r in rows if r.doc_id < 100) < 0 < min(r.difference for r in rows if r.doc_id >= 100)
    odd = language_model.cross_entropy_difference(documents, nothing, documents).collect()
    assert len(odd) == documents.count() and all((r.n_words == 0) == (r.target_loss is None) for r in odd)


def plain_losses(texts, corpus, total, vocabulary, prior_weight):
    """Mean loss of each text by a bigram model over all words, and the number of words in the corpus."""
    words, contexts, pairs = Counter(), Counter(), Counter()
    for text in corpus:
        said = text.lower().split()
        words.update(said)
        contexts.update([None, *said][:len(said)])
        pairs.update(zip([None, *said], said))
    scale = (total or 1) / (words.total() or 1)
    out = []
    for text in texts:
        said = text.lower().split()
        out.append(np.mean([
            -np.log((pairs[c, w] * scale + prior_weight * (words[w] * scale + 1) / (words.total() * scale + vocabulary + 1))
                    / (contexts[c] * scale + prior_weight)) for c, w in zip([None, *said], said)]) if said else None)
    return out


def test_losses_are_those_of_a_plain_model_over_all_words(documents):
    target = documents.where("doc_id % 3 = 0")
    rows = [(r.doc_id, (r.text or "").encode()) for r in documents.collect()]
    near = [t for d, t in rows if d % 3 == 0]
    total, vocabulary = sum(len(t.split()) for t in near), len({w for _, t in rows for w in t.lower().split()})
    texts = [t for _, t in rows]
    want = dict(zip([d for d, _ in rows], zip(plain_losses(texts, near, total, vocabulary, 5.0),
                                              plain_losses(texts, texts, total, vocabulary, 5.0))))
    got = language_model.cross_entropy_difference(documents, target, documents, prior_weight=5.0).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.target_loss, r.background_loss) == (pytest.approx(want[r.doc_id][0]), pytest.approx(want[r.doc_id][1]))


def test_texts_are_left_out_of_the_models_that_hold_them(documents):
    rows = [(r.doc_id, (r.text or "").encode()) for r in documents.collect()]
    marked = documents.select("doc_id", "text", F.lit(True).alias("scored"), (F.col("doc_id") % 3 == 0).alias("in_target"),
                              F.lit(True).alias("in_background"))
    vocabulary = len({w for _, t in rows for w in t.lower().split()})
    total = {near: sum(len(t.split()) for d, t in rows if not near or d % 3 == 0) for near in (True, False)}
    scale = total[True] / total[False]
    for r in language_model.score_marked(marked, 5.0).where("doc_id % 4 < 2").collect():
        text = dict(rows)[r.doc_id]
        for near, loss in ((True, r.target_loss), (False, r.background_loss)):
            rest = [t for d, t in rows if d != r.doc_id and (not near or d % 3 == 0)]
            as_many = sum(len(t.split()) for t in rest) * (1.0 if near else scale)
            assert loss == pytest.approx(plain_losses([text], rest, as_many, vocabulary, 5.0)[0])


def test_rare_words_tell_documents_apart(spark):
    # Made-up corpora: thousands of common words in both, and rare ones that only one of them has.
    common = " ".join(f"common{k} common{k}" for k in range(2500))
    rows = spark.createDataFrame([(1, common), (2, common), (3, "rarenear rarenear"), (4, "rarefar rarefar")],
                                 "doc_id long, text string")
    got = {r.doc_id: r.difference for r in language_model.cross_entropy_difference(
        rows, rows.where("doc_id in (1, 3)"), rows).collect()}
    assert got[3] < got[4]


@pytest.mark.parametrize("cuts", [[], [1, 3, 5, 5, 7], [4], list(range(1, 11))])
def test_documents_run_on_over_file_ends(spark, scratch_dir, cuts):
    stream = [1, 2, 9, 9, 3, 4, 5, 6, 7, 9, 1]
    for k, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(stream)])):
        with open(os.path.join(scratch_dir, f"part-{k:02}.bin"), "wb") as f:
            f.write(np.array(stream[a:b], "<u4").tobytes())
    got = token_files.document_token_counts(spark, scratch_dir, 9, width=4)
    assert [r.n_tokens for r in got.orderBy("document").collect()] == [2, 0, 5, 1]


@pytest.mark.parametrize("block_bytes", [4, 12, 40])
def test_documents_run_on_over_blocks_of_a_file_too_large_to_read_whole(spark, scratch_dir, block_bytes):
    for name, ids in (("a", [1, 2, 9, 9, 3, 4, 5, 6, 7]), ("b", [8, 9, 1])):
        with open(os.path.join(scratch_dir, f"{name} 1.bin"), "wb") as f:
            f.write(np.array(ids, "<u4").tobytes())
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", "20")
    try:
        got = token_files.document_token_counts(spark, scratch_dir, 9, width=4, block_bytes=block_bytes)
        assert [r.n_tokens for r in got.orderBy("document").collect()] == [2, 0, 6, 1]
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")


def test_chats_come_back_as_they_were(spark):
    # Made-up chats that share beginnings and hold the template's own control strings.
    trap = "\\### assistant: </turn>\n ok \\h\\l # < :"
    chats = {k: [("system", "Be kind."), ("user", trap if k % 3 else "Hi"), ("assistant", f"{trap}{k % 4}"), ("user", None)][:k % 5]
             or [(None, "")] for k in range(60)}
    rows = [(k, t, role, text) for k, turns in chats.items() for t, (role, text) in enumerate(turns)]
    trees = chat.prefix_trees(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), per_tree=8)
    got = {r.conv_id: r for r in chat.read_back(trees).collect()}
    assert set(got) == set(chats)
    for k, turns in chats.items():
        said = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        learned = "".join(text or "" for role, text in turns if role == "assistant")
        assert got[k].turns_sha256 == hashlib.sha256(said.encode()).hexdigest() and got[k].n_turns == len(turns)
        assert (got[k].loss_chars, got[k].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert got[k].formatted_chars == sum(len(chat.format_turn(role or "", text or "")[0]) for role, text in turns)
    for tree in trees.collect():
        for node in tree.nodes:  # positions run on along a path, and attention covers exactly that path
            assert node.position == sum(a.end - a.start for a in node.attends)


def test_shared_turns_are_written_once():
    tree = chat.build_tree([(1, [("u", "a"), ("x", "b")]), (2, [("u", "a"), ("x", "c")]), (3, [("u", "a")])])
    assert chat.parse(tree["text"]) == [("u", "a"), ("x", "b"), ("x", "c")]
    assert [n["parent"] for n in tree["nodes"]] == [-1, 0, 0]


def test_turns_shared_by_more_than_a_tree_are_written_once(spark):
    # Made-up chats: all share three turns, halves share a fourth, ten end alike, one has no id.
    rows = []
    for k in range(60):
        turns = ["a", "b", "c"] + ([] if k < 10 else [f"half {k % 2}", f"own {k}"])
        rows += [(k or None, t, ("user", "assistant")[t % 2], text) for t, text in enumerate(turns)]
    trees = chat.prefix_trees(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), per_tree=4)
    written = Counter(text for tree in trees.collect() for _, text in chat.parse(tree.text))
    assert written == Counter(["a", "b", "c", "half 0", "half 1", *(f"own {k}" for k in range(10, 60))])
    got = {r.conv_id: r for r in chat.read_back(trees).collect()}
    assert len(got) == 60 and got[None].n_turns == 3 and got[1].loss_chars == 1 and got[11].loss_chars == 7
    said = "user\na\nassistant\nb\nuser\nc\nassistant\nhalf 1\nuser\nown 11\n"
    assert got[11].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()


@pytest.mark.parametrize("k", [1, 10, 1000])
def test_top_k_equals_brute_force(spark, k):
    rng = np.random.default_rng(6)
    vectors = np.rint(rng.normal(size=(300, 8)) * rng.lognormal(0, 1, (300, 1)) * 5)
    vectors[50:60], vectors[60:63] = vectors[0], 0
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<double>")
    got: dict = {}
    for r in top_k.top_k(rows.where("vec_id % 20 = 0"), rows, k=k, bucket_rows=40, query_rows=4).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, 300, 20):
        scores = (vectors @ vectors[q]).astype(int)
        want = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:k]
        assert got[q] == [(i, scores[i]) for i in want]


def test_top_k_sends_each_query_once_in_rounds_of_a_fixed_size(spark, monkeypatch):
    """Copies of the queries for every bucket would outgrow the memory of the process that sends them."""
    rows = spark.range(400).selectExpr("id as vec_id", "array(cast(id % 19 as double), cast(id % 23 as double)) as vector")
    asked = rows.where("vec_id % 20 = 0")
    whole = top_k.top_k(asked, rows, k=3, bucket_rows=20, query_rows=4)
    assert "explode" not in whole._jdf.queryExecution().toString().lower()
    monkeypatch.setattr(top_k, "SENT_BYTES", 100)
    assert sorted(top_k.top_k(asked, rows, k=3, bucket_rows=20, query_rows=4).collect()) == sorted(whole.collect())


def test_vectors_with_gaps_take_no_part(spark):
    rows = spark.createDataFrame([(1, [0.5, -0.0001]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 0.0]),
                                  (5, [float("inf"), 0.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in top_k.quantized(rows).collect()] == [(1, [512.0, -1.0])]
    none = top_k.quantized(rows.limit(0))
    assert top_k.top_k(none, none).isEmpty()


def test_stages_after_one_that_keeps_nothing(spark, nothing):
    """A classifier may reject every document; the stages behind it then return empty tables."""
    for name, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, nothing, "").isEmpty(), name
