"""The trie of conversations against one built node by node."""

from __future__ import annotations

import hashlib
import random

import pytest

from emberline.llm import prefix_trie as PT


def plain_trie(conversations):
    members, ends = {}, {}
    for conv_id, turns in conversations:
        path = tuple((role or "", text or "") for role, text in turns or ())
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(conv_id)
        ends.setdefault(path, []).append(conv_id)
    below = {p: [q for q in members if q[:len(p)] == p] for p in members}
    children = {p: sum(len(q) == len(p) + 1 for q in below[p]) for p in members}
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), children[p],
                   sum(not children[q] for q in below[p]),
                   sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below[p] if q),
                   hashlib.sha256(",".join(map(str, sorted(ends.get(p, ())))).encode()).hexdigest()) for p, m in members.items())


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_trie(spark, shards):
    """Made-up chats with one very common beginning, equal chats, missing texts and chats without turns."""
    rng = random.Random(8)
    said = [("user", "hi"), ("user", "é?"), ("assistant", "yes"), ("assistant", None), (None, "yes"), ("user", "")]
    chats = [(k * 7 % 1000, [said[0]] * rng.choice([0, 2]) + rng.choices(said, k=rng.choice([0, 1, 2, 5]))) for k in range(300)]
    chats += [(k, chats[5][1]) for k in range(1000, 1150)] + [(-3, None), (1 << 61, [said[2]] * 400)]
    table = spark.createDataFrame([(c, t, 1) for c, t in chats] + [(None, [said[0]], 1)],
                                  "conv_id long, turns array<struct<role: string, text: string>>, depth int")
    nodes, ends = PT.prefix_trie(table.repartition(4), shards)
    got = nodes.join(PT.end_digests(ends), "node", "left").collect()
    none = hashlib.sha256(b"").hexdigest()
    assert sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children,
                   r.n_leaves, r.saved_bytes, r.ends_sha256 or none) for r in got) == plain_trie(chats)


def test_no_conversations(spark):
    nodes, ends = PT.prefix_trie(spark.createDataFrame([], "conv_id long, turns array<struct<role: string, text: string>>"))
    assert nodes.count() == 0 and PT.end_digests(ends).count() == 0
