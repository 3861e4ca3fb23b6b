"""Toxicity scores: the index against all cosines, the vote on planted words, and odd input."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from emberline.llm import toxicity as TX


def test_index_finds_the_nearest_and_skips_blocks():
    rng = np.random.default_rng(2)
    n, terms = 3000, 40
    dense = np.where(rng.random((n, terms)) < 0.06, rng.integers(1, 4, (n, terms)), 0).astype(float)
    dense[:300] = dense[300]  # many equal examples
    dense /= np.maximum(1e-12, np.sqrt((dense ** 2).sum(1)))[:, None]
    example, term = np.nonzero(dense)
    index, read = TX.BlockMaxIndex(example, term, dense[example, term], n, terms), 0
    for q in dense[290:400]:
        cosines = dense @ q
        want = [i for i in np.lexsort((np.arange(n), -np.round(cosines, 9)))[:10] if cosines[i] > 0]
        number, cosine, blocks = index.nearest(np.flatnonzero(q), q[q > 0], 10)
        assert number.tolist() == want and np.allclose(cosine, cosines[want])
        read += blocks
    assert read < 110 * index.blocks / 2


def test_terms_are_words_and_their_beginnings():
    texts = ["Éclair éclairs; eclairs_x", "", "abc abcd 12"]
    text, term, count, names = TX.document_terms(pa.array([t.encode() for t in texts], pa.large_binary()))
    got = {(t, names[k].as_py()): n for t, k, n in zip(text.tolist(), term.tolist(), count.tolist())}
    want = Counter()
    for k, t in enumerate(texts):
        for word in re.findall(r"[a-z\u0080-￿]+", "".join(c.lower() if c.isascii() else c for c in t)):
            want.update([(k, word)] + [(k, word[:n] + "*") for n in (4, 5, 6) if len(word) >= n])
    assert got == want


def test_curve_rises():
    x, y = TX.rising_curve(np.array([0, 0, 1, 2, 2, 3.0]), np.array([0, 1, 0, 1, 1, 1.0]))
    assert x.tolist() == [0, 1, 2, 3] and np.allclose(y, [1 / 3, 1 / 3, 1, 1])


def test_planted_insults_are_found(spark):
    """Made-up texts; one of two made-up insults, in any form, makes a text toxic."""
    rng = random.Random(4)
    words = ["river", "bank", "mill", "stone", "grain", "boat", "north", "quiet", "bridge", "seven"]
    rows = []
    for k in range(1500):
        text, toxic = rng.choices(words, k=rng.randint(1, 60)), int(rng.random() < 0.2)
        if toxic:
            text.insert(rng.randint(0, len(text)), rng.choice(["Snorfle", "grubbish"]) + rng.choice(["", "s", "ness"]))
        rows.append((k, " ".join(text), toxic))
    odd = [(2000, None, None), (2001, "", None), (2002, " \n", None), (None, "a snorfles!", None), (2003, "river " * 50_000, None),
           (2004, "quiet " * 3000 + "grubbishly", None), (2004, "mill", None)]
    labels = spark.createDataFrame([(k, t) for k, _, t in rows] + [(None, 1), (1, None), (9999, 1), (2, 7)], "doc_id long, toxic int")
    documents = spark.createDataFrame([(*r, 0.5) for r in rows + odd], "doc_id long, text string, toxic int, score double")
    found = TX.score(documents.repartition(3), labels, max_examples=700).collect()
    assert len(found) == len(rows) + len(odd)
    want = {k: t for k, _, t in rows}
    held = [r for r in found if r.held_out and r.doc_id in want]
    assert len(held) > 200 and all(r.predicted == want[r.doc_id] for r in held)
    assert all(r.doc_id != e.doc_id for r in found for e in r.evidence) and all(0 <= r.score <= 1 for r in found)
    others = sorted((r.doc_id or 0, r.predicted) for r in found if r.doc_id not in want)
    assert others == [(0, 1), (2000, 0), (2001, 0), (2002, 0), (2003, 0), (2004, 0), (2004, 1)]


def test_nothing_to_learn_from(spark, documents, nothing):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert {(r.score, r.predicted, len(r.evidence)) for r in TX.score(documents, labels).collect()} == {(0.0, 0, 0)}
    assert TX.score(nothing, labels).count() == 0
