"""Tables that hold the odd cases every operator must take: NULLs, empty and long texts, ties, extra columns."""

from __future__ import annotations

import random

import pytest

WORDS = "the river runs past seven quiet mills and turns north before old stone bridges carry grain".split()


def made_up_text(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed", ",", "."]) for _ in range(words))


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents with copies, near copies, shared passages, NULLs and a column named like a result."""
    rng = random.Random(5)
    passage = made_up_text(rng, 40)
    texts = [made_up_text(rng, rng.choice([1, 2, 5, 60, 150])) for _ in range(120)]
    texts += [texts[3]] * 30 + [texts[3].upper()] + [None, "", "", "   \n", "ä", "\u0000", "x" * 3000]
    texts += [f"{made_up_text(rng, 20)} {passage} {made_up_text(rng, 20)}" for _ in range(25)]
    texts += [texts[-1] + " tail", made_up_text(rng, 6000), passage + passage]
    rows = [(k * 3 % 1009, t, ["a", "a", "a", "b", "ç", None][k % 6], k) for k, t in enumerate(texts)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept int").repartition(3).cache()


@pytest.fixture(scope="session")
def nothing(documents):
    return documents.limit(0)
