"""Phrase mining against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from emberline.llm import phrases


def plain_collocations(rows, min_count, cover, limit):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        low = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", low):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(" ".join(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: n for p, n in found.items() if n >= min_count and " " in p}
        scored = []
        for phrase, a in frequent.items():
            if any(f" {phrase} " in f" {q} " and 100 * n >= cover * a for q, n in frequent.items() if len(q) > len(phrase)):
                continue
            words = phrase.split(" ")
            score, _, left, right = min((1000000 * a * a // (x * y), k, x, y) for k in range(1, len(words)) for x, y in [
                (found[" ".join(words[:k])], found[" ".join(words[k:])])])
            scored.append((-score, -a, phrase.encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:limit], 1)]
    return sorted(out)


@pytest.mark.parametrize("sample", [0.05, 0.5])
def test_collocations(spark, sample):
    """Made-up texts in three languages with phrases of very different frequency."""
    rng = random.Random(3)
    words = ["Red", "red", "river", "bank", "old", "mill", "é", "ß1", "--"]
    rows = []
    for k in range(400):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", "\r\n", "."]) for _ in range(rng.randint(0, 30)))
        rows.append((rng.choice(["en", "en", "de", None]), text + rng.choice(["", "new york city", " deep blue sea"])))
    rows += [("en", None), ("en", ""), ("fr", " .. "), ("en", "lone wolf " * 500), ("en", "Zebra crossing")] + [("en", "Zebra crossing")] * 8
    table = spark.createDataFrame([(i, *r, "x") for i, r in enumerate(rows)], "doc_id long, lang string, text string, phrase string")
    for limit in (5, 2000):
        got = phrases.collocations(table.repartition(3), min_count=10, per_lang=limit, sample=sample)
        assert sorted(tuple(r) for r in got.collect()) == plain_collocations(rows, 10, 50, limit)


def test_nothing_to_count(documents, nothing):
    assert phrases.collocations(nothing.selectExpr("source as lang", "text")).count() == 0
    assert phrases.collocations(documents.selectExpr("cast(null as string) lang", "cast(null as string) text")).count() == 0
