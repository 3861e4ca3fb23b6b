"""Mining phrases whose words keep company more often than chance would have it.

Counting every run of words would count mostly runs that occur once.  A sample of the texts
proposes words and word pairs instead.  One full pass counts these and their border exactly: every
word, every pair of proposed words and every three words whose pairs are both proposed.  No other
phrase can be frequent unless something in the border is.  If it is, it joins the proposals,
and a further pass counts only what this brings within reach, until nothing new turns up.  The sample
decides how many passes are needed, never the result.

The proposals travel as a Bloom filter of fixed size.  A phrase that it lets through by
mistake is counted for nothing, which costs time but changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm import words as W
from emberline.sources.tables import materialize

SLOT_BITS = 21  # the filter has 2 ** 21 slots of 64 bits: 16 MB
KINDS = W.byte_kinds(b" \t", b".,;:!?\n\x0b\x0c\r")
_STEP = np.uint64(0xD6E8FEB86659FD93)
CHUNK_BYTES = 2 << 20  # a chunk's arrays take about forty times its text
OUT_ROWS = 50_000


def _bits(keys: np.ndarray) -> np.ndarray:
    """The three bits that each key sets in its slot."""
    one = np.uint64(1)
    return one << (keys & np.uint64(63)) | one << (keys >> np.uint64(6) & np.uint64(63)) | one << (
        keys >> np.uint64(12) & np.uint64(63))


def _proposed(slots: np.ndarray | None, keys: np.ndarray) -> np.ndarray:
    if slots is None:
        return np.zeros(len(keys), bool)
    bits = _bits(keys)
    return slots[(keys >> np.uint64(64 - SLOT_BITS)).astype(np.int64)] & bits == bits


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each value's number among the distinct ones, and these."""
    coded = pa.array(values).dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary.to_numpy()


def _word_keys(langs: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Keys from the hashes of languages and words: a phrase is proposed for one language at a time."""
    return W.mixed(words + langs * _STEP)


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return W.mixed(first * _STEP + second)


def filter_of(phrases: DataFrame) -> np.ndarray:
    """The Bloom filter of ``phrases`` (lang, phrase) of one or two words; at most one row per slot reaches the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = W.hashes(batch.column(0).cast(pa.large_binary()))
            parts = pc.split_pattern(batch.column(1).cast(pa.large_string()), " ")
            keys = _word_keys(lang, W.hashes(pc.list_element(parts, 0).cast(pa.large_binary())))
            two = pc.equal(pc.list_value_length(parts), 2).to_numpy(zero_copy_only=False)
            second = W.hashes(pc.list_element(parts.filter(pa.array(two)), 1).cast(pa.large_binary()))
            keys[two] = _pair_keys(keys[two], _word_keys(lang[two], second))
            yield pa.record_batch([pa.array((keys >> np.uint64(64 - SLOT_BITS)).astype(np.int64)),
                                   pa.array(_bits(keys).view(np.int64))], names=["slot", "bits"])

    rows = phrases.select("lang", "phrase").mapInArrow(run, "slot long, bits long").groupBy("slot").agg(
        F.expr("bit_or(bits)").alias("bits")).toArrow()
    slots = np.zeros(1 << SLOT_BITS, np.uint64)
    slots[rows["slot"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return slots


def chunk_counts(langs: pa.Array, texts: pa.Array, now: np.ndarray | None, before: np.ndarray | None,
                 longest: int) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases within reach of the proposals ``now`` that were not within reach of those ``before``.

    The first pass (``before`` is None) also counts every word, and all words of each language under
    an empty phrase.
    """
    found = W.split(texts, KINDS)
    if not len(found.word):
        return
    langs = langs.dictionary_encode()
    size = len(found.distinct)
    term, pairs = _numbered(langs.indices.to_numpy()[found.text].astype(np.int64) * size + found.word)
    lang, word = np.divmod(pairs, size)

    def rows(n: np.ndarray, *terms: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(n), OUT_ROWS):
            part = [t[start:start + OUT_ROWS] for t in terms]
            spelled = [found.distinct.take(pa.array(word[t])) for t in part]
            phrase = pc.binary_join_element_wise(*spelled, pa.scalar(b" ", pa.large_binary())) if len(part) > 1 else spelled[0]
            yield pa.record_batch([langs.dictionary.take(pa.array(lang[part[0]])).cast(pa.string()),
                                   phrase.cast(pa.binary()).cast(pa.string()),
                                   pa.array(n[start:start + OUT_ROWS].astype(np.int64))], names=["lang", "phrase", "n"])

    if before is None:
        n = np.bincount(term)
        yield from rows(n, np.arange(len(n)))
        total = np.bincount(lang, n, len(langs.dictionary)).astype(np.int64)
        yield pa.record_batch([langs.dictionary.cast(pa.string()), pa.array([""] * len(total)), pa.array(total)],
                              names=["lang", "phrase", "n"])
    if longest < 2:
        return

    key = _word_keys(W.hashes(langs.dictionary.cast(pa.large_binary()))[lang], W.hashes(found.distinct)[word])
    reach, reached = _proposed(now, key), _proposed(before, key)
    at = np.flatnonzero((found.run[1:] == found.run[:-1]) & reach[term[1:]] & reach[term[:-1]])
    pair, pairs = _numbered(term[at].astype(np.int64) * len(key) + term[at + 1])
    first, second = np.divmod(pairs, len(key))
    known = reached[first] & reached[second]
    new = np.flatnonzero(~known)
    yield from rows(np.bincount(pair, minlength=len(pairs))[new], first[new], second[new])
    if longest < 3:
        return

    pair_key = _pair_keys(key[first], key[second])
    reach, reached = _proposed(now, pair_key), _proposed(before, pair_key) & known
    here = np.flatnonzero(np.diff(at) == 1)
    left, right = pair[here], pair[here + 1]
    kept = reach[left] & reach[right] & ~(reached[left] & reached[right])
    triple, triples = _numbered(left[kept].astype(np.int64) * len(key) + second[right[kept]])
    left, third = np.divmod(triples, len(key))
    yield from rows(np.bincount(triple, minlength=len(triples)), first[left], second[left], third)


def _count(texts: DataFrame, now: Broadcast | None, before: Broadcast | None, longest: int, least: int) -> DataFrame:
    """Exact counts over ``texts`` (lang, text) of at least ``least``, and the number of words per language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bodies in W.chunks(batches, size=CHUNK_BYTES):
            yield from chunk_counts(rows.column(0).combine_chunks(), bodies, now and now.value, before and before.value, longest)

    words = F.when(F.col("phrase") == "", 0).otherwise(F.length("phrase") - F.length(F.replace("phrase", F.lit(" "))) + 1)
    # Chunks are counted already and most phrases are rare, so counting again before the exchange would only take memory.
    counts = texts.mapInArrow(run, "lang string, phrase string, n long").repartition("lang", "phrase")
    return materialize(counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == "")).withColumn("words", words), "phrase-counts")


def frequent_phrases(documents: DataFrame, min_count: int = 10, sample: float = 0.125) -> DataFrame:
    """Every phrase of one to three words that occurs ``min_count`` times or more in its language.

    Returns lang, words, phrase and n; a row with 0 words has the number of all words of its language.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                             F.col("text").cast("string").alias("text"))
    # Half of what a phrase at the limit would have in the sample, but more than a chance meeting.
    least, sampled = max(2, int(min_count * sample / 2)), texts.sample(sample, seed=1)
    send = documents.sparkSession.sparkContext.broadcast
    words = filter_of(_count(sampled, None, None, 1, least).where("words = 1"))
    now = words | filter_of(_count(sampled, send(words), send(np.zeros_like(words)), 2, least).where("words = 2"))
    # Workers keep the filter of one pass for the next.
    shared, before, counted = send(now), None, []
    while True:
        counted.append(_count(texts, shared, before, 3, min_count))
        grown = now | filter_of(counted[-1].where("words in (1, 2)"))
        if np.array_equal(grown, now):
            break
        before, now, shared = shared, grown, send(grown)
    found = counted[0]
    for more in counted[1:]:
        found = found.unionByName(more)
    return found.select("lang", "words", "phrase", "n")


def collocations(documents: DataFrame, min_count: int = 10, cover_percent: int = 50, per_lang: int = 2000,
                 sample: float = 0.125) -> DataFrame:
    """The ``per_lang`` strongest phrases of two and three words in each language of ``documents`` (lang, text).

    A phrase that occurs a times, cut into parts that occur l and r times, scores
    floor(10^6 a^2 / (l r)); its weakest cut counts.  A phrase is left out if a longer one
    holds it in at least ``cover_percent`` of a hundred of its occurrences.  Words are runs of anything but
    blanks, with A-Z in lower case, and no phrase crosses ``.,;:!?`` or a line end.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score.  A NULL
    language is ``und``; NULL and empty texts have no words; repeated rows count each time.
    """
    found = materialize(frequent_phrases(documents, min_count, sample), "frequent-phrases")
    part = F.split("phrase", " ")

    def joined(start: int, length) -> F.Column:
        return F.array_join(F.slice(part, F.lit(start), length), " ")

    cuts = F.transform(F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.struct(
        k.alias("k"), F.array_join(F.slice(part, F.lit(1), k), " ").alias("left"),
        F.array_join(F.slice(part, k + 1, F.col("words") - k), " ").alias("right")))
    cut = found.where("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"), F.inline(cuts))
    sides = [found.where("words > 0").select("lang", F.col("phrase").alias(side), F.col("n").alias(short))
             for side, short in (("left", "l"), ("right", "r"))]
    exact = {c: f"cast({c} as decimal(15, 0))" for c in "alr"}  # the product below has up to 38 digits
    score = F.expr(f"(cast(1000000 as decimal(7, 0)) * {exact['a']} * {exact['a']}) div ({exact['l']} * {exact['r']})")
    scored = cut.join(sides[0], ["lang", "left"]).join(sides[1], ["lang", "right"]).groupBy("lang", "words", "phrase", "a").agg(
        F.min(F.struct(score.cast("long").alias("score"), "k", "l", "r")).alias("cut"))

    longer = found.where("words = 3").select("lang", "n", F.explode(F.array(
        joined(1, F.lit(2)), joined(2, F.lit(2)))).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("inside"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("inside").isNull() | (100 * F.col("inside") < cover_percent * F.col("a")))
    ranked = kept.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.expr(
        "row_number() over (partition by lang order by score desc, a desc, phrase)")).where(F.col("rank") <= per_lang)
    totals = found.where("words = 0").select("lang", F.col("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
