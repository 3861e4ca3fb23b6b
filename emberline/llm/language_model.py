"""Scoring documents by cross-entropy difference.

Two word bigram models are matched: one vocabulary, which holds every word of both corpora,
one smoothing, and background counts scaled to the size of the target corpus.  They differ
only in the text they saw.  A document's score is the mean over its words of the target
model's loss less the background model's loss: the lower, the more the document reads like
the target.  A document that a model was counted from is scored as if it had been left out of
that model, so the score tells likeness, not membership.

The counts of words, contexts and bigrams form one table that grows with the corpora and is
never held in one place.  Texts are read in chunks.  A chunk asks for each of its n-grams once,
however often it holds it, so a word pair that stands in every document sends one entry per chunk.
N-grams go by 63-bit hashes, and hash ranges by themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.common import byte_rows
from emberline.sources.tables import materialize

CHUNK_BYTES = 8 << 20
RANGE_BYTES = 32 << 20  # text per hash range, once there are more than the least number of ranges
LEAST_RANGE_BITS = 10
BLOCK_WORDS = 1 << 18  # words that are scored at a time
_START = np.uint64(0x2545F4914F6CDD1D)  # stands before the first word of a text
_MIX = np.uint64(0x9E3779B97F4A7C15)
_TARGET, _BACKGROUND, _SCORED = 1, 2, 4


def squeeze(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed byte plane by byte plane: small ones take little room."""
    return zstandard.compress(np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def expand(data: bytes, dtype: type = np.int64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view(dtype).ravel()


class _Numbers(dict):
    """Numbers words in the order they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


class Chunk:
    """The n-grams of some texts: every word, every context (a word or a text's beginning) and every bigram."""

    def __init__(self, texts: list[bytes]):
        numbers = _Numbers()
        found = [np.fromiter(map(numbers.__getitem__, t.lower().split()), np.int64) for t in texts]
        self.sizes = np.array([len(f) for f in found], np.int64)
        self.word = np.concatenate([*found, np.empty(0, np.int64)])
        self.words = len(numbers)
        self.context = np.r_[self.words, self.word[:-1]] if len(self.word) else self.word
        self.context[(np.cumsum(self.sizes) - self.sizes)[self.sizes > 0]] = self.words
        pairs, self.pair = np.unique(self.context * (self.words + 1) + self.word, return_inverse=True)
        self.pair_context, self.pair_word = np.divmod(pairs, self.words + 1)

        digest = np.array([*map(xxhash.xxh3_64_intdigest, numbers), _START], np.uint64)
        one, even = np.uint64(1), ~np.uint64(1)
        # The last bit tells words from the rest.
        keys = np.concatenate([_mixed(digest[:-1]) | one, _mixed(digest + _MIX) & even,
                               _mixed(_mixed(digest)[self.pair_context] * _MIX + digest[self.pair_word]) & even])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def counts(self, chosen: np.ndarray) -> np.ndarray:
        """How often each key comes in the texts marked by ``chosen``, in the order of ``keys``."""
        weight = np.repeat(chosen, self.sizes).astype(float)
        return np.concatenate([
            np.bincount(self.word, weight, self.words), np.bincount(self.context, weight, self.words + 1),
            np.bincount(self.pair, weight, len(self.pair_word))]).astype(np.int64)[self.order]

    def own_counts(self) -> tuple[np.ndarray, ...]:
        """For each word of the texts: how often its text holds that word, its context and its bigram."""
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)

        def within(grams: np.ndarray, distinct: int) -> np.ndarray:
            place = pa.array(owner * distinct + grams).dictionary_encode().indices.to_numpy()
            return np.bincount(place).astype(np.int32)[place]

        word, pair = within(self.word, self.words), within(self.pair, len(self.pair_word))
        # A word is a context as often as it occurs, but for the end of its text.
        last = np.repeat(self.word[np.cumsum(self.sizes)[self.sizes > 0] - 1], self.sizes[self.sizes > 0])
        context = np.ones_like(word)
        context[1:] = np.where(self.context[1:] == self.words, 1, word[:-1] - (self.context[1:] == last[1:]))
        return word, context, pair

    def losses(self, counts: np.ndarray, total: float, vocabulary: int, scale: float, prior_weight: float,
               own: tuple[np.ndarray, ...], inside: np.ndarray) -> np.ndarray:
        """Mean -log P(word | context) of each text, by a model with these ``counts`` of ``keys``.

        Each context is smoothed towards the words' overall shares.  Words of neither corpus
        share one place in the vocabulary.  The texts marked by ``inside`` are part of the
        model: their ``own_counts`` are taken from it before it judges them.
        """
        n = np.empty(len(counts), np.int64)
        n[self.order] = counts
        seen = np.split(n, [self.words, 2 * self.words + 1])
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        rest = (total - self.sizes * inside) * scale + vocabulary + 1
        loss = np.empty(len(owner))
        for start in range(0, len(owner), BLOCK_WORDS):
            part = slice(start, start + BLOCK_WORDS)
            text = owner[part]
            words, contexts, pairs = ((count[gram[part]] - mine[part] * inside[text]) * scale for count, gram, mine in zip(
                seen, (self.word, self.context, self.pair), own))
            loss[part] = -np.log((pairs + prior_weight * (words + 1) / rest[text]) / (contexts + prior_weight))
        return np.bincount(owner, loss, len(self.sizes)) / np.maximum(self.sizes, 1)


def cross_entropy_difference(documents: DataFrame, target: DataFrame, background: DataFrame,
                             prior_weight: float = 50.0) -> DataFrame:
    """Score ``documents`` (doc_id, text) by models of ``target`` and ``background`` (text).

    Returns one row per document: doc_id, n_words, target_loss, background_loss (nats per word)
    and difference.  A NULL or text without words has no losses and the difference 0.  Other
    columns are ignored; an empty corpus gives a uniform model.  All corpora are read whole.
    """
    def part(df: DataFrame, scored: bool, near: bool, far: bool) -> DataFrame:
        doc_id = F.col("doc_id").cast("long") if scored else F.lit(None).cast("long")
        return df.select(doc_id.alias("doc_id"), F.col("text").cast("string").alias("text"), F.lit(scored).alias("scored"),
                         F.lit(near).alias("in_target"), F.lit(far).alias("in_background"))

    return score_marked(part(documents, True, False, False).unionByName(part(target, False, True, False))
                        .unionByName(part(background, False, False, True)), prior_weight)


def score_marked(texts: DataFrame, prior_weight: float = 50.0) -> DataFrame:
    """``cross_entropy_difference`` over one table, read once.

    ``texts`` has doc_id, text and three flags: ``scored`` (the row is returned), ``in_target`` and
    ``in_background`` (the text counts towards that model).  A scored text is left out of the models that
    hold it; further copies of it are texts of their own and stay in.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, marks, held, size = [], [], [], 0

        def out() -> pa.RecordBatch:
            lengths = np.array([len(t) for t in held], np.int64)
            return pa.record_batch([
                pa.array([ids], pa.list_(pa.int64())), pa.array([bytes(marks)], pa.binary()),
                pa.array([squeeze(lengths)], pa.binary()), pa.array([zstandard.compress(b"".join(held), 3)], pa.binary()),
                pa.array([size], pa.int64())], names=["ids", "marks", "lengths", "texts", "size"])

        for batch, bodies in byte_rows(batches):
            flags = sum(batch.column(k).cast(pa.int8()).to_numpy() * np.int8(m)
                        for k, m in ((2, _SCORED), (3, _TARGET), (4, _BACKGROUND)))
            for doc_id, mark, text in zip(batch.column(0).to_pylist(), flags.tolist(), bodies):
                ids.append(doc_id)
                marks.append(mark)
                held.append(text)
                size += len(text)
                if size >= CHUNK_BYTES:
                    yield out()
                    ids, marks, held, size = [], [], [], 0
        if held:
            yield out()

    chunks = materialize(texts.select("doc_id", "text", "scored", "in_target", "in_background").mapInArrow(
        gather, "ids array<long>, marks binary, lengths binary, texts binary, size long")
        .withColumn("chunk", F.monotonically_increasing_id()), "text-chunks")
    size = chunks.agg(F.sum("size")).first()[0] or 0
    bits = max(LEAST_RANGE_BITS, (size // RANGE_BYTES).bit_length())

    def opened(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, Chunk]]:
        """(row, marks, n-grams) of each chunk."""
        for row in range(batch.num_rows):
            marks, lengths, body = (batch.column(k)[row].as_py() for k in (1, 2, 3))
            ends, body = np.cumsum(expand(lengths)).tolist(), zstandard.decompress(body)
            yield row, np.frombuffer(marks, np.uint8), Chunk([body[a:b] for a, b in zip([0, *ends], ends)])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, marks, grams in opened(batch):
                near, far = (grams.counts(marks & m > 0) for m in (_TARGET, _BACKGROUND))
                cut = np.searchsorted(grams.keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
                filled = np.flatnonzero(np.diff(cut))
                spans = [slice(cut[k], cut[k + 1]) for k in filled]
                yield pa.record_batch([
                    pa.array(filled), pa.array([batch.column(5)[row].as_py()] * len(filled), pa.int64()),
                    pa.array([squeeze(np.diff(grams.keys[s], prepend=np.uint64(0))) for s in spans], pa.binary()),
                    pa.array([squeeze(near[s]) for s in spans], pa.binary()),
                    pa.array([squeeze(far[s]) for s in spans], pa.binary())], names=["range", "chunk", "grams", "near", "far"])

    def answer(asked: pa.Table) -> pa.Table:
        """The sums over all chunks, in the order in which each chunk asked; and what the range's words come to."""
        grams = [np.cumsum(expand(g, np.uint64), dtype=np.uint64) for g in asked["grams"].to_pylist()]
        keys, place = np.unique(np.concatenate(grams), return_inverse=True)
        near, far = (np.bincount(place, np.concatenate([expand(n) for n in asked[c].to_pylist()])).astype(np.int64)
                     for c in ("near", "far"))
        places = np.split(place, np.cumsum([len(g) for g in grams])[:-1])
        word = (keys & np.uint64(1) == 1) & (near + far > 0)
        n = len(grams)
        return pa.table({
            "range": pa.array([asked["range"][0].as_py()] * (n + 1), pa.int64()),
            "chunk": pa.array([*asked["chunk"].to_pylist(), None], pa.int64()),
            "near": pa.array([*(squeeze(near[p]) for p in places), None], pa.binary()),
            "far": pa.array([*(squeeze(far[p]) for p in places), None], pa.binary()),
            "words": pa.array([None] * n + [int(word.sum())], pa.int64()),
            "near_words": pa.array([None] * n + [int(near[word].sum())], pa.int64()),
            "far_words": pa.array([None] * n + [int(far[word].sum())], pa.int64())})

    answers = materialize(
        chunks.mapInArrow(ask, "range long, chunk long, grams binary, near binary, far binary")
        .groupBy("range").applyInArrow(answer, """range long, chunk long, near binary, far binary,
                                                  words long, near_words long, far_words long"""), "n-gram-counts")
    vocabulary, near_words, far_words = (n or 0 for n in answers.where("chunk is null").agg(
        F.sum("words"), F.sum("near_words"), F.sum("far_words")).first())
    scale = (near_words or 1) / (far_words or 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, marks, grams in opened(batch):
                parts = sorted(batch.column(6)[row].as_py() or (), key=lambda p: p["range"])
                near, far = (np.concatenate([*(expand(p[c]) for p in parts), np.empty(0, np.int64)]) for c in ("near", "far"))
                some, empty = marks & _SCORED > 0, grams.sizes == 0
                own = grams.own_counts()
                a = grams.losses(near, near_words, vocabulary, 1.0, prior_weight, own, marks & _TARGET > 0)
                b = grams.losses(far, far_words, vocabulary, scale, prior_weight, own, marks & _BACKGROUND > 0)
                ids = pa.array(batch.column(0)[row].as_py(), pa.int64())
                yield pa.record_batch([ids, pa.array(grams.sizes), pa.array(a, mask=empty), pa.array(b, mask=empty)],
                                      names=["doc_id", "n_words", "target_loss", "background_loss"]).filter(pa.array(some))

    counted = answers.where("chunk is not null").groupBy(F.col("chunk").alias("_chunk")).agg(
        F.collect_list(F.struct("range", "near", "far")).alias("counts"))
    scored = chunks.join(counted, F.col("chunk") == F.col("_chunk"), "left").select(
        "ids", "marks", "lengths", "texts", "size", "chunk", "counts").mapInArrow(
        score, "doc_id long, n_words long, target_loss double, background_loss double")
    return scored.withColumn("difference", F.coalesce(F.col("target_loss") - F.col("background_loss"), F.lit(0.0)))
