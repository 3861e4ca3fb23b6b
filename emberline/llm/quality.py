"""A text quality classifier with learned subword embeddings.

Words and their character n-grams are hashed to buckets, and every bucket has a
learned vector.  A word's vector is the mean over its buckets, a document's the mean
over its words, and a softmax layer on top gives the class.  Training is plain
stochastic gradient descent in numpy on a bounded sample of labelled documents;
scoring runs over all documents in Spark tasks.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.common import byte_rows

BUCKETS = 1 << 17
LENGTHS = (3, 4)
CACHED_WORDS = 400_000
REPEATED = b"\x00repeated"  # stands for a word pair that came before; no text holds it as a word
REPEAT_WINDOW = 256


def words_of(text: bytes) -> list[bytes]:
    """The words of a text, and ``REPEATED`` once for each word pair seen before in its window.

    Averages alone cannot tell a text from its words in a loop; this word can.
    """
    words = text.split()
    again = 0
    for start in range(0, len(words) - 1, REPEAT_WINDOW):
        part = words[start:start + REPEAT_WINDOW]
        again += len(part) - 1 - len(set(zip(part, part[1:])))
    return words + [REPEATED] * again


def word_buckets(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(number of the word, bucket) for every word itself and each of its byte n-grams.

    A space stands for a word's beginning and end in its n-grams.
    """
    text = np.frombuffer(b" " + b" ".join(words) + b" ", dtype=np.uint8)
    space = text == 32
    word = np.cumsum(space) - 1
    owners = [np.arange(len(words))]
    buckets = [np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % BUCKETS]
    for n in LENGTHS:
        count = max(0, len(text) - n + 1)
        code, inside = np.full(count, n, dtype=np.uint32), np.ones(count, dtype=bool)
        for k in range(n):
            code = (code ^ text[k:k + count]) * np.uint32(0x01000193)
            if 0 < k < n - 1:
                inside &= ~space[k:k + count]  # an n-gram lies in one word
        owners.append(word[1:1 + count][inside])
        buckets.append(((code ^ (code >> np.uint32(15))) % np.uint32(BUCKETS)).astype(np.int64)[inside])
    return np.concatenate(owners), np.concatenate(buckets)


@dataclass
class QualityModel:
    """What scoring needs of the network: each bucket's vector times the output layer, and the bias.

    With two classes, the softmax of label 1 is the logistic function of the difference
    between both outputs, and that difference is linear in the bucket vectors.
    """

    bucket: np.ndarray
    bias: float

    def score(self, texts: list[bytes], cache: dict[bytes, float]) -> np.ndarray:
        """Probability of label 1; a text without words gets the bias alone."""
        out = np.empty(len(texts))
        bucket = self.bucket
        for k, text in enumerate(texts):
            words = words_of(text)
            if new := list(set(words).difference(cache)):
                owner, buckets = word_buckets(new)
                mean = np.bincount(owner, bucket[buckets]) / np.bincount(owner)
                cache.update(zip(new, mean.tolist()))
            mean = math.fsum(map(cache.__getitem__, words)) / len(words) if words else 0.0
            out[k] = 1 / (1 + math.exp(-max(-60.0, min(60.0, mean + self.bias))))
            if len(cache) > CACHED_WORDS:
                cache.clear()
        return out


def train(texts: list[bytes], labels: np.ndarray, dimensions: int = 8, epochs: int = 6, rate: float = 2.0,
          batch: int = 32, min_steps: int = 1000, seed: int = 3) -> QualityModel:
    """Fit the embeddings and the softmax layer; documents and order are shuffled by ``seed``."""
    rng = np.random.default_rng(seed)
    documents = []
    for text in texts:
        words = Counter(words_of(text))
        if not words:
            documents.append((np.empty(0, np.int32), np.empty(0, np.float32)))
            continue
        owner, buckets = word_buckets(list(words))
        share = np.array(list(words.values())) / (words.total() * np.bincount(owner))
        ids, place = np.unique(buckets, return_inverse=True)
        documents.append((ids.astype(np.int32), np.bincount(place, share[owner]).astype(np.float32)))
    vectors = rng.uniform(-1, 1, (BUCKETS, dimensions)).astype(np.float32) / dimensions
    out, bias = np.zeros((dimensions, 2), np.float32), np.zeros(2, np.float32)
    steps_per_epoch = max(1, math.ceil(len(documents) / batch))
    epochs = max(epochs, math.ceil(min_steps / steps_per_epoch))  # a small sample is read more often
    steps = epochs * steps_per_epoch
    done = 0
    for _ in range(epochs):
        order = rng.permutation(len(documents))
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            step = rate * (1 - done / steps)
            done += 1
            hidden = np.stack([w @ vectors[i] for i, w in (documents[d] for d in chosen)])
            logits = hidden @ out + bias
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(chosen)), labels[chosen]] -= 1  # gradient of the loss by the outputs
            back = p @ out.T
            out -= step * hidden.T @ p / len(chosen)
            bias -= step * p.mean(axis=0)
            for d, g in zip(chosen, back):
                ids, w = documents[d]
                vectors[ids] -= step * w[:, None] * g  # per document, as in online training
    return QualityModel((vectors @ (out[:, 1] - out[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by a checksum of the id, that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(documents: DataFrame, labels: DataFrame, max_documents: int = 6000) -> QualityModel:
    """Train on at most ``max_documents`` labelled documents (0 or 1 in ``quality``) outside the held-out fifth.

    The sample is drawn by a hash of the id from the label table alone, so the texts of
    no other document are read into memory.  Without any labelled document every score is 0.5.
    """
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .select(F.col("doc_id").alias("_id"), F.col("quality").cast("int").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_label").limit(max_documents))
    rows = documents.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select(
        "_id", "_label", F.col("text").cast("string").cast("binary").alias("_text")).collect()
    rows.sort(key=lambda r: (r["_id"], r["_label"], r["_text"] or b""))
    if not rows:
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0)
    return train([bytes(r["_text"] or b"") for r in rows], np.array([r["_label"] for r in rows]))


def score(documents: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row; the text alone decides the score.

    NULL and empty texts get the score of a text without words.  Repeated rows are all returned.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict[bytes, float] = {}
        for part, texts in byte_rows(batches):
            yield pa.record_batch([part.column(0), pa.array(shared.value.score(texts, cache))], names=["doc_id", "score"])

    scored = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def accepted(documents: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``documents`` whose text scores at least ``threshold``, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    text = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict[bytes, float] = {}
        for part, texts in byte_rows(batches, text):
            yield part.filter(pa.array(shared.value.score(texts, cache) >= threshold))

    return documents.mapInArrow(run, documents.schema)
