"""Toxicity by comparison: a document is as toxic as the labelled examples most like it.

Documents are TF-IDF vectors over the terms that tell toxic examples from others best.  A
term is a word, or the letters that a word begins with, which stand for all its forms.  The nearest
examples are found exactly, by cosine, in an inverted index cut into blocks.  Every term knows
its largest weight in each block, so whole blocks that cannot hold a nearer example
are never looked at.  The neighbours vote, near ones with more weight, and a curve fitted on the
examples turns votes into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm import words as W
from emberline.llm.quality import held_out
from emberline.sources.tables import materialize

KINDS = W.byte_kinds(bytes(range(65)) + b"[\\]^_`{|}~\x7f")  # words hold letters and anything beyond ASCII
BEGINNINGS = (4, 5, 6)
BLOCK = 64
_CLOSE = 1e-9  # a bound and a cosine may differ by so much when they are equal


def document_terms(texts: pa.Array, vocabulary: pa.Array | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """(text, term, count) of every term in each text, and the terms; of ``vocabulary`` alone, if given."""
    found = W.split(texts, KINDS)
    words = found.distinct.cast(pa.large_binary()).cast(pa.large_string())
    size = pc.utf8_length(words)
    forms = [words] + [pc.if_else(pc.greater_equal(size, n), pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, n), pa.scalar("*", pa.large_string()), pa.scalar("", pa.large_string())),
        pa.scalar(None, pa.large_string())) for n in BEGINNINGS]
    if vocabulary is None:
        coded = pa.chunked_array(forms).combine_chunks().dictionary_encode()
        vocabulary, codes = coded.dictionary, coded.indices
    else:
        codes = pc.index_in(pa.chunked_array(forms).combine_chunks(), vocabulary)
    codes = codes.fill_null(-1).to_numpy().astype(np.int64).reshape(len(forms), len(words))
    pairs = []
    for form in codes:
        term = form[found.word] if len(words) else np.empty(0, np.int64)
        pairs.append((found.text * max(1, len(vocabulary)) + term)[term >= 0])
    pairs, count = np.unique(np.concatenate(pairs), return_counts=True)
    text, term = np.divmod(pairs, max(1, len(vocabulary)))
    return text, term, count, vocabulary


def telling_terms(examples: DataFrame, terms: int, least: int = 3, chi_squared: float = 20.0) -> list[str]:
    """The ``terms`` of ``examples`` (text, toxic) whose presence depends most on the label, by chi-squared.

    Terms that chance could tie to the label as well (below ``chi_squared``) would only blur cosines.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in W.chunks(batches, 0):
            toxic = rows.column(0).to_numpy()
            text, term, _, found = document_terms(texts)
            n = np.bincount(term, minlength=len(found))
            t = np.bincount(term, toxic[text], len(found))
            yield pa.record_batch([found.cast(pa.string()), pa.array(n.astype(np.int64)), pa.array(t.astype(np.int64))],
                                  names=["term", "n", "t"])

    size = examples.agg(F.count("*").alias("size"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    counts = examples.select(F.col("text").cast("string"), "toxic").mapInArrow(run, "term string, n long, t long").groupBy(
        "term").agg(F.sum("n").cast("double").alias("n"), F.sum("t").cast("double").alias("t")).where(F.col("n") >= least)
    all_, toxic = float(size["size"]), float(size["toxic"])
    lead = F.col("t") * all_ - F.col("n") * toxic
    score = F.try_divide(all_ * lead * lead, F.col("n") * (all_ - F.col("n")) * toxic * (all_ - toxic))
    return [r["term"] for r in counts.where(score >= chi_squared).orderBy(score.desc(), "term").limit(terms).collect()]


class BlockMaxIndex:
    """Exact search by cosine among unit vectors, given as (example, term, weight) entries."""

    def __init__(self, example: np.ndarray, term: np.ndarray, weight: np.ndarray, examples: int, terms: int):
        # Examples with the same leading term share blocks, which keeps the blocks' bounds low.
        leading = np.full(examples, terms)
        strong = np.lexsort((term, weight))
        leading[example[strong]] = term[strong]
        self.order = np.lexsort((np.arange(examples), leading))
        place = np.empty(examples, np.int64)
        place[self.order] = np.arange(examples)
        at = np.lexsort((place[example], term))
        self.place, self.weight = place[example][at], weight[at]
        self.examples, self.blocks = examples, -(-examples // BLOCK)
        # One entry per term and block: its largest weight, and where its postings lie.
        key, self.start = np.unique(term[at] * max(1, self.blocks) + self.place // BLOCK, return_index=True)
        self.end = np.append(self.start[1:], len(at))
        self.most = np.maximum.reduceat(self.weight, self.start) if len(at) else self.weight
        term, self.block = np.divmod(key, max(1, self.blocks))
        self.first = np.searchsorted(term, np.arange(terms + 1))

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, int]:
        """The ``k`` nearest examples with a cosine above 0, their cosines, and how many blocks were read.

        Ties go to the example that was given first.
        """
        spans = [slice(self.first[t], self.first[t + 1]) for t in terms]
        bound = np.zeros(self.blocks)
        for span, w in zip(spans, weights):
            bound[self.block[span]] += w * self.most[span]
        number, cosine, read, kth = np.empty(0, np.int64), np.empty(0), 0, 0.0
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 0 or bound[block] < kth - _CLOSE:
                break
            read += 1
            found = np.zeros(BLOCK)
            for span, w in zip(spans, weights):
                entry = span.start + np.searchsorted(self.block[span], block)
                if entry < span.stop and self.block[entry] == block:
                    postings = slice(self.start[entry], self.end[entry])
                    found[self.place[postings] - block * BLOCK] += w * self.weight[postings]
            some = np.flatnonzero(found)
            number = np.concatenate([number, self.order[some + block * BLOCK]])
            cosine = np.concatenate([cosine, found[some]])
            if len(number) >= k:
                best = np.lexsort((number, -np.round(cosine, 9)))[:k]
                number, cosine = number[best], cosine[best]
                kth = cosine[-1]
        best = np.lexsort((number, -np.round(cosine, 9)))
        return number[best], cosine[best], read


def rising_curve(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Corners of the rising curve closest to the points: neighbours that fall are pooled, the rest is joined by lines."""
    steps: list[tuple[float, float, float, int]] = []  # first and last x, sum and number of y
    for value in np.unique(x):
        here = y[x == value]
        step = (value, value, here.sum(), len(here))
        while steps and steps[-1][2] * step[3] >= step[2] * steps[-1][3]:
            first, _, total, n = steps.pop()
            step = (first, step[1], total + step[2], n + step[3])
        steps.append(step)
    return np.array([end for s in steps for end in s[:2]]), np.repeat([s[2] / s[3] for s in steps], 2)


class ToxicityModel:
    """Labelled examples with their index, the weights of all terms, and the curve from votes to scores."""

    def __init__(self, ids: np.ndarray, toxic: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]], idf: np.ndarray,
                 neighbours: int, doubt: float = 0.25):
        self.ids, self.toxic, self.idf, self.neighbours, self.doubt = ids, toxic, idf, neighbours, doubt
        weighted = [(t, self.weights(t, n)) for t, n in vectors]
        owner = np.repeat(np.arange(len(ids)), [len(t) for t, _ in vectors])
        none = np.empty(0)
        self.index = BlockMaxIndex(owner, np.concatenate([t for t, _ in weighted] + [none.astype(np.int64)]),
                                   np.concatenate([w for _, w in weighted] + [none]), len(ids), len(idf))
        self.levels, self.shares = np.zeros(1), np.array([0.0])
        if len(ids):
            votes = np.array([self.vote(i, t, n)[0] for i, (t, n) in zip(ids, vectors)])
            self.levels, self.shares = rising_curve(votes, toxic.astype(float))

    def weights(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        w = (1 + np.log(counts)) * self.idf[terms]
        return w / np.sqrt(w @ w) if len(w) else w

    def vote(self, doc_id: int | None, terms: np.ndarray, counts: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """The share of toxic votes, by squared cosine, with the voters and their cosines.

        A document never votes on itself.  ``doubt`` is a vote against, so that far neighbours convince nobody.
        """
        if not len(terms):
            return 0.0, np.empty(0, np.int64), np.empty(0)
        own = 0 if doc_id is None else int(np.searchsorted(self.ids, doc_id, "right") - np.searchsorted(self.ids, doc_id))
        number, cosine, _ = self.index.nearest(terms, self.weights(terms, counts), self.neighbours + own)
        if own:
            other = self.ids[number] != doc_id
            number, cosine = number[other], cosine[other]
        number, cosine = number[:self.neighbours], cosine[:self.neighbours]
        return float(cosine ** 2 @ self.toxic[number] / ((cosine ** 2).sum() + self.doubt)), number, cosine

    def score(self, vote: float) -> float:
        return float(np.interp(vote, self.levels, self.shares))


def score(documents: DataFrame, labels: DataFrame, max_examples: int = 8000, terms: int = 256, neighbours: int = 15,
          threshold: float = 0.5) -> DataFrame:
    """Toxicity of every row of ``documents`` (doc_id, text), learned from ``labels`` (doc_id, toxic).

    At most ``max_examples`` labelled documents outside the held-out fifth are learned from, drawn by a
    hash of the id.  How common a term is counts over all documents.  Returns doc_id, held_out, score,
    predicted and evidence: the voters (doc_id, cosine, toxic), nearest first.

    NULL and empty texts, and texts without a telling term, have no evidence; they score as
    such examples do.  Without labels every score is 0.  Repeated rows are all returned; labels other than 0
    and 1 are ignored.
    """
    spark = documents.sparkSession
    chosen = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy(F.col("doc_id").cast("long").alias("_id")).agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("_id")).limit(max_examples))
    chosen = F.broadcast(materialize(chosen, "chosen-labels"))  # at most max_examples rows
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    examples = materialize(texts.join(chosen, F.col("doc_id") == F.col("_id")).select("text", "toxic"), "toxicity-examples")
    vocabulary = telling_terms(examples, terms)
    shared_terms = spark.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(shared_terms.value, pa.large_string())
        for rows, bodies in W.chunks(batches):
            text, term, n, _ = document_terms(bodies, known)
            ends = pa.array(np.searchsorted(text, np.arange(rows.num_rows + 1)), pa.int32())
            yield pa.record_batch([rows.column(0).combine_chunks(), pa.ListArray.from_arrays(ends, pa.array(term, pa.int32())),
                                   pa.ListArray.from_arrays(ends, pa.array(n, pa.int32()))], names=["doc_id", "terms", "counts"])

    vectors = materialize(texts.mapInArrow(count, "doc_id long, terms array<int>, counts array<int>"), "term-counts")
    size = vectors.count()
    common = np.zeros(len(vocabulary))
    for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        common[r["term"]] = r["count"]
    rows = sorted((r["_id"], r["toxic"], r["terms"], r["counts"]) for r in vectors.join(
        chosen, F.col("doc_id") == F.col("_id")).collect())
    model = spark.sparkContext.broadcast(ToxicityModel(
        np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], np.int64),
        [(np.array(r[2], np.int64), np.array(r[3], np.int64)) for r in rows], np.log((1 + size) / (1 + common)) + 1, neighbours))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        for batch in batches:
            scores, evidence = [], []
            for doc_id, held, n in zip(*(c.to_pylist() for c in batch.columns)):
                vote, number, cosine = m.vote(doc_id, np.array(held, np.int64), np.array(n, np.int64))
                scores.append(m.score(vote))
                evidence.append([{"doc_id": i, "cosine": c, "toxic": t} for i, c, t in zip(
                    m.ids[number].tolist(), cosine.tolist(), m.toxic[number].tolist())])
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.struct(
                [("doc_id", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.int32())])))],
                names=["doc_id", "score", "evidence"])

    scored = vectors.mapInArrow(run, "doc_id long, score double, evidence array<struct<doc_id: long, cosine: double, toxic: int>>")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"), "evidence")
