"""The operators applied to a folder of tables, each over its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm import (exact_dedup, language_model, mixing, packing, phrases, prefix_trie, quality, repeats, simhash,
                           top_k, toxicity)
from emberline.llm.common import read_table, text_or_empty, word_count
from emberline.sources.tables import materialize


def cross_entropy_scores(spark: SparkSession, root: str) -> DataFrame:
    """How much each document reads like those labelled as good and harmless, against the whole corpus."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    good = labels.where("quality = 1 and toxic = 0").select("doc_id").distinct().withColumn("in_target", F.lit(True))
    # Labels grow with the corpus, so the join is planned as one of two large tables from the start.
    marked = documents.select("doc_id", "text").join(good.hint("merge"), "doc_id", "left")
    return language_model.score_marked(marked.select(
        "doc_id", "text", F.lit(True).alias("scored"), F.coalesce("in_target", F.lit(False)).alias("in_target"),
        F.lit(True).alias("in_background")))


def packing_items(documents: DataFrame) -> DataFrame:
    """What packing needs of each document: its length in words, source and exact-copy cluster."""
    return documents.select("doc_id", word_count(F.col("text").cast("string")).alias("size"), "source",
                            F.xxhash64(text_or_empty()).alias("cluster"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """A place in a training sequence of 2,048 words for every document."""
    return packing.pack(packing_items(read_table(spark, root, "documents")))


def packed_texts(documents: DataFrame) -> DataFrame:
    """Training sequences with their text: every row of ``documents`` (doc_id, source, text), piece by piece.

    Returns the columns of ``packing.pack`` and text.  Rows are told apart by a key of their own,
    so copies and cut documents may share an id.  The pieces of a row, in order, are its whole text.
    """
    rows = materialize(documents.select("doc_id", "source", F.col("text").cast("string").alias("text"))
                       .withColumn("row", F.monotonically_increasing_id()), "rows-to-pack")
    placed = packing.pack(packing_items(rows.select(F.col("row").alias("doc_id"), "source", "text")))
    texts = packing.piece_texts(rows.select("row", "doc_id", "text"))
    return placed.withColumnRenamed("doc_id", "row").join(texts, ["row", "piece"]).select(
        "doc_id", "piece", "size", "source", "bin_id", "bin_offset", "text")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.deduplicate_by_age(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mix(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate class."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), shingle_words=3, distance=3)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once passages of 100 bytes that occur earlier are removed."""
    return repeats.remove_repeats(read_table(spark, root, "documents"), length=100).drop("kept")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches by inner product for every hundredth embedding, among all others."""
    vectors = top_k.quantized(read_table(spark, root, "embeddings"))
    return top_k.top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors, k=10)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    documents = read_table(spark, root, "documents")
    return quality.score(documents, quality.fit(documents, read_table(spark, root, "labels")))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, with the labelled documents that speak for it."""
    return toxicity.score(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def conversation_nodes(conversations: DataFrame) -> DataFrame:
    """What conversations (conv_id, turns) share: every node of their trie, with a digest of the ids that end there."""
    nodes, ends = prefix_trie.prefix_trie(conversations)
    return nodes.join(prefix_trie.end_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


def strongest_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, root, "documents"))
