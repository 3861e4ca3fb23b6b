"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, documents, folder of tables) and works on all that its predecessor
kept.  All but the last return the columns of ``documents``.  Rows without a doc_id,
and NULL and empty texts, are documents like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm import exact_dedup, mixing, quality, simhash
from emberline.llm.common import read_table, text_or_empty, with_row_keys
from emberline.llm.jobs import packed_texts
from emberline.sources.tables import materialize


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a classifier trained on the labelled ones accepts."""
    return quality.accepted(docs, quality.fit(docs, read_table(spark, sf_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts keep the row with the largest id, once; texts that share an id are told apart."""
    kept = exact_dedup.deduplicate_by_age(docs).where("kept").select(
        F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_kept"))
    keyed = docs.withColumn("_sha256", F.sha2(text_or_empty(), 256))
    same = keyed["doc_id"].eqNullSafe(kept["_id"]) & (keyed["_sha256"] == kept["_kept"])
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_sha256"]).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class; one without an id only if none has one."""
    keyed = with_row_keys(docs)
    classes = simhash.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"), shingle_words=3, distance=3)
    kept = classes.where("doc_id = component_id").select(F.col("doc_id").alias("row_key"))
    return keyed.join(kept, "row_key", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, keep, cut or leave out documents so that each source has its share of the words."""
    return mixing.apply_mix(docs, mixing.mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The text of every document of the mix, with its training sequence and place in it."""
    return packed_texts(docs)


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written as Parquet before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
