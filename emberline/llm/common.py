"""Small pieces that several operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.sources.tables import materialize, table_path

# A word is a run of anything but ASCII white space; bytes.split() cuts at the same bytes.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """Number of words; a NULL text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def byte_rows(batches: Iterator[pa.RecordBatch], column: int = 1,
              rows: int = 512) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of at most ``rows`` rows, each with one string column as UTF-8 bytes (NULL as empty).

    Working slice by slice keeps the Python objects of only a few texts alive.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            yield part, [b or b"" for b in part.column(column).cast(pa.binary()).to_pylist()]


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_row_keys(documents: DataFrame) -> DataFrame:
    """``documents`` written once with ``row_key``: unique, and rising with doc_id; rows without an id come last.

    The text's hash orders rows that share an id or lack one, so they spread over tasks.
    """
    return materialize(documents.orderBy(F.col("doc_id").cast("long").asc_nulls_last(), F.xxhash64(text_or_empty()))
                       .withColumn("row_key", F.monotonically_increasing_id()), "keyed-rows")
