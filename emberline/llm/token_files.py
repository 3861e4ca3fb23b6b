"""Token counts of documents in flat token files.

The files hold nothing but token ids of fixed width; an end-of-document id follows each
document.  There is no index.  Files are read in blocks of fixed size, spread over all tasks,
and each block is searched for the end ids with one vectorised comparison.  A document may run
on over the end of a block or a file, even over several: a prefix scan over one small row per
block carries its tokens to the block where it ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.sources.tables import materialize

BLOCK_BYTES = 16 << 20
MOST_TASKS = 20_000


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store of a path as Spark names it, and the path inside it."""
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def document_token_counts(spark: SparkSession, path: str, separator: int, width: int = 2,
                          block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(document, file, n_tokens): the documents of all files under ``path``, in the order of file names.

    ``width`` is the number of bytes of an id (1, 2, 4 or 8, little-endian).  ``document`` counts
    from 0 in the order of the stream; ``file`` is where it ends; end ids are not counted.
    Two end ids in a row enclose an empty document.  Tokens after the last end id are a document
    too.  Empty files hold nothing, and a folder of them gives no rows.

    Files may have any size: a task holds one block of ``block_bytes``, a multiple of ``width``.
    Tasks read the blocks themselves, so the files must lie where Arrow can open them: a folder
    that all executors share, HDFS, S3, or Google's or Azure's store.
    """
    if block_bytes <= 0 or block_bytes % width:
        raise ValueError(f"block_bytes must be a positive multiple of {width}")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start, size in zip(*(batch.column(k).to_pylist() for k in range(3))):
                store, inside = file_system(name)
                with store.open_input_file(inside) as f:
                    ids = np.frombuffer(f.read_at(min(block_bytes, size - start), start), dtype=f"<u{width}")
                ends = np.flatnonzero(ids == separator)
                lengths = np.diff(ends, prepend=-1) - 1
                tail = len(ids) - (int(ends[-1]) + 1 if len(ends) else 0)
                yield pa.record_batch([
                    pa.array([name]), pa.array([start], pa.int64()),
                    pa.ListArray.from_arrays(pa.array([0, len(lengths)], pa.int32()), pa.array(lengths, pa.int64())),
                    pa.array([tail], pa.int64())], names=["file", "start", "lengths", "tail"])

    # Only names and sizes are read here.
    ranges = materialize(spark.read.format("binaryFile").load(path).where("length > 0").select(
        F.col("path").alias("file"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(block_bytes).cast("long")))
        .alias("start"), F.col("length").alias("size")), "token-ranges")
    blocks = materialize(ranges.repartition(max(1, min(ranges.count(), MOST_TASKS))).mapInArrow(
        scan, "file string, start long, lengths array<long>, tail long"), "token-blocks")

    # Per block: the documents that end before it, and the tokens since the last end id before it.
    before = Window.orderBy("file", "start").rowsBetween(Window.unboundedPreceding, -1)
    sizes = blocks.select("file", "start", F.size("lengths").cast("long").alias("ends"), "tail")
    running = sizes.withColumn("first", F.coalesce(F.sum("ends").over(before), F.lit(0))).withColumn(
        "tails", F.coalesce(F.sum("tail").over(before), F.lit(0)))
    carried = materialize(running.withColumn(
        "carry", F.col("tails") - F.coalesce(F.max(F.when(F.col("ends") > 0, F.col("tails"))).over(before), F.lit(0))),
        "token-block-carries")
    documents = blocks.select("file", "start", F.posexplode("lengths").alias("at", "length")).join(
        carried.select("file", "start", "first", "carry"), ["file", "start"]).select(
        (F.col("first") + F.col("at")).alias("document"), "file",
        (F.col("length") + F.when(F.col("at") == 0, F.col("carry")).otherwise(0)).alias("n_tokens"))
    last = carried.agg(F.max_by(F.struct(
        (F.col("first") + F.col("ends")).alias("document"), F.col("file"),
        (F.col("tail") + F.when(F.col("ends") == 0, F.col("carry")).otherwise(0)).alias("n_tokens")),
        F.struct("file", "start")).alias("d"))
    return documents.unionByName(last.select("d.*").where("n_tokens > 0"))
