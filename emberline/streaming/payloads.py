"""Streaming load of weather payloads into the stored weather table.

Payload files are read as they land, oldest first.  Each micro-batch keeps,
per city, the earliest-fetched payload that expands to rows, drops cities the
stored table already holds, and appends the expanded rows.  The check against
the stored table makes every batch idempotent: a batch replayed after a stop
finds its cities stored and adds nothing, and a failed payload never blocks
a later good one for the same city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from emberline.sources import payloads as PL
from emberline.sources import schemas as S


def payload_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(S.PAYLOAD_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def append_batch(batch: DataFrame, weather_table: str) -> None:
    """Append the rows of cities new to ``weather_table`` from one batch of payloads."""
    spark = batch.sparkSession
    stored = spark.read.schema(S.WEATHER_SCHEMA).parquet(weather_table)
    PL.new_site_rows(stored, batch).write.mode("append").parquet(weather_table)


def start_payload_load(spark: SparkSession, landing_dir: str, weather_table: str, checkpoint: str,
                       files_per_batch: int | None = 1, available_now: bool = True) -> StreamingQuery:
    trig = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (payload_stream(spark, landing_dir, files_per_batch).writeStream
            .foreachBatch(lambda df, _id: append_batch(df, weather_table))
            .option("checkpointLocation", checkpoint).trigger(**trig).start())
