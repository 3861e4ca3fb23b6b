"""Loading CSV downloads so that damaged fields are listed, not lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberline.sources import schemas as S
from emberline.sources import sinks, tables


def _typed(field: T.StructField) -> Column:
    """The text of a field as its declared type; NULL if it does not read as such."""
    text = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return text
    value = text.try_cast(field.dataType)
    # A cast takes 7d and 7f for numbers.
    return F.when(~text.rlike("[dDfF]\\s*$"), value) if isinstance(field.dataType, T.DoubleType) else value


def parsed(spark: SparkSession, path: str, schema: T.StructType = S.DETECTION_SCHEMA) -> DataFrame:
    """Headed CSV files in the columns of ``schema``, with ``file`` and ``damaged``, in one pass over the files.

    ``damaged`` lists the fields with text that does not read as the declared type, each with its name
    and exact text; they are NULL in the row.  An empty field is NULL and not damaged.
    """
    texts = sinks.read_csv_typed(spark, path, T.StructType([T.StructField(f.name, T.StringType()) for f in schema]))
    damaged = [F.when(F.col(f.name).isNotNull() & (F.col(f.name) != "") & _typed(f).isNull(), F.struct(
        F.lit(f.name).alias("column_name"), F.col(f.name).alias("field_text")))
        for f in schema if not isinstance(f.dataType, T.StringType)]
    return texts.select(*[_typed(f).alias(f.name) for f in schema], F.col("_metadata.file_name").alias("file"),
                        F.array_compact(F.array(*damaged)).alias("damaged"))


def load_downloads(spark: SparkSession, path: str, out: str, damaged_out: str) -> None:
    """Write all detections under ``path`` as a table at ``out``, and their damaged fields as one at ``damaged_out``.

    Each damaged field is a row with its file, name and text, and the longitude, date and time of its detection.
    """
    rows = tables.materialize(parsed(spark, path), "parsed-downloads")
    rows.select(*S.DETECTION_COLUMNS).write.mode("errorifexists").parquet(out)
    rows.where(F.size("damaged") > 0).select("file", F.inline("damaged"), "longitude", "acq_date", "acq_time").write.mode(
        "errorifexists").parquet(damaged_out)
