"""Model inputs: labels, keyed splits, fills, scaling parameters and vectors.

Splits are keyed: a row's side is a hash of its (city, date) and the seed, so
all rows of one city-day land on the same side, reruns and repartitioning give
the same sides, and no sampling state is involved.  Fitted statistics (means,
deviations, ranges) are learnt on training rows only, each in one aggregation.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions import parsing as P

_HASH_BUCKETS = 1 << 30


def unit_hash(*cols: Column, seed: int) -> Column:
    """A value in [0, 1) determined by the columns and the seed (NULL is a value)."""
    h = F.xxhash64(*cols, F.lit(int(seed)).cast("long"))
    return F.pmod(h, F.lit(_HASH_BUCKETS)).cast("double") / F.lit(float(_HASH_BUCKETS))


def keyed_side(train_weight: float = 0.8, seed: int = 42, keys=("city", "date")) -> Column:
    """'train' or 'test' from the key columns; ``train_weight`` of the keys go to train."""
    u = unit_hash(*[F.col(k) for k in keys], seed=seed)
    return F.when(u < F.lit(float(train_weight)), "train").otherwise("test")


def keyed_split(df: DataFrame, weights=(0.8, 0.2), seed: int = 42, keys=("city", "date")) -> DataFrame:
    """Adds ``side``: rows sharing the keys always share a side."""
    share = weights[0] / float(sum(weights))
    return df.withColumn("side", keyed_side(share, seed, keys))


def stratified_split(df: DataFrame, label: str, weights=(0.8, 0.2), seed: int = 42,
                     keys=("city", "date")) -> DataFrame:
    """Keyed split made separately within each label value."""
    return keyed_split(df, weights, seed, tuple(keys) + (label,))


def fold_column(keys=("city", "date"), folds: int = 3, seed: int = 7) -> Column:
    """Cross-validation fold 0..folds-1 keyed on ``keys``."""
    u = unit_hash(*[F.col(k) for k in keys], seed=seed)
    return F.least(F.floor(u * folds), F.lit(folds - 1)).cast("int")


def label_column(col: str = "in_modis") -> Column:
    """A 0/1 double label from a boolean (NULL counts as 0)."""
    return F.when(F.col(col), 1.0).otherwise(0.0)


def zero_filled(df: DataFrame, cols: list[str]) -> DataFrame:
    """NULL and NaN feature values become 0."""
    return df.withColumns({
        c: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")), F.lit(0.0))
        for c in cols
    })


def counted_rows(df: DataFrame, n: str = "n_rows") -> DataFrame:
    """Equal rows once, with their number.

    All detections of a city-day share its weather, so a table of weather features holds few
    different rows.  A model that weighs each by its number learns the same from them.
    """
    return df.groupBy(*df.columns).agg(F.count("*").cast("double").alias(n))


def every_row(counted: DataFrame, n: str = "n_rows") -> DataFrame:
    """The rows behind ``counted_rows``, each as often as it was there."""
    return counted.withColumn(n, F.explode(F.array_repeat(F.lit(1.0), F.col(n).cast("int"))))


def date_timestamp(date: str = "date") -> Column:
    """Epoch seconds of UTC midnight of the date, as a double feature."""
    return P.utc_midnight_seconds(date).cast("double")


def impute_table(df_with_side: DataFrame, cols: list[str]) -> DataFrame:
    """Per feature: the train mean used as fill value and the NULL count over all rows."""
    train = F.col("side") == "train"
    aggs = []
    for c in cols:
        aggs += [F.avg(F.when(train, F.col(c).cast("double"))).alias(f"{c}__m"),
                 F.count_if(F.col(c).isNull()).alias(f"{c}__n")]
    row = df_with_side.agg(*aggs)
    pairs = ", ".join(f"'{c}', `{c}__m`, `{c}__n`" for c in cols)
    return row.select(F.expr(f"stack({len(cols)}, {pairs}) as (feature, fill_value, n_missing)")).select(
        "feature", F.col("fill_value").cast("double"), F.col("n_missing").cast("long"))


def scale_table(train: DataFrame, cols: list[str]) -> DataFrame:
    """Per feature: train mean and sample standard deviation."""
    row = train.agg(*[F.avg(c).alias(f"{c}__m") for c in cols],
                    *[F.stddev_samp(c).alias(f"{c}__s") for c in cols])
    pairs = ", ".join(f"'{c}', `{c}__m`, `{c}__s`" for c in cols)
    return row.select(F.expr(f"stack({len(cols)}, {pairs}) as (feature, mean, std)"))


def range_table(train: DataFrame, cols: list[str]) -> DataFrame:
    """Per feature: train minimum and maximum."""
    row = train.agg(*[F.min(F.col(c).cast("double")).alias(f"{c}__lo") for c in cols],
                    *[F.max(F.col(c).cast("double")).alias(f"{c}__hi") for c in cols])
    pairs = ", ".join(f"'{c}', `{c}__lo`, `{c}__hi`" for c in cols)
    return row.select(F.expr(f"stack({len(cols)}, {pairs}) as (feature, min, max)"))


def city_index(df: DataFrame, city: str = "city") -> DataFrame:
    """City codes by descending row count, ties by name (binary order): city, n_rows, city_index.

    The window runs over one row per distinct city only.
    """
    counts = df.where(F.col(city).isNotNull()).groupBy(city).agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.orderBy(F.col("n_rows").desc(), F.col(city).asc())
    return counts.select(city, F.col("n_rows").cast("long"),
                         (F.row_number().over(w) - 1).cast("double").alias("city_index"))


def index_category(col: str = "city", out: str = "city_index"):
    """Encoder of a text column by descending frequency, ties alphabetical; NULL and unseen skipped."""
    from pyspark.ml.feature import StringIndexer
    return StringIndexer(inputCol=col, outputCol=out, handleInvalid="skip", stringOrderType="frequencyDesc")


def assembler(cols: list[str], out: str = "features", invalid: str = "error") -> VectorAssembler:
    """Pack columns into a vector; invalid (NULL/NaN) rows raise, or are skipped with 'skip'."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid=invalid)


def complete_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with no NULL (and no NaN) in ``cols``."""
    cond = None
    schema = df.schema
    for c in cols:
        dtype = schema[c].dataType.typeName()
        ok = F.col(c).isNotNull()
        if dtype in ("double", "float"):
            ok = ok & ~F.isnan(c)
        cond = ok if cond is None else cond & ok
    return df.where(cond) if cond is not None else df
