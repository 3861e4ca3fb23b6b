"""Rolling precipitation sums over the fact table.

``new_cumulative_precipitation`` is the sum of ``precipitation_sum`` over a row and
the six rows before it within its city, rows ordered by date (NULL first), then
by the detection columns, then by the remaining columns.  NULL terms are skipped
and a frame of NULLs gives NULL.

The obvious plan -- one window partitioned by city -- sends every row of a city
to one task, and a single city can hold a third of all rows.
:func:`rolling_sum_rows` computes the same values with bounded tasks:

1. The rows are range-partitioned on (city, row order) into ``partitions``
   parts.  Spark samples the keys to place the bounds, so a hot city (or a hot
   city-day) is spread over many balanced parts, and the parts follow the
   global order.
2. Inside each part the rows are sorted and numbered.
3. A tiny table holds the last ``rows - 1`` rows of every part; from it each
   part gets a *halo*: the ``rows - 1`` rows that precede its first row in
   the global order (they may come from several earlier parts).
4. One window partitioned by (part, city) over the part's rows plus its halo
   gives every row the sum over itself and the ``rows - 1`` rows before it, in
   the same order as the per-city window, so even the floating-point sums match.

Only the halo tables (``rows - 1`` rows per part) are ever handled whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.sources import schemas as S
from emberline.sources.tables import materialize


def order_columns(df: DataFrame, date: str = "date", value: str = "precipitation_sum") -> list[str]:
    """Row order within a city: date, detection columns, the value, then everything else."""
    first = [date] + [c for c in S.FACT_DETECTION_COLUMNS if c in df.columns] + [value]
    rest = [c for c in df.columns if c not in first and c != "city"]
    return first + rest


def rolling_sum_rows_simple(
    df: DataFrame, value: str = "precipitation_sum", out: str = "new_cumulative_precipitation",
    rows: int = 7, city: str = "city", date: str = "date",
) -> DataFrame:
    """Reference form: one window per city.  Exact, but a hot city lands in one task."""
    w = (Window.partitionBy(city)
         .orderBy(*[F.col(c).asc_nulls_first() for c in order_columns(df, date, value)])
         .rowsBetween(-(rows - 1), 0))
    return df.withColumn(out, F.sum(value).over(w))


def rolling_sum_rows(
    df: DataFrame, value: str = "precipitation_sum", out: str = "new_cumulative_precipitation",
    rows: int = 7, city: str = "city", date: str = "date", partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over each row and the ``rows - 1`` rows before it."""
    if rows < 1:
        raise ValueError("rows must be positive")
    spark = df.sparkSession
    head = rows - 1
    cols = df.columns
    order = [city] + order_columns(df, date, value)
    order_by = [F.col(c).asc_nulls_first() for c in order]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    # 1-2. Balanced parts in global order; each row numbered inside its part.
    part = F.spark_partition_id()
    # Written once: the steps below read the parts several times and must see the same bounds.
    ranged = materialize(df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by).withColumns({
        "_part": part,
        "_pos": F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33),
    }), "ranged")

    # 3. The last `head` rows of every part, numbered in global order (at most head x n rows).
    sizes = ranged.groupBy("_part").agg(F.max("_pos").alias("_last"))
    last_rows = ranged.join(F.broadcast(sizes), "_part").where(
        F.col("_pos") > F.col("_last") - head).drop("_last")
    ends = last_rows.withColumn("_g", F.row_number().over(Window.orderBy("_part", "_pos")))
    # Per part: how many of those rows lie before it.
    starts = sizes.withColumn("_taken", F.least(F.col("_last") + 1, F.lit(head))).select(
        "_part",
        F.coalesce(F.sum("_taken").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"))
    # A row with global index g is in the halo of the part whose count-before is g .. g + head - 1.
    halo = (ends.withColumn("_d", F.explode(F.sequence(F.lit(0), F.lit(head - 1))))
            .withColumn("_before", F.col("_g") + F.col("_d"))
            .drop("_part")
            .join(F.broadcast(starts), "_before")
            .withColumn("_pos", (F.col("_g") - F.col("_before") - 1).cast("long"))
            .select(*cols, "_part", "_pos"))

    # 4. One window per (part, city) over the part's rows and its halo.
    w = Window.partitionBy("_part", city).orderBy("_pos").rowsBetween(-head, 0)
    both = ranged.select(*cols, "_part", "_pos").unionByName(halo) if head > 0 else ranged
    return both.withColumn(out, F.sum(value).over(w)).where(F.col("_pos") >= 0).select(*cols, out)


def rolling_sum_days(
    df: DataFrame, value: str = "precipitation_sum", out: str = "precipitation_7d",
    days: int = 7, city: str = "city", day: str = "day",
) -> DataFrame:
    """Sum of ``value`` over the city's rows whose day lies in [day - days + 1, day].

    Works on one row per city-day (or a few); returns one row per (city, day)
    with the sum and ``n_days``, the number of days in the window that have a row.
    """
    per_day = df.groupBy(city, day).agg(
        F.sum(value).alias("_v"), F.count(F.lit(1)).alias("_rows"))
    w = (Window.partitionBy(city).orderBy(F.unix_date(F.col(day)))
         .rangeBetween(-(days - 1), 0))
    return per_day.select(
        city, day,
        F.sum("_v").over(w).alias(out),
        F.count(F.lit(1)).over(w).cast("int").alias("n_days"),
    )
