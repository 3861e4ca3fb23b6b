"""Monthly summaries of a value's distribution, from which the median of any run of months follows.

A summary is a few hundred weighted values per group and month: every s-th value in order, s being
``error`` of the month's rows.  Each month misplaces a value by fewer than s ranks, so
months put together are never off by more than ``error`` of their rows, however many they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def monthly_summary(rows: DataFrame, group: str, value: str, error: float = 0.005) -> DataFrame:
    """(group, month, value, weight) of ``rows`` (group, date, value); weights add up to the number of rows.

    Rows without a date or value are left out.  Equal values are counted before any are ordered.
    """
    counted = rows.where(F.col("date").isNotNull() & F.col(value).isNotNull()).groupBy(
        group, F.trunc("date", "month").alias("month"), F.col(value).cast("double").alias("value")).agg(
        F.count("*").alias("n"))
    month = Window.partitionBy(group, "month")
    ranked = counted.select(
        group, "month", "value", "n", F.sum("n").over(month).alias("total"),
        F.sum("n").over(month.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)).alias("last"))
    step = F.greatest(F.lit(1), F.floor(F.col("total") * error))
    # A value stands for every step that ends within its ranks; the largest one also for what is left over.
    steps = F.floor(F.col("last") / step) - F.floor((F.col("last") - F.col("n")) / step)
    rest = F.when(F.col("last") == F.col("total"), F.col("total") % step).otherwise(0)
    return ranked.select(group, "month", "value", (steps * step + rest).cast("long").alias("weight")).where("weight > 0")


def period_medians(summary: DataFrame, group: str, periods: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """The median of each group over each of ``periods``, from ``monthly_summary`` alone.

    A period is its first and last month, each given by any of its days; periods may overlap.
    Returns group, period_start, period_end, n_values and median for periods with values.
    """
    wanted = summary.sparkSession.createDataFrame(periods, "first date, last date").select(
        F.trunc("first", "month").alias("period_start"), F.last_day("last").alias("period_end")).distinct()
    months = wanted.withColumn("month", F.explode(F.sequence(
        "period_start", F.trunc("period_end", "month"), F.expr("interval 1 month"))))
    keys = [group, "period_start", "period_end"]
    merged = summary.join(months, "month").groupBy(*keys, "value").agg(F.sum("weight").alias("weight"))
    period = Window.partitionBy(*keys)
    placed = merged.withColumns({
        "n_values": F.sum("weight").over(period),
        "upto": F.sum("weight").over(period.orderBy("value").rowsBetween(Window.unboundedPreceding, 0))})
    return placed.where(2 * F.col("upto") >= F.col("n_values")).groupBy(*keys, "n_values").agg(
        F.min("value").alias("median"))
