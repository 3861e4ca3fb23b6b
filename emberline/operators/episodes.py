"""Fire episodes: runs of a city's fire days without gaps longer than ``max_gap`` days.

Episodes are found on the distinct (city, day) pairs of fire rows, which are
few (bounded by sites x days) however many detections a day holds, so the
per-city windows never see detection rows.  Detection rows are then given
their episode by a join with that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.operators import hull


def fire_episodes(fire_rows: DataFrame, max_gap: int = 1) -> DataFrame:
    """One row per fire city-day: ``prev_date``, ``date_diff`` and ``group_id``.

    ``date_diff`` is 1 for the city's first day; ``group_id`` counts the days up to
    and including this one whose gap exceeds ``max_gap``, starting at 0.
    """
    days = fire_rows.where(F.col("date").isNotNull()).select("city", "date").distinct()
    w = Window.partitionBy("city").orderBy("date")
    gaps = days.withColumn("prev_date", F.lag("date").over(w)).withColumn(
        "date_diff", F.coalesce(F.datediff("date", "prev_date"), F.lit(1)).cast("int"))
    return gaps.withColumn(
        "group_id",
        F.sum(F.when(F.col("date_diff") > max_gap, 1).otherwise(0)).over(
            w.rowsBetween(Window.unboundedPreceding, 0)).cast("long"),
    ).select("city", "date", "prev_date", "date_diff", "group_id")


def rows_with_episode(fire_rows: DataFrame, episodes: DataFrame) -> DataFrame:
    """Fire rows with the ``group_id`` of their city-day (an inner join on city and date)."""
    return fire_rows.where(F.col("date").isNotNull()).join(
        episodes.select("city", "date", "group_id"), ["city", "date"])


def episode_points(rows: DataFrame) -> DataFrame:
    """One row per episode with its sorted list of (latitude, longitude) points.

    The list holds every point, repeats included, so its size is the episode's
    row count; analyses of episode shape use :func:`episode_hull_area`, which
    never gathers the points of an episode in one place.
    """
    return rows.groupBy("city", "group_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).cast("long").alias("n_points"),
        F.sort_array(F.collect_list(F.struct("latitude", "longitude"))).alias("points"),
    )


def episode_point_counts(rows: DataFrame) -> DataFrame:
    """The distinct points of each episode with the number of rows at each; bounded rows for fires of any size."""
    return rows.groupBy("city", "group_id", "latitude", "longitude").agg(F.count("*").alias("n_detections"))


def episode_hull_area(rows: DataFrame) -> DataFrame:
    """Convex hull area of each episode's points in square degrees (0 when degenerate)."""
    return hull.hull_area(rows.select("city", "group_id", "latitude", "longitude"),
                          ["city", "group_id"], x="longitude", y="latitude", out="hull_area")


def episode_growth(rows: DataFrame) -> DataFrame:
    """Hull area of each episode up to each of its fire dates, and the growth on that date."""
    return hull.daily_hull_growth(rows.select("city", "group_id", "date", "latitude", "longitude"), ["city", "group_id"])


def episode_spread_rate(growth: DataFrame) -> DataFrame:
    """One row per episode of ``episode_growth``: its fastest day, mean growth and rank among all episodes."""
    episodes = growth.groupBy("city", "group_id").agg(
        F.min("date").alias("first_date"), F.count("*").alias("n_days"), F.max("area").alias("hull_area"),
        F.max("growth").alias("max_daily_growth"),
        F.max(F.struct("growth", (-F.unix_date("date")).alias("early"))).alias("_peak"))
    # Episodes of equal growth share a rank, so only distinct growths are numbered.
    ranks = episodes.groupBy("max_daily_growth").agg(F.count("*").alias("_n")).withColumn(
        "spread_rank", F.lit(1) + F.coalesce(F.sum("_n").over(
            Window.orderBy(F.desc("max_daily_growth")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return episodes.join(ranks, "max_daily_growth").select(
        "city", "group_id", "first_date", "n_days", "hull_area", "max_daily_growth",
        F.date_from_unix_date((-F.col("_peak.early")).cast("int")).alias("max_growth_date"),
        (F.col("hull_area") / F.col("n_days")).alias("mean_daily_growth"), "spread_rank")


def episode_spans(rows: DataFrame) -> DataFrame:
    """First and last date of each episode."""
    return rows.groupBy("city", "group_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
