"""Choosing places for new sites: where a box would hold the most detections that none holds yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.sources.tables import materialize

# In ten-thousandths of a degree, so that edges are exact.
GRID = 2500
REACH = 5000
LIMITS = {"latitude": 900_000, "longitude": 1_800_000}


def _reached(axis: str) -> list[F.Column]:
    """The first and last grid line within reach of a detection."""
    place, most = F.round(F.round(F.col(axis), 4) * 10_000), LIMITS[axis] // GRID
    return [F.greatest(F.ceil((place - REACH) / GRID), F.lit(-most)).cast("int").alias(f"{axis}_from"),
            F.least(F.floor((place + REACH) / GRID), F.lit(most)).cast("int").alias(f"{axis}_to")]


def propose_sites(detections: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` grid points, each covering the most ``detections`` that no earlier one covers.

    Needs latitude, longitude and acq_date; rows without a place are left out.  Points lie on multiples
    of 0.25 degrees and cover 0.5 degrees each way, edges included.  Ties go to the smaller
    latitude, then the smaller longitude.  Returns proposal (from 1), latitude, longitude, n_detections and
    n_fire_days; fewer than ``k`` rows once every detection is covered.

    Detections within reach of the same grid points count as one place.  There are at most some
    millions of these on Earth, and the choices read nothing else.
    """
    spark = detections.sparkSession
    bounds = ["latitude_from", "latitude_to", "longitude_from", "longitude_to"]
    days = materialize(detections.where("latitude is not null and longitude is not null").groupBy(
        *_reached("latitude"), *_reached("longitude"), "acq_date").agg(F.count("*").alias("n")), "place-days")
    places = materialize(days.groupBy(*bounds).agg(F.sum("n").alias("n")), "places")

    def covers(lat: int, lon: int) -> F.Column:
        return F.lit(lat).between(F.col("latitude_from"), F.col("latitude_to")) & F.lit(lon).between(
            F.col("longitude_from"), F.col("longitude_to"))

    chosen: list[tuple[int, int]] = []
    left = places
    while len(chosen) < k:
        best = left.withColumn("lat", F.explode(F.sequence("latitude_from", "latitude_to"))).withColumn(
            "lon", F.explode(F.sequence("longitude_from", "longitude_to"))).groupBy("lat", "lon").agg(
            F.sum("n").alias("n")).orderBy(F.desc("n"), "lat", "lon").first()
        if best is None:
            break
        chosen.append((best.lat, best.lon))
        left = left.where(~covers(best.lat, best.lon))

    points = spark.createDataFrame(
        [(i, lat * GRID / 10_000, lon * GRID / 10_000) for i, (lat, lon) in enumerate(chosen, 1)],
        "proposal int, latitude double, longitude double")
    first = F.coalesce(F.lit(None).cast("int"), *[F.when(covers(*point), i) for i, point in enumerate(chosen, 1)])
    by_day = days.withColumn("proposal", first).where("proposal is not null").groupBy("proposal", "acq_date").agg(
        F.sum("n").alias("n"))
    counts = by_day.groupBy("proposal").agg(F.sum("n").alias("n_detections"), F.count("acq_date").alias("n_fire_days"))
    return points.join(counts, "proposal")
