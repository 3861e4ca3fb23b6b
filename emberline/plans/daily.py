"""The daily batch: build the fact table once and write every report from it.

Individual jobs rebuild the fact table from the raw tables each time they run.
A scheduled run does better: it writes the processed table once, partitioned
by year, and computes all reports from that written table, so the tagging,
joins and rolling sums run once per day instead of once per report, and
reports restricted to some years read only those folders.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType

from emberline.operators import episodes as EP
from emberline.operators import stats
from emberline.plans import fact_table as FTB
from emberline.plans import reports as R
from emberline.sources import schemas as S

REPORTS = {
    "intensity_by_city_year": R.intensity_by_city_year,
    "conditions_by_city_year": R.conditions_by_city_year,
    "brightness_by_soil_humidity": R.brightness_by_soil_humidity,
    "max_intensity_by_wind": R.max_intensity_by_wind,
    "fire_days_by_city": R.fire_days_by_city,
    "fire_days_by_year": R.fire_days_by_year,
    "fire_days_by_city_year": R.fire_days_by_city_year,
    "daily_detection_counts": R.daily_detection_counts,
    "yearly_climate": R.yearly_climate,
    "fire_climate_trend": R.fire_climate_trend,
    "mean_yearly_peak_intensity": R.mean_yearly_peak_intensity,
    "yearly_peak_rows": R.yearly_peak_rows,
    "fire_definition_agreement": R.fire_definition_agreement,
    "largest_daily_extent": R.largest_daily_extent,
    "fire_season_bounds": R.fire_season_bounds,
    "risk_by_dryness_precip": R.risk_by_dryness_precip,
    "pairwise_distributions": R.pairwise_distributions,
    "null_counts": stats.null_counts,
}


def read_processed(spark: SparkSession, path: str) -> DataFrame:
    """A written processed table, with its declared column types."""
    schema = S.processed_schema().add("year", IntegerType())
    return spark.read.schema(schema).parquet(path).select(*S.PROCESSED_COLUMNS)


def episode_areas(processed: DataFrame) -> DataFrame:
    fire = R.fire_rows(processed)
    return EP.episode_hull_area(EP.rows_with_episode(fire, EP.fire_episodes(fire)))


def run_daily(spark: SparkSession, root: str, out: str, reports: dict | None = None) -> list[str]:
    """Write the processed table under ``out/processed`` and each report under ``out/<name>``.

    Returns the names of the written tables.
    """
    processed_path = os.path.join(out, "processed")
    FTB.write_processed(FTB.processed_from(spark, root), processed_path)
    processed = read_processed(spark, processed_path)
    written = ["processed"]
    for name, report in (reports or REPORTS).items():
        report(processed).write.mode("overwrite").parquet(os.path.join(out, name))
        written.append(name)
    episode_areas(processed).write.mode("overwrite").parquet(os.path.join(out, "episode_hull_area"))
    written.append("episode_hull_area")
    return written
