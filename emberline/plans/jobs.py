"""Named jobs over a folder of raw tables.

Every job takes a SparkSession and the folder holding ``sites``, ``detections``,
``weather`` and ``weather_payloads`` (one Parquet dataset each) and returns a
lazy DataFrame.  Jobs that also persist their result have a ``write_*`` or
``export_*`` companion that takes the output path.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators import clusters, coverage
from emberline.operators import episodes as EP
from emberline.operators import spatial, stats, summaries, validate
from emberline.plans import fact_table as FTB
from emberline.plans import reports as R
from emberline.plans import weather as WX
from emberline.sources import payloads as PL
from emberline.sources import schemas as S
from emberline.sources import sinks, tables

# Raw-table preparation.


def validate_detections(spark: SparkSession, root: str) -> DataFrame:
    """Distinct valid detections with normalised text, parsed day and UTC instant."""
    validated, _ = validate.validate_detections(tables.read_detections(spark, root, with_landed_at=True))
    return validated


def quarantined_detections(spark: SparkSession, root: str) -> DataFrame:
    """Landed detection rows that fail validation, with the reason."""
    _, quarantine = validate.validate_detections(tables.read_detections(spark, root, with_landed_at=True))
    return quarantine


def write_validated_detections(spark: SparkSession, root: str, out: str, quarantine_out: str) -> None:
    validated, quarantine = validate.validate_detections(
        tables.read_detections(spark, root, with_landed_at=True))
    validated.write.mode("overwrite").parquet(out)
    quarantine.write.mode("overwrite").parquet(quarantine_out)


def detection_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Landed detection rows counted by validation outcome."""
    return validate.quality_report(tables.read_detections(spark, root, with_landed_at=True))


def tag_detections(spark: SparkSession, root: str) -> DataFrame:
    """Raw detections tagged with every site box containing them."""
    return FTB.tagged_from(spark, root)


def export_tagged(spark: SparkSession, root: str, out: str) -> None:
    """Tagged detections as one headed CSV export ordered by city, acq_date, acq_time."""
    sinks.write_ordered_csv(tag_detections(spark, root), out, ["city", "acq_date", "acq_time"])


def expand_weather_payloads(spark: SparkSession, root: str) -> DataFrame:
    return PL.expand_weather_payloads(tables.read_payloads(spark, root))


def load_new_site_weather(spark: SparkSession, root: str) -> DataFrame:
    return WX.load_new_site_weather_from(spark, root)


def fill_weather_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stored weather plus every city-day that only landed payloads hold."""
    return PL.fill_weather_gaps(tables.read_weather(spark, root), tables.read_payloads(spark, root))


def weather_coverage(spark: SparkSession, root: str) -> DataFrame:
    return WX.weather_coverage(tables.read_sites(spark, root), tables.read_weather(spark, root))


def rolling_precipitation_days(spark: SparkSession, root: str) -> DataFrame:
    return WX.rolling_precipitation_days(tables.read_weather(spark, root))


def enrich_detections(spark: SparkSession, root: str) -> DataFrame:
    """Every tagged detection with its city-day weather (no filling, no label)."""
    return FTB.enriched_from(spark, root)


def export_enriched(spark: SparkSession, root: str, out: str) -> None:
    sinks.write_ordered_csv(enrich_detections(spark, root), out, ["city", "acq_date"])


def combine_fire_weather(spark: SparkSession, root: str) -> DataFrame:
    """The combined fire-weather fact table (35 columns)."""
    return FTB.combined_from(spark, root)


def export_combined(spark: SparkSession, root: str, out: str) -> None:
    sinks.write_ordered_csv(combine_fire_weather(spark, root), out, ["date", "city"])


def processed(spark: SparkSession, root: str) -> DataFrame:
    """The processed fact table (46 columns)."""
    return FTB.processed_from(spark, root)


def facts(spark: SparkSession, root: str) -> DataFrame:
    """The processed fact table without the rolling precipitation, whose order of rows is costly."""
    return FTB.row_features_from(spark, root)


def derive_fire_features(spark: SparkSession, root: str) -> DataFrame:
    """Date, city, label and the eleven derived features of every fact row."""
    return processed(spark, root).select("date", "city", "in_modis", *S.DERIVED_FEATURES)


def write_processed(spark: SparkSession, root: str, out: str) -> None:
    FTB.write_processed(processed(spark, root), out)


def facts_from_downloads(spark: SparkSession, downloads: str, root: str, out: str) -> DataFrame:
    """Build the processed table at ``out`` from headed CSV detection files under ``downloads``.

    Weather is the stored table with newly fetched sites added; sites, weather and payloads come from
    ``root``.  Returns the date, city, label and derived features of the written rows.
    """
    detections = sinks.read_csv_typed(spark, downloads, S.DETECTION_SCHEMA)
    weather = load_new_site_weather(spark, root)
    facts = FTB.processed_by_day(FTB.tagged(detections, tables.read_sites(spark, root)), weather)
    FTB.write_processed(facts, out, mode="errorifexists")
    return spark.read.parquet(out).select("date", "city", "in_modis", *S.DERIVED_FEATURES)


# Reports.

def intensity_by_city_year(spark, root):
    return R.intensity_by_city_year(facts(spark, root))


def intensity_long_form(spark, root):
    return R.long_form(intensity_by_city_year(spark, root), ["year", "city"], R.INTENSITY_METRICS)


def conditions_by_city_year(spark, root):
    return R.conditions_by_city_year(processed(spark, root))


def conditions_long_form(spark, root):
    return R.long_form(conditions_by_city_year(spark, root), ["year", "city"], R.CONDITION_METRICS)


def dryness_median(spark, root):
    return R.dryness_median(facts(spark, root))


def risk_by_dryness_precip(spark, root):
    return R.risk_by_dryness_precip(processed(spark, root))


def brightness_by_soil_humidity(spark, root):
    return R.brightness_by_soil_humidity(facts(spark, root))


def max_intensity_by_wind(spark, root):
    return R.max_intensity_by_wind(facts(spark, root))


def wind_matrix(spark, root):
    return R.wind_matrix(max_intensity_by_wind(spark, root))


def pairwise_distributions(spark, root):
    return R.pairwise_distributions(facts(spark, root))


def fire_days_by_city(spark, root):
    return R.fire_days_by_city(facts(spark, root))


def fire_days_by_year(spark, root):
    return R.fire_days_by_year(facts(spark, root))


def fire_days_by_city_year(spark, root):
    return R.fire_days_by_city_year(facts(spark, root))


def fire_days_matrix(spark, root):
    """Distinct fire days as a year x city matrix, one column per site."""
    cities = [r[0] for r in tables.read_sites(spark, root).select("city").distinct().orderBy("city").collect()]
    return R.fire_days_matrix(fire_days_by_city_year(spark, root), cities)


def fire_season_bounds(spark, root):
    """First and last fire day, fire days and season length per city and year."""
    return R.fire_season_bounds(facts(spark, root))


def weather_gap_report(spark, root):
    """Runs of missing weather days per site inside its loaded period."""
    return WX.weather_gaps(tables.read_weather(spark, root))


def daily_detection_counts(spark, root):
    return R.daily_detection_counts(facts(spark, root))


def yearly_climate(spark, root):
    return R.yearly_climate(facts(spark, root))


def yearly_climate_by_day(spark, root):
    return R.yearly_climate_by_day(tables.read_weather(spark, root))


def fire_year_anomalies(spark, root):
    return R.fire_year_anomalies(facts(spark, root), tables.read_weather(spark, root))


def weather_before_fires(spark, root, days: int = 30):
    return R.weather_before_fires(fire_episodes(spark, root), tables.read_weather(spark, root), days)


def fire_climate_trend(spark, root):
    return R.fire_climate_trend(facts(spark, root))


def mean_yearly_peak_intensity(spark, root):
    return R.mean_yearly_peak_intensity(facts(spark, root))


def yearly_peak_rows(spark, root):
    return R.yearly_peak_rows(processed(spark, root))


def city_year_profile(spark, root, cities=None, years=R.DEFAULT_YEARS):
    return R.city_year_profile(facts(spark, root), cities, years)


def compare_years(spark, root, years=R.DEFAULT_YEARS):
    return R.compare_years(city_year_profile(spark, root, None, years), years)


def compare_years_scaled(spark, root, years=R.DEFAULT_YEARS):
    return R.compare_years_scaled(city_year_profile(spark, root, None, years), years)


def fire_definition_agreement(spark, root):
    return R.fire_definition_agreement(facts(spark, root))


def drought_index(spark, root):
    return R.drought_index(processed(spark, root))


def largest_daily_extent(spark, root):
    return R.largest_daily_extent(facts(spark, root))


def fire_clusters(spark, root):
    """Individual fires anywhere; every detection is first written with the key of its fire."""
    valid = tables.materialize(validate_detections(spark, root), "validated")
    return clusters.fire_summary(tables.materialize(clusters.with_fire(valid), "detections-by-fire"))


def propose_sites(spark, root, k: int = 10):
    """The places most worth adding as sites: those with the most detections that no site covers yet."""
    return coverage.propose_sites(spatial.outside_sites(validate_detections(spark, root), tables.read_sites(spark, root)), k)


# April to October of every year, and all years together.
DRYNESS_PERIODS = [*((dt.date(y, 4, 1), dt.date(y, 10, 31)) for y in range(2006, 2024)),
                   (dt.date(2006, 1, 1), dt.date(2023, 12, 31))]


def dryness_by_period(spark, root, periods=DRYNESS_PERIODS):
    """Median dryness of each site over runs of months, from monthly summaries that are stored once."""
    stored = tables.materialize(
        summaries.monthly_summary(facts(spark, root), "city", "new_dryness_index"), "monthly-dryness")
    return summaries.period_medians(stored, "city", periods)


# Episodes.

def fire_episodes(spark, root, max_gap: int = 1):
    return EP.fire_episodes(R.fire_rows(facts(spark, root)), max_gap)


def staged_fire_rows(spark, root):
    """Fire rows with the columns the episode jobs use, written once to the work folder."""
    return tables.materialize(R.fire_rows(facts(spark, root)).select(
        "city", "date", "latitude", "longitude", "new_fire_intensity"), "fire-rows")


def _episode_rows(spark, root, max_gap: int = 1):
    fire = staged_fire_rows(spark, root)
    return EP.rows_with_episode(fire, EP.fire_episodes(fire, max_gap))


def episode_points(spark, root, max_gap: int = 1):
    return EP.episode_points(_episode_rows(spark, root, max_gap))


def episode_point_counts(spark, root, max_gap: int = 1):
    return EP.episode_point_counts(_episode_rows(spark, root, max_gap))


def episode_hull_area(spark, root, max_gap: int = 1):
    return EP.episode_hull_area(_episode_rows(spark, root, max_gap))


def episode_spread_rate(spark, root, max_gap: int = 1):
    """Fire episodes ranked by their largest daily growth; the growth of every day is written as a table first."""
    return EP.episode_spread_rate(tables.materialize(EP.episode_growth(_episode_rows(spark, root, max_gap)), "growth"))


def largest_fire_area(spark, root, max_gap: int = 1):
    return episode_hull_area(spark, root, max_gap).groupBy("city").agg(
        F.max("hull_area").alias("largest_fire_area"))


def city_year_fire_summary(spark, root, max_gap: int = 1):
    """Per city and year: detections, fire days, peak intensity, episodes begun and their largest area."""
    fire = staged_fire_rows(spark, root)
    rows = tables.materialize(EP.rows_with_episode(fire, EP.fire_episodes(fire, max_gap)), "episode-rows")
    per_year = fire.withColumn("year", F.year("date")).groupBy("city", "year").agg(
        F.count(F.lit(1)).cast("long").alias("n_detections"),
        F.count_distinct("date").cast("long").alias("fire_days"),
        F.max("new_fire_intensity").alias("max_intensity"),
    )
    episodes = EP.episode_spans(rows).join(EP.episode_hull_area(rows), ["city", "group_id"]) \
        .withColumn("year", F.year("first_date")).groupBy("city", "year").agg(
            F.count(F.lit(1)).cast("long").alias("n_episodes"),
            F.max("hull_area").alias("largest_area"))
    return per_year.join(episodes, ["city", "year"], "left").select(
        "city", F.col("year").cast("int"), "n_detections", "fire_days", "max_intensity",
        F.coalesce("n_episodes", F.lit(0)).cast("long").alias("n_episodes"),
        F.coalesce("largest_area", F.lit(0.0)).alias("largest_area"),
    )


# Profiling.

def null_counts(spark, root):
    return stats.null_counts(processed(spark, root))


def class_balance(spark, root):
    return stats.class_balance(facts(spark, root), "in_modis")


def frp_histogram(spark, root, bins: int = 50):
    return stats.histogram(facts(spark, root), "frp", bins)


def frp_skewness(spark, root):
    return stats.sample_skewness(facts(spark, root), "frp")


def approx_frp_quantiles(spark, root, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000):
    """Approximate frp quantiles per acquisition year over all landed rows with a valid day."""
    from emberline.functions import parsing as P
    rows = tables.read_detections(spark, root).select(
        F.year(P.strict_detection_day("acq_date")).alias("year"), "frp"
    ).where(F.col("year").isNotNull())
    return stats.approx_quantiles(rows, "frp", list(qs), accuracy, by=["year"]).select(
        F.col("year").cast("int"), F.col("q").cast("double"), F.col("value").cast("double"),
        F.col("n").cast("long"))


# Validated detections tagged with sites (the final state of the detection stream).

def validated_tagged(spark, root):
    """Distinct valid detections tagged with every site box containing them."""
    from emberline.operators import spatial
    from emberline.streaming.detections import TAGGED_STREAM_COLUMNS
    valid = validate_detections(spark, root)
    return spatial.tag_sites(valid, tables.read_sites(spark, root)).select(*TAGGED_STREAM_COLUMNS)


def approx_fire_days_by_city_year(spark, root):
    """Distinct fire days per city and year with a fixed-size day bitmap per group."""
    return stats.distinct_days_by_year(validated_tagged(spark, root), ["city"], "acq_date").withColumnRenamed(
        "n_days", "approx_fire_days")
