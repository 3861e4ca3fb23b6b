"""Reports over the processed fire-weather fact table.

Every report is a lazy aggregation over ``processed`` (see ``plans.fact_table``).
Three definitions of "fire" are in use, each by the reports that the analyses
were written with:

* ``in_modis``         -- the combined table's label (a real, complete detection)
* ``wildfire``         -- instrument is MODIS (trimmed, any case)
* ``fire_occurrence``  -- positive fire intensity

Group keys of the reports are small (city x year, bands), so partial
aggregation keeps every shuffle small however skewed the cities and days are.
Joins back to the fact table use a broadcast only where the small side is
bounded by construction (one row per calendar year).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions import features as FT
from emberline.functions import parsing as P
from emberline.operators import stats
from emberline.sources import schemas as S
from emberline.sources.tables import materialize

INTENSITY_METRICS = ["avg_brightness", "avg_intensity"]
CONDITION_METRICS = ["avg_dryness", "avg_precipitation", "avg_humidity", "avg_risk"]
PROFILE_METRICS = [
    "avg_temperature", "avg_dryness", "avg_precipitation", "avg_sunshine",
    "avg_daylight", "avg_et0", "avg_humidity",
]
# Profile metrics shown on a log scale when two years are compared.
LOG_SCALED_METRICS = ["avg_sunshine", "avg_daylight", "avg_humidity"]
PAIRWISE_COLUMNS = ["sunshine_duration", "daylight_duration", "new_dryness_index", "temperature_2m_mean"]
DEFAULT_YEARS = (2020, 2021)


def fire_rows(processed: DataFrame) -> DataFrame:
    """Rows labelled ``in_modis`` with a known date."""
    return processed.where(F.col("in_modis") & F.col("date").isNotNull())


def wildfire_rows(processed: DataFrame) -> DataFrame:
    """Rows whose instrument is MODIS, with a known date."""
    return processed.where((P.is_modis("instrument") == 1) & F.col("date").isNotNull())


def _year(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.year("date"))


# Intensity and conditions of fire rows.

def intensity_by_city_year(processed: DataFrame) -> DataFrame:
    return _year(fire_rows(processed)).groupBy("year", "city").agg(
        F.avg("brightness").alias("avg_brightness"),
        F.avg("new_fire_intensity").alias("avg_intensity"),
    )


def conditions_by_city_year(processed: DataFrame) -> DataFrame:
    return _year(fire_rows(processed)).groupBy("year", "city").agg(
        F.avg("new_dryness_index").alias("avg_dryness"),
        F.avg("new_cumulative_precipitation").alias("avg_precipitation"),
        F.avg("new_relative_humidity").alias("avg_humidity"),
        F.avg("new_fire_risk").alias("avg_risk"),
    )


def long_form(df: DataFrame, ids: list[str], metrics: list[str]) -> DataFrame:
    """One row per id and metric: ``Metric`` names the column, ``Value`` holds it (NULLs kept)."""
    return df.unpivot(ids, metrics, "Metric", "Value").select(
        *ids, "Metric", F.col("Value").cast("double"))


# Dryness, precipitation, soil, humidity and wind classes.

def dryness_median(processed: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median of the dryness index (rank error at most n / accuracy) and n."""
    return processed.where(F.col("new_dryness_index").isNotNull()).agg(
        F.percentile_approx("new_dryness_index", 0.5, accuracy).alias("median"),
        F.count(F.lit(1)).alias("n_values"),
    ).select(F.col("median").cast("double"), F.col("n_values").cast("long"))


def risk_by_dryness_precip(processed: DataFrame) -> DataFrame:
    """Average fire risk by dryness class (exact lower median split) and precipitation class."""
    rows = materialize(processed.select(
        "new_dryness_index", "new_cumulative_precipitation", "new_fire_risk"), "risk-input")
    median, _ = stats.exact_lower_quantile(rows, "new_dryness_index", 0.5)
    m = F.lit(median).cast("double")
    return rows.groupBy(
        FT.dryness_band("new_dryness_index", m).alias("dryness_c"),
        FT.precipitation_band("new_cumulative_precipitation").alias("cp_c"),
    ).agg(F.avg("new_fire_risk").alias("avg_risk"))


def brightness_by_soil_humidity(processed: DataFrame) -> DataFrame:
    return processed.groupBy(
        FT.soil_band("new_soil_moisture").alias("soil_category"),
        FT.humidity_band("new_relative_humidity").alias("humidity_category"),
    ).agg(F.avg("brightness").alias("avg_brightness"))


def max_intensity_by_wind(processed: DataFrame) -> DataFrame:
    return processed.groupBy(
        FT.wind_speed_band("wind_speed_10m_max").alias("wind_speed_category"),
        FT.wind_gust_band("wind_gusts_10m_max").alias("wind_gust_category"),
    ).agg(F.max("new_fire_intensity").alias("max_intensity"))


def wind_matrix(by_wind: DataFrame) -> DataFrame:
    """Speed class by gust class matrix of maximum intensity; the NULL gust class is ``no_gust``."""
    g = F.col("wind_gust_category")
    cells = {
        "high_gust": g == "High Gust Speed",
        "medium_gust": g == "Medium Gust Speed",
        "low_gust": g == "Low Gust Speed",
        "no_gust": g.isNull(),
    }
    return by_wind.groupBy("wind_speed_category").agg(
        *[F.max(F.when(cond, F.col("max_intensity"))).alias(name) for name, cond in cells.items()])


def pairwise_distributions(processed: DataFrame, columns: list[str] | None = None, bins: int = 10) -> DataFrame:
    """Binned joint counts of each ordered column pair (x at or before y), per fire occurrence.

    Bounds come from one aggregation; the pairs are then counted in a single
    pass by exploding each row into its pair cells before a partial aggregation.
    """
    columns = columns or PAIRWISE_COLUMNS
    processed = materialize(processed.select("new_fire_intensity", *columns), "pairwise-input")
    bounds = processed.agg(*[F.min(c).alias(f"{c}__lo") for c in columns],
                           *[F.max(c).alias(f"{c}__hi") for c in columns]).first()
    binned = processed.select(
        FT.fire_occurrence("new_fire_intensity").alias("fire_occurrence"),
        *[stats.equal_width_bin(F.col(c), bounds[f"{c}__lo"], bounds[f"{c}__hi"], bins).alias(c)
          for c in columns],
    )
    cells = [
        F.struct(F.lit(x).alias("x_column"), F.lit(y).alias("y_column"),
                 F.col(x).alias("x_bin"), F.col(y).alias("y_bin"))
        for i, x in enumerate(columns) for y in columns[i:]
    ]
    return (
        binned.select("fire_occurrence", F.inline(F.array(*cells)))
        .where(F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull())
        .groupBy("fire_occurrence", "x_column", "y_column", "x_bin", "y_bin")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("fire_occurrence").cast("int"), "x_column", "y_column",
                F.col("x_bin").cast("int"), F.col("y_bin").cast("int"), F.col("n").cast("long"))
    )


# Fire days.

def fire_days_by_city(processed: DataFrame) -> DataFrame:
    rows = processed.where(P.is_modis("instrument") == 1)
    return rows.groupBy("city").agg(F.count_distinct("date").alias("wildfire_days")).select(
        "city", F.col("wildfire_days").cast("long"))


def fire_days_by_year(processed: DataFrame) -> DataFrame:
    days = _year(wildfire_rows(processed)).select("year", "date", "city").distinct()
    return days.groupBy("year").agg(F.count(F.lit(1)).cast("long").alias("unique_wildfire_days"))


def fire_days_by_city_year(processed: DataFrame) -> DataFrame:
    days = _year(wildfire_rows(processed)).select("year", "city", "date").distinct()
    return days.groupBy("year", "city").agg(F.count(F.lit(1)).cast("long").alias("unique_wildfire_days"))


def fire_days_matrix(by_city_year: DataFrame, cities: list[str] | None = None) -> DataFrame:
    """Fire days as a year x city matrix; a city without fire days in a year is NULL.

    Listing ``cities`` fixes the columns and spares Spark a pass to find them.
    """
    grouped = by_city_year.groupBy("year")
    pivoted = grouped.pivot("city", cities) if cities is not None else grouped.pivot("city")
    return pivoted.agg(F.first("unique_wildfire_days"))


def daily_detection_counts(processed: DataFrame) -> DataFrame:
    return _year(wildfire_rows(processed)).groupBy("year", "date", "city").agg(
        F.count(F.lit(1)).cast("long").alias("daily_wildfire_count"))


YEARLY_CLIMATE_INPUTS = ["temperature_2m_mean", "precipitation_sum"]


def yearly_climate(processed: DataFrame) -> DataFrame:
    return _year(processed.where(F.col("date").isNotNull())).groupBy("year").agg(
        F.avg("temperature_2m_mean").alias("avg_temperature"),
        F.avg("precipitation_sum").alias("avg_precipitation"),
    )


def yearly_climate_by_day(weather: DataFrame) -> DataFrame:
    """Yearly climate in which each city-day counts once, however many detections or copies it has."""
    days = (weather.select("city", P.utc_day("date").alias("day"), *YEARLY_CLIMATE_INPUTS, *[
                c for c in weather.columns if c not in {"city", "date", *YEARLY_CLIMATE_INPUTS}]).distinct()
            .groupBy("city", "day").agg(*[F.avg(c).alias(c) for c in YEARLY_CLIMATE_INPUTS]))
    return days.where(F.col("day").isNotNull()).groupBy(F.year("day").alias("year")).agg(
        F.avg("temperature_2m_mean").alias("avg_temperature"), F.avg("precipitation_sum").alias("avg_precipitation"),
        F.count("*").alias("n_city_days"))


# What makes a day unusual: each value is a measure, or the first of two measures divided by the second.
WEATHER_VALUES = {
    "temperature": ["temperature_2m_mean"],
    "precipitation": ["precipitation_sum"],
    "dryness": ["shortwave_radiation_sum", "et0_fao_evapotranspiration"],
    "wind": ["wind_speed_10m_max"],
}


def weather_departures(weather: DataFrame, values: list[str]) -> DataFrame:
    """Per city and day, how far some of ``WEATHER_VALUES`` lie from normal.

    A day's normal is the city's mean over all days of the same calendar month; a day with several
    distinct weather rows counts once, with their mean.
    """
    measures = [m for v in values for m in WEATHER_VALUES[v]]
    days = (weather.withColumn("day", P.utc_day("date")).where(F.col("day").isNotNull()).distinct()
            .groupBy("city", "day").agg(*[F.avg(c).alias(c) for c in measures]))
    month = Window.partitionBy("city", F.month("day"))
    found = {v: F.col(m[0]) if len(m) == 1 else F.try_divide(*m) for v, m in ((v, WEATHER_VALUES[v]) for v in values)}
    return days.select("city", "day", *[c.alias(v) for v, c in found.items()]).withColumns(
        {v: F.col(v) - F.avg(v).over(month) for v in values})


def fire_year_anomalies(processed: DataFrame, weather: DataFrame) -> DataFrame:
    """How far each site's year departs from normal in fire days, temperature, precipitation and dryness.

    Weather departs as in ``weather_departures``.  A year's fire days are compared with the city's
    mean over its years with weather.
    """
    values = ["temperature", "precipitation", "dryness"]
    years = (weather_departures(weather, values).groupBy("city", F.year("day").alias("year"))
             .agg(*[F.round(F.avg(c), 6).alias(f"{c}_anomaly") for c in values]))
    fires = fire_rows(processed).groupBy("city", F.year("date").alias("year")).agg(
        F.count_distinct("date").alias("fire_days"))
    return years.join(fires, ["city", "year"], "left").na.fill(0, ["fire_days"]).select(
        "city", "year", "fire_days",
        F.round(F.col("fire_days") - F.avg("fire_days").over(Window.partitionBy("city")), 6).alias("fire_days_anomaly"),
        *[f"{c}_anomaly" for c in values])


def weather_before_fires(episodes: DataFrame, weather: DataFrame, days: int = 30) -> DataFrame:
    """Mean departure of the weather from normal on each of the ``days`` days before fires break out.

    ``episodes`` has the fire days of each episode (city, date, group_id); an outbreak is an episode's
    first day.  Every outbreak weighs the same, and one without weather on a day is left out of that day.
    """
    outbreaks = episodes.groupBy("city", "group_id").agg(F.min("date").alias("outbreak"))
    before = outbreaks.select("city", F.explode(F.sequence(F.lit(0), F.lit(days))).alias("days_before"), "outbreak").select(
        "city", "days_before", F.date_sub("outbreak", F.col("days_before")).alias("day"))
    means = before.join(weather_departures(weather, list(WEATHER_VALUES)), ["city", "day"]).groupBy("days_before").agg(
        F.count("*").alias("n_outbreaks"), *[F.avg(c).alias(f"{c}_anomaly") for c in WEATHER_VALUES])
    every = weather.sparkSession.range(days + 1).select(F.col("id").cast("int").alias("days_before"))
    return every.join(means, "days_before", "left").na.fill(0, ["n_outbreaks"])


def fire_climate_trend(processed: DataFrame) -> DataFrame:
    """Fire days and climate per year in one aggregation (fire-free years give 0 days)."""
    dated = _year(processed.where(F.col("date").isNotNull()))
    fire_day = F.when(P.is_modis("instrument") == 1, F.struct("date", "city"))
    return dated.groupBy("year").agg(
        F.count_distinct(fire_day).cast("long").alias("unique_wildfire_days"),
        F.avg("temperature_2m_mean").alias("avg_temperature"),
        F.avg("precipitation_sum").alias("avg_precipitation"),
    )


# Peaks.

def mean_yearly_peak_intensity(processed: DataFrame) -> DataFrame:
    peaks = _year(processed.where(F.col("date").isNotNull())).groupBy("city", "year").agg(
        F.max("new_fire_intensity").alias("_peak"))
    return peaks.groupBy("city").agg(F.avg("_peak").alias("average_largest_fire_intensity"))


def yearly_peak_rows(processed: DataFrame) -> DataFrame:
    """Every row reaching its year's largest intensity; ties all kept.

    The per-year maxima hold one row per calendar year, so broadcasting them is
    bounded by construction and the fact table is not shuffled.
    """
    rows = materialize(_year(processed.where(
        F.col("date").isNotNull() & F.col("new_fire_intensity").isNotNull())).select(
        "year", "city", "date", "latitude", "longitude", "new_fire_intensity"), "peak-input")
    peaks = rows.groupBy("year").agg(F.max("new_fire_intensity").alias("max_intensity"))
    return rows.join(F.broadcast(peaks), "year").where(
        F.col("new_fire_intensity") == F.col("max_intensity")
    ).select(F.col("year").cast("int"), "city", "date", "latitude", "longitude", "max_intensity")


# City-year weather profiles.

def city_year_profile(processed: DataFrame, cities: list[str] | None = None,
                      years: tuple[int, ...] | list[int] = DEFAULT_YEARS) -> DataFrame:
    rows = processed.where(F.col("date").isNotNull())
    if cities is not None:
        rows = rows.where(F.col("city").isin(list(cities)))
    # A date range, unlike year(date), can be pushed down to a year-partitioned scan.
    years = sorted(set(int(y) for y in years))
    in_years = None
    for y in years:
        cond = F.col("date").between(F.lit(f"{y}-01-01").cast("date"), F.lit(f"{y}-12-31").cast("date"))
        in_years = cond if in_years is None else in_years | cond
    rows = rows.where(in_years)
    return _year(rows).groupBy("city", "year").agg(
        F.avg("temperature_2m_mean").alias("avg_temperature"),
        F.avg("new_dryness_index").alias("avg_dryness"),
        F.avg("precipitation_sum").alias("avg_precipitation"),
        F.avg("sunshine_duration").alias("avg_sunshine"),
        F.avg("daylight_duration").alias("avg_daylight"),
        F.avg("et0_fao_evapotranspiration").alias("avg_et0"),
        F.avg("new_relative_humidity").alias("avg_humidity"),
    ).select("city", F.col("year").cast("int"), *PROFILE_METRICS)


def compare_years(profile: DataFrame, years: tuple[int, ...] | list[int] = DEFAULT_YEARS) -> DataFrame:
    """One row per city with a ``<year>_<metric>`` column per year and metric."""
    return profile.groupBy("city").agg(*[
        F.max(F.when(F.col("year") == y, F.col(m))).alias(f"{y}_{m}")
        for y in years for m in PROFILE_METRICS
    ])


def compare_years_scaled(profile: DataFrame, years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """One row per city and metric with both years' values; some metrics as ln(1 + x)."""
    first, second = years
    long = profile.unpivot(["city", "year"], PROFILE_METRICS, "metric", "_v")
    scaled = F.when(F.col("metric").isin(LOG_SCALED_METRICS), F.log1p("_v")).otherwise(F.col("_v"))
    return long.withColumn("_v", scaled).groupBy("city", "metric").agg(
        F.max(F.when(F.col("year") == first, F.col("_v"))).alias(f"value_{first}"),
        F.max(F.when(F.col("year") == second, F.col("_v"))).alias(f"value_{second}"),
    )


# Comparisons of definitions and row-level indices.

def fire_definition_agreement(processed: DataFrame) -> DataFrame:
    return processed.groupBy(
        "in_modis",
        P.is_modis("instrument").cast("int").alias("wildfire"),
        FT.fire_occurrence("new_fire_intensity").cast("int").alias("fire_occurrence"),
    ).agg(F.count(F.lit(1)).cast("long").alias("n_rows"))


def drought_index(processed: DataFrame) -> DataFrame:
    """(m - rolling precipitation) / m per row, m being the city's mean daily precipitation.

    The per-city means hold one row per city; the join is left to the planner,
    which broadcasts them when small.
    """
    processed = materialize(processed.select(
        "city", "date", "precipitation_sum", "new_cumulative_precipitation"), "drought-input")
    means = processed.groupBy("city").agg(F.avg("precipitation_sum").alias("_m"))
    return processed.join(means, "city").select(
        "city", "date", "new_cumulative_precipitation",
        F.try_divide(F.col("_m") - F.col("new_cumulative_precipitation"), F.col("_m"))
        .alias("new_drought_index"),
    )


def largest_daily_extent(processed: DataFrame) -> DataFrame:
    daily = fire_rows(processed).groupBy("city", "date").agg(
        ((F.max("latitude") - F.min("latitude")) * (F.max("longitude") - F.min("longitude")))
        .alias("_extent"))
    return daily.groupBy("city").agg(
        F.max("_extent").alias("largest_daily_extent"),
        F.max_by(F.col("date"), F.struct(F.col("_extent"), -F.unix_date("date"))).alias("extent_date"),
    )


def fact_columns() -> list[str]:
    return list(S.PROCESSED_COLUMNS)


def fire_season_bounds(processed: DataFrame) -> DataFrame:
    """Per city and year: first and last fire day, distinct fire days and the season's length in days."""
    return _year(fire_rows(processed)).groupBy("city", "year").agg(
        F.min("date").alias("first_fire_day"),
        F.max("date").alias("last_fire_day"),
        F.count_distinct("date").cast("long").alias("fire_days"),
    ).select("city", F.col("year").cast("int"), "first_fire_day", "last_fire_day", "fire_days",
             (F.datediff("last_fire_day", "first_fire_day") + 1).alias("season_days"))
