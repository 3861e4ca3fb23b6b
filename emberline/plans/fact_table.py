"""The fire-weather fact table, from raw tables to the processed feature table.

``tagged``     detections inside site boxes, one row per (detection, site)
``combined``   tagged detections fully joined with site weather, filled and labelled
``processed``  combined rows with the eleven derived fire-weather features

Each step is a lazy DataFrame; the reports and models build on ``processed``.
A production run writes ``processed`` once, partitioned by year, and points
the reports at the written table (see :func:`write_processed`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.functions import features as FT
from emberline.functions import parsing as P
from emberline.operators import joins, rolling, spatial
from emberline.sources import schemas as S
from emberline.sources import tables


def tagged(detections: DataFrame, sites: DataFrame) -> DataFrame:
    """Detections tagged with every site whose box contains them (15 columns + city)."""
    return spatial.tag_sites(detections.select(*S.DETECTION_COLUMNS), sites)


# Largest number of rows one city may have for its rolling sum to run as one
# sorted window in one task; larger cities use the range-partitioned plan.
SINGLE_TASK_ROWS = 2_000_000


def processed(combined: DataFrame, daylight_divisor: float = 24.0, partitions: int | None = None,
              city_rows_bound: int | None = None) -> DataFrame:
    """Combined rows with the eleven derived features, in ``PROCESSED_COLUMNS`` order.

    ``city_rows_bound`` is an upper bound on the rows of any one city.  When it
    is known and at most ``SINGLE_TASK_ROWS``, the rolling sum is one window per
    city.  Otherwise the range-partitioned plan of ``operators.rolling`` is used,
    which splits a hot city over ``partitions`` balanced parts; it reads the
    combined rows more than once (key sampling, then the shuffle), so they are
    first written once to the shared work folder and the joins behind them run
    once.
    """
    if city_rows_bound is not None and city_rows_bound <= SINGLE_TASK_ROWS:
        with_rolling = rolling.rolling_sum_rows_simple(
            combined, value="precipitation_sum", out="new_cumulative_precipitation", rows=7)
    else:
        kwargs = {} if partitions is None else {"partitions": partitions}
        combined = tables.materialize(combined, "combined")
        with_rolling = rolling.rolling_sum_rows(
            combined, value="precipitation_sum", out="new_cumulative_precipitation", rows=7, **kwargs)
    return with_rolling.withColumns(FT.row_features(daylight_divisor)).select(*S.PROCESSED_COLUMNS)


# The rolling sum reaches over a row and the six before it.
ROWS_BEFORE = 6


def site_days(detections: DataFrame, weather: DataFrame) -> DataFrame:
    """The weather of every site and day that has weather or detections, one row per different weather row.

    ``_day_key`` numbers the days (also the one of detections without a date), ``_sixth`` is the place of the
    day's sixth detection in row order (NULL without detections), ``_mixed`` marks days with several weather rows.
    """
    key = ["city", "_day_key"]
    first = Window.partitionBy(*key).orderBy("latitude", "longitude")
    # Each task drops all but its own first places of a day before the shuffle, so a day with very many detections is no burden.
    sixth = detections.select(*key, "latitude", "longitude").withColumn("_rank", F.rank().over(first)).where(
        F.col("_rank") <= ROWS_BEFORE).groupBy(*key).agg(F.max(F.struct("latitude", "longitude")).alias("_sixth"))
    known = joins.weather_days(weather).withColumnRenamed("_wcity", "city").withColumn("_day_key", F.unix_date("_wday"))
    known = known.withColumn("_mixed", F.count(F.lit(1)).over(Window.partitionBy(*key)) > 1)
    return known.join(sixth, key, "full").withColumn("_mixed", F.coalesce("_mixed", F.lit(False)))


def processed_by_day(tagged: DataFrame, weather: DataFrame, daylight_divisor: float = 24.0) -> DataFrame:
    """The rows of ``processed(combine_fire_weather(tagged, weather))``, with few of them put in order.

    All detections of a day share its weather.  From the seventh row of a day on, the rolling sum is
    therefore seven times the day's precipitation, whatever the order.  Only the first rows of each day
    are ordered, and all rows of the rare days with several different weather rows.  The others are
    joined with their weather and neither shuffled again nor written.
    """
    detections = tagged.withColumn("_day", P.detection_day("acq_date")).withColumn(
        "_day_key", F.coalesce(F.unix_date("_day"), F.lit(-(2 ** 31))))
    # Written once: a table of the weather's size that three steps read.
    days = tables.materialize(site_days(detections, weather), "site-days")
    found = detections.join(days.drop("_wday"), ["city", "_day_key"]).select(
        F.col("_day").alias("date"), "city", "weather_latitude", "weather_longitude", *S.FACT_MEASURES,
        *S.FACT_DETECTION_COLUMNS,
        (~F.col("_mixed") & (F.struct("latitude", "longitude") > F.col("_sixth"))).alias("_settled"))
    rows = joins.label_rows(joins.fill_sentinels(found))
    unburnt = days.where(F.col("_sixth").isNull()).select(
        F.col("_wday").alias("date"), "city", "weather_latitude", "weather_longitude", *S.FACT_MEASURES,
        *[F.lit(None).cast(tagged.schema[c].dataType).alias(c) for c in S.FACT_DETECTION_COLUMNS])

    ordered = rows.where(~F.col("_settled")).drop("_settled").unionByName(joins.label_rows(joins.fill_sentinels(unburnt)))
    # Without mixed days a site has a few ordered rows per calendar day; with them it may have any number.
    sums = rolling.rolling_sum_rows_simple if days.where("_mixed").isEmpty() else rolling.rolling_sum_rows
    total = F.col("precipitation_sum")
    for _ in range(ROWS_BEFORE):  # added up as the window does, so that the last digits agree
        total = total + F.col("precipitation_sum")
    settled = rows.where("_settled").drop("_settled").withColumn("new_cumulative_precipitation", total)
    return sums(ordered, rows=ROWS_BEFORE + 1).unionByName(settled).withColumns(
        FT.row_features(daylight_divisor)).select(*S.PROCESSED_COLUMNS)


# Jobs over a folder of raw tables (sites, detections, weather, weather_payloads).

def tagged_from(spark: SparkSession, root: str) -> DataFrame:
    return tagged(tables.read_detections(spark, root), tables.read_sites(spark, root))


def combined_from(spark: SparkSession, root: str) -> DataFrame:
    return joins.combine_fire_weather(tagged_from(spark, root), tables.read_weather(spark, root))


def city_rows_bound(detections: DataFrame, weather: DataFrame) -> int:
    """An upper bound on the combined rows of any one city.

    A city holds at most every detection, each joined with the most weather
    rows any city-day has, plus all weather rows.  The detection count comes
    from Parquet footers; the weather statistics are one small aggregation
    (raw row counts, which bound the de-duplicated ones).
    """
    per_day, total = _weather_day_stats(weather)
    return detections.count() * per_day + total


_DAY_STATS: dict = {}


def _weather_day_stats(weather: DataFrame) -> tuple[int, int]:
    """(most rows of one city-day, total rows) of a weather table, remembered per input files.

    The bound only selects between two exact plans, so a remembered value can
    at worst pick the slower plan, never change a result.
    """
    key = tuple(sorted(weather.inputFiles()))
    if key not in _DAY_STATS:
        w = weather.groupBy("city", P.utc_day("date").alias("day")).agg(F.count(F.lit(1)).alias("n"))
        stats = w.agg(F.max("n").alias("per_day"), F.sum("n").alias("total")).first()
        _DAY_STATS[key] = (max(1, stats["per_day"] or 0), stats["total"] or 0)
    return _DAY_STATS[key]


def processed_of(detections: DataFrame, sites: DataFrame, weather: DataFrame) -> DataFrame:
    """The processed table of landed detections, by the plan that suits its size; both give the same rows."""
    bound = city_rows_bound(detections, weather)
    found = tagged(detections, sites)
    if bound > SINGLE_TASK_ROWS:
        return processed_by_day(found, weather)
    return processed(joins.combine_fire_weather(found, weather), city_rows_bound=bound)


def processed_from(spark: SparkSession, root: str) -> DataFrame:
    return processed_of(tables.read_detections(spark, root), tables.read_sites(spark, root), tables.read_weather(spark, root))


def row_features_from(spark: SparkSession, root: str) -> DataFrame:
    """The processed columns that a row gives by itself: all but the rolling precipitation.

    No rows are ordered or written, whatever the size of the tables.
    """
    return combined_from(spark, root).withColumns(FT.row_features(24.0)).select(
        *[c for c in S.PROCESSED_COLUMNS if c != "new_cumulative_precipitation"])


def enriched_from(spark: SparkSession, root: str) -> DataFrame:
    return joins.enrich_detections(tagged_from(spark, root), tables.read_weather(spark, root))


def with_year(df: DataFrame, date: str = "date") -> DataFrame:
    return df.withColumn("year", F.year(date))


def write_processed(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the processed table as Parquet partitioned by year.

    No shuffle is added for the write: each task writes one file per year it
    holds, so a hot year is spread over many writers.  Reports that filter on
    year read only the matching folders.
    """
    with_year(df).write.mode(mode).partitionBy("year").parquet(path)
