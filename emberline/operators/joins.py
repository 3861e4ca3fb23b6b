"""Joins of tagged detections with site weather by city and day.

The detection day comes from the ``acq_date`` text; the weather day is the UTC
calendar day of ``weather.date``.  Weather rows that are exact copies count once.

A full outer join on (city, day) would shuffle every detection to the task of
its city-day, and one city-day can hold a tenth of all rows.  The combined table
is therefore built as

    tagged LEFT JOIN weather            (every detection, matched or not)
    UNION ALL
    weather LEFT ANTI JOIN tagged days  (weather days without any detection)

The left join keeps the detections as the streamed side, so adaptive execution
can split a hot city-day (or broadcast the weather side when it is small), and
the anti join only needs the distinct tagged (city, day) pairs, which partial
aggregation reduces before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions import parsing as P
from emberline.sources import schemas as S


def weather_days(weather: DataFrame) -> DataFrame:
    """De-duplicated weather with ``_wday`` (UTC day) and prefixed coordinates."""
    return (
        weather.dropDuplicates()
        .select(
            P.utc_day("date").alias("_wday"),
            F.col("city").alias("_wcity"),
            F.col("latitude").alias("weather_latitude"),
            F.col("longitude").alias("weather_longitude"),
            *S.WEATHER_MEASURES,
        )
    )


def _with_day(tagged: DataFrame) -> DataFrame:
    return tagged.withColumn("_day", P.detection_day("acq_date"))


def enrich_detections(tagged: DataFrame, weather: DataFrame) -> DataFrame:
    """Every tagged detection with its city-day weather (NULL weather when none matches)."""
    w = weather_days(weather)
    d = _with_day(tagged)
    joined = d.join(
        w, (d["_day"] == w["_wday"]) & (d["city"] == w["_wcity"]), "left")
    return joined.select(
        "latitude", "longitude", "brightness", "scan", "track",
        F.col("_day").alias("acq_date"),
        "acq_time", "satellite", "instrument", "confidence", "version",
        "bright_t31", "frp", "daynight", "type", "city",
        "weather_latitude", "weather_longitude", *S.WEATHER_MEASURES,
    )


def detection_rows(tagged: DataFrame, weather: DataFrame) -> DataFrame:
    """The detection side of the combined table: every tagged row with its day's weather."""
    w = weather_days(weather)
    d = _with_day(tagged)
    matched = d.join(
        w, (d["_day"] == w["_wday"]) & (d["city"] == w["_wcity"]), "left"
    ).select(
        F.col("_day").alias("date"), F.col("city"),
        "weather_latitude", "weather_longitude", *S.FACT_MEASURES,
        *S.FACT_DETECTION_COLUMNS,
    )
    return label_rows(fill_sentinels(matched))


def weather_only_rows(tagged: DataFrame, weather: DataFrame) -> DataFrame:
    """The weather side of the combined table: weather rows of days without a tagged detection."""
    w = weather_days(weather)
    d = _with_day(tagged)
    tagged_days = d.where(F.col("_day").isNotNull()).select(
        F.col("_day").alias("_wday"), F.col("city").alias("_wcity")).distinct()
    schema = tagged.schema
    rows = w.join(tagged_days, ["_wday", "_wcity"], "left_anti").select(
        F.col("_wday").alias("date"), F.col("_wcity").alias("city"),
        "weather_latitude", "weather_longitude", *S.FACT_MEASURES,
        *[F.lit(None).cast(schema[c].dataType).alias(c) for c in S.FACT_DETECTION_COLUMNS],
    )
    return label_rows(fill_sentinels(rows))


def combine_fire_weather(tagged: DataFrame, weather: DataFrame) -> DataFrame:
    """The combined fact table: tagged detections fully joined with site weather.

    Keys come from the detection side, else from the weather side.  Missing
    values are filled with the "no detection" sentinels and ``in_modis`` labels
    rows with a real detection.  Columns follow ``schemas.COMBINED_COLUMNS``.
    """
    return detection_rows(tagged, weather).unionByName(weather_only_rows(tagged, weather))


def fill_sentinels(df: DataFrame) -> DataFrame:
    """Replace NULL detection values and two NULL weather divisors with the sentinels.

    Only NULL is replaced; a NaN stays NaN.
    """
    fills = {**S.NUMERIC_FILLS, **S.TEXT_FILLS}
    schema = df.schema
    return df.withColumns({
        c: F.coalesce(F.col(c), F.lit(v).cast(schema[c].dataType)) for c, v in fills.items()
    })


def label_rows(df: DataFrame) -> DataFrame:
    """``in_modis``: filled coordinates non-zero and satellite and daynight known."""
    label = (
        (F.col("latitude") != 0) & (F.col("longitude") != 0)
        & (F.col("satellite") != "Unknown") & (F.col("daynight") != "Unknown")
    )
    return df.withColumn("in_modis", F.coalesce(label, F.lit(False)))
