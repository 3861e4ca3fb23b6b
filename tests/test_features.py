"""Scalar features, class bands, parsing and validation rules on small built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from emberline.functions import features as FT
from emberline.functions import parsing as P
from emberline.sources import schemas as S


def one_col(spark, values, dtype="double"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_relative_humidity_equal_temperatures(spark):
    df = spark.createDataFrame([(12.5, 12.5)], "temperature_2m_max double, temperature_2m_min double")
    assert df.select(FT.relative_humidity()).first()[0] == 100.0


def test_zero_divisors_give_null(spark):
    df = spark.createDataFrame([(5.0, 0.0, 0.0)],
                               "shortwave_radiation_sum double, et0_fao_evapotranspiration double, "
                               "precipitation_sum double")
    row = df.select(FT.dryness_index(), FT.precip_radiation_ratio(
        radiation=F.lit(0.0))).first()
    assert row[0] is None and row[1] is None


def test_wind_components(spark):
    df = spark.createDataFrame([(10.0, 90.0)], "wind_speed_10m_max double, wind_direction_10m_dominant double")
    x, y = df.select(FT.wind_x(), FT.wind_y()).first()
    assert abs(x) < 1e-12 and abs(y - 10.0) < 1e-12


def test_wind_speed_band(spark):
    got = [r[0] for r in one_col(spark, [0.0, 4.9, 5.0, 10.0, None, float("nan")])
           .select(FT.wind_speed_band("x")).collect()]
    assert got == [None, "Low Wind Speed", "Medium Wind Speed", "High Wind Speed", None, None]


def test_wind_gust_band(spark):
    got = [r[0] for r in one_col(spark, [0.0, 24.9, 25.0, 50.0]).select(FT.wind_gust_band("x")).collect()]
    assert got == [None, "Low Gust Speed", "Medium Gust Speed", "High Gust Speed"]


def test_soil_band(spark):
    got = [r[0] for r in one_col(spark, [-1.0, 0.0, 1.0, None]).select(FT.soil_band("x")).collect()]
    assert got == ["Low Soil Moisture", None, "High Soil Moisture", None]


def test_humidity_band(spark):
    got = [r[0] for r in one_col(spark, [0.0, 30.0, 30.1, 60.0]).select(FT.humidity_band("x")).collect()]
    assert got == [None, "Low Humidity", "Medium Humidity", "High Humidity"]


def test_precipitation_band(spark):
    got = [r[0] for r in one_col(spark, [49.9, 50.0, None]).select(FT.precipitation_band("x")).collect()]
    assert got == ["Low Precipitation", "High Precipitation", None]


def test_dryness_band_null_is_low(spark):
    got = [r[0] for r in one_col(spark, [1.0, 2.0, 3.0, 10.0, None])
           .select(FT.dryness_band("x", F.lit(2.0))).collect()]
    assert got == ["Low Dryness", "High Dryness", "High Dryness", "High Dryness", "Low Dryness"]


def test_detection_day_forms(spark):
    # Made-up acq_date texts, several deliberately malformed.
    values = ["2021-07-14", " 2021/07/14 ", "2021-07-14 00:00:00", "2021-02-30", "21-7-14", None, "2021-07-14T03"]
    df = spark.createDataFrame([(v,) for v in values], "acq_date string")
    loose = [r[0] for r in df.select(P.detection_day("acq_date")).collect()]
    strict = [r[0] for r in df.select(P.strict_detection_day("acq_date")).collect()]
    day = dt.date(2021, 7, 14)
    assert loose == [day, day, day, None, None, None, day]
    assert strict == [day, day, day, None, None, None, None]


def test_acquisition_time(spark):
    # Made-up acq_time texts, several deliberately malformed.
    values = ["0930", "930", "5", " 2359 ", "2400", "0060", "12a4", "", None, "12345"]
    df = spark.createDataFrame([(v,) for v in values], "acq_time string")
    got = [r[0] for r in df.select(P.acquisition_time("acq_time")).collect()]
    assert got == ["0930", "0930", "0005", "2359", None, None, None, None, None, None]


def test_utc_day_ignores_session_zone(spark):
    # 2021-07-14 03:00 UTC is still 2021-07-13 in Vancouver; the UTC day is the 14th.
    ts = dt.datetime(2021, 7, 14, 3, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    assert df.select(P.utc_day("t")).first()[0] == dt.date(2021, 7, 14)


def landed_rows(spark, rows):
    return spark.createDataFrame(rows, S.LANDED_DETECTION_SCHEMA)


def detection(lat=50.0, lon=-120.0, acq_date="2021-07-14", acq_time="0930", satellite="Aqua",
              landed=dt.datetime(2021, 7, 14, 12, tzinfo=dt.timezone.utc), frp=3.0):
    return (lat, lon, 320.0, 1.0, 1.0, acq_date, acq_time, satellite, "MODIS", 80, "6.03", 290.0, frp,
            "D", 0, landed)
