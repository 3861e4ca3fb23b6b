"""Declared schemas and column lists of the raw and derived tables.

Schemas are declared rather than inferred so that a scan reads only the columns
it needs and types never drift between loads.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 columns of a landed fire detection, in file order.
DETECTION_COLUMNS = [
    "latitude", "longitude", "brightness", "scan", "track",
    "acq_date", "acq_time", "satellite", "instrument", "confidence",
    "version", "bright_t31", "frp", "daynight", "type",
]

DETECTION_SCHEMA = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("brightness", T.DoubleType()),
    T.StructField("scan", T.DoubleType()),
    T.StructField("track", T.DoubleType()),
    T.StructField("acq_date", T.StringType()),
    T.StructField("acq_time", T.StringType()),
    T.StructField("satellite", T.StringType()),
    T.StructField("instrument", T.StringType()),
    T.StructField("confidence", T.IntegerType()),
    T.StructField("version", T.StringType()),
    T.StructField("bright_t31", T.DoubleType()),
    T.StructField("frp", T.DoubleType()),
    T.StructField("daynight", T.StringType()),
    T.StructField("type", T.IntegerType()),
])

# The landed form adds the arrival time of each row.
LANDED_DETECTION_SCHEMA = T.StructType(
    DETECTION_SCHEMA.fields + [T.StructField("landed_at", T.TimestampType())]
)

SITE_SCHEMA = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("half_width", T.DoubleType()),
])

# The 18 daily weather measures, in archive order.
WEATHER_MEASURES = [
    "weather_code",
    "temperature_2m_max", "temperature_2m_min", "temperature_2m_mean",
    "apparent_temperature_max", "apparent_temperature_min", "apparent_temperature_mean",
    "daylight_duration", "sunshine_duration",
    "precipitation_sum", "rain_sum", "snowfall_sum", "precipitation_hours",
    "wind_speed_10m_max", "wind_gusts_10m_max", "wind_direction_10m_dominant",
    "shortwave_radiation_sum", "et0_fao_evapotranspiration",
]

# The 17 measures carried into the fact table (weather_code is left out).
FACT_MEASURES = [m for m in WEATHER_MEASURES if m != "weather_code"]

WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("date", T.TimestampType()),
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in WEATHER_MEASURES]
)

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("start_s", T.LongType()),
        T.StructField("end_s", T.LongType()),
        T.StructField("step_s", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
    + [T.StructField(m, T.ArrayType(T.DoubleType())) for m in WEATHER_MEASURES]
)

# Detection columns kept in the fact table, in fact-table order.
FACT_DETECTION_COLUMNS = [
    "latitude", "longitude", "brightness", "scan", "track",
    "satellite", "instrument", "confidence", "version",
    "bright_t31", "frp", "daynight", "type",
]

# Column order of the combined fire-weather fact table (35 columns).
COMBINED_COLUMNS = (
    ["date", "city", "weather_latitude", "weather_longitude"]
    + FACT_MEASURES
    + FACT_DETECTION_COLUMNS
    + ["in_modis"]
)

# The eleven derived features of the processed fact table, in order.
DERIVED_FEATURES = [
    "new_temperature_range", "new_relative_humidity", "new_cumulative_precipitation",
    "new_dryness_index", "new_fire_intensity", "new_daylight_fraction",
    "new_wind_x", "new_wind_y", "new_fire_risk", "new_soil_moisture",
    "new_precip_radiation_ratio",
]

PROCESSED_COLUMNS = COMBINED_COLUMNS + DERIVED_FEATURES

# Fill values that mark "no detection" in the combined table.
NUMERIC_FILLS = {
    "latitude": 0.0, "longitude": 0.0, "brightness": 0.0, "scan": 0.0, "track": 0.0,
    "bright_t31": 0.0, "frp": 0.0, "confidence": 0, "type": 0,
    "shortwave_radiation_sum": 0.0, "et0_fao_evapotranspiration": 0.0,
}
TEXT_FILLS = {"satellite": "Unknown", "instrument": "Unknown", "daynight": "Unknown", "version": "0.0"}


def processed_schema() -> T.StructType:
    """Schema of the processed fact table, for reading stored copies without inference."""
    text = {"city", "satellite", "instrument", "version", "daynight"}
    ints = {"confidence", "type"}
    fields = []
    for c in PROCESSED_COLUMNS:
        if c == "date":
            t = T.DateType()
        elif c == "in_modis":
            t = T.BooleanType()
        elif c in text:
            t = T.StringType()
        elif c in ints:
            t = T.IntegerType()
        else:
            t = T.DoubleType()
        fields.append(T.StructField(c, t))
    return T.StructType(fields)
