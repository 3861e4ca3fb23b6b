"""Named feature sets of the occurrence and intensity models.

The names end in their column count.  Detection columns that are 0 on every
fire-free row (``latitude``, ``longitude``, ``bright_t31``) reveal the label, so
the occurrence models leave them out.
"""

from __future__ import annotations

from emberline.sources.schemas import FACT_MEASURES

# Weather measures, site coordinates and the nine weather-only derived features.
WEATHER28 = (
    ["weather_latitude", "weather_longitude"]
    + list(FACT_MEASURES)
    + [
        "new_temperature_range", "new_relative_humidity", "new_cumulative_precipitation",
        "new_dryness_index", "new_daylight_fraction", "new_wind_x", "new_wind_y",
        "new_soil_moisture", "new_precip_radiation_ratio",
    ]
)

# Features of the linear occurrence classifiers.
LINEAR15 = [
    "new_cumulative_precipitation", "et0_fao_evapotranspiration", "temperature_2m_mean",
    "shortwave_radiation_sum", "temperature_2m_min", "temperature_2m_max", "new_dryness_index",
    "daylight_duration", "new_relative_humidity", "new_precip_radiation_ratio",
    "wind_gusts_10m_max", "sunshine_duration", "weather_latitude", "weather_longitude",
    "wind_speed_10m_max",
]

# Features of the brightness regressions.
REG13 = [
    "et0_fao_evapotranspiration", "temperature_2m_mean", "temperature_2m_max",
    "apparent_temperature_max", "apparent_temperature_mean", "temperature_2m_min",
    "shortwave_radiation_sum", "apparent_temperature_min", "new_soil_moisture",
    "sunshine_duration", "new_temperature_range", "daylight_duration", "new_daylight_fraction",
]

# Features of the boosted confidence regression (longitude is removed before training).
BOOST20 = [
    "apparent_temperature_mean", "shortwave_radiation_sum", "precipitation_hours",
    "new_cumulative_precipitation", "snowfall_sum", "wind_direction_10m_dominant",
    "new_relative_humidity", "et0_fao_evapotranspiration", "wind_speed_10m_max",
    "sunshine_duration", "wind_gusts_10m_max", "apparent_temperature_min", "new_dryness_index",
    "new_temperature_range", "longitude", "daylight_duration", "new_wind_x", "rain_sum",
    "new_wind_y", "precipitation_sum",
]
BOOST19 = [c for c in BOOST20 if c != "longitude"]

# Features of the two-stage (hurdle) frp model.
HURDLE10 = [
    "et0_fao_evapotranspiration", "temperature_2m_mean", "shortwave_radiation_sum",
    "apparent_temperature_min", "new_soil_moisture", "sunshine_duration",
    "new_temperature_range", "daylight_duration", "new_daylight_fraction",
    "new_cumulative_precipitation",
]
