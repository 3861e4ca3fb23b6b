"""Derived fire-weather features and class bands as column expressions.

Division uses ``try_divide`` so that a zero divisor gives NULL instead of an
error (or an infinity), whichever way ANSI mode is set.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Magnus-formula constants for saturation vapour pressure over water.
MAGNUS_A = 17.625
MAGNUS_B = 243.04


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def saturation_term(t) -> Column:
    """exp(17.625 t / (t + 243.04)), the temperature-dependent part of vapour pressure."""
    t = _col(t)
    return F.exp(F.try_divide(F.lit(MAGNUS_A) * t, t + F.lit(MAGNUS_B)))


def temperature_range(tmax="temperature_2m_max", tmin="temperature_2m_min") -> Column:
    return _col(tmax) - _col(tmin)


def relative_humidity(tmax="temperature_2m_max", tmin="temperature_2m_min") -> Column:
    """100 * e(tmin) / e(tmax): humidity estimated from the dew point near the minimum; not clamped."""
    return F.lit(100.0) * F.try_divide(saturation_term(tmin), saturation_term(tmax))


def dryness_index(radiation="shortwave_radiation_sum", et0="et0_fao_evapotranspiration") -> Column:
    return F.try_divide(_col(radiation), _col(et0))


def fire_intensity(brightness="brightness", confidence="confidence", frp="frp") -> Column:
    return _col(brightness) * _col(confidence).cast("double") * _col(frp)


def daylight_fraction(daylight="daylight_duration", divisor: float = 24.0) -> Column:
    return _col(daylight) / F.lit(float(divisor))


def wind_x(speed="wind_speed_10m_max", direction="wind_direction_10m_dominant") -> Column:
    return _col(speed) * F.cos(F.radians(_col(direction)))


def wind_y(speed="wind_speed_10m_max", direction="wind_direction_10m_dominant") -> Column:
    return _col(speed) * F.sin(F.radians(_col(direction)))


def fire_risk(brightness="brightness", tmax="temperature_2m_max", speed="wind_speed_10m_max") -> Column:
    return _col(brightness) * _col(tmax) * _col(speed)


def soil_moisture(precip="precipitation_sum", radiation="shortwave_radiation_sum", k: float = 1.0) -> Column:
    return _col(precip) - F.lit(float(k)) * _col(radiation)


def precip_radiation_ratio(precip="precipitation_sum", radiation="shortwave_radiation_sum") -> Column:
    return F.try_divide(_col(precip), _col(radiation))


def row_features(daylight_divisor: float = 24.0) -> dict[str, Column]:
    """The ten derived features that depend on one row only (all but the rolling sum)."""
    return {
        "new_temperature_range": temperature_range(),
        "new_relative_humidity": relative_humidity(),
        "new_dryness_index": dryness_index(),
        "new_fire_intensity": fire_intensity(),
        "new_daylight_fraction": daylight_fraction(divisor=daylight_divisor),
        "new_wind_x": wind_x(),
        "new_wind_y": wind_y(),
        "new_fire_risk": fire_risk(),
        "new_soil_moisture": soil_moisture(),
        "new_precip_radiation_ratio": precip_radiation_ratio(),
    }


def fire_occurrence(intensity="new_fire_intensity") -> Column:
    """1 when the fire intensity is positive, else 0 (NULL included)."""
    return F.when(_col(intensity) > 0, 1).otherwise(0)


# Class bands used by the condition reports.  Labels are report text.

def wind_speed_band(c="wind_speed_10m_max") -> Column:
    """High >= 10, Medium >= 5, Low > 0 km/h, else NULL (NaN included)."""
    v = F.when(~F.isnan(_col(c)), _col(c))
    return (F.when(v >= 10, "High Wind Speed")
            .when(v >= 5, "Medium Wind Speed")
            .when(v > 0, "Low Wind Speed"))


def wind_gust_band(c="wind_gusts_10m_max") -> Column:
    """High >= 50, Medium >= 25, Low > 0 km/h, else NULL (NaN included)."""
    v = F.when(~F.isnan(_col(c)), _col(c))
    return (F.when(v >= 50, "High Gust Speed")
            .when(v >= 25, "Medium Gust Speed")
            .when(v > 0, "Low Gust Speed"))


def soil_band(c="new_soil_moisture") -> Column:
    """Low below 0, High above 0; exactly 0 or NULL gives NULL."""
    v = F.when(~F.isnan(_col(c)), _col(c))
    return F.when(v < 0, "Low Soil Moisture").when(v > 0, "High Soil Moisture")


def humidity_band(c="new_relative_humidity") -> Column:
    """High >= 60, Medium > 30, Low > 0, else NULL; exactly 30 is Low."""
    v = F.when(~F.isnan(_col(c)), _col(c))
    return (F.when(v >= 60, "High Humidity")
            .when(v > 30, "Medium Humidity")
            .when(v > 0, "Low Humidity"))


def precipitation_band(c="new_cumulative_precipitation", threshold: float = 50.0) -> Column:
    """High at or above the threshold, Low below it, NULL when NULL."""
    v = _col(c)
    return F.when(v >= threshold, "High Precipitation").when(v < threshold, "Low Precipitation")


def dryness_band(c, median: Column) -> Column:
    """High at or above the median; everything else, NULL included, is Low."""
    return F.when(_col(c) >= median, "High Dryness").otherwise("Low Dryness")
