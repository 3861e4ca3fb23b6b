"""Each table job against its reference SQL (DuckDB), on the smallest tables and the odd ones."""

from __future__ import annotations

import pytest

from emberline.plans import jobs, modeling
from emberline.plans import reference_sql as RS

from compare import diff, duckdb_over, rows_of, same_rows

CASES = {
    "tag_detections": (jobs.tag_detections, RS.TAG_DETECTIONS_SQL),
    "validate_detections": (jobs.validate_detections, RS.VALIDATE_DETECTIONS_SQL),
    "detection_quality_report": (jobs.detection_quality_report, RS.DETECTION_QUALITY_REPORT_SQL),
    "expand_weather_payloads": (jobs.expand_weather_payloads, RS.EXPAND_WEATHER_PAYLOADS_SQL),
    "load_new_site_weather": (jobs.load_new_site_weather, RS.LOAD_NEW_SITE_WEATHER_SQL),
    "weather_coverage": (jobs.weather_coverage, RS.WEATHER_COVERAGE_SQL),
    "rolling_precipitation_days": (jobs.rolling_precipitation_days, RS.ROLLING_PRECIPITATION_DAYS_SQL),
    "enrich_detections": (jobs.enrich_detections, RS.ENRICH_DETECTIONS_SQL),
    "combine_fire_weather": (jobs.combine_fire_weather, RS.COMBINE_FIRE_WEATHER_SQL),
    "derive_fire_features": (jobs.derive_fire_features, RS.DERIVE_FIRE_FEATURES_SQL),
    "intensity_by_city_year": (jobs.intensity_by_city_year, RS.INTENSITY_BY_CITY_YEAR_SQL),
    "intensity_long_form": (jobs.intensity_long_form, RS.INTENSITY_LONG_FORM_SQL),
    "conditions_by_city_year": (jobs.conditions_by_city_year, RS.CONDITIONS_BY_CITY_YEAR_SQL),
    "conditions_long_form": (jobs.conditions_long_form, RS.CONDITIONS_LONG_FORM_SQL),
    "risk_by_dryness_precip": (jobs.risk_by_dryness_precip, RS.RISK_BY_DRYNESS_PRECIP_SQL),
    "brightness_by_soil_humidity": (jobs.brightness_by_soil_humidity, RS.BRIGHTNESS_BY_SOIL_HUMIDITY_SQL),
    "max_intensity_by_wind": (jobs.max_intensity_by_wind, RS.MAX_INTENSITY_BY_WIND_SQL),
    "wind_matrix": (jobs.wind_matrix, RS.WIND_MATRIX_SQL),
    "fire_days_by_city": (jobs.fire_days_by_city, RS.FIRE_DAYS_BY_CITY_SQL),
    "fire_days_by_year": (jobs.fire_days_by_year, RS.FIRE_DAYS_BY_YEAR_SQL),
    "fire_days_by_city_year": (jobs.fire_days_by_city_year, RS.FIRE_DAYS_BY_CITY_YEAR_SQL),
    "daily_detection_counts": (jobs.daily_detection_counts, RS.DAILY_DETECTION_COUNTS_SQL),
    "yearly_climate": (jobs.yearly_climate, RS.YEARLY_CLIMATE_SQL),
    "yearly_climate_by_day": (jobs.yearly_climate_by_day, RS.YEARLY_CLIMATE_BY_DAY_SQL),
    "fire_climate_trend": (jobs.fire_climate_trend, RS.FIRE_CLIMATE_TREND_SQL),
    "mean_yearly_peak_intensity": (jobs.mean_yearly_peak_intensity, RS.MEAN_YEARLY_PEAK_INTENSITY_SQL),
    "yearly_peak_rows": (jobs.yearly_peak_rows, RS.YEARLY_PEAK_ROWS_SQL),
    "city_year_profile": (jobs.city_year_profile, RS.CITY_YEAR_PROFILE_SQL),
    "compare_years": (jobs.compare_years, RS.COMPARE_YEARS_SQL),
    "compare_years_scaled": (jobs.compare_years_scaled, RS.COMPARE_YEARS_SCALED_SQL),
    "fire_definition_agreement": (jobs.fire_definition_agreement, RS.FIRE_DEFINITION_AGREEMENT_SQL),
    "drought_index": (jobs.drought_index, RS.DROUGHT_INDEX_SQL),
    "largest_daily_extent": (jobs.largest_daily_extent, RS.LARGEST_DAILY_EXTENT_SQL),
    "fire_episodes": (jobs.fire_episodes, RS.FIRE_EPISODES_SQL),
    "weather_before_fires": (jobs.weather_before_fires, RS.WEATHER_BEFORE_FIRES_SQL),
    "leaking_features": (modeling.leaking_features, RS.LEAKING_FEATURES_SQL),
    "class_balance": (jobs.class_balance, RS.CLASS_BALANCE_SQL),
    "frp_skewness": (jobs.frp_skewness, RS.FRP_SKEWNESS_SQL),
    "frp_histogram": (jobs.frp_histogram, RS.FRP_HISTOGRAM_SQL),
    "classifier_metrics": (modeling.classifier_metrics, RS.CLASSIFIER_METRICS_SQL),
    "regression_metrics": (modeling.regression_metrics, RS.REGRESSION_METRICS_SQL),
    "index_city": (modeling.index_city, RS.INDEX_CITY_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_dir):
    import os
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, tables_dir, name):
    job, sql = CASES[name]
    spark_rows = [tuple(r) for r in job(spark, tables_dir).collect()]
    sql_rows = duckdb_over(tables_dir).execute(sql).fetchall()
    assert same_rows(spark_rows, sql_rows), diff(rows_of(spark_rows, 8), rows_of(sql_rows, 8))
