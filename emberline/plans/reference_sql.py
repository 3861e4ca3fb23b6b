"""Reference SQL for the table jobs, written directly from their definitions.

Each constant is a complete query over the raw tables ``sites``, ``detections``,
``weather`` and ``weather_payloads`` in DuckDB's dialect.  The SQL is a plain
restatement (a full outer join, one window per city, exact medians) with none
of the scale techniques of the Spark jobs, so the tests use it as an
independent check of the Spark results on small tables.
"""

from __future__ import annotations

from emberline.sources import schemas as S

_MEASURES = (
    "weather_code, temperature_2m_max, temperature_2m_min, temperature_2m_mean, "
    "apparent_temperature_max, apparent_temperature_min, apparent_temperature_mean, "
    "daylight_duration, sunshine_duration, precipitation_sum, rain_sum, snowfall_sum, "
    "precipitation_hours, wind_speed_10m_max, wind_gusts_10m_max, wind_direction_10m_dominant, "
    "shortwave_radiation_sum, et0_fao_evapotranspiration"
)
_FACT_MEASURES = _MEASURES.replace("weather_code, ", "")

# Day of a detection from its acq_date text.
_DETECTION_DAY = (
    "CASE WHEN regexp_full_match(substr(replace(trim(acq_date), '/', '-'), 1, 10), "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(substr(replace(trim(acq_date), '/', '-'), 1, 10), '%Y-%m-%d') AS DATE) END"
)

TAGGED_SQL = """
SELECT d.latitude, d.longitude, d.brightness, d.scan, d.track, d.acq_date, d.acq_time,
       d.satellite, d.instrument, d.confidence, d.version, d.bright_t31, d.frp, d.daynight,
       d.type, s.city
FROM detections d JOIN sites s
  ON d.latitude BETWEEN s.latitude - s.half_width AND s.latitude + s.half_width
 AND d.longitude BETWEEN s.longitude - s.half_width AND s.longitude + s.half_width
"""

# Common table expressions that build the processed fact table.
FACT_TABLE_CTE = f"""
WITH tagged AS ({TAGGED_SQL}),
tday AS (SELECT *, {_DETECTION_DAY} AS day FROM tagged),
wx AS (
  SELECT CAST(timezone('UTC', date) AS DATE) AS wday, city AS wcity,
         latitude AS weather_latitude, longitude AS weather_longitude, {_MEASURES}
  FROM (SELECT DISTINCT * FROM weather)
),
joined AS (
  SELECT CASE WHEN t.city IS NOT NULL THEN t.day ELSE w.wday END AS date,
         COALESCE(t.city, w.wcity) AS city,
         w.weather_latitude, w.weather_longitude,
         w.temperature_2m_max, w.temperature_2m_min, w.temperature_2m_mean,
         w.apparent_temperature_max, w.apparent_temperature_min, w.apparent_temperature_mean,
         w.daylight_duration, w.sunshine_duration, w.precipitation_sum, w.rain_sum,
         w.snowfall_sum, w.precipitation_hours, w.wind_speed_10m_max, w.wind_gusts_10m_max,
         w.wind_direction_10m_dominant,
         COALESCE(w.shortwave_radiation_sum, 0) AS shortwave_radiation_sum,
         COALESCE(w.et0_fao_evapotranspiration, 0) AS et0_fao_evapotranspiration,
         COALESCE(t.latitude, 0) AS latitude, COALESCE(t.longitude, 0) AS longitude,
         COALESCE(t.brightness, 0) AS brightness, COALESCE(t.scan, 0) AS scan,
         COALESCE(t.track, 0) AS track, COALESCE(t.satellite, 'Unknown') AS satellite,
         COALESCE(t.instrument, 'Unknown') AS instrument, COALESCE(t.confidence, 0) AS confidence,
         COALESCE(t.version, '0.0') AS version, COALESCE(t.bright_t31, 0) AS bright_t31,
         COALESCE(t.frp, 0) AS frp, COALESCE(t.daynight, 'Unknown') AS daynight,
         COALESCE(t.type, 0) AS type
  FROM tday t FULL OUTER JOIN wx w ON t.day = w.wday AND t.city = w.wcity
),
combined AS (
  SELECT *, (latitude <> 0 AND longitude <> 0 AND satellite <> 'Unknown' AND daynight <> 'Unknown')
            AS in_modis
  FROM joined
),
processed AS (
  SELECT *,
    temperature_2m_max - temperature_2m_min AS new_temperature_range,
    100 * exp(17.625 * temperature_2m_min / (temperature_2m_min + 243.04))
        / exp(17.625 * temperature_2m_max / (temperature_2m_max + 243.04)) AS new_relative_humidity,
    SUM(precipitation_sum) OVER (
      PARTITION BY city
      ORDER BY date NULLS FIRST, latitude, longitude, brightness, scan, track, satellite,
               instrument, confidence, version, bright_t31, frp, daynight, type,
               precipitation_sum NULLS FIRST, weather_latitude NULLS FIRST,
               weather_longitude NULLS FIRST, temperature_2m_max NULLS FIRST,
               temperature_2m_min NULLS FIRST, temperature_2m_mean NULLS FIRST,
               apparent_temperature_max NULLS FIRST, apparent_temperature_min NULLS FIRST,
               apparent_temperature_mean NULLS FIRST, daylight_duration NULLS FIRST,
               sunshine_duration NULLS FIRST, rain_sum NULLS FIRST, snowfall_sum NULLS FIRST,
               precipitation_hours NULLS FIRST, wind_speed_10m_max NULLS FIRST,
               wind_gusts_10m_max NULLS FIRST, wind_direction_10m_dominant NULLS FIRST,
               shortwave_radiation_sum NULLS FIRST, et0_fao_evapotranspiration NULLS FIRST,
               in_modis NULLS FIRST
      ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS new_cumulative_precipitation,
    shortwave_radiation_sum / NULLIF(et0_fao_evapotranspiration, 0) AS new_dryness_index,
    brightness * confidence * frp AS new_fire_intensity,
    daylight_duration / 24.0 AS new_daylight_fraction,
    wind_speed_10m_max * cos(radians(wind_direction_10m_dominant)) AS new_wind_x,
    wind_speed_10m_max * sin(radians(wind_direction_10m_dominant)) AS new_wind_y,
    brightness * temperature_2m_max * wind_speed_10m_max AS new_fire_risk,
    precipitation_sum - shortwave_radiation_sum AS new_soil_moisture,
    precipitation_sum / NULLIF(shortwave_radiation_sum, 0) AS new_precip_radiation_ratio
  FROM combined
),
fire AS (SELECT * FROM processed WHERE in_modis AND date IS NOT NULL),
wildfire AS (SELECT * FROM processed WHERE upper(trim(instrument)) = 'MODIS' AND date IS NOT NULL)
"""

TAG_DETECTIONS_SQL = TAGGED_SQL

ENRICH_DETECTIONS_SQL = f"""
WITH tagged AS ({TAGGED_SQL}),
tday AS (SELECT *, {_DETECTION_DAY} AS day FROM tagged),
wx AS (
  SELECT CAST(timezone('UTC', date) AS DATE) AS wday, city AS wcity,
         latitude AS weather_latitude, longitude AS weather_longitude, {_MEASURES}
  FROM (SELECT DISTINCT * FROM weather)
)
SELECT t.latitude, t.longitude, t.brightness, t.scan, t.track, t.day AS acq_date, t.acq_time,
       t.satellite, t.instrument, t.confidence, t.version, t.bright_t31, t.frp, t.daynight,
       t.type, t.city, w.weather_latitude, w.weather_longitude, {_MEASURES}
FROM tday t LEFT JOIN wx w ON t.day = w.wday AND t.city = w.wcity
"""

COMBINE_FIRE_WEATHER_SQL = FACT_TABLE_CTE + f"""
SELECT date, city, weather_latitude, weather_longitude, {_FACT_MEASURES},
       latitude, longitude, brightness, scan, track, satellite, instrument, confidence, version,
       bright_t31, frp, daynight, type, in_modis
FROM combined
"""

DERIVE_FIRE_FEATURES_SQL = FACT_TABLE_CTE + """
SELECT date, city, in_modis, new_temperature_range, new_relative_humidity,
       new_cumulative_precipitation, new_dryness_index, new_fire_intensity, new_daylight_fraction,
       new_wind_x, new_wind_y, new_fire_risk, new_soil_moisture, new_precip_radiation_ratio
FROM processed
"""

INTENSITY_BY_CITY_YEAR_SQL = FACT_TABLE_CTE + """
SELECT CAST(year(date) AS INTEGER) AS year, city, avg(brightness) AS avg_brightness,
       avg(new_fire_intensity) AS avg_intensity
FROM fire GROUP BY ALL
"""

INTENSITY_LONG_FORM_SQL = FACT_TABLE_CTE + """
, r AS (SELECT CAST(year(date) AS INTEGER) AS year, city, avg(brightness) AS avg_brightness,
               avg(new_fire_intensity) AS avg_intensity FROM fire GROUP BY ALL)
SELECT year, city, 'avg_brightness' AS Metric, avg_brightness AS Value FROM r
UNION ALL SELECT year, city, 'avg_intensity', avg_intensity FROM r
"""

CONDITIONS_BY_CITY_YEAR_SQL = FACT_TABLE_CTE + """
SELECT CAST(year(date) AS INTEGER) AS year, city, avg(new_dryness_index) AS avg_dryness,
       avg(new_cumulative_precipitation) AS avg_precipitation,
       avg(new_relative_humidity) AS avg_humidity, avg(new_fire_risk) AS avg_risk
FROM fire GROUP BY ALL
"""

CONDITIONS_LONG_FORM_SQL = FACT_TABLE_CTE + """
, r AS (SELECT CAST(year(date) AS INTEGER) AS year, city, avg(new_dryness_index) AS avg_dryness,
               avg(new_cumulative_precipitation) AS avg_precipitation,
               avg(new_relative_humidity) AS avg_humidity, avg(new_fire_risk) AS avg_risk
        FROM fire GROUP BY ALL)
SELECT year, city, 'avg_dryness' AS Metric, avg_dryness AS Value FROM r
UNION ALL SELECT year, city, 'avg_precipitation', avg_precipitation FROM r
UNION ALL SELECT year, city, 'avg_humidity', avg_humidity FROM r
UNION ALL SELECT year, city, 'avg_risk', avg_risk FROM r
"""

RISK_BY_DRYNESS_PRECIP_SQL = FACT_TABLE_CTE + """
, m AS (SELECT quantile_disc(new_dryness_index, 0.5) AS m FROM processed
        WHERE new_dryness_index IS NOT NULL)
SELECT CASE WHEN new_dryness_index >= m.m THEN 'High Dryness' ELSE 'Low Dryness' END AS dryness_c,
       CASE WHEN new_cumulative_precipitation >= 50 THEN 'High Precipitation'
            WHEN new_cumulative_precipitation < 50 THEN 'Low Precipitation' END AS cp_c,
       avg(new_fire_risk) AS avg_risk
FROM processed, m GROUP BY ALL
"""

BRIGHTNESS_BY_SOIL_HUMIDITY_SQL = FACT_TABLE_CTE + """
SELECT CASE WHEN new_soil_moisture < 0 THEN 'Low Soil Moisture'
            WHEN new_soil_moisture > 0 THEN 'High Soil Moisture' END AS soil_category,
       CASE WHEN new_relative_humidity >= 60 THEN 'High Humidity'
            WHEN new_relative_humidity > 30 THEN 'Medium Humidity'
            WHEN new_relative_humidity > 0 THEN 'Low Humidity' END AS humidity_category,
       avg(brightness) AS avg_brightness
FROM processed GROUP BY ALL
"""

_WIND_CLASSES = """
  CASE WHEN wind_speed_10m_max >= 10 THEN 'High Wind Speed'
       WHEN wind_speed_10m_max >= 5 THEN 'Medium Wind Speed'
       WHEN wind_speed_10m_max > 0 THEN 'Low Wind Speed' END AS wind_speed_category,
  CASE WHEN wind_gusts_10m_max >= 50 THEN 'High Gust Speed'
       WHEN wind_gusts_10m_max >= 25 THEN 'Medium Gust Speed'
       WHEN wind_gusts_10m_max > 0 THEN 'Low Gust Speed' END AS wind_gust_category
"""

MAX_INTENSITY_BY_WIND_SQL = FACT_TABLE_CTE + f"""
SELECT {_WIND_CLASSES}, max(new_fire_intensity) AS max_intensity FROM processed GROUP BY ALL
"""

WIND_MATRIX_SQL = FACT_TABLE_CTE + f"""
, r AS (SELECT {_WIND_CLASSES}, max(new_fire_intensity) AS max_intensity FROM processed GROUP BY ALL)
SELECT wind_speed_category,
       max(CASE WHEN wind_gust_category = 'High Gust Speed' THEN max_intensity END) AS high_gust,
       max(CASE WHEN wind_gust_category = 'Medium Gust Speed' THEN max_intensity END) AS medium_gust,
       max(CASE WHEN wind_gust_category = 'Low Gust Speed' THEN max_intensity END) AS low_gust,
       max(CASE WHEN wind_gust_category IS NULL THEN max_intensity END) AS no_gust
FROM r GROUP BY wind_speed_category
"""

FIRE_DAYS_BY_CITY_SQL = FACT_TABLE_CTE + """
SELECT city, count(DISTINCT date) AS wildfire_days FROM processed
WHERE upper(trim(instrument)) = 'MODIS' GROUP BY city
"""

FIRE_DAYS_BY_YEAR_SQL = FACT_TABLE_CTE + """
SELECT CAST(year(date) AS INTEGER) AS year, count(DISTINCT (date, city)) AS unique_wildfire_days
FROM wildfire GROUP BY 1
"""

FIRE_DAYS_BY_CITY_YEAR_SQL = FACT_TABLE_CTE + """
SELECT CAST(year(date) AS INTEGER) AS year, city, count(DISTINCT date) AS unique_wildfire_days
FROM wildfire GROUP BY 1, 2
"""

DAILY_DETECTION_COUNTS_SQL = FACT_TABLE_CTE + """
SELECT CAST(year(date) AS INTEGER) AS year, date, city, count(*) AS daily_wildfire_count
FROM wildfire GROUP BY ALL
"""

YEARLY_CLIMATE_SQL = FACT_TABLE_CTE + """
SELECT CAST(year(date) AS INTEGER) AS year, avg(temperature_2m_mean) AS avg_temperature,
       avg(precipitation_sum) AS avg_precipitation
FROM processed WHERE date IS NOT NULL GROUP BY 1
"""

FIRE_CLIMATE_TREND_SQL = FACT_TABLE_CTE + """
, c AS (SELECT CAST(year(date) AS INTEGER) AS year, avg(temperature_2m_mean) AS avg_temperature,
               avg(precipitation_sum) AS avg_precipitation
        FROM processed WHERE date IS NOT NULL GROUP BY 1),
f AS (SELECT CAST(year(date) AS INTEGER) AS year, count(DISTINCT (date, city)) AS n FROM wildfire GROUP BY 1)
SELECT c.year, COALESCE(f.n, 0) AS unique_wildfire_days, c.avg_temperature, c.avg_precipitation
FROM c LEFT JOIN f ON c.year = f.year
"""

MEAN_YEARLY_PEAK_INTENSITY_SQL = FACT_TABLE_CTE + """
SELECT city, avg(peak) AS average_largest_fire_intensity FROM (
  SELECT city, year(date) AS y, max(new_fire_intensity) AS peak
  FROM processed WHERE date IS NOT NULL GROUP BY 1, 2) GROUP BY city
"""

YEARLY_PEAK_ROWS_SQL = FACT_TABLE_CTE + """
, r AS (SELECT * FROM processed WHERE date IS NOT NULL AND new_fire_intensity IS NOT NULL),
m AS (SELECT year(date) AS y, max(new_fire_intensity) AS mx FROM r GROUP BY 1)
SELECT CAST(m.y AS INTEGER) AS year, r.city, r.date, r.latitude, r.longitude, m.mx AS max_intensity
FROM r JOIN m ON year(r.date) = m.y AND r.new_fire_intensity = m.mx
"""

_PROFILE = """
SELECT city, CAST(year(date) AS INTEGER) AS year, avg(temperature_2m_mean) AS avg_temperature,
       avg(new_dryness_index) AS avg_dryness, avg(precipitation_sum) AS avg_precipitation,
       avg(sunshine_duration) AS avg_sunshine, avg(daylight_duration) AS avg_daylight,
       avg(et0_fao_evapotranspiration) AS avg_et0, avg(new_relative_humidity) AS avg_humidity
FROM processed WHERE year(date) IN (2020, 2021) GROUP BY 1, 2
"""

CITY_YEAR_PROFILE_SQL = FACT_TABLE_CTE + _PROFILE

COMPARE_YEARS_SQL = FACT_TABLE_CTE + f"""
, p AS ({_PROFILE})
SELECT city,
""" + ",\n".join(
    f"  max(CASE WHEN year = {y} THEN {m} END) AS \"{y}_{m}\""
    for y in (2020, 2021)
    for m in ("avg_temperature", "avg_dryness", "avg_precipitation", "avg_sunshine",
              "avg_daylight", "avg_et0", "avg_humidity")
) + "\nFROM p GROUP BY city\n"

COMPARE_YEARS_SCALED_SQL = FACT_TABLE_CTE + f"""
, p AS ({_PROFILE}),
l AS (SELECT * FROM p UNPIVOT INCLUDE NULLS (v FOR metric IN (avg_temperature, avg_dryness,
      avg_precipitation, avg_sunshine, avg_daylight, avg_et0, avg_humidity)))
SELECT city, metric,
  max(CASE WHEN year = 2020 THEN CASE WHEN metric IN ('avg_sunshine', 'avg_daylight', 'avg_humidity')
      THEN ln(1 + v) ELSE v END END) AS value_2020,
  max(CASE WHEN year = 2021 THEN CASE WHEN metric IN ('avg_sunshine', 'avg_daylight', 'avg_humidity')
      THEN ln(1 + v) ELSE v END END) AS value_2021
FROM l GROUP BY city, metric
"""

FIRE_DEFINITION_AGREEMENT_SQL = FACT_TABLE_CTE + """
SELECT in_modis, CASE WHEN upper(trim(instrument)) = 'MODIS' THEN 1 ELSE 0 END AS wildfire,
       CASE WHEN new_fire_intensity > 0 THEN 1 ELSE 0 END AS fire_occurrence, count(*) AS n_rows
FROM processed GROUP BY ALL
"""

DROUGHT_INDEX_SQL = FACT_TABLE_CTE + """
SELECT city, date, new_cumulative_precipitation,
  (avg(precipitation_sum) OVER (PARTITION BY city) - new_cumulative_precipitation)
    / NULLIF(avg(precipitation_sum) OVER (PARTITION BY city), 0) AS new_drought_index
FROM processed
"""

LARGEST_DAILY_EXTENT_SQL = FACT_TABLE_CTE + """
, d AS (SELECT city, date, (max(latitude) - min(latitude)) * (max(longitude) - min(longitude)) AS e
        FROM fire GROUP BY 1, 2)
SELECT city, max(e) AS largest_daily_extent, arg_max(date, (e, -epoch(date))) AS extent_date
FROM d GROUP BY city
"""

FIRE_EPISODES_SQL = FACT_TABLE_CTE + """
, days AS (SELECT DISTINCT city, date FROM fire),
g AS (SELECT city, date, lag(date) OVER (PARTITION BY city ORDER BY date) AS prev_date FROM days),
h AS (SELECT *, CAST(COALESCE(date - prev_date, 1) AS INTEGER) AS date_diff FROM g)
SELECT city, date, prev_date, date_diff,
       sum(CASE WHEN date_diff > 1 THEN 1 ELSE 0 END) OVER (PARTITION BY city ORDER BY date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS group_id
FROM h
"""

WEATHER_BEFORE_FIRES_SQL = f"""
WITH outbreaks AS (SELECT city, group_id, min(date) AS outbreak FROM ({FIRE_EPISODES_SQL}) GROUP BY ALL),
w AS (SELECT city, CAST(date AT TIME ZONE 'UTC' AS DATE) AS day, avg(temperature_2m_mean) AS t, avg(precipitation_sum) AS p,
             avg(shortwave_radiation_sum) / nullif(avg(et0_fao_evapotranspiration), 0) AS d, avg(wind_speed_10m_max) AS v
      FROM (SELECT DISTINCT * FROM weather) GROUP BY ALL),
a AS (SELECT city, day, t - avg(t) OVER m AS t, p - avg(p) OVER m AS p, d - avg(d) OVER m AS d, v - avg(v) OVER m AS v
      FROM w WINDOW m AS (PARTITION BY city, month(day)))
SELECT CAST(n.range AS INTEGER) AS days_before, count(a.day) AS n_outbreaks, avg(t) AS temperature_anomaly,
       avg(p) AS precipitation_anomaly, avg(d) AS dryness_anomaly, avg(v) AS wind_anomaly
FROM range(31) n LEFT JOIN outbreaks o ON true LEFT JOIN a ON a.city = o.city AND a.day = o.outbreak - CAST(n.range AS INTEGER)
GROUP BY ALL
"""

CLASS_BALANCE_SQL = FACT_TABLE_CTE + """
SELECT count(*) FILTER (WHERE in_modis) AS n_positive, count(*) FILTER (WHERE NOT in_modis) AS n_negative,
       CAST(count(*) FILTER (WHERE in_modis) AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE NOT in_modis), 0) AS positive_ratio
FROM processed
"""

FRP_SKEWNESS_SQL = FACT_TABLE_CTE + """
SELECT count(frp) AS n, skewness(frp) AS skewness,
  CASE WHEN skewness(frp) > 1 THEN 'significantly right-skewed'
       WHEN skewness(frp) > 0.5 THEN 'moderately right-skewed'
       WHEN skewness(frp) IS NOT NULL THEN 'approximately symmetric' END AS verdict
FROM processed
"""

FRP_HISTOGRAM_SQL = FACT_TABLE_CTE + """
, b AS (SELECT min(frp) AS lo, max(frp) AS hi FROM processed),
x AS (SELECT CASE WHEN b.hi = b.lo THEN 1
                  ELSE least(50, CAST(floor((frp - b.lo) / (b.hi - b.lo) * 50) AS INTEGER) + 1) END AS bin
      FROM processed, b WHERE frp IS NOT NULL),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 51) t(i))
SELECT bins.bin, b.lo + (bins.bin - 1) * (b.hi - b.lo) / 50 AS bin_start,
       CASE WHEN bins.bin = 50 THEN b.hi ELSE b.lo + bins.bin * (b.hi - b.lo) / 50 END AS bin_end,
       count(x.bin) AS count
FROM bins CROSS JOIN b LEFT JOIN x ON x.bin = bins.bin
GROUP BY bins.bin, b.lo, b.hi
"""

CLASSIFIER_METRICS_SQL = FACT_TABLE_CTE + """
, s AS (SELECT CASE WHEN in_modis THEN 1 ELSE 0 END AS label,
               COALESCE(least(1.0, greatest(0.0, (temperature_2m_max + 50) / 100)), 0) AS score
        FROM processed),
p AS (SELECT *, CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS prediction FROM s),
c AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
             count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
             count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn FROM p),
r AS (SELECT score, label, rank() OVER (ORDER BY score) AS r0,
             count(*) OVER (PARTITION BY score) AS ties FROM s),
auc AS (SELECT (sum(CASE WHEN label = 1 THEN r0 + (ties - 1) / 2.0 END)
                - count(*) FILTER (WHERE label = 1) * (count(*) FILTER (WHERE label = 1) + 1) / 2.0)
               / NULLIF(count(*) FILTER (WHERE label = 1) * count(*) FILTER (WHERE label = 0), 0) AS auc
        FROM r)
SELECT (tp + tn) * 1.0 / n AS accuracy,
  ((tp + fn) * COALESCE(2.0 * tp / NULLIF(2 * tp + fp + fn, 0), 0)
   + (tn + fp) * COALESCE(2.0 * tn / NULLIF(2 * tn + fn + fp, 0), 0)) / n AS weighted_f1,
  auc.auc
FROM c, auc
"""

REGRESSION_METRICS_SQL = FACT_TABLE_CTE + """
, s AS (SELECT brightness AS label, COALESCE(300 + 2 * temperature_2m_max, 300) AS prediction
        FROM processed WHERE in_modis AND brightness IS NOT NULL)
SELECT count(*) AS n, sqrt(avg((label - prediction) ^ 2)) AS rmse, avg(abs(label - prediction)) AS mae,
       1 - sum((label - prediction) ^ 2) / NULLIF(sum((label - (SELECT avg(label) FROM s)) ^ 2), 0) AS r2
FROM s
"""

INDEX_CITY_SQL = FACT_TABLE_CTE + """
SELECT city, count(*) AS n_rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, city) - 1 AS DOUBLE) AS city_index
FROM processed WHERE city IS NOT NULL GROUP BY city
"""

WEATHER_COVERAGE_SQL = """
WITH d AS (SELECT city, CAST(timezone('UTC', date) AS DATE) AS day FROM weather),
c AS (SELECT city, count(*) AS n_rows, count(DISTINCT day) AS n_days, min(day) AS first_day,
             max(day) AS last_day,
             count(DISTINCT day) FILTER (WHERE day BETWEEN DATE '2006-01-01' AND DATE '2023-12-31') AS inp
      FROM d GROUP BY city)
SELECT s.site_id, s.city, COALESCE(c.n_rows, 0) AS n_rows, COALESCE(c.n_days, 0) AS n_days,
       COALESCE(c.n_rows, 0) - COALESCE(c.n_days, 0) AS n_repeated, c.first_day, c.last_day,
       6574 - COALESCE(c.inp, 0) AS missing_days,
       CASE WHEN c.n_rows IS NULL THEN 'absent' WHEN c.last_day < DATE '2023-12-31' THEN 'partial'
            ELSE 'complete' END AS status
FROM sites s LEFT JOIN c ON s.city = c.city
"""

ROLLING_PRECIPITATION_DAYS_SQL = """
WITH w AS (SELECT city, CAST(timezone('UTC', date) AS DATE) AS day, precipitation_sum
           FROM (SELECT DISTINCT * FROM weather)),
d AS (SELECT city, day, sum(precipitation_sum) AS v FROM w GROUP BY 1, 2)
SELECT a.city, a.day, sum(b.v) AS precipitation_7d, CAST(count(*) AS INTEGER) AS n_days
FROM d a JOIN d b ON a.city = b.city AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.city, a.day
"""

EXPAND_WEATHER_PAYLOADS_SQL = f"""
WITH p AS (SELECT *, CAST(greatest(0, least(
             greatest(""" + ", ".join(f"COALESCE(len({m}), -1)" for m in _MEASURES.split(", ")) + """),
             CASE WHEN step_s > 0 AND end_s > start_s THEN ceil((end_s - start_s) / step_s) ELSE 0 END))
             AS BIGINT) AS n
           FROM weather_payloads),
i AS (SELECT p.*, g.i FROM p, LATERAL (SELECT unnest(range(0, p.n)) AS i) g)
SELECT to_timestamp(start_s + i * step_s) AS date, city, latitude, longitude,
""" + ",\n".join(
    f"  CASE WHEN isnan({m}[i + 1]) THEN NULL ELSE {m}[i + 1] END AS {m}"
    for m in _MEASURES.split(", ")
) + "\nFROM i\n"

VALIDATE_DETECTIONS_SQL = """
WITH c AS (
  SELECT *, replace(trim(acq_date), '/', '-') AS dt, trim(acq_time) AS tt FROM detections),
v AS (
  SELECT *,
    CASE WHEN regexp_full_match(substr(dt, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND substr(dt, 11) IN ('', ' 00:00:00')
         THEN CAST(try_strptime(substr(dt, 1, 10), '%Y-%m-%d') AS DATE) END AS day,
    CASE WHEN regexp_full_match(tt, '[0-9]{1,4}') AND CAST(substr(lpad(tt, 4, '0'), 1, 2) AS INTEGER) <= 23
              AND CAST(substr(lpad(tt, 4, '0'), 3, 2) AS INTEGER) <= 59 THEN lpad(tt, 4, '0') END AS hhmm
  FROM c),
ok AS (
  SELECT latitude, longitude, brightness, scan, track, day AS acq_date, hhmm AS acq_time,
         CAST(day AS TIMESTAMP) + to_minutes(CAST(substr(hhmm, 1, 2) AS INTEGER) * 60
                                             + CAST(substr(hhmm, 3, 2) AS INTEGER)) AS acq_ts,
         upper(substr(trim(satellite), 1, 1)) || lower(substr(trim(satellite), 2)) AS satellite,
         upper(trim(instrument)) AS instrument, confidence, version, bright_t31, frp, daynight,
         type, landed_at
  FROM v
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND day IS NOT NULL AND hhmm IS NOT NULL)
SELECT latitude, longitude, brightness, scan, track, acq_date, acq_time, acq_ts, satellite,
       instrument, confidence, version, bright_t31, frp, daynight, type, min(landed_at) AS landed_at
FROM ok GROUP BY ALL
"""

DETECTION_QUALITY_REPORT_SQL = VALIDATE_DETECTIONS_SQL.replace(
    "SELECT latitude, longitude, brightness, scan, track, acq_date, acq_time, acq_ts, satellite,\n"
    "       instrument, confidence, version, bright_t31, frp, daynight, type, min(landed_at) AS landed_at\n"
    "FROM ok GROUP BY ALL\n",
    """, k AS (SELECT count(*) AS copies FROM ok GROUP BY latitude, longitude, brightness, scan, track,
        acq_date, acq_time, acq_ts, satellite, instrument, confidence, version, bright_t31, frp,
        daynight, type),
bad AS (
  SELECT CASE WHEN NOT (latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
              THEN 'bad_coordinates' WHEN day IS NULL THEN 'bad_date' ELSE 'bad_time' END AS outcome
  FROM v WHERE NOT (latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
               OR day IS NULL OR hhmm IS NULL),
o AS (SELECT outcome, count(*) AS n_rows FROM bad GROUP BY 1
      UNION ALL SELECT 'kept', count(*) FROM k
      UNION ALL SELECT 'repeated', sum(copies - 1) FROM k)
SELECT outcome, CAST(n_rows AS BIGINT) AS n_rows FROM o WHERE n_rows > 0
""")

LOAD_NEW_SITE_WEATHER_SQL = EXPAND_WEATHER_PAYLOADS_SQL.replace(
    "WITH p AS (SELECT *,", "WITH p0 AS (SELECT *,").replace(
    "           FROM weather_payloads),",
    """           FROM weather_payloads),
p AS (SELECT * FROM p0 WHERE n > 0 AND city NOT IN (SELECT city FROM weather)
      QUALIFY row_number() OVER (PARTITION BY city ORDER BY fetched_at, start_s, end_s) = 1),""",
) .replace("SELECT to_timestamp(start_s + i * step_s) AS date,",
           f"SELECT date, city, latitude, longitude, {_MEASURES} FROM weather\nUNION ALL\n"
           "SELECT to_timestamp(start_s + i * step_s) AS date,")

YEARLY_CLIMATE_BY_DAY_SQL = """
WITH w AS (SELECT DISTINCT * FROM weather),
d AS (SELECT city, CAST(date AS DATE) AS day, avg(temperature_2m_mean) AS t, avg(precipitation_sum) AS p
      FROM w WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT CAST(year(day) AS INTEGER) AS year, avg(t) AS avg_temperature, avg(p) AS avg_precipitation,
       count(*) AS n_city_days
FROM d GROUP BY 1
"""

_NUMBERS = [f.name for f in S.processed_schema() if f.dataType.typeName() in ("double", "integer")]
LEAKING_FEATURES_SQL = FACT_TABLE_CTE + ", known AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, in_modis, round(CAST({c} AS DOUBLE), 6) AS value FROM processed" for c in _NUMBERS) + """),
counts AS (SELECT feature, value, count(*) FILTER (in_modis) AS fire, count(*) FILTER (NOT in_modis) AS other
           FROM known WHERE value IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, sum(other) OVER (PARTITION BY feature ORDER BY value) - other / 2.0 AS beaten FROM counts)
SELECT feature, CAST(sum(fire) AS BIGINT) AS n_fire, CAST(sum(other) AS BIGINT) AS n_other,
       CAST(sum(fire * beaten) AS DOUBLE) / nullif(CAST(sum(fire) AS DOUBLE) * CAST(sum(other) AS DOUBLE), 0) AS auc
FROM ranked GROUP BY feature
"""
