"""Episode growth, weather gap filling, yearly anomalies and the build from CSV downloads."""

from __future__ import annotations

import datetime as dt
import os

from emberline.operators import episodes
from emberline.plans import jobs, reports
from emberline.sources import schemas, tables

D = dt.date


def test_spread_rate_ranks_episodes_by_their_fastest_day(spark):
    square = [(0.0, 0.0), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0)]
    rows = [("A", 0, D(2020, 5, 1), *p) for p in square * 2]
    rows += [("A", 0, D(2020, 5, 2), 0.5, 0.5), ("A", 0, D(2020, 5, 3), 0.0, 3.0), ("A", 0, D(2020, 5, 3), 1.0, 3.0)]
    rows += [("A", 1, D(2020, 7, 1), 5.0, 5.0), ("B", 0, D(2020, 7, 1), None, None)]
    points = spark.createDataFrame(rows, "city string, group_id long, date date, latitude double, longitude double")
    growth = episodes.episode_growth(points)
    assert [tuple(r) for r in growth.where("city = 'A' and group_id = 0").orderBy("date").select("area", "growth").collect()] \
        == [(1.0, 1.0), (1.0, 0.0), (3.0, 2.0)]
    found = {(r.city, r.group_id): tuple(r)[2:] for r in episodes.episode_spread_rate(growth).collect()}
    assert found == {
        ("A", 0): (D(2020, 5, 1), 3, 3.0, 2.0, D(2020, 5, 3), 1.0, 1),
        ("A", 1): (D(2020, 7, 1), 1, 0.0, 0.0, D(2020, 7, 1), 0.0, 2),
        ("B", 0): (D(2020, 7, 1), 1, 0.0, 0.0, D(2020, 7, 1), 0.0, 2),
    }


def test_final_growth_is_the_hull_area(spark, small_tables):
    rows = tables.materialize(jobs._episode_rows(spark, small_tables))
    last = episodes.episode_spread_rate(episodes.episode_growth(rows)).select("city", "group_id", "hull_area")
    whole = episodes.episode_hull_area(rows).withColumnRenamed("hull_area", "whole")
    both = last.join(whole, ["city", "group_id"], "full")
    assert both.count() == whole.count() > 0
    assert both.where("hull_area is null or whole is null or abs(hull_area - whole) > 1e-8").isEmpty()


def payload(city, fetched, start_day, values):
    start = int(dt.datetime(2020, 1, start_day, tzinfo=dt.timezone.utc).timestamp())
    row = {f.name: None for f in schemas.PAYLOAD_SCHEMA} | {m: values for m in schemas.WEATHER_MEASURES}
    return row | {"city": city, "latitude": 1.0, "longitude": 2.0, "start_s": start, "step_s": 86400,
                  "end_s": start + 86400 * len(values), "fetched_at": dt.datetime(2021, 1, fetched)}


def test_anomalies_compare_with_the_month_and_the_years_of_a_city(spark):
    def day(city, date, temperature, rain, sun, evaporation):
        return city, dt.datetime.combine(date, dt.time(12), dt.timezone.utc), temperature, rain, sun, evaporation

    given = [day("A", D(2020, 6, 1), 10.0, 0.0, 4.0, 2.0), day("A", D(2020, 6, 1), 20.0, None, 4.0, 2.0),
             day("A", D(2020, 6, 1), 20.0, None, 4.0, 2.0), day("A", D(2021, 6, 9), 25.0, 4.0, 4.0, 0.0),
             day("A", D(2021, 7, 1), 40.0, 1.0, 8.0, 2.0)]
    observed = spark.createDataFrame(given, """city string, date timestamp, temperature_2m_mean double,
        precipitation_sum double, shortwave_radiation_sum double, et0_fao_evapotranspiration double""")
    facts = spark.createDataFrame(
        [("A", D(2021, 6, 9), True), ("A", D(2021, 6, 9), True), ("A", D(2021, 7, 1), True), ("A", D(2020, 6, 1), False),
         ("A", D(2019, 1, 1), True)], "city string, date date, in_modis boolean")
    found = reports.fire_year_anomalies(facts, observed).orderBy("year").collect()
    # June's normal is 20 degrees and 2 mm; July has one day, which is its own normal.
    assert [tuple(r) for r in found] == [("A", 2020, 0, -1.0, -5.0, -2.0, 0.0), ("A", 2021, 2, 1.0, 2.5, 1.0, 0.0)]
