"""Spatial tagging, joins, the rolling sum and episodes on small built rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from emberline.operators import episodes, joins, rolling, spatial
from emberline.plans import fact_table as FTB
from emberline.sources import schemas as S

SITES = [
    (1, "Kelowna", 49.888, -119.496, 0.5),
    (2, "Penticton", 49.4991, -119.5937, 0.5),
    (3, "Centre", 50.0, -120.0, 0.5),
]


def sites_df(spark, rows=SITES):
    return spark.createDataFrame(rows, S.SITE_SCHEMA)


def detections_df(spark, points, acq_date="2021-07-14"):
    rows = [(lat, lon, 330.0, 1.0, 1.0, acq_date, "1200", "Terra", "MODIS", 50, "6.03", 290.0, 2.0, "D", 0)
            for lat, lon in points]
    return spark.createDataFrame(rows, S.DETECTION_SCHEMA)


def test_box_edges_are_inclusive(spark):
    sites = sites_df(spark, [(3, "Centre", 50.0, -120.0, 0.5)])
    det = detections_df(spark, [(50.5, -120.0), (50.5001, -120.0), (49.5, -120.5), (None, -120.0)])
    got = sorted(r["latitude"] for r in spatial.tag_sites(det, sites).collect())
    assert got == [49.5, 50.5]


def test_overlapping_boxes_tag_twice(spark):
    tagged = spatial.tag_sites(detections_df(spark, [(49.7, -119.55)]), sites_df(spark, SITES[:2])).collect()
    assert sorted(r["city"] for r in tagged) == ["Kelowna", "Penticton"]


def test_grid_join_matches_brute_force(spark):
    rnd = random.Random(7)
    pts = [(round(rnd.uniform(48.5, 51.5), 4), round(rnd.uniform(-121.5, -118.5), 4)) for _ in range(3000)]
    # Points exactly on box edges.
    pts += [(49.888 + 0.5, -119.496), (49.4991 - 0.5, -119.5937 + 0.5), (50.5, -120.5)]
    det = detections_df(spark, pts)
    sites = sites_df(spark)
    for cell in (0.1, 1.0, 3.0):
        fast = spatial.tag_sites(det, sites, cell=cell, broadcast_rows=0 if cell == 0.1 else 10**6)
        slow = det.crossJoin(sites.select("city", F.col("latitude").alias("sl"), F.col("longitude").alias("so"),
                                          "half_width")).where(
            F.col("latitude").between(F.col("sl") - F.col("half_width"), F.col("sl") + F.col("half_width"))
            & F.col("longitude").between(F.col("so") - F.col("half_width"), F.col("so") + F.col("half_width"))
        ).select(*det.columns, "city")
        assert fast.exceptAll(slow).count() == 0 and slow.exceptAll(fast).count() == 0


def weather_rows(spark, city, days, precip=1.0):
    rows = []
    for d in days:
        ts = dt.datetime(d.year, d.month, d.day, 8, tzinfo=dt.timezone.utc)
        measures = [0.0] * len(S.WEATHER_MEASURES)
        measures[S.WEATHER_MEASURES.index("precipitation_sum")] = precip
        rows.append((ts, city, 50.0, -120.0, *measures))
    return spark.createDataFrame(rows, S.WEATHER_SCHEMA)


def test_enrich_and_combine_counts(spark):
    d1, d2, d3 = dt.date(2021, 7, 1), dt.date(2021, 7, 2), dt.date(2021, 7, 3)
    tagged = (detections_df(spark, [(50.0, -120.0), (50.1, -120.1)], "2021-07-01")
              .unionByName(detections_df(spark, [(50.2, -120.2)], "2021-07-05"))
              .withColumn("city", F.lit("Centre")))
    weather = weather_rows(spark, "Centre", [d1, d2, d3]).unionByName(weather_rows(spark, "Centre", [d1]))
    assert joins.enrich_detections(tagged, weather).count() == 3
    combined = joins.combine_fire_weather(tagged, weather)
    assert combined.count() == 5  # 3 detections + 2 weather-only days (the copied weather row counts once)
    assert combined.columns == S.COMBINED_COLUMNS
    only_weather = combined.where(~F.col("in_modis")).collect()
    assert {r["date"] for r in only_weather} == {d2, d3}
    assert all(r["satellite"] == "Unknown" and r["version"] == "0.0" and r["latitude"] == 0.0
               for r in only_weather)


def test_labels_of_three_fire_definitions(spark):
    rows = [(50.0, -120.0, 330.0, 1.0, 1.0, "2021-07-01", "1200", "Terra", "MODIS", 0, "6.03", 290.0, 2.0, "D", 0),
            (50.0, -120.0, 330.0, 1.0, 1.0, "2021-07-01", "1200", "Terra", "MODIS", 50, "6.03", 290.0, 2.0, None, 0)]
    tagged = spark.createDataFrame(rows, S.DETECTION_SCHEMA).withColumn("city", F.lit("Centre"))
    processed = FTB.processed(joins.combine_fire_weather(tagged, weather_rows(spark, "Centre", [dt.date(2021, 7, 1)])))
    got = sorted((r["in_modis"], r["instrument"], r["new_fire_intensity"] > 0) for r in processed.collect())
    assert got == [(False, "MODIS", True), (True, "MODIS", False)]


def random_combined(spark, seed: int, cities=("A", "B"), days=12, max_rows=9):
    """A made-up combined-like table with repeated rows, NULL dates and conflicting day values."""
    rnd = random.Random(seed)
    rows = []
    for city in cities:
        for d in range(days):
            date = dt.date(2021, 1, 1) + dt.timedelta(days=d * rnd.choice([1, 1, 2]))
            n = rnd.randint(1, max_rows)
            base = rnd.choice([None, 0.0, 1.5, 2.0, 7.25])
            conflicting = rnd.random() < 0.2
            for _ in range(n):
                v = rnd.choice([None, 3.0, 0.5]) if conflicting else base
                lat = rnd.choice([0.0, 1.0, 2.0])
                rows.append((date, city, v, lat, float(rnd.randint(0, 2))))
        for _ in range(rnd.randint(0, 3)):
            rows.append((None, city, None, rnd.choice([1.0, 2.0]), 0.0))
    return spark.createDataFrame(rows, "date date, city string, precipitation_sum double, latitude double, "
                                       "longitude double")


def test_rolling_sum_matches_one_window_per_city(spark):
    for seed in range(4):
        df = random_combined(spark, seed)
        for partitions in (1, 7, 60):
            fast = rolling.rolling_sum_rows(df, partitions=partitions)
            slow = rolling.rolling_sum_rows_simple(df)
            a = fast.groupBy(*df.columns).agg(F.sort_array(F.collect_list(
                F.round("new_cumulative_precipitation", 9))).alias("v"))
            b = slow.groupBy(*df.columns).agg(F.sort_array(F.collect_list(
                F.round("new_cumulative_precipitation", 9))).alias("v"))
            assert fast.count() == df.count()
            assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, (seed, partitions)


def test_rolling_rows_and_days_frames(spark):
    d1, d2 = dt.date(2021, 1, 1), dt.date(2021, 1, 2)
    df = spark.createDataFrame([(d1, "A", 2.0, 1.0), (d1, "A", 2.0, 2.0), (d1, "A", 2.0, 3.0), (d2, "A", 1.0, 1.0)],
                               "date date, city string, precipitation_sum double, latitude double")
    rows = sorted(r["new_cumulative_precipitation"] for r in rolling.rolling_sum_rows(df).collect())
    assert rows == [2.0, 4.0, 6.0, 7.0]
    days = rolling.rolling_sum_days(df.withColumnRenamed("date", "day"), days=2)
    got = {r["day"]: (r["precipitation_7d"], r["n_days"]) for r in days.collect()}
    assert got == {d1: (6.0, 1), d2: (7.0, 2)}


def test_episode_gaps_and_ids(spark):
    days = [1, 1, 2, 5, 5, 6]
    rows = [(dt.date(2021, 7, d), "A") for d in days]
    fire = spark.createDataFrame(rows, "date date, city string")
    got = [(r["date"].day, r["date_diff"], r["group_id"])
           for r in episodes.fire_episodes(fire).orderBy("date").collect()]
    assert got == [(1, 1, 0), (2, 1, 0), (5, 3, 1), (6, 1, 1)]


def test_range_partitioned_and_single_window_fact_tables_agree(spark, odd_tables):
    combined = FTB.combined_from(spark, odd_tables)
    ranged = FTB.processed(combined, partitions=50)
    single = FTB.processed(combined, city_rows_bound=0)
    cols = [F.round(c, 6).alias(c) if c.startswith("new_") else F.col(c) for c in S.PROCESSED_COLUMNS]
    a, b = ranged.select(*cols), single.select(*cols)
    assert a.count() == b.count() == combined.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_few_ordered_rows_give_the_same_fact_table(spark):
    """Same rows as one window per city, with days of several weather rows, without weather and without a date."""
    rng = random.Random(5)
    days = [dt.date(2021, 7, d) for d in range(1, 13)]
    rows = [(50 + rng.randrange(9) / 100, -120 + rng.randrange(3) / 100, 300.0 + rng.randrange(3), 1.0, 1.0,
             rng.choice([*map(str, days), "no date"]), "1200", "Terra", "MODIS", 80, "6.1", 290.0, 5.0, "D", 0) for _ in range(250)]
    found = FTB.tagged(spark.createDataFrame(rows, S.DETECTION_SCHEMA), sites_df(spark))
    weather = weather_rows(spark, "Centre", days[:4], 0.1).unionByName(weather_rows(spark, "Centre", days[3:9], 0.7)).unionByName(
        weather_rows(spark, "Kelowna", days, None)).unionByName(weather_rows(spark, "Centre", [dt.date(2021, 7, 20)], 3.0))
    single = FTB.processed(joins.combine_fire_weather(found, weather), city_rows_bound=0)
    one_row_a_day = weather.where("not (city = 'Centre' and precipitation_sum = 0.1 and day(date) = 4)")
    plain = FTB.processed(joins.combine_fire_weather(found, one_row_a_day), city_rows_bound=0)
    for by_day, expected in ((FTB.processed_by_day(found, weather), single), (FTB.processed_by_day(found, one_row_a_day), plain)):
        assert by_day.exceptAll(expected).isEmpty() and expected.exceptAll(by_day).isEmpty()


def test_busy_days_are_not_ordered(spark, monkeypatch):
    """Of many detections on a day only its first rows reach a window; all get their sum."""
    sites = spark.createDataFrame([(1, "Centre", 50.0, -120.0, 0.5)], S.SITE_SCHEMA)
    rows = [(50 + k / 1000, -120.0, 300.0, 1.0, 1.0, f"2021-07-0{day}", "1200", "Terra", "MODIS", 80, "6.1", 290.0, 5.0, "D", 0)
            for day in (1, 2) for k in range(200)]
    found = FTB.tagged(spark.createDataFrame(rows, S.DETECTION_SCHEMA), sites)
    weather = weather_rows(spark, "Centre", [dt.date(2021, 7, 1), dt.date(2021, 7, 2)]).withColumn(
        "precipitation_sum", F.dayofmonth("date").cast("double"))
    seen = []
    real = rolling.rolling_sum_rows_simple
    monkeypatch.setattr(rolling, "rolling_sum_rows_simple", lambda df, **kwargs: seen.append(df.count()) or real(df, **kwargs))
    result = FTB.processed_by_day(found, weather)
    sums = Counter(r[0] for r in result.where("day(date) = 2").select("new_cumulative_precipitation").collect())
    assert seen == [12]
    assert sums == {8.0: 1, 9.0: 1, 10.0: 1, 11.0: 1, 12.0: 1, 13.0: 1, 14.0: 194}
