"""Weather payload loads, and streaming jobs on small built inputs."""

from __future__ import annotations

import datetime as dt
import math
import os
from emberline.sources import schemas as S
from emberline.streaming import payloads as SP

DAY = 86400
START = int(dt.datetime(2021, 1, 1, 8, tzinfo=dt.timezone.utc).timestamp())

from compare import same_rows


def payload(city, fetched_day, n, ok=True, value=1.0):
    """A made-up archive payload; a failed fetch has NULL arrays, and one element is NaN."""
    arrays = [[value + i for i in range(n)] if ok else None for _ in S.WEATHER_MEASURES]
    if ok and n > 1:
        arrays[S.WEATHER_MEASURES.index("sunshine_duration")][1] = math.nan
    fetched = dt.datetime(2024, 3, fetched_day, tzinfo=dt.timezone.utc)
    return (city, 50.0, -120.0, START, START + n * DAY, DAY, fetched, *arrays)


def weather_row(city, day_index, precip=1.0):
    ts = dt.datetime.fromtimestamp(START + day_index * DAY, dt.timezone.utc)
    measures = [precip] * len(S.WEATHER_MEASURES)
    return (ts, city, 50.0, -120.0, *measures)


def landed(lat, day, hhmm, landed_day, satellite="Aqua", frp=1.0):
    """A made-up landed detection row."""
    return (lat, -120.0, 330.0, 1.0, 1.0, f"2021-07-{day:02d}", hhmm, satellite, "MODIS", 60, "6.03", 290.0, frp,
            "D", 0, dt.datetime(2021, 7, landed_day, 12, tzinfo=dt.timezone.utc))


def test_stream_payload_load(spark, scratch_dir):
    table, landing, ck = (os.path.join(scratch_dir, k) for k in ("weather", "landing", "ck"))
    spark.createDataFrame([weather_row("A", 0)], S.WEATHER_SCHEMA).write.parquet(table)
    for p in [payload("B", 1, 2, ok=False), payload("A", 2, 3), payload("B", 3, 4), payload("B", 4, 6)]:
        spark.createDataFrame([p], S.PAYLOAD_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        SP.start_payload_load(spark, landing, table, ck).awaitTermination()
    assert dict(spark.read.parquet(table).groupBy("city").count().collect()) == {"A": 1, "B": 4}
