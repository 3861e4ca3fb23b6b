"""Medians of periods from monthly summaries, and proposals for new sites, against plain searches."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

from emberline.operators import coverage, spatial, summaries
from emberline.sources import schemas as S


def test_period_medians_keep_their_rank_error(spark):
    rng = random.Random(11)
    rows = [("A", dt.date(2020, 1, 1) + dt.timedelta(rng.randrange(700)), rng.choice([rng.gauss(5, 3), 2.0, 7.5])) for _ in range(9000)]
    rows += [("B", dt.date(2020, 5, 3), 1.0), ("B", dt.date(2020, 6, 3), 9.0), ("B", None, 3.0), ("B", dt.date(2020, 5, 1), None)]
    periods = [(dt.date(2020, 1, 1), dt.date(2021, 12, 31)), (dt.date(2020, 5, 9), dt.date(2020, 6, 1)),
               (dt.date(2020, 6, 1), dt.date(2020, 6, 30)), (dt.date(2019, 1, 1), dt.date(2019, 2, 1))]
    given = spark.createDataFrame(rows, "city string, date date, v double").repartition(5)
    summary = summaries.monthly_summary(given, "city", "v")
    assert summary.groupBy("city", "month").count().agg({"count": "max"}).first()[0] <= 400
    got = {(r.city, r.period_start, r.period_end): (r.n_values, r.median)
           for r in summaries.period_medians(summary, "city", periods).collect()}
    assert got.pop(("B", dt.date(2020, 5, 1), dt.date(2020, 6, 30))) == (2, 1.0)
    assert got.pop(("B", dt.date(2020, 6, 1), dt.date(2020, 6, 30))) == (1, 9.0)
    assert got.pop(("B", dt.date(2020, 1, 1), dt.date(2021, 12, 31))) == (2, 1.0)
    assert len(got) == 3
    for (city, start, end), (n, median) in got.items():
        values = sorted(v for c, d, v in rows if c == city and d and start <= d <= end)
        middle = math.ceil(n / 2)
        first, last = values.index(median) + 1, len(values) - values[::-1].index(median)
        assert n == len(values) and first - 0.01 * n <= middle <= last + 0.01 * n


def plain_proposals(rows, k):
    left, out = set(range(len(rows))), []
    while left and len(out) < k:
        held = defaultdict(set)
        for i in left:
            lat, lon = round(rows[i][0] * 10_000), round(rows[i][1] * 10_000)
            for a in range(-(-(lat - 5000) // 2500), (lat + 5000) // 2500 + 1):
                for b in range(-(-(lon - 5000) // 2500), (lon + 5000) // 2500 + 1):
                    if abs(a) <= 360 and abs(b) <= 720:
                        held[a, b].add(i)
        best = min(held, key=lambda p: (-len(held[p]), p))
        found = held[best]
        left -= found
        out.append((len(out) + 1, best[0] / 4, best[1] / 4, len(found), len({rows[i][2] for i in found})))
    return out


def test_proposals_equal_a_plain_search(spark):
    rng = random.Random(3)
    day = dt.date(2021, 7, 1)
    rows = [(round(rng.gauss(50, 1), 3), round(rng.gauss(-120, 1), 3), day + dt.timedelta(rng.randrange(9))) for _ in range(300)]
    rows += [(50.5, -119.5, day), (50.5, -119.5, day), (89.9, 179.9, day), (-90.0, -180.0, day)]
    given = spark.createDataFrame([*rows, (None, 1.0, day)], "latitude double, longitude double, acq_date date")
    for k in (4, 500):
        assert sorted(map(tuple, coverage.propose_sites(given, k).collect())) == plain_proposals(rows, k)
    assert coverage.propose_sites(given.limit(0)).isEmpty()


def test_detections_outside_all_sites(spark):
    sites = spark.createDataFrame([(1, "A", 50.0, -120.0, 0.5), (2, "B", 50.2, -120.0, 0.5)], S.SITE_SCHEMA)
    given = spark.createDataFrame([(1, 50.5, -120.5), (2, 50.71, -120.0), (3, 49.4, -120.0), (4, None, -120.0), (3, 49.4, -120.0)],
                                  "id int, latitude double, longitude double")
    assert sorted(r.id for r in spatial.outside_sites(given, sites).collect()) == [2, 3, 3, 4]
