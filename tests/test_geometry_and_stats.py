"""Convex hulls, statistics and metrics against brute-force results."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from emberline.operators import episodes, hull
from emberline.plans import reports


def brute_hull_area(points):
    """Area of the convex hull by keeping every edge with all points on one side (O(n^3))."""
    pts = sorted(set(points))
    if len(pts) < 3:
        return 0.0
    edges = []
    for a, b in itertools.permutations(pts, 2):
        cross = [(b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0]) for p in pts]
        if all(c >= 0 for c in cross) and any(c > 0 for c in cross):
            edges.append((a, b))
    # Shoelace over the hull edges: sum of cross products of each directed edge.
    return abs(sum(a[0] * b[1] - b[0] * a[1] for a, b in edges)) / 2.0 if edges else 0.0


def test_hull_kernel_cases():
    sq_x = np.array([0.0, 1.0, 1.0, 0.0, 0.5])
    sq_y = np.array([0.0, 0.0, 1.0, 1.0, 0.5])
    assert hull.polygon_area(*hull.hull_vertices(sq_x, sq_y)) == pytest.approx(1.0)
    assert hull.polygon_area(*hull.hull_vertices(np.array([0.0, 1.0, 2.0]), np.array([0.0, 1.0, 2.0]))) == 0.0
    assert hull.polygon_area(*hull.hull_vertices(np.array([0.0, 1.0]), np.array([0.0, 1.0]))) == 0.0


def test_hull_kernel_matches_brute_force():
    rnd = random.Random(3)
    for _ in range(30):
        pts = [(round(rnd.uniform(0, 1), 2), round(rnd.uniform(0, 1), 2)) for _ in range(rnd.randint(1, 25))]
        x, y = np.array([p[0] for p in pts]), np.array([p[1] for p in pts])
        assert hull.polygon_area(*hull.hull_vertices(x, y)) == pytest.approx(brute_hull_area(pts), abs=1e-12)


def test_hull_area_does_not_depend_on_partitioning(spark):
    rnd = random.Random(11)
    rows = []
    for g in range(6):
        for _ in range(rnd.choice([1, 2, 3, 200])):
            rows.append(("A", g, round(rnd.uniform(49, 50), 4), round(rnd.uniform(-121, -120), 4)))
    rows += [("A", 9, 50.0, -120.0), ("A", 9, 50.0, -120.0), ("A", 9, 50.0, -120.0)]  # one repeated point
    rows += [("A", 10, None, -120.0), ("A", 10, 50.0, None)]  # a group without any valid point
    df = spark.createDataFrame(rows, "city string, group_id bigint, latitude double, longitude double")
    expected = {}
    for g in {r[1] for r in rows}:
        pts = [(r[3], r[2]) for r in rows if r[1] == g and r[2] is not None and r[3] is not None]
        expected[g] = brute_hull_area(pts) if len(pts) < 40 else hull.polygon_area(
            *hull.hull_vertices(np.array([p[0] for p in pts]), np.array([p[1] for p in pts])))
    for parts in (1, 3, 17):
        got = {r["group_id"]: r["hull_area"] for r in
               hull.hull_area(df.repartition(parts), ["city", "group_id"]).collect()}
        assert got.keys() == expected.keys()
        for g, v in expected.items():
            assert got[g] == pytest.approx(v, rel=1e-9, abs=1e-12)


def test_pairwise_counts_leave_out_nulls_and_keep_the_maximum(spark):
    from emberline.plans import reports
    rows = spark.createDataFrame([(1.0, 0.0, 5.0), (1.0, 10.0, 5.0), (0.0, None, 5.0), (0.0, 4.9, None)],
                                 "new_fire_intensity double, a double, b double")
    got = {tuple(r)[1:] for r in reports.pairwise_distributions(rows, ["a", "b"], bins=2).collect()}
    assert got == {("a", "a", 1, 1, 1), ("a", "a", 2, 2, 1), ("a", "b", 1, 1, 1), ("a", "b", 2, 1, 1),
                   ("b", "b", 1, 1, 2), ("b", "b", 1, 1, 1)}


def test_episode_point_counts_add_up(spark):
    from emberline.operators import episodes
    rows = spark.createDataFrame([("x", 0, 1.0, 2.0), ("x", 0, 1.0, 2.0), ("x", 1, 1.0, 2.0), ("x", 0, 1.0, 3.0)],
                                 "city string, group_id long, latitude double, longitude double")
    assert {tuple(r) for r in episodes.episode_point_counts(rows).collect()} == {
        ("x", 0, 1.0, 2.0, 2), ("x", 1, 1.0, 2.0, 1), ("x", 0, 1.0, 3.0, 1)}


def test_hulls_skip_points_without_coordinates(spark):
    nan = float("nan")
    square = [("a", x, y) for x in (0.0, 2.0) for y in (0.0, 1.0, 2.0)]
    df = spark.createDataFrame(square + [("a", 0.0, nan), ("a", 0.0, None), ("a", None, 9.0), ("a", nan, 9.0),
                                         ("b", None, None), ("c", 1.0, nan), (None, 1.0, 1.0)],
                               "g string, longitude double, latitude double")
    assert {tuple(r) for r in hull.hull_area(df, ["g"]).collect()} == {("a", 4.0), ("b", 0.0), ("c", 0.0), (None, 0.0)}


def test_episode_points_keep_every_point(spark):
    rows = spark.createDataFrame([("A", 1, "2020-05-01", 50.0, -120.0), ("A", 1, "2020-05-02", 49.0, -120.0),
                                  ("A", 1, "2020-05-02", 49.0, -120.0)],
                                 "city string, group_id int, date string, latitude double, longitude double")
    got = episodes.episode_points(rows).first()
    assert (got.first_date, got.last_date, got.n_points) == ("2020-05-01", "2020-05-02", 3)
    assert [tuple(p) for p in got.points] == [(49.0, -120.0), (49.0, -120.0), (50.0, -120.0)]
    assert {tuple(r)[2:] for r in episodes.episode_point_counts(rows).collect()} == {(50.0, -120.0, 1), (49.0, -120.0, 2)}


def test_many_hulls_take_one_pass_and_not_one_call_each(spark):
    """Groups without a key or a valid point are there too, and groups larger than what a task reads at once."""
    rows = [("a", 1, float(x % 211), float(x % 97)) for x in range(25_000)]
    rows += [("b", k, x, y) for k in range(300) for x, y in ((0.0, 0.0), (k + 1.0, 0.0), (0.0, 2.0), (float("nan"), 9.0))]
    rows += [(None, 1, 0.0, 0.0), (None, 1, 1.0, 0.0), (None, 1, 1.0, 1.0), ("c", None, None, 1.0), ("c", 2, 1.0, None)]
    areas = hull.hull_area(spark.createDataFrame(rows, "city string, part int, longitude double, latitude double"), ["city", "part"])
    assert "FlatMapGroups" not in areas._jdf.queryExecution().toString()
    expected = {("a", 1): 210.0 * 96.0, (None, 1): 0.5, ("c", None): 0.0, ("c", 2): 0.0} | {("b", k): k + 1.0 for k in range(300)}
    found = areas.collect()
    assert len(found) == len(expected) and {(r.city, r.part): r.hull_area for r in found} == pytest.approx(expected)
