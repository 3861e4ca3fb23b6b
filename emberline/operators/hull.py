"""Planar convex hulls of point sets, as a mergeable aggregate.

The hull of a union of point sets equals the hull of the union of their hulls,
so hulls are computed in steps: an aggregate keeps the lowest and the highest
point of each x in a group, every task reduces those it holds to the hull vertices
of each group, and only the vertices are shuffled and merged per group.  The merge input is
bounded by the number of tasks times the hull size, not by the group size.

Rows are sorted by group first, so that a task passes over them once and holds one hull at a time.

The kernel is Andrew's monotone chain (1979); the area is the shoelace
formula.  Longitude is x and latitude is y; areas are in square degrees.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's kernels with each task, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Point = tuple[float, float]
POINTS_AT_ONCE = 10_000


def hull_vertices(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vertices of the convex hull, counter-clockwise, without repeats.

    Fewer than three distinct points are returned as they are (deduplicated);
    collinear points reduce to the two extremes.
    """
    hull = np.array(_hull(zip(np.asarray(x, float).tolist(), np.asarray(y, float).tolist()))).reshape(-1, 2)
    return hull[:, 0], hull[:, 1]


def _hull(points: Iterable[Point]) -> list[Point]:
    """As ``hull_vertices``, for plain numbers: most groups are small, and arrays would cost more than the work."""
    pts = sorted(set(points))
    if len(pts) <= 2:
        return pts

    def half(points: Iterable[Point]) -> list[Point]:
        out: list[Point] = []
        for p in points:
            while len(out) >= 2:
                o, a = out[-2], out[-1]
                if (a[0] - o[0]) * (p[1] - o[1]) - (a[1] - o[1]) * (p[0] - o[0]) > 0:
                    break
                out.pop()
            out.append(p)
        return out

    return half(pts)[:-1] + half(reversed(pts))[:-1]


def polygon_area(x: np.ndarray, y: np.ndarray) -> float:
    """Shoelace area of a simple polygon; 0 for fewer than three vertices."""
    if len(x) < 3:
        return 0.0
    return float(abs(np.dot(x, np.roll(y, -1)) - np.dot(y, np.roll(x, -1))) / 2.0)


def _hulls(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple, list[Point]]]:
    """Key and hull of each group in rows (keys, x, y) whose groups lie together; a group without a valid point has an empty hull."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for key, group in groupby(rows, key=lambda row: row[:-2]):
        hull: list[Point] = []
        while some := list(islice(group, POINTS_AT_ONCE)):
            hull = _hull(hull + [(x, y) for *_, x, y in some if x is not None and y is not None and x == x and y == y])
        yield key, hull


def _by_group(result: Callable[[list[Point]], list[tuple]], names: list[str]):
    """A task that turns sorted rows (keys, x, y) into rows of the keys and what ``result`` makes of each group's hull."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        types = [*first.schema.types[:-2], *[pa.float64()] * (len(names) - len(first.schema.types) + 2)]
        found = (key + values for key, hull in _hulls(chain([first], batches)) for values in result(hull))
        while rows := list(islice(found, POINTS_AT_ONCE)):
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names=names)
    return run


def partial_hulls(points: DataFrame, keys: list[str], x: str = "longitude", y: str = "latitude") -> DataFrame:
    """A few points per group (keys, x, y) that have the same convex hull as all of them.

    A group without any valid point keeps rows with a NULL or NaN.
    """
    key_fields = [points.schema[k] for k in keys]
    vertex_schema = T.StructType(key_fields + [
        T.StructField(x, T.DoubleType()), T.StructField(y, T.DoubleType())])
    # Only the lowest and the highest point of each x can be a vertex.
    height = F.col(y).cast("double")
    height = F.when(~F.isnan(height), height)
    ends = points.groupBy(*keys, F.col(x).cast("double").alias(x)).agg(
        F.min(height).alias("_low"), F.max(height).alias("_high"))
    return ends.select(*keys, x, F.explode(F.array_distinct(F.array("_low", "_high"))).alias(y)) \
        .sortWithinPartitions(*keys, x).mapInArrow(_by_group(lambda hull: hull or [(None, None)], [*keys, x, y]), vertex_schema)


def hull_area(points: DataFrame, keys: list[str], x: str = "longitude", y: str = "latitude",
              out: str = "hull_area") -> DataFrame:
    """Convex hull area per group of points; NULL coordinates are ignored.

    Every group appears once.  Groups with fewer than three distinct points,
    only collinear points or no valid point get 0.  The result does not depend
    on how the points are partitioned.
    """
    key_fields = [points.schema[k] for k in keys]
    vertices = partial_hulls(points, keys, x, y)

    def area(hull: list[Point]) -> list[tuple]:
        return [(polygon_area(*np.array(hull).reshape(-1, 2).T),)]

    out_schema = T.StructType(key_fields + [T.StructField(out, T.DoubleType())])
    return vertices.repartition(*keys).sortWithinPartitions(*keys, x).mapInArrow(_by_group(area, [*keys, out]), out_schema)


def daily_hull_growth(points: DataFrame, keys: list[str], day: str = "date", x: str = "longitude",
                      y: str = "latitude") -> DataFrame:
    """Per group and day: the hull area of all points up to that day, and its growth since the day before it.

    Areas and growths are rounded to nine decimals.  A task holds the hull points of one group's
    days, never all its points.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        hx, hy, before, out = np.empty(0), np.empty(0), 0.0, []
        for at, rows in pdf.groupby(day, sort=True):
            rows = rows.dropna(subset=[x, y])
            if len(rows):
                hx, hy = hull_vertices(np.r_[hx, rows[x].to_numpy(float)], np.r_[hy, rows[y].to_numpy(float)])
            area = max(before, round(polygon_area(hx, hy), 9))
            out.append((*pdf[keys].iloc[0], at, area, round(area - before, 9)))
            before = area
        return pd.DataFrame(out, columns=[*keys, day, "area", "growth"])

    schema = T.StructType([*(points.schema[k] for k in [*keys, day]), T.StructField("area", T.DoubleType()),
                           T.StructField("growth", T.DoubleType())])
    return partial_hulls(points, [*keys, day], x, y).groupBy(*keys).applyInPandas(run, schema)
