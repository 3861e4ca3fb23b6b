"""Spatial range join of detections with site boxes.

A site is a square box ``[lat - half_width, lat + half_width] x [lon - hw, lon + hw]``
in degrees, all four edges inclusive.  A detection gets one output row per box
that contains it, so a point in two overlapping boxes appears twice and a point
in none is dropped.

Spark plans a plain range predicate as a nested loop.  Instead both sides are
mapped to a grid of cells: each detection falls in exactly one cell, each box is
expanded to the cells it touches, and the join becomes an equi-join on the cell
followed by the exact box predicate.  The detections are scanned once for all
sites.  The expanded box table is broadcast when its row count is within
``broadcast_rows``; beyond that it is joined by shuffling both sides on the cell,
where adaptive execution splits a hot cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CELL_DEGREES = 1.0
DEFAULT_BROADCAST_ROWS = 200_000


def bbox_filter(df: DataFrame, lat: float, lon: float, half_width: float,
                lat_col: str = "latitude", lon_col: str = "longitude") -> DataFrame:
    """Rows inside one square box in degrees, all four edges inclusive (pushed to the scan)."""
    return df.where(F.col(lat_col).between(lat - half_width, lat + half_width)
                    & F.col(lon_col).between(lon - half_width, lon + half_width))


def site_cells(sites: DataFrame, cell: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """One row per (site, grid cell) the site's box touches, with the box bounds."""
    c = F.lit(float(cell))
    boxed = sites.select(
        F.col("city"),
        (F.col("latitude") - F.col("half_width")).alias("_lat_lo"),
        (F.col("latitude") + F.col("half_width")).alias("_lat_hi"),
        (F.col("longitude") - F.col("half_width")).alias("_lon_lo"),
        (F.col("longitude") + F.col("half_width")).alias("_lon_hi"),
    ).where(F.col("_lat_lo").isNotNull() & F.col("_lon_lo").isNotNull())
    return (
        boxed
        .withColumn("_cell_lat", F.explode(F.sequence(
            F.floor(F.col("_lat_lo") / c), F.floor(F.col("_lat_hi") / c))))
        .withColumn("_cell_lon", F.explode(F.sequence(
            F.floor(F.col("_lon_lo") / c), F.floor(F.col("_lon_hi") / c))))
    )


def tag_sites(
    detections: DataFrame,
    sites: DataFrame,
    cell: float = DEFAULT_CELL_DEGREES,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    lat: str = "latitude",
    lon: str = "longitude",
) -> DataFrame:
    """Detections joined with every site whose box contains them; adds ``city``.

    NULL coordinates match nothing.  Repeated detections stay repeated.
    """
    cells = site_cells(sites, cell)
    # The box table is a dimension; its size is checked before it is broadcast.
    if cells.count() <= broadcast_rows:
        cells = F.broadcast(cells)
    c = F.lit(float(cell))
    keyed = detections.withColumns({
        "_cell_lat": F.floor(F.col(lat) / c),
        "_cell_lon": F.floor(F.col(lon) / c),
    })
    joined = keyed.join(cells, ["_cell_lat", "_cell_lon"], "inner").where(
        F.col(lat).between(F.col("_lat_lo"), F.col("_lat_hi"))
        & F.col(lon).between(F.col("_lon_lo"), F.col("_lon_hi"))
    )
    return joined.select(*[F.col(c_) for c_ in detections.columns], F.col("city"))


def outside_sites(detections: DataFrame, sites: DataFrame, cell: float = DEFAULT_CELL_DEGREES,
                  broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Detections that lie in no site's box, by the rule of :func:`tag_sites`; NULL coordinates lie in none."""
    cells = site_cells(sites, cell)
    if cells.count() <= broadcast_rows:
        cells = F.broadcast(cells)
    c = F.lit(float(cell))
    return detections.join(
        cells, (F.floor(F.col("latitude") / c) == F.col("_cell_lat")) & (F.floor(F.col("longitude") / c) == F.col("_cell_lon"))
        & F.col("latitude").between(F.col("_lat_lo"), F.col("_lat_hi"))
        & F.col("longitude").between(F.col("_lon_lo"), F.col("_lon_hi")), "left_anti")
