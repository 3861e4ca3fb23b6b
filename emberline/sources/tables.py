"""Readers for the raw tables and the shared work folder.

A folder of tables holds one Parquet dataset per table, named ``<table>.parquet``.
Every reader applies the declared schema, so a scan reads only the declared
columns and the optimizer can prune further and push filters into the scan.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from emberline.sources import schemas as S


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_detections(spark: SparkSession, root: str, with_landed_at: bool = False) -> DataFrame:
    """Landed detections with the declared 15-column schema (plus ``landed_at`` if asked)."""
    schema = S.LANDED_DETECTION_SCHEMA if with_landed_at else S.DETECTION_SCHEMA
    return spark.read.schema(schema).parquet(table_path(root, "detections"))


def read_sites(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(S.SITE_SCHEMA).parquet(table_path(root, "sites"))


def read_weather(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(S.WEATHER_SCHEMA).parquet(table_path(root, "weather"))


def read_payloads(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(S.PAYLOAD_SCHEMA).parquet(table_path(root, "weather_payloads"))


# The ten sites of the original study: name, centre latitude, centre longitude
# (degrees); every box has a half-width of 0.5 degrees.
DEFAULT_SITES = [
    ("Fort McMurray", 56.7265, -111.379),
    ("Kelowna", 49.888, -119.496),
    ("Kamloops", 50.6745, -120.3273),
    ("Prince George", 53.9171, -122.7497),
    ("Vancouver Island", 49.6508, -125.4492),
    ("Lytton", 50.2316, -121.5824),
    ("Penticton", 49.4991, -119.5937),
    ("Williams Lake", 52.141, -122.141),
    ("Grande Prairie", 55.1707, -118.7884),
    ("Edson", 53.581, -116.439),
]


def site_table(spark: SparkSession, rows=None, half_width: float = 0.5) -> DataFrame:
    """A sites table from (city, latitude, longitude) rows; the ten default sites if none given."""
    rows = DEFAULT_SITES if rows is None else rows
    return spark.createDataFrame(
        [(i, city, float(lat), float(lon), float(half_width)) for i, (city, lat, lon) in enumerate(rows)],
        S.SITE_SCHEMA)


def select_existing(df: DataFrame, cols: list[str]) -> DataFrame:
    """Project ``cols`` in list order, ignoring names the frame does not have."""
    present = set(df.columns)
    return df.select(*[c for c in cols if c in present])


def preview_rows(df: DataFrame, cols: list[str], n: int, order: list[str]) -> DataFrame:
    """The first ``n`` rows of a projection under an explicit order, so previews repeat."""
    return df.select(*cols).orderBy(*order).limit(n)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which every
    executor can reach.  Only a local session without that setting gets a fresh
    private folder, which is then registered as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    registered = spark.sparkContext.getCheckpointDir()
    if configured or registered:
        if not registered:
            # DataFrame.checkpoint() and tree-model checkpoints need it registered.
            spark.sparkContext.setCheckpointDir(configured)
        return configured or registered
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="emberline-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the shared work folder."""
    return os.path.join(work_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet in the shared work folder and return a reader of it.

    Used where one intermediate feeds several branches of a plan or several
    passes: each consumer then scans a compact columnar table (with column
    pruning and filter push-down) instead of recomputing the joins behind it,
    and a lost executor recomputes from the written table, not from the start.
    """
    spark = df.sparkSession
    path = new_work_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
