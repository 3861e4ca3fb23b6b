"""Exports and written tables read back: ordered CSV parts, typed CSV scans, year partitions."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from emberline.plans import jobs
from emberline.sources import schemas as S


def test_processed_table_is_partitioned_by_year(spark, small_tables, scratch_dir):
    out = os.path.join(scratch_dir, "processed")
    jobs.write_processed(spark, small_tables, out)
    years = {os.path.basename(p) for p in glob.glob(os.path.join(out, "year=*"))}
    assert "year=2021" in years
    back = spark.read.parquet(out)
    assert set(S.PROCESSED_COLUMNS) <= set(back.columns)
    direct = jobs.processed(spark, small_tables)
    assert back.count() == direct.count()
    one_year = back.where(F.col("year") == 2021)
    assert one_year.count() == direct.where(F.year("date") == 2021).count()


def test_validated_and_quarantine_tables(spark, small_tables, scratch_dir):
    out, q = os.path.join(scratch_dir, "valid"), os.path.join(scratch_dir, "quarantine")
    jobs.write_validated_detections(spark, small_tables, out, q)
    landed = spark.read.parquet(os.path.join(small_tables, "detections.parquet")).count()
    report = dict(jobs.detection_quality_report(spark, small_tables).collect())
    assert spark.read.parquet(out).count() == report["kept"]
    assert spark.read.parquet(q).count() == landed - report["kept"] - report.get("repeated", 0)


def test_daily_run_matches_individual_jobs(spark, small_tables, scratch_dir):
    from emberline.plans import daily
    out = os.path.join(scratch_dir, "daily")
    written = daily.run_daily(spark, small_tables, out)
    assert "processed" in written and "episode_hull_area" in written
    for name in ("intensity_by_city_year", "fire_days_by_city_year", "yearly_peak_rows", "null_counts"):
        back = spark.read.parquet(os.path.join(out, name))
        direct = getattr(jobs, name)(spark, small_tables)
        cols = [F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in direct.dtypes]
        a, b = back.select(*cols), direct.select(*cols)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
