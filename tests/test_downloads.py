"""CSV downloads with fields damaged on purpose."""

from __future__ import annotations

import os

from emberline.sources import downloads
from emberline.sources import schemas as S


def test_damaged_fields_are_listed_and_their_rows_kept(spark, scratch_dir):
    head = ",".join(S.DETECTION_COLUMNS)
    good = dict(zip(S.DETECTION_COLUMNS, "50.1,-120.5,301.2,1.0,1.1,2020-07-01,0005,Terra,MODIS,80,6.03,290.1,7.5,D,0".split(",")))

    def line(**changes):
        return ",".join({**good, **changes}.values())

    files = {"a.csv": [line(), line(latitude='"50,4"', confidence="nominal"), line(frp="", satellite=" Aqua ")],
             "b.csv": [line(confidence="7.5", frp="7d"), line(type="0"), line(longitude="west", acq_time="")]}
    folder = os.path.join(scratch_dir, "in")
    os.mkdir(folder)
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write("\n".join([head, *lines]) + "\n")
    out, damaged = os.path.join(scratch_dir, "rows"), os.path.join(scratch_dir, "damaged")
    downloads.load_downloads(spark, folder, out, damaged)
    assert sorted(tuple(r) for r in spark.read.parquet(damaged).na.fill(0.0).na.fill("").collect()) == [
        ("a.csv", "confidence", "nominal", -120.5, "2020-07-01", "0005"), ("a.csv", "latitude", "50,4", -120.5, "2020-07-01", "0005"),
        ("b.csv", "confidence", "7.5", -120.5, "2020-07-01", "0005"), ("b.csv", "frp", "7d", -120.5, "2020-07-01", "0005"),
        ("b.csv", "longitude", "west", 0.0, "2020-07-01", "")]
    rows = spark.read.parquet(out)
    assert rows.columns == S.DETECTION_COLUMNS and rows.count() == 6
    assert sorted((r.latitude or 0, r.longitude or 0, r.confidence or 0, r.frp or 0, r.satellite) for r in rows.collect()) == [
        (0, -120.5, 0, 7.5, "Terra"), (50.1, -120.5, 0, 0, "Terra"), (50.1, -120.5, 80, 0, " Aqua "), (50.1, -120.5, 80, 7.5, "Terra"),
        (50.1, -120.5, 80, 7.5, "Terra"), (50.1, 0, 80, 7.5, "Terra")]
