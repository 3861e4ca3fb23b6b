"""Small table helpers: default sites, projections, box filters, previews, category codes, matrices."""

from __future__ import annotations

from emberline.ml import prepare as PR
from emberline.operators import spatial
from emberline.plans import reports
from emberline.sources import tables


def test_site_table_defaults_and_rows(spark):
    sites = tables.site_table(spark)
    assert sites.count() == 10
    assert {r["half_width"] for r in sites.collect()} == {0.5}
    # A made-up site.
    own = tables.site_table(spark, [("Made-up Ridge", 51.0, -118.0)], half_width=0.25).first()
    assert (own["city"], own["latitude"], own["half_width"]) == ("Made-up Ridge", 51.0, 0.25)


def test_select_existing_and_preview(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "n int, s string")
    assert tables.select_existing(df, ["s", "missing", "n"]).columns == ["s", "n"]
    assert [r["n"] for r in tables.preview_rows(df, ["n"], 2, ["n"]).collect()] == [1, 2]


def test_bbox_filter_edges(spark):
    df = spark.createDataFrame([(50.5, -120.0), (50.5001, -120.0), (49.5, -120.5), (None, -120.0)],
                               "latitude double, longitude double")
    assert sorted(r["latitude"] for r in spatial.bbox_filter(df, 50.0, -120.0, 0.5).collect()) == [49.5, 50.5]


def test_index_category_skips_null_and_unseen(spark):
    train = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "city string")
    model = PR.index_category().fit(train)
    assert list(model.labels) == ["c", "a", "b"]
    scored = model.transform(spark.createDataFrame([("a",), ("z",), (None,)], "city string"))
    assert [(r["city"], r["city_index"]) for r in scored.collect()] == [("a", 1.0)]


def test_fire_days_matrix(spark):
    rows = [(2020, "A", 3), (2020, "B", 1), (2021, "A", 2)]
    df = spark.createDataFrame(rows, "year int, city string, unique_wildfire_days bigint")
    got = {r["year"]: (r["A"], r["B"], r["C"]) for r in reports.fire_days_matrix(df, ["A", "B", "C"]).collect()}
    assert got == {2020: (3, 1, None), 2021: (2, None, None)}
