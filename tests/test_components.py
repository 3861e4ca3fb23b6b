from __future__ import annotations

from emberline.operators import components


def test_components_of_a_path_a_star_and_a_loop(spark):
    path = [(k, k + 1) for k in range(10, 40)]
    star = [(100, k) for k in range(101, 140)] + [(99, 139)]
    links = spark.createDataFrame(path[::-1] + star + [(7, 7), (8, 5), (5, 8)], "a long, b long")
    want = {k: 10 for k in range(10, 41)} | {k: 99 for k in range(99, 140)} | {5: 5, 8: 5}
    assert {r.node: r.component for r in components.connected_components(links).collect()} == want


def test_a_long_rising_chain_takes_few_passes(spark, monkeypatch):
    written = []
    keep = components.materialize
    monkeypatch.setattr(components, "materialize", lambda df, label: written.append(label) or keep(df, label))
    links = spark.range(1000).selectExpr("id as a", "id + 1 as b")
    found = components.connected_components(links)
    assert {r.component for r in found.collect()} == {0} and found.count() == 1001
    assert written.count("components") <= 20
