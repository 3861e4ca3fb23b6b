"""Shapes of the physical plans: what runs where, what is scanned, which joins are used."""

from __future__ import annotations

import re

from emberline.plans import jobs


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans_of(plan: str, table: str) -> int:
    return len(re.findall(rf"/{table}\.parquet", plan))


def test_tagging_scans_detections_once_without_nested_loops(spark, small_tables):
    plan = physical(jobs.tag_detections(spark, small_tables))
    assert scans_of(plan, "detections") == 1
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BroadcastHashJoin" in plan


def test_fact_table_has_no_full_outer_join_and_no_python(spark, small_tables):
    plan = physical(jobs.processed(spark, small_tables))
    assert "FullOuter" not in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_reports_read_only_needed_columns(spark, small_tables):
    plan = physical(jobs.fire_days_by_city_year(spark, small_tables))
    detection_scan = [line for line in plan.splitlines() if "/detections.parquet" in line][0]
    read = re.search(r"ReadSchema: struct<([^>]*)>", detection_scan).group(1)
    assert set(f.split(":")[0] for f in read.split(",")) == {"latitude", "longitude", "acq_date", "instrument"}


def test_only_the_hull_runs_python(spark, small_tables):
    plan = physical(jobs.episode_hull_area(spark, small_tables))
    # Once for the points that a task holds, once for the hulls of all tasks; never once for each episode.
    assert plan.count("MapInArrow") == 2 and "Pandas" not in plan and "FlatMapGroups" not in plan
    for name in ("intensity_by_city_year", "fire_episodes", "drought_index", "pairwise_distributions"):
        other = physical(getattr(jobs, name)(spark, small_tables))
        assert "Pandas" not in other and "InArrow" not in other and "EvalPython" not in other, name


def test_reports_without_rolling_precipitation_order_no_rows(spark, small_tables):
    plan = physical(jobs.intensity_by_city_year(spark, small_tables))
    assert "Window" not in plan and "rangepartitioning" not in plan
