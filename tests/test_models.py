"""Model preparation and training invariants on made-up tables with planted signal."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from emberline.ml import models as MD
from emberline.ml import prepare as PR
from emberline.sources import schemas as S


@pytest.fixture(scope="module")
def planted(spark):
    """A made-up processed-like table: fire is likely on hot days (planted signal)."""
    rnd = random.Random(1)
    rows = []
    for i in range(3000):
        city = rnd.choice(["A", "B", "C"])
        date = dt.date(2015, 1, 1) + dt.timedelta(days=rnd.randint(0, 900))
        tmax = rnd.uniform(-20, 35)
        hot = tmax > 15
        fire = rnd.random() < (0.85 if hot else 0.1)
        values = {c: rnd.uniform(0, 10) for c in S.PROCESSED_COLUMNS}
        values.update(date=date, city=city, temperature_2m_max=tmax, in_modis=fire,
                      satellite="Aqua" if fire else "Unknown", instrument="MODIS" if fire else "Unknown",
                      version="6.03", daynight="D", confidence=rnd.randint(0, 100), type=0,
                      brightness=300 + 2.0 * values["temperature_2m_mean"] - 3.0 * values["sunshine_duration"]
                      + rnd.gauss(0, 0.1))
        if rnd.random() < 0.02:
            values["sunshine_duration"] = None
        rows.append(tuple(values[c] for c in S.PROCESSED_COLUMNS))
    return spark.createDataFrame(rows, S.processed_schema()).cache()


def test_keyed_split_is_repeatable_and_keyed(spark):
    rows = [(f"c{i % 7}", dt.date(2000, 1, 1) + dt.timedelta(days=i // 7), i) for i in range(21000)]
    rows += [("c0", None, -1), ("c0", None, -2)]
    df = spark.createDataFrame(rows, "city string, date date, v int")
    a = PR.keyed_split(df, (0.8, 0.2), 42)
    b = PR.keyed_split(df.repartition(13), (0.8, 0.2), 42)
    assert a.exceptAll(b).count() == 0
    assert a.groupBy("city", "date").agg(F.count_distinct("side").alias("n")).where("n > 1").count() == 0
    share = a.where(F.col("side") == "train").count() / a.count()
    assert abs(share - 0.8) < 0.01
    other_seed = PR.keyed_split(df, (0.8, 0.2), 7)
    assert other_seed.exceptAll(a).count() > 0


def test_stratified_split_keeps_class_mix(spark):
    rows = [(f"c{i % 5}", dt.date(2001, 1, 1) + dt.timedelta(days=i // 5), i % 3 == 0) for i in range(30000)]
    df = spark.createDataFrame(rows, "city string, date date, in_modis boolean")
    s = PR.stratified_split(df, "in_modis", (0.8, 0.2), 42)
    for label in (True, False):
        part = s.where(F.col("in_modis") == label)
        share = part.where(F.col("side") == "train").count() / part.count()
        assert abs(share - 0.8) < 0.01


def test_city_index_orders_by_frequency_then_name(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "city string")
    got = [(r["city"], r["n_rows"], r["city_index"]) for r in PR.city_index(df).orderBy("city_index").collect()]
    assert got == [("c", 2, 0.0), ("a", 1, 1.0), ("b", 1, 2.0)]


def test_forest_beats_constant_and_reloads(spark, planted, scratch_dir):
    result = MD.random_forest_occurrence(planted, num_trees=10, max_depth=5)
    metrics = dict(result.metrics)
    assert metrics["n_train"] + metrics["n_test"] == planted.count()
    base = planted.agg(F.avg(F.col("in_modis").cast("double"))).first()[0]
    assert metrics["accuracy"] > max(base, 1 - base) + 0.1
    path = os.path.join(scratch_dir, "forest")
    result.model.write().overwrite().save(path)
    again = PipelineModel.load(path).transform(result.test_predictions.drop(
        "features", "rawPrediction", "probability", "prediction"))
    a = result.test_predictions.select("city", "date", "label", "prediction")
    b = again.select("city", "date", "label", "prediction")
    assert a.exceptAll(b).count() == 0


def test_tuned_logistic_picks_grid_members(spark, planted):
    grid = {"maxIter": [10, 20], "regParam": [0.01, 0.5], "elasticNetParam": [0.0]}
    result = MD.logistic_occurrence_tuned(planted, cols=["temperature_2m_max", "sunshine_duration"], grid=grid)
    m = dict(result.metrics)
    assert m["best_max_iter"] in (10, 20) and m["best_reg_param"] in (0.01, 0.5)
    assert m["auc"] > 0.75 and 0 <= m["accuracy"] <= 1


def test_ridge_recovers_planted_linear_target(spark, planted):
    m = dict(MD.ridge_brightness(planted).metrics)
    assert m["test_r2"] > 0.95
    assert m["train_rmse"] >= m["train_mae"]


def test_test_predictions_table(spark, planted, scratch_dir):
    from emberline.plans import modeling
    result = MD.random_forest_occurrence(planted, num_trees=5, max_depth=3)
    out = os.path.join(scratch_dir, "predictions")
    modeling.write_test_predictions(result, out)
    back = spark.read.parquet(out)
    assert back.columns == ["city", "date", "label", "probability", "prediction"]
    assert back.count() == dict(result.metrics)["n_test"]
    assert back.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_boosting_loads_finished_runs_but_never_those_of_other_rows(planted, scratch_dir):
    def saved():
        return {os.path.join(run, p) for run in os.listdir(scratch_dir) for p in os.listdir(os.path.join(scratch_dir, run)) if p != "saved"}

    first = MD.boosted_confidence(planted, max_iter=2, model_dir=scratch_dir).metrics
    trained = saved()
    assert len(trained) == 2 and {(run, metric) for run, metric, _ in first} == {
        (run, metric) for run in ("raw", "scaled") for metric in ("rmse", "r2")}
    assert MD.boosted_confidence(planted, max_iter=2, model_dir=scratch_dir).metrics == first and saved() == trained
    MD.boosted_confidence(planted.withColumn("confidence", F.lit(5)), max_iter=2, model_dir=scratch_dir)
    assert len(saved()) == 4


def test_other_classifiers_find_the_planted_signal(planted):
    base = planted.agg(F.avg(F.col("in_modis").cast("double"))).first()[0]
    cols = ["temperature_2m_max", "sunshine_duration"]
    results = [MD.gbt_occurrence(planted, cols=cols, max_iter=3, max_depth=3),
               MD.svm_occurrence_tuned(planted, cols=cols, grid={"regParam": [0.01], "maxIter": [20]}),
               MD.mlp_occurrence(planted, cols=cols, hidden=(4,), max_iter=60, extra=())]
    accuracies = [dict(result.metrics)["accuracy"] for result in results]
    assert min(accuracies) > max(base, 1 - base) + 0.1, accuracies


@pytest.mark.parametrize("train, estimator", [
    (lambda rows: MD.gbt_occurrence(rows, cols=["temperature_2m_max"], max_iter=2, max_depth=2), MD.GBTClassifier),
    (lambda rows: MD.logistic_occurrence_tuned(rows, cols=["temperature_2m_max"], folds=2, grid={"maxIter": [2]}), MD.LogisticRegression),
    (lambda rows: MD.random_forest_occurrence(rows, cols=["temperature_2m_max"], num_trees=2, max_depth=2), MD.RandomForestClassifier),
    (lambda rows: MD.two_stage_frp(rows, cols=["temperature_2m_max"]), MD.GBTClassifier),
    (lambda rows: MD.svm_occurrence_tuned(rows, cols=["temperature_2m_max"], folds=2, grid={"maxIter": [2]}), MD.LinearSVC),
])
def test_models_read_equal_rows_once(planted, monkeypatch, train, estimator):
    """The detections of a day share its weather; a model must not have to read that weather for each of them."""
    fit, read = estimator._fit, []

    def counting(self, rows):
        read.append((rows.count(), rows.agg(F.sum(self.getWeightCol())).first()[0]))
        return fit(self, rows)

    monkeypatch.setattr(estimator, "_fit", counting)
    once, many = planted.limit(200).localCheckpoint(), 20
    train(once.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(many)))).drop("copy"))
    assert read and all(n <= 200 and weight == many * n for n, weight in read), read


def test_scoring_judges_equal_rows_once_and_returns_them_all(spark, planted, monkeypatch, scratch_dir):
    from emberline.plans import modeling
    path = os.path.join(scratch_dir, "forest")
    MD.random_forest_occurrence(planted, num_trees=2, max_depth=3).model.save(path)
    rows = planted.limit(100).localCheckpoint()
    monkeypatch.setattr(modeling, "processed", lambda *_: rows.unionAll(rows).unionAll(rows))
    transform, judged = PipelineModel.transform, []
    monkeypatch.setattr(PipelineModel, "transform", lambda self, df: judged.append(df.count()) or transform(self, df))
    scored = modeling.score_occurrence(spark, "", path)
    assert judged == [100] and scored.count() == 300
    assert {r.n for r in scored.groupBy(*scored.columns).agg((F.count("*") % 3).alias("n")).collect()} == {0}


def test_preparation_tables_hold_hand_counted_values(spark):
    rows = spark.createDataFrame([("train", 1.0), ("train", 3.0), ("train", None), ("test", 100.0), ("test", None)],
                                 "side string, x double")
    train = rows.where("side = 'train'")
    assert [tuple(r) for r in PR.impute_table(rows, ["x"]).collect()] == [("x", 2.0, 2)]
    assert [tuple(r) for r in PR.scale_table(train, ["x"]).collect()] == [("x", 2.0, pytest.approx(2 ** 0.5))]
    assert [tuple(r) for r in PR.range_table(train, ["x"]).collect()] == [("x", 1.0, 3.0)]
