"""Occurrence classifiers and intensity regressors as ``pyspark.ml`` pipelines.

Every trainer takes the processed fact table, selects only the columns it
needs, splits it with a keyed split, and trains on a checkpointed copy of the
training input: the iterative fits then re-read a compact table instead of
recomputing the fact-table plan, and a lost executor only recomputes from
the checkpoint.  Each trainer returns a :class:`TrainResult` with the fitted
pipeline, the scored test rows and one row per reported metric.
"""

from __future__ import annotations

import hashlib
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier, LinearSVC, LogisticRegression, RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, MinMaxScaler, StandardScaler, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.ml import boosting, perceptron
from emberline.ml import features as FS
from emberline.ml import metrics as M
from emberline.ml import prepare as PR
from emberline.sources import tables


@dataclass
class TrainResult:
    model: PipelineModel
    test_predictions: DataFrame
    metrics: list[tuple] = field(default_factory=list)
    extras: dict = field(default_factory=dict)

    def metrics_frame(self, spark, schema: str = "metric STRING, value DOUBLE") -> DataFrame:
        return spark.createDataFrame(self.metrics, schema)


def checkpointed(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of ``df`` in the shared checkpoint folder."""
    tables.work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def occurrence_input(processed: DataFrame, cols: list[str], extra: list[str] | None = None) -> DataFrame:
    """label (0/1 from in_modis), the key columns and the features, NULLs as 0."""
    base = processed.select(
        "city", "date", PR.label_column("in_modis").alias("label"), *cols, *(extra or []))
    return PR.zero_filled(base, cols)


def _split(df: DataFrame, weights, seed: int) -> tuple[DataFrame, DataFrame]:
    sided = checkpointed(PR.keyed_split(df, weights, seed))
    return sided.where(F.col("side") == "train"), sided.where(F.col("side") == "test")


def _row_count(counted: DataFrame) -> float:
    return float(counted.agg(F.sum("n_rows")).first()[0] or 0)


def _class_metrics(test_pred: DataFrame) -> tuple[float, float]:
    return M.accuracy_and_f1(test_pred, "label", "prediction")


def random_forest_occurrence(processed: DataFrame, cols=FS.WEATHER28, weights=(0.75, 0.25), seed: int = 42,
                             num_trees: int = 50, max_depth: int = 15) -> TrainResult:
    """Random-forest classifier of in_modis on zero-filled weather features.

    Each tree draws equal rows together.
    """
    data = PR.counted_rows(occurrence_input(processed, list(cols)))
    train, test = _split(data, weights, seed)
    pipe = Pipeline(stages=[
        PR.assembler(list(cols)),
        RandomForestClassifier(labelCol="label", featuresCol="features", weightCol="n_rows", numTrees=num_trees,
                               maxDepth=max_depth, featureSubsetStrategy="sqrt", seed=seed),
    ])
    model = pipe.fit(train)
    pred = PR.every_row(model.transform(test))
    acc, _ = _class_metrics(pred)
    return TrainResult(model, pred, [("accuracy", acc), ("n_train", _row_count(train)), ("n_test", _row_count(test))])


def gbt_occurrence(processed: DataFrame, cols=FS.WEATHER28, weights=(0.75, 0.25), seed: int = 42,
                   max_iter: int = 25, max_depth: int = 10, step: float = 0.1,
                   subsample: float = 0.8) -> TrainResult:
    """Gradient-boosted tree classifier of in_modis on zero-filled weather features.

    Each round draws equal rows together.
    """
    data = PR.counted_rows(occurrence_input(processed, list(cols)))
    train, test = _split(data, weights, seed)
    pipe = Pipeline(stages=[
        PR.assembler(list(cols)),
        GBTClassifier(labelCol="label", featuresCol="features", weightCol="n_rows", maxIter=max_iter,
                      maxDepth=max_depth, stepSize=step, subsamplingRate=subsample, seed=seed),
    ])
    model = pipe.fit(train)
    pred = PR.every_row(model.transform(test))
    acc, _ = _class_metrics(pred)
    return TrainResult(model, pred, [("accuracy", acc), ("n_train", _row_count(train)), ("n_test", _row_count(test))])


LOGISTIC_GRID = {"maxIter": [10, 20, 50], "regParam": [0.01, 0.1, 0.5], "elasticNetParam": [0.0, 0.5, 1.0]}
SVM_GRID = {"regParam": [0.01, 0.1, 0.5], "maxIter": [10, 20, 50]}


def _tuned(estimator, grid_values: dict, train: DataFrame, folds: int, parallelism: int):
    """``estimator`` refitted with the grid point of the best mean AUC over the folds.

    Grid points are fitted side by side from plain threads.  Each has local properties of its
    own, so no fit can clear another's execution id.
    """
    builder = ParamGridBuilder()
    for name, values in grid_values.items():
        builder = builder.addGrid(estimator.getParam(name), values)
    grid = builder.build()
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    if estimator.isSet("weightCol"):
        evaluator = evaluator.setWeightCol(estimator.getWeightCol())
    totals = [0.0] * len(grid)
    for k in range(folds):
        rest, held = train.where(F.col("fold") != k).cache(), train.where(F.col("fold") == k).cache()
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            scores = pool.map(lambda point: evaluator.evaluate(estimator.fit(rest, point).transform(held)), grid)
            totals = [total + score for total, score in zip(totals, scores)]
        rest.unpersist()
        held.unpersist()
    return estimator.fit(train, grid[max(range(len(grid)), key=totals.__getitem__)])


def input_profile(processed: DataFrame, cols) -> dict:
    """NULL counts of the features and class balance of the label, as small collected tables."""
    from emberline.operators import stats
    data = processed.select("in_modis", *cols)
    return {
        "null_counts": [tuple(r) for r in stats.null_counts(data).collect()],
        "class_balance": tuple(stats.class_balance(data, "in_modis").first()),
    }


def linear_input(processed: DataFrame, cols=FS.LINEAR15) -> DataFrame:
    """label, keys and the linear features; rows with any NULL feature are dropped."""
    base = processed.select("city", "date", PR.label_column("in_modis").alias("label"), *cols)
    return PR.complete_rows(base, list(cols))


def _tuned_classifier(processed: DataFrame, estimator, grid: dict, cols, seed: int, folds: int,
                      parallelism: int, data: DataFrame | None = None,
                      split: tuple[DataFrame, DataFrame] | None = None):
    if split is None:
        data = data if data is not None else linear_input(processed, cols)
        train, test = _split(data.withColumn("fold", PR.fold_column(folds=folds)), (0.8, 0.2), seed)
    else:
        train, test = split
        train = train.withColumn("fold", PR.fold_column(folds=folds))
    assembled_train = PR.assembler(list(cols)).transform(train)
    best = _tuned(estimator, grid, assembled_train, folds, parallelism)
    model = PipelineModel(stages=[PR.assembler(list(cols)), best])
    pred = model.transform(test)
    if "n_rows" in test.columns:
        pred = PR.every_row(pred)
    return model, best, pred, train, test


def logistic_occurrence_tuned(processed: DataFrame, cols=FS.LINEAR15, seed: int = 123, folds: int = 3,
                              grid: dict | None = None, parallelism: int = 4) -> TrainResult:
    """Logistic regression tuned by keyed three-fold cross-validation on AUC, then refit.

    Before training, the NULL counts of the features and the class balance of
    the input are computed and returned in ``extras["profile"]``.
    """
    profile = input_profile(processed, cols)
    data = PR.counted_rows(linear_input(processed, cols))
    est = LogisticRegression(labelCol="label", featuresCol="features", weightCol="n_rows")
    model, best, pred, train, _ = _tuned_classifier(processed, est, grid or LOGISTIC_GRID, cols, seed,
                                                     folds, parallelism, data=data)
    acc, _ = _class_metrics(pred)
    auc = M.roc_auc(pred.withColumn("score", M.raw_margin()), "score", "label")
    return TrainResult(model, pred, [
        ("auc", auc), ("accuracy", acc),
        ("best_max_iter", float(best.getOrDefault("maxIter"))),
        ("best_reg_param", float(best.getOrDefault("regParam"))),
        ("best_elastic_net", float(best.getOrDefault("elasticNetParam"))),
    ], extras={"train": train, "profile": profile})


def svm_occurrence_tuned(processed: DataFrame, cols=FS.LINEAR15, seed: int = 123, folds: int = 3,
                         grid: dict | None = None, parallelism: int = 4) -> TrainResult:
    """Linear SVM tuned by keyed three-fold cross-validation on AUC, then refit."""
    data = PR.counted_rows(linear_input(processed, cols))
    est = LinearSVC(labelCol="label", featuresCol="features", weightCol="n_rows")
    model, best, pred, train, _ = _tuned_classifier(processed, est, grid or SVM_GRID, cols, seed,
                                                     folds, parallelism, data=data)
    acc, _ = _class_metrics(pred)
    auc = M.roc_auc(pred.withColumn("score", M.raw_margin()), "score", "label")
    return TrainResult(model, pred, [
        ("auc", auc), ("accuracy", acc),
        ("best_reg_param", float(best.getOrDefault("regParam"))),
        ("best_max_iter", float(best.getOrDefault("maxIter"))),
    ], extras={"train": train})


def _imputed_scaled_stages(cols: list[str], center: bool):
    filled = [f"{c}__filled" for c in cols]
    return [
        Imputer(strategy="mean", inputCols=list(cols), outputCols=filled),
        VectorAssembler(inputCols=filled, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=center, withStd=True),
    ]


def mlp_input(processed: DataFrame, cols=FS.WEATHER28) -> DataFrame:
    base = processed.select("city", "date", "in_modis", PR.label_column("in_modis").alias("label"),
                            *[F.col(c).cast("double") for c in cols],
                            PR.date_timestamp("date").alias("date_timestamp"))
    return base


def mlp_occurrence(processed: DataFrame, cols=FS.WEATHER28, seed: int = 42, hidden=(128, 64, 32),
                   max_iter: int = 100, block_size: int = 128,
                   split: tuple[DataFrame, DataFrame] | None = None, extra=("date_timestamp",)) -> TrainResult:
    """Multilayer perceptron of in_modis; train-mean fill, uncentred scaling, stratified split.

    ``extra`` are features beside ``cols``.  A ``split`` holds equal rows once, with their number.
    """
    feats = [*cols, *extra]
    if split is None:
        data = PR.stratified_split(PR.counted_rows(mlp_input(processed, cols)), "in_modis", (0.8, 0.2), seed)
        data = checkpointed(data)
        train, test = data.where(F.col("side") == "train"), data.where(F.col("side") == "test")
    else:
        train, test = split
    # Means and deviations are those of all rows.
    prepare = Pipeline(stages=_imputed_scaled_stages(feats, center=False)).fit(PR.every_row(train))
    fitted = perceptron.fit(prepare.transform(train), [len(feats), *hidden, 2], max_iter, seed, block_size)
    model = PipelineModel([*prepare.stages, fitted])
    pred = PR.every_row(model.transform(test))
    acc, f1 = _class_metrics(pred)
    reg = M.regression_values(pred, "label", "prediction")
    return TrainResult(model, pred, [("accuracy", acc), ("weighted_f1", f1),
                                     ("rmse", reg["rmse"]), ("r2", reg["r2"])])


def multi_target_regression(processed: DataFrame, cols=FS.WEATHER28, targets=("frp", "confidence", "brightness"),
                            seed: int = 42) -> TrainResult:
    """One elastic net per target on shared, train-fitted, uncentred scaled features."""
    feats = list(cols) + ["date_timestamp"]
    base = processed.select("city", "date", *[F.col(c).cast("double") for c in cols],
                            PR.date_timestamp("date").alias("date_timestamp"),
                            *[F.col(t).cast("double").alias(t) for t in targets])
    train, test = _split(base, (0.8, 0.2), seed)
    prep = Pipeline(stages=_imputed_scaled_stages(feats, center=False)).fit(train)
    tr, te = prep.transform(train), prep.transform(test)
    rows, models = [], {}
    for t in targets:
        lr = LinearRegression(featuresCol="features", labelCol=t, maxIter=100, regParam=0.1,
                              elasticNetParam=0.8)
        fitted = lr.fit(tr.where(F.col(t).isNotNull()))
        pred = fitted.transform(te.where(F.col(t).isNotNull()))
        reg = M.regression_values(pred, t, "prediction")
        rows += [(t, "rmse", reg["rmse"]), (t, "r2", reg["r2"])]
        models[t] = fitted
    return TrainResult(prep, te, rows, extras={"models": models})


def ridge_brightness(processed: DataFrame, cols=FS.REG13, target: str = "brightness", seed: int = 42) -> TrainResult:
    """Ridge regression of brightness; train-mean fill, centred scaling."""
    base = processed.select("city", "date", *[F.col(c).cast("double") for c in cols],
                            F.col(target).cast("double").alias("label")).where(F.col("label").isNotNull())
    train, test = _split(base, (0.8, 0.2), seed)
    pipe = Pipeline(stages=_imputed_scaled_stages(list(cols), center=True) + [
        LinearRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.1,
                         elasticNetParam=0.0)])
    model = pipe.fit(train)
    tr = M.regression_values(model.transform(train))
    pred = model.transform(test)
    te = M.regression_values(pred)
    return TrainResult(model, pred, [("train_rmse", tr["rmse"]), ("train_mae", tr["mae"]),
                                     ("test_rmse", te["rmse"]), ("test_r2", te["r2"])])


def log_forest_brightness(processed: DataFrame, cols=FS.REG13, target: str = "brightness",
                          seed: int = 42) -> TrainResult:
    """Random forest of ln(1 + brightness) on complete rows; metrics on both scales."""
    complete = PR.complete_rows(processed, processed.columns)
    base = complete.select("city", "date", *cols, F.col(target).cast("double").alias("y"),
                           F.log1p(F.col(target).cast("double")).alias("label"))
    train, test = _split(base, (0.8, 0.2), seed)
    pipe = Pipeline(stages=[PR.assembler(list(cols)),
                            RandomForestRegressor(featuresCol="features", labelCol="label",
                                                  numTrees=20, maxDepth=5, seed=seed)])
    model = pipe.fit(train)
    pred = model.transform(test).withColumn("y_hat", F.expm1("prediction"))
    log_m = M.regression_values(pred, "label", "prediction")
    raw_m = M.regression_values(pred, "y", "y_hat")
    return TrainResult(model, pred, [("rmse_log", log_m["rmse"]), ("r2_log", log_m["r2"]),
                                     ("rmse", raw_m["rmse"]), ("r2", raw_m["r2"])])


def boosted_confidence(processed: DataFrame, cols=FS.BOOST19, required=FS.BOOST20, target: str = "confidence",
                       seed: int = 42, max_iter: int = 500, save_every: int = 25,
                       model_dir: str | None = None) -> TrainResult:
    """Boosted regression of confidence, on raw and on min-max scaled features.

    Every ``save_every`` rounds the trees so far are saved.  With ``model_dir``, they lie there under a
    name made of the settings and a fingerprint of the training rows: a job that stopped at any
    round goes on from its last save, and a finished one is loaded.  Other rows or settings train anew.
    The two runs are independent and train concurrently.
    """
    base = PR.complete_rows(processed.select("city", "date", *required, target), list(required) + [target])
    base = base.select("city", "date", *[F.col(c).cast("double") for c in cols],
                       F.col(target).cast("double").alias("label"))
    train, test = _split(base, (0.8, 0.2), seed)
    spark = processed.sparkSession
    runs = {"raw": [PR.assembler(list(cols))],
            "scaled": [PR.assembler(list(cols), "raw_features"), MinMaxScaler(inputCol="raw_features", outputCol="features")]}
    rows_hash = F.xxhash64(*train.columns)
    content = train.agg(F.count("*"), F.bit_xor(rows_hash), F.sum(rows_hash % 1_000_003)).first()
    name = hashlib.sha256(repr((list(cols), list(required), target, seed, *content)).encode()).hexdigest()[:16]

    # In a fixed order, so that each tree draws the same rows after a stop.
    equal = tables.materialize(train.groupBy(*cols).agg(
        F.avg("label").alias("label"), F.count("*").cast("double").alias("n_rows")).sortWithinPartitions(*cols), "equal-rows")
    judged = checkpointed(PR.counted_rows(test.select(*cols, "label")))

    def fit(run: str) -> PipelineModel:
        prepare = Pipeline(stages=runs[run]).fit(equal)
        rows = tables.materialize(prepare.transform(equal).select("features", "label", "n_rows"), "boosting-rows")
        state = os.path.join(model_dir, f"{name}-{run}") if model_dir else tables.new_work_path(spark, "boosting")
        return PipelineModel([*prepare.stages, boosting.boost(rows, state, max_iter, seed=seed, save_every=save_every)])

    with ThreadPoolExecutor(max_workers=len(runs)) as pool:
        models = dict(zip(runs, pool.map(fit, list(runs))))
    rows = []
    for run, model in models.items():
        reg = M.regression_values(PR.every_row(model.transform(judged)), "label", "prediction")
        rows += [(run, "rmse", reg["rmse"]), (run, "r2", reg["r2"])]
    return TrainResult(models["raw"], test, rows, extras={"models": models})


def two_stage_frp(processed: DataFrame, cols=FS.HURDLE10, seed: int = 42) -> TrainResult:
    """Hurdle model: boosted occurrence classifier, then boosted frp regressor on fire rows.

    The prediction is the regressor's value where the classifier predicts fire, else 0.
    """
    base = PR.complete_rows(processed, list(cols)).select(
        "city", "date", *[F.col(c).cast("double") for c in cols],
        PR.label_column("in_modis").alias("label"), F.col("frp").cast("double").alias("frp"))
    train, test = _split(base, (0.8, 0.2), seed)
    clf = Pipeline(stages=[PR.assembler(list(cols)),
                           GBTClassifier(featuresCol="features", labelCol="label", weightCol="n_rows", seed=seed)]).fit(
        checkpointed(PR.counted_rows(train.select(*cols, "label"))))
    reg = Pipeline(stages=[PR.assembler(list(cols)),
                           GBTRegressor(featuresCol="features", labelCol="frp", seed=seed)]).fit(
        train.where(F.col("label") == 1.0))
    stage_one = clf.transform(test).select("city", "date", "label", "frp", *cols,
                                           F.col("prediction").alias("occurs"))
    both = reg.transform(stage_one).withColumn(
        "frp_hat", F.when(F.col("occurs") == 1.0, F.col("prediction")).otherwise(F.lit(0.0)))
    acc = both.agg(F.avg((F.col("occurs") == F.col("label")).cast("double"))).first()[0]
    fire = M.regression_values(both.where(F.col("label") == 1.0), "frp", "frp_hat")
    every = M.regression_values(both, "frp", "frp_hat")
    return TrainResult(clf, both, [("accuracy", acc), ("rmse_fire", fire["rmse"]), ("rmse_all", every["rmse"])],
                       extras={"regressor": reg})
