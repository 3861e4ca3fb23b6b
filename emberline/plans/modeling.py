"""Model jobs over a folder of raw tables: preparation tables, training, scoring, rankings.

Training jobs report one row per metric.  The random-forest occurrence model is
saved as a pipeline so that :func:`score_occurrence` can apply it to new fact
rows without refitting.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.ml import features as FS
from emberline.ml import metrics as M
from emberline.ml import models as MD
from emberline.ml import prepare as PR
from emberline.ml import selection as SEL
from emberline.operators import stats
from emberline.plans.jobs import processed
from emberline.sources import tables


def _one_row(spark: SparkSession, values: dict, schema: str) -> DataFrame:
    return spark.createDataFrame([tuple(values.values())], schema)


# Preparation tables.

def index_city(spark, root):
    return PR.city_index(processed(spark, root))


def keyed_split(spark, root, weights=(0.8, 0.2), seed: int = 42):
    return PR.keyed_split(processed(spark, root), weights, seed).select("city", "date", "side")


def stratified_split(spark, root, weights=(0.8, 0.2), seed: int = 42):
    return PR.stratified_split(processed(spark, root), "in_modis", weights, seed).select(
        "city", "date", "in_modis", "side")


def impute_means(spark, root, cols=FS.REG13, seed: int = 42):
    return PR.impute_table(PR.keyed_split(processed(spark, root), (0.8, 0.2), seed), list(cols))


def standard_scale_features(spark, root, cols=FS.WEATHER28, seed: int = 42):
    sided = PR.keyed_split(PR.zero_filled(processed(spark, root), list(cols)), (0.8, 0.2), seed)
    return PR.scale_table(sided.where(F.col("side") == "train"), list(cols))


def minmax_scale_features(spark, root, cols=FS.BOOST20, seed: int = 42):
    sided = PR.keyed_split(PR.complete_rows(processed(spark, root), list(cols)), (0.8, 0.2), seed)
    return PR.range_table(sided.where(F.col("side") == "train"), list(cols))


# Metrics of stand-in scored tables.

def stand_in_classifier_scores(processed_df: DataFrame) -> DataFrame:
    """label from in_modis, a fixed score from the maximum temperature, and its 0/1 prediction."""
    score = F.coalesce(F.least(F.lit(1.0), F.greatest(F.lit(0.0), (F.col("temperature_2m_max") + 50) / 100)),
                       F.lit(0.0))
    return processed_df.select(PR.label_column("in_modis").alias("label"), score.alias("score")).withColumn(
        "prediction", F.when(F.col("score") >= 0.5, 1.0).otherwise(0.0))


def classifier_metrics(spark, root):
    scored = MD.checkpointed(stand_in_classifier_scores(processed(spark, root)))
    acc, f1 = M.accuracy_and_f1(scored)
    auc = M.roc_auc(scored, "score", "label")
    return _one_row(spark, {"accuracy": acc, "weighted_f1": f1, "auc": auc},
                    "accuracy DOUBLE, weighted_f1 DOUBLE, auc DOUBLE")


def regression_metrics(spark, root):
    fire = processed(spark, root).where(F.col("in_modis"))
    scored = fire.select(F.col("brightness").alias("label"),
                         F.coalesce(300 + 2 * F.col("temperature_2m_max"), F.lit(300.0)).alias("prediction"))
    return M.regression_metrics(scored.where(F.col("label").isNotNull()))


# Training jobs.

def model_path(spark: SparkSession, root: str, name: str) -> str:
    """Where a named model trained on the tables at ``root`` is saved (in the shared work folder)."""
    where = root if "://" in root else os.path.abspath(root)
    digest = hashlib.sha1(where.encode()).hexdigest()[:12]
    return os.path.join(tables.work_dir(spark), "models", f"{name}-{digest}")


def train_occurrence_forest(spark, root, path: str | None = None) -> MD.TrainResult:
    """Train, save (overwriting) and return the random-forest occurrence model."""
    result = MD.random_forest_occurrence(processed(spark, root))
    result.model.write().overwrite().save(path or model_path(spark, root, "occurrence_forest"))
    return result


def random_forest_occurrence(spark, root):
    """Train and save the occurrence forest, write its held-out predictions, report accuracy."""
    result = train_occurrence_forest(spark, root)
    write_test_predictions(result, model_path(spark, root, "occurrence_forest_test_predictions"))
    return result.metrics_frame(spark)


def write_test_predictions(result: MD.TrainResult, out: str) -> None:
    """Held-out predictions of a classifier with their fire probability, as a Parquet table."""
    result.test_predictions.select(
        "city", "date", "label", M.probability_of_one().alias("probability"), "prediction"
    ).write.mode("overwrite").parquet(out)


def gbt_occurrence(spark, root):
    result = MD.gbt_occurrence(processed(spark, root))
    result.model.write().overwrite().save(model_path(spark, root, "occurrence_gbt"))
    return result.metrics_frame(spark)


def logistic_occurrence_tuned(spark, root):
    result = MD.logistic_occurrence_tuned(processed(spark, root))
    profile = result.extras["profile"]
    positive, negative, _ = profile["class_balance"]
    spark.createDataFrame(
        [("null_count", *row) for row in profile["null_counts"]]
        + [("class_size", "in_modis", positive), ("class_size", "not in_modis", negative)],
        "measure string, name string, value long",
    ).coalesce(1).write.mode("overwrite").parquet(model_path(spark, root, "occurrence_logistic_input_profile"))
    return result.metrics_frame(spark)


def svm_occurrence_tuned(spark, root):
    return MD.svm_occurrence_tuned(processed(spark, root)).metrics_frame(spark)


def mlp_occurrence(spark, root):
    return MD.mlp_occurrence(processed(spark, root)).metrics_frame(spark)


def multi_target_regression(spark, root):
    return MD.multi_target_regression(processed(spark, root)).metrics_frame(
        spark, "target STRING, metric STRING, value DOUBLE")


def ridge_brightness(spark, root):
    return MD.ridge_brightness(processed(spark, root)).metrics_frame(spark)


def log_forest_brightness(spark, root):
    return MD.log_forest_brightness(processed(spark, root)).metrics_frame(spark)


def boosted_confidence(spark, root):
    result = MD.boosted_confidence(processed(spark, root), model_dir=model_path(spark, root, "boosted_confidence"))
    return result.metrics_frame(spark, "run STRING, metric STRING, value DOUBLE")


def two_stage_frp(spark, root):
    return MD.two_stage_frp(processed(spark, root)).metrics_frame(spark)


def occurrence_model_comparison(spark, root, seed: int = 42):
    """The five occurrence classifiers on one shared keyed 80/20 split of zero-filled WEATHER28.

    The tuned linear models and the perceptron read equal rows once, weighted by their number.  The trees draw
    single rows.
    """
    cols = list(FS.WEATHER28)
    data = MD.occurrence_input(processed(spark, root), cols, extra=["in_modis"])
    sided = MD.checkpointed(PR.keyed_split(data, (0.8, 0.2), seed))
    counted = MD.checkpointed(PR.counted_rows(sided))
    every, (train, test) = ([df.where(F.col("side") == side) for side in ("train", "test")] for df in (sided, counted))
    from concurrent.futures import ThreadPoolExecutor

    def random_forest():
        return _fit_eval(MD.RandomForestClassifier(
            labelCol="label", featuresCol="features", numTrees=50, maxDepth=15,
            featureSubsetStrategy="sqrt", seed=seed), cols, *every)

    def gbt():
        return _fit_eval(MD.GBTClassifier(
            labelCol="label", featuresCol="features", maxIter=25, maxDepth=10, stepSize=0.1,
            subsamplingRate=0.8, seed=seed), cols, *every)

    def tuned(est, grid):
        def run():
            _, _, pred, _, _ = MD._tuned_classifier(None, est, grid, cols, seed, 3, 4, split=(train, test))
            return M.accuracy_and_f1(pred)
        return run

    def mlp():
        m = dict(MD.mlp_occurrence(None, cols, seed=seed, split=(train, test), extra=()).metrics)
        return m["accuracy"], m["weighted_f1"]

    trainers = {
        "random_forest": random_forest,
        "gbt": gbt,
        "logistic": tuned(MD.LogisticRegression(labelCol="label", featuresCol="features", weightCol="n_rows"), MD.LOGISTIC_GRID),
        "linear_svm": tuned(MD.LinearSVC(labelCol="label", featuresCol="features", weightCol="n_rows"), MD.SVM_GRID),
        "mlp": mlp,
    }
    # The five fits are independent Spark jobs; running them side by side keeps the cluster busy.
    with ThreadPoolExecutor(max_workers=len(trainers)) as pool:
        futures = {name: pool.submit(fn) for name, fn in trainers.items()}
        results = {name: f.result() for name, f in futures.items()}
    order = ["random_forest", "gbt", "logistic", "linear_svm", "mlp"]
    best = max(order, key=lambda n: (results[n][0] if results[n][0] is not None else -1.0, -order.index(n)))
    rows = [(n, results[n][0], results[n][1], n == best) for n in order]
    return spark.createDataFrame(rows, "model STRING, accuracy DOUBLE, weighted_f1 DOUBLE, is_best BOOLEAN")


def _fit_eval(estimator, cols, train, test):
    model = MD.Pipeline(stages=[PR.assembler(cols), estimator]).fit(train)
    return M.accuracy_and_f1(model.transform(test))


def score_occurrence(spark, root, path: str):
    """Apply the occurrence forest saved at ``path`` to every fact row; without a model there it fails."""
    model = PipelineModel.load(path)
    rows = PR.zero_filled(processed(spark, root).select("city", "date", "in_modis", *FS.WEATHER28),
                          list(FS.WEATHER28))
    return PR.every_row(model.transform(PR.counted_rows(rows))).select(
        "city", "date", "in_modis", M.probability_of_one().alias("probability"), "prediction")


def write_scored(spark, root, path: str, out: str) -> None:
    score_occurrence(spark, root, path).write.mode("overwrite").parquet(out)


# Rankings.

def brightness_correlations(spark, root):
    return SEL.brightness_correlations(processed(spark, root))


def top_correlated_features(spark, root, k: int = 10):
    return SEL.top_correlated_features(processed(spark, root), k)


def pca_importance(spark, root):
    return SEL.pca_importance(processed(spark, root))


def forest_importance(spark, root):
    return SEL.forest_importance(processed(spark, root))


def common_top_features(spark, root, k: int = 10):
    return SEL.common_top_features(processed(spark, root), k)


def leaking_features(spark, root):
    """How far each number in the fact table gives the fire label away by itself."""
    rows = processed(spark, root)
    return M.auc_by_feature(rows, [c for c, kind in rows.dtypes if kind in ("double", "int")], "in_modis")
