"""Distributed training, scoring and evaluation with MLlib.

Nothing is collected to the driver: pipelines are fitted with MLlib's
distributed estimators, metrics are aggregates over prediction tables, and
models are saved to and loaded from a path.
"""

from __future__ import annotations

import json
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.relational import global_rank_desc
from tablewright.session import materialize


def feature_pipeline(numeric: Sequence[str], extra: Sequence[str] = (),
                     scale: bool = False) -> list:
    """Median imputation of numeric features (fitted on the training rows),
    then one feature vector."""
    imputed = [f"{c}__imp" for c in numeric]
    stages = [Imputer(inputCols=list(numeric), outputCols=imputed, strategy="median")]
    stages.append(VectorAssembler(inputCols=imputed + list(extra), outputCol="features_raw"
                                  if scale else "features", handleInvalid="keep"))
    if scale:
        stages.append(StandardScaler(inputCol="features_raw", outputCol="features",
                                     withMean=True, withStd=True))
    return stages


def _numeric_inputs(df: DataFrame, numeric: Sequence[str]) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("double") for c in numeric})


def on_all_cores(data: DataFrame) -> DataFrame:
    """Deals the rows out to as many partitions as there are cores, so that a
    small table does not train in one task."""
    return data.repartition(data.sparkSession.sparkContext.defaultParallelism)


def train_classifier(train: DataFrame, numeric: Sequence[str], extra: Sequence[str], label: str,
                     estimator=None) -> PipelineModel:
    """Fits imputation, assembly and a classifier; the label column holds the
    class number itself (as a double), so predictions are class values."""
    est = estimator or RandomForestClassifier(numTrees=100, maxDepth=10, seed=42,
                                              maxMemoryInMB=1024)
    est = est.setLabelCol("_label").setFeaturesCol("features")
    stages = feature_pipeline(numeric, extra, scale=isinstance(est, LogisticRegression)) + [est]
    data = _numeric_inputs(train.filter(F.col(label).isNotNull()), numeric).withColumn(
        "_label", F.col(label).cast("double"))
    return Pipeline(stages=stages).fit(on_all_cores(data))


def train_regressor(train: DataFrame, numeric: Sequence[str], extra: Sequence[str], label: str,
                    num_trees: int = 100, seed: int = 42) -> PipelineModel:
    est = RandomForestRegressor(numTrees=num_trees, maxDepth=10, seed=seed, labelCol="_label",
                                featuresCol="features", maxMemoryInMB=1024)
    data = _numeric_inputs(train.filter(F.col(label).isNotNull()), numeric).withColumn(
        "_label", F.col(label).cast("double"))
    return Pipeline(stages=feature_pipeline(numeric, extra) + [est]).fit(on_all_cores(data))


def predict(model: PipelineModel, df: DataFrame, numeric: Sequence[str], keep: Sequence[str],
            as_int: bool = True) -> DataFrame:
    """Scores rows; ``prediction`` is an int class or a double."""
    scored = model.transform(_numeric_inputs(df, numeric))
    pred = F.col("prediction").cast("int") if as_int else F.col("prediction").cast("double")
    return scored.select(*keep, pred.alias("prediction"))


def save_model(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


# ------------------------------------------------------------- metrics


def class_metrics(predictions: DataFrame, label: str = "label",
                  prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall and F1 over the union of label and
    predicted classes, plus one row with class NULL whose f1 is the macro
    F1 (the plain mean of class F1 values, not weighted by support)."""
    p = predictions.select(F.col(label).cast("int").alias("_y"),
                           F.col(prediction).cast("int").alias("_p"))
    # stored, since each of its readers would run the model again
    counts = materialize(p.groupBy("_y", "_p").agg(F.count(F.lit(1)).alias("_n")))
    actual = counts.groupBy(F.col("_y").alias("class")).agg(F.sum("_n").alias("_actual"))
    predicted = counts.groupBy(F.col("_p").alias("class")).agg(F.sum("_n").alias("_pred"))
    tp = counts.filter(F.col("_y") == F.col("_p")).select(F.col("_y").alias("class"),
                                                          F.col("_n").alias("_tp"))
    j = actual.join(predicted, "class", "full_outer").join(tp, "class", "left").na.fill(
        0, ["_actual", "_pred", "_tp"]).filter(F.col("class").isNotNull())
    precision = F.coalesce(F.try_divide(F.col("_tp").cast("double"), F.col("_pred")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("_tp").cast("double"), F.col("_actual")), F.lit(0.0))
    per = j.select("class", precision.alias("precision"), recall.alias("recall"))
    per = per.withColumn("f1", F.coalesce(F.try_divide(
        2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
        F.lit(0.0)))
    macro = per.agg(F.avg("f1").alias("f1")).select(
        F.lit(None).cast("int").alias("class"), F.lit(None).cast("double").alias("precision"),
        F.lit(None).cast("double").alias("recall"), "f1")
    return per.unionByName(macro)


def macro_f1(predictions: DataFrame, label: str = "label", prediction: str = "prediction",
             by: Sequence[str] = ()) -> DataFrame:
    """Macro F1 per group of ``by`` columns (one row per group)."""
    by = list(by)
    p = predictions.select(*by, F.col(label).cast("int").alias("_y"),
                           F.col(prediction).cast("int").alias("_p"))
    # stored, since each of its readers would run the model again
    counts = materialize(p.groupBy(*by, "_y", "_p").agg(F.count(F.lit(1)).alias("_n")))
    actual = counts.groupBy(*by, F.col("_y").alias("class")).agg(F.sum("_n").alias("_actual"))
    predicted = counts.groupBy(*by, F.col("_p").alias("class")).agg(F.sum("_n").alias("_pred"))
    tp = counts.filter(F.col("_y") == F.col("_p")).select(*by, F.col("_y").alias("class"),
                                                          F.col("_n").alias("_tp"))
    j = actual.join(predicted, by + ["class"], "full_outer").join(tp, by + ["class"], "left") \
        .na.fill(0, ["_actual", "_pred", "_tp"])
    prec = F.coalesce(F.try_divide(F.col("_tp").cast("double"), F.col("_pred")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("_tp").cast("double"), F.col("_actual")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * prec * rec, prec + rec), F.lit(0.0))
    return j.groupBy(*by).agg(F.avg(f1).alias("macro_f1"))


def rmse(predictions: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    return predictions.agg(F.sqrt(F.avg(F.pow(F.col(prediction) - F.col(label), 2))).alias(
        "rmse"))


# -------------------------------------------------------- model search


@dataclass
class Candidate:
    family: str
    params: Mapping[str, object] = field(default_factory=dict)

    def estimator(self):
        cls = {"random_forest": RandomForestClassifier, "decision_tree": DecisionTreeClassifier,
               "logistic_regression": LogisticRegression}[self.family]
        return cls(**self.params)


# Candidates tried in order until the time budget runs out.
DEFAULT_CANDIDATES = (
    Candidate("logistic_regression", {"maxIter": 100, "regParam": 0.0}),
    Candidate("decision_tree", {"maxDepth": 8, "seed": 42}),
    Candidate("random_forest", {"numTrees": 100, "maxDepth": 10, "seed": 42,
                                "maxMemoryInMB": 1024}),
    Candidate("random_forest", {"numTrees": 60, "maxDepth": 14, "seed": 42,
                                "maxMemoryInMB": 1024}),
    Candidate("logistic_regression", {"maxIter": 100, "regParam": 0.01}),
    Candidate("decision_tree", {"maxDepth": 12, "seed": 42}),
)


def select_classifier(split: DataFrame, numeric: Sequence[str], extra: Sequence[str], label: str,
                      budget_seconds: float = 600.0, candidates=DEFAULT_CANDIDATES,
                      split_col: str = "split") -> tuple[DataFrame, PipelineModel, list[dict]]:
    """Tries candidates on the ``train`` rows until the budget is spent (at
    least two families are always tried) and keeps the best by validation
    macro F1, ties by run id; test scores are reported but never used to
    choose. Returns (runs table, chosen model, run records)."""
    spark = split.sparkSession
    train = split.filter(F.col(split_col) == "train")
    scored_splits = split.filter(F.col(split_col).isin("validation", "test"))
    start = time.monotonic()
    runs, models, families = [], {}, set()
    for i, cand in enumerate(candidates):
        elapsed = time.monotonic() - start
        if elapsed > budget_seconds and len(families) >= 2:
            break
        run_id = f"run_{i + 1:02d}"
        model = train_classifier(train, numeric, extra, label, cand.estimator())
        preds = predict(model, scored_splits, numeric, [split_col, label])
        f1 = {r[split_col]: r.macro_f1 for r in
              macro_f1(preds, label, "prediction", [split_col]).collect()}
        runs.append({"run_id": run_id, "family": cand.family, "params": json.dumps(
            dict(cand.params), sort_keys=True), "validation_f1": float(f1.get("validation", 0.0)),
            "test_f1": float(f1.get("test", 0.0))})
        models[run_id] = model
        families.add(cand.family)
    best = sorted(runs, key=lambda r: (-r["validation_f1"], r["run_id"]))[0]["run_id"]
    table = spark.createDataFrame(
        [(r["run_id"], r["family"], r["params"], r["validation_f1"], r["test_f1"],
          r["run_id"] == best) for r in runs],
        "run_id string, family string, params string, validation_f1 double, test_f1 double, "
        "chosen boolean")
    return table, models[best], runs


def leaderboard(predictions: DataFrame, run: str, split_col: str, label: str,
                prediction: str = "prediction") -> DataFrame:
    """Train, validation and test macro F1 per run, ranked by validation
    score (1 + the number of runs with a strictly higher one)."""
    per = macro_f1(predictions, label, prediction, [run, split_col])
    wide = per.groupBy(run).pivot(split_col, ["train", "validation", "test"]).agg(
        F.first("macro_f1"))
    wide = wide.select(run, F.col("train").alias("train_f1"),
                       F.col("validation").alias("val_f1"), F.col("test").alias("test_f1"))
    return global_rank_desc(wide, "val_f1", "val_rank").select(
        run, "train_f1", "val_f1", "test_f1", "val_rank")
