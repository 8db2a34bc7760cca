"""Training, scoring and persistence of models.

Trainers return a fitted :class:`pyspark.ml.PipelineModel` whose stages are

1. :class:`CompleteRowAssembler` - features into one vector (NULL cells as 0)
   plus a flag telling whether the row was complete,
2. the learned model (a ``pyspark.ml`` model or :class:`LinearWeightsModel`),
3. :class:`NullIncompletePredictions` - a NULL prediction for incomplete rows,

so a saved model scores any table by feature *names*, and rows with a missing
feature get NULL instead of a guess. Fitting is done by ``pyspark.ml`` (all
distributed); least squares by gradient descent reads the table once for its
sufficient statistics, and the hinge-loss learner runs one aggregate per
iteration over a persisted training set.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

import numpy as np

from pyspark import keyword_only
from pyspark.ml import Model, PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from quarry.operators.isotonic import fit_isotonic
from quarry.session import fresh_name, store_path

FEATURES = "__quarry_features"
COMPLETE = "__quarry_complete"

# Model kinds that can be saved and loaded by name.
SAVABLE_KINDS = (
    "logistic_regression",
    "linear_svm",
    "naive_bayes",
    "decision_tree_classifier",
    "random_forest_classifier",
    "gbt_classifier",
    "linear_regression",
    "decision_tree_regressor",
    "random_forest_regressor",
    "gbt_regressor",
    "isotonic_regression",
    "kmeans",
    "gaussian_mixture",
    "lda_topics",
    "als_ratings",
)


class CompleteRowAssembler(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Assemble named columns into a dense vector; flag rows where all are non-NULL."""

    inputCols = Param(Params._dummy(), "inputCols", "feature column names", typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None):
        super().__init__()
        kwargs = self._input_kwargs
        self._set(**kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = self.getOrDefault(self.inputCols)
        complete = F.lit(True)
        for c in cols:
            complete = complete & F.col(c).isNotNull()
        vec = array_to_vector(F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols]))
        return df.withColumn(COMPLETE, complete).withColumn(FEATURES, vec)


class NullIncompletePredictions(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Set the output columns to NULL on incomplete rows and drop helper columns."""

    outputCols = Param(Params._dummy(), "outputCols", "columns to null out", typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, outputCols: list[str] | None = None):
        super().__init__()
        kwargs = self._input_kwargs
        self._set(**kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        outs = self.getOrDefault(self.outputCols)
        exprs = []
        for c in df.columns:
            if c in (FEATURES, COMPLETE, "rawPrediction", "probability") and c not in outs:
                continue
            if c in outs:
                exprs.append(F.when(F.col(COMPLETE), F.col(c)).alias(c))
            else:
                exprs.append(F.col(c))
        return df.select(*exprs)


class LinearWeightsModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """``w . x`` as a prediction, or the sign class ``1.0 if w . x > 0 else 0.0``."""

    featureNames = Param(Params._dummy(), "featureNames", "features", typeConverter=TypeConverters.toListString)
    weights = Param(Params._dummy(), "weights", "learned weights", typeConverter=TypeConverters.toListFloat)
    classify = Param(Params._dummy(), "classify", "predict a 0/1 class", typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, featureNames: list[str] | None = None, weights: list[float] | None = None, classify: bool = False):
        super().__init__()
        self._setDefault(classify=False)
        kwargs = self._input_kwargs
        self._set(**kwargs)

    def margin(self):
        names = self.getOrDefault(self.featureNames)
        w = self.getOrDefault(self.weights)
        return sum((F.col(n).cast("double") * F.lit(float(wi)) for n, wi in zip(names[1:], w[1:])), F.col(names[0]).cast("double") * F.lit(float(w[0])))

    def _transform(self, df: DataFrame) -> DataFrame:
        m = self.margin()
        pred = F.when(m > 0, F.lit(1.0)).otherwise(F.lit(0.0)) if self.getOrDefault(self.classify) else m
        return df.withColumn("prediction", F.when(m.isNotNull(), pred))


def gradient_descent(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    loss: str,
    iterations: int,
    step: float,
    reg: float = 0.0,
    tol: float = 0.001,
) -> list[float]:
    """Full-batch gradient descent from ``w = 0`` with step ``step / sqrt(t)``.

    ``loss="squared"``: ``w -= eta * mean((w.x - y) x)``.
    ``loss="hinge"`` (labels 0/1 mapped to -1/+1, L2 ``reg``):
    ``w = w (1 - eta reg) - eta * mean(-y x if y w.x < 1 else 0)``.
    Stops early when the update's norm falls below ``tol * max(|w|, 1)``.

    The squared loss needs only ``X'X``, ``X'y`` and the row count, so the
    table is read once (one aggregate) and the iterations run on the d x d
    sums. The hinge loss depends on which rows are inside the margin, so it
    runs one aggregate per iteration over the persisted rows.
    """
    if loss not in ("squared", "hinge"):
        raise ValueError("loss must be 'squared' or 'hinge'")
    d = len(features)
    xs = [F.col(c).cast("double") for c in features]
    y = F.col(label).cast("double")
    if loss == "squared":
        sums = [F.count(F.lit(1)).alias("n")]
        sums += [F.sum(xs[i] * xs[j]).alias(f"g{i}_{j}") for i in range(d) for j in range(i, d)]
        sums += [F.sum(y * xs[i]).alias(f"b{i}") for i in range(d)]
        row = df.agg(*sums).first()
        n = row["n"]
        if not n:
            return [0.0] * d
        gram = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                gram[i, j] = gram[j, i] = row[f"g{i}_{j}"]
        xty = np.array([row[f"b{i}"] for i in range(d)])
        w = np.zeros(d)
        for t in range(1, iterations + 1):
            eta = step / math.sqrt(t)
            new = w - eta * (gram @ w - xty) / n
            delta = float(np.linalg.norm(new - w))
            w = new
            if delta < tol * max(float(np.linalg.norm(w)), 1.0):
                break
        return [float(v) for v in w]
    y = F.when(y == 1.0, F.lit(1.0)).otherwise(F.lit(-1.0))
    rows = df.select(*[x.alias(f"x{i}") for i, x in enumerate(xs)], y.alias("y")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        w = [0.0] * d
        for t in range(1, iterations + 1):
            eta = step / math.sqrt(t)
            dot = sum((F.col(f"x{i}") * F.lit(w[i]) for i in range(1, d)), F.col("x0") * F.lit(w[0]))
            active = F.col("y") * dot < 1.0
            grads = [F.avg(F.when(active, -F.col("y") * F.col(f"x{i}")).otherwise(0.0)).alias(f"g{i}") for i in range(d)]
            row = rows.agg(*grads).first()
            g = [row[f"g{i}"] or 0.0 for i in range(d)]
            new = [w[i] * (1.0 - eta * reg) - eta * g[i] for i in range(d)]
            delta = math.sqrt(sum((a - b) ** 2 for a, b in zip(new, w)))
            w = new
            if delta < tol * max(math.sqrt(sum(v * v for v in w)), 1.0):
                break
        return w
    finally:
        rows.unpersist()


def _wrap(features: Sequence[str], learned: Transformer, outputs: Sequence[str] = ("prediction",)) -> PipelineModel:
    return PipelineModel(
        stages=[CompleteRowAssembler(inputCols=list(features)), learned, NullIncompletePredictions(outputCols=list(outputs))]
    )


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where every one of ``columns`` is non-NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def count_classes(df: DataFrame, label: str) -> int:
    """Number of distinct non-NULL labels."""
    return int(df.agg(F.countDistinct(label).alias("n")).first()["n"])


def check_num_classes(df: DataFrame, label: str, num_classes: int) -> None:
    """Fail before training when ``num_classes`` differs from the distinct labels."""
    found = count_classes(df, label)
    if found != num_classes:
        raise ValueError(f"numClasses is {num_classes} but the label has {found} distinct values")


def _estimator(kind: str, label: str, params: dict):
    common = {"featuresCol": FEATURES, "labelCol": label, "predictionCol": "prediction"}
    seed = params.get("seed", 17)
    if kind == "logistic_regression":
        family = "binomial" if params.get("num_classes", 2) == 2 else "multinomial"
        return LogisticRegression(fitIntercept=False, regParam=params.get("reg", 0.0), maxIter=params.get("iterations", 100), family=family, **common)
    if kind == "naive_bayes":
        return NaiveBayes(smoothing=params.get("smoothing", 1.0), modelType="multinomial", **common)
    if kind == "decision_tree_classifier":
        return DecisionTreeClassifier(impurity=params.get("impurity", "gini"), maxDepth=params.get("max_depth", 5), maxBins=params.get("max_bins", 32), seed=seed, **common)
    if kind == "random_forest_classifier":
        return RandomForestClassifier(
            numTrees=params.get("num_trees", 20), impurity=params.get("impurity", "gini"), maxDepth=params.get("max_depth", 5),
            maxBins=params.get("max_bins", 32), featureSubsetStrategy="auto", seed=seed, **common,
        )
    if kind == "gbt_classifier":
        return GBTClassifier(maxDepth=params.get("max_depth", 5), maxIter=params.get("iterations", 20), stepSize=params.get("step", 0.1), seed=seed, **common)
    if kind == "decision_tree_regressor":
        return DecisionTreeRegressor(impurity="variance", maxDepth=params.get("max_depth", 5), maxBins=params.get("max_bins", 32), seed=seed, **common)
    if kind == "random_forest_regressor":
        return RandomForestRegressor(
            numTrees=params.get("num_trees", 20), impurity="variance", maxDepth=params.get("max_depth", 5),
            maxBins=params.get("max_bins", 32), featureSubsetStrategy="auto", seed=seed, **common,
        )
    if kind == "gbt_regressor":
        return GBTRegressor(lossType="squared", maxDepth=params.get("max_depth", 5), maxIter=params.get("iterations", 20), stepSize=params.get("step", 0.1), seed=seed, **common)
    raise ValueError(f"unknown trainer {kind!r}")


CLASSIFIERS = ("logistic_regression", "linear_svm", "naive_bayes", "decision_tree_classifier", "random_forest_classifier", "gbt_classifier")
REGRESSORS = ("linear_regression", "decision_tree_regressor", "random_forest_regressor", "gbt_regressor", "isotonic_regression")


def fit_supervised(df: DataFrame, kind: str, features: Sequence[str], label: str, **params) -> PipelineModel:
    """Fit one supervised learner on the rows with a label and every feature.

    A ``df`` that the caller persisted is read as it is, not held a second time.
    """
    rows = complete_rows(df, [label, *features])
    if kind == "naive_bayes":
        lows = rows.agg(*[F.min(c).alias(c) for c in features]).first()
        negative = [c for c in features if lows[c] is not None and lows[c] < 0]
        if negative:
            raise ValueError(f"naive Bayes needs non-negative features; negative values in {negative}")
    if kind in ("linear_svm", "linear_regression"):
        loss = "hinge" if kind == "linear_svm" else "squared"
        w = gradient_descent(
            rows, features, label, loss, params.get("iterations", 100), params.get("step", 1.0), params.get("reg", 0.0)
        )
        learned = LinearWeightsModel(featureNames=list(features), weights=w, classify=kind == "linear_svm")
        return PipelineModel(stages=[learned])
    if kind == "isotonic_regression":
        return _wrap(features, fit_isotonic(rows, features[0], label, FEATURES, params.get("isotonic", True)))
    assembled = CompleteRowAssembler(inputCols=list(features)).transform(rows).select(FEATURES, label)
    held = df.storageLevel.useMemory or df.storageLevel.useDisk
    if not held:  # iterative learners read the training rows many times: keep the assembled rows for the fit only
        assembled = assembled.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = _estimator(kind, label, params).fit(assembled)
    finally:
        if not held:
            assembled.unpersist()
    return _wrap(features, model)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply a fitted model; the input's columns are kept and ``prediction`` is added."""
    return model.transform(df)


def linear_weights(model: PipelineModel) -> list[tuple[str, float]]:
    """``(feature, weight)`` of a gradient-descent model."""
    stage = model.stages[0]
    return list(zip(stage.getOrDefault(stage.featureNames), stage.getOrDefault(stage.weights)))


# --- persistence --------------------------------------------------------------------------


def _entries(spark: SparkSession, model_id: str) -> str:
    return store_path(spark, "models", "_registry", model_id)


def save_model(spark: SparkSession, model_id: str, kind: str, model: PipelineModel, metrics: dict | None = None) -> str:
    """Save ``model`` under ``model_id``, replacing an earlier one, and record its kind and metrics.

    The model goes to a fresh folder and the registry entry pointing at it is
    committed afterwards, so a reader sees either the old or the new model,
    never a half-written one, and concurrent saves never share a folder.
    """
    from quarry.sources.store import write_version

    if kind not in SAVABLE_KINDS:
        raise ValueError(f"kind {kind!r} cannot be saved")
    path = store_path(spark, "models", model_id, fresh_name("m"))
    model.write().save(path)
    entry = spark.createDataFrame(
        [(model_id, kind, path, json.dumps(metrics or {}, sort_keys=True, default=float))],
        "model_id string, kind string, path string, metrics string",
    ).withColumn("saved_at", F.current_timestamp())
    write_version(entry.coalesce(1), _entries(spark, model_id))
    return path


def resolve_model(spark: SparkSession, model_id: str) -> tuple[str, str, dict]:
    """The latest committed ``(path, kind, metrics)`` of ``model_id``."""
    from quarry.sources.store import read_current

    entries = read_current(spark, _entries(spark, model_id))
    rows = entries.collect() if entries is not None else []
    if not rows:
        raise KeyError(f"no saved model {model_id!r}")
    r = rows[0]
    if r["kind"] not in SAVABLE_KINDS:
        raise ValueError(f"model {model_id!r} has unknown kind {r['kind']!r}")
    return r["path"], r["kind"], json.loads(r["metrics"])


def load_model(spark: SparkSession, model_id: str) -> tuple[PipelineModel, str]:
    """Load a saved model by id, with its kind."""
    path, kind, _ = resolve_model(spark, model_id)
    return PipelineModel.load(path), kind
