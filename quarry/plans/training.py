"""Training, evaluation, saving and scoring jobs.

Supervised jobs follow one routine: take the rows with a label and every
feature, split them by a seeded hash of the row id, fit on the training
part, evaluate on the held-out part, save the model with its kind and
metrics, and score a table (NULL where a feature is missing).
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from quarry.functions.ranks import with_position
from quarry.operators import clustering, metrics, profiles, recommend
from quarry.operators.models import (
    SAVABLE_KINDS,
    check_num_classes,
    complete_rows,
    fit_supervised,
    linear_weights,
    load_model,
    save_model,
)
from quarry.operators.prep import MeanFill, Standardize
from quarry.operators.sampling import split_parts
from quarry.operators.scoring import predictions, score_saved_model
from quarry.plans.common import FEATURES_7, observations, observations_with_row_id
from quarry.session import side_by_side, store_path
from quarry.sources import store
from quarry.sources.tables import input_fingerprint, read_table, table_path

TERMS = [f"t{i:02d}" for i in range(1, 17)]

#: How each supervised kind is trained on the observations.
SUPERVISED = {
    "logistic_regression": {"label": "label", "features": FEATURES_7, "task": "binary", "num_classes": 2},
    "linear_svm": {
        "label": "label", "features": ["x1", "x2", "grade", "channel"], "task": "binary", "split": 1.0, "iterations": 20, "step": 1.0, "reg": 0.01,
    },
    "naive_bayes": {"label": "label", "features": ["grade", "channel", "x3", "x5"], "task": "binary", "smoothing": 1.0},
    "decision_tree_classifier": {
        "label": "label", "features": FEATURES_7, "task": "binary", "num_classes": 2, "impurity": "gini", "max_depth": 5, "max_bins": 32,
    },
    "random_forest_classifier": {
        "label": "label3", "features": FEATURES_7, "task": "multiclass", "num_classes": 3,
        "num_trees": 20, "impurity": "gini", "max_depth": 6, "max_bins": 32,
    },
    "gbt_classifier": {
        "label": "label", "features": FEATURES_7, "task": "binary", "num_classes": 2, "max_depth": 4, "iterations": 30, "step": 0.1,
    },
    "linear_regression": {"label": "target", "features": ["x1", "x3", "x5"], "task": "regression", "split": 1.0, "iterations": 100, "step": 0.05},
    "decision_tree_regressor": {"label": "target", "features": FEATURES_7, "task": "regression", "max_depth": 6, "max_bins": 32},
    "random_forest_regressor": {
        "label": "target", "features": FEATURES_7, "task": "regression", "num_trees": 20, "max_depth": 6, "max_bins": 32,
    },
    "gbt_regressor": {"label": "target", "features": FEATURES_7, "task": "regression", "max_depth": 4, "iterations": 30, "step": 0.1},
    "isotonic_regression": {"label": "target", "features": ["x1"], "task": "regression", "split": 1.0, "isotonic": True},
}


def _held_out_metrics(model: PipelineModel, test: DataFrame, label: str, task: str) -> dict:
    scored = model.transform(test).where(F.col("prediction").isNotNull())
    if task == "binary":
        # one aggregate: the confusion counts, from which the areas follow
        c = metrics.confusion_counts(scored, "prediction", label).first()
        if c is None:
            return {}
        return {**c.asDict(), **metrics.areas_of(c["tp"], c["fp"], c["fn"], c["tn"])}
    if task == "multiclass":
        row = metrics.multiclass_metrics(scored, "prediction", label).first()
        return row.asDict() if row else {}
    row = metrics.regression_metrics(scored, "prediction", label).first()
    return row.asDict() if row else {}


def train_evaluate_score(
    spark: SparkSession,
    data: DataFrame,
    kind: str,
    label: str,
    features: Sequence[str],
    task: str,
    split: float = 0.7,
    model_id: str | None = None,
    num_classes: int | None = None,
    score_on: DataFrame | None = None,
    **params,
) -> tuple[PipelineModel, dict, DataFrame | None]:
    """Split, fit, evaluate on the held-out part, save, and score ``score_on``."""
    rows = complete_rows(data, [label, *features])
    if num_classes is not None:
        check_num_classes(rows, label, num_classes)
        params.setdefault("num_classes", num_classes)
    train, test = split_parts(rows, split, seed=11) if split < 1.0 else (rows, None)
    model = fit_supervised(train, kind, features, label, **params)
    found = _held_out_metrics(model, test, label, task) if test is not None else {}
    save_model(spark, model_id or kind, kind, model, found)
    scored = model.transform(score_on) if score_on is not None else None
    return model, found, scored


def _scored_observations(spark: SparkSession, data_dir: str, kind: str, model_id: str | None = None) -> DataFrame:
    """Train one supervised kind, save it, and score every observation."""
    obs = observations_with_row_id(spark, data_dir)
    _, _, scored = train_evaluate_score(spark, obs, kind, model_id=model_id, score_on=obs, **SUPERVISED[kind])
    return scored.select("row_id", "prediction")


def _classifier_id(spark: SparkSession, data_dir: str) -> str:
    """The saved classifier of one input: other observations have a model of their own."""
    return f"train_evaluate_save_classifier-{input_fingerprint(spark, table_path(data_dir, 'observations'))}"


def train_evaluate_save_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision tree on the binary label: held-out metrics, saved model, every observation scored."""
    return _scored_observations(spark, data_dir, "decision_tree_classifier", _classifier_id(spark, data_dir))


def score_with_saved_model(spark: SparkSession, data_dir: str, model_id: str | None = None) -> DataFrame:
    """Score the new batch with a saved model; store the scored rows and the predicted-class counts.

    Without ``model_id``, the classifier learned from this folder's
    observations scores; it is trained first if no such model is saved.
    """
    trained = model_id is None
    model_id = model_id or _classifier_id(spark, data_dir)
    try:
        model, kind = load_model(spark, model_id)
    except KeyError:
        if not trained:
            raise
        train_evaluate_save_classifier(spark, data_dir)
        model, kind = load_model(spark, model_id)
    new = read_table(spark, data_dir, "new_observations")
    scored = model.transform(new).select("obs_id", "prediction")
    stored = store.save_keyed(spark, scored, f"scored_{model_id}", ["obs_id"])
    predicted = stored.where(F.col("prediction").isNotNull()).withColumn("model_id", F.lit(model_id))
    counts = profiles.class_distribution(predicted, "prediction", "model_id").withColumn("model_kind", F.lit(kind))
    store.write_version(counts, store_path(spark, "class_counts", model_id))
    return stored


def train_and_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit fills, scaling and logistic regression on observations; apply them unchanged to the new batch."""
    obs = observations(spark, data_dir)
    cols = ["x1", "x2", "x3", "x4", "x5"]
    fill = MeanFill(inputCols=["x2", "x3", "x4"]).fit(obs)
    filled = fill.transform(obs)
    scale = Standardize(inputCols=cols).fit(filled)
    prepared = scale.transform(filled)
    learner = fit_supervised(prepared.where(F.col("label").isNotNull()), "logistic_regression", cols, "label", num_classes=2)
    unit = PipelineModel(stages=[fill, scale, *learner.stages])
    save_model(spark, "train_and_apply", "logistic_regression", unit, {})
    new = read_table(spark, data_dir, "new_observations")
    return unit.transform(new).select("obs_id", *cols, "prediction")


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary logistic regression without intercept."""
    return _scored_observations(spark, data_dir, "logistic_regression")


def naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes with additive smoothing 1.0 on non-negative features."""
    return _scored_observations(spark, data_dir, "naive_bayes")


def random_forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest on the three-class label."""
    return _scored_observations(spark, data_dir, "random_forest_classifier")


def gbt_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees on the binary label."""
    return _scored_observations(spark, data_dir, "gbt_classifier")


def decision_tree_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """One variance-impurity regression tree on the target, evaluated on a held-out part, every observation scored."""
    return _scored_observations(spark, data_dir, "decision_tree_regressor")


def random_forest_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty averaged regression trees on the target, evaluated on a held-out part, every observation scored."""
    return _scored_observations(spark, data_dir, "random_forest_regressor")


def gbt_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty boosted squared-error trees on the target, evaluated on a held-out part, every observation scored."""
    return _scored_observations(spark, data_dir, "gbt_regressor")


def _weights_frame(spark: SparkSession, model: PipelineModel) -> DataFrame:
    return spark.createDataFrame([(f, float(w)) for f, w in linear_weights(model)], "feature string, weight double")


def linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hinge-loss gradient descent without intercept; the learned weights."""
    model, _, _ = train_evaluate_score(spark, observations(spark, data_dir), "linear_svm", **SUPERVISED["linear_svm"])
    return _weights_frame(spark, model)


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares by gradient descent without intercept; the learned weights."""
    model, _, _ = train_evaluate_score(spark, observations(spark, data_dir), "linear_regression", **SUPERVISED["linear_regression"])
    return _weights_frame(spark, model)


def isotonic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-decreasing fit of target on x1: one fitted value per distinct x1."""
    obs = observations(spark, data_dir)
    model, _, _ = train_evaluate_score(spark, obs, "isotonic_regression", **SUPERVISED["isotonic_regression"])
    xs = complete_rows(obs, ["target", "x1"]).select("x1").distinct()
    return model.transform(xs).select("x1", F.col("prediction").alias("fitted"))


def _fit_unsupervised(spark: SparkSession, data_dir: str, kind: str) -> PipelineModel:
    """Train a model of term counts or ratings and save it under its kind."""
    if kind == "als_ratings":
        pairs = training_ratings(read_table(spark, data_dir, "ratings"))
        model = clustering.als(pairs, "user_id", "item_id", "rating", rank=3, iterations=10, reg=0.1, seed=1)
        errors = clustering.score_pairs(model, pairs, decimals=None).select((F.col("prediction") - F.col("rating")).alias("e"))
        found = {"training_mse": errors.agg(F.avg(F.col("e") * F.col("e"))).first()[0]}
    else:
        docs = read_table(spark, data_dir, "doc_terms")
        if kind == "kmeans":
            model, cost = clustering.kmeans(docs, TERMS, k=3, iterations=20, runs=3, seed=1)
            found = {"within_cluster_sum_of_squares": cost}
        elif kind == "gaussian_mixture":
            model, found = clustering.gaussian_mixture(docs, TERMS, k=3, seed=7, iterations=100), {}
        else:
            model, ll = clustering.lda_topics(docs, TERMS, k=3, iterations=50, seed=3)
            found = {"log_likelihood_per_document": ll}
    save_model(spark, kind, kind, model, found)
    return model


def kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three clusters of documents by term counts, best of three seeded starts."""
    model = _fit_unsupervised(spark, data_dir, "kmeans")
    return clustering.assign_clusters(model, read_table(spark, data_dir, "doc_terms"), TERMS).select("doc_id", "cluster", "distance")


def gaussian_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """A three-component Gaussian mixture over term counts; most probable component per document."""
    model = _fit_unsupervised(spark, data_dir, "gaussian_mixture")
    out = clustering.assign_components(model, read_table(spark, data_dir, "doc_terms"), 3)
    return out.select("doc_id", "component", F.col("component_probability").alias("probability"))


def lda_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three online-LDA topics; each document's index and most probable topic."""
    model = _fit_unsupervised(spark, data_dir, "lda_topics")
    indexed = with_position(read_table(spark, data_dir, "doc_terms"), ["doc_id"], name="doc_index")
    return clustering.assign_topics(model, indexed, 3).select("doc_id", "doc_index", "topic")


def power_iteration_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten clusters of the similarity graph's vertices."""
    links = read_table(spark, data_dir, "links")
    return clustering.power_iteration_clustering(links, k=10, iterations=20, init="random")


def training_ratings(ratings: DataFrame) -> DataFrame:
    """Per (user, item) the latest rating; equal latest times keep the larger rating."""
    rated = ratings.where(F.col("rating").isNotNull())
    return rated.groupBy("user_id", "item_id").agg(
        F.max_by(F.col("rating"), F.struct(F.col("rated_at"), F.col("rating"))).alias("rating")
    )


def als_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-3 explicit ALS; every training pair scored to three decimals."""
    model = _fit_unsupervised(spark, data_dir, "als_ratings")
    pairs = training_ratings(read_table(spark, data_dir, "ratings"))
    return clustering.score_pairs(model, pairs, decimals=3).select("user_id", "item_id", "rating", "prediction")


def recommend_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every user the ten items they haven't rated that the factor model scores highest."""
    model = _fit_unsupervised(spark, data_dir, "als_ratings")
    found = recommend.recommend_items(model, read_table(spark, data_dir, "ratings"), k=10)
    return found.withColumn("score", F.round("score", 3))


def score_all_saved_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model of every savable kind, load each again by its id, and score new records.

    ``before_save`` is the prediction of the fitted model that was never
    stored, so a kind that comes back changed shows at once. The models are
    fitted several at a time. The scored rows are stored by their key.
    """
    obs = observations_with_row_id(spark, data_dir)
    new = read_table(spark, data_dir, "new_observations").withColumn("record_id", F.col("obs_id"))
    docs = read_table(spark, data_dir, "doc_terms").withColumn("record_id", F.col("doc_id"))
    pairs = read_table(spark, data_dir, "ratings").select("user_id", "item_id").distinct().withColumn("record_id", F.col("user_id").cast("long"))

    def fitted(kind: str) -> PipelineModel:
        return train_evaluate_score(spark, obs, kind, **SUPERVISED[kind])[0] if kind in SUPERVISED else _fit_unsupervised(spark, data_dir, kind)

    parts = []
    for kind, model in zip(SAVABLE_KINDS, side_by_side(spark, fitted, SAVABLE_KINDS)):
        records = new if kind in SUPERVISED else pairs if kind == "als_ratings" else docs
        before = predictions(model, kind, records).withColumnRenamed("prediction", "before_save")
        item = F.col("item_id") if kind == "als_ratings" else F.lit(0)
        parts.append(
            score_saved_model(spark, kind, before)
            .select(F.lit(kind).alias("model_kind"), "record_id", item.cast("int").alias("item_id"), "prediction", "before_save")
        )
    return store.save_keyed(spark, reduce(DataFrame.unionByName, parts), "scored_by_kind", ["model_kind", "record_id", "item_id"])


def tune_decision_tree(spark: SparkSession, data_dir: str, depths: Sequence[int] = (3, 5, 8), folds: int = 5, seed: int = 23) -> DataFrame:
    """Choose the decision tree's depth by cross-validation, then train the chosen tree on all rows and save it.

    Rows of one record share a fold, so a corrected or re-sent copy never
    helps to predict itself. The rows are held in memory for the fits only.
    """
    settings = {k: v for k, v in SUPERVISED["decision_tree_classifier"].items() if k in ("impurity", "max_bins")}
    fold = F.pmod(F.xxhash64(F.lit(seed), F.col("obs_id")), F.lit(folds)).cast("int")
    rows = complete_rows(observations(spark, data_dir), ["label", *FEATURES_7]).select("label", *FEATURES_7, fold.alias("fold"))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tried = []
        for depth in depths:
            held, right = 0, 0
            for k in range(folds):
                train, test = rows.where(F.col("fold") != k), rows.where(F.col("fold") == k)
                if test.isEmpty() or train.isEmpty():
                    continue
                model = fit_supervised(train, "decision_tree_classifier", FEATURES_7, "label", max_depth=depth, **settings)
                hits = F.count_if(F.col("prediction") == F.col("label"))
                n, hit = model.transform(test).agg(F.count(F.lit(1)), hits).first()
                held, right = held + n, right + hit
            tried.append((depth, held, right / held if held else None))
        best = max(tried, key=lambda t: (t[2] or 0.0, -t[0]))
        if best[1]:
            model = fit_supervised(rows, "decision_tree_classifier", FEATURES_7, "label", max_depth=best[0], **settings)
            save_model(spark, "tuned_decision_tree", "decision_tree_classifier", model, {"max_depth": best[0], "accuracy": best[2]})
    finally:
        rows.unpersist()
    told = [(*t, t is best) for t in tried]
    return spark.createDataFrame(told, "max_depth int, held_out_rows bigint, accuracy double, chosen boolean")


COMPARED = [
    ("logistic_regression", FEATURES_7, {}),
    ("linear_svm", ["x1", "x2", "grade", "channel"], {"iterations": 20, "step": 1.0, "reg": 0.01}),
    ("naive_bayes", ["grade", "channel", "x3", "x5"], {"smoothing": 1.0}),
    ("decision_tree_classifier", FEATURES_7, {"impurity": "gini", "max_depth": 5, "max_bins": 32}),
    ("random_forest_classifier", FEATURES_7, {"num_trees": 20, "impurity": "gini", "max_depth": 6, "max_bins": 32}),
    ("gbt_classifier", FEATURES_7, {"max_depth": 4, "iterations": 30, "step": 0.1}),
]


def _compared_predictions(models: dict[str, PipelineModel], test: DataFrame) -> DataFrame:
    """``model_kind, label, prediction`` of every model for every row, from one reading of ``test``."""
    rows = test.select("label", *FEATURES_7)
    for kind, model in models.items():
        rows = model.transform(rows).withColumnRenamed("prediction", kind)
    told = F.explode(F.array(*[F.struct(F.lit(k).alias("model_kind"), F.col(k).alias("prediction")) for k in models])).alias("told")
    return rows.select("label", told).select("told.model_kind", "label", "told.prediction")


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every binary classifier on one shared 70/30 split, compared on the held-out part.

    The training part is persisted once, with only the columns that the
    learners read, and the six are fitted from concurrent driver threads, so
    their Spark jobs share the cluster instead of queueing one model after
    another. The held-out part is read once for all models and metrics.
    """
    obs = complete_rows(observations_with_row_id(spark, data_dir), ["label", *FEATURES_7])
    train, test = split_parts(obs, 0.7, seed=11)
    train = train.select("label", *FEATURES_7).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with ThreadPoolExecutor(max_workers=len(COMPARED)) as pool:
            fitted = list(pool.map(lambda c: fit_supervised(train, c[0], c[1], "label", num_classes=2, **c[2]), COMPARED))
    finally:
        train.unpersist()
    models = {c[0]: m for c, m in zip(COMPARED, fitted)}
    result = []
    for c in metrics.confusion_counts(_compared_predictions(models, test), group="model_kind").collect():
        areas = metrics.areas_of(c["tp"], c["fp"], c["fn"], c["tn"])
        right = (c["tp"] + c["tn"]) / areas["rows"]
        result.append((c["model_kind"], areas["rows"], right, areas["roc_area"], areas["pr_area"]))
    names = ["model_kind", "held_out_rows", "accuracy", "roc_area", "pr_area"]
    for kind, model in models.items():
        found = [dict(zip(names, r)) for r in result if r[0] == kind]
        save_model(spark, f"compare_{kind}", kind, model, found[0] if found else {})
    return spark.createDataFrame(result, "model_kind string, held_out_rows bigint, accuracy double, roc_area double, pr_area double")
