"""Quality laws of the trainers on the sf0.01 tables: planted structure must be recovered."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.models import load_model
from quarry.plans import training
from quarry.plans.common import observations_with_row_id
from quarry.sources.tables import read_table


def _accuracy(spark, sf001, scored, label="label"):
    obs = observations_with_row_id(spark, sf001).select("row_id", label)
    rows = scored.join(obs, "row_id").where(F.col(label).isNotNull() & F.col("prediction").isNotNull())
    return rows.agg(F.avg((F.col(label) == F.col("prediction")).cast("double"))).first()[0]


def _r2(spark, sf001, scored):
    obs = observations_with_row_id(spark, sf001).select("row_id", "target")
    rows = scored.join(obs, "row_id").where(F.col("target").isNotNull() & F.col("prediction").isNotNull()).toPandas()
    y, p = rows["target"].to_numpy(), rows["prediction"].to_numpy()
    return 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum()


def _one_row_per_observation(spark, sf001, scored):
    n = read_table(spark, sf001, "observations").count()
    assert scored.count() == n
    assert scored.select("row_id").distinct().count() == n


@pytest.mark.parametrize(
    "job,minimum",
    [
        (training.train_evaluate_save_classifier, 0.66),
        (training.logistic_regression, 0.66),
        (training.naive_bayes, 0.56),
        (training.gbt_classifier, 0.66),
    ],
)
def test_binary_classifiers_learn_the_label(spark, sf001, job, minimum):
    scored = job(spark, sf001)
    _one_row_per_observation(spark, sf001, scored)
    assert set(r[0] for r in scored.select("prediction").distinct().collect()) <= {0.0, 1.0, None}
    assert _accuracy(spark, sf001, scored) >= minimum


def test_prediction_is_null_exactly_when_a_feature_is_null(spark, sf001):
    scored = training.logistic_regression(spark, sf001)
    obs = observations_with_row_id(spark, sf001)
    joined = scored.join(obs, "row_id")
    missing = F.lit(False)
    for c in ["x1", "x2", "x3", "x4", "x5", "grade", "channel"]:
        missing = missing | F.col(c).isNull()
    bad = joined.where(missing != F.col("prediction").isNull()).count()
    assert bad == 0


def test_random_forest_learns_three_classes(spark, sf001):
    scored = training.random_forest_classifier(spark, sf001)
    assert _accuracy(spark, sf001, scored, "label3") >= 0.68


@pytest.mark.parametrize(
    "job,minimum",
    [(training.decision_tree_regressor, 0.80), (training.random_forest_regressor, 0.80), (training.gbt_regressor, 0.85)],
)
def test_regressors_explain_the_target(spark, sf001, job, minimum):
    scored = job(spark, sf001)
    _one_row_per_observation(spark, sf001, scored)
    assert _r2(spark, sf001, scored) >= minimum


def test_regression_tree_has_at_most_64_leaves(spark, sf001):
    scored = training.decision_tree_regressor(spark, sf001)
    assert scored.select("prediction").distinct().where(F.col("prediction").isNotNull()).count() <= 64


def test_linear_svm_weights_separate_the_label(spark, sf001):
    weights = {r["feature"]: r["weight"] for r in training.linear_svm(spark, sf001).collect()}
    obs = read_table(spark, sf001, "observations").dropna(subset=["label", "x1", "x2", "grade", "channel"])
    margin = sum(F.col(f) * w for f, w in weights.items())
    acc = obs.agg(F.avg(((margin > 0).cast("double") == F.col("label")).cast("double"))).first()[0]
    assert acc >= 0.66


def _numpy_gd(x, y, iterations, step, reg, hinge):
    w = np.zeros(x.shape[1])
    for t in range(1, iterations + 1):
        eta = step / np.sqrt(t)
        if hinge:
            active = y * (x @ w) < 1
            g = np.where(active[:, None], -y[:, None] * x, 0.0).mean(axis=0)
            new = w * (1 - eta * reg) - eta * g
        else:
            new = w - eta * (((x @ w) - y)[:, None] * x).mean(axis=0)
        done = np.linalg.norm(new - w) < 0.001 * max(np.linalg.norm(new), 1.0)
        w = new
        if done:
            break
    return w


def test_gradient_descent_learners_match_numpy(spark, sf001):
    obs = read_table(spark, sf001, "observations")
    svm = training.linear_svm(spark, sf001).toPandas().set_index("feature")["weight"]
    rows = obs.dropna(subset=["label", "x1", "x2", "grade", "channel"]).select("x1", "x2", "grade", "channel", "label").toPandas()
    y = np.where(rows["label"].to_numpy() == 1.0, 1.0, -1.0)
    expected = _numpy_gd(rows[["x1", "x2", "grade", "channel"]].to_numpy(), y, 20, 1.0, 0.01, True)
    assert np.allclose(svm[["x1", "x2", "grade", "channel"]].to_numpy(), expected, rtol=1e-9, atol=1e-12)
    lin = training.linear_regression(spark, sf001).toPandas().set_index("feature")["weight"]
    rows = obs.dropna(subset=["target", "x1", "x3", "x5"]).select("x1", "x3", "x5", "target").toPandas()
    expected = _numpy_gd(rows[["x1", "x3", "x5"]].to_numpy(), rows["target"].to_numpy(), 100, 0.05, 0.0, False)
    assert np.allclose(lin[["x1", "x3", "x5"]].to_numpy(), expected, rtol=1e-9, atol=1e-12)


def test_isotonic_fit_is_monotone_and_pooled(spark, sf001):
    fit = training.isotonic_regression(spark, sf001).toPandas().sort_values("x1")
    assert (np.diff(fit["fitted"].to_numpy()) >= -1e-12).all()
    obs = read_table(spark, sf001, "observations").dropna(subset=["x1", "target"]).select("x1", "target").toPandas()
    merged = obs.merge(fit, on="x1")
    for _, block in merged.groupby("fitted"):
        assert abs(block["target"].mean() - block["fitted"].iloc[0]) < 1e-6


def _block_agreement(spark, sf001, assigned, column):
    docs = read_table(spark, sf001, "doc_terms").toPandas()
    t = docs[[f"t{i:02d}" for i in range(1, 17)]].to_numpy()
    blocks = np.stack([t[:, 0:6].sum(1), t[:, 6:11].sum(1), t[:, 11:16].sum(1)], axis=1)
    keep = t.sum(1) >= 10
    dominant = blocks.argmax(1)
    lab = dict(zip(assigned["doc_id"], assigned[column]))
    got = np.array([lab[d] for d in docs["doc_id"]])
    best = 0.0
    for perm in itertools.permutations(range(3)):
        mapped = np.array([perm[g] if 0 <= g < 3 else -1 for g in got])
        best = max(best, (mapped[keep] == dominant[keep]).mean())
    return best


def test_kmeans_recovers_vocabulary_blocks(spark, sf001):
    out = training.kmeans(spark, sf001).toPandas()
    assert _block_agreement(spark, sf001, out, "cluster") >= 0.80
    model, _ = load_model(spark, "kmeans")
    centres = np.array(model.stages[-1].clusterCenters())
    docs = read_table(spark, sf001, "doc_terms").toPandas().set_index("doc_id")
    x = docs.loc[out["doc_id"], [f"t{i:02d}" for i in range(1, 17)]].to_numpy()
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(2)
    assert (d.argmin(1) == out["cluster"].to_numpy()).all()
    assert np.allclose(d.min(1), out["distance"].to_numpy())


def test_gaussian_mixture_recovers_vocabulary_blocks(spark, sf001):
    out = training.gaussian_mixture(spark, sf001).toPandas()
    assert out["probability"].between(0, 1).all()
    assert _block_agreement(spark, sf001, out, "component") >= 0.60


def test_lda_recovers_topics(spark, sf001):
    out = training.lda_topics(spark, sf001).toPandas()
    assert len(out) == read_table(spark, sf001, "doc_terms").count()
    assert sorted(out["doc_index"]) == list(range(len(out)))
    assert (out.sort_values("doc_id")["doc_index"].to_numpy() == np.arange(len(out))).all()
    assert _block_agreement(spark, sf001, out, "topic") >= 0.70


def test_power_iteration_keeps_weight_inside_clusters(spark, sf001):
    out = training.power_iteration_clustering(spark, sf001)
    links = read_table(spark, sf001, "links").where("weight > 0 AND src != dst AND weight IS NOT NULL")
    c = out.select(F.col("id").alias("src"), F.col("cluster").alias("cs"))
    d = out.select(F.col("id").alias("dst"), F.col("cluster").alias("cd"))
    j = links.join(c, "src").join(d, "dst")
    inside = j.agg(F.sum(F.when(F.col("cs") == F.col("cd"), F.col("weight")).otherwise(0.0)) / F.sum("weight")).first()[0]
    assert inside >= 0.80
    vertices = links.select(F.col("src").alias("id")).union(links.select(F.col("dst").alias("id"))).distinct().count()
    assert out.count() == vertices


def test_als_fits_training_ratings(spark, sf001):
    out = training.als_ratings(spark, sf001)
    mse = out.agg(F.avg((F.col("prediction") - F.col("rating")) ** 2)).first()[0]
    assert mse <= 0.4
    assert out.select("user_id", "item_id").distinct().count() == out.count()


def test_train_and_apply_reuses_training_statistics(spark, sf001):
    out = training.train_and_apply(spark, sf001)
    assert out.count() == read_table(spark, sf001, "new_observations").count()
    model, _ = load_model(spark, "train_and_apply")
    obs = read_table(spark, sf001, "observations")
    scored = model.transform(obs).where(F.col("label").isNotNull() & F.col("prediction").isNotNull())
    acc = scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    assert acc >= 0.66


def test_score_with_saved_model_matches_model_before_saving(spark, sf001):
    training.train_evaluate_save_classifier(spark, sf001)
    stored = training.score_with_saved_model(spark, sf001).toPandas().set_index("obs_id")
    model, _ = load_model(spark, training._classifier_id(spark, sf001))
    again = model.transform(read_table(spark, sf001, "new_observations")).select("obs_id", "prediction").toPandas().set_index("obs_id")
    assert len(stored) == len(again)
    assert stored["prediction"].equals(again.loc[stored.index, "prediction"])


def test_compare_classifiers_on_one_split(spark, sf001):
    out = training.compare_classifiers(spark, sf001).toPandas().set_index("model_kind")
    assert len(out) == 6
    assert out["held_out_rows"].nunique() == 1
    for kind, row in out.iterrows():
        for c in ("accuracy", "roc_area", "pr_area"):
            assert 0.0 <= row[c] <= 1.0
        if kind != "naive_bayes":
            assert row["accuracy"] >= 0.66, kind


def test_compare_classifiers_holds_and_reads_rows_once(spark, tiny, monkeypatch):
    frame, held, scored = type(spark.range(1)), [], []
    persist, counts = frame.persist, training.metrics.confusion_counts
    monkeypatch.setattr(frame, "persist", lambda self, *a: held.append(self.columns) or persist(self, *a))
    monkeypatch.setattr(training.metrics, "confusion_counts", lambda df, *a, **b: scored.append(df) or counts(df, *a, **b))
    training.compare_classifiers(spark, tiny)
    # the shared training rows, and the margins' own columns of the support vector machine
    assert sorted(map(len, held)) == [5, 8]

    def scans(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("parquet")

    (df,) = scored
    assert scans(df) == scans(training.observations_with_row_id(spark, tiny))
