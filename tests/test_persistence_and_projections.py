"""Saved models predict the same after loading; projections match NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.models import SAVABLE_KINDS, load_model
from quarry.plans import features, training
from quarry.plans.common import observations_with_row_id
from quarry.sources.tables import read_table

JOBS_BY_MODEL = {
    "logistic_regression": training.logistic_regression,
    "linear_svm": training.linear_svm,
    "naive_bayes": training.naive_bayes,
    "train_evaluate_save_classifier": training.train_evaluate_save_classifier,
    "random_forest_classifier": training.random_forest_classifier,
    "gbt_classifier": training.gbt_classifier,
    "linear_regression": training.linear_regression,
    "decision_tree_regressor": training.decision_tree_regressor,
    "random_forest_regressor": training.random_forest_regressor,
    "gbt_regressor": training.gbt_regressor,
    "isotonic_regression": training.isotonic_regression,
    "kmeans": training.kmeans,
    "gaussian_mixture": training.gaussian_mixture,
    "lda_topics": training.lda_topics,
    "als_ratings": training.als_ratings,
}


def _input_for(spark, data_dir, kind):
    if kind in ("kmeans", "gaussian_mixture", "lda_topics"):
        return read_table(spark, data_dir, "doc_terms")
    if kind == "als_ratings":
        return training.training_ratings(read_table(spark, data_dir, "ratings"))
    return read_table(spark, data_dir, "new_observations")


def test_all_fifteen_kinds_are_covered():
    kinds = set()
    assert len(JOBS_BY_MODEL) == len(SAVABLE_KINDS) == 15
    for name in JOBS_BY_MODEL:
        kinds.add("decision_tree_classifier" if name == "train_evaluate_save_classifier" else name)
    assert kinds == set(SAVABLE_KINDS)


@pytest.mark.parametrize("model_id", sorted(JOBS_BY_MODEL))
def test_saved_model_scores_like_the_fitted_one(spark, tiny, model_id, monkeypatch):
    fitted, save = {}, training.save_model

    def kept(spark, saved_id, kind, model, found):
        fitted[saved_id] = model
        return save(spark, saved_id, kind, model, found)

    monkeypatch.setattr(training, "save_model", kept)
    JOBS_BY_MODEL[model_id](spark, tiny)
    ((saved_id, before),) = fitted.items()
    assert saved_id.startswith(model_id)
    loaded, kind = load_model(spark, saved_id)
    assert kind in SAVABLE_KINDS
    data = _input_for(spark, tiny, kind)
    a = loaded.transform(data).toPandas()
    b = before.transform(data).toPandas()
    out = [c for c in a.columns if c in ("prediction", "topicDistribution", "probability")]
    assert out
    if kind == "als_ratings":  # factors are joined to the pairs, which leaves the order of rows open
        pair = ["user_id", "item_id"]
        a, b, out = a.sort_values(pair), b.sort_values(pair), [*pair, *out]
    for c in out:
        left, right = a[c].tolist(), b[c].tolist()
        assert [str(x) for x in left] == [str(x) for x in right]


def test_unknown_model_kind_fails(spark):
    with pytest.raises(KeyError):
        load_model(spark, "no_such_model")


def _complete(spark, data_dir):
    rows = observations_with_row_id(spark, data_dir).dropna(subset=["x1", "x2", "x3", "x4"])
    return rows.select("row_id", "x1", "x2", "x3", "x4").toPandas().sort_values("row_id")


def _signed(v):
    for j in range(v.shape[1]):
        if v[np.argmax(np.abs(v[:, j])), j] < 0:
            v[:, j] = -v[:, j]
    return v


def test_pca_matches_numpy(spark, sf001):
    got = features.pca_project(spark, sf001).toPandas().dropna().sort_values("row_id")
    x = _complete(spark, sf001)[["x1", "x2", "x3", "x4"]].to_numpy()
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    top = _signed(vecs[:, np.argsort(vals)[::-1][:2]])
    assert np.allclose(got[["pc_1", "pc_2"]].to_numpy(), x @ top, atol=1e-8)


def test_svd_matches_numpy(spark, sf001):
    got = features.svd_project(spark, sf001).toPandas().dropna().sort_values("row_id")
    x = _complete(spark, sf001)[["x1", "x2", "x3", "x4"]].to_numpy()
    _, s, vt = np.linalg.svd(x, full_matrices=False)
    v = _signed(vt.T[:, :2].copy())
    assert np.allclose(got[["sv_1", "sv_2"]].to_numpy(), x @ v, atol=1e-8)
    u_sigma = (np.linalg.svd(x, full_matrices=False)[0][:, :2] * s[:2])
    assert np.allclose(np.abs(got[["sv_1", "sv_2"]].to_numpy()), np.abs(u_sigma), atol=1e-8)


def test_projection_keeps_null_rows(spark, sf001):
    got = features.pca_project(spark, sf001)
    obs = observations_with_row_id(spark, sf001)
    nulls = obs.where(F.col("x2").isNull() | F.col("x3").isNull() | F.col("x4").isNull() | F.col("x1").isNull()).count()
    assert got.where(F.col("pc_1").isNull()).count() == nulls
    assert got.count() == obs.count()


def test_chi_square_select_prefers_dependent_features(spark, sf001):
    ranking = {r["feature"]: r for r in features.chi_square_select(spark, sf001).collect()}
    assert sorted(r["rank"] for r in ranking.values()) == [1, 2, 3, 4]
    assert not ranking["region_code"]["selected"]
    kept = features.chi_square_selected_table(spark, sf001).columns
    chosen = [f for f, r in ranking.items() if r["selected"]]
    assert all(f in kept for f in chosen) and len([f for f in ("grade", "channel", "region_code", "x5") if f in kept]) == 2
