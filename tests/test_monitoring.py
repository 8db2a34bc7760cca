"""Suggestions, forecast quality, tuning and saved kinds, on small rows with known answers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import duck
from quarry.operators import drift, forecast, patterns
from quarry.operators.models import SAVABLE_KINDS
from quarry.plans import mining, monitoring, training


def test_suggestions_equal_brute_force(spark, tiny):
    baskets = mining._baskets(spark, tiny)
    rules = [(set(r["antecedent"]), r["consequent"], r["confidence"]) for r in mining.fp_growth_rules(spark, tiny).collect()]
    want = {}
    for r in baskets.collect():
        held = set(r["items"])
        for x, y, confidence in rules:
            if x <= held and y not in held:
                best, n = want.get((r["basket_id"], y), (0.0, 0))
                want[r["basket_id"], y] = (max(best, confidence), n + 1)
    got = {(r["basket_id"], r["item"]): (r["confidence"], r["rule_count"]) for r in mining.suggest_basket_items(spark, tiny).collect()}
    assert got == want and want


def test_suggestions_respect_case(spark):
    baskets = spark.createDataFrame([(1, ["tea", "BREAD"]), (2, ["tea", "bread"])], "basket_id long, items array<string>")
    rules = spark.createDataFrame([(["tea"], "bread", 0.5, 0.1)], "antecedent array<string>, consequent string, confidence double, support double")
    assert [tuple(r) for r in patterns.suggest_items(baskets, rules).collect()] == [(1, "bread", 0.5, 1)]


def _grid(spark, series):
    rows = [(code, i, float(v), False) for code, values in series.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "series_code string, step long, value double, filled boolean")


def test_fit_quality_by_status(spark):
    noisy = np.cumsum(np.random.default_rng(5).normal(size=40)) + 100
    grid = _grid(spark, {"short": [1, 2, 3], "line": range(9), "four": [1, 2, 5, 7], "noisy": noisy})
    got = {r["series_code"]: r for r in forecast.fit_quality(grid).collect()}
    assert {k: r["status"] for k, r in got.items()} == {"short": "too_short", "line": "singular", "four": "perfect", "noisy": "ok"}
    z = np.diff(noisy)
    phi, c = np.polyfit(z[:-1], z[1:], 1)
    sigma2 = np.mean((z[1:] - c - phi * z[:-1]) ** 2)
    want = (38, c, phi, sigma2, -19 * (np.log(2 * np.pi * sigma2) + 1))
    assert tuple(got["noisy"])[1:6] == pytest.approx(want)
    assert (got["four"]["residuals"], got["four"]["sigma2"], got["line"]["residuals"], got["line"]["c"]) == (2, None, 0, None)


def test_backtest_equals_forecast_of_shortened_series(spark):
    values = np.cumsum(np.random.default_rng(6).normal(size=30))
    rows = [("a", i, float(v), i in (22, 25)) for i, v in enumerate(values)]  # the last value before the test is a filled one
    grid = spark.createDataFrame(rows, "series_code string, step long, value double, filled boolean")
    got = forecast.backtest(grid).first()
    told = {r["step"]: r["forecast"] for r in forecast.arima_forecast(_grid(spark, {"a": values[:22]}), horizon=8).collect()}
    asked = [23, 24, 26, 27, 28, 29]
    assert (got["compared"], got["status"]) == (6, "ok")
    assert got["mae"] == pytest.approx(np.mean([abs(told[i] - values[i]) for i in asked]))
    assert got["naive_mae"] == pytest.approx(np.mean([abs(values[21] - values[i]) for i in asked]))


def test_no_drift_from_itself_and_none_without_values(spark):
    df = spark.createDataFrame([(float(i % 7), None) for i in range(50)], "x double, y double")
    x, y = sorted(drift.drift_report(df, df, ["x", "y"]).collect())
    assert tuple(x) == ("x", 0.0, 0.0, 0.0, 0.0) and tuple(y) == ("y", 1.0, 1.0, None, None)


def test_tuning_predicts_every_row_once(spark, tiny):
    got = training.tune_decision_tree(spark, tiny).collect()
    obs = spark.read.parquet(f"{tiny}/observations.parquet").dropna(subset=["label", *training.FEATURES_7])
    assert {r["held_out_rows"] for r in got} == {obs.count()}
    chosen = [r for r in got if r["chosen"]]
    assert len(chosen) == 1 and chosen[0]["accuracy"] == max(r["accuracy"] for r in got) >= 0.6


def test_every_saved_kind_scores_as_before_saving(spark, tiny):
    scored = training.score_all_saved_kinds(spark, tiny)
    same = F.col("prediction").eqNullSafe(F.col("before_save"))
    told = {r["model_kind"]: r for r in scored.groupBy("model_kind").agg(F.count_if(~same).alias("changed"), F.count("prediction").alias("n")).collect()}
    assert set(told) == set(SAVABLE_KINDS)
    assert all(r["changed"] == 0 and r["n"] > 0 for r in told.values())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_site_profiles_match_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in monitoring.grouped_table_statistics(spark, data_dir).collect()}
    want = {r[:2]: r[2:] for r in duck(data_dir).execute(monitoring.SITE_PROFILES_SQL).fetchall()}
    assert got.keys() == want.keys()
    pairs = [(key, a, b) for key, row in got.items() for a, b in zip(row, want[key])]
    assert [p for p in pairs if p[1] != p[2] and (None in p or not math.isclose(*p[1:], rel_tol=1e-9, abs_tol=1e-9))] == []
