"""The distributed isotonic fit against Spark's own, whatever the number of values per task."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import functions as F

from quarry.operators import isotonic
from quarry.operators.models import fit_supervised


def made(spark, kind):
    random = np.random.default_rng(1)
    x = random.integers(0, 150, 600) / 4
    y = {"rising": x**1.5, "noisy": x + random.normal(size=600) * 9, "falling": -x, "steps": x % 9 + x // 9}[kind]
    rows = [*zip(x.tolist(), y.tolist()), (None, 1.0), (2.0, None)]
    return spark.createDataFrame(rows, "x double, y double").repartition(4)


@pytest.mark.parametrize("task_values", [1 << 20, 7])
@pytest.mark.parametrize("kind", ["rising", "noisy", "falling", "steps"])
def test_same_curve_as_one_machine_fits(spark, kind, task_values):
    df = made(spark, kind)
    blocks = isotonic.isotonic_blocks(df, "x", "y", task_values=task_values).toPandas().sort_values("first")
    assert (blocks["first"].to_numpy()[1:] > blocks["last"].to_numpy()[:-1]).all()
    whole = df.dropna()
    want = IsotonicRegression(featuresCol="x", labelCol="y").fit(whole).transform(whole.select("x").distinct()).toPandas()
    got = np.interp(want["x"], blocks[["first", "last"]].to_numpy().ravel(), blocks["fitted"].repeat(2))
    assert np.allclose(got, want["prediction"], rtol=1e-9, atol=1e-9)


@pytest.mark.parametrize("rising", [True, False])
def test_saved_curve_is_read_in_slices(spark, tmp_path, monkeypatch, rising):
    df = made(spark, "noisy")
    model = fit_supervised(df, "isotonic_regression", ["x"], "y", isotonic=rising)
    asked = spark.createDataFrame([(i / 8 - 2,) for i in range(330)] + [(None,)], "x double")
    whole = model.transform(asked).toPandas()
    model.write().save(str(tmp_path / "m"))
    monkeypatch.setattr(isotonic, "SENT_BLOCKS", 3)
    again = PipelineModel.load(str(tmp_path / "m")).transform(asked).toPandas()
    key = ["x"]
    assert whole.sort_values(key).reset_index(drop=True).equals(again.sort_values(key).reset_index(drop=True)) and len(again) == 331
    want = IsotonicRegression(isotonic=rising, featuresCol="x", labelCol="y").fit(df.dropna()).transform(asked.dropna()).toPandas()
    assert np.allclose(whole["prediction"].dropna(), want["prediction"]) and whole["prediction"].isna().sum() == 1


def test_nothing_to_learn_predicts_null(spark):
    model = fit_supervised(spark.createDataFrame([(1.0, None)], "x double, y double"), "isotonic_regression", ["x"], "y")
    assert model.transform(spark.range(3).select(F.col("id").cast("double").alias("x"))).where("prediction is not null").count() == 0
