"""Plan-level guards for large tables: Python only where intended, balanced range partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.functions import ranks
from quarry.plans import etl, features, mining, series, statistics

NO_PYTHON = [
    etl.load_dataset_with_row_id, etl.filter_missing, etl.fill_missing_statistic, etl.distinct_rows, etl.random_sample,
    etl.upsert_latest_observations, etl.import_delimited_dataset, features.min_max_scale, features.bin_equal_frequency,
    features.clip_percentile, features.pca_project, statistics.histogram, statistics.spearman_correlation,
    statistics.class_feature_profile, statistics.multiclass_metrics, mining.pair_rules, series.readings_regular_grid,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", NO_PYTHON, ids=lambda j: j.__name__)
def test_no_python_in_the_plan(spark, tiny, job):
    plan = _plan(job(spark, tiny))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "InPandas" not in plan


def test_python_only_for_series_fits(spark, tiny):
    assert "EvalPython" not in _plan(statistics.chi_square_independence(spark, tiny))
    assert "FlatMapGroupsInPandas" in _plan(series.arima_forecast(spark, tiny))


def test_filters_and_columns_reach_the_scan(spark, tiny):
    plan = _plan(etl.filter_by_value(spark, tiny))
    assert "PushedFilters: [IsNotNull(amount), GreaterThanOrEqual(amount,100.0)]" in plan
    assert "ReadSchema: struct<obs_id:bigint,site_code:string,qty:int,amount:double,loaded_at:timestamp>" in plan


def test_hot_value_is_spread_over_range_partitions(spark):
    # a third of the rows share one value; the tie-breaker must still split them
    df = spark.range(30000).select(F.when(F.col("id") % 3 == 0, F.lit(1.0)).otherwise(F.col("id").cast("double")).alias("v"))
    keys = [F.col("v").asc_nulls_first(), F.col("__quarry_tie").asc()]
    ordered = ranks._ordered(df.withColumn("__quarry_tie", F.monotonically_increasing_id()), keys, 8, index=True)
    sizes = [r["n"] for r in ordered.groupBy("__quarry_pid").agg(F.count(F.lit(1)).alias("n")).collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * 30000 / 8
