"""Each job against its reference SQL in DuckDB, on the sf0.01 tables and on the odd-rows tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck
from quarry.plans import etl, features, flagship, mining, monitoring, series, statistics

CASES = {
    "load_dataset_with_row_id": (etl.load_dataset_with_row_id, etl.LOAD_WITH_ROW_ID_SQL),
    "rename_column": (etl.rename_column, etl.RENAME_NAME_SQL),
    "select_label_features": (etl.select_label_features, etl.SELECT_LABEL_FEATURES_SQL),
    "filter_by_value": (etl.filter_by_value, etl.AMOUNT_AT_LEAST_100_SQL),
    "filter_missing": (etl.filter_missing, etl.PRESENT_NAMES_SQL),
    "fill_missing_constant": (etl.fill_missing_constant, etl.FILLED_CONSTANTS_SQL),
    "fill_missing_statistic": (etl.fill_missing_statistic, etl.FILLED_MEANS_SQL),
    "replace_with_constant": (etl.replace_with_constant, etl.MARKER_TO_ZERO_SQL),
    "replace_with_statistic": (etl.replace_with_statistic, etl.MARKER_TO_MEAN_SQL),
    "distinct_rows": (etl.distinct_rows, etl.DISTINCT_CONTENT_SQL),
    "random_sample": (etl.random_sample, etl.TEN_PERCENT_SAMPLE_SQL),
    "stratified_sample": (etl.stratified_sample, etl.X1_STRATA_SAMPLE_SQL),
    "train_test_split": (etl.train_test_split, etl.SEVENTY_THIRTY_SPLIT_SQL),
    "attach_columns": (etl.attach_columns, etl.SCALED_BESIDE_SOURCE_SQL),
    "with_hash_key": (etl.with_hash_key, etl.ID_MD5_SQL),
    "upsert_latest_observations": (etl.upsert_latest_observations, etl.LATEST_PER_OBS_ID_SQL),
    "prepare_training_table": (etl.prepare_training_table, etl.TRAINING_TABLE_SQL),
    "run_preparation_process": (etl.run_preparation_process, etl.PREPARED_ABOVE_AVERAGE_SQL),
    "profile_dataset_statistics": (etl.profile_dataset_statistics, etl.OBSERVATION_PROFILE_SQL),
    "preview_rows": (etl.preview_rows, etl.FIRST_100_PREVIEW_SQL),
    "sample_scored_rows": (etl.sample_scored_rows, etl.TEN_SEEDED_SCORED_ROWS_SQL),
    "save_keyed_results": (etl.save_keyed_results, etl.KEYED_SCORED_ROWS_SQL),
    "scan_key_range": (etl.scan_key_range, etl.FIRST_TO_LAST_RUN_SQL),
    "min_max_scale": (features.min_max_scale, features.UNIT_RANGE_SQL),
    "normalize_rows": (features.normalize_rows, features.L2_ROWS_SQL),
    "rescale": (features.rescale, features.LOG10_SHIFTED_SQL),
    "column_product": (features.column_product, features.X1_TIMES_X5_SQL),
    "bin_equal_width": (features.bin_equal_width, features.EQUAL_WIDTH_BINS_SQL),
    "bin_equal_frequency": (features.bin_equal_frequency, features.EQUAL_FREQUENCY_BINS_SQL),
    "clip_zscore": (features.clip_zscore, features.ZSCORE_CLAMPED_SQL),
    "clip_threshold": (features.clip_threshold, features.THRESHOLD_CLAMPED_SQL),
    "clip_percentile": (features.clip_percentile, features.PERCENTILE_CLAMPED_SQL),
    "histogram": (statistics.histogram, statistics.X4_HISTOGRAM_SQL),
    "percentile_profile": (statistics.percentile_profile, statistics.X4_PERCENTILES_SQL),
    "pearson_correlation": (statistics.pearson_correlation, statistics.X1_X2_PEARSON_SQL),
    "spearman_correlation": (statistics.spearman_correlation, statistics.X1_X4_SPEARMAN_SQL),
    "covariance": (statistics.covariance, statistics.X1_TARGET_COVARIANCE_SQL),
    "impurity": (statistics.impurity, statistics.GRADE_IMPURITY_SQL),
    "class_distribution": (statistics.class_distribution, statistics.PREDICTED_CLASS_COUNTS_SQL),
    "class_feature_profile": (statistics.class_feature_profile, statistics.CLASS_FEATURE_BINS_SQL),
    "class_feature_ranges": (statistics.class_feature_ranges, statistics.X5_LABEL3_RANGES_SQL),
    "prediction_histogram": (statistics.prediction_histogram, statistics.REGRESSION_PREDICTION_BINS_SQL),
    "binary_metrics": (statistics.binary_metrics, statistics.BINARY_AREAS_SQL),
    "confusion_counts": (statistics.confusion_counts, statistics.BINARY_CONFUSION_SQL),
    "multiclass_metrics": (statistics.multiclass_metrics, statistics.MULTICLASS_WEIGHTED_SQL),
    "regression_metrics": (statistics.regression_metrics, statistics.REGRESSION_ERRORS_SQL),
    "readings_regular_grid": (series.readings_regular_grid, series.DAILY_GRID_SQL),
    "pair_rules": (mining.pair_rules, mining.PAIR_RULES_SQL),
    "feature_drift_report": (monitoring.feature_drift_report, monitoring.FEATURE_DRIFT_SQL),
    "reevaluate_logged_runs": (monitoring.reevaluate_logged_runs, monitoring.RUNS_AGAIN_SQL),
    "customer_balance_histogram": (flagship.above_average_balance_histogram, flagship.ABOVE_AVERAGE_BALANCE_BINS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    job, sql = CASES[name]
    got = job(spark, data_dir)
    con = duck(data_dir)
    want = con.execute(sql).fetchall()
    assert_same_rows(got, want)
