"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import normalized_rows
from quarry.operators import clean, features, metrics, patterns, stats
from quarry.sources.tables import read_table

OPERATIONS = {
    "distinct_rows": lambda df: clean.distinct_rows(df.withColumn("row_id", F.col("obs_id")), "row_id"),
    "latest_per_key": lambda df: clean.latest_per_key(df, "obs_id", ["loaded_at"]),
    "bin_equal_frequency": lambda df: features.bin_equal_frequency(df.select("obs_id", "x4", "amount"), ["x4", "amount"], 10, id_col="obs_id"),
    "clip_percentile": lambda df: features.clip_percentile(df.select("obs_id", "amount"), ["amount"], 0.05, 0.95),
    "percentile_profile": lambda df: stats.percentile_profile(df, "x4"),
    "spearman": lambda df: stats.spearman_correlation(df, "x1", "x4"),
    "chi_square": lambda df: stats.chi_square_independence(df, "label", ["grade", "channel"]),
    "multiclass": lambda df: metrics.multiclass_metrics(df.withColumn("prediction", F.col("label3")), "prediction", "label"),
}


@pytest.mark.parametrize("name", sorted(OPERATIONS))
def test_same_result_after_repartition(spark, odd, name):
    obs = read_table(spark, odd, "observations")
    op = OPERATIONS[name]
    a = normalized_rows([tuple(r) for r in op(obs).collect()])
    b = normalized_rows([tuple(r) for r in op(obs.repartition(13, "site_code")).collect()])
    assert a == b


def test_pair_rules_after_repartition(spark, odd):
    baskets = read_table(spark, odd, "baskets")
    a = normalized_rows([tuple(r) for r in patterns.pair_rules(patterns.basket_items(baskets), 0.3).collect()])
    b = normalized_rows([tuple(r) for r in patterns.pair_rules(patterns.basket_items(baskets.repartition(5)), 0.3).collect()])
    assert a == b
