"""Hand-sized inputs with values worked out by hand or with NumPy."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.distributions import chi2_upper_tail, ks_p_value
from quarry.functions.ranks import with_position, with_row_id
from quarry.operators import clean, features, metrics, patterns, sampling, stats
from quarry.operators.models import fit_supervised, linear_weights

X = [1.0, 2.0, 3.0, 4.0, 10.0]


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def xs(spark, values=X):
    return frame(spark, [(i + 1, v) for i, v in enumerate(values)], "row_id long, x double")


def col(df, name="x", order="row_id"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_fill_mean_truncates_for_integers(spark):
    df = frame(spark, [(1, 1), (2, 2), (3, None)], "row_id long, q int")
    assert col(clean.fill_missing_statistic(df, ["q"], "mean"), "q") == [1, 2, 1]


def test_missing_tokens_and_blank_words(spark):
    # made-up names that exercise every missing-value token
    names = [None, "", "  ", "null", "NULL", '""', "''", " null", "Null", "pump"]
    df = frame(spark, [(i, n) for i, n in enumerate(names)], "row_id long, name string")
    kept = col(clean.filter_missing(df, "name", "!="), "name")
    assert kept == ['""', "''", " null", "Null", "pump"]
    dropped = col(clean.filter_missing(df, "name", "="), "name")
    assert dropped == [None, "", "  ", "null", "NULL"]
    filled = col(clean.fill_missing_constant(df, {"name": "unknown"}), "name")
    assert filled == ["unknown", "unknown", "  ", "unknown", "unknown", "unknown", "unknown", " null", "Null", "pump"]


def test_strata_are_right_closed(spark):
    out = sampling.stratified_sample(xs(spark), "x", 3, 1.0, seed=0)
    assert col(out, "stratum") == [1, 1, 1, 1, 3]


def test_min_max_and_constant_column(spark):
    df = xs(spark).withColumn("c", F.lit(2.0))
    out = features.min_max_scale(df, ["x", "c"])
    assert np.allclose(col(out), [0, 1 / 9, 2 / 9, 1 / 3, 1])
    assert col(out, "c") == [0.0] * 5


@pytest.mark.parametrize("p,expected", [(1.0, (3 / 7, -4 / 7)), (2.0, (0.6, -0.8)), (math.inf, (0.75, -1.0))])
def test_row_norms(spark, p, expected):
    df = frame(spark, [(1, 3.0, -4.0), (2, 0.0, 0.0)], "row_id long, a double, b double")
    out = features.normalize_rows(df, ["a", "b"], p).orderBy("row_id").collect()
    assert np.allclose((out[0]["a"], out[0]["b"]), expected)
    assert (out[1]["a"], out[1]["b"]) == (0.0, 0.0)


def test_abs_rescale_shifts_by_twice_the_minimum(spark):
    out = features.rescale(xs(spark, [-2.0, 0.0, 5.0]), ["x"], "abs")
    assert col(out) == [2.0, 4.0, 9.0]


def test_equal_width_bins(spark):
    assert col(features.bin_equal_width(xs(spark), ["x"], 4)) == [0, 0, 0, 1, 3]


def test_equal_frequency_bins_follow_rank_formula(spark):
    df = xs(spark, [float(v) for v in range(1, 11)])
    assert col(features.bin_equal_frequency(df, ["x"], 4)) == [0, 0, 0, 1, 1, 2, 2, 2, 3, 3]


def test_zscore_and_percentile_clips(spark):
    assert np.allclose(col(features.clip_zscore(xs(spark), ["x"], 1.0)), [1, 2, 3, 4, 7.535534], atol=1e-6)
    assert col(features.clip_percentile(xs(spark), ["x"], 0.2, 0.6)) == [2, 2, 3, 4, 4]


def test_threshold_clip_keeps_null(spark):
    df = frame(spark, [(1, -5.0), (2, None), (3, 50.0)], "row_id long, x double")
    assert col(features.clip_threshold(df, ["x"], 0.0, 10.0)) == [0.0, None, 10.0]


def test_table_statistics(spark):
    row = stats.table_statistics(xs(spark), ["x"]).first()
    assert row["mean"] == 4.0 and math.isclose(row["variance"], 12.5) and math.isclose(row["stddev"], 3.535534, rel_tol=1e-6)


def test_histogram_bins(spark):
    out = stats.histogram(xs(spark), "x", 3).orderBy("bin").collect()
    assert [r["count"] for r in out] == [3, 1, 1]
    assert [r["lower"] for r in out] + [out[-1]["upper"]] == [1.0, 4.0, 7.0, 10.0]
    const = stats.histogram(xs(spark, [5.0, 5.0]), "x", 10).collect()
    assert [(r["bin"], r["lower"], r["upper"], r["count"]) for r in const] == [(0, 5.0, 5.0, 2)]


def test_percentiles_by_rank(spark):
    out = {r["p"]: r["value"] for r in stats.percentile_profile(xs(spark, [float(v) for v in range(1, 151)]), "x").collect()}
    assert (out[1], out[50], out[99], out[100]) == (1.0, 75.0, 148.0, 150.0)
    assert len(out) == 100


def test_impurity_example_both_baselines(spark):
    df = frame(spark, list(zip([0, 0, 1, 1, 2, 2, 3, 3], [0, 0, 0, 0, 1, 1, 1, 1])), "f int, y int")
    r = stats.impurity(df, "y", "f").first()
    assert np.allclose([r.gini, r.entropy, r.gini_gain, r.info_gain, r.gain_ratio], [0.75, 2, 0.5, 1, 0.5])
    r = stats.impurity(df, "y", "f", baseline="feature").first()
    assert np.allclose([r.gini_gain, r.info_gain, r.gain_ratio], [0.75, 2, 1])
    with pytest.raises(ValueError):
        stats.impurity(frame(spark, [(1, 0), (2, 1)], "f int, y int"), "y", "f")


def test_chi_square_goodness_of_fit(spark):
    counts = frame(spark, [(10.0, 1.0), (20.0, 2.0), (30.0, 3.0)], "observed double, expected double")
    u = stats.chi_square_uniform(counts).first()
    assert math.isclose(u.statistic, 10.0) and u.dof == 2 and math.isclose(u.p_value, 0.006738, rel_tol=1e-3) and not u.uniform
    e = stats.chi_square_expected(counts).first()
    assert abs(e.statistic) < 1e-12 and math.isclose(e.p_value, 1.0) and e.consistent


def test_chi2_tail_against_closed_forms(spark):
    for x in (0.1, 1.0, 3.7, 12.0):
        assert math.isclose(chi2_upper_tail(spark, x, 2), math.exp(-x / 2), rel_tol=1e-10)
        assert math.isclose(chi2_upper_tail(spark, x, 1), math.erfc(math.sqrt(x / 2)), rel_tol=1e-9)
    assert chi2_upper_tail(spark, 5.0, 0) == 1.0
    for dof in (10**8, 10**9):
        assert abs(chi2_upper_tail(spark, float(dof), dof) - 0.5) < 1e-4


def test_ks_p_value_of_very_large_samples(spark):
    # the limit distribution has its 5% point at 1.3581
    n = 1 << 33
    assert abs(ks_p_value(spark, 1.3581 / math.sqrt(n), n) - 0.05) < 1e-4


def test_chi_square_independence_matches_numpy(spark):
    rng = np.random.default_rng(3)
    f = rng.integers(0, 3, 400)
    y = (rng.random(400) < 0.3 + 0.2 * f).astype(float)
    df = frame(spark, [(float(a), float(b)) for a, b in zip(f, y)], "f double, y double")
    r = stats.chi_square_independence(df, "y", ["f"]).first()
    table = np.array([[((f == i) & (y == j)).sum() for j in (0, 1)] for i in range(3)], dtype=float)
    expected = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / table.sum()
    assert math.isclose(r.statistic, ((table - expected) ** 2 / expected).sum(), rel_tol=1e-9)
    assert r.dof == 2 and math.isclose(r.p_value, math.exp(-r.statistic / 2), rel_tol=1e-9)


def test_ks_example(spark):
    r = stats.ks_normality(xs(spark), "x").first()
    assert math.isclose(r.statistic, 0.3, abs_tol=1e-3) and math.isclose(r.p_value, 0.664, abs_tol=1e-3) and r.normal


def test_binary_areas_example(spark):
    rows = [(1.0, 1.0)] * 3 + [(1.0, 0.0)] + [(0.0, 1.0)] * 2 + [(0.0, 0.0)] * 4
    r = metrics.binary_metrics(frame(spark, rows, "prediction double, label double")).first()
    assert math.isclose(r.roc_area, 0.7) and math.isclose(r.pr_area, 0.7) and r.rows == 10
    c = metrics.confusion_counts(frame(spark, rows, "prediction double, label double")).first()
    assert (c.tp, c.fp, c.fn, c.tn) == (3, 1, 2, 4)


def test_regression_errors_example(spark):
    df = frame(spark, [(2.0, 1.0), (2.0, 2.0), (5.0, 3.0)], "prediction double, label double")
    r = metrics.regression_metrics(df).first()
    assert np.allclose([r.mse, r.rmse, r.mae, r.r2, r.explained_variance], [5 / 3, 1.290994, 1, -1.5, 3], atol=1e-6)


def test_gradient_descent_examples(spark):
    svm = fit_supervised(frame(spark, [(0.0, -1.0), (1.0, 2.0)], "label double, x double"), "linear_svm", ["x"], "label",
                         iterations=2, step=0.1, reg=0.5)
    assert math.isclose(linear_weights(svm)[0][1], 0.250763, rel_tol=1e-5)
    data = frame(spark, [(2.0, 1.0), (4.0, 2.0)], "label double, x double")
    one = fit_supervised(data, "linear_regression", ["x"], "label", iterations=1, step=0.1)
    two = fit_supervised(data, "linear_regression", ["x"], "label", iterations=2, step=0.1)
    assert math.isclose(linear_weights(one)[0][1], 0.5) and math.isclose(linear_weights(two)[0][1], 0.765165, rel_tol=1e-5)


def test_positions_are_dense_and_ordered_under_heavy_ties(spark):
    # one value holds a third of the rows: the tie-breaker must still spread it
    values = [7.0] * 300 + [float(i) for i in range(600)]
    df = frame(spark, [(v,) for v in values], "v double").repartition(5)
    ranked = with_position(df, ["v"], name="pos", num_partitions=6).toPandas().sort_values("pos")
    assert list(ranked["pos"]) == list(range(900))
    assert list(ranked["v"]) == sorted(values)
    ids = with_row_id(df, ["v"]).toPandas()
    assert sorted(ids["row_id"]) == list(range(1, 901))


def test_split_is_independent_of_partitioning(spark):
    df = frame(spark, [(i,) for i in range(1, 2001)], "row_id long")
    a = {r[0] for r in sampling.random_sample(df, 0.3, seed=9).collect()}
    b = {r[0] for r in sampling.random_sample(df.repartition(7), 0.3, seed=9).collect()}
    assert a == b and abs(len(a) - 600) <= 5 * math.sqrt(2000 * 0.21) + 1


def test_distinct_rows_ignore_id_and_keep_smallest(spark):
    df = frame(spark, [(3, "a", None), (1, "a", None), (2, "b", 1.0), (4, "a", 2.0)], "row_id long, s string, v double")
    out = sorted(tuple(r) for r in clean.distinct_rows(df).collect())
    assert out == [(1, "a", None), (2, "b", 1.0), (4, "a", 2.0)]


def test_latest_per_key_is_order_independent(spark):
    rows = [(1, 10, "x"), (1, 20, "y"), (1, 20, "z"), (2, 5, "w")]
    df = frame(spark, rows, "k long, t long, v string")
    a = sorted(tuple(r) for r in clean.latest_per_key(df, "k", ["t"]).collect())
    b = sorted(tuple(r) for r in clean.latest_per_key(frame(spark, rows[::-1], "k long, t long, v string"), "k", ["t"]).collect())
    assert a == b == [(1, 20, "z"), (2, 5, "w")]


def test_rename_rules(spark):
    df = xs(spark)
    assert clean.rename_column(df, "nope", "y").columns == ["row_id", "x"]
    assert clean.rename_column(df, "x", "y").columns == ["row_id", "y"]
    with pytest.raises(ValueError):
        clean.rename_column(df, "x", "row_id")


def test_filter_operators(spark):
    df = xs(spark)
    assert col(clean.filter_by_value(df, "x", ">=", "3")) == [3.0, 4.0, 10.0]
    assert col(clean.filter_by_value(df, "x", "<>", "3")) == [1.0, 2.0, 4.0, 10.0]
    with pytest.raises(ValueError):
        clean.filter_by_value(df, "x", "; DROP", "1")
    assert col(clean.filter_by_statistic(df, "x", ">", "mean")) == [10.0]


def test_attach_rejects_repeated_ids(spark):
    left = frame(spark, [(1, "a"), (1, "b")], "row_id long, s string")
    right = frame(spark, [(1, 2.0)], "row_id long, v double")
    with pytest.raises(ValueError):
        clean.attach_columns(left, right)


def test_read_delimited_strips_quotes_and_pads_short_rows(spark, tmp_path):
    from quarry.sources.delimited import read_delimited

    # made-up upload: quoted fields, a short row and an empty numeric field
    path = tmp_path / "upload.txt"
    path.write_text("name|qty|price\n'pump a'|3|1.5\nvalve|7\n'gauge'||2.25\n", encoding="utf-8")
    df = read_delimited(spark, str(path), ["name", "qty", "price"], ["string", "int", "double"], delimiter="|", header=True)
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("gauge", None, 2.25), ("pump a", 3, 1.5), ("valve", 7, None)]


def test_hash_key_is_md5_of_big_endian_long(spark):
    import hashlib
    import struct

    from quarry.functions.hashing import md5_of_long

    ids = [0, 1, 12345, -7, 2**62]
    got = {r["i"]: r["h"] for r in frame(spark, [(i,) for i in ids], "i long").select("i", md5_of_long("i").alias("h")).collect()}
    assert got == {i: hashlib.md5(struct.pack(">q", i)).hexdigest() for i in ids}


def test_areas_from_counts_agree_with_the_aggregate(spark):
    rows = [(1.0, 1.0)] * 3 + [(1.0, 0.0)] + [(0.0, 1.0)] * 2 + [(0.0, 0.0)] * 4
    r = metrics.binary_metrics(frame(spark, rows, "prediction double, label double")).first()
    a = metrics.areas_of(3, 1, 2, 4)
    assert math.isclose(a["roc_area"], r.roc_area) and math.isclose(a["pr_area"], r.pr_area) and a["rows"] == r.rows
    assert metrics.areas_of(3, 0, 2, 0)["roc_area"] is None


def test_loaded_ids_follow_the_input_version(spark, tmp_path):
    from quarry.sources.tables import load_with_row_id

    folder = str(tmp_path / "events")
    frame(spark, [(3, "c"), (1, "a")], "t long, s string").write.parquet(folder + "/part=1")
    first = [tuple(r) for r in load_with_row_id(spark, folder, ["t"]).orderBy("row_id").select("row_id", "t", "s").collect()]
    assert first == [(1, 1, "a"), (2, 3, "c")]
    again = [tuple(r) for r in load_with_row_id(spark, folder, ["t"]).orderBy("row_id").select("row_id", "t", "s").collect()]
    assert again == first
    frame(spark, [(2, "b")], "t long, s string").write.parquet(folder + "/part=2")
    grown = [tuple(r) for r in load_with_row_id(spark, folder, ["t"]).orderBy("row_id").select("row_id", "t", "s").collect()]
    assert grown == [(1, 1, "a"), (2, 2, "b"), (3, 3, "c")]


def test_fill_modes_null_and_empty(spark):
    df = frame(spark, [(1, None), (2, ""), (3, "null"), (4, "x")], "row_id long, s string")
    assert col(clean.fill_missing_constant(df, {"s": "?"}, mode="null"), "s") == ["?", "", "null", "x"]
    assert col(clean.fill_missing_constant(df, {"s": "?"}, mode="empty"), "s") == [None, "?", "?", "x"]
    with pytest.raises(ValueError):
        clean.fill_missing_constant(df, {"s": "?"}, mode="blank")


def test_statistics_of_text_columns_use_numeric_values(spark):
    df = frame(spark, [(1, "2"), (2, "4"), (3, None), (4, "n/a")], "row_id long, s string")
    assert col(clean.fill_missing_statistic(df, ["s"], "mean", mode="null"), "s") == ["2", "4", "3.0", "n/a"]


def test_log_of_a_zero_minimum_is_null_not_infinite(spark):
    out = col(features.rescale(xs(spark, [0.0, 1.0, 100.0]), ["x"], "log10"))
    assert out == [None, 0.0, 2.0]
    assert col(features.rescale(xs(spark, [0.0, 3.0]), ["x"], "ln1p"))[0] == 0.0


def test_percentile_clip_caps_the_upper_index(spark):
    assert col(features.clip_percentile(xs(spark), ["x"], 0.0, 1.0)) == X


def test_correlation_bands_close_both_ends(spark):
    r = stats.pearson_correlation(frame(spark, [(1.0, 2.0), (2.0, 4.0), (3.0, 6.0)], "a double, b double"), "a", "b").first()
    assert math.isclose(r.coefficient, 1.0) and r.band == "very strong positive"
    r = stats.pearson_correlation(frame(spark, [(1.0, -2.0), (2.0, -4.0), (3.0, -6.0)], "a double, b double"), "a", "b").first()
    assert math.isclose(r.coefficient, -1.0) and r.band == "very strong negative"
    r = stats.pearson_correlation(frame(spark, [(1.0, 5.0), (2.0, 5.0)], "a double, b double"), "a", "b").first()
    assert r.coefficient is None and r.band is None
    r = stats.spearman_correlation(frame(spark, [(1.0, 1.0), (1.0, 2.0), (2.0, 3.0)], "a double, b double"), "a", "b").first()
    assert math.isclose(r.coefficient, 0.8660254037844387)
    c = stats.covariance(frame(spark, [(1.0, 2.0)], "a double, b double"), "a", "b").first()
    assert c.covariance is None and c.relation is None


def test_class_ranges_last_bin_is_open(spark):
    from quarry.operators.profiles import class_feature_ranges

    df = frame(spark, [(0.0, 1.0), (0.0, 2.0), (1.0, 3.0), (1.0, 3.0)], "y double, x double")
    out = {(r.bin, r.label): (r.lower, r.upper, r["count"]) for r in class_feature_ranges(df, "y", "x").collect()}
    assert out[(0, 0.0)] == (1.0, 2.0, 1) and out[(2, 1.0)] == (3.0, None, 2) and out[(2, 0.0)] == (3.0, None, 0)


def test_command_line_lists_every_job():
    from quarry.cli import jobs

    table = jobs()
    assert "gbt_classifier" in table and "region_counts" not in table and len(table) >= 85


def test_pairs_of_large_baskets_come_in_stretches(spark):
    baskets = [list("abcdefghij"), list("abc"), ["a"], [], list("abcdefgh"), list("abcd")]
    df = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    want = sorted(pair for b in baskets for pair in itertools.combinations(b, 2))
    for together in (1, 3, 4, 100):
        assert sorted(tuple(r) for r in patterns.item_pairs(df, together=together).collect()) == want
    one = spark.range(1).select(F.transform(F.sequence(F.lit(1), F.lit(3000)), lambda i: i.cast("string")).alias("items"))
    assert patterns.item_pairs(one).count() == 3000 * 2999 // 2


def test_ranks_of_frequent_values_are_the_same(spark, monkeypatch):
    df = frame(spark, [(float(i % 7 if i % 3 else 0), float(i * i % 11)) for i in range(400)], "a double, b double")
    plain = stats.spearman_correlation(df, "a", "b").first()
    monkeypatch.setattr(stats, "FREQUENT", 50)
    assert abs(stats.spearman_correlation(df, "a", "b").first()["coefficient"] - plain["coefficient"]) < 1e-12
