"""Profiling, hypothesis-test and evaluation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import clean, features, metrics, profiles, stats
from quarry.plans.common import CLASSIFICATION_TASKS, observations, scored_runs
from quarry.sources.tables import read_table


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """x4 in ten equal-width bins, empty bins included."""
    return stats.histogram(observations(spark, data_dir), "x4", 10)


def percentile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1st to 100th percentile values of x4 by rank."""
    return stats.percentile_profile(observations(spark, data_dir), "x4")


def pearson_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of x1 and x2 with its strength band."""
    return stats.pearson_correlation(observations(spark, data_dir), "x1", "x2")


def spearman_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman rank correlation of x1 and x4 with its strength band."""
    return stats.spearman_correlation(observations(spark, data_dir), "x1", "x4")


def covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample covariance of x1 and target."""
    return stats.covariance(observations(spark, data_dir), "x1", "target")


def impurity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini, entropy and gains of grade about the label."""
    return stats.impurity(observations(spark, data_dir), "label", "grade")


def chi_square_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square tests of grade, channel and region_code against the label."""
    return stats.chi_square_independence(observations(spark, data_dir), "label", ["grade", "channel", "region_code"])


def region_counts(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Rows per non-NULL region code of ``table``."""
    return (
        read_table(spark, data_dir, table)
        .where(F.col("region_code").isNotNull())
        .groupBy("region_code")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def chi_square_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Are observations spread evenly over region codes?"""
    counts = region_counts(spark, data_dir, "observations").select(F.col("n").alias("observed"))
    return stats.chi_square_uniform(counts, "observed")


def chi_square_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do observations follow the region mix of the new batch?"""
    obs = region_counts(spark, data_dir, "observations").withColumnRenamed("n", "observed")
    new = region_counts(spark, data_dir, "new_observations").withColumnRenamed("n", "expected")
    both = obs.join(new, "region_code", "full_outer").select(
        F.coalesce("observed", F.lit(0)).alias("observed"), F.coalesce("expected", F.lit(0)).alias("expected")
    )
    return stats.chi_square_expected(both)


def ks_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kolmogorov-Smirnov test of x1 against a fitted normal."""
    return stats.ks_normality(observations(spark, data_dir), "x1")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per predicted class for every classification run."""
    return profiles.class_distribution(scored_runs(spark, data_dir, CLASSIFICATION_TASKS), "prediction", "run_id")


def class_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per classification run and feature x1..x4, counts by predicted class in three bins."""
    runs = scored_runs(spark, data_dir, CLASSIFICATION_TASKS).select("run_id", "obs_id", "prediction")
    # only the columns the profile uses are read; ties on loaded_at are broken by them
    needed = observations(spark, data_dir).select("obs_id", "loaded_at", "x1", "x2", "x3", "x4")
    latest = clean.latest_per_key(needed, "obs_id", ["loaded_at"]).select("obs_id", "x1", "x2", "x3", "x4")
    joined = runs.join(latest, "obs_id")
    return profiles.class_feature_profile(joined, ["x1", "x2", "x3", "x4"], "prediction", "run_id", bins=3)


def class_feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """label3 counts in up to ten ranges of x5."""
    return profiles.class_feature_ranges(observations(spark, data_dir), "label3", "x5", 10)


def prediction_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of predictions for every regression run."""
    return profiles.prediction_histogram(scored_runs(spark, data_dir, "regression"), "prediction", "run_id", 10)


def _labelled(spark: SparkSession, data_dir: str, task: str) -> DataFrame:
    return scored_runs(spark, data_dir, task).where(F.col("label").isNotNull())


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC and PR areas of every binary run."""
    return metrics.binary_metrics(_labelled(spark, data_dir, "binary"), group="run_id")


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of every binary run."""
    return metrics.confusion_counts(_labelled(spark, data_dir, "binary"), group="run_id")


def multiclass_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted metrics of every multiclass run."""
    return metrics.multiclass_metrics(_labelled(spark, data_dir, "multiclass"), group="run_id")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error metrics of every regression run."""
    return metrics.regression_metrics(_labelled(spark, data_dir, "regression"), group="run_id")


def binned_feature_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """x1..x5 binned into five equal-width bins, each tested against the label."""
    cols = ["x1", "x2", "x3", "x4", "x5"]
    binned = features.bin_equal_width(observations(spark, data_dir).select("label", *cols), cols, 5)
    return stats.chi_square_independence(binned, "label", cols)


# Reference SQL (DuckDB) stating what the jobs above return; tests compare each job with it.
X4_HISTOGRAM_SQL = """WITH v AS (SELECT x4 AS x FROM observations WHERE x4 IS NOT NULL),
s AS (SELECT min(x) lo, max(x) hi, count(*) n FROM v),
b AS (SELECT CAST(least(floor((x - lo) / (hi - lo) * 10.0), 9) AS INTEGER) AS bin FROM v, s WHERE hi > lo),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(10))
SELECT g.bin, lo + g.bin * (hi - lo) / 10.0 AS lower, lo + (g.bin + 1) * (hi - lo) / 10.0 AS upper,
  CAST(count(b.bin) AS BIGINT) AS count
FROM g CROSS JOIN s LEFT JOIN b ON b.bin = g.bin WHERE s.hi > s.lo GROUP BY g.bin, lo, hi
UNION ALL SELECT 0, lo, hi, n FROM s WHERE hi = lo"""

X4_PERCENTILES_SQL = """WITH v AS (SELECT x4 AS value, row_number() OVER (ORDER BY x4) AS rk, count(*) OVER () AS n
  FROM observations WHERE x4 IS NOT NULL)
SELECT CAST(p.range AS INTEGER) AS p, v.value FROM range(1, 101) p JOIN v ON v.rk = (p.range * v.n) // 100 WHERE v.n > 100
UNION ALL SELECT CAST(rk AS INTEGER), value FROM v WHERE n <= 100"""

_BAND = """CASE WHEN c IS NULL THEN NULL WHEN c >= 0.8 THEN 'very strong positive' WHEN c >= 0.6 THEN 'strong positive'
  WHEN c >= 0.4 THEN 'moderate positive' WHEN c >= 0.2 THEN 'weak positive' WHEN c >= 0.0 THEN 'very weak positive'
  WHEN c >= -0.2 THEN 'very weak negative' WHEN c >= -0.4 THEN 'weak negative' WHEN c >= -0.6 THEN 'moderate negative'
  WHEN c >= -0.8 THEN 'strong negative' ELSE 'very strong negative' END"""

X1_X2_PEARSON_SQL = f"""WITH a AS (SELECT CASE WHEN count(*) >= 2 AND var_samp(x1) > 0 AND var_samp(x2) > 0 THEN corr(x1, x2) END AS c
  FROM observations WHERE x1 IS NOT NULL AND x2 IS NOT NULL)
SELECT 'x1' AS col_1, 'x2' AS col_2, c AS coefficient, {_BAND} AS band FROM a"""

X1_X4_SPEARMAN_SQL = f"""WITH v AS (SELECT x1, x4 FROM observations WHERE x1 IS NOT NULL AND x4 IS NOT NULL),
r AS (SELECT rank() OVER (ORDER BY x1) + (count(*) OVER (PARTITION BY x1) - 1) / 2.0 AS r1,
             rank() OVER (ORDER BY x4) + (count(*) OVER (PARTITION BY x4) - 1) / 2.0 AS r4 FROM v),
a AS (SELECT CASE WHEN count(*) >= 2 AND var_samp(r1) > 0 AND var_samp(r4) > 0 THEN corr(r1, r4) END AS c FROM r)
SELECT 'x1' AS col_1, 'x4' AS col_2, c AS coefficient, {_BAND} AS band FROM a"""

X1_TARGET_COVARIANCE_SQL = """WITH a AS (SELECT CASE WHEN count(*) >= 2 THEN covar_samp(x1, target) END AS c
  FROM observations WHERE x1 IS NOT NULL AND target IS NOT NULL)
SELECT 'x1' AS col_1, 'target' AS col_2, c AS covariance,
  CASE WHEN c IS NULL THEN NULL WHEN c > 0 THEN 'positive' WHEN c < 0 THEN 'negative' ELSE 'independent' END AS relation FROM a"""

GRADE_IMPURITY_SQL = """WITH v AS (SELECT grade AS x, label AS y FROM observations WHERE grade IS NOT NULL AND label IS NOT NULL),
n AS (SELECT count(*) * 1.0 AS n FROM v),
px AS (SELECT x, count(*) * 1.0 AS c FROM v GROUP BY x),
py AS (SELECT y, count(*) * 1.0 AS c FROM v GROUP BY y),
pxy AS (SELECT x, y, count(*) * 1.0 AS c FROM v GROUP BY x, y),
cond AS (SELECT pxy.x, px.c AS nx, 1 - sum((pxy.c / px.c) ^ 2) AS g, -sum((pxy.c / px.c) * log2(pxy.c / px.c)) AS h
  FROM pxy JOIN px ON px.x = pxy.x GROUP BY pxy.x, px.c),
hx AS (SELECT 1 - sum((c / n) ^ 2) AS gx, -sum((c / n) * log2(c / n)) AS ex FROM px, n),
hy AS (SELECT 1 - sum((c / n) ^ 2) AS gy, -sum((c / n) * log2(c / n)) AS ey FROM py, n),
w AS (SELECT sum(nx / n * g) AS wg, sum(nx / n * h) AS wh FROM cond, n)
SELECT 'grade' AS feature, gx AS gini, ex AS entropy, gy - wg AS gini_gain, ey - wh AS info_gain,
  CASE WHEN ex > 0 THEN (ey - wh) / ex END AS gain_ratio FROM hx, hy, w"""

_CLASS_RUNS = """(SELECT run_id, obs_id, any_value(prediction) AS prediction, any_value(label) AS label FROM scored_rows
  WHERE task IN ('binary', 'multiclass') GROUP BY run_id, obs_id)"""

PREDICTED_CLASS_COUNTS_SQL = f"""WITH d AS {_CLASS_RUNS}, c AS (SELECT run_id, prediction, count(*) AS count FROM d GROUP BY run_id, prediction)
SELECT run_id, prediction, count, CAST(count(*) OVER (PARTITION BY run_id) AS INTEGER) AS num_classes FROM c"""

_LATEST_OBS = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY loaded_at DESC,
  x1 DESC NULLS LAST, x2 DESC NULLS LAST, x3 DESC NULLS LAST, x4 DESC NULLS LAST) AS rn FROM observations) WHERE rn = 1)"""

CLASS_FEATURE_BINS_SQL = f"""WITH d AS {_CLASS_RUNS},
j AS (SELECT d.run_id, d.prediction, o.x1, o.x2, o.x3, o.x4 FROM d JOIN {_LATEST_OBS} o ON o.obs_id = d.obs_id),
c AS (SELECT run_id, prediction, 'x1' AS feature, x1 AS x FROM j UNION ALL SELECT run_id, prediction, 'x2', x2 FROM j
  UNION ALL SELECT run_id, prediction, 'x3', x3 FROM j UNION ALL SELECT run_id, prediction, 'x4', x4 FROM j),
v AS (SELECT * FROM c WHERE x IS NOT NULL),
s AS (SELECT run_id, feature, min(x) lo, max(x) hi FROM v GROUP BY run_id, feature HAVING max(x) > min(x)),
k AS (SELECT DISTINCT run_id, prediction FROM j),
b AS (SELECT v.run_id, v.feature, v.prediction, CAST(least(floor((x - lo) / (hi - lo) * 3), 2) AS INTEGER) AS bin
  FROM v JOIN s ON s.run_id = v.run_id AND s.feature = v.feature),
g AS (SELECT s.run_id, s.feature, lo, hi, CAST(r.range AS INTEGER) AS bin, k.prediction FROM s CROSS JOIN range(3) r
  JOIN k ON k.run_id = s.run_id)
SELECT g.run_id, g.feature, g.bin, lo + g.bin * (hi - lo) / 3.0 AS lower, lo + (g.bin + 1) * (hi - lo) / 3.0 AS upper,
  g.prediction, CAST(count(b.bin) AS BIGINT) AS count
FROM g LEFT JOIN b ON b.run_id = g.run_id AND b.feature = g.feature AND b.bin = g.bin AND b.prediction = g.prediction
GROUP BY g.run_id, g.feature, g.bin, lo, hi, g.prediction"""

X5_LABEL3_RANGES_SQL = """WITH v AS (SELECT label3 AS label, x5 AS x FROM observations WHERE label3 IS NOT NULL AND x5 IS NOT NULL),
s AS (SELECT min(x) lo, max(x) hi, least(10, count(DISTINCT x)) AS m FROM v),
b AS (SELECT label, CASE WHEN m = 1 THEN 0 ELSE CAST(floor((x - lo) * ((m - 1) / (hi - lo))) AS INTEGER) END AS bin FROM v, s),
g AS (SELECT CAST(r.range AS INTEGER) AS bin, l.label FROM s, range(10) r, (SELECT DISTINCT label FROM v) l WHERE r.range < s.m)
SELECT g.bin,
  CASE WHEN m = 1 THEN lo ELSE lo + g.bin * ((hi - lo) / (m - 1)) END AS lower,
  CASE WHEN m = 1 OR g.bin = m - 1 THEN NULL ELSE lo + g.bin * ((hi - lo) / (m - 1)) + (hi - lo) / (m - 1) END AS upper,
  g.label, CAST(count(b.bin) AS BIGINT) AS count
FROM g CROSS JOIN s LEFT JOIN b ON b.bin = g.bin AND b.label = g.label GROUP BY g.bin, g.label, lo, hi, m"""

REGRESSION_PREDICTION_BINS_SQL = """WITH d AS (SELECT run_id, obs_id, any_value(prediction) AS x FROM scored_rows WHERE task = 'regression'
  GROUP BY run_id, obs_id),
s AS (SELECT run_id, min(x) lo, max(x) hi, least(10, count(DISTINCT x)) AS nb FROM d GROUP BY run_id),
b AS (SELECT d.run_id, CASE WHEN hi = lo THEN 0 ELSE CAST(least(floor((x - lo) / (hi - lo) * nb), nb - 1) AS INTEGER) END AS bin
  FROM d JOIN s ON s.run_id = d.run_id),
g AS (SELECT s.run_id, lo, hi, nb, CAST(r.range AS INTEGER) AS bin FROM s, range(10) r WHERE r.range < s.nb)
SELECT g.run_id, g.bin, lo + g.bin * (hi - lo) / nb AS lower, lo + (g.bin + 1) * (hi - lo) / nb AS upper,
  CAST(count(b.bin) AS BIGINT) AS count
FROM g LEFT JOIN b ON b.run_id = g.run_id AND b.bin = g.bin GROUP BY g.run_id, g.bin, lo, hi, nb"""


def _labelled_sql(task: str) -> str:
    return f"""(SELECT run_id, obs_id, any_value(prediction) AS prediction, any_value(label) AS label FROM scored_rows
  WHERE task = '{task}' GROUP BY run_id, obs_id HAVING any_value(label) IS NOT NULL)"""


BINARY_CONFUSION_SQL = f"""SELECT run_id,
  count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp, count(*) FILTER (WHERE prediction = 1 AND label <> 1) AS fp,
  count(*) FILTER (WHERE prediction <> 1 AND label = 1) AS fn, count(*) FILTER (WHERE prediction <> 1 AND label <> 1) AS tn
FROM {_labelled_sql('binary')} GROUP BY run_id"""

BINARY_AREAS_SQL = f"""WITH c AS ({BINARY_CONFUSION_SQL}),
k AS (SELECT run_id, tp * 1.0 AS tp, fp * 1.0 AS fp, fn * 1.0 AS fn, tn * 1.0 AS tn, (tp + fn) > 0 AND (tn + fp) > 0 AS has_both FROM c),
m AS (SELECT run_id, has_both, tp / (tp + fn) AS tpr, tn / (tn + fp) AS tnr,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 1.0 END AS p1, (tp + fn) / (tp + fp + fn + tn) AS base,
  CAST(tp + fp + fn + tn AS BIGINT) AS rows FROM k)
SELECT run_id, CASE WHEN has_both THEN (tpr + tnr) / 2.0 END AS roc_area,
  CASE WHEN has_both THEN tpr * p1 + (1.0 - tpr) * (p1 + base) / 2.0 END AS pr_area, rows FROM m"""

MULTICLASS_WEIGHTED_SQL = f"""WITH d AS {_labelled_sql('multiclass')},
n AS (SELECT run_id, count(*) * 1.0 AS n, sum(CASE WHEN prediction = label THEN 1 ELSE 0 END) AS correct FROM d GROUP BY run_id),
l AS (SELECT run_id, label AS l, count(*) * 1.0 AS nl, sum(CASE WHEN prediction = label THEN 1 ELSE 0 END) * 1.0 AS tp
  FROM d GROUP BY run_id, label),
p AS (SELECT run_id, prediction AS l, count(*) * 1.0 AS np FROM d GROUP BY run_id, prediction),
c AS (SELECT l.run_id, n.n, n.correct, l.nl, l.tp, coalesce(p.np, 0) AS np FROM l JOIN n ON n.run_id = l.run_id
  LEFT JOIN p ON p.run_id = l.run_id AND p.l = l.l),
m AS (SELECT *, CASE WHEN np > 0 THEN tp / np ELSE 0 END AS prec, tp / nl AS rec,
  CASE WHEN n > nl THEN (np - tp) / (n - nl) ELSE 0 END AS fpr FROM c)
SELECT run_id, any_value(correct / n) AS accuracy, sum(nl / n * prec) AS weighted_precision, sum(nl / n * rec) AS weighted_recall,
  sum(nl / n * CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END) AS weighted_f1,
  sum(nl / n * rec) AS weighted_tpr, sum(nl / n * fpr) AS weighted_fpr FROM m GROUP BY run_id"""

REGRESSION_ERRORS_SQL = f"""WITH d AS {_labelled_sql('regression')},
m AS (SELECT run_id, avg(label) AS ybar FROM d GROUP BY run_id)
SELECT d.run_id, avg((prediction - label) ^ 2) AS mse, sqrt(avg((prediction - label) ^ 2)) AS rmse,
  avg(abs(prediction - label)) AS mae,
  CASE WHEN sum((label - ybar) ^ 2) > 0 THEN 1 - sum((prediction - label) ^ 2) / sum((label - ybar) ^ 2) END AS r2,
  avg((prediction - ybar) ^ 2) AS explained_variance FROM d JOIN m ON m.run_id = d.run_id GROUP BY d.run_id"""
