"""Jobs that watch data and models after training: drift, profiles by site, runs evaluated again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import drift, stats
from quarry.plans.common import observations, scored_runs
from quarry.plans.etl import OBS_NUMERIC
from quarry.session import store_path
from quarry.sources import store
from quarry.sources.tables import read_table

WATCHED = ["x1", "x2", "x3", "x4", "x5", "grade", "channel", "region_code"]


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature of the new batch has moved from the training observations."""
    return drift.drift_report(observations(spark, data_dir), read_table(spark, data_dir, "new_observations"), WATCHED)


def grouped_table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile of every numeric column for each site."""
    return stats.table_statistics(observations(spark, data_dir), OBS_NUMERIC, group=["site_code"])


def reevaluate_logged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every scoring run with the outcomes known by now, and name the best run of each task.

    The latest outcome of a record counts, and the logged one where the
    observations have none. Each run's metrics replace its earlier ones in the
    stored table ``run_metrics``.
    """
    outcome_of = {"binary": "label", "multiclass": "label3", "regression": "target"}
    runs = scored_runs(spark, data_dir, tuple(outcome_of))
    latest = [
        F.max(F.when(F.col(c).isNotNull(), F.struct("loaded_at", F.col(c).cast("double").alias("y"))))["y"].alias(f"now_{task}")
        for task, c in outcome_of.items()
    ]
    known = observations(spark, data_dir).groupBy("obs_id").agg(*latest)
    now = F.coalesce(*[F.when(F.col("task") == task, F.col(f"now_{task}")) for task in outcome_of], F.col("label"))
    told = runs.join(known, "obs_id", "left").withColumn("y", now)
    p, y = F.col("prediction"), F.col("y")
    both = F.when(p.isNotNull(), y)
    found = told.groupBy("run_id", "task", "model_kind").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("y").alias("evaluated"),
        F.count_if(y.isNotNull() & F.col("label").isNull()).alias("filled"),
        F.count_if(p == y).alias("right"),
        F.avg((p - y) * (p - y)).alias("mse"),
        F.var_pop(both).alias("spread"),
    )
    fit = F.when(F.col("spread") > 0, 1 - F.col("mse") / F.col("spread"))
    share = F.when(F.col("evaluated") > 0, F.col("right") / F.col("evaluated"))
    scored = found.withColumn("score", F.when(F.col("task") == "regression", fit).otherwise(share))
    # one row per run
    place = F.rank().over(Window.partitionBy("task").orderBy(F.col("score").desc_nulls_last()))
    ranked = scored.withColumn("task_rank", F.when(F.col("score").isNotNull(), place).cast("int")).select(
        "run_id", "task", "model_kind", "rows", "evaluated", "filled", "score", "task_rank",
        F.coalesce(F.col("task_rank") == 1, F.lit(False)).alias("best"),
    )
    result = spark.read.parquet(store.write_version(ranked, store_path(spark, "run_evaluation")))
    store.upsert_rows(spark, "run_metrics", result, ["run_id"])
    return result


# Reference SQL (DuckDB) stating what the jobs return; tests compare them with it.
_SITE_PROFILE = """SELECT site_code, '{c}' AS column_name, count({c}) AS records, count(*) - count({c}) AS lost_records, avg({c}) AS mean,
  var_samp({c}) AS variance, stddev_samp({c}) AS stddev, CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max
  FROM observations GROUP BY site_code"""
SITE_PROFILES_SQL = " UNION ALL ".join(_SITE_PROFILE.format(c=c) for c in OBS_NUMERIC)

RUNS_AGAIN_SQL = """WITH s AS (SELECT run_id, obs_id, any_value(task) AS task, any_value(model_kind) AS model_kind,
    any_value(prediction) AS p, max(label) AS label FROM scored_rows WHERE task IN ('binary', 'multiclass', 'regression') GROUP BY run_id, obs_id),
o AS (SELECT obs_id, 'binary' AS task, loaded_at, label AS y FROM observations
  UNION ALL SELECT obs_id, 'multiclass', loaded_at, label3 FROM observations UNION ALL SELECT obs_id, 'regression', loaded_at, target FROM observations),
l AS (SELECT obs_id, task, y FROM (SELECT *, row_number() OVER (PARTITION BY obs_id, task ORDER BY loaded_at DESC NULLS LAST, y DESC) AS rn
  FROM o WHERE y IS NOT NULL) WHERE rn = 1),
t AS (SELECT s.*, coalesce(l.y, s.label) AS y FROM s LEFT JOIN l ON l.obs_id = s.obs_id AND l.task = s.task),
m AS (SELECT run_id, task, model_kind, count(*) AS rows, count(y) AS evaluated,
  count(*) FILTER (WHERE y IS NOT NULL AND label IS NULL) AS filled,
  CASE WHEN task <> 'regression' THEN avg(CASE WHEN y IS NOT NULL THEN CAST(coalesce(p = y, false) AS INTEGER) END)
    WHEN var_pop(y) > 0 THEN 1 - avg((p - y) ^ 2) / var_pop(y) END AS score FROM t GROUP BY run_id, task, model_kind)
SELECT *, CAST(CASE WHEN score IS NOT NULL THEN rank() OVER (PARTITION BY task ORDER BY score DESC NULLS LAST) END AS INTEGER) AS task_rank,
  score IS NOT NULL AND rank() OVER (PARTITION BY task ORDER BY score DESC NULLS LAST) = 1 AS best FROM m"""

_FEATURE_DRIFT = """SELECT '{c}' AS feature, (SELECT avg(CAST({c} IS NULL AS INTEGER)) FROM observations) AS train_missing,
  (SELECT avg(CAST({c} IS NULL AS INTEGER)) FROM new_observations) AS new_missing,
  (SELECT avg(CAST({c} < (SELECT min({c}) FROM observations) OR {c} > (SELECT max({c}) FROM observations) AS INTEGER))
    FROM new_observations WHERE {c} IS NOT NULL) AS outside,
  (WITH r AS (SELECT {c} AS x, row_number() OVER (ORDER BY {c}) - 1 AS i, count(*) OVER () AS n FROM observations WHERE {c} IS NOT NULL),
    k AS (SELECT list(DISTINCT x) AS cuts FROM r WHERE i IN (SELECT (n * j) // 10 FROM generate_series(1, 9) g(j))),
    b AS (SELECT unnest(generate_series(0, len(cuts))) AS bin, len(cuts) + 1 AS size FROM k),
    v AS (SELECT len(list_filter(cuts, lambda c: c <= x)) AS bin, old FROM k,
      (SELECT {c} AS x, true AS old FROM observations UNION ALL SELECT {c}, false FROM new_observations) WHERE x IS NOT NULL),
    q AS (SELECT bin, any_value(size) AS size, count(*) FILTER (WHERE old) AS a, count(*) FILTER (WHERE NOT old) AS z FROM b LEFT JOIN v USING (bin) GROUP BY bin),
    w AS (SELECT (a + 0.5) / (sum(a) OVER () + 0.5 * size) AS p, (z + 0.5) / (sum(z) OVER () + 0.5 * size) AS q FROM q)
    SELECT sum((q - p) * ln(q / p)) FROM w) AS psi"""
FEATURE_DRIFT_SQL = " UNION ALL ".join(_FEATURE_DRIFT.format(c=c) for c in WATCHED)
