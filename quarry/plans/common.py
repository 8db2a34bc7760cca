"""Inputs shared by the jobs: the studio's tables read from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import add_row_id, arrival_order, load_with_row_id, read_table, table_path

FEATURES_7 = ["x1", "x2", "x3", "x4", "x5", "grade", "channel"]
CLASSIFICATION_TASKS = ("binary", "multiclass")


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The uploaded labelled records as stored."""
    return read_table(spark, data_dir, "observations")


def with_arrival_id(df: DataFrame) -> DataFrame:
    """Dense 1-based ``row_id`` in arrival order: ``loaded_at``, ``obs_id``, then the other columns."""
    return add_row_id(df, arrival_order(df, ["loaded_at", "obs_id"]))


def observations_with_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations with their arrival ``row_id`` (the order of :func:`with_arrival_id`).

    The sorted table is stored once per version of the input files and shared
    by every job that needs the ids.
    """
    return load_with_row_id(spark, table_path(data_dir, "observations"), ["loaded_at", "obs_id"])


def scored_runs(spark: SparkSession, data_dir: str, tasks: tuple[str, ...] | str | None = None) -> DataFrame:
    """Logged predictions with re-sent copies of a ``(run_id, obs_id)`` counted once."""
    df = read_table(spark, data_dir, "scored_rows")
    if tasks is not None:
        df = df.where(F.col("task").isin(list(tasks) if not isinstance(tasks, str) else [tasks]))
    return df.dropDuplicates(["run_id", "obs_id"])


# Reference SQL (DuckDB dialect, tables registered as views under their names) for the shared
# inputs above; the per-job SQL next to each job builds on these.
OBS_COLUMNS = [
    "obs_id", "site_code", "name", "qty", "amount", "x1", "x2", "x3", "x4", "x5", "rate_version",
    "grade", "channel", "region_code", "label", "label3", "target", "recorded_at", "loaded_at",
]
ARRIVAL_ORDER_SQL = ", ".join(f"{c} ASC NULLS FIRST" for c in ["loaded_at", "obs_id"] + [c for c in OBS_COLUMNS if c not in ("loaded_at", "obs_id")])
OBSERVATIONS_WITH_ROW_ID_SQL = f"SELECT row_number() OVER (ORDER BY {ARRIVAL_ORDER_SQL}) AS row_id, * FROM observations"

_LATEST_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in ["loaded_at"] + [c for c in OBS_COLUMNS if c not in ("obs_id", "loaded_at")])
LATEST_PER_OBS_ID_SQL = f"""SELECT {', '.join(OBS_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY {_LATEST_ORDER}) AS rn FROM observations) WHERE rn = 1"""

