"""Loading, cleaning, sampling and storage jobs over the studio's tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from the
folder, and returns its result as a DataFrame. Jobs that store results write
under the shared folder (see :mod:`quarry.session`).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import md5_of_long
from quarry.operators import clean, features, sampling, stats
from quarry.plans.common import (
    LATEST_PER_OBS_ID_SQL,
    OBS_COLUMNS,
    OBSERVATIONS_WITH_ROW_ID_SQL,
    observations,
    observations_with_row_id,
)
from quarry.session import store_path
from quarry.sources import store
from quarry.sources.delimited import import_delimited
from quarry.sources.tables import input_fingerprint, is_folder, read_table, table_path
from quarry.streaming.ingest import ingested_lines, start_ingest, stream_root

OBS_NUMERIC = [
    "qty", "amount", "x1", "x2", "x3", "x4", "x5", "rate_version", "grade", "channel", "region_code", "label", "label3", "target",
]


def _tag(data_dir: str) -> str:
    return hashlib.md5(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]


def load_dataset_with_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations with a dense 1-based row id in arrival order."""
    return observations_with_row_id(spark, data_dir)


def save_dataset_table(spark: SparkSession, data_dir: str, owner_id: int = 7, table: str = "observations") -> DataFrame:
    """Replace ``userid_<owner>.<table>`` with the observations and pass the stored rows on."""
    return store.save_table(spark, observations(spark, data_dir), f"userid_{owner_id}", table)


def rename_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename ``name`` to ``asset_name`` in place."""
    return clean.rename_column(observations(spark, data_dir), "name", "asset_name")


def select_label_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row id, label and x1..x3 for training."""
    return clean.select_label_features(observations_with_row_id(spark, data_dir), "label", ["x1", "x2", "x3"])


def filter_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations with ``amount >= 100``."""
    kept = clean.filter_by_value(observations(spark, data_dir), "amount", ">=", "100")
    return kept.select("obs_id", "site_code", "amount", "qty", "loaded_at")


def filter_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose ``name`` is present."""
    kept = clean.filter_missing(observations_with_row_id(spark, data_dir), "name", "!=")
    return kept.select("row_id", "obs_id", "name")


def fill_missing_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing names become 'unknown', missing quantities 0."""
    df = observations_with_row_id(spark, data_dir).select("row_id", "obs_id", "name", "qty")
    return clean.fill_missing_constant(df, {"name": "unknown", "qty": 0}, mode="empty_or_null")


def fill_missing_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL qty and x3 filled with their means (qty truncated)."""
    df = observations_with_row_id(spark, data_dir).select("row_id", "obs_id", "qty", "x3")
    return clean.fill_missing_statistic(df, ["qty", "x3"], "mean", mode="empty_or_null")


def replace_with_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """The -999 quantity marker becomes 0."""
    df = observations_with_row_id(spark, data_dir).select("row_id", "obs_id", "qty")
    return clean.replace_with_constant(df, ["qty"], -999, 0)


def replace_with_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The -999 quantity marker becomes the truncated mean quantity (marker included)."""
    df = observations_with_row_id(spark, data_dir).select("row_id", "obs_id", "qty")
    return clean.replace_with_statistic(df, ["qty"], -999, "mean")


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct content, keeping the smallest row id."""
    return clean.distinct_rows(observations_with_row_id(spark, data_dir), "row_id")


def random_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded 10% Bernoulli sample."""
    df = sampling.random_sample(observations_with_row_id(spark, data_dir), 0.1, seed=42)
    return df.select("row_id", "obs_id", "site_code", "amount", "label")


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 20% sample of each of four equal-width strata of x1."""
    df = sampling.stratified_sample(observations_with_row_id(spark, data_dir), "x1", 4, 0.2, seed=0)
    return df.select("row_id", "obs_id", "x1", "stratum")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded 70/30 split with the number of label classes."""
    df = sampling.train_test_split(observations_with_row_id(spark, data_dir), 0.7, seed=11, label="label")
    return df.select("row_id", "obs_id", "label", "part", "num_classes")


def attach_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled x1..x3 attached beside their source rows by row id."""
    obs = observations_with_row_id(spark, data_dir)
    left = obs.select("row_id", "obs_id", "label")
    scaled = features.min_max_scale(obs.select("row_id", "x1", "x2", "x3"), ["x1", "x2", "x3"])
    right = scaled.select("row_id", *[F.col(c).alias(f"s_{c}") for c in ("x1", "x2", "x3")])
    return clean.attach_columns(left, right, "row_id")


def with_hash_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """A deterministic MD5 key of each new observation's id."""
    df = read_table(spark, data_dir, "new_observations")
    return df.select("obs_id", md5_of_long("obs_id").alias("hash_key"))


def upsert_latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the observations into a curated table holding the latest version of each obs_id."""
    obs = observations(spark, data_dir)
    return store.upsert_latest(spark, f"observations_latest_{_tag(data_dir)}", obs, "obs_id", ["loaded_at"])


def prepare_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean observations into a training table and write it, replacing earlier output."""
    prepared = clean.prepare_training_rows(observations(spark, data_dir))
    root = store_path(spark, "tables", "training_observations")
    return spark.read.parquet(store.write_version(prepared, root))


def run_preparation_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load with row ids, keep above-average amounts, standardize x1 and x4, save."""
    obs = observations_with_row_id(spark, data_dir)
    kept = clean.filter_by_statistic(obs, "amount", ">", "mean")
    scaled = features.standardize(kept, ["x1", "x4"])
    result = scaled.select("row_id", "obs_id", "site_code", "amount", "x1", "x4")
    root = store_path(spark, "tables", "prepared_observations")
    return spark.read.parquet(store.write_version(result, root))


def profile_dataset_statistics(spark: SparkSession, data_dir: str, dataset: str = "observations") -> DataFrame:
    """Profile every numeric column and upsert the profile into the statistics store."""
    profile = stats.table_statistics(observations(spark, data_dir), OBS_NUMERIC)
    stored = store.upsert_rows(spark, "dataset_statistics", profile.withColumn("dataset", F.lit(dataset)), ["dataset"])
    marker = spark.range(1).select(F.lit(dataset).alias("dataset"), F.current_timestamp().alias("profiled_at"))
    store.upsert_rows(spark, "profiled_datasets", marker, ["dataset"])
    return stored.where(F.col("dataset") == dataset).drop("dataset")


def preview_rows(spark: SparkSession, data_dir: str, step_id: str = "load-1", n: int = 100) -> DataFrame:
    """The first 100 loaded rows, stored as the step's preview."""
    obs = observations_with_row_id(spark, data_dir).select(
        "row_id", "obs_id", "site_code", "name", "qty", "amount", "x1", "label", "loaded_at"
    )
    return store.save_preview(spark, store.preview_rows(obs, step_id, n), step_id)


SCORED_COLUMNS = ["run_id", "obs_id", "task", "model_kind", "prediction", "label"]


def sample_scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten seeded random rows with a prediction among the first 1000 in key order."""
    rows = read_table(spark, data_dir, "scored_rows").select(*SCORED_COLUMNS)
    return store.sample_rows(rows, ["run_id", "obs_id"], limit=1000, n=10, seed=5, require="prediction")


def _scored_store(spark: SparkSession, data_dir: str) -> str:
    """The keyed store of one version of the scored rows."""
    return f"scored_rows-{input_fingerprint(spark, table_path(data_dir, 'scored_rows'))}"


def save_keyed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store scored rows keyed by (run_id, obs_id) and read the store back."""
    rows = read_table(spark, data_dir, "scored_rows")
    return store.save_keyed(spark, rows, _scored_store(spark, data_dir), ["run_id", "obs_id"])


def scan_key_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction and label of stored keys from (first run, 0) up to, not including, (last run, 0).

    The rows are stored first only if their store isn't there yet or belongs to another input.
    """
    try:
        stored = store.read_keyed(spark, _scored_store(spark, data_dir))
    except KeyError:
        stored = save_keyed_results(spark, data_dir)
    bounds = stored.agg(F.min("run_id").alias("lo"), F.max("run_id").alias("hi")).first()
    if bounds["lo"] is None:
        return stored.select("run_id", "obs_id", "prediction", "label").limit(0)
    ranged = store.key_range(stored, ["run_id", "obs_id"], (bounds["lo"], 0), (bounds["hi"], 0))
    return ranged.select("run_id", "obs_id", "prediction", "label")


def import_delimited_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded lines by their registered schemas and write one typed table per dataset."""
    lines = read_table(spark, data_dir, "raw_lines")
    registry = read_table(spark, data_dir, "dataset_registry")
    return import_delimited(spark, lines, registry, name=f"uploads_{_tag(data_dir)}")


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploaded lines as a stream, exactly once, and return every ingested line."""
    registry = read_table(spark, data_dir, "dataset_registry")
    source = table_path(data_dir, "raw_lines")
    root = stream_root(spark, source)
    if is_folder(spark, source):
        query = start_ingest(spark, source, registry, root, recursive=True)
    else:
        query = start_ingest(spark, data_dir, registry, root, file_pattern="raw_lines.parquet")
    query.awaitTermination()
    return ingested_lines(spark, root).select("line_id", "dataset_id", "file_name", "line_no", "fields", "n_fields", "status")



# Reference SQL (DuckDB) stating what the jobs above return; tests compare each job with it.
_R = f"WITH r AS ({OBSERVATIONS_WITH_ROW_ID_SQL})"
_REST = ", ".join(c for c in OBS_COLUMNS)

LOAD_WITH_ROW_ID_SQL = OBSERVATIONS_WITH_ROW_ID_SQL

RENAME_NAME_SQL = "SELECT " + ", ".join("name AS asset_name" if c == "name" else c for c in OBS_COLUMNS) + " FROM observations"

SELECT_LABEL_FEATURES_SQL = f"{_R} SELECT row_id, label, x1, x2, x3 FROM r"

AMOUNT_AT_LEAST_100_SQL = "SELECT obs_id, site_code, amount, qty, loaded_at FROM observations WHERE amount >= 100"

PRESENT_NAMES_SQL = f"""{_R} SELECT row_id, obs_id, name FROM r
WHERE NOT (name IS NULL OR trim(name, ' ') = '' OR name IN ('null', 'NULL'))"""

FILLED_CONSTANTS_SQL = f"""{_R} SELECT row_id, obs_id,
  CASE WHEN name IS NULL OR name IN ('', '''''', '""', 'null', 'NULL') THEN 'unknown' ELSE name END AS name,
  coalesce(qty, 0) AS qty FROM r"""

FILLED_MEANS_SQL = f"""{_R} SELECT row_id, obs_id,
  coalesce(qty, (SELECT CAST(trunc(avg(qty)) AS INTEGER) FROM observations)) AS qty,
  coalesce(x3, (SELECT avg(x3) FROM observations)) AS x3 FROM r"""

MARKER_TO_ZERO_SQL = f"{_R} SELECT row_id, obs_id, CASE WHEN qty = -999 THEN 0 ELSE qty END AS qty FROM r"

MARKER_TO_MEAN_SQL = f"""{_R} SELECT row_id, obs_id,
  CASE WHEN qty = -999 THEN (SELECT CAST(trunc(avg(qty)) AS INTEGER) FROM observations) ELSE qty END AS qty FROM r"""

DISTINCT_CONTENT_SQL = f"{_R} SELECT min(row_id) AS row_id, {_REST} FROM r GROUP BY {_REST}"


def _draw(seed: int, key: str = "row_id") -> str:
    return f"CAST(('0x' || substr(md5('{seed}' || ':' || CAST({key} AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0"


TEN_PERCENT_SAMPLE_SQL = f"{_R} SELECT row_id, obs_id, site_code, amount, label FROM r WHERE {_draw(42)} < 0.1"

X1_STRATA_SAMPLE_SQL = f"""{_R}, s AS (SELECT min(x1) AS lo, max(x1) AS hi FROM r),
t AS (SELECT r.*, CASE WHEN s.hi = s.lo THEN 1
  ELSE CAST(least(greatest(ceil((x1 - s.lo) / ((s.hi - s.lo) / 4)), 1), 4) AS INTEGER) END AS stratum FROM r, s WHERE x1 IS NOT NULL)
SELECT row_id, obs_id, x1, stratum FROM t WHERE {_draw(0)} < 0.2"""

SEVENTY_THIRTY_SPLIT_SQL = f"""{_R} SELECT row_id, obs_id, label,
  CASE WHEN {_draw(11)} < 0.7 THEN 'train' ELSE 'test' END AS part,
  (SELECT count(DISTINCT label) FROM observations) AS num_classes FROM r"""

SCALED_BESIDE_SOURCE_SQL = f"""{_R}, s AS (SELECT min(x1) a1, max(x1) b1, min(x2) a2, max(x2) b2, min(x3) a3, max(x3) b3 FROM r)
SELECT row_id, obs_id, label,
  CASE WHEN b1 = a1 THEN CASE WHEN x1 IS NOT NULL THEN 0.0 END ELSE (x1 - a1) * (1.0 / (b1 - a1)) END AS s_x1,
  CASE WHEN b2 = a2 THEN CASE WHEN x2 IS NOT NULL THEN 0.0 END ELSE (x2 - a2) * (1.0 / (b2 - a2)) END AS s_x2,
  CASE WHEN b3 = a3 THEN CASE WHEN x3 IS NOT NULL THEN 0.0 END ELSE (x3 - a3) * (1.0 / (b3 - a3)) END AS s_x3
FROM r, s"""

ID_MD5_SQL = "SELECT obs_id, md5(unhex(lpad(hex(obs_id), 16, '0'))) AS hash_key FROM new_observations"

_TRAINING_REST = "name, qty, x1, x2, x3, x4, x5, grade, channel, label"
TRAINING_TABLE_SQL = f"""WITH latest AS ({LATEST_PER_OBS_ID_SQL}),
l AS (SELECT * REPLACE (CASE WHEN qty = -999 THEN NULL ELSE qty END AS qty) FROM latest WHERE label IS NOT NULL),
m AS (SELECT CAST(trunc(avg(qty)) AS INTEGER) AS q, avg(x2) AS m2, avg(x3) AS m3, avg(x4) AS m4 FROM l),
f AS (SELECT obs_id,
  CASE WHEN name IS NULL OR trim(name, ' ') = '' OR name IN ('null', 'NULL') THEN 'unknown' ELSE trim(name, ' ') END AS name,
  coalesce(qty, m.q) AS qty, x1, coalesce(x2, m.m2) AS x2, coalesce(x3, m.m3) AS x3, coalesce(x4, m.m4) AS x4,
  x5, grade, channel, label FROM l, m)
SELECT min(obs_id) AS obs_id, {_TRAINING_REST} FROM f GROUP BY {_TRAINING_REST}"""

PREPARED_ABOVE_AVERAGE_SQL = f"""{_R}, k AS (SELECT * FROM r WHERE amount > (SELECT avg(amount) FROM observations)),
s AS (SELECT avg(x1) m1, stddev_samp(x1) s1, avg(x4) m4, stddev_samp(x4) s4 FROM k)
SELECT row_id, obs_id, site_code, amount,
  CASE WHEN s1 IS NULL OR s1 = 0 OR isnan(s1) THEN CASE WHEN x1 IS NOT NULL THEN 0.0 END ELSE (x1 - m1) / s1 END AS x1,
  CASE WHEN s4 IS NULL OR s4 = 0 OR isnan(s4) THEN CASE WHEN x4 IS NOT NULL THEN 0.0 END ELSE (x4 - m4) / s4 END AS x4
FROM k, s"""

OBSERVATION_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS records, count(*) - count({c}) AS lost_records,
  avg(CAST({c} AS DOUBLE)) AS mean, var_samp(CAST({c} AS DOUBLE)) AS variance, stddev_samp(CAST({c} AS DOUBLE)) AS stddev,
  min(CAST({c} AS DOUBLE)) AS min, max(CAST({c} AS DOUBLE)) AS max FROM observations"""
    for c in OBS_NUMERIC
)

FIRST_100_PREVIEW_SQL = f"""{_R} SELECT 'load-1' AS step_id, CAST(row_id AS INTEGER) AS ordinal, row_id, obs_id, site_code, name,
  qty, amount, x1, label, loaded_at FROM r WHERE row_id <= 100"""

_SCORED = "run_id, obs_id, task, model_kind, prediction, label"
TEN_SEEDED_SCORED_ROWS_SQL = f"""WITH d AS (SELECT DISTINCT {_SCORED} FROM scored_rows WHERE prediction IS NOT NULL),
c AS (SELECT * FROM d ORDER BY run_id, obs_id LIMIT 1000)
SELECT * FROM c ORDER BY {_draw(5, "CAST(run_id AS VARCHAR) || ':' || CAST(obs_id AS VARCHAR)")} LIMIT 10"""

KEYED_SCORED_ROWS_SQL = "SELECT DISTINCT * FROM scored_rows"

FIRST_TO_LAST_RUN_SQL = """WITH d AS (SELECT DISTINCT * FROM scored_rows), b AS (SELECT min(run_id) lo, max(run_id) hi FROM d)
SELECT run_id, obs_id, prediction, label FROM d, b
WHERE (run_id > lo OR (run_id = lo AND obs_id >= 0)) AND (run_id < hi OR (run_id = hi AND obs_id < 0))"""
