"""Feature-engineering jobs over the observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import features, stats
from quarry.operators.mdlp import apply_cuts, load_cuts, mdlp_cuts, save_cuts
from quarry.plans.common import OBSERVATIONS_WITH_ROW_ID_SQL, observations, observations_with_row_id
from quarry.sources.tables import input_fingerprint, read_table, table_path


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """x1..x5 as one list of doubles per row."""
    df = observations_with_row_id(spark, data_dir)
    return features.assemble_features(df, ["x1", "x2", "x3", "x4", "x5"]).select("row_id", "label", "features")


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """amount, x4 and rate_version scaled to [0, 1]."""
    df = observations_with_row_id(spark, data_dir).select("row_id", "obs_id", "amount", "x4", "rate_version")
    return features.min_max_scale(df, ["amount", "x4", "rate_version"])


def normalize_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """x1..x3 divided by their row's L2 norm."""
    df = observations_with_row_id(spark, data_dir).select("row_id", "obs_id", "x1", "x2", "x3")
    return features.normalize_rows(df, ["x1", "x2", "x3"], p=2.0)


def rescale(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 of amount and x4 after the non-positive shift."""
    df = observations_with_row_id(spark, data_dir).select("row_id", "obs_id", "amount", "x4")
    return features.rescale(df, ["amount", "x4"], "log10")


def column_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """x1 times x5 as x1_x5."""
    df = observations_with_row_id(spark, data_dir).select("row_id", "obs_id", "label", "x1", "x5")
    return features.column_product(df, "x1", "x5", "x1_x5")


def bin_equal_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """x1 and x4 in ten equal-width bins."""
    df = observations_with_row_id(spark, data_dir).select("row_id", "obs_id", "x1", "x4")
    return features.bin_equal_width(df, ["x1", "x4"], 10)


def bin_equal_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """x4 and amount in ten bins of equal counts by rank."""
    df = observations_with_row_id(spark, data_dir).select("row_id", "obs_id", "x4", "amount")
    return features.bin_equal_frequency(df, ["x4", "amount"], 10, id_col="row_id")


def _cuts_name(spark: SparkSession, data_dir: str) -> str:
    return f"observations_label-{input_fingerprint(spark, table_path(data_dir, 'observations'))}"


def bin_mdlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """x1 and x4 binned by entropy cuts accepted by the MDL rule, with the cuts kept for this input."""
    df = observations_with_row_id(spark, data_dir).select("row_id", "obs_id", "label", "x1", "x4")
    cuts = mdlp_cuts(df, "label", ["x1", "x4"], max_bins=10)
    save_cuts(spark, cuts, _cuts_name(spark, data_dir))
    return apply_cuts(df, cuts).select("row_id", "obs_id", "x1", "x4")


def bin_new_observations_mdlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The new batch binned with the cut points learned on the labelled observations of the same folder."""
    try:
        cuts = load_cuts(spark, _cuts_name(spark, data_dir))
    except KeyError:
        bin_mdlp(spark, data_dir)
        cuts = load_cuts(spark, _cuts_name(spark, data_dir))
    new = read_table(spark, data_dir, "new_observations").select("obs_id", "x1", "x4")
    return apply_cuts(new, cuts)


def clip_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """amount and x4 clamped to mean +- 3 sample deviations."""
    df = observations_with_row_id(spark, data_dir).select("row_id", "obs_id", "amount", "x4")
    return features.clip_zscore(df, ["amount", "x4"], 3.0)


def clip_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """amount clamped to [0, 10000]."""
    df = observations_with_row_id(spark, data_dir).select("row_id", "obs_id", "amount")
    return features.clip_threshold(df, ["amount"], 0.0, 10000.0)


def clip_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """amount and x4 clamped to their 1% and 99% order statistics."""
    df = observations_with_row_id(spark, data_dir).select("row_id", "obs_id", "amount", "x4")
    return features.clip_percentile(df, ["amount", "x4"], 0.01, 0.99)


CANDIDATES = ["grade", "channel", "region_code", "x5"]


def chi_square_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank four categorical features by chi-square dependence on the label; keep the top two."""
    return stats.chi_square_select(observations(spark, data_dir), "label", CANDIDATES, 2)


def chi_square_selected_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observations with only the two selected candidate features kept."""
    obs = observations(spark, data_dir)
    ranking = stats.chi_square_select(obs, "label", CANDIDATES, 2)
    return stats.keep_selected(obs, ranking, CANDIDATES)


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """x1..x4 projected onto their top two principal components."""
    df = observations_with_row_id(spark, data_dir).select("row_id", "obs_id", "x1", "x2", "x3", "x4")
    return features.pca_project(df, ["x1", "x2", "x3", "x4"], 2, prefix="pc")


def svd_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """x1..x4 projected onto their top two right singular vectors."""
    df = observations_with_row_id(spark, data_dir).select("row_id", "obs_id", "x1", "x2", "x3", "x4")
    return features.svd_project(df, ["x1", "x2", "x3", "x4"], 2, prefix="sv")



# Reference SQL (DuckDB) stating what the jobs above return; tests compare each job with it.
_R = f"WITH r AS ({OBSERVATIONS_WITH_ROW_ID_SQL})"


def _scaled(c: str) -> str:
    return f"CASE WHEN max({c}) OVER () = min({c}) OVER () THEN CASE WHEN {c} IS NOT NULL THEN 0.0 END " \
           f"ELSE ({c} - min({c}) OVER ()) * (1.0 / (max({c}) OVER () - min({c}) OVER ())) END AS {c}"


UNIT_RANGE_SQL = f"{_R} SELECT row_id, obs_id, {_scaled('amount')}, {_scaled('x4')}, {_scaled('rate_version')} FROM r"

L2_ROWS_SQL = f"""{_R}, n AS (SELECT *, sqrt(x1 * x1 + x2 * x2 + x3 * x3) AS nrm FROM r)
SELECT row_id, obs_id,
  CASE WHEN nrm IS NULL THEN NULL WHEN nrm = 0 THEN x1 ELSE x1 / nrm END AS x1,
  CASE WHEN nrm IS NULL THEN NULL WHEN nrm = 0 THEN x2 ELSE x2 / nrm END AS x2,
  CASE WHEN nrm IS NULL THEN NULL WHEN nrm = 0 THEN x3 ELSE x3 / nrm END AS x3 FROM n"""


def _log10_shifted(c: str) -> str:
    shift = f"(CASE WHEN min({c}) OVER () <= 0 THEN -2.0 * min({c}) OVER () ELSE 0.0 END)"
    return f"CASE WHEN {c} + {shift} > 0 THEN log10({c} + {shift}) END AS {c}"


LOG10_SHIFTED_SQL = f"{_R} SELECT row_id, obs_id, {_log10_shifted('amount')}, {_log10_shifted('x4')} FROM r"

X1_TIMES_X5_SQL = f"{_R} SELECT row_id, obs_id, label, x1 * x5 AS x1_x5 FROM r"


def _width_bin(c: str, n: int) -> str:
    lo, hi = f"min({c}) OVER ()", f"max({c}) OVER ()"
    return f"CASE WHEN {hi} = {lo} THEN CASE WHEN {c} IS NOT NULL THEN 0.0 END " \
           f"ELSE CAST(floor(({c} - {lo}) * ({n - 1}.0 / ({hi} - {lo}))) AS DOUBLE) END AS {c}"


EQUAL_WIDTH_BINS_SQL = f"{_R} SELECT row_id, obs_id, {_width_bin('x1', 10)}, {_width_bin('x4', 10)} FROM r"


def _frequency_bin(c: str, n: int) -> str:
    return f"""(SELECT row_id, CAST(floor((row_number() OVER (ORDER BY {c}, row_id) - 1) / (count(*) OVER () / {n}.0)) AS DOUBLE) AS b
  FROM r WHERE {c} IS NOT NULL)"""


EQUAL_FREQUENCY_BINS_SQL = f"""{_R} SELECT r.row_id, r.obs_id, a.b AS x4, m.b AS amount FROM r
LEFT JOIN {_frequency_bin('x4', 10)} a ON a.row_id = r.row_id
LEFT JOIN {_frequency_bin('amount', 10)} m ON m.row_id = r.row_id"""


def _clamp(c: str, lo: str, hi: str) -> str:
    return f"CASE WHEN {c} < {lo} THEN {lo} WHEN {c} > {hi} THEN {hi} ELSE {c} END AS {c}"


ZSCORE_CLAMPED_SQL = f"""{_R}, s AS (SELECT avg(amount) ma, stddev_samp(amount) sa, avg(x4) m4, stddev_samp(x4) s4 FROM r)
SELECT row_id, obs_id, {_clamp('amount', 'ma - 3 * sa', 'ma + 3 * sa')}, {_clamp('x4', 'm4 - 3 * s4', 'm4 + 3 * s4')} FROM r, s"""

THRESHOLD_CLAMPED_SQL = f"{_R} SELECT row_id, obs_id, {_clamp('amount', '0.0', '10000.0')} FROM r"


def _order_stat(c: str, frac: float) -> str:
    return f"""(SELECT {c} FROM (SELECT {c}, row_number() OVER (ORDER BY {c}) - 1 AS i, count(*) OVER () AS n FROM r WHERE {c} IS NOT NULL)
  WHERE i = least(CAST(floor(n * {frac}) AS BIGINT), n - 1))"""


PERCENTILE_CLAMPED_SQL = f"""{_R}, s AS (SELECT {_order_stat('amount', 0.01)} AS la, {_order_stat('amount', 0.99)} AS ua,
  {_order_stat('x4', 0.01)} AS l4, {_order_stat('x4', 0.99)} AS u4)
SELECT row_id, obs_id, {_clamp('amount', 'la', 'ua')}, {_clamp('x4', 'l4', 'u4')} FROM r, s"""
