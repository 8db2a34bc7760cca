"""Seeded sampling and splitting.

Draws hash each row's key with the seed (see
:func:`quarry.functions.hashing.seeded_uniform`), so a given seed keeps the
same rows whatever the partitioning, and recomputing a lost partition gives
the same answer. Without a key column, Spark's own ``sample`` is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.aggregates import column_stats
from quarry.functions.hashing import seeded_uniform


def random_sample(df: DataFrame, fraction: float, seed: int = 0, key: str | None = "row_id") -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    if key is None or key not in df.columns:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    return df.where(seeded_uniform(key, seed) < F.lit(fraction))


def stratum_expr(column: str, lo: float, hi: float, layers: int):
    """Right-closed equal-width stratum 1..layers; a constant column is stratum 1."""
    if hi == lo:
        return F.when(F.col(column).isNotNull(), F.lit(1))
    width = (hi - lo) / layers
    raw = F.ceil((F.col(column) - F.lit(lo)) / F.lit(width))
    # greatest/least skip NULLs, so guard NULL values explicitly
    return F.when(F.col(column).isNotNull(), F.least(F.greatest(raw, F.lit(1)), F.lit(layers)).cast("int"))


def stratified_sample(
    df: DataFrame, column: str, layers: int, fraction: float, seed: int = 0, key: str = "row_id"
) -> DataFrame:
    """Sample every equal-width stratum of ``column`` with the same probability; adds ``stratum``.

    Rows with a NULL ``column`` belong to no stratum and are not sampled.
    """
    if layers < 1:
        raise ValueError("layers must be at least 1")
    stats = column_stats(df, [column], ["min", "max"])[column]
    if stats["min"] is None:
        return df.limit(0).withColumn("stratum", F.lit(None).cast("int"))
    strata = df.withColumn("stratum", stratum_expr(column, float(stats["min"]), float(stats["max"]), layers))
    return strata.where(F.col("stratum").isNotNull() & (seeded_uniform(key, seed) < F.lit(fraction)))


def train_test_split(
    df: DataFrame, split: float, seed: int = 11, key: str = "row_id", label: str | None = None
) -> DataFrame:
    """Tag each row ``train`` (probability ``split``) or ``test``; with a label, add ``num_classes``."""
    if not 0.0 <= split <= 1.0:
        raise ValueError("split must lie in [0, 1]")
    out = df.withColumn("part", F.when(seeded_uniform(key, seed) < F.lit(split), "train").otherwise("test"))
    if label is not None:
        n = df.agg(F.countDistinct(label).alias("n")).first()["n"]
        out = out.withColumn("num_classes", F.lit(int(n)).cast("long"))
    return out


def split_parts(df: DataFrame, split: float, seed: int = 11, key: str = "row_id") -> tuple[DataFrame, DataFrame]:
    """The training and held-out parts of :func:`train_test_split`."""
    u = seeded_uniform(key, seed)
    return df.where(u < F.lit(split)), df.where(u >= F.lit(split))
