"""Profiles of predictions: class counts and binned feature distributions per run.

Each profile is a few grouped aggregates plus a left join from the full grid
of (bin x class), so empty cells are reported with count 0. Per-run
statistics are joined back with ordinary joins; AQE broadcasts them when
they turn out small at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def class_distribution(df: DataFrame, prediction: str = "prediction", group: str = "run_id") -> DataFrame:
    """Rows per predicted class and the number of classes predicted, per group."""
    counts = df.groupBy(group, prediction).agg(F.count(F.lit(1)).alias("count"))
    classes = F.count(F.lit(1)).over(Window.partitionBy(group)).cast("int")
    return counts.select(group, prediction, "count", classes.alias("num_classes"))


def _bin(x, lo, hi, bins):
    return F.least(F.floor((x - lo) / (hi - lo) * bins), bins - 1).cast("int")


def prediction_histogram(df: DataFrame, prediction: str = "prediction", group: str = "run_id", max_bins: int = 10) -> DataFrame:
    """Per group, equal-width bins of predictions, ``min(max_bins, distinct values)`` of them."""
    rows = df.where(F.col(prediction).isNotNull()).select(group, F.col(prediction).cast("double").alias("x"))
    stats = rows.groupBy(group).agg(
        F.min("x").alias("lo"), F.max("x").alias("hi"), F.least(F.countDistinct("x"), F.lit(max_bins)).cast("int").alias("b")
    )
    binned = rows.join(stats, group).select(
        group,
        F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(_bin(F.col("x"), F.col("lo"), F.col("hi"), F.col("b"))).alias("bin"),
    )
    counts = binned.groupBy(group, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select(group, "lo", "hi", "b", F.explode(F.sequence(F.lit(0), F.col("b") - 1)).alias("bin"))
    span = F.col("hi") - F.col("lo")
    return grid.join(counts, [group, "bin"], "left").select(
        group,
        "bin",
        (F.col("lo") + F.col("bin") * span / F.col("b")).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * span / F.col("b")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def class_feature_profile(
    df: DataFrame, features: Sequence[str], prediction: str = "prediction", group: str = "run_id", bins: int = 3
) -> DataFrame:
    """Per group and feature, rows by predicted class in ``bins`` equal-width bins; constant features skipped.

    Two passes over the long ``(group, prediction, feature, x)`` cells: one
    aggregate per (group, feature, class) gives both the ranges and the
    classes present, the second counts the bins.
    """
    cells = df.select(
        group,
        F.col(prediction).alias("prediction"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features])).alias("c"),
    ).select(group, "prediction", "c.feature", "c.x")
    per_class = cells.groupBy(group, "feature", "prediction").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    stats = per_class.groupBy(group, "feature").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).where(F.col("hi") > F.col("lo"))
    classes = per_class.select(group, "prediction").distinct()
    binned = cells.where(F.col("x").isNotNull()).join(stats, [group, "feature"]).select(
        group, "feature", "prediction", _bin(F.col("x"), F.col("lo"), F.col("hi"), F.lit(bins)).alias("bin")
    )
    counts = binned.groupBy(group, "feature", "bin", "prediction").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select(group, "feature", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")).join(classes, group)
    span = F.col("hi") - F.col("lo")
    return grid.join(counts, [group, "feature", "bin", "prediction"], "left").select(
        group,
        "feature",
        "bin",
        (F.col("lo") + F.col("bin") * span / F.lit(float(bins))).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * span / F.lit(float(bins))).alias("upper"),
        "prediction",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def class_feature_ranges(df: DataFrame, label: str, feature: str, max_bins: int = 10) -> DataFrame:
    """Class counts in ``m = min(max_bins, distinct values)`` ranges; the last is 'maximum and above'."""
    rows = df.where(F.col(label).isNotNull() & F.col(feature).isNotNull()).select(
        F.col(label).alias("label"), F.col(feature).cast("double").alias("x")
    )
    s = rows.agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.countDistinct("x").alias("d")).first()
    spark = df.sparkSession
    if s["lo"] is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, label double, count bigint")
    lo, hi = float(s["lo"]), float(s["hi"])
    m = min(max_bins, int(s["d"]))
    if m == 1:
        b = F.lit(0)
        lower, upper = F.lit(lo), F.lit(None).cast("double")
    else:
        w = (hi - lo) / (m - 1)
        b = F.floor((F.col("x") - F.lit(lo)) * F.lit((m - 1) / (hi - lo))).cast("int")
        lower = F.lit(lo) + F.col("bin") * F.lit(w)
        upper = F.when(F.col("bin") < m - 1, F.lit(lo) + F.col("bin") * F.lit(w) + F.lit(w))
    counts = rows.groupBy(b.alias("bin"), "label").agg(F.count(F.lit(1)).alias("count"))
    grid = rows.select("label").distinct().select("label", F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias("bin"))
    return grid.join(counts, ["bin", "label"], "left").select(
        "bin", lower.alias("lower"), upper.alias("upper"), "label", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )
