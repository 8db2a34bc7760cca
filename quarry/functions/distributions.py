"""Tail probabilities for test statistics.

Tests end in a handful of rows, one for each feature or table. Their p-values
come from the special functions of Apache Commons Math, which is part of every
Spark distribution, so they hold for any number of degrees of freedom.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def chi2_upper_tail(spark: SparkSession, statistic: float | None, dof: int | None) -> float | None:
    """The chance of a chi-square value above ``statistic``; 1 without degrees of freedom."""
    if statistic is None or dof is None or math.isnan(statistic):
        return None
    if dof <= 0 or statistic <= 0:
        return 1.0
    if math.isinf(statistic):
        return 0.0
    return float(spark._jvm.org.apache.commons.math3.special.Gamma.regularizedGammaQ(dof / 2.0, statistic / 2.0))


def with_p_value(tests: DataFrame, name: str = "p_value") -> DataFrame:
    """Add the chi-square p-value of ``statistic`` at ``dof`` to a table with one row per test."""
    spark = tests.sparkSession
    rows = [(*r, chi2_upper_tail(spark, r["statistic"], r["dof"])) for r in tests.collect()]
    return spark.createDataFrame(rows, tests.withColumn(name, F.lit(None).cast("double")).schema)


def ks_p_value(spark: SparkSession, statistic: float, n: int) -> float:
    """The chance of a Kolmogorov-Smirnov statistic of at least ``statistic`` for a very large sample of ``n`` values."""
    test = spark._jvm.org.apache.commons.math3.stat.inference.KolmogorovSmirnovTest()
    return min(1.0, max(0.0, 1.0 - float(test.ksSum(statistic * math.sqrt(n), 1e-20, 100_000))))
