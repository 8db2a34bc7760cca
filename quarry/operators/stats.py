"""Profiles, correlations and hypothesis tests as typed DataFrames.

Counting is done by Spark aggregates (with map-side partial aggregation, so
a hot value costs nothing extra); only the final handful of numbers per
feature are turned into p-values, by a vectorised UDF over the aggregated
rows or by ``pyspark.ml.stat``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.stat import KolmogorovSmirnovTest
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from quarry.functions.aggregates import column_stats
from quarry.functions.distributions import ks_p_value, with_p_value
from quarry.functions.ranks import with_position
from quarry.session import ensure_checkpoint_dir

#: A value with more rows than this is joined to its rank by a broadcast.
FREQUENT = 1_000_000

# Strength bands of a correlation coefficient: lower bound (inclusive) and name.
CORRELATION_BANDS = [
    (0.8, "very strong positive"),
    (0.6, "strong positive"),
    (0.4, "moderate positive"),
    (0.2, "weak positive"),
    (0.0, "very weak positive"),
    (-0.2, "very weak negative"),
    (-0.4, "weak negative"),
    (-0.6, "moderate negative"),
    (-0.8, "strong negative"),
]
LOWEST_BAND = "very strong negative"


def correlation_band(coef: Column) -> Column:
    """Name of the left-closed 0.2-wide band holding ``coef``; both ends closed, NULL stays NULL."""
    expr = F.when(coef.isNull(), F.lit(None).cast("string"))
    for lower, name in CORRELATION_BANDS:
        expr = expr.when(coef >= F.lit(lower), F.lit(name))
    return expr.otherwise(F.lit(LOWEST_BAND))


def _both(df: DataFrame, a: str, b: str) -> DataFrame:
    return df.where(F.col(a).isNotNull() & F.col(b).isNotNull())


def table_statistics(df: DataFrame, columns: Sequence[str] | None = None, key: str | None = None, group: Sequence[str] = ()) -> DataFrame:
    """Per numeric column (and group): records, lost_records, mean, variance, stddev, min, max (one scan).

    Aggregates all columns at once, then turns each wide row into one
    row per column with ``inline``; NULL where a value is undefined.
    """
    numeric = (IntegerType, LongType, DoubleType)
    if columns is None:
        columns = [f.name for f in df.schema.fields if f.name != key and isinstance(f.dataType, numeric) or (
            f.name != key and f.dataType.typeName() in ("float", "short", "byte", "decimal"))]
    parts = []
    for c in columns:
        x = F.col(c).cast("double")
        parts.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(x).alias("records"),
                (F.count(F.lit(1)) - F.count(x)).alias("lost_records"),
                F.avg(x).alias("mean"),
                F.var_samp(x).alias("variance"),
                F.stddev_samp(x).alias("stddev"),
                F.min(x).alias("min"),
                F.max(x).alias("max"),
            )
        )
    wide = df.groupBy(*group).agg(F.array(*parts).alias("cols"))
    out = wide.select(*group, F.inline("cols"))
    # var_samp of one value is NULL in Spark, NaN under the legacy flag: normalise to NULL.
    return out.select(
        *group,
        "column_name",
        "records",
        "lost_records",
        "mean",
        F.when(~F.isnan("variance"), F.col("variance")).alias("variance"),
        F.when(~F.isnan("stddev"), F.col("stddev")).alias("stddev"),
        "min",
        "max",
    )


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width bins over ``[min, max]``: left-closed, the last closed at both ends, empty bins kept."""
    spark = df.sparkSession
    stats = column_stats(df, [column], ["min", "max"])[column]
    lo, hi = stats["min"], stats["max"]
    schema = "bin int, lower double, upper double, count bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(lo), float(hi)
    x = df.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    if lo == hi:
        return x.agg(F.count(F.lit(1)).alias("count")).select(
            F.lit(0).alias("bin"), F.lit(lo).alias("lower"), F.lit(hi).alias("upper"), "count"
        )
    width = hi - lo
    b = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(width) * F.lit(float(bins))), F.lit(bins - 1)).cast("int")
    counts = x.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        grid.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + F.col("bin") * F.lit(width) / F.lit(float(bins))).alias("lower"),
            (F.lit(lo) + (F.col("bin") + 1) * F.lit(width) / F.lit(float(bins))).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
    )


def percentile_profile(df: DataFrame, column: str) -> DataFrame:
    """Values at 1-based rank ``floor(p*N/100)`` for ``p = 1..100`` if ``N > 100``, else every value."""
    values = df.select(F.col(column).cast("double").alias("value")).where(F.col("value").isNotNull())
    n = values.count()
    ranked = with_position(values, ["value"], name="pos")
    if n > 100:
        # several p can share one rank when N is small: keep them all
        per_rank: dict[int, list[int]] = {}
        for p in range(1, 101):
            per_rank.setdefault((p * n) // 100 - 1, []).append(p)
        picked = ranked.where(F.col("pos").isin(list(per_rank)))
        ps = F.create_map(*[x for pos, lst in per_rank.items() for x in (F.lit(pos), F.array(*[F.lit(v) for v in lst]))])
        return picked.select(F.explode(ps[F.col("pos")]).alias("p"), "value").select(F.col("p").cast("int"), "value")
    return ranked.select((F.col("pos") + 1).cast("int").alias("p"), "value")


def pearson_correlation(df: DataFrame, a: str, b: str) -> DataFrame:
    """Pearson coefficient with its band; NULL with fewer than 2 rows or zero variance."""
    rows = _both(df, a, b)
    x, y = F.col(a).cast("double"), F.col(b).cast("double")
    # built from guarded parts: Spark's corr divides by zero on a constant column under ANSI mode
    agg = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp(x, y).alias("cov"),
        F.stddev_samp(x).alias("sa"),
        F.stddev_samp(y).alias("sb"),
    )
    defined = (F.col("n") >= 2) & (F.col("sa") > 0) & (F.col("sb") > 0)
    coef = F.when(defined, F.least(F.greatest(F.col("cov") / (F.col("sa") * F.col("sb")), F.lit(-1.0)), F.lit(1.0)))
    return agg.select(F.lit(a).alias("col_1"), F.lit(b).alias("col_2"), coef.alias("coefficient")).select(
        "col_1", "col_2", "coefficient", correlation_band(F.col("coefficient")).alias("band")
    )


def average_ranks(values: DataFrame) -> DataFrame:
    """``(feature, value, avg_rank, n)``: 1-based ranks within each feature, ties averaged, and the rows of each value.

    One distributed sort of all values; a value's average rank is the mean of
    the positions it occupies, aggregated per value.
    """
    counts = {r["feature"]: r["n"] for r in values.groupBy("feature").agg(F.count(F.lit(1)).alias("n")).collect()}
    start, offsets = 0, {}
    for f in sorted(counts):
        offsets[f], start = start, start + counts[f]
    ranked = with_position(values, ["feature", "value"], name="pos")
    if not offsets:
        return ranked.select("feature", "value", F.lit(None).cast("double").alias("avg_rank"), F.lit(0).cast("long").alias("n"))
    off = F.create_map(*[x for f in sorted(offsets) for x in (F.lit(f), F.lit(offsets[f]))])
    return ranked.groupBy("feature", "value").agg(
        (F.avg(F.col("pos") - off[F.col("feature")]) + 1).alias("avg_rank"), F.count(F.lit(1)).alias("n")
    )


def _with_rank(rows: DataFrame, value: str, ranks: DataFrame, feature: str, name: str) -> DataFrame:
    """Add each row's average rank. Frequent values meet their rank where the rows are, so none fills a task."""
    mine = ranks.where(F.col("feature") == feature).select(F.col("value").alias(value), F.col("avg_rank").alias(name), "n")
    # at most one value for every FREQUENT rows
    often = F.broadcast(mine.where(F.col("n") > FREQUENT).drop("n"))
    rest = rows.join(often.select(value), value, "left_anti").join(mine.where(F.col("n") <= FREQUENT).drop("n"), value)
    return rows.join(often, value).unionByName(rest)


def spearman_correlation(df: DataFrame, a: str, b: str) -> DataFrame:
    """Pearson correlation of average ranks, with its band."""
    rows = _both(df, a, b).select(F.col(a).cast("double").alias("va"), F.col(b).cast("double").alias("vb"))
    cells = rows.select(
        F.explode(F.array(F.struct(F.lit("a").alias("feature"), F.col("va").alias("value")),
                          F.struct(F.lit("b").alias("feature"), F.col("vb").alias("value")))).alias("c")
    ).select("c.feature", "c.value")
    ensure_checkpoint_dir(df.sparkSession)
    ranks = average_ranks(cells).checkpoint()
    ranked = _with_rank(_with_rank(rows, "va", ranks, "a", "ra"), "vb", ranks, "b", "rb")
    return pearson_correlation(ranked, "ra", "rb").select(
        F.lit(a).alias("col_1"), F.lit(b).alias("col_2"), "coefficient", "band"
    )


def covariance(df: DataFrame, a: str, b: str) -> DataFrame:
    """Sample covariance labelled positive, negative or independent (exactly 0)."""
    rows = _both(df, a, b)
    agg = rows.agg(F.count(F.lit(1)).alias("n"), F.covar_samp(F.col(a).cast("double"), F.col(b).cast("double")).alias("c"))
    cov = F.when(F.col("n") >= 2, F.col("c"))
    out = agg.select(F.lit(a).alias("col_1"), F.lit(b).alias("col_2"), cov.alias("covariance"))
    relation = (
        F.when(F.col("covariance").isNull(), F.lit(None).cast("string"))
        .when(F.col("covariance") > 0, "positive")
        .when(F.col("covariance") < 0, "negative")
        .otherwise("independent")
    )
    return out.select("col_1", "col_2", "covariance", relation.alias("relation"))


def impurity(df: DataFrame, label: str, feature: str, baseline: str = "label") -> DataFrame:
    """Gini and entropy of ``feature`` and the gains it gives about ``label``.

    ``baseline="feature"`` starts the gains from the feature's own impurity
    instead of the label's. A feature whose values are all distinct is rejected.
    """
    if baseline not in ("label", "feature"):
        raise ValueError("baseline must be 'label' or 'feature'")
    rows = _both(df, label, feature).select(F.col(feature).alias("x"), F.col(label).alias("y"))
    cells = rows.groupBy("x", "y").agg(F.count(F.lit(1)).cast("double").alias("c"))
    per_x = cells.groupBy("x").agg(
        F.sum("c").alias("nx"),
        F.sum(F.col("c") * F.col("c")).alias("sq"),
        F.sum(F.col("c") * F.log2("c")).alias("clogc"),
    )
    xs = per_x.agg(
        F.sum("nx").alias("n"),
        F.count(F.lit(1)).alias("distinct_x"),
        F.sum(F.col("nx") * F.col("nx")).alias("nx2"),
        F.sum(F.col("nx") * F.log2("nx")).alias("nxlog"),
        F.sum(F.col("nx") - F.col("sq") / F.col("nx")).alias("w_gini"),
        F.sum(F.col("nx") * F.log2("nx") - F.col("clogc")).alias("w_ent"),
    ).first()
    ys = cells.groupBy("y").agg(F.sum("c").alias("ny")).agg(
        F.sum(F.col("ny") * F.col("ny")).alias("ny2"), F.sum(F.col("ny") * F.log2("ny")).alias("nylog")
    ).first()
    n = xs["n"]
    if not n:
        raise ValueError("no rows with both label and feature")
    if xs["distinct_x"] == n:
        raise ValueError(f"feature {feature!r} has only distinct values")
    gini_x = 1.0 - xs["nx2"] / (n * n)
    ent_x = math.log2(n) - xs["nxlog"] / n
    gini_y = 1.0 - ys["ny2"] / (n * n)
    ent_y = math.log2(n) - ys["nylog"] / n
    cond_gini = xs["w_gini"] / n
    cond_ent = xs["w_ent"] / n
    start_gini, start_ent = (gini_y, ent_y) if baseline == "label" else (gini_x, ent_x)
    info_gain = start_ent - cond_ent
    ratio = info_gain / ent_x if ent_x > 0 else None
    schema = StructType(
        [StructField("feature", StringType())]
        + [StructField(c, DoubleType()) for c in ("gini", "entropy", "gini_gain", "info_gain", "gain_ratio")]
    )
    return df.sparkSession.createDataFrame(
        [(feature, float(gini_x), float(ent_x), float(start_gini - cond_gini), float(info_gain), ratio)], schema
    )


def contingency_tests(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """Pearson chi-square test of each feature against the label: ``feature, statistic, dof, p_value``.

    Uses ``chi2 = N * (sum o^2 / (row * col) - 1)`` over the cells present,
    which equals the sum over all cells of ``(o - e)^2 / e``.
    """
    cells_in = df.select(
        F.col(label).alias("y"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features])).alias("c"),
    ).select("c.feature", "c.x", "y").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    cells = cells_in.groupBy("feature", "x", "y").agg(F.count(F.lit(1)).cast("double").alias("o"))
    rows_t = cells.groupBy("feature", "x").agg(F.sum("o").alias("r"))
    cols_t = cells.groupBy("feature", "y").agg(F.sum("o").alias("k"))
    joined = cells.join(rows_t, ["feature", "x"]).join(cols_t, ["feature", "y"])
    per_feature = joined.groupBy("feature").agg(
        F.sum("o").alias("n"),
        F.sum(F.col("o") * F.col("o") / (F.col("r") * F.col("k"))).alias("s"),
        F.countDistinct("x").alias("nr"),
        F.countDistinct("y").alias("nc"),
    )
    stat = F.col("n") * (F.col("s") - F.lit(1.0))
    dof = ((F.col("nr") - 1) * (F.col("nc") - 1)).cast("int")
    # one row per feature
    tested = with_p_value(per_feature.select("feature", F.greatest(stat, F.lit(0.0)).alias("statistic"), dof.alias("dof")))
    order = F.create_map(*[x for i, f in enumerate(features) for x in (F.lit(f), F.lit(i))])
    grid = df.sparkSession.createDataFrame([(f, i) for i, f in enumerate(features)], "feature string, ord int")
    return grid.join(tested, "feature", "left").select(
        "feature",
        F.coalesce(F.col("statistic"), F.lit(0.0)).alias("statistic"),
        F.coalesce(F.col("dof"), F.lit(0)).alias("dof"),
        F.coalesce(F.col("p_value"), F.lit(1.0)).alias("p_value"),
        "ord",
    ).drop("ord").withColumn("__o", order[F.col("feature")]).orderBy("__o").drop("__o")


def chi_square_independence(df: DataFrame, label: str, features: Sequence[str], alpha: float = 0.05) -> DataFrame:
    """Chi-square test per feature; ``dependent`` when ``p_value < alpha``."""
    return contingency_tests(df, label, features).withColumn("dependent", F.col("p_value") < F.lit(alpha))


def chi_square_select(df: DataFrame, label: str, features: Sequence[str], k: int) -> DataFrame:
    """Rank features by chi-square statistic (ties by given order); the top ``k`` are ``selected``."""
    tests = contingency_tests(df, label, features).collect()
    order = {f: i for i, f in enumerate(features)}
    ranked = sorted(tests, key=lambda r: (-r["statistic"], order[r["feature"]]))
    rows = [
        (r["feature"], float(r["statistic"]), int(r["dof"]), float(r["p_value"]), i + 1, i < k)
        for i, r in enumerate(ranked)
    ]
    schema = "feature string, statistic double, dof int, p_value double, rank int, selected boolean"
    return df.sparkSession.createDataFrame(rows, schema)


def keep_selected(df: DataFrame, ranking: DataFrame, features: Sequence[str]) -> DataFrame:
    """The input with only the selected features kept under their own names."""
    chosen = {r["feature"] for r in ranking.where("selected").select("feature").collect()}
    return df.drop(*[f for f in features if f not in chosen])


def chi_square_uniform(counts: DataFrame, observed: str = "observed", alpha: float = 0.05) -> DataFrame:
    """Goodness of fit to uniform, each row one category's count: ``sum (o - mean)^2 / mean``."""
    o = F.col(observed).cast("double")
    agg = counts.agg(F.count(F.lit(1)).alias("m"), F.sum(o).alias("so"), F.sum(o * o).alias("soo"))
    mean = F.col("so") / F.col("m")
    stat = F.when(F.col("m") > 0, (F.col("soo") - F.col("so") * mean) / mean)
    dof = (F.col("m") - 1).cast("int")
    tested = agg.select(F.greatest(F.coalesce(stat, F.lit(0.0)), F.lit(0.0)).alias("statistic"), dof.alias("dof"))
    return with_p_value(tested).withColumn("uniform", F.col("p_value") >= F.lit(alpha))


def chi_square_expected(counts: DataFrame, observed: str = "observed", expected: str = "expected", alpha: float = 0.05) -> DataFrame:
    """Goodness of fit to ``expected`` rescaled to the observed total; ``e' = 0 < o`` gives an infinite statistic.

    The two totals are one collected row; the statistic is then one more aggregate.
    """
    tot = counts.agg(F.sum(F.col(observed).cast("double")).alias("so"), F.sum(F.col(expected).cast("double")).alias("se")).first()
    so, se = tot["so"] or 0.0, tot["se"] or 0.0
    o = F.col(observed).cast("double")
    e = F.col(expected).cast("double") * F.lit(so / se if se else 0.0)
    term = F.when(e > 0, (o - e) * (o - e) / e).when(o > 0, F.lit(float("inf"))).otherwise(F.lit(0.0))
    stat = counts.agg(F.sum(term).alias("statistic"), F.count(F.lit(1)).alias("m"))
    tested = stat.select(F.coalesce("statistic", F.lit(0.0)).alias("statistic"), (F.col("m") - 1).cast("int").alias("dof"))
    return with_p_value(tested).withColumn("consistent", F.col("p_value") >= F.lit(alpha))


def ks_normality(df: DataFrame, column: str, alpha: float = 0.05) -> DataFrame:
    """Two-sided one-sample Kolmogorov-Smirnov test against a normal with the sample's mean and deviation.

    One row. A constant column is the normal distribution with deviation 0
    itself (statistic 0); a column without values gives NULLs.
    """
    values = df.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    stats = column_stats(values, ["x"], ["mean", "stddev"])["x"]
    n = values.count()
    schema = "statistic double, p_value double, normal boolean"
    if n == 0 or not stats["stddev"] or math.isnan(stats["stddev"]):
        return df.sparkSession.createDataFrame([(0.0, 1.0, True) if n else (None, None, None)], schema)
    res = KolmogorovSmirnovTest.test(values, "x", "norm", float(stats["mean"]), float(stats["stddev"]))
    found = res.first()
    # Spark's own p-value counts the sample in 32 bits
    p = found["pValue"] if n < 1 << 31 else ks_p_value(df.sparkSession, found["statistic"], n)
    return df.sparkSession.createDataFrame([(found["statistic"], p, p >= alpha)], schema)

