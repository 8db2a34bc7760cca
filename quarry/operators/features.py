"""Feature engineering: scaling, binning, clipping, projections.

Operators replace the selected columns in place and keep every other column.
Whole-table statistics come from one aggregate per call (see
:mod:`quarry.functions.aggregates`) and enter the projection as literals, so
the transform itself is a single narrow, code-generated projection. Ranks
and order statistics use the distributed rank in :mod:`quarry.functions.ranks`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.aggregates import column_stats
from quarry.functions.ranks import with_position

RESCALE_FUNCTIONS = ("log10", "ln1p", "ln", "abs", "sqrt")


def _replace(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    return df.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])


def _check(df: DataFrame, columns: Sequence[str]) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns {missing}")


def assemble_features(df: DataFrame, features: Sequence[str], output: str = "features", as_vector: bool = False) -> DataFrame:
    """Collect ``features`` into one dense list of doubles (NULL if any is NULL)."""
    _check(df, features)
    cols = [F.col(c).cast("double") for c in features]
    any_null = F.lit(False)
    for c in features:
        any_null = any_null | F.col(c).isNull()
    arr = F.when(~any_null, F.array(*cols))
    return df.withColumn(output, array_to_vector(arr) if as_vector else arr)


def disassemble_features(df: DataFrame, column: str, names: Sequence[str]) -> DataFrame:
    """Split a list or vector column back into named double columns."""
    field = df.schema[column].dataType
    arr = F.col(column) if field.typeName() == "array" else vector_to_array(F.col(column))
    return df.select(*[c for c in df.columns if c != column], *[arr[i].alias(n) for i, n in enumerate(names)])


def min_max_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(x - min) * (1 / (max - min))``; a constant column gives 0."""
    _check(df, columns)
    stats = column_stats(df, columns, ["min", "max"])
    exprs = {}
    for c in columns:
        lo, hi = stats[c]["min"], stats[c]["max"]
        if lo is None:
            exprs[c] = F.col(c).cast("double")
        elif hi == lo:
            exprs[c] = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            exprs[c] = (F.col(c) - F.lit(float(lo))) * F.lit(1.0 / (float(hi) - float(lo)))
    return _replace(df, exprs)


def standardize_exprs(stats: dict[str, dict], columns: Sequence[str], with_mean: bool, with_std: bool) -> dict[str, Column]:
    """Projection expressions for standardizing with fitted means and deviations (zero deviation gives 0)."""
    exprs = {}
    for c in columns:
        mean, sd = stats[c]["mean"], stats[c]["stddev"]
        x = F.col(c).cast("double")
        if mean is None:
            exprs[c] = x
            continue
        centred = x - F.lit(float(mean)) if with_mean else x
        if with_std:
            if sd is None or sd == 0.0 or math.isnan(sd):
                exprs[c] = F.when(x.isNotNull(), F.lit(0.0))
            else:
                exprs[c] = centred / F.lit(float(sd))
        else:
            exprs[c] = centred
    return exprs


def standardize(df: DataFrame, columns: Sequence[str], with_mean: bool = True, with_std: bool = True) -> DataFrame:
    """Subtract the mean and/or divide by the sample standard deviation (zero deviation gives 0)."""
    _check(df, columns)
    stats = column_stats(df, columns, ["mean", "stddev"])
    return _replace(df, standardize_exprs(stats, columns, with_mean, with_std))


def normalize_rows(df: DataFrame, columns: Sequence[str], p: float = 2.0) -> DataFrame:
    """Divide each row's ``columns`` by their Lp norm (``p >= 1`` or ``inf``); a zero row is unchanged."""
    _check(df, columns)
    if not (p >= 1.0 or math.isinf(p)):
        raise ValueError("p must be at least 1 or infinity")
    xs = [F.col(c).cast("double") for c in columns]
    if math.isinf(p):
        norm = F.greatest(*[F.abs(x) for x in xs]) if len(xs) > 1 else F.abs(xs[0])
    elif p == 1.0:
        norm = sum((F.abs(x) for x in xs[1:]), F.abs(xs[0]))
    elif p == 2.0:
        norm = F.sqrt(sum((x * x for x in xs[1:]), xs[0] * xs[0]))
    else:
        norm = F.pow(sum((F.pow(F.abs(x), p) for x in xs[1:]), F.pow(F.abs(xs[0]), p)), 1.0 / p)
    any_null = F.lit(False)
    for x in xs:
        any_null = any_null | x.isNull()
    tmp = "__quarry_norm"
    normed = df.withColumn(tmp, norm)
    exprs = {
        c: F.when(any_null, F.lit(None).cast("double"))
        .when(F.col(tmp) == 0.0, F.col(c).cast("double"))
        .otherwise(F.col(c) / F.col(tmp))
        for c in columns
    }
    return _replace(normed, exprs).drop(tmp)


def rescale(df: DataFrame, columns: Sequence[str], function: str = "log10") -> DataFrame:
    """``f(x + s)`` with ``s = -2 * min`` when the column minimum is <= 0; undefined results are NULL."""
    _check(df, columns)
    if function not in RESCALE_FUNCTIONS:
        raise ValueError(f"function must be one of {RESCALE_FUNCTIONS}")
    stats = column_stats(df, columns, ["min"])
    exprs = {}
    for c in columns:
        m = stats[c]["min"]
        shift = -2.0 * float(m) if m is not None and m <= 0 else 0.0
        y = F.col(c).cast("double") + F.lit(shift)
        if function == "log10":
            exprs[c] = F.when(y > 0, F.log10(y))
        elif function == "ln":
            exprs[c] = F.when(y > 0, F.log(y))
        elif function == "ln1p":
            exprs[c] = F.when(y > -1, F.log1p(y))
        elif function == "abs":
            exprs[c] = F.abs(y)
        else:
            exprs[c] = F.when(y >= 0, F.sqrt(y))
    return _replace(df, exprs)


def column_product(df: DataFrame, left: str, right: str, name: str) -> DataFrame:
    """Replace two columns by their product ``name``."""
    _check(df, [left, right])
    return df.withColumn(name, F.col(left).cast("double") * F.col(right).cast("double")).drop(left, right)


def bin_equal_width(df: DataFrame, columns: Sequence[str], n: int) -> DataFrame:
    """``trunc((x - min) * ((n - 1) / (max - min)))`` as a double; only the maximum reaches ``n - 1``."""
    _check(df, columns)
    if n < 2:
        raise ValueError("n must be at least 2")
    stats = column_stats(df, columns, ["min", "max"])
    exprs = {}
    for c in columns:
        lo, hi = stats[c]["min"], stats[c]["max"]
        if lo is None:
            exprs[c] = F.col(c).cast("double")
        elif lo == hi:
            exprs[c] = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            scaled = (F.col(c) - F.lit(float(lo))) * F.lit((n - 1) / (float(hi) - float(lo)))
            exprs[c] = F.floor(scaled).cast("double")
    return _replace(df, exprs)


def _long_values(df: DataFrame, columns: Sequence[str], id_col: str | None = None) -> DataFrame:
    """``(id, feature, value)`` for every non-NULL value: one row per cell, one scan."""
    ids = [F.col(id_col)] if id_col else []
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])
    stacked = df.select(*ids, F.explode(cells).alias("cell"))
    keep = ([id_col] if id_col else []) + ["cell.feature", "cell.value"]
    return stacked.select(*keep).where(F.col("value").isNotNull())


def bin_equal_frequency(df: DataFrame, columns: Sequence[str], n: int, id_col: str = "row_id") -> DataFrame:
    """Bin ``trunc(i / (N / n))``, ``i`` the 0-based rank by value then ``id_col``, per column.

    All columns are ranked in one distributed sort of ``(feature, value, id)``.
    """
    _check(df, list(columns) + [id_col])
    cells = _long_values(df, columns, id_col)
    counts = {r["feature"]: r["n"] for r in cells.groupBy("feature").agg(F.count(F.lit(1)).alias("n")).collect()}
    ranked = with_position(cells, ["feature", "value", id_col], name="pos")
    start, offsets = 0, {}
    for c in sorted(counts):
        offsets[c], start = start, start + counts[c]
    offset = F.create_map(*[x for c in sorted(counts) for x in (F.lit(c), F.lit(offsets[c]))]) if counts else None
    size = F.create_map(*[x for c in sorted(counts) for x in (F.lit(c), F.lit(float(counts[c])))]) if counts else None
    if not counts:
        return _replace(df, {c: F.lit(None).cast("double") for c in columns})
    binned = ranked.select(
        id_col,
        "feature",
        F.floor((F.col("pos") - offset[F.col("feature")]) / (size[F.col("feature")] / F.lit(float(n)))).cast("double").alias("bin"),
    )
    wide = binned.groupBy(id_col).agg(*[F.max(F.when(F.col("feature") == c, F.col("bin"))).alias(c) for c in columns])
    return df.drop(*columns).join(wide, id_col, "left").select(*df.columns)


def clip(df: DataFrame, bounds: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """Clamp each column to ``[lower, upper]``; NULL stays NULL (unlike bare ``greatest``/``least``)."""
    exprs = {}
    for c, (lo, hi) in bounds.items():
        x = F.col(c)
        e = x
        if lo is not None:
            e = F.when(x < F.lit(lo), F.lit(lo)).otherwise(e)
        if hi is not None:
            e = F.when(x > F.lit(hi), F.lit(hi)).otherwise(e)
        exprs[c] = e.cast(df.schema[c].dataType)
    return _replace(df, exprs)


def clip_threshold(df: DataFrame, columns: Sequence[str], lower: float, upper: float) -> DataFrame:
    """Clamp to fixed bounds."""
    _check(df, columns)
    return clip(df, {c: (lower, upper) for c in columns})


def clip_zscore(df: DataFrame, columns: Sequence[str], k: float) -> DataFrame:
    """Clamp to ``mean +- k * sample stddev``."""
    _check(df, columns)
    stats = column_stats(df, columns, ["mean", "stddev"])
    bounds = {}
    for c in columns:
        m, s = stats[c]["mean"], stats[c]["stddev"]
        if m is None:
            continue
        s = 0.0 if s is None or math.isnan(s) else s
        bounds[c] = (m - k * s, m + k * s)
    return clip(df, bounds)


def percentile_bounds(df: DataFrame, columns: Sequence[str], lower: float, upper: float) -> dict[str, tuple[float, float]]:
    """Sorted values at 0-based ``trunc(N*lower)`` and ``min(trunc(N*upper), N-1)`` per column."""
    cells = _long_values(df, columns)
    counts = {r["feature"]: r["n"] for r in cells.groupBy("feature").agg(F.count(F.lit(1)).alias("n")).collect()}
    wanted, start, lookup = [], 0, {}
    for c in sorted(counts):
        n = counts[c]
        lo_i = min(int(math.floor(n * lower)), n - 1)
        hi_i = min(int(math.floor(n * upper)), n - 1)
        wanted += [start + lo_i, start + hi_i]
        lookup[c] = (start + lo_i, start + hi_i)
        start += n
    if not wanted:
        return {}
    ranked = with_position(cells, ["feature", "value"], name="pos")
    picked = {r["pos"]: r["value"] for r in ranked.where(F.col("pos").isin(wanted)).select("pos", "value").collect()}
    return {c: (picked[lookup[c][0]], picked[lookup[c][1]]) for c in lookup}


def clip_percentile(df: DataFrame, columns: Sequence[str], lower: float, upper: float) -> DataFrame:
    """Clamp to two order statistics taken at fractions ``lower`` and ``upper``, no interpolation."""
    _check(df, columns)
    return clip(df, percentile_bounds(df, columns, lower, upper))


def _gram(df: DataFrame, columns: Sequence[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, column sums and ``X'X`` over rows where every column is non-NULL, in one aggregate."""
    complete = df.where(F.lit(True) if not columns else F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in columns)))
    d = len(columns)
    exprs = [F.count(F.lit(1)).alias("n")]
    exprs += [F.sum(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(columns)]
    exprs += [
        F.sum(F.col(columns[i]).cast("double") * F.col(columns[j]).cast("double")).alias(f"p{i}_{j}")
        for i in range(d)
        for j in range(i, d)
    ]
    row = complete.agg(*exprs).first()
    n = row["n"]
    sums = np.array([row[f"s{i}"] or 0.0 for i in range(d)])
    gram = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            gram[i, j] = gram[j, i] = row[f"p{i}_{j}"] or 0.0
    return n, sums, gram


def _top_vectors(matrix: np.ndarray, k: int) -> np.ndarray:
    values, vectors = np.linalg.eigh(matrix)
    order = np.argsort(values)[::-1][:k]
    top = vectors[:, order]
    for j in range(top.shape[1]):
        if top[np.argmax(np.abs(top[:, j])), j] < 0:
            top[:, j] = -top[:, j]
    return top


def principal_components(df: DataFrame, columns: Sequence[str], k: int) -> np.ndarray:
    """Top ``k`` eigenvectors of the sample covariance matrix, largest entry positive."""
    complete = df.dropna(subset=list(columns)).select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)])
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    # centred sums, which stay exact for columns far from zero
    row = complete.agg(F.count(F.lit(1)), *[F.covar_samp(f"c{i}", f"c{j}") for i, j in pairs]).first()
    if row[0] < 2:
        raise ValueError("need at least two complete rows")
    cov = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, row[1:]):
        cov[i, j] = cov[j, i] = value
    return _top_vectors(cov, k)


def right_singular_vectors(df: DataFrame, columns: Sequence[str], k: int) -> np.ndarray:
    """Top ``k`` eigenvectors of ``X'X`` (uncentred), largest entry positive."""
    _, _, gram = _gram(df, columns)
    return _top_vectors(gram, k)


def project(df: DataFrame, columns: Sequence[str], vectors: np.ndarray, prefix: str, keep: bool = False) -> DataFrame:
    """Add ``prefix_1..k`` = the row's values dotted with each vector; NULL if any value is NULL."""
    outs = []
    for j in range(vectors.shape[1]):
        dot = sum(
            (F.col(c).cast("double") * F.lit(float(vectors[i, j])) for i, c in enumerate(columns[1:], start=1)),
            F.col(columns[0]).cast("double") * F.lit(float(vectors[0, j])),
        )
        outs.append(dot.alias(f"{prefix}_{j + 1}"))
    projected = df.select("*", *outs)
    return projected if keep else projected.drop(*columns)


def pca_project(df: DataFrame, columns: Sequence[str], k: int, prefix: str = "pc") -> DataFrame:
    """Project uncentred rows onto the top ``k`` principal components."""
    _check(df, columns)
    return project(df, columns, principal_components(df, columns, k), prefix)


def svd_project(df: DataFrame, columns: Sequence[str], k: int, prefix: str = "sv") -> DataFrame:
    """``U_k * Sigma_k`` of the uncentred matrix, computed as ``X * V_k``."""
    _check(df, columns)
    return project(df, columns, right_singular_vectors(df, columns, k), prefix)
