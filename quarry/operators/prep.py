"""Fitted preparation steps that can be saved with a model and replayed on new tables.

Each estimator learns its statistics in one aggregate over the training table
and stores them as plain parameters; the fitted model applies them as
literals, so new data never influences the preparation.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.aggregates import column_stats
from quarry.operators.features import standardize_exprs


class _ColumnsParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "columns", typeConverter=TypeConverters.toListString)


class MeanFillModel(Model, _ColumnsParams, DefaultParamsReadable, DefaultParamsWritable):
    """Replace NULLs by fitted values."""

    fillValues = Param(Params._dummy(), "fillValues", "fitted fill values", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, fillValues: list[float] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        values = dict(zip(self.getOrDefault(self.inputCols), self.getOrDefault(self.fillValues)))
        return df.select(*[F.coalesce(F.col(c), F.lit(values[c]).cast(df.schema[c].dataType)).alias(c) if c in values else F.col(c) for c in df.columns])


class MeanFill(Estimator, _ColumnsParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learn each column's mean over its non-NULL values."""

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> MeanFillModel:
        cols = self.getOrDefault(self.inputCols)
        stats = column_stats(df, cols, ["mean"])
        return MeanFillModel(inputCols=cols, fillValues=[float(stats[c]["mean"]) if stats[c]["mean"] is not None else 0.0 for c in cols])


class StandardizeModel(Model, _ColumnsParams, DefaultParamsReadable, DefaultParamsWritable):
    """``(x - mean) / sd`` with fitted values; zero deviation gives 0."""

    means = Param(Params._dummy(), "means", "fitted means", typeConverter=TypeConverters.toListFloat)
    stddevs = Param(Params._dummy(), "stddevs", "fitted sample deviations", typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, means: list[float] | None = None, stddevs: list[float] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = self.getOrDefault(self.inputCols)
        stats = {c: {"mean": m, "stddev": s} for c, m, s in zip(cols, self.getOrDefault(self.means), self.getOrDefault(self.stddevs))}
        exprs = standardize_exprs(stats, cols, True, True)
        return df.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])


class Standardize(Estimator, _ColumnsParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learn each column's mean and sample standard deviation."""

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> StandardizeModel:
        cols = self.getOrDefault(self.inputCols)
        stats = column_stats(df, cols, ["mean", "stddev"])
        means = [float(stats[c]["mean"] or 0.0) for c in cols]
        sds = [float(stats[c]["stddev"]) if stats[c]["stddev"] is not None else 0.0 for c in cols]
        return StandardizeModel(inputCols=cols, means=means, stddevs=sds)
