"""Isotonic regression whose blocks stay distributed.

The least-squares curve that never falls pools neighbouring values into blocks
of equal fit. Summed up from the left, its points are the lower hull of
(number of rows, sum of labels). So a stretch with too many values for one
task is cut at the point that lies farthest below the line between its ends: a
block always ends there, and both sides can be fitted on their own. If no
point lies below the line, the stretch is one block. Short stretches are pooled
side by side, one task each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast, keyword_only
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.ranks import with_position, with_running_sums
from quarry.session import ensure_checkpoint_dir, fresh_name, store_path

#: Distinct values that one task pools.
TASK_VALUES = 1 << 20
#: Blocks of a fitted curve that are sent to the executors at once, 24 bytes each.
SENT_BLOCKS = 1 << 20

_BLOCKS = "first double, last double, fitted double"


def _pool(values: pd.DataFrame) -> pd.DataFrame:
    """Pool adjacent values of one stretch until the means rise."""
    values = values.sort_values("x")
    sums, counts, starts = [], [], []
    for i, (s, n) in enumerate(zip(values["s"].tolist(), values["n"].tolist())):
        start = i
        while sums and sums[-1] * n >= s * counts[-1]:
            s, n, start = s + sums.pop(), n + counts.pop(), starts.pop()
        sums.append(s)
        counts.append(n)
        starts.append(start)
    x = values["x"].to_numpy()
    ends = np.array([*starts[1:], len(x)]) - 1
    return pd.DataFrame({"first": x[starts], "last": x[ends], "fitted": np.array(sums) / np.array(counts)})


def isotonic_blocks(df: DataFrame, feature: str, label: str, isotonic: bool = True, task_values: int = TASK_VALUES) -> DataFrame:
    """``(first, last, fitted)`` of each block of equal fit: the first and last feature value in it.

    Rows with a null feature or label take no part. ``isotonic=False`` fits a
    curve that never rises. An empty table has no blocks.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sign = 1.0 if isotonic else -1.0
    x, y = F.col(feature).cast("double"), F.col(label).cast("double")
    values = df.where(x.isNotNull() & y.isNotNull()).groupBy((x + 0.0).alias("x")).agg(F.sum(y * sign).alias("s"), F.count(F.lit(1)).alias("n")).checkpoint()
    short, whole = [values.withColumn("after", F.lit(float("-inf")))], []
    if values.count() > task_values:
        short, long_ = [], with_running_sums(values, ["x"], ["s", "n"]).withColumn("after", F.lit(float("-inf"))).checkpoint()
        while True:
            # a stretch is known by the value it begins after; only one row for each that is still too long is broadcast
            before = F.struct((F.col("cum_s") - F.col("s")).alias("s"), (F.col("cum_n") - F.col("n")).alias("n"))
            ends = long_.groupBy("after").agg(F.min_by(before, "x").alias("start"), F.max_by(F.struct("cum_s", "cum_n"), "x").alias("end"))
            long_ = long_.join(F.broadcast(ends), "after")
            slope = (F.col("end.cum_s") - F.col("start.s")) / (F.col("end.cum_n") - F.col("start.n"))
            below = F.col("cum_s") - F.col("start.s") - slope * (F.col("cum_n") - F.col("start.n"))
            cuts = long_.groupBy("after").agg(F.min(F.struct(below.alias("below"), F.col("x").alias("cut"))).alias("low"), F.max("x").alias("last")).select("after", "low.*", "last")
            is_block = (F.col("below") >= 0) | (F.col("cut") == F.col("last"))
            told = long_.drop("start", "end").join(F.broadcast(cuts), "after")
            whole.append(told.where(is_block).groupBy("after").agg(F.min("x").alias("first"), F.max("x").alias("last"), (F.sum("s") / F.sum("n")).alias("fitted")).drop("after"))
            cut = told.where(~is_block).withColumn("after", F.when(F.col("x") <= F.col("cut"), F.col("after")).otherwise(F.col("cut")))
            cut = cut.drop("below", "cut", "last").checkpoint()
            sizes = cut.groupBy("after").agg(F.count(F.lit(1)).alias("values"))
            short.append(cut.join(sizes.where(F.col("values") <= task_values), "after").select("x", "s", "n", "after"))
            long_ = cut.join(sizes.where(F.col("values") > task_values).drop("values"), "after", "left_semi")
            if long_.isEmpty():
                break
    found = None
    for part in [*(s.groupBy("after").applyInPandas(_pool, _BLOCKS) for s in short), *whole]:
        found = part if found is None else found.unionByName(part)
    return found.withColumn("fitted", F.col("fitted") * sign)


def _along(curve: Broadcast):
    """The height of a curve, given by its corners, at each value."""

    @F.pandas_udf("double")
    def height(values: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for v in values:
            yield pd.Series(np.interp(v, *curve.value))

    return height


class StoredCurve(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted curve in a stored table of blocks, read in slices of bounded size.

    Between two blocks the prediction goes along the line that joins them; outside
    all of them it is that of the nearest one.
    """

    path = Param(Params._dummy(), "path", "folder of the curve's blocks, numbered by position", typeConverter=TypeConverters.toString)
    blocks = Param(Params._dummy(), "blocks", "number of blocks", typeConverter=TypeConverters.toInt)
    featuresCol = Param(Params._dummy(), "featuresCol", "vector whose first element is the feature", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, path: str | None = None, blocks: int | None = None, featuresCol: str | None = None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _transform(self, df: DataFrame) -> DataFrame:
        spark, n = df.sparkSession, self.getOrDefault(self.blocks)
        stored = spark.read.parquet(self.getOrDefault(self.path))
        x = vector_to_array(F.col(self.getOrDefault(self.featuresCol)))[0]
        if not n:
            return df.withColumn("prediction", F.lit(None).cast("double"))
        slices = None
        for start in range(0, n, SENT_BLOCKS):
            # the next slice's first block ends this one, so that the line to it is known
            some = stored.where(F.col("position").between(start, start + SENT_BLOCKS)).orderBy("position").toPandas()
            ends, fitted = some[["first", "last"]].to_numpy().ravel(), some["fitted"].to_numpy().repeat(2)
            inside = x >= float(ends[0]) if start else F.lit(True)
            if start + SENT_BLOCKS < n:
                inside = inside & (x < float(ends[-2]))
            predicted = _along(spark.sparkContext.broadcast((ends, fitted)))
            part = df.where(inside if start else F.coalesce(inside, F.lit(True))).withColumn("prediction", predicted(x))
            slices = part if slices is None else slices.unionByName(part)
        return slices


def fit_isotonic(df: DataFrame, feature: str, label: str, features_col: str, isotonic: bool = True) -> StoredCurve:
    """Fit the curve and store its blocks in a folder of the shared store."""
    path = store_path(df.sparkSession, "curves", fresh_name("c"))
    with_position(isotonic_blocks(df, feature, label, isotonic), ["first"]).write.parquet(path)
    return StoredCurve(path=path, blocks=df.sparkSession.read.parquet(path).count(), featuresCol=features_col)
