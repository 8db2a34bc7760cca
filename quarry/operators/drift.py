"""How far new records have moved from those that a model was trained on."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.ranks import with_running_sums


def decile_cuts(df: DataFrame, features: Sequence[str], parts: int = 10) -> dict[str, list[float]]:
    """The distinct values of each feature at the exact ranks ``floor(n * j / parts)``, ``j = 1 .. parts - 1``.

    Equal values are counted before the sort, so a value that most rows share is one row of it.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features]))
    counts = df.select(cells.alias("c")).select("c.*").where(F.col("x").isNotNull()).groupBy("feature", "x").agg(F.count(F.lit(1)).alias("n"))
    running = with_running_sums(counts, ["feature", "x"], ["n"])
    spans = running.groupBy("feature").agg((F.min(F.col("cum_n") - F.col("n"))).alias("start"), F.max("cum_n").alias("stop"))
    # one row per feature and at most parts - 1 cuts for each come to the driver
    wanted = {r["feature"]: [r["start"] + (r["stop"] - r["start"]) * j // parts for j in range(1, parts)] for r in spans.collect()}
    ranks = sorted({rank for some in wanted.values() for rank in some})
    holds = F.exists(F.array(*[F.lit(r).cast("long") for r in ranks]), lambda r: (r >= F.col("cum_n") - F.col("n")) & (r < F.col("cum_n")))
    found = running.where(holds).select("feature", "x").collect() if ranks else []
    return {f: sorted(r["x"] for r in found if r["feature"] == f) for f in features}


def drift_report(training: DataFrame, new: DataFrame, features: Sequence[str], parts: int = 10) -> DataFrame:
    """Per feature: shares of missing values, share of new values outside the training range, population stability index.

    The index sums ``(q - p) ln(q / p)`` over bins with equal shares of the
    training values; half a value is added to each bin, so none is empty.
    """
    cuts = decile_cuts(training, features, parts)

    def profile(df: DataFrame, more: list) -> dict:
        counts = [F.count(F.lit(1)).alias("rows")] + [F.count(f).alias(f"n_{i}") for i, f in enumerate(features)]
        # values from each cut on; a bin holds the difference between two neighbours
        counts += [F.count_if(F.col(f) >= c).alias(f"from_{i}_{j}") for i, f in enumerate(features) for j, c in enumerate(cuts[f])]
        return df.agg(*counts, *more).first().asDict()

    ranges = [agg(F.col(f).cast("double")).alias(f"{agg.__name__}_{i}") for i, f in enumerate(features) for agg in (F.min, F.max)]
    old = profile(training, ranges)
    outside = [F.count_if((F.col(f) < old[f"min_{i}"]) | (F.col(f) > old[f"max_{i}"])).alias(f"out_{i}") for i, f in enumerate(features) if old[f"n_{i}"]]
    now = profile(new, outside)

    def shares(told: dict, i: int, bins: int) -> list[float]:
        above = [told[f"n_{i}"], *[told[f"from_{i}_{j}"] for j in range(bins - 1)], 0]
        return [(a - b + 0.5) / (told[f"n_{i}"] + 0.5 * bins) for a, b in zip(above, above[1:])]

    rows = []
    for i, f in enumerate(features):
        missing = [1 - t[f"n_{i}"] / t["rows"] if t["rows"] else None for t in (old, now)]
        out = psi = None
        if old[f"n_{i}"] and now[f"n_{i}"]:
            out, bins = now[f"out_{i}"] / now[f"n_{i}"], len(cuts[f]) + 1
            psi = math.fsum((q - p) * math.log(q / p) for p, q in zip(shares(old, i, bins), shares(now, i, bins)))
        rows.append((f, *missing, out, psi))
    return training.sparkSession.createDataFrame(rows, "feature string, train_missing double, new_missing double, outside double, psi double")
