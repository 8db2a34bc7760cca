"""Supervised binning by class entropy with the minimum-description-length stopping rule.

Fayyad and Irani (IJCAI 1993): in an interval S, the candidate cuts are the
midpoints between adjacent distinct values; take the cut with the least
weighted class entropy (the lower cut on ties) and accept it when

    gain > (log2(N - 1) + D) / N,  D = log2(3^k - 2) - (k H(S) - k1 H(S1) - k2 H(S2)),

then recurse on both sides. At most ``max_bins - 1`` accepted cuts are kept,
preferring higher gain, then the lower cut.

Distributed plan: class counts per (feature, value) are aggregated once and
given running sums in (feature, value) order by the distributed running-sum
primitive, so any interval's class counts left of a candidate are a
difference of two running sums. Each recursion level is then one aggregate
over all open intervals of all features (the best candidate per interval,
carrying the next distinct value for the midpoint); only the winners, one
row per open interval, reach the driver, which also derives the new
intervals' class counts from them.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from quarry.functions.ranks import with_next_value, with_running_sums
from quarry.session import store_path


def _entropy(counts: Sequence[float]) -> float:
    n = float(sum(counts))
    if n <= 0:
        return 0.0
    return -sum((c / n) * math.log2(c / n) for c in counts if c > 0)


def _xlogx(c: Column) -> Column:
    return F.when(c > 0, c * F.log2(c)).otherwise(F.lit(0.0))


def _key(feature: Column | str, idx: Column | int) -> Column:
    f = F.col(feature) if isinstance(feature, str) else feature
    i = F.lit(idx) if isinstance(idx, int) else idx
    return F.concat_ws("#", f, i.cast("string"))


def mdlp_cuts(df: DataFrame, label: str, features: Sequence[str], max_bins: int = 10) -> dict[str, list[float]]:
    """Accepted cut points per feature (sorted), at most ``max_bins - 1`` each."""
    classes = [r[0] for r in df.where(F.col(label).isNotNull()).select(label).distinct().collect()]
    classes.sort()
    k = len(classes)
    cnt = [f"c{i}" for i in range(k)]
    cells = df.select(
        F.col(label).alias("y"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])).alias("c"),
    ).select("c.feature", "c.value", "y").where(F.col("value").isNotNull() & F.col("y").isNotNull())
    counts = cells.groupBy("feature", "value").agg(
        *[F.count_if(F.col("y") == F.lit(cl)).cast("double").alias(cnt[i]) for i, cl in enumerate(classes)]
    )
    summed = with_running_sums(counts, ["feature", "value"], cnt, prefix="p_")
    totals = {r["feature"]: [r[c] for c in cnt] for r in counts.groupBy("feature").agg(*[F.sum(c).alias(c) for c in cnt]).collect()}
    base, running = {}, [0.0] * k
    for f in sorted(totals):
        base[f] = list(running)
        running = [a + b for a, b in zip(running, totals[f])]
    base_map = [F.create_map(*[x for f in sorted(base) for x in (F.lit(f), F.lit(base[f][i]))]) for i in range(k)] if base else []
    table = summed.select(
        "feature", "value", *cnt, *[(F.col(f"p_{c}") - base_map[i][F.col("feature")]).alias(f"l_{c}") for i, c in enumerate(cnt)]
    )
    table = with_next_value(table).persist(StorageLevel.MEMORY_AND_DISK)

    accepted: dict[str, list[tuple[float, float]]] = {f: [] for f in features}
    # open intervals: (feature, lower cut, upper cut) -> (running counts before it, its class counts)
    open_ivs = {(f, None, None): ([0.0] * k, list(totals[f])) for f in totals}
    try:
        while open_ivs:
            bounds = {f: sorted(c for c, _ in accepted[f]) for f in features}
            by_key = {f"{f}#{0 if lo is None else bounds[f].index(lo) + 1}": (f, lo, hi) for f, lo, hi in open_ivs}
            empty = F.array().cast("array<double>")
            cut_map = F.create_map(*[x for f in features for x in (F.lit(f), F.array(*[F.lit(float(b)) for b in bounds[f]]) if bounds[f] else empty)])
            idx = F.size(F.filter(cut_map[F.col("feature")], lambda b: b < F.col("value")))
            keys = sorted(by_key)
            start = [F.create_map(*[x for kk in keys for x in (F.lit(kk), F.lit(float(open_ivs[by_key[kk]][0][i])))]) for i in range(k)]
            tot = [F.create_map(*[x for kk in keys for x in (F.lit(kk), F.lit(float(open_ivs[by_key[kk]][1][i])))]) for i in range(k)]
            rows = table.withColumn("key", _key("feature", idx)).where(F.col("key").isin(keys))
            left = [F.col(f"l_{c}") - start[i][F.col("key")] for i, c in enumerate(cnt)]
            right = [tot[i][F.col("key")] - left[i] for i in range(k)]
            nl = sum(left[1:], left[0])
            nr = sum(right[1:], right[0])
            weighted = _xlogx(nl) - sum((_xlogx(x) for x in left[1:]), _xlogx(left[0])) + _xlogx(nr) - sum((_xlogx(x) for x in right[1:]), _xlogx(right[0]))
            # entropies that differ by rounding only are ties, which go to the lower cut
            # a candidate cut needs rows on both sides; one aggregate finds every open interval's best cut
            best = rows.where(nr > 0).groupBy("key").agg(
                F.min(F.struct(F.round(weighted / (nl + nr), 12).alias("w"), F.col("value").alias("v"), F.col("next_value").alias("nv"),
                               *[x.alias(f"a{i}") for i, x in enumerate(left)])).alias("b")
            ).collect()
            new_open = {}
            for r in best:
                b = r["b"]
                f, lo, hi = by_key[r["key"]]
                before, total = open_ivs[(f, lo, hi)]
                lcounts = [b[f"a{j}"] for j in range(k)]
                rcounts = [t - a for t, a in zip(total, lcounts)]
                n = sum(total)
                hs, h1, h2 = _entropy(total), _entropy(lcounts), _entropy(rcounts)
                gain = hs - (sum(lcounts) * h1 + sum(rcounts) * h2) / n
                ks = sum(1 for t in total if t > 0)
                k1 = sum(1 for t in lcounts if t > 0)
                k2 = sum(1 for t in rcounts if t > 0)
                delta = math.log2(3**ks - 2) - (ks * hs - k1 * h1 - k2 * h2)
                if n > 1 and gain > (math.log2(n - 1) + delta) / n:
                    cut = (b["v"] + b["nv"]) / 2.0
                    accepted[f].append((cut, gain))
                    new_open[(f, lo, cut)] = (before, lcounts)
                    new_open[(f, cut, hi)] = ([p + a for p, a in zip(before, lcounts)], rcounts)
            open_ivs = new_open
    finally:
        table.unpersist()
    kept = {}
    for f in features:
        best = sorted(accepted[f], key=lambda cg: (-cg[1], cg[0]))[: max(0, max_bins - 1)]
        kept[f] = sorted(c for c, _ in best)
    return kept


def apply_cuts(df: DataFrame, cuts: dict[str, list[float]]) -> DataFrame:
    """Replace each feature by its bin: the number of cuts below the value (a double); NULL stays NULL."""
    exprs = {}
    for f, cs in cuts.items():
        arr = F.array(*[F.lit(float(c)) for c in cs]) if cs else F.array().cast("array<double>")
        exprs[f] = F.when(F.col(f).isNotNull(), F.size(F.filter(arr, lambda b: b < F.col(f).cast("double"))).cast("double"))
    return df.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])


def save_cuts(spark: SparkSession, cuts: dict[str, list[float]], name: str) -> str:
    """Keep the cut points so other tables can be binned the same way."""
    from quarry.sources.store import write_version

    path = store_path(spark, "binnings", name)
    rows = spark.createDataFrame([(f, json.dumps(c)) for f, c in cuts.items()], "feature string, cuts string")
    return write_version(rows, path)


def load_cuts(spark: SparkSession, name: str) -> dict[str, list[float]]:
    """Cut points saved by :func:`save_cuts`, per feature."""
    from quarry.sources.store import read_current

    df = read_current(spark, store_path(spark, "binnings", name))
    if df is None:
        raise KeyError(f"no saved binning {name!r}")
    return {r["feature"]: json.loads(r["cuts"]) for r in df.collect()}
