"""Evaluation of (prediction, label) pairs, optionally per group such as a scoring run.

Every metric is a grouped aggregate over the pairs (plus, for multiclass, one
more over per-class counts), so evaluating many runs at once costs one scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _groups(group: Sequence[str] | str | None) -> list[str]:
    if group is None:
        return []
    return [group] if isinstance(group, str) else list(group)


def _agg(df: DataFrame, group: list[str], *exprs):
    return df.groupBy(*group).agg(*exprs) if group else df.agg(*exprs)


def confusion_counts(df: DataFrame, prediction: str = "prediction", label: str = "label", group=None) -> DataFrame:
    """tp, fp, fn, tn with 1.0 the positive class, counted directly."""
    g = _groups(group)
    p, y = F.col(prediction) == 1.0, F.col(label) == 1.0
    return _agg(
        df.where(F.col(label).isNotNull()),
        g,
        F.count_if(p & y).alias("tp"),
        F.count_if(p & ~y).alias("fp"),
        F.count_if(~p & y).alias("fn"),
        F.count_if(~p & ~y).alias("tn"),
    )


def binary_metrics(df: DataFrame, prediction: str = "prediction", label: str = "label", group=None) -> DataFrame:
    """Areas under the ROC and PR curves of hard 0/1 predictions, and the row count.

    With one threshold the ROC curve is (0,0), (FPR,TPR), (1,1), so its area is
    ``(TPR + TNR) / 2``. The PR curve runs (0, p1), (r1, p1), (1, base rate).
    A group without both label classes gets NULL areas.
    """
    g = _groups(group)
    counts = confusion_counts(df, prediction, label, g)
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    rows = tp + fp + fn + tn
    both = ((F.col("tp") + F.col("fn")) > 0) & ((F.col("tn") + F.col("fp")) > 0)
    tpr = tp / (tp + fn)
    tnr = tn / (tn + fp)
    p1 = F.when((F.col("tp") + F.col("fp")) > 0, tp / (tp + fp)).otherwise(F.lit(1.0))
    base = (tp + fn) / rows
    roc = F.when(both, (tpr + tnr) / 2.0)
    pr = F.when(both, tpr * p1 + (F.lit(1.0) - tpr) * (p1 + base) / 2.0)
    return counts.select(*g, roc.alias("roc_area"), pr.alias("pr_area"), rows.cast("long").alias("rows"))


def areas_of(tp: int, fp: int, fn: int, tn: int) -> dict[str, float | int | None]:
    """ROC and PR areas and the row count from confusion counts (same rules as :func:`binary_metrics`)."""
    rows = tp + fp + fn + tn
    if tp + fn == 0 or tn + fp == 0:
        return {"roc_area": None, "pr_area": None, "rows": rows}
    tpr, tnr = tp / (tp + fn), tn / (tn + fp)
    p1 = tp / (tp + fp) if tp + fp > 0 else 1.0
    base = (tp + fn) / rows
    return {"roc_area": (tpr + tnr) / 2.0, "pr_area": tpr * p1 + (1.0 - tpr) * (p1 + base) / 2.0, "rows": rows}


def multiclass_metrics(df: DataFrame, prediction: str = "prediction", label: str = "label", group=None) -> DataFrame:
    """Accuracy and label-weighted precision, recall, F1, TPR and FPR."""
    g = _groups(group)
    if not g:
        whole = multiclass_metrics(df.withColumn("__all", F.lit(0)), prediction, label, "__all")
        return whole.drop("__all")
    pairs = df.where(F.col(label).isNotNull()).select(*g, F.col(label).alias("y"), F.col(prediction).alias("p"))
    cells = pairs.groupBy(*g, "y", "p").agg(F.count(F.lit(1)).cast("double").alias("c"))
    per_label = cells.groupBy(*g, F.col("y").alias("l")).agg(
        F.sum("c").alias("n_l"), F.sum(F.when(F.col("y") == F.col("p"), F.col("c")).otherwise(0.0)).alias("tp")
    )
    per_pred = cells.groupBy(*g, F.col("p").alias("l")).agg(F.sum("c").alias("pred_l"))
    totals = per_label.groupBy(*g).agg(F.sum("n_l").alias("n"), F.sum("tp").alias("correct"))
    cls = per_label.join(per_pred, [*g, "l"], "left").join(totals, g)
    pred_l = F.coalesce(F.col("pred_l"), F.lit(0.0))
    precision = F.when(pred_l > 0, F.col("tp") / pred_l).otherwise(0.0)
    recall = F.col("tp") / F.col("n_l")
    f1 = F.when((precision + recall) > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0)
    fpr = F.when(F.col("n") > F.col("n_l"), (pred_l - F.col("tp")) / (F.col("n") - F.col("n_l"))).otherwise(0.0)
    w = F.col("n_l") / F.col("n")
    return _agg(
        cls,
        g,
        F.first(F.col("correct") / F.col("n")).alias("accuracy"),
        F.sum(w * precision).alias("weighted_precision"),
        F.sum(w * recall).alias("weighted_recall"),
        F.sum(w * f1).alias("weighted_f1"),
        F.sum(w * recall).alias("weighted_tpr"),
        F.sum(w * fpr).alias("weighted_fpr"),
    )


def regression_metrics(df: DataFrame, prediction: str = "prediction", label: str = "label", group=None) -> DataFrame:
    """MSE, RMSE, MAE, R squared and explained variance ``mean((prediction - mean label)^2)``.

    One pass: centred sums come from the stable ``var_pop`` aggregates.
    """
    g = _groups(group)
    rows = df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    agg = _agg(
        rows,
        g,
        F.count(F.lit(1)).alias("n"),
        F.avg((p - y) * (p - y)).alias("mse"),
        F.avg(F.abs(p - y)).alias("mae"),
        F.var_pop(y).alias("var_y"),
        F.var_pop(p).alias("var_p"),
        F.avg(y).alias("mean_y"),
        F.avg(p).alias("mean_p"),
    )
    r2 = F.when(F.col("var_y") > 0, F.lit(1.0) - F.col("mse") / F.col("var_y"))
    ev = F.col("var_p") + (F.col("mean_p") - F.col("mean_y")) * (F.col("mean_p") - F.col("mean_y"))
    return agg.select(*g, "mse", F.sqrt("mse").alias("rmse"), "mae", r2.alias("r2"), ev.alias("explained_variance"))


def accuracy(df: DataFrame, prediction: str = "prediction", label: str = "label", group=None) -> DataFrame:
    """Share of rows with a label and prediction where the two agree."""
    g = _groups(group)
    rows = df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    return _agg(rows, g, F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"))
