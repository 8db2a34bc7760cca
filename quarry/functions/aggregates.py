"""Whole-table column statistics in one pass.

Every selected column's statistics come from a single aggregate, so the table
is scanned once however many columns are asked for. The result is one row,
safe to collect; transforms then use the values as literals, which Catalyst
folds into the projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_AGGS = {
    "min": F.min,
    "max": F.max,
    "mean": F.avg,
    "avg": F.avg,
    "stddev": F.stddev_samp,
    "variance": F.var_samp,
    "count": F.count,
    "sum": F.sum,
}


def column_stats(df: DataFrame, columns: Sequence[str], stats: Sequence[str]) -> dict[str, dict[str, object]]:
    """``{column: {stat: value}}`` for each column and statistic, from one aggregate."""
    exprs = []
    for i, c in enumerate(columns):
        for s in stats:
            exprs.append(_AGGS[s](F.col(c)).alias(f"{s}__{i}"))
    if not exprs:
        return {}
    row = df.agg(*exprs).first()
    return {c: {s: row[f"{s}__{i}"] for s in stats} for i, c in enumerate(columns)}
