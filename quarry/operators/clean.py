"""Projections, filters, fills, replacements and de-duplication.

All of these are narrow projections or filters, except :func:`distinct_rows`
and :func:`latest_per_key` (one shuffle each) and the statistic-based ones
(one extra aggregate pass whose single row becomes literals).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, ShortType, StringType

from quarry.functions.aggregates import column_stats
from quarry.functions.missing import is_blank_or_null_word, is_missing_token

COMPARISONS = ("=", "!=", "<>", "<", "<=", ">", ">=", "like", "rlike")
STATISTICS = ("mean", "min", "max")
_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)


def rename_column(df: DataFrame, source: str, target: str) -> DataFrame:
    """Rename one column in place; an unknown source is a no-op, an existing target an error."""
    if source not in df.columns:
        return df
    if target in df.columns and target != source:
        raise ValueError(f"column {target!r} already exists")
    return df.select(*[F.col(c).alias(target) if c == source else F.col(c) for c in df.columns])


def select_label_features(df: DataFrame, label: str, features: Sequence[str], key: str | None = "row_id") -> DataFrame:
    """Key, label and features, in that order."""
    cols = ([key] if key else []) + [label] + list(features)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns {missing}")
    return df.select(*cols)


_WHOLE = re.compile(r"[+-]?\d+", re.ASCII)
_NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)


def _parsed(value: object) -> int | float | str:
    """A number if the text is one, else the text itself."""
    if isinstance(value, (int, float)):
        return value
    text = str(value)
    if _WHOLE.fullmatch(text):
        return int(text)  # not by way of a float, which rounds long ids
    return float(text) if _NUMBER.fullmatch(text) else text


def compare(col: Column, op: str, value: Column) -> Column:
    """``col <op> value`` for the fixed operator set :data:`COMPARISONS`."""
    if op not in COMPARISONS:
        raise ValueError(f"operator {op!r} is not one of {COMPARISONS}")
    if op == "=":
        return col == value
    if op in ("!=", "<>"):
        return col != value
    if op == "<":
        return col < value
    if op == "<=":
        return col <= value
    if op == ">":
        return col > value
    if op == ">=":
        return col >= value
    if op == "like":
        return col.cast("string").like(value)
    return col.cast("string").rlike(value)


def filter_by_value(df: DataFrame, column: str, op: str, literal: object) -> DataFrame:
    """Rows where ``column <op> literal``; numeric text compares as a number. NULL never passes."""
    col = F.col(column)
    if op in ("like", "rlike"):
        return df.where(compare(col, op, F.lit(str(literal))))
    value = _parsed(literal)
    if _is_text(df, column) and not isinstance(value, str):
        col = F.expr(f"try_cast(`{column}` AS DOUBLE)")
    return df.where(compare(col, op, F.lit(value)))


def filter_by_statistic(df: DataFrame, column: str, op: str, statistic: str, of_column: str | None = None) -> DataFrame:
    """Rows where ``column <op> stat(of_column)`` over the whole table (NULLs skipped)."""
    if statistic not in STATISTICS:
        raise ValueError(f"statistic {statistic!r} is not one of {STATISTICS}")
    source = of_column or column
    value = column_stats(df, [source], [statistic])[source][statistic]
    if value is None:
        return df.limit(0)
    return df.where(compare(F.col(column), op, F.lit(value)))


def filter_missing(df: DataFrame, column: str, condition: str = "!=") -> DataFrame:
    """``!=`` keeps values that are not missing (NULL, blank, ``null``/``NULL``); ``=`` keeps the rest."""
    missing = is_blank_or_null_word(column)
    if condition == "!=":
        return df.where(~missing)
    if condition == "=":
        return df.where(missing)
    raise ValueError("condition must be '=' or '!='")


def _is_text(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, StringType)


def _missing(df: DataFrame, column: str, mode: str) -> Column:
    text = _is_text(df, column)
    if mode == "empty_or_null":
        return is_missing_token(column, text)
    if mode == "null":
        return F.col(column).isNull()
    if mode == "empty":
        tokens = is_missing_token(column, text)
        return tokens & F.col(column).isNotNull() if text else F.lit(False)
    raise ValueError("mode must be 'empty_or_null', 'null' or 'empty'")


def fill_missing_constant(df: DataFrame, values: dict[str, object], mode: str = "empty_or_null") -> DataFrame:
    """Replace missing values in each column with its constant."""
    out = []
    for c in df.columns:
        if c in values:
            out.append(F.when(_missing(df, c, mode), F.lit(values[c]).cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def _numeric_view(df: DataFrame, column: str) -> Column:
    return F.expr(f"try_cast(`{column}` AS DOUBLE)") if _is_text(df, column) else F.col(column)


def _fit_statistic(df: DataFrame, columns: Sequence[str], statistic: str) -> dict[str, object]:
    if statistic not in STATISTICS:
        raise ValueError(f"statistic {statistic!r} is not one of {STATISTICS}")
    view = df.select(*[_numeric_view(df, c).alias(c) for c in columns])
    stats = column_stats(view, columns, [statistic])
    fitted = {}
    for c in columns:
        v = stats[c][statistic]
        if v is not None and isinstance(df.schema[c].dataType, _INTEGRAL):
            v = int(v)  # truncation toward zero for integer columns
        fitted[c] = v
    return fitted


def fill_missing_statistic(df: DataFrame, columns: Sequence[str], statistic: str = "mean", mode: str = "null") -> DataFrame:
    """Fill missing values with the column's own mean, min or max (truncated for integer columns)."""
    fitted = _fit_statistic(df, columns, statistic)
    return fill_missing_constant(df, {c: v for c, v in fitted.items() if v is not None}, mode)


def replace_with_constant(df: DataFrame, columns: Sequence[str], original: object, replacement: object) -> DataFrame:
    """Replace ``original`` by ``replacement``; NULL is left alone."""
    out = []
    for c in df.columns:
        if c in columns:
            typ = df.schema[c].dataType
            out.append(F.when(F.col(c) == F.lit(original).cast(typ), F.lit(replacement).cast(typ)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def replace_with_statistic(df: DataFrame, columns: Sequence[str], original: object, statistic: str = "mean") -> DataFrame:
    """Replace ``original`` by a statistic of the column that still counts ``original``."""
    fitted = _fit_statistic(df, columns, statistic)
    out = []
    for c in df.columns:
        if c in columns and fitted.get(c) is not None:
            typ = df.schema[c].dataType
            out.append(F.when(F.col(c) == F.lit(original).cast(typ), F.lit(fitted[c]).cast(typ)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def distinct_rows(df: DataFrame, id_col: str | None = "row_id") -> DataFrame:
    """One row per distinct content; with an id column, ignore it and keep the smallest.

    A grouped ``min`` combines map-side, so a heavily repeated row costs one
    partial aggregate per partition rather than a hot reducer.
    """
    if id_col is None or id_col not in df.columns:
        return df.distinct()
    rest = [c for c in df.columns if c != id_col]
    return df.groupBy(*rest).agg(F.min(id_col).alias(id_col)).select(*df.columns)


def latest_per_key(df: DataFrame, key: Sequence[str] | str, order: Sequence[str]) -> DataFrame:
    """One row per key: the one greatest in ``order`` (ties: greatest in the remaining columns).

    Uses ``max_by`` over a struct of the order and the whole row, which
    aggregates partially before the shuffle, so a key with many versions
    never gathers all of them in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest if c not in order])
    row = F.struct(*[F.col(c) for c in rest])
    picked = df.groupBy(*keys).agg(F.max_by(row, ordering).alias("__row"))
    return picked.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in rest]).select(*df.columns)


def attach_columns(left: DataFrame, right: DataFrame, id_col: str = "row_id", check_unique: bool = True) -> DataFrame:
    """Put two tables side by side, matched by ``id_col``; ids on one side only are dropped.

    With ``check_unique`` an id repeated on either side fails the job (one
    grouped count per side) rather than multiplying rows.
    """
    if check_unique:
        for side, name in ((left, "left"), (right, "right")):
            dup = side.groupBy(id_col).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).limit(1).collect()
            if dup:
                raise ValueError(f"{id_col} {dup[0][id_col]} repeats on the {name} side")
    clash = [c for c in right.columns if c in left.columns and c != id_col]
    if clash:
        raise ValueError(f"columns {clash} exist on both sides")
    return left.join(right, id_col, "inner")


TRAINING_COLUMNS = ["obs_id", "name", "qty", "x1", "x2", "x3", "x4", "x5", "grade", "channel", "label"]


def prepare_training_rows(obs: DataFrame) -> DataFrame:
    """Clean uploaded observations into training rows.

    1. latest version per ``obs_id``; 2. labelled rows only; 3. the -999
    quantity marker becomes NULL and NULL quantities take the truncated mean;
    4. NULL x2..x4 take their means; 5. missing names become 'unknown',
    others are trimmed; 6. rows equal in every column but ``obs_id`` keep the
    smallest id.
    """
    latest = latest_per_key(obs, "obs_id", ["loaded_at"])
    labelled = latest.where(F.col("label").isNotNull())
    unmarked = labelled.withColumn("qty", F.when(F.col("qty") != -999, F.col("qty")))
    filled = fill_missing_statistic(unmarked, ["qty"], "mean", mode="null")
    filled = fill_missing_statistic(filled, ["x2", "x3", "x4"], "mean", mode="null")
    named = filled.withColumn("name", F.when(is_blank_or_null_word("name"), F.lit("unknown")).otherwise(F.trim("name")))
    rows = named.select(*TRAINING_COLUMNS)
    return distinct_rows(rows, "obs_id")
