"""Distributed global ranks, running sums and successors, without a single-partition window.

A global ``row_number()`` over an unpartitioned window moves every row into
one task. Instead the rows are range-partitioned on the order (plus a hidden
tie-breaker, so even one hot value spreads over many partitions), sorted
within each partition and materialised by a reliable checkpoint together
with each row's partition number and index inside its partition.

Per-partition totals (one row per partition) are prefix-summed into offsets
in a tiny table and broadcast-joined back by partition number; its size is
bounded by the partition count, never by the data. A row's global position
is then ``offset + index``: a plain expression over stored columns, stable
under retries and later unions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir

_TIE = "__quarry_tie"
_PID = "__quarry_pid"
_IDX = "__quarry_idx"


def _sort_key(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.asc_nulls_first()


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions is not None:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _sorted(df: DataFrame, keys: Sequence[Column], num_partitions: int | None, index: bool) -> DataFrame:
    """Range-partitioned and sorted rows with their partition number (and index inside it)."""
    out = (
        df.repartitionByRange(_partitions(df, num_partitions), *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
    )
    if index:
        out = out.withColumn(_IDX, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33))
    return out


def _ordered(df: DataFrame, keys: Sequence[Column], num_partitions: int | None, index: bool) -> DataFrame:
    """:func:`_sorted`, materialised by a reliable checkpoint so partition numbers stay fixed."""
    ensure_checkpoint_dir(df.sparkSession)
    return _sorted(df, keys, num_partitions, index).checkpoint(eager=True)


def sorted_with_index(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Rows in ascending ``order`` with the partition number and index columns, ready to be written.

    Store the result (Parquet, a table) and call :func:`positions_from_index`
    on what was stored: the stored columns pin every row's position.
    """
    keys = [_sort_key(c) for c in order] + [F.col(_TIE).asc()]
    return _sorted(df.withColumn(_TIE, F.monotonically_increasing_id()), keys, None, index=True).drop(_TIE)


def positions_from_index(stored: DataFrame, columns: Sequence[str], name: str = "position") -> DataFrame:
    """0-based positions of rows written from :func:`sorted_with_index` (reads only the partition column for the offsets)."""
    offsets = _offsets(stored, {"n": F.count(F.lit(1))})
    # one row per partition: bounded by the partition count
    joined = stored.join(F.broadcast(offsets), _PID)
    return joined.select(*columns, (F.col("off_n") + F.col(_IDX)).alias(name))


def _offsets(ordered: DataFrame, totals: dict[str, Column]) -> DataFrame:
    """``(pid, off_<name>...)``: the sum of each total over all earlier partitions.

    The window runs over one row per partition, so it stays small however
    large the data is.
    """
    per_part = ordered.groupBy(_PID).agg(*[agg.alias(name) for name, agg in totals.items()])
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    return per_part.select(
        _PID, *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"off_{name}") for name in totals]
    )


def with_position(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ascending ``order``.

    NULLs sort first, strings by code point. Rows equal in every order column
    take consecutive positions in an unspecified but fixed order.
    """
    keys = [_sort_key(c) for c in order] + [F.col(_TIE).asc()]
    ordered = _ordered(df.withColumn(_TIE, F.monotonically_increasing_id()), keys, num_partitions, index=True)
    offsets = _offsets(ordered, {"n": F.count(F.lit(1))})
    # one row per partition: bounded by the partition count
    joined = ordered.join(F.broadcast(offsets), _PID)
    return joined.select(*df.columns, (F.col("off_n") + F.col(_IDX)).alias(name))


def with_row_id(df: DataFrame, order: Sequence[str | Column], name: str = "row_id") -> DataFrame:
    """Prepend a dense 1-based id in ascending ``order`` (see :func:`with_position`)."""
    ranked = with_position(df, order, name="__quarry_pos")
    return ranked.select((F.col("__quarry_pos") + 1).alias(name), *[F.col(c) for c in df.columns])


def order_statistics(df: DataFrame, column: str, ranks: Sequence[int] | None = None) -> DataFrame:
    """Values of ``column`` at the given 0-based ranks among its non-NULL values.

    Returns ``(rank, value)``; with ``ranks=None`` every position is returned.
    """
    values = df.select(F.col(column).alias("value")).where(F.col("value").isNotNull())
    ranked = with_position(values, ["value"], name="rank")
    if ranks is not None:
        ranked = ranked.where(F.col("rank").isin([int(r) for r in ranks]))
    return ranked.select("rank", "value")


def with_running_sums(df: DataFrame, order: Sequence[str | Column], columns: Sequence[str], prefix: str = "cum_") -> DataFrame:
    """Add ``prefix + c``: the inclusive running sum of each column in ascending ``order``.

    Same scheme as :func:`with_position`; the running part inside a partition
    is a window confined to that one range partition.
    """
    keys = [_sort_key(c) for c in order] + [F.col(_TIE).asc()]
    ordered = _ordered(df.withColumn(_TIE, F.monotonically_increasing_id()), keys, None, index=False)
    offsets = _offsets(ordered, {c: F.sum(c) for c in columns})
    window = Window.partitionBy(_PID).orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = ordered.join(F.broadcast(offsets), _PID)
    return joined.select(*df.columns, *[(F.col(f"off_{c}") + F.sum(c).over(window)).alias(prefix + c) for c in columns])


def with_next_value(df: DataFrame, feature: str = "feature", value: str = "value", name: str = "next_value") -> DataFrame:
    """Add ``name``: the next larger ``value`` within the same ``feature`` (NULL for the largest).

    Expects one row per ``(feature, value)``. Inside a range partition the
    successor comes from ``lead`` over a window confined to that partition;
    the successor of a partition's last row is the first row of the next
    non-empty partition, taken from a one-row-per-partition table.
    """
    keys = [_sort_key(feature), _sort_key(value)]
    ordered = _ordered(df, keys, None, index=False)
    firsts = ordered.groupBy(_PID).agg(F.min(F.struct(F.col(feature).alias("f"), F.col(value).alias("v"))).alias("m"))
    following = Window.orderBy(_PID)
    successors = firsts.select(
        _PID,
        F.lead(F.col("m.f")).over(following).alias("__next_f"),
        F.lead(F.col("m.v")).over(following).alias("__next_v"),
    )
    window = Window.partitionBy(_PID).orderBy(*keys)
    joined = ordered.join(F.broadcast(successors), _PID)
    last_in_partition = F.lead(F.col(value)).over(window).isNull()
    across = F.when(F.col("__next_f") == F.col(feature), F.col("__next_v"))
    inside = F.when(F.lead(F.col(feature)).over(window) == F.col(feature), F.lead(F.col(value)).over(window))
    return joined.select(*df.columns, F.when(last_in_partition, across).otherwise(inside).alias(name))
