"""Tables the library writes: saved datasets, keyed result stores, previews, merged tables.

Every write goes to a fresh version folder under the table's root and is
committed by Spark's ``_SUCCESS`` marker; readers take the newest committed
version. A stopped or failed write therefore leaves no partial table behind
(its folder has no marker), and a rerun simply commits a newer version, so
the table always holds exactly one copy of the latest input. Older versions
are left for the operator's retention policy.
"""

from __future__ import annotations

import posixpath
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import seeded_uniform
from quarry.session import ensure_checkpoint_dir, fresh_name, store_path

_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Committed version folders of a table root, oldest first."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v") and fs.exists(st.getPath().suffix("/" + _MARKER)):
            out.append(name)
    return sorted(out)


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed version, or None."""
    versions = committed_versions(spark, root)
    return posixpath.join(root, versions[-1]) if versions else None


def write_version(
    df: DataFrame,
    root: str,
    sort_key: Sequence[str] | None = None,
    partitions: int | None = None,
    partition_by: Sequence[str] | None = None,
) -> str:
    """Write ``df`` as a new committed version of the table at ``root``; returns its folder.

    ``partition_by`` lays the version out in one folder per value, so readers
    filtering on those columns read only their folders.
    """
    name = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = posixpath.join(root, name)
    out = df
    if sort_key:
        n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        out = df.repartitionByRange(n, *sort_key).sortWithinPartitions(*sort_key)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed version as a DataFrame, or None."""
    path = current_version(spark, root)
    return spark.read.parquet(path) if path else None


# --- saved datasets -----------------------------------------------------------------------


def table_root(spark: SparkSession, database: str, table: str) -> str:
    """Folder that holds the versions of a saved table, apart from the folders of the catalog's own tables."""
    return store_path(spark, "saved", database, table)


def save_table(spark: SparkSession, df: DataFrame, database: str, table: str) -> DataFrame:
    """Replace ``database.table`` with ``df`` and return the rows as stored.

    The data goes to a new version folder. The catalog entry is a view of the
    newest folder, replaced in one step with its columns and types, so readers
    see the old or the new table, never a mix. A table of that name which this
    library didn't save makes room for the view but is kept: it is renamed.
    """
    path = write_version(df, table_root(spark, database, table))
    db_location = store_path(spark, "warehouse", f"{database}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{db_location}'")
    qualified = f"`{database}`.`{table}`"
    if spark.catalog.tableExists(qualified) and spark.catalog.getTable(qualified).tableType != "VIEW":
        spark.sql(f"ALTER TABLE {qualified} RENAME TO `{database}`.`{fresh_name(f'{table}_replaced_')}`")
    spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS SELECT * FROM parquet.`{path}`")
    return spark.read.parquet(path)


def read_saved_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """The newest committed version of a saved table, also after a driver restart."""
    df = read_current(spark, table_root(spark, database, table))
    if df is None:
        raise KeyError(f"no saved table {database}.{table}")
    return df


# --- keyed stores ---------------------------------------------------------------------------


def save_keyed(spark: SparkSession, df: DataFrame, name: str, key: Sequence[str]) -> DataFrame:
    """Store rows keyed by ``key``, sorted by key; exact repeats once, a key with differing rows fails.

    The input is computed once and checked before anything is committed, so a failing job stores nothing.
    Range partitioning by key keeps Parquet row-group statistics tight, so key
    range scans skip most of the files.
    """
    ensure_checkpoint_dir(spark)
    rows = df.distinct().checkpoint()
    clash = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).limit(1).collect()
    if clash:
        raise ValueError(f"key {[clash[0][k] for k in key]} holds differing rows")
    root = store_path(spark, "keyed", name)
    path = write_version(rows, root, sort_key=list(key))
    return spark.read.parquet(path)


def read_keyed(spark: SparkSession, name: str) -> DataFrame:
    """The newest committed version of a keyed store."""
    df = read_current(spark, store_path(spark, "keyed", name))
    if df is None:
        raise KeyError(f"no keyed store {name!r}")
    return df


def key_range(df: DataFrame, key: Sequence[str], start: Sequence, stop: Sequence) -> DataFrame:
    """Rows with ``start <= key < stop`` in lexicographic key order.

    Adds the implied bounds on the first key column so Parquet skips row
    groups outside the range.
    """
    def at_least(bound, i=0):
        c, v = F.col(key[i]), F.lit(bound[i])
        if i == len(key) - 1:
            return c >= v
        return (c > v) | ((c == v) & at_least(bound, i + 1))

    def below(bound, i=0):
        c, v = F.col(key[i]), F.lit(bound[i])
        if i == len(key) - 1:
            return c < v
        return (c < v) | ((c == v) & below(bound, i + 1))

    first = F.col(key[0])
    cond = at_least(start) & below(stop)
    return df.where((first >= F.lit(start[0])) & (first <= F.lit(stop[0])) & cond)


# --- previews and samples -------------------------------------------------------------------


def preview_rows(df: DataFrame, step_id: str, n: int = 100, order: str = "row_id") -> DataFrame:
    """The ``n`` rows first in ``order``, with ``step_id`` and a 1-based ``ordinal``."""
    top = df.orderBy(F.col(order).asc()).limit(n)
    rows = top.select("*", F.row_number().over(_ordinal_window(order)).cast("int").alias("ordinal"))
    return rows.select(F.lit(step_id).alias("step_id"), "ordinal", *df.columns)


def _ordinal_window(order: str):
    from pyspark.sql import Window

    # the input is already cut to n rows, so one window partition is bounded by n
    return Window.orderBy(F.col(order).asc())


def save_preview(spark: SparkSession, preview: DataFrame, step_id: str) -> DataFrame:
    """Store a step's preview under its id, replacing an earlier one."""
    root = store_path(spark, "previews", step_id)
    return spark.read.parquet(write_version(preview, root))


def sample_rows(df: DataFrame, key: Sequence[str], limit: int, n: int = 10, seed: int = 0, require: str | None = None) -> DataFrame:
    """Up to ``n`` rows drawn with a fixed seed from the first ``limit`` rows in key order.

    Exact repeats count once; with ``require``, only rows where it is non-NULL are candidates.
    """
    rows = df.distinct()
    if require:
        rows = rows.where(F.col(require).isNotNull())
    candidates = rows.orderBy(*key).limit(limit)
    draw = seeded_uniform(F.concat_ws(":", *[F.col(k).cast("string") for k in key]), seed)
    return candidates.orderBy(draw).limit(n)


# --- merged (upserted) tables -----------------------------------------------------------------


def upsert_latest(spark: SparkSession, name: str, batch: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Merge ``batch`` into the table ``name`` keeping one row per key: the greatest by ``order``.

    Ties on ``order`` are broken by the rest of the row, so the result does not
    depend on how the input was split into batches or in which order they came;
    rerunning a batch changes nothing.
    """
    from quarry.operators.clean import latest_per_key

    root = store_path(spark, "merged", name)
    current = read_current(spark, root)
    merged = batch if current is None else current.unionByName(batch.select(*current.columns))
    latest = latest_per_key(merged, key, order)
    path = write_version(latest, root, sort_key=[key])
    return spark.read.parquet(path)


def upsert_rows(spark: SparkSession, name: str, rows: DataFrame, replace_on: Sequence[str]) -> DataFrame:
    """Replace the stored rows that share ``replace_on`` values with ``rows`` (one version per call)."""
    root = store_path(spark, "merged", name)
    current = read_current(spark, root)
    if current is None:
        merged = rows
    else:
        keys = rows.select(*replace_on).distinct()
        merged = current.join(keys, list(replace_on), "left_anti").unionByName(rows.select(*current.columns))
    return spark.read.parquet(write_version(merged, root))
