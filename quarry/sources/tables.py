"""Reading tables and giving rows a stable identity."""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.ranks import positions_from_index, sorted_with_index, with_row_id
from quarry.session import store_path
from quarry.sources.store import current_version, write_version


# Tag of the stored sorted-table layout; a new layout never reads folders written by an old one.
SORTED_LAYOUT = "s1"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of one-Parquet-per-table data."""
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table; filters and projections applied later reach the Parquet reader."""
    return spark.read.parquet(table_path(data_dir, name))


def load_table(
    spark: SparkSession,
    source: str,
    names: Sequence[str] | None = None,
    fmt: str | None = None,
) -> DataFrame:
    """Load a catalog table (or a path when ``fmt`` is given), renaming columns by position.

    ``names`` replaces the stored column names in order, as a registered
    dataset's own column list does.
    """
    df = spark.read.format(fmt).load(source) if fmt else spark.table(source)
    if names is not None:
        if len(names) != len(df.columns):
            raise ValueError(f"{len(names)} names given for {len(df.columns)} columns")
        df = df.toDF(*names)
    return df


def arrival_order(df: DataFrame, first: Sequence[str]) -> list[str]:
    """The columns ``first`` followed by every other column in table order."""
    return list(first) + [c for c in df.columns if c not in first]


def add_row_id(df: DataFrame, order: Sequence[str], name: str = "row_id") -> DataFrame:
    """Prepend a dense 1..N id in ascending ``order`` (NULLs first), computed without a global window."""
    if name in df.columns:
        raise ValueError(f"column {name!r} already exists")
    return with_row_id(df, order, name=name)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder of part files and not one file."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def input_files(spark: SparkSession, path: str) -> list[str]:
    """Every file under ``path`` as ``name|length|modification time``, sorted."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    entries = []
    files = fs.listFiles(p, True)
    while files.hasNext():
        st = files.next()
        entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return sorted(entries)


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of :func:`input_files`: changes when the input does."""
    return hashlib.md5("".join(input_files(spark, path)).encode("utf-8")).hexdigest()[:16]


def load_with_row_id(spark: SparkSession, path: str, first: Sequence[str], name: str = "row_id") -> DataFrame:
    """The Parquet table at ``path`` with a dense 1-based ``name`` in order of ``first``, then the other columns.

    The sorted table is written once per input version (a fingerprint of the
    input files) under the shared folder; later loads of the same input read
    it back, so many jobs over one input share one sort, and their column
    selections and filters reach the stored Parquet files. The ids are
    offsets per stored partition plus the stored index inside it.
    """
    source = spark.read.parquet(path)
    if name in source.columns:
        raise ValueError(f"column {name!r} already exists")
    base = posixpath.basename(path.rstrip("/")).replace(".parquet", "")
    root = store_path(spark, "loaded", f"{base}-{input_fingerprint(spark, path)}-{SORTED_LAYOUT}")
    stored_path = current_version(spark, root)
    if stored_path is None:
        stored_path = write_version(sorted_with_index(source, arrival_order(source, first)), root)
    stored = spark.read.parquet(stored_path)
    positioned = positions_from_index(stored, source.columns, "__quarry_pos")
    return positioned.select((F.col("__quarry_pos") + 1).alias(name), *source.columns)
