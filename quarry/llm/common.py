"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir

#: The ASCII white space that separates words and surrounds lines: tab to carriage return, and space.
WHITE_SPACE = "\t\n\x0b\x0c\r "

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(text, _UPPER, _UPPER.lower())


def document_key(id_col: str = "doc_id", text_col: str = "text") -> list[Column]:
    """``doc, content``: a document is its id and its text, so that rows which repeat an id stay apart.

    Both are never null and thus fit for joins; a null id becomes the smallest long.
    """
    return [F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63) + 1)).alias("doc"), F.xxhash64(F.col(text_col)).alias("content")]


def stored(df: DataFrame) -> DataFrame:
    """Cut the lineage with a reliable checkpoint, so that later reads survive lost executors."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_alone(df: DataFrame) -> DataFrame:
    """:func:`stored`, and the shuffle files behind it are deleted at once.

    Otherwise they stay on disk until the driver collects garbage, which may be after the last step.
    """
    conf = df.sparkSession.conf
    before = conf.get(_CLEAN_UP, None)
    conf.set(_CLEAN_UP, "true")
    try:
        return stored(df.select("*"))  # a plan takes the setting when it is made
    finally:
        conf.unset(_CLEAN_UP) if before is None else conf.set(_CLEAN_UP, before)


def remove_written(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote in this run and needs no more."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def small_batches(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of about ``max_bytes`` of ``column``, so memory follows one slice or one long text.

    The column may hold strings, binary values or nulls.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(column))), 0)
        start, held = 0, 0
        for i, size in enumerate(sizes.to_pylist()):
            if held and held + size > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)


def as_bytes(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The UTF-8 bytes of a text column; null is empty."""
    values = batch.column(batch.schema.get_field_index(column)).cast(pa.binary())
    return [v or b"" for v in values.to_pylist()]


def as_text(batch: pa.RecordBatch, column: str) -> list[str | None]:
    """The values of a text column as Python strings."""
    return batch.column(batch.schema.get_field_index(column)).to_pylist()
