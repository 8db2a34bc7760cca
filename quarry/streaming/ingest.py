"""Streaming ingest of uploaded lines, exactly once across restarts.

``raw_lines``-shaped files are read as a file stream. Each micro-batch is
parsed with the same expressions as the batch import and written by
``foreachBatch`` into folders named after the batch id with overwrite: when a
restarted query replays an uncommitted batch it rewrites the same folders,
so nothing is lost or repeated. Progress lives in the checkpoint folder
under the shared store.

A line that arrives again in a later batch still counts once. The ids of all
lines taken so far are stored beside the output, in buckets by their hash, and
each batch leaves out those that earlier batches stored. Executors keep no
state between batches, however many lines the stream has seen.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from quarry.session import fresh_name, side_by_side, store_path
from quarry.sources.delimited import PARSED_COLUMNS, parse_lines, typed_rows
from quarry.sources.store import read_current, write_version
from quarry.sources.tables import input_files

RAW_LINES_SCHEMA = "line_id bigint, dataset_id bigint, file_name string, line_no bigint, value string"
# Tag of the output layout; a new layout starts a new stream instead of resuming an old one.
OUTPUT_LAYOUT = "o2"
#: Folders that the ids of a batch are dealt out to; later batches only read those that their own ids fall into.
ID_BUCKETS = 64


def stream_root(spark: SparkSession, source: str, name: str = "ingest") -> str:
    """Output and progress folder of the stream over the file or folder ``source``.

    New files go on with the same stream. If a file that was known before has
    changed or gone, its lines can't be taken back, so a new stream starts
    with fresh progress and output.
    """
    tag = hashlib.md5(source.encode("utf-8")).hexdigest()[:12]
    base = store_path(spark, "streams", f"{name}-{tag}-{OUTPUT_LAYOUT}")
    files, known = input_files(spark, source), read_current(spark, posixpath.join(base, "files"))
    rows = known.collect() if known is not None else []
    start = rows[0]["start"] if rows and {r["file"] for r in rows} <= set(files) else fresh_name("s")
    if {r["file"] for r in rows} != set(files):
        write_version(spark.createDataFrame([(f, start) for f in files], "file string, start string"), posixpath.join(base, "files"))
    return posixpath.join(base, start)


def new_lines(batch: DataFrame, batch_id: int, ids: str) -> DataFrame:
    """The lines of a batch that no earlier one holds, each once; stores their ids below the folder ``ids``."""
    spark = batch.sparkSession
    lines = batch.dropDuplicates(["line_id"]).withColumn("bucket", F.pmod(F.xxhash64("line_id"), F.lit(ID_BUCKETS)).cast("int"))
    if batch_id:
        # a replayed batch must not meet its own ids
        seen = spark.read.schema("line_id bigint, batch bigint, bucket int").parquet(ids).where(F.col("batch") < batch_id)
        span = lines.agg(F.min("line_id").alias("low"), F.max("line_id").alias("high"), F.collect_set("bucket").alias("buckets")).first()
        if span["buckets"]:
            seen = seen.where(F.col("bucket").isin(span["buckets"]) & F.col("line_id").between(span["low"], span["high"]))
        lines = lines.join(seen.select("bucket", "line_id"), ["bucket", "line_id"], "left_anti")
    lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
    lines.select("line_id", "bucket").repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(posixpath.join(ids, f"batch={batch_id}"))
    return lines


def start_ingest(spark: SparkSession, source: str, registry: DataFrame, root: str, files_per_batch: int = 1000,
                 available_now: bool = True, file_pattern: str | None = None, recursive: bool = False):
    """Start the ingest stream over the folder ``source``; returns the running ``StreamingQuery``.

    ``file_pattern`` (a glob such as ``raw_lines*.parquet``) limits the files read from the folder;
    ``recursive`` also picks up files in sub-folders.
    """
    reg = registry.select("dataset_id", "dataset_name", "col_names", "col_types", "delimiter", "has_header").collect()
    reg_df = spark.createDataFrame(reg, registry.select(
        "dataset_id", "dataset_name", "col_names", "col_types", "delimiter", "has_header").schema)

    reader = spark.readStream.schema(RAW_LINES_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    lines = reader.parquet(source)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = new_lines(batch, batch_id, posixpath.join(root, "ids"))
        parsed = parse_lines(fresh.select(*batch.columns), reg_df).persist()
        try:
            part = f"batch={batch_id:012d}"
            parsed.write.mode("overwrite").parquet(posixpath.join(root, "lines", part))
            parsed.where(F.col("status") != "ok").write.mode("overwrite").parquet(posixpath.join(root, "quarantine", part))

            def write_one(e: Row) -> None:
                mine = parsed.where(F.col("dataset_id") == e["dataset_id"])
                table = typed_rows(mine, e["col_names"].split(","), e["col_types"].split(","))
                table.write.mode("overwrite").parquet(posixpath.join(root, "datasets", str(e["dataset_id"]), part))

            side_by_side(batch.sparkSession, write_one, reg)
        finally:
            parsed.unpersist()
            fresh.unpersist()

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", posixpath.join(root, "_progress"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingested_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every parsed line written so far by the stream at ``root`` (the batch folders are not a column)."""
    return spark.read.parquet(posixpath.join(root, "lines")).select(*PARSED_COLUMNS)
