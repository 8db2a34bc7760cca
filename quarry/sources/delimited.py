"""Uploaded delimited text: parse lines by each dataset's registered schema.

Lines and registry are joined once; splitting, quote stripping, padding and
type checks are all built-in array and string expressions, so parsing runs
inside whole-stage code generation with no Python per line.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quarry.sources.store import write_version
from quarry.session import side_by_side, store_path

BOM = "﻿"
NUMERIC_TYPES = {"int": "int", "long": "bigint", "double": "double"}
# Casts also take type suffixes such as 12d, which are no numbers in uploaded text.
NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
SPARK_TYPES = {"string": "string", "int": "int", "long": "bigint", "double": "double"}
PARSED_COLUMNS = ["line_id", "dataset_id", "file_name", "line_no", "fields", "n_fields", "status"]


def _literal_pattern(delimiter: Column) -> Column:
    """A regular expression matching ``delimiter`` literally."""
    return F.concat(F.lit("\\Q"), delimiter, F.lit("\\E"))


def _strip_quotes(field: Column) -> Column:
    # \z is the very end of the field; $ would also match before a final line break
    return F.regexp_replace(F.regexp_replace(field, "^'", ""), r"'\z", "")


def parse_lines(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per distinct ``line_id`` of a registered dataset, without headers and empty lines.

    ``fields`` is the line (minus one leading byte-order mark) split on the
    dataset's delimiter taken literally, each field stripped of one leading
    and one trailing single quote, padded with empty strings to the column
    count. ``status`` is ``short``, ``long``, ``bad_value`` (a numeric field
    that does not parse) or ``ok``.
    """
    reg = registry.select(
        "dataset_id",
        "delimiter",
        "has_header",
        F.split("col_types", ",").alias("types"),
        F.size(F.split("col_names", ",")).alias("ncols"),
    )
    distinct_lines = lines.dropDuplicates(["line_id"])
    joined = distinct_lines.join(reg, "dataset_id")
    text = F.regexp_replace(F.col("value"), "^" + BOM, "")
    body = joined.withColumn("text", text).where(
        ~((F.col("line_no") == 1) & (F.col("has_header") == 1)) & (F.col("text") != F.lit(""))
    )
    raw = F.split(F.col("text"), _literal_pattern(F.col("delimiter")), -1)
    split = body.withColumn("raw", F.transform(raw, _strip_quotes)).withColumn("n_fields", F.size("raw").cast("int"))
    pad = F.array_repeat(F.lit(""), F.greatest(F.col("ncols") - F.col("n_fields"), F.lit(0)))
    padded = split.withColumn("fields", F.concat(F.col("raw"), pad))
    bad = F.exists(
        F.arrays_zip(F.slice("fields", 1, F.col("ncols")).alias("f"), F.col("types").alias("t")),
        lambda z: _bad_value_expr(z),
    )
    status = (
        F.when(F.col("n_fields") < F.col("ncols"), "short")
        .when(F.col("n_fields") > F.col("ncols"), "long")
        .when(bad, "bad_value")
        .otherwise("ok")
    )
    return padded.withColumn("status", status).select(*PARSED_COLUMNS)


def _bad_value_expr(z: Column) -> Column:
    t = F.trim(z["f"])
    checks = F.lit(False)
    for name, spark_type in NUMERIC_TYPES.items():
        checks = checks | ((z["t"] == F.lit(name)) & (t != F.lit("")) & (~t.rlike(NUMBER) | t.try_cast(spark_type).isNull()))
    return checks


def typed_rows(parsed: DataFrame, col_names: list[str], col_types: list[str]) -> DataFrame:
    """The ok lines of one dataset as a table with its registered names and types (empty numeric is NULL)."""
    cols = []
    for i, (name, typ) in enumerate(zip(col_names, col_types)):
        f = F.col("fields")[i]
        if typ in NUMERIC_TYPES:
            cols.append(F.when(F.trim(f) != "", F.trim(f).try_cast(SPARK_TYPES[typ])).alias(name))
        else:
            cols.append(f.alias(name))
    return parsed.where(F.col("status") == "ok").select("line_id", "file_name", "line_no", *cols)


def write_datasets(spark: SparkSession, parsed: DataFrame, registry: DataFrame, root: str) -> DataFrame:
    """Write each dataset's ok lines as its own typed table, quarantine the rest, record row counts.

    The parsed lines are written once, laid out by ``dataset_id`` (and
    ``status``), so each typed table reads only its own dataset's ok lines
    and the quarantine only the failed ones. Every call writes new committed
    versions, replacing earlier output. A typed table's folder is named after
    ``dataset_id``, as names may repeat. Returns the parsed lines as written.
    """
    lines_path = write_version(parsed, posixpath.join(root, "lines"), partition_by=["dataset_id", "status"])
    lines = spark.read.schema(parsed.schema).parquet(lines_path)  # else folder names decide the types

    def write_one(e: Row) -> None:
        mine = lines.where(F.col("dataset_id") == e["dataset_id"])
        table = typed_rows(mine, e["col_names"].split(","), e["col_types"].split(","))
        write_version(table, posixpath.join(root, "datasets", str(e["dataset_id"])))

    # the registry is metadata (one row per dataset); each dataset's typed table is its own write
    side_by_side(spark, write_one, registry.select("dataset_id", "col_names", "col_types").collect())
    write_version(lines.where(F.col("status") != "ok"), posixpath.join(root, "quarantine"))
    counts = lines.groupBy("dataset_id").agg(
        F.count_if(F.col("status") == "ok").alias("rows"), F.count_if(F.col("status") != "ok").alias("quarantined")
    )
    summary = registry.select("dataset_id", "dataset_name").join(counts, "dataset_id", "left").fillna(0, ["rows", "quarantined"])
    write_version(summary, posixpath.join(root, "row_counts"))
    return lines.select(*PARSED_COLUMNS)


def import_delimited(spark: SparkSession, lines: DataFrame, registry: DataFrame, name: str = "uploads") -> DataFrame:
    """Parse every registered dataset's lines, write the typed tables and return the parsed lines."""
    return write_datasets(spark, parse_lines(lines, registry), registry, store_path(spark, "imports", name))


def read_delimited(spark: SparkSession, path: str, names: list[str], types: list[str], delimiter: str = ",",
                   header: bool = False, encoding: str = "UTF-8") -> DataFrame:
    """Read delimited files with a registered schema; single quotes delimit fields, short rows pad with ''."""
    schema = ", ".join(f"`{n}` {SPARK_TYPES.get(t, 'string')}" for n, t in zip(names, types))
    df = spark.read.options(sep=delimiter, quote="'", header=str(header).lower(), encoding=encoding, mode="PERMISSIVE").schema(schema).csv(path)
    text_cols = [n for n, t in zip(names, types) if SPARK_TYPES.get(t, "string") == "string"]
    return df.fillna("", subset=text_cols) if text_cols else df
