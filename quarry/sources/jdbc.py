"""Parallel reads from a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    num_partitions: int = 10,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` ranges of ``partition_column`` spanning its real bounds.

    The bounds are queried first, so ids cluster into balanced ranges instead
    of one range out of the whole long span. Spark's partitioned JDBC reader
    opens the first range downward and the last upward and sends NULL
    partition values to the first range, so every row is read exactly once.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b", properties=props
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    if lo == hi:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lo, upperBound=hi + 1, numPartitions=num_partitions, properties=props
    )


def jdbc_url(kind: str, host: str, port: int, database: str) -> str:
    """A JDBC URL for common databases (``mysql``, ``postgresql``, ``sqlserver``, ``oracle``)."""
    if kind == "mysql":
        return f"jdbc:mysql://{host}:{port}/{database}"
    if kind == "postgresql":
        return f"jdbc:postgresql://{host}:{port}/{database}"
    if kind == "sqlserver":
        return f"jdbc:sqlserver://{host}:{port};databaseName={database}"
    if kind == "oracle":
        return f"jdbc:oracle:thin:@{host}:{port}/{database}"
    raise ValueError(f"unknown database kind {kind!r}")
