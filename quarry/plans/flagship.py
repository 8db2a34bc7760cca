"""The smallest end-to-end job: load, filter by a statistic, scale, profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import clean, features, stats
from quarry.sources.tables import read_table


def above_average_balance_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """How are above-average customer balances distributed?

    Keeps customers whose balance exceeds the mean balance, scales the kept
    balances to [0, 1] and counts them in equal-width bins.
    """
    customers = read_table(spark, data_dir, "customer").select("c_custkey", "c_acctbal")
    rich = clean.filter_by_statistic(customers, "c_acctbal", ">", "mean")
    scaled = features.min_max_scale(rich, ["c_acctbal"])
    return stats.histogram(scaled, "c_acctbal", bins)


# Reference SQL (DuckDB) stating what the flagship job returns; tests compare the job with it.
ABOVE_AVERAGE_BALANCE_BINS_SQL = """WITH k AS (SELECT c_acctbal AS b FROM customer WHERE c_acctbal > (SELECT avg(c_acctbal) FROM customer)),
m AS (SELECT min(b) AS lo, max(b) AS hi FROM k),
s AS (SELECT (b - lo) * (1.0 / (hi - lo)) AS x FROM k, m WHERE hi > lo),
b AS (SELECT CAST(least(floor((x - 0.0) / 1.0 * 10.0), 9) AS INTEGER) AS bin FROM s),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(10))
SELECT g.bin, 0.0 + g.bin * 1.0 / 10.0 AS lower, 0.0 + (g.bin + 1) * 1.0 / 10.0 AS upper, CAST(count(b.bin) AS BIGINT) AS count
FROM g LEFT JOIN b ON b.bin = g.bin GROUP BY g.bin"""
