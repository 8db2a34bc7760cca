"""Independent jobs that run several at a time."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.session import AT_ONCE, side_by_side


def test_results_keep_the_order_of_the_items(spark):
    def total(n: int) -> int:
        return spark.range(n).agg(F.sum("id")).first()[0]

    sizes = list(range(3 * AT_ONCE, 0, -1))
    assert side_by_side(spark, total, sizes) == [n * (n - 1) // 2 for n in sizes]
    assert side_by_side(spark, total, []) == []


def test_an_error_reaches_the_caller(spark):
    def fail(n: int) -> int:
        raise ValueError(f"no {n}")

    with pytest.raises(ValueError, match="no 0"):
        side_by_side(spark, fail, range(3 * AT_ONCE))
