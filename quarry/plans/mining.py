"""Association-rule jobs over shopping baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import patterns
from quarry.sources.tables import read_table


def _baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.basket_items(read_table(spark, data_dir, "baskets"), "items", "basket_id", ",")


def fp_growth_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules from frequent itemsets with support 0.02 and confidence 0.3."""
    return patterns.fp_growth_rules(_baskets(spark, data_dir), min_support=0.02, min_confidence=0.3)


def pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-item rules from pair counts with confidence 0.3."""
    return patterns.pair_rules(_baskets(spark, data_dir), min_confidence=0.3)


def suggest_basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that the mined rules suggest to each basket that lacks them."""
    return patterns.suggest_items(_baskets(spark, data_dir), fp_growth_rules(spark, data_dir))


# Reference SQL (DuckDB) stating what the pair-rule job returns; tests compare the job with it.
PAIR_RULES_SQL = """WITH b AS (SELECT basket_id, any_value(items) AS items FROM baskets GROUP BY basket_id),
i AS (SELECT DISTINCT basket_id, trim(unnest(string_split(items, ',')), ' ') AS item FROM b),
v AS (SELECT * FROM i WHERE item <> ''),
n AS (SELECT item, count(*) AS n FROM v GROUP BY item),
p AS (SELECT x.item AS a, y.item AS b, count(*) AS c FROM v x JOIN v y ON x.basket_id = y.basket_id AND x.item <> y.item
  GROUP BY x.item, y.item)
SELECT p.a AS antecedent, p.b AS consequent, p.c AS pair_count, p.c / n.n AS confidence FROM p JOIN n ON n.item = p.a
WHERE p.c / n.n >= 0.3"""
