"""Baskets and association rules."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items of a basket that are paired in one row.
TOGETHER = 256


def basket_items(baskets: DataFrame, items: str = "items", key: str = "basket_id", sep: str = ",") -> DataFrame:
    """``(key, items array)``: one row per distinct key, items split on ``sep``, trimmed of spaces,
    empty ones dropped and each item once; baskets with no items are dropped.
    """
    one = baskets.dropDuplicates([key]) if key else baskets
    parts = F.transform(F.split(F.col(items), sep), lambda s: F.trim(s))
    cleaned = F.array_distinct(F.filter(parts, lambda s: s != F.lit("")))
    out = one.select(*([key] if key else []), cleaned.alias("items")).where(F.col("items").isNotNull() & (F.size("items") > 0))
    return out


def fp_growth_rules(baskets: DataFrame, min_support: float, min_confidence: float, partitions: int | None = None) -> DataFrame:
    """Rules ``X -> y`` from FP-growth: sorted antecedent, consequent item, confidence, support."""
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence)
    if partitions:
        fp = fp.setNumPartitions(partitions)
    model = fp.fit(baskets.select("items"))
    rules = model.associationRules
    return rules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.col("confidence").cast("double").alias("confidence"),
        F.col("support").cast("double").alias("support"),
    )


def item_pairs(baskets: DataFrame, items: str = "items", together: int = TOGETHER) -> DataFrame:
    """``(a, b)``: every pair of different places in each basket's array, the earlier one first.

    A basket with more than ``together`` items is cut into stretches of that
    length, and pairs of stretches are dealt out to all tasks. No row then
    holds more than the pairs of two stretches, however large a basket is.
    """
    n = F.size(items)

    def crossed(one, other):
        return F.flatten(F.transform(one, lambda a: F.transform(other, lambda b: F.struct(a.alias("a"), b.alias("b")))))

    def within(one):
        return F.flatten(F.transform(one, lambda a, i: F.transform(F.slice(one, i + 2, F.size(one)), lambda b: F.struct(a.alias("a"), b.alias("b")))))

    small = baskets.where((n > 1) & (n <= together)).select(F.explode(within(F.col(items))).alias("p"))
    starts = F.explode(F.sequence(F.lit(1), n, F.lit(together)))
    parts = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    from_here = baskets.where(n > together).select(items, starts.alias("start")).select(F.slice(items, F.col("start"), n).alias("rest")).repartition(parts)
    stretches = from_here.select("rest", F.explode(F.sequence(F.lit(1), F.size("rest"), F.lit(together))).alias("start"))
    cut = stretches.select("start", F.slice("rest", 1, together).alias("one"), F.slice("rest", F.col("start"), together).alias("other"))
    large = cut.select(F.explode(F.when(F.col("start") == 1, within(F.col("one"))).otherwise(crossed(F.col("one"), F.col("other")))).alias("p"))
    return small.unionByName(large).select("p.*")


def pair_rules(baskets: DataFrame, min_confidence: float) -> DataFrame:
    """Rules ``a -> b`` from single items and pairs, no minimum support.

    Each basket's distinct items yield their unordered pairs through array
    functions (no join); counts aggregate map-side before the shuffle.
    """
    sorted_items = baskets.select(F.array_sort("items").alias("items"))
    singles = sorted_items.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    pairs = item_pairs(sorted_items).groupBy("a", "b").agg(F.count(F.lit(1)).alias("pair_count"))
    both = pairs.select(F.col("a").alias("antecedent"), F.col("b").alias("consequent"), "pair_count").unionByName(
        pairs.select(F.col("b").alias("antecedent"), F.col("a").alias("consequent"), "pair_count")
    )
    rules = both.join(singles.withColumnRenamed("item", "antecedent"), "antecedent")
    return rules.select(
        "antecedent", "consequent", "pair_count", (F.col("pair_count") / F.col("n")).alias("confidence")
    ).where(F.col("confidence") >= F.lit(min_confidence))


def suggest_items(baskets: DataFrame, rules: DataFrame, key: str = "basket_id") -> DataFrame:
    """``(key, item, confidence, rule_count)``: what rules ``X -> y`` suggest to baskets that hold ``X`` but not ``y``.

    Baskets meet a rule through one item of ``X``, so no basket is compared
    with rules that it can't fulfil.
    """
    by_item = rules.select(F.col("antecedent")[0].alias("via"), "antecedent", "consequent", "confidence")
    met = baskets.select(key, "items", F.explode("items").alias("via")).join(by_item, "via")
    applies = (F.size(F.array_except("antecedent", "items")) == 0) & ~F.array_contains("items", F.col("consequent"))
    return met.where(applies).groupBy(key, F.col("consequent").alias("item")).agg(
        F.max("confidence").alias("confidence"), F.count(F.lit(1)).alias("rule_count")
    )
