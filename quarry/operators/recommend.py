"""Recommendations from factor models: the best unrated items of every user.

Every user is scored against every item, in blocks of both, so no task or
executor needs all factors of either side. A block is scored with numpy; what
users rated already travels to the block where it is left out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Users and items in a block.
BLOCK = 8192
#: Users of a block that are scored together.
TOGETHER = 256


def _products(users: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Inner products, summed factor by factor: items with equal factors get exactly equal scores."""
    scores = np.zeros((len(users), len(items)))
    for u, i in zip(users.T, items.T):
        scores += u[:, None] * i
    return scores


def _best_of_block(k: int):
    def best(items: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        users, rated = asking[asking["features"].notna()], asking[asking["features"].isna()]
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0))]
        if len(items) and len(users):
            items, users = items.sort_values("item"), users.sort_values("user")
            item_ids, user_ids = items["item"].to_numpy(), users["user"].to_numpy()
            item_factors, user_factors = (np.stack(x["features"].to_numpy()).astype(np.float64) for x in (items, users))
            row, column = np.searchsorted(user_ids, rated["user"]), np.searchsorted(item_ids, rated["item"].astype(item_ids.dtype))
            by_row = np.argsort(row, kind="stable")
            row, column = row[by_row], column[by_row]
            for start in range(0, len(users), TOGETHER):
                scores = _products(user_factors[start : start + TOGETHER], item_factors)
                a, b = np.searchsorted(row, (start, start + len(scores)))
                scores[row[a:b] - start, column[a:b]] = -np.inf
                least = np.partition(scores, -k, axis=1)[:, -k, None] if scores.shape[1] > k else -np.inf
                u, i = np.nonzero((scores >= least) & (scores > -np.inf))  # more than k, where the last place is a tie
                found.append((user_ids[start + u], item_ids[i], scores[u, i]))
        user, item, score = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((item, -score, user))
        user, item, score = user[order], item[order], score[order]
        place = np.arange(len(user)) - np.searchsorted(user, user)
        return pd.DataFrame({"user": user, "item": item, "score": score})[place < k]

    return best


def recommend_items(model: PipelineModel, rated: DataFrame, k: int = 10, user: str = "user_id", item: str = "item_id") -> DataFrame:
    """``(user, rank, item, score)``: the ``k`` items with the highest predicted ratings that a user hasn't rated.

    ``model`` is a fitted ALS pipeline; all its users are served and all its
    items are candidates, but for the pairs in ``rated``. Ranks go by the
    unrounded prediction, ties to the smaller item. A user with fewer than
    ``k`` candidates gets a row for each. Pairs with a null or with a user or
    item that the model doesn't know exclude nothing.
    """
    als = model.stages[-1]
    users, items = als.userFactors, als.itemFactors
    n_users, n_items = (max(-(-factors.count() // BLOCK), 1) for factors in (users, items))
    blocks = {"user": F.pmod(F.xxhash64("user"), F.lit(n_users)), "item": F.pmod(F.xxhash64("item"), F.lit(n_items))}

    every_user_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_users - 1).cast("long")))
    every_item_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_items - 1).cast("long")))
    users, items = users.withColumnRenamed("id", "user"), items.withColumnRenamed("id", "item")
    known = rated.select(F.col(user).cast("int").alias("user"), F.col(item).cast("int").alias("item")).distinct()
    known = known.join(users.select("user"), "user", "left_semi").join(items.select("item"), "item", "left_semi")

    items = items.select("item", "features", blocks["item"].alias("ib"), every_user_block.alias("ub"))
    asking = users.select("user", F.lit(None).cast("int").alias("item"), "features", blocks["user"].alias("ub"), every_item_block.alias("ib"))
    asking = asking.unionByName(known.select("user", "item", F.lit(None).cast("array<float>").alias("features"), blocks["user"].alias("ub"), blocks["item"].alias("ib")))
    # factors are small for the work that they make, so tasks aren't put together by size
    parts = int(rated.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (side.repartition(parts, "ub", "ib").groupBy("ub", "ib") for side in (items, asking))
    best = left.cogroup(right).applyInPandas(_best_of_block(k), "user int, item int, score double")
    order = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    ranked = best.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select(F.col("user").alias(user), "rank", F.col("item").alias(item), "score")
