"""Recommendations against scoring every pair in plain Python, and clusters of graphs with hubs."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from quarry.operators import clustering, recommend
from quarry.plans import training
from quarry.sources.tables import read_table


class Factors:
    """Stands for a fitted factor model with given factors."""

    def __init__(self, spark, users, items):
        self.userFactors, self.itemFactors = (spark.createDataFrame(list(x.items()), "id int, features array<float>") for x in (users, items))


def brute_force(users, items, rated, k):
    out = set()
    for u, a in users.items():
        scores = {i: sum(float(np.float32(x)) * float(np.float32(y)) for x, y in zip(a, b)) for i, b in items.items() if (u, i) not in rated}
        best = sorted(scores, key=lambda i: (-scores[i], i))[:k]
        out |= {(u, rank, i, round(scores[i], 9)) for rank, i in enumerate(best, 1)}
    return out


@pytest.mark.parametrize(("block", "k"), [(7, 5), (8192, 5), (7, 1000)])
def test_same_as_scoring_every_pair(spark, monkeypatch, block, k):
    monkeypatch.setattr(recommend, "BLOCK", block)
    random = np.random.default_rng(3)
    users = {int(u): random.integers(-4, 5, 3).astype(float).tolist() for u in random.permutation(60)}
    # few different factors, so most places are decided by ties
    items = {int(i): random.integers(-2, 3, 3).astype(float).tolist() for i in random.permutation(90)}
    rated = {(int(u), int(i)) for u, i in zip(random.integers(0, 60, 900), random.integers(0, 90, 900))} | {(7, i) for i in items} | {(8, i) for i in range(88)}
    rows = [*rated, *list(rated)[:50], (7, 500), (500, 7), (None, 3), (3, None)]
    model = PipelineModel(stages=[Factors(spark, users, items)])
    got = recommend.recommend_items(model, spark.createDataFrame(rows, "user_id int, item_id int"), k=k)
    assert got.columns == ["user_id", "rank", "item_id", "score"]
    got = [(r["user_id"], r["rank"], r["item_id"], round(r["score"], 9)) for r in got.collect()]
    want = brute_force(users, items, rated, k)
    assert len(got) == len(want) and set(got) == want
    assert {r[0] for r in got} == set(users) - {7} and sum(r[0] == 8 for r in got) == 2


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_recommended_items_are_new_and_well_liked(spark, request, folder):
    path = request.getfixturevalue(folder)
    ratings = read_table(spark, path, "ratings")
    found = training.recommend_items(spark, path).cache()
    pairs = training.training_ratings(ratings)
    assert found.join(ratings, ["user_id", "item_id"]).count() == 0
    assert found.select("user_id").distinct().count() == pairs.select("user_id").distinct().count()
    means = pairs.groupBy("item_id").agg(F.avg("rating").alias("mean"))
    assert found.join(means, "item_id").agg(F.avg("mean")).first()[0] > pairs.agg(F.avg("rating")).first()[0]
    for rows in found.toPandas().sort_values("rank").groupby("user_id"):
        assert rows[1]["rank"].tolist() == list(range(1, len(rows[1]) + 1)) and rows[1]["score"].is_monotonic_decreasing


def test_clusters_hold_dense_groups_together_and_hubs_are_split(spark, monkeypatch):
    monkeypatch.setattr(clustering, "HUB", 4)
    groups = [(100 * g + i, 100 * g + j, 1.0) for g in range(3) for i in range(12) for j in range(i)]
    links = spark.createDataFrame([*groups, (0, 100, 0.01), (100, 200, 0.01), (5, 5, 9.0), (3, 200, None)], "src long, dst long, weight double")
    found = {r["id"]: r["cluster"] for r in clustering.power_iteration_clustering(links, k=3).collect()}
    assert len(found) == 36 and len({(i // 100, c) for i, c in found.items()}) == len(set(found.values())) == 3
    monkeypatch.setattr(clustering, "HUB", 1000)
    assert {r["id"]: r["cluster"] for r in clustering.power_iteration_clustering(links.repartition(7), k=3).collect()} == found


def test_graphs_without_edges_have_no_clusters(spark):
    assert clustering.power_iteration_clustering(spark.createDataFrame([(1, 1, 1.0)], "src long, dst long, weight double"), k=2).count() == 0
