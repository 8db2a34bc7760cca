"""Unsupervised models: k-means, Gaussian mixtures, LDA topics, power iteration clustering, ALS.

All fitting but power iteration is ``pyspark.ml``. Cluster centres and factor matrices are small
(k x d) and enter follow-up expressions as literals.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA, GaussianMixture, KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from quarry.functions.hashing import seeded_uniform
from quarry.operators.models import COMPLETE, FEATURES, CompleteRowAssembler
from quarry.session import ensure_checkpoint_dir

#: Edges of a vertex that one copy of it serves in power iteration.
HUB = 100_000
#: Groups of close values that k-means on a line works on.
BINS = 1 << 16


def _argmax(arr, k: int):
    """Index of the largest of ``arr[0..k-1]``, lowest index on ties."""
    best = F.lit(0)
    best_v = arr[0]
    for i in range(1, k):
        better = arr[i] > best_v
        best = F.when(better, F.lit(i)).otherwise(best)
        best_v = F.when(better, arr[i]).otherwise(best_v)
    return best, best_v


def kmeans(df: DataFrame, features: Sequence[str], k: int, iterations: int = 20, runs: int = 1, seed: int = 1, init: str = "k-means||"):
    """Best of ``runs`` seeded k-means fits; returns ``(model, cost)``."""
    assembled = CompleteRowAssembler(inputCols=list(features)).transform(df.dropna(subset=list(features)))
    assembled = assembled.select(FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
    values = vector_to_array(FEATURES)
    held = assembled.select(*[values[i].alias(f) for i, f in enumerate(features)])
    try:
        best, best_cost = None, None
        for r in range(max(1, runs)):
            model = KMeans(k=k, maxIter=iterations, initMode=init, seed=seed + r, featuresCol=FEATURES).fit(assembled)
            # the summary's cost belongs to the centres before the last step; this one is taken from the rows in memory
            final = PipelineModel(stages=[CompleteRowAssembler(inputCols=list(features)), model])
            cost = assign_clusters(final, held, features).agg(F.sum("distance")).first()[0]
            if best_cost is None or cost < best_cost:
                best, best_cost = model, cost
    finally:
        assembled.unpersist()
    return PipelineModel(stages=[CompleteRowAssembler(inputCols=list(features)), best]), best_cost


def assign_clusters(model: PipelineModel, df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Nearest centre (lowest index on ties) and the squared distance to it, as plain expressions."""
    centres = model.stages[-1].clusterCenters()
    dists = []
    for c in centres:
        terms = [(F.col(f).cast("double") - F.lit(float(v))) ** 2 for f, v in zip(features, c)]
        dists.append(sum(terms[1:], terms[0]))
    best = F.lit(0)
    best_d = dists[0]
    for j in range(1, len(dists)):
        closer = dists[j] < best_d
        best = F.when(closer, F.lit(j)).otherwise(best)
        best_d = F.when(closer, dists[j]).otherwise(best_d)
    # a missing feature leaves no distance, and then no cluster
    return df.withColumn("cluster", F.when(best_d.isNotNull(), best).cast("int")).withColumn("distance", best_d)


def gaussian_mixture(df: DataFrame, features: Sequence[str], k: int, seed: int = 7, iterations: int = 100) -> PipelineModel:
    """Fit a ``k``-component Gaussian mixture by expectation maximisation on rows with every feature."""
    assembled = CompleteRowAssembler(inputCols=list(features)).transform(df.dropna(subset=list(features)))
    model = GaussianMixture(k=k, seed=seed, maxIter=iterations, featuresCol=FEATURES).fit(assembled)
    return PipelineModel(stages=[CompleteRowAssembler(inputCols=list(features)), model])


def assign_components(model: PipelineModel, df: DataFrame, k: int) -> DataFrame:
    """Most probable component (lowest index on ties) and its posterior."""
    scored = model.transform(df)
    arr = vector_to_array(F.col("probability"))
    comp, prob = _argmax(arr, k)
    told = {"component": F.when(F.col(COMPLETE), comp).cast("int"), "component_probability": F.when(F.col(COMPLETE), prob)}
    return scored.withColumns(told).drop(FEATURES, "probability", "prediction", COMPLETE)


def lda_topics(df: DataFrame, features: Sequence[str], k: int, iterations: int = 50, seed: int = 3):
    """Online LDA over term-count columns; returns ``(model, log-likelihood per document)``."""
    assembled = CompleteRowAssembler(inputCols=list(features)).transform(df).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = LDA(k=k, maxIter=iterations, seed=seed, optimizer="online", featuresCol=FEATURES).fit(assembled)
        n = assembled.count()
        ll = model.logLikelihood(assembled) / n if n else None
    finally:
        assembled.unpersist()
    return PipelineModel(stages=[CompleteRowAssembler(inputCols=list(features)), model]), ll


def assign_topics(model: PipelineModel, df: DataFrame, k: int) -> DataFrame:
    """Each document's most probable topic (lowest index on ties)."""
    scored = model.transform(df)
    topic, _ = _argmax(vector_to_array(F.col("topicDistribution")), k)
    return scored.withColumn("topic", F.when(F.col(COMPLETE), topic).cast("int")).drop(FEATURES, "topicDistribution", COMPLETE)


def undirected_edges(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight") -> DataFrame:
    """Drop NULL/non-positive weights and self-loops; sum the weights of each unordered pair."""
    kept = edges.where(F.col(weight).isNotNull() & (F.col(weight) > 0) & (F.col(src) != F.col(dst)))
    return kept.groupBy(
        F.least(src, dst).alias("src"), F.greatest(src, dst).alias("dst")
    ).agg(F.sum(weight).cast("double").alias("weight"))


def _without_hubs(pairs: DataFrame) -> DataFrame:
    """Both directions of every edge: ``src, dst, weight`` as a share of the weight at ``src``, and the copies of both.

    A vertex with more than ``HUB`` edges is kept in several copies, and
    ``copy`` tells which of them an edge meets at ``dst``.
    """
    both = pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    vertices = both.groupBy("src").agg(F.sum("weight").alias("total"), F.ceil(F.count(F.lit(1)) / HUB).cast("int").alias("copies"))
    ends = vertices.select(F.col("src").alias("dst"), F.col("copies").alias("at_dst"))
    shares = both.join(vertices, "src").join(ends, "dst")
    copy = F.pmod(F.xxhash64("src"), F.col("at_dst")).cast("int").alias("copy")
    return shares.select("src", "copies", "total", "dst", copy, (F.col("weight") / F.col("total")).alias("share"))


def _line_clusters(values: DataFrame, k: int, iterations: int = 50) -> list[float]:
    """Upper ends of all but the last of ``k`` clusters of ``value`` by k-means, from evenly spaced centres.

    The centres move over at most ``BINS`` groups of close values, whatever the number of rows.
    """
    ends = values.agg(F.min("value").alias("low"), F.max("value").alias("high")).first()
    if ends["low"] is None or ends["low"] == ends["high"]:
        return []
    place = F.floor((F.col("value") - ends["low"]) / (ends["high"] - ends["low"]) * (BINS - 1))
    bins = values.groupBy(place.alias("bin")).agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean")).orderBy("bin").toPandas()
    x, n = bins["mean"].to_numpy(), bins["n"].to_numpy(dtype=float)
    centres = np.linspace(ends["low"], ends["high"], 2 * k + 1)[1::2]
    for _ in range(iterations):
        nearest = np.searchsorted((centres[1:] + centres[:-1]) / 2, x)
        weight = np.bincount(nearest, n, k)
        moved = np.where(weight > 0, np.bincount(nearest, n * x, k) / np.maximum(weight, 1), centres)
        if (moved == centres).all():
            break
        centres = moved
    return ((centres[1:] + centres[:-1]) / 2).tolist()


def power_iteration_clustering(edges: DataFrame, k: int, iterations: int = 20, init: str = "random", seed: int = 3) -> DataFrame:
    """``(id, cluster)`` for every vertex that keeps an edge, with clusters from 0 to ``k - 1``.

    Each vertex starts with a number drawn from a hash of its id and the seed
    (``init="random"``) or with its weight (``init="degree"``), so the start
    doesn't depend on partitions. In each iteration it takes the weighted mean
    of its neighbours' numbers. Numbers agree within dense groups long before
    they agree between them; k-means on the line then tells the groups apart.
    The edges stay where they are, and only the vertices' numbers are shuffled.
    """
    if init not in ("random", "degree"):
        raise ValueError("init must be 'random' or 'degree'")
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = _without_hubs(undirected_edges(edges)).checkpoint().repartition(parts, "dst", "copy").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        first = F.col("total") if init == "degree" else seeded_uniform("src", seed)
        numbers = shares.groupBy("src").agg(F.first("copies").alias("copies"), F.first("total").alias("total")).select("src", "copies", first.alias("value"))
        for i in range(iterations):
            copies = F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")
            told = numbers.select(F.col("src").alias("dst"), "value", copies)
            sums = shares.join(told, ["dst", "copy"]).groupBy("src").agg(F.first("copies").alias("copies"), F.sum(F.col("share") * F.col("value")).alias("value"))
            numbers = sums.checkpoint() if i % 5 == 4 else sums
        # sums may differ in their last digits with the order of rows
        numbers = numbers.select(F.col("src").cast("long").alias("id"), F.round("value", 12).alias("value")).checkpoint()
    finally:
        shares.unpersist()
    above = [F.when(F.col("value") > cut, 1).otherwise(0) for cut in _line_clusters(numbers, k)]
    return numbers.select("id", sum(above, F.lit(0)).cast("int").alias("cluster"))


def als(ratings: DataFrame, user: str, item: str, rating: str, rank: int, iterations: int, reg: float, seed: int = 1):
    """Explicit-feedback ALS; unseen users or items score NaN, turned into NULL by :func:`score_pairs`."""
    model = ALS(
        rank=rank, maxIter=iterations, regParam=reg, userCol=user, itemCol=item, ratingCol=rating,
        implicitPrefs=False, coldStartStrategy="nan", seed=seed,
    ).fit(ratings)
    return PipelineModel(stages=[model])


def score_pairs(model: PipelineModel, pairs: DataFrame, decimals: int | None = 3) -> DataFrame:
    """Predicted ratings for user-item pairs, rounded; unseen users or items give NULL."""
    scored = model.transform(pairs)
    p = F.when(~F.isnan("prediction"), F.col("prediction").cast("double"))
    if decimals is not None:
        p = F.round(p, decimals)
    return scored.withColumn("prediction", p)
