"""Exact top-k search by inner product in a tree of metric pages.

An inner product is no metric, so every vector gets one more component that
brings all of them to the same length ``M``. For a query ``q`` and a vector
``x`` the squared distance is then ``|q|^2 + M^2 - 2 q.x``: the nearest vectors
are those with the highest products, and whole numbers stay exact.

The root of the tree holds a bounded number of routing vectors. Each vector
belongs to the nearest one, and each routing vector's rows are dealt out to
pages of bounded size by id, so a vector that occurs very often fills several
pages. A page is an M-tree node of its own: small leaves with a covering
radius, whose entries are sorted by their distance to the leaf's centre.

A query first searches the pages of its nearest routing vector. The k-th score
found there bounds the distance of any better vector, and the query then visits
only the pages that can hold one. Inside a page it takes the leaves best first,
and the stored distances rule out entries without computing theirs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import stored

#: Routing vectors at the root; with their dimension they bound the broadcast.
ROUTES = 256
#: Rows in a page, and in one of its leaves.
PAGE, LEAF = 4096, 64
#: Queries that visit a page together.
BLOCK = 4096

_HITS = "query_id long, vec_id long, score long"


def _usable(rows: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    v = F.col(vec_col)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col(id_col).isNotNull() & (F.size(v) > 0) & finite).select(
        F.col(id_col).cast("long").alias("id"), F.transform(v, lambda x: x.cast("double")).alias("v"), F.size(v).alias("dim")
    )


def _matrix(values: pd.Series) -> np.ndarray:
    return np.stack(values.to_numpy()).astype(np.float64)


def _distances(a: np.ndarray, b: np.ndarray, rest_a: np.ndarray, rest_b: np.ndarray) -> np.ndarray:
    """Distances between vectors whose missing component is ``rest``."""
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * (a @ b.T) + (rest_a[:, None] - rest_b[None, :]) ** 2
    return np.sqrt(np.maximum(squares, 0))


def _rest(v: np.ndarray, longest: float) -> np.ndarray:
    return np.sqrt(np.maximum(longest - (v * v).sum(1), 0))


class _Page:
    """The leaves of one page: centres, covering radii, and entries by their distance to the centre."""

    def __init__(self, ids: np.ndarray, v: np.ndarray, longest: float):
        self.ids, self.v = ids, v
        rest = _rest(v, longest)
        picks = np.linspace(0, len(v) - 1, max(1, -(-len(v) // LEAF))).astype(int)
        far = _distances(v, v[picks], rest, rest[picks])
        leaf = far.argmin(1)
        parent = far[np.arange(len(v)), leaf]
        order = np.lexsort((parent, leaf))
        bounds = np.searchsorted(leaf[order], np.arange(len(picks) + 1))
        self.centre, self.centre_rest = v[picks], rest[picks]
        self.leaves = [(order[a:b], parent[order[a:b]]) for a, b in zip(bounds, bounds[1:])]
        self.radius = np.array([p[-1] if len(p) else -np.inf for _, p in self.leaves])

    def search(self, queries: np.ndarray, query_ids: np.ndarray, reach: np.ndarray, k: int, longest: float, slack: float) -> Iterator[tuple]:
        """The page's ``k`` best entries for each query within ``reach``, ties to the smaller id."""
        to_centre = _distances(queries, self.centre, np.zeros(len(queries)), self.centre_rest)
        least = np.maximum(to_centre - self.radius, 0)
        own = (queries * queries).sum(1) + longest
        for i, q in enumerate(queries):
            ids, scores, limit = np.empty(0, np.int64), np.empty(0), reach[i]
            for leaf in np.argsort(least[i]):
                if least[i, leaf] > limit + slack:
                    break
                entries, parent = self.leaves[leaf]
                a, b = np.searchsorted(parent, (to_centre[i, leaf] - limit - slack, to_centre[i, leaf] + limit + slack))
                near = entries[a:b]
                near = near[self.ids[near] != query_ids[i]]
                if not len(near):
                    continue
                ids, scores = np.concatenate([ids, self.ids[near]]), np.concatenate([scores, self.v[near] @ q])
                if len(ids) > k:
                    best = np.lexsort((ids, -scores))[:k]
                    ids, scores = ids[best], scores[best]
                if len(ids) == k:
                    limit = min(limit, np.sqrt(max(own[i] - 2 * scores.min(), 0)))
            yield ids, scores


def _visit(k: int, longest: float, slack: float):
    def visit(key, page: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(page) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        v = _matrix(page["v"])
        first = list({(i, x.tobytes()): n for n, (i, x) in enumerate(zip(page["id"], v))}.values())
        tree = _Page(page["id"].to_numpy()[first], v[first], longest)
        query_ids = queries["id"].to_numpy()
        found = list(tree.search(_matrix(queries["v"]), query_ids, queries["reach"].to_numpy(), k, longest, slack))
        return pd.DataFrame(
            {
                "query_id": np.repeat(query_ids, [len(ids) for ids, _ in found]),
                "vec_id": np.concatenate([ids for ids, _ in found]),
                "score": np.concatenate([s for _, s in found]).astype(np.int64),
            }
        )

    return visit


def _best(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_dimension(rows: DataFrame, queries: DataFrame, k: int, dim: int) -> DataFrame:
    """Search among vectors of one dimension."""
    spark = rows.sparkSession
    square = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    longest = float(rows.agg(F.max(square)).first()[0] or 0.0)
    slack = 1e-6 * (1 + longest**0.5)
    picks = rows.orderBy(F.xxhash64("v"), "id").limit(ROUTES).select("v").distinct().toPandas()
    routes = _matrix(picks["v"])
    at_root = spark.sparkContext.broadcast((routes, _rest(routes, longest)))

    @F.pandas_udf("struct<route:int,far:double>")
    def nearest(some: pd.Series) -> pd.DataFrame:
        v = _matrix(some)
        far = _distances(v, at_root.value[0], _rest(v, longest), at_root.value[1])
        return pd.DataFrame({"route": far.argmin(1).astype("int32"), "far": far.min(1)})

    routed = stored(rows.withColumn("r", nearest("v")).select("id", "v", "r.*"))
    # one row per routing vector
    sizes = routed.groupBy("route").agg(F.count(F.lit(1)).alias("n"), F.max("far").alias("radius")).toPandas()
    pages, radius = np.zeros(len(routes), dtype=np.int64), np.full(len(routes), -np.inf)
    pages[sizes["route"]], radius[sizes["route"]] = -(-sizes["n"] // PAGE), sizes["radius"]
    deal = F.array(*[F.lit(int(n)) for n in np.maximum(pages, 1)])
    paged = routed.withColumn("page", F.pmod(F.xxhash64("id"), F.element_at(deal, F.col("route") + 1)).cast("int"))

    def choose(first: bool):
        @F.pandas_udf("array<struct<route:int,page:int>>")
        def chosen(some: pd.Series, reach: pd.Series) -> pd.Series:
            q = _matrix(some)
            least = np.maximum(_distances(q, at_root.value[0], np.zeros(len(q)), at_root.value[1]) - radius, 0)
            least[:, pages == 0] = np.inf
            home = least.argmin(1)
            out = []
            for i, limit in enumerate(reach):
                near = [home[i]] if first else [r for r in np.flatnonzero(least[i] <= limit + slack) if r != home[i]]
                out.append([{"route": int(r), "page": p} for r in near for p in range(pages[r])])
            return pd.Series(out)

        return chosen

    def visited(asking: DataFrame, first: bool) -> DataFrame:
        sent = asking.withColumn("to", F.explode(choose(first)("v", "reach"))).select("id", "v", "reach", "block", "to.*")
        by = ["route", "page", "block"]
        blocks = sent.select(*[F.col(c).alias(c) for c in by]).distinct()
        return paged.join(blocks, ["route", "page"]).groupBy(*by).cogroup(sent.groupBy(*by)).applyInPandas(_visit(k, longest, slack), _HITS)

    blocks = max(1, -(-queries.count() // BLOCK))
    asking = queries.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int"))
    near = stored(visited(asking.withColumn("reach", F.lit(float("inf"))), True))
    kth = near.transform(_best, k).where(F.col("rank") == k).select(F.col("query_id").alias("id"), "score")
    bound = F.sqrt(F.greatest(square + F.lit(longest) - 2 * F.col("score"), F.lit(0.0)))
    again = asking.join(kth, "id", "left").withColumn("reach", F.when(F.col("score").isNull(), float("inf")).otherwise(bound)).drop("score")
    return near.unionByName(visited(again, False)).transform(_best, k)


def top_k(rows: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vec_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` rows with the highest inner products.

    Components must be whole numbers whose products stay below 2^53, so that
    scores are exact. Ties go to the smaller id. A row never answers a query
    of its own id. Rows with a null id, a null vector, or a null or non-finite
    component take no part, nor do vectors without components. Vectors only meet vectors of their own dimension.
    Rows repeated in full count once; of a query id with several vectors the
    smallest vector asks. With fewer than ``k`` candidates all are returned,
    with none the query has no rows. Other columns are not read.
    """
    rows, asked = _usable(rows, id_col, vec_col), _usable(queries, id_col, vec_col)
    asked = stored(asked.groupBy("id").agg(F.min("v").alias("v")).withColumn("dim", F.size("v")))
    found = None
    for (dim,) in sorted(asked.select("dim").distinct().collect()):
        one = _search_dimension(rows.where(F.col("dim") == dim), asked.where(F.col("dim") == dim).drop("dim"), k, dim)
        found = one if found is None else found.unionByName(one)
    if found is None:
        found = rows.sparkSession.createDataFrame([], _HITS + ", rank int")
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
