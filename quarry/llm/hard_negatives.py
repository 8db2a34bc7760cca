"""Mine hard negatives: rows of another label that score almost as well with an anchor as its positives do.

Scores are inner products of whole-numbered vectors. Most of them are never
computed, because codes of one bit a component bound them:

1. A vector is rotated at random and its signs are taken as its code. Stored
   beside the code is the alignment, the length of the vector along its own
   code. What is left is rotated again and goes through the same step,
   ``LEVELS`` times, and the length of the last rest is stored too.
2. An anchor is rotated as often and cut into bit planes each time. Counts of common bits
   then give its product with every code, and with the alignments an estimate
   of the score. The rest is at right angles to its code, so by Cauchy and
   Schwarz it adds at most its own length times that of the anchor beside the
   code. Estimate and bound form an interval that holds the score for certain.
3. Rows whose interval can't reach the wanted range, or lies below enough rows
   that are better for certain, are left out. The others are scored.

Rows are dealt out to pages of equal size in the order of their labels. All
anchors meet all pages, in blocks; their positives are looked for in the pages
of their label only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.ranks import with_position
from quarry.llm.common import stored

#: Codes for each vector; every one leaves about 0.6 of the rest's length.
LEVELS = 6
#: Bits of an anchor's components.
PLANES = 8
#: Bytes of the vectors in a page, and in a block of anchors.
PAGE_BYTES = 2 << 20

_PAIRS = "anchor_id long, positive_id long, positive_score long, id long, score long"


def rotation(dim: int, seed: int = 0) -> np.ndarray:
    """A random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(dim, dim)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Bits of the last axis in 64-bit words."""
    padded = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 64), bool)
    padded[..., : bits.shape[-1]] = bits
    return np.packbits(padded, axis=-1).view(np.uint64)


def codes(v: np.ndarray, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes of vectors (rows, levels, words), and their alignments followed by the lengths of rest and vector."""
    rest, root = v, v.shape[1] ** 0.5
    signs, lengths = [], []
    for _ in range(LEVELS):
        rest = rest @ turned
        up = rest >= 0
        along = np.abs(rest).sum(1) / root
        rest = rest - np.where(up, 1, -1) * (along / root)[:, None]
        signs.append(up)
        lengths.append(along)
    lengths += [np.sqrt((rest * rest).sum(1)), np.sqrt((v * v).sum(1))]
    return _packed(np.stack(signs, 1)), np.stack(lengths, 1)


class Page:
    """Vectors with their codes, to be searched for one anchor after another."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, v: np.ndarray, words: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.v = ids, labels, v
        self.words, self.lengths = np.ascontiguousarray(words.transpose(1, 0, 2)), lengths.T
        self.ones = np.bitwise_count(self.words).sum(2, dtype=np.int32)

    def bounds(self, anchor: np.ndarray, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest score that each vector may have with the anchor."""
        alignment, rest, length = self.lengths[:LEVELS], self.lengths[LEVELS], self.lengths[LEVELS + 1]
        z, root, square = anchor, len(anchor) ** 0.5, anchor @ anchor
        estimate = reach = np.zeros(len(self.ids))
        for words, ones, aligned in zip(self.words, self.ones, alignment):
            z = z @ turned
            low = z.min()
            step = (z.max() - low) / (2**PLANES - 1) or 1.0
            whole = np.rint((z - low) / step).astype(np.int64)
            planes = _packed((whole >> np.arange(PLANES)[:, None] & 1).astype(bool))
            common = sum(np.bitwise_count(words & plane).sum(1, dtype=np.int32) * float(1 << i) for i, plane in enumerate(planes))
            # the product of signs and anchor is twice that of set bits and anchor, less the sum of the anchor
            along = (2 * (low * ones + step * common) - (low * len(z) + step * whole.sum())) / root
            off = np.abs(z - (low + step * whole)).sum() / root
            estimate, reach = estimate + aligned * along, reach + aligned * off
        beside = np.sqrt(np.maximum(square - np.maximum(np.abs(along) - off, 0) ** 2, 0))
        # the last term covers rounding
        reach = reach + rest * beside + 1e-9 * length * square**0.5
        return estimate - reach, estimate + reach

    def best(self, anchor: np.ndarray, bounds: tuple[np.ndarray, np.ndarray], rows: np.ndarray, k: int, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best among ``rows`` whose score lies from ``low`` to ``high``, ties to the smaller id."""
        least, most = bounds[0][rows], bounds[1][rows]
        open_ = (most >= low) & (least <= high)
        certain = least[(least >= low) & (most <= high)]
        if len(certain) >= k:
            open_ &= most >= np.partition(certain, -k)[-k]
        rows = rows[open_]
        scores = self.v[rows] @ anchor
        inside = (scores >= low) & (scores <= high)
        ids, scores = self.ids[rows[inside]], scores[inside]
        order = np.lexsort((ids, -scores))[:k]
        return ids[order], scores[order]


def _usable(rows: DataFrame, id_col: str, label_col: str, vec_col: str, steps: int) -> DataFrame:
    """One row per id with its label and its vector in whole steps."""
    finite = F.forall(vec_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vec_col, lambda x: F.floor(x.cast("double") * steps).cast("long"))
    kept = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite)
    kept = kept.select(F.col(id_col).cast("long").alias("id"), F.struct(F.col(label_col).alias("label"), whole.alias("v")).alias("one"))
    return kept.groupBy("id").agg(F.min("one").alias("one")).select("id", "one.*")


def hard_negatives(
    rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90), steps: int = 256,
    id_col: str = "vec_id", label_col: str = "label", vec_col: str = "embedding",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``, exact.

    Components are rounded down to steps of ``1 / steps``, and a score is the
    inner product of the numbers of steps; scores must stay below 2^63. The
    rows where ``anchor`` holds are anchors. An anchor's positives are the
    best other rows of its label. For each of them, the best rows of other
    labels follow whose score lies between the two percentages of the
    positive's. The higher score comes first, ties go to the smaller id; where
    there are fewer rows than asked for, all are returned.

    Rows with a null id, label or vector, or with a null or non-finite
    component, take no part. Of rows that share an id, the one with the
    smallest label and vector counts. A shorter vector counts as if it went on
    with zeros. An empty table gives an empty result; other columns are only
    read by ``anchor``.
    """
    spark = rows.sparkSession
    asked = rows.where(anchor).select(F.col(id_col).cast("long").alias("id")).distinct()
    usable = stored(_usable(rows, id_col, label_col, vec_col, steps))
    size = usable.agg(F.max(F.size("v")).alias("dim"), F.count(F.lit(1)).alias("n")).first()
    dim = max(size["dim"] or 0, 1)
    matrix = spark.sparkContext.broadcast(rotation(dim))
    label_type = dict(usable.dtypes)["label"]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            v = np.zeros((b.num_rows, dim), np.int64)
            for row, values in zip(v, b.column(2)):
                row[: len(values)] = values.values.to_numpy()
            words, lengths = codes(v.astype(np.float64), matrix.value)
            packed = [pa.array([x.tobytes() for x in part], pa.binary()) for part in (v, words, lengths)]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), *packed], names=["id", "label", "v", "words", "lengths"])

    page = max(PAGE_BYTES // (8 * dim), 64)
    placed = with_position(usable.select("id", "label", "v").mapInArrow(coded, f"id long, label {label_type}, v binary, words binary, lengths binary"), ["label", "id"])
    paged = stored(placed.withColumn("page", F.floor(F.col("position") / page).cast("long")).drop("position"))
    # aliases keep the anchors' columns apart from those of the pages that they meet
    anchors = paged.join(asked, "id", "left_semi").select(*[F.col(c).alias(c) for c in ("id", "label", "v")])
    blocks = max(-(-anchors.count() // page), 1)
    anchors = anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def met(asking: DataFrame, search, k: int) -> DataFrame:
        """Let anchors meet the pages they are sent to, and keep the best ``k`` for each anchor and positive."""

        def visit(page: pd.DataFrame, some: pd.DataFrame) -> pd.DataFrame:
            found = []
            if len(page) and len(some):
                v, words, lengths = (np.frombuffer(b"".join(page[c]), kind).reshape(len(page), *shape) for c, kind, shape in (
                    ("v", np.int64, (dim,)), ("words", np.uint64, (LEVELS, -1)), ("lengths", np.float64, (LEVELS + 2,))))
                tree = Page(page["id"].to_numpy(), page["label"].to_numpy(), v, words, lengths)
                for row in some.itertuples():
                    q = np.frombuffer(row.v, np.int64)
                    for positive, score, ids, scores in search(tree, row, q, tree.bounds(q.astype(np.float64), matrix.value)):
                        found.append(pd.DataFrame({"anchor_id": row.id, "positive_id": positive, "positive_score": score, "id": ids, "score": scores}))
            return pd.concat(found) if found else pd.DataFrame({c.split()[0]: [] for c in _PAIRS.split(", ")}).astype("int64")

        by = ["page", "block"]
        # a page is much work for its size, so tasks aren't put together by size
        left = paged.join(asking.select(*[F.col(c).alias(c) for c in by]).distinct(), "page").repartition(parts, *by)
        pairs = left.groupBy(*by).cogroup(asking.repartition(parts, *by).groupBy(*by)).applyInPandas(visit, _PAIRS)
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
        return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def alike(tree: Page, row, q: np.ndarray, bounds) -> Iterator[tuple]:
        same = np.flatnonzero((tree.labels == row.label) & (tree.ids != row.id))
        yield (0, 0, *tree.best(q, bounds, same, positives, -np.inf, np.inf))

    def unlike(tree: Page, row, q: np.ndarray, bounds) -> Iterator[tuple]:
        others = np.flatnonzero(tree.labels != row.label)
        for p in row.positives:
            low, high = -(-percent[0] * p["score"] // 100), percent[1] * p["score"] // 100
            if low <= high:
                yield (p["id"], p["score"], *tree.best(q, bounds, others, negatives, low, high))

    spans = paged.groupBy("label").agg(F.min("page").alias("first"), F.max("page").alias("last"))
    own = anchors.join(spans, "label").withColumn("page", F.explode(F.sequence("first", "last"))).drop("first", "last")
    best = met(own, alike, positives).groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    best = stored(anchors.join(best.withColumnRenamed("anchor_id", "id"), "id"))
    everywhere = best.withColumn("page", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(size["n"] - 1, 0) // page))))
    return met(everywhere, unlike, negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
