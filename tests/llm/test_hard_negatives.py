"""Hard negatives against scoring every pair, and the intervals against true products."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, page long, score string"


def brute_force(rows, is_anchor, positives, negatives, low, high, steps=256):
    usable = {}
    for i, v, label, *_ in rows:
        if None in (i, v, label) or not all(x is not None and math.isfinite(x) for x in v):
            continue
        one = label, [math.floor(float(np.float32(x)) * steps) for x in v]
        usable[i] = min(usable.get(i, one), one)
    width = max((len(v) for _, v in usable.values()), default=0)
    usable = {i: (label, v + [0] * (width - len(v))) for i, (label, v) in usable.items()}
    out = set()
    for a in filter(is_anchor, usable):
        score = {i: sum(x * y for x, y in zip(v, usable[a][1])) for i, (_, v) in usable.items() if i != a}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if usable[i][0] == usable[a][0]][:positives]:
            fit = [i for i in ranked if usable[i][0] != usable[a][0] and low * score[p] <= 100 * score[i] <= high * score[p]]
            out |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fit[:negatives], 1)}
    return out


@pytest.mark.parametrize(("dim", "page_bytes"), [(3, 1), (70, 1 << 20)])
def test_same_as_scoring_every_pair(spark, monkeypatch, dim, page_bytes):
    monkeypatch.setattr(hn, "PAGE_BYTES", page_bytes)
    random = np.random.default_rng(dim)
    centres = random.normal(size=(4, dim))
    rows = []
    for i in range(300):
        label = int(random.integers(4)) if i % 3 else 1  # one label holds a third and more
        v = (centres[random.integers(4)] + random.normal(size=dim)) / 8
        rows.append((i, [round(float(x), 1) for x in v], label, i, "x"))
    rows += [(300 + i, rows[i][1], rows[i][2], 0, None) for i in range(0, 60, 3)]  # equal vectors: ties
    rows += [rows[5], rows[10], (10, rows[11][1], 3, 0, None)]  # repeated rows and a repeated id
    rows += [(None, rows[1][1], 1, 0, None), (400, None, 1, 0, None), (410, rows[1][1], None, 0, None), (420, [float("nan")] * dim, 1, 0, None)]
    rows += [(430, [None] * dim, 1, 0, None), (440, [float("inf")] * dim, 2, 0, None), (450, [0.5], 2, 0, None), (460, [], 2, 0, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = hn.hard_negatives(df, F.col("vec_id") % 10 == 0, positives=3, negatives=4, percent=(20, 95))
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in got.collect()]
    want = brute_force(rows, lambda i: i % 10 == 0, 3, 4, 20, 95)
    assert len(got) == len(want) > 100 and set(got) == want


def test_intervals_hold_the_true_products_and_rule_most_rows_out():
    random = np.random.default_rng(5)
    v = random.integers(-90, 90, (2000, 64))
    v[0], v[1] = 0, v[2]
    turned = hn.rotation(64)
    page = hn.Page(np.arange(2000), np.zeros(2000), v, *hn.codes(v.astype(float), turned))
    for q in (v[3], v[0], random.integers(-5, 90, 64)):
        least, most = page.bounds(q.astype(float), turned)
        assert (least <= v @ q).all() and (v @ q <= most).all()
    least, most = page.bounds(v[3].astype(float), turned)
    assert (most >= np.sort(least)[-10]).mean() < 0.2


def test_empty_tables_and_missing_labels_give_no_rows(spark):
    for rows in ([], [(0, [1.0], 1, 0, None), (1, [1.0], 1, 0, None)], [(1, [1.0], 1, 0, None), (2, [1.0], 2, 0, None)]):
        assert hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
