"""Jobs without reference SQL, checked against plain-Python brute force on small tables."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from conftest import duck
from quarry.operators.mdlp import mdlp_cuts
from quarry.plans import etl, mining, series
from quarry.plans.series import DAILY_GRID_SQL
from quarry.sources.tables import read_table


# --- MDLP -----------------------------------------------------------------------------------


def _entropy(counts):
    n = sum(counts)
    return -sum(c / n * math.log2(c / n) for c in counts if c > 0) if n else 0.0


def _mdlp_python(pairs, classes, max_bins):
    pairs = sorted(pairs)
    accepted = []

    def split(seg):
        values = sorted({v for v, _ in seg})
        if len(values) < 2:
            return
        total = [sum(1 for _, y in seg if y == c) for c in classes]
        n = len(seg)
        best = None
        for i in range(len(values) - 1):
            left = [sum(1 for v, y in seg if v <= values[i] and y == c) for c in classes]
            right = [t - a for t, a in zip(total, left)]
            e = (sum(left) * _entropy(left) + sum(right) * _entropy(right)) / n
            if best is None or e < best[0] - 1e-12:
                best = (e, i, left, right)
        e, i, left, right = best
        hs, h1, h2 = _entropy(total), _entropy(left), _entropy(right)
        k, k1, k2 = (sum(1 for c in x if c > 0) for x in (total, left, right))
        delta = math.log2(3**k - 2) - (k * hs - k1 * h1 - k2 * h2)
        gain = hs - e
        if gain > (math.log2(n - 1) + delta) / n:
            cut = (values[i] + values[i + 1]) / 2
            accepted.append((cut, gain))
            split([p for p in seg if p[0] < cut])
            split([p for p in seg if p[0] > cut])

    split(pairs)
    best = sorted(accepted, key=lambda cg: (-cg[1], cg[0]))[: max_bins - 1]
    return sorted(c for c, _ in best)


def test_mdlp_matches_brute_force(spark, tiny):
    obs = read_table(spark, tiny, "observations").select("label", "x1", "x4")
    cuts = mdlp_cuts(obs, "label", ["x1", "x4"], max_bins=10)
    rows = obs.toPandas()
    for f in ("x1", "x4"):
        sub = rows.dropna(subset=["label", f])
        pairs = list(zip(sub[f].astype(float), sub["label"]))
        want = _mdlp_python(pairs, sorted(sub["label"].unique()), 10)
        assert np.allclose(cuts[f], want), f


def test_mdlp_planted_step(spark):
    # a label that flips at x = 50 must give one cut at 49.5
    df = spark.createDataFrame([(float(i), 1.0 if i >= 50 else 0.0) for i in range(100)], "x double, y double")
    assert mdlp_cuts(df, "y", ["x"], 10) == {"x": [49.5]}


# --- ARIMA ----------------------------------------------------------------------------------


def test_arima_matches_numpy(spark, sf001):
    out = series.arima_forecast(spark, sf001).toPandas()
    grid = duck(sf001).execute(DAILY_GRID_SQL).df()
    for code, g in grid.groupby("series_code"):
        g = g.sort_values("step")
        got = out[out.series_code == code].sort_values("step")
        assert list(got["step"]) == [g["step"].iloc[-1] + h for h in range(1, 8)]
        y = g["value"].to_numpy()
        if len(y) < 4:
            assert (got["status"] == "too_short").all() and got["forecast"].isna().all()
            continue
        z = np.diff(y)
        x = np.column_stack([np.ones(len(z) - 1), z[:-1]])
        if np.allclose(z, z[0]) or np.linalg.matrix_rank(x) < 2:
            assert (got["status"] == "singular").all()
            continue
        c, phi = np.linalg.lstsq(x, z[1:], rcond=None)[0]
        level, last, want = y[-1], z[-1], []
        for _ in range(7):
            last = c + phi * last
            level = level + last
            want.append(level)
        assert (got["status"] == "ok").all()
        assert np.allclose(got["forecast"].to_numpy(), want, rtol=1e-8, atol=1e-8), code


# --- delimited import -----------------------------------------------------------------------


def _parse_python(lines, registry):
    reg = {r["dataset_id"]: r for r in registry}
    seen, out = set(), {}
    for r in lines:
        if r["line_id"] in seen or r["dataset_id"] not in reg:
            continue
        seen.add(r["line_id"])
        d = reg[r["dataset_id"]]
        text = r["value"][1:] if r["value"].startswith("﻿") else r["value"]
        if (r["line_no"] == 1 and d["has_header"] == 1) or text == "":
            continue
        fields = []
        for f in text.split(d["delimiter"]):
            f = f[1:] if f.startswith("'") else f
            f = f[:-1] if f.endswith("'") else f
            fields.append(f)
        types = d["col_types"].split(",")
        n = len(fields)
        padded = fields + [""] * max(0, len(types) - n)
        status = "short" if n < len(types) else "long" if n > len(types) else "ok"
        if status == "ok":
            for f, t in zip(padded, types):
                v = f.strip(" ")
                if t in ("int", "long") and v and not _is_int(v, 31 if t == "int" else 63):
                    status = "bad_value"
                if t == "double" and v and not _is_double(v):
                    status = "bad_value"
        out[r["line_id"]] = (r["dataset_id"], r["file_name"], r["line_no"], tuple(padded), n, status)
    return out


def _is_int(v, bits):
    s = v[1:] if v[:1] in "+-" else v
    return s.isdigit() and s.isascii() and -(2**bits) <= int(v) < 2**bits


def _is_double(v):
    try:
        float(v)
    except ValueError:
        return False
    return True


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_delimited_import_matches_python(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r["line_id"]: (r["dataset_id"], r["file_name"], r["line_no"], tuple(r["fields"]), r["n_fields"], r["status"])
           for r in etl.import_delimited_dataset(spark, data_dir).collect()}
    want = _parse_python(read_table(spark, data_dir, "raw_lines").collect(), read_table(spark, data_dir, "dataset_registry").collect())
    assert got.keys() == want.keys()
    diff = [k for k in want if got[k] != want[k]]
    assert not diff, [(got[k], want[k]) for k in diff[:3]]


def test_stream_ingest_equals_batch_and_reruns_cleanly(spark, odd):
    batch = sorted(tuple(r) for r in etl.import_delimited_dataset(spark, odd).collect())
    first = sorted(tuple(r) for r in etl.stream_ingest_lines(spark, odd).collect())
    again = sorted(tuple(r) for r in etl.stream_ingest_lines(spark, odd).collect())
    assert first == batch
    assert again == batch


# --- association rules ----------------------------------------------------------------------


def _baskets_python(rows):
    seen, baskets = set(), []
    for r in rows:
        if r["basket_id"] in seen:
            continue
        seen.add(r["basket_id"])
        if r["items"] is None:
            continue
        items = {s.strip(" ") for s in r["items"].split(",")} - {""}
        if items:
            baskets.append(frozenset(items))
    return baskets


def test_fp_growth_matches_apriori(spark, tiny):
    baskets = _baskets_python(read_table(spark, tiny, "baskets").collect())
    b = len(baskets)
    support = Counter()
    level = {frozenset([i]) for bk in baskets for i in bk}
    while level:
        counts = Counter(s for bk in baskets for s in level if s <= bk)
        frequent = {s: c for s, c in counts.items() if c >= 0.02 * b}
        support.update(frequent)
        items = sorted({i for s in frequent for i in s})
        level = {s | {i} for s in frequent for i in items if i not in s}
        level = {s for s in level if all((s - {i}) in frequent for i in s)}
    want = {}
    for s, c in support.items():
        if len(s) < 2:
            continue
        for y in s:
            x = s - {y}
            conf = c / support[x]
            if conf >= 0.3:
                want[(tuple(sorted(x)), y)] = (conf, c / b)
    got = {(tuple(r["antecedent"]), r["consequent"]): (r["confidence"], r["support"]) for r in mining.fp_growth_rules(spark, tiny).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert np.allclose(got[k], want[k])


def test_pair_rules_count_each_basket_once(spark):
    # made-up baskets: repeated items, both orders, odd spacing and case
    rows = [(1, "bread, butter"), (2, "butter ,bread,bread"), (3, "Bread,milk"), (4, " , "), (5, None), (1, "bread, butter")]
    from quarry.operators import patterns

    df = spark.createDataFrame(rows, "basket_id long, items string")
    rules = {(r["antecedent"], r["consequent"]): (r["pair_count"], r["confidence"])
             for r in patterns.pair_rules(patterns.basket_items(df), 0.0).collect()}
    assert rules[("bread", "butter")] == (2, 1.0)
    assert rules[("butter", "bread")] == (2, 1.0)
    assert rules[("Bread", "milk")] == (1, 1.0)
    assert ("bread", "milk") not in rules


# --- stores ---------------------------------------------------------------------------------


def test_upsert_merge_law(spark, tiny):
    obs = read_table(spark, tiny, "observations")
    from quarry.sources import store

    whole = store.upsert_latest(spark, "law_whole", obs, "obs_id", ["loaded_at"])
    parts = obs.randomSplit([0.3, 0.3, 0.4], seed=5)
    for p in reversed(parts):
        merged = store.upsert_latest(spark, "law_parts", p, "obs_id", ["loaded_at"])
    merged = store.upsert_latest(spark, "law_parts", parts[0], "obs_id", ["loaded_at"])
    a = sorted(tuple(r) for r in whole.collect())
    b = sorted(tuple(r) for r in merged.collect())
    assert a == b
    assert whole.select("obs_id").distinct().count() == whole.count()


def test_keyed_store_rejects_conflicts_and_scans_ranges(spark):
    from quarry.sources import store

    rows = [(1, 1, 0.5), (1, 2, 0.7), (2, 1, 0.1), (2, 1, 0.1), (3, 5, 0.9)]
    df = spark.createDataFrame(rows, "run_id long, obs_id long, p double")
    stored = store.save_keyed(spark, df, "unit_keyed", ["run_id", "obs_id"])
    assert stored.count() == 4
    assert sorted(tuple(r) for r in store.key_range(stored, ["run_id", "obs_id"], (1, 2), (3, 0)).collect()) == [(1, 2, 0.7), (2, 1, 0.1)]
    assert store.key_range(stored, ["run_id", "obs_id"], (3, 0), (1, 0)).count() == 0
    bad = spark.createDataFrame(rows + [(3, 5, 0.8)], "run_id long, obs_id long, p double")
    with pytest.raises(ValueError):
        store.save_keyed(spark, bad, "unit_keyed", ["run_id", "obs_id"])
    assert store.read_keyed(spark, "unit_keyed").count() == 4


def test_saved_table_is_replaced_not_appended(spark, tiny):
    first = etl.save_dataset_table(spark, tiny).count()
    etl.save_dataset_table(spark, tiny)
    assert spark.table("userid_7.observations").count() == first
    from quarry.sources.store import read_saved_table

    assert read_saved_table(spark, "userid_7", "observations").count() == first


def test_grid_fills_gaps_linearly(spark):
    from quarry.operators.forecast import regular_grid
    from datetime import datetime

    t = datetime(2026, 1, 1)
    late = datetime(2026, 1, 5)
    rows = [("a", 0, 1.0, t), ("a", 3, 4.0, t), ("a", 3, 9.0, late), ("a", 1, None, late), ("b", 2, 5.0, t)]
    df = spark.createDataFrame(rows, "series_code string, step long, value double, read_at timestamp")
    got = sorted(tuple(r) for r in regular_grid(df).collect())
    assert got == [("a", 0, 1.0, False), ("a", 1, 3.6666666666666665, True), ("a", 2, 6.333333333333333, True),
                   ("a", 3, 9.0, False), ("b", 2, 5.0, False)]


def test_arima_with_moving_average_recovers_planted_model(spark):
    from quarry.operators.forecast import arima_forecast

    rng = np.random.default_rng(11)
    n, c, phi, theta = 3000, 0.2, 0.6, 0.4
    e = rng.normal(size=n)
    z = np.zeros(n)
    for t in range(1, n):
        z[t] = c + phi * z[t - 1] + e[t] + theta * e[t - 1]
    y = np.cumsum(z)
    df = spark.createDataFrame([("m", i, float(v)) for i, v in enumerate(y)], "series_code string, step long, value double")
    got = arima_forecast(df, p=1, d=1, q=1, horizon=3).orderBy("step").toPandas()
    assert (got["status"] == "ok").all()
    zf, ef, level, want = z[-1], e[-1], y[-1], []
    for h in range(3):
        zf = c + phi * zf + (theta * ef if h == 0 else 0.0)
        level += zf
        want.append(level)
    assert np.allclose(got["forecast"].to_numpy(), want, atol=0.35)


def test_typed_dataset_tables_follow_the_registry(spark, odd):
    from quarry.session import store_path
    from quarry.sources.delimited import import_delimited
    from quarry.sources.store import read_current

    lines = read_table(spark, odd, "raw_lines")
    registry = read_table(spark, odd, "dataset_registry")
    parsed = import_delimited(spark, lines, registry, name="typed_check")
    types = {"string": "string", "int": "int", "long": "bigint", "double": "double"}
    counts = read_current(spark, store_path(spark, "imports", "typed_check", "row_counts"))
    by_id = {r["dataset_id"]: (r["rows"], r["quarantined"]) for r in counts.collect()}
    for e in registry.collect():
        table = read_current(spark, store_path(spark, "imports", "typed_check", "datasets", str(e["dataset_id"])))
        names, kinds = e["col_names"].split(","), e["col_types"].split(",")
        assert table.columns == ["line_id", "file_name", "line_no", *names]
        assert [dict(table.dtypes)[n] for n in names] == [types[k] for k in kinds]
        ok = parsed.where((parsed.dataset_id == e["dataset_id"]) & (parsed.status == "ok")).count()
        assert table.count() == ok == by_id[e["dataset_id"]][0]


def test_stream_resumes_after_restart_without_loss_or_repeats(spark, odd, tmp_path):
    from quarry.session import store_path
    from quarry.sources.delimited import parse_lines
    from quarry.streaming.ingest import ingested_lines, start_ingest

    lines = read_table(spark, odd, "raw_lines")
    registry = read_table(spark, odd, "dataset_registry")
    source = str(tmp_path / "incoming")
    # three arrival files; copies of a line_id land in different files
    parts = lines.randomSplit([0.4, 0.3, 0.3], seed=3)
    parts[0].coalesce(1).write.parquet(source + "/a")
    parts[1].coalesce(1).write.parquet(source + "/b")
    root = store_path(spark, "streams", f"restart-{tmp_path.name}")
    start_ingest(spark, source, registry, root, file_pattern="*.parquet", recursive=True).awaitTermination()
    parts[2].coalesce(1).write.parquet(source + "/c")
    start_ingest(spark, source, registry, root, file_pattern="*.parquet", recursive=True).awaitTermination()
    start_ingest(spark, source, registry, root, file_pattern="*.parquet", recursive=True).awaitTermination()
    got = sorted(tuple(r) for r in ingested_lines(spark, root).collect())
    want = sorted(tuple(r) for r in parse_lines(lines, registry).collect())
    assert got == want
