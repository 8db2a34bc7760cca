"""Results follow the input alone, whatever ran before, and edge cases have their stated values."""

from __future__ import annotations

import os
import shutil
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import clean, clustering, features, stats
from quarry.operators.forecast import _fit_arima
from quarry.operators.mdlp import mdlp_cuts
from quarry.plans import etl
from quarry.plans import features as feature_jobs
from quarry.plans import training
from quarry.sources import store
from quarry.sources.delimited import parse_lines, write_datasets
from quarry.session import store_path
from quarry.streaming import ingest


def copied(source: str, target, *names: str) -> str:
    for name in names:
        shutil.copyfile(os.path.join(source, f"{name}.parquet"), os.path.join(target, f"{name}.parquet"))
    return str(target)


def lines_of(df) -> list:
    return sorted(map(str, df.collect()))


def test_stream_follows_replaced_files_and_folders(spark, tiny, sf001, tmp_path):
    folder = copied(tiny, tmp_path, "raw_lines", "dataset_registry")
    assert lines_of(etl.stream_ingest_lines(spark, folder)) == lines_of(etl.import_delimited_dataset(spark, folder))
    copied(sf001, tmp_path, "raw_lines", "dataset_registry")
    longer = lines_of(etl.stream_ingest_lines(spark, folder))
    assert longer == lines_of(etl.import_delimited_dataset(spark, folder))
    parts = tmp_path / "parts"
    parts.mkdir()
    copied(sf001, parts, "dataset_registry")
    spark.read.parquet(f"{sf001}/raw_lines.parquet").repartition(3).write.parquet(f"{parts}/raw_lines.parquet")
    assert lines_of(etl.stream_ingest_lines(spark, str(parts))) == longer


def test_models_and_cuts_belong_to_their_input(spark, tiny, sf001):
    cuts = lines_of(feature_jobs.bin_new_observations_mdlp(spark, tiny))
    scores = lines_of(training.score_with_saved_model(spark, tiny))
    feature_jobs.bin_mdlp(spark, sf001)
    training.train_evaluate_save_classifier(spark, sf001)
    assert lines_of(feature_jobs.bin_new_observations_mdlp(spark, tiny)) == cuts
    assert lines_of(training.score_with_saved_model(spark, tiny)) == scores
    with pytest.raises(KeyError):
        training.score_with_saved_model(spark, tiny, "never saved")


def test_saved_table_takes_new_columns(spark):
    store.save_table(spark, spark.createDataFrame([(1, 2)], "id int, a int"), "edges", "replaced")
    store.save_table(spark, spark.createDataFrame([("x",), ("y",)], "z string"), "edges", "replaced")
    assert sorted(map(tuple, spark.table("edges.replaced").collect())) == [("x",), ("y",)]


def test_import_keeps_datasets_of_one_name_apart(spark):
    registry = spark.createDataFrame(
        [(1, "same", "a", "double", ",", 0), (2, "same", "b", "string", ",", 0)],
        "dataset_id long, dataset_name string, col_names string, col_types string, delimiter string, has_header int",
    )
    values = ["12d", "1.5f", " 2.5e1 ", "NaN", "7"]
    rows = [(i, 1, "f", i, v) for i, v in enumerate(values)] + [(9, 2, "f", 1, "'q'\r")]
    lines = spark.createDataFrame(rows, "line_id long, dataset_id long, file_name string, line_no long, value string")
    root = store_path(spark, "imports", "edges")
    parsed = {r["line_id"]: r for r in write_datasets(spark, parse_lines(lines, registry), registry, root).collect()}
    assert [parsed[i]["status"] for i in range(5)] == ["bad_value", "bad_value", "ok", "bad_value", "ok"]
    assert parsed[9]["fields"] == ["q'\r"]
    assert store.read_current(spark, f"{root}/datasets/1").count() == 2
    assert store.read_current(spark, f"{root}/datasets/2").count() == 1


def test_ks_of_constant_and_empty_columns(spark):
    df = spark.createDataFrame([(3.0,)] * 5, "x double")
    assert [tuple(r) for r in stats.ks_normality(df, "x").collect()] == [(0.0, 1.0, True)]
    assert [tuple(r) for r in stats.ks_normality(df.limit(0), "x").collect()] == [(None, None, None)]


def test_components_far_from_zero(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 1)) @ np.array([[1.0, 3.0]]) + rng.normal(size=(200, 2)) * 0.1
    near, far = (spark.createDataFrame((x + shift).tolist(), "a double, b double") for shift in (0.0, 1e8))
    assert np.allclose(features.principal_components(near, ["a", "b"], 1), features.principal_components(far, ["a", "b"], 1), atol=1e-5)


def test_equal_cuts_go_to_the_lower_one(spark):
    rows = [(0.0, float(v)) for v in range(20)] + [(1.0, float(v)) for v in range(20, 44)] + [(0.0, float(v)) for v in range(44, 64)]
    df = spark.createDataFrame(rows, "y double, x double")
    # the first cut is 19.5; the one made behind it then gains more and is the one to keep
    assert mdlp_cuts(df, "y", ["x"], max_bins=2)["x"] == [43.5]
    assert mdlp_cuts(df, "y", ["x"], max_bins=3)["x"] == [19.5, 43.5]


def test_long_ids_compare_exactly(spark):
    big = 9007199254740993
    df = spark.createDataFrame([(big - 1, "1000"), (big, "1_000")], "id long, name string")
    assert [r["id"] for r in clean.filter_by_value(df, "id", "=", str(big)).collect()] == [big]
    assert [r["id"] for r in clean.filter_by_value(df, "name", "=", "1_000").collect()] == [big]


def test_kmeans_cost_is_the_sum_of_distances(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/doc_terms.parquet")
    model, cost = clustering.kmeans(docs, training.TERMS, k=3, iterations=2, runs=1)
    total = clustering.assign_clusters(model, docs, training.TERMS).agg(F.sum("distance")).first()[0]
    assert abs(cost - total) <= 1e-9 * total


def test_power_iteration_ignores_the_partition_setting(spark, tiny):
    links = spark.read.parquet(f"{tiny}/links.parquet")
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    for n in ("8", "5"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        found.append(lines_of(clustering.power_iteration_clustering(links, k=4)))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]


def test_nearly_constant_differences_are_fitted():
    steps = 1000 + np.random.default_rng(2).normal(size=80) * 0.005
    assert not isinstance(_fit_arima(np.cumsum(steps), 1, 1, 0), str)
    assert _fit_arima(np.arange(30) * 0.1, 1, 1, 0) == "singular"


def test_vector_assembly_round_trip(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0), (2, -3.5, 0.0)], "row_id long, a double, b double")
    made = features.assemble_features(df, ["a", "b"])
    column = next(c for c in made.columns if c not in df.columns)
    assert {r["row_id"]: list(r[column]) for r in made.collect()} == {1: [1.0, 2.0], 2: [-3.5, 0.0]}


def test_saving_replaces_a_table_of_another_origin_and_keeps_its_rows(spark):
    database = f"owned_{uuid.uuid4().hex[:8]}"
    store.save_table(spark, spark.range(1), database, "first")
    spark.range(3).write.saveAsTable(f"{database}.scores")
    for n in (5, 2):
        assert store.save_table(spark, spark.range(n), database, "scores").count() == n
        assert spark.table(f"{database}.scores").count() == n
    kept = [t.name for t in spark.catalog.listTables(database) if t.name.startswith("scores_replaced_")]
    assert len(kept) == 1 and spark.table(f"{database}.{kept[0]}").count() == 3


def test_replayed_batches_take_the_same_lines(spark, tmp_path):
    def batch(*ids):
        return spark.createDataFrame([(i, f"line {i}") for i in ids], "line_id long, value string")

    def taken(rows, number):
        return sorted(r["line_id"] for r in ingest.new_lines(rows, number, str(tmp_path / "ids")).collect())

    assert taken(batch(), 0) == []
    assert taken(batch(1, 2, 2, 700), 1) == taken(batch(1, 2, 2, 700), 1) == [1, 2, 700]
    assert taken(batch(2, 3, 1, 5000, 3), 2) == taken(batch(2, 3, 1, 5000, 3), 2) == [3, 5000]
    assert taken(batch(5000, 1, 4), 3) == [4]
