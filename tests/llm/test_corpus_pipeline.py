"""The stages of the corpus pipeline on a small table made up for the test."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"


def sentence(seed: int, words: int = 60) -> str:
    """Words that hardly two sentences share; made up for the test."""
    state, out = seed * 7919 + 17, []
    for _ in range(words):
        state = (state * 1103515245 + 12345) % (1 << 31)
        out.append("".join("aeioubdklmnprst"[(state >> s) % 15] for s in (3, 7, 11, 15, 19)))
    return " ".join(out)


@pytest.fixture
def docs(spark):
    texts = {
        1: sentence(1),
        2: sentence(2) + "\nthis line is in two documents",
        3: sentence(3) + "\nThis line is in two documents  ",
        4: sentence(1, 59) + " other",
        5: None,
        6: "12 34 ...",
        7: "",
    }
    rows = [(i, t, "en", "s", len(t or ""), 0.5) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[1], (None, sentence(9), None, None, None, None)], SCHEMA)


def test_filters_keep_columns_and_clean_documents(spark, docs):
    kept = corpus_pipeline.with_language(spark, docs, "")
    assert kept.schema == docs.schema
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 2, 2, 3, 4]
    lines = corpus_pipeline.without_shared_lines(spark, kept, "")
    texts = {r["doc_id"]: r["text"] for r in lines.collect()}
    assert lines.columns == docs.columns and texts[3] == sentence(3) and texts[2].endswith("two documents")
    single = corpus_pipeline.without_near_duplicates(spark, lines, "")
    assert single.columns == docs.columns
    ids = sorted(r["doc_id"] or 0 for r in single.collect())
    assert ids in ([0, 1, 2, 3], [0, 1, 2, 3, 4])  # one changed word may or may not leave three bits alone


def test_documents_stay_where_no_language_is_known(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.with_language(spark, unlabelled, "")
    assert kept.schema == docs.schema
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 2, 2, 3, 4]


def test_benchmark_stage(spark, docs):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    passage = spark.read.parquet(f"{folder}/benchmark.parquet").first()["text"]
    dirty = spark.createDataFrame([(50, f"{sentence(4)} {passage} {sentence(5)}", "en", "s", 1, 0.0)], SCHEMA)
    kept = corpus_pipeline.without_benchmarks(spark, docs.unionByName(dirty), folder)
    assert kept.count() == docs.count() and kept.where("doc_id = 50").isEmpty()


def test_run_packs_what_is_left(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = corpus_pipeline.run(spark, folder)
    assert rows.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    n = rows.select("doc_id").distinct().count()
    assert 0.5 * 200 < n < 200


def test_stages_take_empty_tables(spark, docs):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_language_stage_drops_other_languages_and_mixtures(spark):
    words = {"en": "the and this that with from have are", "fr": "le les des une est dans avec pour", "de": "der die und ist nicht ein mit auf"}
    rows = [(10 * i + j, f"{text} {text}", lang, "s", 0, 0.5) for j, (lang, text) in enumerate(words.items()) for i in range(1, 40)]
    rows += [(1000, " ".join(words.values()), None, "s", 0, 0.5), (1001, "½ ² 3", None, "s", 0, 0.5)]
    df = spark.createDataFrame(rows, SCHEMA)
    for share, gone in ((0.0, {1001}), (0.5, {1000, 1001})):
        kept = {r["doc_id"] for r in corpus_pipeline.with_language(spark, df, "", least_share=share).collect()}
        assert kept == {r[0] for r in rows} - gone
    french = corpus_pipeline.with_language(spark, df, "", languages=["fr"]).collect()
    assert len(french) == 39 and {r["lang"] for r in french} == {"fr"}


def test_columns_with_any_name_pass(spark, docs):
    named = docs.withColumns({c: F.col("doc_id") + 1 for c in ("__doc", "__content", "__n", "__keep", "doc", "content", "row", "keep", "a.b")})
    for stage in (corpus_pipeline.without_shared_lines, corpus_pipeline.without_near_duplicates):
        kept = stage(spark, named, "")
        assert kept.columns == named.columns
        assert all(r["__doc"] == r["row"] == r["a.b"] == r["doc_id"] + 1 for r in kept.where("doc_id is not null").collect())
