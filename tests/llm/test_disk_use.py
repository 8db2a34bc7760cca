"""Intermediate files of the text operators."""

from __future__ import annotations

import time

from quarry.llm.repeated_text import without_repeats


def _shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}


def test_repeated_text_leaves_no_shuffle_files_between_steps(spark):
    shared = "".join(f"{i:04d}" for i in range(120))  # made up for this test, as are the beginnings below
    docs = spark.createDataFrame([(1, "one " + shared), (2, "two, " + shared), (3, "short")], "doc_id long, text string")
    before = _shuffle_files(spark)
    out = without_repeats(docs)
    for _ in range(50):  # files go in the background
        if not (left := _shuffle_files(spark) - before):
            break
        time.sleep(0.1)
    assert not left
    assert {r["doc_id"]: bytes(r["kept"]) for r in out.collect()} == {1: b"one", 2: b"two,", 3: b"short"}
