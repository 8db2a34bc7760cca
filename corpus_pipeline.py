"""A training corpus from raw documents: filter, de-duplicate, decontaminate, pack.

``STAGES`` lists the steps. Each takes ``(spark, docs, data_dir)`` and returns
a DataFrame; all but the last return the columns of ``docs``. ``run`` writes
each result as Parquet under the shared folder and reads it again for the next
stage, so a lost executor never costs more than one stage. A stage's result is
deleted once the next one is written. An empty table passes all stages.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontamination, language, line_dedup, packing, simhash
from quarry.llm.common import document_key, remove_written
from quarry.session import fresh_name, store_path
from quarry.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """Each row with its key. The row stays together, so that no column's name can clash."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *document_key())


def with_language(
    spark: SparkSession, docs: DataFrame, data_dir: str, languages: Collection[str] | None = None, least_share: float = 0.0
) -> DataFrame:
    """Keep the documents that are written in one of ``languages``, by default in any that the labelled ones teach.

    Documents without text or letters go. With ``least_share``, so do those in
    which no language reaches that mean probability over the words; clean texts
    may score below 0.5, so none go by default. Repeated rows fare alike. If no
    document has a language to learn from, all that hold a letter stay.
    """
    model = language.fit_languages(docs, F.lit(True))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    told = language.predict_languages(docs, model, lang_as="__lang", score_as="__score")
    wanted = F.col("__lang").isin(list(model.languages if languages is None else languages))
    return told.where(wanted & (F.col("__score") >= least_share)).select(*[F.col(f"`{c}`") for c in docs.columns])


def without_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines that several documents share out of all but the first of them.

    A null text stays null, and all rows stay, repeated ones too.
    """
    kept = line_dedup.kept_lines(docs, line_dedup.keep_bitmaps(docs))
    return kept.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one of each repeated row; null and empty texts are one group."""
    first = simhash.near_duplicates(docs).where("first").select("doc", "content")
    kept = _keyed(docs).join(first, ["doc", "content"], "left_semi")
    return kept.dropDuplicates(["doc", "content"]).select("row.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold benchmark passages; null texts and repeated rows without any stay."""
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark")).select("doc", "content")
    return _keyed(docs).join(leaks, ["doc", "content"], "left_anti").select("row.*")


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give the tokens of every document their place in training sequences; a null text is its end token alone."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", with_language),
    ("shared lines", without_shared_lines),
    ("near-duplicates", without_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; only the last one's result stays."""
    docs, root = read_table(spark, data_dir, "documents"), store_path(spark, fresh_name("corpus-"))
    for i, (_, stage) in enumerate(STAGES):
        path = f"{root}/{i}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if i:
            remove_written(spark, f"{root}/{i - 1}")
    return docs
