"""One job for each operator: read a table of a data folder, apply the operator, return the whole result.

Every job takes ``(spark, data_dir)``, where the folder holds one Parquet
table per name. Digest columns stand for texts and ids that are long.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontamination, html_text, language, line_dedup, packing, repeated_text, secrets, simhash, token_files, url_rules, vector_search
from quarry.session import fresh_name, store_path
from quarry.sources.tables import read_table

URL_RULES = (
    url_rules.Rule("block", "net", "/"),
    url_rules.Rule("allow", "example.net", "/en/"),
    url_rules.Rule("block", "example.com", "/de/"),
    url_rules.Rule("allow", "org", "/fr/"),
)


def repeated_text_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the bytes of 400-byte strings that occur elsewhere too: counts and a digest of what stays."""
    kept = repeated_text.without_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return kept.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones; the rest is held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit_languages(docs, ~held_out)
    told = language.predict_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return told.select("doc_id", "held_out", "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = html_text.extract_text(read_table(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def shared_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document holds: line counts and a digest of what stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = line_dedup.kept_lines(docs, line_dedup.keep_bitmaps(docs))
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return kept.select("doc_id", F.col("__lines").alias("n_lines"), F.col("__dropped").alias("n_dropped"), digest.alias("kept_sha256"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each web page may be used, by its URL."""
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, their digest, and all spans."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{k}") for i, k in enumerate(secrets.KINDS[:3])]
    known = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select("doc_id", *counts, F.sha2(secrets.listed(known), 256).alias("base_sha256"), secrets.listed(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all vectors for every fiftieth, by inner product of components in steps of 1/256."""
    rows = read_table(spark, data_dir, "embeddings")
    steps = F.transform("embedding", lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), x.cast("double")).otherwise(F.floor(x.cast("double") * 256).cast("double")))
    rows = rows.select("vec_id", steps.alias("embedding"))
    return vector_search.top_k(rows, rows.where("vec_id % 50 = 0"), k=5)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the benchmark items and the edits between them."""
    found = decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(F.col("doc").alias("doc_id"), F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near-duplicates that it belongs to."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", simhash.hex_digits(F.col("fp")).alias("fingerprint"), "component_id")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of every document, written to binary files and read back: their places and checksums."""
    path = store_path(spark, "tokens", fresh_name("t"))
    token_files.write_tokens(read_table(spark, data_dir, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = token_files.read_tokens(spark, path, with_ids=False)
    return found.select(F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32")
