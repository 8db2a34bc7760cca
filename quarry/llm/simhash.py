"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

Two fingerprints link if they differ in at most ``radius`` bits. To find all
such pairs, every fingerprint goes into one bucket of each of
``2 ** (radius + 1) - 1`` tables; a table compares only the bits of its mask.
The masks cover the radius: give bit ``i`` a non-zero vector ``v(i)`` of
``radius + 1`` bits, and let table ``t`` ignore the bits whose vector is
orthogonal to ``t`` over the field of two elements. The vectors of up to
``radius`` differing bits never span the whole space, so some ``t`` is
orthogonal to them all, and its table hides every difference. No pair within
the radius is missed, whatever the data.

Equal fingerprints are merged first. A bucket with too many different
fingerprints for one task is dealt out again by further masks, which cover the
radius in the same way, until every bucket is small.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import as_bytes, document_key, small_batches, stored
from quarry.llm.components import connected_components

BITS = 64
SHINGLE_WORDS = 3
RADIUS = 3
#: Different fingerprints compared with each other inside one bucket; a larger bucket is dealt out again.
BUCKET = 2048


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned number.

    Words are runs without ASCII white space, A-Z in lower case. A text with
    fewer words than a shingle is one shingle; one without words gets 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(seed))), dtype=np.uint8)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 20):
        ones += np.unpackbits(hashes[start : start + (1 << 20)]).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes) // 8).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, doc, content, fp``: every row with its key and its fingerprint as a signed long; a null text counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches, "text"):
            fps = np.array([fingerprint(t, shingle_words) for t in as_bytes(b, "text")], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*b.columns[:3], pa.array(fps)], names=["id", "doc", "content", "fp"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), *document_key(id_col, text_col), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(hashed, "id long, doc long, content long, fp long").withColumnRenamed("id", id_col)


def covering_masks(radius: int, level: int = 0) -> list[int]:
    """Masks of the bits that each table compares, as signed longs (see the module's text).

    ``level`` deals the vectors out to the bits in another order.
    """
    order = list(range(BITS))
    random.Random(level).shuffle(order)
    n = 2 ** (radius + 1) - 1
    vectors = {bit: 1 + i % n for i, bit in enumerate(order)}
    masks = [sum(1 << bit for bit, v in vectors.items() if (v & t).bit_count() % 2) for t in range(1, n + 1)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _forest(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join the bucket's values exactly as all pairs within the radius do: one less than each group's size."""
    out, left = [], values
    while len(left):
        front, left = left[:1], left[1:]
        root = int(front[0])
        while len(front) and len(left):
            near = np.zeros(len(left), dtype=bool)
            for f in front:
                near |= np.bitwise_count(left ^ f) <= radius
            front, left = left[near], left[~near]
            out += [(root, int(x)) for x in front]
    return out


def _linked(radius: int):
    @F.pandas_udf("array<struct<a:long,b:long>>")
    def links(buckets: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for some in buckets:
            yield pd.Series([[{"a": a, "b": b} for a, b in _forest(np.asarray(v, dtype=np.int64), radius)] for v in some])

    return links


def _dealt(rows: DataFrame, radius: int, level: int) -> DataFrame:
    """Each fingerprint once for every table; ``mask`` gathers the bits compared so far."""
    tables = F.array(*[F.lit(m) for m in covering_masks(radius, level)])
    masked = rows.select("fp", F.explode(tables).alias("more"), "mask").withColumn("mask", F.col("mask").bitwiseOR(F.col("more")))
    # masks of several levels may come out equal for equal bits: such buckets hold the same rows
    return masked.select("fp", "mask", F.col("fp").bitwiseAND(F.col("mask")).alias("key"))


def near_links(fps: DataFrame, radius: int = RADIUS, bucket: int = BUCKET) -> DataFrame:
    """``a, b``: links between the different values of ``fp`` that join them as all pairs within ``radius`` would."""
    rows, found, level = fps.select("fp").distinct().withColumn("mask", F.lit(0).cast("long")), None, 0
    while True:
        dealt = _dealt(rows, radius, level)
        if level:
            dealt = dealt.distinct()
        # stored sizes leave the other side of the join free to be split where one bucket has very many rows
        sizes = stored(dealt.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
        shared = stored(dealt.join(sizes, ["mask", "key"]))
        small = shared.where(F.col("n") <= bucket).groupBy("mask", "key").agg(F.collect_list("fp").alias("fps"))
        links = small.select(F.explode(_linked(radius)("fps")).alias("e")).select("e.*")
        found = links if found is None else found.unionByName(links)
        rows, level = shared.where(F.col("n") > bucket).select("fp", "mask"), level + 1
        if rows.isEmpty():
            return found


def hex_digits(fp: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fp), 16, "0"))


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col, doc, content, fp, component_id, first`` for every row of ``docs``.

    Documents link if their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest id reachable over such links, the
    document's own included. ``first`` holds for one document key
    (:func:`document_key`) of each group. A null or empty text has the
    fingerprint 0 and links like any other. Rows stay as they are, repeated
    ids too; a null id is a component's id only where no other is there. An
    empty table gives an empty result; other columns are not read.
    """
    fps = stored(fingerprints(docs, shingle_words, id_col, text_col))
    roots = connected_components(near_links(fps, radius)).select(F.col("node").alias("fp"), "root")
    least = [F.min(id_col).alias("component_id"), F.min(F.struct("doc", "content")).alias("least")]
    kinds = fps.groupBy("fp").agg(*least).join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    groups = kinds.groupBy("root").agg(F.min("component_id").alias("component_id"), F.min("least").alias("least"))
    told = fps.join(kinds.select("fp", "root").join(groups, "root"), "fp")
    return told.select(id_col, "doc", "content", "fp", "component_id", (F.struct("doc", "content") == F.col("least")).alias("first"))
