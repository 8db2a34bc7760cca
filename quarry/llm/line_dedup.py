"""Remove lines that several documents share, keeping them in the first document only.

Lines travel as 128-bit hashes of their keys, never as text. The hashes are
range-partitioned and sorted by key, document and position, so a key that a
third of all lines share spreads over many partitions. Each partition is then
streamed once: the first document of a key keeps its lines, and every later
document loses them. A key that goes on from an earlier partition is known
from a summary of one row per partition. The result is one compressed bitmap
per document, which :func:`kept_lines` applies to the text.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from quarry.llm.common import WHITE_SPACE, document_key, lower_ascii, stored

MIN_KEY_CHARS = 10


def line_key(line: Column) -> Column:
    """The line without white space at its ends, with A-Z lower-cased."""
    return lower_ascii(F.btrim(line, F.lit(WHITE_SPACE)))


def _hashed_lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    lines = docs.select(*document_key(id_col, text_col), F.posexplode(F.split(F.col(text_col), "\n", -1)).alias("line", "text"))
    keys = lines.withColumn("key", line_key(F.col("text"))).where(F.length("key") >= min_chars)
    return keys.select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), F.col("key")).alias("h2"), "doc", "content", "line")


def _later_copies(carried: dict[int, tuple]) -> Callable:
    """Stream the sorted lines of a partition and give those that an earlier document holds."""

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, first, started = None, None, False
        for b in batches:
            if not len(b):
                continue
            if not started:
                key, first = carried.get(int(b["part"].iloc[0]), (None, None))
                started = True
            h1, h2, doc = (b[c].to_numpy() for c in ("h1", "h2", "doc"))
            new = np.ones(len(b), dtype=bool)
            new[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
            new[0] = key != (int(h1[0]), int(h2[0]))
            start = np.maximum.accumulate(np.where(new, np.arange(len(b)), -1))
            firsts = np.where(start >= 0, doc[np.maximum(start, 0)], doc[0] if first is None else first)
            key, first = (int(h1[-1]), int(h2[-1])), int(firsts[-1])
            yield b.loc[doc != firsts, ["doc", "content", "line"]]

    return stream


def _carried(ordered: DataFrame) -> dict[int, tuple]:
    """For each partition, the key at which the one before it ends, and that key's first document."""
    # one row per partition comes to the driver, whatever the number of lines
    ends = ordered.groupBy("part").agg(
        F.min(F.struct("h1", "h2", "doc")).alias("first"), F.max(F.struct("h1", "h2", (-F.col("doc")).alias("doc"))).alias("last")
    )
    out, key, holder = {}, None, None
    for row in sorted(ends.collect(), key=lambda r: r["part"]):
        out[row["part"]] = (key, holder)
        last = (row["last"]["h1"], row["last"]["h2"])
        if last != key:
            key, holder = last, -row["last"]["doc"]
    return out


@F.pandas_udf(BinaryType())
def _bitmap(lines: pd.Series, total: pd.Series) -> pd.Series:
    out = []
    for dropped, n in zip(lines, total):
        keep = np.ones(-(-n // 8) * 8, dtype=bool)
        keep[np.asarray(dropped, dtype=np.int64)] = False
        out.append(zlib.compress(np.packbits(keep).tobytes()))
    return pd.Series(out)


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_KEY_CHARS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc, content, n_dropped, keep`` for every document that loses lines.

    ``keep`` is a zlib-compressed bitmap with one bit per line, the first line
    in the highest bit; a bit of 0 drops the line. Lines are split at ``\\n``.
    A line goes if its key (:func:`line_key`) has at least ``min_chars``
    characters and a document with a smaller id holds it too. Copies inside
    one document stay. Rows that repeat an id count as one document here, and
    rows with a null id or text lose nothing and take nothing from others.
    """
    rows = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
    hashed = _hashed_lines(rows, id_col, text_col, min_chars)
    order = ["h1", "h2", "doc", "content", "line"]
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = stored(hashed.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()))
    dropped = ordered.mapInPandas(_later_copies(_carried(ordered)), "doc long, content long, line int").distinct()
    # the lines of one document: no more than its text holds
    by_doc = dropped.groupBy("doc", "content").agg(F.collect_list("line").alias("lines"), (F.max("line") + 1).alias("upto"))
    return by_doc.select("doc", "content", F.size("lines").cast("long").alias("n_dropped"), _bitmap("lines", "upto").alias("keep"))


@F.pandas_udf(StringType())
def _kept_text(text: pd.Series, keep: pd.Series) -> pd.Series:
    out = []
    for t, bits in zip(text, keep):
        if bits is not None:
            flags = np.unpackbits(np.frombuffer(zlib.decompress(bits), dtype=np.uint8))
            # lines behind the bitmap's end stay
            t = "\n".join(line for i, line in enumerate(t.split("\n")) if i >= len(flags) or flags[i])
        out.append(t)
    return pd.Series(out)


def kept_lines(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the bitmaps applied to the text, and the columns ``__lines`` and ``__dropped``.

    All columns of ``docs`` stay. A null text stays null; it counts as one
    empty line. A text that loses all its lines becomes empty. Repeated rows
    stay, each with its own text. An empty table gives an empty result.
    """
    # the row stays together, so that no column's name can clash
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *document_key(id_col, text_col))
    joined = keyed.join(bitmaps.select("doc", "content", "n_dropped", "keep"), ["doc", "content"], "left")
    whole = F.col("row")[text_col]
    lines = F.when(whole.isNull(), 1).otherwise(F.size(F.split(whole, "\n", -1))).cast("long")
    text = F.when(F.col("keep").isNull(), whole).otherwise(_kept_text(whole, F.col("keep")))
    columns = [(text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns]
    return joined.select(*columns, lines.alias("__lines"), F.coalesce(F.col("n_dropped"), F.lit(0)).cast("long").alias("__dropped"))
