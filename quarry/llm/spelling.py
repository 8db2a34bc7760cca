"""Group the spelling variants of a corpus: words one edit apart, tied to the more frequent form.

Comparing all words with each other is out of reach, so near words first share
a signature. A word's letters, each counted, form a binary vector: one
dimension for "an a", one for "a second a", and so on. One replaced letter
changes two dimensions, one inserted or deleted letter a single one. The
dimensions are dealt out to parts. Whatever the edit, all parts but two (a
replaced letter) or one (an inserted one) stay as they are, so enumerating the
parts that may differ gives every near pair an equal signature. An equi-join
on the signatures finds the candidates; the vectors' distance and then the edit
distance decide.

Where very many words share a signature, they are told apart by the text on
both sides of a gap instead: words one edit apart agree around one gap, and a
gap has only as many words as the alphabet has letters.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import as_bytes, as_text, small_batches, stored

#: Runs of these are words: Latin letters, those with accents included.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Parts that the letters of a word are dealt out to.
PARTS = 6
#: Words that one signature may join with each other; larger buckets go by gaps.
BUCKET = 4096
#: Different words that a task counts before it passes them on.
COUNTED = 1 << 18


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n``: how often each run of letters occurs, A-Z lower-cased; null texts have none."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, seen = re.compile(LETTERS), Counter()

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])

        for b in small_batches(batches, "text"):
            for text in as_bytes(b, "text"):
                seen.update(runs.findall(text.lower().decode()))  # of bytes, only A-Z have a lower case
                if len(seen) > COUNTED:
                    yield batch()
                    seen.clear()
        yield batch()

    rows = docs.select(F.col(text_col).cast("string").alias("text")).where(F.col("text").isNotNull())
    return rows.mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _with_letters(words: DataFrame) -> DataFrame:
    """Add the hash of each part of a word's letter vector, and the vector folded into 64 bits."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dimensions: dict[tuple[str, int], tuple[int, int, int]] = {}
        for b in batches:
            rows = np.zeros((b.num_rows, PARTS + 1), np.uint64)
            for row, word in zip(rows, as_text(b, "word")):
                parts, bits, times = [0] * PARTS, 0, Counter()
                for letter in word:
                    times[letter] += 1
                    one = letter, times[letter]
                    if one not in dimensions:
                        h = xxhash.xxh3_64_intdigest(f"{one[1]}{letter}".encode())
                        dimensions[one] = h, h % PARTS, 1 << (h >> 58)
                    h, part, bit = dimensions[one]
                    parts[part] += h
                    bits |= bit
                row[:] = [p & 0xFFFFFFFFFFFFFFFF for p in (*parts, bits)]
            told = rows.view(np.int64)
            parts = pa.FixedSizeListArray.from_arrays(pa.array(told[:, :PARTS].ravel()), PARTS).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*b.columns, parts, pa.array(told[:, PARTS])], names=["word", "n", "parts", "bits"])

    return words.select("word", "n").mapInArrow(hashed, "word string, n long, parts array<long>, bits long")


def _signatures() -> Column:
    """Every signature of a word, with its side: 0 for words of one length, 1 for the shorter and 2 for the longer of two."""
    length = F.length("word")

    def signature(side: int, gone: tuple[int, ...], n: Column) -> Column:
        left = [F.col("parts")[i] for i in range(PARTS) if i not in gone]
        # 40 bits tell enough signatures apart and take less room in shuffles
        key = F.shiftrightunsigned(F.xxhash64(F.lit(PARTS * gone[0] + gone[-1]), n, *left), 24)
        return F.struct(F.lit(side).cast("byte").alias("side"), key.alias("key"))

    replaced = [signature(0, gone, length) for gone in itertools.combinations(range(PARTS), 2)]
    inserted = [signature(side, (gone,), length - (side - 1)) for gone in range(PARTS) for side in (1, 2)]
    return F.array(*replaced, *inserted)


def _joined(rows: DataFrame, key: str, pairs: Column) -> DataFrame:
    """The pairs of words that share ``key`` and are one edit apart: ``word, n, near, near_n``, the smaller word first."""
    a, b = rows.alias("a"), rows.alias("b")
    near = F.levenshtein(F.col("a.word"), F.col("b.word"), 1) == 1
    found = a.join(b, (F.col(f"a.{key}") == F.col(f"b.{key}")) & pairs & near)
    one, other = (F.struct(f"{x}.word", f"{x}.n") for x in "ab")
    found = found.select(F.least(one, other).alias("one"), F.greatest(one, other).alias("other"))
    return found.select("one.*", F.col("other.word").alias("near"), F.col("other.n").alias("near_n"))


def _by_gaps(words: DataFrame) -> DataFrame:
    """Near pairs among words that share the text before and behind a gap of at most one letter."""

    def gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for word, n in zip(as_text(b, "word"), b.column(1).to_pylist()):
                before, behind = [0], [0]
                for letter, last in zip(word, reversed(word)):
                    before.append((before[-1] * 1_000_003 + ord(letter)) % ((1 << 61) - 1))
                    behind.append((behind[-1] * 1_000_003 + ord(last)) % ((1 << 61) - 1))
                keys = [hash((before[i], behind[len(word) - i - gap])) for gap in (0, 1) for i in range(len(word) + 1 - gap)]
                yield pa.RecordBatch.from_arrays([pa.array([word] * len(keys)), pa.array([n] * len(keys)), pa.array(keys)], names=["word", "n", "gap"])

    return _joined(words.mapInArrow(gaps, "word string, n long, gap long"), "gap", F.col("a.word") < F.col("b.word"))


def near_words(words: DataFrame, bucket: int = BUCKET) -> DataFrame:
    """``word, near, near_n``: every other word that differs by one inserted, deleted or replaced letter.

    ``words`` has ``word, n`` with no word twice; both directions of a pair are returned.
    """
    lettered = stored(_with_letters(words))
    signed = lettered.select("word", "n", "bits", F.explode(_signatures()).alias("s")).select("word", "n", "bits", "s.*")
    large = stored(signed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > bucket).select("key"))
    # a few megabytes of signatures are much work, so they don't shrink to a few tasks by size
    dealt = signed.repartition(int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")), "key")
    # one expression over both sides can't filter either of them before the shuffle, so they share it
    sides = F.col("a.side") * 3 + F.col("b.side")
    fit = (sides % 5 == 0) & (F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= 2)
    fit &= (sides == 5) | (F.col("a.word") < F.col("b.word"))
    if large.isEmpty():
        pairs = _joined(dealt, "key", fit)
    else:
        crowded = dealt.join(large, "key", "left_semi").select("word", "n").distinct()
        pairs = _joined(dealt.join(large, "key", "left_anti"), "key", fit).unionByName(_by_gaps(crowded))
    both = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.distinct().select(F.explode(both).alias("p")).select("p.*")


def spelling_variants(docs: DataFrame, min_letters: int = 5, min_count: int = 3, times: float = 2, text_col: str = "text") -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for every word of the texts that is long and frequent enough.

    A word's form is the most frequent of its near words (ties: the smallest
    by code points), if that is at least ``times`` as frequent as the word,
    else null; ``times`` must be above 1. ``root`` follows the forms to the
    last one and is the word itself where it has none. ``n_near`` counts all
    near words. Null and empty texts have no words, repeated rows count again,
    an empty table gives an empty result, and other columns are not read.
    """
    words = stored(word_counts(docs, text_col).where((F.length("word") >= min_letters) & (F.col("n") >= min_count)))
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    )
    often = -F.col("best.less") >= times * F.col("n")
    told = stored(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(often, F.col("best.form")).alias("form"), F.when(often, -F.col("best.less")).alias("form_n"),
        )
    )
    # each round doubles the steps behind a root, until none has a form
    roots = told.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return told.join(roots.drop("moved"), "word", "left").withColumn("root", F.coalesce("root", "word"))
