"""Spelling variants against comparing every pair of words."""

import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(texts, min_letters, min_count, times):
    lower = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    n = {w: k for w, k in n.items() if len(w) >= min_letters and k >= min_count}
    near = {w: [] for w in n}
    for a, b in itertools.combinations(n, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {w: min(x, key=lambda v: (-n[v], v)) for w, x in near.items() if x}
    form = {w: f for w, f in form.items() if n[f] >= times * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, n[w], len(near[w]), form.get(w), n.get(form.get(w)), root(w)) for w in n}


def made_up_texts():
    """Words over few letters, so that many are near each other, and a chain of ever rarer forms."""
    pick = random.Random(4)
    words = ["".join(pick.choices("abéÉ", k=pick.randint(3, 7))) for _ in range(700)]
    texts = [" ".join(pick.choices(words, k=60)) + ", " for _ in range(60)]
    chain = ["winter", "wintr", "wiintr", "wiintrs", "wiintrsx", "wwiintrsx"]
    texts += [f"{w.upper()}-" * 3 ** (len(chain) - i) for i, w in enumerate(chain)]
    return [*texts, None, "", "12 …", "q" * 3000 + " " + "q" * 2999 + "r", texts[0], texts[0]]


@pytest.mark.parametrize("bucket", [4096, 3, 0])
def test_same_as_comparing_every_pair(spark, bucket, monkeypatch):
    whole = spelling.near_words
    monkeypatch.setattr(spelling, "near_words", lambda words: whole(words, bucket))
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string").repartition(3)
    got = [tuple(r) for r in spelling.spelling_variants(docs, min_letters=4, min_count=1).collect()]
    want = brute_force(texts, 4, 1, 2)
    assert len(got) == len(want) > 300 and set(got) == want


def test_rare_and_short_words_take_no_part(spark):
    docs = spark.createDataFrame([("house house house hous hous hous housed",), ("House mouse mouse mouse cat cat cat cat",)], "text string")
    got = {r["word"]: (r["n"], r["n_near"], r["form"]) for r in spelling.spelling_variants(docs).collect()}
    assert got == {"house": (4, 1, None), "mouse": (3, 1, None)}


def test_empty_tables_give_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling.spelling_variants(spark.range(3).select(F.lit(None).cast("string").alias("text"))).count() == 0
