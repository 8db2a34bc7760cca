"""Every operator on small tables made up for the test: nulls, empty and long texts, ties, repeated rows, clashing columns."""

from __future__ import annotations

import base64
import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import components, decontamination, html_text, language, line_dedup, packing, repeated_text, secrets, simhash, url_rules, vector_search

CLASHING = "doc_id long, text string, lang string, doc long, content long, id string, row int, spans string, part int, fp string, score double"


def docs(spark, rows: list[tuple]):
    return spark.createDataFrame([(i, t, None, 1, 2, "x", 3, "y", 4, "z", 0.5) for i, t in rows], CLASHING)


LONG = " ".join(f"w{i * i % 9973}" for i in range(60_000))
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, LONG), (4, LONG), (None, "one line of text"), (None, None), (5, "é" * 30), (6, "one line of text")]


def by_id(rows) -> list:
    return sorted(map(tuple, rows), key=str)


def test_each_operator_takes_odd_and_empty_tables(spark):
    odd = docs(spark, ODD)
    benchmark = spark.createDataFrame([(1, None), (2, ""), (None, "one line of text"), (3, "tiny")], "item_id long, text string")
    model = language.fit(["the cat sat on the mat", "le chat est sur la table"] * 3, ["en", "fr"] * 3)
    operators = {
        "repeated text": lambda d: repeated_text.without_repeats(d),
        "language": lambda d: language.predict_languages(d, model),
        "lines": lambda d: line_dedup.kept_lines(d, line_dedup.keep_bitmaps(d)),
        "packing": lambda d: packing.pack_documents(d).where("piece = 0"),
        "secrets": lambda d: secrets.find_secrets(d),
        "near-duplicates": lambda d: simhash.near_duplicates(d),
        "html": lambda d: html_text.extract_text(d, id_col="doc_id", url_col="id", html_col="text"),
        "urls": lambda d: url_rules.judge_urls(d, [url_rules.Rule("block", "net")], id_col="doc_id", url_col="text"),
    }
    for name, apply in operators.items():
        assert apply(odd).count() == len(ODD), name
        assert apply(odd.limit(0)).count() == 0, name
    assert {(r["doc"], r["leaks"][0]["item_id"]) for r in decontamination.find_leaks(odd, benchmark).collect()} == {(-(1 << 63) + 1, -1), (6, -1)}
    assert decontamination.find_leaks(odd, benchmark.limit(0)).count() == 0
    assert decontamination.find_leaks(odd.limit(0), benchmark).count() == 0


def test_repeated_text_where_many_stretches_share_an_anchor(spark, monkeypatch):
    rng = random.Random(4)
    word = lambda n: "".join(rng.choice("abcdefghij") for _ in range(n))
    shared = word(30)
    texts = [word(rng.randint(0, 20)) + shared[rng.randint(0, 9) : rng.randint(20, 30)] + word(rng.randint(0, 20)) for _ in range(60)]
    seen = Counter(t[i : i + 12] for t in texts for i in range(len(t) - 11))
    want = [sorted(i for i in range(len(t) - 11) if seen[t[i : i + 12]] > 1) for t in texts]
    for most in (4096, 3):  # sorted in tasks, and counted by hashes
        monkeypatch.setattr(repeated_text, "SORTED", most)
        rows = repeated_text.repeated_runs(docs(spark, list(enumerate(texts))), length=12).collect()
        got = {r["doc"]: sorted({i for run in r["runs"] for i in range(run["first"], run["last"] + 1)}) for r in rows}
        assert [got.get(i, []) for i in range(len(texts))] == want


def test_very_long_text_is_cut_without_loss(spark, monkeypatch):
    text = "".join(random.Random(1).choices("abcdefgh", k=5000))
    text += text[700:1500]
    monkeypatch.setattr(repeated_text, "CHUNK", 600)
    row = repeated_text.without_repeats(docs(spark, [(1, text)]), length=100).first()
    assert [tuple(s) for s in row["spans"]] == [(700, 1500), (5000, 5800)]


def test_lines_across_partition_bounds(spark):
    rows = [(i, f"A line that all share\nown line number {i}\nshort\nshort") for i in range(300)]
    table = docs(spark, rows).repartition(7)
    kept = {r["doc_id"]: (r["text"], r["__dropped"]) for r in line_dedup.kept_lines(table, line_dedup.keep_bitmaps(table)).collect()}
    assert kept[0] == (rows[0][1], 0)
    assert all(kept[i] == (f"own line number {i}\nshort\nshort", 1) for i in range(1, 300))


@pytest.mark.parametrize("level", [0, 1, 2])
def test_masks_cover_every_pair_within_the_radius(level):
    masks = [m % (1 << 64) for m in simhash.covering_masks(3, level)]
    bits = [1 << b for b in range(64)]
    for a in range(64):
        for b in range(a, 64):
            hidden = [m for m in masks if not m & (bits[a] | bits[b])]
            covered = 0
            for m in hidden:
                covered |= ~m
            assert covered % (1 << 64) == (1 << 64) - 1  # whatever the third bit is, some table hides it too


def test_large_buckets_are_dealt_out_again(spark):
    rng = random.Random(2)
    base = rng.getrandbits(63)
    prints = sorted({base ^ (1 << rng.randrange(60)) ^ (1 << rng.randrange(60)) for _ in range(300)} | {rng.getrandbits(63) for _ in range(50)})
    fps = spark.createDataFrame([(p,) for p in prints], "fp long")
    root = {r["node"]: r["root"] for r in components.connected_components(simhash.near_links(fps, 3, bucket=20)).collect()}
    want = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for p in prints:
            least = min(want[q] for q in prints if (p ^ q).bit_count() <= 3)
            changed, want[p] = changed or least < want[p], min(least, want[p])
    assert {p: root.get(p, p) for p in prints} == want


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 500), (601, 600)], "a long, b long")
    got = {r["node"]: r["root"] for r in components.connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(201)}, 600: 600, 601: 600}


def test_edited_benchmark_passages(spark):
    passage = "The quick brown fox jumps over the lazy dog while seven wizards quietly mix a strange potion in the old tower."
    edited = passage.replace("quick", "quack").replace("wizards ", "").replace("old", "cold")
    far = passage.replace("quick brown fox", "slow green frog").replace("wizards quietly", "lizards loudly").replace("strange", "normal")
    table = docs(spark, [(1, f"Before. {edited.upper()} After."), (2, far), (3, passage[:40])])
    found = decontamination.find_leaks(table, spark.createDataFrame([(7, passage)], "item_id long, text string")).collect()
    assert [(r["doc"], [tuple(x) for x in r["leaks"]]) for r in found] == [(1, [(7, 10)])]


def test_benchmark_passage_without_its_first_characters_opens_a_document():
    passage = "The quick brown fox jumps over the lazy dog while seven wizards quietly mix a strange potion in the old tower."
    index = decontamination.Index([(7, passage)])
    texts = [passage[1:], passage[4:] + " After.", passage[:20] + passage[21:], passage[:-3]]
    assert index.find(["Another text.", *texts]) == [{}, {7: 1}, {7: 4}, {7: 1}, {7: 3}]


def test_quotes_of_a_benchmark_text_are_found_wherever_they_begin():
    rng = random.Random(3)
    text = " ".join("".join(rng.choices("abcdefghijklmnoprstuvw", k=5)) for _ in range(90))
    short = " ".join("".join(rng.choices("abcdefghijklmnoprstuvw", k=5)) for _ in range(26))
    crowded = short[:60] + "#" * 14 + short[74:]  # more edits than a segment may have, fewer than the whole
    index = decontamination.Index([(1, text), (2, short)])
    quotes = [f"see {text[i : i + 125]} there" for i in range(len(text) - 124)]
    assert index.find(quotes) == [{1: 0}] * len(quotes)
    assert index.find([short[: len(short) * 4 // 5 + 1], crowded, text[:60]]) == [{2: 0}, {2: 14}, {}]


def test_longest_url_rule_wins(spark):
    rules = [url_rules.Rule("block", "a.com"), url_rules.Rule("allow", "a.com", "/ok"), url_rules.Rule("block", "x.a.com", "/ok/no/")]
    urls = ["http://A.com", "http://x.a.com/okay?q=/no/", "http://x.a.com/ok/no/1", "http://ba.com/", "no scheme", "p://q://a.com/"]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = [r["verdict"] for r in url_rules.judge_urls(table, rules, default="allow").orderBy("page_id").collect()]
    assert got == ["block", "allow", "block", "allow", "allow", "allow"]


def test_random_strings_are_told_from_names(spark):
    rng = random.Random(9)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choice(alphabet) for _ in range(64)) for _ in range(40)]  # made up for the test
    names = [f"TheVeryLongNameOfTheSettingNumber{i}ThatNobodyEverReadsInTheEnd" for i in range(40)]
    table = docs(spark, [(i, f"see {v} here") for i, v in enumerate(keys + names)])
    found = {r["doc_id"]: len(r["spans"]) for r in secrets.find_secrets(table).collect()}
    assert sum(found[i] for i in range(40)) >= 36 and sum(found[i] for i in range(40, 80)) == 0


def test_rare_keys_of_usual_length_are_found(spark):
    rng = random.Random(21)
    lower, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    words = "order customer invoice payment report summary monthly image upload content download article version release update server client request"
    words = (words + " response handler factory manager service account product category shipping delivery address number quick jazz box key view").split()
    # keys and names are made up for the test
    keys = ["".join(rng.choices(a, k=n)) for a, n in [(lower + lower.upper() + digits + "+/", 40), (lower + digits, 40), (lower + digits, 32)] for _ in range(10)]
    names = []
    while len(names) < 1000 * len(keys):
        some = rng.choices(words, k=5)
        name = "".join(w.title() for w in some) if len(names) % 2 else "".join(some)
        names.append(name + str(rng.randrange(10 ** rng.randint(1, 8))))
    lines = [" ".join(names[i : i + 100]) for i in range(0, len(names), 100)]
    found = {r["doc_id"]: len(r["spans"]) for r in secrets.find_secrets(docs(spark, list(enumerate(keys + lines)))).collect()}
    hits = [sum(found[i] for i in range(k, k + 10)) for k in (0, 10, 20)]
    assert hits[0] >= 9 and hits[1] >= 8 and hits[2] >= 6, hits
    assert sum(found[i] for i in range(30, len(found))) <= 1


def test_padded_and_assigned_random_strings(spark):
    rng = random.Random(12)
    keys = [base64.b64encode(rng.randbytes(n)).decode() for n in (64, 64, 65, 65, 64, 64)]  # made up for the test
    texts = [f"see {keys[0]} here", f"AWS_KEY={keys[1]}", f"see {keys[2]}", f"/get?sig={keys[3]}&x=1", f"A={keys[4]};", f"B=={keys[5]}"]
    rows = secrets.find_secrets(docs(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    assert [[texts[i][s["start"] : s["end"]] for s in r["spans"]] for i, r in enumerate(rows)] == [[k] for k in keys]


def test_vectors_with_ties_copies_and_holes(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.integers(-3, 4, 6).astype(float).tolist()) for i in range(400)] + [(1000 + i, [1.0] * 6) for i in range(300)]
    rows += [(5, rows[5][1]), (2000, None), (2001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2002, [float("nan")] * 6), (2003, [9.0]), (None, [3.0] * 6), (2004, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.top_k(table, table.where("vec_id % 100 = 0 or vec_id = 2003"), k=4).collect()
    usable = {i: v for i, v in rows if i is not None and v and len(v) == 6 and all(x is not None and x == x for x in v)}
    want = []
    for q in (i for i in usable if i % 100 == 0):
        best = sorted((-int(np.dot(usable[q], v)), i) for i, v in usable.items() if i != q)[:4]
        want += [(q, k, i, -s) for k, (s, i) in enumerate(best, 1)]
    assert by_id(got) == by_id(want)


def test_few_sequences_and_whole_lengths():
    counts = {int(n): int(c) for n, c in zip(*np.unique(np.random.default_rng(1).integers(1, 2049, 20_000), return_counts=True))}
    plan = packing.plan_places(counts)
    assert plan["n"].sum() == 20_000
    total = sum(n * c for n, c in counts.items())
    assert (plan["sequence"] + plan["n"]).max() <= 1.005 * total / 2048 + 1


def test_added_tokens_in_a_text_are_single_ids(spark):
    texts = ["<|endoftext|>", "one page <|endoftext|> the next<|endoftext|><|endoftext|>\n  last", "a <|endoftext| > b", " <|endoftext|>"]
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = [[*whole.encode(t, add_special_tokens=False).ids, packing.END] for t in texts]
    rows = packing.token_pieces(docs(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    assert [np.frombuffer(r["pieces"][0]["ids"], "<u4").tolist() for r in rows] == want
    assert want[0] == [50256, packing.END]


def test_page_without_telling_elements():
    text = "This paragraph has more than enough words to count as the main text of a page about nothing much, as the test needs."
    page = f"<div><a href=a>Home</a> <a href=b>News</a></div><h1>A title</h1><p>{text}</p><p>{text} &amp; more</p><script>if (a<b) x='</p>'</script><div class=cookie-bar>{text}</div><!-- {text}"
    assert html_text.main_text(page) == f"A title {text} {text} & more"


def test_article_behind_a_script_that_looks_like_markup():
    text = "This paragraph has more than enough words to count as the main text of a page about nothing much, as the test needs."
    scripts = "<script>for(i=0;i<n;i++)f(i)</script><style>a::after{content:'<b'}</style ><svg><script>if(i<n)x='<!--'</SCRIPT></svg>"
    assert html_text.main_text(f"<head><title>a <b</title>{scripts}</head><body><article><p>{text}</p></article></body>") == text


@pytest.mark.parametrize("wrapper", ["content-sidebar-wrap", "site has-sidebar", "page with-header no-footer"])
@pytest.mark.parametrize("element", ["main", "article"])
def test_article_in_a_layout_wrapper(wrapper, element):
    text = "This paragraph has more than enough words to count as the main text of a page about nothing much, as the test needs."
    beside = f"<div class=sidebar><p>{text}</p></div><ol class=comment-list><li><article>{text}</article></ol><nav><article>{text}</article></nav>"
    page = f'<body><div class="{wrapper}"><{element}><h1>A title</h1><p>{text}</p></{element}>{beside}</div></body>'
    assert html_text.main_text(page) == f"A title {text}"


def test_code_switched_words():
    english, french = "the and this that with from have are", "le les des une est dans avec pour"
    model = language.fit([english] * 40 + [french] * 40, ["en"] * 40 + ["fr"] * 40)
    (p,) = model.label([f"{english} {french}"])
    assert [model.languages[i] for i in p.argmax(1)] == ["en"] * 8 + ["fr"] * 8
    assert model.predict(["42 !", None, english])[:2] == [("und", 0.0)] * 2
