"""Find secrets in text: known forms, and random strings by a battery of randomness tests.

Keys and tokens are drawn at random, words and names are not. A long run of
key characters is tested in the alphabet that its own characters suggest:
a chi-squared statistic measures how evenly it uses the alphabet, a runs test
and a serial correlation whether neighbouring characters depend on each other.

A string that passes is compared with ordinary strings of its alphabet, those
that fail: names hold few of the rare letters and digits that random draws are
full of. The likelihood ratio of the two, over all characters, bounds the
p-value, so each further character tells more. The Benjamini-Hochberg procedure
over all strings of the corpus then bounds the share of false discoveries.

All of it runs in Spark's own expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import stored

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
#: Characters in a string that the battery can judge.
MIN_RANDOM = 24
#: An equals sign parts a name from its value, or pads the end of a base64 string.
CANDIDATE = f"[A-Za-z0-9+/_-]{{{MIN_RANDOM},}}(?:={{1,2}}(?![A-Za-z0-9+/_=-]))?"
#: The order in which kinds are listed where spans start together.
KINDS = ("assign", "access", "hex", "random")
#: Expected share of false ones among the random strings reported.
FALSE_DISCOVERIES = 0.01
#: Two-sided bound of the runs and serial-correlation tests, in standard deviations.
DEPENDENCE = 3.5
#: p-values are counted in this many steps for each power of ten, down to 10^-MAX_POWER.
STEPS, MAX_POWER = 20, 50

#: Alphabets: name, the characters that a string of it holds, what it must also hold, and its symbols in order.
_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ENCODINGS = (
    ("hex", "[0-9a-f]+", "[0-9].*[a-f]|[a-f].*[0-9]", _DIGITS + "abcdef"),
    ("upper hex", "[0-9A-F]+", "[0-9].*[A-F]|[A-F].*[0-9]", _DIGITS + "ABCDEF"),
    ("base32", "[A-Z2-7]+", "[2-7]", _UPPER + "234567"),
    ("lower alphanumeric", "[a-z0-9]+", "[0-9]", _LOWER + _DIGITS),
    ("upper alphanumeric", "[A-Z0-9]+", "[0-9]", _UPPER + _DIGITS),
    ("base64", "[A-Za-z0-9+/_-]+", "(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])", _UPPER + _LOWER + _DIGITS + "+/"),
)
#: How often each letter stands in a thousand letters of text; digits and signs in names, in the same measure.
LETTERS = dict(zip(_LOWER, (82, 15, 28, 43, 127, 22, 20, 61, 70, 1.5, 7.7, 40, 24, 67, 75, 19, 1, 60, 63, 91, 28, 9.8, 24, 1.5, 20, 0.7)))
DIGIT, CAPITAL, SIGN = 60, 0.1, 20
#: How much more often a digit follows another digit.
DIGITS_TOGETHER = 10
#: Text counts for at least so many characters, and for at least this share, in the frequencies of ordinary strings.
TEXT_CHARS, TEXT_SHARE = 200, 0.1

_SPAN = "struct<start:int,kind:int,end:int,value:string>"


def _spans(text: Column, pattern: str, kind: str) -> Column:
    """``(start, kind, end, value)`` of the leftmost matches that don't overlap, in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(F.split(text, pattern, -1), found, lambda b, m: F.struct(F.length(b).alias("skip"), m.alias("value")))
    none = F.array().cast(f"array<{_SPAN}>")

    def add(acc: Column, p: Column) -> Column:
        start = acc["at"] + p["skip"]
        end = start + F.length(p["value"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), p["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    def add_block(acc: Column, block: Column) -> Column:
        spans = F.aggregate(block, F.struct(acc["at"].alias("at"), none.alias("spans")), add, lambda a: a["spans"])
        end = F.aggregate(block, acc["at"], lambda at, p: at + p["skip"] + F.length(p["value"]))
        return F.struct(end.alias("at"), F.concat(acc["spans"], spans).alias("spans"))

    # the text behind the last match comes without one
    matched = F.filter(pairs, lambda p: p["value"].isNotNull())
    # adding to an array copies it, so many matches are gathered in blocks first; the outer array binds them, as
    # a lambda evaluates what isn't its own variable for every element again
    size = F.ceil(F.sqrt(F.size(found))).cast("int")
    bound = F.array(F.struct(matched.alias("all"), size.alias("size")))
    blocks = F.transform(bound, lambda m: F.transform(F.sequence(F.lit(1), F.size(m["all"]), m["size"]), lambda i: F.slice(m["all"], i, m["size"])))[0]
    walked = F.aggregate(blocks, F.struct(F.lit(0).alias("at"), none.alias("spans")), add_block, lambda a: a["spans"])
    return F.when(F.size(found) > 0, walked).otherwise(none)


def _base(text: Column) -> Column:
    """Assigned values of 8 and more characters, access key ids, and long hexadecimal runs."""
    assigned = F.filter(_spans(text, ASSIGN, "assign"), lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= 8)
    return F.concat(assigned, _spans(text, ACCESS, "access"), _spans(text, HEX, "hex"))


def _battery(strings: DataFrame) -> DataFrame:
    """Add ``alphabet``, the places ``x`` of the characters in it, and ``random``: whether ``value`` may be a random draw."""
    strings = strings.withColumn("value", F.rtrim("value", F.lit("=")))
    n = F.length("value")
    alphabet = F.lit(None).cast("string")
    for _, holds, needs, symbols in reversed(ENCODINGS):
        alphabet = F.when(F.col("value").rlike(f"^{holds}$") & F.col("value").rlike(needs), symbols).otherwise(alphabet)
    rows = strings.withColumn("alphabet", alphabet).where("alphabet is not null")
    drawn = F.transform(F.split(F.translate("value", "-_", "+/"), ""), lambda c: F.instr(F.col("alphabet"), c).cast("double"))
    rows = rows.withColumns({"n": n.cast("double"), "a": F.length("alphabet").cast("double"), "x": drawn})
    zero = F.lit(0.0)
    # squares of the symbols' counts
    squares = F.aggregate(F.array_distinct("x"), zero, lambda s, v: s + F.pow(F.size(F.filter("x", lambda y: y == v)), F.lit(2.0)))
    rows = rows.withColumns({
        "squares": squares,
        "mean": F.aggregate("x", zero, lambda s, v: s + v) / F.col("n"),
        "high": F.size(F.filter("x", lambda v: v > F.col("a") / 2)).cast("double"),
        "next": F.zip_with(F.slice("x", F.lit(1), F.size("x") - 1), F.slice("x", F.lit(2), F.size("x") - 1), lambda u, v: F.struct(u.alias("u"), v.alias("v"))),
    })
    m, a, size = F.col("mean"), F.col("a"), F.col("n")
    runs = 1 + F.size(F.filter("next", lambda e: (e["u"] > a / 2) != (e["v"] > a / 2)))
    expected = 2 * F.col("high") * (size - F.col("high")) / size + 1
    spread = (expected - 1) * (expected - 2) / (size - 1)
    around = F.aggregate("x", zero, lambda s, v: s + (v - m) * (v - m))
    serial = F.aggregate("next", zero, lambda s, e: s + (e["u"] - m) * (e["v"] - m))
    rows = rows.withColumns({
        "uneven": ((F.col("squares") * a / size - size) - (a - 1)) / F.sqrt(2 * (a - 1)),
        "runs_z": F.when(spread > 0, (runs - expected) / F.sqrt(spread)),
        "serial_z": F.when(around > 0, serial / around * F.sqrt(size)),
    })
    random = (F.col("uneven") <= DEPENDENCE) & (F.abs("runs_z") <= DEPENDENCE) & (F.abs("serial_z") <= DEPENDENCE)
    return rows.withColumn("random", F.coalesce(random, F.lit(False)))


def _class(symbol: str) -> int:
    return next((i for i, held in enumerate((_LOWER, _UPPER, _DIGITS)) if symbol in held), 3)


def _evidence(symbols: str, counts: dict[tuple[int, int], int]) -> list[float]:
    """How much more often random strings hold a symbol than ordinary ones do, as a logarithm.

    Digits and capitals of names stand together, so ordinary strings are
    described by the class of the symbol before: all symbols after a small
    letter come first, then those after a capital, a digit and a sign.
    """
    capital = CAPITAL if "a" in symbols else 1
    text = [DIGIT if c in _DIGITS else LETTERS[c] if c in LETTERS else LETTERS[c.lower()] * capital if c in _UPPER else SIGN for c in symbols]
    out = []
    for before in range(4):
        here = [t * (DIGITS_TOGETHER if before == 2 and c in _DIGITS else 1) for c, t in zip(symbols, text)]
        seen = [0] * len(symbols)
        for (u, v), n in counts.items():
            if _class(symbols[u - 1]) == before:
                seen[v - 1] += n
        weight = max(TEXT_CHARS, sum(seen) * TEXT_SHARE)
        out += [-math.log(len(symbols) * (n + weight * t / sum(here)) / (sum(seen) + weight)) for n, t in zip(seen, here)]
    return out


def _with_p(tested: DataFrame) -> DataFrame:
    """Keep what the battery takes for random, with ``p``, a bound of the chance that an ordinary string looks as random."""
    x = F.transform("x", lambda v: v.cast("int"))
    pairs = F.zip_with(F.slice(x, F.lit(1), F.size(x) - 1), F.slice(x, F.lit(2), F.size(x) - 1), lambda u, v: F.struct(u.alias("u"), v.alias("v")))
    tested = tested.withColumn("pairs", pairs)
    # one row for each pair of symbols of each alphabet
    ordinary = tested.where(~F.col("random")).select("alphabet", F.explode("pairs").alias("e")).groupBy("alphabet", "e.u", "e.v").count().collect()
    counts: dict[str, dict[tuple[int, int], int]] = {}
    for r in ordinary:
        counts.setdefault(r["alphabet"], {})[r["u"], r["v"]] = r["count"]
    evidence, classes = F.lit(None).cast("array<double>"), F.lit(None).cast("array<int>")
    for _, _, _, symbols in ENCODINGS:
        same = F.col("alphabet") == symbols
        evidence = F.when(same, F.lit(_evidence(symbols, counts.get(symbols, {})))).otherwise(evidence)
        classes = F.when(same, F.lit([_class(c) for c in symbols])).otherwise(classes)
    rows = tested.where("random").withColumns({"evidence": evidence, "classes": classes, "a": F.length("alphabet")})
    # a likelihood ratio exceeds r in at most one of r ordinary strings
    ratio = F.aggregate("pairs", F.lit(0.0), lambda s, e: s + F.element_at("evidence", F.element_at("classes", e["u"]) * F.col("a") + e["v"]))
    return rows.withColumn("p", F.least(F.exp(-ratio), F.lit(1.0)))


def _threshold(steps: dict[int, int], share: float) -> int:
    """The lowest step whose strings are false discoveries in at most ``share`` of the cases (Benjamini-Hochberg)."""
    total, reached, best = sum(steps.values()), 0, MAX_POWER * STEPS + 1
    for step in sorted(steps, reverse=True):
        reached += steps[step]
        if total * 10 ** (-step / STEPS) <= share * reached:
            best = step
    return best


def find_secrets(docs: DataFrame, share: float = FALSE_DISCOVERIES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, spans`` for every document, from its whole text.

    ``spans`` is an array of ``start, kind, end``, sorted in this order, in
    code points with the end exclusive; ``kind`` is an index into ``KINDS``.
    The first three kinds are known forms; ``random`` adds strings that pass
    the randomness tests and overlap no known form. A null or empty text has
    no spans. Rows stay as they are, repeated ones too; other columns are not
    read. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = docs.select(F.col(id_col), F.monotonically_increasing_id().alias("row"), _base(text).alias("base"), _spans(text, CANDIDATE, "random").alias("long"))
    apart = F.filter("long", lambda r: ~F.exists("base", lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
    # only spans and candidates are stored, no texts
    found = stored(base.select(id_col, "row", F.transform("base", lambda s: s.dropFields("value")).alias("base"), apart.alias("long")))
    tested = _battery(found.select("row", F.explode("long").alias("s")).select("row", "s.*"))
    tested = stored(tested.select("row", F.struct("start", "kind", "end").alias("s"), "alphabet", F.col("x").cast("array<tinyint>").alias("x"), "random"))
    step = F.least(F.floor(-F.log10(F.greatest(F.col("p"), F.lit(1e-300))) * STEPS), F.lit(MAX_POWER * STEPS)).cast("int")
    judged = _with_p(tested).select("row", "s", step.alias("step"))
    # at most STEPS * MAX_POWER + 1 rows
    steps = {r[0]: r[1] for r in judged.groupBy("step").count().collect()}
    steps[0] = steps.get(0, 0) + tested.where(~F.col("random")).count()
    least = _threshold(steps, share)
    random = judged.where(F.col("step") >= least).groupBy("row").agg(F.collect_list("s").alias("random"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return found.join(random, "row", "left").select(id_col, F.array_sort(F.concat("base", F.coalesce("random", none))).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")
