"""Language of documents from a linear-chain conditional random field over their words.

Every word gets a score for each language from its character n-grams, its
affixes and its entry in a hashed lexicon. Learned transitions tie neighbouring
words together, so that a text which switches between languages is labelled in
stretches. Forward-backward gives each word's probabilities, and the document
takes the language with the highest mean.

The model is fitted on the driver from a bounded sample of labelled documents;
its size depends on ``BUCKETS`` and the number of languages only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import as_text, small_batches

#: Hashed features.
BUCKETS = 1 << 17
#: Labelled documents of each language in the fit, and the longest text that goes into it.
SAMPLE_ROWS, SAMPLE_CHARS = 300, 100_000
#: Characters in the whole fit, shared out evenly among the languages.
SAMPLE_TOTAL = 200_000_000
#: Of more languages than this, the most frequent ones are learned.
MAX_LANGUAGES = 200
UNDETERMINED = "und"

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
# a-z and every byte of a multi-byte character belong to words
_IN_WORD = np.array([97 <= b <= 122 or b >= 128 for b in range(256)])
_POWERS = np.cumprod(np.full(64, 0x100000001B3, dtype=np.uint64))


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _slot(codes: np.ndarray, kind: int) -> np.ndarray:
    codes = codes.astype(np.uint64) * np.uint64(8) + np.uint64(kind)
    return ((codes * _SPREAD) >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)


@dataclass
class Words:
    """The words of some texts: their features, and how many each text has."""

    grams: np.ndarray  # slot of the trigram around each letter
    starts: np.ndarray  # where each word's trigrams begin
    whole: np.ndarray  # slots of prefix, suffix and lexicon entry by word
    lengths: np.ndarray  # words in each text


def words_of(texts: list[str]) -> Words:
    """Cut texts into words and hash their features."""
    parts = [b"  " + t.lower().encode() + b"  " for t in texts]
    data = np.frombuffer(b"".join(parts), np.uint8)
    inside = _IN_WORD[data]
    clean = np.where(inside, data, 32).astype(np.int64)
    at = np.flatnonzero(inside)
    first = at[~inside[at - 1]]
    last = at[~inside[at + 1]]
    starts = np.searchsorted(at, first)
    grams = _slot((clean[at - 1] << 16) | (clean[at] << 8) | clean[at + 1], 0)
    prefix = (clean[first] << 16) | (clean[first + 1] << 8) | np.where(last > first, clean[np.minimum(first + 2, len(clean) - 1)], 0)
    suffix = (clean[last - 2] << 16) | (clean[last - 1] << 8) | clean[last]
    if len(at):
        spelled = np.add.reduceat(clean[at].astype(np.uint64) * _POWERS[(at - np.repeat(first, last - first + 1)) % 64], starts)
    else:
        spelled = np.empty(0, np.uint64)
    whole = np.column_stack([_slot(prefix, 1), _slot(suffix, 2), _slot(spelled, 3)])
    ends = np.cumsum([len(p) for p in parts])
    return Words(grams, starts, whole, np.diff(np.searchsorted(first, ends), prepend=0))


class Chains:
    """The words of several texts laid out step by step, so that one operation handles a step of all texts."""

    def __init__(self, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        ranked = lengths[self.order]
        self.active = np.searchsorted(-ranked, -np.arange(ranked[0] if len(ranked) else 0), "left")
        self.begin = np.concatenate([[0], np.cumsum(self.active)])
        rank = np.empty(len(lengths), dtype=np.int64)
        rank[self.order] = np.arange(len(lengths))
        step = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.place = self.begin[step] + np.repeat(rank, lengths)  # of each word in the layout

    def marginals(self, scores: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probabilities, and the expected transitions of the whole batch, by forward-backward."""
        e = np.empty_like(scores)
        e[self.place] = np.exp(scores - scores.max(1, keepdims=True))
        move = np.exp(transitions - transitions.max())
        forward, behind = np.empty_like(e), np.ones_like(e)
        for t, n in enumerate(self.active):
            a = e[self.begin[t] : self.begin[t] + n]
            if t:
                a = a * (forward[self.begin[t - 1] : self.begin[t - 1] + n] @ move)
            forward[self.begin[t] : self.begin[t] + n] = a / a.sum(1, keepdims=True)
        for t in range(len(self.active) - 1, 0, -1):
            n, here, before = self.active[t], self.begin[t], self.begin[t - 1]
            b = (e[here : here + n] * behind[here : here + n]) @ move.T
            behind[before : before + n] = b / b.sum(1, keepdims=True)
        p = forward * behind
        p /= p.sum(1, keepdims=True)
        expected = np.zeros_like(move)
        if len(self.active) > 1:
            later = np.arange(self.begin[1], len(e))
            earlier = later - np.repeat(self.active[:-1], self.active[1:])
            arriving = e[later] * behind[later]
            total = ((forward[earlier] @ move) * arriving).sum(1, keepdims=True)
            expected = move * (forward[earlier].T @ (arriving / total))
        return p[self.place], expected


@dataclass
class Model:
    """Weights by feature and language, and transitions between the languages of neighbouring words."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, words: Words) -> np.ndarray:
        if not len(words.starts):
            return np.empty((0, len(self.languages)))
        return np.add.reduceat(self.weights[words.grams], words.starts, axis=0) + self.weights[words.whole].sum(1)

    def label(self, texts: list[str]) -> list[np.ndarray]:
        """For each text, the probabilities of the languages for each of its words."""
        words = words_of(texts)
        p, _ = Chains(words.lengths).marginals(self.scores(words), self.transitions)
        return np.split(p, np.cumsum(words.lengths)[:-1]) if texts else []

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and score of each text; ``und`` and 0 without letters."""
        known = [i for i, t in enumerate(texts) if t and self.languages and _has_letter(t)]
        out = [(UNDETERMINED, 0.0)] * len(texts)
        for i, p in zip(known, self.label([texts[i] for i in known])):
            mean = p.mean(0)
            out[i] = (self.languages[int(mean.argmax())], float(min(mean.max(), 1.0)))
        return out


def fit(texts: list[str], languages: list[str], epochs: int = 4, batch: int = 64, rate: float = 0.2, seed: int = 7) -> Model:
    """Fit weights and transitions to the likelihood of labelled texts.

    Lines of different texts are put together to chains, so that the
    transitions see changes of language as well.
    """
    names = sorted(set(languages))
    model = Model(names, np.zeros((BUCKETS, len(names)), np.float32), np.zeros((len(names), len(names))))
    lines = [(line, names.index(lang)) for text, lang in zip(texts, languages) for line in text.split("\n") if _has_letter(line)]
    rng = np.random.default_rng(seed)
    squares, moved = np.full(model.weights.shape, 1e-6, np.float32), np.full(model.transitions.shape, 1e-6)
    for _ in range(epochs if len(names) > 1 else 0):
        order = rng.permutation(len(lines))
        for start in range(0, len(order), 4 * batch):
            some = [lines[i] for i in order[start : start + 4 * batch]]
            words = words_of([line for line, _ in some])
            label = np.repeat([lang for _, lang in some], words.lengths)
            # four lines follow each other in a chain
            lengths = np.add.reduceat(words.lengths, np.arange(0, len(some), 4))
            chains = Chains(lengths)
            p, expected = chains.marginals(model.scores(words), model.transitions)
            p[np.arange(len(label)), label] -= 1
            inner = np.ones(len(label), dtype=bool)
            inner[np.cumsum(lengths)[:-1]] = inner[0] = False
            np.subtract.at(expected, (label[np.flatnonzero(inner) - 1], label[inner]), 1)
            slots = np.concatenate([words.grams, words.whole.T.ravel()])
            letters = np.diff(words.starts, append=len(words.grams))
            for k in range(len(names)):
                g = np.bincount(slots, np.concatenate([np.repeat(p[:, k], letters), np.tile(p[:, k], 3)]), BUCKETS) / len(label)
                squares[:, k] += g * g
                model.weights[:, k] -= rate * g / np.sqrt(squares[:, k])
            g = expected / len(label)
            moved += g * g
            model.transitions -= rate * g / np.sqrt(moved)
    return model


def fit_languages(docs: DataFrame, labelled: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Model:
    """Fit a model on about ``SAMPLE_ROWS`` whole texts of each language among the rows where ``labelled`` holds.

    The ids choose the sample but never enter the model. Rows without a
    language or text aren't used, nor are texts of more than ``SAMPLE_CHARS``
    characters; together they have about ``SAMPLE_TOTAL`` at most. Without any row the model knows no language.
    """
    rows = docs.where(labelled & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & (F.length(text_col) <= SAMPLE_CHARS))
    by_language = rows.groupBy(F.col(lang_col).cast("string").alias("lang")).agg(F.count(F.lit(1)).alias("n"), F.sum(F.length(text_col)).alias("chars"))
    counts = by_language.orderBy(F.desc("n"), "lang").limit(MAX_LANGUAGES).collect()
    if not counts:
        return Model([], np.zeros((BUCKETS, 0), np.float32), np.zeros((0, 0)))
    shares = {r["lang"]: min(1.0, SAMPLE_ROWS / r["n"], SAMPLE_TOTAL / len(counts) / max(r["chars"], 1)) for r in counts}
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    chosen = rows.where(draw < share[F.col(lang_col).cast("string")]).select(F.col(text_col).alias("t"), F.col(lang_col).cast("string").alias("l"))
    sample = sorted(tuple(r) for r in chosen.limit(2 * SAMPLE_ROWS * len(counts)).collect())
    return fit([t for t, _ in sample], [lang for _, lang in sample])


def predict_languages(docs: DataFrame, model: Model, text_col: str = "text", lang_as: str = "lang_pred", score_as: str = "score") -> DataFrame:
    """``docs`` with ``lang_as`` and ``score_as``; only the text enters the prediction.

    The first is a language of the model and the second the mean probability
    of its words, from 0 to 1. A text that is null or holds no letter gets
    ``und`` and 0. All rows and columns stay, but a column that is called
    like a new one is replaced. An empty table gives an empty result.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    new = (lang_as, score_as)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches, text_col, 4 << 20):
            found = sent.value.predict(as_text(b, text_col))
            kept = [(c, b.column(i)) for i, c in enumerate(b.schema.names) if c not in new]
            told = [pa.array([lang for lang, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*[v for _, v in kept], *told], names=[*[c for c, _ in kept], *new])

    return docs.mapInArrow(predicted, docs.drop(*new).withColumns({lang_as: F.lit(""), score_as: F.lit(0.0)}).schema)
