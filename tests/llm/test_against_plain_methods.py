"""Language probabilities against all label paths, and benchmark search against plain alignment."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from quarry.llm import decontamination, language


@pytest.mark.parametrize("lengths", [[3, 1, 0, 4], [1, 1], [0, 0], [5]])
def test_word_probabilities_sum_over_all_paths(lengths):
    rng, k = np.random.default_rng(len(lengths)), 3
    scores, transitions = rng.normal(size=(sum(lengths), k)) * 2, rng.normal(size=(k, k))
    wanted, moves, start = np.zeros_like(scores), np.zeros((k, k)), 0
    for n in lengths:
        paths = list(product(range(k), repeat=n))
        weights = np.array([np.exp(sum(scores[start + i, p] for i, p in enumerate(path)) + sum(transitions[a, b] for a, b in zip(path, path[1:]))) for path in paths])
        for path, weight in zip(paths, weights / weights.sum()):
            for i, p in enumerate(path):
                wanted[start + i, p] += weight
            for a, b in zip(path, path[1:]):
                moves[a, b] += weight
        start += n
    found, expected = language.Chains(np.array(lengths)).marginals(scores, transitions)
    np.testing.assert_allclose(found, wanted, atol=1e-12)
    np.testing.assert_allclose(expected, moves, atol=1e-12)


def fewest_edits(pattern: bytes, text: bytes) -> int:
    """Edits that turn the pattern into the part of the text that is most like it."""
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        before, row = row, [i]
        for j, t in enumerate(text, 1):
            row.append(min(before[j - 1] + (p != t), before[j] + 1, row[j - 1] + 1))
    return min(row)


def edited(rng: random.Random, text: str, n: int) -> str:
    for _ in range(n):
        at, kind = rng.randrange(len(text)), rng.randrange(3)
        text = text[:at] + (rng.choice("abcdefgh"), "", text[at] + rng.choice("abcdefgh"))[kind] + text[at + 1 :]
    return text


@pytest.mark.parametrize("seed", range(4))
def test_same_leaks_as_plain_alignment(seed):
    rng = random.Random(seed)
    items = [(i, "".join(rng.choices("abcdefgh", k=n))) for i, n in enumerate([32, 45, 80, 100, 130, 230])]
    texts = []
    for _, item in items:
        share = rng.choice([0.03, 0.08, 0.1, 0.13])
        texts.append("".join(rng.choices("abcdefgh", k=rng.choice([0, 30]))) + edited(rng, item, int(len(item) * share)) + "".join(rng.choices("abcdefgh", k=rng.choice([0, 25]))))
    wanted = []
    for text in texts:
        found = {}
        for i, item in items:
            tried = [(len(s) < len(item), fewest_edits(s, text.encode()), len(s)) for s in decontamination.segments(item.encode())]
            good = [(part, n) for part, n, size in tried if n <= int(size * decontamination.EDITS)]
            if good:
                found[i] = min(good)[1]
        wanted.append(found)
    assert any(wanted)
    assert decontamination.Index(items).find(texts) == wanted
