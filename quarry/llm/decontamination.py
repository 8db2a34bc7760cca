"""Find documents that hold passages of a benchmark, edited ones included.

Each benchmark text is cut into overlapping segments. By the q-gram lemma, a
segment of ``n`` characters and a copy with at most ``k`` edits share at least
``n - q + 1 - k * q`` q-grams, and these lie within ``k`` diagonals of each
other. So the shared q-grams of a document are counted in overlapping diagonal
bands; only bands that reach the bound are kept, and a banded alignment of
segment and region decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import as_text, document_key, small_batches

Q = 8
#: Characters in a segment.
SEGMENT = 100
#: Characters from the start of one segment to that of the next.
STRIDE = 25
#: Edits allowed for each character of a segment.
EDITS = 0.1
#: Benchmark characters handled in one pass over the documents; this bounds the broadcast, which holds each about four times.
BLOCK_CHARS = 4 << 20
#: Regions aligned together; this bounds the memory of an alignment.
ALIGNED = 4096

def plain(text: str) -> bytes:
    """Lower case, with each run of ASCII white space as one space."""
    return b" ".join(text.lower().encode().split())


def segments(text: bytes, size: int = SEGMENT, stride: int = STRIDE) -> list[bytes]:
    """Overlapping segments of the text: any ``size + stride - 1`` bytes in a row hold one of them.

    A text of up to ``2 * size`` bytes comes first as a whole, as its edits may
    crowd in a part that all its segments share.
    """
    whole = [text] if 0 < len(text) <= 2 * size else []
    if len(text) <= size:
        return whole
    starts = [*range(0, len(text) - size, stride), len(text) - size]
    return whole + [text[s : s + size] for s in starts]


def _grams(data: np.ndarray) -> np.ndarray:
    """The 8-byte number at each position: exactly one q-gram."""
    return np.lib.stride_tricks.sliding_window_view(data, Q).copy().view("<u8")[:, 0]


def _slots(grams: np.ndarray, bits: int) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)


def banded_distances(patterns: np.ndarray, texts: np.ndarray, limit: int) -> np.ndarray:
    """For each row, the fewest edits that turn its pattern into a part of its text; ``limit + 1`` if more are needed.

    Only as many diagonals are filled in as a text is longer than its pattern,
    so the work follows the width of the band. All rows advance together, and
    those above the limit leave early.
    """
    m = patterns.shape[1]
    diagonals = texts.shape[1] - m
    steps = np.arange(diagonals, dtype=np.int16)
    out = np.full(len(patterns), limit + 1, dtype=np.int64)
    left = np.arange(len(patterns))
    row = np.zeros((len(patterns), diagonals), dtype=np.int16)
    for i in range(m):
        # row[:, d] is the distance of the pattern so far to a part that ends on diagonal d
        step = row + (texts[:, i : i + diagonals] != patterns[:, i : i + 1])
        step[:, :-1] = np.minimum(step[:, :-1], row[:, 1:] + 1)
        # each step to the right inside a row is one insertion
        row = np.minimum.accumulate(step - steps, axis=1) + steps
        if i % 16 == 15:
            near = row.min(axis=1) <= limit
            if not near.all():
                row, texts, patterns, left = row[near], texts[near], patterns[near], left[near]
            if not len(left):
                return out
    out[left] = np.minimum(row.min(axis=1), limit + 1)
    return out


class Index:
    """The q-grams of benchmark segments, and the search for their copies."""

    def __init__(self, items: list[tuple[int, str]], edits: float = EDITS):
        cut = [(item, text, s) for item, text in ((i, plain(t)) for i, t in items) for s in segments(text)]
        self.items, self.segments = np.array([i for i, _, _ in cut], dtype=np.int64), [s for _, _, s in cut]
        self.partial = [len(s) < len(text) for _, text, s in cut]
        self.sizes = np.array([len(s) for s in self.segments], dtype=np.int64)
        self.edits = [int(len(s) * edits) for s in self.segments]
        self.width = np.array(self.edits, dtype=np.int64) + 1
        self.bounds = np.array([max(1, len(s) - Q + 1 - k * Q) for s, k in zip(self.segments, self.edits)], dtype=np.int64)
        long = [i for i, s in enumerate(self.segments) if len(s) >= Q]
        grams = [_grams(np.frombuffer(self.segments[i], np.uint8)) for i in long]
        lengths = [len(g) for g in grams]
        grams = np.concatenate([*grams, np.empty(0, np.uint64)])
        order = np.argsort(grams, kind="stable")
        self.grams = grams[order]
        self.segment = np.repeat(np.array(long, dtype=np.int64), lengths)[order]
        self.place = np.concatenate([*(np.arange(n) for n in lengths), np.empty(0, np.int64)])[order].astype(np.int64)
        self.bits = max(16, int(len(grams) * 32).bit_length())
        self.seen = np.zeros(1 << self.bits, dtype=bool)
        self.seen[_slots(self.grams, self.bits)] = True

    def find(self, texts: list[str | None]) -> list[dict[int, int]]:
        """For each text, the benchmark texts that it holds, with the fewest edits of the whole or else of a segment."""
        # whether only a segment was found, and its edits: the least is the best
        found: list[dict[int, tuple[bool, int]]] = [{} for _ in texts]
        # a byte that no text holds keeps q-grams from crossing into the next text
        parts = [plain(t or "") + b"\xff" for t in texts]
        ends, data = np.cumsum([len(p) for p in parts]), b"".join(parts)
        if not len(self.grams) or len(data) < Q:
            return [{} for _ in texts]
        grams = _grams(np.frombuffer(data, np.uint8))
        at = np.flatnonzero(self.seen[_slots(grams, self.bits)])
        first, last = np.searchsorted(self.grams, grams[at], "left"), np.searchsorted(self.grams, grams[at], "right")
        n = last - first
        hit = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        at = np.repeat(at, n)
        segment, text = self.segment[hit], np.searchsorted(ends, at, "right")
        width, lift = self.width[segment], max(map(len, self.segments))
        diagonal, bands = at - self.place[hit] + lift, len(data) + lift
        near = []
        for shift in (0, 1):  # bands of twice the width that overlap by half: one of them holds all diagonals of a copy
            keys, count = np.unique((segment * len(texts) + text) * bands + (diagonal + shift * width) // (2 * width), return_counts=True)
            pairs, band = np.divmod(keys, bands)
            enough = count >= self.bounds[pairs // len(texts)]
            s, t = np.divmod(pairs[enough], len(texts))
            near.append((s, t, (2 * band[enough] - shift) * self.width[s] - lift - self.width[s] + 1))
        s, t, start = map(np.concatenate, zip(*near))
        data, begins = np.frombuffer(data, np.uint8), ends - [len(p) for p in parts]
        for size in np.unique(self.sizes[s]).tolist():
            same = np.flatnonzero(self.sizes[s] == size)
            for some in np.split(same, range(ALIGNED, len(same), ALIGNED)):
                k = self.edits[s[some[0]]]
                # a band may begin before its text, where a copy lacks its first characters, and end behind it
                at = start[some, None] + np.arange(size + 2 * (k + 1) + 2 * k)
                inside = (at >= begins[t[some], None]) & (at < ends[t[some], None] - 1)
                region = np.where(inside, data[np.clip(at, 0, len(data) - 1)], np.int16(256))
                patterns = np.stack([np.frombuffer(self.segments[i], np.uint8) for i in s[some].tolist()])
                distances = banded_distances(patterns, region, k)
                for j in np.flatnonzero(distances <= k).tolist():
                    i, f = int(s[some[j]]), found[t[some[j]]]
                    item, match = int(self.items[i]), (self.partial[i], int(distances[j]))
                    f[item] = min(match, f.get(item, match))
        return [{item: edits for item, (_, edits) in f.items()} for f in found]


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[int, str]]]:
    """The benchmark in blocks of bounded size, read one partition at a time."""
    block, held = [], 0
    for row in benchmark.select(item_col, text_col).where(F.col(text_col).isNotNull()).toLocalIterator():
        if block and held + len(row[1]) > BLOCK_CHARS:
            yield block
            block, held = [], 0
        block.append((-1 if row[0] is None else row[0], row[1]))
        held += len(row[1])
    yield block


def _leaks(docs: DataFrame, items: list[tuple[int, str]], edits: float, id_col: str, text_col: str) -> DataFrame:
    index = docs.sparkSession.sparkContext.broadcast(Index(items, edits))
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int64())]))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches, "text", 1 << 20):
            found = [[{"item_id": i, "edits": e} for i, e in sorted(f.items())] for f in index.value.find(as_text(b, "text"))]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(found, type=kind)], names=["doc", "content", "leaks"])

    rows = docs.select(*document_key(id_col, text_col), F.col(text_col).alias("text"))
    out = rows.mapInArrow(searched, "doc long, content long, leaks array<struct<item_id:long,edits:long>>")
    return out.where(F.size("leaks") > 0)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, edits: float = EDITS, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """``doc, content, leaks`` for every document that holds benchmark passages.

    The first two are the document's key (:func:`document_key`); ``leaks`` lists ``item_id`` and the fewest ``edits``. Case and runs
    of white space don't count. A document matches if it holds a whole
    benchmark text of up to ``2 * SEGMENT`` bytes, or any segment of one longer
    than ``SEGMENT``, with up to ``edits`` changed characters for each of its
    characters. So every quote of ``SEGMENT + STRIDE`` bytes is found.
    Null and empty texts match nothing on either side, nor do benchmark texts
    shorter than ``Q`` bytes; in one of under 32 bytes, edits that leave no
    ``Q`` bytes in a row whole go unseen. A benchmark text without an id is
    item -1.
    """
    found = None
    for items in _blocks(benchmark, item_col, text_col):
        one = _leaks(docs, items, edits, id_col, text_col)
        found = one if found is None else found.unionByName(one)
    return found
