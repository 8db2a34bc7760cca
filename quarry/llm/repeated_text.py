"""Remove long passages that occur more than once, by sorting suffixes with hash comparisons.

A byte goes if some string of ``length`` bytes covers it that starts at another
place too. Sorting the suffixes at all bytes would take many times the size of
the text, so only anchored ones are sorted. Every window of ``length`` bytes
has an anchor, the place inside it where the hash of the next ``length // 4``
bytes is least. Equal windows have their anchor at the same place, so a window
repeats only where another anchor starts with the same bytes.

1. Each document gives its anchors: a hash of the bytes at the anchor, and one
   of the whole stretch of windows that the anchor answers for. Anchors whose
   first hash is unique are done.
2. Stretches that occur twice as a whole repeat with all their windows.
3. For the others the text of one stretch of each kind is fetched, and the
   suffixes at their anchors are sorted. The mergesort compares two suffixes by
   the length of their common beginning, which a binary search over prefix
   hashes finds in a logarithmic number of steps. Neighbours in this order tell
   how far windows agree behind the anchor, and prefix hashes tell the same for
   the part before it. Windows found equal are compared byte by byte.

Where very many different stretches share an anchor, for example around a
passage that half of all documents quote, no single task sorts them all: their
windows are counted by 128-bit hashes instead.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import as_bytes, document_key, small_batches, stored_alone

LENGTH = 400
#: Bytes hashed at once; with the overlap of parts, places in them fit into ``PLACE_BITS``.
CHUNK, PLACE_BITS = 1 << 20, 22
#: Bytes of stretches that are gathered before they are sorted.
GATHERED = 4 << 20
#: Different stretches around one anchor that a task sorts.
SORTED = 4096

_BASE = 0x9E3779B97F4A7C15 | 1
_ANCHORS = "doc long, content long, first int, last int, anchor int, gram long, f1 long, f2 long"


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the base and of its inverse, modulo 2^64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps))
    return tuple(out)


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    """A random 64-bit number for each byte."""
    return np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)


class PrefixHashes:
    """Polynomial hashes of all prefixes, from which the hash of any part follows in one step."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(10, len(data).bit_length())
        powers, self.inverse = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values()[data] * powers[: len(data)], out=self.sums[1:])

    def part(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (self.sums[stop] - self.sums[start]) * self.inverse[start]


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row, from running minima of blocks."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:n], behind[width - 1 : width - 1 + n])


def anchors(texts: list[bytes], length: int = LENGTH) -> dict[str, np.ndarray]:
    """The anchors of some texts: number of the text, first and last window, anchor, and the three hashes."""
    gram = max(1, length // 4)
    data, ends = b"".join(texts), np.cumsum([len(t) for t in texts])
    if len(data) < length:
        return {c: np.empty(0, np.int64) for c in ("text", "first", "last", "anchor", "gram", "f1", "f2")}
    hashes = PrefixHashes(np.frombuffer(data, np.uint8))
    at = np.arange(len(data) - gram + 1)
    grams = hashes.part(at, at + gram)
    grams ^= grams >> np.uint64(29)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    # the place in the low bits makes the first of equal hashes the least
    low = np.uint64((1 << PLACE_BITS) - 1)
    chosen = (_least((grams & ~low) | at.astype(np.uint64), length - gram + 1) & low).astype(np.int64)
    text = np.searchsorted(ends, np.arange(len(chosen)), "right")
    inside = np.flatnonzero(np.arange(len(chosen)) + length <= ends[text])
    new = np.ones(len(inside), bool)
    new[1:] = (chosen[inside[1:]] != chosen[inside[:-1]]) | (np.diff(text[inside]) != 0)
    first = inside[new]
    last = inside[np.append(np.flatnonzero(new)[1:] - 1, len(inside) - 1)] if len(inside) else first
    whole = b"".join([xxhash.xxh3_128_digest(data[a : b + length]) for a, b in zip(first.tolist(), last.tolist())])
    f = np.frombuffer(whole, np.int64).reshape(-1, 2)
    text, anchor = text[first], chosen[first]
    start = (ends - [len(t) for t in texts])[text]
    return {
        "text": text, "first": first - start, "last": last - start, "anchor": anchor - start, "gram": grams[anchor].view(np.int64), "f1": f[:, 0], "f2": f[:, 1],
    }


def _anchors_of(docs: DataFrame, length: int) -> DataFrame:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches, "text", CHUNK):
            doc, content = b.column(0), b.column(1)
            texts = as_bytes(b, "text")
            # a very long text goes in parts that overlap by all but one byte of a window
            parts = [(i, s, t[s : s + CHUNK + length - 1]) for i, t in enumerate(texts) for s in range(0, max(1, len(t) - length + 1), CHUNK)]
            groups = [parts] if len(parts) == len(texts) else [[p] for p in parts]
            for some in groups:
                a = anchors([t for _, _, t in some], length)
                rows = pa.array(np.array([i for i, _, _ in some])[a["text"]] if len(a["text"]) else a["text"], pa.int64())
                shift = np.array([s for _, s, _ in some], np.int64)[a["text"].astype(np.int64)]
                places = [pa.array((a[c] + shift).astype(np.int32)) for c in ("first", "last", "anchor")]
                yield pa.RecordBatch.from_arrays(
                    [doc.take(rows), content.take(rows), *places, *[pa.array(a[c].astype(np.int64)) for c in ("gram", "f1", "f2")]],
                    names=["doc", "content", "first", "last", "anchor", "gram", "f1", "f2"],
                )

    return docs.mapInArrow(found, _ANCHORS)


class Suffixes:
    """Stretches of text in one array, and the order of the suffixes at their anchors."""

    def __init__(self, stretches: list[bytes], anchor: np.ndarray, group: np.ndarray):
        self.data = b"".join(stretches)
        self.ends = np.cumsum([len(s) for s in stretches])
        self.start = self.ends - [len(s) for s in stretches]
        self.at, self.group = self.start + anchor, group
        self.bytes = np.append(np.frombuffer(self.data, np.uint8), 0).astype(np.int16)
        self.hashes = PrefixHashes(self.bytes[:-1].astype(np.uint8))

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many bytes two suffixes have in common, by binary search over prefix hashes."""
        a, b = self.at[i], self.at[j]
        low, high = np.zeros(len(i), np.int64), np.minimum(self.ends[i] - a, self.ends[j] - b)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.hashes.part(a, a + middle) == self.hashes.part(b, b + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def less(self, i: np.ndarray, j: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether suffix ``i`` comes before ``j``: the first byte that differs decides, and a shorter suffix comes first."""
        n = self.common(i, j)
        a, b = self.at[i] + n, self.at[j] + n
        x, y = np.where(a < self.ends[i], self.bytes[a], -1), np.where(b < self.ends[j], self.bytes[b], -1)
        return np.where(x == y, or_equal, x < y)

    def sorted(self) -> np.ndarray:
        """The stretches by group, then by suffix: a mergesort in which all pairs of runs are merged at once."""
        order = np.argsort(self.group, kind="stable")
        first = np.searchsorted(self.group[order], self.group[order], "left")
        stop = np.searchsorted(self.group[order], self.group[order], "right")
        place = np.arange(len(order)) - first
        width = 1
        while len(order) and width < (stop - first).max():
            run = place // width
            other = first + (run ^ 1) * width
            low, high = np.minimum(other, stop), np.minimum(other + width, stop)
            before = low.copy()
            # how many of the other run come before: equal suffixes of the left run stay in front
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) // 2
                less = self.less(order[middle], order[open_], (run[open_] % 2).astype(bool))
                low[open_], high[open_] = np.where(less, middle + 1, low[open_]), np.where(less, high[open_], middle)
            target = first + (run // 2) * 2 * width + place % width + low - before
            merged = np.empty_like(order)
            merged[target] = order
            order, width = merged, 2 * width
        return order


def repeated_windows(stretches: list[bytes], anchor: np.ndarray, group: np.ndarray, length: int = LENGTH) -> list[list[tuple[int, int]]]:
    """For each stretch, the runs ``(first, last)`` of its windows that another stretch of its group holds at the same place from the anchor."""
    s = Suffixes(stretches, anchor, group)
    order = s.sorted()
    same = np.zeros(len(order), np.int64)
    same[1:] = np.where(s.group[order[1:]] == s.group[order[:-1]], s.common(order[1:], order[:-1]), -1)
    at, start, ends = s.at[order], s.start[order], s.ends[order]
    equal: dict[tuple[int, int], list[int]] = defaultdict(list)
    for before in range(length):
        # windows that start so many bytes before the anchor
        has = np.flatnonzero((at - before >= start) & (at - before + length <= ends))
        if len(has) < 2:
            continue
        run = np.cumsum(same < length - before)[has]
        left = s.hashes.part(at[has] - before, at[has])
        by = np.lexsort((left, run))
        match = np.flatnonzero((run[by[1:]] == run[by[:-1]]) & (left[by[1:]] == left[by[:-1]]))
        for i, j in zip(order[has[by[match]]].tolist(), order[has[by[match + 1]]].tolist()):
            equal[i, j].append(before)
    found: list[set[int]] = [set() for _ in stretches]
    for (i, j), distances in equal.items():
        for before in distances:
            a, b = int(s.at[i]) - before, int(s.at[j]) - before
            if distances[-1] - distances[0] == len(distances) - 1:  # windows in a row are compared as one
                a, b, n = int(s.at[i]) - distances[-1], int(s.at[j]) - distances[-1], length + len(distances) - 1
                if s.data[a : a + n] == s.data[b : b + n]:
                    found[i].update(int(s.at[i] - s.start[i]) - d for d in distances)
                    found[j].update(int(s.at[j] - s.start[j]) - d for d in distances)
                    break
            if s.data[a : a + length] == s.data[b : b + length]:
                found[i].add(a - int(s.start[i]))
                found[j].add(b - int(s.start[j]))
            else:  # a hash collision hid the true neighbours: compare the group's windows as they are
                _compare_all(s, int(s.group[i]), before, length, found)
    return [runs(sorted(f)) for f in found]


def _compare_all(s: Suffixes, group: int, before: int, length: int, found: list[set[int]]) -> None:
    seen = defaultdict(list)
    for i in np.flatnonzero(s.group == group).tolist():
        a = int(s.at[i]) - before
        if a >= s.start[i] and a + length <= s.ends[i]:
            seen[s.data[a : a + length]].append((i, a - int(s.start[i])))
    for places in seen.values():
        for i, a in places if len(places) > 1 else ():
            found[i].add(a)


def runs(numbers: list[int]) -> list[tuple[int, int]]:
    """Sorted numbers as runs ``(first, last)``."""
    out: list[tuple[int, int]] = []
    for n in numbers:
        if out and n <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(n, out[-1][1]))
        else:
            out.append((n, n))
    return out


def _sort_groups(length: int):
    """Gather the stretches of whole groups, sort them together, and give the runs of repeated windows."""

    def resolved(some: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(some, ignore_index=True)
        found = repeated_windows(rows["stretch"].tolist(), (rows["anchor"] - rows["first"]).to_numpy(), rows["gram"].to_numpy(), length)
        rows["runs"] = [[{"first": a + start, "last": b + start} for a, b in f] for f, start in zip(found, rows["first"].tolist())]
        return rows.loc[rows["runs"].str.len() > 0, ["doc", "content", "runs"]]

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for b in batches:
            if not len(b):
                continue
            if size > GATHERED:
                whole = b["gram"].to_numpy() != held[-1]["gram"].iloc[-1]
                if whole.any():
                    cut = int(whole.argmax())
                    yield resolved([*held, b.iloc[:cut]])
                    held, size, b = [], 0, b.iloc[cut:]
            held.append(b)
            size += sum(map(len, b["stretch"]))
        if held:
            yield resolved(held)

    return stream


def _count_windows(stretches: DataFrame, length: int) -> DataFrame:
    """The same for groups that no task can hold: windows are counted by their 128-bit hashes."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches, "stretch", CHUNK // 16):
            texts, first = as_bytes(b, "stretch"), b.column(2).to_pylist()
            n = [len(t) - length + 1 for t in texts]
            h = np.frombuffer(b"".join(xxhash.xxh3_128_digest(t[i : i + length]) for t, k in zip(texts, n) for i in range(k)), np.int64).reshape(-1, 2)
            row = pa.array(np.repeat(np.arange(len(n)), n))
            place = np.concatenate([np.arange(f, f + k, dtype=np.int32) for f, k in zip(first, n)])
            yield pa.RecordBatch.from_arrays(
                [b.column(0).take(row), b.column(1).take(row), pa.array(place), pa.array(h[:, 0]), pa.array(h[:, 1])], names=["doc", "content", "at", "h1", "h2"]
            )

    rows = stretches.select("doc", "content", "first", "stretch").mapInArrow(hashed, "doc long, content long, at int, h1 long, h2 long")
    twice = rows.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return rows.join(twice, ["h1", "h2"]).select("doc", "content", F.array(F.struct(F.col("at").alias("first"), F.col("at").alias("last"))).alias("runs"))


def repeated_runs(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc, content, runs``: for each document with repeats, where windows start that start elsewhere too.

    ``runs`` holds ``first`` and ``last`` of windows in a row, in bytes, in
    any order and possibly overlapping. ``content`` is the XXH64 of the text,
    which tells apart rows that repeat an id. Null and short texts have none.
    """
    texts = docs.select(*document_key(id_col, text_col), F.col(text_col).alias("text")).where(F.octet_length("text") >= length)
    all_anchors = stored_alone(_anchors_of(texts, length))
    # stored counts leave the other side of a join free to be split where one key has very many rows
    shared = stored_alone(all_anchors.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram"))
    shared = stored_alone(all_anchors.join(shared, "gram"))
    place = F.struct("doc", "content", "first", "last", "anchor")
    kinds = stored_alone(shared.groupBy("gram", "f1", "f2").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("place")))
    many = stored_alone(kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds"), F.min("copies").alias("fewest")))
    kinds = stored_alone(kinds.join(many, "gram"))

    whole = kinds.where("copies > 1").select("gram", "f1", "f2")
    whole = shared.join(whole, ["gram", "f1", "f2"]).select("doc", "content", F.array(F.struct("first", "last")).alias("runs"))

    # one of each kind, wherever a stretch isn't repeated as a whole but shares its anchor
    open_ = kinds.where("kinds > 1 and fewest = 1").select("place.*", "gram", "kinds")
    by_doc = open_.groupBy("doc", "content").agg(F.collect_list(F.struct("first", "last", "anchor", "gram", "kinds")).alias("stretches"))
    cut = texts.join(by_doc, ["doc", "content"]).select("doc", "content", F.col("text").cast("binary").alias("text"), F.explode("stretches").alias("s"))
    cut = stored_alone(cut.select("doc", "content", "s.*", F.substring("text", F.col("s.first") + 1, F.col("s.last") - F.col("s.first") + length).alias("stretch")))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    few = cut.where(F.col("kinds") <= SORTED).repartition(n, "gram").sortWithinPartitions("gram")
    runs_type = "doc long, content long, runs array<struct<first:int,last:int>>"
    found = few.mapInPandas(_sort_groups(length), runs_type).unionByName(_count_windows(cut.where(F.col("kinds") > SORTED), length)).unionByName(whole)
    return found.groupBy("doc", "content").agg(F.flatten(F.collect_list("runs")).alias("runs"))


def removed_spans(starts: list, length: int = LENGTH) -> list[tuple[int, int]]:
    """Maximal spans ``(start, end)`` of the bytes that windows from ``starts`` cover."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(starts):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], last + length))
        else:
            out.append((first, last + length))
    return out


def without_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_bytes, spans, kept, kept_sha256`` for every document, without any byte that a repeated string covers.

    ``spans`` are the maximal runs of removed bytes (``start``, ``end``
    exclusive) and ``kept`` is what stays of the UTF-8 text, put together; as
    cuts fall between bytes, it needn't be valid UTF-8. A string that occurs
    twice goes everywhere, its first place included, and strings are judged on
    the input. A null text counts as empty. Rows that repeat an id or a whole
    row are documents of their own and thus repeat each other. An empty table
    gives an empty result; other columns are not read.
    """
    found = repeated_runs(docs, length, id_col, text_col)
    texts = docs.select(F.col(id_col), *document_key(id_col, text_col), F.col(text_col).alias("text"))

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for b in small_batches(batches, "text"):
            spans, kept = [], []
            for text, starts in zip(as_bytes(b, "text"), b.column(2).to_pylist()):
                gone = removed_spans([(r["first"], r["last"]) for r in starts or ()], length)
                edges = [0, *[e for span in gone for e in span], len(text)]
                kept.append(b"".join(text[a:z] for a, z in zip(edges[::2], edges[1::2])))
                spans.append([{"start": a, "end": z} for a, z in gone])
            n_bytes = pa.array([len(t) for t in as_bytes(b, "text")], pa.int64())
            digests = pa.array([hashlib.sha256(k).hexdigest() for k in kept])
            yield pa.RecordBatch.from_arrays(
                [b.column(0), n_bytes, pa.array(spans, spans_type), pa.array(kept, pa.binary()), digests], names=["id", "n_bytes", "spans", "kept", "kept_sha256"]
            )

    rows = texts.join(found, ["doc", "content"], "left").select(F.col(id_col).alias("id"), "text", "runs")
    schema = f"id {dict(rows.dtypes)['id']}, n_bytes long, spans array<struct<start:int,end:int>>, kept binary, kept_sha256 string"
    return rows.mapInArrow(cleaned, schema).withColumnRenamed("id", id_col)
