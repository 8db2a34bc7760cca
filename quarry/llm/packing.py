"""Pack tokenised documents into training sequences of a fixed length by best fit.

Documents and gaps are sorted by length. A sweep takes the longest documents
that are left and gives each the smallest gap it fits (its successor in the
sorted gaps); documents that want the same gap are told apart by their rank.
The gaps shrink, and the next sweep follows. Where no gap fits, new sequences
open.

Lengths are whole numbers up to the capacity, so a run of equal lengths acts
as one: the sweeps work on runs, of which there are at most as many as the
capacity has tokens, while the documents themselves stay distributed. Each
finds its place from its rank in the global order of lengths.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.ranks import with_position
from quarry.llm.common import as_text, small_batches, stored

CAPACITY = 2048
#: The token that ends a document.
END = 0
#: Words whose ids a worker remembers, about 100 MB.
REMEMBERED = 1 << 19
#: Rank files hold a few megabytes; a larger one isn't sent to the executors.
MAX_RANKS_BYTES = 64 << 20
#: How byte-level vocabularies split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class _Unsplittable(Exception):
    """White space beside a space: the text's words can't be encoded one by one."""


class WordEncoder(dict):
    """Ids of whole texts, word by word, for byte-level vocabularies that join a space to the word behind it.

    Such a tokenizer never merges across a space that stands between two
    other characters, so the words between such spaces have ids of their own,
    which are remembered as little-endian 32-bit numbers.
    """

    def __init__(self, ranks: bytes, added: tuple[tuple[str, int], ...] = ()):
        super().__init__()
        self.added = {token: pack("<I", i) for token, i in added}
        # the longest first, where one begins with another
        names = sorted(self.added, key=len, reverse=True)
        self.marker = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None
        pairs = (line.split() for line in ranks.splitlines())
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        # added tokens are taken out of a text before it comes here
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})

    def _ids(self, text: str) -> bytes:
        ids = self.encoding.encode_ordinary(text)
        return pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Unsplittable
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids = self._ids(" " + word)
        return ids

    def _part(self, text: str) -> bytes:
        first, *words = text.split(" ")
        try:
            if first and first[-1].isspace():
                raise _Unsplittable
            return self._ids(first) + b"".join(map(self.__getitem__, words))
        except _Unsplittable:
            return self._ids(text)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; each added token in it is one id, and the parts between them are encoded on their own."""
        parts = self.marker.split(text) if self.marker else [text]
        data = b"".join(self.added[p] if i % 2 else self._part(p) for i, p in enumerate(parts))
        return np.frombuffer(data, dtype="<u4")


@lru_cache(maxsize=1)
def _encoder(ranks: bytes, added: tuple[tuple[str, int], ...]) -> WordEncoder:
    return WordEncoder(ranks, added)


def default_tokenizer() -> str:
    """The byte-level vocabulary, as merge ranks, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _ranks(path: str) -> bytes:
    if os.path.getsize(path) > MAX_RANKS_BYTES:
        raise ValueError(f"{path} holds more than {MAX_RANKS_BYTES} bytes")
    with open(path, "rb") as f:
        return f.read()


def added_tokens(path: str) -> tuple[tuple[str, int], ...]:
    """``(token, id)`` of the tokens added to a vocabulary, such as end-of-text marks.

    Files of merge ranks don't hold them; they come from the tokenizer's JSON
    file of the same name beside it. Without one there are none.
    """
    described = os.path.splitext(path)[0] + ".json"
    if not os.path.exists(described):
        return ()
    with open(described, encoding="utf-8") as f:
        return tuple((t["content"], t["id"]) for t in json.load(f)["added_tokens"])


def cut(n_tokens: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces: whole sequences, behind a first piece that holds what is left over."""
    first = n_tokens % capacity or min(n_tokens, capacity)
    return [(0, first)] + [(start, capacity) for start in range(first, n_tokens, capacity)]


def token_pieces(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, with_ids: bool = True, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col, pieces``: each document's ids, ended by ``END`` and cut to the capacity.

    A piece has ``start, length, ids_crc32`` and ``ids`` as little-endian
    32-bit numbers (null without ``with_ids``). A null text counts as empty.
    ``tokenizer`` is a file of merge ranks, one base64 token and its id a line;
    :func:`added_tokens` are read from the JSON file beside it.
    """
    path = tokenizer or default_tokenizer()
    vocabulary = docs.sparkSession.sparkContext.broadcast((_ranks(path), added_tokens(path)))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary())]))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(*vocabulary.value)
        for b in small_batches(batches, "text"):
            rows = []
            for text in as_text(b, "text"):
                ids = np.append(encoder.encode(text or ""), np.array([END], dtype="<u4"))
                parts = [(start, n, ids[start : start + n].tobytes()) for start, n in cut(len(ids), capacity)]
                rows.append([{"start": s, "length": n, "ids_crc32": zlib.crc32(p), "ids": p if with_ids else None} for s, n, p in parts])
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(rows, type=kind)], names=["id", "pieces"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {dict(rows.dtypes)['id']}, pieces array<struct<start:long,length:long,ids_crc32:long,ids:binary>>"
    return rows.mapInArrow(encoded, schema).withColumnRenamed("id", id_col)


def plan_places(counts: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Places for ``counts[length]`` pieces of each length, the longest first.

    A row places ``n`` pieces that follow each other in the order of falling
    length, from ``position`` on: one each in the sequences from ``sequence``
    on, at ``offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    rows, position, opened = [], 0, 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            gap = min((g for g in gaps if g >= length), default=None)
            if gap is None:
                per = capacity // length
                gap, runs = capacity, [(opened, -(-left // per))]
                opened += runs[0][1]
            else:
                runs = gaps.pop(gap)
            while runs and left:
                sequence, n = runs.pop()
                taken = min(n, left)
                rows.append((position, taken, sequence, capacity - gap))
                if gap > length:
                    gaps.setdefault(gap - length, []).append((sequence, taken))
                if n > taken:
                    runs.append((sequence + taken, n - taken))
                position, left = position + taken, left - taken
            if runs:
                gaps.setdefault(gap, []).extend(runs)
    return pd.DataFrame(rows, columns=["position", "n", "sequence", "offset"], dtype="int64")


def place(pieces: DataFrame, capacity: int = CAPACITY, length_col: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; lengths must lie between 1 and the capacity."""
    # at most one row per length comes to the driver
    counts = {r[0]: r[1] for r in pieces.groupBy(length_col).count().collect()}
    if not counts:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    plan = pieces.sparkSession.sparkContext.broadcast(plan_places(counts, capacity))

    @F.pandas_udf("struct<sequence_id:long,offset:long>")
    def placed(positions: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        start, sequence, offset = (plan.value[c].to_numpy() for c in ("position", "sequence", "offset"))
        for p in positions:
            run = np.searchsorted(start, p, side="right") - 1
            yield pd.DataFrame({"sequence_id": sequence[run] + p - start[run], "offset": offset[run]})

    ranked = with_position(pieces, [-F.col(length_col)], name="__position")
    return ranked.withColumn("__place", placed("__position")).select(*pieces.columns, "__place.*")


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col, piece, start, length, ids_crc32, sequence_id, offset``: where each piece of each document goes.

    Sequences fill without gaps from offset 0. Only documents longer than the
    capacity are cut (:func:`cut`); a null or empty text is the end token
    alone. Every row gets its own place, repeated ids and null ids too. The
    ids behind a place are those of :func:`token_pieces`; the checksum tells
    whether they are the same. An empty table gives an empty result; other
    columns are not read.
    """
    tokens = token_pieces(docs, tokenizer, capacity, False, id_col, text_col)
    pieces = stored(tokens.select(id_col, F.posexplode("pieces").alias("piece", "p")).select(id_col, "piece", "p.start", "p.length", "p.ids_crc32"))
    return place(pieces, capacity)
