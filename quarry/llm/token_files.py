"""Write token ids to binary files in which every id can be read without decoding the ids before it.

Ids are kept as directly addressable codes. Every id is split into bytes: the
lowest byte of all ids forms the first level, the next byte of those that need
one the second level, and so on. A bitmap beside each level tells which ids go
on, and a directory counts its set bits before every 512th place. The place of
an id in the next level is the number of ids before it that go on, so reading
one takes a step per level.

A file is a row of blocks, each followed by a newline. A block holds whole
documents, in little-endian numbers:

    header       magic, number of levels, documents, null ids, bytes in the block, token ids
    document ids int64 each; null ids come first and are counted in the header
    ends         uint64 each: token ids in the block up to the document's end
    level sizes  uint64 each
    levels       a byte for each entry; in all but the last, the bitmap and its directory (uint32) follow

Documents are in ascending order of their ids, within files and from file to
file, by the files' names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from struct import Struct, pack
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.functions.ranks import sorted_with_index
from quarry.llm.common import as_text, small_batches
from quarry.llm.packing import WordEncoder

HEADER = Struct("<4sIIIQQ")
MAGIC = b"DAC1"
#: Entries between two counts of a rank directory.
STEP = 512
#: A block ends with the document that brings it to this many ids.
BLOCK_IDS = 1 << 20
BLOCKS_IN_FILE = 16

#: Text of these characters is split here, as byte-level vocabularies do before they merge bytes; other text is left to the library.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
_LATIN = re.compile(f"[\\x00-\\x7f{_LETTERS}]*")
_PIECES = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[0-9]+| ?[^\s{_LETTERS}0-9]+|\s+(?!\S)|\s+", re.ASCII)


def _visible_bytes() -> dict[int, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it shows, else the next one from U+0100 on."""
    shown = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: 256 + i for i, b in enumerate(hidden)}


class _Encoder(WordEncoder):
    """The library's ids for whole texts, with those of words remembered.

    The library spends most of a short call outside its merges. Pieces of
    Latin words therefore go to its merges directly.
    """

    def __init__(self, described: str):
        dict.__init__(self)
        self.library = Tokenizer.from_str(described)
        added = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.added_tokens = re.compile("|".join(map(re.escape, added))) if added else None
        self.merged, self.letters = self.library.model.tokenize, _visible_bytes()
        self.space = chr(self.letters[ord(" ")])

    def _whole(self, text: str) -> bytes:
        ids = self.library.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def _shown(self, piece: str) -> str:
        """A piece in the vocabulary's letters, one for each byte."""
        if piece.isascii() and piece.isprintable():
            return piece.replace(" ", self.space)
        return piece.encode().decode("latin-1").translate(self.letters)

    def _ids(self, text: str) -> bytes:
        if not _LATIN.fullmatch(text):
            return self._whole(text)
        ids = [t.id for piece in _PIECES.findall(text) for t in self.merged(self._shown(piece))]
        return pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> np.ndarray:
        whole = self.added_tokens and self.added_tokens.search(text)
        return np.frombuffer(self._whole(text) if whole else self._part(text), "<u4")


@lru_cache(maxsize=1)
def _encoder(described: str) -> _Encoder:
    return _Encoder(described)


def block_bytes(doc_ids: list[int | None], texts: list[np.ndarray]) -> bytes:
    """A block of documents, given by their ids (nulls first) and their token ids."""
    ends = np.cumsum([len(t) for t in texts], dtype="<u8")
    values = np.concatenate(texts).astype("<u4")
    n_ids, sizes, parts = len(values), [], []
    while True:
        sizes.append(len(values))
        parts.append((values & 255).astype("u1").tobytes())
        goes_on = values > 255
        if not goes_on.any():
            break
        before = np.concatenate([[0], np.cumsum(goes_on)[STEP - 1 :: STEP]]).astype("<u4")
        parts += [np.packbits(goes_on, bitorder="little").tobytes(), before.tobytes()]
        values = values[goes_on] >> 8
    keys = np.array([i or 0 for i in doc_ids], "<i8")
    rest = b"".join([keys.tobytes(), ends.tobytes(), np.array(sizes, "<u8").tobytes(), *parts])
    return HEADER.pack(MAGIC, len(sizes), len(doc_ids), doc_ids.count(None), HEADER.size + len(rest), n_ids) + rest


class Block:
    """A block in a buffer, such as a file mapped into memory; nothing is decoded before it is asked for."""

    def __init__(self, data: bytes | memoryview, start: int = 0):
        magic, levels, n_docs, nulls, self.size, self.n_ids = HEADER.unpack_from(data, start)
        if magic != MAGIC:
            raise ValueError(f"no block at byte {start}")
        at = start + HEADER.size

        def read(kind: str, n: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(data, kind, n, at)
            at += found.nbytes
            return found

        self.doc_ids = [None] * nulls + read("<i8", n_docs)[nulls:].tolist()
        self.ends = read("<u8", n_docs).astype(np.int64)
        sizes = read("<u8", levels).tolist()
        self.levels = []
        for i, n in enumerate(sizes):
            entries = read("u1", n)
            more = i < levels - 1
            self.levels.append((entries, read("u1", -(-n // 8)) if more else None, read("<u4", n // STEP + 1) if more else None))

    def _going_on(self, level: int, place: int) -> int:
        """How many entries before ``place`` have another byte in the next level."""
        _, bits, before = self.levels[level]
        near = place // STEP * STEP
        last = int(bits[place // 8]) & ((1 << place % 8) - 1) if place % 8 else 0
        return int(before[place // STEP]) + int(np.bitwise_count(bits[near // 8 : place // 8]).sum()) + last.bit_count()

    def token(self, place: int) -> int:
        """The id at a place of the block."""
        value = 0
        for level, (entries, bits, _) in enumerate(self.levels):
            value |= int(entries[place]) << 8 * level
            if bits is None or not bits[place // 8] >> place % 8 & 1:
                break
            place = self._going_on(level, place)
        return value

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``."""
        values, rows = np.zeros(stop - start, "<u4"), np.arange(stop - start)
        for level, (entries, bits, _) in enumerate(self.levels):
            values[rows] |= entries[start:stop].astype("<u4") << np.uint32(8 * level)
            if bits is None or start == stop:
                break
            more = np.unpackbits(bits[start // 8 : -(-stop // 8)], bitorder="little")[start % 8 :][: stop - start]
            rows = rows[more.astype(bool)]
            start, stop = self._going_on(level, start), self._going_on(level, stop)
        return values

    def document(self, i: int) -> np.ndarray:
        """All ids of the block's document number ``i``."""
        return self.tokens(int(self.ends[i - 1]) if i else 0, int(self.ends[i]))


def blocks(data: bytes | memoryview) -> Iterator[Block]:
    """The blocks of a file, in order."""
    at = 0
    while at < len(data):
        block = Block(data, at)
        yield block
        at += block.size + 1


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int | None = 2, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and write the ids below ``path``, a folder that must not exist yet.

    ``tokenizer`` is the JSON file of a byte-level vocabulary; special tokens
    aren't added, but those that a text holds have their own ids. The id
    ``end`` closes each document. A null text is empty. Documents are sorted
    by id, a whole number or null (nulls first); those that share an id follow
    each other in an unspecified order. An empty table gives no blocks. Other
    columns are not read.
    """
    with open(tokenizer, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    last = np.array([] if end is None else [end], "<u4")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, ids, texts, held = _encoder(vocabulary.value), [], [], 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([block_bytes(ids, texts)], pa.binary())], names=["block"])

        for b in small_batches(batches, "text"):
            for doc, text in zip(b.column(0).to_pylist(), as_text(b, "text")):
                ids.append(doc)
                texts.append(np.concatenate([encoder.encode(text or ""), last]))
                held += len(texts[-1])
                if held >= BLOCK_IDS:
                    yield block()
                    ids, texts, held = [], [], 0
        if ids:
            yield block()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    written = sorted_with_index(rows, ["id"]).select("id", "text").mapInArrow(encoded, "block binary")
    # Spark's text files hold the bytes of each value as they are
    written.select(F.col("block").cast("string")).write.option("maxRecordsPerFile", BLOCKS_IN_FILE).text(path)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """``id, start, n_tokens, ids_crc32, ids`` of every document in the files below ``path``.

    ``start`` counts the token ids of all documents before it; ``ids`` are
    little-endian 32-bit numbers (null without ``with_ids``) and ``ids_crc32``
    is their checksum.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    number = [F.regexp_extract("path", r"/part-(\d+)-[^/]*-c(\d+)[^/]*$", i).cast("long") for i in (1, 2)]
    files = files.select(F.struct(*[n.alias(f"n{i}") for i, n in enumerate(number)]).alias("file"), "content")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches, "content"):
            n = [sum(block.n_ids for block in blocks(data.as_buffer())) for data in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(n, pa.int64())], names=["file", "n"])

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches, "content"):
            for row, data in enumerate(b.column(1)):
                start = 0
                for block in blocks(data.as_buffer()):
                    ids = [block.document(i).tobytes() for i in range(len(block.doc_ids))]
                    n = np.diff(block.ends, prepend=0)
                    columns = [
                        b.column(0).take(pa.array([row] * len(ids))), pa.array(block.doc_ids, pa.int64()), pa.array(start + block.ends - n),
                        pa.array(n), pa.array([crc32(i) for i in ids], pa.int64()), pa.array(ids if with_ids else [None] * len(ids), pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names=["file", "id", "at", "n_tokens", "ids_crc32", "ids"])
                    start += block.n_ids

    kind = "file struct<n0:long,n1:long>"
    # one row per file
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.mapInArrow(counted, f"{kind}, n long").select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    rows = files.mapInArrow(decoded, f"{kind}, id long, at long, n_tokens long, ids_crc32 long, ids binary")
    return rows.join(starts, "file").select("id", (F.col("first") + F.col("at")).alias("start"), "n_tokens", "ids_crc32", "ids")
