"""Binary token files: round trips, random access, and the library's own ids."""

import glob
import os
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import jobs, token_files
from quarry.sources.tables import read_table

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("top", [1, 256, 70_000, 2**32])
def test_every_id_of_a_block_can_be_read_on_its_own(top):
    random = np.random.default_rng(top)
    texts = [random.integers(0, top, n).astype("<u4") for n in (0, 1, 511, 513, 0, 4096, 7)]
    data = b"x" + token_files.block_bytes([None, None, 1, 2, 5, 5, 9], texts) + b"\n"
    block = token_files.Block(data, 1)
    ids = np.concatenate(texts)
    assert block.doc_ids == [None, None, 1, 2, 5, 5, 9] and block.size == len(data) - 2
    assert [block.token(i) for i in range(len(ids))] == ids.tolist()
    assert all((block.document(i) == t).all() and len(block.document(i)) == len(t) for i, t in enumerate(texts))
    for a, b in random.integers(0, len(ids), (50, 2)):
        assert (block.tokens(min(a, b), max(a, b)) == ids[min(a, b) : max(a, b)]).all()


def test_files_hold_the_librarys_ids_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCKS_IN_FILE", 1)
    texts = {
        3: "It's  two spaces,\n\n a  tab\t and 12 words we'll split. ", -7: "", 12: "ein süßer Käse – <|endoftext|> behind", 5: " x" * 3000,
        8: "a\x1cb \x85 c\x00d \x7f", 9: "don't 'tis 'S rock'n'roll ... !!", 40: "z" * 5000, 41: " ", 42: "日本 語", 43: "Œuvre × 3÷1 ²½ naïve\x7fÿ ǀx it’s l'été", 44: "Ünter'll\x1d d'or 'Re 7Ж", 2**40: "last\n",
    }
    rows = [*texts.items(), (None, None), (3, texts[3])]
    docs = spark.createDataFrame([(i, t, "other", 0) for i, t in rows], "doc_id long, text string, ids string, start int").repartition(5)
    token_files.write_tokens(docs, str(tmp_path / "ids"), VOCABULARY)
    library = Tokenizer.from_file(VOCABULARY)
    want, start = [], 0
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        want.append((i, start, len(ids) // 4, crc32(ids), ids))
        start += len(ids) // 4
    got = [tuple(r) for r in token_files.read_tokens(spark, str(tmp_path / "ids")).orderBy("start").collect()]
    assert got == want


def test_files_can_be_read_without_spark(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"document {i}") for i in range(20)], "doc_id long, text string")
    token_files.write_tokens(docs, str(tmp_path / "ids"), VOCABULARY, end=None)
    found = []
    for name in sorted(glob.glob(str(tmp_path / "ids" / "part-*"))):
        for block in token_files.blocks(np.memmap(name, "u1", "r").data):
            found += [(d, block.document(i).tolist()) for i, d in enumerate(block.doc_ids)]
    library = Tokenizer.from_file(VOCABULARY)
    assert found == [(i, library.encode(f"document {i}", add_special_tokens=False).ids) for i in range(20)]


def test_empty_table_gives_no_documents(spark, tmp_path):
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "ids"), VOCABULARY)
    assert token_files.read_tokens(spark, str(tmp_path / "ids")).count() == 0


def test_all_documents_keep_their_ids(spark, tiny):
    library, start, want = Tokenizer.from_file(VOCABULARY), 0, []
    for doc, text in sorted((r["doc_id"], r["text"]) for r in read_table(spark, tiny, "documents").collect()):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((doc, start, len(ids), crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in jobs.document_tokens(spark, tiny).collect()) == want
