"""Whole jobs over generated tables against plain Python versions of what they should return."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

from quarry.llm import jobs

ROOT = os.environ["TEST_DATA_DIR"]
SPACE = " \t\n\x0b\x0c\r"


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(ROOT, folder, f"{name}.parquet")).to_pylist()


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request) -> str:
    return request.param


def result(spark, job, folder: str) -> list:
    return job(spark, os.path.join(ROOT, folder)).collect()


def test_repeated_text(spark, folder):
    docs = [(d["doc_id"], (d["text"] or "").encode()) for d in table(folder, "documents")]
    seen = Counter(hash(t[i : i + 400]) for _, t in docs for i in range(len(t) - 399))
    want = []
    for doc, text in docs:
        gone = np.zeros(len(text) + 1, dtype=int)
        for i in range(len(text) - 399):
            if seen[hash(text[i : i + 400])] > 1:
                gone[i] += 1
                gone[min(i + 400, len(text))] -= 1
        covered = np.cumsum(gone)[: len(text)] > 0
        spans = int(covered[:1].sum() + (np.diff(covered.astype(int)) == 1).sum())
        kept = np.frombuffer(text, np.uint8)[~covered].tobytes()
        want.append((doc, len(text), int(covered.sum()), spans, sha(kept)))
    assert sorted(map(tuple, result(spark, jobs.repeated_text_removed, folder))) == sorted(want)


def test_shared_lines(spark, folder):
    docs = [(d["doc_id"], (d["text"] or "").split("\n")) for d in table(folder, "documents")]
    holders = defaultdict(set)
    for doc, lines in docs:
        for line in lines:
            holders[lower(line.strip(SPACE))].add(doc)
    want = []
    for doc, lines in docs:
        keys = [lower(line.strip(SPACE)) for line in lines]
        kept = [line for line, k in zip(lines, keys) if len(k) < 10 or min(holders[k]) == doc]
        want.append((doc, len(lines), len(lines) - len(kept), sha("\n".join(kept).encode())))
    assert sorted(map(tuple, result(spark, jobs.shared_lines_removed, folder))) == sorted(want)


def test_url_verdicts(spark, folder):
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
    want = []
    for p in table(folder, "pages"):
        m = re.search(r"://([^/?#]*)([^?#]*)", p["url"] or "")
        host, path = (lower(m[1]), m[2]) if m else ("", "")
        fits = [(len(h + q), h + q, v) for v, h, q in rules if ("." + host).endswith("." + h) and path.startswith(q)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        want.append((p["page_id"], host, path, rule, verdict))
    got = sorted(map(tuple, result(spark, jobs.page_verdicts, folder)), key=str)
    assert got == sorted(want, key=str)


def test_packing(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {d["doc_id"]: [*tokenizer.encode(d["text"] or "", add_special_tokens=False).ids, 0] for d in table(folder, "documents")}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in result(spark, jobs.packed_documents, folder):
        part = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert len(part) == r["length"] and zlib.crc32(np.array(part, "<u4").tobytes()) == r["ids_crc32"]
        by_doc[r["doc_id"]].append((r["piece"], r["start"], r["length"]))
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    assert by_doc.keys() == ids.keys()
    for doc, pieces in by_doc.items():
        pieces.sort()
        assert [p for p, _, _ in pieces] == list(range(len(pieces)))
        assert [s for _, s, _ in pieces] == [0, *np.cumsum([n for _, _, n in pieces])[:-1]]
        assert sum(n for _, _, n in pieces) == len(ids[doc]) and all(n == 2048 for _, _, n in pieces[1:])
    for places in by_sequence.values():
        places.sort()
        assert [o for o, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]]
        assert sum(n for _, n in places) <= 2048
    total = sum(map(len, ids.values()))
    assert len(by_sequence) <= math.ceil(total / 2048) * 1.02 + 1


def test_known_secrets(spark, folder):
    assign = re.compile(r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
    got = {r["doc_id"]: r for r in result(spark, jobs.document_secrets, folder)}
    docs = table(folder, "documents")
    assert len(got) == len(docs)
    for d in docs:
        text = d["text"] or ""
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        listed = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(spans))
        r = got[d["doc_id"]]
        assert (r["n_assign"], r["n_access"], r["n_hex"]) == tuple(sum(s[1] == k for s in spans) for k in range(3))
        assert r["base_sha256"] == sha(listed.encode())
        assert not set(filter(None, listed.split(","))) - set(r["spans"].split(","))


def test_nearest_vectors(spark, folder):
    rows = [(r["vec_id"], r["embedding"]) for r in table(folder, "embeddings")]
    rows = [(i, np.floor(np.array(v, float) * 256)) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    want = []
    for q, v in rows:
        if q % 50 == 0:
            best = sorted((-int(v @ x), i) for i, x in rows if i != q and len(x) == len(v))[:5]
            want += [(q, k, i, -s) for k, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, result(spark, jobs.nearest_vectors, folder))) == sorted(want)


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_similar_documents(spark, folder):
    prints = {d["doc_id"]: plain_fingerprint(d["text"] or "") for d in table(folder, "documents")}
    group = {doc: doc for doc in prints}
    for changed in iter(lambda: False, None):
        for a, x in prints.items():
            for b, y in prints.items():
                if group[b] < group[a] and (x ^ y).bit_count() <= 3:
                    group[a], changed = group[b], True
        if not changed:
            break
    want = [(doc, f"{p:016x}", group[doc]) for doc, p in prints.items()]
    assert sorted(map(tuple, result(spark, jobs.similar_documents, folder))) == sorted(want)


def test_held_out_languages(spark):
    lang = {d["doc_id"]: d["lang"] for d in table("sf0.01", "documents")}
    rows = result(spark, jobs.document_languages, "sf0.01")
    assert len(rows) == len(lang)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) and 0 <= r["score"] <= 1 for r in rows)
    held = [r for r in rows if r["held_out"] and lang[r["doc_id"]]]
    assert sum(r["lang_pred"] == lang[r["doc_id"]] for r in held) >= 0.98 * len(held)


def test_page_texts(spark, folder):
    from html import unescape

    got = {r["page_id"]: r for r in result(spark, jobs.page_texts, folder)}
    for p in table(folder, "pages"):
        article = re.search("<article>(.*?)(?:</article>|$)", p["html"] or "", re.DOTALL)
        text = re.sub("<b>|</b>", "", article[1] if article else "")
        want = " ".join(unescape(re.sub("<[^>]*>", " ", text)).split())
        assert (got[p["page_id"]]["text"], got[p["page_id"]]["n_chars"]) == (want, len(want))


def test_benchmark_leaks(spark, folder):
    items = [(b["item_id"], b["text"]) for b in table(folder, "benchmark") if b["text"]]
    got = {(r["doc_id"], r["item_id"]) for r in result(spark, jobs.benchmark_leaks, folder)}
    whole = {(d["doc_id"], i) for d in table(folder, "documents") for i, t in items if t in (d["text"] or "")}
    assert whole and whole <= got
    assert len({d for d, _ in got} - {d for d, _ in whole}) <= 2
