"""The corpus jobs over the sample tables: held-out accuracy of the fitted
models, exact results where a plain Python version can state them."""

import hashlib
import re
import zlib

import pytest

from tablewright.llm import (benchmarks, fingerprints, language, packing, quality, sharding, simhash,
                             toxicity, urls, warc)
from tablewright.session import load

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, sf_dir):
    return sf_dir.replace("sf0.01", request.param)


def test_quality_on_held_out_labels(spark, sf_dir):
    rows = quality.document_quality(spark, sf_dir).join(load(spark, sf_dir, "labels"), "doc_id").collect()
    held = [r for r in rows if r.held_out]
    assert held and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert sum(r.predicted == r.quality for r in held) > 0.9 * len(held)


def test_toxicity_on_held_out_labels(spark, sf_dir):
    rows = toxicity.document_toxicity(spark, sf_dir).join(load(spark, sf_dir, "labels"), "doc_id").collect()
    clean = [r for r in rows if r.held_out and not r.toxic]
    toxic, others = ([r.score for r in rows if r.held_out and r.toxic == y] for y in (1, 0))
    assert sum(r.predicted for r in clean) < 0.05 * len(clean)
    assert sum(toxic) / len(toxic) > 2 * sum(others) / len(others)


def test_language_on_held_out_documents(spark, tables):
    rows = language.document_language(spark, tables).join(
        load(spark, tables, "documents").select("doc_id", "lang", "text"), "doc_id").collect()
    held = [r for r in rows if r.held_out and r.lang and r.text]
    assert sum(r.lang_pred == r.lang for r in held) > 0.97 * len(held)
    assert all((r.lang_pred == "und") == (not any(map(str.isalpha, r.text or ""))) for r in rows)


def test_shards_are_contiguous_and_balanced(spark, tables):
    rows = sharding.document_shards(spark, tables).toPandas().sort_values(["shard", "slot"])
    by_shard = rows.groupby("shard")
    assert (by_shard.cumcount() == rows["slot"]).all()
    assert rows["doc_id"].dropna().is_monotonic_increasing
    share = rows["size"].sum() / 40
    assert (by_shard["size"].sum() - share).abs().max() <= rows["size"].max()


def test_passages_match_a_plain_search(spark, tables):
    windows = {}
    for item in load(spark, tables, "benchmark").collect():
        words = WORD.findall(lower(item.text))
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i:i + n]), set()).add(str(item.item_id))
    wanted = []
    for doc in load(spark, tables, "documents").collect():
        words, hit, items = WORD.findall(lower(doc.text)), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if found := windows.get(tuple(words[i:i + n])):
                    hit |= set(range(i, i + n))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        wanted.append((doc.doc_id, len(words), len(hit), len(items), digest, bool(hit)))
    got = [tuple(r) for r in benchmarks.benchmark_passages(spark, tables).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, wanted))
    assert any(r[-1] for r in got)


def test_edited_copies_and_likeness(spark, sf_dir):
    docs = sorted((r.doc_id, r.text or "") for r in load(spark, sf_dir, "documents").collect())
    rows = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, sf_dir).collect()}

    def shingles(text):
        words = WORD.findall(lower(text))
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}

    errors = []
    for (key, text), (_, following) in zip(docs, docs[1:] + docs[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert rows[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b = shingles(text), shingles(edited)
        errors.append(rows[key].near_edited - len(a & b) / len(a | b))
    assert abs(sum(errors) / len(errors)) < 0.02 and max(map(abs, errors)) < 0.25


def test_near_duplicates_match_all_pairs(spark, tables):
    rows = simhash.near_duplicate_documents(spark, tables).toPandas()
    values = sorted({int(f, 16) for f in rows["fingerprint"]})
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(values):
        for b in values[i + 1:]:
            if (a ^ b).bit_count() <= 3:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    group = rows["fingerprint"].map(lambda f: find(int(f, 16)))
    wanted = rows.groupby(group)["doc_id"].transform("min")
    assert (rows["component_id"].fillna(-1) == wanted.fillna(-1)).all()


def test_archive_round_trip(spark, tables, tmp_path):
    pages = load(spark, tables, "pages").select("page_id", "url", "html")
    warc.write_archive(warc.mark_revisits(pages), f"file://{tmp_path}/archive", file_bytes=50_000)
    assert len(list((tmp_path / "archive").glob("*.warc.gz"))) > 1
    rows = warc.read_archive(spark, f"file://{tmp_path}/archive").collect()
    stored = {r.payload_digest: bytes(r.payload) for r in rows if r.record_type == "response"}
    got = sorted((r.page_id or "", stored[r.payload_digest]) for r in rows)
    assert got == sorted((str(p.page_id) if p.page_id is not None else "", (p.html or "").encode())
                         for p in pages.collect())


def test_equal_pages_give_equal_archives(spark, tables, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "RANGE_BYTES", 200_000)
    pages = load(spark, tables, "pages").select("page_id", "url", "html")
    pages = pages.unionByName(pages.limit(3))  # repeated rows
    digests = []
    for name, rows in (("a", pages), ("b", pages.repartition(7).orderBy("html"))):
        manifest = warc.write_archive(warc.mark_revisits(rows), f"file://{tmp_path}/{name}", file_bytes=50_000)
        digests.append(sorted(tuple(r) for r in manifest.collect()))
    assert digests[0] == digests[1] and len(digests[0]) > 4
    ids = []
    for file in (tmp_path / "a").glob("*.warc.gz"):
        with file.open("rb") as stream:
            ids += [headers["WARC-Record-ID"] for headers, _ in warc.decode_records(stream)]
    assert len(ids) == len(set(ids)) == pages.count()


def test_revisits_match_a_plain_version(spark, tables):
    pages = load(spark, tables, "pages").select("page_id", "html").collect()
    largest = {}
    for page in pages:
        if page.page_id is not None:
            largest[page.html or ""] = max(page.page_id, largest.get(page.html or "", page.page_id))
    wanted = []
    for page in pages:
        kept = largest.get(page.html or "")
        revisit = kept is not None and kept != page.page_id
        wanted.append((page.page_id, len((page.html or "").encode()), "revisit" if revisit else "response", kept if revisit else None))
    found = [(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.page_archive(spark, tables).collect()]
    assert sorted(map(repr, found)) == sorted(map(repr, wanted))


def test_addresses(spark, tables):
    rows = urls.page_url_verdicts(spark, tables).collect()
    pages = load(spark, tables, "pages").collect()
    parts = [re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", p.url or "") for p in pages]
    wanted = [(p.page_id, lower(m[1]) if m else "", m[2] if m else "") for p, m in zip(pages, parts)]
    assert sorted(map(repr, wanted)) == sorted(repr((r.page_id, r.host, r.path)) for r in rows)
    for r in rows:
        if r.rule is not None:
            assert r.verdict == ("allow" if r.rule in ("com/", "www.example.com/en/") else "block")
        assert r.verdict in ("allow", "block")


def test_packed_tokens(spark, sf_dir):
    import os

    import numpy as np
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r.doc_id: r.text for r in load(spark, sf_dir, "documents").collect()}
    rows = packing.packed_documents(spark, sf_dir).toPandas().sort_values(["sequence_id", "offset"])
    sizes = rows.groupby("sequence_id")["length"]
    assert (sizes.cumsum() - rows["length"] == rows["offset"]).all() and sizes.sum().max() <= 2048
    assert sizes.sum().sum() > 0.98 * 2048 * sizes.ngroups
    for key, pieces in rows.sort_values(["doc_id", "start"]).groupby("doc_id"):
        ids = np.asarray(tokenizer.encode(texts[key], add_special_tokens=False).ids + [1], "<u4")
        assert (pieces["length"].cumsum() - pieces["length"] == pieces["start"]).all()
        assert pieces["length"].sum() == len(ids) == pieces["doc_tokens"].iloc[0]
        for p in pieces.itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes())
