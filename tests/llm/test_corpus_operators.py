"""The corpus operators on small tables made up for the tests: nulls, empty
texts, repeated rows, empty tables and columns whose names clash."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablewright.llm import (benchmarks, fingerprints, language, packing, quality, sharding, simhash,
                             toxicity, urls, warc)
from tablewright.llm.components import connected_components
from tablewright.llm.sampling import labelled_sample

# made up for the tests
DOCS = [(1, "the cat sat on the mat and looked at the moon all night", "en", 0),
        (2, "the cat sat on the mat and looked at the moon all night", "en", 0),
        (2, None, None, 1), (None, "", "en", 1), (5, "123 !!", "en", None), (6, "der Hund", "de", 2),
        (7, "x" * 300_000, "de", 3), (7, "der Hund und die Katze", None, 3)]
COLUMNS = "doc_id long, text string, lang string, size long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables with odd rows, and the same ones without any row."""
    root = tmp_path_factory.mktemp("tables")
    tables = {"documents": (DOCS, COLUMNS),
              "benchmark": ([(1, "Sat on THE mat"), (1, None), (None, "der hund"), (3, "--")],
                            "item_id long, text string"),
              "labels": ([(1, 1, 0), (1, 1, 0), (6, 0, 1), (None, 1, None)],
                         "doc_id long, quality int, toxic int"),
              "pages": ([(1, "http://A.com/x", "<p>cheap flights</p>"), (2, None, None), (3, "no address", None),
                         (3, "https://cheapflights.org?q#x", "<p>cheap flights</p>"), (None, "ftp://x\n y/z", "")],
                        "page_id long, url string, html string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/odd/{name}.parquet")
        spark.createDataFrame([], schema).write.parquet(f"{root}/empty/{name}.parquet")
    return root


JOBS = [quality.document_quality, toxicity.document_toxicity, language.document_language,
        sharding.document_shards, benchmarks.benchmark_passages, fingerprints.document_fingerprints,
        simhash.near_duplicate_documents, packing.packed_documents, urls.page_url_verdicts, warc.page_archive]


@pytest.mark.parametrize("job", JOBS)
def test_odd_rows_and_empty_tables(spark, folder, job):
    rows = job(spark, f"{folder}/odd").collect()
    keys = {r[0] for r in rows}
    assert keys == ({1, 2, 3, None} if job in (urls.page_url_verdicts, warc.page_archive) else {1, 2, 5, 6, 7, None})
    assert len(rows) >= (5 if None in keys and 3 in keys else 8)
    assert job(spark, f"{folder}/empty").collect() == []


@pytest.mark.parametrize("rows", ["odd", "empty"])
def test_pipeline_on_odd_rows(spark, folder, rows):
    docs = spark.read.parquet(f"{folder}/{rows}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, f"{folder}/{rows}")
        assert kept.columns == docs.columns
        assert kept.exceptAll(docs).isEmpty()
    corpus_pipeline.run(spark, f"{folder}/{rows}").collect()


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame(DOCS, COLUMNS)
    kept = [(r.doc_id, r.text) for r in simhash.drop_near_duplicates(docs).collect()]
    # the copy goes; the two texts without words are one group, named by 2
    assert (1, DOCS[0][1]) in kept and (2, DOCS[0][1]) not in kept
    assert len(kept) == 6 and (2, None) in kept


@pytest.mark.parametrize("largest", [1 << 16, 1])
def test_fingerprints_within_three_bits_are_linked(spark, monkeypatch, largest):
    monkeypatch.setattr(simhash, "SUBTREE_ROWS", largest)  # 1: every subtree is divided
    rng = np.random.default_rng(3)
    values = set()
    for center in rng.integers(0, 1 << 63, 40, dtype=np.uint64):
        for flips in range(12):
            bits = rng.choice(64, flips % 6, replace=False)
            values.add(int(center) ^ sum(1 << int(b) for b in bits))
    values = np.asarray(sorted(values), np.uint64)
    root = np.arange(len(values))
    for i in range(len(values)):
        for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 3):
            a, b = root[i], root[j]
            root[root == max(a, b)] = min(a, b)
    table = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    found = {r.node: r.root for r in connected_components(simhash.near_links(table)).collect()}
    groups = {}
    for v, r in zip(values.view(np.int64), root):
        groups.setdefault(r, set()).add(found.get(int(v), int(v)))
    assert all(len(g) == 1 for g in groups.values())
    assert len({next(iter(g)) for g in groups.values()}) == len(groups)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 400), (500, 500)], "a long, b long")
    found = {r.node: r.root for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(1, 201)} | {500: 400}


def test_level_rule_minimises_squared_counts():
    packer = packing.LevelPacker(16)
    rng = np.random.default_rng(1)
    for i in range(300):
        n = int(rng.integers(1, 16))
        costs = {}
        for level in [0] + [h for h in range(1, 17 - n) if packer.counts[h]]:
            counts = packer.counts.copy()
            counts[level] -= level > 0
            counts[level + n] += level + n < 16
            costs[level] = int((counts[:16] ** 2).sum())
        assert costs[packer.level_for(n)] == min(costs.values())
        list(packer.add(i, np.zeros(n, "<u4").tobytes()))


def test_encoders_agree():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        encode = packing.token_encoder(f.read())
    other = Tokenizer.from_file(path)
    other.encode_special_tokens = True
    for text in ["", " ", "a  b", "a \n b", "x  y", "it's we'LL", "日本 語です 😀", "\0a", "<|endoftext|> a"]:
        assert encode(text) == other.encode(text, add_special_tokens=False).ids


def test_long_runs_of_white_space(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    other = Tokenizer.from_file(path)
    texts = ["a" + " " * 2_000_000 + "b", "\n" * 1_000_000, " \t" * 40_000 + "c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack_documents(docs, path).orderBy("doc_id", "start").collect()
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in rows if r.doc_id == i), "<u4")
        assert ids.tolist() == other.encode(text, add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]


def test_more_than_64_languages():
    words = [f"{a}{b}" * 4 for a in "abcdefghi" for b in "jklmnopqr"]  # made up for the test
    hashes, word = language.letter_ngrams(words)
    filters = language.LanguageFilters(words, hashes, word)
    assert len(words) == 81 and filters.predict(words)[0] == words


def test_related_languages_do_not_drop_texts(spark):
    # made up for the test: six variants of one language
    docs = spark.range(30).selectExpr("id doc_id", "'the cat sat on the mat' text", "concat('en-', id % 6) lang")
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 30


def test_repeated_documents_are_sampled_once(spark):
    docs = spark.range(100).selectExpr("id % 2 doc_id", "string(id + 100) text", "1 quality")
    rows = labelled_sample(docs, docs, "quality", 10).collect()
    assert sorted(rows) == [("100", 1), ("101", 1)]


def test_toxicity_keeps_the_mix_of_all_labels(spark):
    # made up for the test: one text in eleven is labelled toxic, and nothing tells which
    docs = spark.range(2200).selectExpr("id doc_id", "'so it goes' text", "int(id % 11 = 0) toxic")
    weights = toxicity.fit_toxicity(docs, docs, per_class=200)
    assert weights.score(["so it goes", ""]).max() < toxicity.TOXIC_FROM


def test_names_are_split_into_likely_words():
    assert urls.split_words("cheapflights", {"cheap": 50, "flights": 40, "flight": 60, "s": 1}, 1000) == ["cheap", "flights"]


def test_longest_rule_wins(spark):
    hosts = [("example.com", "/en/1", "example.com/en/"), ("www.example.com", "/en/1", "www.example.com/en/"),
             ("a.example.com", "/de/", "com/"), ("com", "", None), ("xcom", "/", None), ("a.net", "/fr/x", "net/fr/")]
    df = spark.createDataFrame(hosts, "host string, path string, wanted string")
    rule = urls.matching_rule(F.col("host"), F.col("path"), urls.RULES)
    assert all(r.name == r.wanted for r in df.select("wanted", rule["name"].alias("name")).collect())
