import pytest
from pyspark.sql import functions as F

from tablewright.plans import retrieval, reviews


def test_sentiment_lexicon(spark):
    # Made-up review texts for the test.
    df = spark.createDataFrame([("Great product, love it",), ("terrible and broken",),
                                ("Kreatkrond fiorlost",), (None,),
                                ("Sehr lecker, aber enttäuscht und kaputt",), ("Très bon",),
                                ("Llegó roto",)], "review string")
    label, score = reviews.sentiment_by_lexicon("review")
    out = [(r.s, r.n) for r in df.select(label.alias("s"), score.alias("n")).collect()]
    assert out == [("positive", 2), ("negative", -2), ("neutral", 0), (None, None),
                   ("negative", -1), ("positive", 1), ("negative", -1)]


def test_review_sentiment_rows(spark, sf_dir):
    out = reviews.review_sentiment(spark, sf_dir)
    src = spark.read.parquet(f"{sf_dir}/product_reviews.parquet")
    assert out.count() == src.count()
    assert {r.sentiment for r in out.select("sentiment").distinct().collect()} <= {
        "positive", "neutral", "negative", None}


def test_entities(spark):
    # Made-up text with invented contact details for the test.
    df = spark.createDataFrame([("Write to a.b@shop.example or call 555-123-4567 about "
                                 "PRD-000042, paid $19.99 https://x.example/p",)], "review string")
    r = reviews.extract_entities(df, "review").first()
    assert r.emails == ["a.b@shop.example"] and r.phones == ["555-123-4567"]
    assert r.product_ids == ["PRD-000042"] and r.amounts == ["$19.99"]
    assert r.urls == ["https://x.example/p"]


def test_pair_similarity_and_relevance(spark, sf_dir):
    sim = retrieval.review_pair_similarity(spark, sf_dir)
    assert sim.count() == spark.read.parquet(f"{sf_dir}/product_reviews.parquet").count()
    assert sim.filter((F.col("similarity") < -1e-9) | (F.col("similarity") > 1 + 1e-9)).count() == 0
    rel = retrieval.response_relevance(spark, sf_dir)
    assert rel.count() == spark.read.parquet(f"{sf_dir}/agent_traces.parquet").count()


def test_sentiment_by_product_brute_force(spark, sf_dir):
    import collections

    import regex
    lex = dict(reviews.SENTIMENT_LEXICON)
    expected = collections.Counter()
    for r in spark.read.parquet(f"{sf_dir}/product_reviews.parquet").collect():
        if r.review is None:
            expected[(r.productid, None)] += 1
            continue
        score = sum(lex.get(w, 0) for w in regex.split(r"[^\p{L}\p{N}]+", r.review.lower()))
        label = "positive" if score > 0 else "negative" if score < 0 else "neutral"
        expected[(r.productid, label)] += 1
    got = {(r.productid, r.sentiment): r.reviews
           for r in reviews.review_sentiment_by_product(spark, sf_dir).collect()}
    assert got == dict(expected)
