"""Order statistics with hot values, splits by time, vector search over mixed
lengths, judged guidelines and dashboard details, on rows made up for the
tests; and two jobs against their SQL."""

import datetime as dt

import numpy as np
import pytest
from oracle import assert_same_rows
from pyspark.sql import functions as F
from tablewright.ml.features import split_by_time
from tablewright.operators.aggregates import interpolated_quantiles, positions_within, rank_quantiles
from tablewright.operators.dashboard import Widget, widget_query
from tablewright.plans import flights, retrieval, reviews, tpch


@pytest.mark.parametrize("job, sql", [(tpch.order_history_dataset, tpch.ORDER_HISTORY_DATASET_SQL),
                                      (tpch.business_partners, tpch.BUSINESS_PARTNERS_SQL),
                                      (tpch.orders_by_amount_band, tpch.ORDERS_BY_AMOUNT_BAND_SQL),
                                      (reviews.product_review_counts, reviews.PRODUCT_REVIEW_COUNTS_SQL),
                                      (flights.flight_delay_training_split, flights.FLIGHT_DELAY_TRAINING_SPLIT_SQL)])
def test_jobs_match_their_sql(spark, tiny_dir, odd_dir, job, sql):
    for folder in (tiny_dir, odd_dir):
        assert_same_rows(job(spark, folder), sql, folder)


def test_quantiles_with_a_hot_value(spark):
    rng = np.random.default_rng(2)
    values = {"a": np.concatenate([np.full(3000, 7.0), rng.normal(7, 3, 3001)]), "b": rng.normal(0, 1, 50)}
    df = spark.createDataFrame([(k, float(x)) for k, xs in values.items() for x in xs], "k string, x double")
    # the hot value is one row when positions are given out
    assert positions_within(df, ["k"], "x").where("k = 'a' AND x = 7").count() == 1
    found = {r.k: (r.q1, r.q2, r.q3) for r in
             interpolated_quantiles(df, ["k"], "x", {"q1": 0.25, "q2": 0.5, "q3": 0.75}).collect()}
    for k, xs in values.items():
        assert found[k] == pytest.approx(tuple(np.quantile(xs, [0.25, 0.5, 0.75])))
    ranks = {r.probability: r.value for r in rank_quantiles(df.where("k = 'a'"), "x", [0.1, 0.5, 1.0]).collect()}
    ordered = np.sort(values["a"])
    assert ranks == {p: ordered[int(np.ceil(p * len(ordered))) - 1] for p in (0.1, 0.5, 1.0)}


def test_equal_times_share_a_split(spark):
    days = [1, 1, 1, 2, 3, 3, 4, 5, 5, 5, None]
    rows = [(None if d is None else dt.datetime(2024, 1, d),) for d in days]
    df = split_by_time(spark.createDataFrame(rows, "t timestamp_ntz"), "t", {"train": 0.6, "validation": 0.8, "test": 1})
    found = {(r.t.day if r.t else None, r.split) for r in df.collect()}
    assert found == {(1, "train"), (2, "train"), (3, "train"), (4, "validation"), (5, "validation"), (None, None)}


def test_search_of_a_stored_index(spark):
    def lengths(texts):
        return [[float(len(t)), float(t.count("a")), 0.5] if t else [0.0] * 3 for t in texts]

    documents = {"p1": "banana", "p2": "banana", "p3": "xyz", "p4": "", "p0": "aaaa"}
    index = spark.createDataFrame([(i, d, lengths([d])[0]) for i, d in documents.items()],
                                  "id string, document string, embedding array<float>")
    questions = spark.createDataFrame([(1, "banana"), (2, "banana"), (3, None), (4, "")], "request_id long, question string")
    rows = retrieval.search_index(index, questions, lambda: lengths, 3).collect()
    first = [(r.rank, r.id, r.document, r.score) for r in sorted(rows, key=lambda r: r.rank) if r.request_id == 1]
    assert first[:2] == [(1, "p1", "banana", 1.0), (2, "p2", "banana", 1.0)] and len(first) == 3
    assert {r.request_id for r in rows} == {1, 2}


def test_widget_details(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", None)], "k string, x int")
    widget = Widget("w", 1, "d", ("k",), {"n": F.count(F.lit(1))}, ("x",))
    assert sorted(map(tuple, widget_query(df, widget).collect())) == [("a", 2), ("b", 1)]
    assert sorted(map(repr, map(tuple, widget_query(df, widget, disaggregated=True).collect()))) == [
        "('a', 1)", "('a', 1)", "('b', None)"]
