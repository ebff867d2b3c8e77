"""Running summaries and customer histories against a full recomputation."""

import os
import random

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from tablewright.plans import customers


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customer_history(spark, sf_dir, folder):
    path = os.path.join(os.path.dirname(sf_dir), folder)
    assert_same_rows(customers.customer_history(spark, path), customers.CUSTOMER_HISTORY_SQL, path)


def test_any_order_of_changes_gives_the_full_result(spark, tmp_path):
    rng = random.Random(4)
    feed, schema = [], ("customer_id long, name string, email string, address string, city string, state string, "
                        "zip_code string, operation string, timestamp long, loyalty_tier string, batch_file string")
    previous = None
    for run in range(6):
        # made up for the test; the last run brings nothing new
        new = [(rng.randrange(8), None, "e", "a", None, rng.choice(["NY", "ny", None]), None,
                rng.choice(["new", " UPDATE", "DELETE", "Delete", None, "x"]), rng.randrange(40), None, "f")
               for _ in range(12)] if run < 5 else feed[:5]
        feed += new
        target = f"{tmp_path}/{run}"
        found = customers.refresh_customers_per_state(previous, target, spark.createDataFrame(new, schema))
        latest = {}
        for row in feed:
            rank = {"NEW": 1, "UPDATE": 2, "DELETE": 3}.get((row[7] or "").strip().upper())
            if rank:
                latest[row[0]] = max(latest.get(row[0], (-1, 0, "")), (row[8], rank, row[5] or ""))
        wanted = {}
        for at, rank, state in latest.values():
            if rank < 3:
                wanted.setdefault(state, []).append(at)
        assert {r.state or "": (r.customers, r.first_change, r.last_change) for r in found.collect()} == {
            state: (len(times), min(times), max(times)) for state, times in wanted.items()}
        previous = target


def test_empty_feed(spark, tmp_path, sf_dir):
    feed = spark.read.parquet(f"{sf_dir}/customer_feed.parquet").where(F.lit(False))
    assert customers.refresh_customers_per_state(None, f"{tmp_path}/a", feed).collect() == []
