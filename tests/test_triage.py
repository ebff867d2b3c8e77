import os

import pytest

from tablewright.plans import reviews as review_jobs
from tablewright.streaming import triage

REVIEWS = "review_id bigint, review_date date, customer_id bigint, productid string, lang string, review string"
REVIEWERS = "customer_id bigint, firstname string, lastname string, order_count int"


@pytest.fixture
def refresh(spark, tmp_path):
    """Lands reviewers and refreshes the triage. The reviews are made up for the
    test: two rows are equal, one has no text and one no customer."""
    rows = [(1, None, 1, "P", "en", "Broken"), (1, None, 1, "P", "en", "Broken"), (2, None, 2, "P", "en", None),
            (3, None, None, "P", "en", "Late"), (4, None, 2, "P", "en", "Late"), (5, None, 9, "P", "en", "Late")]
    spark.createDataFrame(rows, REVIEWS).write.parquet(f"{tmp_path}/reviews")

    annotation = '{"product_name": "Lamp", "entity_sentiment": "NEGATIVE", "followup": "Y", "followup_reason": "refund"}'

    def reply(prompts):
        return [annotation if p.startswith("Read the customer review") else "Sorry." for p in prompts]

    def run(*customers):
        people = [(c, "Ann", None, None) for c in customers]
        spark.createDataFrame(people, REVIEWERS).write.mode("append").parquet(f"{tmp_path}/reviewers")
        answers = triage.refresh_review_triage(
            spark, f"{tmp_path}/reviews", spark.read.parquet(f"{tmp_path}/reviews").schema, f"{tmp_path}/reviewers",
            spark.read.parquet(f"{tmp_path}/reviewers").schema, f"{tmp_path}/triage", lambda: reply)
        return sorted((r.review_id, r.response_draft) for r in answers.collect())

    return run


def test_drafts_read_a_computed_batch(refresh, monkeypatch):
    batches, draft = [], review_jobs.draft_replies

    def watched(batch, *args):
        batches.append((batch, batch.storageLevel.useDisk, batch.storageLevel.useMemory))
        return draft(batch, *args)

    monkeypatch.setattr(review_jobs, "draft_replies", watched)
    assert refresh(1, None) == [(1, "Sorry.")]
    assert refresh(2) == [(1, "Sorry."), (2, None), (4, "Sorry.")]
    assert [b[1:] for b in batches] == [(True, False)] * 2
    assert not any(b[0].storageLevel.useDisk for b in batches)  # let go afterwards


def stores(tmp_path):
    """Names of the databases in the first partition of the join's state."""
    return {d for d in os.listdir(f"{tmp_path}/triage/_checkpoints/join/state/0/0") if d.startswith(("left", "right"))}


def test_join_tables_share_a_store(spark, refresh, tmp_path):
    before = spark.conf.get(triage.JOIN_FORMAT_KEY)
    refresh(1)
    assert refresh(2) == [(1, "Sorry."), (2, None), (4, "Sorry.")]
    assert not stores(tmp_path)
    assert spark.conf.get(triage.JOIN_FORMAT_KEY) == before


def test_join_state_of_the_earlier_format_goes_on(spark, refresh, tmp_path):
    spark.conf.set(triage.STATE_PROVIDER_KEY, triage.ROCKSDB_PROVIDER)  # the session's choice: its format stays
    try:
        assert refresh(1) == [(1, "Sorry.")]
    finally:
        spark.conf.unset(triage.STATE_PROVIDER_KEY)
    assert len(stores(tmp_path)) == 4
    assert refresh(2) == [(1, "Sorry."), (2, None), (4, "Sorry.")]
