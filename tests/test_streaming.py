import os

import pytest
from pyspark.sql import functions as F

from tablewright.streaming import ingest
from tablewright.streaming.ingest import refresh_streaming_table, refresh_with_batches


def _arrivals(spark, sf_dir, folder):
    orders = spark.read.parquet(f"{sf_dir}/order_records.parquet")
    parts = [orders.filter(F.col("orderid") % 3 == i) for i in range(3)]
    for p in parts:
        p.coalesce(1).write.mode("append").parquet(folder)
    return orders


def test_failed_batch_is_redone_without_repeats(spark, sf_dir, tmp_path):
    src, out, ckpt = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    orders = _arrivals(spark, sf_dir, src)
    marker = tmp_path / "failed_once"

    def handle(batch, batch_id):
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        if batch_id == 1 and not marker.exists():
            marker.write_text("x")
            raise RuntimeError("simulated executor loss after writing")

    with pytest.raises(Exception):
        refresh_with_batches(spark, src, "parquet", orders.schema, ckpt, handle,
                             options={"maxFilesPerTrigger": "1"})
    refresh_with_batches(spark, src, "parquet", orders.schema, ckpt, handle,
                         options={"maxFilesPerTrigger": "1"})
    got = spark.read.parquet(out).drop("batch_id")
    assert got.count() == orders.count()
    assert got.exceptAll(orders).count() == 0 and orders.exceptAll(got).count() == 0
    assert refresh_with_batches(spark, src, "parquet", orders.schema, ckpt, handle) == 0


def test_streaming_table_restart_keeps_rows_once(spark, sf_dir, tmp_path):
    src, tgt, ckpt = str(tmp_path / "src"), str(tmp_path / "tgt"), str(tmp_path / "ckpt")
    orders = _arrivals(spark, sf_dir, src)
    first = refresh_streaming_table(spark, src, "parquet", orders.schema, tgt, ckpt,
                                    options={"maxFilesPerTrigger": "1"})
    again = refresh_streaming_table(spark, src, "parquet", orders.schema, tgt, ckpt)
    assert first == orders.count() and again == 0
    out = spark.read.parquet(tgt)
    assert out.count() == orders.count()
    assert out.select("loaded_at").distinct().count() == 1
    assert os.path.isdir(ckpt)


def test_rows_are_counted_while_batches_run(spark, sf_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "SECONDS_BETWEEN_COUNTS", 0.05)
    orders = _arrivals(spark, sf_dir, str(tmp_path / "src"))
    rows = refresh_streaming_table(spark, str(tmp_path / "src"), "parquet", orders.schema, str(tmp_path / "out"),
                                   str(tmp_path / "ckpt"), options={"maxFilesPerTrigger": "1"})
    assert rows == orders.count()


def test_materialized_summary_is_stale_until_refresh(spark, sf_dir, tmp_path):
    from tablewright.plans import sales
    orders = spark.read.parquet(f"{sf_dir}/order_records.parquet")
    src, stored_path = str(tmp_path / "src"), str(tmp_path / "summary")
    orders.filter(F.col("orderid") % 2 == 0).write.parquet(src)

    def build():
        return sales.merge_monthly_partials(sales.monthly_product_partials(
            spark.read.parquet(src))).drop("amt_count")

    stored = sales.refresh_materialized(build(), stored_path)
    before = sorted(map(tuple, stored.collect()))
    orders.filter(F.col("orderid") % 2 == 1).write.mode("append").parquet(src)
    assert sorted(map(tuple, spark.read.parquet(stored_path).collect())) == before
    spark.catalog.clearCache()
    refreshed = sales.refresh_materialized(build(), str(tmp_path / "summary_v2"))
    full = sales.merge_monthly_partials(sales.monthly_product_partials(orders)).drop("amt_count")
    assert refreshed.exceptAll(full).count() == 0 and full.exceptAll(refreshed).count() == 0
    assert sorted(map(tuple, refreshed.collect())) != before
