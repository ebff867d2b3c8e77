"""Tables that are brought up to date run by run. All rows and files here are
made up for the tests."""

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType
from tablewright.sources.files import read_with_rescue
from tablewright.sources.loads import load_merge_schema, read_merged
from tablewright.streaming.ingest import numbered_batches


def test_a_run_that_the_manifest_does_not_list_is_repeated(spark, tmp_path):
    for name, text in (("a", '{"x": 1}\n{"x": 2}\n'), ("b", '{"x": 3, "y": "new"}\n')):
        (tmp_path / f"{name}.json").write_text(text)
    target, files = f"{tmp_path}/t", [f"{tmp_path}/a.json", f"{tmp_path}/b.json"]
    assert load_merge_schema(spark, files[:1], "json", target) == 2
    # what a run leaves that stopped between its data and the manifest
    spark.read.json(files[1]).write.parquet(f"{target}/data/run-stopped")
    assert load_merge_schema(spark, files, "json", target) == 1
    assert load_merge_schema(spark, files, "json", target) == 0
    rows = [(r.x, r.y) for r in read_merged(spark, target).collect()]
    assert len(rows) == 3 and set(rows) == {(1, None), (2, None), (3, "new")}


def test_broken_records_keep_their_text(spark, tmp_path):
    (tmp_path / "r.json").write_text('{"a": "1", "b": "x"}\n{"a": broken\n')
    rows = read_with_rescue(spark, str(tmp_path / "r.json"), StructType().add("a", IntegerType())).collect()
    assert {(r.a, r._rescued_data) for r in rows} == {(1, '{"b":"x"}'), (None, '{"a": broken')}


def test_a_stopped_batch_is_replaced(spark, tmp_path):
    rows = spark.range(10)
    numbered_batches(f"{tmp_path}/t", 1)(rows.where("id < 3"), 0)
    numbered_batches(f"{tmp_path}/t", 2)(rows, 0)
    stored = spark.read.parquet(f"{tmp_path}/t")
    assert stored.count() == 10 and stored.where(F.col("refresh") != 2).isEmpty()
