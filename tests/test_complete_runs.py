"""Loads, parser and model calls that must neither skip nor repeat work. All
files, documents and prompts here are made up for the tests."""

import os
import random
import time

from pyspark.sql import functions as F
from tablewright.functions.columns import mask_personal_data, strict_json
from tablewright.operators.relational import global_rank_desc
from tablewright.sources.loads import load_new_files
from tablewright.streaming.ingest import refresh_streaming_table, table_source


def put(folder, name, text, days_old):
    path = folder / name
    path.write_text(text)
    at = time.time() - days_old * 86400
    os.utime(path, (at, at))


def test_old_and_changed_files_load_once(spark, tmp_path):
    source = tmp_path / "in"
    source.mkdir()

    def load():
        return load_new_files(spark, str(source), "csv", "a int", f"{tmp_path}/out", f"{tmp_path}/progress")

    put(source, "a.csv", "1\n2\n", 30)
    put(source, "b.csv", "3\n", 0)
    assert load() == 3
    put(source, "late.csv", "4\n5\n", 20)
    assert load() == 2
    put(source, "a.csv", "1\n2\n9\n", 1)
    assert load() == 0


def test_stream_reads_a_table_of_several_files(spark, tmp_path):
    spark.range(100).repartition(4).write.parquet(f"{tmp_path}/t.parquet")
    refresh_streaming_table(spark, table_source(str(tmp_path), "t"), "parquet", "id long", f"{tmp_path}/out",
                            f"{tmp_path}/progress")
    assert spark.read.parquet(f"{tmp_path}/out").count() == 100


def test_json_with_other_text_behind_it_is_invalid(spark):
    texts = ['{"a": 1}', ' [1, 2] ', '"x"', "null", '{"a": 1} and more', "[1,2] junk", "1, 2", '{"a":1}] x', "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(strict_json("t").isNotNull()).collect()] == [True] * 4 + [False] * 6


def test_addresses_with_accents_are_masked(spark):
    df = spark.createDataFrame([("write to josé.ñandú@correo-é.example now",)], "t string")
    assert df.select(mask_personal_data("t")[0]).first()[0] == "write to [EMAIL] now"


def test_ranks_keep_rows_whose_value_changes_when_recomputed(spark):
    draw = F.udf(lambda: random.random(), "double").asNondeterministic()
    assert global_rank_desc(spark.range(50).withColumn("v", draw()), "v", "r").count() == 50
