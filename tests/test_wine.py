import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from tablewright.ml import features, models
from tablewright.plans import wine

CASES = [
    (wine.wine_describe, wine.WINE_DESCRIBE_SQL),
    (wine.wine_profile, wine.WINE_PROFILE_SQL),
    (wine.wine_alcohol_band, wine.WINE_ALCOHOL_BAND_SQL),
    (wine.color_ordinal_encoding, wine.COLOR_ORDINAL_ENCODING_SQL),
    (wine.wine_feature_table, wine.WINE_FEATURE_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, job, sql, which):
    d = sf_dir if which == "sf" else odd_dir
    assert_same_rows(job(spark, d), sql, d)


def test_split_is_stable_and_complete(spark, sf_dir):
    w = spark.read.parquet(f"{sf_dir}/wine_samples.parquet")
    a = wine.wine_split(w).select("wine_id", "split")
    b = wine.wine_split(w.repartition(7).orderBy(F.rand(3))).select("wine_id", F.col("split").alias("s2"))
    j = a.join(b, "wine_id")
    assert j.count() == w.count()
    assert j.filter(F.col("split") != F.col("s2")).count() == 0
    other = wine.wine_split(w, seed=7).select("wine_id", F.col("split").alias("s3"))
    assert a.join(other, "wine_id").filter(F.col("split") != F.col("s3")).count() > 0


def test_split_shares_on_large_input(spark):
    df = spark.range(200000).withColumnRenamed("id", "k")
    out = features.split_by_key(df, "k", {"train": 0.6, "validation": 0.2, "test": 0.2}, 42)
    shares = {r.split: r["count"] / 200000 for r in out.groupBy("split").count().collect()}
    assert abs(shares["train"] - 0.6) < 0.01 and abs(shares["test"] - 0.2) < 0.01


def test_feature_table_rejects_bad_keys(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0)], "wine_id long, x double")
    with pytest.raises(ValueError):
        features.validate_keys(df, ["wine_id"])
    df = spark.createDataFrame([(None, 1.0)], "wine_id long, x double")
    with pytest.raises(ValueError):
        features.validate_keys(df, ["wine_id"])


def test_forest_beats_majority(spark, sf_dir):
    preds = wine.wine_quality_forest(spark, sf_dir).cache()
    w = wine.wine_split(spark.read.parquet(f"{sf_dir}/wine_samples.parquet"))
    majority = (w.filter(F.col("split") == "train").groupBy("quality").count()
                .orderBy(F.col("count").desc(), "quality").first().quality)
    base = preds.withColumn("prediction", F.lit(majority))
    f1 = models.macro_f1(preds, "quality").first().macro_f1
    f1_base = models.macro_f1(base, "quality").first().macro_f1
    acc = preds.filter(F.col("quality") == F.col("prediction")).count() / preds.count()
    acc_base = base.filter(F.col("quality") == F.col("prediction")).count() / preds.count()
    assert f1 >= f1_base + 0.1, (f1, f1_base)
    assert acc > acc_base


def test_regression_beats_mean(spark, sf_dir):
    preds = wine.wine_quality_regression(spark, sf_dir)
    w = wine.wine_split(spark.read.parquet(f"{sf_dir}/wine_samples.parquet"))
    mean = w.filter(F.col("split") == "train").agg(F.avg("quality")).first()[0]
    err = models.rmse(preds, "quality").first().rmse
    base = models.rmse(preds.withColumn("prediction", F.lit(mean)), "quality").first().rmse
    assert err <= 0.85 * base, (err, base)


def test_batch_scoring_matches_training(spark, sf_dir, tmp_path):
    preds, path = wine.train_quality_forest(spark, sf_dir, str(tmp_path / "m"))
    scored = wine.score_samples(spark, path, spark.read.parquet(f"{sf_dir}/wine_samples.parquet"))
    j = preds.join(scored.withColumnRenamed("prediction", "p2"), "wine_id")
    assert j.count() == preds.count()
    assert j.filter(F.col("prediction") != F.col("p2")).count() == 0


def test_model_search_picks_by_validation(spark, sf_dir):
    runs = wine.wine_model_search(spark, sf_dir, budget_seconds=0).collect()
    assert len({r.family for r in runs}) >= 2
    chosen = [r for r in runs if r.chosen]
    assert len(chosen) == 1
    best = sorted(runs, key=lambda r: (-r.validation_f1, r.run_id))[0]
    assert chosen[0].run_id == best.run_id


def test_model_search_quality_bar(spark, sf_dir):
    forest = models.macro_f1(wine.wine_quality_forest(spark, sf_dir), "quality").first().macro_f1
    runs = wine.wine_model_search(spark, sf_dir).collect()
    chosen = [r for r in runs if r.chosen][0]
    assert chosen.test_f1 >= forest - 0.05
    assert chosen.validation_f1 == max(r.validation_f1 for r in runs)


def test_metrics_run_the_model_once(spark):
    """Each row is predicted once, however often the metrics read the counts."""
    calls = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def predict(i):
        calls.add(1)
        return i % 3

    rows = spark.range(60).select((F.col("id") % 2).alias("label"), predict("id").alias("prediction"))
    for done, metric in enumerate((models.macro_f1, models.class_metrics), 1):
        assert metric(rows).count() and calls.value == 60 * done
