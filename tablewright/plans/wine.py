"""Wine lab jobs: profiling, features, splits, training and scoring.

Training and scoring run as MLlib jobs on the cluster; the models are saved
to a path under the shared checkpoint folder and loaded back for scoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.ml import features, models
from tablewright.operators import aggregates as agg
from tablewright.operators.relational import scalar
from tablewright.session import configure, load, scratch_path, write_table

# The eleven lab measurements.
MEASUREMENTS = ["fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar",
                "chlorides", "free_sulfur_dioxide", "total_sulfur_dioxide", "density", "ph",
                "sulphates", "alcohol"]
# Color codes for the ordinal encoding.
COLOR_CODES = {"white": 0, "red": 1}
TRAIN_TEST = {"train": 0.8, "test": 0.2}
TRAIN_VALIDATION_TEST = {"train": 0.6, "validation": 0.2, "test": 0.2}
SEED = 42


def _wine(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return load(spark, data_dir, "wine_samples")


def wine_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min and max of every measurement."""
    return agg.describe_columns(_wine(spark, data_dir), MEASUREMENTS + ["quality"])


WINE_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min_value, CAST(max({c}) AS DOUBLE) AS max_value FROM wine_samples"
    for c in MEASUREMENTS + ["quality"])


def wine_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data profile of every column of the lab table."""
    return agg.profile_columns(_wine(spark, data_dir), MEASUREMENTS + ["quality"], ["color"])


WINE_PROFILE_SQL = " UNION ALL ".join(
    [f"SELECT '{c}' AS column_name, 'numeric' AS kind, count(*) - count({c}) AS null_count, "
     f"count(DISTINCT {c}) AS distinct_count, avg({c}) AS mean, CAST(min({c}) AS DOUBLE) AS min_value, "
     f"quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, "
     f"quantile_cont({c}, 0.75) AS q3, CAST(max({c}) AS DOUBLE) AS max_value, NULL::VARCHAR AS top_value "
     f"FROM wine_samples" for c in MEASUREMENTS + ["quality"]]
    + ["SELECT 'color', 'categorical', count(*) - count(color), count(DISTINCT color), NULL, NULL, "
       "NULL, NULL, NULL, NULL, (SELECT color FROM wine_samples WHERE color IS NOT NULL "
       "GROUP BY color ORDER BY count(*) DESC, color LIMIT 1) FROM wine_samples"])


def alcohol_bands(wine: DataFrame) -> DataFrame:
    """Low up to Q1, Average strictly between Q1 and Q3, High otherwise
    (NULL included); quartiles are data values at rank ceil(p*n)."""
    q = agg.rank_quantiles(wine, "alcohol", [0.25, 0.75])
    q1 = scalar(q.filter(F.col("probability") == 0.25).select("value"), "double")
    q3 = scalar(q.filter(F.col("probability") == 0.75).select("value"), "double")
    band = (F.when(F.col("alcohol") <= q1, F.lit("Low"))
            .when((F.col("alcohol") > q1) & (F.col("alcohol") < q3), F.lit("Average"))
            .otherwise(F.lit("High")))
    return wine.select("wine_id", "alcohol", band.alias("alcohol_band"))


def wine_alcohol_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alcohol banded Low, Average or High by its quartiles."""
    return alcohol_bands(_wine(spark, data_dir))


WINE_ALCOHOL_BAND_SQL = """
WITH v AS (SELECT alcohol, row_number() OVER (ORDER BY alcohol) AS rn, count(*) OVER () AS n
           FROM wine_samples WHERE alcohol IS NOT NULL),
q AS (SELECT max(CASE WHEN rn = greatest(ceil(0.25 * n), 1) THEN alcohol END) AS q1,
             max(CASE WHEN rn = greatest(ceil(0.75 * n), 1) THEN alcohol END) AS q3 FROM v)
SELECT wine_id, alcohol,
       CASE WHEN alcohol <= q1 THEN 'Low' WHEN alcohol > q1 AND alcohol < q3 THEN 'Average'
            ELSE 'High' END AS alcohol_band
FROM wine_samples, q
"""


def color_ordinal_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wine color as a number by the explicit mapping."""
    return _wine(spark, data_dir).select(
        "wine_id", "color", features.encode_ordinal("color", COLOR_CODES).cast("int").alias(
            "color_code"))


COLOR_ORDINAL_ENCODING_SQL = """
SELECT wine_id, color, CASE color WHEN 'white' THEN 0 WHEN 'red' THEN 1 END AS color_code
FROM wine_samples
"""


def wine_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the measurements and is_red under the validated key wine_id,
    then backfills so2_ratio by a left join into a new snapshot table."""
    wine = _wine(spark, data_dir)
    base = wine.select("wine_id", *MEASUREMENTS, features.encode_ordinal(
        "color", COLOR_CODES).cast("int").alias("is_red"))
    root = scratch_path(spark, "wine_features")
    db = "wine_features_" + root.rsplit("-", 1)[-1]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root}/db'")
    stored = features.create_feature_table(
        spark, base, f"{db}.wine_features_v1", f"{root}/v1", ["wine_id"],
        "Lab measurements of wine samples with a red-wine flag", {"source": "wine_samples",
                                                                 "label_excluded": "quality"})
    derived = wine.select("wine_id", F.try_divide(F.col("free_sulfur_dioxide"),
                                                  F.col("total_sulfur_dioxide")).alias("so2_ratio"))
    backfilled = features.add_features(stored, derived, ["wine_id"], ["so2_ratio"])
    return features.create_feature_table(
        spark, backfilled, f"{db}.wine_features_v2", f"{root}/v2", ["wine_id"],
        "Lab measurements of wine samples with a red-wine flag and SO2 ratio",
        {"source": "wine_samples", "label_excluded": "quality"})


WINE_FEATURE_TABLE_SQL = """
SELECT wine_id, fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides,
       free_sulfur_dioxide, total_sulfur_dioxide, density, ph, sulphates, alcohol,
       CASE color WHEN 'white' THEN 0 WHEN 'red' THEN 1 END AS is_red,
       CASE WHEN total_sulfur_dioxide = 0 THEN NULL
            ELSE free_sulfur_dioxide / total_sulfur_dioxide END AS so2_ratio
FROM wine_samples
"""


def wine_split(wine: DataFrame, fractions=None, seed: int = SEED) -> DataFrame:
    """Adds the seeded split of each sample."""
    return features.split_by_key(wine, "wine_id", fractions or TRAIN_TEST, seed)


def wine_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seeded 80/20 split of the samples."""
    return wine_split(_wine(spark, data_dir)).select("wine_id", "split")


def _with_color(wine: DataFrame) -> DataFrame:
    return wine.withColumn("is_red", features.encode_ordinal("color", COLOR_CODES).cast("double"))


def train_quality_forest(spark: SparkSession, data_dir: str, model_path: str
                         ) -> tuple[DataFrame, str]:
    """Fits the seeded 100-tree forest on the train split, saves it, and
    returns the test predictions."""
    split = wine_split(_with_color(_wine(spark, data_dir)))
    model = models.train_classifier(split.filter(F.col("split") == "train"), MEASUREMENTS,
                                    ["is_red"], "quality")
    models.save_model(model, model_path)
    preds = models.predict(model, split.filter(F.col("split") == "test"), MEASUREMENTS,
                           ["wine_id", "quality"])
    return preds, model_path


def wine_quality_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions of the seeded 100-tree forest (the model is saved)."""
    preds, _ = train_quality_forest(spark, data_dir, scratch_path(spark, "wine_forest_model"))
    return preds


def wine_quality_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions of a 100-tree forest regressor of the quality grade."""
    split = wine_split(_with_color(_wine(spark, data_dir)))
    model = models.train_regressor(split.filter(F.col("split") == "train"), MEASUREMENTS,
                                   ["is_red"], "quality")
    return models.predict(model, split.filter(F.col("split") == "test"), MEASUREMENTS,
                          ["wine_id", "quality"], as_int=False)


def score_samples(spark: SparkSession, model_path: str, wine: DataFrame) -> DataFrame:
    """Loads a saved quality model and scores every sample; the label is
    not read."""
    model = models.load_model(model_path)
    return models.predict(model, _with_color(wine.drop("quality")), MEASUREMENTS, ["wine_id"])


def wine_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every sample with the saved forest."""
    _, path = train_quality_forest(spark, data_dir, scratch_path(spark, "wine_forest_model"))
    return score_samples(spark, path, _wine(spark, data_dir))


def wine_model_search(spark: SparkSession, data_dir: str, budget_seconds: float = 600.0
                      ) -> DataFrame:
    """Model search on a 0.6/0.2/0.2 split; the chosen model is saved."""
    split = wine_split(_with_color(_wine(spark, data_dir)), TRAIN_VALIDATION_TEST)
    split = write_table(split, scratch_path(spark, "wine_search_split"))
    table, best, _ = models.select_classifier(split, MEASUREMENTS, ["is_red"], "quality",
                                              budget_seconds)
    models.save_model(best, scratch_path(spark, "wine_search_chosen_model"))
    return table.select("run_id", "family", "validation_f1", "test_f1", "chosen")
