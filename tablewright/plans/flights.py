"""Flight-log jobs: validation, cleaning, delay summaries and surrogate keys.

The raw log carries numbers as text ('NA', '12.0', ' 845', '2400'), so every
cast is a ``try_cast`` behind a strict integer pattern and invalid values
become NULL or drop the row instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import (DELAY_BAND_OTHERWISE, DELAY_BANDS, band,
                                           round_half_up, strict_int, timestamp_from_hhmm)
from tablewright.ml.features import split_by_time
from tablewright.operators import quality
from tablewright.session import configure, load, scratch_path, write_table

TEXT_INT_COLUMNS = ["crs_elapsed_time", "dep_time", "actual_elapsed_time", "arr_delay"]


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return load(spark, data_dir, "flight_records")


def clean_flights_frame(raw: DataFrame, keep_arr_delay: bool = False) -> DataFrame:
    """Drops rows with a missing schedule or an invalid clock, duration or
    delay; derives the departure timestamp, the elapsed-time difference and
    the delay band."""
    dep = strict_int("dep_time")
    actual = strict_int("actual_elapsed_time")
    delay = strict_int("arr_delay")
    valid = (F.col("crs_elapsed_time").isNotNull() & dep.isNotNull() & actual.isNotNull()
             & delay.isNotNull())
    cols = [
        "flight_num", "carrier", "origin", "dest",
        timestamp_from_hhmm("year", "month", "day_of_month", dep).alias("flight_datetime"),
        (actual - F.col("crs_elapsed_time")).cast("int").alias("elapsed_time_diff"),
        band(delay, DELAY_BANDS, DELAY_BAND_OTHERWISE).alias("delay_category"),
    ]
    if keep_arr_delay:
        cols.append(delay.alias("arr_delay"))
    return raw.filter(valid).select(*cols)


def clean_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid flight rows with departure time, duration difference and delay band."""
    return clean_flights_frame(_flights(spark, data_dir))


def _valid_int_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '\\s*[+-]?[0-9]+\\s*') "
            f"THEN TRY_CAST(trim({c}) AS INTEGER) END")


CLEAN_FLIGHT_RECORDS_SQL = f"""
WITH v AS (SELECT *, {_valid_int_sql('dep_time')} AS dep,
                  {_valid_int_sql('actual_elapsed_time')} AS actual,
                  {_valid_int_sql('arr_delay')} AS delay FROM flight_records)
SELECT flight_num, carrier, origin, dest,
       CASE WHEN dep >= 0 AND dep < 2400 AND dep % 100 < 60
            THEN TRY(make_timestamp(year, month, day_of_month, dep // 100, dep % 100, 0)) END
         AS flight_datetime,
       CAST(actual - crs_elapsed_time AS INTEGER) AS elapsed_time_diff,
       CASE WHEN delay <= 0 THEN 'On Time' WHEN delay <= 15 THEN 'Slight Delay'
            WHEN delay <= 60 THEN 'Moderate Delay' ELSE 'Severe Delay' END AS delay_category
FROM v WHERE crs_elapsed_time IS NOT NULL AND dep IS NOT NULL AND actual IS NOT NULL
  AND delay IS NOT NULL
"""


def flight_delay_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded delay and duration measures per carrier and origin."""
    clean = clean_flights_frame(_flights(spark, data_dir), keep_arr_delay=True)
    return clean.groupBy("carrier", "origin").agg(
        F.count(F.lit(1)).alias("flights"),
        round_half_up(F.avg("arr_delay"), 2).alias("avg_arr_delay"),
        F.min("arr_delay").alias("min_arr_delay"),
        F.max("arr_delay").alias("max_arr_delay"),
        round_half_up(F.avg("elapsed_time_diff"), 2).alias("avg_elapsed_diff"),
        round_half_up(F.avg((F.col("delay_category") == "Severe Delay").cast("double")), 4)
        .alias("severe_share"),
    ).select("carrier", "origin", "flights", "avg_arr_delay", "min_arr_delay", "max_arr_delay",
             "avg_elapsed_diff", "severe_share")


FLIGHT_DELAY_BY_CARRIER_SQL = f"""
WITH v AS (SELECT *, {_valid_int_sql('dep_time')} AS dep,
                  {_valid_int_sql('actual_elapsed_time')} AS actual,
                  {_valid_int_sql('arr_delay')} AS delay FROM flight_records),
c AS (SELECT carrier, origin, delay, actual - crs_elapsed_time AS diff FROM v
      WHERE crs_elapsed_time IS NOT NULL AND dep IS NOT NULL AND actual IS NOT NULL
        AND delay IS NOT NULL)
SELECT carrier, origin, count(*) AS flights,
       CAST(round(CAST(avg(delay) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_arr_delay,
       min(delay) AS min_arr_delay, max(delay) AS max_arr_delay,
       CAST(round(CAST(avg(diff) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_elapsed_diff,
       CAST(round(CAST(avg(CASE WHEN delay > 60 THEN 1.0 ELSE 0.0 END) AS DECIMAL(38,10)), 4)
            AS DOUBLE) AS severe_share
FROM c GROUP BY carrier, origin
"""


def flight_invalid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, invalid and valid counts of the text number columns."""
    return quality.count_invalid(_flights(spark, data_dir), TEXT_INT_COLUMNS)


FLIGHT_INVALID_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count,
       count(*) FILTER (WHERE {c} IS NOT NULL AND ({_valid_int_sql(f'CAST({c} AS VARCHAR)')}) IS NULL)
         AS invalid_count,
       count(*) FILTER (WHERE ({_valid_int_sql(f'CAST({c} AS VARCHAR)')}) IS NOT NULL) AS valid_count
FROM flight_records""" for c in TEXT_INT_COLUMNS)


def add_row_id(df: DataFrame, path: str, name: str = "row_id") -> DataFrame:
    """Gives each row a unique, non-NULL 64-bit key and stores the keyed
    table once at ``path``. The ids depend on partitioning, so every table
    derived from the keyed rows must read the stored copy, never recompute
    the ids."""
    keyed = df.select(F.monotonically_increasing_id().alias(name), *df.columns)
    return write_table(keyed, path)


def flight_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight log with a unique row id, stored once."""
    return add_row_id(_flights(spark, data_dir), scratch_path(spark, "flights_keyed"))


def flight_delay_training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training data for delay bands: valid flights, the first three fifths of
    them by departure for training, the next for validation, the last for
    testing. What is only known after landing is left out."""
    flights = clean_flight_records(spark, data_dir).drop("elapsed_time_diff")
    return split_by_time(flights, "flight_datetime", {"train": 0.6, "validation": 0.8, "test": 1.0})


FLIGHT_DELAY_TRAINING_SPLIT_SQL = f"""
WITH c AS ({CLEAN_FLIGHT_RECORDS_SQL}),
r AS (SELECT *, (rank() OVER (PARTITION BY flight_datetime IS NULL ORDER BY flight_datetime) - 1)
                / count(*) OVER (PARTITION BY flight_datetime IS NULL) AS earlier FROM c)
SELECT flight_num, carrier, origin, dest, flight_datetime, delay_category,
       CASE WHEN flight_datetime IS NULL THEN NULL WHEN earlier < CAST(0.6 AS DOUBLE) THEN 'train'
            WHEN earlier < CAST(0.8 AS DOUBLE) THEN 'validation' ELSE 'test' END AS split
FROM r
"""
