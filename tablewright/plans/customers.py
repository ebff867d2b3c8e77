"""Customer jobs over the ``customer_feed`` change records.

Bronze is the feed loaded once per file; silver is the cleaned record table
with a sign-up time, email domain and state name; gold is a stored count per
state. The change-feed jobs turn the records into current snapshots, change
sets between snapshots, and restores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import email_domain, epoch_to_text
from tablewright.operators import aggregates as agg
from tablewright.operators import changes
from tablewright.operators.relational import join_lookup, scalar
from tablewright.operators.running import refresh_counts
from tablewright.session import configure, load, scratch_path, write_table
from tablewright.sources.loads import load_new_files, read_loaded
from tablewright.streaming.ingest import table_source

# Value columns of a current customer row (besides customer_id).
CUSTOMER_COLUMNS = ["name", "email", "address", "city", "state", "zip_code", "timestamp",
                    "loyalty_tier"]
# Snapshot boundary: 2025-01-01 00:00:00 UTC in epoch seconds.
SNAPSHOT_BOUNDARY = 1735689600


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return load(spark, data_dir, "customer_feed")


def load_feed_bronze(spark: SparkSession, data_dir: str, bronze_path: str,
                     checkpoint_path: str) -> int:
    """Loads the feed files not loaded before into bronze; returns rows added."""
    schema = load(spark, data_dir, "customer_feed").schema
    return load_new_files(spark, table_source(data_dir, "customer_feed"), "parquet", schema,
                          bronze_path, checkpoint_path)


def customer_silver_frame(bronze: DataFrame, state_lookup: DataFrame) -> DataFrame:
    """Cleaned customer records; state names join on the exact code, and a
    missing match keeps the row with a NULL name."""
    names = state_lookup.select(F.col("state_abbreviation").alias("state"), "state_name")
    j = join_lookup(bronze, names, "state", "left")
    return j.select(
        "customer_id", "name", "address", "city", "email", "operation", "zip_code", "state",
        epoch_to_text("timestamp").alias("sign_up_date"),
        email_domain("email").alias("email_domain"),
        "state_name",
    )


def build_customer_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads new feed files into bronze, then writes and returns silver."""
    base = scratch_path(spark, "customer_feed")
    load_feed_bronze(spark, data_dir, f"{base}/bronze", f"{base}/_checkpoints/bronze")
    bronze = read_loaded(spark, f"{base}/bronze")
    silver = customer_silver_frame(bronze, load(spark, data_dir, "state_lookup"))
    return write_table(silver, f"{base}/silver")


def customer_feed_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned customer table built from a once-per-file load."""
    return build_customer_silver(_feed(spark, data_dir).sparkSession, data_dir)


CUSTOMER_FEED_SILVER_SQL = """
SELECT f.customer_id, f.name, f.address, f.city, f.email, f.operation, f.zip_code, f.state,
       strftime(to_timestamp(f.timestamp) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS sign_up_date,
       CASE WHEN f.email IS NULL THEN NULL
            WHEN position('@' IN f.email) = 0 THEN f.email
            ELSE regexp_extract(f.email, '@([^@]*)$', 1) END AS email_domain,
       s.state_name
FROM customer_feed f LEFT JOIN state_lookup s ON f.state = s.state_abbreviation
"""


def customers_per_state_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored count of silver records per state name (a materialized table)."""
    silver = build_customer_silver(_feed(spark, data_dir).sparkSession, data_dir)
    gold = silver.groupBy("state_name").agg(F.count(F.lit(1)).alias("total_customers")).orderBy(
        F.col("total_customers").desc())
    return write_table(gold, scratch_path(spark, "customers_per_state_gold"))


CUSTOMERS_PER_STATE_GOLD_SQL = """
SELECT s.state_name, count(*) AS total_customers
FROM customer_feed f LEFT JOIN state_lookup s ON f.state = s.state_abbreviation
GROUP BY s.state_name
"""


def current_customers(feed: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """The current customer table after applying the change records."""
    return changes.apply_change_feed(current, feed, "customer_id", "timestamp", "operation",
                                     "batch_file", CUSTOMER_COLUMNS)


def customer_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the change feed into the (initially empty) current table and
    stores the result as the next snapshot."""
    snapshot = current_customers(_feed(spark, data_dir))
    return write_table(snapshot, scratch_path(spark, "customers_current"))


CUSTOMER_FEED_UPSERT_SQL = """
WITH recs AS (
  SELECT *, CASE upper(trim(operation)) WHEN 'DELETE' THEN 3 WHEN 'UPDATE' THEN 2
                                        WHEN 'NEW' THEN 1 END AS prio
  FROM customer_feed),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id
             ORDER BY timestamp DESC, prio DESC, batch_file DESC, name DESC, email DESC,
                      address DESC, city DESC, state DESC, zip_code DESC, loyalty_tier DESC) AS rn
           FROM recs WHERE prio IS NOT NULL)
SELECT customer_id, name, email, address, city, state, zip_code, timestamp, loyalty_tier
FROM ranked WHERE rn = 1 AND prio <> 3
"""


#: What a customer record holds beside its key and times.
CUSTOMER_VALUES = ["name", "email", "address", "city", "state", "zip_code", "loyalty_tier"]


def change_records(feed: DataFrame) -> DataFrame:
    """The feed's valid changes as ``customer_id`` and a ``record`` that orders
    them: by time, then deletions before updates before new customers, then by
    file and values. Records with another operation are left out."""
    operation = F.upper(F.trim("operation"))
    rank = F.when(operation == "DELETE", 3).when(operation == "UPDATE", 2).when(operation == "NEW", 1)
    return (feed.withColumn("rank", rank).where("rank IS NOT NULL")
            .select("customer_id", F.struct("timestamp", "rank", "batch_file", *CUSTOMER_VALUES).alias("record")))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every customer with the times from which (``valid_from``)
    and until which (``valid_to``, null for the current one) it was valid."""
    records = change_records(_feed(spark, data_dir)).withColumn("valid_from", F.col("record.timestamp"))
    versions = records.groupBy("customer_id", "valid_from").agg(F.max("record").alias("record"))
    following = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    return (versions.withColumn("valid_to", following).where("record.rank < 3")
            .select("customer_id", *(f"record.{c}" for c in CUSTOMER_VALUES), "valid_from", "valid_to"))


CUSTOMER_HISTORY_SQL = """
WITH recs AS (
  SELECT *, CASE upper(trim(operation)) WHEN 'DELETE' THEN 3 WHEN 'UPDATE' THEN 2 WHEN 'NEW' THEN 1 END AS prio
  FROM customer_feed),
versions AS (SELECT * FROM recs WHERE prio IS NOT NULL QUALIFY 1 = row_number() OVER (
  PARTITION BY customer_id, timestamp
  ORDER BY prio DESC, batch_file DESC, name DESC NULLS LAST, email DESC NULLS LAST, address DESC NULLS LAST,
           city DESC NULLS LAST, state DESC NULLS LAST, zip_code DESC NULLS LAST, loyalty_tier DESC NULLS LAST)),
timed AS (SELECT *, lead(timestamp) OVER (PARTITION BY customer_id ORDER BY timestamp) AS valid_to FROM versions)
SELECT customer_id, name, email, address, city, state, zip_code, loyalty_tier, timestamp AS valid_from, valid_to
FROM timed WHERE prio < 3
"""


def refresh_customers_per_state(previous: str | None, target: str, feed: DataFrame) -> DataFrame:
    """Brings the summary of current customers per state up to date with new
    ``feed`` records only, and stores its state at ``target`` (the last one is at
    ``previous``). Returns ``state``, ``customers``, and ``first_change`` and
    ``last_change``: when the oldest and the newest of them became valid."""
    def counted(record):
        return F.when(record["rank"] < 3, F.struct(record["state"].alias("state"), record["timestamp"].alias("at")))

    counts = refresh_counts(previous, target, change_records(feed), "customer_id", counted, ["state", "at"])
    return counts.groupBy("state").agg(F.sum("n").alias("customers"), F.min("at").alias("first_change"),
                                       F.max("at").alias("last_change"))


def _old_and_new(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    feed = _feed(spark, data_dir)
    old = current_customers(feed.filter(F.col("timestamp") <= SNAPSHOT_BOUNDARY))
    new = current_customers(feed)
    return old, new


def customer_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes between the snapshot at 2025-01-01 and the latest one."""
    old, new = _old_and_new(spark, data_dir)
    return changes.snapshot_changes(old, new, "customer_id", CUSTOMER_COLUMNS)


def customer_snapshot_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds the 2025-01-01 snapshot from the latest one and the changes."""
    old, new = _old_and_new(spark, data_dir)
    base = scratch_path(spark, "customer_snapshots")
    new_stored = write_table(new, f"{base}/new")
    change_set = write_table(changes.snapshot_changes(old, new_stored, "customer_id",
                                                      CUSTOMER_COLUMNS), f"{base}/changes")
    return changes.revert_changes(new_stored, change_set, "customer_id", CUSTOMER_COLUMNS)


def _snapshot_sql(where: str) -> str:
    return CUSTOMER_FEED_UPSERT_SQL.replace("FROM customer_feed)",
                                            f"FROM customer_feed WHERE {where})")


CUSTOMER_SNAPSHOT_RESTORE_SQL = _snapshot_sql(f"timestamp <= {SNAPSHOT_BOUNDARY}")


def column_value_dictionary(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five most frequent values of the feed's descriptive columns."""
    return agg.value_dictionary(_feed(spark, data_dir),
                                ["city", "state", "operation", "loyalty_tier", "zip_code"], k)


COLUMN_VALUE_DICTIONARY_SQL = """
WITH long AS (
  SELECT 'city' AS column_name, city AS value FROM customer_feed UNION ALL
  SELECT 'state', state FROM customer_feed UNION ALL
  SELECT 'operation', operation FROM customer_feed UNION ALL
  SELECT 'loyalty_tier', loyalty_tier FROM customer_feed UNION ALL
  SELECT 'zip_code', zip_code FROM customer_feed),
c AS (SELECT column_name, value, count(*) AS value_count FROM long WHERE value IS NOT NULL
      GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY column_name
      ORDER BY value_count DESC, value) AS INT) AS rank FROM c)
SELECT * FROM r WHERE rank <= 5
"""


def state_code_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state lookup as one map from code to name."""
    configure(spark)
    m = agg.collect_map(load(spark, data_dir, "state_lookup"), "state_abbreviation", "state_name")
    return m.select(F.col("state_abbreviation_map").alias("state_map"), "entries")


def masked_customers(silver: DataFrame, membership: DataFrame, reader: str, group: str,
                     permitted_state: str) -> DataFrame:
    """Reader-dependent view: group members see every row unchanged; others
    see only rows of the permitted state, with name and email replaced.

    Membership is reduced to one flag (a scalar computed first); this shapes
    output and is not an access control.
    """
    member = scalar(membership.filter((F.col("user") == reader) & (F.col("group") == group))
                    .agg((F.count(F.lit(1)) > 0).alias("_member")), "boolean")
    return silver.filter(member | (F.col("state") == F.lit(permitted_state))).select(
        "customer_id",
        F.when(member, F.col("name")).otherwise(F.lit("REDACTED")).alias("name"),
        F.when(member, F.col("email")).otherwise(F.lit("REDACTED")).alias("email"),
        "city", "state", "state_name", "sign_up_date")


def most_frequent_state(silver: DataFrame) -> str:
    """The most frequent non-NULL state code (ties by code)."""
    row = (silver.filter(F.col("state").isNotNull()).groupBy("state").count()
           .orderBy(F.col("count").desc(), F.col("state").asc()).first())
    return row["state"]
