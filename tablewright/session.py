"""Session settings, table loading and shared scratch folders."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Runtime settings every job relies on: UTC calendar arithmetic and adaptive
# execution (partition coalescing, skew-join splitting, runtime broadcast).
# Folders are listed by a bounded number of tasks: by default each folder gets its
# own, and their results add up on the driver when a table has very many.
# Rows that cannot be among the first so many of their group go before the shuffle;
# by default Spark does this for at most 1,000 a group.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.optimizer.windowGroupLimitThreshold": "10000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings to a session handed in by the caller and
    make this package importable by its Python workers."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_package(spark)
    return spark


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Adds a package to the Python path of every executor (``addPyFile``),
    once per application, so functions run by ``mapInPandas`` and friends
    can import it wherever the driver was started."""
    package_dir = package_dir or os.path.dirname(os.path.abspath(__file__))
    try:
        sc = spark.sparkContext
    except Exception:  # a Connect session ships artifacts through its client instead
        return
    key = (sc.applicationId, package_dir)
    if key in _SHIPPED:
        return
    name = os.path.basename(package_dir.rstrip("/"))
    out = tempfile.mkdtemp(prefix=f"{name}-pkg-")
    archive = shutil.make_archive(os.path.join(out, name), "zip",
                                  root_dir=os.path.dirname(package_dir.rstrip("/")),
                                  base_dir=name)
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Taken from the running context or ``spark.checkpoint.dir``. Only a local
    session without one gets a fresh temporary folder; on a cluster a
    machine-local folder would be lost with its executor, so it is an error.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # a Connect session: only the configured folder is known
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablewright-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path below the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table.

    Reading back the stored files cuts the lineage, so later stages and
    retries start from the written table instead of recomputing it.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Computes ``df`` once into the shared checkpoint folder (a reliable
    checkpoint) and returns the stored copy. Used where a plan reads the
    same non-deterministic rows (such as generated ids) more than once, so
    every reader, and every retry, sees identical values."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
