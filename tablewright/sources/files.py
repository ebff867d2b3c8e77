"""Readers and writers for file folders and catalog tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Formats recognised by file extension when no format is given.
EXTENSION_FORMATS = {"json": "json", "jsonl": "json", "csv": "csv", "txt": "text",
                     "parquet": "parquet", "orc": "orc", "xml": "xml", "avro": "avro"}


def read_files(spark: SparkSession, path: str, fmt: str | None = None,
               schema: StructType | str | None = None, **options) -> DataFrame:
    """One reader for the common file formats; the format comes from the
    extension of ``path`` when not given. Every reader accepts a schema, so
    inference can be skipped."""
    if fmt is None:
        ext = path.rstrip("/").rsplit(".", 1)[-1].lower()
        fmt = EXTENSION_FORMATS.get(ext, "binaryFile")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


def file_inventory(files: DataFrame, path: str = "path", length: str = "length",
                   modified: str = "modification_time") -> DataFrame:
    """A folder's files as a table: path, name, lower-case extension (empty
    when the name has no dot), size and modification time. Works on the
    ``binaryFile`` listing without touching ``content``, which the column
    pruning keeps out of the scan."""
    name = F.substring_index(F.col(path), "/", -1)
    ext = F.when(F.instr(name, ".") > 0, F.lower(F.substring_index(name, ".", -1))).otherwise(
        F.lit(""))
    return files.select(F.col(path).alias("path"), name.alias("name"), ext.alias("extension"),
                        F.col(length).cast("bigint").alias("size"),
                        F.col(modified).alias("modification_time"))


def list_folder(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """The ``binaryFile`` listing of a folder (contents are read lazily and
    only when selected)."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder)


def read_with_rescue(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """JSON records read against a declared schema, keeping what does not fit.

    Each record is parsed as a map of field text; declared fields are cast
    with ``try_cast``. ``_rescued_data`` is a JSON object, keys ascending, of
    the fields whose value did not cast plus fields the schema does not
    declare, with their original text; NULL when there are none. A record
    that is not a JSON object is kept there as it is.
    """
    raw = spark.read.text(path).select(
        "value", F.from_json("value", "map<string,string>").alias("_m"))
    declared = [f.name for f in schema.fields]
    cols = []
    for f in schema.fields:
        text = F.col("_m").getItem(f.name)
        cols.append(text.try_cast(f.dataType).alias(f.name))
    failed = F.map_filter(
        "_m", lambda k, v: ~F.array_contains(F.array(*[F.lit(n) for n in declared]), k))
    for f in schema.fields:
        text = F.col("_m").getItem(f.name)
        bad = text.isNotNull() & text.try_cast(f.dataType).isNull()
        failed = F.map_concat(failed, F.when(bad, F.create_map(F.lit(f.name), text)).otherwise(
            F.create_map().cast("map<string,string>")))
    ordered = F.map_from_entries(F.array_sort(F.map_entries(failed)))
    rescued = F.when(F.col("_m").isNull(), F.col("value")).when(F.size(failed) > 0, F.to_json(ordered))
    return raw.select(*cols, rescued.alias("_rescued_data"))


# CSV options used for exports and for reading them back: RFC 4180 quoting
# (a quote inside a field is doubled), empty unquoted field for NULL, ISO 8601
# timestamps with microseconds and offset, and white space kept as it is.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


def export_csv(df: DataFrame, path: str) -> None:
    """Writes a folder of CSV files with a header line."""
    writer = df.write.mode("overwrite")
    for k, v in CSV_OPTIONS.items():
        if k != "multiLine":
            writer = writer.option(k, v)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             infer: bool = False) -> DataFrame:
    """Reads CSV with a header: with a declared schema, with an inferred one,
    or with every column as a string. An empty field is NULL, a quoted empty
    one is empty text, as ``export_csv`` writes them."""
    reader = spark.read
    for k, v in CSV_OPTIONS.items():
        reader = reader.option(k, v)
    # an empty field becomes this value and then NULL; quoted, it is empty text
    reader = reader.option("nullValue", "\0").option("emptyValue", "")
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def save_table(df: DataFrame, name: str, mode: str = "error", comment: str | None = None,
               properties: dict | None = None) -> None:
    """Creates (``error``), replaces (``overwrite``) or creates-if-absent
    (``ignore``) a catalog table from a query, with an optional comment and
    table properties."""
    df.write.mode(mode).format("parquet").saveAsTable(name)
    spark = df.sparkSession
    if comment:
        spark.sql(f"COMMENT ON TABLE {name} IS {_sql_string(comment)}")
    if properties:
        props = ", ".join(f"{_sql_string(k)} = {_sql_string(v)}" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({props})")


def _sql_string(s: str) -> str:
    return "'" + str(s).replace("\\", "\\\\").replace("'", "\\'") + "'"


def copy_tables(spark: SparkSession, source_db: str, target_db: str, prefix: str,
                tables: Sequence[str] | None = None) -> DataFrame:
    """Copies every table of ``source_db`` (or the listed ones) into
    ``target_db`` under ``prefix + name``, replacing existing copies.

    Returns one row per copied table with its row count, counted on the copy.
    """
    names = tables or [t.name for t in spark.catalog.listTables(source_db)
                       if not t.isTemporary]
    counts = None
    for name in sorted(names):
        target = f"{target_db}.{prefix}{name}"
        spark.table(f"{source_db}.{name}").write.mode("overwrite").format("parquet").saveAsTable(
            target)
        one = spark.table(target).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("source_table"), F.lit(f"{prefix}{name}").alias("target_table"),
            "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def insert_by_name(spark: SparkSession, table: str, rows: DataFrame, columns: Sequence[str]
                   ) -> None:
    """``INSERT INTO table (columns)``: matches by the column list, not by
    position; unlisted columns get NULL."""
    view = f"_insert_src_{abs(hash((table, tuple(columns)))) % 10**8}"
    rows.select(*columns).createOrReplaceTempView(view)
    cols = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {view}")
    spark.catalog.dropTempView(view)


def scan_table(spark: SparkSession, name_or_path: str, fmt: str = "parquet") -> DataFrame:
    """A table by catalog name, or files by path (anything with a slash or a
    scheme is a path)."""
    if "/" in name_or_path or ":" in name_or_path:
        return spark.read.format(fmt).load(name_or_path)
    return spark.table(name_or_path)


def read_binary(spark: SparkSession, folder: str, limit: int | None = None,
                glob: str | None = None) -> DataFrame:
    """``(path, modificationTime, length, content)`` of a folder's files, or
    of the first ``limit`` paths in ascending order.

    With a limit, the paths are chosen first from a listing that never reads
    file contents (the ``content`` column is pruned), and only the chosen
    files (at most ``limit`` paths pass through the driver) are read.
    """
    listing = list_folder(spark, folder, glob)
    if limit is None:
        return listing
    paths = [r.path for r in listing.select("path").orderBy("path").limit(limit).collect()]
    if not paths:
        return listing.limit(0)
    return spark.read.format("binaryFile").load(paths)
