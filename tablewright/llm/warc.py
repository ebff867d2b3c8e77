"""Sharded web archives (WARC 1.1), written and read back.

Records are sorted by page and written in ranges, one gzip member per record,
to files that are closed once they reach a size. Where ranges part depends on the
pages alone, not on how Spark happens to hold them. Headers and digests are made
anew from the payload. A page whose payload another page repeats is stored
once; the other records refer to it. The same pages give the same files.

A file is written under a temporary name and renamed when it is complete, and
only files that the manifest lists belong to the archive, so a task that was
lost or ran twice leaves nothing that a reader would see.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.relational import broadcast_if_small
from tablewright.session import configure, load, materialize, scratch_path, write_table

#: Compressed bytes at which a file is closed.
FILE_BYTES = 64 << 20
COMPRESSION_LEVEL = 1
#: Bytes of payload per range, about, and the most ranges of an archive.
RANGE_BYTES = 32 << 20
MOST_RANGES = 10_000
#: Pages, about, whose keys decide where ranges part.
RANGE_SAMPLE = 100_000
#: Date of all records: archives of the same pages are equal byte for byte.
RECORD_DATE = "2024-01-01T00:00:00Z"
# visible ASCII stays as it is in an address; everything else is escaped
_PLAIN = "".join(map(chr, range(33, 127)))
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _filesystem(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", path))


def _sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _urn(page, digest: str, copy: int = 0) -> str:
    return f"<urn:page:{'' if page is None else page}:{digest}{f'.{copy}' if copy else ''}>"


def encode_record(page, url: str | None, payload: bytes, refers_to=None, copy: int = 0) -> bytes:
    """One record as a gzip member: a response, or without the payload a
    revisit of the page ``refers_to``. ``copy`` tells records apart that have the
    same page and payload."""
    digest = _sha1(payload)
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    uri = quote(url or "", safe=_PLAIN) or _urn(page, digest)[1:-1]
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: {_urn(page, digest, copy)}", f"WARC-Date: {RECORD_DATE}",
             f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{digest}",
             f"WARC-Block-Digest: sha1:{_sha1(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: {_urn(refers_to, digest)}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    member = zlib.compressobj(COMPRESSION_LEVEL, zlib.DEFLATED, 31)
    return member.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n") + member.flush()


def decode_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an open archive file."""
    import gzip

    with gzip.GzipFile(fileobj=stream) as lines:
        while first := lines.readline():
            if not first.startswith(b"WARC/"):
                raise ValueError(f"not a record: {first[:40]!r}")
            headers = {}
            while (line := lines.readline()) not in (b"\r\n", b""):
                name, _, value = line.decode().rstrip("\r\n").partition(": ")
                headers[name] = value
            block = lines.read(int(headers["Content-Length"]))
            if headers["WARC-Block-Digest"] != f"sha1:{_sha1(block)}" or lines.read(4) != b"\r\n\r\n":
                raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
            yield headers, block


def mark_revisits(pages: DataFrame, key: str = "page_id", html: str = "html",
                  min_bytes: int = 0) -> DataFrame:
    """Adds ``refers_to`` to every page whose payload, of at least
    ``min_bytes``, a page with a larger key repeats: the largest such key.

    It is null for all other pages; repeated rows of the largest key all count
    as originals.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    copies = (pages.select(F.col(key).alias("kept"), F.sha1(payload).alias("_digest"), F.octet_length(payload).alias("n"))
              .where(F.col("n") >= min_bytes).groupBy("_digest")
              .agg(F.max("kept").alias("_kept"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    copies = broadcast_if_small(materialize(copies.select("_digest", "_kept")))
    return (pages.withColumn("_digest", F.sha1(payload)).join(copies, "_digest", "left")
            .withColumn("refers_to", F.when(~F.col(key).eqNullSafe(F.col("_kept")), F.col("_kept")))
            .drop("_digest", "_kept"))


def split_ranges(rows: DataFrame) -> DataFrame:
    """Adds ``range``: the number of the run of ``key`` and ``tie`` that a row
    belongs to. Equal tables are split alike, however they are partitioned."""
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("html") + 500).alias("bytes")).first()
    ranges = min(MOST_RANGES, 1 + (size.bytes or 0) // RANGE_BYTES)
    step = max(1, size.n // RANGE_SAMPLE)  # every so manyth hash: the same rows each time
    sample = (rows.where(F.pmod(F.xxhash64("key", "tie"), F.lit(step)) == 0).select("key", "tie").distinct()
              .orderBy("key", "tie").collect())  # about RANGE_SAMPLE rows
    order = [(r.key is not None, r.key, r.tie) for r in sample]
    cuts = rows.sparkSession.sparkContext.broadcast([order[i * len(order) // ranges] for i in range(1, ranges)] if order else [])

    @F.arrow_udf("int")
    def place(keys: pa.Array, ties: pa.Array) -> pa.Array:
        return pa.array([bisect_right(cuts.value, (k is not None, k, t)) for k, t in zip(keys.to_pylist(), ties.to_pylist())],
                        pa.int32())

    return rows.withColumn("range", place("key", "tie"))


def write_archive(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url",
                  html: str = "html", file_bytes: int = FILE_BYTES) -> DataFrame:
    """Writes every page as a record to archive files below ``folder``, which
    all executors must reach, and returns the manifest.

    ``refers_to`` (see ``mark_revisits``) makes a record a revisit. The
    manifest, stored in ``folder``/manifest, has a row per file: ``file``,
    ``records``, ``bytes`` and ``sha1``. Missing payloads are empty.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(key).alias("key"), F.xxhash64(payload).alias("tie"), F.col(url).alias("url"),
                        payload.alias("html"), F.col("refers_to"))
    ordered = split_ranges(rows).repartition("range").sortWithinPartitions("range", "key", "tie", "url", "html")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _filesystem(folder)
        part, number, out, last, copy = -1, 0, None, None, 0

        def close() -> pa.RecordBatch:
            nonlocal out, number
            out.close()
            name = f"pages-{part:06d}-{number:04d}.warc.gz"
            try:
                files.move(temporary, f"{root}/{name}")
            except OSError:  # an earlier attempt of this task has left the same file
                if not files.get_file_info(f"{root}/{name}").is_file:
                    raise
                files.delete_file(temporary)
            out, number = None, number + 1
            return pa.RecordBatch.from_pylist([{"file": name, "records": records, "bytes": size,
                                                "sha1": digest.hexdigest()}])

        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("range", "key", "tie", "url", "html", "refers_to"))):
                own, page, tie, address, text, refers_to = (v.as_py() for v in row)
                if own != part:
                    if out is not None:
                        yield close()
                    part, number = own, 0
                copy = copy + 1 if last == (page, tie) else 0
                last = page, tie
                if out is None:
                    temporary = f"{root}/.{uuid.uuid4().hex}.tmp"
                    out, records, size, digest = files.open_output_stream(temporary), 0, 0, hashlib.sha1()
                record = encode_record(page, address, text.encode(), refers_to, copy)
                out.write(record)
                digest.update(record)
                records, size = records + 1, size + len(record)
                if size >= file_bytes:
                    yield close()
        if out is not None:
            yield close()

    files, root = _filesystem(folder)
    files.create_dir(root, recursive=True)
    manifest = ordered.mapInArrow(write, "file string, records long, bytes long, sha1 string")
    return write_table(manifest, f"{folder}/manifest", mode="errorifexists")


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Reads the files that an archive's manifest lists, checking every digest.

    Returns ``page_id`` (text), ``url``, ``record_type`` (``response`` or
    ``revisit``), ``payload_bytes``, ``payload_digest`` (base-32 SHA-1),
    ``refers_to`` (text) and ``payload``, which is null for revisits and
    unless ``payloads`` is set.
    """
    schema = pa.schema([(n, pa.string()) for n in ("page_id", "url", "record_type")]
                       + [("payload_bytes", pa.int64())]
                       + [(n, pa.string()) for n in ("payload_digest", "refers_to")] + [("payload", pa.binary())])

    def page_of(urn: str) -> str | None:
        return urn.removeprefix("<urn:page:").rpartition(":")[0] or None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _filesystem(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, size = [], 0
                with files.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for headers, block in decode_records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        kind, digest = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        if kind == "response" and digest != _sha1(payload):
                            raise ValueError(f"damaged payload {headers['WARC-Record-ID']}")
                        rows.append((page_of(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], kind,
                                     int(re.search(rb"Content-Length: (\d+)", http)[1]), digest,
                                     page_of(headers.get("WARC-Refers-To", "")),
                                     payload if payloads and kind == "response" else None))
                        size += len(rows[-1][-1] or b"") + 200
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    files = spark.read.parquet(f"{folder}/manifest").select("file")
    tasks = max(1, min(files.count(), 10 * spark.sparkContext.defaultParallelism))
    return files.repartition(tasks).mapInArrow(
        read, "page_id string, url string, record_type string, payload_bytes long, payload_digest string, "
              "refers_to string, payload binary")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to an archive and returns what reading it back gives:
    ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and
    ``refers_to`` (for revisits, the page that holds the payload)."""
    configure(spark)
    folder = scratch_path(spark, "page-archive")
    write_archive(mark_revisits(load(spark, data_dir, "pages").select("page_id", "url", "html")), folder)
    return read_archive(spark, folder, payloads=False).select(
        F.col("page_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))
