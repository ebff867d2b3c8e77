"""Groups of documents that share most of their word shingles.

Each text is a set of shingles. Universal hash functions give every set one
minimum each; two sets agree on a minimum as often as their similarity says.
The minima are cut into bands, and texts that agree on a whole band meet in a
bucket. Pairs are checked by their signatures (a byte of each minimum), then by
their full sets. Links merge documents into groups by alternating large-star
and small-star steps.

First every text is compared with the first one of each of its buckets, which
unites most near copies at little cost. Texts that then share a bucket but no
group are brought together and compared inside a task, large clusters of them in
blocks, so pairs are never listed. Texts with equal sets are one from the start.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tablewright.llm.components import connected_components
from tablewright.operators.relational import broadcast_if_small
from tablewright.session import configure, load, materialize

SHINGLE_WORDS = 5
#: Two sets are linked if their intersection is at least this percentage of
#: their union.
MIN_PERCENT = 80
#: Texts at the limit of 80 percent miss each other in all bands three times in
#: a million.
BANDS = 32
BAND_MINIMA = 5
#: Shingles of the texts that a task compares with each other, about; each text
#: counts for some more.
BLOCK_SHINGLES = 1 << 20
SHINGLES_PER_TEXT = 200
#: Bytes of text that are hashed together.
BLOCK_BYTES = 1 << 19

_MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        import xxhash

        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: list[bytes], size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles of ``size`` words.

    Words are parted by ASCII white space, with A to Z in lower case. A text
    of fewer words is one shingle; one without words has none.
    """
    hashes, sets = _WordHashes(), []
    for text in texts:
        words = text.lower().split()
        codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
        n = min(size, len(codes))
        mixed = np.full(len(codes) - n + 1 if n else 0, np.uint64(n))
        for i in range(n):
            mixed = mixed * _MIX + codes[i:len(codes) - n + 1 + i]
        sets.append(np.unique(_mixed(mixed)))
    return sets


def minima(sets: list[np.ndarray], functions: int = BANDS * BAND_MINIMA) -> np.ndarray:
    """A row per set with its minimum under each hash function. No set may be
    empty."""
    import xxhash

    out = np.empty((len(sets), functions), np.uint64)
    if not sets:
        return out
    items = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    for i in range(functions):
        factor, shift = (np.uint64(xxhash.xxh64_intdigest(b"%d" % i, seed)) for seed in (1, 2))
        out[:, i] = np.minimum.reduceat(items * (factor | np.uint64(1)) + shift, starts)
    return out


def _blocks(texts: pa.Array) -> Iterator[list[bytes]]:
    block, size = [], 0
    for text in texts:
        block.append(text.as_py() or b"")
        size += len(block[-1])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _sketch(text: Column, size: int) -> Column:
    """Of each text: the number of its shingles, two hashes of the whole set,
    the bands' hashes and the signature."""

    @F.arrow_udf("struct<n: long, set_a: long, set_b: long, bands: array<long>, signature: binary>")
    def compute(texts: pa.Array) -> pa.Array:
        import xxhash

        parts = []
        for block in _blocks(texts):
            sets = shingle_sets(block, size)
            full = np.asarray([len(s) > 0 for s in sets], bool)
            low = np.zeros((len(sets), BANDS * BAND_MINIMA), np.uint64)
            low[full] = minima([s for s in sets if len(s)])
            bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(sets), BANDS)).copy()
            for i in range(BAND_MINIMA):
                bands = bands * _MIX + low[:, i::BAND_MINIMA]
            offsets = np.concatenate([[0], np.cumsum(np.where(full, BANDS, 0))]).astype(np.int32)
            whole = np.frombuffer(b"".join(xxhash.xxh3_128_digest(s.tobytes()) for s in sets), np.int64).reshape(-1, 2)
            parts.append(pa.StructArray.from_arrays([
                pa.array([len(s) for s in sets], pa.int64()), pa.array(whole[:, 0]), pa.array(whole[:, 1]),
                pa.ListArray.from_arrays(offsets, _mixed(bands[full]).view(np.int64).ravel()),
                pa.array([row.tobytes() for row in (low >> np.uint64(56)).astype(np.uint8)], pa.binary())],
                ["n", "set_a", "set_b", "bands", "signature"]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.null())

    return compute(text.cast("binary"))


def _shingles(text: Column, size: int) -> Column:
    @F.arrow_udf("array<long>")
    def compute(texts: pa.Array) -> pa.Array:
        sets = [s for block in _blocks(texts) for s in shingle_sets(block, size)]
        offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64))

    return compute(text.cast("binary"))


@F.arrow_udf(DoubleType())
def _agreement(a: pa.Array, b: pa.Array) -> pa.Array:
    """Share of equal bytes of two signatures."""
    x, y = (np.frombuffer(b"".join(v.to_pylist()), np.uint8).reshape(len(v), BANDS * BAND_MINIMA) for v in (a, b))
    return pa.array((x == y).mean(axis=1))


def _least_agreement(min_percent: int) -> float:
    """Share of equal minima below which two texts are not compared further:
    five standard deviations under the limit."""
    share = min_percent / 100
    return share - 5 * math.sqrt(share * (1 - share) / (BANDS * BAND_MINIMA))


def _links(pairs: DataFrame, signatures: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Those of ``pairs`` (``a`` and ``b``) whose sets are similar enough."""
    def both(rows: DataFrame, table: DataFrame, column: str) -> DataFrame:
        for side in ("a", "b"):
            rows = rows.join(table.select(F.col("node").alias(side), F.col(column).alias(f"{column}_{side}")), side)
        return rows

    close = both(pairs, signatures, "signature").where(_agreement("signature_a", "signature_b") >= _least_agreement(min_percent))
    common = F.size(F.array_intersect("shingles_a", "shingles_b")).cast("long")
    union = F.size("shingles_a") + F.size("shingles_b") - common
    return both(close.select("a", "b"), sets, "shingles").where(100 * common >= min_percent * union).select("a", "b")


def _compare_all(nodes: pa.Table, min_percent: int) -> pa.Table:
    """Links among the texts of one part of a cluster, as few as connect what is
    similar. ``root`` tells which texts are in one group already."""
    shingles, root = nodes.column("shingles").combine_chunks(), nodes.column("root").to_numpy().copy()
    node = nodes.column("node").to_numpy()
    offsets = shingles.offsets.to_numpy()
    items = np.unique(shingles.values.to_numpy()[offsets[0]:offsets[-1]], return_inverse=True)[1]
    offsets, sizes = offsets[:-1] - offsets[0], np.diff(offsets)
    signatures = np.frombuffer(b"".join(nodes.column("signature").to_pylist()), np.uint8).reshape(len(node), -1)
    own, links = np.zeros(items.max(initial=0) + 1, np.int32), []
    for i in range(len(node)):
        if (root == root[i]).all():
            continue
        close = (signatures == signatures[i]).mean(axis=1) >= _least_agreement(min_percent)
        if not (close & (root != root[i])).any():
            continue
        mine = items[offsets[i]:offsets[i] + sizes[i]]
        own[mine] = 1
        common = np.add.reduceat(own[items], offsets)
        own[mine] = 0
        alike = close & (100 * common.astype(np.int64) >= min_percent * (sizes[i] + sizes - common))
        for other in np.flatnonzero(alike).tolist():
            if root[other] != root[i]:
                links.append((node[i], node[other]))
                root[root == root[other]] = root[i]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _compare_buckets(members: DataFrame, signatures: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The group (``root``, its smallest node) of every linked ``node``.
    ``members`` has a row per bucket and node."""
    leaders = members.groupBy("bucket").agg(F.min("node").alias("leader"))
    led = materialize(members.join(leaders, "bucket"))
    pairs = led.where("leader <> node").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    links = materialize(_links(pairs, signatures, sets, min_percent))

    # texts with the same first link are in one group; what shares a bucket but
    # not that may still be similar: such buckets are joined to clusters, and
    # each text goes to its cluster once
    known = links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root"))
    placed = materialize(led.join(known, "node", "left").withColumn("root", F.coalesce("root", "node")))
    mixed = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    open_nodes = materialize(placed.join(mixed.select("bucket"), "bucket").select("node", "leader", "root").distinct())
    clusters = connected_components(open_nodes.select(F.col("leader").alias("a"), F.col("node").alias("b")))
    texts = materialize(open_nodes.select("node", "root").distinct()
                        .join(clusters.withColumnRenamed("root", "cluster"), "node", "left")
                        .withColumn("cluster", F.coalesce("cluster", "node")).join(signatures, "node").join(sets, "node")
                        .select("cluster", "node", "root", "signature", "shingles"))
    # a large cluster is cut into blocks, and every pair of blocks is a part
    blocks = texts.groupBy("cluster").agg(F.ceil(F.sum(F.size("shingles") + SHINGLES_PER_TEXT) / BLOCK_SHINGLES).alias("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    parts = (texts.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
             .select("*", other.alias("other"))
             .select("cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "node", "root", "shingles", "signature"))
    found = parts.groupBy("cluster", "low", "high").applyInArrow(
        lambda nodes: _compare_all(nodes, min_percent), "a long, b long")
    return connected_components(links.unionByName(materialize(found)))


def minhash_groups(documents: DataFrame, key: str = "doc_id", text: str = "text",
                   words_per_shingle: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Groups documents that are linked, directly or through others, by shingle
    sets whose intersection is at least ``min_percent`` of their union.

    Returns ``key``, ``n_shingles`` (size of the set), ``component_id`` (the
    group's smallest key) and ``kept`` (the document names its group), a row per
    document. Texts without words have no shingles and are alone. A row without
    a key belongs to its group but never names it; where no row of a group has
    a key, ``component_id`` is null and all of them are kept.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = materialize(documents.select(F.col(key).alias("key"), F.xxhash64(content).alias("text_hash"),
                                        F.monotonically_increasing_id().alias("row"),
                                        _sketch(content, words_per_shingle).alias("s"))
                       .select("key", "text_hash", "row", "s.*"))
    alike = ["set_a", "set_b"]
    banded = rows.select(*alike, "row", F.explode("bands").alias("band"))
    buckets = (banded.groupBy("band").agg(F.min("set_a").alias("low"), F.max("set_a").alias("high"),
                                          F.bit_xor(F.xxhash64(*alike)).alias("mix"), F.count(F.lit(1)).alias("size"))
               .where("low <> high")
               # buckets with the same members are one
               .groupBy("low", "high", "mix", "size").agg(F.min("band").alias("band")))
    # equal sets are one node, named by the first of their rows
    members = materialize(banded.join(broadcast_if_small(materialize(buckets.select("band"))), "band")
                          .groupBy(F.col("band").alias("bucket"), *alike).agg(F.min("row").alias("node"))
                          .select("bucket", "node"))
    met = broadcast_if_small(materialize(members.select(F.col("node").alias("row")).distinct()))
    found = materialize(rows.join(met, "row").select(F.col("row").alias("node"), "signature", "text_hash"))
    # the full sets of those that met another text, made from the texts again
    wanted = broadcast_if_small(found.select("node", "text_hash"))
    sets = materialize(documents.select(content.alias("_text")).withColumn("text_hash", F.xxhash64("_text"))
                       .join(wanted, "text_hash").groupBy("node").agg(F.min("_text").alias("_text"))
                       .select("node", _shingles(F.col("_text"), words_per_shingle).alias("shingles")))

    groups = _compare_buckets(members, found.select("node", "signature"), sets, min_percent)
    groups = groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct())
    nodes = rows.where("n > 0").groupBy(alike).agg(
        F.min("row").alias("node"), F.min("key").alias("least"), F.count(F.lit(1)).alias("n_rows"))
    # most documents are alone and need no name
    shared = materialize(nodes.join(groups, "node", "left").where("root IS NOT NULL OR n_rows > 1")
                         .select(*alike, "least", F.coalesce("root", "node").alias("root")))
    names = shared.groupBy("root").agg(F.min("least").alias("component_id"))
    names = broadcast_if_small(materialize(shared.join(names, "root").select(*alike, "component_id", F.lit(True).alias("named"))))
    component = F.when(F.col("named") & (F.col("n") > 0), F.col("component_id")).otherwise(F.col("key"))
    return (rows.join(names, alike, "left").withColumn("component_id", component)
            .select(F.col("key").alias(key), F.col("n").alias("n_shingles"), "component_id",
                    F.col("key").eqNullSafe(F.col("component_id")).alias("kept")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group by the similarity of its four-word shingles: at
    least 80 percent in common.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` of the group) and ``kept``.
    """
    configure(spark)
    return minhash_groups(load(spark, data_dir, "documents"), words_per_shingle=4)
