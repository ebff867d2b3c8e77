"""Groups of near-identical texts by the bit distance of their fingerprints.

A fingerprint has 64 bits, each set if it is set in most hashes of the text's
word shingles. Fingerprints within a few bits of each other are found by a
self-join of binary tries: pairs of nodes are descended together, the bits in
which they differ are added up, and a pair is dropped as soon as the sum
passes the limit.

With a limit of *k* bits, two fingerprints agree on at least one of *k + 1*
blocks of bits. One trie per block is built, with that block's bits on top, so
only equal subtrees have to be paired and the subtrees are spread over the
cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components
from tablewright.operators.relational import broadcast_if_small
from tablewright.session import configure, load, materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: A subtree of more fingerprints is divided further before it is joined.
SUBTREE_ROWS = 1 << 16
#: Bits by which a large subtree is divided.
DIVIDE_BITS = 6
#: Node pairs that are descended at once, and the number of fingerprint pairs
#: up to which two nodes are compared directly.
PAIRS_AT_ONCE = 1 << 15
DIRECT_PAIRS = 32


def simhash(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text as a signed number.

    Words are separated by white space; A to Z are taken as lower case.
    Shingles are the runs of ``words_per_shingle`` words, repeats included (a
    shorter text is one shingle), hashed with XXH64. A text without words has
    the fingerprint 0.
    """
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = (map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle))))
                if len(words) >= words_per_shingle else [b" ".join(words)])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[at:at + (1 << 14)].view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprint(text: str = "text", words_per_shingle: int = SHINGLE_WORDS) -> Column:
    """The fingerprint column of a text column."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words_per_shingle) for t in texts], dtype="int64")

    return compute(F.coalesce(F.col(text), F.lit("")))


class Forest:
    """Groups of the numbers 0 to n - 1, merged edge by edge."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def find(self, nodes: np.ndarray) -> np.ndarray:
        found = self.root[nodes]
        while len(up := np.flatnonzero(self.root[found] != found)):
            found[up] = self.root[found[up]]
        return found

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.find(a), self.find(b)
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))


def trie_links(values: np.ndarray, roots: np.ndarray, depth: int,
               max_bits: int = MAX_BITS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in ``values`` whose values differ in at most
    ``max_bits`` bits.

    ``values`` (unsigned 64-bit) is sorted within each subtree. A row of
    ``roots`` is a pair of subtrees to join: the ranges ``a0:a1`` and
    ``b0:b1`` and the bits in which their first ``depth`` bits differ; a
    subtree paired with itself has equal ranges.
    """
    # in front of each position, the ones of a bit: computed when first needed
    ones: dict[int, np.ndarray] = {}

    def middle(lo, hi, at):
        """Where the subtree's children part: zeros are sorted first."""
        if at not in ones:
            bit = (values >> np.uint64(63 - at)) & np.uint64(1)
            ones[at] = np.concatenate([np.zeros(1, np.int32), np.cumsum(bit, dtype=np.int32)])
        return hi - (ones[at][hi] - ones[at][lo])

    stack = [(depth, roots)]
    while stack:
        at, nodes = stack.pop()
        if len(nodes) > PAIRS_AT_ONCE:
            stack.append((at, nodes[PAIRS_AT_ONCE:]))
            nodes = nodes[:PAIRS_AT_ONCE]
        a0, a1, b0, b1, differ = nodes.T
        size = (a1 - a0) * (b1 - b0)
        direct = (size <= DIRECT_PAIRS) | (at == 64)
        if direct.any():
            # each pair of a node's and its partner's fingerprints, numbered
            n, lo, ro, width = size[direct], a0[direct], b0[direct], (b1 - b0)[direct]
            number = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            i = np.repeat(lo, n) + number // np.repeat(width, n)
            j = np.repeat(ro, n) + number % np.repeat(width, n)
            near = (np.bitwise_count(values[i] ^ values[j]) <= max_bits) & (i != j)
            yield i[near], j[near]
        a0, a1, b0, b1, differ = nodes[~direct].T
        if not len(a0):
            continue
        am, bm, own = middle(a0, a1, at), middle(b0, b1, at), (a0 == b0) & (a1 == b1)
        children = np.concatenate([
            np.stack([a0, am, b0, bm, differ], 1), np.stack([am, a1, bm, b1, differ], 1),
            np.stack([a0, am, bm, b1, differ + 1], 1),
            np.stack([am, a1, b0, bm, differ + 1], 1)[~own]])
        alive = ((children[:, 1] > children[:, 0]) & (children[:, 3] > children[:, 2])
                 & (children[:, 4] <= max_bits))
        stack.append((at + 1, children[alive]))


def _join_subtrees(max_bits: int, top_bits: int):
    """Function for ``mapInPandas``: joins the subtrees of a partition and
    returns each fingerprint's link to the smallest position of its group."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if not parts:
            return
        rows = pd.concat(parts, ignore_index=True)
        value = rows["rotated"].to_numpy(np.int64).view(np.uint64)
        place = [rows[c].to_numpy(np.int64) for c in ("turn", "other", "own")]
        order = np.lexsort([value, place[2], place[1], place[0], value >> np.uint64(64 - top_bits)])
        value, (turn, other, own) = value[order], [p[order] for p in place]
        original = rows["fingerprint"].to_numpy(np.int64)[order]
        tree = np.stack([(value >> np.uint64(64 - top_bits)).astype(np.int64), turn, other], 1)
        starts = np.flatnonzero(np.concatenate([[True], (tree[1:] != tree[:-1]).any(axis=1)]))
        ends = np.append(starts[1:], len(value))
        # a divided subtree holds the rows of one child (own 0), then of the other (own 1)
        second = np.concatenate([np.zeros(1, np.int64), np.cumsum(own)])
        parting = ends - (second[ends] - second[starts])
        forest = Forest(len(value))
        whole, split = other[starts] < 0, parting
        alone = np.stack([starts, ends, starts, ends, np.zeros_like(starts)], 1)[whole]
        for i, j in trie_links(value, alone, top_bits, max_bits):
            forest.link(i, j)
        code = other[starts]
        left, right = code >> DIVIDE_BITS, code & ((1 << DIVIDE_BITS) - 1)
        apart = np.bitwise_count((left ^ right).astype(np.uint64)).astype(np.int64)
        same = left == right
        pairs = np.stack([starts, np.where(same, ends, split), np.where(same, starts, split), ends, apart],
                         1)[~whole]
        pairs = pairs[(pairs[:, 1] > pairs[:, 0]) & (pairs[:, 3] > pairs[:, 2])]
        for i, j in trie_links(value, pairs, top_bits + DIVIDE_BITS, max_bits):
            forest.link(i, j)
        root = forest.find(np.arange(len(value)))
        linked = root != np.arange(len(value))
        yield pd.DataFrame({"a": original[linked], "b": original[root[linked]]})

    return run


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links between distinct fingerprints (column ``fingerprint``) within
    ``max_bits`` bits of each other.

    Returns columns ``a`` and ``b``: not every pair, but enough of them that
    whatever is connected by the pairs is connected by the links.
    """
    blocks = max_bits + 1
    top = 64 // blocks
    turns = F.explode(F.array(*(F.struct(F.lit(i).alias("turn"),
                                         F.expr(f"shiftleft(fingerprint, {i * top}) | "
                                                f"shiftrightunsigned(fingerprint, {64 - i * top})" if i else
                                                "fingerprint").alias("rotated")) for i in range(blocks))))
    rows = (fingerprints.select("fingerprint", turns.alias("t")).select("fingerprint", "t.*")
            .withColumn("top", F.expr(f"shiftrightunsigned(rotated, {64 - top})")))
    large = broadcast_if_small(rows.groupBy("turn", "top").count().where(F.col("count") > SUBTREE_ROWS)
                               .select("turn", "top", F.lit(True).alias("large")))
    # a large subtree's children are paired: each row goes to every pair that
    # its child can still be part of
    child = F.expr(f"shiftrightunsigned(rotated, {64 - top - DIVIDE_BITS}) & {(1 << DIVIDE_BITS) - 1}")
    partners = F.filter(F.sequence(F.lit(0), F.lit((1 << DIVIDE_BITS) - 1)),
                        lambda c: F.bit_count(c.bitwiseXOR(F.col("child").cast("int"))) <= max_bits)
    placed = rows.join(large, ["turn", "top"], "left").withColumn("child", child)
    partner = F.explode(F.when(F.col("large"), partners).otherwise(F.array(F.lit(-1))))
    placed = placed.withColumn("partner", partner).select(
        "fingerprint", "rotated", "turn", "top",
        F.when(F.col("partner") < 0, -1).otherwise(
            F.least("child", "partner") * (1 << DIVIDE_BITS) + F.greatest("child", "partner")).alias("other"),
        (F.col("partner").between(0, F.col("child") - 1)).cast("int").alias("own"))
    return (placed.repartition("turn", "top", "other")
            .mapInPandas(_join_subtrees(max_bits, top), "a long, b long"))


def simhash_groups(documents: DataFrame, key: str = "doc_id", text: str = "text",
                   words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups documents whose fingerprints are linked, directly or through
    others, by distances of at most ``max_bits`` bits.

    Returns ``key``, ``fingerprint`` (a signed 64-bit number), ``root`` (the
    smallest fingerprint of the group) and ``component_id`` (its smallest key),
    a row per document. Texts without words share
    the fingerprint 0. A row without a key belongs to its group but never
    names it; a group without any key has none.
    """
    rows = materialize(documents.select(F.col(key).alias("key"),
                                        fingerprint(text, words_per_shingle).alias("fingerprint")))
    # one row per distinct fingerprint, so copies are linked only once
    distinct = rows.groupBy("fingerprint").agg(F.min("key").alias("least"))
    groups = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    placed = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    named = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    labels = placed.join(named, "root").select("fingerprint", "root", "component_id")
    return (rows.join(labels, "fingerprint")
            .select(F.col("key").alias(key), "fingerprint", "root", "component_id"))


def drop_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text",
                         words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keeps one document of each group of near-duplicates, the one with the
    smallest key, with all its columns.

    If that key repeats, one of its rows in the group stays. A group without
    any key also keeps one row.
    """
    groups = materialize(simhash_groups(documents, key, text, words_per_shingle, max_bits)
                         .select(F.col(key).alias("_key"), "fingerprint", "root", "component_id"))
    times = groups.groupBy("_key").agg(F.count(F.lit(1)).alias("n"), F.min("component_id").alias("named"))
    # the keys that go, and those that do not name a single row; mostly few
    others = materialize(times.where("n > 1 OR _key IS NULL OR _key <> named"))
    kept = documents.where(F.col(key).isNotNull()).join(
        broadcast_if_small(others.select(F.col("_key").alias(key))), key, "left_anti")
    unclear = others.where("n > 1 OR _key IS NULL").select("_key")
    if unclear.isEmpty():
        return kept
    chosen = (groups.where(F.col("_key").eqNullSafe(F.col("component_id")))
              .join(unclear.withColumnRenamed("_key", "_again"), F.col("_key").eqNullSafe(F.col("_again")))
              .groupBy("_key", "root").agg(F.min("fingerprint").alias("_fingerprint")).drop("root"))
    again = (documents.join(broadcast_if_small(materialize(chosen)), F.col(key).eqNullSafe(F.col("_key")))
             .where(fingerprint(text, words_per_shingle) == F.col("_fingerprint"))
             .dropDuplicates(["_key", "_fingerprint"]))
    return kept.select(documents.columns).unionByName(again.select(documents.columns))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's near-duplicate group: fingerprints of three-word
    shingles, linked within three bits.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id`` (the smallest ``doc_id`` of the group).
    """
    configure(spark)
    groups = simhash_groups(load(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")
