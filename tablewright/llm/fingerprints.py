"""Compact fingerprints that estimate how much two texts overlap.

One-permutation MinHash: each word shingle is hashed once, the hash's leading
bits name a bin, and every bin keeps its smallest hash. An empty bin borrows
from a filled one that is chosen by the empty bin's own random order of all
bins, so texts with the same shingles borrow alike. Only the low-order bits of
each bin are stored; the matches expected by chance are taken off when two
fingerprints are compared.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.words import let, shingle_hashes, text_words
from tablewright.session import configure, load

SHINGLE_WORDS = 5
BINS = 128
#: Bits stored per bin.
BIN_BITS = 8

_BIN_SHIFT = 64 - (BINS - 1).bit_length()


def _bin(h: Column) -> Column:
    return F.shiftrightunsigned(h, _BIN_SHIFT)


def fingerprint(text: str = "text") -> Column:
    """A text's fingerprint: two hexadecimal digits for each of 128 bins.

    Shingles are runs of five words (a shorter text is one shingle). A text
    without words has a fingerprint of zeros.
    """

    def smallest(hashes: Column) -> Column:
        # sorted hashes lie bin by bin, so a bin's first one is its smallest
        return F.filter(hashes, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(hashes, i - 1))))

    def dense(kept: Column) -> Column:
        def borrowed(i: Column) -> Column:
            return F.array_min(F.transform(kept, lambda h: F.struct(F.xxhash64(i, _bin(h)), h.alias("h"))))["h"]

        def filled(bins: Column) -> Column:
            return F.transform(F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long")), lambda i: let(
                F.array_position(bins, i), lambda at: F.when(at > 0, F.get(kept, at.cast("int") - 1))
                .otherwise(borrowed(i))))

        return let(F.transform(kept, _bin), filled)

    words = text_words(text)
    hashes = let(words, lambda w: F.slice(shingle_hashes(w, [SHINGLE_WORDS]), 1,
                                          F.greatest(F.lit(1), F.size(w) - SHINGLE_WORDS + 1)))
    codes = let(let(F.sort_array(hashes), smallest), dense)
    digits = F.transform(codes, lambda h: F.lpad(F.hex(F.coalesce(h, F.lit(0)).bitwiseAND(255)), 2, "0"))
    return F.lower(F.array_join(digits, ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share (0 to 1) of shingles that two fingerprinted texts have
    in common, of all shingles of either. Equal fingerprints give 1."""
    def same(x: Column, y: Column) -> Column:
        return F.size(F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda i: F.substring(x, i, 1) == F.substring(y, i, 1)))

    matches = let(F.unhex(a), lambda x: let(F.unhex(b), lambda y: same(x, y))) / BINS
    chance = 1 / (1 << BIN_BITS)
    return F.greatest(F.lit(0.0), (matches - chance) / (1 - chance))


def with_next_row(rows: DataFrame, key: str, columns: dict[str, Column], runs: int) -> DataFrame:
    """Adds the computed ``columns`` of each row and, named ``next_...``, those
    of the row that follows in ascending order of ``key``, a number; the first
    row follows the last.

    The keys are cut into about ``runs`` runs of neighbours, and each run also
    gets the row that follows it, so a row is shuffled only once. Null keys
    come first; rows with the same key follow each other by the first of
    ``columns``.
    """
    cuts = rows.agg(F.percentile_approx(F.col(key).cast("double"), [i / runs for i in range(1, runs)],
                                        20 * runs)).first()[0] if runs > 1 else []
    # without a cut, one that no key reaches keeps the splits valid
    splits = [float("-inf"), *(sorted(set(cuts or [])) or [1.7e308]), float("inf")]
    placed = Bucketizer(splits=splits, inputCol="_place", outputCol="_run").transform(
        rows.withColumn("_place", F.coalesce(F.col(key).cast("double"), F.lit(float("-inf")))))
    firsts = [tuple(r) for r in placed.groupBy("_run").agg(  # a row per run
        F.min("_place"), F.max(F.col(key).isNull())).orderBy("_run").collect()]
    before = [(first if not null else None, firsts[i - 1][0])
              for i, (_, first, null) in enumerate(firsts)]
    follows = rows.sparkSession.createDataFrame(before, "first double, run double")
    guests = (rows.join(F.broadcast(follows), F.col(key).cast("double").eqNullSafe(F.col("first")))
              .withColumn("_run", F.col("run")).withColumn("_guest", F.lit(1)))
    own = placed.withColumn("_guest", F.lit(0))
    names = list(columns)
    parts = [part.select(key, "_run", "_guest", *(c.alias(n) for n, c in columns.items()))
             for part in (own, guests)]
    order = Window.partitionBy("_run").orderBy("_guest", F.col(key).asc_nulls_first(), names[0])
    return (parts[0].unionByName(parts[1])
            .select("*", *(F.lead(n).over(order).alias(f"next_{n}") for n in names))
            .where("_guest = 0").drop("_run", "_guest"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy whose second half
    is replaced by the start of the next document.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` (likeness of the document and its
    edited copy) and ``near_next`` (of the document and the next one). A
    missing text counts as empty.
    """
    configure(spark)
    documents = load(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    runs = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = with_next_row(documents, "doc_id", {"text": F.col("text"), "fingerprint": fingerprint()}, runs)
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.left("text", (F.col("n_chars") - half).cast("int")), F.left("next_text", half))
    return (rows.withColumn("n_chars", F.char_length("text").cast("long")).withColumn("edited", edited)
            .withColumn("edited_fingerprint", fingerprint("edited"))
            .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                    "edited_fingerprint", likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next")))
