"""Passages of evaluation sets found in documents.

Every benchmark item is cut into windows of consecutive words. A window is a
set of shingles, and a document holds the window only if it holds all of them,
so one shingle per window is enough to find every candidate. The rarest one in
the corpus is taken, which keeps candidates few. Its place in the window gives
the place where the window would have to start in the document, and the words
there are compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.words import let, shingle_hashes, text_words
from tablewright.operators.relational import broadcast_if_small
from tablewright.session import configure, load, materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 5


def benchmark_windows(benchmark: DataFrame, key: str = "item_id", text: str = "text") -> DataFrame:
    """The distinct windows of all items: ``phrase`` (its words, parted by
    spaces), ``words`` and ``items`` (sorted ids, as text, of the items that
    hold it). An item shorter than a window is one window; an item without
    words has none."""
    items = (benchmark.select(F.col(key).cast("string").alias("item"), text_words(text).alias("all"))
             .where("size(all) > 0").withColumn("n", F.least(F.size("all"), F.lit(WINDOW_WORDS))))
    starts = F.sequence(F.lit(1), F.size("all") - F.col("n") + 1)
    windows = items.select("item", F.explode(F.transform(starts, lambda s: F.slice("all", s, F.col("n"))))
                           .alias("words"))
    return windows.groupBy("words").agg(F.sort_array(F.collect_set("item")).alias("items")).select(
        F.concat_ws(" ", "words").alias("phrase"), "words", "items")


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text",
                            output: str = "overlap") -> DataFrame:
    """Adds to every document what it shares with a benchmark.

    ``benchmark`` has the columns ``item_id`` and ``text``. The new column
    ``output`` is a struct of

    * ``n_words`` and ``n_hit``: the document's words, and those inside any
      occurrence of a window
    * ``spans``: the ``start`` (from 0) and ``size`` in words of each occurrence
    * ``items``: the sorted ids, as text, of the items with occurring windows

    All columns of ``documents`` are kept; one of the same name as ``output``
    is replaced. Missing texts have no words. Every occurrence is found.
    """
    windows = materialize(benchmark_windows(benchmark))
    shingle = F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    sizes = sorted(r[0] for r in windows.select(shingle).distinct().collect()) or [SHINGLE_WORDS]  # 1 to 5
    hashes = F.posexplode(shingle_hashes(F.col("words"), sizes)).alias("at", "hash")
    place, kind = F.floor(F.col("at") / len(sizes)).cast("int"), F.col("at") % len(sizes)
    size_of = F.element_at(F.array(*map(F.lit, sizes)), (kind + 1).cast("int"))

    needed = (windows.select("phrase", F.size("words").alias("n"), shingle.alias("shingle"), hashes)
              .where((size_of == F.col("shingle")) & (place <= F.col("n") - F.col("shingle")))
              .select("phrase", "n", place.alias("inside"), "hash"))
    known = broadcast_if_small(needed.select("hash").distinct())

    # one pass over all texts: where the benchmark's shingles occur
    texts = documents.select(F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("text_hash"),
                             text_words(text).alias("words"))
    found = materialize(texts.select("text_hash", hashes).join(known, "hash")
                        .select("text_hash", place.alias("place"), "hash"))

    rarity = found.groupBy("hash").agg(F.count(F.lit(1)).alias("n_found"))
    rarest = (needed.join(rarity, "hash", "left").groupBy("phrase", "n")
              .agg(F.min(F.struct(F.coalesce("n_found", F.lit(0)).alias("n_found"), "inside", "hash")).alias("r"))
              .where("r.n_found > 0").select("phrase", "n", "r.inside", "r.hash"))
    anchors = broadcast_if_small(rarest.join(windows.select("phrase", "items"), "phrase"))
    # texts are told apart by a hash here: a collision only adds candidates
    candidates = (found.join(anchors, "hash").where("place >= inside")
                  .groupBy("text_hash").agg(F.collect_set(F.struct(
                      (F.col("place") - F.col("inside")).alias("start"), F.col("n").alias("size"),
                      "phrase", "items")).alias("candidates")))
    candidates = broadcast_if_small(materialize(candidates))

    def occurs(words: Column, c: Column) -> Column:
        fits = c["start"] + c["size"] <= F.size(words)
        return fits & (F.concat_ws(" ", F.slice(words, c["start"] + 1, c["size"])) == c["phrase"])

    checked = let(text_words(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.array_sort(F.filter(F.coalesce("_candidates", F.array()), lambda c: occurs(words, c))).alias("found")))
    covered = F.aggregate(
        F.col("_checked.found"), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda s, c: F.struct(F.greatest(s["end"], c["start"] + c["size"]).alias("end"),
                              (s["n"] + F.greatest(F.lit(0), c["start"] + c["size"]
                                                   - F.greatest(s["end"], c["start"]))).alias("n")),
        lambda s: s["n"].cast("long"))
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("_checked.found", lambda c: c["items"]))))
    spans = F.transform("_checked.found", lambda c: F.struct(c["start"].alias("start"), c["size"].alias("size")))
    names = [F.col(f"`{c}`") for c in documents.columns if c != output]
    return (documents.withColumn("_text_hash", F.xxhash64(F.coalesce(F.col(text), F.lit(""))))
            .join(candidates.select(F.col("text_hash").alias("_text_hash"), F.col("candidates").alias("_candidates")),
                  "_text_hash", "left")
            .select(*names, checked.alias("_checked"))
            .select(*names, F.struct(F.col("_checked.n_words").alias("n_words"), covered.alias("n_hit"),
                                     spans.alias("spans"), items.alias("items")).alias(output)))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document shares with the benchmark, in windows of ten words.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurring
    window), ``n_items`` (items with occurring windows), ``items_sha256`` (of
    their sorted ids, joined by commas) and ``contaminated`` (any word hit).
    """
    configure(spark)
    found = find_benchmark_passages(load(spark, data_dir, "documents").select("doc_id", "text"),
                                    load(spark, data_dir, "benchmark"))
    return found.select("doc_id", "overlap.n_words", "overlap.n_hit",
                        F.size("overlap.items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "overlap.items"), 256).alias("items_sha256"),
                        (F.col("overlap.n_hit") > 0).alias("contaminated"))
