"""Allow / block verdicts for page addresses.

Rules for hosts and paths decide where they fit. Other addresses are judged by
a multinomial naive Bayes model over the words of their host and path, learned
from the addresses that rules decide. Host names run words together, so they
are first split into the likeliest words (unigram Viterbi), with word counts
from the text of the pages.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.relational import broadcast_if_small
from tablewright.session import configure, load, materialize

#: Added to every word's count in each class.
SMOOTHING = 1.0


class Rule(NamedTuple):
    """Holds for ``host`` and its subdomains where the path starts with
    ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

# scripts, styles, tags and entities of a page
_MARKUP = r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>|&#?\w+;"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A to Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """A struct with ``name`` and ``verdict`` of the longest rule that fits, or
    null. Of equally long rules the one with the longer host wins."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):  # the last one tested first
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("name"),
                                      F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def split_words(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The likeliest way to write ``name`` as words with these counts. A word
    without a count is the less likely the longer it is; words have no
    greatest length."""
    sizes = sorted({len(word) for word in counts})
    per_letter, scale = math.log(10), math.log(max(1, total))
    best: list[tuple[float, int]] = [(0.0, 0)]
    # A word without a count loses the same for each letter, so one place is
    # the best start for it whatever its end.
    start = (0.0, 0)
    for end in range(1, len(name) + 1):
        options = [(start[0] - (end - 1) * per_letter - scale, start[1])]
        for size in sizes:
            if size > end:
                break
            count = counts.get(name[end - size:end])
            if count:
                options.append((best[end - size][0] + math.log(count) - scale, end - size))
        best.append(max(options))
        start = max(start, (best[end][0] + end * per_letter, end))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1]:end])
        end = best[end][1]
    return words[::-1]


def segment_names(names: DataFrame, texts: DataFrame) -> DataFrame:
    """Splits distinct names (column ``name``) into ``words``, with word counts
    from ``texts`` (column ``text``).

    Names are cut only into pieces as long as some word of the texts, and the
    word counts stay spread over the cluster.
    """
    names = names.where("name <> ''").select("name")
    longest = names.agg(F.coalesce(F.max(F.length("name")), F.lit(0))).first()[0]
    words = F.explode(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    vocabulary = materialize(texts.select(words.alias("word"))
                             .where(F.length("word").between(1, longest))
                             .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    sizes = sorted(r[0] for r in vocabulary.select(F.length("word")).distinct().collect())  # at most `longest`
    starts = F.explode(F.sequence(F.lit(1), F.length("name")))
    fitting = F.filter(F.lit(sizes).cast("array<int>"), lambda n: n <= F.length("name") - F.col("at") + 1)
    parts = materialize(names.select("name", starts.alias("at"))
                        .select("name", "at", F.explode(fitting).alias("size"))
                        .select("name", F.col("name").substr(F.col("at"), F.col("size")).alias("word")).distinct())
    counts = materialize(vocabulary.join(broadcast_if_small(parts.select("word").distinct()), "word", "left_semi"))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    @F.pandas_udf("array<string>")
    def split(names: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([split_words(name, {w["word"]: w["n"] for w in words}, total)
                          for name, words in zip(names, known)])

    # a name holds at most one known word for each of its letters and word lengths
    known = names.join(parts.join(counts, "word"), "name", "left").groupBy("name").agg(
        F.collect_list(F.when(F.col("n").isNotNull(), F.struct("word", "n"))).alias("known"))
    return known.select("name", split("name", "known").alias("words"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, url: str = "url",
               html: str = "html") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` (name of the rule that fits, or null)
    and ``verdict`` (``allow`` or ``block``) to every page.

    All other columns but ``html`` are kept. Where rules decide no address, or
    only in one way, the model follows them: without any it allows.
    """
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in (html, "host", "path", "rule", "verdict")]
    judged = (pages.select(*kept, F.col(url).alias("_url"))
              .select(*kept, url_host(F.col("_url")).alias("host"), url_path(F.col("_url")).alias("path"))
              .withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
              # numbers in a path tell addresses apart but say nothing about them
              .withColumn("_shape", F.regexp_replace(F.lower("path"), r"\p{N}+", "0")))
    # one row per host and path shape from here on, however many pages share it
    sites = materialize(judged.groupBy("host", "_shape").agg(
        F.count_if(F.col("_rule.verdict") == "block").alias("block"),
        F.count_if(F.col("_rule.verdict") == "allow").alias("allow")))

    labels = sites.select("host", F.explode(F.split("host", r"[^\p{L}\p{N}]+")).alias("name")).distinct()
    texts = pages.select(F.regexp_replace(html, _MARKUP, " ").alias("text"))
    segments = segment_names(labels.select("name").distinct(), texts)
    host_words = (labels.join(segments, "name").groupBy("host")
                  .agg(F.flatten(F.collect_list("words")).alias("words")))
    tokens = F.concat(F.transform(F.coalesce("words", F.array()), lambda w: F.concat(F.lit("host:"), w)),
                      F.transform(F.array_remove(F.split("_shape", r"[^\p{L}\p{N}]+"), ""),
                                  lambda w: F.concat(F.lit("path:"), w)))
    words = materialize(sites.join(host_words, "host", "left")
                        .select("host", "_shape", "block", "allow", F.explode(tokens).alias("word")))

    by_word = words.groupBy("word").agg(F.sum("block").alias("block"), F.sum("allow").alias("allow"))
    sums = by_word.agg(F.count(F.lit(1)), F.sum("block"), F.sum("allow")).first()
    n, all_block, all_allow = (x or 0 for x in sums)
    seen = sites.agg(F.sum("block"), F.sum("allow")).first()
    prior = math.log(((seen[0] or 0) + SMOOTHING) / ((seen[1] or 0) + 2 * SMOOTHING))  # a tie allows
    weight = (F.log((F.col("block") + SMOOTHING) / (all_block + SMOOTHING * max(1, n)))
              - F.log((F.col("allow") + SMOOTHING) / (all_allow + SMOOTHING * max(1, n))))
    scores = (words.select("host", "_shape", "word").join(by_word.select("word", weight.alias("weight")), "word")
              .groupBy("host", "_shape").agg(F.sum("weight").alias("_score")))
    learned = F.when(F.coalesce("_score", F.lit(0.0)) + prior > 0, "block").otherwise("allow")
    return (judged.join(broadcast_if_small(materialize(scores)), ["host", "_shape"], "left")
            .select(*kept, "host", "path", F.col("_rule.name").alias("rule"),
                    F.coalesce("_rule.verdict", learned).alias("verdict")))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's address.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (host and path of the
    longest rule that fits, or null) and ``verdict``: the rule's, or the
    model's where no rule fits.
    """
    configure(spark)
    pages = load(spark, data_dir, "pages").select("page_id", "url", "html")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
