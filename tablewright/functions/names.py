"""Finding many names in texts at once."""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.relational import broadcast_if_small
from tablewright.session import materialize

#: Characters of names that one automaton holds; more are searched in turns.
AUTOMATON_CHARS = 16 << 20


def _letter_or_digit(text: str, at: int) -> bool:
    return 0 <= at < len(text) and unicodedata.category(text[at])[0] in "LN"


def count_names(automaton, text: str) -> Counter:
    """How often each name of an Aho-Corasick automaton (whose values are the
    names) occurs in a lower-case text with no letter or digit beside it.
    Overlapping places and names inside others count."""
    return Counter(name for end, name in automaton.iter(text)
                   if not _letter_or_digit(text, end + 1) and not _letter_or_digit(text, end - len(name)))


def _counter(names) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    """Counts the broadcast ``names`` in texts; builds one automaton per task."""
    kind = pa.list_(pa.struct([("name", pa.string()), ("mentions", pa.int32())]))

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for name in names.value:
            automaton.add_word(name, name)
        automaton.make_automaton()
        for batch in batches:
            counts = (count_names(automaton, (t.as_py() or "").lower()) if names.value else {} for t in batch)
            yield pa.array([[{"name": n, "mentions": c} for n, c in count.items()] for count in counts], kind)

    return search


def find_names(rows: DataFrame, text: str, names: DataFrame, key: str, name: str) -> DataFrame:
    """A row for each row of ``rows`` and each of ``names`` that its text holds.

    Case and white space around names don't matter; empty names are never found,
    and names that several rows of ``names`` share give a row for each. In place
    of ``text`` come ``mentioned_<key>``, the name's key, and ``mentions``, the
    number of places. Every text is read once, however many names there are, unless these
    are too many for one search.
    """
    bare = F.regexp_replace(name, r"^[\s\x{A0}]+|[\s\x{A0}]+$", "")
    known = materialize(names.select(F.col(key).alias("_found"), F.lower(bare).alias("_name")).where("_name <> ''"))
    distinct = known.select("_name").distinct()
    turns = 1 + int((distinct.agg(F.sum(F.length("_name"))).first()[0] or 0) // AUTOMATON_CHARS)
    place = list(dict.fromkeys(c for c in rows.columns if c != text))
    spark, found = rows.sparkSession, None
    for turn in range(turns):
        chosen = distinct.where(F.pmod(F.xxhash64("_name"), F.lit(turns)) == turn)
        searched = spark.sparkContext.broadcast([r[0] for r in chosen.collect()])  # about AUTOMATON_CHARS at most

        counted = F.arrow_udf(_counter(searched), "array<struct<name: string, mentions: int>>")
        part = rows.select(*place, F.explode(counted(F.col(text))).alias("_n")).select(*place, F.col("_n.name").alias("_name"), "_n.mentions")
        found = part if found is None else found.unionByName(part)
    return found.join(broadcast_if_small(known), "_name").select(*place, F.col("_found").alias(f"mentioned_{key}"), "mentions")
