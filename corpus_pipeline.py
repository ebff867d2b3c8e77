"""From raw documents to packed training sequences.

Each stage reads what the one before it wrote. The first four drop documents
and keep all columns of the rest; the last one packs their tokens.

    python -c "import corpus_pipeline as p; p.run(spark, '/data').write.parquet('/out')"
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import benchmarks, language, packing, quality, simhash
from tablewright.session import configure, load, scratch_path, write_table

#: Share of a text's letter n-grams that known languages explain, at least. It
#: does not fall when related languages share the n-grams, as the score does.
LEAST_KNOWN_SHARE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops texts that are missing, hold no letters or are in no language
    that the documents' ``lang`` column teaches."""
    configure(spark)
    found = language.predict_language(docs, language.fit_languages(docs))
    return (docs.withColumn("_found", found)
            .where((F.col("_found.language") != language.UNDETERMINED)
                   & (F.col("_found.known") >= LEAST_KNOWN_SHARE)).select(docs.columns))


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops texts that resemble those labelled as bad in ``labels``."""
    configure(spark)
    scorer = quality.fit_quality(docs, load(spark, data_dir, "labels"))
    return docs.where(quality.score_quality(docs, scorer) >= quality.KEEP_FROM)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-identical texts."""
    configure(spark)
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of ``benchmark``."""
    configure(spark)
    found = benchmarks.find_benchmark_passages(docs, load(spark, data_dir, "benchmark"), output="_overlap")
    return found.where("_overlap.n_hit = 0").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the tokens of all texts into sequences of 2048, with the
    tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    configure(spark)
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each),
    ("benchmark_passages", drop_benchmark_texts),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` and returns the packed
    pieces. Every stage's result is stored below ``spark.checkpoint.dir``."""
    configure(spark)
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), scratch_path(spark, f"corpus-{name}"))
    return docs
