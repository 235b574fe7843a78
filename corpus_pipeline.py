"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps, with the same
columns; the last one returns the packing plan.  Every stage's result is written to the
cluster's shared folder and read again by the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm import decontaminate, language, line_dedup, ngram_join, packing
from changelake.llm.tables import stored


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones show."""
    return language.keep_known_languages(docs, language.fit_text_model(docs),
                                         declared=F.col("lang"), host=F.col("source"))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that over a tenth of their source's documents repeat."""
    return line_dedup.drop_boilerplate(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with a five-word shingle similarity of 0.8 or more."""
    return ngram_join.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no item of the benchmark table."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's place in training sequences of 2,048 tokens."""
    return packing.packed_documents(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), memory=PACKING_MEMORY)


#: Bytes of remembered words per process when packing: executors hold other stages' memory too.
PACKING_MEMORY = 24 << 20

STAGES = [
    ("language ID", identify_language),
    ("line dedup", drop_boilerplate_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return docs
