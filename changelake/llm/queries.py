"""The operators applied to whole stored tables, one function ``(spark, folder)`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (decontaminate, language, line_dedup, merkle_manifest, ngram_join, packing, passages,
               periodic_runs, personal_data, piece_encoding, token_counts, url_rules, vector_search)

#: Address rules: action, host (with its subdomains) and start of the path.
URL_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"),
             ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a four-word shingle similarity of 0.85 or more."""
    return ngram_join.similar_documents(_table(spark, folder, "documents"), words=4, percent=85)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    return token_counts.token_counts(_table(spark, folder, "documents"),
                                     _tokenizer("byte_bpe_50k.json"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's address, the rule that decides it, and whether it is blocked."""
    return url_rules.judge_pages(_table(spark, folder, "pages"), URL_RULES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of at most 2,048 tokens."""
    return packing.packed_documents(_table(spark, folder, "documents"),
                                    _tokenizer("word_bpe_49k.json"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = _table(spark, folder, "embeddings")
    return vector_search.top_k(vectors, vectors.where("vec_id % 20 = 0"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of its shingles found."""
    return (decontaminate.contained_items(_table(spark, folder, "documents"),
                                          _table(spark, folder, "benchmark"))
            .select("doc_id", "item_id", "n_shingles", "n_shared",
                    (F.col("n_shared") / F.col("n_shingles")).alias("containment")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from its text, declared language and source."""
    docs = _table(spark, folder, "documents")
    return language.identify_languages(docs, language.fit_text_model(docs),
                                       declared=F.col("lang"), host=F.col("source")).drop("row_key")


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that over a tenth of their source's documents repeat."""
    return line_dedup.drop_boilerplate(_table(spark, folder, "documents"), counts=True)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 50-word windows that an earlier document holds, as digests."""
    found = passages.drop_repeated_passages(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the pattern spans, and
    all spans."""
    docs = _table(spark, folder, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit_links(docs))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's piece ids, and a digest of what they decode to."""
    encoded = piece_encoding.encode_texts(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def checked_documents(docs: DataFrame) -> DataFrame:
    """Every document with ``received_text``, as another copy holds its text, against the
    manifest of the stored documents."""
    return (merkle_manifest.row_proofs(docs, received={"text": "received_text"})
            .select("doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"),
                    "folded_root", "verified"))


def collapsed_documents(docs: DataFrame) -> DataFrame:
    """The strongest run of words that repeat at once in every document, with digests of all
    runs and of the text that keeps one period of each."""
    lines = F.transform("runs", lambda run: F.format_string("%d,%d,%d\n", run.start, run.length, run.period))
    return periodic_runs.collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.*",
        F.expr("1000 * strongest.length DIV strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
