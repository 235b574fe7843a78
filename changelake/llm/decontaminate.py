"""Search for benchmark items inside documents by MinHash containment.

An item is contained in a document if at least ``percent`` of its word shingles occur
there.  Items are partitioned by size.  The sketch of an item is its smallest shingle
hashes, more of them than a contained item may miss in its partition; so every document
that contains the item holds some of its sketch, however long the document is.
Candidates are verified by exact shingle containment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import small_side, stored

#: Sketch hashes that a contained item has in common with the document, at least.
SURE_HITS = 4


def shingles(text_col: str, words: int) -> Column:
    """Distinct hashes of the runs of ``words`` words.

    Words are runs of letters and digits, in lower case.  A shorter text is one run; one
    without words has none.
    """
    tokens = F.filter(F.split(F.lower(text_col), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    hashed = F.transform(tokens, lambda w: F.xxhash64(w))
    runs = lambda own: F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(own) - (words - 1))),
        lambda i: F.xxhash64(F.slice(own, i, words))))
    # A lambda's argument is computed once; a column could be computed anew for every run.
    return F.transform(F.array(hashed), lambda own: F.when(F.size(own) > 0, runs(own))
                       .otherwise(F.array().cast("array<bigint>")))[0]


def item_sketches(items: DataFrame, percent: int) -> DataFrame:
    """Adds ``size``, ``sketch`` and ``hits``, the sketch hashes a match must have."""
    missing = lambda size: F.floor(size * F.lit(100 - percent) / 100)
    sized = items.withColumn("size", F.size("shingles")).withColumn(
        "partition", F.pow(F.lit(2), F.ceil(F.log2("size"))).cast("int"))
    return (sized.withColumn("length", F.least("size", missing(F.col("partition")) + SURE_HITS))
            .withColumn("sketch", F.expr("slice(array_sort(shingles), 1, int(length))"))
            .withColumn("hits", F.greatest(F.lit(1), F.col("length") - missing(F.col("size"))))
            .drop("partition", "length"))


def contained_items(docs: DataFrame, benchmark: DataFrame, words: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                    item_text_col: str = "text") -> DataFrame:
    """``(doc_id, text_key, item_id, n_shingles, n_shared)`` for every contained item.

    ``text_key`` is ``xxhash64`` of the document's text.  Null, empty and wordless texts
    contain nothing and are contained nowhere.  Rows without an id are searched too; a row
    repeated in full is reported once, as is an item.
    """
    items = stored(item_sketches(benchmark.select(
        F.col(item_col).alias("item_id"), shingles(item_text_col, words).alias("shingles"))
        .where("size(shingles) > 0").distinct(), percent)
        .withColumn("item", F.xxhash64("item_id", "shingles")), "benchmark")
    sketches = stored(items.select("item", "hits", F.explode("sketch").alias("shingle")), "sketches")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                        F.xxhash64(text_col).alias("text_key"))

    # The outer form keeps Spark from testing every array for being empty first.
    found = (texts.select("text_key", "doc_id", F.explode_outer(shingles("text", words)).alias("shingle"))
             .join(small_side(sketches), "shingle")
             .groupBy("text_key", "doc_id", "item", "hits")
             .agg(F.count_distinct("shingle").alias("n")).where("n >= hits"))
    candidates = stored(found.select("text_key", "item").distinct(), "candidates")

    keys = stored(candidates.select("text_key").distinct(), "candidate-texts")
    arrays = texts.join(small_side(keys), "text_key").select(
        "text_key", "doc_id", shingles("text", words).alias("shingles"))
    return (arrays.join(small_side(candidates), "text_key")
            .join(small_side(items.select("item", "item_id", "size", F.col("shingles")
                                          .alias("wanted")), 1024), "item")
            .withColumn("n_shared", F.size(F.array_intersect("wanted", "shingles")))
            .where(100 * F.col("n_shared") >= percent * F.col("size"))
            .select("doc_id", "text_key", "item_id", F.col("size").cast("long").alias("n_shingles"),
                    F.col("n_shared").cast("long").alias("n_shared")).distinct())


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                      **options) -> DataFrame:
    """The rows of ``docs`` whose text contains no benchmark item; columns are unchanged."""
    texts = stored(contained_items(docs, benchmark, text_col=text_col, **options)
                   .select(F.col("text_key").alias("__key")).distinct(), "contaminated")
    return docs.join(small_side(texts), F.xxhash64(text_col) == F.col("__key"), "left_anti")
