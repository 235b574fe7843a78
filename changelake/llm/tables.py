"""Intermediate tables and joins with a side of checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from changelake.config import new_work_dir

#: A side of at most this many rows may be copied to every executor.
SMALL_ROWS = 1_000_000
SMALL_BYTES = 64 << 20
#: What Spark hands to Python at once, in rows and bytes; texts and hash arrays are large.
BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": 1000,
           "spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20}


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write the rows to the cluster's shared folder and read them back, so that later
    steps neither repeat the work nor depend on the executors that did it."""
    path, conf = new_work_dir(frame.sparkSession, purpose), frame.sparkSession.conf
    before = {setting: conf.get(setting) for setting in BATCHES}
    try:
        for setting, limit in BATCHES.items():
            conf.set(setting, limit)
        frame.write.parquet(path)
    finally:
        for setting, limit in before.items():
            conf.set(setting, limit)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def small_side(frame: DataFrame, row_bytes: int = 32) -> DataFrame:
    """Mark a stored table for broadcast if it is small; otherwise leave the join to
    Spark, which then shuffles both sides and splits skewed keys."""
    limit = min(SMALL_ROWS, SMALL_BYTES // row_bytes)
    return F.broadcast(frame) if frame.limit(limit + 1).count() <= limit else frame


def text_sample(rows: DataFrame, n: int, chars: int) -> list[Row]:
    """At most ``n`` different texts, chosen by hash.

    ``rows`` has a column ``text``, of which ``chars`` characters are returned.
    """
    key = F.xxhash64("text")
    last = rows.select(key.alias("key")).distinct().orderBy("key").limit(n).agg(F.max("key")).first()[0]
    if last is None:
        return []
    return (rows.where(key <= last).withColumn("key", key)
            .groupBy("key").agg(F.first(F.struct(F.substring("text", 1, chars).alias("text"))).alias("row"))
            .select("row.*").collect())


def labelled_sample(rows: DataFrame, n: int, chars: int) -> list[Row]:
    """At most ``n`` different texts of each label, chosen by hash, as ``(label, text)``.

    ``rows`` has the columns ``label`` and ``text``; ``chars`` characters of a text are returned.
    """
    keyed = rows.withColumn("key", F.xxhash64("text"))
    place = F.row_number().over(Window.partitionBy("label").orderBy("key"))
    last = (keyed.select("label", "key").distinct().withColumn("place", place).where(F.col("place") <= n)
            .groupBy("label").agg(F.max("key").alias("last")))
    return (keyed.join(F.broadcast(last), "label").where("key <= last").groupBy("label", "key")
            .agg(F.first(F.substring("text", 1, chars)).alias("text")).select("label", "text").collect())
