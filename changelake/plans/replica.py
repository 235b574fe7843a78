"""The source tables published as change envelopes, and keyed tables rebuilt from those alone.

An envelope says all that a reader needs: the row before and after, what happened, when, and
where the change stands in the log.  Values travel as text, so every character survives.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import new_work_dir
from ..functions.parsing import last_topic_part, utc_timestamp
from ..sinks.tables import materialized
from .sources import BY_NAME, SOURCE_TABLES, logged_changes, operation_of

DATABASE, SCHEMA = "app", "crypto"
_TRANSACTION = ("event_timestamp STRING, user_id STRING, amount STRING, currency STRING, "
                "tx_status STRING")
#: Columns of the keyed tables, with their types.
TABLES = {
    "deposit": f"id BIGINT, {_TRANSACTION}",
    "withdrawals": f"id BIGINT, {_TRANSACTION}, interface STRING",
    "user_level": "user_id STRING, level INT, jurisdiction STRING, event_timestamp STRING",
    "event": "id BIGINT, event_timestamp STRING, user_id STRING, event_name STRING, platform STRING",
}
ENVELOPE = ("before MAP<STRING, STRING>, after MAP<STRING, STRING>, source STRUCT<db: STRING, "
            "schema: STRING, table: STRING, lsn: BIGINT, ts_ms: BIGINT>, op STRING, ts_ms BIGINT, "
            "transaction STRING")


def change_envelopes(changes: DataFrame, published_ms: int) -> DataFrame:
    """``(topic, value)``: a JSON envelope per logged change.

    ``source`` names the table and the change's place in the log, and the time of the change;
    ``ts_ms`` is the time of publishing.
    """
    source = F.struct(
        F.lit(DATABASE).alias("db"), F.lit(SCHEMA).alias("schema"), last_topic_part("topic").alias("table"),
        F.col("log_number").alias("lsn"), F.unix_millis("event_time").alias("ts_ms"))
    envelope = F.struct("before", "after", source.alias("source"), operation_of("seq"),
                        F.lit(published_ms).alias("ts_ms"), F.lit(None).cast("string").alias("transaction"))
    return changes.select("topic", F.to_json(envelope, {"ignoreNullFields": "false"}).alias("value"))


def publish_changes(spark: SparkSession, folder: str, topics: str) -> None:
    """Write every source row as an envelope to its table's own folder below ``topics``."""
    envelopes = change_envelopes(logged_changes(spark, folder), int(time.time() * 1000))
    envelopes.write.mode("errorifexists").partitionBy("topic").text(topics)


def rebuild_tables(spark: SparkSession, topics: str, target: str) -> DataFrame:
    """Rebuild the keyed tables from published envelopes, each below ``target``.

    A key's row is the image of its last change in the log.  Returns ``(source_table, row_key,
    versions, last_event_time, row_image)`` for all keys, as the written tables hold them.
    """
    change = F.from_json("value", ENVELOPE)
    changes = spark.read.text(topics).select(change.alias("c")).select("c.*")
    keys = F.create_map(*[F.lit(x) for s in SOURCE_TABLES for x in (s.name, s.key)])
    last = materialized(
        changes.select(F.col("source.table").alias("source_table"), "after", "source.lsn")
        .withColumn("row_key", F.col("after")[keys[F.col("source_table")]])
        .groupBy("source_table", "row_key")
        .agg(F.count("*").alias("versions"), F.max_by("after", "lsn").alias("image")), "last-changes")
    written = []
    for name, columns in TABLES.items():
        typed = [f"CAST(image['{column}'] AS {kind}) AS {column}"
                 for column, kind in (c.split() for c in columns.split(", "))]
        path = f"{target}/{name}"
        last.where(F.col("source_table") == name).selectExpr(*typed, "versions").write.parquet(path)
        table = spark.read.parquet(path)
        texts = [x for c in table.columns[:-1] for x in (F.lit(c), F.col(c).cast("string"))]
        written.append(table.select(
            F.lit(name).alias("source_table"), F.col(BY_NAME[name].key).cast("string").alias("row_key"),
            "versions", utc_timestamp("event_timestamp").alias("last_event_time"),
            F.create_map(*texts).alias("row_image")))
    return reduce(DataFrame.unionByName, written)


def replica_from_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the source tables as change envelopes and rebuild them from those alone."""
    work = new_work_dir(spark, "replica")
    publish_changes(spark, folder, f"{work}/topics")
    return rebuild_tables(spark, f"{work}/topics", f"{work}/tables")
