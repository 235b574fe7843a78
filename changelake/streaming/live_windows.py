"""Live totals per time window, exact for every arrival and stored once a window closes.

The watermark of a topic is the largest event time among its earlier messages minus a delay;
a message whose window had ended by then is late.  The engine's own watermark moves only
between micro-batches, so which rows it drops depends on where batches are cut.  Here each
batch applies the rule per message and hands the newest event time of every topic to the next,
so any cutting gives the same totals.  Topics do not wait for each other, and a silent
partition holds nothing open, because the newest message of any partition moves the watermark.

A batch publishes three tables below ``root`` in one step (``sinks.published``):

* ``clocks``: per topic, the newest event time and how many messages were ignored as late;
* ``open``: the totals of windows that may still grow;
* ``closed``: the totals of all other windows, one row for each that had a counted message.
  Only the days in which windows closed are written anew.

A batch that was published before the job stopped is skipped when it is run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.parsing import MONEY, strip_zone_suffix, utc_timestamp
from ..operators.envelope import with_capture_fields
from ..operators.watermark import arrival_watermark, is_late, kafka_arrival_order, tumbling_window
from ..sinks.published import PublishedTables
from ..sinks.tables import materialized, rebalanced

CLOCKS = "topic string, latest timestamp, late_messages bigint"
WINDOW = ["topic", "window_date", "window_start", "window_end"]


def by_capture_time(messages: DataFrame) -> DataFrame:
    """Messages with the time at which the change was captured as their event time."""
    return with_capture_fields(messages.where("value IS NOT NULL")).withColumn("at", F.col("ts"))


def by_business_time(messages: DataFrame) -> DataFrame:
    """Messages with the row's own event time; those without a readable one are left out."""
    rows = with_capture_fields(messages.where("value IS NOT NULL")).where("after IS NOT NULL")
    return rows.withColumn("at", utc_timestamp(strip_zone_suffix("after.event_timestamp")))


def _added(batch: DataFrame, clocks: DataFrame, keys: dict[str, Column], counted: Column,
           size: str, delay: str) -> DataFrame:
    """What one batch adds per topic, window, key and lateness."""
    # Rows are put in order of arrival first, so only the columns in use are carried there.
    used = batch.where("at IS NOT NULL").select(
        "topic", "at", "kafka_ts", "kafka_partition", "kafka_offset", counted.alias("counted"),
        F.when(counted, F.col("after.amount")).alias("amount"), *[column.alias(name) for name, column in keys.items()])
    rows = arrival_watermark(used, ["topic"], "at", kafka_arrival_order(), delay).withColumn(
        "w", tumbling_window("at", size))
    carried = F.col("latest") - F.expr(f"INTERVAL {delay}")
    return rows.join(clocks, "topic", "left").groupBy(
        "topic", F.to_date("w.start").alias("window_date"), F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"), *keys,
        is_late(F.col("w.end"), F.greatest("watermark", carried)).alias("late")).agg(
        F.sum("amount").cast(MONEY).alias("amount"), F.count_if("counted").alias("messages"),
        F.count("*").alias("arrived"), F.max("at").alias("newest"))


def live_windows_job(messages: DataFrame, root: str, checkpoint: str, keys: dict[str, Column],
                     counted: Column | None = None, size: str = "10 minutes", delay: str = "2 seconds",
                     trigger: dict | None = None) -> StreamingQuery:
    """Keep the amounts and numbers of ``messages`` per window and ``keys`` under ``root``.

    ``messages`` is a stream with its event time in ``at``.  All of them move the watermark;
    those that fulfil ``counted`` (default: all) are in the totals.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tables = PublishedTables(spark, root)
        if tables.covers > batch_id:
            return
        first = not tables.folders
        clocks = spark.createDataFrame([], CLOCKS) if first else spark.read.parquet(tables.path("clocks"))
        added = materialized(_added(batch, clocks, keys, F.lit(True) if counted is None else counted,
                                    size, delay), "live-windows")
        moved = added.select("topic", F.col("newest").alias("latest"),
                             F.when(F.col("late"), F.col("arrived")).otherwise(0).alias("late_messages"))
        totals = added.where("NOT late AND messages > 0").select(*WINDOW, *keys, "amount", "messages")
        if not first:
            totals = totals.unionByName(spark.read.parquet(tables.path("open")))
        clocks = tables.write("clocks", clocks.unionByName(moved).groupBy("topic").agg(
            F.max("latest").alias("latest"), F.sum("late_messages").alias("late_messages")))
        border = clocks.select("topic", (F.col("latest") - F.expr(f"INTERVAL {delay}")).alias("border"))
        totals = materialized(
            totals.groupBy(*WINDOW, *keys).agg(F.sum("amount").cast(MONEY).alias("amount"),
                                               F.sum("messages").alias("messages"))
            .join(border, "topic").withColumn("closed", is_late(F.col("window_end"), F.col("border")))
            .drop("border"), "live-windows")
        tables.write("open", totals.where("NOT closed").drop("closed"))
        closed = totals.where("closed").drop("closed")
        days = [r.window_date for r in closed.select("window_date").distinct().collect()]
        if days or first:
            stored = tables.paths_of_days("closed", days)
            if stored:
                closed = closed.unionByName(spark.read.schema(closed.schema).parquet(*stored))
            tables.write_days("closed", rebalanced(closed, ["window_date"]), days, "window_date")
        tables.publish(batch_id + 1)

    return (messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def closed_windows(spark: SparkSession, root: str) -> DataFrame:
    """The keyed table: one row per topic, closed window and key."""
    return spark.read.parquet(PublishedTables(spark, root).path("closed"))


def all_windows(spark: SparkSession, root: str) -> DataFrame:
    """Closed windows and, as they stand now, those still open."""
    tables = PublishedTables(spark, root)
    return spark.read.parquet(tables.path("closed")).unionByName(
        spark.read.parquet(tables.path("open")))


def late_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages ignored as late per topic, over the job's whole life."""
    return spark.read.parquet(PublishedTables(spark, root).path("clocks")).select("topic", "late_messages")
