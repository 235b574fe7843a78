"""Changes that the capture lost, found by what the next change of the same row starts from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import RunInfo
from ..functions.parsing import bigint_from_text
from ..operators.sequence import in_log_order, log_range, previous_in_sequence
from ..sinks.tables import materialized
from .lake import BRONZE_STREAMS, CDC_OPS, Lake, bronze_typed

STREAMS = (*BRONZE_STREAMS, "event")


def _image(column: str) -> Column:
    """The fields of an image that have a value, by name: equal exactly if the images are."""
    return F.array_sort(F.filter(F.map_entries(column), lambda field: field["value"].isNotNull()))


def change_links(landing: DataFrame) -> DataFrame:
    """One row per change, and per line whose row cannot be told.

    ``link`` is ``whole``, ``broken`` or ``unreadable``.  A change is broken if its row was left
    in another state than the change starts from; ``expected`` is how the row was left (null:
    absent) and ``found`` what the change starts from (null: a new row).  Lines with one stream
    and log sequence number are one change.  Snapshot rows start anew and are never broken.
    """
    lines = bronze_typed(landing, RunInfo(), STREAMS)
    needed = {"before": F.col("op").isin("u", "d"), "after": F.col("op").isin("r", "c", "u")}
    key_of = lambda image: F.when(F.col("stream") == "user_level", F.col(image)["user_id"]).otherwise(
        F.col(image)["id"])
    readable = F.coalesce(F.col("op").isin(*CDC_OPS), F.lit(False))
    for image, needs in needed.items():
        readable = readable & F.coalesce(~needs | key_of(image).isNotNull(), F.lit(False))
    lines = lines.select(
        "stream", "date_partition", "ts_source_stream", "op", bigint_from_text(F.col("source")["lsn"]).alias("lsn"),
        F.when(F.col("op") == "d", key_of("before")).otherwise(key_of("after")).alias("row_key"),
        readable.alias("readable"), *[F.when(needs, _image(image)).alias(image) for image, needs in needed.items()])
    # Of the copies of a change, one is taken whole; the date is that of the earliest.
    kept = F.min(F.struct("ts_source_stream", "date_partition", "op", "row_key", "before", "after"))
    changes = lines.where("readable").groupBy("stream", "lsn").agg(kept.alias("kept")).select("stream", "lsn", "kept.*")
    ordered = in_log_order(changes, [F.col("lsn")], "_at")
    linked = previous_in_sequence(ordered, ["stream", "row_key"], [F.col("_at")], log_range("_at"),
                                  F.struct("op", "after"), out="last")
    present = F.col("last").isNotNull() & (F.col("last.op") != "d")
    continues = (F.when(F.col("op") == "r", True).when(F.col("op") == "c", ~present)
                 .otherwise(present & F.col("before").eqNullSafe(F.col("last.after"))))
    broken = F.when(~continues, True)
    linked = linked.select(
        "stream", F.col("date_partition").alias("capture_date"), "row_key", "lsn", "op",
        F.when(broken, F.when(present, F.col("last.after"))).alias("expected"),
        F.when(broken, F.col("before")).alias("found"), F.when(broken, "broken").otherwise("whole").alias("link"))
    unreadable = lines.where("NOT readable").select(
        "stream", F.col("date_partition").alias("capture_date"), "row_key", "lsn", "op",
        F.lit("unreadable").alias("link"))
    return linked.unionByName(unreadable, allowMissingColumns=True)


def count_links(links: DataFrame) -> DataFrame:
    """Changes, broken links and unreadable lines per stream and capture date."""
    return links.groupBy("stream", "capture_date").agg(
        F.count_if(F.col("link") != "unreadable").alias("changes"),
        F.count_if(F.col("link") == "broken").alias("broken_links"),
        F.count_if(F.col("link") == "unreadable").alias("unreadable_lines"))


def lost_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Where the capture lost changes, per stream and day.

    The links are written to the shared folder (``change-links-*``), where the broken ones can be
    read with the image that was expected and the one found.
    """
    return count_links(materialized(change_links(Lake(spark, folder).landing()), "change-links"))
