"""Event-time watermarks evaluated per arrival, as a batch computation.

A streaming engine keeps, per input, the largest event time seen so far minus an
allowed delay; a row whose window already ended at or before that watermark is late
and dropped.  Replaying a stored log in arrival order gives the same decisions
deterministically: the watermark at a row is the running maximum of event time over
strictly earlier arrivals, minus the delay.  The running maximum is split into even ranges
of the arrival order (``operators.sequence``), so one busy topic or minute is not one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sequence import in_log_order, log_range, running_aggregate


def arrival_watermark(df: DataFrame, inputs: list[str], event_time: str,
                      arrival_order: list[Column], delay: str,
                      out: str = "watermark") -> DataFrame:
    """Add the watermark in force when each row arrived (NULL for an input's first row).

    ``delay`` is an interval literal such as ``'2 seconds'``.
    """
    log = in_log_order(df, arrival_order, "_arrival")
    with_max = running_aggregate(log, inputs, [F.col("_arrival")], log_range("_arrival"),
                                 F.col(event_time), fn="max", inclusive=False,
                                 out="_max_before")
    return (with_max.withColumn(out, F.col("_max_before") - F.expr(f"INTERVAL {delay}"))
            .drop("_max_before", "_arrival"))


def tumbling_window(ts: str, size: str) -> Column:
    """[start, end) tumbling window aligned to the epoch (so to the minute / hour)."""
    return F.window(F.col(ts), size)


def is_late(window_end: Column, watermark: Column) -> Column:
    """A row is late when its window ended at or before the watermark."""
    return F.coalesce(window_end <= watermark, F.lit(False))


def kafka_arrival_order() -> list[Column]:
    return [F.col("kafka_ts"), F.col("kafka_partition"), F.col("kafka_offset")]
