"""App sessions of users and the transactions made in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import json_string_map, utc_timestamp
from ..operators.sequence import running_aggregate, time_bucket
from .lake import Lake, lines_of_streams
from .monitoring import lsn_of

DAY_MICROS = 86_400_000_000


def user_actions(landing: DataFrame) -> DataFrame:
    """``(user_id, at, is_event)``: app events and created transactions, each change once."""
    lines = lines_of_streams(landing, ("event", "deposit", "withdrawals"))
    is_event = F.col("stream") == "event"
    after = json_string_map("after")
    actions = lines.where((F.col("op") == "c") | (is_event & (F.col("op") == "r"))).select(
        "stream", lsn_of().alias("lsn"), after["user_id"].alias("user_id"),
        utc_timestamp(after["event_timestamp"]).alias("at"))
    once = (actions.where("user_id IS NOT NULL AND at IS NOT NULL").groupBy("stream", "lsn")
            .agg(F.min(F.struct("user_id", "at")).alias("action")))
    return once.select("action.*", is_event.alias("is_event"))


def sessions(actions: DataFrame, pause: str = "30 minutes") -> DataFrame:
    """Sessions of events that follow each other by at most ``pause``, with the number of
    transactions from the first event to ``pause`` after the last.

    Events and transactions are put in one order per user (events first at equal times).
    The latest event before each row tells whether it continues a session; a running maximum
    then carries the session's start.  Both are split by day, so a very active user is
    spread over many tasks.
    """
    order = [F.col("at"), F.col("is_event").desc()]
    event_at = F.when(F.col("is_event"), F.col("at"))
    rows = running_aggregate(actions, ["user_id"], order, time_bucket("at", DAY_MICROS), event_at,
                             fn="max", inclusive=False, out="event_before")
    follows = F.coalesce(F.col("at") <= F.col("event_before") + F.expr(f"INTERVAL {pause}"), F.lit(False))
    rows = rows.withColumn("follows", follows).where("is_event OR follows")
    opens = F.when(F.col("is_event") & ~F.col("follows"), F.col("at"))
    rows = running_aggregate(rows, ["user_id"], order, time_bucket("at", DAY_MICROS), opens,
                             fn="max", out="session_start")
    return rows.groupBy("user_id", "session_start").agg(
        F.max(event_at).alias("session_end"), F.count_if("is_event").alias("events"),
        F.count_if(~F.col("is_event")).alias("transactions"))


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's app sessions with their events and transactions."""
    return sessions(user_actions(Lake(spark, folder).landing()))
