"""Live windows over made-up messages: lateness, closing, restarts and silent partitions."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from changelake.sinks.published import PublishedTables
from changelake.streaming.live_windows import (
    all_windows, by_capture_time, closed_windows, late_messages, live_windows_job)

START = datetime(2024, 1, 5, 23)
SCHEMA = "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string"


def message(topic, offset, minute, amount, op="c", partition=0):
    at = START + timedelta(minutes=minute)
    value = {"op": op, "ts_ms": int((at - datetime(1970, 1, 1)).total_seconds() * 1000),
             "source": {"lsn": offset}, "after": {"id": offset, "currency": "btc", "amount": amount}}
    return (f"dbserver1.crypto.{topic}", partition, offset, START + timedelta(seconds=offset), json.dumps(value))


class Job:
    """Every slice is its own run, so each starts from the stored state."""

    def __init__(self, spark, folder):
        self.spark, self.source, self.root = spark, f"{folder}/topic", f"{folder}/windows"
        self.checkpoint = f"{folder}/checkpoint"

    def take(self, rows=()):
        if rows:
            self.spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(self.source)
        stream = self.spark.readStream.schema(SCHEMA).parquet(self.source)
        live_windows_job(by_capture_time(stream), self.root, self.checkpoint, counted=F.col("op") == "c",
                         keys={"currency": F.col("after.currency")},
                         trigger={"availableNow": True}).awaitTermination()

    def read(self, windows):
        rows = windows(self.spark, self.root).collect()
        found = {(r.topic.split(".")[-1], int((r.window_start - START).total_seconds()) // 60):
                 (int(r.amount), r.messages) for r in rows}
        assert len(found) == len(rows)  # one row per window
        return found


def test_totals_do_not_depend_on_batches_and_every_late_message_counts(spark, tmp_path):
    # The withdrawals topic falls silent after one message; four deposits arrive late.
    job = Job(spark, tmp_path)
    job.take([message("deposit", 1, 1, 5), message("withdrawals", 1, 2, 7), message("deposit", 2, 30, 1)])
    assert job.read(closed_windows) == {("deposit", 0): (5, 1)}
    job.take([message("deposit", n, 3, 1) for n in (3, 4, 5)])
    job.take([message("deposit", 6, 4, 1), message("deposit", 7, 31, 2), message("withdrawals", 2, 3, 1)])
    assert job.read(closed_windows) == {("deposit", 0): (5, 1)}
    assert job.read(all_windows) == {("deposit", 0): (5, 1), ("withdrawals", 0): (8, 2), ("deposit", 30): (3, 2)}
    late = {r.topic.split(".")[-1]: r.late_messages for r in late_messages(spark, job.root).collect()}
    assert late == {"deposit": 4, "withdrawals": 0}


def test_a_silent_partition_holds_no_window_open(spark, tmp_path):
    job = Job(spark, tmp_path)
    job.take([message("deposit", 1, 1, 5, partition=1), message("deposit", 2, 2, 1)])
    assert job.read(closed_windows) == {}
    job.take([message("deposit", 3, 11, 1, op="u")])  # any change moves the watermark
    assert job.read(closed_windows) == job.read(all_windows) == {("deposit", 0): (6, 2)}


def test_only_days_with_newly_closed_windows_are_rewritten(spark, tmp_path):
    job = Job(spark, tmp_path)
    folders = lambda: {day: folder for (table, day), folder in PublishedTables(spark, job.root).folders.items()
                       if table == "closed" and day}
    job.take([message("deposit", 1, 1, 5), message("deposit", 2, 70, 1)])
    first = folders()
    job.take([message("deposit", 3, 85, 2)])
    second = folders()
    assert set(first) == {"2024-01-05"} and set(second) == {"2024-01-05", "2024-01-06"}
    assert second["2024-01-05"] == first["2024-01-05"]
    job.take([message("deposit", 4, 95, 2)])
    third = folders()
    assert third["2024-01-05"] == first["2024-01-05"] and third["2024-01-06"] != second["2024-01-06"]
    assert job.read(closed_windows) == {("deposit", 0): (5, 1), ("deposit", 70): (1, 1), ("deposit", 80): (2, 1)}


@pytest.mark.parametrize("published", [True, False])
def test_a_repeated_batch_counts_once(spark, tmp_path, monkeypatch, published):
    job = Job(spark, tmp_path)
    job.take([message("deposit", 1, 1, 5)])
    publish = PublishedTables.publish

    def stop(tables, covers):  # the job dies right before or right after publishing
        if published:
            publish(tables, covers)
        raise RuntimeError("stopped")

    monkeypatch.setattr(PublishedTables, "publish", stop)
    with pytest.raises(Exception, match="stopped"):
        job.take([message("deposit", 2, 2, 1), message("deposit", 3, 30, 1)])
    monkeypatch.undo()
    job.take()
    assert job.read(closed_windows) == {("deposit", 0): (6, 2)}
    assert job.read(all_windows) == {("deposit", 0): (6, 2), ("deposit", 30): (1, 1)}
