"""The bucketed sequence operators equal a plain per-key computation.

Inputs are random rows where one key holds most of them, with bucket widths small
enough that every key spans many buckets (and some buckets are empty).
"""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from changelake.operators.positions import with_row_position
from changelake.operators.sequence import (
    in_log_order, log_range, next_in_sequence, number_bucket, previous_in_sequence, running_aggregate,
    top_n_per_group)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    out = []
    for i in range(600):
        key = "hot" if rng.random() < 0.6 else rng.choice(["a", "b", "c", None])
        seq = rng.randrange(0, 10_000)
        out.append((key, seq, i, Decimal(rng.randrange(-500, 500)) / 100, rng.choice([None, 1, 2, 3])))
    return out


def frame(spark, rows):
    return spark.createDataFrame(rows, "k string, seq long, uid long, v decimal(38,18), tag int")


def by_key(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    for g in groups.values():
        g.sort(key=lambda r: (r[1], r[2]))
    return groups


def test_running_sum_inclusive(spark, rows):
    df = running_aggregate(frame(spark, rows), ["k"], [F.col("seq"), F.col("uid")],
                           number_bucket("seq", 97), F.col("v"), fn="sum", out="total")
    assert df.schema["total"].dataType.simpleString() == "decimal(38,18)"
    got = {r.uid: r.total for r in df.collect()}
    for group in by_key(rows).values():
        acc = Decimal(0)
        for r in group:
            acc += r[3]
            assert got[r[2]] == acc


def test_running_max_exclusive(spark, rows):
    df = running_aggregate(frame(spark, rows), ["k"], [F.col("seq"), F.col("uid")],
                           number_bucket("seq", 53), F.col("tag"), fn="max", inclusive=False,
                           out="prior_max")
    got = {r.uid: r.prior_max for r in df.collect()}
    for group in by_key(rows).values():
        best = None
        for r in group:
            assert got[r[2]] == best
            if r[4] is not None:
                best = r[4] if best is None else max(best, r[4])


def test_next_in_sequence(spark, rows):
    unique = list({(r[0], r[1]): r for r in rows}.values())
    df = next_in_sequence(frame(spark, unique), ["k"], "seq", number_bucket("seq", 41), out="nxt")
    got = {(r.k, r.seq): r.nxt for r in df.collect()}
    for key, group in by_key(unique).items():
        seqs = [r[1] for r in group]
        for a, b in zip(seqs, seqs[1:] + [None]):
            assert got[(key, a)] == b


def test_previous_in_sequence_carries_nulls(spark, rows):
    df = previous_in_sequence(frame(spark, rows), ["k"], [F.col("seq"), F.col("uid")],
                              number_bucket("seq", 61), F.col("tag"), out="prev")
    got = {r.uid: r.prev for r in df.collect()}
    for group in by_key(rows).values():
        prev = None
        for r in group:
            assert got[r[2]] == prev
            prev = r[4]


def test_top_n_per_group(spark, rows):
    df = top_n_per_group(frame(spark, rows), ["k"], [F.col("v").desc(), F.col("uid")], 5,
                         salt_buckets=7)
    got = {(r.k, r.rank): r.uid for r in df.collect()}
    for key, group in by_key(rows).items():
        best = sorted(group, key=lambda r: (-r[3], r[2]))[:5]
        for rank, r in enumerate(best, start=1):
            assert got[(key, rank)] == r[2]


def test_row_position_follows_stored_order(spark, tmp_path):
    path = str(tmp_path / "ordered")
    spark.range(0, 5000).coalesce(1).write.option("parquet.block.size", 4096).parquet(path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        df = with_row_position(spark.read.parquet(path), "pos")
        assert df.rdd.getNumPartitions() > 1
        rows = df.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert all(r.pos == r.id + 1 for r in rows) and len(rows) == 5000


def test_row_position_follows_file_names_not_sizes(spark, tmp_path):
    """Spark reads large files first; positions still follow the names."""
    folder = tmp_path / "files"
    folder.mkdir()
    (folder / "a.csv").write_text("0\n1\n")
    (folder / "b.csv").write_text("".join(f"{i}\n" for i in range(2, 4000)))
    (folder / "c.csv").write_text("4000\n")
    rows = with_row_position(spark.read.schema("id long").csv(str(folder)), "pos").collect()
    assert len(rows) == 4001 and all(r.pos == r.id + 1 for r in rows)


@pytest.mark.parametrize("operator", ["running", "next", "previous"])
def test_rows_are_shuffled_once(spark, tmp_path, operator):
    """The join with the summary keeps the window's shuffle: only one exchange carries
    the rows' own columns."""
    path = str(tmp_path / "rows")
    spark.range(100).selectExpr("string(id % 3) k", "id seq", "'x' payload").write.parquet(path)
    rows, bucket = spark.read.parquet(path), number_bucket("seq", 10)
    out = {"running": lambda: running_aggregate(rows, ["k"], [F.col("seq")], bucket, F.col("seq")),
           "next": lambda: next_in_sequence(rows, ["k"], "seq", bucket),
           "previous": lambda: previous_in_sequence(rows, ["k"], [F.col("seq")], bucket,
                                                    F.col("seq"))}[operator]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = out()._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    exchanges = [part for part in plan.split("\n\n") if ") Exchange\n" in part]
    assert len(exchanges) >= 3
    assert sum("payload" in part for part in exchanges) == 1


def test_hot_key_is_spread_over_tasks(spark):
    """One key holding most rows is windowed in many tasks, not one."""
    from pyspark.sql import Window
    rows = spark.range(0, 20000).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(F.lit("cold")).alias("k"),
        (F.col("id") * 7919 % 20000).alias("seq"), F.lit(1).cast("long").alias("one"))
    bucket = number_bucket("seq", 500)
    d = rows.withColumn("_b", bucket)
    w = Window.partitionBy("k", "_b").orderBy("seq")
    tasks = (d.withColumn("x", F.row_number().over(w)).where(F.col("k") == "hot")
             .select(F.spark_partition_id().alias("p")).distinct().count())
    assert tasks > 1
    out = running_aggregate(rows, ["k"], [F.col("seq")], bucket, F.col("one"), out="n")
    got = {r.k: r.m for r in out.groupBy("k").agg(F.max("n").alias("m")).collect()}
    assert got == {"hot": 16000, "cold": 4000}


def test_log_ranges_are_even_when_most_rows_share_one_minute(spark):
    rows = spark.range(40_000).selectExpr(
        "id", "id % 3 AS key", "CASE WHEN id % 10 < 4 THEN NULL WHEN id % 10 < 9 THEN 7 ELSE id END AS at")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        log = in_log_order(rows, [F.col("at").asc_nulls_last()])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    sizes = [r["count"] for r in log.groupBy(log_range()).count().collect()]
    assert len(sizes) == 8 and max(sizes) <= 2 * 40_000 / 8
    counted = running_aggregate(log, ["key"], [F.col("log_number")], log_range(), F.lit(1), out="n").collect()
    for key in range(3):
        own = sorted((r for r in counted if r.key == key), key=lambda r: r.n)
        assert [r.n for r in own] == list(range(1, len(own) + 1))
        times = [r["at"] if r["at"] is not None else 1 << 60 for r in own]
        assert times == sorted(times)
