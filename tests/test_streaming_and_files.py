"""Streaming jobs (restart without loss or duplicates) and file-writing jobs."""

import math

import pytest
from pyspark.sql import functions as F

from changelake.plans import lake, maintenance, sources
from changelake.sources.csv import csv_strict_scan

ONCE = {"availableNow": True}


def split_table(spark, folder, name, out, parts, only=None):
    """Copy a stored table into ``parts`` folders of one file each to stream from."""
    rows = spark.read.parquet(f"{folder}/{name}.parquet")
    for i in range(parts) if only is None else only:
        rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(parts)) == i).coalesce(1) \
            .write.parquet(f"{out}/part{i}")


def stream_of(spark, dirs_root, schema, max_files=1):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
            .option("recursiveFileLookup", True).parquet(dirs_root))


def _has_files(spark, path):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def test_clustered_fact_write_sorts_and_separates_ranges(spark, folder):
    df = maintenance.clustered_fact_write(spark, folder)
    fact = lake.Lake(spark, folder).fact()
    assert df.count() == fact.count()
    assert df.exceptAll(fact).count() == 0
    per_file = (df.withColumn("f", F.input_file_name())
                .groupBy("f").agg(F.min(F.struct("currency", "transaction_type")).alias("lo"),
                                  F.max(F.struct("currency", "transaction_type")).alias("hi"))
                .orderBy("lo").collect())
    for a, b in zip(per_file, per_file[1:]):
        assert tuple(a.hi) <= tuple(b.lo)


def test_compaction_keeps_rows_and_bounds_files(spark, folder):
    rows_per_file = 500
    landing = lake.Lake(spark, folder).landing()
    from changelake.config import new_work_dir
    path = f"{new_work_dir(spark, 'compaction-test')}/landing"
    maintenance.compact_landing_lines(landing, path, rows_per_file)
    back = spark.read.parquet(path)
    assert back.select(*maintenance.LANDING_COLUMNS).exceptAll(landing).count() == 0
    assert back.count() == landing.count()
    files = back.withColumn("f", F.input_file_name()).groupBy(*maintenance.FOLDER_COLUMNS).agg(
        F.count_distinct("f").alias("files"), F.count(F.lit(1)).alias("n")).collect()
    for r in files:
        assert r.files <= math.ceil(r.n / rows_per_file)


def test_strict_csv_rejects_a_different_header(spark, tmp_path):
    path = str(tmp_path / "bad.csv")
    with open(path, "w") as f:
        f.write("id,when,user_id,amount,currency,tx_status\n1,x,u,1,btc,complete\n")
    with pytest.raises(Exception, match="(?i)header|CSV"):
        csv_strict_scan(spark, path, sources.DEPOSIT_COLUMNS).collect()


def test_tolerant_csv_totals(spark, tmp_path):
    path = str(tmp_path / "deposits.csv")
    with open(path, "w") as f:  # made-up rows for the test
        f.write("id,event_timestamp,user_id,amount,currency,tx_status\n"
                "1,t,u1, 2.5 ,btc,complete\n2,t,u1,abc,btc,failed\n3,t,,4,btc,complete\n"
                "4,t,u2,,eth,complete\n")
    got = {r.user_id: r.total_amount for r in sources.user_amount_sample(spark, path).collect()}
    assert got == {"u1": 2.5, None: 4.0, "u2": None}


def test_running_total_lines_round_half_even(spark, tmp_path):
    path = str(tmp_path / "deposits.csv")
    with open(path, "w") as f:  # made-up rows for the test
        f.write("id,event_timestamp,user_id,amount,currency,tx_status\n"
                "1,t,u1,2.665,mxn,complete\n2,t,u1, 1 ,,complete\n3,t,u1,abc,mxn,failed\n")
    lines = [r.line for r in sources.strict_running_total_lines(spark, path).orderBy("seq").collect()]
    assert lines == ["Total Amount: 2.66, Currency: mxn", "Total Amount: 1.00, Currency: ",
                     "Total Amount: 2.66, Currency: mxn"]
