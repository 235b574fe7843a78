"""Writing tables: intermediate results, clustered layouts, compaction, idempotent batches.

Plain Parquet has no transactions, so these writers follow three rules:

* never overwrite a path the same plan reads (write a new location instead);
* a run that fails publishes nothing (readers take the newest complete version, see
  ``sinks.published``);
* a retried streaming batch replaces its own output (one folder per batch id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import new_work_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def materialized(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back, so that later steps see the
    same rows whatever happens to the executors that computed them."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def range_clustered(df: DataFrame, cols: list[str], partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned on ``cols`` (plus a row hash to split heavy values) and
    sorted by ``cols`` within each partition: the layout of a clustered write."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in cols]
    hashable = hashable_columns(df)
    if hashable:
        keys.append(F.xxhash64(*hashable))
    return df.repartitionByRange(n, *keys).sortWithinPartitions(*cols)


def hashable_columns(df: DataFrame) -> list[str]:
    """Columns a row hash may use (Spark refuses to hash maps)."""
    return [f.name for f in df.schema.fields if "map<" not in f.dataType.simpleString()]


def rebalanced(df: DataFrame, cols: list[str]) -> DataFrame:
    """``df`` grouped by ``cols`` into evenly sized write tasks and sorted by ``cols``.

    The ``rebalance`` hint lets adaptive execution split a value of ``cols`` that is
    too large for one task and merge small ones, without a sampling pass; each file
    then holds few values of ``cols``, in order.
    """
    return df.hint("rebalance", *cols).sortWithinPartitions(*cols)


def clustered_write(df: DataFrame, path: str, cols: list[str], files: int | None = None,
                    rows_per_file: int | None = None) -> None:
    """Write files range-clustered on ``cols`` and sorted within each file.

    ``repartitionByRange`` samples the data for balanced ranges, so each file covers a
    contiguous slice of the ``cols`` order and Parquet min/max statistics let readers
    skip files.  A row hash is added as the last range key: a value of ``cols`` that
    holds a large share of the rows is split across several files (which then share
    only that boundary value) instead of landing in one task.  ``files`` defaults to
    the session's shuffle partitions.
    """
    writer = range_clustered(df, cols, files).write.mode("errorifexists")
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.parquet(path)


def compact(df: DataFrame, path: str, folder_cols: list[str], rows_per_file: int = 1_000_000,
            fmt: str = "parquet") -> None:
    """Rewrite ``df`` into fewer, larger files under the same folder layout.

    Each row gets its position within its folder (a running count ordered by a row
    hash, split into hash ranges so a huge folder is counted in parallel); positions
    are cut into chunks of ``rows_per_file`` and rows are shuffled by (folder, chunk).
    A task then holds whole chunks, so a folder of n rows gets at most
    ceil(n / rows_per_file) files, and a folder with a third of all rows is still
    written by many tasks.
    """
    from ..operators.sequence import running_aggregate
    cols = df.columns
    hashed = df.withColumn("_h", F.xxhash64(*(hashable_columns(df) or cols)))
    positioned = running_aggregate(
        hashed, folder_cols, [F.col("_h")], F.shiftright(F.col("_h"), 54),
        F.lit(1).cast("bigint"), fn="sum", out="_pos")
    chunked = positioned.withColumn(
        "_chunk", F.floor((F.col("_pos") - 1) / F.lit(rows_per_file)).cast("bigint"))
    laid_out = chunked.repartition(*[F.col(c) for c in folder_cols], F.col("_chunk")).select(*cols)
    (laid_out.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file)
     .partitionBy(*folder_cols).format(fmt).save(path))


def write_batch(df: DataFrame, root: str, batch_id: int, writer: str = "main",
                partition_by: list[str] | None = None) -> None:
    """Idempotent batch output: a retried batch overwrites only its own folder.

    Several streaming queries may feed one table: each writes under its own
    ``writer=<name>`` folder, so their batch ids never collide.  ``partition_by``
    adds folders below the batch (e.g. a date) that later reads can prune to.  The batch's
    number is read back as ``sink_batch``, beside any ``batch_id`` among the columns.
    """
    out = df.write.mode("overwrite")
    if partition_by:
        out = out.partitionBy(*partition_by)
    out.parquet(f"{root.rstrip('/')}/writer={writer}/sink_batch={batch_id}")


def read_keyed_batches(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """The keyed table kept by ``write_batch``: per key, the row of the latest batch
    (writers must not share keys)."""
    from ..operators.history import latest_per_key
    rows = spark.read.parquet(root).drop("writer")
    return latest_per_key(rows, keys, [F.col("sink_batch")]).drop("sink_batch")


def latest_version(spark: SparkSession, target_path: str) -> tuple[int, str] | None:
    """(number, path) of the newest ``v<N>`` folder of a versioned table, if any."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(target_path)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return None
    folders = {status.getPath().getName(): status.getPath() for status in fs.listStatus(root)
               if status.isDirectory()}
    numbers = sorted((int(name[1:]) for name in folders if name[:1] == "v" and name[1:].isdigit()), reverse=True)
    for number in numbers:  # nearly always the first is complete
        path = folders[f"v{number}"]
        if fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
            return number, path.toString()
    return None
