"""Table maintenance: clustered rewrites and small-file compaction.

Both write to a new location and never overwrite a path the same job reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import new_work_dir
from ..sinks.tables import clustered_write, compact
from .lake import FACT_COLUMNS, Lake, open_lake

LANDING_COLUMNS = ["file_name", "op", "ts", "transaction", "before", "after", "source"]
FOLDER_COLUMNS = ["stream", "ts_year", "ts_month", "ts_day"]


def clustered_fact_write(spark: SparkSession, folder: str) -> DataFrame:
    """The transaction fact written range-clustered and sorted by currency and type."""
    path = f"{new_work_dir(spark, 'clustered-fact')}/fact"
    clustered_write(open_lake(spark, folder).fact(), path, ["currency", "transaction_type"])
    return spark.read.parquet(path).select(*FACT_COLUMNS)


def landing_folders(landing: DataFrame) -> DataFrame:
    """Landing lines with the stream and capture-date folder their file sits in."""
    name = F.col("file_name")
    return landing.select(
        *LANDING_COLUMNS,
        F.regexp_extract(name, r"^landing/(?:stream=)?([^/]+)/", 1).alias("stream"),
        F.regexp_extract(name, r"ts_year=(\d+)", 1).cast("int").alias("ts_year"),
        F.regexp_extract(name, r"ts_month=(\d+)", 1).cast("int").alias("ts_month"),
        F.regexp_extract(name, r"ts_day=(\d+)", 1).cast("int").alias("ts_day"))


def compact_landing_lines(landing: DataFrame, path: str,
                          rows_per_file: int = 1_000_000) -> None:
    """Compact landing lines into at most ceil(n / rows_per_file) files per folder."""
    compact(landing_folders(landing), path, FOLDER_COLUMNS, rows_per_file)


def compact_landing_files(spark: SparkSession, folder: str,
                          rows_per_file: int = 1_000_000) -> DataFrame:
    """A compacted copy of the landing lines, read back with every column."""
    path = f"{new_work_dir(spark, 'compacted-landing')}/landing"
    compact_landing_lines(Lake(spark, folder).landing(), path, rows_per_file)
    return spark.read.parquet(path).select(*LANDING_COLUMNS)
