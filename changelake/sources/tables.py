"""Readers for the stored Parquet tables the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import apply_session_settings

# Tables of the ledger application, stored one Parquet file or folder each.
LEDGER_TABLES = (
    "landing_records", "topic_messages", "deposit_source", "withdrawal_source",
    "user_level_source", "app_event_source", "access_grants",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table; Catalyst prunes its columns and pushes filters into the scan.

    All clocks in the data are UTC, so the reader also pins the session time zone (and
    adaptive execution) that every job's dates depend on.
    """
    apply_session_settings(spark)
    return spark.read.parquet(table_path(folder, name))


def layer_table_scan(spark: SparkSession, layer: str, name: str) -> DataFrame:
    """Read a whole catalog table by layer-qualified name (one database per layer)."""
    return spark.table(f"{layer}.{name}")
