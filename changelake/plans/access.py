"""Reader-facing views of the ledger with access policies applied at read time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.policies import (
    LEDGER_OWNERS, PII_READERS, column_mask, privileges_of, resolve_groups,
    secure_transactions)
from ..sources.tables import read_table
from .history import utc
from .lake import open_lake
from .marts import sum_daily_amounts

DEFAULT_READER = "analyst.one@example.org"
DEFAULT_AT = "2024-01-15 00:00:00"


def reader_privileges(spark: SparkSession, folder: str, at: str = DEFAULT_AT) -> DataFrame:
    """Each reader's active groups at ``at`` and what the transaction policies show."""
    groups = resolve_groups(read_table(spark, folder, "access_grants"), utc(at))
    return groups.select(
        "principal", "groups",
        F.array_contains("groups", LEDGER_OWNERS).alias("sees_all_rows"),
        F.array_contains("groups", LEDGER_OWNERS).alias("sees_currency"),
        F.array_contains("groups", PII_READERS).alias("sees_user_id"))


def secured_transactions(spark: SparkSession, folder: str, principal: str = DEFAULT_READER,
                         at: str = DEFAULT_AT) -> DataFrame:
    """The transaction fact as ``principal`` sees it at ``at``."""
    p = privileges_of(read_table(spark, folder, "access_grants"), principal, utc(at))
    return secure_transactions(open_lake(spark, folder).fact(), p)


def daily_amounts_for_reader(spark: SparkSession, folder: str, principal: str = DEFAULT_READER,
                             at: str = DEFAULT_AT) -> DataFrame:
    """Daily amounts grouped by the real currency, then masked for non-owners."""
    p = privileges_of(read_table(spark, folder, "access_grants"), principal, utc(at))
    daily = sum_daily_amounts(open_lake(spark, folder).fact())
    return daily.select("date_partition", "amount_sum", "user_id",
                        column_mask("currency", p.sees_currency).alias("currency"),
                        "transaction_type")
