"""Row filters, column masks and group redaction for a named reader.

Privileges come from a grants table (principal, group_name, granted_at, expires_at):
a grant is active at T when granted_at <= T and expires_at is NULL or after T;
principals compare after trimming spaces and ignoring case.  A reader's privileges are
resolved to one row, so applying them needs no join with the data.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEDGER_OWNERS = "ledger_owners"
PII_READERS = "pii_readers"
CURRENCY_MASK = "**** you cannot see this currency ****"
REDACTED = "REDACTED"


def normalized_principal(c: Column) -> Column:
    return F.lower(F.trim(c))


def active_at(at: datetime) -> Column:
    t = F.lit(at).cast("timestamp")
    return (F.col("granted_at") <= t) & (F.col("expires_at").isNull() | (F.col("expires_at") > t))


def resolve_groups(grants: DataFrame, at: datetime) -> DataFrame:
    """principal (trimmed, lower case) -> sorted distinct active groups (maybe empty)."""
    active_group = F.when(active_at(at), F.col("group_name"))
    return grants.groupBy(normalized_principal(F.col("principal")).alias("principal")).agg(
        F.array_sort(F.collect_set(active_group)).alias("groups"))


@dataclass(frozen=True)
class Privileges:
    principal: str
    groups: tuple[str, ...]

    @property
    def sees_all_rows(self) -> bool:
        return LEDGER_OWNERS in self.groups

    @property
    def sees_currency(self) -> bool:
        return LEDGER_OWNERS in self.groups

    @property
    def sees_user_id(self) -> bool:
        return PII_READERS in self.groups


def privileges_of(grants: DataFrame, principal: str, at: datetime) -> Privileges:
    """Resolve one reader (a single aggregated row reaches the driver)."""
    who = principal.strip().lower()
    row = (resolve_groups(grants.where(normalized_principal(F.col("principal")) == who), at)
           .first())
    return Privileges(who, tuple(row["groups"]) if row else ())


def row_filter(df: DataFrame, privileged: bool, predicate: Column) -> DataFrame:
    """All rows for a privileged reader, else only rows meeting ``predicate``."""
    return df if privileged else df.where(predicate)


def column_mask(col: str, visible: bool, text: str = CURRENCY_MASK) -> Column:
    return F.col(col) if visible else F.lit(text)


def group_redaction(col: str, member: bool, text: str = REDACTED) -> Column:
    return F.col(col) if member else F.lit(text)


def even_id(col: str = "id") -> Column:
    return F.pmod(F.col(col), F.lit(2)) == 0


def secure_transactions(fact: DataFrame, p: Privileges) -> DataFrame:
    """The fact as reader ``p`` may see it: row filter, currency mask, user redaction."""
    rows = row_filter(fact, p.sees_all_rows, even_id("id"))
    return rows.select(*[
        column_mask("currency", p.sees_currency).alias("currency") if c == "currency"
        else group_redaction("user_id", p.sees_user_id).alias("user_id") if c == "user_id"
        else F.col(c) for c in fact.columns])


def register_policy_functions(spark: SparkSession) -> None:
    """SQL functions for views: ``currency_mask(currency, sees_currency)`` and
    ``even_filter(id, sees_all_rows)``, for readers resolved outside the query."""
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION currency_mask(currency STRING,
                  sees_currency BOOLEAN) RETURNS STRING
                  RETURN CASE WHEN sees_currency THEN currency ELSE '{CURRENCY_MASK}' END""")
    spark.sql("""CREATE OR REPLACE TEMPORARY FUNCTION even_filter(id BIGINT,
                 sees_all_rows BOOLEAN) RETURNS BOOLEAN
                 RETURN sees_all_rows OR pmod(id, 2) = 0""")
