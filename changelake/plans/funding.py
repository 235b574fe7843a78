"""Which deposits paid for each withdrawal, first in, first out.

Per user and currency, deposits lie end to end on a line of money, in the order in which they
took effect, and so do the funded parts of the withdrawals.  A withdrawal takes from the deposits
it overlaps there.  What withdrawals had asked for beyond the money present is left out of the
line: it is the largest amount, so far, by which withdrawals exceed deposits.  Everything is a
running sum or maximum, so a user with a third of all transactions is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import MONEY
from ..operators.sequence import in_log_order, log_range, running_aggregate
from .history import current_transactions_frame
from .lake import open_lake

ACCOUNT = ["user_id", "currency"]


def _less(a: Column, b: Column) -> Column:
    """a - b without losing a fractional digit."""
    return (a.cast("decimal(37,18)") - b.cast("decimal(37,18)")).cast(MONEY)


def funded_withdrawals(transactions: DataFrame) -> DataFrame:
    """``(withdrawal_id, deposit_id, user_id, currency, amount)``: what each withdrawal took.

    ``transactions`` has one row per deposit and withdrawal that took effect, with an amount
    above 0.  At equal times deposits come first, then smaller ids.  The part of a withdrawal
    that no earlier deposit covers is one row without ``deposit_id``; later deposits never pay it.
    """
    zero = F.lit(0).cast(MONEY)
    drawn = F.col("transaction_type") == "withdrawal"
    rows = in_log_order(transactions.select(*ACCOUNT, "id", "amount", "ts_event", drawn.alias("drawn")),
                        [F.col("ts_event"), F.col("drawn"), F.col("id")], "_at")

    def running(df: DataFrame, value: Column, **kw) -> DataFrame:
        return running_aggregate(df, ACCOUNT, [F.col("_at")], log_range("_at"), value, **kw)

    rows = running(rows, F.when(F.col("drawn"), zero).otherwise(F.col("amount")), out="paid_in")
    rows = running(rows, F.when(F.col("drawn"), F.col("amount")).otherwise(zero), out="asked")
    beyond = F.greatest(_less(F.col("asked"), F.col("paid_in")), zero)
    rows = running(rows, beyond, fn="max", inclusive=False, out="unfunded_before").withColumn(
        "unfunded_before", F.coalesce("unfunded_before", zero)).withColumn(
        "unfunded", F.greatest("unfunded_before", beyond))
    withdrawals = rows.where("drawn").select(
        *ACCOUNT, "id", _less(F.col("unfunded"), F.col("unfunded_before")).alias("missing"),
        _less(_less(F.col("asked"), F.col("amount")), F.col("unfunded_before")).alias("start"),
        _less(F.col("asked"), F.col("unfunded")).alias("end"))
    deposits = rows.where("NOT drawn").select(
        *ACCOUNT, "id", _less(F.col("paid_in"), F.col("amount")).alias("start"), F.col("paid_in").alias("end"))

    # Every stretch begins where a deposit or a withdrawal does, and ends with the first to end.
    stretch = F.struct("start", "end", "id")
    borders = deposits.select(*ACCOUNT, "start", stretch.alias("deposit")).unionByName(
        withdrawals.where("end > start").select(*ACCOUNT, "start", stretch.alias("withdrawal")),
        allowMissingColumns=True)
    borders = in_log_order(borders, [F.col("start")], "_at")
    for side in ("deposit", "withdrawal"):
        borders = running(borders, F.col(side), fn="max", out=f"last_{side}")
    taken = borders.select(
        F.col("last_withdrawal.id").alias("withdrawal_id"), F.col("last_deposit.id").alias("deposit_id"), *ACCOUNT,
        F.when(F.col("last_deposit").isNotNull() & F.col("last_withdrawal").isNotNull(),
               _less(F.least("last_deposit.end", "last_withdrawal.end"), F.col("start"))).alias("amount"))
    missing = withdrawals.select(F.col("id").alias("withdrawal_id"), F.lit(None).cast("bigint").alias("deposit_id"),
                                 *ACCOUNT, F.col("missing").alias("amount"))
    return taken.unionByName(missing).where("amount > 0")


def withdrawal_funding(spark: SparkSession, folder: str) -> DataFrame:
    """The deposits behind every completed withdrawal, and what no deposit covers."""
    current = current_transactions_frame(open_lake(spark, folder))
    return funded_withdrawals(current.where("tx_status = 'complete' AND amount > 0"))
