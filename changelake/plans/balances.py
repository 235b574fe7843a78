"""How transactions and balances changed over time, from the silver change rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import MONEY
from .history import TX_KEYS, transaction_changes
from .lake import money_sum, open_lake


def daily_user_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Closing balance per user and currency for every day on which it changed.

    A transaction's state at the end of a day is its change with the largest sequence dated
    that day or earlier.  Each state adds its amount on the day it starts and takes it back
    on the day the next one starts, so a correction or delete counts on its own day and
    earlier balances stand.  Windows run over one row per transaction and day, and over
    one row per user, currency and day.
    """
    changes = transaction_changes(open_lake(spark, folder))
    signed = F.when(F.col("transaction_type") == "deposit", F.col("amount")).otherwise(-F.col("amount"))
    counts = (F.col("_cdc_operation") != "DELETE") & (F.col("tx_status") == "complete")
    last_of_day = changes.groupBy(*TX_KEYS, "date_partition").agg(F.max(F.struct(
        "_sequence", "user_id", "currency",
        F.when(counts, signed).otherwise(F.lit(0)).cast("decimal(38,18)").alias("amount"))).alias("last"))
    by_day = Window.partitionBy(*TX_KEYS).orderBy("date_partition")
    states = (last_of_day
              .withColumn("state", F.max("last").over(by_day.rowsBetween(
                  Window.unboundedPreceding, Window.currentRow)))
              .withColumn("before", F.lag("state").over(by_day)))
    moves = states.select("date_partition", F.explode(F.array(
        F.struct("state.user_id", "state.currency", "state.amount"),
        F.struct("before.user_id", "before.currency",
                 (-F.col("before.amount")).cast("decimal(38,18)").alias("amount")))).alias("move"))
    daily = (moves.where("move.amount != 0")
             .groupBy(F.col("date_partition").alias("balance_date"), "move.user_id", "move.currency")
             .agg(money_sum("move.amount").alias("change")).where("change != 0"))
    of_pair = Window.partitionBy("user_id", "currency").orderBy("balance_date")
    return daily.select("balance_date", "user_id", "currency", F.sum("change").over(
        of_pair.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(MONEY).alias("balance"))


def transaction_current_state_history_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions whose current amount or currency differs from their first version.

    The first version is the insert with the smallest sequence.  Both ends of a
    transaction's history come from one aggregation, which keeps two rows per key and task.
    """
    changes = transaction_changes(open_lake(spark, folder))
    image = F.struct("date_partition", "amount", "currency", "_cdc_operation")
    inserted = F.when(F.col("_cdc_operation") == "INSERT", F.col("_sequence"))
    ends = changes.groupBy(*TX_KEYS).agg(F.max_by(image, "_sequence").alias("now"),
                                         F.min_by(image, inserted).alias("first"))
    drifted = (F.col("now.amount") != F.col("first.amount")) | (
        F.col("now.currency") != F.col("first.currency"))
    return (ends.where((F.col("now._cdc_operation") != "DELETE") & drifted)
            .select("now.date_partition", *TX_KEYS,
                    F.col("first.amount").alias("first_amount"),
                    F.col("now.amount").alias("current_amount"),
                    F.col("first.currency").alias("first_currency"),
                    F.col("now.currency").alias("current_currency")))
