"""Gold and platinum reports over the transaction fact.

All are grouped aggregations: Spark computes partial aggregates per input partition
(map-side combine) and shuffles only one row per group and partition, so a hot user
or currency does not concentrate raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sequence import top_n_per_group
from .calendar import date_dimension
from .lake import money_sum, open_lake

# The two kinds of transaction in the fact.
TRANSACTION_TYPE_VALUES = ("deposit", "withdrawal")

DAILY_KEYS = ["date_partition", "user_id", "currency", "transaction_type"]


def completed(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("tx_status") == "complete")


def sum_daily_amounts(fact: DataFrame) -> DataFrame:
    """Completed amounts per capture day, user, currency and type (exact decimal)."""
    return (completed(fact).groupBy(*DAILY_KEYS)
            .agg(money_sum("amount").alias("amount_sum"))
            .select("date_partition", "amount_sum", "user_id", "currency", "transaction_type"))


def daily_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily completed amounts per user, currency and type, for a privileged reader."""
    return sum_daily_amounts(open_lake(spark, folder).fact())


def completed_fact(spark: SparkSession, folder: str) -> DataFrame:
    return completed(open_lake(spark, folder).fact())


def daily_amounts_by_event_date(spark: SparkSession, folder: str) -> DataFrame:
    """As daily amounts, but dated by the business event time (UTC date of ts_event)."""
    fact = completed_fact(spark, folder).withColumn("event_date", F.to_date("ts_event"))
    return (fact.groupBy("event_date", "user_id", "currency", "transaction_type")
            .agg(money_sum("amount").alias("amount_sum"))
            .select("event_date", "amount_sum", "user_id", "currency", "transaction_type"))


def weekly_currency_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Completed amounts per calendar week (Sunday to Saturday), currency and type.

    The calendar has one row per day of a fixed range, so it is broadcast.
    """
    weeks = date_dimension(spark).select("full_date", "week_start_date")
    fact = completed_fact(spark, folder)
    joined = fact.join(F.broadcast(weeks), fact["date_partition"] == weeks["full_date"])
    return (joined.groupBy("week_start_date", "currency", "transaction_type")
            .agg(money_sum("amount").alias("amount_sum"),
                 F.count(F.lit(1)).alias("tx_count")))


def monthly_currency_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Completed amounts, rows and distinct users per capture month, currency and type."""
    fact = completed_fact(spark, folder).withColumn(
        "month_start", F.trunc("date_partition", "month"))
    return (fact.groupBy("month_start", "currency", "transaction_type")
            .agg(money_sum("amount").alias("amount_sum"), F.count(F.lit(1)).alias("tx_count"),
                 F.count_distinct("user_id").alias("users")))


def daily_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of failed transaction versions per capture day, type and currency."""
    fact = open_lake(spark, folder).fact()
    agg = fact.groupBy("date_partition", "transaction_type", "currency").agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(F.col("tx_status") == "failed").alias("failed_count"))
    return agg.withColumn("failed_share",
                          (F.col("failed_count") / F.col("total_count")).cast("double"))


def daily_withdrawals_by_interface(spark: SparkSession, folder: str) -> DataFrame:
    """Completed withdrawal amounts and counts per day, interface and currency."""
    fact = completed_fact(spark, folder).where(F.col("transaction_type") == "withdrawal")
    return (fact.groupBy("date_partition", "interface", "currency")
            .agg(money_sum("amount").alias("amount_sum"), F.count(F.lit(1)).alias("tx_count")))


def capture_date_shift_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose business date differs from their capture date, per day and type."""
    fact = open_lake(spark, folder).fact()
    shift = F.datediff("date_partition", F.to_date("ts_event"))
    return fact.groupBy("date_partition", "transaction_type").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(shift != 0).alias("shifted_rows"),
        F.coalesce(F.max(shift), F.lit(0)).cast("int").alias("max_shift_days"))


def first_deposit_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's first completed deposit (by event time, id, capture day) and totals.

    ``min`` of a struct and ``collect_set`` of the (few) currencies are partial
    aggregates, so a very active user is merged per task before the shuffle.
    """
    fact = completed_fact(spark, folder).where(
        (F.col("transaction_type") == "deposit") & F.col("user_id").isNotNull())
    first = F.min(F.struct("ts_event", "id", "date_partition", "currency", "amount"))
    agg = fact.groupBy("user_id").agg(
        first.alias("_first"), F.count(F.lit(1)).alias("deposit_rows"),
        F.array_sort(F.collect_set("currency")).alias("currencies"))
    return agg.select("user_id", F.col("_first.ts_event").alias("first_ts_event"),
                      F.col("_first.currency").alias("first_currency"),
                      F.col("_first.amount").alias("first_amount"), "deposit_rows",
                      "currencies")


def top_depositors(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` users with the largest completed deposit totals in each currency."""
    daily = sum_daily_amounts(open_lake(spark, folder).fact()).where(
        F.col("transaction_type") == "deposit")
    totals = daily.groupBy("currency", "user_id").agg(
        money_sum("amount_sum").alias("total_amount"))
    ranked = top_n_per_group(totals, ["currency"],
                             [F.col("total_amount").desc(), F.col("user_id").asc()], n)
    return ranked.select("currency", F.col("rank").cast("int"), "user_id", "total_amount")


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct users per capture day and type (HyperLogLog++, 1% rsd)."""
    fact = open_lake(spark, folder).fact()
    return fact.groupBy("date_partition", "transaction_type").agg(
        F.approx_count_distinct("user_id", rsd=0.01).alias("active_users"))


def amount_quantiles_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and approximate median / 99th percentile of completed amounts."""
    fact = completed_fact(spark, folder)
    q = F.percentile_approx("amount", [0.5, 0.99], 10000)
    agg = fact.groupBy("currency", "transaction_type").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("currency", "transaction_type", "n",
                      F.col("_q")[0].cast("double").alias("p50"),
                      F.col("_q")[1].cast("double").alias("p99"))


def inactive_days(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar days without a fact row of a type, within the fact's capture range.

    One plan: the distinct (day, type) pairs of the fact give both the active slots
    and the range (a one-row aggregate that generates the days); the calendar has one
    row per day of a fixed range, so it is broadcast for the day names.
    """
    fact = open_lake(spark, folder).fact()
    active = fact.select(F.col("date_partition").alias("full_date"),
                         "transaction_type").distinct()
    days = active.agg(F.min("full_date").alias("lo"), F.max("full_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("full_date"))
    slots = days.select("full_date", F.explode(F.array(
        *[F.lit(t) for t in TRANSACTION_TYPE_VALUES])).alias("transaction_type"))
    names = date_dimension(spark).select("full_date", "day_name")
    missing = slots.join(active, on=["full_date", "transaction_type"], how="left_anti")
    return (missing.join(F.broadcast(names), on="full_date", how="left")
            .select("full_date", "transaction_type", "day_name"))
