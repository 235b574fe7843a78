"""The calendar (date) dimension: one row per day with its fields, labels and bounds.

Weeks run Sunday to Saturday for their bounds while ``week_of_year`` is the ISO week;
month, quarter and year starts are timestamps and their ends are dates.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CALENDAR_START = date(2000, 1, 1)
CALENDAR_END = date(2100, 12, 31)


def date_series(spark: SparkSession, start: date = CALENDAR_START,
                end: date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, generated in parallel."""
    days = (end - start).days + 1
    return spark.range(days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))


def calendar_fields(d: Column) -> list[Column]:
    return [F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
            F.dayofmonth(d).alias("day"), F.dayofweek(d).alias("day_of_week")]


def calendar_labels(d: Column) -> list[Column]:
    return [F.date_format(d, "EEEE").alias("day_name"),
            F.date_format(d, "MMMM").alias("month_name"),
            F.weekofyear(d).alias("week_of_year"), F.dayofyear(d).alias("day_of_year")]


def calendar_flags(d: Column) -> list[Column]:
    weekend = F.dayofweek(d).isin(1, 7)
    return [F.when(weekend, 1).otherwise(0).alias("is_weekend"),
            F.when(weekend, 0).otherwise(1).alias("is_weekday")]


def calendar_bounds(d: Column) -> list[Column]:
    week_start = F.date_sub(d, F.dayofweek(d) - 1)
    quarter_start = F.trunc(d, "quarter")
    return [week_start.alias("week_start_date"),
            F.date_add(week_start, 6).alias("week_end_date"),
            F.date_trunc("month", d).alias("month_start_date"),
            F.last_day(d).alias("month_end_date"),
            F.date_trunc("quarter", d).alias("quarter_start_date"),
            F.date_sub(F.add_months(quarter_start, 3), 1).alias("quarter_end_date"),
            F.date_trunc("year", d).alias("year_start_date"),
            F.make_date(F.year(d), F.lit(12), F.lit(31)).alias("year_end_date")]


def date_dimension(spark: SparkSession, start: date = CALENDAR_START,
                   end: date = CALENDAR_END) -> DataFrame:
    """The 24-column calendar table."""
    d = F.col("full_date")
    fields = calendar_fields(d)
    labels = calendar_labels(d)
    flags = calendar_flags(d)
    q_name = F.concat(F.lit("Q"), F.quarter(d).cast("string"))
    return date_series(spark, start, end).select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"), d,
        *fields, labels[0], labels[1], labels[2], labels[3], *flags,
        q_name.alias("quarter_name"),
        F.concat(F.year(d).cast("string"), F.lit(" "), q_name).alias("year_quarter"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        *calendar_bounds(d))
