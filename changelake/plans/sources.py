"""Reports and loads over the application's source tables (rows of its CSV files).

Each source table holds row versions keyed by ``id`` (or ``user_id`` for user levels);
replaying them in event-time order into a keyed table gives the current state.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import DECIMAL_TEXT_PATTERN, MONEY, utc_timestamp
from ..operators.positions import with_row_position
from ..operators.sequence import (
    in_log_order, log_range, number_bucket, previous_in_sequence, running_aggregate, time_bucket)
from ..operators.upsert import event_time_order, keyed_upsert, table_change_feed
from ..sinks.tables import latest_version
from ..sources.csv import csv_inferred_scan, csv_strict_scan, csv_tolerant_scan
from ..sources.tables import read_table
from .history import utc


@dataclass(frozen=True)
class SourceTable:
    name: str          # the application's table name (also the topic suffix)
    stored_as: str     # stored table of its CSV rows
    key: str


# The four source tables, in the order the replay visits them within a tick.
SOURCE_TABLES = (
    SourceTable("deposit", "deposit_source", "id"),
    SourceTable("event", "app_event_source", "id"),
    SourceTable("user_level", "user_level_source", "user_id"),
    SourceTable("withdrawals", "withdrawal_source", "id"),
)
BY_NAME = {s.name: s for s in SOURCE_TABLES}
TOPIC_PREFIX = "dbserver1.crypto."
CHANGE_FEED_CUTOFF = "2024-01-16 00:00:00"


def source_rows(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, BY_NAME[name].stored_as)


def current_state_of(rows: DataFrame, key: str, target: DataFrame | None = None) -> DataFrame:
    """Replay ``rows`` into ``target`` (or an empty table): last version by event time."""
    return keyed_upsert(target, rows, [key], event_time_order("event_timestamp"))


def _current(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return current_state_of(source_rows(spark, folder, name), BY_NAME[name].key)


def deposit_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Deposit source rows replayed into a table keyed by id."""
    return _current(spark, folder, "deposit")


def withdrawal_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Withdrawal source rows replayed into a table keyed by id."""
    return _current(spark, folder, "withdrawals")


def user_level_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """User level source rows replayed into a table keyed by user."""
    return _current(spark, folder, "user_level")


def app_event_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """App event source rows replayed into a table keyed by id."""
    return _current(spark, folder, "event")


def load_keyed_table(spark: SparkSession, csv_path: str, target_path: str, key: str) -> DataFrame:
    """Load a source CSV (types inferred) into a keyed Parquet table, creating it if absent.

    The new table version is written next to the old one (``<target>/v<N>``) because a
    plan must never overwrite the path it reads; readers take the highest version.
    Returns the written table.
    """
    rows = csv_inferred_scan(spark, csv_path)
    previous = latest_version(spark, target_path)
    target = spark.read.parquet(previous[1]) if previous else None
    if target is not None:
        rows = rows.select(*[F.col(c).cast(target.schema[c].dataType) for c in target.columns])
    merged = current_state_of(rows, key, target)
    version = (previous[0] + 1) if previous else 1
    path = f"{target_path.rstrip('/')}/v{version}"
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def inferred_csv_load(spark: SparkSession, csv_path: str, target_path: str) -> DataFrame:
    """Deposit CSV with inferred types upserted into a keyed external table."""
    return load_keyed_table(spark, csv_path, target_path, "id")


# ------------------------------------------------------------------------ change feeds

def _change_feed(spark: SparkSession, folder: str, name: str,
                 cutoff: str = CHANGE_FEED_CUTOFF) -> DataFrame:
    rows = source_rows(spark, folder, name)
    key = BY_NAME[name].key
    before = rows.where(utc_timestamp("event_timestamp") < F.lit(utc(cutoff)).cast("timestamp"))
    return table_change_feed(current_state_of(before, key), current_state_of(rows, key), [key])


def deposit_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Deposits inserted, deleted or updated between the snapshot at the cutoff and now."""
    return _change_feed(spark, folder, "deposit")


def user_level_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """User levels inserted, deleted or updated between the cutoff snapshot and now."""
    return _change_feed(spark, folder, "user_level")


# ------------------------------------------------------------------------ counts, checks

def source_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each keyed source table after loading (distinct keys of its file)."""
    parts = [source_rows(spark, folder, s.name).agg(
        F.count_distinct(s.key).alias("row_count")).select(
        F.lit(s.name).alias("source_table"), "row_count") for s in SOURCE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _quality(rows: DataFrame, name: str) -> DataFrame:
    amount = F.col("amount")
    trimmed = F.trim(amount)
    blank = amount.isNull() | (trimmed == "")
    valid = ~blank & trimmed.rlike(DECIMAL_TEXT_PATTERN)
    return rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*rows.columns)).alias("_distinct"),
        F.count_if(F.col("user_id").isNull()).alias("null_user"),
        F.count_if(blank).alias("blank_amount"),
        F.count_if(~blank & ~valid).alias("invalid_amount"),
        F.count_if(valid & (trimmed.try_cast(MONEY) < 0)).alias("negative_amount"),
        F.count_if(amount.isNotNull() & (amount != trimmed)).alias("padded_amount"),
        F.count_if(F.col("currency").isNotNull()
                   & (F.col("currency") != F.lower("currency"))).alias("upper_currency"),
    ).select(F.lit(name).alias("source_table"), "rows",
             (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
             "null_user", "blank_amount", "invalid_amount", "negative_amount",
             "padded_amount", "upper_currency")


def source_row_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated lines, missing users and unusable amounts in the transaction sources."""
    return _quality(source_rows(spark, folder, "deposit"), "deposit").unionByName(
        _quality(source_rows(spark, folder, "withdrawals"), "withdrawals"))


def latest_source_rows(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    """The ``n`` newest rows of each keyed source table (NULL times first).

    ``orderBy().limit()`` is a distributed top-k: each task keeps its best ``n`` rows.
    """
    parts = []
    for s in SOURCE_TABLES:
        current = _current(spark, folder, s.name)
        ts = utc_timestamp("event_timestamp")
        top = (current.orderBy(ts.isNull().desc(), ts.desc(), F.col(s.key).asc())
               .limit(n)
               .select(F.lit(s.name).alias("source_table"),
                       F.col(s.key).cast("string").alias("row_key"), "event_timestamp",
                       ts.alias("_ts")))
        parts.append(top)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # At most n rows per table reach this window.
    from pyspark.sql import Window
    w = Window.partitionBy("source_table").orderBy(
        F.col("_ts").isNull().desc(), F.col("_ts").desc(), F.col("row_key"))
    return out.select("source_table", "row_key", "event_timestamp",
                      F.row_number().over(w).cast("int").alias("position"))


# ------------------------------------------------------------------ replay and changes

def row_text(rows: DataFrame) -> Column:
    """All columns of a row as one text, NULL-safe: a stable tie-break between versions
    that share a key and a timestamp."""
    return F.concat_ws("\u001f", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000"))
                                   for c in rows.columns])


def replay_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Replay tick and overall position of every source row.

    Tick t replays the t-th row (by event time) of every table that has one; within a
    tick tables go in ``SOURCE_TABLES`` order.  The rank within a table is a running
    count split by time ranges, so the largest table is not one task.  The position
    then follows from the four table sizes alone.
    """
    parts = []
    for s in SOURCE_TABLES:
        rows = source_rows(spark, folder, s.name)
        parts.append(rows.select(
            F.lit(s.name).alias("source_table"),
            F.col(s.key).cast("string").alias("row_key"), "event_timestamp"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    ts = utc_timestamp("event_timestamp")
    union = union.withColumn("_ts", ts)
    ranked = running_aggregate(
        union, ["source_table"], [F.col("_ts").asc_nulls_last(), F.col("row_key"),
                                  F.col("event_timestamp")],
        time_bucket("_ts"), F.lit(1).cast("bigint"), fn="sum", out="tick")
    # Table sizes: four numbers.
    sizes = {r["source_table"]: r["n"] for r in
             union.groupBy("source_table").agg(F.count(F.lit(1)).alias("n")).collect()}
    tick = F.col("tick")
    before = None
    for s in SOURCE_TABLES:
        term = F.least(tick - 1, F.lit(sizes.get(s.name, 0)))
        before = term if before is None else before + term
    earlier_in_tick = F.lit(0)
    order = [s.name for s in SOURCE_TABLES]
    for i, name in enumerate(order):
        count_earlier = None
        for prev in order[:i]:
            term = F.when(F.lit(sizes.get(prev, 0)) >= tick, 1).otherwise(0)
            count_earlier = term if count_earlier is None else count_earlier + term
        if count_earlier is not None:
            earlier_in_tick = F.when(F.col("source_table") == name, count_earlier).otherwise(
                earlier_in_tick)
    position = (before + earlier_in_tick + 1).cast("bigint")
    return ranked.select("source_table", "row_key", "event_timestamp", "tick",
                         position.alias("position"))


def logged_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every source row as one upsert: ``(topic, row_key, event_time, log_number, seq, before,
    after)``.

    Upserts are logged in event-time order, null times last.  The log number orders a topic's
    changes; ``seq`` numbers a key's upserts from 1, and ``before`` is the previous one's image.
    """
    parts = []
    for s in SOURCE_TABLES:
        rows = source_rows(spark, folder, s.name)
        image = F.create_map(*[x for c in rows.columns
                               for x in (F.lit(c), F.col(c).cast("string"))])
        parts.append(rows.select(
            F.lit(TOPIC_PREFIX + s.name).alias("topic"),
            F.col(s.key).cast("string").alias("row_key"),
            utc_timestamp("event_timestamp").alias("event_time"),
            row_text(rows).alias("_text"), image.alias("after")))
    union = reduce(DataFrame.unionByName, parts)
    log = in_log_order(union, [F.col("event_time").asc_nulls_last(), F.col("_text")]).drop("_text")
    return previous_in_sequence(log, ["topic", "row_key"], [F.col("log_number")], log_range(),
                                F.col("after"), out="before", number="seq")


def change_capture_events(spark: SparkSession, folder: str) -> DataFrame:
    """Source row versions as change events per key, routed to one topic per table.

    A key's upserts are numbered in event-time order (``c`` first, ``u`` after) and each
    carries the previous upsert's image as ``before``.
    """
    return logged_changes(spark, folder).select(
        "topic", "row_key", F.col("seq").cast("int").alias("seq"), operation_of("seq"), "before", "after")


def operation_of(seq: str) -> Column:
    """``op`` of a key's upsert: the first creates the row, others update it."""
    return F.when(F.col(seq) == 1, "c").otherwise("u").alias("op")


# ----------------------------------------------------------- JSON round trip, totals

def rows_to_json(df: DataFrame, out: str = "json") -> DataFrame:
    """One JSON object per row with every field, NULLs written as null."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias(out))


def amount_or_zero(text: Column) -> Column:
    """NULL, empty, blank or invalid amount text -> 0; else the trimmed exact decimal."""
    t = F.trim(text)
    parsed = F.when(t.rlike(DECIMAL_TEXT_PATTERN), t.try_cast(MONEY))
    return F.coalesce(parsed, F.lit(0).cast(MONEY))


def parse_with_defaults(json_col: Column) -> list[Column]:
    """Parse a deposit JSON object: absent user or currency -> 'unknown' (explicit null
    stays null); amount via ``amount_or_zero``."""
    m = F.from_json(json_col, "map<string,string>")

    def text_or_unknown(key: str) -> Column:
        return F.when(F.map_contains_key(m, key), m[key]).otherwise(F.lit("unknown")).alias(key)

    return [m["id"].alias("_id_text"), text_or_unknown("user_id"),
            amount_or_zero(m["amount"]).alias("amount"), text_or_unknown("currency")]


def deposit_json_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Each deposit row rendered as JSON and parsed back with defaults."""
    rows = source_rows(spark, folder, "deposit")
    parsed = rows_to_json(rows).select(*parse_with_defaults(F.col("json")))
    return parsed.select(F.col("_id_text").try_cast("bigint").alias("id"), "user_id",
                         "amount", "currency")


def user_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total amount per user as DOUBLE over every deposit row, any status."""
    rows = source_rows(spark, folder, "deposit")
    amount = F.trim("amount").try_cast("double")
    return rows.groupBy("user_id").agg(F.sum(amount).alias("total_amount"))


def currency_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative deposit amount per currency after each row, in event-time order.

    A running sum split into even ranges of the order: no currency is ever one task.
    """
    rows = source_rows(spark, folder, "deposit")
    ts = utc_timestamp("event_timestamp")
    d = rows.select("id", "event_timestamp", "user_id", "currency",
                    amount_or_zero(F.col("amount")).alias("amount"),
                    F.col("amount").alias("_amount_text"), "tx_status", ts.alias("_ts"))
    order = [F.col("_ts").asc_nulls_last(), F.col("id").asc_nulls_first(),
             F.col("user_id").asc_nulls_first(), F.col("_amount_text").asc_nulls_first(),
             F.col("tx_status").asc_nulls_first(), F.col("event_timestamp").asc_nulls_first()]
    out = running_aggregate(in_log_order(d, order), ["currency"], [F.col("log_number")], log_range(),
                            F.col("amount"), fn="sum", out="running_total")
    return out.select("id", "event_timestamp", "user_id", "currency", "amount",
                      "running_total")


def running_total_lines(rows: DataFrame, seq: str = "seq") -> DataFrame:
    """'Total Amount: X, Currency: C' per row: running total of its currency in ``seq``
    order, X rounded half to even to 2 places.  Split by ``seq`` ranges per currency."""
    converted = rows.select(
        seq, F.coalesce(F.col("currency"), F.lit("")).alias("_group"),
        amount_or_zero(F.col("amount")).alias("_amount"))
    totals = running_aggregate(converted, ["_group"], [F.col(seq)],
                               number_bucket(seq, 1_000_000), F.col("_amount"), fn="sum",
                               out="_total")
    line = F.concat(F.lit("Total Amount: "), F.bround("_total", 2).cast("decimal(38,2)")
                    .cast("string"), F.lit(", Currency: "), F.col("_group"))
    return totals.select(F.col(seq).cast("bigint").alias("seq"), line.alias("line"))


DEPOSIT_COLUMNS = ["id", "event_timestamp", "user_id", "amount", "currency", "tx_status"]


def strict_running_total_lines(spark: SparkSession, csv_path: str,
                               out_path: str | None = None) -> DataFrame:
    """Read a deposit CSV strictly (header must match), render running totals per
    currency in file order, and write them as a text file when ``out_path`` is given.

    File order is by file name and place in the file.  The written lines are read back, so
    the totals are computed once."""
    rows = with_row_position(csv_strict_scan(spark, csv_path, DEPOSIT_COLUMNS), "seq")
    lines = running_total_lines(rows)
    if out_path is None:
        return lines
    lines.orderBy("seq").select("line").write.mode("errorifexists").text(out_path)
    written = spark.read.text(out_path).withColumnRenamed("value", "line")
    return with_row_position(written, "seq").select("seq", "line")


def user_amount_sample(spark: SparkSession, csv_path: str, n: int = 10) -> DataFrame:
    """Total DOUBLE amount per user from a tolerant CSV read; any ``n`` users.

    Ordered by user before the limit so the sample is reproducible.
    """
    schema = ("id string, event_timestamp string, user_id string, amount double, "
              "currency string, tx_status string")
    rows = csv_tolerant_scan(spark, csv_path, schema)
    user = F.when(F.col("user_id") != "", F.col("user_id"))
    totals = rows.groupBy(user.alias("user_id")).agg(F.sum("amount").alias("total_amount"))
    return totals.orderBy(F.col("user_id").asc_nulls_first()).limit(n)
