"""The change lake: landing lines -> bronze -> silver -> transaction fact.

Each layer is a DataFrame -> DataFrame function, so the same plan serves a one-off
query over stored tables, the incremental refresh job and the streaming jobs.

* bronze: one row per landed line, JSON images parsed to string maps, audit columns.
* silver: typed columns, change operation names, exact de-duplication of redeliveries,
  fail and drop rules.
* fact:   deposits and withdrawals (inserts and updates) in one table tagged by type.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import RunInfo, has_shared_dir, shared_dir
from ..functions.parsing import (
    MONEY, bigint_from_text, change_image, int_from_text, json_string_map, money_from_text,
    normalize_operation, stream_of_landing_file, utc_timestamp)
from ..operators.expectations import (
    Rule, enforce, enforce_while_deduplicating, expect_in_set, expect_not_null)
from ..sinks.published import PublishedTables
from ..sources.tables import read_table

# Landing streams that feed bronze; the app event stream has its own report only.
BRONZE_STREAMS = ("deposit", "withdrawals", "user_level")
CDC_OPS = ["r", "c", "u", "d"]
CDC_OPERATIONS = ["INSERT", "UPDATE", "DELETE"]
TX_STATUSES = ["complete", "failed"]
INTERFACES = ["app", "web"]

BRONZE_COLUMNS = ["date_partition", "ts_source_stream", "ts_bronze_process_started",
                  "batch_id", "op", "transaction", "before", "after", "source"]

SILVER_PREFIX = ["_cdc_operation", "_sequence", "date_partition"]

# Typed silver columns per stream, in table order, with their parsers.
SILVER_FIELDS = {
    "deposit": [("id", bigint_from_text), ("amount", money_from_text),
                ("user_id", None), ("currency", None), ("ts_event", utc_timestamp),
                ("tx_status", None)],
    "withdrawals": [("id", bigint_from_text), ("amount", money_from_text),
                    ("user_id", None), ("interface", None), ("currency", None),
                    ("ts_event", utc_timestamp), ("tx_status", None)],
    "user_level": [("user_id", None), ("level", int_from_text),
                   ("jurisdiction", None), ("ts_event", utc_timestamp)],
}
# The typed columns of all streams, each once.
ALL_SILVER_FIELDS = list({name: parse for fields in SILVER_FIELDS.values() for name, parse in fields}.items())
# The image key each typed column is read from.
IMAGE_KEYS = {"ts_event": "event_timestamp"}

SILVER_TABLES = {"deposit": "silver_deposit", "withdrawals": "silver_withdrawal",
                 "user_level": "silver_user_level"}
BRONZE_TABLES = {"deposit": "bronze_deposit", "withdrawals": "bronze_withdrawal",
                 "user_level": "bronze_user_level"}

FACT_COLUMNS = ["date_partition", "id", "amount", "user_id", "currency", "ts_event",
                "tx_status", "interface", "transaction_type"]


# ---------------------------------------------------------------- landing and bronze

def landing_with_stream(landing: DataFrame) -> DataFrame:
    """Landing lines with the stream name taken from their folder."""
    return landing.withColumn("stream", stream_of_landing_file("file_name"))


def lines_of_streams(landing: DataFrame, streams: tuple[str, ...]) -> DataFrame:
    """Landing lines of ``streams``, with their stream name.

    The name is cut out by a pattern, which no scan can use as a filter; the prefixes say
    the same of the folder and reach the Parquet scan.
    """
    folders = [F.col("file_name").startswith(f"landing/{form}{stream}/")
               for stream in streams for form in ("", "stream=")]
    return landing_with_stream(landing.where(reduce(or_, folders))).where(
        F.col("stream").isin(*streams))


def bronze_rules() -> list[Rule]:
    return [expect_not_null(["date_partition", "ts_source_stream", "op"]),
            expect_in_set("op", CDC_OPS, "has_valid_cdc_op")]


def bronze_typed(landing: DataFrame, run: RunInfo,
                 streams: tuple[str, ...] = BRONZE_STREAMS) -> DataFrame:
    """Landing lines of the bronze streams, parsed, before any rule is applied."""
    lines = lines_of_streams(landing, streams)
    ts = utc_timestamp("ts")
    return lines.select(
        "stream",
        F.to_date(ts).alias("date_partition"),
        ts.alias("ts_source_stream"),
        F.lit(run.started).cast("timestamp").alias("ts_bronze_process_started"),
        F.lit(run.batch_id).alias("batch_id"),
        "op", "transaction",
        json_string_map("before").alias("before"),
        json_string_map("after").alias("after"),
        json_string_map("source").alias("source"),
    )


def bronze(landing: DataFrame, run: RunInfo,
           streams: tuple[str, ...] = BRONZE_STREAMS) -> DataFrame:
    """Bronze rows of every stream with a ``stream`` column; fails on a rule violation."""
    return enforce(bronze_typed(landing, run, streams), "bronze", bronze_rules())


# ---------------------------------------------------------------------------- silver

def silver_rules(stream: str) -> list[Rule]:
    cols = SILVER_PREFIX + [name for name, _ in SILVER_FIELDS[stream]]
    if stream == "user_level":
        return [expect_not_null(cols),
                expect_in_set("_cdc_operation", CDC_OPERATIONS, "has_valid_cdc_operation_type")]
    rules = [expect_not_null(cols),
             expect_in_set("_cdc_operation", CDC_OPERATIONS, "has_valid_cdc_operation"),
             expect_in_set("tx_status", TX_STATUSES, "has_valid_tx_status")]
    if stream == "withdrawals":
        rules.append(expect_in_set("interface", INTERFACES, "has_valid_interface"))
    rules.append(Rule("has_valid_amount", "amount >= 0", "drop"))
    return rules


def typed_change(fields: list[tuple]) -> list[Column]:
    """Operation, sequence, date and the typed ``fields`` of a parsed change line."""
    image = change_image("op", "before", "after")
    typed = [normalize_operation("op").alias("_cdc_operation"),
             bigint_from_text(F.col("source")["lsn"]).alias("_sequence"),
             F.col("date_partition")]
    for name, parse in fields:
        raw = image[IMAGE_KEYS.get(name, name)]
        typed.append((parse(raw) if parse else raw).alias(name))
    return typed


def silver_typed(bronze_rows: DataFrame, stream: str, distinct: bool = True) -> DataFrame:
    """Typed, de-duplicated changes of one stream, before rules (no audit columns).

    Exact repeats of all typed columns collapse; a copy landed on another capture date
    differs in ``date_partition`` and stays.  The DISTINCT is a hash aggregate with a
    map-side combine, so a hot key or a heavily redelivered change is merged before
    the shuffle.
    """
    rows = bronze_rows.where(F.col("stream") == stream)
    out = rows.select(*typed_change(SILVER_FIELDS[stream]))
    return out.distinct() if distinct else out


def silver_columns(stream: str) -> list[str]:
    """The silver table's columns, in order."""
    return ["_ts_silver_started", "_batch_id", *SILVER_PREFIX,
            *[name for name, _ in SILVER_FIELDS[stream]]]


def with_silver_audit(df: DataFrame, run: RunInfo) -> DataFrame:
    return df.select(F.lit(run.started).cast("timestamp").alias("_ts_silver_started"),
                     F.lit(run.batch_id).alias("_batch_id"), *df.columns)


def silver(bronze_rows: DataFrame, stream: str, run: RunInfo) -> DataFrame:
    """The silver table of one stream: typed, de-duplicated, checked, audited."""
    checked = enforce_while_deduplicating(silver_typed(bronze_rows, stream, distinct=False),
                                          SILVER_TABLES[stream], silver_rules(stream))
    return with_silver_audit(checked, run)


# ------------------------------------------------------------------------------ fact

def fact_rules() -> list[Rule]:
    return [expect_not_null([c for c in FACT_COLUMNS if c != "interface"]),
            Rule("has_valid_amount", "amount >= 0", "fail"),
            expect_in_set("tx_status", TX_STATUSES, "has_valid_tx_status", action="warn")]


def tag_transactions(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Silver deposits and withdrawals in one frame, tagged with ``transaction_type``.

    Keeps ``_cdc_operation`` and ``_sequence`` for the current-state and history
    reports; deposits get a NULL ``interface``.
    """
    keep = ["_cdc_operation", "_sequence"] + FACT_COLUMNS[:-1]
    dep = deposits.select(*[F.lit(None).cast("string").alias(c) if c == "interface"
                            else F.col(c) for c in keep],
                          F.lit("deposit").alias("transaction_type"))
    wdr = withdrawals.select(*keep, F.lit("withdrawal").alias("transaction_type"))
    return dep.unionByName(wdr)


def transaction_fact_unchecked(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    tagged = tag_transactions(deposits, withdrawals)
    return tagged.where(F.col("_cdc_operation").isin("INSERT", "UPDATE")).select(*FACT_COLUMNS)


def transaction_fact(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """One row per inserted or updated silver transaction version (repeats stay)."""
    return enforce(transaction_fact_unchecked(deposits, withdrawals), "fact", fact_rules())


# ------------------------------------------------------------- frames over stored data

class Lake:
    """The layers computed lazily from a folder of stored tables for one run.

    With ``materialize=True`` each silver table is computed once per run and written
    to the shared checkpoint folder (``DataFrame.checkpoint``), for reports that read
    silver several times (self-joins, split windows): the landing JSON is then parsed
    once instead of once per reference, and the lineage is cut.
    """

    def __init__(self, spark: SparkSession, folder: str, run: RunInfo | None = None,
                 landing: DataFrame | None = None, materialize: bool = False):
        self.spark = spark
        self.folder = folder
        self.run = run or RunInfo()
        self._landing = landing
        self.materialize = materialize
        self._silver: dict[str, DataFrame] = {}

    def landing(self) -> DataFrame:
        if self._landing is None:
            self._landing = read_table(self.spark, self.folder, "landing_records")
        return self._landing

    def bronze(self, streams: tuple[str, ...] = BRONZE_STREAMS) -> DataFrame:
        return bronze(self.landing(), self.run, streams)

    def silver(self, stream: str) -> DataFrame:
        if stream not in self._silver:
            df = silver(self.bronze((stream,)), stream, self.run)
            if self.materialize and has_shared_dir(self.spark):
                shared_dir(self.spark)
                df = df.checkpoint(eager=True)
            self._silver[stream] = df
        return self._silver[stream]

    def tagged_transactions(self) -> DataFrame:
        """Silver deposits and withdrawals of every operation, tagged by type."""
        return tag_transactions(self.silver("deposit"), self.silver("withdrawals"))

    def fact(self) -> DataFrame:
        return transaction_fact(self.silver("deposit"), self.silver("withdrawals"))


class StoredLake(Lake):
    """The layers as published by ``plans.refresh.refresh_lake`` under one root.

    Reports then read the stored, already checked bronze and silver tables (columnar,
    no JSON to parse) and the published fact.
    """

    def _table(self, name: str) -> DataFrame:
        path = f"{self.folder.rstrip('/')}/{name}"
        if name == "fact":
            path = PublishedTables(self.spark, self.folder).path(name)
        df = self.spark.read.parquet(path)
        return df.drop(*[c for c in ("writer", "sink_batch") if c in df.columns])

    def landing(self) -> DataFrame:
        raise ValueError(f"{self.folder} holds published layers, not landing lines")

    def bronze(self, streams: tuple[str, ...] = BRONZE_STREAMS) -> DataFrame:
        rows = self._table("bronze").where(F.col("stream").isin(*streams))
        return rows.select("stream", *BRONZE_COLUMNS)

    def silver(self, stream: str) -> DataFrame:
        return self._table(SILVER_TABLES[stream]).select(*silver_columns(stream))

    def fact(self) -> DataFrame:
        return self._table("fact").select(*FACT_COLUMNS)


def open_lake(spark: SparkSession, folder: str, materialize: bool = False) -> Lake:
    """The ledger's layers in ``folder``: computed from its stored ``landing_records``
    table, or read from the tables a refresh published there."""
    from ..sinks.tables import path_exists
    if path_exists(spark, f"{folder.rstrip('/')}/silver_deposit") and not path_exists(
            spark, f"{folder.rstrip('/')}/landing_records.parquet"):
        return StoredLake(spark, folder)
    return Lake(spark, folder, materialize=materialize)


# ---------------------------------------------------------------- stored-table reports

def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows of the deposit, withdrawals and user level streams."""
    return open_lake(spark, folder).bronze().select("stream", *BRONZE_COLUMNS)


def silver_deposit(spark: SparkSession, folder: str) -> DataFrame:
    return open_lake(spark, folder).silver("deposit")


def silver_withdrawal(spark: SparkSession, folder: str) -> DataFrame:
    return open_lake(spark, folder).silver("withdrawals")


def silver_user_level(spark: SparkSession, folder: str) -> DataFrame:
    return open_lake(spark, folder).silver("user_level")


def transaction_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    return open_lake(spark, folder).fact()


def money_sum(c: str | Column) -> Column:
    """Exact sum of a DECIMAL(38,18) column, kept at that type."""
    return F.sum(c).cast(MONEY)
