"""Triggered refresh of the lake: new landing files -> bronze -> silver -> fact -> daily.

Each call processes what is available and stops (``availableNow``):

* bronze: a file stream over the landing folders; its checkpoint remembers which files
  were read, so a rerun takes only new files.  Each micro-batch is checked (fail
  rules), clustered by (date_partition, op) and written to its own batch folder.
* silver: one stream over bronze feeding the three silver tables.  Each batch is typed
  and de-duplicated against itself and against earlier silver batches (an exact repeat has the same capture date, so
  the anti-join only touches those dates), then checked and written per batch.
* fact and daily amounts: rebuilt for the capture days that the new silver rows touch; current
  transactions and user level history: rebuilt from silver.  All four are published in one
  step (``sinks.published``), so a run that dies earlier leaves the last version readable, and
  the next run catches up.

New lines are checked against the fail rules of every layer before bronze takes them: a run
that fails leaves all tables as they were, and succeeds once its landed file is corrected.

A retried micro-batch overwrites only its own folder, and earlier batches are the only
ones the de-duplication reads, so reruns never double a row.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..config import RunInfo, apply_session_settings
from ..operators.expectations import ExpectationFailed, enforce
from ..operators.history import current_state
from ..functions.parsing import MONEY
from ..sinks.published import PublishedTables, TablePaths
from ..sinks.tables import range_clustered, rebalanced, write_batch
from ..streaming.jobs import land_change_topics
from ..streaming.sources import landing_file_stream
from .lake import (
    ALL_SILVER_FIELDS, BRONZE_COLUMNS, BRONZE_STREAMS, FACT_COLUMNS, SILVER_FIELDS, SILVER_PREFIX, SILVER_TABLES,
    bronze_rules, bronze_typed, fact_rules, money_sum, silver_rules, silver_columns, silver_typed, tag_transactions,
    transaction_fact, typed_change, with_silver_audit)
from .history import TX_KEYS, level_history
from .marts import sum_daily_amounts
from .quarantine import only_broken, with_broken_rules

AVAILABLE_NOW = {"availableNow": True}
#: Tables published together after silver.
PUBLISHED = ["fact", "daily_amounts", "current_transactions", "user_level_history"]


@dataclass(frozen=True)
class LakePaths:
    root: str

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/_checkpoints/{name}"

    @property
    def staging(self) -> str:
        return f"{self.root.rstrip('/')}/_staging"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _reject_broken(lines: DataFrame) -> None:
    """Stop before anything is written if a new line breaks a fail rule of any layer.

    The rules look at one row each, so a batch that passes here passes in silver and in the
    fact too.  The counts are one row per stream and rule.
    """
    broken = (only_broken(lines).where("halts_run")
              .select("stream", F.explode("broken_rules").alias("rule"))
              .groupBy("stream", "rule").count().orderBy("stream", "rule").collect())
    if broken:
        raise ExpectationFailed("refresh stopped, no table was changed: " + ", ".join(
            f"{r.rule} failed on {r['count']} {r.stream} lines" for r in broken))


def _bronze_batch(paths: LakePaths, run: RunInfo):
    """One bronze table per stream (``bronze/stream=<name>``), files clustered by
    (date_partition, op); every line is parsed once, and checked for all layers before anything
    is written."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = with_broken_rules(bronze_typed(batch, run)).persist()
        try:
            _reject_broken(lines)
            rows = enforce(lines, "bronze", bronze_rules()).select("stream", *BRONZE_COLUMNS)
            for stream in BRONZE_STREAMS:
                part = rows.where(F.col("stream") == stream).drop("stream")
                clustered = rebalanced(part, ["date_partition", "op"])
                write_batch(clustered, f"{paths.table('bronze')}/stream={stream}", batch_id)
        finally:
            lines.unpersist()
    return handle


def _silver_batch(spark: SparkSession, paths: LakePaths, run: RunInfo, report: "RefreshReport"):
    """Every stream is checked and staged before the first table changes, so a rule that
    fails for one leaves all of them as they were."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            staged = {SILVER_TABLES[stream]: _stage_silver(spark, paths, stream, run, batch, batch_id, report)
                      for stream in BRONZE_STREAMS}
            for table, rows in staged.items():
                if not rows.isEmpty():  # a partitioned write of no rows leaves a folder without schema
                    write_batch(rebalanced(rows, ["date_partition", "_cdc_operation"]), paths.table(table),
                                batch_id, partition_by=["date_partition"])
        finally:
            batch.unpersist()
    return handle


def _stage_silver(spark: SparkSession, paths: LakePaths, stream: str, run: RunInfo,
                  batch: DataFrame, batch_id: int, report: "RefreshReport") -> DataFrame:
    table = paths.table(SILVER_TABLES[stream])
    of_stream = batch.where(F.col("stream") == stream)
    typed = of_stream.select(*SILVER_PREFIX, *[name for name, _ in SILVER_FIELDS[stream]]).distinct()
    if _exists(spark, table):
        # An exact repeat has the same capture date: only those days of earlier batches
        # are read (folders pruned by the date list; a batch spans few days).
        days = [r.date_partition for r in of_stream.select("date_partition").distinct().collect()]
        earlier = (spark.read.parquet(table)
                   .where(F.col("date_partition").isin(*days) & (F.col("sink_batch") < batch_id)))
        typed = typed.join(earlier.select(*typed.columns), on=typed.columns, how="left_anti")
    rules = silver_rules(stream)
    drop_rules = [r for r in rules if r.action == "drop"]
    observed = Observation(f"{SILVER_TABLES[stream]}_{batch_id}")
    if drop_rules:
        typed = typed.observe(observed, *[F.count_if(r.violated()).alias(r.name)
                                          for r in drop_rules])
    checked = enforce(typed, SILVER_TABLES[stream], rules)
    out = with_silver_audit(checked, run)
    staged = f"{paths.staging}/{SILVER_TABLES[stream]}-{run.batch_id}-{batch_id}"
    out.write.mode("overwrite").parquet(staged)
    if drop_rules:
        for name, count in observed.get.items():
            report.add(SILVER_TABLES[stream], name, count)
    return spark.read.schema(out.schema).parquet(staged)


@dataclass
class RefreshReport:
    """What a refresh published and what its drop and warn rules counted."""

    tables: Mapping[str, str] = field(default_factory=dict)
    rule_counts: dict[tuple[str, str], int] = field(default_factory=dict)

    def add(self, table: str, rule: str, count: int) -> None:
        key = (table, rule)
        self.rule_counts[key] = self.rule_counts.get(key, 0) + int(count)


def refresh_lake(spark: SparkSession, landing_root: str, lake_root: str,
                 run: RunInfo | None = None) -> RefreshReport:
    """Take new landing files through every layer, then stop.

    Returns the published table paths and the rows dropped (silver amount rule) and
    warned about (fact status rule) in this run.
    """
    apply_session_settings(spark)
    run = run or RunInfo()
    paths = LakePaths(lake_root)
    report = RefreshReport()

    landing = landing_file_stream(spark, landing_root)
    q = (landing.writeStream.option("checkpointLocation", paths.checkpoint("bronze"))
         .foreachBatch(_bronze_batch(paths, run)).trigger(**AVAILABLE_NOW).start())
    q.awaitTermination()

    if not _exists(spark, paths.table("bronze")):
        return report
    bronze_schema = spark.read.parquet(paths.table("bronze")).schema
    # Typed before the batches are handed over, which keeps the wide JSON maps out of their cache.
    rows = (spark.readStream.schema(bronze_schema).parquet(paths.table("bronze"))
            .select("stream", *typed_change(ALL_SILVER_FIELDS)))
    q = (rows.writeStream.option("checkpointLocation", paths.checkpoint("silver"))
         .foreachBatch(_silver_batch(spark, paths, run, report)).trigger(**AVAILABLE_NOW).start())
    q.awaitTermination()

    _publish_changes(spark, paths, report)
    report.tables = TablePaths(spark, lake_root, ["bronze", *SILVER_TABLES.values()], PUBLISHED)
    return report


def _publish_changes(spark: SparkSession, paths: LakePaths, report: RefreshReport) -> None:
    """Bring the published tables up to the newest silver batch; without one, do nothing."""
    published = PublishedTables(spark, paths.root)
    newest, days = 0, set()
    for stream, table in SILVER_TABLES.items():
        if _exists(spark, paths.table(table)):
            # Batches and days are folder names; a new batch spans few days.
            new = (spark.read.parquet(paths.table(table)).where(F.col("sink_batch") >= published.covers)
                   .select("sink_batch", "date_partition").distinct().collect())
            newest = max([newest, *(r.sink_batch + 1 for r in new)])
            days |= {r.date_partition for r in new if stream != "user_level"}
    if published.folders and newest <= published.covers:
        return
    deposits = _silver_or_empty(spark, paths, "deposit")
    withdrawals = _silver_or_empty(spark, paths, "withdrawals")
    changed = F.col("date_partition").isin(*days)
    warned = Observation("fact_warnings")
    fact = range_clustered(transaction_fact(deposits.where(changed), withdrawals.where(changed)),
                           ["date_partition", "currency", "transaction_type"])
    # Observed above the range partitioning, so its sampling pass is not counted.
    fact = fact.observe(warned, *[F.count_if(r.violated()).alias(r.name)
                                  for r in fact_rules() if r.action == "warn"])
    new_fact = published.write_days("fact", fact, sorted(days))
    for name, count in warned.get.items():
        report.add("fact", name, count)
    published.write_days("daily_amounts", sum_daily_amounts(new_fact), sorted(days))
    published.write("current_transactions", current_state(
        tag_transactions(deposits, withdrawals), TX_KEYS).select(*FACT_COLUMNS))
    published.write("user_level_history", level_history(
        _silver_or_empty(spark, paths, "user_level"), ["user_id", "jurisdiction"]))
    published.publish(newest)


def refresh_from_topics(spark: SparkSession, messages: DataFrame, landing_root: str, lake_root: str,
                        run: RunInfo | None = None) -> RefreshReport:
    """Land new change messages, take the landed lines through every layer, then stop.

    ``messages`` is a stream in the stored-topic layout.  Landed lines stay when a check fails;
    the tables after them stay as they were until the landed file is corrected.
    """
    land_change_topics(messages, landing_root, LakePaths(lake_root).checkpoint("landing"),
                       AVAILABLE_NOW).awaitTermination()
    return refresh_lake(spark, landing_root, lake_root, run)


#: The report under which each table of a refreshed lake can also be computed from its source.
TABLE_REPORTS = {
    "bronze": "bronze_ingest", "silver_deposit": "silver_deposit", "silver_withdrawal": "silver_withdrawal",
    "silver_user_level": "silver_user_level", "fact": "transaction_fact",
    "current_transactions": "current_transactions", "user_level_history": "user_level_history",
    "daily_amounts": "daily_amounts"}


def rows_by_day(spark: SparkSession, report: RefreshReport) -> DataFrame:
    """``(table_name, date_partition, row_count, amount_total)`` of every table of a lake, for
    comparing runs; tables without amounts have no total."""
    counts = []
    for table, name in TABLE_REPORTS.items():
        if table not in report.tables or not (table in PUBLISHED or _exists(spark, report.tables[table])):
            continue
        rows = spark.read.parquet(report.tables[table])
        amount = next((c for c in ("amount", "amount_sum") if c in rows.columns), None)
        total = money_sum(amount) if amount else F.lit(None).cast(MONEY)
        counts.append(rows.groupBy("date_partition").agg(F.count("*").alias("row_count"), total.alias("amount_total"))
                      .select(F.lit(name).alias("table_name"), "date_partition", "row_count", "amount_total"))
    return reduce(DataFrame.unionByName, counts)


def _silver_or_empty(spark: SparkSession, paths: LakePaths, stream: str) -> DataFrame:
    table = paths.table(SILVER_TABLES[stream])
    if _exists(spark, table):
        return spark.read.parquet(table).select(*silver_columns(stream))
    return with_silver_audit(silver_typed(_no_bronze_rows(spark, paths), stream), RunInfo())


def _no_bronze_rows(spark: SparkSession, paths: LakePaths) -> DataFrame:
    return spark.read.parquet(paths.table("bronze")).drop("sink_batch", "writer").limit(0)
