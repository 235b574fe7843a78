"""History, current state and point-in-time reports over the silver change tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ..config import RunInfo
from ..functions.parsing import bigint_from_text, change_image
from ..operators.history import collapse_copies, current_state, latest_per_key, scd2_history
from ..operators.sequence import previous_in_sequence, running_aggregate, number_bucket
from ..sinks.tables import path_exists
from .lake import FACT_COLUMNS, Lake, open_lake, money_sum, silver_typed

HISTORY_COLUMNS = ["date_partition", "user_id", "level", "jurisdiction", "ts_event",
                   "__START_AT", "__END_AT"]
TX_KEYS = ["transaction_type", "id"]


def utc(ts: str) -> datetime:
    return datetime.fromisoformat(ts).replace(tzinfo=timezone.utc)


# ------------------------------------------------------------------ user level history

def user_level_changes(silver_user_level: DataFrame, keys: list[str]) -> DataFrame:
    rows = silver_user_level.select("_cdc_operation", "_sequence", "date_partition",
                                    "user_id", "level", "jurisdiction", "ts_event")
    return collapse_copies(rows, keys, "_sequence")


def level_history(silver_user_level: DataFrame, keys: list[str]) -> DataFrame:
    changes = user_level_changes(silver_user_level, keys)
    return scd2_history(changes, keys).select(*HISTORY_COLUMNS)


def user_level_history(spark: SparkSession, folder: str) -> DataFrame:
    """SCD2 of user levels keyed by (user_id, jurisdiction), ordered by log sequence."""
    return level_history(open_lake(spark, folder).silver("user_level"), ["user_id", "jurisdiction"])


def user_level_history_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """SCD2 of user levels keyed by user alone: a move closes the old jurisdiction."""
    return level_history(open_lake(spark, folder).silver("user_level"), ["user_id"])


def user_level_history_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """The user level history with validity as capture times too, for as-of joins by time.

    A change was first captured at the earliest time among its copies; a version is valid
    from the first capture of the change that opens it to that of the one that closes it.
    """
    keys = ["user_id", "jurisdiction"]
    lines = open_lake(spark, folder).bronze(("user_level",))
    user, jurisdiction = (change_image("op", "before", "after")[k].alias(k) for k in keys)
    captured = lines.groupBy(user, jurisdiction, bigint_from_text(F.col("source")["lsn"]).alias("lsn")).agg(
        F.min("ts_source_stream").alias("captured"))
    versions = user_level_history(spark, folder)
    opened = captured.toDF(*keys, "__START_AT", "valid_from")
    closed = captured.toDF(*keys, "__END_AT", "valid_to")
    return (versions.join(opened, [*keys, "__START_AT"], "left")
            .join(closed, [*keys, "__END_AT"], "left")
            .select(*HISTORY_COLUMNS, "valid_from", "valid_to"))


def jurisdiction_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Users with open level versions in two or more jurisdictions at once."""
    open_rows = user_level_history(spark, folder).where(F.col("__END_AT").isNull())
    grouped = open_rows.groupBy("user_id").agg(
        F.array_sort(F.collect_set("jurisdiction")).alias("open_jurisdictions"),
        F.max("__START_AT").alias("latest_start"))
    return (grouped.withColumn("open_count", F.size("open_jurisdictions").cast("int"))
            .where(F.col("open_count") >= 2)
            .select("user_id", "open_jurisdictions", "open_count", "latest_start"))


def user_levels_as_of(spark: SparkSession, folder: str,
                      instant: str = "2024-01-16 00:00:00") -> DataFrame:
    """Each user's level and jurisdiction from changes captured at or before ``instant``."""
    lake = open_lake(spark, folder)
    bronze = lake.bronze(("user_level",)).where(
        F.col("ts_source_stream") <= F.lit(utc(instant)).cast("timestamp"))
    changes = silver_typed(bronze, "user_level")
    latest = latest_per_key(changes.select("user_id", "_sequence", "_cdc_operation", "level",
                                           "jurisdiction", "ts_event"),
                            ["user_id"], [F.col("_sequence")])
    return (latest.where(F.col("_cdc_operation") != "DELETE")
            .select("user_id", "level", "jurisdiction", "ts_event", "_sequence"))


def daily_level_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Users per level and jurisdiction at the end of each capture day.

    Per user, the state after day D is the change with the largest sequence dated D or
    earlier.  Instead of materialising users x days, each state contributes +1 on the
    day it starts and -1 on the day the next state starts; a running sum per (level,
    jurisdiction) over the day axis gives the counts, and ``sequence`` fills the days
    between.  The day axis tables hold days x levels x jurisdictions rows, independent
    of the number of users or changes.
    """
    changes = user_level_changes(open_lake(spark, folder).silver("user_level"), ["user_id"])
    day_best = changes.groupBy("user_id", "date_partition").agg(
        F.max(F.struct("_sequence", "_cdc_operation", "level", "jurisdiction")).alias("_best"))
    # A user has at most one row per day here, so this window is bounded by the days.
    w_user = Window.partitionBy("user_id").orderBy("date_partition")
    states = (day_best
              .withColumn("_state", F.max("_best").over(
                  w_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .withColumn("_prev", F.lag("_state").over(w_user))
              .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("_state")))
              .withColumn("_until", F.lead("date_partition").over(w_user)))
    live = states.where(F.col("_state._cdc_operation") != "DELETE")
    level, jur = F.col("_state.level"), F.col("_state.jurisdiction")
    starts = live.select(F.col("date_partition").alias("day"), level.alias("level"),
                         jur.alias("jurisdiction"), F.lit(1).alias("d"))
    ends = live.where(F.col("_until").isNotNull()).select(
        F.col("_until").alias("day"), level.alias("level"), jur.alias("jurisdiction"),
        F.lit(-1).alias("d"))
    # A marker row carries the last capture day into the (small) day-axis table.
    last = changes.agg(F.max("date_partition").alias("day")).select(
        "day", F.lit(None).cast("int").alias("level"),
        F.lit(None).cast("string").alias("jurisdiction"), F.lit(0).alias("d"),
        F.lit(True).alias("_marker"))
    events = starts.unionByName(ends).withColumn("_marker", F.lit(False)).unionByName(last)
    per_day = events.groupBy("day", "level", "jurisdiction", "_marker").agg(
        F.sum("d").alias("delta"))
    # Days x levels x jurisdictions rows, whatever the number of users: one window
    # over the whole table is small.
    per_day = per_day.withColumn("last_day", F.max("day").over(Window.partitionBy()))
    w_combo = Window.partitionBy("level", "jurisdiction", "_marker").orderBy("day")
    counts = (per_day.where(~F.col("_marker"))
              .withColumn("users", F.sum("delta").over(
                  w_combo.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .withColumn("_next", F.lead("day").over(w_combo)))
    span_end = F.least(F.date_sub(F.coalesce("_next", F.date_add("last_day", 1)), 1),
                       F.col("last_day"))
    return (counts.where(F.col("users") > 0)
            .select(F.explode(F.sequence(F.col("day"), span_end)).alias("as_of_date"),
                    "level", "jurisdiction", F.col("users").cast("bigint").alias("users")))


# ------------------------------------------------------------------ transaction state

def transaction_changes(lake: Lake) -> DataFrame:
    """One row per (type, id, sequence), dated by the earliest copy."""
    tagged = lake.tagged_transactions()
    return collapse_copies(tagged, TX_KEYS, "_sequence")


def current_transactions_frame(lake: Lake) -> DataFrame:
    return current_state(lake.tagged_transactions(), TX_KEYS).select(*FACT_COLUMNS)


def current_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Latest change per (type, id); deleted transactions are absent."""
    return current_transactions_frame(open_lake(spark, folder))


def transaction_history(spark: SparkSession, folder: str) -> DataFrame:
    """SCD2 of each transaction's versions keyed by (type, id), ordered by sequence."""
    changes = transaction_changes(open_lake(spark, folder))
    return scd2_history(changes, TX_KEYS).select(*FACT_COLUMNS, "__START_AT", "__END_AT")


def deleted_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Deleted transactions with the image they had when deleted."""
    deletes = open_lake(spark, folder).tagged_transactions().where(
        F.col("_cdc_operation") == "DELETE")
    picked = F.min(F.struct("date_partition", "amount", "user_id", "currency",
                            "tx_status")).alias("_p")
    return (deletes.groupBy("transaction_type", "id", "_sequence").agg(picked)
            .select("transaction_type", "id", F.col("_sequence").alias("delete_sequence"),
                    "_p.date_partition", "_p.amount", "_p.user_id", "_p.currency",
                    "_p.tx_status"))


def status_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Status changes between consecutive versions of a transaction, per day and type."""
    versions = transaction_history(spark, folder)
    with_prev = previous_in_sequence(
        versions, TX_KEYS, [F.col("__START_AT")], number_bucket("__START_AT"),
        F.col("tx_status"), out="from_status")
    moves = with_prev.where(F.col("from_status").isNotNull()
                            & ~F.col("from_status").eqNullSafe(F.col("tx_status")))
    return (moves.groupBy("date_partition", "transaction_type", "from_status",
                          F.col("tx_status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def daily_amounts_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Completed amounts per day, user, currency and type, each transaction once."""
    current = current_transactions_frame(open_lake(spark, folder))
    return (current.where(F.col("tx_status") == "complete")
            .groupBy("date_partition", "user_id", "currency", "transaction_type")
            .agg(money_sum("amount").alias("amount_sum"))
            .select("date_partition", "amount_sum", "user_id", "currency", "transaction_type"))


def user_currency_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Completed deposits minus completed withdrawals per user and currency."""
    current = current_transactions_frame(open_lake(spark, folder)).where(
        F.col("tx_status") == "complete")
    zero = F.lit(0).cast("decimal(38,18)")
    sums = current.groupBy("user_id", "currency").agg(
        F.coalesce(money_sum(F.when(F.col("transaction_type") == "deposit", F.col("amount"))),
                   zero).alias("deposited"),
        F.coalesce(money_sum(F.when(F.col("transaction_type") == "withdrawal",
                                    F.col("amount"))), zero).alias("withdrawn"))
    balance = (F.col("deposited").cast("decimal(37,18)")
               - F.col("withdrawn").cast("decimal(37,18)")).cast("decimal(38,18)")
    return sums.select("user_id", "currency", "deposited", "withdrawn", balance.alias("balance"))


def daily_amounts_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Completed amounts by the level and jurisdiction the user had at each change.

    An as-of join without pairing every transaction with every version of its user:
    transactions and version starts are merged into one sequence per user, a running
    maximum (split by sequence ranges, so a very active user stays parallel) carries
    the latest version start forward, and an equi-join on (user, start) fetches it.
    Silver is read several times here, so it is materialised once per run.
    """
    lake = open_lake(spark, folder, materialize=True)
    tx = (lake.tagged_transactions()
          .where(F.col("_cdc_operation").isin("INSERT", "UPDATE")
                 & (F.col("tx_status") == "complete"))
          .select("date_partition", "transaction_type", "currency", "amount", "user_id",
                  "_sequence", F.lit(1).alias("_kind"),
                  F.lit(None).cast("bigint").alias("_start")))
    versions = level_history(lake.silver("user_level"), ["user_id"])
    starts = versions.select(
        F.lit(None).cast("date").alias("date_partition"),
        F.lit(None).cast("string").alias("transaction_type"),
        F.lit(None).cast("string").alias("currency"),
        F.lit(None).cast("decimal(38,18)").alias("amount"),
        "user_id", F.col("__START_AT").alias("_sequence"), F.lit(0).alias("_kind"),
        F.col("__START_AT").alias("_start"))
    merged = running_aggregate(tx.unionByName(starts), ["user_id"],
                               [F.col("_sequence"), F.col("_kind")],
                               number_bucket("_sequence"), F.col("_start"), fn="max",
                               out="_version_start")
    placed = merged.where(F.col("_kind") == 1)
    v = versions.select("user_id", F.col("__START_AT").alias("_version_start"),
                        "__END_AT", "level", "jurisdiction")
    joined = placed.join(v, on=["user_id", "_version_start"], how="left")
    in_force = F.col("__END_AT").isNull() | (F.col("__END_AT") > F.col("_sequence"))
    labelled = joined.select(
        "date_partition", "transaction_type", "currency", "amount",
        F.when(in_force, F.col("level")).alias("level"),
        F.when(in_force, F.col("jurisdiction")).alias("jurisdiction"))
    return (labelled.groupBy("date_partition", "level", "jurisdiction", "transaction_type",
                             "currency")
            .agg(money_sum("amount").alias("amount_sum"),
                 F.count(F.lit(1)).alias("tx_count")))


# ------------------------------------------------------------ incremental level history

HISTORY_BUCKETS = 64


def incremental_level_history_run(spark: SparkSession, landing_lines: DataFrame,
                                  state_root: str, run_id: str,
                                  keys: list[str] | None = None,
                                  buckets: int = HISTORY_BUCKETS,
                                  run: RunInfo | None = None) -> DataFrame:
    """One run of the user level history over newly landed lines.

    A run appends its silver user level changes to the log (``changes/run=<run_id>``), then
    computes the history of every key it touched from that key's whole log -- so a late change
    with a smaller sequence splits or shortens intervals and a delete seen earlier keeps its
    key closed -- and writes those keys alone (``history/run=<run_id>``).  Readers take each
    key from the run that wrote it last.  A retried run replaces its own folders.

    The log is partitioned by a hash bucket of the key, so only touched buckets are read.
    """
    keys = keys or ["user_id", "jurisdiction"]
    run = run or RunInfo()
    root = state_root.rstrip("/")
    lake = Lake(spark, "", run=run, landing=landing_lines)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).alias("key_bucket")
    changes = lake.silver("user_level").select(
        "_cdc_operation", "_sequence", "date_partition", "user_id", "level", "jurisdiction",
        "ts_event", bucket)
    # The touched buckets are observed while the log is written: at most ``buckets``
    # small integers reach the driver.
    seen = Observation(f"touched-{run_id}")
    logged = changes.observe(seen, F.collect_set("key_bucket").alias("touched"))
    (logged.hint("rebalance", "key_bucket").write.mode("overwrite").partitionBy("key_bucket")
     .parquet(f"{root}/changes/run={run_id}"))
    touched = sorted(seen.get.get("touched") or [])
    stored = path_exists(spark, f"{root}/history")
    if touched:
        log = (spark.read.parquet(f"{root}/changes").drop("run")
               .where(F.col("key_bucket").isin(*touched)))
        keys_of_run = spark.read.parquet(f"{root}/changes/run={run_id}").select(*keys).distinct()
        # Read from the file statistics of one column.
        newest = spark.read.parquet(f"{root}/history").agg(F.max("write_number")).first()[0] if stored else None
        rebuilt = level_history(log.join(keys_of_run, keys, "left_semi"), keys)
        (rebuilt.withColumn("write_number", F.lit((newest or 0) + 1)).write.mode("overwrite")
         .parquet(f"{root}/history/run={run_id}"))
    elif not stored:  # no run has landed a user level yet
        return level_history(changes, keys).limit(0)
    return incremental_level_history(spark, root, keys)


def incremental_level_history(spark: SparkSession, state_root: str,
                              keys: list[str] | None = None) -> DataFrame:
    """The user level history that :func:`incremental_level_history_run` keeps."""
    keys = keys or ["user_id", "jurisdiction"]
    rows = spark.read.parquet(f"{state_root.rstrip('/')}/history")
    newest = rows.groupBy(*keys).agg(F.max("write_number").alias("write_number"))
    return rows.join(newest, [*keys, "write_number"], "left_semi").select(*HISTORY_COLUMNS)


def daily_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Completed deposits, withdrawals and their difference per capture day and currency,
    each transaction counted once in its current state."""
    current = current_transactions_frame(open_lake(spark, folder)).where(
        F.col("tx_status") == "complete")
    zero = F.lit(0).cast("decimal(38,18)")
    sums = current.groupBy("date_partition", "currency").agg(
        F.coalesce(money_sum(F.when(F.col("transaction_type") == "deposit", F.col("amount"))),
                   zero).alias("deposited"),
        F.coalesce(money_sum(F.when(F.col("transaction_type") == "withdrawal",
                                    F.col("amount"))), zero).alias("withdrawn"))
    net = (F.col("deposited").cast("decimal(37,18)")
           - F.col("withdrawn").cast("decimal(37,18)")).cast("decimal(38,18)")
    return sums.select("date_partition", "currency", "deposited", "withdrawn",
                       net.alias("net_flow"))
