"""Keyed upserts and snapshot differences, as set-based DataFrame plans.

Instead of applying one row at a time, the last version of each key is chosen by a
grouped ``max_by`` over the ordering (partial aggregation, so repeated keys are merged
before the shuffle); the target keeps the keys the updates do not touch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import utc_timestamp
from .history import latest_per_key


def event_time_order(ts_text: str) -> list[Column]:
    """Replay order of source rows: by event time, NULL (or unreadable) times last.

    Text without milliseconds is the whole second (the cast reads it so).
    """
    t = utc_timestamp(ts_text)
    return [t.isNull(), t]


def keyed_upsert(target: DataFrame | None, updates: DataFrame, keys: list[str],
                 order: list[Column]) -> DataFrame:
    """Apply ``updates`` to ``target`` in ``order``; the last write per key wins.

    Each update inserts its key or overwrites every non-key column.  Update rows
    outrank target rows; among updates the largest ``order`` wins, and rows tied on
    ``order`` are broken by their values (the largest row), so reruns agree exactly.
    Applying the same updates again gives the same table.
    """
    ranked = updates.select(*updates.columns, F.lit(1).alias("_src"), *[
        o.alias(f"_o{i}") for i, o in enumerate(order)])
    if target is not None:
        tgt = target.select(*updates.columns, F.lit(0).alias("_src"), *[
            F.lit(None).cast(ranked.schema[f"_o{i}"].dataType).alias(f"_o{i}")
            for i in range(len(order))])
        ranked = tgt.unionByName(ranked)
    payload = [F.col(c) for c in updates.columns if c not in keys]
    best = latest_per_key(ranked, keys,
                          [F.col("_src")] + [F.col(f"_o{i}") for i in range(len(order))]
                          + payload)
    return best.select(*updates.columns)


def table_change_feed(old: DataFrame, new: DataFrame, keys: list[str],
                      change_col: str = "change_type") -> DataFrame:
    """Inserts, deletes and update pre/post images between two snapshots of a keyed table.

    Full outer join on the keys; columns compare NULL-safely.  Unchanged keys give no row.
    """
    cols = [c for c in new.columns if c not in keys]
    o = old.select(*keys, F.struct(*cols).alias("_old"), F.lit(True).alias("_in_old"))
    n = new.select(*keys, F.struct(*cols).alias("_new"), F.lit(True).alias("_in_new"))
    j = o.join(n, on=keys, how="full_outer")
    same = reduce(lambda a, b: a & b,
                  [F.col("_old")[c].eqNullSafe(F.col("_new")[c]) for c in cols])
    events = F.when(F.col("_in_old").isNull(),
                    F.array(F.struct(F.lit("insert").alias("t"), F.col("_new").alias("v"))))
    events = events.when(F.col("_in_new").isNull(),
                         F.array(F.struct(F.lit("delete").alias("t"), F.col("_old").alias("v"))))
    events = events.when(~same, F.array(
        F.struct(F.lit("update_preimage").alias("t"), F.col("_old").alias("v")),
        F.struct(F.lit("update_postimage").alias("t"), F.col("_new").alias("v"))))
    exploded = j.select(*keys, F.explode(events).alias("_e"))
    return exploded.select(F.col("_e.t").alias(change_col), *keys,
                           *[F.col("_e.v")[c].alias(c) for c in cols])
