"""Ordered computations per key that stay parallel when one key is huge.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one task;
with a currency, a topic or one very active user holding a third of all rows that
task becomes the whole job.  These operators split each key's ordered rows into
ranges of the ordering value (``bucket``), run the window inside each (key, bucket),
and carry what crosses a bucket boundary through a small per-bucket summary:

1. ``d``   rows with their bucket; window within (key, bucket)   -> one shuffle
2. ``s``   one summary row per (key, bucket) (partial aggregation, tiny shuffle)
3. ``p``   summaries of earlier buckets per key (window over the summary only)
4. ``d`` joined to ``p`` on (key, bucket).  Both stand in one struct that is never null,
   so plain equality matches null keys too, and the join uses the clustering and sort
   order of step 1: only the summary side moves.

The bucket must not decrease along the order.  Two kinds exist:

* ranges cut by the data (``in_log_order`` and ``log_range``): even however the ordering values
  are spread, equal and null values included; the rows are sorted and written once;
* equal-width ranges of the ordering value (``time_bucket``, ``number_bucket``): no extra pass,
  but their size follows the data's density.  Rows without a value share one, placed last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..sinks.tables import hashable_columns, materialized

# One minute expressed in the units of the orderings used in this library.
MINUTE_MICROS = 60_000_000
# Log sequence numbers grow by about 1e5 per millisecond of capture time.
MINUTE_OF_LSN = 60_000 * 100_000

_B = "_bucket"
_PART = "_part"
# Bucket of rows without an ordering value, after all others.
_LAST = (1 << 63) - 1


def time_bucket(ts: str | Column, width_micros: int = MINUTE_MICROS) -> Column:
    """Bucket of a TIMESTAMP column: equal ranges of ``width_micros``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(width_micros)).cast("bigint")


def number_bucket(value: str | Column, width: int = MINUTE_OF_LSN) -> Column:
    """Bucket of an integer ordering column (e.g. a log sequence number)."""
    c = F.col(value) if isinstance(value, str) else value
    return F.floor(c / F.lit(width)).cast("bigint")


def in_log_order(df: DataFrame, order: list[Column], out: str = "log_number") -> DataFrame:
    """``df`` with a number per row that grows with ``order``, unique and with gaps.

    The rows are sorted into ranges whose borders come from a sample of the order itself, with
    the row's hash and place as last terms.  So ranges are even however the values are spread,
    and a border may also pass between equal or null values.  :func:`log_range` of the number
    is the range, which serves as ``bucket`` of the operators below.  The result is written to
    the shared folder: numbers must not change when a lost executor's work is repeated.
    """
    sort = [*order, F.col("_hash"), F.col("_place")]
    rows = (df.withColumn("_hash", F.xxhash64(*hashable_columns(df)))
            .withColumn("_place", F.monotonically_increasing_id())
            .repartitionByRange(*sort).sortWithinPartitions(*sort)
            .withColumn(out, F.monotonically_increasing_id()))
    return materialized(rows.drop("_hash", "_place"), "log-order")


def log_range(number: str = "log_number") -> Column:
    """The range of a row numbered by :func:`in_log_order`."""
    return F.shiftright(F.col(number), 33)


def _keys(keys) -> list[str]:
    return list(keys) if isinstance(keys, (list, tuple)) else [keys]


def _in_parts(df: DataFrame, keys: list[str], bucket: Column) -> DataFrame:
    """``df`` with the part of each row: its key and bucket."""
    return df.withColumn(_PART, F.struct(
        *keys, F.coalesce(bucket.cast("bigint"), F.lit(_LAST)).alias(_B)))


def _parts_in_order(keys: list[str]):
    """Window over a key's parts, for a summary with one row per part."""
    part = F.col(_PART)
    return Window.partitionBy(*[part[k] for k in keys]).orderBy(part[_B])


def _carry(rows: DataFrame, summary: DataFrame, value: Column, out: str) -> DataFrame:
    """``rows`` with ``value``, computed over the summary, of the part each is in."""
    carried = summary.select(F.col(_PART).alias("_of"), value.alias(out))
    return rows.join(carried, F.col(_PART) == F.col("_of"), "left").drop("_of")


def running_aggregate(df: DataFrame, keys, order: list[Column], bucket: Column,
                      value: Column, fn: str = "sum", inclusive: bool = True,
                      out: str = "running") -> DataFrame:
    """``fn`` (sum or max) of ``value`` over each row's key, up to the row in ``order``.

    ``inclusive=False`` covers only strictly earlier rows (NULL when there are none).
    Sums of DECIMAL(38,18) stay at that type.
    """
    keys = _keys(keys)
    agg = {"sum": F.sum, "max": F.max}[fn]
    d = _in_parts(df, keys, bucket).withColumn("_v", value)
    w_in = Window.partitionBy(_PART).orderBy(*order)
    frame = (w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow) if inclusive
             else w_in.rowsBetween(Window.unboundedPreceding, -1))
    summary = d.groupBy(_PART).agg(agg("_v").alias("_total"))
    earlier = _parts_in_order(keys).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_within", agg("_v").over(frame))
    joined = _carry(d, summary, agg("_total").over(earlier), "_prior")
    if fn == "sum":
        is_decimal = isinstance(d.schema["_v"].dataType, DecimalType)
        combined = _add_ignoring_nulls(F.col("_prior"), F.col("_within"), is_decimal)
    else:
        combined = F.greatest(F.col("_prior"), F.col("_within"))
    return joined.withColumn(out, combined).drop("_v", "_within", "_prior", _PART)


def _add_ignoring_nulls(a: Column, b: Column, is_decimal: bool) -> Column:
    """a + b where a NULL operand counts as absent.

    Spark widens decimal(38,18) + decimal(38,18) to scale 17; adding as (37,18) gives
    an exact decimal(38,18) for sums below 1e19.
    """
    if is_decimal:
        total = (a.cast("decimal(37,18)") + b.cast("decimal(37,18)")).cast("decimal(38,18)")
    else:
        total = a + b
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(total)


def next_in_sequence(df: DataFrame, keys, seq: str, bucket: Column,
                     out: str = "next_seq") -> DataFrame:
    """The next larger ``seq`` of the same key (NULL for the key's last row).

    ``seq`` should be unique per key (de-duplicate changes first).
    """
    keys = _keys(keys)
    d = _in_parts(df, keys, bucket)
    summary = d.groupBy(_PART).agg(F.min(seq).alias("_first"))
    d = d.withColumn("_lead", F.lead(seq).over(Window.partitionBy(_PART).orderBy(F.col(seq))))
    joined = _carry(d, summary, F.lead("_first").over(_parts_in_order(keys)), "_next_first")
    return (joined.withColumn(out, F.coalesce("_lead", "_next_first"))
            .drop("_lead", "_next_first", _PART))


def previous_in_sequence(df: DataFrame, keys, order: list[Column], bucket: Column,
                         value: Column, out: str = "previous", number: str | None = None) -> DataFrame:
    """``value`` of the previous row of the same key in ``order`` (NULL for the first).

    ``value`` may be a struct; NULL values are carried faithfully.  ``number`` names a column
    that counts the key's rows from 1, in the same pass.
    """
    keys = _keys(keys)
    d = _in_parts(df, keys, bucket).withColumn("_v", F.struct(value.alias("v")))
    # The last row of each bucket, found by the same order (struct comparison of the
    # order values picks the largest).
    order_struct = F.struct(*[o for o in _plain_order(order)])
    summary = d.groupBy(_PART).agg(F.struct(
        F.max_by("_v", order_struct).alias("value"), F.count("*").alias("rows")).alias("_last"))
    w_in = Window.partitionBy(_PART).orderBy(*order)
    d = (d.withColumn("_lag", F.lag("_v").over(w_in))
         .withColumn("_pos", F.row_number().over(w_in)))
    parts = _parts_in_order(keys)
    before = F.struct(F.lag("_last.value").over(parts).alias("value"), F.sum("_last.rows").over(
        parts.rowsBetween(Window.unboundedPreceding, -1)).alias("rows"))
    joined = _carry(d, summary, before, "_prev_last")
    picked = F.when(F.col("_pos") == 1, F.col("_prev_last.value")).otherwise(F.col("_lag"))
    if number:
        joined = joined.withColumn(number, F.coalesce("_prev_last.rows", F.lit(0)) + F.col("_pos"))
    return (joined.withColumn(out, picked["v"])
            .drop("_v", "_lag", "_pos", "_prev_last", _PART))


def _plain_order(order: list[Column]) -> list[Column]:
    """Sort expressions reduced to values whose struct comparison follows the order.

    Only ascending orders are used with ``previous_in_sequence``; NULLs sort first in
    both ``asc`` and struct comparison.
    """
    return [F.col(o) if isinstance(o, str) else o for o in order]


def top_n_per_group(df: DataFrame, group, order: list[Column], n: int,
                    rank_col: str = "rank", salt_buckets: int = 64,
                    salt_on: str | None = None) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, ranked 1..n.

    A group's top ``n`` is within the union of the top ``n`` of its salted parts, so
    ranking happens first per (group, salt) in parallel and then over at most
    ``n * salt_buckets`` rows per group.
    """
    group = _keys(group)
    salt_col = F.col(salt_on) if salt_on else F.xxhash64(*df.columns)
    salted = df.withColumn("_salt", F.pmod(salt_col, F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    local = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= n)
    w2 = Window.partitionBy(*group).orderBy(*order)
    return (local.withColumn(rank_col, F.row_number().over(w2))
            .where(F.col(rank_col) <= n).drop("_salt", "_r"))
