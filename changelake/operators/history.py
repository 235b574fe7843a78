"""Keyed current state and type 2 history (SCD2) from change logs.

History semantics: a version's interval ``[__START_AT, __END_AT)`` is in log sequence
units; ``__END_AT`` is the sequence of the key's next change of any kind (a delete
included) and NULL while the version is current.  Deletes close a version and open
none.  Exact copies of a change (same key and sequence) collapse to one, dated by the
earliest copy, so arrival order and redeliveries never change the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sequence import MINUTE_OF_LSN, next_in_sequence, number_bucket


def collapse_copies(changes: DataFrame, keys: list[str], seq: str,
                    earliest: str = "date_partition") -> DataFrame:
    """One row per (keys, seq): the copy with the smallest ``earliest`` value.

    A grouped ``min`` over a struct led by ``earliest``: partial aggregation merges a
    heavily redelivered change before the shuffle.
    """
    rest = [c for c in changes.columns if c not in keys and c != seq and c != earliest]
    picked = F.min(F.struct(F.col(earliest), *[F.col(c) for c in rest])).alias("_p")
    return (changes.groupBy(*keys, seq).agg(picked)
            .select(*keys, seq, "_p.*"))


def scd2_history(changes: DataFrame, keys: list[str], seq: str = "_sequence",
                 operation: str = "_cdc_operation", delete_value: str = "DELETE",
                 lsn_bucket_width: int = MINUTE_OF_LSN) -> DataFrame:
    """Versions opened by every non-delete change, closed by the key's next change.

    ``changes`` must hold one row per (keys, seq) (see ``collapse_copies``).  Output:
    the input columns without ``operation`` and ``seq``, plus ``__START_AT`` and
    ``__END_AT``.  The next-change lookup is split by sequence ranges, so one key with
    a huge history is spread over many tasks.
    """
    with_next = next_in_sequence(changes, keys, seq, number_bucket(seq, lsn_bucket_width),
                                 out="__END_AT")
    opened = with_next.where(F.col(operation) != F.lit(delete_value))
    return (opened.withColumn("__START_AT", F.col(seq))
            .drop(operation, seq))


def scd2_with_deletes(changes: DataFrame, keys: list[str], seq: str = "_sequence",
                      operation: str = "_cdc_operation",
                      delete_when: Column | None = None) -> DataFrame:
    """SCD2 where ``delete_when`` marks deletes (default: operation = DELETE)."""
    if delete_when is not None:
        changes = changes.withColumn(
            operation, F.when(delete_when, F.lit("DELETE")).otherwise(F.col(operation)))
    return scd2_history(changes, keys, seq, operation)


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The row with the largest ``order`` (struct comparison) per key.

    ``max_by`` is a partial aggregate: each task keeps one candidate per key before the
    shuffle, so a hot key costs one row per task, not its whole history.
    """
    payload = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in payload]), F.struct(*order)).alias("_row")
    return df.groupBy(*keys).agg(best).select(*keys, "_row.*")


def current_state(changes: DataFrame, keys: list[str], seq: str = "_sequence",
                  operation: str = "_cdc_operation", delete_value: str = "DELETE",
                  earliest: str = "date_partition") -> DataFrame:
    """Latest change per key (largest ``seq``; among copies the earliest ``earliest``),
    with deleted keys removed."""
    order = [F.col(seq), F.when(F.col(earliest).isNotNull(), -F.datediff(
        F.col(earliest), F.lit("1970-01-01")))]
    latest = latest_per_key(changes, keys, order)
    return latest.where(F.col(operation) != F.lit(delete_value))
