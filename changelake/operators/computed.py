"""Columns that are computed once, whatever is filtered on them later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame) -> DataFrame:
    """``df``, whose columns later filters read instead of computing them again.

    Catalyst moves a filter below the select that computes its columns and repeats their
    expressions there for every mention: a parsed JSON text named twenty times is parsed twenty
    times a row.  It leaves filters above a select with a non-deterministic column.
    """
    return df.select("*", F.spark_partition_id().alias("_task")).where("_task >= 0").drop("_task")
