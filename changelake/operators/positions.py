"""Stable row positions of a scanned input, computed in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_row_position(df: DataFrame, out: str = "seq") -> DataFrame:
    """Add the 1-based position of each row in the input's stored order.

    Stored order is by file name, then by place in the file, whatever order Spark reads
    the files in.  Apply directly to a file scan.  Rows of one block of a file (the part
    that one task reads) are numbered by that task; the row counts of earlier blocks, one
    row per block, give the block its offset.
    """
    tagged = df.select("*", F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.file_block_start").alias("_start"),
                       F.monotonically_increasing_id().alias("_id_in_task"))
    earlier = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_file", "_start")
               .agg(F.count(F.lit(1)).alias("_n"), F.min("_id_in_task").alias("_first"))
               .select("_file", "_start", "_first",
                       F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")))
    position = F.col("_offset") + F.col("_id_in_task") - F.col("_first") + 1
    return (tagged.join(offsets, ["_file", "_start"]).withColumn(out, position.cast("bigint"))
            .select(*df.columns, out))
