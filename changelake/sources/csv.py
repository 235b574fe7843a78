"""CSV readers: inferred, strict (header checked) and tolerant (bad fields become NULL)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType


def csv_inferred_scan(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV with column types inferred from its content.

    Inference reads the data an extra time; fine for a one-off load, declare a schema
    for recurring jobs.
    """
    return spark.read.csv(path, header=True, inferSchema=True)


def text_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def csv_strict_scan(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A headed CSV read as text columns; a header that differs fails the read."""
    return (spark.read.schema(text_schema(columns))
            .option("header", True).option("enforceSchema", False)
            .option("mode", "FAILFAST").csv(path))


def csv_tolerant_scan(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A headed CSV read with a declared schema; unparseable fields become NULL and
    spaces around fields are ignored."""
    return (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
            .csv(path))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder (one file per partition)."""
    df.write.mode("errorifexists").option("header", True).csv(path)
