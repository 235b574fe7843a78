"""Landed changes that the layer rules reject, kept for repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import new_work_dir
from ..functions.parsing import json_string_map, utc_timestamp
from ..operators.computed import computed_once
from ..operators.expectations import Rule
from .lake import (
    ALL_SILVER_FIELDS, BRONZE_STREAMS, Lake, bronze_rules, lines_of_streams, silver_rules, typed_change)

LINE = ["file_name", "op", "ts", "transaction", "before", "after", "source"]


def line_rules(stream: str) -> list[Rule]:
    """The rules one line of a stream must keep on its way to silver, each once: a valid
    landed operation always gets a valid name, and silver's columns include bronze's."""
    operation = [r for r in bronze_rules() if r.name == "has_valid_cdc_op"]
    return operation + [r for r in silver_rules(stream)
                        if not r.name.startswith("has_valid_cdc_operation")]


def with_broken_rules(parsed: DataFrame) -> DataFrame:
    """Parsed lines (``stream``, ``op``, ``date_partition`` and the JSON maps, beside any other
    columns) with ``broken``, the sorted names of the rules that each line breaks, comma-joined.

    All streams are typed in one pass, and each line is parsed and typed once.
    """
    operation, sequence, _, *fields = typed_change(ALL_SILVER_FIELDS)  # the date is there already
    rules = sorted(((rule, stream) for stream in BRONZE_STREAMS for rule in line_rules(stream)),
                   key=lambda found: found[0].name)
    checks = ", ".join(f"CASE WHEN stream = '{stream}' AND {rule.violated_sql()} THEN '{rule.name}' END"
                       for rule, stream in rules)
    return computed_once(parsed.select("*", operation, sequence, *fields)
                         .select(*parsed.columns, F.expr(f"concat_ws(',', {checks})").alias("broken")))


def only_broken(lines: DataFrame) -> DataFrame:
    """The lines that break a rule, with ``broken_rules`` as a list and ``halts_run``, which is false
    only where the amount alone is wrong: that drops the row and lets the refresh go on."""
    return (lines.where("broken != ''").withColumn("broken_rules", F.split("broken", ","))
            .withColumn("halts_run", F.col("broken") != "has_valid_amount").drop("broken"))


def broken_lines(landing: DataFrame) -> DataFrame:
    """Every line that breaks a rule, as landed, with the sorted names of those rules."""
    parsed = lines_of_streams(landing, BRONZE_STREAMS).select(
        "stream", F.struct(*LINE).alias("line"), "op",
        F.to_date(utc_timestamp("ts")).alias("date_partition"),
        *[json_string_map(c).alias(c) for c in ("before", "after", "source")])
    return only_broken(with_broken_rules(parsed)).select("stream", "line.*", "broken_rules", "halts_run")


def quarantined_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Write the lines that break a rule as a table of their own and return it."""
    path = new_work_dir(spark, "quarantine")
    rows = broken_lines(Lake(spark, folder).landing())
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
