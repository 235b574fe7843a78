"""JDBC loads and sinks: typed keyed load, appends, and keyed upserts.

Rows move in parallel through Spark's JDBC writer (one connection per task, batched
inserts); the only statements run from the driver are DDL and one set-based merge per
batch, so the database does the keyed work in one statement instead of row by row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, DoubleType, IntegerType

# Database types for the source columns: booleans and integers keep their type,
# doubles become DOUBLE PRECISION, everything else is text.
TYPE_MAP = {BooleanType: "BOOLEAN", IntegerType: "INTEGER", DoubleType: "DOUBLE PRECISION"}


def column_ddl(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, TYPE_MAP.get(type(f.dataType), "TEXT")) for f in df.schema.fields]


def run_statement(spark: SparkSession, url: str, statement: str,
                  properties: dict[str, str] | None = None) -> None:
    """Execute one SQL statement on the database (DDL or a set-based merge)."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.execute(statement)
        stmt.close()
    finally:
        conn.close()


def jdbc_typed_load(df: DataFrame, url: str, table: str, key: str,
                    properties: dict[str, str] | None = None,
                    create_if_absent: str = "CREATE TABLE IF NOT EXISTS") -> None:
    """Create ``table`` keyed by ``key`` if absent, then append ``df`` cast by type map."""
    ddl = column_ddl(df)
    cols = ", ".join(f"{name} {typ}" for name, typ in ddl)
    run_statement(df.sparkSession, url,
                  f"{create_if_absent} {table} ({cols}, PRIMARY KEY ({key}))", properties)
    casted = df.select(*[df[name].cast("string") if typ == "TEXT" else df[name]
                         for name, typ in ddl])
    casted.write.mode("append").jdbc(url, table, properties=properties or {})


def jdbc_append_sink(url: str, table: str, properties: dict[str, str] | None = None
                     ) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function appending each micro-batch to ``table``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").jdbc(url, table, properties=properties or {})
    return write


def merge_statement(table: str, staging: str, keys: list[str], columns: list[str]) -> str:
    """ANSI MERGE: update matching keys, insert the rest."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    sets = ", ".join(f"{c} = s.{c}" for c in columns if c not in keys)
    cols = ", ".join(columns)
    vals = ", ".join(f"s.{c}" for c in columns)
    return (f"MERGE INTO {table} t USING {staging} s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})")


def jdbc_upsert_sink(url: str, table: str, keys: list[str],
                     properties: dict[str, str] | None = None,
                     batch_size: int = 5000) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function upserting each micro-batch into ``table`` on ``keys``.

    The batch is written in parallel to a staging table named after the batch id
    (overwritten on a retry), merged in one statement, and the staging table dropped.
    Replaying a batch re-applies the same values, so the sink is idempotent.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        staging = f"{table}_staging_{batch_id}"
        (batch.write.mode("overwrite").option("batchsize", batch_size)
         .jdbc(url, staging, properties=properties or {}))
        run_statement(batch.sparkSession, url,
                      merge_statement(table, staging, keys, batch.columns), properties)
        run_statement(batch.sparkSession, url, f"DROP TABLE {staging}", properties)
    return write
