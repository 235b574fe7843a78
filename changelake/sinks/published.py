"""Tables of a lake that change together, in folders that are never written twice.

A run writes new folders only: one per changed day of a table kept by day, one for any other
table.  It then publishes a version, a small list of the folders that make up each table.
Readers take the newest complete version, so a run that dies before that changes nothing, and
days that a run did not touch keep their files.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import latest_version

_FOLDERS = "table STRING, part STRING, folder STRING, covers BIGINT"


class PublishedTables:
    """The newest complete version of the tables published below ``root``.

    ``covers`` says up to which input the version reaches, in the publisher's own count.  A
    version has one row per table and day, which is what the driver reads.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        newest = latest_version(spark, f"{self.root}/_published")
        rows = spark.read.schema(_FOLDERS).parquet(newest[1]).collect() if newest else []
        self.folders = {(r.table, r.part): r.folder for r in rows}
        self.covers = max((r.covers for r in rows), default=0)

    def path(self, table: str) -> str:
        """A path pattern that matches the table's folders."""
        folders = sorted(folder for (name, _), folder in self.folders.items() if name == table)
        if not folders:
            raise KeyError(table)
        return f"{self.root}/{table}/" + (folders[0] if len(folders) == 1 else "{" + ",".join(folders) + "}")

    def paths_of_days(self, table: str, days: list) -> list[str]:
        """Where the named days of a table kept by day stand, those without rows left out."""
        folders = [self.folders.get((table, str(day))) for day in days]
        return [f"{self.root}/{table}/{folder}" for folder in folders if folder]

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Write a whole table anew; it counts once :meth:`publish` has run."""
        folder = uuid.uuid4().hex
        rows.write.parquet(f"{self.root}/{table}/{folder}")
        self.folders[table, ""] = folder
        return self.spark.read.parquet(f"{self.root}/{table}/{folder}")

    def write_days(self, table: str, rows: DataFrame, days: list, day: str = "date_partition") -> DataFrame:
        """Write ``days`` of a table anew from ``rows``, which hold no others; returns them."""
        if (table, "") not in self.folders:  # keeps the columns of a table without rows
            self.write(table, self.spark.createDataFrame([], rows.schema))
        folder = uuid.uuid4().hex
        path = f"{self.root}/{table}/{folder}"
        rows.withColumn("day", F.col(day)).write.partitionBy("day").parquet(path)
        written = self.spark.read.schema(rows.schema.add("day", "date")).parquet(path)
        held = {r.day for r in written.select("day").distinct().collect()}
        for value in days:
            self.folders.pop((table, str(value)), None)
            if value in held:
                self.folders[table, str(value)] = f"{folder}/day={value}"
        return written.drop("day")

    def publish(self, covers: int) -> None:
        """Make everything written so far the newest version, in one step."""
        rows = [(table, part, folder, covers) for (table, part), folder in self.folders.items()]
        (self.spark.createDataFrame(rows, _FOLDERS).coalesce(1)
         .write.parquet(f"{self.root}/_published/v{time.time_ns()}"))
        self.covers = covers


class TablePaths(Mapping):
    """Where each table of a lake stands now: fixed folders, and the newest published ones."""

    def __init__(self, spark: SparkSession, root: str, fixed: list[str], published: list[str]):
        self.spark, self.root, self.fixed, self.published = spark, root.rstrip("/"), fixed, published

    def __getitem__(self, name: str) -> str:
        if name in self.fixed:
            return f"{self.root}/{name}"
        return PublishedTables(self.spark, self.root).path(name)

    def __iter__(self) -> Iterator[str]:
        return iter([*self.fixed, *self.published])

    def __len__(self) -> int:
        return len(self.fixed) + len(self.published)
