"""Reports over a refreshed lake equal the same reports computed from landing lines."""

import pytest
from pyspark.sql import functions as F

from changelake.functions.parsing import json_string_map
from changelake.plans import history, marts
from changelake.plans.refresh import refresh_lake
from changelake.sources.tables import read_table


def land_all(spark, folder, landing_root):
    """Write the stored landing lines as JSON files in stream / date folders."""
    lines = read_table(spark, folder, "landing_records")
    lines.select(
        F.regexp_extract("file_name", r"^landing/([^/]+)/", 1).alias("stream"),
        F.regexp_extract("file_name", r"ts_year=(\d+)", 1).cast("int").alias("ts_year"),
        F.regexp_extract("file_name", r"ts_month=(\d+)", 1).cast("int").alias("ts_month"),
        F.regexp_extract("file_name", r"ts_day=(\d+)", 1).cast("int").alias("ts_day"),
        "op", "ts", "transaction", json_string_map("before").alias("before"),
        json_string_map("after").alias("after"), json_string_map("source").alias("source"),
    ).write.partitionBy("stream", "ts_year", "ts_month", "ts_day").json(landing_root)


@pytest.fixture(scope="module")
def lake_root(spark, folder, tmp_path_factory):
    root = tmp_path_factory.mktemp("lake")
    land_all(spark, folder, str(root / "landing"))
    refresh_lake(spark, str(root / "landing"), str(root / "lake"))
    return str(root / "lake")


@pytest.mark.parametrize("report", [
    marts.daily_amounts, marts.monthly_currency_amounts, history.current_transactions,
    history.transaction_history, history.user_level_history, history.daily_level_distribution,
])
def test_report_over_stored_layers(spark, folder, lake_root, report):
    stored = report(spark, lake_root)
    computed = report(spark, folder)
    assert stored.count() == computed.count()
    assert stored.exceptAll(computed).count() == 0


def test_stored_lake_has_no_landing_lines(spark, lake_root):
    from changelake.plans.lake import open_lake
    with pytest.raises(ValueError):
        open_lake(spark, lake_root).landing()
