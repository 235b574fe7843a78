"""Each report equals its plain-SQL statement run by DuckDB over the same tables."""

import pytest

from changelake.plans import (
     lake)
from changelake.plans.reference import available, reference_sql

AUDIT = ["_ts_silver_started", "_batch_id", "ts_bronze_process_started", "batch_id"]


def test_silver_rejects_the_dirty_landing_images(spark, odd_folder):
    from pyspark.errors import PySparkException
    with pytest.raises(PySparkException, match="is_not_null failed on silver_deposit"):
        lake.silver_deposit(spark, odd_folder).collect()


def test_statements_do_not_depend_on_the_session_time_zone(folder):
    from comparison import duck_for, rows_of_duck
    utc, local = duck_for(folder), duck_for(folder, "America/Sao_Paulo")
    for name in available():
        sql = reference_sql(name)
        assert rows_of_duck(utc, sql) == rows_of_duck(local, sql), name
