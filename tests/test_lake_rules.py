"""Golden cases for the lake layers: de-duplication, rules, precision and history."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from changelake.config import RunInfo
from changelake.operators.policies import Privileges, secure_transactions
from changelake.plans import history, lake, marts

from builders import deposit, landing_frame, landing_line, level, withdrawal


def layers(spark, lines):
    return lake.Lake(spark, "", RunInfo(), landing=landing_frame(spark, lines))


def test_redelivered_change_collapses(spark):
    line = landing_line("deposit", "c", 1001, deposit(1, "10"))
    silver = layers(spark, [line, line]).silver("deposit")
    assert silver.count() == 1


def test_copy_on_another_capture_date_stays(spark):
    lines = [landing_line("deposit", "c", 1001, deposit(1, "10")),
             landing_line("deposit", "c", 1001, deposit(1, "10"), ts="2024-01-06 01:00:00.000Z")]
    assert layers(spark, lines).silver("deposit").count() == 2


def test_update_counts_each_version_in_fact_but_once_in_current_state(spark):
    lines = [landing_line("deposit", "c", 1001, deposit(7, "10")),
             landing_line("deposit", "u", 1002, deposit(7, "12"))]
    lk = layers(spark, lines)
    daily = marts.sum_daily_amounts(lk.fact()).collect()
    assert [r.amount_sum for r in daily] == [Decimal("22")]
    current = history.current_transactions_frame(lk).collect()
    assert [r.amount for r in current] == [Decimal("12")]


def test_amount_bounds_keep_zero_and_positive(spark):
    lines = [landing_line("deposit", "c", 1000 + i, deposit(i, a))
             for i, a in enumerate(["-1", "0", "5"])]
    kept = sorted(r.amount for r in layers(spark, lines).silver("deposit").collect())
    assert kept == [Decimal("0"), Decimal("5")]


@pytest.mark.parametrize("stream,image,op,rule", [
    ("deposit", deposit(1, "5"), "x", "has_valid_cdc_op"),
    ("deposit", deposit(1, "5", status="pending"), "c", "has_valid_tx_status"),
    ("withdrawals", withdrawal(1, "5", interface="atm"), "c", "has_valid_interface"),
    ("deposit", deposit(1, "abc"), "c", "is_not_null"),
    # A row the drop rule would remove is still checked by the fail rules.
    ("deposit", deposit(1, "-3", user=None), "c", "is_not_null"),
])
def test_violations_fail_the_run(spark, stream, image, op, rule):
    lines = [landing_line(stream, op, 1001, image),
             landing_line(stream, "c", 1002, (deposit if stream == "deposit" else withdrawal)(2, "1"))]
    lk = layers(spark, lines)
    with pytest.raises(PySparkException, match=rule):
        lk.silver(stream).collect()


def test_fact_rules_see_rows_after_silver_drops(spark):
    lines = [landing_line("deposit", "c", 1001, deposit(1, "-5")),
             landing_line("deposit", "c", 1002, deposit(2, "5"))]
    assert layers(spark, lines).fact().count() == 1


def test_all_eighteen_decimal_places_kept(spark):
    lines = [landing_line("deposit", "c", 1001, deposit(1, "1.123456789012345678"))]
    [row] = layers(spark, lines).silver("deposit").collect()
    assert row.amount == Decimal("1.123456789012345678")


def test_large_ids_stay_distinct_and_even_filter_hides_odd(spark):
    lines = [landing_line("deposit", "c", 1001, deposit(16777216, "1")),
             landing_line("deposit", "c", 1002, deposit(16777217, "1"))]
    fact = layers(spark, lines).fact()
    assert sorted(r.id for r in fact.collect()) == [16777216, 16777217]
    reader = Privileges("someone", ("analysts",))
    seen = secure_transactions(fact, reader).collect()
    assert [r.id for r in seen] == [16777216]
    assert seen[0].currency.startswith("****") and seen[0].user_id == "REDACTED"


def test_mask_applies_after_grouping(spark):
    from changelake.operators.policies import column_mask
    lines = [landing_line("deposit", "c", 1001, deposit(1, "1", currency="btc")),
             landing_line("deposit", "c", 1002, deposit(2, "2", currency="eth"))]
    daily = marts.sum_daily_amounts(layers(spark, lines).fact())
    masked = daily.select("amount_sum", column_mask("currency", False).alias("currency"))
    rows = masked.collect()
    assert len(rows) == 2 and {r.currency for r in rows} == {"**** you cannot see this currency ****"}


def test_scd2_orders_by_sequence_not_arrival(spark):
    # (lsn, op, level) arriving out of order; the delete closes the version opened at 30.
    arrivals = [(10, "c", 1), (30, "u", 3), (40, "d", 3), (20, "u", 2), (50, "c", 1)]
    lines = [landing_line("user_level", op, lsn, level("u9", lvl)) for lsn, op, lvl in arrivals]
    silver = layers(spark, lines).silver("user_level")
    got = sorted((r.level, r["__START_AT"], r["__END_AT"]) for r in
                 history.level_history(silver, ["user_id", "jurisdiction"]).collect())
    assert got == [(1, 10, 20), (1, 50, None), (2, 20, 30), (3, 30, 40)]


def test_scd2_ignores_arrival_order_and_duplicates(spark):
    changes = [(10, "c", 1), (30, "u", 3), (40, "d", 3), (20, "u", 2), (50, "c", 1)]
    lines = [landing_line("user_level", op, lsn, level("u9", lvl)) for lsn, op, lvl in changes]
    shuffled = [lines[i] for i in (4, 2, 0, 3, 1)] + lines[:2]
    a = history.level_history(layers(spark, lines).silver("user_level"), ["user_id"]).collect()
    b = history.level_history(layers(spark, shuffled).silver("user_level"), ["user_id"]).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    intervals = sorted((r["__START_AT"], r["__END_AT"]) for r in a)
    assert sum(1 for _, end in intervals if end is None) <= 1
    for (s1, e1), (s2, _) in zip(intervals, intervals[1:]):
        assert e1 is not None and e1 <= s2


def test_bronze_keeps_repeated_lines_and_parses_maps(spark):
    line = landing_line("deposit", "c", 1001, deposit(1, "10"))
    rows = layers(spark, [line, line]).bronze().collect()
    assert len(rows) == 2
    assert rows[0].after["amount"] == "10" and rows[0].source["lsn"] == "1001"
    assert rows[0].stream == "deposit"
    assert str(rows[0].date_partition) == "2024-01-05"


def test_bronze_rejects_missing_capture_time(spark):
    bad = list(landing_line("deposit", "c", 1001, deposit(1, "10")))
    bad[2] = "not a time"
    with pytest.raises(PySparkException, match="is_not_null failed on bronze"):
        layers(spark, [tuple(bad)]).bronze().collect()


def test_expectation_report_counts_without_failing(spark):
    lines = [landing_line("deposit", "c", 1001, deposit(1, "-1")),
             landing_line("deposit", "c", 1002, deposit(2, "3", status="pending"))]
    lk = layers(spark, lines)
    from changelake.operators.expectations import violation_counts
    typed = lake.silver_typed(lake.bronze_typed(lk.landing(), lk.run), "deposit")
    counts = {r.rule_name: r.violations for r in
              violation_counts(typed, "silver_deposit", lake.silver_rules("deposit")).collect()}
    assert counts == {"is_not_null": 0, "has_valid_cdc_operation": 0,
                      "has_valid_tx_status": 1, "has_valid_amount": 1}


def test_later_filters_do_not_hide_rows_from_silver_checks(spark):
    # The fact keeps inserts and updates only; a broken delete must still fail silver.
    lines = [landing_line("deposit", "d", 1001, deposit(1, "5", user=None)),
             landing_line("deposit", "c", 1002, deposit(2, "5"))]
    with pytest.raises(PySparkException, match="is_not_null failed on silver_deposit"):
        marts.sum_daily_amounts(layers(spark, lines).fact()).collect()


def test_stream_filter_reaches_the_scan(spark, tmp_path):
    path = str(tmp_path / "lines")
    names = ["landing/deposit/a.json", "landing/stream=deposit/b.json", "landing/event/c.json", None]
    spark.createDataFrame([(n, i) for i, n in enumerate(names)], "file_name string, line int").write.parquet(path)
    lines = lake.lines_of_streams(spark.read.parquet(path), ("deposit",))
    assert sorted(r.line for r in lines.collect()) == [0, 1]
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(file_name,landing/deposit/)" in plan.split("PushedFilters")[1]
