"""Balances, sessions and quarantine on small made-up changes."""

import json
from datetime import datetime, timedelta

from changelake.plans.balances import daily_user_balances
from changelake.plans.history import incremental_level_history_run
from changelake.plans.quarantine import broken_lines
from changelake.plans.sessions import sessions

from builders import deposit, landing_frame, landing_line, level, withdrawal

START = datetime(2024, 1, 5, 10)


def test_corrections_and_deletes_change_balances_on_their_own_day(spark, tmp_path):
    lines = [landing_line("deposit", "c", 1, deposit(1, "10"), ts="2024-01-05 10:00:00.000Z"),
             landing_line("withdrawals", "c", 2, withdrawal(1, "4"), ts="2024-01-05 11:00:00.000Z"),
             landing_line("deposit", "u", 3, deposit(1, "15"), ts="2024-01-06 10:00:00.000Z"),
             landing_line("deposit", "u", 4, deposit(1, "15", user="u2"), ts="2024-01-07 10:00:00.000Z"),
             landing_line("deposit", "d", 5, deposit(1, "15", user="u2"), ts="2024-01-09 10:00:00.000Z")]
    landing_frame(spark, lines + lines[:2]).write.parquet(f"{tmp_path}/landing_records.parquet")
    got = {(r.balance_date.day, r.user_id): r.balance for r in daily_user_balances(spark, str(tmp_path)).collect()}
    assert got == {(5, "u1"): 6, (6, "u1"): 11, (7, "u1"): -4, (7, "u2"): 15, (9, "u2"): 0}


def test_a_session_lasts_while_pauses_are_short_enough(spark):
    minutes = lambda n: START + timedelta(minutes=n)
    rows = [("u", minutes(n), True) for n in (0, 30, 30, 61)] + [
        ("u", minutes(n), False) for n in (-1, 0, 45, 60, 60.5, 91, 91.5)] + [("v", minutes(5), False)]
    got = sessions(spark.createDataFrame(rows, "user_id string, at timestamp, is_event boolean"))
    assert sorted(tuple(r)[1:] for r in got.collect()) == [
        (minutes(0), minutes(30), 3, 3), (minutes(61), minutes(61), 1, 1)]


def test_broken_lines_name_every_broken_rule(spark):
    lines = [landing_line("deposit", "c", 1, deposit(1, "10")),
             landing_line("deposit", "c", 2, deposit(2, "-1")),
             landing_line("withdrawals", "c", 3, withdrawal(3, "ten", interface="App")),
             landing_line("user_level", "x", 4, level("u1", 2)),
             landing_line("deposit", "d", 5, None),
             landing_line("event", "x", 6, None)]
    got = {r.source: (r.broken_rules, r.halts_run) for r in broken_lines(landing_frame(spark, lines)).collect()}
    assert {int(json.loads(source)["lsn"]): found for source, found in got.items()} == {
        2: (["has_valid_amount"], False),
        3: (["has_valid_amount", "has_valid_interface", "is_not_null"], True),
        4: (["has_valid_cdc_op"], True),
        5: (["has_valid_amount", "has_valid_tx_status", "is_not_null"], True)}


def test_finding_broken_lines_parses_each_text_once(spark):
    found = broken_lines(landing_frame(spark, [landing_line("deposit", "c", 1, deposit(1, "10"))]))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 3  # before, after and source


def test_level_history_starts_with_a_run_without_user_levels(spark, tmp_path):
    state = str(tmp_path)
    first = landing_frame(spark, [landing_line("deposit", "c", 1, deposit(1, "10"))])
    empty = incremental_level_history_run(spark, first, state, "a")
    assert empty.count() == 0
    second = landing_frame(spark, [landing_line("user_level", "c", 2, level("u1", 3))])
    history = incremental_level_history_run(spark, second, state, "b")
    assert history.schema == empty.schema
    assert [(r.user_id, r.level, r["__END_AT"]) for r in history.collect()] == [("u1", 3, None)]
