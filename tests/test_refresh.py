"""The triggered refresh: incremental runs, cross-run de-duplication, failure isolation."""

import json
import os
from decimal import Decimal

import pytest

from changelake.plans.lake import open_lake
from changelake.plans import refresh
from changelake.plans.refresh import refresh_lake
from changelake.sinks.published import PublishedTables

from builders import deposit, landing_line, level, withdrawal


def land(folder, name, lines):
    """Write made-up landing lines as one JSON file in the landing folder layout."""
    by_folder = {}
    for file_name, op, ts, transaction, before, after, source in lines:
        sub = file_name.rsplit("/", 1)[0]
        by_folder.setdefault(sub, []).append({
            "op": op, "ts": ts, "transaction": transaction,
            "before": json.loads(before) if before else None,
            "after": json.loads(after) if after else None,
            "source": json.loads(source)})
    for sub, rows in by_folder.items():
        path = os.path.join(folder, sub)
        os.makedirs(path, exist_ok=True)
        with open(os.path.join(path, f"{name}.json"), "w") as f:
            f.write("\n".join(json.dumps(r) for r in rows) + "\n")


def daily(spark, report):
    return {(r.user_id, r.currency, r.transaction_type): r.amount_sum
            for r in spark.read.parquet(report.tables["daily_amounts"]).collect()}


def test_runs_add_only_new_files_and_never_double_count(spark, tmp_path):
    root, lake = str(tmp_path), str(tmp_path / "lake")
    first = [landing_line("deposit", "c", 1001, deposit(1, "10")),
             landing_line("deposit", "c", 1002, deposit(2, "-4")),
             landing_line("withdrawals", "c", 1003, withdrawal(3, "2")),
             landing_line("user_level", "c", 1004, level("u1", 2))]
    land(root, "part-a", first)
    report = refresh_lake(spark, f"{root}/landing", lake)
    assert daily(spark, report) == {("u1", "btc", "deposit"): Decimal(10),
                                    ("u1", "btc", "withdrawal"): Decimal(2)}
    assert report.rule_counts[("silver_deposit", "has_valid_amount")] == 1
    # A second file repeats a line already processed and adds one new change.
    land(root, "part-b", [first[0], landing_line("deposit", "c", 1005, deposit(5, "1"))])
    report = refresh_lake(spark, f"{root}/landing", lake)
    assert daily(spark, report) == {("u1", "btc", "deposit"): Decimal(11),
                                    ("u1", "btc", "withdrawal"): Decimal(2)}
    # Nothing new: a third run changes nothing.
    again = refresh_lake(spark, f"{root}/landing", lake)
    assert spark.read.parquet(again.tables["daily_amounts"]).count() == 2


def test_failed_run_leaves_published_tables(spark, tmp_path):
    root, lake = str(tmp_path), str(tmp_path / "lake")
    land(root, "part-a", [landing_line("deposit", "c", 1001, deposit(1, "10")),
                          landing_line("withdrawals", "c", 1002, withdrawal(2, "1"))])
    report = refresh_lake(spark, f"{root}/landing", lake)
    before = sorted(map(tuple, spark.read.parquet(report.tables["daily_amounts"]).collect()))
    land(root, "part-b", [landing_line("deposit", "c", 1003, deposit(3, "5", status="pending"))])
    with pytest.raises(Exception, match="has_valid_tx_status"):
        refresh_lake(spark, f"{root}/landing", lake)
    after = sorted(map(tuple, spark.read.parquet(report.tables["daily_amounts"]).collect()))
    assert before == after


def test_bad_withdrawal_leaves_deposits_unchanged(spark, tmp_path):
    root, lake = str(tmp_path), str(tmp_path / "lake")
    land(root, "part-a", [landing_line("deposit", "c", 1001, deposit(1, "10")),
                          landing_line("withdrawals", "c", 1002, withdrawal(2, "1"))])
    report = refresh_lake(spark, f"{root}/landing", lake)
    land(root, "part-b", [landing_line("deposit", "c", 1003, deposit(3, "5")),
                          landing_line("withdrawals", "c", 1004, withdrawal(4, "1", status="pending"))])
    with pytest.raises(Exception, match="has_valid_tx_status"):
        refresh_lake(spark, f"{root}/landing", lake)
    assert spark.read.parquet(report.tables["silver_deposit"]).count() == 1


def test_landing_root_may_have_any_name(spark, tmp_path):
    lines = [landing_line("deposit", "c", 1001, deposit(1, "10"))]
    land(str(tmp_path), "part-a", lines)
    os.rename(tmp_path / "landing", tmp_path / "raw")
    report = refresh_lake(spark, str(tmp_path / "raw"), str(tmp_path / "lake"))
    assert daily(spark, report) == {("u1", "btc", "deposit"): Decimal(10)}
    kept = open_lake(spark, str(tmp_path / "lake")).bronze().collect()
    assert [len(r.batch_id) for r in kept] == [36]


def test_failed_run_changes_no_layer_and_a_corrected_file_goes_through(spark, tmp_path):
    root, lake = str(tmp_path), str(tmp_path / "lake")
    land(root, "part-a", [landing_line("deposit", "c", 1, deposit(1, "10")),
                          landing_line("withdrawals", "c", 2, withdrawal(2, "1")),
                          landing_line("user_level", "c", 3, level("u1", 2))])
    tables = refresh_lake(spark, f"{root}/landing", lake).tables
    rows = lambda: {name: spark.read.parquet(path).count() for name, path in tables.items()}
    before = rows()
    second = [landing_line("deposit", "u", 4, deposit(1, "12"))]
    land(root, "part-b", second + [landing_line("withdrawals", "c", 5, withdrawal(5, "1", status="lost"))])
    with pytest.raises(Exception, match="has_valid_tx_status failed on 1 withdrawals lines"):
        refresh_lake(spark, f"{root}/landing", lake)
    assert rows() == before
    land(root, "part-b", second + [landing_line("withdrawals", "c", 5, withdrawal(5, "1"))])
    refresh_lake(spark, f"{root}/landing", lake)
    assert rows() == {"bronze": 5, "silver_deposit": 2, "silver_withdrawal": 2, "silver_user_level": 1,
                      "fact": 4, "daily_amounts": 2, "current_transactions": 3, "user_level_history": 1}
    current = spark.read.parquet(tables["current_transactions"]).where("transaction_type = 'deposit'")
    assert [r.amount for r in current.collect()] == [Decimal(12)]


def files_of(spark, report, table):
    return {r[0] for r in spark.read.parquet(report.tables[table]).select("_metadata.file_path").distinct().collect()}


def test_only_changed_days_are_written_again(spark, tmp_path):
    root, lake = str(tmp_path), str(tmp_path / "lake")
    day = "2024-01-06 10:00:00.000Z"
    first = [landing_line("deposit", "c", 1, deposit(1, "10")), landing_line("deposit", "c", 2, deposit(2, "5"), day)]
    land(root, "part-a", first)
    report = refresh_lake(spark, f"{root}/landing", lake)
    before = {table: files_of(spark, report, table) for table in ("fact", "daily_amounts")}
    land(root, "part-b", [landing_line("deposit", "c", 3, deposit(3, "1"), day)])
    report = refresh_lake(spark, f"{root}/landing", lake)
    whole = refresh_lake(spark, f"{root}/landing", str(tmp_path / "again"))
    for table, files in before.items():
        now = files_of(spark, report, table)
        assert len(files & now) == 1 and len(files - now) == 1
        rows = [sorted(map(tuple, spark.read.parquet(r.tables[table]).collect()), key=str) for r in (report, whole)]
        assert rows[0] == rows[1]
    assert files_of(spark, refresh_lake(spark, f"{root}/landing", lake), "fact") == files_of(spark, report, "fact")


def test_a_run_that_dies_while_publishing_changes_nothing(spark, tmp_path, monkeypatch):
    root, lake = str(tmp_path), str(tmp_path / "lake")
    land(root, "part-a", [landing_line("deposit", "c", 1, deposit(1, "10"))])
    report = refresh_lake(spark, f"{root}/landing", lake)
    rows = lambda: {t: sorted(map(str, spark.read.parquet(report.tables[t]).collect())) for t in refresh.PUBLISHED}
    before = rows()
    land(root, "part-b", [landing_line("deposit", "c", 2, deposit(2, "7"))])
    for step in ("write_days", "write", "publish"):
        with monkeypatch.context() as broken:
            def die(*args, **kwargs):
                raise OSError("disk gone")
            broken.setattr(PublishedTables, step, die)
            with pytest.raises(OSError):
                refresh_lake(spark, f"{root}/landing", lake)
        assert rows() == before
    refresh_lake(spark, f"{root}/landing", lake)
    assert len(rows()["fact"]) == 2
