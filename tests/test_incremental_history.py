"""Incremental user level history: late changes, deletes, retries."""

from changelake.plans import history

from builders import landing_frame, landing_line, level


def run(spark, root, run_id, changes):
    lines = [landing_line("user_level", op, lsn, level(user, lvl)) for user, lsn, op, lvl in changes]
    return history.incremental_level_history_run(spark, landing_frame(spark, lines), root, run_id)


def versions(df, user):
    return sorted((r.level, r["__START_AT"], r["__END_AT"]) for r in df.collect() if r.user_id == user)


def test_late_change_splits_an_interval_and_retry_is_idempotent(spark, tmp_path):
    root = str(tmp_path / "state")
    run(spark, root, "1", [("u1", 10, "c", 1), ("u1", 30, "u", 3), ("u2", 5, "c", 0)])
    table = run(spark, root, "2", [("u1", 20, "u", 2), ("u1", 40, "d", 3)])
    assert versions(table, "u1") == [(1, 10, 20), (2, 20, 30), (3, 30, 40)]
    assert versions(table, "u2") == [(0, 5, None)]
    first = sorted(map(tuple, table.collect()))
    again = run(spark, root, "2", [("u1", 20, "u", 2), ("u1", 40, "d", 3)])
    assert sorted(map(tuple, again.collect())) == first


def test_delete_seen_earlier_keeps_the_key_closed(spark, tmp_path):
    root = str(tmp_path / "state")
    run(spark, root, "1", [("u1", 10, "c", 1), ("u1", 40, "d", 1)])
    table = run(spark, root, "2", [("u1", 30, "u", 2)])
    assert versions(table, "u1") == [(1, 10, 30), (2, 30, 40)]


def test_a_run_writes_only_the_keys_it_touched(spark, tmp_path):
    root = str(tmp_path / "state")
    run(spark, root, "1", [(f"u{n}", n, "c", 1) for n in range(1, 101)])
    for _ in range(2):  # a retried run changes nothing
        table = run(spark, root, "2", [("u7", 200, "u", 2)])
        assert table.count() == 101 and versions(table, "u7") == [(1, 7, 200), (2, 200, None)]
    written = spark.read.parquet(f"{root}/history/run=2")
    assert versions(written, "u7") == [(1, 7, 200), (2, 200, None)]
    assert written.count() == 2
    # A late change reaches a key that an earlier run has already written.
    table = run(spark, root, "3", [("u8", 300, "u", 3), ("u7", 150, "u", 5)])
    assert versions(table, "u7") == [(1, 7, 150), (2, 200, None), (5, 150, 200)]
    before = spark.createDataFrame(table.collect(), table.schema)
    # Repeating an older run keeps what later ones added.
    assert run(spark, root, "2", [("u7", 200, "u", 2)]).exceptAll(before).count() == 0
