"""Reports without a single exact SQL statement, checked against brute force in Python
or against their error bounds."""

import math

from changelake.plans import history, marts, sources

from comparison import rows_of_duck


def exact_rank_ok(values, q, answer, tolerance=0.01):
    """``answer`` equals some value whose rank is within tolerance*n of q*n."""
    values = sorted(values)
    n = len(values)
    target = q * n
    return any(abs((i + 1) - target) <= tolerance * n + 1 and v == answer
               for i, v in enumerate(values))


def test_amount_quantiles_within_rank_error(spark, folder, duck):
    got = {(r.currency, r.transaction_type): r for r in
           marts.amount_quantiles_by_currency(spark, folder).collect()}
    amounts = {}
    for cur, typ, amount in duck.execute(
            "WITH t AS (" + _tx(duck) + ") SELECT currency, transaction_type, "
            "CAST(amount AS DOUBLE) FROM t WHERE _cdc_operation IN ('INSERT','UPDATE') "
            "AND tx_status = 'complete'").fetchall():
        amounts.setdefault((cur, typ), []).append(amount)
    assert set(got) == set(amounts)
    for key, values in amounts.items():
        assert got[key].n == len(values)
        assert exact_rank_ok(values, 0.5, got[key].p50)
        assert exact_rank_ok(values, 0.99, got[key].p99)


def test_approx_active_users_within_five_percent(spark, folder, duck):
    got = {(r.date_partition, r.transaction_type): r.active_users for r in
           marts.approx_daily_active_users(spark, folder).collect()}
    want = dict(((d, t), n) for d, t, n in duck.execute(
        "WITH t AS (" + _tx(duck) + ") SELECT date_partition, transaction_type, "
        "COUNT(DISTINCT user_id) FROM t WHERE _cdc_operation IN ('INSERT','UPDATE') "
        "GROUP BY ALL").fetchall())
    assert set(got) == set(want)
    for key, n in want.items():
        assert abs(got[key] - n) <= 0.05 * n


def test_change_capture_events_replay_each_key(spark, folder, duck):
    events = sources.change_capture_events(spark, folder).collect()
    by_key = {}
    for e in events:
        by_key.setdefault((e.topic, e.row_key), []).append(e)
    total_rows = sum(duck.execute(f"SELECT COUNT(*) FROM {t}").fetchone()[0] for t in
                     ["deposit_source", "withdrawal_source", "user_level_source", "app_event_source"])
    assert len(events) == total_rows
    for versions in by_key.values():
        versions.sort(key=lambda e: e.seq)
        assert [e.seq for e in versions] == list(range(1, len(versions) + 1))
        assert versions[0].op == "c" and versions[0].before is None
        for prev, cur in zip(versions, versions[1:]):
            assert cur.op == "u" and cur.before == prev.after


def test_latest_source_rows_positions(spark, folder):
    rows = sources.latest_source_rows(spark, folder).collect()
    per_table = {}
    for r in rows:
        per_table.setdefault(r.source_table, []).append(r)
    assert set(per_table) == {"deposit", "event", "user_level", "withdrawals"}
    for table, chosen in per_table.items():
        chosen.sort(key=lambda r: r.position)
        assert [r.position for r in chosen] == list(range(1, len(chosen) + 1))
        assert len(chosen) <= 1000
        current = getattr(sources, {"deposit": "deposit_current_state",
                                    "event": "app_event_current_state",
                                    "user_level": "user_level_current_state",
                                    "withdrawals": "withdrawal_current_state"}[table])(spark, folder)
        assert len(chosen) == min(1000, current.count())


def test_daily_level_distribution_counts_users(spark, folder):
    rows = history.daily_level_distribution(spark, folder).collect()
    assert all(r.users > 0 for r in rows)


def _tx(duck):
    from changelake.plans.reference import _text
    return _text("transaction_changes")


def test_duck_helper_runs(duck):
    assert rows_of_duck(duck, "SELECT 1") == [(1,)]
