"""Properties of the type 2 history over generated change logs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from changelake.config import RunInfo
from changelake.plans import history, lake

from builders import landing_frame, landing_line, level

changes = st.lists(
    st.tuples(st.sampled_from(["u1", "u2"]), st.sampled_from(["mx", "br"]),
              st.sampled_from(["c", "u", "d"]), st.integers(0, 5)),
    min_size=1, max_size=12)


def history_of(spark, lines, keys):
    lk = lake.Lake(spark, "", RunInfo(), landing=landing_frame(spark, lines))
    return sorted(map(tuple, history.level_history(lk.silver("user_level"), keys).collect()),
                  key=str)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(log=changes, order=st.randoms(use_true_random=False))
def test_history_ignores_arrival_order_and_redeliveries(spark, log, order):
    lines = [landing_line("user_level", op, 1000 + i, {**level(user, lvl), "jurisdiction": jur})
             for i, (user, jur, op, lvl) in enumerate(log)]
    shuffled = lines[:] + lines[: len(lines) // 2]
    order.shuffle(shuffled)
    keys = ["user_id", "jurisdiction"]
    first = history_of(spark, lines, keys)
    assert first == history_of(spark, shuffled, keys)
    by_key = {}
    for row in first:
        by_key.setdefault((row[1], row[3]), []).append((row[5], row[6]))
    for intervals in by_key.values():
        intervals.sort()
        assert sum(1 for _, end in intervals if end is None) <= 1
        for (start, end), (next_start, _) in zip(intervals, intervals[1:]):
            assert end is not None and start < end <= next_start
