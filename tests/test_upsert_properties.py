"""The keyed upsert: last version by event time wins, idempotent, order-free."""

import random

from changelake.operators.upsert import event_time_order, keyed_upsert

SCHEMA = "id long, event_timestamp string, amount string"


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_upsert_is_idempotent_and_ignores_row_order(spark):
    rng = random.Random(3)
    # Made-up versions: some keys repeat, some times lack the fraction or are missing.
    stamps = ["2024-01-05 10:00:00+00", "2024-01-05 10:00:00.500+00", "2024-01-06 09:00:00+00",
              None, "not a time"]
    updates = [(rng.randrange(5), rng.choice(stamps), str(rng.randrange(100))) for _ in range(40)]
    order = event_time_order("event_timestamp")
    once = keyed_upsert(None, spark.createDataFrame(updates, SCHEMA), ["id"], order)
    shuffled = updates[:]
    rng.shuffle(shuffled)
    other = keyed_upsert(None, spark.createDataFrame(shuffled, SCHEMA), ["id"], order)
    assert rows_of(once) == rows_of(other)
    twice = keyed_upsert(once, spark.createDataFrame(updates, SCHEMA), ["id"], order)
    assert rows_of(twice) == rows_of(once)
    assert once.count() == len({u[0] for u in updates})


def test_null_times_apply_last(spark):
    updates = [(1, "2024-01-05 10:00:00+00", "a"), (1, None, "b"), (1, "2024-01-09 10:00:00+00", "c")]
    out = keyed_upsert(None, spark.createDataFrame(updates, SCHEMA), ["id"],
                       event_time_order("event_timestamp"))
    assert [r.amount for r in out.collect()] == ["b"]
