"""Withdrawals traced to deposits, against a plain first-in, first-out loop."""

import random
from collections import defaultdict, deque
from datetime import datetime, timedelta
from decimal import Decimal, localcontext

from changelake.plans.funding import funded_withdrawals, withdrawal_funding
from changelake.plans.history import current_transactions

SCHEMA = ("transaction_type string, id bigint, user_id string, currency string, amount decimal(38,18), "
          "ts_event timestamp")


def first_in_first_out(rows):
    with localcontext(prec=60):
        return sorted(paid(rows), key=str)


def paid(rows):
    money = defaultdict(deque)
    for kind, id_, user, currency, amount, _ in sorted(rows, key=lambda r: (r[5], r[0], r[1])):
        held = money[user, currency]
        if kind == "deposit":
            held.append([id_, amount])
            continue
        while amount and held:
            part = min(amount, held[0][1])
            yield id_, held[0][0], user, currency, part
            amount -= part
            held[0][1] -= part
            if not held[0][1]:
                held.popleft()
        if amount:
            yield id_, None, user, currency, amount


def test_random_accounts_match_the_loop(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["deposit", "withdrawal"]), n, rng.choice(["u1", "u1", "u1", "u2", "u3"]),
             rng.choice(["btc", "eth"]), Decimal(rng.choice([1, 2, 3, 5, "0.000000000000000001", "2.5"])),
             datetime(2024, 1, 1) + timedelta(minutes=rng.randint(0, 100))) for n in range(400)]
    got = [tuple(r) for r in funded_withdrawals(spark.createDataFrame(rows, SCHEMA)).collect()]
    want = first_in_first_out(rows)
    assert sorted(got, key=lambda r: str((*r[:4], r[4].normalize()))) == sorted(
        want, key=lambda r: str((*r[:4], r[4].normalize())))
    assert any(r[1] is None for r in want)
    assert funded_withdrawals(spark.createDataFrame([], SCHEMA)).collect() == []


def test_stored_transactions_match_the_loop(spark, folder):
    rows = [(r.transaction_type, r.id, r.user_id, r.currency, r.amount, r.ts_event)
            for r in current_transactions(spark, folder).where("tx_status = 'complete' AND amount > 0").collect()]
    got = {tuple(r)[:4]: r.amount for r in withdrawal_funding(spark, folder).collect()}
    assert got == {r[:4]: r[4] for r in first_in_first_out(rows)}
