"""Small hand-built inputs for the tests (all values are made up for the tests)."""

import json
from datetime import datetime, timezone

LANDING_SCHEMA = ("file_name string, op string, ts string, transaction string, "
                  "before string, after string, source string")


def landing_line(stream, op, lsn, image, ts="2024-01-05 10:00:00.000Z", day=None):
    """One landed change line; ``image`` is the row (after, or before for a delete)."""
    day = day or int(ts[8:10])
    text = None if image is None else json.dumps(
        {k: (None if v is None else str(v)) for k, v in image.items()})
    before, after = (text, None) if op == "d" else (None, text)
    source = json.dumps({"table": stream, "lsn": str(lsn), "snapshot": "false"})
    return (f"landing/{stream}/ts_year=2024/ts_month=1/ts_day={day}/part-0.json",
            op, ts, None, before, after, source)


def deposit(id_, amount, user="u1", currency="btc", status="complete",
            event="2024-01-05 09:59:59.000+00"):
    return {"id": f"{id_}.0", "event_timestamp": event, "user_id": user, "amount": amount,
            "currency": currency, "tx_status": status}


def withdrawal(id_, amount, interface="app", **kw):
    row = deposit(id_, amount, **kw)
    row["interface"] = interface
    return row


def level(user, lvl, jurisdiction="mx", event="2024-01-05 09:00:00.000+00"):
    return {"user_id": user, "level": str(lvl), "jurisdiction": jurisdiction,
            "event_timestamp": event}


def landing_frame(spark, lines):
    return spark.createDataFrame(lines, LANDING_SCHEMA)


def utc(*args):
    return datetime(*args, tzinfo=timezone.utc)
