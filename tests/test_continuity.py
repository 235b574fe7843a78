"""Lost changes found in made-up landing lines, and in stored ones by a plain loop."""

import json
from collections import Counter

from changelake.plans.continuity import change_links, count_links, lost_change_audit

from builders import deposit, landing_frame, landing_line


def line(op, lsn, before, after, stream="deposit", ts="2024-01-05 10:00:00.000Z"):
    row = list(landing_line(stream, op, lsn, None, ts=ts))
    row[4], row[5] = (image and json.dumps(image) for image in (before, after))
    return tuple(row)


def test_a_change_must_continue_from_the_last_one(spark):
    one, two, three = deposit(1, "1"), deposit(1, "2"), deposit(1, "3")
    lines = [line("c", 1, None, one), line("u", 2, {**one, "note": None}, two), line("u", 2, one, two),
             line("u", 4, three, one),                                   # the change to three is missing
             line("d", 5, one, None), line("c", 6, None, two), line("c", 7, None, three),
             line("r", 8, None, one), line("u", 9, one, two, ts="2024-01-06 10:00:00.000Z"),
             line("d", 10, deposit(2, "1"), None),                       # never seen before
             line("u", 11, None, one), line("c", 12, None, {"amount": "1"}), line("c", 13, None, one, stream="event")]
    links = change_links(landing_frame(spark, lines)).cache()
    broken = {r.lsn: (r.expected, r.found) for r in links.where("link = 'broken'").collect()}
    assert set(broken) == {4, 7, 10}
    assert dict(broken[4][0])["amount"] == "2" and dict(broken[4][1])["amount"] == "3"
    assert dict(broken[7][0])["amount"] == "2" and broken[7][1] is None and broken[10][0] is None
    got = {(r.stream, r.capture_date.day): tuple(r)[2:] for r in count_links(links).collect()}
    assert got == {("deposit", 5): (8, 3, 2), ("deposit", 6): (1, 0, 0), ("event", 5): (1, 0, 0)}


def test_stored_changes_match_a_plain_loop(spark, folder):
    counts, changes = Counter(), {}
    for r in spark.read.parquet(f"{folder}/landing_records.parquet").collect():
        stream = r.file_name.split("/")[1].removeprefix("stream=")
        images = [json.loads(text, parse_float=str, parse_int=str) if text else None for text in (r.before, r.after)]
        images = [image and {k: v for k, v in image.items() if v is not None} for image in images]
        key = "user_id" if stream == "user_level" else "id"
        needed = [images[0]] * (r.op in "ud") + [images[1]] * (r.op in "rcu")
        if not all(image and key in image for image in needed):
            counts[stream, r.ts[:10], "unreadable"] += 1
            continue
        change = (r.ts, r.op, needed[-1][key], *images)
        lsn = int(json.loads(r.source)["lsn"])
        changes[stream, lsn] = min(changes.get((stream, lsn), change), change, key=lambda c: c[0])
    last = {}
    for (stream, lsn), (ts, op, key, before, after) in sorted(changes.items(), key=lambda c: c[0]):
        left = last.get((stream, key))
        counts[stream, ts[:10], "changes"] += 1
        counts[stream, ts[:10], "broken"] += (left is not None) if op == "c" else op != "r" and (
            left is None or before != left)
        last[stream, key] = None if op == "d" else after
    got = Counter()
    for r in lost_change_audit(spark, folder).collect():
        for name, n in zip(("changes", "broken", "unreadable"), tuple(r)[2:]):
            got[r.stream, str(r.capture_date), name] = n
    assert +got == +counts
