"""Runs of repeated words against trying every period, on made-up sequences and texts."""

import random
import time

import numpy as np

from changelake.llm import periodic_runs


def by_trying(words):
    """Every stretch that keeps a period as far as it goes, with its smallest period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period - start), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(rng):
    letters, size, words = rng.randint(1, 4), rng.randint(0, 250), []
    while len(words) < size:
        words += [rng.randrange(letters) for _ in range(rng.randint(1, 20))] * rng.randint(1, 8)
        if rng.random() < 0.3:
            words = words * rng.randint(1, 3)
    return words[:400]


def test_runs_equal_trying_every_period():
    rng, total = random.Random(2), 0
    for _ in range(1500):
        words = repetitive(rng)
        expected = by_trying(words)
        total += len(expected)
        assert periodic_runs.find_runs(np.array(words, np.uint64)) == expected
    assert total > 1000


def test_long_texts_take_seconds():
    line = np.arange(20)
    started = time.monotonic()
    assert periodic_runs.find_runs(np.zeros(200_000, np.uint64)) == [(0, 200_000, 1)]
    assert periodic_runs.find_runs(np.tile(line, 10_000)) == [(0, 200_000, 20)]
    between = np.concatenate([[*line, 100 + i] for i in range(10_000)])
    assert periodic_runs.find_runs(between) == []
    assert time.monotonic() - started < 60


def test_rows_are_collapsed(spark):
    rng = random.Random(6)
    rows = [(None, "a " * 30), (1, None), (2, ""), (3, " \n"), (3, "É É" + " É" * 30), (4, "b " * 24 + "c " * 24)]
    rows += [(number, rng.choice([" ", "\n", " \t"]).join(f"w{w}" for w in repetitive(rng)))
             for number in range(5, 300)]
    rows += rows[:20]
    expected = []
    for doc, text in rows:
        words = (text or "").split()
        runs, dropped = by_trying(words), set()
        for start, length, period in runs:
            dropped.update(range(start + period, start + length))
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        expected.append((doc, runs, best, " ".join(w for i, w in enumerate(words) if i not in dropped)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS runs", "2 AS length")
    found = [(row.doc_id, [tuple(r) for r in row.runs], row.strongest and tuple(row.strongest), row.collapsed)
             for row in periodic_runs.collapse_runs(docs.repartition(3)).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert periodic_runs.collapse_runs(docs.where("false")).collect() == []
