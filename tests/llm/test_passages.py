"""Repeated passages against looking every window up, on small made-up texts."""

import random

import numpy as np

from changelake.llm import passages
from changelake.llm.fm_index import PassageIndex


def by_lookup(rows, window):
    texts = [(d, (t or "").encode().split()) for d, t in rows]
    first = {}
    for doc, words in texts:
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            if doc is not None:
                first[key] = min(doc, first.get(key, doc))
    found = []
    for doc, words in texts:
        keep = [True] * len(words)
        for i in range(len(words) - window + 1):
            if doc is not None and first[tuple(words[i:i + window])] < doc:
                keep[i:i + window] = [False] * window
        kept = [w for w, k in zip(words, keep) if k]
        found.append((doc, len(words), len(words) - len(kept), b" ".join(kept).decode()))
    return sorted(found, key=str)


def test_index_finds_the_windows_of_smaller_owners():
    rng = np.random.default_rng(1)
    for letters, window in ((2, 7), (3, 5), (40, 4), (3, 33)):
        sequences = [rng.integers(0, letters, rng.integers(1, 90)).astype(np.uint64) for _ in range(60)]
        sequences += [sequences[i][5:70] for i in range(20)]
        owners = rng.permutation(len(sequences))
        index = PassageIndex(sequences[::2], owners[::2], window)
        ends = np.cumsum([len(s) for s in sequences])
        starts = ends - [len(s) for s in sequences]
        text = np.concatenate(sequences)
        held = {}
        for s, o in zip(sequences[::2], owners[::2]):
            for i in range(len(s) - window + 1):
                key = s[i:i + window].tobytes()
                held[key] = min(o, held.get(key, o))
        expected = [i for a, b, o in zip(starts, ends, owners) for i in range(a, b - window + 1)
                    if held.get(text[i:i + window].tobytes(), o) < o]
        assert sorted(index.earlier_windows(text, starts, ends, owners).tolist()) == expected


def test_equals_looking_every_window_up(spark, monkeypatch):
    rng = random.Random(4)
    words = [f"w{n}" for n in range(500)] + ["É", "W1"]
    shared = [rng.choices(words, k=k) for k in (50, 51, 70, 130)] + [["a"] * 60]
    rows = [(None, " ".join(shared[0])), (500, None), (501, ""), (502, " \n"), (3, "same id"), (3, " ".join(shared[2]))]
    for doc in range(4, 150):
        text = []
        for _ in range(rng.choice([0, 1, 2, 3])):
            text += rng.choices(words, k=rng.choice([0, 1, 30, 80])) + rng.choice(shared)[rng.choice([0, 0, 1]):]
        rows.append((doc, rng.choice([" ", "\n", " \t"]).join(text)))
    rows += [(doc + 200, text) for doc, text in rows[10:40]]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS version", "2 AS start")
    for limit in (2_000, 20):
        monkeypatch.setattr(passages, "SAME_STRETCHES", limit)
        found = passages.drop_repeated_passages(docs.repartition(3)).collect()
        assert sorted(map(tuple, found), key=str) == by_lookup(rows, 50)
    assert passages.drop_repeated_passages(docs.where("false")).collect() == []
