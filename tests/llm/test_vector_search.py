"""Pruned search against scoring every pair."""

import math
import random

import numpy as np

from changelake.llm.vector_search import search_blocks, top_k


def test_equals_scoring_every_pair(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-1.5, 0.25, rng.gauss(0, 1)]) for _ in range(4)]) for i in range(300)]
    rows += [(300, None), (None, [1.0] * 4), (301, [1.0, None, 0.0, 0.0]), (302, [math.nan] * 4),
             (303, [math.inf] * 4), (304, [1.0, 2.0]), (320, [0.5, 1.0]), (340, []), rows[20], rows[7]]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 AS score")
    found = {}
    for r in top_k(frame, frame.where("vec_id % 20 = 0"), k=5).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    usable = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in rows
              if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    for q, v in usable.items():
        if q % 20 == 0:
            best = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in usable.items()
                          if i != q and len(w) == len(v))[:5]
            assert sorted(found.pop(q)) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert not found
    assert top_k(frame.where("false"), frame.where("false")).collect() == []


def test_blocks_are_skipped_without_loss():
    rng = np.random.default_rng(4)
    centres = rng.integers(-60, 60, (20, 8))
    vectors = np.repeat(centres, 50, axis=0) + rng.integers(-2, 3, (1000, 8))
    ids = np.arange(1000)
    scores, found = search_blocks(ids[::50], vectors[::50], ids, vectors, 10, block=50)
    for row, q in enumerate(ids[::50]):
        own = vectors @ vectors[q]
        best = sorted((-s, i) for i, s in enumerate(own.tolist()) if i != q)[:10]
        assert list(zip((-scores[row]).tolist(), found[row].tolist())) == best
