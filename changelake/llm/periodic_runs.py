"""Stretches of text that repeat themselves at once, word for word, at least three times.

If the words of a stretch recur after ``period`` words, the stretch without its last period and
the stretch without its first one are two occurrences of the same passage.  They are a maximal
pair: the words before them differ, and so do the words after them.  Conversely, a maximal pair
whose distance is at most half its length is such a stretch, with both ends where they belong.

The pairs come from the tree of intervals of the suffix array that share a prefix, visited from
the longest prefixes down.  Occurrences in different children of an interval differ in the word
after the shared prefix; their classes by the word before tell the rest.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import mix, word_hashes

#: A run has at least this many words and this many periods.
LEAST_WORDS = 24
LEAST_PERIODS = 3
#: The shortest passage that a run's two occurrences can share.
SHARED = LEAST_WORDS * (LEAST_PERIODS - 1) // LEAST_PERIODS
#: Rows examined together.
BATCH_ROWS = 200


def _suffixes(words: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in sorted order, by doubling the length compared."""
    rank, width, size = np.unique(words, return_inverse=True)[1].astype(np.int64), 1, len(words)
    while width < size and rank.max() < size - 1:
        key = rank * (size + 1)
        key[:-width] += rank[width:] + 1
        rank, width = np.unique(key, return_inverse=True)[1].astype(np.int64), 2 * width
    return np.argsort(rank)


def _shared_prefixes(words: list[int], order: list[int]) -> list[int]:
    """How many words each sorted suffix shares with the one before it; 0 for the first."""
    size = len(words)
    before, shared, common = [-1] * size, [0] * size, 0
    for first, second in zip(order, order[1:]):
        before[second] = first
    for start in range(size):
        other = before[start]
        if other < 0:
            common = 0
            continue
        limit = size - max(start, other)
        while common < limit and words[start + common] == words[other + common]:
            common += 1
        shared[start] = common
        common = max(common - 1, 0)
    return [shared[start] for start in order]


def _join(some: list[int], others: list[int], shared: int, left: list[int],
          found: dict[tuple[int, int], int]) -> list[int]:
    """All occurrences of two children of an interval, after noting the runs between them.

    Occurrences of one passage within half its length are evenly spaced.  So of those before a
    place only the first in reach can follow a different word, and of those behind it only the
    last in reach can precede a different word than the place does.
    """
    few, many = sorted((some, others), key=len)
    reach = shared // (LEAST_PERIODS - 1)
    for place in few:
        first, last = bisect_left(many, place - reach), bisect_right(many, place + reach) - 1
        for at in {first, last} if first <= last else ():
            start, end = sorted((place, many[at]))
            period = end - start
            if left[start] != left[end] and shared + period >= LEAST_WORDS:
                run = start, shared + period
                found[run] = min(period, found.get(run, period))
    if len(few) < 20:
        for place in few:
            insort(many, place)
    else:
        many += few
        many.sort()
    return many


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a sequence of word numbers, by start."""
    if len(words) < LEAST_WORDS:
        return []
    words = np.unique(words, return_inverse=True)[1]
    order = _suffixes(words).tolist()
    words = words.tolist()
    left, found = [-1, *words[:-1]], {}
    open_intervals: list[tuple[int, list[int]]] = []
    for start, shared in zip(order, [*_shared_prefixes(words, order)[1:], 0]):
        child = [start]
        while open_intervals and open_intervals[-1][0] > shared:
            length, places = open_intervals.pop()
            child = _join(places, child, length, left, found)
        if shared < SHARED:
            continue
        if open_intervals and open_intervals[-1][0] == shared:
            child = _join(open_intervals.pop()[1], child, shared, left, found)
        open_intervals.append((shared, child))
    return sorted((start, length, period) for (start, length), period in found.items())


def _with_repeats(texts: list[np.ndarray]) -> set[int]:
    """The texts in which some passage of ``SHARED`` words occurs twice; others have no run."""
    sizes = [len(words) for words in texts]
    owner = np.repeat(np.arange(len(texts)), sizes)
    passages, width = mix(np.concatenate(texts) + owner.astype(np.uint64)), 1
    while width < SHARED and len(passages) > width:
        step = min(width, SHARED - width)
        passages = mix(passages[:-step] * np.uint64(3) + passages[step:])
        width += step
    order = np.argsort(passages)
    again = passages[order[1:]] == passages[order[:-1]]
    return set(owner[order[1:][again]].tolist())


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, runs, strongest, collapsed)`` for every row of ``docs``.

    Words are what white space of ASCII separates.  ``runs`` lists ``start``, ``length`` and
    ``period`` of every run, in words; ``strongest`` is the one with the most periods, the first
    and then the shortest among equals, or null.  ``collapsed`` holds the words, joined by single
    spaces, that no run repeats: of every run its first period stays.

    A null text has no words, and its collapsed text is empty.  Rows that repeat, or have no id,
    are treated like any other; further columns of ``docs`` are ignored.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    as_run = lambda values: dict(zip(("start", "length", "period"), values))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BATCH_ROWS):
                part = batch.slice(at, BATCH_ROWS)
                texts = [text.as_py() or "" for text in part.column(1)]
                hashes = [word_hashes(text) for text in texts]
                candidates = _with_repeats(hashes)
                runs, strongest, collapsed = [], [], []
                for number, text in enumerate(texts):
                    own = find_runs(hashes[number]) if number in candidates else []
                    words = text.encode().split()
                    if own:
                        kept = np.ones(len(words), bool)
                        for start, length, period in own:
                            kept[start + period:start + length] = False
                        words = [words[i] for i in np.flatnonzero(kept)]
                    runs.append([as_run(r) for r in own])
                    strongest.append(as_run(max(own, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2])))
                                     if own else None)
                    collapsed.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(runs, pa.list_(run)), pa.array(strongest, run),
                     pa.array(collapsed, pa.string())], ["doc_id", "runs", "strongest", "collapsed"])

    kind = "struct<start: long, length: long, period: long>"
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(collapse, f"doc_id long, runs array<{kind}>, strongest {kind}, collapsed string"))
