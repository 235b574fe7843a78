"""FM-index of word sequences: which windows of a text occur in an indexed one.

The index is the Burrows-Wheeler transform of the indexed words, kept as a wavelet matrix of
packed bits.  Suffixes are sorted by their first 64 words, which is enough for backward
search of shorter patterns.  All operations work on many searches at once.
"""

from __future__ import annotations

import numpy as np

SORTED_DEPTH = 64


class WaveletMatrix:
    """Counts of a symbol before a place, over packed bits of the symbols."""

    def __init__(self, symbols: np.ndarray, levels: int):
        self.bits, self.counts, self.zeros = [], [], []
        for level in reversed(range(levels)):
            bit = (symbols >> level) & 1
            packed = np.packbits(bit.astype(np.uint8), bitorder="little")
            packed = np.pad(packed, (0, -len(packed) % 8 + 8)).view("<u8")
            self.bits.append(packed)
            self.counts.append(np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64))))
            self.zeros.append(len(bit) - int(bit.sum()))
            symbols = np.concatenate((symbols[bit == 0], symbols[bit == 1]))
        self.levels = levels

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its place."""
        low = np.zeros_like(places)
        for depth, level in enumerate(reversed(range(self.levels))):
            one = ((symbols >> level) & 1).astype(bool)
            ends = []
            for at in (low, places):
                word = at >> 6
                mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
                ones = self.counts[depth][word] + np.bitwise_count(self.bits[depth][word] & mask)
                ends.append(np.where(one, self.zeros[depth] + ones, at - ones))
            low, places = ends
        return places - low


class PassageIndex:
    """Index of word sequences, each with an owner, for windows of a fixed length."""

    def __init__(self, sequences: list[np.ndarray], owners: np.ndarray, window: int):
        if not 1 < window < SORTED_DEPTH:
            raise ValueError(f"a window has 2 to {SORTED_DEPTH - 1} words")
        self.window = window
        lengths = np.array([len(s) + 1 for s in sequences])
        # Symbol 0 ends a sequence; no pattern holds it.
        words = np.concatenate([part for s in sequences for part in (s, np.zeros(1, s.dtype))])
        ends = np.cumsum(lengths) - 1
        inside = np.ones(len(words), bool)
        inside[ends] = False
        self.vocabulary = np.unique(words[inside])
        text = np.where(inside, np.searchsorted(self.vocabulary, words) + 1, 0)
        n = len(text)

        ranks, depth = {1: text}, 1
        later = lambda values, by: np.concatenate((values[by:], np.zeros(min(by, n), values.dtype)))[:n]
        while depth < SORTED_DEPTH:
            key = ranks[depth] * (int(ranks[depth].max()) + 1) + later(ranks[depth], depth)
            depth *= 2
            ranks[depth] = np.unique(key, return_inverse=True)[1]
        self.order = np.argsort(ranks[depth], kind="stable")
        # The order is cyclic before the first word, which a sequence end precedes anyway.
        before = text[self.order - 1]
        self.transform = WaveletMatrix(before, int(len(self.vocabulary)).bit_length())
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=len(self.vocabulary) + 1))))

        def groups(length: int) -> np.ndarray:
            """Starts of the runs of suffixes that agree in their first ``length`` words."""
            new, at = np.zeros(n, bool), 0
            new[0] = True
            for step in (32, 16, 8, 4, 2, 1):
                if length & step:
                    part = later(ranks[step], at)[self.order]
                    new[1:] |= part[1:] != part[:-1]
                    at += step
            return np.flatnonzero(new)

        starts = groups(window - 1)
        run = np.searchsorted(starts, np.arange(n), side="right") - 1
        self.shorter = starts[run], np.append(starts[1:], n)[run]
        starts = groups(window)
        owner = np.repeat(owners, lengths)[self.order]
        run = np.searchsorted(starts, np.arange(n), side="right") - 1
        self.first_owner = np.minimum.reduceat(owner, starts)[run]

    def symbols(self, words: np.ndarray) -> np.ndarray:
        """Indexed symbols of words; -1 for words that the index lacks."""
        place = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[place] == words, place + 1, -1)

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray):
        """Backward search by one word: the suffixes that start with it and then match."""
        known = np.maximum(symbols, 0)
        start = self.first[known]
        low, high = start + self.transform.rank(known, low), start + self.transform.rank(known, high)
        return low, np.where(symbols > 0, high, low)

    def earlier_windows(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                        owners: np.ndarray) -> np.ndarray:
        """Places in ``text`` where a window starts that a smaller owner's sequence holds.

        Searched are the stretches from ``starts`` to ``ends``.  Each is read from right to
        left with the longest match that starts at the current word (matching statistics,
        at most a window long).  Where a match cannot be extended, its right end moves left
        until it can; that end is found by galloping and then halving, as whether a pattern
        occurs is monotonic in its length.
        """
        symbols, n = self.symbols(text), len(self.order)
        size = len(starts)
        place, right = ends.copy(), ends.copy()
        low, high = np.zeros(size, np.int64), np.full(size, n)
        found: list[np.ndarray] = []
        active = np.flatnonzero(ends - starts >= self.window)
        while len(active):
            full = active[right[active] - place[active] == self.window]
            low[full], high[full] = self.shorter[0][low[full]], self.shorter[1][low[full]]
            right[full] -= 1
            new_low, new_high = self.extend(symbols[place[active] - 1], low[active], high[active])
            met = new_high > new_low
            on = active[met]
            low[on], high[on] = new_low[met], new_high[met]
            place[on] -= 1
            failed = active[~met]
            if len(failed):
                place[failed] -= 1
                right[failed], low[failed], high[failed] = self._longest(
                    symbols, place[failed], right[failed])
            whole = on[right[on] - place[on] == self.window]
            found.append(place[whole[self.first_owner[low[whole]] < owners[whole]]])
            active = active[(place[active] > starts[active])
                            & (right[active] - starts[active] >= self.window)]
        return np.concatenate(found) if found else np.empty(0, np.int64)

    def _search(self, symbols: np.ndarray, start: np.ndarray, end: np.ndarray):
        """Suffixes that match the words from ``start`` to ``end``; empty if none does."""
        low, high = np.zeros(len(start), np.int64), np.full(len(start), len(self.order))
        at, active = end.copy(), np.flatnonzero(end > start)
        while len(active):
            at[active] -= 1
            low[active], high[active] = self.extend(symbols[at[active]], low[active], high[active])
            active = active[(high[active] > low[active]) & (at[active] > start[active])]
        return low, high

    def _longest(self, symbols: np.ndarray, start: np.ndarray, end: np.ndarray):
        """Right end and suffixes of the longest match at ``start`` that ends before ``end``."""
        good, bad, step = start.copy(), end.copy(), 1
        low, high = np.zeros(len(start), np.int64), np.full(len(start), len(self.order))
        active = np.flatnonzero(bad - good > 1)
        while len(active):
            middle = (good[active] + bad[active]) // 2
            probe = np.minimum(middle, start[active] + step)
            probe = np.where(probe > good[active], probe, middle)
            new_low, new_high = self._search(symbols, start[active], probe)
            met = new_high > new_low
            good[active[met]], bad[active[~met]] = probe[met], probe[~met]
            low[active[met]], high[active[met]] = new_low[met], new_high[met]
            step *= 3
            active = active[bad[active] - good[active] > 1]
        return good, low, high
