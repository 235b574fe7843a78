"""Hashes of the words and word n-grams of one text, computed with numpy.

Words are runs of bytes other than the ASCII white space characters.  Texts are hashed in
slices cut at white space, so memory follows the slice and not the text; only a single
word longer than a slice is held whole.
"""

from __future__ import annotations

import numpy as np

SPACE_BYTES = b"\t\n\x0b\x0c\r "
SLICE_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACE_BYTES)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


def _power_table(sign: int, size: int) -> np.ndarray:
    """Powers of the base (or of its inverse modulo 2**64), grown as needed."""
    if len(_powers[sign]) < size:
        steps = np.full(max(size, 1 << 16), _BASE if sign > 0 else _BASE_INVERSE, np.uint64)
        steps[0] = 1
        _powers[sign] = np.multiply.accumulate(steps)
    return _powers[sign]


def _slices(data: np.ndarray):
    start = 0
    while len(data) - start > SLICE_BYTES:
        end = start + SLICE_BYTES
        spaces = np.flatnonzero(_IS_SPACE[data[start:end]])
        while not len(spaces) and end < len(data):
            step = data[end:end + SLICE_BYTES]
            spaces, end = np.flatnonzero(_IS_SPACE[step]) + (end - start), end + len(step)
        cut = start + int(spaces[-1]) + 1 if len(spaces) else len(data)
        yield data[start:cut]
        start = cut
    yield data[start:]


def word_hashes(text: str | None, lower: bool = False) -> np.ndarray:
    """A 64-bit hash per word of the text, in order; A-Z count as a-z if ``lower``."""
    if not text:
        return np.empty(0, np.uint64)
    found = []
    for data in _slices(np.frombuffer(text.encode(), np.uint8)):
        inside = np.zeros(len(data) + 2, np.int8)
        np.logical_not(_IS_SPACE[data], out=inside[1:-1].view(bool))
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        if lower:
            data = _LOWER[data]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data] * _power_table(1, len(data))[:len(data)], out=sums[1:])
        values = (sums[ends] - sums[starts]) * _power_table(-1, len(data))[starts]
        found.append(mix(values + (ends - starts).astype(np.uint64)))
    return np.concatenate(found)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash per run of ``size`` words; a shorter text is one run, an empty one has none."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for place in range(size):
        total = mix(total + words[place:place + len(total)] + np.uint64(place + 1))
    return total


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The sorted distinct shingle hashes of a text, letter case of A-Z ignored."""
    return np.unique(shingle_hashes(word_hashes(text, lower=True), size))
