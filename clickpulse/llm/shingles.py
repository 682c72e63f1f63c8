"""Hashed word shingles of many texts at once.

A word is a run of bytes without white space (space and the characters 9 to 13),
with A-Z in lower case. Words and shingles are 64-bit hashes, computed with array
operations over the UTF-8 bytes of a whole batch; two different shingles of a
corpus share a hash with a chance of about one in 10**19.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RANDOM = np.random.default_rng(7)
BYTE_VALUES = _RANDOM.integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
PLACES = _RANDOM.integers(0, 2**63, 4096, np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and where each text's words begin in them (with the end last)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    solid = ~((data == 32) | ((data >= 9) & (data <= 13)))
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(solid & (first[:-1] | ~np.append(False, solid[:-1])))
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    lower = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
    span = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, span)
    # A word longer than the table of places goes on with other factors, so that its parts don't commute.
    value = BYTE_VALUES[lower[starts[0]:]] * PLACES[place % len(PLACES)]
    far = np.flatnonzero(place >= len(PLACES))
    value[far] *= mix((place[far] // len(PLACES)).astype(np.uint64)) | np.uint64(1)
    value[~solid[starts[0]:]] = 0
    hashes = mix(np.add.reduceat(value, starts - starts[0]))
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in ascending order, one text after another, and where each begins.

    A text with fewer words than ``width`` has one shingle, its whole sequence; one without words has none.
    """
    words, begins = word_hashes(texts)
    sizes = np.diff(begins)
    counts = np.where(sizes >= width, sizes - width + 1, np.minimum(sizes, 1))
    owner = np.repeat(np.arange(len(sizes)), counts)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + begins[:-1][owner]
    hashes = np.zeros(len(owner), np.uint64)
    padded = np.append(words, np.zeros(width, np.uint64))
    for step in range(width):
        inside = step < sizes[owner]
        hashes = mix(hashes + np.where(inside, padded[at + step], np.uint64(0)) + np.uint64(step + 1))
    ends = np.cumsum(counts)
    for start, end in zip((ends - counts).tolist(), ends.tolist(), strict=True):
        hashes[start:end].sort()
    new = np.ones(len(owner), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(sizes) + 1))
