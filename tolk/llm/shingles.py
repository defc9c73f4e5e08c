"""Word and shingle hashes of many texts at once, on the bytes of an Arrow string column.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. A word's hash is a
polynomial in random byte weights modulo 2^64, taken from one running sum over the whole buffer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_WEIGHTS = np.random.default_rng(20240401).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODES = _WEIGHTS[_LOWER]
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit numbers over all output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0..n-1, modulo 2^64 (kept for texts of the usual length)."""
    kept = _powers.get(base)
    if kept is None or len(kept) < n:
        kept = np.full(n, base, np.uint64)
        kept[0] = 1
        np.cumprod(kept, out=kept)
        if n <= 1 << 22:
            _powers[base] = kept
    return kept[:n]


def string_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, end to end, and the n + 1 offsets of the texts in them."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets.astype(np.int64) - offsets[0]


def word_hashes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the n + 1 offsets of each text's words in them."""
    data, rows = string_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(rows), np.int64)
    edge = np.ones(len(data) + 1, bool)  # a word can't reach over these places
    space = _IS_SPACE[data]
    edge[1:-1] = space[1:] != space[:-1]
    edge[rows] = True
    at = np.flatnonzero(edge)
    starts, ends = at[:-1], at[1:]
    keep = ~space[starts]
    starts, ends = starts[keep], ends[keep]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _power(_BASE, len(data)), out=total[1:])
    hashes = mix((total[ends] - total[starts]) * _power(_BASE_INVERSE, len(data))[starts])
    return hashes, np.searchsorted(starts, rows)


def shingle_sets(texts: pa.StringArray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of ``words`` words as sorted hashes, and their n + 1 offsets.

    A text with fewer words has its whole word sequence as one shingle; one without words has none.
    """
    hashes, rows = word_hashes(texts)
    counts = np.diff(rows)
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    within = np.repeat(rows[1:], counts) - np.arange(len(hashes))  # words left in the text
    sums = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        factor = np.uint64(pow(_BASE, 2 * k + 3, 1 << 64))
        sums += np.where(within > k, padded[k:k + len(hashes)], np.uint64(0)) * factor
    sums = mix(sums)
    sets, sizes = [], np.zeros(len(counts) + 1, np.int64)
    for row, (start, n) in enumerate(zip(rows[:-1].tolist(), counts.tolist())):
        if n:
            own = np.sort(sums[start:start + max(1, n - words + 1)])
            own = own[np.concatenate([[True], own[1:] != own[:-1]])]
            sets.append(own)
            sizes[row + 1] = len(own)
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.cumsum(sizes)
