"""Word and shingle hashes of whole texts, vectorised with numpy.

A word is a maximal run of bytes other than blank and the control characters
0x09-0x0D.  Hashes are 64-bit: a polynomial over the bytes of a word (each
byte replaced by a random 64-bit value), mixed, and shingles combine the mixed
hashes of their words in order.  Two different shingles collide with a
probability of about 2**-64.
"""

from __future__ import annotations

import numpy as np

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Separates words at everything in ASCII that is no letter or digit.
NO_LETTER_OR_DIGIT = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
# A-Z fold to a-z; every byte gets a random value.
_BYTE = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]


def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_SIZE = 1 << 16
_UP, _DOWN = _powers(_BASE, _SIZE), _powers(_INVERSE, _SIZE)


def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _UP, _DOWN
    if size > len(_UP):
        grown = 1 << (size - 1).bit_length()
        _UP, _DOWN = _powers(_BASE, grown), _powers(_INVERSE, grown)
    return _UP, _DOWN


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str | None, blank: np.ndarray = _SPACE) -> np.ndarray:
    """One 64-bit hash per word of ``text``, in order, A-Z folded to a-z.

    ``blank`` says for each byte whether it separates words.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    if not len(data):
        return np.empty(0, dtype=np.uint64)
    edges = np.flatnonzero(np.diff(blank[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    up, down = _tables(len(data) + 1)
    sums = np.concatenate(([np.uint64(0)], np.cumsum(_FOLDED[data] * up[: len(data)], dtype=np.uint64)))
    lengths = (ends - starts).astype(np.uint64)
    return mix((sums[ends] - sums[starts]) * down[starts] + lengths)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash per window of ``width`` consecutive words, in order."""
    count = len(words) - width + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.full(count, width, dtype=np.uint64)
    for k in range(width):
        out = out * np.uint64(_BASE) + words[k : k + count]
    return mix(out)


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct shingles; a shorter text is one shingle, one without words has none."""
    words = word_hashes(text)
    return np.unique(window_hashes(words, min(width, max(1, len(words)))))
