"""Word hashes of whole texts, computed with numpy inside Spark tasks.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z in
lower case; everything else separates words.
"""

import numpy as np

_LOWER = np.zeros(256, np.uint64)
for _b in range(256):
    _c = chr(_b)
    if _b > 0x7F or _c.isalnum():
        _LOWER[_b] = ord(_c.lower()) if _b < 0x80 else _b

#: Longest stretch of bytes hashed at once; bounds the memory of very long texts.
_STRETCH = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _grow(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        n = max(n, 1 << 14)
        for name, base in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps)


class Stretches:
    """Hashes of any stretches of one byte array, each in constant time."""

    def __init__(self, data: np.ndarray):
        _grow(len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * _powers[: len(data)], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Equal stretches have equal hashes wherever they lie; zeros at the end do not count."""
        return mix((self._sums[ends] - self._sums[starts]) * _inverses[starts])


def word_places(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, in text order, and the byte at which it starts."""
    codes = _LOWER[np.frombuffer((text or "").encode(), np.uint8)]
    hashes, places, at = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(codes):
        end = at + _STRETCH
        while end < len(codes) and codes[end]:
            end += 1
        found, starts = _hashes(codes[at:end])
        hashes.append(found)
        places.append(starts + at)
        at = end
    return np.concatenate(hashes), np.concatenate(places)


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word, in text order."""
    return word_places(text)[0]


def _hashes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = np.zeros(len(codes) + 2, np.int8)
    inside[1:-1] = codes != 0
    edges = np.flatnonzero(np.diff(inside))
    return Stretches(codes).hashes(edges[::2], edges[1::2]), edges[::2]


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words; a shorter text is one shingle, an empty one has none."""
    size = min(size, len(words))
    if not size:
        return words
    out = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words[i : len(words) - size + 1 + i]
    return mix(out)
