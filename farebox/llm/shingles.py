"""Sets of word shingles as 64-bit hashes, computed for many texts at once.

A text is lower-cased (A to Z only) and cut into words at white space.  Its
set holds the hash of every run of ``width`` words; a text with fewer words
gives one hash of the whole sequence, a text without words the empty set.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Byte translation: A-Z to lower case, white space to a blank.
FOLD = bytes(ord(" ") if i == 32 or 9 <= i <= 13 else i + 32 if 65 <= i <= 90 else i for i in range(256))
BASE = 0x9E3779B97F4A7C15 | 1


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2^64."""
    inverse = pow(BASE, -1, 1 << 64)
    out = []
    for b in (BASE, inverse):
        p = np.full(size, b, dtype=np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def shingle_sets(texts: list[str | None], width: int = 5) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its shingles."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    joined = b" ".join(raw).translate(FOLD) + b" "
    chars = np.frombuffer(joined, dtype=np.uint8)
    size = 1 << max(20, len(chars).bit_length())
    power, inverse = _powers(size)
    gap = chars == 32
    edge = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    if len(chars) and not gap[0]:
        edge = np.concatenate([[0], edge])
    start, stop = edge[0::2], edge[1::2]
    total = np.cumsum((chars.astype(np.uint64) + np.uint64(1)) * power[: len(chars)], dtype=np.uint64)
    total = np.concatenate([np.zeros(1, np.uint64), total])
    words = scramble((total[stop] - total[start]) * inverse[start])
    limits = np.cumsum([len(r) + 1 for r in raw])
    last = np.searchsorted(start, limits)  # words before the end of each text
    runs = _runs(words, width)
    out, first = [], 0
    for end in last:
        n = end - first
        if n >= width:
            out.append(np.unique(runs[first:end - width + 1]))
        elif n:
            out.append(_runs(words[first:end], int(n), salt=int(n)))
        else:
            out.append(np.zeros(0, np.uint64))
        first = end
    return out


def _runs(words: np.ndarray, width: int, salt: int = 0) -> np.ndarray:
    """Hashes of all runs of ``width`` consecutive words."""
    n = max(0, len(words) - width + 1)
    h = np.full(n, salt, dtype=np.uint64)
    for i in range(width):
        h = h * np.uint64(BASE) + words[i:i + n]
    return scramble(h)


def common(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int(np.count_nonzero(b[at] == a))
