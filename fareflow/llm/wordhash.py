"""Hashes of the words of many texts at once, with numpy.

All texts of a batch lie in one byte buffer.  A word's hash is a polynomial in
its bytes modulo 2**64, read off one running sum, so no Python code runs per
word.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
#: Bytes handled at a time; a longer word is still hashed whole.
CHUNK = 1 << 20

WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that close inputs differ in all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values(separators: bytes) -> np.ndarray:
    """For each byte its value in word hashes: 0 for separators; A-Z count as a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables: dict[str, np.ndarray] = {}


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables.get("up", ())) < n:
        _tables["up"], _tables["down"] = _powers(BASE, n), _powers(INVERSE, n)
    return _tables["up"], _tables["down"]


def words_of(texts: list[str], values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words in order, where each text's words begin in them (one entry more than texts),
    and each word's first byte and end within its text's UTF-8 form."""
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    buffer = np.frombuffer(b"\n".join(raw) + b"\n", dtype=np.uint8)
    firsts = np.cumsum([0, *(len(r) + 1 for r in raw)])
    hashes, starts, ends = [], [], []
    lo = 0
    while lo < len(buffer):
        hi = min(len(buffer), lo + CHUNK)
        while hi < len(buffer) and values[buffer[hi - 1]]:  # never cut inside a word
            hi += 1
        v = values[buffer[lo:hi]]
        up, down = power_tables(max(len(v), CHUNK + 4096))
        inside = np.zeros(len(v) + 2, dtype=np.int8)
        inside[1:-1] = v != 0
        turns = np.flatnonzero(np.diff(inside))
        begin, end = turns[::2], turns[1::2]
        sums = np.zeros(len(v) + 1, dtype=np.uint64)
        np.cumsum(v * up[: len(v)], out=sums[1:])
        hashes.append(mix((sums[end] - sums[begin]) * down[begin]))
        starts.append(begin + lo)
        ends.append(end + lo)
        lo = hi
    start, end = np.concatenate(starts), np.concatenate(ends)
    bounds = np.searchsorted(start, firsts)
    shift = np.repeat(firsts[:-1], np.diff(bounds))
    return np.concatenate(hashes), bounds, start - shift, end - shift


def runs_of(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash for every run of ``k`` words, by the run's first word."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(k):
        total = total * np.uint64(BASE) + hashes[i : i + n]
    return mix(total)
