"""Hashes of words and word shingles, computed with numpy over whole texts.

A text is turned into UTF-8 bytes once; words are found and hashed with array operations,
so the cost per text is a few passes over its bytes whatever the number of words. Hashes
have 64 bits: a polynomial over randomly coded bytes, followed by a bit mixer.
"""

from __future__ import annotations

import numpy as np

ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * _U(2) + _U(1)


def _powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64, by doubling."""
    out = np.ones(max(n, 1), np.uint64)
    done = 1
    while done < n:
        step = _U(pow(base, done, 2**64))
        more = min(done, n - done)
        out[done : done + more] = out[:more] * step
        done += more
    return out


_tables: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse. Tables for usual lengths are kept."""
    if n > 1 << 20:
        return _powers(_BASE, n), _powers(pow(_BASE, -1, 2**64), n)
    if "up" not in _tables or len(_tables["up"]) < n:
        size = 1 << max(12, int(n - 1).bit_length())
        _tables["up"], _tables["down"] = _powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size)
    return _tables["up"], _tables["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every bit (the splitmix64 finaliser)."""
    x = x ^ (x >> _U(30))
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


def byte_class(separators: str) -> np.ndarray:
    """For each byte, whether it belongs to a word; ``separators`` lists the other ones."""
    table = np.ones(256, bool)
    table[[ord(c) for c in separators]] = False
    return table


# Words between white space, and words of digits, letters and anything beyond ASCII.
SPACED = byte_class(" \t\n\x0b\f\r")
ALPHANUMERIC = byte_class("".join(chr(b) for b in range(128) if not chr(b).isalnum()))


def folded(text: str | None) -> bytes:
    """UTF-8 bytes with A-Z lower-cased; nothing for null."""
    return (text or "").encode("utf-8", "replace").translate(ASCII_LOWER)


def word_spans(data: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in an array of bytes: the longest runs of bytes
    with the same non-zero class in ``members``."""
    kinds = np.zeros(len(data) + 2, members.dtype)
    kinds[1:-1] = members[data]
    edges = np.flatnonzero(kinds[1:] != kinds[:-1])
    inside = np.flatnonzero(kinds[1:][edges])
    return edges[inside], edges[inside + 1] if len(inside) else edges[:0]


def word_hashes(text: str | None, members: np.ndarray = SPACED) -> np.ndarray:
    """One 64-bit hash per word of the text, in order. A-Z count as lower case."""
    return hashed_words(folded(text), members)[0]


def hashed_words(raw: bytes, members: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with the words' start and end offsets in ``raw``."""
    data = np.frombuffer(raw, np.uint8)
    starts, ends = word_spans(data, members)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends
    up, down = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts, ends


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words; with fewer words, one for the
    whole sequence; without words, none."""
    size = min(size, len(words))
    if not size:
        return words
    count = len(words) - size + 1
    out = words[:count] + _U(size)
    for j in range(1, size):
        out = out * _U(0xD6E8FEB86659FD93) + words[j : j + count]
    return mix(out)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def jaccard_at_least(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets of distinct values share ``percent`` of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate((a, b))
    both.sort(kind="stable")
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= percent * (len(both) - common)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    out, reach = values, 1
    while reach < width and len(out):
        step = min(reach, width - reach)
        out = np.minimum(out[:-step], out[step:]) if len(out) > step else out[:0]
        reach += step
    return out
