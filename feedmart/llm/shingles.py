"""Texts as sets of word shingles, hashed to 64 bits."""

from __future__ import annotations

import numpy as np

from feedmart.llm.characters import text_groups

SHINGLE_WORDS = 5
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_PLACES = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)


def _byte_values() -> np.ndarray:
    """By byte: 0 for white space, and one number for both cases of an ASCII letter."""
    values = np.arange(1, 257, dtype=np.uint64)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[[0x20, *range(0x09, 0x0E)]] = 0
    return values


_VALUES = _byte_values()


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def _powers(factor: np.uint64, n: int) -> np.ndarray:
    powers = np.full(n, factor, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The distinct shingles of each text, ascending.

    Words are what white space leaves, with A-Z in lower case. A text with fewer words than
    a shingle has is one shingle by itself; one without words has none.
    """
    sets: list[np.ndarray] = []
    for start, stop in text_groups(texts):
        parts = [text.encode("utf-8", "surrogatepass") for text in texts[start:stop]]
        values = _VALUES[np.frombuffer(b"\n" + b"\n".join(parts) + b"\n", np.uint8)]
        inside = values != 0
        begins, ends = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1, np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
        # A word's bytes are the digits of a number; sums up to each place give all at once.
        sums = np.cumsum(values * _powers(_BASE, len(values)), dtype=np.uint64)
        words = mixed((sums[ends - 1] - sums[begins - 1]) * _powers(_INVERSE, len(values))[begins] + (ends - begins).astype(np.uint64))
        n = max(len(words) - SHINGLE_WORDS + 1, 0)
        runs = np.zeros(n, np.uint64)
        for i, place in enumerate(_PLACES):
            runs += words[i : i + n] * place
        runs = mixed(runs)
        bounds = np.searchsorted(begins, np.cumsum([1, *(len(p) + 1 for p in parts)]))
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if last - first >= SHINGLE_WORDS:
                sets.append(np.unique(runs[first : last - SHINGLE_WORDS + 1]))
            else:
                few = words[first:last]
                short = (few * _PLACES[: len(few)]).sum(dtype=np.uint64) + np.uint64(len(few))
                sets.append(mixed(np.full(min(len(few), 1), short, np.uint64)))
    return sets
