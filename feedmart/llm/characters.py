"""Texts as arrays of letter codes, the shared first step of the character models."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

# Characters handled at once; bounds the working memory of a task. A longer text is
# handled alone.
GROUP_CHARS = 500_000


@cache
def _lower_letters() -> np.ndarray:
    """By code point: the lower-case letter's code point, or 0 for anything but a letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            table[code] = ord(letter.lower()[0])
    return table


def text_groups(texts: list[str], limit: int = GROUP_CHARS) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of ``texts`` of at most ``limit`` characters (or one longer text)."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, a space before each, and the text that each belongs to."""
    joined = "".join(" " + text for text in texts)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
    owner = np.repeat(
        np.arange(len(texts), dtype=np.int32), np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    )
    return codes, owner


def letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts with one 0 between words, and each one's text.

    The array starts and ends with a 0, so that every letter has two neighbours.
    """
    codes, owner = code_points(texts)
    found = _lower_letters()[codes]
    keep = found != 0
    keep[1:] |= found[:-1] != 0
    keep[0] = True
    return np.append(found[keep], np.uint32(0)), np.append(owner[keep], np.int32(max(len(texts) - 1, 0)))
