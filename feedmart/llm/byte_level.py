"""The alphabet of byte-level vocabularies."""

from __future__ import annotations

from functools import cache


@cache
def byte_characters() -> list[str]:
    """The visible character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, and the others, in order, are the
    characters from U+0100.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(hidden)) for b in range(256)]
