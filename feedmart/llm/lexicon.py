"""A lexicon of words and their token ids as a minimal acyclic transducer.

Words share their beginnings and their endings, so a large lexicon has few states. Every
transition carries how many words come before those that it leads to; added up along a
word, these numbers give the word's place in the table of token ids.
"""

from __future__ import annotations

import mmap
import tempfile
from functools import cached_property

import numpy as np


def _compile(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Transitions (as state * 256 + byte, ascending), their targets and outputs, and final states.

    ``words`` ascend. A state is stored once its last word has passed, under the number of
    an equal state if there is one; the last number is the start.
    """
    states: dict[tuple, int] = {}
    path: list[list] = [[False, []]]
    before = b""

    def store(depth: int) -> None:
        while len(path) > depth + 1:
            final, arcs = path.pop()
            number = states.setdefault((final, tuple(arcs)), len(states))
            path[-1][1].append((before[len(path) - 1], number))

    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(before, word)) if a != b), min(len(before), len(word)))
        store(shared)
        path.extend([False, []] for _ in word[shared:])
        path[-1][0] = True
        before = word
    store(0)
    states[(path[0][0], tuple(path[0][1]), "start")] = len(states)

    size = np.zeros(len(states), np.int64)
    arcs = []
    for (final, targets, *_), state in states.items():
        size[state] = final
        for byte, target in targets:
            arcs.append((state * 256 + byte, target, size[state]))
            size[state] += size[target]
    keys, targets, outputs = np.array(arcs, np.int64).reshape(-1, 3).T
    return keys, targets, outputs, np.array([final for final, *_ in states], np.int64)


class Lexicon:
    """Looks up many words at once in a memory-mapped transducer.

    The arrays travel to the tasks as one value. Each Python process puts them in an unnamed
    file of its own and maps it, so that the system can drop and reread their pages.
    """

    def __init__(self, entries: dict[bytes, list[int]]) -> None:
        words = sorted(word for word in entries if word)
        ids = [entries[word] for word in words]
        ends = np.cumsum([0, *map(len, ids)])
        arrays = [*_compile(words), ends, np.array([i for one in ids for i in one], np.int64)]
        self._sizes = [len(a) for a in arrays]
        self._longest = max(map(len, words), default=0)
        self._data = b"".join(np.ascontiguousarray(a, np.int64).tobytes() for a in arrays)

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_arrays"}

    @cached_property
    def _arrays(self) -> list[np.ndarray]:
        if not self._data:
            return [np.zeros(0, np.int64) for _ in self._sizes]
        with tempfile.TemporaryFile() as file:
            file.write(self._data)
            file.flush()
            mapped = np.frombuffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), np.int64)
        return np.split(mapped, np.cumsum(self._sizes)[:-1])

    def find(self, words: list[bytes]) -> list[list[int] | None]:
        """The token ids of each word, or None for words that the lexicon doesn't have."""
        keys, targets, outputs, final, ends, ids = self._arrays
        if not len(keys) or not words:
            return [None] * len(words)
        length = np.fromiter(map(len, words), np.int64, len(words))
        start = np.cumsum(length) - length
        letters = np.frombuffer(b"".join(words), np.uint8)
        state, place = np.full(len(words), len(final) - 1), np.zeros(len(words), np.int64)
        on = np.flatnonzero((length > 0) & (length <= self._longest))
        known = np.zeros(len(words), bool)
        for step in range(self._longest):
            arc = state[on] * 256 + letters[start[on] + step]
            at = np.minimum(np.searchsorted(keys, arc), len(keys) - 1)
            there = keys[at] == arc
            on, at = on[there], at[there]
            state[on] = targets[at]
            place[on] += outputs[at]
            ended = length[on] == step + 1
            known[on[ended]] = final[state[on[ended]]] == 1
            on = on[~ended]
            if not len(on):
                break
        return [ids[ends[p] : ends[p + 1]].tolist() if k else None for k, p in zip(known.tolist(), place.tolist())]
