"""A word lexicon as a minimal acyclic transducer in one memory-mapped file.

Words share prefixes and suffixes.  Every arc carries a number; the numbers
along a word's path add up to the word's rank in sorted order, which finds its
token ids.  All of the file is 32-bit numbers, so worker processes map it and
share one copy in memory.
"""

from __future__ import annotations

import functools

import numpy as np

from fundscope.llm.tokenizer import ranges

SECTIONS = ["arcs", "targets", "skips", "final", "id_starts", "ids"]


def build_lexicon(entries: dict[bytes, list[int]]) -> np.ndarray:
    """The file's contents for words and their ids; the empty word is not allowed."""
    register: dict[tuple, int] = {}
    below: list[int] = []
    path: list[tuple[bool, dict[int, int]]] = [(False, {})]

    def close(depth: int, word: bytes) -> None:
        """Merges the states of ``word`` deeper than ``depth`` with equal ones seen before."""
        while len(path) - 1 > depth:
            final, arcs = path.pop()
            state = register.setdefault((final, tuple(arcs.items())), len(register))
            if state == len(below):
                below.append(final + sum(below[t] for t in arcs.values()))
            path[-1][1][word[len(path) - 1]] = state

    words, last = sorted(entries), b""
    for word in words:
        shared = next((k for k, (a, b) in enumerate(zip(word, last, strict=False)) if a != b), min(len(word), len(last)))
        close(shared, last)
        path.extend((False, {}) for _ in range(len(word) - shared))
        path[-1] = (True, path[-1][1])
        last = word
    close(0, last)
    root = len(register)
    arcs = []
    for (final, out), state in [*register.items(), ((False, tuple(path[0][1].items())), root)]:
        skip = int(final)
        for byte, target in out:
            # The root is state 0 in the file, so that a reader needs no start state.
            arcs.append(((state + 1) % (root + 1) << 8 | byte, (target + 1) % (root + 1), skip))
            skip += below[target]
    arcs.sort()
    final = np.zeros(root + 1, dtype=np.uint32)
    for (is_final, _), state in register.items():
        final[(state + 1) % (root + 1)] = is_final
    ids = [entries[w] for w in words]
    parts = [*np.array(arcs, dtype=np.uint32).reshape(-1, 3).T, final,
             np.cumsum([0, *map(len, ids)]), np.array([i for own in ids for i in own])]
    return np.concatenate([np.array([len(p) for p in parts]), *parts]).astype("<u4")


class Lexicon:
    """Looks up many words at once in a lexicon's file contents."""

    def __init__(self, data: np.ndarray):
        bounds = len(SECTIONS) + np.cumsum([0, *data[:len(SECTIONS)].astype(np.int64)])
        for name, a, b in zip(SECTIONS, bounds[:-1], bounds[1:], strict=True):
            setattr(self, name, data[a:b])

    def rank(self, words: list[bytes]) -> np.ndarray:
        """Each word's rank in the lexicon, or -1."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        text, starts = np.frombuffer(b"".join(words), np.uint8), np.cumsum(sizes) - sizes
        result = np.full(len(words), -1, dtype=np.int64)
        own = np.flatnonzero(sizes) if len(self.arcs) else np.zeros(0, dtype=np.int64)
        state, number, depth = np.zeros(len(own), np.uint32), np.zeros(len(own), np.int64), 0
        while len(own):
            key = state << np.uint32(8) | text[starts[own] + depth]
            arc = np.minimum(np.searchsorted(self.arcs, key), len(self.arcs) - 1)
            found = self.arcs[arc] == key
            own, arc, number = own[found], arc[found], number[found] + self.skips[arc[found]]
            state, depth = self.targets[arc], depth + 1
            ended = sizes[own] == depth
            right = ended & (self.final[state] == 1)
            result[own[right]] = number[right]
            own, state, number = own[~ended], state[~ended], number[~ended]
        return result

    def pick(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the ranked words, one word after the other, and the number of ids of each."""
        starts, ends = self.id_starts[ranks].astype(np.int64), self.id_starts[ranks + 1].astype(np.int64)
        return self.ids[ranges(starts, ends)], ends - starts


@functools.lru_cache(maxsize=2)
def mapped_lexicon(path: str) -> Lexicon:
    """The lexicon of a file, mapped once per process."""
    return Lexicon(np.memmap(path, dtype="<u4", mode="r"))
