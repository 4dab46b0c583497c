"""Finds periodic runs of words: passages that say the same words over and over.

A run is a stretch of consecutive words that repeats with a smallest period, such
as a line pasted many times or a generator stuck in a loop, and that no
neighbouring word extends.

The words of a text are compiled into a suffix automaton.  Its states form a tree
in which the path from a prefix's state to the root holds all suffixes of that
prefix.  The tree is kept as a link-cut tree whose preferred paths have one
colour each: the place where their words last ended.  Appending a word accesses
its state, which recolours the path to the root, one segment per earlier end.  If
a segment of colour ``j`` reaches suffixes of ``n`` words, the last ``n`` words
also ended at ``j``; where the distance to ``j`` is at most ``n``, they close a
square of that period.  It begins ``n`` plus the distance before, and the run
lasts as long as later words report the same start and period.

Only stretches where every nine words in a row (for the default limits) occur
again in the text can hold a run, so the automaton is built for those alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.llm.shingles import mix
from fundscope.llm.tables import without

LEAST_WORDS = 24
LEAST_REPEATS = 3
_STEP = np.uint64(0x9E3779B97F4A7C15)


def suffix_automaton(codes: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Length and suffix link of every state, and the state that each prefix ends in."""
    length, link, moves, ends, last = [0], [-1], [{}], [], 0
    for code in codes:
        state = len(length)
        length.append(length[last] + 1)
        link.append(0)
        moves.append({})
        at = last
        while at >= 0 and code not in moves[at]:
            moves[at][code] = state
            at = link[at]
        if at >= 0:
            found = moves[at][code]
            if length[found] != length[at] + 1:
                copy = len(length)
                length.append(length[at] + 1)
                link.append(link[found])
                moves.append(moves[found].copy())
                link[found] = copy
                while at >= 0 and moves[at].get(code) == found:
                    moves[at][code] = copy
                    at = link[at]
                found = copy
            link[state] = found
        last = state
        ends.append(state)
    return length, link, ends


class LastEnds:
    """A link-cut tree over an automaton's links; each preferred path knows where its words last ended.

    Paths are splay trees ordered by depth.  ``above`` leads from a node to its
    parent in the splay tree, or from the tree's root to the node that the path
    hangs from.
    """

    def __init__(self, length: list[int], link: list[int]):
        self.length, self.above = length, link
        self.low, self.high = [-1] * len(link), [-1] * len(link)
        self.ended = [-1] * len(link)

    def splay(self, node: int) -> None:
        """Brings the node to the root of its splay tree."""
        above, low, high = self.above, self.low, self.high

        def lift(x: int) -> None:
            y = above[x]
            z = above[y]
            if low[y] == x:
                moved = low[y] = high[x]
                high[x] = y
            else:
                moved = high[y] = low[x]
                low[x] = y
            if moved >= 0:
                above[moved] = y
            above[y], above[x] = x, z
            if z >= 0:
                if low[z] == y:
                    low[z] = x
                elif high[z] == y:
                    high[z] = x

        while (y := above[node]) >= 0 and (low[y] == node or high[y] == node):
            z, top = above[y], y
            if z >= 0 and (low[z] == y or high[z] == y):
                lift(y if (low[z] == y) == (low[y] == node) else node)
                top = z
            lift(node)
            # The root of the splay tree carries the colour of the whole path.
            self.ended[node] = self.ended[top]

    def access(self, state: int, end: int) -> list[tuple[int, int]]:
        """Recolours the path from ``state`` to the root with ``end``.

        Returns the earlier end and the most words of every segment recoloured.
        """
        seen, below, node = [], -1, state
        while node >= 0:
            self.splay(node)
            if self.ended[node] >= 0:
                seen.append((self.ended[node], self.length[node]))
            if self.high[node] >= 0:
                self.ended[self.high[node]] = self.ended[node]
            self.high[node] = below
            self.ended[node] = end
            below, node = node, self.above[node]
        self.splay(state)
        self.ended[state] = end
        return seen


def squares_to_runs(codes: list[int]) -> dict[tuple[int, int], int]:
    """The end (exclusive) of every run of at least two periods, by its start and smallest period."""
    length, link, states = suffix_automaton(codes)
    tree, runs = LastEnds(length, link), {}
    for end, state in enumerate(states):
        for before, words in tree.access(state, end):
            period = end - before
            if period <= words:
                runs[end - words - period + 1, period] = end + 1
    return runs


def repeated_stretches(codes: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Longest stretches of words in which every ``width`` consecutive words occur again in the text."""
    if len(codes) <= width:
        return []
    grams = np.zeros(len(codes) - width + 1, np.uint64)
    mixed = mix(codes.astype(np.uint64) + np.uint64(1))
    for k in range(width):
        grams = grams * _STEP + mixed[k:k + len(grams)]
    ordered = np.sort(grams)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return []
    again = np.zeros(len(grams) + 2, np.int8)
    again[1:-1] = twice[np.minimum(np.searchsorted(twice, grams), len(twice) - 1)] == grams
    turns = np.flatnonzero(np.diff(again))
    return [(int(a), int(b) + width - 1) for a, b in zip(turns[::2], turns[1::2], strict=True)]


def periodic_runs(words: list[bytes], least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> list[tuple[int, int, int]]:
    """``start, length, period`` of the runs with enough words and repeats, by start and then period."""
    known: dict[bytes, int] = {}
    codes = np.array([known.setdefault(w, len(known)) for w in words], np.int64)
    # A run of period q and its copy q words later overlap in all but q words: each window in it occurs twice.
    width = max(1, min(max(least_words, least_repeats * q) - 2 * q for q in range(1, least_words + 1)) + 1)
    found = []
    for first, last in repeated_stretches(codes, width):
        if last - first >= least_words:
            for (start, period), end in squares_to_runs(codes[first:last].tolist()).items():
                if end - start >= max(least_words, least_repeats * period):
                    found.append((first + start, end - start, period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, without those that any run holds after its first period."""
    kept, at = [], 0
    for first, last in sorted((start + period, start + length) for start, length, period in runs):
        if first > at:
            kept += words[at:first]
        at = max(at, last)
    return b" ".join(kept + words[at:])


def find_periodic_runs(docs: DataFrame, text_col: str = "text", least_words: int = LEAST_WORDS,
                       least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """Every row of ``docs`` with its periodic runs and its text freed of the repeats.

    A run has at least ``least_words`` words and ``least_repeats`` (3 or more)
    times its smallest period.  Words are what space, tab, line feed, vertical
    tab, form feed and carriage return leave between them.  Added columns, which
    replace any of the same name: ``runs`` (structs of ``start``, the number of
    its first word from 0, ``length`` and ``period``, by start and then period)
    and ``collapsed_text`` (the words joined by one space, without those that
    any run holds after its first period).

    Null, empty and blank texts have no runs and an empty ``collapsed_text``.
    Texts are read whole and judged one by one, so ids, ties and repeated rows
    play no part.  Memory grows with the longest stretch of one text that repeats.
    """
    if least_repeats < 3:
        raise ValueError("least_repeats must be 3 or more")

    @F.arrow_udf("struct<runs:array<struct<start:long,length:long,period:long>>,collapsed_text:string>")
    def search(texts: pa.Array) -> pa.Array:
        every, left = [], []
        for text in texts:
            words = (text.as_py() or "").encode().split()
            runs = periodic_runs(words, least_words, least_repeats)
            every.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in runs])
            left.append(collapsed(words, runs).decode())
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        return pa.StructArray.from_arrays([pa.array(every, kind), pa.array(left, pa.string())], ["runs", "collapsed_text"])

    docs = without(docs, "runs", "collapsed_text")
    names = docs.columns
    return docs.select("*", search(F.col(text_col).cast("string")).alias("found")).select(*[F.col(f"`{n}`") for n in names], "found.*")
