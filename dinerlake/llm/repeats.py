"""Stretches of words that repeat themselves over and over, found exactly in texts of any length.

A run has a smallest period ``q`` (words ``q`` apart are equal), at least two periods
and ``SHORTEST`` words, and can't be made longer on either side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlake.llm.words import run_hashes

SHORTEST = 12
# Every run has at least so many neighbouring words that come again one period later.
_ECHO = SHORTEST // 2

RUNS = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


class LastEnds:
    """A suffix automaton over words with the place where each of its strings ended last.

    The automaton's suffix links form a tree. It is cut into paths whose nodes ended last at the
    same word; each path is a splay tree, ordered by depth, as in a link-cut tree. Access to a new
    prefix walks over the paths above it and joins their upper parts into one.
    """

    def __init__(self, words: list[int]) -> None:
        self.length, self.link = [0], [-1]
        follow: list[dict[int, int]] = [{}]
        self.prefixes, last = [], 0
        for word in words:
            state, at = len(self.length), last
            self.length.append(self.length[last] + 1)
            self.link.append(0)
            follow.append({})
            while at >= 0 and word not in follow[at]:
                follow[at][word] = state
                at = self.link[at]
            if at >= 0:
                target = follow[at][word]
                if self.length[target] > self.length[at] + 1:
                    copy = len(self.length)
                    self.length.append(self.length[at] + 1)
                    self.link.append(self.link[target])
                    follow.append(follow[target].copy())
                    while at >= 0 and follow[at].get(word) == target:
                        follow[at][word] = copy
                        at = self.link[at]
                    self.link[target] = copy
                    target = copy
                self.link[state] = target
            self.prefixes.append(state)
            last = state
        # The parent in a splay tree or, for the top of one, the node above the path.
        self.up = self.link[:]
        self.shallower, self.deeper = [-1] * len(self.up), [-1] * len(self.up)
        # Kept at the top of each splay tree.
        self.end = [-1] * len(self.up)

    def _turn(self, x: int) -> None:
        """Lift ``x`` above its parent."""
        up, left, right = self.up, self.shallower, self.deeper
        parent = up[x]
        above = up[parent]
        if left[parent] == x:
            moved = left[parent] = right[x]
            right[x] = parent
        else:
            moved = right[parent] = left[x]
            left[x] = parent
        if moved >= 0:
            up[moved] = parent
        up[parent], up[x] = x, above
        if above >= 0:
            if left[above] == parent:
                left[above] = x
            elif right[above] == parent:
                right[above] = x
            else:
                self.end[x] = self.end[parent]
        else:
            self.end[x] = self.end[parent]

    def _splay(self, x: int) -> None:
        up, left, right = self.up, self.shallower, self.deeper
        while (parent := up[x]) >= 0 and (left[parent] == x or right[parent] == x):
            above = up[parent]
            if above >= 0 and (left[above] == parent or right[above] == parent):
                self._turn(parent if (left[above] == parent) == (left[parent] == x) else x)
            self._turn(x)

    def access(self, place: int) -> Iterator[tuple[int, int, int]]:
        """Mark all strings that end at ``place``. Yields where they ended last before: ``end, shortest, longest`` for each
        range of lengths with the same end."""
        x, below = self.prefixes[place], -1
        while x > 0:
            self._splay(x)
            end = self.end[x]
            if self.deeper[x] >= 0:
                self.end[self.deeper[x]] = end
            self.deeper[x] = below
            if end >= 0:
                top = self.up[x]
                yield end, self.length[top] + 1 if top > 0 else 1, self.length[x]
            below, x = x, self.up[x]
        if below >= 0:
            self.end[below] = place


def runs_of(words: list[int]) -> list[tuple[int, int, int]]:
    """All runs ``start, length, period`` of a list of words, by start and period.

    Where a string of ``p`` words ends now and ended last ``p`` words ago, those two copies are a square with
    the smallest period ``p``. Each square that no known run covers is extended to a run.
    """
    ends, found, known = LastEnds(words), [], {}
    for place in range(len(words)):
        for end, shortest, longest in ends.access(place):
            period = place - end
            if shortest <= period <= longest and known.get(period, -1) < place:
                start, stop = place - 2 * period + 1, place + 1
                while start > 0 and words[start - 1] == words[start - 1 + period]:
                    start -= 1
                while stop < len(words) and words[stop] == words[stop - period]:
                    stop += 1
                known[period] = stop - 1
                if stop - start >= SHORTEST:
                    found.append((start, stop - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _stretches(words: list[bytes]) -> list[tuple[int, int]]:
    """Where runs can lie: stretches of words whose groups of ``_ECHO`` come more than once in the text.

    Between the first and the last such group of a run there are at most ``_ECHO - 1`` others in a row.
    """
    if len(words) < SHORTEST:
        return []
    groups = run_hashes(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), _ECHO)
    order = np.argsort(groups, kind="stable")
    equal = groups[order[1:]] == groups[order[:-1]]
    again = np.zeros(len(groups), bool)
    again[order[1:][equal]] = True
    again[order[:-1][equal]] = True
    places = np.flatnonzero(again)
    if not len(places):
        return []
    cuts = np.flatnonzero(np.diff(places) > _ECHO)
    firsts, lasts = places[np.append(0, cuts + 1)], places[np.append(cuts, len(places) - 1)] + _ECHO
    return [(a, b) for a, b in zip(firsts.tolist(), lasts.tolist()) if b - a >= SHORTEST]


def text_runs(text: str | None) -> tuple[int, list[tuple[int, int, int]], str]:
    """The number of words of a text, its runs, and the text with only the first period left of every run."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    found: list[tuple[int, int, int]] = []
    for first, last in _stretches(words):
        numbers: dict[bytes, int] = {}
        part = [numbers.setdefault(word, len(numbers)) for word in words[first:last]]
        found += [(first + start, length, period) for start, length, period in runs_of(part)]
    dropped = np.zeros(len(words) + 1, np.int64)
    for start, length, period in found:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    if found:
        words = [words[i] for i in np.flatnonzero(np.cumsum(dropped[:-1]) == 0)]
    return len(dropped) - 1, found, b" ".join(words).decode("utf-8", "surrogatepass")


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for batch in batches:
        for begin in range(0, len(batch), 500):
            few = batch.slice(begin, 500)
            counts, runs, texts = zip(*map(text_runs, few.column("text").to_pylist()))
            runs = [[dict(zip(("start", "length", "period"), run)) for run in of] for of in runs]
            yield pa.RecordBatch.from_arrays([few.column("doc_id"), pa.array(counts, pa.int64()), pa.array(runs, kind), pa.array(texts, pa.string())],
                                             names=["doc_id", "n_words", "runs", "collapsed"])


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``docs(doc_id, text)``.

    ``runs`` are ordered by start and period; words are numbered from 0 and split at blanks and the control characters 9 to 13.
    ``collapsed`` is the text, its words joined by single blanks, without the words that only repeat a run's first period.
    A null text counts as empty: no words, no runs, an empty text. Null and repeated ids stay as they are; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_found, RUNS)
