"""Periodic runs: stretches of a text that repeat a few words over and over.

A run has a smallest period q, holds it for at least two rounds and cannot be extended.  For every
period p, a run of that period covers two neighbours of the grid 0, p, 2p, ... with equal words.  From
each such pair, the longest common extensions to the right and to the left give the run's exact ends.

Extensions come from a grammar made by recompression: runs of one symbol, then pairs of neighbouring
symbols, get new names until little is left.  Names depend on content alone, so equal passages share
their inner symbols.  An extension climbs over shared symbols while they are equal and descends to the
first difference, which takes a number of steps that grows with the logarithm of the text.

Every text is searched in one task; texts share nothing, so nothing but the results leaves a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthsift.llm.words import BASE, covered, joined_words, mix, steps

LEAST_WORDS = 12
# Grid points that are compared at once.
GRID_POINTS = 1_000_000
RUNS = "array<struct<start: long, length: long, period: long>>"


@dataclass
class Level:
    """A sequence of symbols and how they are grouped into those of the next level.

    name: content code of each symbol; parent: its group; first, last: the outer symbols of each
    group; runs: whether a group repeats one symbol (else it is a pair or a single symbol).
    """

    name: np.ndarray
    parent: np.ndarray
    first: np.ndarray
    last: np.ndarray
    runs: bool


class Grammar:
    """Levels over a sequence, made when they are first asked for."""

    def __init__(self, name: np.ndarray):
        self._levels: list[Level] = []
        self._next = name

    def __getitem__(self, number: int) -> Level:
        while len(self._levels) <= number:
            self._compress(runs=len(self._levels) % 2 == 0)
        return self._levels[number]

    def _compress(self, runs: bool) -> None:
        name = self._next
        if runs:
            begins = np.r_[True, name[1:] != name[:-1]]
        else:
            opens = (mix(name + np.uint64(len(self._levels))) & np.uint64(1)).astype(bool)
            begins = np.r_[True, ~(opens[:-1] & ~opens[1:])]
        first = np.flatnonzero(begins)
        last = np.r_[first[1:], len(name)] - 1
        self._levels.append(Level(name, np.cumsum(begins) - 1, first, last, runs))
        several, self._next = last > first, name[first]
        size = (last - first + 1)[several].astype(np.uint64)
        self._next[several] = mix(self._next[several] * np.uint64(3) + (size * BASE if runs else name[last[several]]))

    def extension(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """How many symbols are equal from places ``a`` and ``b`` on, to the right (step 1) or left (-1).

        The sequence needs a different symbol at each end that occurs nowhere else.
        """
        x, y, stopped = a.copy(), b.copy(), np.zeros(len(a), np.int64)
        open_, number = np.arange(len(a)), 0
        while len(open_):
            level = self[number]
            to_x, to_y = self._skip_equal(level, x[open_], y[open_], step, climbing=True)
            outer = level.first if step > 0 else level.last
            up_x, up_y = level.parent[to_x], level.parent[to_y]
            climbs = (level.name[to_x] == level.name[to_y]) & (outer[up_x] == to_x) & (outer[up_y] == to_y)
            x[open_], y[open_] = np.where(climbs, up_x, to_x), np.where(climbs, up_y, to_y)
            stopped[open_] = number
            open_, number = open_[climbs], number + 1
        for number in range(int(stopped.max(initial=0)), 0, -1):
            down, level = np.flatnonzero(stopped >= number), self[number - 1]
            outer = level.first if step > 0 else level.last
            x[down], y[down] = self._skip_equal(level, outer[x[down]], outer[y[down]], step, climbing=False)
        return np.abs(x - a)

    @staticmethod
    def _skip_equal(level: Level, x: np.ndarray, y: np.ndarray, step: int, climbing: bool) -> tuple[np.ndarray, np.ndarray]:
        """Move on over equal symbols; when climbing, only where x and y do not both begin a group."""
        ends, outer = (level.last, level.first) if step > 0 else (level.first, level.last)
        up_x, up_y = level.parent[x], level.parent[y]
        skips = level.name[x] == level.name[y]
        if climbing:
            skips &= (outer[up_x] != x) | (outer[up_y] != y)
        by = np.minimum(np.abs(ends[up_x] - x), np.abs(ends[up_y] - y)) + 1 if level.runs else 1
        by = np.where(skips, by, 0) * step
        return x + by, y + by


def grid_pairs(code: np.ndarray, begin: np.ndarray, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods at which a word of the period's grid equals the next one.

    A run's words equal those one period on for at least six words in a row, so pairs without an
    equal neighbour are left out.
    """
    periods = np.where(words >= LEAST_WORDS, words // 2, 0)
    text = np.repeat(np.arange(len(words)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    points = (words[text] - 1) // period
    upto = np.r_[0, np.cumsum(points)]
    at = 0
    while at < len(text):
        to = max(at + 1, int(np.searchsorted(upto, upto[at] + GRID_POINTS, "right")) - 1)
        n = points[at:to]
        p = np.repeat(period[at:to], n)
        place = np.repeat(begin[text[at:to]], n) + (np.arange(upto[to] - upto[at]) - np.repeat(upto[at:to] - upto[at], n)) * p
        same = np.flatnonzero(code[place] == code[place + p])
        place, p = place[same], p[same]
        beside = (code[place + 1] == code[place + p + 1]) | (code[place - 1] == code[place + p - 1])
        yield place[beside], p[beside]
        at = to


def find_runs(code: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(text, start, length, period)`` of all runs in some texts, whose words begin at ``first``."""
    texts, words = len(first) - 1, np.diff(first)
    # Each text is enclosed by symbols of its own.
    begin = first[:-1] + np.arange(texts) + 1
    framed = mix((np.arange(len(code) + texts + 1).astype(np.uint64) + np.uint64(1)) * BASE)
    framed[np.arange(len(code)) + np.repeat(np.arange(texts), words) + 1] = code
    grammar, found = Grammar(framed), []
    for place, period in grid_pairs(framed, begin, words):
        start = place - grammar.extension(place - 1, place + period - 1, -1)
        length = place + period + grammar.extension(place, place + period, 1) - start
        holds = length >= np.maximum(LEAST_WORDS, 2 * period)
        found.append(np.stack([start[holds], length[holds], period[holds]]))
    start, length, period = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    # A stretch is also found under multiples of its smallest period.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.flatnonzero(np.r_[True, (np.diff(start) != 0) | (np.diff(length) != 0)][:len(start)])
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    text = np.searchsorted(begin, start[order], "right") - 1
    return text, start[order] - begin[text], length[order], period[order]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for s in steps(batches):
        text, start, length, period = find_runs(s.code, s.first)
        again = covered(len(s.code), s.first[text] + start + period, length - period)
        offsets = pa.array(np.searchsorted(text, np.arange(len(s.counts) + 1)).astype(np.int32))
        runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
        yield pa.RecordBatch.from_arrays([s.rows.column(0), pa.array(s.counts), pa.ListArray.from_arrays(offsets, runs), joined_words(s, ~again)],
                                         ["doc_id", "n_words", "runs", "text"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, runs, text)`` for every row of ``docs (doc_id, text)``.

    runs: every run of at least LEAST_WORDS words as ``(start, length, period)`` in words, by start and
    period.  text: the words, joined by one space, without those that only repeat a run's first
    period.  Null texts count as empty; repeated rows and rows without a doc_id are treated alike.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_collapse, f"doc_id long, n_words long, runs {RUNS}, text string")
