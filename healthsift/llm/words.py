"""Words of many texts at once: vectorised splitting and hashing of Arrow string columns.

A word is a run of characters other than space and the controls tab to carriage return.  Texts are
handled as the UTF-8 bytes that Arrow already holds, so no Python string is made per word.  Every
word, line or window gets a 64-bit code that depends on its content alone: equal content has equal
codes in every task of every run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text that one vectorised step works on; a longer text forms a step of its own.
STEP_BYTES = 4_000_000

_rng = np.random.Generator(np.random.PCG64(7))
BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[32, *range(9, 14)]] = True

_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> np.ndarray:
    """BASE**0 .. BASE**n modulo 2**64."""
    return _table("up", BASE, n)


def inverse_powers(n: int) -> np.ndarray:
    return _table("down", BASE_INVERSE, n)


def _table(name: str, base: np.uint64, n: int) -> np.ndarray:
    if name not in _powers or len(_powers[name]) <= n:
        steps = np.full(max(n + n // 2, 1 << 16) + 1, base, np.uint64)
        steps[0] = 1
        _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers[name][: n + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread all bits of 64-bit codes over each other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_codes(values: np.ndarray) -> np.ndarray:
    """Running polynomial hash, from which ``span_codes`` reads the code of any span."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[:-1], dtype=np.uint64, out=out[1:])
    return out


def span_codes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Codes of the spans [start, end) of the sequence behind ``prefix``."""
    return mix((prefix[end] - prefix[start]) * inverse_powers(len(prefix))[start] + (end - start).astype(np.uint64))


@dataclass
class Step:
    """Words of some consecutive rows.

    data: the bytes of all texts; text_start: the offset of each text, and the end; first: the
    number of each text's first word, and the count; start, end: byte offsets of each word; code:
    each word's content code.
    """

    rows: pa.RecordBatch
    data: np.ndarray
    text_start: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all windows of ``width`` words within one text, and the windows' codes."""
        at = window_starts(self.first, width)
        return at, span_codes(prefix_codes(self.code), at, at + width)


def window_starts(first: np.ndarray, width: int) -> np.ndarray:
    """Numbers of the elements that begin a window of ``width`` elements within one text."""
    n = int(first[-1])
    left = np.repeat(first[1:], np.diff(first)) - np.arange(n)
    return np.flatnonzero(left >= width)


def steps(batches: Iterable[pa.RecordBatch], column: str = "text", breaks: np.ndarray = WHITE_SPACE,
          fold: np.ndarray | None = None, step_bytes: int = STEP_BYTES) -> Iterator[Step]:
    """Split the texts of record batches into words, about ``step_bytes`` of text at a time.

    Null texts count as empty.  ``breaks`` marks the bytes between words; ``fold`` maps each byte
    to the one it counts as in the codes, for example its lower-case form.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary())
        if texts.null_count:
            texts = texts.fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + step_bytes, "right")) - 1)
            yield split_words(batch.slice(at, to - at), data[offsets[at]:offsets[to]],
                              offsets[at:to + 1] - offsets[at], breaks, fold)
            at = to


def split_words(rows: pa.RecordBatch, data: np.ndarray, text_start: np.ndarray,
                breaks: np.ndarray = WHITE_SPACE, fold: np.ndarray | None = None) -> Step:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~breaks[data]
    begins = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    # A word ends where its text ends, even if the next text begins with a word.
    seams = text_start[1:-1]
    seams = seams[inside[seams] & inside[seams + 1]]
    begins[seams] = True
    stops[seams] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(stops)
    letters = data if fold is None else fold[data]
    code = span_codes(prefix_codes(BYTE_CODES[letters]), start, end)
    return Step(rows, data, text_start, np.searchsorted(start, text_start), start, end, code)


def repeated_within(owner: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Marks the codes that occur more than once under the same owner."""
    key = code ^ mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    out = np.zeros(len(key), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def seen_before(owner: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Marks the codes that occurred earlier under the same owner."""
    key = code ^ mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    out = np.zeros(len(key), bool)
    out[order[1:]] = key[order][1:] == key[order][:-1]
    return out


def covered(n: int, at: np.ndarray, width) -> np.ndarray:
    """Marks the elements of a sequence of ``n`` that lie in a window of ``width`` starting in ``at``."""
    edge = np.zeros(n + 1, np.int64)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + width, -1)
    return np.cumsum(edge[:-1]) > 0


def joined_words(s: Step, kept: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space."""
    last = np.flatnonzero(kept)
    follows = np.diff(s.text_of_word[last]) == 0
    edge = np.zeros(len(s.data) + 1, np.int8)
    edge[s.start[last]] += 1
    edge[s.end[last]] -= 1
    taken = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    data, space = s.data.copy(), s.end[last[:-1][follows]]
    data[space], taken[space] = 32, True
    offsets = np.r_[0, np.cumsum(taken)][s.text_start].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(s.counts), [None, pa.py_buffer(offsets), pa.py_buffer(data[taken])])
