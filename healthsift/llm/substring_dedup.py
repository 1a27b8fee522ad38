"""Substring deduplication by recompression.

A window of words is removed wherever its sequence of words also starts somewhere else.  To find
such windows without comparing them all, the texts are recompressed: runs of one word, and then
pairs of neighbouring symbols, get new names, round by round.  A name depends on content alone and
on a few words around it, so equal passages hold equal symbols in their interior.  The window's
symbol with the smallest name stands for it; one symbol stands for about ten windows in a row.

Windows are looked at further only if their symbol occurs again.  If the whole stretch of windows
behind a symbol recurs, all of it is repeated; else the windows are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthsift.llm.tables import documents, stored
from healthsift.llm.words import Step, covered, mix, prefix_codes, span_codes, steps

WIDTH = 35
# Rounds of pair naming, and the words that a symbol may depend on.
ROUNDS = 3
CONTEXT = 14
_NONE = np.uint64(2**64 - 1)


def recompressed(code: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(low, high)``: the words that each symbol of the last round, its name and its place depend on.

    Symbols that depend on where their text begins or ends reach beyond it.
    """
    n, far = len(code), 1 << 40
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    # Runs of one word: whoever names a run has to see the words that end it.
    cut = np.flatnonzero(np.r_[True, (code[1:] != code[:-1]) | (text[1:] != text[:-1])])
    stop = np.r_[cut[1:], n]
    text, name = text[cut], mix(code[cut] + (stop - cut).astype(np.uint64))
    low, high = cut - 1, stop + 1
    low = np.where(low < first[text], -far, low)
    high = np.where(high > first[text + 1], far, high)
    for r in range(ROUNDS):
        opens = (mix(name + np.uint64(r)) & np.uint64(1)).astype(bool)
        joined = np.r_[opens[:-1] & ~opens[1:] & (text[1:] == text[:-1]), False]
        # A symbol that stays alone has seen the neighbour that it could have joined.
        last, begin = np.r_[text[1:] != text[:-1], True], np.r_[True, text[1:] != text[:-1]]
        new_low = np.where(opens, low, np.where(begin, -far, np.r_[low[:1], low[:-1]]))
        new_high = np.where(opens, np.where(last, far, np.r_[high[1:], high[-1:]]), high)
        new_low, new_high = np.minimum(low, new_low), np.maximum(high, new_high)
        pair = np.flatnonzero(joined)
        new_low[pair], new_high[pair] = low[pair], high[pair + 1]
        name[pair] = mix(name[pair] * np.uint64(3) + name[pair + 1])
        kept = np.r_[True, ~joined[:-1]]
        low, high, name, text = new_low[kept], new_high[kept], name[kept], text[kept]
    return low, high


def stretches(s: Step) -> tuple[np.ndarray, ...]:
    """Stretches of windows that share a symbol: first window, number of windows, symbol and code of all their words."""
    n, left = len(s.code), np.repeat(s.first[1:], s.counts) - np.arange(len(s.code))
    if not (left >= WIDTH).any():
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    prefix = prefix_codes(s.code)
    low, high = recompressed(s.code, s.first)
    useful = (high - low <= CONTEXT) & (low >= 0)
    low, high = low[useful], high[useful]
    best = np.full(n, _NONE)
    np.minimum.at(best, low, span_codes(prefix, low, high))
    # Leftmost smallest symbol among the places where one fits into the window.
    reach, have, place = WIDTH - CONTEXT + 1, 1, np.arange(n)
    while have < reach:
        by = min(have, reach - have)
        smaller = np.flatnonzero(best[by:] < best[:n - by])
        value, at = best[by:][smaller], place[by:][smaller]
        best, place = best.copy(), place.copy()
        best[smaller], place[smaller] = value, at
        have += by
    window = np.flatnonzero(left >= WIDTH)
    alone = best[window] == _NONE
    place = np.where(alone, window, place[window])
    begin = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (np.diff(window) != 1) | alone[1:] | alone[:-1]])
    start, count = window[begin], np.diff(np.r_[begin, len(window)])
    code = span_codes(prefix, start, start + count - 1 + WIDTH)
    return start, count, np.where(alone[begin], code, best[start]), code


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for s in steps(batches):
        start, count, symbol, code = stretches(s)
        text = np.searchsorted(s.first, start, "right") - 1
        yield pa.RecordBatch.from_arrays(
            [s.rows.column(0).take(pa.array(text)), pa.array((start - s.first[text]).astype(np.int32)), pa.array(count.astype(np.int32)),
             pa.array(symbol.view(np.int64)), pa.array(code.view(np.int64))], ["doc_id", "start", "windows", "symbol", "code"])


def _ranges(s: Step, column: int) -> tuple[np.ndarray, np.ndarray]:
    """First windows and numbers of windows of the stretches listed in a column, as places in the step."""
    lists = s.rows.column(column)
    owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()) if not lists.null_count else
                      [len(x) if x.is_valid else 0 for x in lists])
    flat = lists.flatten()
    start, count = (flat.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(2))
    fits = start + count - 1 + WIDTH <= s.counts[owner]
    return (start + s.first[:-1][owner])[fits], count[fits]


def _list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for s in steps(batches):
        start, count = _ranges(s, 2)
        window = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
        code = span_codes(prefix_codes(s.code), window, window + WIDTH)
        text = np.searchsorted(s.first, window, "right") - 1
        yield pa.RecordBatch.from_arrays([s.rows.column(0).take(pa.array(text)), pa.array((window - s.first[text]).astype(np.int32)), pa.array(code.view(np.int64))],
                                         ["doc_id", "start", "code"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for s in steps(batches):
        start, count = _ranges(s, 2)
        gone = covered(len(s.code), start, count - 1 + WIDTH) if len(start) else np.zeros(len(s.code), bool)
        # The kept words' bytes, each followed by a space.
        inside = np.zeros(len(s.data) + 1, np.int8)
        inside[s.start[~gone]] += 1
        inside[s.end[~gone]] -= 1
        inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
        texts = []
        kept_end = np.zeros(len(s.data) + 1, bool)
        kept_end[s.end[~gone]] = True
        padded = np.where(inside, s.data, np.uint8(32))
        take = inside | kept_end[:-1]
        place = np.r_[0, np.cumsum(take)]
        raw = padded[take].tobytes()
        for a, b in zip(place[s.text_start[:-1]], place[s.text_start[1:]]):
            texts.append(raw[a:b])
        removed = np.diff(np.r_[0, np.cumsum(gone)][s.first])
        yield pa.RecordBatch.from_arrays([s.rows.column(0), pa.array(s.counts), pa.array(removed), pa.array(texts, pa.binary())],
                                         ["doc_id", "n_words", "n_removed", "text"])


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """``(doc_id, stretches)``: the windows that start anywhere else too, as ``(start, windows)`` in words."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    found = stored(texts.mapInArrow(_find, "doc_id long, start int, windows int, symbol long, code long"), "symbols")
    again = stored(found.groupBy("symbol").agg(F.count("*").alias("n")).where("n > 1").select("symbol"), "shared-symbols")
    shared = stored(found.join(again.hint("merge"), "symbol"), "shared-stretches")

    # Whole stretches that recur are repeated.  Where a symbol has several stretches, one of each
    # stands in for its windows in the comparison.
    codes = shared.groupBy("symbol", "code").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "windows")).alias("one"))
    codes = stored(codes, "stretch-codes")
    whole = shared.join(codes.where("n > 1").select("code").hint("merge"), "code", "left_semi").select("doc_id", "start", "windows")
    mixed = stored(codes.groupBy("symbol").agg(F.count("*").alias("kinds")).where("kinds > 1").select("symbol"), "mixed-symbols")
    pick = codes.join(mixed.hint("merge"), "symbol").select("one.*").groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "windows")).alias("stretches"))
    windows = stored(texts.join(stored(pick, "mixed-stretches").hint("merge"), "doc_id").select("doc_id", "text", "stretches").mapInArrow(
        _list_windows, "doc_id long, start int, code long"), "windows")
    twice = stored(windows.groupBy("code").agg(F.count("*").alias("n")).where("n > 1").select("code"), "repeated-windows")
    single = windows.join(twice.hint("merge"), "code", "left_semi").select("doc_id", "start", F.lit(1).alias("windows"))
    return whole.union(single).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("stretches"))


def remove_repeated_substrings(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_removed, text)`` for every row of ``docs (doc_id, text)``.

    Each word that lies in a repeated window of WIDTH words is removed, in every copy; the words
    that are left are joined by one space.  Null texts count as empty.  doc_id names a text: rows
    that repeat one with the same text are copies of each other.
    """
    gone = stored(repeated_stretches(docs.where("doc_id is not null")), "repeated-stretches").hint("merge")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(gone, "doc_id", "left").select("doc_id", "text", "stretches")
    kept = texts.mapInArrow(_cut_out, "doc_id long, n_words long, n_removed long, text binary")
    return kept.withColumn("text", F.trim(F.col("text").cast("string")))


def documents_without_repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words, removed words and a digest of the remaining text of every document."""
    return remove_repeated_substrings(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
