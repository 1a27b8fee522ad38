"""Benchmark decontamination: find training documents that hold test items.

An inverted index of the test items scores every passage of every document by BM25, with the passage
as the query.  Items lie in blocks, and each word has a highest possible score per block, so passages
and blocks that cannot reach the threshold are passed over (block-max WAND); everything above it is
retrieved.  Retrieved items count as leaked if enough of the question and of the answer, or nearly
all of the question, stands in the passage word for word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthsift.llm.tables import documents, stored, without
from healthsift.llm.words import prefix_codes, seen_before, span_codes, steps

K1, B = 1.2, 0.75
# Items whose highest scores are kept together.
BLOCK = 8
# Share of an item's words, at its end, that counts as the answer.
ANSWER_SHARE = 0.2
GRAM = 3
# Characters of test items that one index holds; a larger benchmark is searched part by part.
# An item has at most one posting for two characters, so this bounds the postings as well.
INDEX_CHARS = 20_000_000
# Postings that are looked at together.
CHUNK = 2_000_000

_bytes = np.arange(256)
CAPITALS = (_bytes >= 65) & (_bytes <= 90)
BREAKS = ~(CAPITALS | ((_bytes >= 97) & (_bytes <= 122)) | ((_bytes >= 48) & (_bytes <= 57)) | (_bytes >= 128))
FOLD = np.where(CAPITALS, _bytes + 32, _bytes).astype(np.uint8)


@dataclass
class Index:
    """Scores of test items by word, as shares of the score that each item's own text gets.

    terms: sorted word codes; best: the highest score of each.  item, score: postings, sorted by word
    and item.  block, top: for each word and block of items that has it, the block's number and highest
    score; spans: where the blocks of each word begin; first: where the postings of each block begin.  grams: codes of
    each item's word n-grams, of the question and of the answer.  longest: words of the longest item.
    """

    ids: list
    terms: np.ndarray
    best: np.ndarray
    item: np.ndarray
    score: np.ndarray
    block: np.ndarray
    top: np.ndarray
    spans: np.ndarray
    first: np.ndarray
    grams: list[tuple[np.ndarray, np.ndarray]]
    longest: int


@dataclass
class Weights:
    """What word scores depend on, over the whole benchmark: items with a word, their mean size, and
    the number of items that have each word (by sorted code)."""

    items: int
    size: float
    terms: np.ndarray
    spread: np.ndarray


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for s in steps(batches, breaks=BREAKS, fold=FOLD):
        once = ~seen_before(s.text_of_word, s.code)
        part = s.rows.column(1).to_numpy()[s.text_of_word]
        # Sizes of items stand under no word.
        some = np.flatnonzero(s.counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[s.code[once].view(np.int64), np.zeros(len(some), np.int64)]), pa.array(np.r_[part[once], np.full(len(some), -1)]),
             pa.array(np.r_[np.ones(once.sum(), np.int64), s.counts[some]])], ["code", "part", "n"])


def benchmark_weights(items: DataFrame) -> tuple[int, float, DataFrame]:
    """Items with a word, their mean size, and ``(code, n, parts)`` of each word of ``items (text, part)``."""
    found = stored(items.select("text", F.col("part").cast("long")).mapInArrow(_count_terms, "code long, part long, n long"), "benchmark-words")
    sizes = found.where("part < 0").agg(F.count("*"), F.avg("n")).first()
    return sizes[0], sizes[1] or 0.0, stored(found.where("part >= 0").groupBy("code").agg(F.count("*").alias("n"), F.collect_set("part").alias("parts")), "benchmark-terms")


def build_index(ids: list, texts: list[str], weights: Weights | None = None) -> Index | None:
    """Index of some test items.  ``weights`` describes the benchmark if these are not all of it."""
    rows = pa.record_batch([pa.array(texts, pa.string())], ["text"])
    parts = list(steps([rows], breaks=BREAKS, fold=FOLD))
    codes = [s.code[a:b] for s in parts for a, b in zip(s.first[:-1], s.first[1:])]
    known = [i for i, c in enumerate(codes) if len(c)]
    if not known:
        return None
    ids, codes = [ids[i] for i in known], [codes[i] for i in known]
    size = np.array([len(c) for c in codes])
    terms, word = np.unique(np.concatenate(codes), return_inverse=True)
    pair, often = np.unique(word * len(ids) + np.repeat(np.arange(len(ids)), size), return_counts=True)
    term, item = pair // len(ids), pair % len(ids)
    first = np.searchsorted(term, np.arange(len(terms) + 1))
    w = weights or Weights(len(ids), size.mean(), terms, np.diff(first))
    spread = w.spread[np.searchsorted(w.terms, terms)]
    idf = np.log1p((w.items - spread + 0.5) / (spread + 0.5))
    scores = idf[term] * often * (K1 + 1) / (often + K1 * (1 - B + B * size[item] / w.size))
    scores /= np.bincount(item, scores, len(ids))[item]
    best = np.maximum.reduceat(scores, first[:-1])
    number = -(-len(ids) // BLOCK)
    key, begin = np.unique(term * number + item // BLOCK, return_index=True)
    spans = np.searchsorted(key, np.arange(len(terms) + 1) * number)
    top = np.maximum.reduceat(scores, begin)
    grams = []
    for c in codes:
        at = np.arange(max(1, len(c) - GRAM + 1))
        g = span_codes(prefix_codes(c), at, np.minimum(at + GRAM, len(c)))
        answer = min(len(g), max(1, round(len(g) * ANSWER_SHARE)))
        grams.append((g[:-answer] if len(g) > answer else g, g[-answer:]))
    return Index(ids, terms, best, item.astype(np.int32), scores, (key % number).astype(np.int32), top, spans, np.r_[begin, len(item)], grams, int(size.max()))


def _ranges(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in the ranges [begin, end), and the range that each is from."""
    size = end - begin
    of = np.repeat(np.arange(len(size)), size)
    return np.arange(len(of)) + (begin - np.cumsum(size) + size)[of], of


def retrieve(index: Index, threshold: float, term: np.ndarray, known: np.ndarray, start: np.ndarray,
             stop: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Every (passage, item, score) with a score of at least ``threshold``.

    Each word of a passage counts once.  A passage is dropped when the best scores of its words do
    not reach the threshold, then each block of items in the same way, and only then items are scored.
    Only postings of the passage's words are read.
    """
    size = stop - start
    passage = np.repeat(np.arange(len(start)), size)
    word = np.arange(len(passage)) + np.repeat(start - np.cumsum(size) + size, size)
    passage, word = passage[known[word]], term[word[known[word]]]
    pair = np.sort(passage * np.int64(len(index.terms)) + word)
    pair = pair[np.diff(pair, prepend=-1) > 0]
    passage, word = pair // len(index.terms), pair % len(index.terms)
    alive = np.bincount(passage, index.best[word], len(start)) >= threshold
    passage, word = passage[alive[passage]], word[alive[passage]]
    # Whole passages, as many as have about CHUNK postings of blocks.
    load = np.cumsum(np.diff(index.spans)[word])
    at = 0
    while at < len(word):
        to = max(int(np.searchsorted(load, load[at] + CHUNK, "right")), at + 1)
        to = max(int(np.searchsorted(passage, passage[to - 1], "left")), int(np.searchsorted(passage, passage[at], "right"))) if to < len(word) else to
        entry, of = _ranges(index.spans[word[at:to]], index.spans[word[at:to] + 1])
        blocks = -(-len(index.ids) // BLOCK)
        _, group = np.unique(passage[at:to][of] * blocks + index.block[entry], return_inverse=True)
        # Sums in another order may differ in the last digits.
        alive = (np.bincount(group, index.top[entry]) >= threshold - 1e-9)[group] if len(group) else np.zeros(0, bool)
        entry, of = entry[alive], of[alive]
        posting, source = _ranges(index.first[entry], index.first[entry + 1])
        pairs, group = np.unique(passage[at:to][of[source]] * len(index.ids) + index.item[posting], return_inverse=True)
        score = np.bincount(group, index.score[posting], len(pairs))
        for x in np.flatnonzero(score >= threshold):
            yield int(pairs[x] // len(index.ids)), int(pairs[x] % len(index.ids)), score[x]
        at = to


def search(index: Index, threshold: float):
    """Searches record batches of ``(doc_id, text)`` for the items of ``index``."""
    width = max(16, index.longest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for s in steps(batches, breaks=BREAKS, fold=FOLD):
            found: dict[tuple[int, int], tuple[float, float, float]] = {}
            if len(s.code):
                term = np.minimum(np.searchsorted(index.terms, s.code), len(index.terms) - 1)
                known = index.terms[term] == s.code
                reach = np.r_[0, np.cumsum(np.where(known, index.best[term], 0))]
                # Passages of twice the longest item, one every half of that: any copy lies in one.
                per_text = np.maximum(1, -(-s.counts // width) - 1) * (s.counts > 0)
                owner = np.repeat(np.arange(len(per_text)), per_text)
                number = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
                start = s.first[:-1][owner] + number * width
                stop = np.minimum(start + 2 * width, s.first[1:][owner])
                alive = np.flatnonzero(reach[stop] - reach[start] >= threshold)
                for p, i, score in retrieve(index, threshold, term, known, start[alive], stop[alive]):
                    a, b = start[alive[p]], stop[alive[p]]
                    at = np.arange(max(1, b - a - GRAM + 1))
                    grams = span_codes(prefix_codes(s.code[a:b]), at, np.minimum(at + GRAM, b - a))
                    question, answer = (float(np.isin(g, grams).mean()) for g in index.grams[i])
                    if question >= 0.5 and answer >= 0.5 or question >= 0.8:
                        key = int(owner[alive[p]]), int(i)
                        found[key] = max(found.get(key, (0.0, 0.0, 0.0)), (float(score), question, answer))
            rows = pa.array([k[0] for k in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [s.rows.column(0).take(rows), pa.array([index.ids[k[1]] for k in found], pa.int64()),
                 *(pa.array([v[j] for v in found.values()], pa.float64()) for j in range(3))],
                ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    return run


def leaked_items(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``(doc_id, item_id, score, question_overlap, answer_overlap)``: test items found in documents.

    score: the BM25 score of the best passage, as a share of the score of the item's own text.
    Case, punctuation and white space do not count.  Null and empty texts hold nothing, and test
    items without a word are never found.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = math.ceil(chars / INDEX_CHARS)
    items = items.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(max(1, parts))))
    # Words weigh the same in every part of a benchmark.
    number, size, terms = benchmark_weights(items)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    found = docs.sparkSession.createDataFrame([], schema)
    for part in range(parts):
        rows = items.where(F.col("part") == part).orderBy("item_id", "text").collect()
        known = terms.where(F.array_contains("parts", F.lit(part).cast("long"))).select("code", "n").toArrow()
        code, spread = known["code"].to_numpy().view(np.uint64), known["n"].to_numpy()
        order = np.argsort(code)
        index = build_index([r["item_id"] for r in rows], [r["text"] for r in rows], Weights(number, size, code[order], spread[order]))
        if index:
            found = found.union(texts.mapInArrow(search(index, threshold), schema))
    return found


def remove_leaked(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents that hold a test item; all columns stay."""
    return without(docs, leaked_items(docs, benchmark, threshold).select("doc_id").distinct())


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds."""
    return leaked_items(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
