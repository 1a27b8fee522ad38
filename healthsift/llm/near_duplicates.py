"""Near-duplicate documents: an n-gram Jaccard join with Bayesian candidate pruning.

Two documents are linked when the sets of their word n-grams have a Jaccard similarity of at least
the threshold.  Texts of equal words are taken together first.  MinHash bands group the distinct
texts that may be linked; within a group, blocks of texts are compared by their MinHash values, some
at a time, and a pair is dropped once the posterior probability that it reaches the threshold falls
below a tolerance.  The n-gram sets of the pairs that are left are compared exactly.

Links are counted and turned into classes where they are found, so groups of many copies never
become rows of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthsift.llm.tables import connected_components, documents, stored, without
from healthsift.llm.words import split_words, steps

# 20 bands of 4 values: a pair at similarity 0.8 shares a band with probability 0.99997.
BAND_VALUES = 4
BANDS = 20
VALUES = BAND_VALUES * BANDS
# MinHash values compared between two looks at the posterior probability.
LOOK = 8
# Texts of a group that are compared in one block, and rows that one call of the comparison gets.
BLOCK = 256
CALL_ROWS = 2000

_factors = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """Matches among the first 8, 16, ... values below which a pair is dropped.

    With a uniform prior, the similarity after ``m`` matches in ``n`` values is Beta(m+1, n-m+1)
    distributed; its upper tail is a binomial sum.
    """
    out = []
    for n in range(LOOK, VALUES + 1, LOOK):
        m, tail = -1, 0.0
        while tail < tolerance:
            m += 1
            tail += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """``(doc_id, text_key, signature)``: a key of the words, and MinHash values of the n-grams.

    The signature of a text with fewer words than ``width`` is null: it can only equal another text.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for s in steps(batches):
            at, code = s.windows(width)
            owner = s.text_of_word[at]
            values = [None] * len(s.counts)
            if len(at):
                begin = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
                least = np.empty((len(begin), VALUES), np.uint32)
                for i, factor in enumerate(_factors):
                    least[:, i] = np.minimum.reduceat(code * factor, begin) >> np.uint64(32)
                for row, o in zip(least, owner[begin]):
                    values[o] = row.tobytes()
            keys = [xxhash.xxh3_128_digest(s.code[a:b].tobytes()) for a, b in zip(s.first[:-1], s.first[1:])]
            yield pa.RecordBatch.from_arrays([s.rows.column(0), pa.array(keys, pa.binary()), pa.array(values, pa.binary())],
                                             ["doc_id", "text_key", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, text_key binary, signature binary")


def linked_pairs(signature: np.ndarray, left: np.ndarray, right: np.ndarray, least: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (one of ``left``, one of ``right``, the smaller row first) that survive the pruning."""
    a, b = np.meshgrid(left, right, indexing="ij")
    a, b = a.ravel(), b.ravel()
    if left is right:
        a, b = a[a < b], b[a < b]
    matches = np.zeros(len(a), np.int32)
    for look, need in enumerate(least):
        part = signature[:, look * LOOK:(look + 1) * LOOK]
        matches += (part[a] == part[b]).sum(axis=1, dtype=np.int32)
        alive = matches >= need
        a, b, matches = a[alive], b[alive], matches[alive]
    return a, b


def common_counts(owner: np.ndarray, code: np.ndarray, n: int) -> np.ndarray:
    """Sizes of the intersections of ``n`` sets, given as (owner, element) rows without repeats."""
    element = np.unique(code, return_inverse=True)[1]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    total = np.zeros((n, n), np.float32)
    for low in range(0, int(element[-1]) + 1 if len(element) else 0, 4096):
        a, b = np.searchsorted(element, (low, low + 4096))
        has = np.zeros((n, min(4096, int(element[b - 1]) - low + 1)), np.float32)
        has[owner[a:b], element[a:b] - low] = 1
        total += has @ has.T
    return total


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest element that each of ``n`` is linked to, over any number of links."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def compare_blocks(width: int, threshold: float, tolerance: float):
    least = least_matches(threshold, tolerance)

    def compare(table: pa.Table) -> pa.Table:
        """Links per text, and for each text the smallest one it is linked to within its group."""
        table = table.combine_chunks().sort_by([("component", "ascending"), ("low", "ascending"), ("high", "ascending"), ("doc_id", "ascending")])
        keys = np.stack([table.column(c).to_numpy() for c in ("component", "low", "high")])
        cuts = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0), True])
        found: list[list[np.ndarray]] = [[], [], []]
        for start, stop in zip(cuts[:-1], cuts[1:]):
            part = table.slice(start, stop - start)
            ids, copies, block = (part.column(c).to_numpy() for c in ("doc_id", "copies", "block"))
            signature = np.stack([np.frombuffer(x, np.uint32) for x in part.column("signature").to_pylist()])
            low, high = keys[1, start], keys[2, start]
            left = np.flatnonzero(block == low)
            a, b = linked_pairs(signature, left, left if low == high else np.flatnonzero(block == high), least)
            if not len(a):
                continue
            used, rows = np.unique(np.r_[a, b], return_inverse=True)
            a, b = rows[:len(a)], rows[len(a):]
            texts = part.column("text").take(pa.array(used)).combine_chunks().cast(pa.large_binary())
            texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
            offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
            words = split_words(None, np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0])
            at, code = words.windows(width)
            owner = words.text_of_word[at]
            order = np.lexsort((code, owner))
            owner, code = owner[order], code[order]
            single = np.r_[True, (owner[1:] != owner[:-1]) | (code[1:] != code[:-1])]
            owner, code = owner[single], code[single]
            size, common = np.bincount(owner, minlength=len(used)), common_counts(owner, code, len(used))[a, b]
            similar = common >= threshold * (size[a] + size[b] - common) - 1e-6
            a, b = a[similar], b[similar]
            links = np.bincount(np.r_[a, b], np.r_[copies[used[b]], copies[used[a]]], len(used)).astype(np.int64)
            near = smallest_reachable(len(used), a, b)
            for out, x in zip(found, (ids[used], links, ids[used][near])):
                out.append(x[links > 0])
        return pa.table({n: np.concatenate([np.zeros(0, np.int64), *x]) for n, x in zip(("doc_id", "links", "near"), found)})

    return compare


def similar_documents(docs: DataFrame, width: int = 5, threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """``(doc_id, class_id, n_links)`` for every row of ``docs (doc_id, text)``.

    class_id: the smallest doc_id that the document is linked to, over any number of links; its own
    if it has none.  n_links: the other documents of equal words or with a similarity of at least
    ``threshold``.

    Null texts count as empty.  Documents without a word are linked to nothing; those with fewer
    words than ``width`` only to texts of the same words.  doc_id must be unique: rows that repeat
    one count as copies.  Rows without a doc_id come back with a null class.
    """
    spark = docs.sparkSession
    signed = stored(signatures(docs, width), "signatures")
    empty = F.lit(xxhash.xxh3_128_digest(b""))
    texts = stored(signed.where(F.col("doc_id").isNotNull() & (F.col("text_key") != empty)).groupBy("text_key").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.min("signature").alias("signature")), "texts")

    # Texts that share a band: linked to the first of them, which is enough to hold them together.
    start = F.col("band") * (4 * BAND_VALUES) + 1
    banded = texts.where("signature is not null").select(
        "first_id", "signature", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band")).select(
        "first_id", F.xxhash64("band", F.substring("signature", start, F.lit(4 * BAND_VALUES))).alias("bucket"))
    heads = stored(banded.groupBy("bucket").agg(F.min("first_id").alias("head"), F.count("*").alias("n")).where("n > 1").drop("n"), "buckets")
    groups = connected_components(banded.join(heads, "bucket").select(F.col("first_id").alias("a"), F.col("head").alias("b")).distinct())

    sizes = stored(groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")), "group-sizes")
    members = (groups.join(sizes, "component").withColumnRenamed("node", "doc_id")
               .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks")))
    members = stored(members.join(texts.select(F.col("first_id").alias("doc_id"), "copies", "signature"), "doc_id"), "members")
    rows = members.agg(F.sum("blocks")).first()[0] or 0
    calls = max(1, math.ceil(rows / CALL_ROWS))
    blocks = (members.hint("merge").join(docs.select(F.col("doc_id").cast("long"), "text").dropDuplicates(["doc_id"]), "doc_id")
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                      "block", "doc_id", "copies", "signature", "text"))
    found = stored(blocks.groupBy(F.pmod(F.xxhash64("component", "low", "high"), F.lit(calls)).alias("call")).applyInArrow(
        compare_blocks(width, threshold, tolerance), "doc_id long, links long, near long"), "links")

    classes = connected_components(found.select(F.col("doc_id").alias("a"), F.col("near").alias("b")))
    links = found.groupBy("doc_id").agg(F.sum("links").alias("links"))
    verdict = stored(texts.select("text_key", F.col("first_id").alias("doc_id"), "copies").join(links, "doc_id", "left").join(
        classes.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "text_key", F.coalesce("component", "doc_id").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "classes")
    return signed.join(verdict, "text_key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_first_of_class(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that are linked to one of a smaller doc_id; all columns stay."""
    return without(docs, similar_documents(docs, **options).where("class_id <> doc_id").select("doc_id"))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class and number of links of every document, for five-word shingles at 0.8."""
    return similar_documents(documents(spark, tables_dir))
