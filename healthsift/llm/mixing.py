"""Mixing sources to target weights.

The words of each source, documents one after another, are packed into blocks of a fixed length.
The mix is a sequence of slots, dealt over output shards.  Each shard draws how many of its slots
every source fills; the draws of all shards together meet each source's target.  A source's slots
go through a pseudorandom permutation of its blocks, again and again if the target exceeds the
source, so a block is used once more than another at most.  Blocks are then joined by their index.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthsift.llm.line_dedup import WORD
from healthsift.llm.tables import documents, stored
from healthsift.llm.words import steps

WEIGHTS = (3, 1, 2)
BLOCK_WORDS = 256
SHARD_SLOTS = 4096
# Documents that are laid out one after another in one task.
RUN_DOCS = 1000


def targets(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Words to take of each source: by weight, but at most ``most`` times its size.

    What a source cannot take goes to the others by weight, until none is above its limit.
    """
    out, left, open_ = [0.0] * len(sizes), share * sum(sizes), [i for i, s in enumerate(sizes) if s]
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] >= most * sizes[i]]
        for i in full or open_:
            out[i] = float(most * sizes[i]) if full else unit * weights[i]
            left -= out[i]
        open_ = [i for i in open_ if i not in full] if full else []
    return out


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """Where a pseudorandom permutation of 0 .. n-1 puts ``index``: a Feistel network, walked until it lands below n."""
    half = max(1, math.ceil(math.log2(max(n, 2)) / 2))
    mask, out = np.uint64(2**half - 1), index.astype(np.uint64)
    todo = np.ones(len(out), bool)
    while todo.any():
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for r in range(4):
            x = (right + np.uint64((key * 4 + r) % 2**40 + 1)) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ ((x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(40)) & mask
        out[todo] = (left << np.uint64(half)) | right
        todo = out >= np.uint64(n)
    return out.astype(np.int64)


def drawn(slots: tuple[int, ...], size: int, key: tuple[int, ...]) -> np.ndarray:
    """How many of ``size`` slots, drawn without replacement, come from each source.

    Every slot is taken or left by chance first.  What that takes too much or too little, a number
    about the root of the total, is then put back or added one by one.
    """
    total, random = sum(slots), np.random.Generator(np.random.PCG64(key))
    if not total:
        return np.zeros(len(slots), np.int64)
    taken = random.binomial(slots, size / total)
    surplus = int(taken.sum()) - size
    pool = taken if surplus > 0 else np.array(slots) - taken
    moved = random.choice(int(pool.sum()), abs(surplus), replace=False, shuffle=False)
    moved = np.bincount(np.searchsorted(np.cumsum(pool), moved, "right"), minlength=len(slots))
    return taken - moved if surplus > 0 else taken + moved


def shard_counts(shard: int, shards: int, slots: np.ndarray, seed: int, known: dict | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Slots of each source before a shard, and within it.

    The shards are halved again and again.  Each time, the slots of the left half are drawn without
    replacement from those of both, so any shard is found on its own and all add up to ``slots``.
    ``known`` keeps draws for the next shards, which share most of them.
    """
    known = {} if known is None else known
    low, high, before = 0, shards, np.zeros(len(slots), np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        if (low, high) not in known:
            size = min(int(slots.sum()), (middle - low) * SHARD_SLOTS)
            known[low, high] = drawn(tuple(slots.tolist()), size, (seed, low, high))
        left = known[low, high]
        low, high, before, slots = (low, middle, before, left) if shard < middle else (middle, high, before + left, slots - left)
    return before, slots


def source_targets(sized: DataFrame, share: float, most: float, weights: tuple) -> DataFrame:
    """``(source, number, source_size, target)``, one row per source; sources without a name come last."""
    rows = sorted(((r["source"], r["n"]) for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()),
                  key=lambda r: (r[0] is None, r[0] or ""))
    aims = targets([n for _, n in rows], [weights[i % len(weights)] for i in range(len(rows))], share, most)
    return sized.sparkSession.createDataFrame([(s, i, n, t) for i, ((s, n), t) in enumerate(zip(rows, aims))],
                                              "source string, number int, source_size long, target double")


def mixing_plan(spark: SparkSession, sources: list, seed: int) -> DataFrame:
    """``(shard, slot, number, block)``: the block that fills each slot of the mix."""
    blocks = np.array([-(-r["source_size"] // BLOCK_WORDS) for r in sources], np.int64)
    whole = [int(r["target"] // r["source_size"]) if r["source_size"] else 0 for r in sources]
    slots = np.array([e * b + min(b, round((r["target"] - e * r["source_size"]) / BLOCK_WORDS))
                      for e, b, r in zip(whole, blocks, sources)], np.int64)
    shards = max(1, -(-int(slots.sum()) // SHARD_SLOTS))

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known: dict = {}
            for shard in batch["id"]:
                before, within = shard_counts(int(shard), shards, slots, seed, known)
                number = np.repeat(np.arange(len(within)), within)
                block = np.concatenate([np.zeros(0, np.int64), *(
                    permuted(np.arange(a, a + n) % blocks[i], int(blocks[i]), seed + i)
                    for i, (a, n) in enumerate(zip(before, within)) if n)])
                order = np.random.Generator(np.random.PCG64([seed, int(shard)])).permutation(len(number))
                yield pd.DataFrame({"shard": shard, "slot": np.arange(len(number)), "number": number[order], "block": block[order]})

    tasks = min(shards, 10_000)
    return spark.range(0, shards, 1, tasks).mapInPandas(fill, "shard long, slot long, number int, block long")


def laid_out(docs: DataFrame, share: float, most: float, weights: tuple) -> tuple[DataFrame, list]:
    """Documents with their size and the place of their first word in their source; and the sources."""
    sized = stored(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"),
                               F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    aims = source_targets(sized, share, most, weights)
    runs = max(1, -(-sized.count() // RUN_DOCS))
    placed = sized.join(F.broadcast(aims), sized.source.eqNullSafe(aims.source)).select(
        "doc_id", sized.source, "size", "number", "source_size", "target", F.pmod(F.xxhash64("doc_id"), F.lit(runs)).alias("run"))
    lengths = placed.groupBy("number", "run").agg(F.sum("size").alias("length"))
    starts = stored(lengths.selectExpr("number", "run", "sum(length) over (partition by number order by run) - length as run_start"), "run-starts")
    inside = placed.selectExpr("*", "sum(size) over (partition by number, run order by doc_id, size rows unbounded preceding) - size as ahead")
    return inside.join(starts, ["number", "run"]).withColumn("start", F.col("run_start") + F.col("ahead")).drop("run", "run_start", "ahead"), aims.orderBy("number").collect()


def words_taken(docs: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple = WEIGHTS, seed: int = 1) -> DataFrame:
    """``(doc_id, source, size, source_size, target, taken)`` for every row of ``docs (doc_id, text, source)``.

    taken: the words of the document in the mix, repeats counted.  Null texts have no words; rows
    without a source form the last source.
    """
    placed, sources = laid_out(docs, share, most, weights)
    placed = stored(placed.withColumn("row", F.monotonically_increasing_id()), "placed")
    used = mixing_plan(docs.sparkSession, sources, seed).groupBy("number", "block").agg(F.count("*").alias("uses"))
    length = F.lit(BLOCK_WORDS)
    pieces = placed.where("size > 0").withColumn("block", F.explode(F.expr(
        f"sequence(start div {BLOCK_WORDS}, (start + size - 1) div {BLOCK_WORDS})"))).select(
        "row", "number", "block", (F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * length)
                                   - F.greatest("start", F.col("block") * length)).alias("words"))
    taken = pieces.join(used.hint("merge"), ["number", "block"]).groupBy("row").agg(F.sum(F.col("words") * F.col("uses")).alias("taken"))
    return placed.join(taken, "row", "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_blocks(docs: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple = WEIGHTS, seed: int = 1) -> DataFrame:
    """``(shard, slot, source, block, doc_ids, text)``: the mix itself, one row per slot.

    A block holds BLOCK_WORDS words, the last one of a source what is left.  Texts keep their white
    space; where one document ends and the next begins there is an empty line.  Of rows that repeat
    a doc_id, one is used.
    """
    placed, sources = laid_out(docs, share, most, weights)
    placed = stored(placed.where("size > 0").select("doc_id", "number", "start").dropDuplicates(["doc_id"]), "placed")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for s in steps(batches):
            number, start = s.rows.column(2).to_numpy(), s.rows.column(3).to_numpy()
            head, tail = start // BLOCK_WORDS, (start + np.maximum(s.counts, 1) - 1) // BLOCK_WORDS
            n = (tail - head + 1) * (s.counts > 0)
            owner = np.repeat(np.arange(len(n)), n)
            block = head[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
            a = np.maximum(start[owner], block * BLOCK_WORDS) - start[owner] + s.first[:-1][owner]
            b = np.minimum(start[owner] + s.counts[owner], (block + 1) * BLOCK_WORDS) - start[owner] + s.first[:-1][owner]
            raw = s.data.tobytes()
            text = pa.array([raw[x:y] for x, y in zip(s.start[a], s.end[b - 1])], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(number[owner]), pa.array(block), pa.array(start[owner]), s.rows.column(0).take(pa.array(owner)), text],
                                             ["number", "block", "start", "doc_id", "text"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").dropDuplicates(["doc_id"]).join(placed.hint("merge"), "doc_id")
    pieces = texts.select("doc_id", "text", "number", "start").mapInArrow(cut, "number int, block long, start long, doc_id long, text string")
    blocks = pieces.groupBy("number", "block").agg(F.sort_array(F.collect_list(F.struct("start", "doc_id", "text"))).alias("pieces"))
    names = F.create_map(*(x for r in sources for x in (F.lit(r["number"]), F.lit(r["source"])))) if sources else F.lit(None).cast("map<int,string>")
    return mixing_plan(docs.sparkSession, sources, seed).hint("merge").join(blocks, ["number", "block"]).select(
        "shard", "slot", names[F.col("number")].alias("source"), "block", F.col("pieces.doc_id").alias("doc_ids"),
        F.array_join("pieces.text", "\n\n").alias("text"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all documents, half as large again as their text, takes from each of them."""
    return words_taken(documents(spark, tables_dir))
