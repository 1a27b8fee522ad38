"""Line deduplication: repeated runs of lines, found in a suffix array that prefix doubling builds.

The array orders the suffixes of all documents' sequences of lines.  A line that occurs once ends
every repeat, so only the others enter it.  Lines are ranked first; the ranks of two neighbouring
blocks of 1, 2, 4, ... lines then rank the block of twice the length.  Each ranking is one
distributed sort of the distinct pairs, and a pair that occurs once is not followed further.

Suffixes that share their first lines stand together in the array: an interval with that common
prefix.  The ranks of the two blocks that begin and end a run name its interval, at any length.  Of
each interval the first suffix in document order keeps its lines; the others repeat it, and theirs
go.  Overlapping intervals add up to the longest repeated runs.

Short runs recur by chance, so they count only where many documents share them: such lines are
boilerplate, whatever stands around them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from healthsift.llm.tables import documents, stored

WORD = r"[^\x20\x09-\x0D]+"
# Runs of so many words count as repeated once so many documents hold them.
SHORT_WORDS, SHORT_DOCUMENTS = 5, 10

# A document is known by its doc_id and a code of its text.
DOCUMENT = ["doc_id", "text_code"]


def _in_document(order: str) -> WindowSpec:
    return Window.partitionBy(*DOCUMENT).orderBy(order)


def recurring_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_code, at, line, before, after, rank)``: the lines that occur more than once.

    line is the line number from 0; at counts only lines with a word.  before and after count the
    words of the document's recurring lines up to this one, without and with it.
    """
    lines = F.transform(F.split("text", "\n", -1), lambda x, i: F.struct(
        i.alias("line"), F.xxhash64(x).alias("a"), F.xxhash64(F.lit(1), x).alias("b"), F.regexp_count(x, F.lit(WORD)).alias("words")))
    lines = stored(docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_code"),
                               F.posexplode(F.filter(lines, lambda x: x["words"] > 0)).alias("at", "x")).select(*DOCUMENT, "at", "x.*"), "lines")
    place = F.struct(*DOCUMENT, "at")
    names = lines.groupBy("a", "b").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    ranks = stored(names.select("a", "b").orderBy("a", "b").withColumn("rank", F.monotonically_increasing_id()), "line-ranks")
    found = lines.join(ranks, ["a", "b"]).drop("a", "b").repartition(*DOCUMENT).dropDuplicates([*DOCUMENT, "at"])
    after = F.sum("words").over(_in_document("at"))
    return stored(found.withColumn("after", after).withColumn("before", F.col("after") - F.col("words")).drop("words"), "recurring-lines")


def suffix_ranks(lines: DataFrame, min_words: int) -> dict[int, DataFrame]:
    """For 1, 2, 4, ... lines: ``(doc_id, text_code, at, rank)``, the rank of the block that begins at each line.

    Blocks that recur have equal ranks where their lines are equal; others have none.  Blocks that
    are longer than any shortest run of ``min_words`` words are left out.
    """
    # inner_start and inner_end enclose the words between a block's first and last line.
    block = lines.select(*DOCUMENT, "at", "rank", F.col("after").alias("inner_start"), F.col("before").alias("inner_end"))
    out, size = {1: block}, 1
    while 2 * size <= min_words:
        second = F.first(F.struct("rank", "inner_end")).over(_in_document("at").rangeBetween(size, size))
        pairs = block.withColumn("second", second).where(F.col("second.inner_end") - F.col("inner_start") < min_words).select(
            *DOCUMENT, "at", "inner_start", "second.inner_end", F.col("rank").alias("head"), F.col("second.rank").alias("tail"))
        ranks = stored(pairs.groupBy("head", "tail").count().where("count > 1").select("head", "tail").orderBy("head", "tail")
                       .withColumn("rank", F.monotonically_increasing_id()), "block-ranks")
        if ranks.isEmpty():
            break
        size *= 2
        block = out[size] = stored(pairs.join(ranks, ["head", "tail"]).drop("head", "tail"), "blocks")
    return out


def line_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """``(doc_id, text_code, line, last, interval, short)``: the shortest runs of ``min_words`` words that begin or end at each line.

    line and last are line numbers; interval names the suffixes that begin with the same run.  short
    marks the runs of SHORT_WORDS words that have fewer than ``min_words``.
    """
    lines = recurring_lines(docs)
    blocks = suffix_ranks(lines, min_words)
    sizes = sorted(blocks)
    ranks = reduce(DataFrame.unionByName, (blocks[s].select(*DOCUMENT, "at", F.lit(s).alias("size"), "rank") for s in sizes))
    joined = ranks.unionByName(lines.select(*DOCUMENT, "at", "line", "before", "after"), allowMissingColumns=True)
    rows = joined.repartition(*DOCUMENT).groupBy(*DOCUMENT, "at").agg(
        *(F.max(c).alias(c) for c in ("line", "before", "after")),
        *(F.max(F.when(F.col("size") == s, F.col("rank"))).alias(f"begins{s}") for s in sizes))
    in_order = _in_document("at")
    rows = rows.select("*", *(F.first(f"begins{s}").over(in_order.rangeBetween(1 - s, 1 - s)).alias(f"ends{s}") for s in sizes))
    rows = rows.withColumn("here", F.struct("at", "line", "before", "after", *(f"{end}{s}" for s in sizes for end in ("begins", "ends"))))

    def run(a: Column, b: Column, least: int) -> Column:
        n, words = b["at"] - a["at"] + 1, b["after"] - a["before"]
        size = reduce(lambda other, s: F.when(n >= s, F.struct(a[f"begins{s}"].alias("head"), b[f"ends{s}"].alias("tail"))).otherwise(other),
                      sizes[1:], F.struct(a["begins1"].alias("head"), b["ends1"].alias("tail")))
        whole = (words >= least) & (n < 2 * sizes[-1]) & size["head"].isNotNull() & size["tail"].isNotNull()
        return F.when(whole & ((words < min_words) if least < min_words else F.lit(True)), F.struct(
            a["line"].alias("line"), b["line"].alias("last"), F.struct(n.alias("n"), size["head"].alias("head"), size["tail"].alias("tail")).alias("interval"),
            F.lit(least < min_words).alias("short")))

    runs = []
    for least in sorted({min_words, min(SHORT_WORDS, min_words)}):
        runs.append(run(F.col("here"), F.last("here").over(_in_document("before").rangeBetween(0, least - 1)), least))
        runs.append(run(F.first("here").over(_in_document("after").rangeBetween(1 - least, 0)), F.col("here"), least))
    rows = rows.select(*DOCUMENT, *(r.alias(f"run{i}") for i, r in enumerate(runs)))
    found = F.array_distinct(F.array_compact(F.array(*(f"run{i}" for i in range(len(runs))))))
    return rows.select(*DOCUMENT, F.explode(found).alias("run")).select(*DOCUMENT, "run.*")


def repeated_lines(docs: DataFrame, min_words: int = 25) -> DataFrame:
    """``(doc_id, text_code, removed)``: numbers of the lines that repeat an earlier run, for documents with any.

    Earlier means in a document of smaller doc_id, or further up in the same one.  Lines without a
    word go where they lie within one of ``line_runs``.
    """
    runs = stored(line_runs(docs, min_words), "line-runs")
    place = F.struct(*DOCUMENT, "line")
    in_document = runs.groupBy("interval", "short", *DOCUMENT).agg(F.min(place).alias("first"), F.max(place).alias("last"))
    intervals = in_document.groupBy("interval", "short").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.count("*").alias("documents"))
    first = stored(intervals.where((F.col("first") < F.col("last")) & (~F.col("short") | (F.col("documents") >= SHORT_DOCUMENTS)))
                   .select("interval", "first"), "first-runs")
    later = runs.join(first, "interval").where(place > F.col("first")).select(*DOCUMENT, "line", "last")
    return later.groupBy(*DOCUMENT).agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("line", "last")))).alias("removed"))


def remove_repeated_lines(docs: DataFrame, min_words: int = 25) -> DataFrame:
    """``docs`` with every later copy of a repeated run of lines cut out of ``text``.

    Adds n_lines and n_removed.  All rows stay, even if no line is left; a null text stays null.
    Runs of fewer words than ``min_words`` stay, unless they have SHORT_WORDS words and stand in
    SHORT_DOCUMENTS documents.  Rows that repeat a doc_id and text are one document; those that
    repeat a doc_id with another text are documents of their own.  Rows without a doc_id are left as
    they are.  Columns of the names added are replaced.
    """
    removed = stored(repeated_lines(docs.where("doc_id is not null"), min_words), "repeated-lines")
    same = (F.col("doc.doc_id") == removed.doc_id) & (F.xxhash64("doc.text") == removed.text_code)
    joined = docs.select(F.struct("*").alias("doc")).join(removed.hint("merge"), same, "left").select(
        "doc", F.split("doc.text", "\n", -1).alias("lines"), "removed")
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    text = F.when(F.col("removed").isNull(), F.col("doc.text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.col("lines")[i]), "\n"))
    return joined.select(*((text if c == "text" else F.col("doc").getField(c)).alias(c) for c in docs.columns if c not in ("n_lines", "n_removed")),
                         F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
                         F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its text after line deduplication, and how many lines went."""
    return remove_repeated_lines(documents(spark, tables_dir).select("doc_id", "text"))
