"""Quality rules with risk-controlled cutoffs.

Each document gets counts (words, symbols, repeated lines and words) and from them some rates.  A
fixed base rule rejects texts that are too short or repeat themselves.  Above that, a document is
rejected when one of its rates lies above a cutoff for its language.

A sample of labelled documents proposes the cutoffs, the most useful one first.  Good documents held
out for the purpose then test them: the cutoffs come down to their place as long as an exact binomial
test shows that the rule as a whole rejects at most a set share of good documents.  The confidence
holds for all languages together.  Where the labels cannot show that a rule is safe, only the base
rule rejects.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from healthsift.llm.tables import documents, stored, without
from healthsift.llm.words import BYTE_CODES, covered, prefix_codes, repeated_within, seen_before, span_codes, steps

MIN_WORDS = 20
WINDOW = 8
MAX_REPEAT_PERCENT = 30

# Cutoffs that are tried for every rate.
CUTOFFS = [round(0.002 * 1.25**i, 5) for i in range(28)]
# Bad documents that a cutoff must reject for each good one in the sample.
WORTH = 10
RATES = ("symbol_rate", "capital_rate", "dup_line_rate", "repeat_rate", "flagged_rate")

_bytes = np.arange(256)
SYMBOLS = np.isin(_bytes, np.frombuffer(b"#*$%&|<>", np.uint8))
CAPITALS = (_bytes >= 65) & (_bytes <= 90)
LETTERS = CAPITALS | ((_bytes >= 97) & (_bytes <= 122)) | (_bytes >= 128)
FOLD = np.where(CAPITALS, _bytes + 32, _bytes).astype(np.uint8)

COUNTS = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _sums(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Number of marked elements between neighbouring edges."""
    return np.diff(np.r_[0, np.cumsum(flags, dtype=np.int64)][edges])


def text_statistics(docs: DataFrame, flagged: list[int] = ()) -> DataFrame:
    """Counts and rates of each whole text; ``flagged`` lists codes of words that count as offensive."""
    words = np.array(sorted(flagged), np.uint64)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for s in steps(batches):
            n, owner, data = s.counts, s.text_of_word, s.data
            starts_char = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
            chars = np.r_[0, np.cumsum(starts_char[s.end] - starts_char[s.start])]
            # Lines: from each text's start or line feed to the next, if a word begins there.
            begin = np.union1d(s.text_start[:-1][np.diff(s.text_start) > 0], np.flatnonzero(data == 10) + 1)
            begin = begin[begin < len(data)]
            stop = np.r_[begin[1:], len(data)]
            stop = np.where(data[stop - 1] == 10, stop - 1, stop) if len(begin) else stop[:0]
            worded = np.searchsorted(s.start, stop) > np.searchsorted(s.start, begin)
            begin, stop = begin[worded], stop[worded]
            line_owner = np.searchsorted(s.text_start, begin, "right") - 1
            line_code = span_codes(prefix_codes(BYTE_CODES[data]), begin, stop)
            lines = np.bincount(line_owner, minlength=len(n))
            dup = np.bincount(line_owner[seen_before(line_owner, line_code)], minlength=len(n))
            at, code = s.windows(WINDOW)
            repeats = covered(len(s.code), at[repeated_within(owner[at], code)], WINDOW)
            symbols, capitals = _sums(SYMBOLS[data], s.text_start), _sums(CAPITALS[data], s.text_start)
            letters = _sums(LETTERS[data], s.text_start)
            columns = [n, np.diff(chars[s.first]), symbols, dup, _sums(repeats, s.first)]
            offensive = np.zeros(len(n))
            if len(words):
                t = next(steps([s.rows], breaks=~LETTERS, fold=FOLD)) if len(data) else s
                offensive = _sums(np.isin(t.code, words), t.first) / np.maximum(t.counts, 1)
            rates = [symbols / np.maximum(columns[1], 1), capitals / np.maximum(letters, 1), dup / np.maximum(lines, 1),
                     columns[4] / np.maximum(n, 1), offensive]
            yield pa.RecordBatch.from_arrays(
                [s.rows.column(0), *(pa.array(c.astype(np.int64)) for c in columns), *(pa.array(r.astype(float)) for r in rates),
                 *s.rows.columns[2:]], [f.name for f in schema.fields])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text"), F.col("lang").cast("string").alias("stratum"))
    schema = T._parse_datatype_string(COUNTS + "".join(f", {r} double" for r in RATES) + ", stratum string")
    return rows.mapInArrow(measure, schema)


def fit_sample(labels: DataFrame, fit_rows: int = 20_000) -> DataFrame:
    """``(doc_id, toxic, good)`` of about ``fit_rows`` labelled documents."""
    known = known_labels(labels)
    share = min(1.0, fit_rows / max(1, known.count()))
    return known.where(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_000)) < int(share * 1_000_000))


def known_labels(labels: DataFrame) -> DataFrame:
    """``(doc_id, toxic, good)``: good documents are of quality and not toxic."""
    toxic = F.coalesce("toxic", F.lit(0)) == 1
    return labels.where("doc_id is not null and (quality is not null or toxic = 1)").groupBy(F.col("doc_id").cast("long")).agg(
        F.max(toxic).alias("toxic"), F.min((F.coalesce("quality", F.lit(0)) == 1) & ~toxic).alias("good"))


def offensive_words(docs: DataFrame, sample: DataFrame) -> list[int]:
    """Codes of the words that mark the toxic documents of ``sample``, which bounds their number.

    A word counts if at least five toxic documents have it and toxic documents are twenty times as
    likely to have it as others.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for s in steps(batches, breaks=~LETTERS, fold=FOLD):
            toxic = s.rows.column(0).to_numpy(zero_copy_only=False).astype(bool)
            owner = s.text_of_word
            once = ~seen_before(owner, s.code)
            code, of = np.unique(s.code[once], return_inverse=True)
            bad = np.bincount(of, toxic[owner[once]], len(code)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(bad), pa.array(np.bincount(of, minlength=len(code)))],
                                             ["code", "bad", "n"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(sample), "doc_id").select("toxic", "text")
    totals = sample.agg(F.count_if("toxic"), F.count("*")).first()
    bad, good = totals[0], totals[1] - totals[0]
    counts = texts.mapInArrow(count, "code long, bad long, n long").groupBy("code").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    marks = counts.where((F.col("bad") >= 5) & (F.col("bad") * (good + 1) > 20 * (F.col("n") - F.col("bad") + 1) * bad))
    return [r["code"] % 2**64 for r in marks.select("code").collect()]


def chance_of_so_few(rejected: int, n: int, share: float) -> float:
    """Exact probability of at most ``rejected`` rejections among ``n`` documents if ``share`` of all are rejected."""
    if rejected >= share * n:
        return 1.0
    top = (math.lgamma(n + 1) - math.lgamma(rejected + 1) - math.lgamma(n - rejected + 1)
           + rejected * math.log(share) + (n - rejected) * math.log1p(-share))
    # Terms further down than twelve standard deviations vanish in rounding.
    k = np.arange(rejected, max(0, rejected - 100 - int(12 * math.sqrt(n * share))), -1, dtype=float)
    return math.exp(top) * (1 + np.exp(np.cumsum(np.log(k * (1 - share) / ((n - k + 1) * share)))).sum())


def proposed_cutoffs(rates: np.ndarray, good: np.ndarray) -> list[tuple[int, float]]:
    """Cutoffs ``(number of the rate, cutoff)`` in the order of what each adds to those before it.

    A cutoff is worth the bad documents that it rejects, less WORTH for each good one.
    """
    out, left = [], np.ones(len(good), bool)
    above = rates[:, :, None] > np.array(CUTOFFS)
    while True:
        worth = (above & left[:, None, None]).astype(np.int32)
        worth = worth[~good].sum(axis=0) - WORTH * worth[good].sum(axis=0)
        # Of equally useful cutoffs, the highest rejects the fewest others.
        rate, at = np.unravel_index(worth.size - 1 - np.argmax(worth.ravel()[::-1]), worth.shape)
        if worth[rate, at] <= 0:
            return out
        out.append((int(rate), CUTOFFS[at]))
        left &= ~above[:, rate, at]


def lowered(proposals: list[tuple[int, float]]) -> list[tuple[int, float]]:
    """The way to the proposed cutoffs: all rates start from the highest cutoff and come down by turns.

    Should a proposal go too far, the others are near their place by then.
    """
    ways = [[(rate, c) for c in reversed(CUTOFFS) if c >= cutoff] for rate, cutoff in proposals]
    longest = max(map(len, ways), default=0)
    return [way[i - longest + len(way)] for i in range(longest) for way in ways if i >= longest - len(way)]


def controlled_cutoffs(statistics: DataFrame, sample: DataFrame, labels: DataFrame, max_false: float = 0.01, risk: float = 0.05) -> DataFrame:
    """``(stratum, rate, cutoff)``: cutoffs that together reject at most ``max_false`` of the good documents.

    ``sample`` proposes cutoffs for each stratum; the good ones of ``labels``, which must not be in the
    sample, test them.  Cutoffs are lowered step by step and each step is tested together with all
    before it, down to the first that fails, so a stratum needs one share of the risk however many
    steps there are.
    """
    statistics = statistics.where(~base_failed())
    tuned: dict = defaultdict(list)
    for r in statistics.join(F.broadcast(sample), "doc_id").select("stratum", "good", *RATES).collect():
        tuned[r["stratum"]].append(r[1:])
    rows = []
    for stratum, known in tuned.items():
        known = np.array(known, float)
        rows += [(stratum, i, RATES[rate], cutoff) for i, (rate, cutoff) in enumerate(lowered(proposed_cutoffs(known[:, 1:], known[:, 0] > 0)))]
    spark = statistics.sparkSession
    steps_ = spark.createDataFrame(rows, "stratum string, step int, rate string, cutoff double")
    proposals = steps_.groupBy(F.col("stratum").alias("of")).agg(F.sort_array(F.collect_list(F.struct("step", "rate", "cutoff"))).alias("steps"))
    # The first step that rejects a good document; one row per stratum and step reaches the driver program.
    values = F.create_map(*(x for r in RATES for x in (F.lit(r), F.col(r))))
    tested = statistics.join(known_labels(labels).where("good"), "doc_id").join(F.broadcast(proposals), F.col("stratum").eqNullSafe(F.col("of")))
    rejected = F.array_min(F.transform(F.filter("steps", lambda x: values[x["rate"]] > x["cutoff"]), lambda x: x["step"]))
    counts: dict = defaultdict(dict)
    for r in tested.groupBy("stratum", rejected.alias("step")).agg(F.count("*").alias("n")).collect():
        counts[r["stratum"]][r["step"]] = r["n"]
    safe = []
    for stratum, step, rate, cutoff in rows:
        mine = counts[stratum]
        false = sum(n for k, n in mine.items() if k is not None and k <= step)
        if chance_of_so_few(false, sum(mine.values()), max_false) > risk / len(tuned):
            mine.clear()  # nor does any later step of this stratum hold
        else:
            safe.append((stratum, rate, cutoff))
    return spark.createDataFrame(safe, "stratum string, rate string, cutoff double").groupBy("stratum", "rate").agg(F.min("cutoff").alias("cutoff"))


def base_failed():
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def judge(docs: DataFrame, labels: DataFrame, max_false: float = 0.01, risk: float = 0.05) -> DataFrame:
    """Counts, rates and the verdict ``kept`` of each row of ``docs (doc_id, text, lang)``.

    Null texts count as empty, and a null language is a stratum of its own.  Labels may be missing
    or null; without enough of them only the base rule rejects.
    """
    # Toxic documents and a quarter of the others teach; good ones of the rest test.
    teaches = F.pmod(F.xxhash64(F.col("doc_id").cast("long"), F.lit("part")), F.lit(4)) == 0
    sample = fit_sample(labels.where(teaches | (F.col("toxic") == 1)))
    statistics = stored(text_statistics(docs, offensive_words(docs, sample)), "text-statistics")
    cutoffs = controlled_cutoffs(statistics, sample, labels.where(~teaches), max_false, risk).groupBy("stratum").pivot("rate", list(RATES)).agg(F.first("cutoff"))
    cutoffs = cutoffs.select(F.col("stratum").alias("of"), *(F.col(r).alias(f"max_{r}") for r in RATES))
    exceeded = [F.coalesce(F.col(r) > F.col(f"max_{r}"), F.lit(False)) for r in RATES]
    rejected = exceeded[0]
    for e in exceeded[1:]:
        rejected = rejected | e
    # One row per language and few of them, or none.
    return (statistics.join(F.broadcast(cutoffs), F.col("stratum").eqNullSafe(F.col("of")), "left")
            .withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~rejected)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "stratum", *RATES))


def keep_good(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that the rules reject; all columns stay."""
    return without(docs, judge(docs, labels, **options).where(~F.col("kept")).select("doc_id"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document, with cutoffs from the labelled documents."""
    return judge(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))
