"""Language-model scores from a hierarchical Pitman-Yor model.

Every word is a context: a restaurant that seats the words that follow it.  Customers sit down by the
Chinese restaurant process, and each new table sends a customer to the parent restaurant that all
contexts share.  Gibbs sweeps seat everyone anew.  Each of the last sweeps gives every pair of words a
probability, and the mean of these scores the texts.

The words of all texts travel once, to the restaurants of the words before them, and sums of
log-probabilities travel back.  A restaurant lies in one task, but the most frequent words have theirs
spread over many.  The parent restaurant lists the most frequent words one by one and the others
together, so it has a fixed largest size and every task can hold it.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthsift.llm.tables import documents, stored
from healthsift.llm.words import BASE, Step, mix, steps

# Code of the end of a text; as a context, its start.
END = 0
# Most frequent words, which the parent restaurant lists one by one.
LISTED = 500_000
# A word with more than this share of all words has its restaurant spread over the tasks.
LARGE_SHARE = 1 / 2000
# Bytes of text that are split into words at a time: memory that a task needs comes back to it only in part.
STEP_BYTES = 1_000_000
# Words that are packed together, and words of all texts that one task seats.
PACKED_WORDS, TASK_WORDS = 700_000, 1_000_000
# Tasks' worth of restaurants whose customers for the parent are added up at once.
TOGETHER = 6
MOST_TEXTS = 1 << 15
BURN_IN, SAMPLES = 2, 3
STRENGTH = 1.0
# Customers that are seated one by one; later ones sit down in ever larger parties.
ONE_BY_ONE = 32

_bytes = np.arange(256)
FOLD = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes).astype(np.uint8)


@dataclass
class Vocabulary:
    """listed, counts: sorted codes of the most frequent words, and their counts; end: training texts;
    tokens, words: all and distinct training tokens; large: sorted codes of the contexts that are
    spread over the tasks."""

    listed: np.ndarray
    counts: np.ndarray
    end: int
    tokens: int
    words: int
    large: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.large = np.union1d(np.array([END], np.uint64), self.listed[self.counts > LARGE_SHARE * self.tokens])

    def base(self, count: np.ndarray) -> np.ndarray:
        return np.log10((count + 0.5) / (self.tokens + 0.5 * (self.words + 1)))


@dataclass
class Parent:
    """What a sweep needs from all restaurants: the parent's probability of each listed word, and of any
    other word; the tables of large contexts before the sweep, and after it once it is done."""

    sweep: int
    share: np.ndarray
    tables: np.ndarray
    after: np.ndarray | None = None


@dataclass
class Restaurants:
    """The contexts of one task and the pairs of a context and a word behind it.

    code, total: of each context; of: the context of each pair; word: its second word as a place in
    the list, or the list's length for others; n: how often training texts have it; key: chance.
    """

    code: np.ndarray
    total: np.ndarray
    of: np.ndarray
    word: np.ndarray
    n: np.ndarray
    key: np.ndarray


def places(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where sorted ``keys`` hold the wanted values; their number where they do not."""
    at = np.searchsorted(keys, wanted)
    return np.where(np.r_[keys, np.uint64(0)][at] == wanted, at, len(keys)) if len(keys) else at


def discount(ones: int, twos: int) -> float:
    """The usual estimate from the pairs that occur once and twice."""
    return min(0.95, max(0.05, ones / (ones + 2 * twos))) if ones else 0.5


def seated(customers: np.ndarray, pull: np.ndarray, d: float, key: np.ndarray) -> np.ndarray:
    """Tables of each dish after its customers have sat down; ``pull`` is the weight of a new table.

    Chance depends on ``key`` and the customer's number alone, so a repeated run seats everyone alike.
    """
    tables = np.minimum(customers, 1).astype(np.float64)
    order = np.argsort(-customers, kind="stable")
    sizes, done = -customers[order], 1
    while (n := np.searchsorted(sizes, -done, "left")) > 0:
        at = order[:n]
        party = np.minimum(customers[at] - done, 1 if done < ONE_BY_ONE else done // 8)
        chance = pull[at] / (pull[at] + done - d * np.minimum(tables[at], done))
        of = np.repeat(np.arange(n), party)
        number = np.arange(len(of)) - np.repeat(np.cumsum(party) - party, party) + done
        drawn = (mix(key[at][of] + number.astype(np.uint64) * BASE) >> np.uint64(11)) * 2.0 ** -53
        tables[at] += np.bincount(of, drawn < chance[of], n)
        done += 1 if done < ONE_BY_ONE else done // 8
    return tables


# ------------------------------------------------------------------ vocabulary

def _transitions(s: Step) -> tuple[np.ndarray, np.ndarray]:
    """Code of every word and end of a text, and the number of its text."""
    code = np.full(len(s.code) + len(s.counts), END, np.uint64)
    code[np.arange(len(s.code)) + s.text_of_word] = s.code
    return code, np.repeat(np.arange(len(s.counts)), s.counts + 1)


def _packs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts of a task, many at a time: their ids, whether each is held out, codes of their words and whose they are."""
    ids, held, codes, owners, words = [], [], [], [], 0
    for s in steps(batches, fold=FOLD, step_bytes=STEP_BYTES):
        # A step of very many short texts is cut up.
        for at in range(0, len(s.counts), MOST_TEXTS // 2):
            rows = s.rows.slice(at, MOST_TEXTS // 2)
            if ids and (words > PACKED_WORDS or len(ids) + rows.num_rows > MOST_TEXTS):
                yield ids, np.concatenate(held), np.concatenate(codes), np.concatenate(owners)
                ids, held, codes, owners, words = [], [], [], [], 0
            code, owner = _transitions(s)
            mine = slice(*np.searchsorted(owner, (at, at + rows.num_rows)))
            codes.append(code[mine])
            owners.append(owner[mine] - at + len(ids))
            ids += rows["row"].to_pylist()
            held.append(rows["held_out"].to_numpy(zero_copy_only=False).astype(bool))
            words += len(codes[-1])
    if ids:
        yield ids, np.concatenate(held), np.concatenate(codes), np.concatenate(owners)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, held, code, owner in _packs(batches):
        code, n = np.unique(code[~held[owner]], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(n)], ["code", "n"])


def vocabulary(docs: DataFrame) -> Vocabulary:
    """Words of the texts of ``docs (row, text, held_out)`` that are not held out."""
    counts = stored(docs.mapInArrow(_count_words, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")), "word-counts")
    # Few rows, as counts that differ add up.
    spread = np.array(sorted((r["n"], r["rows"]) for r in counts.groupBy("n").agg(F.count("*").alias("rows")).collect()), np.int64).reshape(-1, 2)
    fits = spread[np.cumsum(spread[::-1, 1])[::-1] <= LISTED, 0]
    rows = counts.where(F.col("n") >= int(fits[0]) if len(fits) else F.lit(False)).toArrow()
    code, n = rows["code"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    order, end = np.argsort(code), counts.where(F.col("code") == END).first()
    return Vocabulary(code[order], n[order], end["n"] if end else 0, int((spread[:, 0] * spread[:, 1]).sum()), int(spread[:, 1].sum()))


# ----------------------------------------------- from texts to restaurants

def packed(v: Vocabulary, before: np.uint64, code: np.ndarray, text: np.ndarray, tasks: int) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
    """Words by the task of their context.  ``before``: the code ahead of the first; ``text``: twice the number of the text, plus 1 if it is held out.

    Every context is listed once with its number of pairs, every pair once with its number of texts.
    """
    every, at = np.unique(np.r_[before, code], return_inverse=True)
    key = np.sort((at[:-1].astype(np.uint64) << np.uint64(40)) | (at[1:].astype(np.uint64) << np.uint64(16)) | text.astype(np.uint64))
    begin = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    often, key = np.diff(np.r_[begin, len(key)]), key[begin]
    context, word = (key >> np.uint64(40)).astype(np.int64), (key >> np.uint64(16)).astype(np.int64) & 0xFFFFFF
    spread, large, place = mix(every + BASE), np.isin(every, v.large), places(v.listed, every)
    task = (np.where(large[context], mix(spread[context] ^ every[word]), spread[context]) % np.uint64(tasks)).astype(np.int64)
    order = np.argsort(task.astype(np.uint16) if tasks < 1 << 16 else task, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(task[order])) + 1):
        c, w = context[part], word[part]
        pair = np.flatnonzero(np.r_[True, (np.diff(c) != 0) | (np.diff(w) != 0)])
        first = np.flatnonzero(np.r_[True, np.diff(c[pair]) != 0])
        named = place[w[pair]]
        yield int(task[part[0]]), (
            every[c[pair[first]]], np.diff(np.r_[first, len(pair)]).astype(np.uint32), named.astype(np.uint32), every[w[pair]][named == len(v.listed)],
            np.diff(np.r_[pair, len(part)]).astype(np.uint32), (key[part] & np.uint64(0xFFFF)).astype(np.uint16), often[part].astype(np.uint32))


def _send(known, tasks: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Packed words of each task's texts, and once for each pack the texts themselves."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, (ids, held, code, owner) in enumerate(_packs(batches)):
            pack = TaskContext.get().partitionId() << 24 | number
            rows = [(pack % tasks, (ids, held, np.bincount(owner, minlength=len(ids))))]
            text = owner * 2 + held[owner]
            for at in range(0, len(code), PACKED_WORDS):
                here = slice(at, at + PACKED_WORDS)
                rows += packed(known.value, code[at - 1] if at else np.uint64(END), code[here], text[here], tasks)
            yield pa.RecordBatch.from_arrays([pa.array([t for t, _ in rows], pa.int32()), pa.array([pack] * len(rows), pa.int64()),
                                              pa.array([pickle.dumps(x, 5) for _, x in rows], pa.binary())], ["task", "pack", "packed"])
    return run


def opened(v: Vocabulary, chunks: list[tuple[np.ndarray, ...]]) -> tuple[Restaurants, np.ndarray]:
    """The restaurants of a task, and the pair behind each entry of the chunks."""
    before, pairs, word, other, texts, text, often = (np.concatenate(x) for x in zip(*chunks))
    code, context = np.unique(before, return_inverse=True)
    word, names = word.astype(np.int64), np.unique(other)
    word[word == len(v.listed)] += np.searchsorted(names, other)
    word |= np.repeat(context, pairs) << 32
    key, pair = np.unique(word, return_inverse=True)
    del word
    pair = np.repeat(pair.astype(np.int32), texts)
    n = np.bincount(pair, np.where(text & 1, 0, often), len(key)).astype(np.int64)
    of, word = key >> 32, key & 0xFFFFFFFF
    total = np.bincount(of, n, len(code))
    # Large contexts have their other words in other tasks.
    total = np.where(code == END, v.end, np.where(np.isin(code, v.large), np.r_[v.counts, 0][places(v.listed, code)], total))
    chance = mix(code[of] * BASE + np.r_[v.listed, names][word])
    return Restaurants(code, total, of, np.minimum(word, len(v.listed)), n, chance), pair


# ----------------------------------------------------------------- seating

@dataclass
class Floor:
    """What the sweeps of a task need: pairs that occur more than once, and counts of those that occur once."""

    large: np.ndarray
    single: np.ndarray
    served: np.ndarray
    of: np.ndarray
    word: np.ndarray
    n: np.ndarray
    key: np.ndarray
    counts: tuple[int, int]


def floor(v: Vocabulary, r: Restaurants) -> Floor:
    once, more = r.n == 1, r.n > 1
    return Floor(places(v.large, r.code), np.bincount(r.of[once], minlength=len(r.code)), np.bincount(r.word[once], minlength=len(v.listed) + 1).astype(np.int32),
                 r.of[more], r.word[more], r.n[more], r.key[more], (int(once.sum()), int((r.n == 2).sum())))


def seat(f: Floor, parent: Parent, d: float) -> tuple[np.ndarray, np.ndarray]:
    """Tables of each pair and of each context after a sweep.

    Everyone is seated twice: the number of tables that the first seating leaves draws new ones in the second.
    """
    tables = np.ones(len(f.n))
    known = f.large < len(parent.tables)
    for again in range(2):
        opened_ = f.single + np.bincount(f.of, tables, len(f.single))
        opened_[known] = parent.tables[f.large[known]]
        pull = (STRENGTH + d * opened_[f.of]) * parent.share[f.word]
        tables = seated(f.n, pull, d, mix(f.key + np.uint64(2 * parent.sweep + again)))
    opened_ = f.single + np.bincount(f.of, tables, len(f.single))
    if parent.after is not None:
        opened_[known] = parent.after[f.large[known]]
    return tables, opened_


def _sent(f: Floor, tables: np.ndarray, large: int) -> np.ndarray:
    """Tables by word, as the parent's customers, then tables of the large contexts."""
    own = f.single + np.bincount(f.of, tables, len(f.single))
    mine = f.large < large
    return np.r_[f.served + np.bincount(f.word, tables, len(f.served)), np.bincount(f.large[mine], own[mine], large)].astype(np.int64)


def parent_after(v: Vocabulary, sent: np.ndarray, sweep: int, d: float) -> Parent:
    """Seat the customers that all restaurants have sent to the parent."""
    sent, tables = sent[:len(v.listed) + 1], sent[len(v.listed) + 1:]
    others = v.words - len(v.listed)
    start = (STRENGTH + d * v.words) / (v.words + 1)
    # Each of the words that are not listed has about one table.
    upper = np.r_[seated(sent[:-1], np.full(len(v.listed), start), d, mix(v.listed + np.uint64(sweep))), min(others, sent[-1])]
    new = (STRENGTH + d * upper.sum()) / (v.words + 1)
    share = sent - d * upper + new
    share[-1] = (sent[-1] - d * upper[-1]) / (others + 1) + new
    return Parent(sweep, share / (STRENGTH + sent.sum()), tables.astype(np.float64))


def probabilities(v: Vocabulary, r: Restaurants, parents: list[Parent], d: float) -> np.ndarray:
    """Mean predictive probability of the second word of every pair after the first."""
    f, more, out = floor(v, r), r.n > 1, np.zeros(len(r.n))
    for parent in parents:
        seats, opened_ = seat(f, parent, d)
        tables = np.minimum(r.n, 1).astype(np.float64)
        tables[more] = seats
        out += r.n - d * tables + (STRENGTH + d * opened_)[r.of] * parent.share[r.word]
    return out / (len(parents) * (STRENGTH + r.total)[r.of])


# ------------------------------------------------------------------ scores

def train(v: Vocabulary, known, items: RDD) -> tuple[list[Parent], float]:
    """The samples of the parent restaurant, and the discount."""
    large = len(v.large)

    def open_(rows: Iterator) -> Iterator[Floor]:
        chunks = [x for x in (pickle.loads(r["packed"]) for r in rows) if len(x) > 3]
        if chunks:
            yield floor(known.value, opened(known.value, chunks)[0])

    def total(sent: Callable[[Floor], np.ndarray]) -> np.ndarray:
        nobody = np.zeros(len(v.listed) + 1 + large, np.int64)
        parts = floors.coalesce(-(-items.getNumPartitions() // TOGETHER)).mapPartitions(lambda some: [sum(map(sent, some), nobody)])
        return parts.treeReduce(np.add)

    floors = items.mapPartitions(open_).persist(StorageLevel.DISK_ONLY)
    ones, twos = (sum(x) for x in zip(*floors.map(lambda f: f.counts).collect()))
    d = discount(ones, twos)
    parent = parent_after(v, total(lambda f: _sent(f, np.ones(len(f.n)), large)), 0, d)
    samples = []
    for sweep in range(BURN_IN + SAMPLES):
        now = items.context.broadcast(parent)
        after = parent_after(v, total(lambda f, now=now: _sent(f, seat(f, now.value, d)[0], large)), sweep + 1, d)
        if sweep >= BURN_IN:
            samples.append(replace(parent, after=after.tables))
        parent = after
    floors.unpersist()
    return samples, d


def _score(known, samples, d: float) -> Callable[[Iterator], Iterator[tuple[int, tuple]]]:
    """Sums over the pairs of one task, for each pack of texts; and the texts."""
    def run(rows: Iterator) -> Iterator[tuple[int, tuple]]:
        v, packs, chunks = known.value, [], []
        for r in rows:
            x = pickle.loads(r["packed"])
            if len(x) == 3:
                yield r["pack"], x
            else:
                packs.append(r["pack"])
                chunks.append(x)
        if not chunks:
            return
        r, pair = opened(v, chunks)
        value = np.log10(probabilities(v, r, samples.value, d))
        base = np.where(r.code == END, 0, v.base(r.total))
        seen = (r.code != END) & (r.total > 0)
        at = 0
        for pack, (*_, text, often) in zip(packs, chunks):
            mine = pair[at:at + len(text)]
            at += len(text)
            text, context = text >> 1, r.of[mine]
            yield pack, (np.bincount(text, often * seen[context]).astype(np.uint32), np.bincount(text, often * base[context]),
                         np.bincount(text, often * value[mine]).astype(np.float32), None)
    return run


def _texts(v: Vocabulary) -> Callable[[tuple[int, Iterable[tuple]]], Iterator[tuple]]:
    """Rows of a pack of texts from the sums of all tasks.  The end of a text is a word that no context stands for."""
    def run(group: tuple[int, Iterable[tuple]]) -> Iterator[tuple]:
        parts = sorted(group[1], key=len)
        ids, held, tokens = parts[0]
        known, base, score = (np.zeros(len(ids)) for _ in range(3))
        # Sums of floating-point numbers depend on their order.
        for part in sorted(parts[1:], key=lambda p: (len(p[1]), p[1].sum(), p[2].sum())):
            for total, x in zip((known, base, score), part):
                total[:len(x)] += x
        known, base = known + (v.end > 0), base + v.base(np.array(v.end))
        yield from zip(ids, held.tolist(), tokens.tolist(), known.astype(np.int64).tolist(), base.tolist(), score.tolist())
    return run


def score_documents(docs: DataFrame, folds: int = 5, held_out_fold: int = 1) -> DataFrame:
    """Scores of every row of ``docs (doc_id, text)``, by a model of the rows that are not held out.

    A row is held out if the CRC-32 of its doc_id leaves ``held_out_fold`` when divided by
    ``folds``.  n_tokens counts the words and the end of the text; n_known those seen in training.
    base_score is the log10 probability under smoothed word frequencies, score that of the model.
    Null texts count as empty.  Rows that repeat a doc_id have a score each.
    """
    spark = docs.sparkSession
    fold = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == held_out_fold, F.lit(False))
    rows = docs.select(F.col("doc_id").cast("long").alias("row"), "text", fold.alias("held_out"))
    v = vocabulary(rows)
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    tasks = max(1, round(v.tokens * folds / (folds - 1) / TASK_WORDS))
    known = spark.sparkContext.broadcast(v)
    # All jobs read the same shuffle, so texts are packed once.
    items = rows.mapInArrow(_send(known, tasks), "task int, pack long, packed binary").repartitionById(tasks, "task").rdd
    samples, d = train(v, known, items) if v.tokens else ([], 0.0)
    sums = items.mapPartitions(_score(known, spark.sparkContext.broadcast(samples), d)).groupByKey(tasks)
    scored = spark.createDataFrame(sums.flatMap(_texts(v)), schema, verifySchema=False)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(v.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document."""
    return score_documents(documents(spark, tables_dir))
