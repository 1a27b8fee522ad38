"""Periodic runs against a search of every period and place."""

import random
import re

import numpy as np

from healthsift.llm import periodic_runs


def brute_force(words):
    """Every maximal stretch of some period, under its smallest one."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            if words[i] != words[i + p]:
                i += 1
                continue
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(12, 2 * p):
                found.setdefault((i, j + p), p)
            i = j
    return sorted((i, j - i, p) for (i, j), p in found.items())


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_texts():
    rng = random.Random(5)
    texts = [None, "", " \n\t", "one", "a " * 11, "a " * 12, "a\n" * 5000, "é ü " * 60, "a b " * 5 + "a", "a b " * 6 + "c " + "a b " * 6]
    for k in range(150):
        words = []
        while len(words) < rng.choice([20, 60, 400]):
            piece = [rng.choice("abcdefgh"[:rng.choice([2, 3, 8])]) for _ in range(rng.randint(1, 30))]
            words += piece * rng.choice([1, 1, 2, 3, 7]) + piece[:rng.randint(0, len(piece))]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    fibonacci = ["a", "b"]
    for _ in range(13):
        fibonacci.append(" ".join(fibonacci[:-3:-1]))
    return [*texts, fibonacci[-1]]


def test_runs_and_collapsed_texts(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)] + [(1, "a " * 20, 1, "x"), (None, "a " * 20, 1, "x")],
                                 "doc_id long, text string, n_words long, runs string").repartition(3)
    got = sorted((str(r.doc_id), r.n_words, [tuple(x) for x in r.runs], r.text) for r in periodic_runs.collapse_runs(docs).collect())
    want = []
    for i, t in [*enumerate(texts), (1, "a " * 20), (None, "a " * 20)]:
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        runs = brute_force(words)
        want.append((str(i), len(words), runs, collapsed(words, runs)))
    assert got == sorted(want)
    assert sum(len(x[2]) for x in got) > 300


def test_extensions_equal_a_direct_comparison():
    rng = np.random.default_rng(3)
    middle = np.concatenate([np.tile(rng.integers(0, 3, n), k) for n, k in ((5, 40), (1, 90), (300, 1), (37, 6), (2, 55))])
    name = np.r_[98, middle, 99].astype(np.uint64)
    grammar = periodic_runs.Grammar(name)
    a, b = rng.integers(1, len(name) - 1, (2, 3000))
    a, b = a[a != b], b[a != b]
    for step in (1, -1):
        want = []
        for i, j in zip(a.tolist(), b.tolist()):
            n = 0
            while name[i + step * n] == name[j + step * n]:
                n += 1
            want.append(n)
        assert grammar.extension(a, b, step).tolist() == want


def test_no_documents(no_docs):
    assert periodic_runs.collapse_runs(no_docs).collect() == []
