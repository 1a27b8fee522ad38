"""The Merkle manifest against a plain statement of its rules."""

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from healthsift.llm import manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in ("doc_id", "source", "lang", "n_chars", "text")))


def proofs(leaves):
    """Root, and for each leaf the runs around its path."""
    level, paths, at = list(leaves), [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        for path, i in zip(paths, at):
            run = level[i - i % 8:i - i % 8 + 8]
            path.append(("".join(run[:i % 8]), "".join(run[i % 8 + 1:])))
        level, at = [digest("".join(level[i:i + 8])) for i in range(0, len(level), 8)], [i // 8 for i in at]
    return level[0], paths


def expected(rows):
    rows = sorted(rows, key=lambda r: (r["lang"] is not None, (r["lang"] or "").encode(), r["doc_id"] is not None, r["doc_id"] or 0, leaf(r)))
    trees = [list(g) for _, g in groupby(rows, key=lambda r: r["lang"])]
    below = [proofs([leaf(r) for r in tree]) for tree in trees]
    root, above = proofs([subroot for subroot, _ in below])
    return sorted((str(r["doc_id"]), leaf(r), subroot, root, path + over)
                  for tree, (subroot, paths), over in zip(trees, below, above) for r, path in zip(tree, paths))


def rows(n):
    langs = ["en", "en", "en", "de", None, "", "é"]
    made = [{"doc_id": i * 7 % n, "text": [None, "", "Ünï \n text", "A" * 3000, f"Text {i}"][i % 5], "lang": langs[i % 7] if i else "alone",
             "source": ["a", None][i % 2], "n_chars": [i, None][i % 3 == 0], "leaf": "clash", "size": i, "tree": None} for i in range(n)]
    return [*made, {**made[3]}, {**made[3], "text": "other"}, {**made[4], "doc_id": None}] if n else []


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string, size long, tree string"


@pytest.mark.parametrize("n,block_levels", [(700, 1), (700, 2), (90, 4), (1, 4)])
def test_proofs_equal_a_plain_tree(spark, n, block_levels):
    made = rows(n) if n > 4 else rows(5)[:1]
    docs = spark.createDataFrame([[r[c] for c in ("doc_id", "text", "lang", "source", "n_chars", "leaf", "size", "tree")] for r in made], SCHEMA).repartition(5)
    got = manifest.check_copies(docs.withColumn("copy", F.lower("text")), "copy", block_levels).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, [tuple(x) for x in r.proof]) for r in got) == expected(made)
    changed = {leaf(r) for r in made if r["text"] and r["text"].lower() != r["text"]}
    assert all(r.verified == (r.leaf not in changed) and (r.folded_root == r.root) == r.verified for r in got)


def test_some_documents_can_be_proved_alone(spark):
    made = rows(300)
    docs = spark.createDataFrame([[r[c] for c in ("doc_id", "text", "lang", "source", "n_chars", "leaf", "size", "tree")] for r in made], SCHEMA)
    leaves, nodes = manifest.build(docs, block_levels=2)
    got = manifest.prove(leaves.where("doc_id % 11 = 0"), nodes, 2).withColumn("folded", manifest.folded_root(F.col("leaf"), F.col("proof"))).collect()
    want = [x for x in expected(made) if x[0] != "None" and int(x[0]) % 11 == 0]
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, [tuple(x) for x in r.proof]) for r in got) == want
    assert got and all(r.folded == r.root for r in got)


def test_no_documents_have_no_manifest(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert manifest.check_copies(docs.withColumn("copy", F.col("text")), "copy").collect() == []
