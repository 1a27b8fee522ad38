"""Merkle manifest of a dataset, and proofs that single documents belong to it.

The documents of each language form a tree in order of their doc_id, and the roots of these trees
form the top tree.  A proof lists the digests beside the path from a document to the root, so that
whoever knows the root can check one document without the others.

Proofs are made for whole blocks of neighbouring documents.  Each block works out which nodes its
documents need and cannot derive from each other, fetches these once, derives the nodes between and
writes out the proof of each document (an octopus multiproof).  No task holds more than a block.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from healthsift.llm.tables import stored

ARITY = 8
# A block holds ARITY**BLOCK_LEVELS neighbouring nodes.
BLOCK_LEVELS = 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
TOP = ""
NODES = "tree string, level int, index long, digest string"
PROOF = "array<struct<left: string, right: string>>"


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a document's fields, each with its length; ``changed`` replaces fields by name."""
    def part(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(part, FIELDS)), 256)


def tree_name(lang: Column) -> Column:
    """Names sort like the languages, null first, and differ from TOP."""
    return F.coalesce(F.concat(F.lit("="), lang), F.lit("-"))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)


def _ordered(rows: DataFrame, *by: str) -> DataFrame:
    """``rows`` sorted by tree and ``by`` over all partitions; place tells the partition and the row in it."""
    return stored(rows.repartitionByRange("tree", *by).sortWithinPartitions("tree", *by)
                  .withColumn("place", F.monotonically_increasing_id()), "ordered-leaves")


def _slices(ordered: DataFrame) -> DataFrame:
    """What each partition holds of a tree: its first place, the leaves before it, and the tree's size."""
    tree = Window.partitionBy("tree")
    return (ordered.groupBy("tree", F.shiftright("place", 33).alias("slice")).agg(F.min("place").alias("begin"), F.count("*").alias("n"))
            .select("tree", "slice", "begin", (F.sum("n").over(tree.orderBy("slice")) - F.col("n")).alias("before"), F.sum("n").over(tree).alias("size")))


def _numbered(ordered: DataFrame, slices: DataFrame) -> DataFrame:
    """Every leaf with its index in its tree, and the other columns of its slice."""
    return (ordered.withColumn("slice", F.shiftright("place", 33)).join(slices, ["tree", "slice"])
            .withColumn("index", F.col("before") + F.col("place") - F.col("begin")).drop("slice", "place", "begin", "before"))


def digest_of(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def parents(n: int) -> int:
    return -(-n // ARITY)


def _grow(level: int, levels: int) -> Callable[[pa.Table], pa.Table]:
    """All nodes above a block of neighbours on ``level``, up to ``levels`` higher or the root."""
    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("index")
        tree, index, width = block["tree"][0].as_py(), block["index"][0].as_py(), block["size"][0].as_py()
        for _ in range(level):
            width = parents(width)
        nodes, out = block["digest"].to_pylist(), []
        for above in range(level + 1, level + 1 + levels):
            if width == 1:
                break
            nodes = [digest_of(nodes[i:i + ARITY]) for i in range(0, len(nodes), ARITY)]
            index, width = index // ARITY, parents(width)
            out += [(tree, above, index + i, node, block["size"][0].as_py()) for i, node in enumerate(nodes)]
        return pa.table([pa.array(x, t) for x, t in zip(list(zip(*out)) or [()] * 5, (pa.string(), pa.int32(), pa.int64(), pa.string(), pa.int64()))],
                        ["tree", "level", "index", "digest", "size"])
    return run


def tree_nodes(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``(tree, level, index, digest, size)`` of all nodes over ``leaves (tree, index, size, digest)``, which are level 0."""
    every = layer = leaves.select("tree", F.lit(0).alias("level"), "index", "digest", "size")
    largest, level = leaves.agg(F.max("size")).first()[0] or 0, 0
    while largest > ARITY ** level:
        grown = layer.groupBy("tree", F.floor(F.col("index") / ARITY ** block_levels)).applyInArrow(_grow(level, block_levels), NODES + ", size long")
        grown, level = stored(grown, "nodes"), level + block_levels
        every, layer = every.union(grown), grown.where((F.col("level") == level) & (F.col("size") > ARITY ** level))
    return every


def missing(index: np.ndarray, size: int) -> list[tuple[int, np.ndarray]]:
    """Nodes, by level, that lead from some leaves of a tree to its root and cannot be derived from these leaves."""
    known, out = np.unique(index), []
    while size > 1:
        above = np.unique(known // ARITY)
        run = (above[:, None] * ARITY + np.arange(ARITY)).ravel()
        out.append((len(out), np.setdiff1d(run[run < size], known)))
        known, size = above, parents(size)
    return out


def _wanted(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
    """Coordinates of the nodes that the proofs of a block need from elsewhere."""
    tree, number = (x.as_py() for x in key)
    one = {c: block[c][0].as_py() for c in ("size", "top_index", "top_size")}
    found = [(of, level, i) for of, nodes in ((tree, missing(block["index"].to_numpy(), one["size"])), (TOP, missing(np.array([one["top_index"]]), one["top_size"])))
             for level, index in nodes for i in index.tolist()]
    of, level, index = zip(*found) if found else ((), (), ())
    return pa.table({"block_tree": pa.array([tree] * len(of), pa.string()), "block": pa.array([number] * len(of), pa.int64()), "tree": pa.array(of, pa.string()),
                     "level": pa.array(level, pa.int32()), "index": pa.array(index, pa.int64())})


def _climb(nodes: dict[int, str], fetched: dict[tuple[int, int], str], size: int) -> list[dict[int, str]]:
    """Known nodes of each level, the last of which is the root."""
    levels = []
    while size > 1:
        every = nodes | {i: digest for (level, i), digest in fetched.items() if level == len(levels)}
        levels.append(every)
        nodes = {p: digest_of([every[i] for i in range(p * ARITY, min(size, (p + 1) * ARITY))]) for p in {i // ARITY for i in nodes}}
        size = parents(size)
    return [*levels, nodes]


def _beside(levels: list[dict[int, str]], index: int, known: dict[tuple[int, int], list[tuple[str, str]]], level: int = 0) -> list[tuple[str, str]]:
    """Digests left and right of the path from a node to the root; ``known`` keeps those of inner nodes."""
    if level == len(levels) - 1:
        return []
    if (level, index) not in known:
        nodes, begin = levels[level], index - index % ARITY
        sides = ("".join(nodes.get(i, "") for i in span) for span in (range(begin, index), range(index + 1, begin + ARITY)))
        known[level, index] = [tuple(sides), *_beside(levels, index // ARITY, known, level + 1)]
    return known[level, index]


def _expand(block: pa.Table, fetched: pa.Table) -> pa.Table:
    """The leaves of a block with the roots above them and their proofs."""
    if not block.num_rows:
        return block
    index = block["index"].to_pylist()
    size, top_index, top_size = (block[c][0].as_py() for c in ("size", "top_index", "top_size"))
    own, top = {}, {}
    for tree, level, i, digest in zip(*(fetched[c].to_pylist() for c in ("tree", "level", "index", "digest"))):
        (top if tree == TOP else own)[level, i] = digest
    levels = _climb(dict(zip(index, block["leaf"].to_pylist())), own, size)
    subroot = levels[-1][0]
    above = _climb({top_index: subroot}, top, top_size)
    rest, known = _beside(above, top_index, {}), {}
    proofs = [_beside(levels, i, known) + rest for i in index]
    flat = [x for proof in proofs for x in proof]
    sides = pa.StructArray.from_arrays([pa.array([x[k] for x in flat], pa.string()) for k in (0, 1)], ["left", "right"])
    offsets = pa.array(np.r_[0, np.cumsum([len(p) for p in proofs])].astype(np.int32))
    block = block.drop_columns(["index", "size", "top_index", "top_size", "block_tree", "block"])
    for name, column in (("subroot", pa.array([subroot] * len(index))), ("root", pa.array([above[-1][0]] * len(index))),
                         ("proof", pa.ListArray.from_arrays(offsets, sides))):
        block = block.append_column(name, column)
    return block


def build(docs: DataFrame, received: Column | None = None, block_levels: int = BLOCK_LEVELS) -> tuple[DataFrame, DataFrame]:
    """The stored leaves of ``docs`` and all nodes above them.

    received: digest of a copy of each document, which is kept beside its leaf.
    """
    leaves = docs.select(tree_name(F.col("lang")).alias("tree"), F.col("doc_id").cast("long"), leaf_digest().alias("leaf"),
                         (F.lit(None).cast("string") if received is None else received).alias("received"))
    ordered = _ordered(stored(leaves, "leaf-digests"), "doc_id", "leaf")
    slices = stored(_slices(ordered), "slices")
    trees = _ordered(slices.select(F.lit(TOP).alias("tree"), F.col("tree").alias("name")).distinct(), "name")
    trees = stored(_numbered(trees, _slices(trees)).select(F.col("name").alias("tree"), F.col("index").alias("top_index"), F.col("size").alias("top_size")), "trees")
    leaves = stored(_numbered(ordered, slices.join(trees, "tree")), "leaves")
    nodes = tree_nodes(leaves.withColumnRenamed("leaf", "digest"), block_levels)
    subroots = nodes.where((F.col("index") == 0) & ((F.col("level") == 0) & (F.col("size") == 1) | (F.lit(ARITY) ** F.col("level") >= F.col("size"))
                                                    & (F.lit(ARITY) ** (F.col("level") - 1) < F.col("size"))))
    top = stored(subroots.join(trees, "tree").select(F.lit(TOP).alias("tree"), F.col("top_index").alias("index"), F.col("top_size").alias("size"), "digest"), "subroots")
    return leaves, nodes.union(tree_nodes(top, block_levels)).drop("size")


def prove(leaves: DataFrame, nodes: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``(doc_id, leaf, received, subroot, root, proof)`` of ``leaves``: all that ``build`` returned, or some of them."""
    keys = F.col("tree").alias("block_tree"), F.floor(F.col("index") / ARITY ** block_levels).alias("block")
    blocks = leaves.select(*keys, "index", "size", "top_index", "top_size")
    wanted = stored(blocks.groupBy("block_tree", "block").applyInArrow(_wanted, "block_tree string, block long, tree string, level int, index long"), "wanted-nodes")
    # Whole blocks derive their lower nodes, so the many nodes below the lowest wanted one are not read.
    lowest = wanted.where(F.col("tree") != TOP).agg(F.min("level")).first()[0]
    near_top = F.col("tree") == TOP
    nodes = nodes.where(near_top if lowest is None else near_top | (F.col("level") >= lowest))
    fetched = wanted.join(nodes, ["tree", "level", "index"]).select("block_tree", "block", "tree", "level", "index", "digest")
    rows = leaves.select("doc_id", "leaf", "received", *keys, "index", "size", "top_index", "top_size")
    return rows.groupBy("block_tree", "block").cogroup(fetched.groupBy("block_tree", "block")).applyInArrow(
        _expand, f"doc_id long, leaf string, received string, subroot string, root string, proof {PROOF}")


def check_copies(docs: DataFrame, received_text: str, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Check a received copy of every document against the manifest of the originals.

    docs: documents with one more column, named by ``received_text``: the text of the copy.  Returns
    ``(doc_id, leaf, subroot, root, proof, folded_root, verified)`` for every row; verified tells
    whether the copy, with the proof of the original, leads to the root.

    Null fields differ from empty ones.  Rows that repeat a doc_id are leaves of their own, in order
    of their digests; rows without one come first.  An empty table has no root and returns no rows.
    """
    leaves, nodes = build(docs, leaf_digest(text=F.col(received_text)), block_levels)
    folded = folded_root(F.col("received"), F.col("proof"))
    return (prove(leaves, nodes, block_levels).withColumn("folded_root", folded).withColumn("verified", F.col("folded_root") == F.col("root"))
            .drop("received"))
