"""Approximate nearest neighbours by largest inner product.

The vectors are dealt into shards of bounded size.  One task builds a shard's graph
(``neighbour_graph``) and leads all queries through it; the best candidates of all shards are the
result.  A query costs about as much in a large shard as in a small one, so raise ``shard_rows`` on
large tables as far as the memory of a task allows: the number of searches is queries times shards.

Equal vectors are one place in the graph, which carries as many of their ids as a result can need.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from healthsift.llm import neighbour_graph
from healthsift.llm.tables import stored

SHARD_ROWS = 10_000


def usable(vectors: DataFrame) -> DataFrame:
    """One vector for each vec_id, without those that are null, zero or hold a component that is null or not finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)))
    return kept.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding"))


def distinct_vectors(vectors: DataFrame, ids: int) -> DataFrame:
    """``(embedding, ids)``: every distinct vector with its smallest ids."""
    same = Window.partitionBy("embedding").orderBy("vec_id")
    return (vectors.withColumn("rank", F.row_number().over(same)).where(F.col("rank") <= ids)
            .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))


def _matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


class Shard:
    """Vectors of one length, their ids and their graph.

    The graph works on unit vectors.  One more component fills all vectors up to the same length; it
    is 0 in queries, so inner products keep their order.
    """

    def __init__(self, embedding: pa.ListArray, ids: pa.ListArray):
        self.vectors, self.ids = _matrix(embedding), ids.flatten().to_numpy()
        self.first = np.r_[0, np.cumsum(ids.value_lengths().to_numpy())]
        # Largest components go first, so that squares stay in range.
        scaled = self.vectors / np.abs(self.vectors).max()
        squares = (scaled ** 2).sum(axis=1)
        self.units = (np.c_[scaled, np.sqrt(squares.max() - squares)] / np.sqrt(squares.max())).astype(np.float32)
        self.edges, self.entry = neighbour_graph.build(self.units)

    def search(self, query_id: np.ndarray, wanted: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """``(query_id, vec_id, score)`` of the ``k`` nearest vectors found for each query."""
        units = wanted / np.abs(wanted).max(axis=1, keepdims=True)
        units = np.c_[units / np.linalg.norm(units, axis=1, keepdims=True), np.zeros(len(units))].astype(np.float32)
        beam = max(k, min(neighbour_graph.SEARCH_BEAM, len(self.vectors)))
        place, _, _ = neighbour_graph.beam_search(self.units, self.edges, units, self.entry, beam)
        query, column = np.nonzero(place >= 0)
        place = place[query, column]
        score = np.einsum("ij,ij->i", self.vectors[place], wanted[query])
        # Every vector found stands for all of its ids.
        copies = np.diff(self.first)[place]
        vec_id = self.ids[np.repeat(self.first[place] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())]
        query, score = np.repeat(query, copies), np.repeat(score, copies)
        others = vec_id != query_id[query]
        query, score, vec_id = query[others], score[others], vec_id[others]
        order = np.lexsort((vec_id, -score, query))
        query, score, vec_id = query[order], score[order], vec_id[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        return query_id[query[best]], vec_id[best], score[best]


def _shards(rows: pa.Table) -> dict[int, Shard]:
    """A shard for each length of vectors."""
    rows = rows.combine_chunks()
    embedding, ids = (rows[c].chunk(0) for c in ("embedding", "ids"))
    length = embedding.value_lengths().to_numpy()
    return {int(n): Shard(*(x.take(pa.array(np.flatnonzero(length == n))) for x in (embedding, ids))) for n in np.unique(length)}


def _search(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Search shard by shard: its vectors come first, then the queries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows, shards = None, [], {}
        for batch in batches:
            key = np.stack([batch["shard"].to_numpy(), batch["query_id"].is_valid().to_numpy(zero_copy_only=False)])
            cuts = np.r_[0, np.flatnonzero((np.diff(key) != 0).any(axis=0)) + 1, batch.num_rows]
            for begin, end in zip(cuts[:-1], cuts[1:]):
                part, (shard, asks) = batch.slice(begin, end - begin), key[:, begin]
                if shard != current:
                    current, rows, shards = shard, [], {}
                if not asks:
                    rows.append(part)
                    continue
                if rows:
                    shards, rows = _shards(pa.Table.from_batches(rows)), []
                for at in range(0, part.num_rows, neighbour_graph.BATCH):
                    some = part.slice(at, neighbour_graph.BATCH)
                    length = some["embedding"].value_lengths().to_numpy()
                    for n in set(length.tolist()) & shards.keys():
                        mine = some.take(pa.array(np.flatnonzero(length == n)))
                        found = shards[n].search(mine["query_id"].to_numpy(), _matrix(mine["embedding"]), k)
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])
    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors with the largest inner products found for each query.

    vectors and queries: ``(vec_id, embedding)``.  The vector with the query's own id is left out;
    ties go to the smaller vec_id.  Vectors that are null, empty, zero or hold a component that is
    null or not finite take no part, nor do rows without a vec_id.  Of rows that repeat a vec_id, the
    smallest vector counts.  Only vectors of one length are compared with each other.
    """
    index = stored(distinct_vectors(usable(vectors), k + 1), "distinct-vectors")
    shards = -(-index.count() // shard_rows)
    if not shards:
        shards = 1
    own = index.select((F.monotonically_increasing_id() % shards).cast("int").alias("shard"), F.lit(None).cast("long").alias("query_id"), "embedding", "ids")
    asked = usable(queries).select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.col("vec_id").alias("query_id"), "embedding",
                                   F.lit(None).cast("array<long>").alias("ids"))
    found = (own.union(asked).repartitionById(shards, "shard").sortWithinPartitions("shard", "query_id")
             .mapInArrow(_search(k), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_of_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose vec_id is divisible by 20."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
