"""Tables shared by the operators: reading inputs, storing intermediate results, joining on hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthsift.session import run_dir


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result below the shared folder and read it back.

    Work behind it is done once, survives the loss of executors, and joins to it start with a plain
    scan on this side, so that adaptive execution can split their hot keys.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the documents whose doc_id is in ``ids``; rows without a doc_id stay.

    The join moves texts, so it is a sort-merge join at every size: time and disk then grow evenly.
    """
    return docs.join(stored(ids, "left-out").hint("merge"), "doc_id", "left_anti").select(docs.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` of the nodes in ``edges (a, b)``: the smallest node each is linked to.

    Every round each node takes the smallest label among its neighbours and then that label's own
    label, so the number of rounds grows with the logarithm of the longest path.  It ends when no
    label changes.  Labels stay in stored tables; only a flag reaches the driver program.
    """
    both = edges.where("a <> b")
    both = stored(both.union(both.select(F.col("b"), F.col("a"))).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component")), "labels")
    while True:
        offered = (both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node"))
                   .agg(F.min("component").alias("offered")))
        nearer = stored(labels.join(offered, "node").select(
            "node", F.least("component", "offered").alias("step"), F.col("component").alias("before")), "offers")
        onward = nearer.select(F.col("node").alias("step"), F.col("step").alias("further"))
        after = stored(nearer.join(onward, "step").select("node", F.col("further").alias("component"),
                                                          (F.col("further") < F.col("before")).alias("changed")), "labels")
        labels = after.select("node", "component")
        if after.where("changed").isEmpty():
            return labels
