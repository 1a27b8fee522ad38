"""From raw documents to a training mix, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is written and read
again as the documents of the next one.  All but the last return the columns of ``documents``.
``tables_dir`` also holds ``labels.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthsift.llm import decontamination, line_dedup, mixing, near_duplicates, quality_rules
from healthsift.llm.tables import documents, stored


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without runs of lines that an earlier one already has."""
    cleaned = line_dedup.remove_repeated_lines(docs).drop("n_lines", "n_removed")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.keep_first_of_class(docs)


def test_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.remove_leaked(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Blocks of text, with the sources mixed by weight."""
    return mixing.mixed_blocks(docs)


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near duplicates", near_copies),
    ("decontamination", test_items),
    ("source mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents in ``tables_dir``, after every stage."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
