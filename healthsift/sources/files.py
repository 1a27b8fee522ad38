"""Parquet and SequenceFile access."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from healthsift.schemas import RAW_PAIR_SCHEMA

MIB = 1024 * 1024


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back.

    Used before a table feeds several branches of one plan, so that its
    extraction runs once, and to cut lineage: a lost executor re-reads the
    table instead of re-parsing the payloads.
    """
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def read_parquet(spark: SparkSession, path: str, names: list[str] | None = None) -> DataFrame:
    """Full Parquet scan, optionally renaming the columns by position."""
    df = spark.read.parquet(path)
    return df.toDF(*names) if names else df


def read_parquet_columns(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Scan only ``columns`` (column pruning reaches the Parquet reader).

    A name written by a nesting tool such as ``t::valid`` is accepted and
    matched to ``valid``.
    """
    wanted = [c.split("::")[-1] for c in columns]
    return spark.read.parquet(path).select(*wanted)


def write_parquet(df: DataFrame, path: str, block_size: int = 128 * MIB, page_size: int = 1 * MIB,
                  mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Snappy Parquet with dictionary encoding and the given row-group/page sizes."""
    writer = (df.write.mode(mode)
              .option("compression", "snappy")
              .option("parquet.block.size", str(block_size))
              .option("parquet.page.size", str(page_size))
              .option("parquet.enable.dictionary", "true"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """Read ``<Text, Text>`` SequenceFiles as ``(id, val)``.

    SequenceFiles have no DataFrame reader, so this is the one place that
    starts from an RDD; the records become a DataFrame straight away.
    """
    rdd = spark.sparkContext.sequenceFile(
        path, "org.apache.hadoop.io.Text", "org.apache.hadoop.io.Text")
    return spark.createDataFrame(rdd, RAW_PAIR_SCHEMA)


def write_sequence_file(df: DataFrame, path: str) -> None:
    """Write ``(id, val)`` rows as ``<Text, Text>`` SequenceFiles."""
    df.select("id", "val").rdd.map(tuple).saveAsSequenceFile(path)


def convert_sequence_files(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Convert an archive of SequenceFiles to Parquet once, so that later jobs read columns instead of records."""
    return materialize(read_sequence_file(spark, source), target)
