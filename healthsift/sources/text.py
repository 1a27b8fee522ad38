"""Unquoted tab-separated text, the exchange format of the original exports.

Fields are joined with a tab and never quoted or escaped; an empty field
reads back as null.  Unquoted text cannot carry tabs or line breaks inside
a field, and it cannot tell an empty string from null, so Parquet is the
better format between stages.  ``write_tsv_with_schema`` adds a sidecar
with column names and types so a reader needs nothing else.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMA_SIDECAR = "_schema"


def split_tab_fields(line: Column, n_fields: int) -> list[Column]:
    """The first ``n_fields`` tab-separated fields of ``line``; empty is null.

    The last field stops at the next tab, so extra trailing fields are
    dropped.  A line without a tab is a single field.
    """
    parts = F.split(line, "\t", n_fields + 1)
    return [F.nullif(F.get(parts, i), F.lit("")) for i in range(n_fields)]


def read_report_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split ``id<TAB>val`` lines into ``(id, val)``, one row per line."""
    id_, val = split_tab_fields(F.col(line_col), 2)
    return lines.select(id_.alias("id"), val.alias("val"))


def _field_text(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    return c.cast("string")


def tsv_lines(df: DataFrame) -> DataFrame:
    """One ``value`` string per row: fields joined by tabs, null as empty."""
    fields = [F.coalesce(_field_text(f), F.lit("")) for f in df.schema.fields]
    return df.select(F.concat_ws("\t", *fields).alias("value"))


def write_tsv(df: DataFrame, path: str, compression: str | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` as unquoted tab-separated text, optionally compressed."""
    writer = tsv_lines(df).write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def write_tsv_with_schema(df: DataFrame, path: str, compression: str | None = None) -> None:
    """``write_tsv`` plus a one-line schema sidecar below ``path/_schema``.

    Spark skips paths starting with ``_`` when reading the data files, so
    the sidecar never mixes with the rows.
    """
    write_tsv(df, path, compression)
    spark = df.sparkSession
    spark.createDataFrame([(df.schema.json(),)], "value string").coalesce(1) \
        .write.mode("overwrite").text(f"{path}/{SCHEMA_SIDECAR}")


def read_tsv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read unquoted tab-separated text with a declared schema.

    Fields beyond the schema are ignored, missing or empty ones are null and
    each field is cast to its declared type.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    names = [f.name for f in schema.fields]
    fields = split_tab_fields(F.col("value"), len(names))
    cols = []
    for f, c in zip(schema.fields, fields):
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.from_json(c, f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(c.alias(f.name))
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    return spark.read.text(path).select(*cols)


def read_schema_sidecar(spark: SparkSession, path: str) -> T.StructType:
    """The schema stored next to a ``write_tsv_with_schema`` output."""
    row = spark.read.text(f"{path}/{SCHEMA_SIDECAR}").first()
    return T.StructType.fromJson(json.loads(row["value"]))


def read_tsv_with_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read text written by ``write_tsv_with_schema`` using its sidecar alone."""
    return read_tsv(spark, path, read_schema_sidecar(spark, path))
