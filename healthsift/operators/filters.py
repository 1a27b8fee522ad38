"""Row filters between extraction and selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_dedupable(meta: DataFrame) -> DataFrame:
    """Valid version 2 rows whose anchor checksum is a 40-character SHA-1."""
    return meta.where(F.col("valid") & (F.col("version") == 2) & (F.length("checksum") == 40))


def filter_anchored(meta: DataFrame) -> DataFrame:
    """Valid rows that found an anchor day."""
    return meta.where(F.col("valid") & (F.col("chosen_date") != ""))


def filter_with_sessions(hashes: DataFrame) -> DataFrame:
    """Valid rows with at least one session day."""
    return hashes.where(F.col("valid") & (F.col("ndays_with_session_data") > 0))


def limit_rows(df: DataFrame, n: int, order_col: str = "id") -> DataFrame:
    """The first ``n`` rows by ``order_col``: a repeatable trial subset.

    Planned as a top-k: each task keeps its own first ``n`` rows before a
    single merge, so no task sorts the whole input.
    """
    return df.orderBy(order_col).limit(n)
