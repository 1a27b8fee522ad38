"""Snapshots of a wide-column store dump: one row per stored cell version."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMN = "data:json"


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)


def cells_in_range(cells: DataFrame, min_ts, max_ts, column: str = REPORT_COLUMN,
                   key_col: str = "row_key", ts_col: str = "ts", value_col: str = "value") -> DataFrame:
    """Cells of one column written in ``[min_ts, max_ts)``.

    Both predicates are plain comparisons on stored columns, so they reach
    the Parquet scan as pushed filters (and prune date partitions when the
    store is partitioned by write day).
    """
    cond = (F.col(ts_col) >= _ts(min_ts)) & (F.col(ts_col) < _ts(max_ts))
    if column is not None and "column" in cells.columns:
        cond = cond & (F.col("column") == column)
    return cells.where(cond).select(
        F.col(key_col).alias("row_key"), F.col(ts_col).alias("ts"), F.col(value_col).alias("value"))


def newest_per_key(cells: DataFrame) -> DataFrame:
    """Newest version per row key: greatest ts, then greatest value (null lowest).

    ``max`` over a ``(ts, value)`` struct is an ordinary aggregate, so each
    map task first reduces its own cells per key before anything is
    shuffled; a row key stuck re-writing itself costs one row per task.
    """
    newest = F.max(F.struct(F.col("ts").alias("ts"), F.col("value").alias("value")))
    return cells.groupBy("row_key").agg(newest.alias("n")).select(
        F.col("row_key").alias("id"), F.col("n.ts").alias("ts"), F.col("n.value").alias("val"))


def snapshot_scan(cells: DataFrame, min_ts, max_ts, column: str = REPORT_COLUMN,
                  key_col: str = "row_key", ts_col: str = "ts", value_col: str = "value",
                  with_ts: bool = False) -> DataFrame:
    """``(id, val)`` of the newest cell per row key written in ``[min_ts, max_ts)``."""
    out = newest_per_key(cells_in_range(cells, min_ts, max_ts, column, key_col, ts_col, value_col))
    return out if with_ts else out.select("id", "val")
