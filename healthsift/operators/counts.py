"""Counting reports: platforms, add-ons and duplicate groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthsift.schemas import APP_COLUMNS


def platform_counts(flat: DataFrame) -> DataFrame:
    """Reports per (app_version, channel, os, xpcomabi), invalid ones included.

    Invalid reports carry '0' in all four fields and so form their own group.
    """
    return flat.groupBy(*APP_COLUMNS).agg(F.count(F.lit(1)).alias("cnt"))


def explode_addons(flat: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per add-on map; ``name`` is the add-on id.  Empty lists give no row."""
    keep = keep if keep is not None else ["id", "app_version", "channel", "os", "xpcomabi"]
    return flat.select(*keep, F.explode("addons").alias("addon")).withColumn(
        "name", F.try_element_at(F.col("addon"), F.lit("name")))


def addon_counts(flat: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Add-on maps per (app_version, channel, name) as ``cnt``.

    The add-on map is exploded inside the scan stage and counted with a
    partial aggregate, so only one row per key and task is shuffled.
    """
    keys = keys if keys is not None else ["app_version", "channel", "name"]
    named = explode_addons(flat, [k for k in keys if k != "name"])
    return named.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))


def duplicate_group_counts(meta: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Size of each exact-duplicate group, singletons included."""
    keys = keys if keys is not None else ["this", "last", "checksum"]
    return meta.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def order_by_count(df: DataFrame, column: str = "cnt", ascending: bool = True) -> DataFrame:
    """Global sort on a count column (a range-partitioned sort in Spark).

    Most groups often have the same count.  A hash of the other columns orders
    them among themselves, so that they need not all go to one task.
    """
    others = F.xxhash64(*[F.col(c) for c in df.columns if c != column])
    return df.orderBy(F.col(column).asc() if ascending else F.col(column).desc(), others)
