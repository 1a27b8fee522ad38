"""The end-to-end jobs: read, extract, select, write.

Each job takes DataFrames (or paths) and its parameters and returns the
result DataFrame; the ``store_*`` helpers write it in the format the job's
consumers expect.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthsift.operators import counts, filters, orphans, selection
from healthsift.operators.extract import chain_metadata, day_hashes, dedup_metadata, flatten_reports
from healthsift.schemas import FLAT_COLUMNS
from healthsift.sources import cells as cell_source
from healthsift.sources import files, text

MIB = 1024 * 1024


def export_raw(cells: DataFrame, min_ts, max_ts, column: str = cell_source.REPORT_COLUMN) -> DataFrame:
    """Newest report body per row key written in ``[min_ts, max_ts)``, as ``(id, val)``."""
    return cell_source.snapshot_scan(cells, min_ts, max_ts, column)


def store_raw(raw: DataFrame, path: str) -> None:
    """Write ``(id, val)`` pairs as unquoted tab-separated Snappy text."""
    text.write_tsv(raw.select("id", "val"), path, compression="snappy")


def export_flat(cells: DataFrame, min_ts, max_ts, as_of, columns: Sequence[str] = FLAT_COLUMNS) -> DataFrame:
    """The flat table of every report in a store snapshot, or some of its columns."""
    return flatten_reports(export_raw(cells, min_ts, max_ts), as_of, columns=columns)


def store_flat(flat: DataFrame, path: str) -> None:
    files.write_parquet(flat, path, block_size=128 * MIB)


def platform_report(spark: SparkSession, flat_path: str) -> DataFrame:
    """Platform counts from a stored flat table, reading only four columns."""
    flat = files.read_parquet_columns(spark, flat_path, ["app_version", "channel", "os", "xpcomabi"])
    return counts.platform_counts(flat)


def addon_report(spark: SparkSession, flat_path: str) -> DataFrame:
    """Add-on install counts from a stored flat table, sorted by count ascending."""
    flat = files.read_parquet_columns(spark, flat_path, ["app_version", "channel", "os", "xpcomabi", "addons"])
    return add_platform_of_addon(counts.addon_counts(flat), flat)


def add_platform_of_addon(addon_counts: DataFrame, flat: DataFrame) -> DataFrame:
    """Attach ``os`` and ``xpcomabi`` to add-on counts keyed by version, channel and name.

    Counts stay keyed by (app_version, channel, name); ``os`` and
    ``xpcomabi`` are the smallest values seen with that key.
    """
    exploded = flat.select("app_version", "channel", "os", "xpcomabi", F.explode("addons").alias("addon"))
    exploded = exploded.withColumn("name", F.try_element_at(F.col("addon"), F.lit("name")))
    return exploded.groupBy("app_version", "channel", "name").agg(
        F.min("os").alias("os"), F.min("xpcomabi").alias("xpcomabi"), F.count(F.lit(1)).alias("cnt")
    ).select("app_version", "channel", "os", "xpcomabi", "name", "cnt")


def remove_duplicates(raw: DataFrame, start_date, as_of, seed: int = 0,
                      meta_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Exact dedup: one report per (this, last, checksum) group, and the group sizes.

    The metadata feeds both outputs; with ``meta_path`` it is stored there
    once, so the payloads are parsed a single time for both.
    """
    meta = filters.filter_dedupable(dedup_metadata(raw, start_date, as_of))
    if meta_path:
        meta = files.materialize(meta, meta_path)
    survivors = selection.pick_one(meta, ["this", "last", "checksum"], seed=seed)
    sizes = counts.order_by_count(counts.duplicate_group_counts(meta), "count", ascending=False)
    return survivors, sizes


def extract_metadata(raw: DataFrame, start_date, as_of) -> DataFrame:
    """Chain metadata of every report, invalid ones included."""
    return chain_metadata(raw, start_date, as_of)


def store_metadata(meta: DataFrame, path: str) -> None:
    files.write_parquet(meta, path, block_size=512 * MIB)


def deorphan(meta: DataFrame, max_rec_per_group: int = 1) -> DataFrame:
    """Head reports per anchor checksum from chain metadata."""
    return selection.chain_heads(filters.filter_anchored(meta), max_rec_per_group)


def extract_hashes(raw: DataFrame) -> DataFrame:
    """Day-fingerprint rows of every valid report with sessions."""
    return filters.filter_with_sessions(day_hashes(raw))


def store_hashes(hashes: DataFrame, path: str) -> None:
    files.write_parquet(hashes, path, block_size=512 * MIB)


def find_orphans(hashes: DataFrame) -> DataFrame:
    """All-days orphans from day-fingerprint rows."""
    return orphans.find_orphans(hashes)
