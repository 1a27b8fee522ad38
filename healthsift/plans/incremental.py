"""Restartable, window-by-window exports of the store.

Both jobs walk UTC days in order and record every finished window with a
small marker written after its data.  A run that stops part-way resumes at
the first window without a marker; re-running a window replaces its own
output, so no window is ever missing or present twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthsift.sources import cells as cell_source

DAY = dt.timedelta(days=1)
# A part of an upserted table is written whole again when it has this many times as many versions as the last time.
FOLD = 8


def utc_day(ts) -> "F.Column":
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def _days(first: str, last: str) -> list[dt.date]:
    d, end = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    out = []
    while d <= end:
        out.append(d)
        d += DAY
    return out


def completed_windows(spark: SparkSession, folder: str) -> set[dt.date]:
    """Windows whose markers exist (a calendar's worth of dates at most)."""
    try:
        rows = spark.read.parquet(f"{folder}/_windows").select("window_start").distinct().collect()
    except AnalysisException:
        return set()
    return {r["window_start"] for r in rows}


def _mark(spark: SparkSession, folder: str, days: list[dt.date], parts: list[int] | None = None) -> None:
    """Record finished windows; the last of them names the ``parts`` of a target that were rewritten."""
    rows = [(d, None) for d in days[:-1]] + [(days[-1], parts)]
    spark.createDataFrame(rows, "window_start date, parts array<int>").coalesce(1).write.mode("append").parquet(
        f"{folder}/_windows")


def _chunks(days: list[dt.date], size: int) -> list[list[dt.date]]:
    """Runs of consecutive pending days, at most ``size`` long."""
    out: list[list[dt.date]] = []
    for d in days:
        if out and len(out[-1]) < size and out[-1][-1] + DAY == d:
            out[-1].append(d)
        else:
            out.append([d])
    return out


def incremental_snapshot_export(cells: DataFrame, first_day: str, last_day: str, folder: str,
                                windows_per_job: int = 7) -> DataFrame:
    """Export the newest body per row key for each UTC day window.

    Output rows ``(window_start, id, val)`` are stored partitioned by
    ``window_start`` under ``folder/data``.  Up to ``windows_per_job``
    consecutive windows share one Spark job; each window's partition is
    overwritten on its own.
    """
    spark = cells.sparkSession
    done = completed_windows(spark, folder)
    pending = [d for d in _days(first_day, last_day) if d not in done]
    for chunk in _chunks(pending, windows_per_job):
        lo = dt.datetime.combine(chunk[0], dt.time(), dt.timezone.utc)
        hi = dt.datetime.combine(chunk[-1] + DAY, dt.time(), dt.timezone.utc)
        in_range = cell_source.cells_in_range(cells, lo, hi).withColumn("window_start", utc_day(F.col("ts")))
        newest = in_range.groupBy("window_start", "row_key").agg(
            F.max(F.struct("ts", "value")).alias("n")).select(
            "window_start", F.col("row_key").alias("id"), F.col("n.value").alias("val"))
        (newest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("window_start").parquet(f"{folder}/data"))
        _mark(spark, folder, chunk)
    try:
        return spark.read.parquet(f"{folder}/data").select("window_start", "id", "val")
    except AnalysisException:
        return spark.createDataFrame([], "window_start date, id string, val string")


def _part_paths(spark: SparkSession, folder: str) -> dict[int, list[str]]:
    """All versions of each part of a target table, oldest first (one row per merge is read)."""
    try:
        rows = spark.read.parquet(f"{folder}/_windows").where("parts is not null").orderBy("window_start").collect()
    except AnalysisException:
        return {}
    out: dict[int, list[str]] = {}
    for r in rows:
        for part in r["parts"]:
            out.setdefault(part, []).append(_part_path(folder, r["window_start"], part))
    return out


def _last_whole(versions: int) -> int:
    """Which of so many versions of a part was the last to be written whole: the first, and every power of FOLD."""
    whole = 1
    while whole * FOLD <= versions:
        whole *= FOLD
    return whole


def _part_path(folder: str, version: dt.date, part: int) -> str:
    return f"{folder}/target/version={version.isoformat()}/part={part}"


def latest_report_upsert(cells: DataFrame, first_day: str, last_day: str, folder: str,
                         windows_per_merge: int = 1, parts: int = 64) -> DataFrame:
    """Merge each day window's newest bodies into a target table keyed by id.

    A row is replaced only by a cell with a greater ``(ts, value)``, null
    value lowest, so merging a window twice changes nothing.  The target
    under ``folder/target`` is divided by a hash of the id, and a merge
    writes a new version of those parts only that its window has rows for;
    the window's marker makes them current.  Most versions hold the rows of
    their window alone and are read together with the last whole one, so that
    a body is rewritten a few times, not once for every later window.
    """
    spark = cells.sparkSession
    done = completed_windows(spark, folder)
    pending = [d for d in _days(first_day, last_day) if d not in done]
    versions = _part_paths(spark, folder)
    schema = "id string, ts timestamp, val string"

    def rows(parts: list[int]) -> DataFrame:
        paths = [path for p in parts for path in versions[p][_last_whole(len(versions[p])) - 1:]]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def newest(df: DataFrame) -> DataFrame:
        return df.groupBy("id").agg(F.max(F.struct("ts", "val")).alias("n")).select("id", "n.ts", "n.val")

    for chunk in _chunks(pending, windows_per_merge):
        lo = dt.datetime.combine(chunk[0], dt.time(), dt.timezone.utc)
        hi = dt.datetime.combine(chunk[-1] + DAY, dt.time(), dt.timezone.utc)
        version, part = chunk[-1], F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part")
        window = cell_source.cells_in_range(cells, lo, hi).toDF("id", "ts", "val")
        changed = [r["part"] for r in window.select(part).distinct().collect()]
        if changed:
            folded = [p for p in changed if p in versions and _last_whole(len(versions[p]) + 1) == len(versions[p]) + 1]
            merged = newest(rows(folded).unionByName(window) if folded else window).select("*", part)
            (merged.write.mode("overwrite").option("compression", "zstd").partitionBy("part")
             .parquet(f"{folder}/target/version={version.isoformat()}"))
            for p in changed:
                versions.setdefault(p, []).append(_part_path(folder, version, p))
        _mark(spark, folder, chunk, changed)
    return newest(rows(list(versions)))
