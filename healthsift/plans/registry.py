"""A registry of profiles that is kept current while uploads arrive.

Uploads that share a session day belong to one profile.  The registry stores which profile each report
belongs to, and for each session day one report that carries it.  A new batch brings only its own
payloads: its reports meet the stored days, and profiles that turn out to be linked are merged into
the oldest of them.  There are many more days than reports; once stored, they are never rewritten.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from healthsift.plans import catalog, jobs
from healthsift.session import run_dir
from healthsift.sources import cells as cell_source
from healthsift.sources import files

FIRST_DAY, LAST_DAY = dt.date(2014, 1, 1), dt.date(2014, 6, 1)
BATCH_DAYS = 14


@dataclass
class Registry:
    """reports: ``(id, since, profile_id)``; days: ``(checksum, holder)``, the holder being a report;
    profiles: ``(profile_id, since, merged_on, merged_into)``, merged ones included."""

    reports: DataFrame
    days: DataFrame
    profiles: DataFrame


def empty_registry(spark: SparkSession) -> Registry:
    return Registry(*(spark.createDataFrame([], schema) for schema in (
        "id string, since date, profile_id string", "checksum string, holder string",
        "profile_id string, since date, merged_on date, merged_into string")))


def batches(first: dt.date = FIRST_DAY, end: dt.date = LAST_DAY, days: int = BATCH_DAYS) -> list[tuple[dt.date, dt.date]]:
    """First day and end of each batch; the last one may be shorter."""
    starts = [first + dt.timedelta(days=i) for i in range(0, (end - first).days, days)]
    return list(zip(starts, [*starts[1:], end]))
