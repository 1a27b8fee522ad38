"""All-days de-orphaning over day fingerprints.

Two reports that carry the same session-day fingerprint come from the same
profile.  For each fingerprint held by two or more rows, the *head* is the
row with the greatest ``thisping`` (null lowest), then
``ndays_with_session_data``, then ``total_time``, then the smallest id.
Every other row of the fingerprint loses, unless its ``(checksum, id)``
pair occurs more than once in the input.  A report that loses in any
fingerprint is an orphan, even when it heads another; links are followed
one hop only.

All steps are aggregates or joins on keys that include the report id, so a
fingerprint shared by a large share of all reports is still spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from healthsift.schemas import ORPHAN_COLUMNS
from healthsift.session import run_dir
from healthsift.sources import files

_RANK_FIELDS = ["thisping", "ndays_with_session_data", "total_time"]


def _stored(df: DataFrame, name: str) -> DataFrame:
    """An aggregate written to the shared folder before it is joined.

    Adaptive execution splits a hot key only if both sides of the join come
    straight from a shuffle, which an aggregate on the same key prevents.
    """
    return files.materialize(df, run_dir(df.sparkSession, name))


def linkable_rows(hashes: DataFrame, key: str = "checksum") -> DataFrame:
    """Input rows whose ``key`` occurs in two or more rows, repeats kept."""
    repeated = hashes.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1).select(key)
    return hashes.join(_stored(repeated, "repeated_fingerprints"), key, "left_semi").select(*hashes.columns)


def fingerprint_heads(hashes: DataFrame, key: str = "checksum") -> DataFrame:
    """The winning row of every fingerprint (singletons included).

    Two aggregates and no sort of a whole group: first the smallest id per
    distinct ranking value, then the greatest ranking value per fingerprint.
    Ranking values are unique within a fingerprint after the first step, so
    the id carried along never decides the maximum.  Columns:
    ``key, id, thisping, ndays_with_session_data, total_time, rows``.
    """
    per_value = hashes.groupBy(key, *_RANK_FIELDS).agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("__n"))
    top = per_value.groupBy(key).agg(
        F.max(F.struct(*[F.col(c) for c in _RANK_FIELDS], F.col("id"))).alias("__k"),
        F.sum("__n").alias("rows"))
    return top.select(key, F.col("__k.id").alias("id"),
                      *[F.col("__k." + c).alias(c) for c in _RANK_FIELDS], "rows")


def loser_rows(hashes: DataFrame, key: str = "checksum") -> DataFrame:
    """Rows that lose their fingerprint: not the head, and their pair is unique.

    Losers are found on ``(key, id)`` alone; the other columns are fetched
    afterwards, for the losing rows only.
    """
    unique_pairs = hashes.groupBy(key, "id").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") == 1)
    heads = fingerprint_heads(hashes, key).select(key, "id")
    losers = unique_pairs.select(key, "id").join(heads, [key, "id"], "left_anti")
    return hashes.join(_stored(losers, "losing_fingerprints"), [key, "id"], "left_semi")


def find_orphans(hashes: DataFrame, key: str = "checksum") -> DataFrame:
    """One row per orphan: its day-hash row without the fingerprint."""
    return loser_rows(hashes, key).select(*ORPHAN_COLUMNS).distinct()


def orphan_winners(hashes: DataFrame, key: str = "checksum") -> DataFrame:
    """For each orphan, the reports that beat it and in how many fingerprints.

    An orphan has one losing row per fingerprint, so rows are counted: a
    distinct count would keep the join's partitioning and with it hot keys whole.
    """
    losers = loser_rows(hashes, key).select(key, F.col("id").alias("orphan_id"))
    heads = _stored(fingerprint_heads(hashes, key).select(key, F.col("id").alias("winner_id")), "fingerprint_heads")
    return losers.join(heads, key).groupBy("orphan_id", "winner_id").agg(
        F.count(F.lit(1)).alias("shared"))


def _real_day(ping: str) -> Column:
    return F.when(F.col(ping).rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(ping, "yyyy-MM-dd"))


def orphan_lags(hashes: DataFrame, key: str = "checksum") -> DataFrame:
    """``ORPHAN_COLUMNS`` and ``lag_days`` per orphan: days from its ping to that of the latest report that beat it.

    Ping dates that are no real ``yyyy-mm-dd`` days are passed over; without
    one on either side the lag is null.
    """
    heads = _stored(fingerprint_heads(hashes, key).select(key, _real_day("thisping").alias("__head_day")), "head_days")
    beaten = loser_rows(hashes, key).join(heads, key).groupBy(*ORPHAN_COLUMNS).agg(F.max("__head_day").alias("__head_day"))
    return beaten.withColumn("lag_days", F.date_diff("__head_day", _real_day("thisping"))).drop("__head_day")
