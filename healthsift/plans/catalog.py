"""Named queries over the three report exports.

Every function takes ``(spark, tables_dir)``; ``tables_dir`` holds one
Parquet table per export:

* ``report_cells`` - the wide-column store dump ``(row_key, column, ts, value)``;
* ``report_pairs`` - the key/value export ``(id, val)``;
* ``report_lines`` - the text export, one ``id<TAB>json`` line per row.

The standard run parameters below are those of a snapshot taken on
2014-06-01.  Queries whose job writes files write them to a fresh folder
under the session's shared checkpoint folder and return the result as a
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from healthsift.functions import dates
from healthsift.functions.payload import PREVIOUS_SESSIONS_KEY, canonical_json, falsy_json, get, key, parse_payload
from healthsift.operators import counts, filters, orphans, selection
from healthsift.operators.extract import (
    chain_metadata, dedup_metadata, extraction_log, flatten_reports,
)
from healthsift.operators import extract
from healthsift.operators.graph import connected_components
from healthsift.plans import incremental, jobs
from healthsift.schemas import APP_COLUMNS, DEDUP_COLUMNS, FLAT_COLUMNS
from healthsift.session import run_dir
from healthsift.sources import cells as cell_source
from healthsift.sources import files, text

# Standard run parameters.
AS_OF = "2014-06-01"
CHAIN_START = "2014-03-06"
DEDUP_START = "2014-01-15"
FLAT_SNAPSHOT = ("1970-01-01", "2014-06-01")
STORE_SNAPSHOT = ("2014-01-01", "2014-06-01")
RAW_EXPORT = ("2014-01-01", "2014-01-15")
TRIAL_ROWS = 5000
# Flat columns behind counts of add-ons.
ADDON_COLUMNS = [*APP_COLUMNS, "addons"]
SAMPLE_RATE = 100


# Plain SQL statements of a few queries, over tables registered under their
# own names.  They state the same results in a second engine's dialect.
REPORT_LINE_FIELDS_SQL = """
SELECT CASE WHEN strpos(line, chr(9)) = 0 THEN nullif(line, '') ELSE nullif(split_part(line, chr(9), 1), '') END AS id,
       CASE WHEN strpos(line, chr(9)) = 0 THEN NULL ELSE nullif(split_part(line, chr(9), 2), '') END AS val
FROM report_lines
"""

NEWEST_CELL_PER_KEY_SQL = """
SELECT row_key AS id, value AS val FROM (
  SELECT row_key, value,
         row_number() OVER (PARTITION BY row_key ORDER BY ts DESC, value DESC NULLS LAST) AS rn
  FROM report_cells
  WHERE "column" = 'data:json'
    AND ts >= TIMESTAMPTZ '2014-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2014-01-15 00:00:00+00'
) WHERE rn = 1
"""

NEWEST_EVENT_PER_USER_SQL = """
SELECT user_id, ts, props FROM (
  SELECT user_id, ts, props, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) AS rn
  FROM events
  WHERE ts >= TIMESTAMP '2024-01-08 00:00:00' AND ts < TIMESTAMP '2024-01-15 00:00:00'
) WHERE rn = 1
"""

DOCUMENT_TEXT_COUNTS_SQL = """
SELECT text, count(*) AS n FROM documents GROUP BY text ORDER BY n DESC
"""


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


# ------------------------------------------------------------ shared inputs

def cells(spark, tables_dir) -> DataFrame:
    return table(spark, tables_dir, "report_cells")


def pairs(spark, tables_dir) -> DataFrame:
    return table(spark, tables_dir, "report_pairs")


def lines_as_pairs(spark, tables_dir) -> DataFrame:
    return text.read_report_lines(table(spark, tables_dir, "report_lines"))


def flat_table(spark, tables_dir, columns=FLAT_COLUMNS) -> DataFrame:
    """Flat rows of every report in the store snapshot; only ``columns`` are extracted."""
    return jobs.export_flat(cells(spark, tables_dir), *FLAT_SNAPSHOT, AS_OF, columns)


def store_snapshot(spark, tables_dir) -> DataFrame:
    return cell_source.snapshot_scan(cells(spark, tables_dir), *STORE_SNAPSHOT)


def chain_meta(spark, tables_dir) -> DataFrame:
    """Chain metadata of the key/value export, stored once and read back."""
    return files.materialize(chain_metadata(pairs(spark, tables_dir), CHAIN_START, AS_OF),
                             run_dir(spark, "chain_meta"))


def anchored_meta(spark, tables_dir) -> DataFrame:
    return filters.filter_anchored(chain_meta(spark, tables_dir))


def chain_heads_of(spark, tables_dir, n: int = 1) -> DataFrame:
    return jobs.deorphan(chain_meta(spark, tables_dir), n)


def hashes_of(spark, tables_dir) -> DataFrame:
    """Day hashes of the key/value export, stored once and read back."""
    return files.materialize(jobs.extract_hashes(pairs(spark, tables_dir)), run_dir(spark, "day_hashes"))


def _stored(spark, df: DataFrame, name: str) -> DataFrame:
    """The result, computed once: text exports are written from the stored table."""
    return files.materialize(df, run_dir(spark, name))


def _text_result(spark, df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write the result as tab-separated text and return it typed.

    Unquoted text cannot carry tabs and line breaks within values, so it is
    an export only and is not read back.
    """
    result = _stored(spark, df, f"{name}_rows")
    text.write_tsv(result, run_dir(spark, name), compression)
    return result


# --------------------------------------------------------- exports and jobs

def export_raw_snapshot(spark, tables_dir) -> DataFrame:
    """Newest report body per row key written 2014-01-01 .. 2014-01-15, stored as Snappy text."""
    raw = _stored(spark, jobs.export_raw(cells(spark, tables_dir), *RAW_EXPORT), "raw_snapshot")
    jobs.store_raw(raw, run_dir(spark, "export_raw_snapshot"))
    return raw


def export_flat_reports(spark, tables_dir) -> DataFrame:
    """Flat table of the whole store snapshot, written as Parquet and read back."""
    path = run_dir(spark, "export_flat_reports")
    jobs.store_flat(flat_table(spark, tables_dir), path)
    return spark.read.parquet(path)


def _stored_flat(spark, tables_dir, columns) -> str:
    path = run_dir(spark, "flat")
    jobs.store_flat(flat_table(spark, tables_dir, columns), path)
    return path


def platform_report(spark, tables_dir) -> DataFrame:
    """Reports per platform over the stored flat table, invalid reports included."""
    result = jobs.platform_report(spark, _stored_flat(spark, tables_dir, APP_COLUMNS))
    return _text_result(spark, result, "platform_report")


def addon_report(spark, tables_dir) -> DataFrame:
    """Add-on installs per version, channel and add-on id, sorted by count ascending."""
    result = counts.order_by_count(jobs.addon_report(spark, _stored_flat(spark, tables_dir, ADDON_COLUMNS)), "cnt")
    return counts.order_by_count(_text_result(spark, result, "addon_report"), "cnt")


def addon_counts_from_pairs(spark, tables_dir) -> DataFrame:
    """Add-on installs per version, channel and add-on id over the key/value export."""
    flat = flatten_reports(pairs(spark, tables_dir), AS_OF, columns=ADDON_COLUMNS)
    result = counts.order_by_count(counts.addon_counts(flat).select("app_version", "channel", "name", "cnt"))
    return counts.order_by_count(_text_result(spark, result, "addon_counts_from_pairs"), "cnt")


def read_report_lines(spark, tables_dir) -> DataFrame:
    """Tab-separated report lines split into ``(id, val)``."""
    return lines_as_pairs(spark, tables_dir)


def _dedup(spark, raw: DataFrame, name: str) -> DataFrame:
    out = run_dir(spark, name)
    survivors, sizes = jobs.remove_duplicates(raw, DEDUP_START, AS_OF, meta_path=f"{out}-meta")
    text.write_tsv(sizes, f"{out}-counts", compression="snappy")
    survivors = _stored(spark, survivors, f"{name}_rows")
    text.write_tsv(survivors, out, compression="snappy")
    return survivors.select(*DEDUP_COLUMNS)


def remove_duplicates(spark, tables_dir) -> DataFrame:
    """One report per (this, last, checksum) group of the text export; sizes go to a side output."""
    return _dedup(spark, lines_as_pairs(spark, tables_dir), "remove_duplicates")


def store_dedup_survivors(spark, tables_dir) -> DataFrame:
    """Exact dedup run directly on a store snapshot."""
    return _dedup(spark, store_snapshot(spark, tables_dir), "store_dedup_survivors")


def extract_chain_metadata(spark, tables_dir) -> DataFrame:
    """Chain metadata of every pair, stored as Parquet and read back."""
    path = run_dir(spark, "extract_chain_metadata")
    jobs.store_metadata(chain_metadata(pairs(spark, tables_dir), CHAIN_START, AS_OF), path)
    return spark.read.parquet(path)


def _heads_with_sidecar(spark, tables_dir, n: int, name: str) -> DataFrame:
    heads = _stored(spark, chain_heads_of(spark, tables_dir, n), f"{name}_rows")
    text.write_tsv_with_schema(heads, run_dir(spark, name))
    return heads


def deorphan_chain_heads(spark, tables_dir) -> DataFrame:
    """The head report per anchor checksum (one per group)."""
    return _heads_with_sidecar(spark, tables_dir, 1, "deorphan_chain_heads")


def deorphan_chain_heads_top2(spark, tables_dir) -> DataFrame:
    """Up to two maximal chains per anchor checksum, so forks keep both branches."""
    return _heads_with_sidecar(spark, tables_dir, 2, "deorphan_chain_heads_top2")


def deorphan_singletons(spark, tables_dir) -> DataFrame:
    """Anchor checksums held by exactly one row."""
    return chain_heads_of(spark, tables_dir, 0)


def heads_tsv_round_trip(spark, tables_dir) -> DataFrame:
    """Chain heads written as text with a schema sidecar and read back by the sidecar alone."""
    path = run_dir(spark, "heads_tsv_round_trip")
    text.write_tsv_with_schema(chain_heads_of(spark, tables_dir, 1), path)
    return text.read_tsv_with_schema(spark, path)


def store_chain_heads(spark, tables_dir) -> DataFrame:
    """Chain heads from a store snapshot, with chain metadata stored between the stages."""
    path = run_dir(spark, "store_chain_meta")
    jobs.store_metadata(chain_metadata(store_snapshot(spark, tables_dir), CHAIN_START, AS_OF), path)
    return jobs.deorphan(spark.read.parquet(path), 1)


def extract_day_hashes(spark, tables_dir) -> DataFrame:
    """Session-day fingerprint rows, stored as Parquet and read back."""
    path = run_dir(spark, "extract_day_hashes")
    jobs.store_hashes(jobs.extract_hashes(pairs(spark, tables_dir)), path)
    return spark.read.parquet(path)


def find_orphans(spark, tables_dir) -> DataFrame:
    """Reports that lose some shared fingerprint to a better report; also written as text."""
    return _text_result(spark, jobs.find_orphans(hashes_of(spark, tables_dir)), "find_orphans")


def store_orphans(spark, tables_dir) -> DataFrame:
    """All-days orphans from a store snapshot, with day hashes stored between the stages."""
    path = run_dir(spark, "store_day_hashes")
    jobs.store_hashes(jobs.extract_hashes(store_snapshot(spark, tables_dir)), path)
    return jobs.find_orphans(spark.read.parquet(path))


# ------------------------------------------------------------ fingerprints

def linkable_reports(spark, tables_dir) -> DataFrame:
    """Day-hash rows whose fingerprint occurs in two or more rows."""
    return orphans.linkable_rows(hashes_of(spark, tables_dir))


def fingerprint_heads(spark, tables_dir) -> DataFrame:
    """The winning report of every fingerprint shared by two or more rows."""
    hashes = hashes_of(spark, tables_dir)
    heads = orphans.fingerprint_heads(hashes).where(F.col("rows") >= 2)
    reports = hashes.groupBy("checksum").agg(F.countDistinct("id").alias("reports"))
    return heads.join(reports, "checksum").select(
        "checksum", "id", "thisping", "ndays_with_session_data", "total_time",
        F.col("rows").cast("long"), F.col("reports").cast("long"))


def enumerate_in_group(spark, tables_dir) -> DataFrame:
    """Day-hash rows numbered from 1 within each fingerprint, in head order."""
    order = [F.col("thisping").desc_nulls_last(), F.col("ndays_with_session_data").desc(),
             F.col("total_time").desc(), F.col("id").asc()]
    return selection.enumerate_in_group(hashes_of(spark, tables_dir), "checksum", order)


def orphan_winners(spark, tables_dir) -> DataFrame:
    """For each orphan, who beat it and in how many fingerprints."""
    return orphans.orphan_winners(hashes_of(spark, tables_dir)).select(
        "orphan_id", "winner_id", F.col("shared").cast("long"))


def orphan_lag_by_channel(spark, tables_dir) -> DataFrame:
    """Orphans per update channel and days until the report that superseded them."""
    return orphans.orphan_lags(hashes_of(spark, tables_dir)).groupBy("channel", "lag_days").agg(
        F.count(F.lit(1)).alias("orphans"))


def unlinked_reports(spark, tables_dir) -> DataFrame:
    """Reports none of whose fingerprints is shared with another report."""
    hashes = hashes_of(spark, tables_dir)
    linked_checksums = hashes.groupBy("checksum").agg(F.countDistinct("id").alias("n")) \
        .where(F.col("n") > 1).select("checksum")
    linked_checksums = _stored(spark, linked_checksums, "linked_checksums")
    linked_ids = hashes.join(linked_checksums, "checksum", "left_semi").select("id").distinct()
    per_id = hashes.groupBy("id").agg(
        F.max("thisping").alias("thisping"), F.count(F.lit(1)).cast("long").alias("rows"))
    return per_id.join(linked_ids, "id", "left_anti")


def orphan_share_by_platform(spark, tables_dir) -> DataFrame:
    """Share of linkable reports that are all-days orphans, per OS and channel."""
    hashes = hashes_of(spark, tables_dir)
    ids = hashes.select("os", "channel", "id").distinct()
    orphan_ids = orphans.find_orphans(hashes).select("id").distinct().withColumn("orphan", F.lit(1))
    joined = ids.join(orphan_ids, "id", "left")
    return joined.groupBy("os", "channel").agg(
        F.count(F.lit(1)).alias("reports"), F.count("orphan").alias("orphans")
    ).withColumn("share", F.col("orphans") / F.col("reports"))


# ------------------------------------------------------------- chain views

def largest_anchor_groups(spark, tables_dir) -> DataFrame:
    """The 20 anchor checksums shared by the most reports."""
    groups = anchored_meta(spark, tables_dir).groupBy("checksum").agg(
        F.count(F.lit(1)).alias("reports"), F.countDistinct("checksum_all").alias("chains"))
    top = groups.orderBy(F.col("reports").desc(), F.col("checksum").asc()).limit(20)
    w = Window.orderBy(F.col("reports").desc(), F.col("checksum").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "checksum", "reports", "chains")


def forked_histories(spark, tables_dir) -> DataFrame:
    """Anchor checksums whose reports split into two or more maximal histories."""
    meta = anchored_meta(spark, tables_dir)
    chains = meta.select("checksum", "checksum_all").distinct()
    maximal = selection.maximal_chains(chains, "checksum", selection.report_chain_tokens(F.col("checksum_all")))
    branches = maximal.groupBy("checksum").agg(F.count(F.lit(1)).alias("branches")).where(F.col("branches") >= 2)
    sizes = meta.groupBy("checksum").agg(F.count(F.lit(1)).alias("reports"))
    return branches.join(sizes, "checksum")


def superseded_counts(spark, tables_dir) -> DataFrame:
    """For each maximal history, the number of other uploads it supersedes."""
    meta = anchored_meta(spark, tables_dir).select("checksum", "checksum_all", "id", "ndays_with_session_data")
    tokens = selection.report_chain_tokens(F.col("checksum_all"))
    # Each id counts once per maximal history.  Of its own chains only those
    # count that extend none of its others: at most one of them can be a
    # prefix of a given history.
    own = meta.select("id", "checksum", "checksum_all").distinct().withColumn(
        "__ph", selection.prefix_hashes(tokens, F.xxhash64(F.col("checksum"))))
    ends = own.select("id", F.size("__ph").alias("__len"), F.try_element_at("__ph", F.lit(-1))["a"].alias("__a"),
                      F.try_element_at("__ph", F.lit(-1))["b"].alias("__b"))
    starts = own.select("id", F.size("__ph").alias("__whole"), F.try_element_at("__ph", F.lit(-1))["a"].alias("__end"),
                        F.posexplode("__ph").alias("__pos", "__k")).where(F.col("__pos") + 1 < F.col("__whole")).select(
        "id", "__whole", "__end", (F.col("__pos") + 1).alias("__len"), F.col("__k.a").alias("__a"), F.col("__k.b").alias("__b"))
    longer = starts.join(ends, ["id", "__len", "__a", "__b"], "left_semi").select(
        "id", F.col("__whole").alias("__len"), F.col("__end").alias("__a")).distinct()
    shortest = ends.join(longer, ["id", "__len", "__a"], "left_anti")
    per_key = _stored(spark, shortest.groupBy("__len", "__a", "__b").agg(F.countDistinct("id").alias("__ids")), "chain_ends")
    chains = meta.groupBy("checksum", "checksum_all").agg(
        F.min("id").alias("id"), F.max("ndays_with_session_data").alias("ndays_with_session_data"))
    maximal = selection.maximal_chains(chains, "checksum", tokens)
    prefixes = maximal.withColumn("__ph", selection.prefix_hashes(tokens, F.xxhash64(F.col("checksum")))) \
        .select("checksum", "checksum_all", F.posexplode("__ph").alias("__pos", "__k")) \
        .select("checksum", "checksum_all", (F.col("__pos") + 1).alias("__len"),
                F.col("__k.a").alias("__a"), F.col("__k.b").alias("__b"))
    covered = prefixes.join(per_key, ["__len", "__a", "__b"]).groupBy("checksum", "checksum_all") \
        .agg(F.sum("__ids").alias("__covered"))
    return maximal.join(covered, ["checksum", "checksum_all"]).select(
        "checksum", "checksum_all", "id", "ndays_with_session_data",
        (F.col("__covered") - 1).cast("long").alias("superseded"))


def orphans_by_anchor_day(spark, tables_dir) -> DataFrame:
    """Chain orphans per anchor day: anchored uploads minus heads."""
    meta = anchored_meta(spark, tables_dir)
    anchored = meta.groupBy("chosen_date").agg(F.count(F.lit(1)).alias("anchored"))
    heads = selection.chain_heads(meta, 1).groupBy("chosen_date").agg(F.count(F.lit(1)).alias("heads"))
    return anchored.join(heads, "chosen_date", "left").select(
        "chosen_date", F.col("anchored").cast("long"),
        F.coalesce("heads", F.lit(0)).cast("long").alias("heads"),
        (F.col("anchored") - F.coalesce("heads", F.lit(0))).cast("long").alias("dropped"))


def new_profiles_by_anchor_day(spark, tables_dir) -> DataFrame:
    """Head reports per anchor day: profiles by first active day in the window."""
    return chain_heads_of(spark, tables_dir).groupBy("chosen_date").agg(F.count(F.lit(1)).alias("heads"))


def country_counts_on_heads(spark, tables_dir) -> DataFrame:
    """Profiles per reported country, counted on head reports."""
    return chain_heads_of(spark, tables_dir).groupBy("country").agg(F.count(F.lit(1)).alias("heads"))


def heads_platform_counts(spark, tables_dir) -> DataFrame:
    """Head reports per application version, channel, OS and ABI."""
    return counts.platform_counts(chain_heads_of(spark, tables_dir))


def heads_addon_counts(spark, tables_dir) -> DataFrame:
    """Add-on installs over head reports only, one per profile."""
    heads = chain_heads_of(spark, tables_dir).select("id").distinct()
    flat = flatten_reports(pairs(spark, tables_dir).join(heads, "id", "left_semi"), AS_OF, columns=["id", *ADDON_COLUMNS])
    entries = counts.explode_addons(flat).select("id", *APP_COLUMNS, "name").distinct()
    return entries.groupBy("app_version", "channel", "name").agg(
        F.min("os").alias("os"), F.min("xpcomabi").alias("xpcomabi"), F.countDistinct("id").alias("cnt")
    ).select("app_version", "channel", "os", "xpcomabi", "name", "cnt")


def daily_active_heads(spark, tables_dir) -> DataFrame:
    """Head reports with a session on each real calendar day."""
    heads = chain_heads_of(spark, tables_dir).select("id").distinct()
    raw = pairs(spark, tables_dir).join(heads, "id", "left_semi")
    docs = raw.select("id", parse_payload(F.col("val")).alias("doc"))
    days = docs.select("id", F.explode(get(F.col("doc"), "$.data.days", "map<string,variant>")).alias("k", "v"))
    code = dates.date_code("k", AS_OF)
    active = days.where(
        (code >= dates.code_of_day(dates.FIRST_VALID_DAY, AS_OF)) & (code != dates.FUTURE)
        & ~falsy_json(canonical_json(get(F.col("v"), "$" + key(PREVIOUS_SESSIONS_KEY))))
    ).select("id", F.to_date(code.cast("string"), "yyyyMMdd").alias("day"))
    return active.groupBy("day").agg(F.countDistinct("id").alias("active"))


def deorphan_method_agreement(spark, tables_dir) -> DataFrame:
    """How many anchored reports each de-orphaning method keeps or rejects."""
    meta = chain_meta(spark, tables_dir)
    universe = filters.filter_anchored(meta).select("id").distinct()
    heads = jobs.deorphan(meta, 1).select("id").distinct().withColumn("h", F.lit(True))
    orphan_ids = jobs.find_orphans(hashes_of(spark, tables_dir)).select("id").distinct() \
        .withColumn("o", F.lit(True))
    flags = universe.join(heads, "id", "left").join(orphan_ids, "id", "left").select(
        F.coalesce("h", F.lit(False)).alias("chain_head"),
        F.coalesce("o", F.lit(False)).alias("all_days_orphan"))
    return flags.groupBy("chain_head", "all_days_orphan").agg(F.count(F.lit(1)).alias("reports"))


def dedup_then_deorphan_counts(spark, tables_dir) -> DataFrame:
    """Row counts at each cleaning stage of the key/value export."""
    raw = pairs(spark, tables_dir)
    meta = chain_meta(spark, tables_dir)
    hashes = hashes_of(spark, tables_dir)

    def stage(name: str, df: DataFrame, count_col=None) -> DataFrame:
        agg = F.countDistinct(count_col) if count_col else F.count(F.lit(1))
        return df.agg(agg.alias("n")).select(F.lit(name).alias("stage"), F.col("n").cast("long"))

    valid_v2 = meta.where(F.col("valid") & (F.col("version") == 2))
    return (stage("pairs", raw)
            .unionByName(stage("valid_v2", valid_v2))
            .unionByName(stage("anchored", filters.filter_anchored(meta)))
            .unionByName(stage("heads", jobs.deorphan(meta, 1)))
            .unionByName(stage("linkable", hashes, "id"))
            .unionByName(stage("orphans", jobs.find_orphans(hashes))))


def dedup_group_size_histogram(spark, tables_dir) -> DataFrame:
    """How many exact-duplicate groups of the text export have each size."""
    meta = filters.filter_dedupable(dedup_metadata(lines_as_pairs(spark, tables_dir), DEDUP_START, AS_OF))
    sizes = counts.duplicate_group_counts(meta)
    return sizes.groupBy(F.col("count").alias("group_size")).agg(F.count(F.lit(1)).alias("groups")) \
        .withColumn("rows", F.col("group_size") * F.col("groups"))


# --------------------------------------------------------------- flat views

def addon_rows(spark, tables_dir) -> DataFrame:
    """One row per add-on entry of each flat report."""
    return counts.explode_addons(flat_table(spark, tables_dir, ["id", *ADDON_COLUMNS]), ["id", "app_version", "channel"]).select(
        "id", "app_version", "channel", "name",
        F.try_element_at(F.col("addon"), F.lit("userDisabled")).alias("user_disabled"), "addon")


def top_addons_per_channel(spark, tables_dir) -> DataFrame:
    """The ten most installed add-ons per application version and channel."""
    c = counts.addon_counts(flat_table(spark, tables_dir, ADDON_COLUMNS))
    top = selection.top_n_per_group(c, ["app_version", "channel"],
                                    [F.col("cnt").desc(), F.col("name").asc()], 10, rank_col="rank")
    return top.select("app_version", "channel", F.col("rank").cast("int"), "name", "cnt")


def hardware_profile_counts(spark, tables_dir) -> DataFrame:
    """Valid reports per OS, architecture and CPU count, with mean memory."""
    flat = flat_table(spark, tables_dir, ["valid", "os", "arch", "cpus", "memory_in_mb"]).where("valid")
    return flat.groupBy("os", "arch", "cpus").agg(
        F.count(F.lit(1)).alias("reports"), F.avg("memory_in_mb").cast("double").alias("mean_memory_mb"))


def version_mix_by_ping_day(spark, tables_dir) -> DataFrame:
    """Flat reports per ping-day code, payload version and validity."""
    return flat_table(spark, tables_dir, ["this", "version", "valid"]).groupBy("this", "version", "valid").agg(
        F.count(F.lit(1)).cast("long").alias("n"))


def daily_upload_counts(spark, tables_dir) -> DataFrame:
    """Valid flat reports per ping-day code and payload version."""
    return flat_table(spark, tables_dir, ["this", "version", "valid"]).where("valid").groupBy("this", "version").agg(
        F.count(F.lit(1)).alias("cnt"))


def sample_reports(spark, tables_dir) -> DataFrame:
    """A repeatable one-percent sample of flat reports, decided by id alone."""
    # The id is the row key, so only the sampled reports are read into a snapshot and extracted.
    sampled = cells(spark, tables_dir).where(F.pmod(F.xxhash64("row_key"), F.lit(SAMPLE_RATE)) == 0)
    return jobs.export_flat(sampled, *FLAT_SNAPSHOT, AS_OF)


def limit_rows(spark, tables_dir) -> DataFrame:
    """Trial flat export of the first 5,000 snapshot reports by id."""
    # The first ids are found without their payloads, which are read for these few only.
    stored = cells(spark, tables_dir)
    ids = cell_source.cells_in_range(stored, *FLAT_SNAPSHOT).select("row_key").distinct()
    first = _stored(spark, filters.limit_rows(ids, TRIAL_ROWS, "row_key"), "first_ids").withColumnRenamed("row_key", "first_id")
    chosen = stored.join(F.broadcast(first), F.col("row_key").eqNullSafe(F.col("first_id")), "left_semi")
    return flatten_reports(jobs.export_raw(chosen, *FLAT_SNAPSHOT), AS_OF)


def approx_top_addons(spark, tables_dir) -> DataFrame:
    """Add-ons making up at least one percent of all installs, with their counts."""
    per_name = _stored(spark, counts.addon_counts(flat_table(spark, tables_dir, ADDON_COLUMNS), ["name"]), "addon_name_counts")
    total = per_name.agg(F.sum("cnt")).first()[0] or 0
    return per_name.where(F.col("cnt") >= F.lit(0.01 * total)).select(
        "name", F.col("cnt").cast("double").alias("est_cnt"))


def approx_distinct_anchors_by_channel(spark, tables_dir) -> DataFrame:
    """Estimated distinct anchor checksums per update channel (HyperLogLog++, 1% error)."""
    return anchored_meta(spark, tables_dir).groupBy("channel").agg(
        F.approx_count_distinct("checksum", rsd=0.01).cast("double").alias("anchors"))


def approx_session_day_quantiles(spark, tables_dir) -> DataFrame:
    """Approximate p50/p90/p99 of window session days per OS."""
    q = F.percentile_approx("ndays_with_session_data", [0.5, 0.9, 0.99], 10000)
    return anchored_meta(spark, tables_dir).groupBy("os").agg(q.alias("q")).select(
        "os", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"))


# ------------------------------------------------------------- store views

def _json_ping_day(value):
    ping = get(parse_payload(value), "$.thisPingDate", "string")
    return F.when(ping.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(ping, "yyyy-MM-dd"))


def upload_lag_distribution(spark, tables_dir) -> DataFrame:
    """Cells per whole days between a report's ping day and its write time."""
    c = table(spark, tables_dir, "report_cells").where(F.col("column") == cell_source.REPORT_COLUMN)
    dated = c.select("ts", _json_ping_day(F.col("value")).alias("ping_day")).where(F.col("ping_day").isNotNull())
    micros = F.unix_micros("ts") - F.unix_date("ping_day").cast("long") * F.lit(86_400_000_000)
    lag = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    return dated.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("cells"))


def date_code_audit(spark, tables_dir) -> DataFrame:
    """How ping dates and day keys of version 2 pairs fall into date-code classes."""
    docs = pairs(spark, tables_dir).select(parse_payload(F.col("val")).alias("doc"))
    docs = docs.where(get(F.col("doc"), "$.version", "int") == 2)
    doc = F.col("doc")
    values = F.concat(
        F.array(F.struct(F.lit("lastPingDate").alias("field"), get(doc, "$.lastPingDate", "string").alias("s")),
                F.struct(F.lit("thisPingDate").alias("field"), get(doc, "$.thisPingDate", "string").alias("s"))),
        F.transform(F.coalesce(F.map_keys(get(doc, "$.data.days", "map<string,variant>")),
                               F.array().cast("array<string>")),
                    lambda k: F.struct(F.lit("day_key").alias("field"), k.alias("s"))),
    )
    exploded = docs.select(F.explode(values).alias("x")).select("x.field", "x.s")
    return exploded.groupBy("field", dates.date_class("s", AS_OF).alias("class")).agg(
        F.count(F.lit(1)).alias("n"))


# ------------------------------------------------------------- diagnostics

def _logs(spark, tables_dir, with_payload: bool) -> list[tuple[str, DataFrame]]:
    inputs = {"flat": (jobs.export_raw(cells(spark, tables_dir), *FLAT_SNAPSHOT), None),
              "dedup": (lines_as_pairs(spark, tables_dir), DEDUP_START),
              "chain": (pairs(spark, tables_dir), CHAIN_START), "hashes": (pairs(spark, tables_dir), None)}
    return [(profile, extraction_log(raw, profile, as_of=AS_OF, start_date=start, with_payload=with_payload))
            for profile, (raw, start) in inputs.items()]


def ingest_stats(spark, tables_dir) -> DataFrame:
    """Version and error counters of each extraction profile."""
    return extract.ingest_stats(_logs(spark, tables_dir, with_payload=False))


def rejected_reports(spark, tables_dir) -> DataFrame:
    """Input rows each extraction profile rejected, with payload and reason."""
    return extract.rejected_reports([log for _, log in _logs(spark, tables_dir, with_payload=True)])


# ------------------------------------------------------------------ graph

def report_clusters(spark, tables_dir) -> DataFrame:
    """Reports grouped into profiles by following shared fingerprints transitively."""
    return connected_components(hashes_of(spark, tables_dir), "id", "checksum").select("id", F.col("component").alias("cluster_id"))


def cluster_heads(spark, tables_dir) -> DataFrame:
    """One head report per fingerprint-linked cluster."""
    hashes = hashes_of(spark, tables_dir)
    clusters = connected_components(hashes, "id", "checksum")
    per_id = hashes.groupBy("id").agg(
        F.max(F.struct("thisping", "ndays_with_session_data", "total_time")).alias("r"))
    ranked = per_id.join(clusters, "id")
    best = ranked.groupBy("component", "r").agg(F.min("id").alias("id")).groupBy("component").agg(
        F.max(F.struct("r", "id")).alias("b"))
    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("reports"))
    return best.join(sizes, "component").select(
        F.col("component").alias("cluster_id"), F.col("b.id").alias("head_id"),
        F.col("reports").cast("long"))


def cluster_size_distribution(spark, tables_dir) -> DataFrame:
    """How many fingerprint-linked clusters have each size."""
    clusters = connected_components(hashes_of(spark, tables_dir), "id", "checksum")
    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("clusters"))


# -------------------------------------------------------- shared tables

def documents_pick_one(spark, tables_dir) -> DataFrame:
    """One document per distinct text: exact duplicate removal."""
    docs = table(spark, tables_dir, "documents").select("text", "doc_id")
    return selection.pick_one(docs, ["text"], id_col="doc_id").select("text", "doc_id")


def documents_duplicate_counts(spark, tables_dir) -> DataFrame:
    """Size of each exact-duplicate group of documents, largest first."""
    docs = table(spark, tables_dir, "documents").select("text")
    return counts.order_by_count(docs.groupBy("text").agg(F.count(F.lit(1)).alias("n")), "n", ascending=False)


def events_snapshot_scan(spark, tables_dir) -> DataFrame:
    """Newest props per user in one week of the event table read as versioned cells."""
    events = table(spark, tables_dir, "events")
    lo = F.to_timestamp_ntz(F.lit("2024-01-08 00:00:00"))
    hi = F.to_timestamp_ntz(F.lit("2024-01-15 00:00:00"))
    in_range = events.where((F.col("ts") >= lo) & (F.col("ts") < hi))
    newest = in_range.groupBy("user_id").agg(F.max(F.struct("ts", "event_id", "props")).alias("n"))
    return newest.select("user_id", F.col("n.ts").alias("ts"), F.col("n.props").alias("props"))


# ------------------------------------------------------- restartable runs

def incremental_snapshot_export(spark, tables_dir) -> DataFrame:
    """Day-by-day restartable export of the store, 2014-01-01 .. 2014-05-31."""
    return incremental.incremental_snapshot_export(
        cells(spark, tables_dir), "2014-01-01", "2014-05-31", run_dir(spark, "incremental_snapshot_export"))


def latest_report_upsert(spark, tables_dir) -> DataFrame:
    """Newest body per report id, merged window by window, 2014-01-01 .. 2014-05-31."""
    return incremental.latest_report_upsert(
        cells(spark, tables_dir), "2014-01-01", "2014-05-31", run_dir(spark, "latest_report_upsert"),
        windows_per_merge=7)


def method_disagreement_by_channel(spark, tables_dir) -> DataFrame:
    """Per update channel, anchored reports on which the two de-orphaning methods disagree.

    ``head_but_orphan`` counts chain heads that the all-days method orphans;
    ``dropped_but_kept`` counts chain orphans that no fingerprint orphans.
    """
    meta = chain_meta(spark, tables_dir)
    anchored = filters.filter_anchored(meta).select("id", "channel").distinct()
    heads = jobs.deorphan(meta, 1).select("id").distinct().withColumn("h", F.lit(True))
    orphan_ids = jobs.find_orphans(hashes_of(spark, tables_dir)).select("id").distinct() \
        .withColumn("o", F.lit(True))
    flags = anchored.join(heads, "id", "left").join(orphan_ids, "id", "left").select(
        "channel", F.coalesce("h", F.lit(False)).alias("h"), F.coalesce("o", F.lit(False)).alias("o"))
    return flags.groupBy("channel").agg(
        F.count(F.lit(1)).alias("reports"),
        F.sum((F.col("h") & F.col("o")).cast("long")).alias("head_but_orphan"),
        F.sum((~F.col("h") & ~F.col("o")).cast("long")).alias("dropped_but_kept"))
