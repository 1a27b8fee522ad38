"""Catalogue jobs on tables made up for the test, and on tables stored in several files."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from healthsift.operators import orphans
from healthsift.plans import catalog, jobs
from healthsift.schemas import CELL_SCHEMA, RAW_PAIR_SCHEMA


def _rows(df):
    return sorted(tuple(repr(v) for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def split_tables(data_dir, tmp_path_factory):
    """The odd tables, each stored as a folder of four files."""
    root = tmp_path_factory.mktemp("tables")
    for name in ("report_cells", "report_pairs", "report_lines"):
        table = pq.read_table(f"{data_dir}/odd/{name}.parquet")
        (root / f"{name}.parquet").mkdir()
        step = -(-table.num_rows // 4)
        for i in range(4):
            pq.write_table(table.slice(i * step, step), root / f"{name}.parquet" / f"part-{i}.parquet")
    return str(root)


# Sections that every complete report has.
LAST = {"org.vendor.addons.active": {"_v": 1, "a": {"name": "n", "version": "1", "type": "extension"}},
        "org.vendor.sysinfo.sysinfo": {"cpuCount": 2, "memoryMB": 1000, "architecture": "x86"}}


def _report(days, os="Linux", ping="2014-03-20"):
    """A made-up version 2 report with one session on each of ``days``."""
    sessions = {d: {"org.vendor.appSessions.previous": {"main": [i]}} for i, d in enumerate(days)}
    return {"version": 2, "thisPingDate": ping, "geoCountry": "XX", "data": {"days": sessions, "last": LAST},
            "engineAppInfo": {"version": "30", "updateChannel": "beta", "os": os, "xpcomabi": "x", "appBuildID": "1"}}


def test_platform_names_keep_tabs_and_line_breaks(spark, tmp_path):
    body = json.dumps(_report([], os="odd\tname\nhere"))
    cells = [("a", "data:json", dt.datetime(2014, 3, 1, tzinfo=dt.timezone.utc), body)]
    spark.createDataFrame(cells, CELL_SCHEMA).write.parquet(f"{tmp_path}/report_cells.parquet")
    assert [(r["os"], r["cnt"]) for r in catalog.platform_report(spark, str(tmp_path)).collect()] == [("odd\tname\nhere", 1)]


def test_upload_lag_does_not_depend_on_the_time_zone(spark, tmp_path):
    cells = [("a", "data:json", dt.datetime(2014, 3, 20, 1, tzinfo=dt.timezone.utc), json.dumps(_report([])))]
    spark.createDataFrame(cells, CELL_SCHEMA).write.parquet(f"{tmp_path}/report_cells.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert [tuple(r) for r in catalog.upload_lag_distribution(spark, str(tmp_path)).collect()] == [(0, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_superseded_counts_match_their_definition(spark, data_dir):
    for tables in (f"{data_dir}/odd", f"{data_dir}/sf0.01"):
        meta = [r for r in catalog.anchored_meta(spark, tables).collect()]
        chains = {}
        for r in meta:
            chains.setdefault(r["checksum"], {}).setdefault(r["checksum_all"], set()).add(r["id"])
        want = {}
        for checksum, group in chains.items():
            for chain in group:
                if not any(o != chain and o.startswith(chain) for o in group):
                    ids = set().union(*(ids for o, ids in group.items() if chain.startswith(o)))
                    want[checksum, chain] = len(ids) - 1
        got = {(r["checksum"], r["checksum_all"]): r["superseded"] for r in catalog.superseded_counts(spark, tables).collect()}
        assert got == want


def test_superseded_counts_an_id_with_two_histories_once(spark, tmp_path):
    days = ["2014-03-10", "2014-03-11", "2014-03-12"]
    fork = _report(days)
    fork["data"]["days"][days[2]] = {"org.vendor.appSessions.previous": {"main": [99]}}
    pairs = [("x", json.dumps(_report(days[:2]))), ("x", json.dumps(_report(days))), ("m", json.dumps(fork))]
    spark.createDataFrame(pairs, RAW_PAIR_SCHEMA).write.parquet(f"{tmp_path}/report_pairs.parquet")
    got = {r["id"]: r["superseded"] for r in catalog.superseded_counts(spark, str(tmp_path)).collect()}
    assert got == {"x": 0, "m": 1}


def test_orphan_lags_match_their_definition(spark, data_dir):
    hashes = jobs.extract_hashes(spark.read.parquet(f"{data_dir}/odd/report_pairs.parquet")).cache()
    rows = hashes.collect()
    heads = {r["checksum"]: r["thisping"] for r in orphans.fingerprint_heads(hashes).collect()}
    losers = orphans.loser_rows(hashes).collect()

    def day(text):
        try:
            return dt.date.fromisoformat(text) if text and len(text) == 10 else None
        except ValueError:
            return None

    latest = {}
    for r in losers:
        latest.setdefault((r["id"], r["channel"], r["thisping"]), []).append(day(heads[r["checksum"]]))
    want = {}
    for (_, channel, ping), days in latest.items():
        top, own = max((d for d in days if d), default=None), day(ping)
        lag = (top - own).days if top and own else None
        want[channel, lag] = want.get((channel, lag), 0) + 1
    got = {(r["channel"], r["lag_days"]): r["orphans"] for r in catalog.orphan_lag_by_channel(spark, f"{data_dir}/odd").collect()}
    assert rows and got == want and all(lag is None or lag >= 0 for _, lag in got)
