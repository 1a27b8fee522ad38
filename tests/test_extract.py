"""Extraction profiles against the plain-Python model, on real and odd tables."""

import pytest

from healthsift.operators.extract import chain_metadata, day_hashes, dedup_metadata, flatten_reports
from healthsift.sources.text import read_report_lines

from . import model

AS_OF = "2014-06-01"
SETS = ["sf0.01", "odd"]


def _pairs(spark, data_dir, name):
    return spark.read.parquet(f"{data_dir}/{name}/report_pairs.parquet")


def _rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def _norm(rows):
    out = []
    for r in rows:
        r = dict(r)
        if "addons" in r:
            r["addons"] = sorted(tuple(sorted(m.items())) for m in r["addons"])
        out.append(tuple(sorted((k, repr(v)) for k, v in r.items())))
    return sorted(out)


@pytest.mark.parametrize("name", SETS)
def test_flat_matches_model(spark, data_dir, name):
    raw = _pairs(spark, data_dir, name)
    got = _rows(flatten_reports(raw, AS_OF))
    want = [model.flat_row(r["id"], r["val"], AS_OF) for r in _rows(raw)]
    assert _norm(got) == _norm(want)


@pytest.mark.parametrize("name", SETS)
def test_chain_matches_model(spark, data_dir, name):
    raw = _pairs(spark, data_dir, name)
    got = _rows(chain_metadata(raw, "2014-03-06", AS_OF))
    want = [model.chain_row(r["id"], r["val"], "2014-03-06", AS_OF) for r in _rows(raw)]
    assert _norm(got) == _norm(want)


@pytest.mark.parametrize("name", SETS)
def test_dedup_matches_model(spark, data_dir, name):
    raw = read_report_lines(spark.read.parquet(f"{data_dir}/{name}/report_lines.parquet"))
    got = _rows(dedup_metadata(raw, "2014-01-15", AS_OF))
    want = [model.dedup_row(r["id"], r["val"], "2014-01-15", AS_OF) for r in _rows(raw)]
    assert _norm(got) == _norm(want)


@pytest.mark.parametrize("name", SETS)
def test_day_hashes_match_model(spark, data_dir, name):
    raw = _pairs(spark, data_dir, name)
    got = _rows(day_hashes(raw))
    want = [h for r in _rows(raw) for h in model.hash_rows(r["id"], r["val"])]
    assert _norm(got) == _norm(want)


def test_checksums_ignore_key_order_and_spacing(spark):
    # Made-up reports for the test: the same history written two ways.
    a = ('{"version":2,"thisPingDate":"2014-03-05","engineAppInfo":{"os":"Linux"},'
         '"data":{"last":{},"days":{"2014-03-01":{"org.vendor.appSessions.previous":{"main":[1],"x":[2]}}}}}')
    b = ('{ "data": { "days": { "2014-03-01": { "org.vendor.appSessions.previous": { "x": [2], "main": [1] } } },'
         ' "last": { } }, "engineAppInfo": { "os": "Linux" }, "thisPingDate": "2014-03-05", "version": 2 }')
    raw = spark.createDataFrame([("a", a), ("b", b)], "id string, val string")
    meta = {r["id"]: r for r in chain_metadata(raw, "2014-03-06", AS_OF).collect()}
    assert meta["a"]["checksum_all"] == meta["b"]["checksum_all"] != ""
    hashes = {r["id"]: r["checksum"] for r in day_hashes(raw).collect()}
    assert hashes["a"] == hashes["b"]


def test_fixture_payloads(spark):
    # Made-up version 2 and 3 reports for the test.
    v2 = ('{"version": 2, "lastPingDate": "2014-03-01", "thisPingDate": "2014-03-05", "geoCountry": "DE",'
          ' "engineAppInfo": {"version": "27.0", "updateChannel": "release", "os": "Linux",'
          ' "xpcomabi": "x86_64-gcc3", "platformBuildID": "20140201", "appBuildID": "20140202"},'
          ' "data": {"last": {"org.vendor.addons.active": {"_v": 1, "a@example.org": {"name": "Shown name",'
          ' "userDisabled": false}}, "org.vendor.sysinfo.sysinfo": {"cpuCount": 4, "memoryMB": 8192,'
          ' "architecture": "x86-64"}, "org.vendor.appSessions.current": {"startDay": 16134, "activeTicks": 0,'
          ' "totalTime": 900, "main": 40}}, "days": {"2013-09-06": {"org.vendor.appSessions.previous":'
          ' {"main": [31]}}, "2013-09-07": {"org.vendor.appSessions.previous": {"main": [32]}},'
          ' "2014-01-01": {"crashes": {"n": 1}}, "2014-03-04": {"org.vendor.appSessions.previous":'
          ' {"main": [33]}}}}}')
    v3 = ('{"version": 3, "thisPingDate": "2014-03-05", "environments": {"current": {"engineAppInfo":'
          ' {"version": "28.0", "os": "Android"}, "org.vendor.addons.active": {"_v": 1}}}}')
    raw = spark.createDataFrame([("p", v2), ("q", v3)], "id string, val string")
    flat = {r["id"]: r for r in flatten_reports(raw, "2014-03-06").collect()}
    assert flat["p"]["addons"] == [{"name": "a@example.org", "userDisabled": "False"}]
    assert flat["q"]["last"] == -1 and flat["q"]["channel"] == "UA" and flat["q"]["cpus"] == 0
    meta = chain_metadata(raw, "2014-03-06", "2014-03-06").where("id = 'p'").first()
    assert (meta["chosen_date"], meta["ndays"], meta["ndays_with_session_data"]) == ("2013-09-07", 4, 2)
    assert meta["checksum_all"].count("0x") == 1 and meta["checksum_all"].endswith("L")
    rows = day_hashes(raw).collect()
    assert len(rows) == 3 and {r["ndays_with_session_data"] for r in rows} == {3}
    assert {(r["active_ticks"], r["first_paint"]) for r in rows} == {(0, -1)}
