"""Restartable window exports: a stopped and resumed run equals a single run."""

import datetime as dt
import tempfile

from healthsift import session
from healthsift.plans import incremental
from healthsift.schemas import CELL_SCHEMA

from . import model


def _per_window(cells, first, last):
    out = set()
    d = dt.date.fromisoformat(first)
    while d <= dt.date.fromisoformat(last):
        lo = dt.datetime.combine(d, dt.time())
        snap = model.snapshot(cells, lo, lo + dt.timedelta(days=1))
        out |= {(d, k, v) for k, v in snap.items()}
        d += dt.timedelta(days=1)
    return out


def test_incremental_export_resumes_without_gaps(spark, data_dir):
    cells = spark.read.parquet(f"{data_dir}/odd/report_cells.parquet")
    folder = tempfile.mkdtemp(prefix="incr-")
    first, last = "2014-01-01", "2014-02-15"
    incremental.incremental_snapshot_export(cells, first, "2014-01-12", folder, windows_per_job=5)
    done = incremental.completed_windows(spark, folder)
    assert len(done) == 12
    result = incremental.incremental_snapshot_export(cells, first, last, folder, windows_per_job=5)
    got = {(r["window_start"], r["id"], r["val"]) for r in result.collect()}
    assert len(got) == result.count()
    assert got == _per_window([r.asDict() for r in cells.collect()], first, last)
    # running again changes nothing
    again = incremental.incremental_snapshot_export(cells, first, last, folder, windows_per_job=5)
    assert again.count() == len(got)


def test_upsert_equals_one_shot_snapshot(spark, data_dir):
    cells = spark.read.parquet(f"{data_dir}/odd/report_cells.parquet")
    folder = tempfile.mkdtemp(prefix="upsert-")
    first, last = "2014-01-01", "2014-05-31"
    incremental.latest_report_upsert(cells, first, "2014-02-19", folder, windows_per_merge=20)
    result = incremental.latest_report_upsert(cells, first, last, folder, windows_per_merge=20)
    got = {r["id"]: r["val"] for r in result.collect()}
    want = model.snapshot([r.asDict() for r in cells.collect()], dt.datetime(2014, 1, 1), dt.datetime(2014, 6, 1))
    assert got == want


def test_upsert_rewrites_only_parts_that_changed(spark, tmp_path):
    at = lambda day, hour=1: dt.datetime(2014, 1, day, hour, tzinfo=dt.timezone.utc)
    cells = [(f"k{i}", "data:json", at(1), "old") for i in range(40)] + [("k7", "data:json", at(3), "new"), ("k7", "data:json", at(3, 0), "between")]
    table = spark.createDataFrame(cells, CELL_SCHEMA)
    result = incremental.latest_report_upsert(table, "2014-01-01", "2014-01-04", str(tmp_path), parts=8)
    assert {r.id: r.val for r in result.collect()} == {f"k{i}": "new" if i == 7 else "old" for i in range(40)}
    written = {p.name: len([x for x in p.iterdir() if x.name.startswith("part=")]) for p in (tmp_path / "target").iterdir()}
    assert written == {"version=2014-01-01": 8, "version=2014-01-03": 1}


def test_upsert_stores_a_body_a_few_times_at_most(spark, tmp_path, monkeypatch):
    at = lambda day: dt.datetime(2014, 1, day, 1, tzinfo=dt.timezone.utc)
    # One id gets a new body every day, the others come once.
    table = spark.createDataFrame([(k, "data:json", at(d), f"body{d}") for d in range(1, 8) for k in ("same", f"k{d}")], CELL_SCHEMA)
    want = {"same": "body7", **{f"k{d}": f"body{d}" for d in range(1, 8)}}
    for fold, most in ((8, 14), (2, 28)):
        monkeypatch.setattr(incremental, "FOLD", fold)
        folder = f"{tmp_path}/{fold}"
        incremental.latest_report_upsert(table, "2014-01-01", "2014-01-05", folder, parts=1)
        result = incremental.latest_report_upsert(table, "2014-01-01", "2014-01-07", folder, parts=1)
        assert sorted((r.id, r.val) for r in result.collect()) == sorted(want.items())
        assert spark.read.parquet(f"{folder}/target").count() <= most


def test_only_own_run_folders_are_removed(spark):
    session.remove_run_folders(spark)
    mine = session.run_dir(spark, "mine")
    other = mine.replace("mine-", "other-")
    for path in (mine, other):
        spark.range(3).write.parquet(path)
    assert session.remove_run_folders(spark) == 1 and spark.read.parquet(other).count() == 3
    assert session.remove_run_folders(spark) == 0
