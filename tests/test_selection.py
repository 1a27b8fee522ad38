"""Chain heads, orphans, snapshots and numbering against brute-force versions."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from healthsift.operators import counts, filters, orphans, selection
from healthsift.operators.extract import chain_metadata, day_hashes
from healthsift.plans import catalog
from healthsift.schemas import CHAIN_COLUMNS, ORPHAN_COLUMNS
from healthsift.sources.cells import snapshot_scan

from . import model

AS_OF = "2014-06-01"
SETS = ["sf0.01", "odd"]


def _key(rows, cols):
    return sorted(tuple(repr(r[c]) for c in cols) for r in rows)


@pytest.mark.parametrize("name", SETS)
@pytest.mark.parametrize("n", [0, 1, 2, 3])
def test_chain_heads_match_model(spark, data_dir, name, n):
    raw = spark.read.parquet(f"{data_dir}/{name}/report_pairs.parquet")
    meta = filters.filter_anchored(chain_metadata(raw, "2014-03-06", AS_OF)).cache()
    got = [r.asDict() for r in selection.chain_heads(meta, n).collect()]
    want = model.chain_heads([r.asDict() for r in meta.collect()], n)
    assert _key(got, CHAIN_COLUMNS) == _key(want, CHAIN_COLUMNS)


def test_chain_heads_hand_worked(spark):
    # Numbers stand for day tokens; group g holds a=[1,2,3], b=[1,2], c=[1,2,3], d=[1,9], e=[1].
    def chain(tokens):
        return "g" * 40 + "".join(f"0x{t}L" for t in tokens[1:])
    rows = [("a", [1, 2, 3]), ("b", [1, 2]), ("c", [1, 2, 3]), ("d", [1, 9]), ("e", [1])]
    data = [(i, "g" * 40, chain(t), len(t)) for i, t in rows] + [("f", "h" * 40, "h" * 40, 1)]
    df = spark.createDataFrame(data, "id string, checksum string, checksum_all string, ndays_with_session_data int")
    heads = {n: sorted(r["id"] for r in selection.chain_heads(df, n).collect()) for n in (0, 1, 2, 5)}
    assert heads == {0: ["f"], 1: ["a", "f"], 2: ["a", "d", "f"], 5: ["a", "d", "f"]}


@pytest.mark.parametrize("name", SETS)
def test_orphans_match_model(spark, data_dir, name):
    raw = spark.read.parquet(f"{data_dir}/{name}/report_pairs.parquet")
    hashes = day_hashes(raw).cache()
    got = [r.asDict() for r in orphans.find_orphans(hashes).collect()]
    want = model.orphans([r.asDict() for r in hashes.collect()])
    assert _key(got, ORPHAN_COLUMNS) == _key(want, ORPHAN_COLUMNS)


def test_orphans_hand_worked(spark):
    rows = [
        ("p", "2014-01-10", ["A", "B"], 5), ("q", "2014-01-20", ["B", "C"], 5), ("r", "2014-01-30", ["C", "D"], 5),
        ("s", "2014-01-30", ["E"], 5), ("t", "2014-01-30", ["F", "G"], 1), ("u", "2014-01-30", ["F"], 9),
        ("v", "2014-01-30", ["H"], 1), ("w", "2014-01-30", ["H"], 2), ("x", None, ["I"], 5),
        ("y", "2014-01-01", ["I"], 5), ("z", "2014-01-01", ["D", "D"], 5),
    ]
    data = [(i, tp, c, len(set(cs)), tt) for i, tp, cs, tt in rows for c in cs]
    df = spark.createDataFrame(data, "id string, thisping string, checksum string, "
                                     "ndays_with_session_data int, total_time int")
    losers = {r["id"] for r in orphans.loser_rows(df).collect()}
    assert losers == {"p", "q", "u", "v", "x"}


def test_snapshot_matches_model(spark, data_dir):
    cells = spark.read.parquet(f"{data_dir}/odd/report_cells.parquet")
    lo, hi = dt.datetime(2014, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2014, 1, 15, tzinfo=dt.timezone.utc)
    got = {r["id"]: r["val"] for r in snapshot_scan(cells, lo, hi).collect()}
    # collected timestamps are naive UTC under the session time zone
    want = model.snapshot([r.asDict() for r in cells.collect()], lo.replace(tzinfo=None), hi.replace(tzinfo=None))
    assert got == want


def test_enumerate_in_group_is_gapless(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.01/report_pairs.parquet")
    hashes = day_hashes(raw)
    order = [F.col("thisping").desc_nulls_last(), F.col("ndays_with_session_data").desc(),
             F.col("total_time").desc(), F.col("id").asc()]
    got = selection.enumerate_in_group(hashes, "checksum", order, partitions=5).collect()
    assert len(got) == hashes.count()
    by_group = {}
    for r in got:
        by_group.setdefault(r["checksum"], []).append(r)
    for members in by_group.values():
        assert sorted(m["i"] for m in members) == list(range(1, len(members) + 1))
        ordered = sorted(members, key=lambda m: m["i"])
        keys = [(m["thisping"] is None, [-ord(ch) for ch in (m["thisping"] or "")],
                 -m["ndays_with_session_data"], -m["total_time"], m["id"]) for m in ordered]
        assert keys == sorted(keys)


def test_pick_one_keeps_one_member_per_group(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (None, "b"), (5, None)], "doc_id long, text string")
    got = selection.pick_one(df, ["text"], id_col="doc_id").collect()
    assert sorted((r["text"] or "") for r in got) == ["", "a", "b"]
    members = {(r["doc_id"], r["text"]) for r in df.collect()}
    assert all((r["doc_id"], r["text"]) in members for r in got)
    again = selection.pick_one(df.repartition(3), ["text"], id_col="doc_id").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, again), key=repr)


def test_equal_counts_are_sorted_by_many_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ordered = counts.order_by_count(spark.range(4000).selectExpr("cast(id as string) text", "if(id < 5, 2, 1) n"), "n", ascending=False)
        rows = ordered.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [r.n for r in rows] == [2] * 5 + [1] * 3995 and max(Counter(r.task for r in rows).values()) < 2000


def test_trial_export_sorts_ids_without_payloads(spark, data_dir):
    plan = catalog.limit_rows(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "Limit" not in plan
