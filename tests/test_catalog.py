"""Catalogue queries against brute-force statements of their definitions."""

import pytest

from healthsift.operators import filters
from healthsift.operators.extract import chain_metadata
from healthsift.plans import catalog

from . import model

AS_OF = "2014-06-01"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def _pairs(spark, tables):
    return [r.asDict() for r in spark.read.parquet(f"{tables}/report_pairs.parquet").collect()]


def _anchored(spark, tables):
    return [r for p in _pairs(spark, tables) for r in [model.chain_row(p["id"], p["val"], "2014-03-06", AS_OF)]
            if r["valid"] and r["chosen_date"] != ""]


def _hashes(spark, tables):
    return [h for p in _pairs(spark, tables) for h in model.hash_rows(p["id"], p["val"])]


def test_superseded_counts(spark, tables):
    rows = _anchored(spark, tables)
    want = set()
    groups = {}
    for r in rows:
        groups.setdefault(r["checksum"], []).append(r)
    for ck, members in groups.items():
        chains = {m["checksum_all"] for m in members}
        for c in chains:
            if any(o != c and o.startswith(c) for o in chains):
                continue
            carrier = min(m["id"] for m in members if m["checksum_all"] == c)
            covered = {m["id"] for m in members if c.startswith(m["checksum_all"])} - {carrier}
            nd = next(m["ndays_with_session_data"] for m in members if m["checksum_all"] == c)
            want.add((ck, c, carrier, nd, len(covered)))
    got = {tuple(r) for r in catalog.superseded_counts(spark, tables).collect()}
    assert got == want


def test_forked_histories(spark, tables):
    groups = {}
    for r in _anchored(spark, tables):
        groups.setdefault(r["checksum"], []).append(r)
    want = set()
    for ck, members in groups.items():
        chains = {m["checksum_all"] for m in members}
        maximal = [c for c in chains if not any(o != c and o.startswith(c) for o in chains)]
        if len(maximal) >= 2:
            want.add((ck, len(maximal), len(members)))
    assert {tuple(r) for r in catalog.forked_histories(spark, tables).collect()} == want


def test_fingerprint_heads_and_unlinked(spark, tables):
    hashes = _hashes(spark, tables)
    by_ck = {}
    for h in hashes:
        by_ck.setdefault(h["checksum"], []).append(h)

    def rank(m):
        return (m["thisping"] is not None, m["thisping"] or "", m["ndays_with_session_data"], m["total_time"])
    want = set()
    for ck, members in by_ck.items():
        if len(members) < 2:
            continue
        best = max(rank(m) for m in members)
        head = min((m for m in members if rank(m) == best), key=lambda m: m["id"])
        want.add((ck, head["id"], head["thisping"], head["ndays_with_session_data"], head["total_time"],
                  len(members), len({m["id"] for m in members})))
    assert {tuple(r) for r in catalog.fingerprint_heads(spark, tables).collect()} == want

    linked = {m["id"] for members in by_ck.values() if len({x["id"] for x in members}) > 1 for m in members}
    ids = {h["id"] for h in hashes}
    got = {r["id"] for r in catalog.unlinked_reports(spark, tables).collect()}
    assert got == ids - linked


def test_orphan_winners_cover_orphans(spark, tables):
    winners = catalog.orphan_winners(spark, tables).collect()
    orphan_ids = {r["id"] for r in catalog.find_orphans(spark, tables).collect()}
    assert {r["orphan_id"] for r in winners} == orphan_ids
    assert all(r["shared"] >= 1 and r["orphan_id"] != r["winner_id"] for r in winners)


def test_heads_round_trip(spark, tables):
    heads = catalog.deorphan_chain_heads(spark, tables)
    back = catalog.heads_tsv_round_trip(spark, tables)
    assert back.schema == heads.schema

    def norm(rows):
        return sorted(tuple(None if v == "" else v for v in r) for r in rows)
    assert norm(back.collect()) == norm(heads.collect())


def test_heads_are_not_prefixes_of_each_other(spark, tables):
    raw = spark.read.parquet(f"{tables}/report_pairs.parquet")
    meta = filters.filter_anchored(chain_metadata(raw, "2014-03-06", AS_OF))
    heads = catalog.deorphan_chain_heads_top2(spark, tables).collect()
    by = {}
    for h in heads:
        by.setdefault(h["checksum"], []).append(h["checksum_all"])
    for chains in by.values():
        assert len(chains) <= 2
        assert not any(a != b and b.startswith(a) for a in chains for b in chains)
    assert len(by) == meta.select("checksum").distinct().count()
