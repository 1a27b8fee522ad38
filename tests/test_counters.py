"""Version and error counters of the chain profile against the plain-Python model."""

from collections import Counter

from healthsift.operators.extract import extraction_log, ingest_stats, rejected_reports

from . import model

AS_OF = "2014-06-01"


def _model_counters(pairs):
    counts, errors = Counter(), []
    for p in pairs:
        try:
            version = model.version_of(model.loads(p["val"]))
        except model.Invalid:
            counts["errors"] += 1
            errors.append(p["id"])
            continue
        counts[f"docv{version}"] += 1
        if version == 2 and not model.chain_row(p["id"], p["val"], "2014-03-06", AS_OF)["valid"]:
            counts["errors"] += 1
            errors.append(p["id"])
    return counts, sorted(errors, key=str)


def test_chain_counters_and_rejects(spark, data_dir):
    for name in ["sf0.1", "odd"]:
        raw = spark.read.parquet(f"{data_dir}/{name}/report_pairs.parquet")
        log = extraction_log(raw, "chain", as_of=AS_OF, start_date="2014-03-06")
        got = {r["counter"]: r["n"] for r in ingest_stats([("chain", log)]).collect()}
        want, want_errors = _model_counters([r.asDict() for r in raw.collect()])
        assert got == dict(want)
        rejected = sorted((r["id"] for r in rejected_reports([log]).collect()), key=str)
        assert rejected == want_errors


def test_flat_counters(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/odd/report_pairs.parquet")
    log = extraction_log(raw, "flat", as_of=AS_OF)
    got = {r["counter"]: r["n"] for r in ingest_stats([("flat", log)]).collect()}
    want = Counter()
    for p in (r.asDict() for r in raw.collect()):
        try:
            version = model.version_of(model.loads(p["val"]))
            if version in (2, 3):
                want[f"docv{version}"] += 1
        except model.Invalid:
            pass
        if not model.flat_row(p["id"], p["val"], AS_OF)["valid"]:
            want["errors"] += 1
    assert got == dict(want)


def test_dedup_and_hash_counters(spark, data_dir):
    from healthsift.sources.text import read_report_lines

    raw = spark.read.parquet(f"{data_dir}/odd/report_pairs.parquet")
    lines = read_report_lines(spark.read.parquet(f"{data_dir}/odd/report_lines.parquet"))
    dedup_log = extraction_log(lines, "dedup", as_of=AS_OF, start_date="2014-01-15")
    hash_log = extraction_log(raw, "hashes", as_of=AS_OF)
    got = {(r["profile"], r["counter"]): r["n"]
           for r in ingest_stats([("dedup", dedup_log), ("hashes", hash_log)]).collect()}
    want = Counter()
    for p in (r.asDict() for r in lines.collect()):
        try:
            version = model.version_of(model.loads(p["val"]))
        except model.Invalid:
            want[("dedup", "errors")] += 1
            continue
        want[("dedup", "docv2" if version == 2 else "v3records")] += 1
        if version == 2 and not model.dedup_row(p["id"], p["val"], "2014-01-15", AS_OF)["valid"]:
            want[("dedup", "errors")] += 1
    for p in (r.asDict() for r in raw.collect()):
        try:
            version = model.version_of(model.loads(p["val"]))
        except model.Invalid:
            want[("hashes", "errors")] += 1
            continue
        want[("hashes", f"docv{version}")] += 1
    # a version 2 report that yields no rows is an error unless it simply has no session day
    errors = [r for r in hash_log.where("error IS NOT NULL AND version_seen = 2").collect()]
    for r in errors:
        assert model.hash_rows(r["id"], r["val"]) == []
    want[("hashes", "errors")] += len(errors)
    assert got == dict(want)
