"""Plan checks: no Python in the hot path, one parse per report, pushed filters, hot keys split."""

import pytest
from pyspark.sql import functions as F

from healthsift.operators import filters, orphans, selection
from healthsift.operators.extract import chain_metadata, day_hashes, dedup_metadata, flatten_reports
from healthsift.plans import catalog
from healthsift.schemas import DAY_HASH_COLUMNS


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_extractors_parse_once_and_use_no_python(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/report_pairs.parquet")
    for df in [flatten_reports(raw, "2014-06-01"), dedup_metadata(raw, "2014-01-15", "2014-06-01"),
               filters.filter_anchored(chain_metadata(raw, "2014-03-06", "2014-06-01")),
               day_hashes(raw)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert _optimized(df).count("VariantExpressionEvalUtils.parseJson") == 1


def test_jobs_extract_only_what_they_ask_for(spark, data_dir):
    """Add-ons, checksums, fingerprints and payload copies are left out where a result does not need them."""
    d = f"{data_dir}/sf0.001"
    addons, digests = ("transform_values", "map_concat"), ("sha1(", "md5(", "crc32(")
    for job in (catalog.hardware_profile_counts, catalog.version_mix_by_ping_day, catalog.daily_upload_counts):
        assert not any(x in _optimized(job(spark, d)) for x in addons)
    stats = _optimized(catalog.ingest_stats(spark, d))
    assert not any(x in stats for x in (*addons, *digests, "geoCountry", "payload#", "updateChannel"))
    rejects = _optimized(catalog.rejected_reports(spark, d))
    assert not any(x in rejects for x in (*addons, *digests, "geoCountry"))
    assert all(x in _optimized(catalog.flat_table(spark, d)) for x in addons)


def test_pushed_filters_and_pruned_columns(spark, data_dir, tmp_path):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/report_pairs.parquet")
    path = str(tmp_path / "meta")
    chain_metadata(raw, "2014-03-06", "2014-06-01").write.parquet(path)
    plan = _plan(filters.filter_anchored(spark.read.parquet(path)).select("checksum"))
    assert "PushedFilters: [IsNotNull(valid), IsNotNull(chosen_date), EqualTo(valid,true)" in plan
    assert "ReadSchema: struct<valid:boolean,checksum:string,chosen_date:string>" in plan


def test_chain_heads_limit_runs_before_the_shuffle(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/report_pairs.parquet")
    heads = selection.chain_heads(filters.filter_anchored(chain_metadata(raw, "2014-03-06", "2014-06-01")), 2)
    heads.collect()
    plan = heads._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("job", [orphans.linkable_rows, orphans.orphan_winners, orphans.orphan_lags])
def test_joins_split_a_hot_fingerprint(spark, tmp_path, job):
    """Half of all rows share one fingerprint; without broadcasts, their join is spread over several tasks."""
    i = F.col("id")
    columns = {"checksum": F.when(i % 2 == 0, "hot").otherwise(F.md5((i / 4).cast("int").cast("string"))), "thisping": F.lit("2014-03-20"),
               "ndays_with_session_data": (i % 50).cast("int"), "total_time": (i % 7).cast("int"), "id": F.sha1(i.cast("string"))}
    rows = spark.range(0, 40_000, 1, 8).select(*(columns.get(c, F.lit(None).cast("string")).alias(c) for c in DAY_HASH_COLUMNS))
    rows.write.parquet(f"{tmp_path}/hashes")
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}
    before = {name: spark.conf.get(name, None) for name in conf}
    try:
        for name, value in conf.items():
            spark.conf.set(name, value)
        df = job(spark.read.parquet(f"{tmp_path}/hashes"))
        assert df.collect()
        assert "skew=true" in _plan(df)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value) if value is not None else spark.conf.unset(name)
