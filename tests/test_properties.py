"""Properties: results do not depend on row order, partitioning or JSON spacing."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from healthsift.operators import selection
from healthsift.operators.extract import chain_metadata

tokens = st.lists(st.integers(min_value=0, max_value=3), min_size=0, max_size=4)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("gh"), tokens), min_size=1, max_size=12), st.integers(1, 3),
       st.integers(1, 5))
def test_chain_heads_are_maximal_and_partition_free(spark, rows, n, parts):
    data = [(f"id{i:02d}", g * 40, g * 40 + "".join(f"0x{t}L" for t in toks), len(toks) + 1)
            for i, (g, toks) in enumerate(rows)]
    df = spark.createDataFrame(data, "id string, checksum string, checksum_all string, "
                                     "ndays_with_session_data int")
    a = sorted(map(tuple, selection.chain_heads(df, n).collect()))
    b = sorted(map(tuple, selection.chain_heads(df.repartition(parts), n).collect()))
    assert a == b
    chains = {r[2] for r in data}
    for _, ck, chain, _ in a:
        assert not any(o != chain and o.startswith(chain) for o in chains)


def test_metadata_ignores_spacing(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/report_pairs.parquet").limit(40).collect()
    spaced = []
    for r in raw:
        try:
            spaced.append((r["id"], json.dumps(json.loads(r["val"]), indent=2)))
        except (TypeError, ValueError):
            continue
    tight = [(i, json.dumps(json.loads(v), separators=(",", ":"))) for i, v in spaced]
    a = chain_metadata(spark.createDataFrame(spaced, "id string, val string"), "2014-03-06", "2014-06-01")
    b = chain_metadata(spark.createDataFrame(tight, "id string, val string"), "2014-03-06", "2014-06-01")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
