"""Nearest neighbours against all inner products."""

import numpy as np

from healthsift.llm import neighbour_graph
from healthsift.llm.nearest_neighbours import nearest, neighbours_of_sample

SCHEMA = "vec_id long, embedding array<float>, ids string, shard string, rank int, score double"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, "x", None, 1, 1.0) for i, v in rows], SCHEMA).repartition(3)


def brute_force(rows, queries, k):
    def takes_part(v):
        return v is not None and None not in v and np.isfinite(v).all() and any(v)
    kept = {i: np.array(v, np.float32).astype(float) for i, v in rows if i is not None and takes_part(v)}
    out = {}
    for i, v in queries:
        if i in kept:
            scores = sorted((-float(kept[i] @ w), j) for j, w in kept.items() if j != i and len(w) == len(kept[i]))
            out[i] = [(j, -s) for s, j in scores[:k]]
    return out


def grouped(found):
    out = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_small_tables_are_searched_in_full(spark):
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(size=5) * rng.choice([0.01, 1, 30])).tolist()) for i in range(120)]
    rows += [(200 + i, [1.0, 2.0, 0.0, 0.0, 1.0]) for i in range(60)] + [(300, [1.0, 0.0]), (301, [0.0, 2.0]), (302, [-3.0, 0.5])]
    rows += [(400, None), (401, []), (402, [0.0] * 5), (403, [1.0, None, 1.0, 1.0, 1.0]), (404, [float("nan")] * 5), (405, [float("inf"), 1.0, 1.0, 1.0, 1.0]), (None, [1.0] * 5)]
    for shard_rows in (1000, 50):
        got = grouped(nearest(frame(spark, rows + rows[:3]), frame(spark, [r for r in rows if r[0] is None or r[0] % 3 == 0]), k=10, shard_rows=shard_rows))
        want = brute_force(rows, [r for r in rows if r[0] is None or r[0] % 3 == 0], 10)
        assert got.keys() == {i for i, near in want.items() if near}
        for i, near in got.items():
            assert np.allclose([s for _, s in near], [s for _, s in want[i]]) and (i < 200 or [j for j, _ in near] == [j for j, _ in want[i]])


def test_recall(spark):
    rng = np.random.default_rng(2)
    middle = rng.normal(size=(6, 32))
    vectors = np.concatenate([rng.normal(size=(2500, 32)), np.repeat(middle, 250, axis=0) + 0.1 * rng.normal(size=(1500, 32))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    queries = rows[::20]
    got, want = grouped(nearest(frame(spark, rows), frame(spark, queries), shard_rows=1500)), brute_force(rows, queries, 20)
    assert got.keys() == want.keys() and all(len(x) == 20 for x in got.values())
    assert np.mean([len({j for j, _ in got[i]} & {j for j, _ in want[i]}) / 20 for i in got]) > 0.95


def test_every_vector_can_be_reached():
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.normal(size=(20, 16)), 60, axis=0) + 0.01 * rng.normal(size=(1200, 16))
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    edges, entry = neighbour_graph.build(vectors)
    reached, ahead = {entry}, [entry]
    while ahead:
        ahead = [int(j) for i in ahead for j in edges[i] if j >= 0 and j not in reached and not reached.add(int(j))]
    assert len(reached) == len(vectors)


def test_sample_of_a_table(spark, data_dir):
    got = grouped(neighbours_of_sample(spark, f"{data_dir}/odd"))
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_dir}/odd/embeddings.parquet").collect()]
    want = brute_force(rows, [r for r in rows if r[0] % 20 == 0], 20)
    assert {i: [j for j, _ in near] for i, near in got.items()} == {i: [j for j, _ in near] for i, near in want.items()}


def test_no_vectors(spark):
    assert nearest(frame(spark, []), frame(spark, [])).collect() == []
