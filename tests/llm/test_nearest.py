"""Nearest neighbours against comparison with all rows."""

import numpy as np

from alertlens.llm.nearest import embedding_neighbours, nearest


def true_neighbours(ids, vectors, queries, count=20):
    out = {}
    for q in queries:
        score = (vectors * vectors[ids == q][0]).sum(1)
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != q][:count]
        out[int(q)] = [(int(ids[i]), float(score[i])) for i in order]
    return out


def test_recall_and_scores(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float64)
    want, got = true_neighbours(ids, vectors, ids[ids % 20 == 0]), {}
    for r in embedding_neighbours(spark, folder).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got.keys() == want.keys() and {len(x) for x in got.values()} == {20}
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 20 for q in want]) >= 0.9
    at = {int(i): v for i, v in zip(ids, vectors)}
    for q, found in got.items():
        assert found == sorted(found, key=lambda x: (-x[1], x[0]))
        assert np.allclose([s for _, s in found], [at[q] @ at[i] for i, _ in found], atol=1e-12)


def test_small_tables_lose_no_neighbours(spark):
    for size in (8, 33, 96):
        vectors = np.random.default_rng(size).normal(size=(90, size))
        frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        got = {}
        for r in nearest(frame.repartition(7), "true").orderBy("query_id", "rank").collect():
            got.setdefault(r.query_id, []).append(r.vec_id)
        want = true_neighbours(np.arange(90), vectors, np.arange(90))
        assert got == {q: [i for i, _ in found] for q, found in want.items()}


def test_unusable_and_equal_vectors(spark, monkeypatch):
    monkeypatch.setattr("alertlens.llm.nearest.PART", 7)
    rows = [(i, [1.0, 0.0, float(i % 2), 1.0]) for i in range(40)]
    rows += [(100, None), (120, [0.0] * 4), (140, [1.0, None, 1.0, 1.0]), (160, [float("nan")] * 4),
             (180, [float("inf"), 0.0, 0.0, 0.0]), (200, [1.0]), (220, [])]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, rank int")
    got = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in nearest(frame, "vec_id % 20 = 0", 5, recall=1.0).collect())
    assert got == [(0, i + 1, v, 2.0) for i, v in enumerate([1, 2, 3, 4, 5])] + \
        [(20, i + 1, v, 2.0) for i, v in enumerate([0, 1, 2, 3, 4])]
    assert nearest(frame.limit(0), "true").count() == 0


def test_repeated_rows_and_single_components(spark):
    frame = spark.createDataFrame([(i, [float(i)]) for i in (*range(30), *range(30))], "vec_id long, embedding array<double>")
    got = nearest(frame, "vec_id = 20", 5, recall=1.0).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in got] == [(i + 1, 29 - i, 20.0 * (29 - i)) for i in range(5)]
