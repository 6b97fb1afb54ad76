"""Nearest neighbours against a comparison with all vectors."""

import numpy as np
from pyspark.sql import functions as F

from paddock.llm import nearest
from paddock.llm.stored import Steps


def plain_nearest(rows, query_id, vector, most=5):
    def cosine(a, b):
        return float(np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b)))

    scored = [(-cosine(np.array(v, float), np.array(vector, float)), k) for k, v in rows if k != query_id and len(v) == len(vector)]
    return [(k, -s) for s, k in sorted(scored)[:most]]


def table(spark, rows):
    return spark.createDataFrame([(k, None if v is None else [None if x is None else float(x) for x in v], "x") for k, v in rows], "vec_id long, embedding array<float>, rank string")


def test_odd_vectors_and_copies(spark):
    random = np.random.default_rng(3)
    good = [(k, random.normal(size=4).astype("f4").tolist()) for k in range(60)]
    good += [(100 + k, good[7][1]) for k in range(20)] + [(200, [1.0, 2.0]), (210, [2.0, 1.0])]
    odd = [(300, None), (310, []), (320, [0.0] * 4), (330, [1.0, None, 1.0, 1.0]), (340, [1.0, float("nan"), 0.0, 0.0]), (350, [float("inf")] * 4), (None, good[1][1])]
    found = nearest.nearest_vectors(table(spark, good + odd + good[:3]), F.col("vec_id") % 10 == 0).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        by_query.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    queries = {k: v for k, v in good if k % 10 == 0}
    assert set(by_query) == set(queries)
    for k, v in queries.items():
        expected = plain_nearest(good, k, v)
        assert [(n + 1, i) for n, (i, _) in enumerate(expected)] == [(n, i) for n, i, _ in by_query[k]]
        assert np.allclose([s for _, s in expected], [s for *_, s in by_query[k]], rtol=0, atol=1e-12)


def test_recall_over_several_shards(spark):
    random = np.random.default_rng(4)
    centres = random.normal(size=(10, 32))
    vectors = (centres[random.integers(0, 10, 3000)] + random.normal(size=(3000, 32))).astype("f4")
    rows = table(spark, list(enumerate(vectors.tolist()))).select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    index = nearest.index_vectors(rows, Steps(spark, "test"), shard_vectors=800)
    assert index.shards == 4 and index.nodes.count() == 3000
    found = {}
    for r in nearest.search(index, rows.where("id % 50 = 0")).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = {q: set(np.argsort(-(unit @ unit[q]))[1:6].tolist()) for q in range(0, 3000, 50)}
    assert np.mean([len(true[q] & found[q]) / 5 for q in true]) >= 0.95


def test_too_few_vectors(spark):
    few = table(spark, [(0, [1.0, 0.0]), (50, [1.0, 1.0])])
    assert {(r.query_id, r.vec_id, r.rank) for r in nearest.nearest_vectors(few, F.col("vec_id") % 50 == 0).collect()} == {(0, 50, 1), (50, 0, 1)}
    assert nearest.nearest_vectors(few.where("vec_id = 0"), F.lit(True)).count() == 0
    assert nearest.nearest_vectors(few.limit(0), F.lit(True)).count() == 0
