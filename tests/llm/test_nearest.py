"""Recall against brute force, exact scores, and defined results for odd vectors."""

import os

import numpy as np
from pyspark.sql import functions as F

from marketframe.llm.nearest import nearest


def exact(ids, x, q, k=20):
    own = np.flatnonzero(ids == q)[0]
    scores = x @ x[own]
    order = [i for i in np.lexsort((ids, -scores)) if i != own][:k]
    return ids[order].tolist(), scores[order]


def test_recall_on_embeddings(spark, data_dir):
    df = spark.read.parquet(os.path.join(data_dir, "sf0.1", "embeddings.parquet"))
    rows = df.select("vec_id", "embedding").collect()
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    found = {}
    for r in nearest(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r)
    assert len(found) == (ids % 20 == 0).sum()
    hits = 0
    for q, own in found.items():
        best, scores = exact(ids, x, q)
        assert [r.rank for r in own] == list(range(1, 21))
        hits += len({r.vec_id for r in own} & set(best))
        for r in own:
            assert abs(r.score - x[ids == r.vec_id][0] @ x[ids == q][0]) < 1e-9
    assert hits >= 0.95 * 20 * len(found)


def test_copies_lengths_and_unusable_vectors(spark):
    rng = np.random.default_rng(3)
    x = [*(rng.standard_normal((40, 6)) * rng.uniform(0.1, 5, (40, 1))).tolist(), *[[1.0, 2.0, 0.0, 0.0, 1.0, 0.0]] * 60]
    odd = [None, [], [0.0] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    df = spark.createDataFrame([(i, e, "n") for i, e in enumerate(x + odd)], "vec_id long, embedding array<double>, node string")
    found = {}
    for r in nearest(df, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    ids = np.arange(100)
    assert sorted(found) == list(range(0, 100, 10))
    assert all(own == exact(ids, np.array(x), q)[0] for q, own in found.items() if q >= 40)
    assert sum(len(set(own) & set(exact(ids, np.array(x), q)[0])) for q, own in found.items()) >= 190
    assert nearest(df.where("vec_id < 5"), F.col("vec_id") == 0).count() == 4
    assert nearest(df.limit(0), F.lit(True)).count() == 0


def test_recall_beside_one_long_vector(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((1500, 8))
    x[7] *= 1000
    df = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    found = {}
    for r in nearest(df, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    assert sum(len(own & set(exact(np.arange(1500), x, q)[0])) for q, own in found.items()) >= 0.95 * 20 * 30


def test_recall_with_widely_differing_lengths(spark):
    rng = np.random.default_rng(6)
    x = rng.standard_normal((11_000, 16)) * rng.lognormal(0, 1, (11_000, 1))
    df = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    found = {}
    for r in nearest(df, F.col("vec_id") % 100 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    assert sum(len(own & set(exact(np.arange(11_000), x, q)[0])) for q, own in found.items()) >= 0.9 * 20 * 110


def test_few_vectors_over_many_partitions(spark):
    rows = [(i, [float(i + 1), 1.0][:1 + i % 2]) for i in range(6)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(8)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    found = [(r.vec_id, r.score) for r in nearest(df, F.col("vec_id") == 1).orderBy("rank").collect()]
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert found == [(5, 13.0), (4, 10.0), (3, 9.0), (2, 6.0), (0, 2.0)]


def test_recall_in_tight_groups(spark):
    rng = np.random.default_rng(8)
    x = rng.standard_normal((5, 64))[np.arange(3000) % 5] + 0.05 * rng.standard_normal((3000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    df = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    found = {}
    for r in nearest(df, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    assert sum(len(own & set(exact(np.arange(3000), x, q)[0])) for q, own in found.items()) >= 0.95 * 20 * 60
