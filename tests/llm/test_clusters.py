"""Centroid clustering against plain Python integers, over small vectors that the tests make up."""

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from paddock.llm import clusters

SCHEMA = "vec_id long, embedding array<double>, cluster string, distance string"


def plain(rows, size, k, rounds):
    vectors = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
               if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    key = {i: hashlib.sha256(f"2:{i}".encode()).hexdigest() for i, _ in vectors}
    centroids = [list(v) for _, v in sorted(vectors, key=lambda x: (key[x[0]], x[1]))[:k]]

    def assign():
        out = []
        for i, v in vectors:
            found = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            out.append((i, found.index(min(found)), min(found)))
        return out

    for _ in range(rounds):
        at = assign()
        for c in range(len(centroids)):
            own = [v for (_, v), (_, a, _) in zip(vectors, at) if a == c]
            if own:
                centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    at = assign()
    inertia = [sum(d for _, a, d in at if a == c) for c in range(len(centroids))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, a, d, inertia[a], sum(inertia), digest[a]) for i, a, d in at)


@pytest.mark.parametrize("size", [5, 6])
def test_clusters_of_a_table(spark, tmp_path, size):
    """Repeated rows and ids, ties, missing and infinite components, other sizes, one hot group of copies."""
    r = random.Random(size)
    rows = [(i, [r.gauss(i % 4, 0.1) for _ in range(size)]) for i in range(600)]
    rows += [(1000 + i, [0.5] * size) for i in range(300)] + rows[:3] + [(7, [-1.25] * size)]
    rows += [(2000, None), (2001, []), (2002, [1.0] * (size + 1)), (2003, [None] * size), (2004, [float("nan")] * size), (2005, [float("inf")] + [0.0] * (size - 1))]
    spark.createDataFrame([(*row, "c", "d") for row in rows], SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    result = clusters.vector_clusters(spark, str(tmp_path), size=size, clusters=9, rounds=4)
    assert sorted(map(tuple, result.collect())) == plain(rows, size, 9, 4)


def test_no_vectors(spark, tmp_path):
    spark.createDataFrame([(1, None, "c", "d")], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert clusters.vector_clusters(spark, str(tmp_path)).count() == 0


def test_blocks_of_any_width_agree(spark):
    r = random.Random(3)
    vectors = spark.createDataFrame([(i, [r.randint(-9, 9) for _ in range(7)]) for i in range(500)], "vec_id long, vector array<int>")
    starts = vectors.where("vec_id < 6").select(F.col("vec_id").cast("int").alias("cluster"), "vector")
    one, three, all_seven = ({tuple(r) for r in clusters.cluster(vectors, starts, 3, width)[0].collect()} for width in (1, 3, 7))
    assert one == three == all_seven and len(one) == 500
