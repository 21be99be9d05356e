"""Centroid clustering (k-means) of integer vectors, exact and repeatable.

Vectors are cut into blocks of neighbouring dimensions. A chunk of vectors keeps each distinct
subvector of a block once, in a dictionary, and codes in place of the subvectors themselves, so
nothing is lost. In every round the distances from a chunk's dictionary to all centroids are
computed once, and a vector's distance is the sum of what its codes look up. Chunks are stored as
table rows, so that rounds read the codes only; new centroids come from sums grouped in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from paddock.llm.scratch import Scratch
from paddock.llm.text import table

#: Neighbouring dimensions of a block, and vectors that share a dictionary.
WIDTH, CHUNK = 2, 2048
#: Components are held within this distance of zero, so that sums of squares fit 64 bits.
LARGEST = 2 ** 27


def integer_vector(vector: Column, size: int) -> Column:
    """floor(256 * x) of every component; NULL if a component is missing or not finite, or the size differs."""
    held = F.transform(vector, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(256 * F.greatest(
        F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x.cast("double"))))).cast("int")))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when((F.size(vector) == size) & F.coalesce(usable, F.lit(False)), held)


def _encode(size: int, width: int):
    """Vectors as chunks: their ids, a dictionary per block, and each vector's codes into them."""

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), CHUNK):
                part = batch.iloc[start:start + CHUNK]
                vectors = np.stack(part["vector"].to_numpy())
                entries, codes, held = [], [], 0
                for first in range(0, size, width):
                    block = np.ascontiguousarray(vectors[:, first:first + width])
                    # Whole subvectors are compared as bytes, which is exact.
                    _, at, code = np.unique(block.view(f"V{block.shape[1] * 4}").ravel(), return_index=True, return_inverse=True)
                    entries.append(block[at].ravel())
                    codes.append(code.ravel() + held)
                    held += len(at)
                yield pd.DataFrame({"ids": [part["vec_id"].to_numpy()], "dictionary": [np.concatenate(entries)],
                                    "held": [np.array([len(e) for e in entries])], "codes": [np.stack(codes, axis=1).ravel()]})

    return chunks


def _decode(chunk, size: int, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first dimension, subvectors, codes) of every block of a chunk; codes count from the block's first entry."""
    codes = np.asarray(chunk.codes).reshape(len(chunk.ids), -1)
    start = before = 0
    for i, first in enumerate(range(0, size, width)):
        entries = np.asarray(chunk.dictionary[start:start + chunk.held[i]], np.int64).reshape(-1, min(width, size - first))
        yield first, entries, codes[:, i] - before
        start += chunk.held[i]
        before += len(entries)


def _nearest(chunk, centroids: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(centroid, squared distance) of a chunk's vectors; ties go to the smaller number."""
    total = np.zeros((len(chunk.ids), len(centroids)), np.int64)
    for first, entries, codes in _decode(chunk, centroids.shape[1], width):
        known = ((entries[:, None, :] - centroids[None, :, first:first + width]) ** 2).sum(axis=2)
        total += known[codes]
    nearest = total.argmin(axis=1)
    return nearest, total[np.arange(len(total)), nearest]


def _sums(centroids: np.ndarray, width: int):
    """(cluster, n, totals) of a partition: how many vectors are nearest to a centroid, and their sum."""

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, totals = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            for chunk in batch.itertuples():
                nearest, _ = _nearest(chunk, centroids, width)
                n += np.bincount(nearest, minlength=len(n))
                for first, entries, codes in _decode(chunk, centroids.shape[1], width):
                    for i in range(entries.shape[1]):
                        np.add.at(totals[:, first + i], nearest, entries[codes, i])
        used = np.flatnonzero(n)
        yield pd.DataFrame({"cluster": used, "n": n[used], "totals": list(totals[used])})

    return summed


def _assigned(centroids: np.ndarray, width: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk in batch.itertuples():
                nearest, distance = _nearest(chunk, centroids, width)
                yield pd.DataFrame({"vec_id": chunk.ids, "cluster": nearest, "distance": distance})

    return rows


def cluster(vectors: DataFrame, starts: DataFrame, rounds: int, width: int = WIDTH) -> tuple[DataFrame, DataFrame]:
    """Cluster ``vectors`` (vec_id, vector) from the centroids ``starts`` (cluster, vector).

    Returns (vec_id, cluster, distance) for every vector with a value, repeated rows each on their
    own, and (cluster, vector) with the final centroids. ``vector`` holds integers, and ``starts`` a
    few rows numbered from 0. A round moves a centroid to the mean of its vectors, rounded down; one
    without vectors stays.
    """
    scratch, spark = Scratch(vectors.sparkSession, "clusters"), vectors.sparkSession
    centroids = np.array([r.vector for r in starts.orderBy("cluster").collect()], np.int64)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), starts
    size = centroids.shape[1]
    chunks = scratch.save(vectors.where("vector IS NOT NULL").select("vec_id", "vector").mapInPandas(
        _encode(size, width), "ids array<long>, dictionary array<int>, held array<int>, codes array<int>"))
    for _ in range(rounds):
        parts = chunks.mapInPandas(_sums(centroids, width), "cluster int, n long, totals array<long>")
        sums = parts.select("cluster", "n", F.posexplode("totals").alias("i", "total")).groupBy("cluster", "i").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total"))
        for r in sums.collect():
            centroids[r.cluster, r.i] = r.total // r.n
    final = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, vector array<long>")
    return scratch.save(chunks.mapInPandas(_assigned(centroids, width), "vec_id long, cluster int, distance long")), final


def vector_clusters(spark: SparkSession, tables_dir: str, size: int = 64, clusters: int = 40, rounds: int = 5) -> DataFrame:
    """Every vector with its cluster, its distance, the inertia of its cluster and of all, and its centroid's digest.

    Components become integers; vectors of another size, or with a missing or infinite component,
    take no part. The vectors first in the order of a digest of their ids are the first centroids.
    """
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", integer_vector(F.col("embedding"), size).alias("vector")).where("vector IS NOT NULL")
    picked = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(picked, "vector").limit(clusters).select(F.struct(picked.alias("picked"), "vector").alias("start"))
    starts = first.agg(F.sort_array(F.collect_list("start")).alias("starts")).select(F.posexplode("starts").alias("cluster", "start")).select("cluster", "start.vector")
    rows, centroids = cluster(vectors, starts, rounds)
    # As many rows as there are clusters.
    inertia = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    digest = F.sha2(F.array_join(F.transform("vector", lambda x: x.cast("string")), ","), 256)
    about = inertia.withColumn("inertia", F.sum("cluster_inertia").over(W.partitionBy(F.lit(0)))).join(
        centroids.select("cluster", digest.alias("centroid_sha256")), "cluster")
    return rows.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
