"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors count as sparse documents whose terms are their dimensions. Candidates lie in
blocks that keep the greatest and least value of each term. For every query the sum of
its terms' maxima bounds all scores in a block. Blocks are scored in the order of
their bounds, until the next bound is below the k-th score found so far.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from paddock.llm.text import table

#: Candidates and queries that one task compares; more are dealt to more tasks.
CANDIDATES, QUERIES = 16_384, 1024
#: Neighbouring candidates that share one set of term maxima.
RANGE = 256
NONE = np.iinfo(np.int64).min
FOUND = "query_id long, vec_id long, score long"


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(scores, ids) of the k best vectors for each query, best first, ties to the smaller id.

    A query never finds its own id. Places without a vector have the score NONE.
    Components are whole numbers; sums are exact below 2^53.
    """
    order = np.lexsort((ids, np.abs(vectors).argmax(axis=1)))  # alike vectors share a range
    vectors, ids = vectors[order], ids[order]
    starts = np.arange(0, len(ids), RANGE)
    most, least = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ most.T + np.minimum(queries, 0) @ least.T
    ranked = np.argsort(-bounds, axis=1, kind="stable")
    scores = np.full((len(queries), k), NONE)
    found = np.full((len(queries), k), -1)
    for turn in range(len(starts)):
        block = ranked[:, turn]
        active = bounds[np.arange(len(queries)), block] >= scores[:, -1]
        if not active.any():
            break
        for b in np.unique(block[active]):
            who = np.flatnonzero(active & (block == b))
            part = slice(starts[b], starts[b] + RANGE)
            new = (queries[who] @ vectors[part].T).astype(np.int64)
            new[query_ids[who, None] == ids[None, part]] = NONE
            all_scores = np.hstack((scores[who], new))
            all_ids = np.hstack((found[who], np.broadcast_to(ids[part], new.shape)))
            best = np.lexsort((all_ids, -np.maximum(all_scores, NONE + 1)), axis=1)[:, :k]
            scores[who] = np.take_along_axis(all_scores, best, axis=1)
            found[who] = np.take_along_axis(all_ids, best, axis=1)
    return scores, found


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best rows of ``vectors`` for each of ``queries``.

    Both have (vec_id, vector), the vector an array of whole numbers; missing components
    at its end count as zero. Ties go to the smaller vec_id. Rows with NULL in id or
    vector take no part, and queries that share an id count once.
    """

    def parts(rows: DataFrame, size: int) -> int:
        return max(1, -(-rows.count() // size))

    def dealt(rows: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        places = F.sequence(F.lit(0), F.lit(m - 1))
        return rows.withColumns({own: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"), other: F.explode(places)})

    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    queries = queries.where(usable).select("vec_id", "vector").dropDuplicates(["vec_id"])
    vectors = vectors.where(usable).select("vec_id", "vector")
    q, v = parts(queries, QUERIES), parts(vectors, CANDIDATES)

    def compare(asked: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or offered.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        width = max(1, *map(len, asked["vector"]), *map(len, offered["vector"]))
        query_ids = asked["vec_id"].to_numpy()
        scores, ids = search(_matrix(asked["vector"], width), query_ids, _matrix(offered["vector"], width),
                             offered["vec_id"].to_numpy(), k)
        rows, places = np.nonzero(scores != NONE)
        return pd.DataFrame({"query_id": query_ids[rows], "vec_id": ids[rows, places], "score": scores[rows, places]})

    asked = dealt(queries, "q", q, "v", v).groupBy("q", "v")
    offered = dealt(vectors, "v", v, "q", q).groupBy("q", "v")
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = asked.cogroup(offered).applyInPandas(compare, FOUND).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_numbers(vector: Column) -> Column:
    """Components as floor(256 x); NULL if one is missing or not finite."""
    number = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(number, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(finite, F.transform(number, lambda x: F.floor(x * 256)))


def nearest_vectors(spark: SparkSession, tables_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """The k nearest of all vectors for each vector whose id is divisible by ``every``."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return top_k(vectors.where(F.col("vec_id") % every == 0), vectors, k)
