"""Ranks and running totals that hold up when one group is huge.

``rank_within`` gives SQL ``RANK()`` (ties share a rank, then a gap) without
sorting every row of a partition in one task: it counts rows per distinct
ordering tuple, ranks those few tuples, and joins the rank back. A season
with a third of all rows is then a hash join, not a single-task sort.

``running_total`` gives a per-group cumulative sum with a ``RANGE`` frame
(rows equal in the order count together) in two levels: chunk totals are
prefixed first, then each chunk is summed on its own, so a hot group is
split across as many tasks as it has chunks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.workspace import shared_root


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def rank_within(df: DataFrame, partition: Sequence[str], order: Sequence[tuple[str, Column]],
                name: str = "rank") -> DataFrame:
    """Add ``name`` = 1 + rows of the same partition strictly ahead in ``order``.

    ``order`` pairs each ordering column with its sort expression, e.g.
    ``("total_points", F.desc_nulls_last("total_points"))``. NULLs in
    partition or order columns compare equal to each other. With no
    partition columns the rank is global and computed without moving all
    rows to one task (see ``_global_ahead``).
    """
    part, cols = list(partition), [c for c, _ in order]
    keys = part + cols
    alias = {c: f"_rk{i}" for i, c in enumerate(keys)}
    hist = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    if part:
        ahead = Window.partitionBy(*part).orderBy(*[e for _, e in order]).rowsBetween(
            Window.unboundedPreceding, -1)
        hist = hist.withColumn("_ahead", F.coalesce(F.sum("_n").over(ahead), F.lit(0)))
    else:
        hist = _global_ahead(hist, [e for _, e in order])
    hist = hist.withColumn(name, (F.col("_ahead") + 1).cast("int"))
    hist = hist.select(*[F.col(c).alias(alias[c]) for c in keys], name)
    on = reduce(lambda a, b: a & b, [df[c].eqNullSafe(hist[alias[c]]) for c in keys])
    return df.join(hist, on, "inner").select(*[df[c] for c in df.columns], hist[name])


def _global_ahead(hist: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Rows strictly ahead of each distinct tuple, over the whole table.

    The distinct tuples are range-partitioned in sort order; each range is
    summed on its own, and a range's offset is the total of the ranges
    before it (one small row per range). No single task sees every row.
    """
    ranged = hist.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # Sampled ranges may differ from one evaluation to the next, so both uses read one stored copy.
    shared_root(hist.sparkSession)
    ranged = ranged.withColumn("_within", F.coalesce(F.sum("_n").over(within), F.lit(0))).checkpoint()
    totals = ranged.groupBy("_part").agg(F.sum("_n").alias("_total"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_total").over(before), F.lit(0))).drop("_total")
    return ranged.join(F.broadcast(offsets), "_part").withColumn(
        "_ahead", F.col("_offset") + F.col("_within")).drop("_part", "_within", "_offset")


def running_total(df: DataFrame, group: Sequence[str], value: str, order: Sequence[str],
                  chunk: Column, name: str) -> DataFrame:
    """Add ``name`` = sum of ``value`` (NULL as 0) over the group's rows at or before this one.

    Rows are ordered by ``order`` ascending; rows with equal order values
    count together. ``chunk`` must be a function of the order columns that
    never decreases along the order (for example the date of a date-time).
    """
    group, order = list(group), list(order)
    v = F.coalesce(F.col(value).cast("double"), F.lit(0.0))
    staged = df.withColumn("_chunk", chunk)
    chunk_totals = staged.groupBy(*group, "_chunk").agg(F.sum(v).alias("_chunk_sum"))
    before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_totals = chunk_totals.withColumn(
        "_before", F.coalesce(F.sum("_chunk_sum").over(before), F.lit(0.0))
    ).drop("_chunk_sum")
    within = Window.partitionBy(*group, "_chunk").orderBy(*order).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    ) if len(order) == 1 else None
    if within is None:
        # RANGE frames take one order column; a dense rank of the order tuple
        # inside the chunk turns several columns into one.
        staged = staged.withColumn(
            "_pos", F.dense_rank().over(Window.partitionBy(*group, "_chunk").orderBy(*order))
        )
        within = Window.partitionBy(*group, "_chunk").orderBy("_pos").rangeBetween(
            Window.unboundedPreceding, Window.currentRow
        )
    staged = staged.withColumn("_within", F.sum(v).over(within))
    c = chunk_totals.alias("_c")
    out = staged.join(c, _null_safe_on(staged, c, group + ["_chunk"]), "inner")
    return out.select(
        *[staged[col] for col in df.columns],
        (c["_before"] + staged["_within"]).alias(name),
    )
