"""Row-level changes on DataFrames: keyed upserts, updates and deletes.

These give Parquet tables the effects of a transactional table format's
``MERGE``, ``UPDATE`` and ``DELETE`` as ordinary DataFrame-to-DataFrame
operators; ``sinks.tables`` stores their results.

Merge rules (those of a standard ``MERGE`` with ``=`` keys):

* a NULL in any key never matches, so such source rows are always inserted;
* every stored row matching a source row is replaced by it;
* two source rows matching one stored row make the merge fail (the
  expression raises when the rows are computed; nothing is written);
* unmatched source rows are all inserted, duplicates included;
* stored rows absent from the source stay; a source NULL overwrites a value;
* assigned values are cast to the target column's type.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

AMBIGUOUS_MATCH = "merge failed: several source rows match one stored row"


def keys_present(keys: Iterable[str], prefix: str = "") -> Column:
    """True when no key column is NULL."""
    return reduce(lambda a, b: a & b, [F.col(f"{prefix}{k}").isNotNull() for k in keys])


def _align(df: DataFrame, like: DataFrame) -> DataFrame:
    """Project ``df`` onto ``like``'s columns by name, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in like.schema.fields])


def unmatched_salt(keys: Iterable[str], side: Column, columns: Iterable[str]) -> Column:
    """NULL for a row with a full key; for a row with a NULL key, its ``side``
    (load number or stored/incoming) with a hash of the whole row.

    Added to a window's partition key, it splits NULL-key rows (which never
    match) into small groups that never mix two sides, so one pass over the
    data handles both kinds of rows and NULL keys never pile up in one task.
    The value depends only on the row, so a recomputed task routes every row
    the same way.
    """
    return F.when(keys_present(keys), F.lit(None)).otherwise(
        F.struct(side.alias("side"), F.xxhash64(*[F.col(c) for c in columns]).alias("row")))


def _repeat(df: DataFrame, copies: str) -> DataFrame:
    """Emit each row ``copies`` times (1 for nearly every row)."""
    return df.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col(copies).cast("int")))).drop("_copy", copies)


def upsert(target: DataFrame | None, source: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Replace matched stored rows with their source row; insert the rest.

    ``target`` ``None`` is a first load: the source is inserted as it is.
    The stored rows a key matches are each replaced, so their number stays.
    Stored and source rows with a full key meet in one shuffle on the key
    (a window counting each side); rows with a NULL key pass through.
    """
    keys = list(keys)
    if target is None:
        return source
    source = _align(source, target)
    both = target.withColumn("_src", F.lit(False)).unionByName(source.withColumn("_src", F.lit(True)))
    w = Window.partitionBy(*keys, "_salt")
    keyed = both.withColumn("_salt", unmatched_salt(keys, F.col("_src"), target.columns)).withColumns({
        "_src_n": F.sum(F.col("_src").cast("int")).over(w),
        "_tgt_n": F.sum((~F.col("_src")).cast("int")).over(w),
    })
    # One column tells what becomes of either kind, so that the rows move once.
    copies = (
        F.when(~F.col("_src"), F.when(F.col("_src_n") == 0, F.lit(1)).otherwise(F.lit(0)))
        .when(F.col("_tgt_n") == 0, F.lit(1))
        .when(F.col("_src_n") > 1, F.raise_error(F.lit(AMBIGUOUS_MATCH)))
        .otherwise(F.col("_tgt_n"))
    )
    return _repeat(keyed.withColumn("_copies", copies), "_copies").select(*target.columns)


def upsert_columns(
    target: DataFrame,
    source: DataFrame,
    keys: Iterable[str],
    update_set: Mapping[str, Column],
    insert_values: Mapping[str, Column],
) -> DataFrame:
    """Column-level merge: separate assignments for matched and new rows.

    Expressions see the stored row as ``tgt.<col>`` and the source row as
    ``src.<col>``. On a match only ``update_set`` columns change; the others
    keep their stored value. An inserted row takes ``insert_values`` and NULL
    in every unlisted column. Stored and source rows meet in one shuffle on
    the key: each stored row picks up its (single) matching source row from
    a window over the key.
    """
    keys = list(keys)
    tgt_type = T.StructType([T.StructField(f.name, f.dataType) for f in target.schema.fields])
    src_type = T.StructType([T.StructField(f.name, f.dataType) for f in source.schema.fields])
    key_cols = [F.col(k).alias(f"_k_{k}") for k in keys]
    stored = target.select(F.struct(*target.columns).alias("tgt"), F.lit(None).cast(src_type).alias("src"),
                           *key_cols, F.lit(False).alias("_src"))
    incoming = source.select(F.lit(None).cast(tgt_type).alias("tgt"), F.struct(*source.columns).alias("src"),
                             *key_cols, F.lit(True).alias("_src"))
    kk = [f"_k_{k}" for k in keys]
    both = stored.unionByName(incoming).withColumn(
        "_salt", unmatched_salt(kk, F.col("_src"), ["tgt", "src"]))
    w = Window.partitionBy(*kk, "_salt")
    both = both.withColumns({
        "_src_n": F.sum(F.col("_src").cast("int")).over(w),
        "_tgt_n": F.sum((~F.col("_src")).cast("int")).over(w),
        "_match": F.max_by(F.col("src"), F.col("_src").cast("int")).over(w),
    })
    fields = target.schema.fields
    kept = both.where(~F.col("_src") & (F.col("_src_n") == 0)).select(
        *[F.col(f"tgt.{f.name}").alias(f.name) for f in fields])
    updated = both.where(~F.col("_src") & (F.col("_src_n") > 0)).withColumn("src", F.col("_match")).select(*[
        F.when(F.col("_src_n") > 1, F.raise_error(F.lit(AMBIGUOUS_MATCH)))
        .otherwise(update_set.get(f.name, F.col(f"tgt.{f.name}")))
        .cast(f.dataType).alias(f.name)
        for f in fields
    ])
    inserted = both.where(F.col("_src") & (F.col("_tgt_n") == 0)).select(*[
        insert_values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in fields
    ])
    return kept.unionByName(updated).unionByName(inserted)


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """``UPDATE t SET c = e WHERE p`` in one projection; NULL ``p`` changes nothing."""
    hit = F.coalesce(predicate, F.lit(False))
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.select(*[
        F.when(hit, assignments[c].cast(types[c])).otherwise(F.col(c)).alias(c)
        if c in assignments else F.col(c)
        for c in df.columns
    ])


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """``DELETE FROM t WHERE p``; a row whose predicate is NULL stays."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def replay_upserts(changes: DataFrame, keys: Iterable[str], version: str = "version",
                   deleted: Column | None = None) -> DataFrame:
    """The table a sequence of ``upsert`` loads leaves, computed in one plan.

    ``changes`` holds every load's source rows tagged with its ``version``
    (load order). The result equals applying ``upsert`` for each version in
    turn to an empty table: per key, the row of the latest load, repeated as
    many times as the first load inserted it; rows with a NULL key from every
    load. A later load carrying two rows for a key that already exists
    fails, as the sequential merge would. Rows marked ``deleted`` remove their
    key's rows up to their version. One shuffle on the key.
    """
    keys = list(keys)
    v = F.col(version)
    w = Window.partitionBy(*keys, "_salt")
    salted = changes.withColumn("_salt", unmatched_salt(keys, v, changes.columns))
    if deleted is not None:
        gone = F.max(F.when(deleted, v)).over(w)
        salted = salted.withColumn("_gone", gone).where(F.col("_gone").isNull() | (v > F.col("_gone"))).drop("_gone")
    keyed = salted.withColumns({
        "_first": F.min(v).over(w),
        "_last": F.max(v).over(w),
    })
    later = v > F.col("_first")
    keyed = keyed.withColumns({
        "_n_first": F.sum(F.when(v == F.col("_first"), 1).otherwise(0)).over(w),
        "_later_rows": F.sum(F.when(later, 1).otherwise(0)).over(w),
        "_later_loads": F.size(F.collect_set(F.when(later, v)).over(w)),
    })
    latest = keyed.where(v == F.col("_last")).withColumn(
        "_copies",
        F.when(F.col("_later_rows") > F.col("_later_loads"), F.raise_error(F.lit(AMBIGUOUS_MATCH)))
        .when(F.col("_last") > F.col("_first"), F.col("_n_first"))
        .otherwise(F.lit(1)),
    ).drop("_first", "_last", "_n_first", "_later_rows", "_later_loads", "_salt")
    return _repeat(latest, "_copies")


def row_lifetimes(changes: DataFrame, keys: Iterable[str], version: str = "version") -> DataFrame:
    """Every load's source rows with ``until``, the load that replaced them (NULL if none), and ``copies``.

    It tells all states that ``replay_upserts`` gives for the first so many loads: the rows of a
    version are those from it or before whose ``until`` is later or NULL, each ``copies`` times.
    ``version`` is a number.
    """
    v = F.col(version)
    key = Window.partitionBy(*keys, "_salt")
    later = key.orderBy(v).rangeBetween(1, Window.unboundedFollowing)
    same = Window.partitionBy(*keys, "_salt", version)
    seen = changes.withColumn("_salt", unmatched_salt(keys, v, changes.columns)).withColumns({
        "_first": F.min(v).over(key), "until": F.min(v).over(later), "_rows": F.count(F.lit(1)).over(same)})
    copies = F.when(v == F.col("_first"), 1).when(F.col("_rows") > 1, F.raise_error(F.lit(AMBIGUOUS_MATCH))).otherwise(
        F.sum(F.when(v == F.col("_first"), 1).otherwise(0)).over(key))
    return seen.withColumn("copies", copies).drop("_salt", "_first", "_rows")
