"""Stored tables: one catalog database per layer, located in the shared folder.

A ``Layer`` is a database created ``LOCATION`` a folder under the shared root
(see ``paddock.workspace``), so its managed tables live there as Parquet.
It offers the writes the jobs need:

* ``overwrite``: full refresh, optionally one folder per partition value;
* ``overwrite_partitions``: replace only the partitions present in a batch
  (dynamic partition overwrite; creates the table on first use);
  ``overwrite_small_partitions`` does so for many partitions of few rows;
* ``drop_partitions``: remove whole partitions, files included;
* ``upsert``: keyed merge that rewrites only the partitions holding rows
  which the batch replaces, and adds the rest beside them. Merged rows are
  first written to a staging table, then published with a dynamic partition
  overwrite, so a stopped load can publish again from the staged rows
  instead of merging twice;
* ``merge``: the same for any combination of stored and new rows.

Writes assume one writer per table and are not atomic across partitions.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import changes

#: The values of a batch's key column are told apart by this many numbers at most, a list that fits every task.
KEY_NUMBERS = 1 << 18
#: Bytes of files that a task reads at most when it writes arranged rows. If it sorts them, that takes over ten times as much memory.
ARRANGED_BYTES = 32 << 20
#: Partitions whose files a task fills side by side, as its rows come. It sorts only rows of further ones.
OPEN_PARTITIONS = 32


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Set a session option for the duration of one write, then restore it."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def sql_literal(value) -> str:
    """A partition value as SQL literal text, for partition specs."""
    if value is None:
        return "NULL"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _listed(columns: str | Sequence[str] | None) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns or [])


def _folder(parts: Sequence[str]) -> Column:
    """The name of a row's partition."""
    return F.concat_ws("/", *(F.col(c).cast("string") for c in parts))


class Layer:
    """A database of managed Parquet tables under ``location``."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")
        self.clustering: dict[str, str] = {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.location}'")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def path(self, table: str) -> str:
        return f"{self.location}/{table}"

    def drop(self, table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")

    def cluster(self, table: str, column: str) -> None:
        """Sort ``table``'s rows by ``column`` inside each written file.

        Parquet then keeps tight min/max statistics per row group, so a filter
        on the column (such as one delivery's ``file_date``) skips the rest.
        """
        self.clustering[table] = column

    def partition_columns(self, table: str) -> list[str]:
        return [c.name for c in self.spark.catalog.listColumns(f"{self.database}.{table}") if c.isPartition]

    def _clustered(self, df: DataFrame, table: str, partition_by: str | Sequence[str] | None, arranged: bool = False) -> DataFrame:
        """Shape rows for a write: few files per partition, sorted for pruning.

        A partitioned write is first rebalanced on the partition columns
        (adaptive execution groups each value's rows into tasks of the
        advisory size and splits a value too big for one task), so a table
        gets a few files per partition instead of one per task and value.
        Rows ``arranged`` by partition already stay where they are.
        """
        parts = _listed(partition_by)
        if parts and not arranged:
            df = df.hint("rebalance", *parts)
        col = self.clustering.get(table)
        if col is None or col in parts:
            return df
        return df.sortWithinPartitions(*parts, col)

    def overwrite(self, df: DataFrame, table: str, partition_by: str | Sequence[str] | None = None, codec: str = "zstd") -> None:
        """Replace the table whole (created if absent); later writes compress as this one does."""
        w = self._clustered(df, table, partition_by).write.mode("overwrite").format("parquet").option("compression", codec)
        if partition_by:
            w = w.partitionBy(*_listed(partition_by))
        with self._side_by_side():
            w.saveAsTable(self.name(table))

    def _side_by_side(self):
        """Writes that need not hold and sort a task's rows to put them into their partitions."""
        return session_setting(self.spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_PARTITIONS))

    def create_as(self, df: DataFrame, table: str) -> DataFrame:
        """``CREATE TABLE … USING parquet AS SELECT``: store a query's result as a new table."""
        self.spark.sql(f"CREATE TABLE {self.name(table)} USING parquet AS SELECT * FROM {{src}}", src=df)
        return self.table(table)

    def append(self, df: DataFrame, table: str) -> None:
        df.write.mode("append").format("parquet").saveAsTable(self.name(table))

    def overwrite_partitions(self, df: DataFrame, table: str, partition_by: str | Sequence[str], arranged: bool = False) -> None:
        """Replace exactly the partitions present in ``df``; keep the others.

        The first write creates the table. Later writes insert by position,
        so columns are put in the stored order (partition columns last); the
        dynamic mode is set only for this write. Rows ``arranged`` by
        partition are written without moving them again, in tasks of
        ``ARRANGED_BYTES`` however large the table is.
        """
        if not self.exists(table):
            self.overwrite(df, table, partition_by)
            return
        stored = self.table(table).columns
        pieces = session_setting(self.spark, "spark.sql.files.maxPartitionBytes", str(ARRANGED_BYTES)) if arranged else nullcontext()
        with session_setting(self.spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"), self._side_by_side(), pieces:
            self._clustered(df.select(*stored), table, partition_by, arranged).write.insertInto(
                self.name(table), overwrite=True)

    def overwrite_small_partitions(self, df: DataFrame, table: str, partition_by: str) -> None:
        """``overwrite_partitions`` for a table of many partitions with few rows each.

        Such a write takes as long as its files take to be made, however small they
        are. They are dealt out to all tasks, not to as few as their size
        asks for, and compressed with a codec that starts quickly.
        """
        with session_setting(self.spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
            if self.exists(table):
                self.overwrite_partitions(df, table, partition_by)
            else:
                self.overwrite(df, table, partition_by, codec="snappy")

    def replace_partitions(self, df: DataFrame, table: str, partition_by: str, parts: DataFrame) -> None:
        """Give the partitions listed in ``parts`` the rows of ``df``, which has no others; those without rows go."""
        self.overwrite_partitions(df, table, partition_by)
        self.drop_partitions(table, partition_by, parts.join(df.select(partition_by).distinct(), partition_by, "left_anti"))

    def drop_partitions(self, table: str, columns: str | Sequence[str], values: DataFrame) -> None:
        """Remove every partition whose values of all partition ``columns`` appear in ``values``.

        The distinct values of one batch are a bounded list of partition
        names, collected to build one multi-partition ``DROP``.
        """
        columns = _listed(columns)
        found = values.select(*columns).where(changes.keys_present(columns)).distinct().collect()
        if not found:
            return
        specs = ", ".join("PARTITION (" + ", ".join(f"`{c}` = {sql_literal(v)}" for c, v in zip(columns, r)) + ")" for r in found)
        self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS {specs}")

    def upsert(self, batch: DataFrame, table: str, keys: Iterable[str], partition_by: str | Sequence[str],
               tag: str | None = None) -> None:
        """Keyed merge of ``batch`` into the table by the rules of ``changes.upsert``.

        The first load creates the table, partitioned by ``partition_by``. A later
        one rewrites the partitions that hold rows it replaces, and those its own
        rows belong to. A table partitioned by the delivery too thus takes new rows
        without touching old ones. A partition column is never NULL; the first
        follows from the key.

        With a ``tag`` naming the load, a load that stopped can be run again until
        ``drop_staged``: a first load then replaces the table, and a later one
        publishes its merged rows, if it had staged them, instead of merging twice.
        """
        keys, load = list(keys), tag or uuid.uuid4().hex[:8]
        first, given, places, staging = (self._staging_name(table, load, what) for what in ("first", "batch", "places", None))
        if not self.exists(table) or self.exists(first):
            if tag is not None:
                # Noted first: a table found later may hold part of this load, or all of it.
                self.overwrite(self.spark.range(1), first)
            self.overwrite(batch, table, partition_by)
            return
        parts = self.partition_columns(table)
        if not self.exists(staging):
            self.overwrite(batch, given)
            incoming, stored = self.table(given), self.table(table)
            own = incoming.select(*parts).distinct()
            self.overwrite(self._matched(stored, incoming, keys, parts[0]).select(*parts).union(own).distinct(), places)
            # Partition names, so that only these are read.
            names = [r[0] for r in self.table(places).select(_folder(parts)).collect()]
            merged = changes.upsert(stored.where(_folder(parts).isin(names)), incoming, keys)
            self.overwrite(merged.hint("rebalance", *parts), staging)
        self._publish(self.table(staging), table, parts, self.table(places), arranged=True)
        if tag is None:
            self.drop_staged(table, load)

    @staticmethod
    def _matched(stored: DataFrame, batch: DataFrame, keys: Sequence[str], part: str) -> DataFrame:
        """The stored rows whose key is in ``batch``; ``part`` follows from the key.

        Most stored rows differ from all of the batch in some key column. They are left out where they
        are read, by short lists of numbers, so that few keys are moved to be compared.
        """
        values = [r[0] for r in batch.select(part).distinct().collect()]
        near = stored.where(F.col(part).isin(values) & changes.keys_present(keys))
        for key in keys:
            number = F.pmod(F.xxhash64(key), F.lit(KEY_NUMBERS)).alias("_number")
            near = near.select("*", number).join(F.broadcast(batch.select(number).distinct()), "_number", "left_semi").drop("_number")
        return near.join(batch.select(*keys), list(keys), "left_semi")

    def _publish(self, staged: DataFrame, table: str, parts: Sequence[str], places: DataFrame, arranged: bool) -> None:
        """Give the partitions listed in ``places`` the staged rows; those without rows go."""
        gone = {*places.select(*parts).distinct().collect()} - {*staged.select(*parts).distinct().collect()}
        self.overwrite_partitions(staged, table, parts, arranged)
        if gone:
            self.drop_partitions(table, parts, self.spark.createDataFrame([*gone], self.table(table).select(*parts).schema))

    def merge(self, batch: DataFrame, table: str, partition_by: str,
              combine: Callable[[DataFrame, DataFrame], DataFrame], tag: str | None = None,
              may_empty: bool = True, reads_stored: bool = True, in_place: bool = False) -> None:
        """Rewrite the partitions ``batch`` touches with ``combine(stored, batch)``.

        ``stored`` holds only the stored rows of those partitions, none of them
        the NULL partition. Touched
        partitions that the combination leaves empty are dropped; a caller
        whose combination never empties a partition passes
        ``may_empty=False`` to skip that check. A combination that ignores the
        stored rows (``reads_stored=False``) is written directly, without
        staging. One that only drops or changes stored rows where they are
        (``in_place=True``) is written without moving them between tasks.
        The first write creates the table from ``combine(None, batch)``.
        """
        if not self.exists(table) and tag is None:
            self.overwrite(combine(None, batch), table, partition_by)
            return
        # Partitions are few, however large the table is.
        touched = F.broadcast(batch.select(partition_by).distinct())
        if not reads_stored and self.exists(table):
            # Nothing is read from the table, so the rows can go straight in;
            # running the load again recomputes the same rows.
            fresh = combine(None, batch)
            self.overwrite_partitions(fresh, table, partition_by)
            if may_empty:
                self.drop_partitions(table, partition_by, touched.join(
                    fresh.select(partition_by).distinct(), partition_by, "left_anti"))
            return
        staging = self._staging_name(table, tag)
        if tag is not None and self.exists(staging):
            staged = self.table(staging)
        elif not self.exists(table):
            # Staged too: a first load stopped later on must not be merged into itself.
            staged, may_empty = self.stage(combine(None, batch), table, tag), False
        else:
            stored = self.table(table)
            current = stored.join(touched, partition_by, "left_semi").select(*stored.columns)
            staged = self.stage(combine(current, batch), table, tag)
        parts = self.partition_columns(table) if self.exists(table) else [partition_by]
        if not may_empty:
            self.overwrite_partitions(staged, table, parts, in_place)
            return
        held = touched if parts == [partition_by] else self.table(table).join(touched, partition_by, "left_semi").select(*parts).distinct()
        self._publish(staged, table, parts, held, in_place)

    @staticmethod
    def _staging_name(table: str, tag: str | None, what: str | None = None) -> str:
        label = re.sub(r"[^0-9A-Za-z]", "_", tag) if tag else uuid.uuid4().hex[:8]
        return "_".join(["_staging", table, label, *([what] if what else [])])

    def stage(self, df: DataFrame, table: str, tag: str | None = None) -> DataFrame:
        """Write ``df`` to a staging table and return it read back.

        Staging cuts the lineage between the rows read from a table and the
        overwrite of that same table.
        """
        staging = self._staging_name(table, tag)
        self.overwrite(df, staging)
        return self.table(staging)

    def drop_staged(self, table: str, tag: str) -> None:
        """Drop the staged rows of one load, which is complete: loading it again merges anew."""
        for what in ("first", "batch", "places", None):
            self.drop(self._staging_name(table, tag, what))

    def drop_staging(self) -> None:
        """Drop the staging tables this layer wrote."""
        for t in self.spark.catalog.listTables(self.database):
            if t.name.startswith("_staging_"):
                self.drop(t.name)
