"""A table with its whole edit history: every version stays readable and can be restored.

``<table>_history`` holds one entry per row that a version added, changed or deleted, stored in a
folder per version. Entries name their row by an identity given when the row first came, not by its
key, so rows with NULL keys and exact copies have a history too. The table as of a version is the
last entry of each row up to it; what a version writes follows the size of the change.

A version counts once ``<table>_versions`` lists it. Entries of a change that stopped before that
are never read, and the next change replaces them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators import changes as M
from paddock.sinks.tables import Layer

#: A row's identity: the version that brought it, and its number among those rows.
ROW = ("born", "row_number")
ENTRY = (*ROW, "change", "version")


class VersionedTable:
    """A table of ``layer`` that keeps every version. One writer at a time."""

    def __init__(self, layer: Layer, table: str):
        self.layer = layer
        self.history = f"{table}_history"
        self.log = f"{table}_versions"

    def versions(self) -> DataFrame:
        """(version, operation, committed_at) of every version."""
        return self.layer.table(self.log)

    def latest(self) -> int:
        if not self.layer.exists(self.log):
            return 0
        return self.versions().agg(F.max("version")).first()[0] or 0

    def entries(self, version: int | None = None) -> DataFrame:
        """What the versions up to ``version``, by default all, changed."""
        last = self.latest() if version is None else min(version, self.latest())
        return self.layer.table(self.history).where(F.col("version") <= last)

    def _rows(self, version: int | None = None) -> DataFrame:
        newest_first = Window.partitionBy(*ROW).orderBy(F.desc("version"))
        last = self.entries(version).withColumn("_nth", F.row_number().over(newest_first)).where("_nth = 1")
        return last.where("change <> 'delete'").drop("_nth", "change", "version")

    def as_of(self, version: int | None = None) -> DataFrame:
        """The table as ``version`` left it; version 0 is empty, and the default is the newest."""
        return self._rows(version).drop(*ROW)

    def _commit(self, entries: DataFrame, operation: str) -> int:
        """Store the entries (identity, change, values) as the next version and list it."""
        version = self.latest() + 1
        tagged = entries.withColumn("version", F.lit(version).cast("bigint"))
        if self.layer.exists(self.history):
            # Left over from a change that stopped.
            self.layer.spark.sql(f"ALTER TABLE {self.layer.name(self.history)} DROP IF EXISTS PARTITION (version = {version})")
        self.layer.overwrite_partitions(tagged, self.history, "version")
        listed = self.layer.spark.range(1).select(
            F.lit(version).cast("bigint").alias("version"), F.lit(operation).alias("operation"), F.current_timestamp().alias("committed_at"))
        self.layer.append(listed, self.log)
        return version

    def _new_rows(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns({"born": F.lit(self.latest() + 1).cast("bigint"), "row_number": F.monotonically_increasing_id(), "change": F.lit("insert")})

    def load(self, batch: DataFrame, keys: Sequence[str]) -> int:
        """Upsert ``batch``: it replaces the rows with its keys, and rows without a match are added.

        Rows with a NULL key never match. Two rows that match one stored row make the load fail.
        """
        if not self.latest():
            return self._commit(self._new_rows(batch), "load")
        stored = self._rows().where(M.keys_present(keys)).select(*keys, *ROW)
        same_key = F.count(F.lit(1)).over(Window.partitionBy(*keys))
        matched = batch.where(M.keys_present(keys)).withColumn("_same", same_key).join(stored, list(keys), "left")
        found = F.col("born").isNotNull()
        change = F.when(~found, "insert").when(F.col("_same") > 1, F.raise_error(F.lit(M.AMBIGUOUS_MATCH))).otherwise("update")
        keyed = matched.select(
            *batch.columns, F.coalesce("born", F.lit(self.latest() + 1)).cast("bigint").alias("born"),
            # Rows without a key take even numbers below.
            F.when(found, F.col("row_number")).otherwise(2 * F.monotonically_increasing_id() + 1).alias("row_number"), change.alias("change"))
        loose = self._new_rows(batch.where(~M.keys_present(keys))).withColumn("row_number", 2 * F.col("row_number"))
        return self._commit(keyed.unionByName(loose), "load")

    def update(self, predicate: Column, assignments: Mapping[str, Column]) -> int:
        """Assign to every row that meets the predicate; NULL meets none."""
        hits = self._rows().where(predicate)
        return self._commit(M.update_where(hits, predicate, assignments).withColumn("change", F.lit("update")), "update")

    def delete(self, predicate: Column) -> int:
        """Delete every row that meets the predicate; NULL meets none."""
        return self._commit(self._rows().where(predicate).withColumn("change", F.lit("delete")), "delete")

    def restore(self, version: int) -> int:
        """Give the table the rows it had as of ``version``, as a new version."""
        if not 0 <= version <= self.latest():
            raise ValueError(f"there is no version {version} to restore")
        now, then = self._rows(), self._rows(version)
        values = [c for c in now.columns if c not in ROW]
        sides = [rows.select(*ROW, F.struct(*values).alias(side)) for rows, side in ((now, "now"), (then, "then"))]
        both = sides[0].join(sides[1], list(ROW), "full").where(~F.col("now").eqNullSafe(F.col("then")))
        change = F.when(F.col("then").isNull(), "delete").when(F.col("now").isNull(), "insert").otherwise("update")
        return self._commit(both.select(*ROW, change.alias("change"), F.coalesce("then", "now").alias("row")).select(*ROW, "change", "row.*"), "restore")

    def summary(self, measure: str) -> DataFrame:
        """One row per version: its operation, the rows it changed, and the table's rows and sum of ``measure`` after it.

        The history is read once: each entry adds the difference to the row's previous entry.
        """
        live = F.col("change") != "delete"
        value = F.when(live, F.col(measure).cast("double"))
        step = {"rows": live.cast("long"), "known": value.isNotNull().cast("long"), "total": F.coalesce(value, F.lit(0.0))}
        earlier = Window.partitionBy(*ROW).orderBy("version")
        steps = self.entries().withColumns({f"_{k}": c for k, c in step.items()}).select(
            "version", "change", *((F.col(f"_{k}") - F.coalesce(F.lag(f"_{k}").over(earlier), F.lit(0))).alias(k) for k in step))
        sums = steps.groupBy("version").agg(
            *(F.count_if(F.col("change") == kind).alias(name) for kind, name in (("insert", "inserted"), ("update", "updated"), ("delete", "deleted"))),
            *(F.sum(k).alias(k) for k in step))
        # One row per version from here on.
        so_far = Window.partitionBy(F.lit(0)).orderBy("version")
        each = self.versions().select("version", "operation").join(sums, "version", "left").fillna(0)
        return each.select(
            "version", "operation", "inserted", "updated", "deleted", F.sum("rows").over(so_far).alias("row_count"),
            F.when(F.sum("known").over(so_far) > 0, F.sum("total").over(so_far)).alias(f"total_{measure}"))

    def erase(self, predicate: Column) -> None:
        """Remove rows that meet the predicate from every version, values and all.

        A row that met it in some versions only is marked as deleted there and keeps the others.
        Erasing again changes nothing, so an erasure that stopped can be run again.
        """
        hit = F.coalesce(predicate, F.lit(False))
        history = self.layer.table(self.history)
        # A few numbers: the versions whose folders have to be written again.
        touched = [r.version for r in history.where(hit).select("version").distinct().collect()]
        if not touched:
            return
        values = [c for c in history.columns if c not in ENTRY]
        others = F.max(~F.col("_hit")).over(Window.partitionBy(*ROW))
        left = history.withColumn("_hit", hit).withColumn("_others", others).where("NOT _hit OR _others").where(F.col("version").isin(touched))
        kept = left.select(
            *ROW, F.when(F.col("_hit"), "delete").otherwise(F.col("change")).alias("change"),
            *(F.when(~F.col("_hit"), F.col(c)).alias(c) for c in values), "version")
        staged = self.layer.stage(kept, self.history, "erase")
        self.layer.replace_partitions(staged, self.history, "version", self.layer.spark.createDataFrame([(v,) for v in touched], "version long"))
        self.layer.drop_staged(self.history, "erase")
