"""A fact table that keeps the deliveries it was made from, so that any of them can be replaced.

``<table>_batches`` holds every delivery's rows in a folder of its own. The table is what upserting
them in date order leaves, computed anew for those partitions only that a delivery touches. So a
delivery may come late, or again and corrected: later ones keep their say.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.changes import replay_upserts
from paddock.sinks.tables import Layer


class DeliveredTable:
    """``table`` of ``layer``, keyed by ``keys`` and stored by ``partition_by``, which follows from the key."""

    def __init__(self, layer: Layer, table: str, keys: Sequence[str], partition_by: str):
        self.layer, self.table, self.keys, self.partition_by = layer, table, list(keys), partition_by
        self.batches = f"{table}_batches"
        self.touched = f"_touched_{table}"

    def rows(self) -> DataFrame:
        return self.layer.table(self.table)

    def put(self, batch: DataFrame, file_date: str) -> None:
        """Take in the delivery of ``file_date``, in place of the one kept for that date, if any.

        ``batch`` has a column ``file_date`` with that date. A put that stopped ends the same when it is
        run again. If two of its rows match one row of an earlier delivery it fails, and nothing changes.
        """
        layer, part = self.layer, self.partition_by
        new = layer.stage(batch, self.batches, file_date)
        if layer.exists(self.batches):
            kept = layer.table(self.batches).select(*new.columns)
            old, others = kept.where(F.col("file_date") == file_date), kept.where(F.col("file_date") != file_date)
            every = others.unionByName(new)
            parts = new.select(part).union(old.select(part)).distinct()
        else:
            every, parts = new, new.select(part).distinct()
        # Noted first: once the old delivery is replaced, it no longer tells which partitions it was in.
        layer.append(parts, self.touched)
        parts = layer.table(self.touched).distinct()
        folded = layer.stage(replay_upserts(every.join(parts, part, "left_semi"), self.keys, "file_date"), self.table, file_date)
        layer.replace_partitions(new, self.batches, "file_date", layer.spark.createDataFrame([(file_date,)], "file_date string"))
        layer.replace_partitions(folded, self.table, part, parts)
        layer.drop(self.touched)
        layer.drop_staged(self.batches, file_date)
        layer.drop_staged(self.table, file_date)
