"""Intermediate tables of one run, kept in the shared folder of the session."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from paddock.workspace import new_run_dir

_passing: ContextVar[list[Scratch] | None] = ContextVar("passing", default=None)


class Scratch:
    """Stores results that several later steps read.

    A stored table cuts the plan's lineage, and a lost executor costs only the
    tasks that read it, not the steps that made it.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = new_run_dir(spark, label)
        self._names = count()
        if (passing := _passing.get()) is not None:
            passing.append(self)

    def save(self, rows: DataFrame) -> DataFrame:
        path = f"{self.folder}/{next(self._names):03d}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def remove(self) -> None:
        """Delete the stored tables; nothing may read them any more."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def passing() -> Iterator[None]:
    """Removes what operators called inside have stored, at the end; their results must be saved by then."""
    made: list[Scratch] = []
    token = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(token)
        for scratch in made:
            scratch.remove()
