"""The inputs a report reads, built from a landing folder of feed tables.

Reports take "the processed table after all deliveries" or "race_results
after all deliveries" as input. ``Inputs`` derives each of them in one lazy
plan from the delivered feeds (a replay of the loads, no writes), so a report
is a single Spark job that scans only the columns it needs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from paddock.plans import presentation as PR
from paddock.plans import processed as P
from paddock.sources.feeds import TableLanding
from paddock.workspace import stored_bytes


#: Bytes of a stored feed per task; they hold some hundred thousand laps.
SHARE = 2 << 20


class Inputs:
    """Processed and presentation tables derived from ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self.landing = TableLanding(spark, tables_dir)

    def raw(self, feed: str) -> DataFrame:
        """Every delivered row of a feed, camelCase, with ``file_date``."""
        return self.landing.all_deliveries(feed)

    def shares(self, feed: str) -> int:
        """Tasks that a feed's rows are dealt out to, so that a task's share stays as small when the feed grows."""
        return 1 + stored_bytes(self.spark, self.landing.path(feed)) // SHARE

    def latest(self, feed: str) -> DataFrame:
        """The rows of a feed's latest delivery, camelCase."""
        return self.landing.latest(feed).drop("file_date")

    def snapshot(self, feed: str, file_date: str | None = None) -> DataFrame:
        """A processed dimension as delivery ``file_date``, by default the latest, left it."""
        return P.processed_snapshot(self.landing, feed, file_date)

    def processed(self, feed: str, upto: int | None = None) -> DataFrame:
        """A processed fact table after the first ``upto`` (default all) deliveries."""
        return P.processed_state(self.landing, feed, upto)

    @cached_property
    def race_results(self) -> DataFrame:
        return PR.race_results_state(self.landing)

    def race_results_of(self, *seasons: int) -> DataFrame:
        """race_results of some seasons; results of other races are left out before anything moves."""
        return PR.race_results_state(self.landing, seasons=seasons)

    @cached_property
    def calculated_results(self) -> DataFrame:
        return PR.calculated_results(
            self.processed("results"), self.snapshot("races"), self.snapshot("drivers"),
            self.snapshot("constructors"),
        )

    @cached_property
    def driver_standings(self) -> DataFrame:
        return PR.driver_standings(self.race_results)
