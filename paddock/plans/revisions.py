"""Jobs that change what earlier loads stored, and keep or remove its history.

* ``results_edit_history``: loads, updates, deletes and a restore of the results table, every version kept.
* ``put_delivery``: a results delivery that may replace an earlier form of itself.
* ``dimension_change_history``: every version of each circuit, race, team and driver with its dates.
* ``driver_erasure``: removes drivers from all stored tables and from the history.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans import presentation as PR
from paddock.plans import processed as P
from paddock.sinks.deliveries import DeliveredTable
from paddock.sinks.revisions import VersionedTable
from paddock.sinks.tables import Layer
from paddock.sources.feeds import DIMENSION_FEEDS, FEEDS, Landing, TableLanding
from paddock.workspace import new_run_dir

RESULTS_KEYS = FEEDS["results"].keys


def load_versions(layer: Layer, landing: Landing) -> VersionedTable:
    """The results table with each delivery's load as a version."""
    results = VersionedTable(layer, "results")
    for d in landing.dates("results"):
        results.load(P.delivery_batch(landing, "results", d).drop("race_range"), RESULTS_KEYS)
    return results


def results_edit_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all deliveries, award points by position twice, delete finishes, and restore what the loads left.

    Returns each version's operation, the rows it changed, and the table's rows and points after it.
    """
    processed, _ = P.new_store(spark, new_run_dir(spark, "edit-history"))
    results = load_versions(processed, TableLanding(spark, tables_dir))
    loaded, position = results.latest(), F.col("position")
    for most in (11, 21):
        results.update(position <= 10, {"points": most - position})
    results.delete(position > 10)
    results.delete(position < 10)
    results.restore(loaded)
    return results.summary("points")


# ---------------------------------------------------------------- deliveries that come again


def delivered_results(layer: Layer) -> DeliveredTable:
    return DeliveredTable(layer, "results", RESULTS_KEYS, "race_range")


def put_delivery(results: DeliveredTable, raw: DataFrame, file_date: str) -> None:
    """Take in one results delivery as it came, new or corrected."""
    results.put(P.shape_batch("results", raw, file_date), file_date)


# ---------------------------------------------------------------- dimensions

#: Where a version is stored: the newest of each id together, each older one with the delivery that followed it.
NEWEST = "newest"


def merge_snapshot(layer: Layer, feed: str, snapshot: DataFrame, file_date: str) -> None:
    """Merge one delivery's full snapshot of a dimension into ``<feed>_history``.

    An id whose values changed, or which returns after a gap, gets a new version, and its last one moves
    to the past. A missing id only gets an end date. Past versions are never written again, and a merge
    that stopped ends the same when run again. Rows without an id are left out.
    """
    table, key = f"{feed}_history", P.PROCESSED_COLUMNS[feed][0]
    compared = [c for c in P.PROCESSED_COLUMNS[feed] if c not in P.LINEAGE]
    day = F.lit(file_date).cast("date")
    new = snapshot.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.struct(*compared).alias("new"))
    starts = {"valid_from": day, "valid_to": F.lit(None).cast("date"), "changed_columns": F.array().cast("array<string>"), "kept_in": F.lit(NEWEST)}
    if not layer.exists(table):
        layer.overwrite(new.select("id", "new.*", *(c.alias(n) for n, c in starts.items())), table, "kept_in")
        return

    def merged(stored: DataFrame | None, _: DataFrame) -> DataFrame:
        dates = ("valid_from", "valid_to", "changed_columns")
        both = stored.select("id", F.struct(*compared).alias("old"), F.struct(*dates).alias("was")).join(new, "id", "full")
        same = F.col("new").eqNullSafe(F.col("old")) & F.col("was.valid_to").isNull()
        goes_on = F.col("old").isNotNull() & (same | F.col("new").isNull())
        ended = F.coalesce("was.valid_to", F.when(~same, day))
        differ = F.array_sort(F.array_compact(F.array(*(F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in compared))))

        def version(values: str, valid_from, valid_to, changed, kept_in):
            return F.struct(F.col(values).alias("values"), valid_from.alias("valid_from"), valid_to.alias("valid_to"),
                            changed.alias("changed_columns"), kept_in.alias("kept_in"))

        kept = F.when(F.col("old").isNotNull(), version("old", F.col("was.valid_from"), ended, F.col("was.changed_columns"),
                                                        F.when(goes_on, NEWEST).otherwise(file_date)))
        changed = F.when(F.col("old").isNull(), starts["changed_columns"]).otherwise(differ)
        added = F.when(~goes_on, version("new", day, starts["valid_to"], changed, F.lit(NEWEST)))
        versions = both.select("id", F.explode(F.array_compact(F.array(kept, added))).alias("v"))
        return versions.select("id", "v.values.*", *(f"v.{c}" for c in (*dates, "kept_in")))

    # Only the newest versions are read and written again.
    newest = layer.spark.range(1).select(F.lit(NEWEST).alias("kept_in"))
    layer.merge(newest, table, "kept_in", merged, tag=file_date, may_empty=False)
    layer.drop_staged(table, file_date)


def dimension_history(layer: Layer, landing: Landing) -> DataFrame:
    """Merge every delivery of the four dimensions that is not merged yet, then list all versions."""
    done = P.completed_loads(layer)
    for feed in DIMENSION_FEEDS:
        for d in landing.dates(feed):
            if (d, feed) not in done:
                merge_snapshot(layer, feed, P.delivery_batch(landing, feed, d), d)
                P.record_load(layer, d, feed)
    columns = ("id", "valid_from", "valid_to", "changed_columns")
    return reduce(DataFrame.unionByName, (
        layer.table(f"{feed}_history").select(F.lit(feed).alias("table_name"), *columns) for feed in DIMENSION_FEEDS if layer.exists(f"{feed}_history")))


def dimension_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of circuits, races, constructors and drivers, with its dates and what changed."""
    processed, _ = P.new_store(spark, new_run_dir(spark, "dimension-history"))
    return dimension_history(processed, TableLanding(spark, tables_dir))


# ---------------------------------------------------------------- erasure

ERASED_FROM = ("drivers", "results", "pit_stops", "lap_times", "qualifying")


def erase_drivers(processed: Layer, presentation: Layer, driver_ids: Iterable[int]) -> DataFrame:
    """Remove every row of the drivers from the stored tables, their history and what was derived from them.

    race_results must hold ``driver_id``, since names are shared. Standings and scores are computed anew.
    Returns how many rows each table lost and holds. Erasing again, or after a stop, is safe.
    """
    ids = sorted(set(driver_ids))
    theirs = F.coalesce(F.col("driver_id").isin(ids), F.lit(False))
    report = []
    for layer, table in [*((processed, t) for t in ERASED_FROM), (presentation, "race_results")]:
        rows = layer.table(table)
        removed, held = rows.agg(F.count_if(theirs), F.count(F.lit(1))).first()
        report.append((table, removed, held - removed))
        if not removed:
            continue
        part = P.PARTITION_COLUMN.get(table, "race_range" if table == "race_results" else None)
        if part:
            layer.merge(rows.where(theirs), table, part, lambda stored, _: stored.where(~theirs), tag="erase", in_place=True)
        else:
            layer.overwrite(layer.stage(rows.where(~theirs), table, "erase"), table)
        layer.drop_staged(table, "erase")
    VersionedTable(processed, "results").erase(theirs)
    shown = presentation.table("race_results")
    for table, compute in PR.STANDINGS.items():
        presentation.overwrite(compute(shown), table, "race_year")
    presentation.overwrite(PR.calculated_results(*(P.stored(processed, t) for t in ("results", "races", "drivers", "constructors"))), "calculated_race_results")
    return processed.spark.createDataFrame(report, "table_name string, removed_rows long, remaining_rows long")


def erasable_store(spark: SparkSession, tables_dir: str) -> tuple[Layer, Layer]:
    """All deliveries loaded, the results' versions kept, and race_results built with driver ids."""
    processed, presentation = P.new_store(spark, new_run_dir(spark, "erasure"))
    landing = TableLanding(spark, tables_dir)
    P.load_all_deliveries(processed, landing)
    load_versions(processed, landing)
    shown = PR.race_results_rebuild(*(P.stored(processed, t) for t in ("results", "races", "circuits", "drivers", "constructors")), keep=["driver_id"])
    presentation.overwrite(shown.withColumn("race_range", P.race_range(F.col("race_id"))), "race_results", "race_range")
    return processed, presentation


def driver_erasure(spark: SparkSession, tables_dir: str, driver_ids: Iterable[int] = (1,)) -> DataFrame:
    """Erase drivers from a fully loaded store, and report what each table lost and still holds."""
    return erase_drivers(*erasable_store(spark, tables_dir), driver_ids)
