"""Stateful jobs: they write stored tables, then return what they stored.

Every job takes ``(spark, tables_dir)``, reads the delivered feed tables in
``tables_dir`` and writes into a fresh run folder under the shared root
(``paddock.workspace``), so repeated or concurrent runs never collide.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import changes as M
from paddock.operators import history as H
from paddock.plans import presentation as PR
from paddock.plans import processed as P
from paddock.plans.inputs import Inputs
from paddock.sinks.tables import Layer
from paddock.sources.feeds import DEFAULT_SOURCE, Landing, TableLanding
from paddock.workspace import new_run_dir


def _store(spark: SparkSession, label: str) -> tuple[Layer, Layer]:
    return P.new_store(spark, new_run_dir(spark, label))


CHECKED_FEEDS = ("results", "qualifying")


def _dates_until(landing: Landing, file_date: str | None, feed: str | None = None) -> list[str]:
    """Delivery dates up to ``file_date``, by default the latest; the last one is the delivery asked for."""
    dates = landing.dates(feed)
    return list(dates) if file_date is None else [*(d for d in dates if d < file_date), file_date]


def _load_feed_all(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    return load_feed_deliveries(spark, TableLanding(spark, tables_dir), feed)


def load_feed_deliveries(spark: SparkSession, landing: Landing, feed: str) -> DataFrame:
    """Load every delivery of one feed from a landing of any kind into a new store."""
    processed, _ = _store(spark, f"ingest-{feed}")
    for d in landing.dates(feed):
        P.load_feed(processed, landing, feed, d, DEFAULT_SOURCE)
        if feed in CHECKED_FEEDS:
            P.record_post_load_check(processed, feed, d)
    processed.drop_staging()
    return P.stored(processed, feed)


def ingest_circuits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load each circuits delivery in turn; the table holds the last snapshot."""
    return _load_feed_all(spark, tables_dir, "circuits")


def ingest_races(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load each races delivery (one folder per season); the last snapshot stays."""
    return _load_feed_all(spark, tables_dir, "races")


def ingest_constructors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load each constructors delivery; the short reference is kept as the team name."""
    return _load_feed_all(spark, tables_dir, "constructors")


def ingest_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load each drivers delivery, the nested name collapsed to one full name."""
    return _load_feed_all(spark, tables_dir, "drivers")


def ingest_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the three results deliveries in date order."""
    return _load_feed_all(spark, tables_dir, "results")


def ingest_pit_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the three pit-stop deliveries on race, driver and stop."""
    return _load_feed_all(spark, tables_dir, "pit_stops")


def ingest_lap_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the three lap-time deliveries on race, driver and lap."""
    return _load_feed_all(spark, tables_dir, "lap_times")


def ingest_qualifying(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the three qualifying deliveries on qualify and race id."""
    return _load_feed_all(spark, tables_dir, "qualifying")


def ingest_delivery(spark: SparkSession, tables_dir: str, file_date: str | None = None) -> DataFrame:
    """Load all eight feeds of one delivery after the earlier ones; report counts."""
    processed, _ = _store(spark, "ingest-delivery")
    landing = TableLanding(spark, tables_dir)
    for d in _dates_until(landing, file_date):
        out = P.ingest_delivery(processed, landing, d)
    processed.drop_staging()
    return out


def load_all_deliveries(spark: SparkSession, tables_dir: str, full_reload: bool = False) -> DataFrame:
    """Load every delivery into a new store; report final counts.

    ``full_reload`` drops and recreates the processed layer first.
    """
    processed, _ = _store(spark, "load-all")
    return P.load_all_deliveries(processed, TableLanding(spark, tables_dir), full_reload=full_reload)


DIM_AND_RESULTS = ("circuits", "races", "constructors", "drivers", "results")


def _presentation_run(spark: SparkSession, tables_dir: str, label: str, dates: Sequence[str] | None = None,
                      tables: Sequence[str] = PR.PRESENTATION_TABLES) -> tuple[Layer, Layer]:
    processed, presentation = _store(spark, label)
    PR.run_deliveries(processed, presentation, TableLanding(spark, tables_dir), dates,
                      feeds=DIM_AND_RESULTS, tables=tables)
    return processed, presentation


def race_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """race_results after each delivery's upsert, as stored."""
    processed, presentation = _store(spark, "race-results")
    landing = TableLanding(spark, tables_dir)
    for d in landing.dates():
        P.ingest_delivery(processed, landing, d, feeds=DIM_AND_RESULTS)
        PR.refresh_race_results(processed, presentation, d)
        P.record_post_load_check(presentation, "race_results", d)
    presentation.drop_staging()
    return presentation.table("race_results").select(*PR.RACE_RESULTS_COLUMNS)


def driver_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver standings refreshed per delivery for the seasons it touched."""
    _, presentation = _presentation_run(spark, tables_dir, "driver-standings",
                                        tables=("race_results", "driver_standings"))
    return presentation.table("driver_standings").select(
        "race_year", "driver_name", "driver_nationality", "total_points", "wins", "rank")


def constructor_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team standings refreshed per delivery for the seasons it touched."""
    _, presentation = _presentation_run(spark, tables_dir, "constructor-standings",
                                        tables=("race_results", "constructor_standings"))
    return presentation.table("constructor_standings").select(
        "race_year", "team", "total_points", "wins", "rank")


def calculated_results_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score table kept current delivery by delivery."""
    _, presentation = _presentation_run(spark, tables_dir, "calculated-incremental",
                                        tables=("calculated_race_results",))
    return presentation.table("calculated_race_results").select(*PR.CALCULATED_COLUMNS)


def presentation_refresh(spark: SparkSession, tables_dir: str,
                         file_date: str | None = None) -> DataFrame:
    """Refresh the four presentation tables for one delivery; report counts."""
    landing = TableLanding(spark, tables_dir)
    *earlier, file_date = _dates_until(landing, file_date)
    processed, presentation = _presentation_run(spark, tables_dir, "presentation-refresh", earlier)
    P.ingest_delivery(processed, landing, file_date, feeds=DIM_AND_RESULTS)
    out = PR.presentation_refresh(processed, presentation, file_date)
    processed.drop_staging()
    presentation.drop_staging()
    return out


def affected_seasons(spark: SparkSession, tables_dir: str, file_date: str | None = None) -> DataFrame:
    """All race_results rows of the seasons one delivery touched."""
    landing = TableLanding(spark, tables_dir)
    dates = _dates_until(landing, file_date, "results")
    return PR.affected_seasons(PR.race_results_state(landing, dates=dates), dates[-1])


def calculated_results_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the score table from all processed results and store it."""
    _, presentation = _store(spark, "calculated-full")
    return presentation.create_as(Inputs(spark, tables_dir).calculated_results, "calculated_race_results")


def race_results_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace race_results whole from all results and the latest dimensions."""
    inp = Inputs(spark, tables_dir)
    _, presentation = _store(spark, "race-results-rebuild")
    rebuilt = PR.race_results_rebuild(
        inp.processed("results"), inp.snapshot("races"), inp.snapshot("circuits"),
        inp.snapshot("drivers"), inp.snapshot("constructors"))
    presentation.overwrite(rebuilt.withColumn("race_range", P.race_range(F.col("race_id"))), "race_results", "race_range")
    return presentation.table("race_results").select(*PR.RACE_RESULTS_COLUMNS)


def quarantine(batch: DataFrame, races: DataFrame, drivers: DataFrame,
               constructors: DataFrame) -> DataFrame:
    """Tag each raw results row with the first failed check, or NULL if it passes."""
    known_r = races.select(F.col("raceId").alias("_r")).distinct().withColumn("_kr", F.lit(True))
    known_d = drivers.select(F.col("driverId").alias("_d")).distinct().withColumn("_kd", F.lit(True))
    known_c = F.broadcast(constructors.select(F.col("constructorId").alias("_c")).distinct()
                          .withColumn("_kc", F.lit(True)))
    tagged = (
        batch.join(known_r, batch["raceId"] == known_r["_r"], "left")
        .join(known_d, batch["driverId"] == known_d["_d"], "left")
        .join(known_c, batch["constructorId"] == known_c["_c"], "left")
    )
    reason = (
        F.when(F.col("resultId").isNull() | F.col("raceId").isNull() | F.col("driverId").isNull(),
               F.lit("null_key"))
        .when(F.col("_kr").isNull(), F.lit("unknown_race"))
        .when(F.col("_kd").isNull(), F.lit("unknown_driver"))
        .when(F.col("_kc").isNull(), F.lit("unknown_constructor"))
    )
    return tagged.withColumn("reason", reason).drop("_r", "_d", "_c", "_kr", "_kd", "_kc")


def results_quarantine(spark: SparkSession, tables_dir: str, file_date: str | None = None) -> DataFrame:
    """Set aside one delivery's results rows that fail a key check; load the rest."""
    landing = TableLanding(spark, tables_dir)
    file_date = _dates_until(landing, file_date, "results")[-1]
    processed, _ = _store(spark, "quarantine")
    raw = landing.delivery("results", file_date)
    tagged = quarantine(raw, landing.delivery("races", file_date), landing.delivery("drivers", file_date),
                        landing.delivery("constructors", file_date))
    processed.overwrite(tagged, "_tagged_results")
    tagged = processed.table("_tagged_results")
    rejected = tagged.where(F.col("reason").isNotNull()).select(
        F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"), F.col("constructorId").alias("constructor_id"),
        "reason", F.lit(file_date).alias("file_date"))
    processed.overwrite(rejected, "results_quarantine")
    passing = tagged.where(F.col("reason").isNull()).drop("reason").withColumn("file_date", F.lit(file_date))
    batch = P.dedupe_results(P.shape("results", passing, DEFAULT_SOURCE))
    processed.upsert(batch, "results", P.FEEDS["results"].keys, P.UPSERT_PARTITIONS)
    processed.drop("_tagged_results")
    return processed.table("results_quarantine")


# ---------------------------------------------------------------- row-level changes

CHANGE_OUTPUT = ("result_id", "race_id", "driver_id", "position", "points")


def _stored_results(spark: SparkSession, tables_dir: str, label: str) -> Layer:
    processed, _ = _store(spark, label)
    processed.overwrite(Inputs(spark, tables_dir).processed("results").withColumn(
        "race_range", P.race_range(F.col("race_id"))), "results", "race_range")
    return processed


class Tracked(NamedTuple):
    """The key of a table whose changes are recorded, and when this change is committed."""

    keys: Sequence[str]
    committed_at: dt.datetime


def _record_change(layer: Layer, table: str, rows: DataFrame, change: str, tracked: Tracked) -> None:
    """Append ``rows`` to the table's change table as its next version."""
    if not rows.where(~M.keys_present(tracked.keys)).isEmpty():
        raise ValueError(f"a row of {table} without a full key can't be named in its history")
    log = layer.table(f"{table}_changes")
    last = log.agg(F.max("version")).first()[0]
    kept = [c for c in log.columns if c not in H.CHANGE_COLUMNS]
    layer.append(rows.select(*kept, F.lit((last or 0) + 1).cast("bigint").alias("version"), F.lit(change).alias("change"),
                             F.lit(tracked.committed_at).cast("timestamp").alias("committed_at")), f"{table}_changes")


def update_table(layer: Layer, table: str, partition_by: str, predicate, assignments,
                 tracked: Tracked | None = None) -> None:
    """``UPDATE`` in place: rewrite only the partitions holding matching rows."""
    hits = layer.table(table).where(F.coalesce(predicate, F.lit(False)))
    if tracked:
        _record_change(layer, table, M.update_where(hits, predicate, assignments), "update", tracked)
    layer.merge(hits, table, partition_by,
                lambda current, _: M.update_where(current, predicate, assignments), in_place=True)


def delete_from_table(layer: Layer, table: str, partition_by: str, predicate,
                      tracked: Tracked | None = None) -> None:
    """``DELETE`` in place: rewrite partitions with matches, drop emptied ones."""
    hits = layer.table(table).where(F.coalesce(predicate, F.lit(False)))
    if tracked:
        _record_change(layer, table, hits, "delete", tracked)
    layer.merge(hits, table, partition_by, lambda current, _: M.delete_where(current, predicate), in_place=True)


def results_update_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Award 11 - position as points to every top-ten finish, in place."""
    processed = _stored_results(spark, tables_dir, "update-where")
    pos = F.col("position")
    update_table(processed, "results", "race_range", pos <= 10, {"points": F.lit(11) - pos})
    processed.drop_staging()
    return processed.table("results").select(*CHANGE_OUTPUT)


def results_delete_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete finishes behind tenth, then ahead of tenth; unclassified rows stay."""
    processed = _stored_results(spark, tables_dir, "delete-where")
    delete_from_table(processed, "results", "race_range", F.col("position") > 10)
    delete_from_table(processed, "results", "race_range", F.col("position") < 10)
    processed.drop_staging()
    return processed.table("results").select(*CHANGE_OUTPUT)


# ---------------------------------------------------------------- history

HISTORY_COLUMNS = tuple(c for c in P.PROCESSED_COLUMNS["results"] if c != "ingestion_date")


def commit_instant(file_date: str) -> dt.datetime:
    """Commit instant of a delivery's load: midnight UTC of its date."""
    return dt.datetime.fromisoformat(file_date + "T00:00:00+00:00")


def load_results_with_history(processed: Layer, landing, dates: Sequence[str] | None = None) -> None:
    """Upsert each results delivery and append its changes to ``results_changes``."""
    keys = P.FEEDS["results"].keys
    for n, d in enumerate(landing.dates("results") if dates is None else dates, start=1):
        batch = P.delivery_batch(landing, "results", d)
        current = processed.table("results") if processed.exists("results") else None
        ch = H.classify_changes(current, batch.drop("ingestion_date"), keys, n,
                                F.lit(commit_instant(d)).cast("timestamp"))
        processed.append(ch, "results_changes")
        processed.upsert(batch, "results", keys, P.UPSERT_PARTITIONS, tag=d)
    processed.drop_staging()


def _history(spark: SparkSession, tables_dir: str, label: str) -> DataFrame:
    processed, _ = _store(spark, label)
    load_results_with_history(processed, TableLanding(spark, tables_dir))
    return processed.table("results_changes")


def results_as_of_version(spark: SparkSession, tables_dir: str, version: int = 2) -> DataFrame:
    """The results table as it stood after load ``version``."""
    changes = _history(spark, tables_dir, "as-of-version")
    return H.as_of_version(changes, P.FEEDS["results"].keys, version).select(*HISTORY_COLUMNS)


def results_as_of_timestamp(spark: SparkSession, tables_dir: str,
                            instant: dt.datetime = dt.datetime(2021, 4, 1, tzinfo=dt.UTC)) -> DataFrame:
    """The results table as of the latest load committed at or before ``instant``."""
    changes = _history(spark, tables_dir, "as-of-timestamp")
    return H.as_of_timestamp(changes, P.FEEDS["results"].keys, instant).select(*HISTORY_COLUMNS)


def results_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per load: when, and how many rows it inserted, updated, deleted."""
    return H.change_history(_history(spark, tables_dir, "change-history"))


def baseline_history(spark: SparkSession, tables_dir: str,
                     committed_at: dt.datetime = dt.datetime(2021, 3, 21, tzinfo=dt.UTC)) -> DataFrame:
    """Start tracking the results table loaded from the first delivery."""
    processed, _ = _store(spark, "baseline-history")
    landing = TableLanding(spark, tables_dir)
    P.load_feed(processed, landing, "results", landing.dates("results")[0])
    base = H.baseline_history(P.stored(processed, "results").drop("ingestion_date"), committed_at)
    processed.overwrite(base, "results_changes")
    return processed.table("results_changes").select(
        "result_id", "race_id", "driver_id", "constructor_id", "position", "points", "file_date",
        "version", "change", "committed_at")


# ---------------------------------------------------------------- partitions

PARTITION_OUTPUT = ("result_id", "race_id", "driver_id", "position", "points", "file_date")


def overwrite_result_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The second delivery's batch replaces exactly the race partitions it contains."""
    landing = TableLanding(spark, tables_dir)
    processed, _ = _store(spark, "overwrite-partitions")
    for d in landing.dates("results")[:2]:
        batch = P.delivery_batch(landing, "results", d).drop("race_range")
        processed.overwrite_small_partitions(batch, "results_by_race", "race_id")
    return processed.table("results_by_race").select(*PARTITION_OUTPUT)


def drop_batch_partitions(spark: SparkSession, tables_dir: str, file_date: str | None = None) -> DataFrame:
    """Before a reload, drop all stored rows of every race that the batch will reload."""
    landing = TableLanding(spark, tables_dir)
    file_date = _dates_until(landing, file_date, "results")[-1]
    processed = _stored_results(spark, tables_dir, "drop-partitions")
    races = landing.delivery("results", file_date).select(F.col("raceId").alias("race_id")).where("race_id IS NOT NULL").distinct()
    # Races share partitions, so only those that hold one of them are written again.
    processed.merge(races.withColumn("race_range", P.race_range(F.col("race_id"))), "results", "race_range",
                    lambda stored, batch: stored.join(batch.select("race_id"), "race_id", "left_anti"))
    processed.drop_staging()
    return processed.table("results").select(*PARTITION_OUTPUT)


# ---------------------------------------------------------------- daily merges

DRIVER_MERGE_COLUMNS = ("driver_id", "dob", "forename", "surname", "created_date", "updated_date")


def merge_driver_days(days: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Apply daily driver batches with a column-level merge on ``driver_id``.

    Each batch has driver_id, dob, forename and surname. A stored driver gets
    the batch's dob and names with ``updated_date`` = that day; a new one is
    inserted with ``created_date`` = that day and no ``updated_date``.
    """
    target = None
    for day, batch in days:
        d = F.lit(day).cast("date")
        src = batch.select("driver_id", "dob", "forename", "surname")
        if target is None:
            target = src.select(*src.columns, d.alias("created_date"),
                                F.lit(None).cast("date").alias("updated_date"))
            continue
        target = M.upsert_columns(
            target, src, ["driver_id"],
            update_set={"dob": F.col("src.dob"), "forename": F.col("src.forename"),
                        "surname": F.col("src.surname"), "updated_date": d},
            insert_values={"driver_id": F.col("src.driver_id"), "dob": F.col("src.dob"),
                           "forename": F.col("src.forename"), "surname": F.col("src.surname"),
                           "created_date": d},
        )
    return target.select(*DRIVER_MERGE_COLUMNS)
