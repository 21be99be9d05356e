"""Feed loading jobs: raw deliveries into the processed layer.

Each feed is shaped the same way whichever path uses it: camelCase renamed to
snake_case, the url and other undeclared fields dropped, and lineage
(``data_source``, ``file_date``, ``ingestion_date``) stamped on every row.

* Dimension feeds replace their stored table with the delivery's snapshot;
  races are stored one folder per ``race_year``.
* Fact feeds are upserted on their merge key. ``results`` is first reduced to
  one row per (race_id, driver_id), keeping the lowest result_id, then the
  lowest constructor_id, then the lowest milliseconds (NULLs last).
  Facts are stored in coarse ``race_range`` partitions (a run of race ids)
  and within them by delivery, so a delivery rewrites only those that hold
  rows it replaces, without one tiny folder per race.

Two ways to get the processed tables:

* ``load_feed`` / ``ingest_delivery`` / ``load_all_deliveries``: the
  stateful jobs writing a ``Layer``, one delivery at a time, restartable.
* ``processed_state`` / ``processed_snapshot``: the same tables computed in
  one plan from the landing (``changes.replay_upserts`` over the deliveries),
  a full rebuild without writes, used by the analytical queries.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.scalars import full_name, race_timestamp
from paddock.operators.changes import replay_upserts
from paddock.operators.shaping import dedupe_by_key, snake_case
from paddock.sinks.tables import Layer
from paddock.sources.feeds import (
    DEFAULT_SOURCE,
    DIMENSION_FEEDS,
    FACT_FEEDS,
    FEEDS,
    Landing,
)

# Neighbouring race ids that share a ``race_range`` partition, and the number of partitions.
RACE_RANGE_WIDTH, RACE_RANGES = 500, 1000

LINEAGE = ("data_source", "file_date", "ingestion_date")

# Stored column order of each processed table.
PROCESSED_COLUMNS = {
    "circuits": ("circuit_id", "circuit_ref", "name", "location", "country", "latitude",
                 "longitude", "altitude", *LINEAGE),
    "races": ("race_id", "race_year", "round", "circuit_id", "name", "race_timestamp", *LINEAGE),
    "constructors": ("constructor_id", "team", "nationality", *LINEAGE),
    "drivers": ("driver_id", "driver_ref", "number", "code", "name", "dob", "nationality", *LINEAGE),
    "results": ("result_id", "race_id", "driver_id", "constructor_id", "number", "grid",
                "position", "position_text", "position_order", "points", "laps", "time",
                "milliseconds", "fastest_lap", "rank", "fastest_lap_time", "fastest_lap_speed",
                *LINEAGE),
    "pit_stops": ("race_id", "driver_id", "stop", "lap", "time", "duration", "milliseconds",
                  *LINEAGE),
    "lap_times": ("race_id", "driver_id", "lap", "position", "time", "milliseconds", *LINEAGE),
    "qualifying": ("qualify_id", "race_id", "driver_id", "number", "position", "q1", "q2",
                   "q3", *LINEAGE),
}

PARTITION_COLUMN = {"races": "race_year", **{f: "race_range" for f in FACT_FEEDS}}
# Upserted tables keep each delivery's rows apart within a range, so that new rows leave old files alone.
UPSERT_PARTITIONS = ("race_range", "file_date")


def race_range(race_id: Column) -> Column:
    """The partition that stores a race's rows.

    Neighbouring ids share one, so a delivery of recent races touches few. Ranges
    are dealt to a fixed number of partitions in turn; -1 holds rows without an id.
    """
    part = F.pmod(F.floor(race_id / RACE_RANGE_WIDTH), F.lit(RACE_RANGES))
    return F.coalesce(part.cast("bigint"), F.lit(-1).cast("bigint"))


def _special(feed: str) -> dict[str, Column]:
    if feed == "races":
        return {"race_timestamp": race_timestamp("date", "time")}
    if feed == "drivers":
        return {"name": full_name(F.col("name.forename"), F.col("name.surname"))}
    return {}


def shape(feed: str, raw: DataFrame, data_source: str, loaded_at: Column | None = None) -> DataFrame:
    """Rename, drop and stamp lineage on delivered rows that carry ``file_date``.

    Returns the processed columns plus ``race_range`` for fact feeds.
    """
    spec = FEEDS[feed]
    special = _special(feed)
    names = {f.name: spec.renames.get(f.name, snake_case(f.name)) for f in spec.schema.fields}
    exprs = {names[c]: F.col(c) for c in names}
    exprs.update(special)
    exprs.update({
        "data_source": F.lit(data_source),
        "file_date": F.col("file_date"),
        "ingestion_date": loaded_at if loaded_at is not None else F.current_timestamp(),
    })
    cols = [exprs[c].alias(c) for c in PROCESSED_COLUMNS[feed]]
    if feed in FACT_FEEDS:
        cols.append(race_range(F.col("raceId")).alias("race_range"))
    return raw.select(*cols)


def dedupe_results(batch: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """One results row per (race_id, driver_id), NULLs equal, lowest ids first."""
    return dedupe_by_key(
        batch,
        [*extra_keys, "race_id", "driver_id"],
        [F.asc_nulls_last("result_id"), F.asc_nulls_last("constructor_id"),
         F.asc_nulls_last("milliseconds")],
    )


def delivery_batch(landing: Landing, feed: str, file_date: str, data_source: str = DEFAULT_SOURCE,
                   loaded_at: Column | None = None) -> DataFrame:
    """One delivery of a feed, shaped (and de-duplicated for results)."""
    return shape_batch(feed, landing.delivery(feed, file_date), file_date, data_source, loaded_at)


def shape_batch(feed: str, raw: DataFrame, file_date: str, data_source: str = DEFAULT_SOURCE,
                loaded_at: Column | None = None) -> DataFrame:
    """Delivered rows ``raw`` as a batch to load, whichever way they came."""
    batch = shape(feed, raw.withColumn("file_date", F.lit(file_date)), data_source, loaded_at)
    return dedupe_results(batch) if feed == "results" else batch


# ---------------------------------------------------------------- one plan


def version_of(file_date: Column, dates: Sequence[str]) -> Column:
    """Load number (1-based) of a delivery date in ``dates``; NULL if absent."""
    v = F.array_position(F.array(*[F.lit(d) for d in dates]).cast("array<string>"), file_date)
    return F.when(v > 0, v.cast("bigint"))


def feed_history(landing: Landing, feed: str, data_source: str = DEFAULT_SOURCE,
                 dates: Sequence[str] | None = None, loaded_at: Column | None = None,
                 races: DataFrame | None = None) -> DataFrame:
    """Every delivery's shaped batch in one scan, tagged with its ``version``.

    ``dates`` names the deliveries to take, whose numbers are then the versions. By
    default it is every one the feed had, and a version is its date. ``races`` (raceId)
    names the races, by default all.
    """
    date = F.col("file_date")
    version = date if dates is None else version_of(date, dates)
    raw = landing.all_deliveries(feed).where(date.isNotNull() if dates is None else date.isin(list(dates)))
    if races is not None:
        raw = raw.join(races, "raceId", "left_semi")
    shaped = shape(feed, raw, data_source, loaded_at).withColumn("version", version)
    return dedupe_results(shaped, ["version"]) if feed == "results" else shaped


def processed_state(landing: Landing, feed: str, upto: int | None = None,
                    data_source: str = DEFAULT_SOURCE, dates: Sequence[str] | None = None,
                    loaded_at: Column | None = None) -> DataFrame:
    """A fact table as the loads of the first ``upto`` deliveries leave it."""
    if upto is not None:
        dates = (landing.dates(feed) if dates is None else dates)[:upto]
    hist = feed_history(landing, feed, data_source, dates, loaded_at)
    return replay_upserts(hist, FEEDS[feed].keys).select(*PROCESSED_COLUMNS[feed])


def processed_snapshot(landing: Landing, feed: str, file_date: str | None = None,
                       data_source: str = DEFAULT_SOURCE, loaded_at: Column | None = None) -> DataFrame:
    """A dimension table as the load of delivery ``file_date``, by default the latest, leaves it."""
    if file_date is None:
        return shape(feed, landing.latest(feed), data_source, loaded_at)
    return delivery_batch(landing, feed, file_date, data_source, loaded_at)


# ---------------------------------------------------------------- stateful


def rows_per_race(results: DataFrame) -> DataFrame:
    """Post-load check: stored rows per race_id, newest race first, NULL last."""
    return results.groupBy("race_id").agg(F.count(F.lit(1)).alias("row_count")).orderBy(
        F.desc_nulls_last("race_id")
    )


POST_LOAD_CHECKS = "post_load_checks"


def record_post_load_check(layer: Layer, table: str, file_date: str) -> DataFrame:
    """Store the post-load check of ``table``: its rows per race after a load.

    The counts are appended to a small table in the same layer (one row per
    race, tagged with the table and delivery) instead of passing through the
    driver; the check for this load is returned.
    """
    check = rows_per_race(layer.table(table)).select(
        F.lit(table).alias("table_name"), F.lit(file_date).alias("file_date"), "race_id", "row_count")
    layer.append(check, POST_LOAD_CHECKS)
    return layer.table(POST_LOAD_CHECKS).where(
        (F.col("table_name") == table) & (F.col("file_date") == file_date)).orderBy(F.desc_nulls_last("race_id"))


def load_feed(processed: Layer, landing: Landing, feed: str, file_date: str,
              data_source: str = DEFAULT_SOURCE, loaded_at: Column | None = None,
              keep_staging: bool = False) -> DataFrame:
    """Load one delivery of one feed into the processed layer.

    Dimensions replace their table; facts are upserted on their merge key,
    creating the table on the first load. Returns the stored table. With
    ``keep_staging`` the caller drops the staged rows, once it has recorded the load.
    """
    batch = delivery_batch(landing, feed, file_date, data_source, loaded_at)
    spec = FEEDS[feed]
    if feed in DIMENSION_FEEDS:
        processed.overwrite(batch, feed, PARTITION_COLUMN.get(feed))
    else:
        processed.upsert(batch, feed, spec.keys, UPSERT_PARTITIONS, tag=file_date)
        if not keep_staging:
            processed.drop_staged(feed, file_date)
    return stored(processed, feed)


def stored(processed: Layer, feed: str) -> DataFrame:
    """A stored processed table in its declared column order."""
    return processed.table(feed).select(*PROCESSED_COLUMNS[feed])


def row_counts(layer: Layer, tables: Sequence[str]) -> DataFrame:
    """``(table_name, row_count)`` of stored tables, as one lazy union."""
    parts = [
        layer.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), F.col("row_count")
        )
        for t in tables
    ]
    return reduce(DataFrame.unionByName, parts)


ALL_FEEDS = ("circuits", "races", "constructors", "drivers",
             "results", "pit_stops", "lap_times", "qualifying")


def ingest_delivery(processed: Layer, landing: Landing, file_date: str,
                    data_source: str = DEFAULT_SOURCE, feeds: Sequence[str] = ALL_FEEDS,
                    done: set[tuple[str, str]] | None = None,
                    on_done=None) -> DataFrame:
    """Load the feeds of one delivery in sequence; stop at the first failure.

    ``done`` lists (file_date, feed) pairs already applied, which are
    skipped; ``on_done(file_date, feed)`` records each completed load.
    A feed without rows in the delivery leaves its stored table as it is.
    Returns the row count of every stored table afterwards.
    """
    done = done or set()
    for feed in feeds:
        if (file_date, feed) in done:
            continue
        delivered = file_date in landing.dates(feed)
        if not delivered and processed.exists(feed):
            continue
        load_feed(processed, landing, feed, file_date, data_source, keep_staging=True)
        if delivered and on_done is not None:
            on_done(file_date, feed)
        processed.drop_staged(feed, file_date)
    return row_counts(processed, feeds)


LOAD_LOG = "load_log"


def completed_loads(processed: Layer) -> set[tuple[str, str]]:
    """The (file_date, feed) loads recorded as complete (a small table)."""
    if not processed.exists(LOAD_LOG):
        return set()
    return {(r.file_date, r.feed) for r in processed.table(LOAD_LOG).collect()}


def record_load(processed: Layer, file_date: str, feed: str) -> None:
    spark = processed.spark
    row = spark.createDataFrame([(file_date, feed)], "file_date string, feed string")
    processed.append(row.withColumn("completed_at", F.current_timestamp()), LOAD_LOG)


def load_all_deliveries(processed: Layer, landing: Landing, data_source: str = DEFAULT_SOURCE,
                        dates: Sequence[str] | None = None, full_reload: bool = False) -> DataFrame:
    """Apply every delivery in date order, each exactly once, then report counts.

    Each completed feed load is recorded in the layer's load log; running
    again after a stop skips what the log holds, and a load stopped after
    staging its merged rows publishes them instead of merging again.
    ``full_reload`` first drops and recreates the processed layer.
    """
    if full_reload:
        rebuild_layer(processed)
    done = completed_loads(processed)
    for d in sorted(landing.dates() if dates is None else dates):
        ingest_delivery(processed, landing, d, data_source, done=done,
                        on_done=lambda fd, feed: record_load(processed, fd, feed))
    processed.drop_staging()
    return row_counts(processed, ALL_FEEDS)


def rebuild_layer(layer: Layer) -> None:
    """Drop a layer's database with its tables and create it empty again."""
    spark = layer.spark
    spark.sql(f"DROP DATABASE IF EXISTS `{layer.database}` CASCADE")
    spark.sql(f"CREATE DATABASE `{layer.database}` LOCATION '{layer.location}'")


def new_store(spark: SparkSession, root: str) -> tuple[Layer, Layer]:
    """A fresh processed and presentation layer under ``root``."""
    tag = root.rstrip("/").rsplit("/", 1)[-1].replace("-", "_")
    processed = Layer(spark, f"processed_{tag}", f"{root}/processed")
    for feed in FACT_FEEDS:
        processed.cluster(feed, "file_date")
    presentation = Layer(spark, f"presentation_{tag}", f"{root}/presentation")
    presentation.cluster("race_results", "file_date")
    return processed, presentation
