"""Presentation jobs: joined race results, season standings, position scores.

* ``race_results``: each delivery's processed results joined to race,
  circuit, driver and team, upserted on (race_id, driver_name). Names stay as
  they were when written; ``race_results_rebuild`` is the repair.
* ``driver_standings`` / ``constructor_standings``: points, wins and rank in
  the season. A delivery can change every rank of a season it touches, so
  the refresh recomputes the touched seasons whole from race_results and
  replaces exactly those season partitions of the stored table.
* ``calculated_results``: the era-neutral score (11 - position for a top-ten
  finish), as a full rebuild or kept current per delivery with a
  column-level merge plus removal of finishes corrected out of the top ten.

Joins: circuits and constructors have a fixed, small size and are broadcast;
races and drivers grow with the data and are left to the planner (adaptive
execution broadcasts them only when their measured size is small).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.changes import replay_upserts, row_lifetimes, upsert_columns
from paddock.operators.ranking import rank_within
from paddock.plans import processed as P
from paddock.sinks.tables import Layer
from paddock.sources.feeds import DEFAULT_SOURCE, Landing

RACE_RESULTS_COLUMNS = (
    "race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_name",
    "driver_number", "driver_nationality", "grid", "fastest_lap", "team", "race_time",
    "points", "position", "file_date", "created_date",
)
RACE_RESULTS_KEYS = ("race_id", "driver_name")

CALCULATED_COLUMNS = (
    "race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points",
    "calculated_points", "created_date", "updated_date",
)


def _dims(races: DataFrame, circuits: DataFrame, drivers: DataFrame, constructors: DataFrame,
          by_delivery: bool):
    """Dimension projections for the star join, keyed by id (and delivery)."""
    fd = ["file_date"] if by_delivery else []
    r = races.select("race_id", "race_year", F.col("name").alias("race_name"),
                     F.col("race_timestamp").alias("race_date"), "circuit_id", *fd)
    c = F.broadcast(circuits.select("circuit_id", F.col("location").alias("circuit_location"), *fd))
    d = drivers.select("driver_id", F.col("name").alias("driver_name"),
                       F.col("number").alias("driver_number"),
                       F.col("nationality").alias("driver_nationality"), *fd)
    k = F.broadcast(constructors.select("constructor_id", "team", *fd))
    return r, c, d, k


def join_race_results(results: DataFrame, races: DataFrame, circuits: DataFrame,
                      drivers: DataFrame, constructors: DataFrame,
                      loaded_at: Column | None = None, by_delivery: bool = False,
                      keep: Sequence[str] = ()) -> DataFrame:
    """Results inner-joined to race, circuit (via the race), driver and team.

    With ``by_delivery`` every side carries ``file_date`` and rows join only
    within one delivery, so each results row meets the dimension snapshot
    that arrived with it. A results column ``version`` and the ids named in
    ``keep`` pass through.
    """
    fd = ["file_date"] if by_delivery else []
    r, c, d, k = _dims(races, circuits, drivers, constructors, by_delivery)
    extra = [x for x in results.columns if x == "version"]
    facts = results.select(
        "race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
        F.col("time").alias("race_time"), "points", "position", "file_date", *extra,
    )
    joined = (
        facts.join(r, ["race_id", *fd])
        .join(c, ["circuit_id", *fd])
        .join(d, ["driver_id", *fd])
        .join(k, ["constructor_id", *fd])
    )
    created = loaded_at if loaded_at is not None else F.current_timestamp()
    return joined.select(*[c for c in RACE_RESULTS_COLUMNS if c != "created_date"],
                         created.alias("created_date"), *extra, *keep)


def dimension_history(landing: Landing, feed: str, data_source: str = DEFAULT_SOURCE,
                      dates: Sequence[str] | None = None) -> DataFrame:
    """Every delivery's processed snapshot of a dimension, with ``file_date``."""
    return P.feed_history(landing, feed, data_source, dates)


def race_results_state(landing: Landing, upto: int | None = None,
                       dates: Sequence[str] | None = None,
                       loaded_at: Column | None = None, seasons: Sequence[int] = ()) -> DataFrame:
    """race_results, of ``seasons`` if named, as the per-delivery upserts leave it, computed in one plan.

    Processed rows written by delivery D are exactly D's de-duplicated batch,
    so each delivery's join input comes straight from the landing; the
    sequence of upserts on (race_id, driver_name) is then replayed.
    """
    # A race that a delivery moved to another season is replayed whole, then told by its last one.
    races = landing.all_deliveries("races").where(F.col("year").isin(*seasons)).select("raceId") if seasons else None
    rows = replay_upserts(race_results_batches(landing, upto, dates, loaded_at, races), RACE_RESULTS_KEYS).select(*RACE_RESULTS_COLUMNS)
    return rows.where(F.col("race_year").isin(*seasons)) if seasons else rows


def race_results_batches(landing: Landing, upto: int | None = None, dates: Sequence[str] | None = None,
                         loaded_at: Column | None = None, races: DataFrame | None = None) -> DataFrame:
    """What each delivery upserts into race_results, with its ``version``; of ``races`` (raceId), by default all."""
    if upto is not None:
        dates = (landing.dates("results") if dates is None else dates)[:upto]
    results = P.feed_history(landing, "results", dates=dates, races=races)
    dims = [dimension_history(landing, f, dates=dates) for f in ("races", "circuits", "drivers", "constructors")]
    return join_race_results(results, *dims, loaded_at=loaded_at, by_delivery=True)


def race_results_rebuild(results: DataFrame, races: DataFrame, circuits: DataFrame,
                         drivers: DataFrame, constructors: DataFrame,
                         loaded_at: Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """All processed results joined to the latest dimensions; no merge on names."""
    return join_race_results(results, races, circuits, drivers, constructors, loaded_at, keep=keep)


def affected_seasons(race_results: DataFrame, file_date: str) -> DataFrame:
    """Every row of the seasons that rows of ``file_date`` touch.

    A left-semi join on the batch's distinct race years: no list of years
    goes through the driver, and NULL years never match.
    """
    years = race_results.where(F.col("file_date") == F.lit(file_date)).select("race_year").distinct()
    return race_results.join(years, "race_year", "left_semi").select(*race_results.columns)


def standings_order():
    """Points, then wins, both descending; NULL totals last."""
    return (
        ("total_points", F.desc_nulls_last("total_points")),
        ("wins", F.desc_nulls_last("wins")),
    )


def standings(race_results: DataFrame, group: Sequence[str]) -> DataFrame:
    """Points (NULL ignored), wins (position 1) and rank per season group.

    rank = 1 + groups of the same season with more points, or equal points
    and more wins; NULL totals rank last.
    """
    agg = race_results.groupBy("race_year", *group).agg(
        F.sum("points").cast("double").alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )
    return rank_within(agg, ["race_year"], standings_order(), "rank")


def driver_standings(race_results: DataFrame) -> DataFrame:
    return standings(race_results, ["driver_name", "driver_nationality"]).select(
        "race_year", "driver_name", "driver_nationality", "total_points", "wins", "rank"
    )


def constructor_standings(race_results: DataFrame) -> DataFrame:
    return standings(race_results, ["team"]).select(
        "race_year", "team", "total_points", "wins", "rank"
    )


STANDINGS_GROUP = ("race_year", "driver_name", "driver_nationality")


def standings_changes(batches: DataFrame) -> DataFrame:
    """What each upsert of ``batches`` (race_results columns, version) changed in the drivers' standings.

    One row per version and group that came, went, or has other points, wins or rank than before, with
    both sides. All states come from one replay: a row adds its points where it enters and takes them
    away where it is replaced. Only seasons with such a change are ranked again.
    """
    group = list(STANDINGS_GROUP)
    life = row_lifetimes(batches, RACE_RESULTS_KEYS)
    turns = F.array(F.struct(F.col("version").alias("at"), F.col("copies").alias("n")), F.struct(F.col("until").alias("at"), (-F.col("copies")).alias("n")))
    turned = life.select(*group, "position", F.col("points").cast("double").alias("points"), F.explode(turns).alias("turn")).where("turn.at IS NOT NULL")
    n, known = F.col("turn.n"), F.col("points").isNotNull()
    sums = {"rows": F.sum(n), "known": F.sum(F.when(known, n).otherwise(0)), "points": F.sum(F.when(known, n * F.col("points")).otherwise(0.0)),
            "wins": F.sum(F.when(F.col("position") == 1, n).otherwise(0))}
    steps = turned.groupBy(*group, F.col("turn.at").alias("version")).agg(*(c.alias(name) for name, c in sums.items()))
    # Every group of a season is looked at whenever the season changes.
    still = steps.select(*group).distinct().join(steps.select("race_year", "version").distinct(), "race_year").select(
        *group, "version", *(F.lit(0).cast(steps.schema[name].dataType).alias(name) for name in sums))
    so_far = Window.partitionBy(*group).orderBy("version")
    states = steps.unionByName(still).groupBy(*group, "version").agg(*(F.sum(name).alias(name) for name in sums)).withColumns(
        {name: F.sum(name).over(so_far) for name in sums})
    shown = states.where("rows > 0").select(*group, "version", F.when(F.col("known") > 0, F.col("points")).alias("total_points"), "wins")
    ranked = rank_within(shown, ["race_year", "version"], standings_order(), "rank")
    gone = states.where("rows = 0").select(*group, "version", *(F.lit(None).cast(ranked.schema[c].dataType).alias(c) for c in ("total_points", "wins", "rank")))
    sides = ranked.unionByName(gone).withColumns({f"_{c}": F.lag(c).over(so_far) for c in ("total_points", "wins", "rank")})
    differs = reduce(lambda a, b: a | b, (~F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("total_points", "wins", "rank")))
    return sides.where(differs).select(
        "version", *group, F.col("_total_points").alias("points_before"), F.col("total_points").alias("points_after"),
        F.col("_wins").alias("wins_before"), F.col("wins").alias("wins_after"), F.col("_rank").alias("rank_before"), F.col("rank").alias("rank_after"))


def calculated_results(results: DataFrame, races: DataFrame, drivers: DataFrame,
                       constructors: DataFrame, with_ids: bool = False) -> DataFrame:
    """Top-ten finishes with score ``11 - position`` (NULL positions drop out)."""
    joined = (
        results.where(F.col("position") <= 10)
        .select("race_id", "driver_id", "constructor_id", "position", "points")
        .join(drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id")
        .join(F.broadcast(constructors.select("constructor_id", F.col("team").alias("team_name"))),
              "constructor_id")
        .join(races.select("race_id", "race_year"), "race_id")
    )
    ids = ["driver_id", "race_id"] if with_ids else []
    return joined.select(
        "race_year", "team_name", *ids[:1], "driver_name", *ids[1:], "position", "points",
        (F.lit(11) - F.col("position")).alias("calculated_points"),
    )


# ---------------------------------------------------------------- stateful


def refresh_race_results(processed: Layer, presentation: Layer, file_date: str,
                         loaded_at: Column | None = None) -> DataFrame:
    """Upsert one delivery's joined results into race_results.

    The table is stored by race range, which follows from the merge key, so a race
    whose season was corrected replaces its old rows.
    """
    batch = join_race_results(
        P.stored(processed, "results").where(F.col("file_date") == F.lit(file_date)),
        P.stored(processed, "races"), P.stored(processed, "circuits"),
        P.stored(processed, "drivers"), P.stored(processed, "constructors"), loaded_at,
    )
    batch = batch.withColumn("race_range", P.race_range(F.col("race_id")))
    note_changed_seasons(presentation, batch, file_date)
    presentation.upsert(batch, "race_results", RACE_RESULTS_KEYS, P.UPSERT_PARTITIONS, tag=file_date)
    presentation.drop_staged("race_results", file_date)
    return presentation.table("race_results").select(*RACE_RESULTS_COLUMNS)


CHANGED_SEASONS = "changed_seasons"


def note_changed_seasons(presentation: Layer, batch: DataFrame, file_date: str) -> None:
    """Record the seasons that gain, change or lose rows when ``batch`` is upserted into race_results.

    A corrected race can move to another season, and the one it leaves is known only until its rows
    are replaced. Seasons are added to what a stopped run has recorded, so none is forgotten.
    """
    seasons = batch.select("race_year")
    if presentation.exists("race_results"):
        stored = presentation.table("race_results").select(*RACE_RESULTS_KEYS, "race_year")
        seasons = seasons.union(stored.join(batch.select(*RACE_RESULTS_KEYS), list(RACE_RESULTS_KEYS), "left_semi").select("race_year"))
    presentation.append(seasons.distinct().withColumn("file_date", F.lit(file_date)), CHANGED_SEASONS)


STANDINGS = {"driver_standings": driver_standings, "constructor_standings": constructor_standings}


def refresh_standings(presentation: Layer, file_date: str, tables: Sequence[str] = tuple(STANDINGS)) -> None:
    """Recompute the seasons in which ``file_date`` changed race_results, and replace them in the standings named."""
    if not tables:
        return
    seasons = presentation.table(CHANGED_SEASONS).where(F.col("file_date") == file_date).select("race_year").distinct()
    rows = presentation.table("race_results").join(seasons, "race_year", "left_semi").select(*RACE_RESULTS_COLUMNS)
    # Seasons without any row left lose their standings.
    for table in tables:
        presentation.replace_partitions(STANDINGS[table](rows), table, "race_year", seasons.join(rows, "race_year", "left_anti"))


def refresh_calculated_results(processed: Layer, presentation: Layer, file_date: str,
                               loaded_at: Column | None = None) -> None:
    """Keep calculated_race_results current for one delivery.

    Top-ten rows of the delivery update position, points, score and
    updated_date of a stored (race_id, driver_id), or are inserted with
    created_date; stored keys the delivery now places outside the top ten
    (or unclassified) are removed, so the table agrees with a full rebuild.
    """
    now = loaded_at if loaded_at is not None else F.current_timestamp()
    batch_results = P.stored(processed, "results").where(F.col("file_date") == F.lit(file_date))
    races = P.stored(processed, "races").select("race_id", "race_year")
    drivers = P.stored(processed, "drivers").select("driver_id", F.col("name").alias("driver_name"))
    teams = F.broadcast(P.stored(processed, "constructors").select(
        "constructor_id", F.col("team").alias("team_name")))
    batch = (
        batch_results.select("race_id", "driver_id", "constructor_id", "position", "points")
        .join(drivers, "driver_id").join(teams, "constructor_id").join(races, "race_id")
        .select("race_year", "team_name", "driver_id", "driver_name", "race_id", "position",
                "points", (F.lit(11) - F.col("position")).alias("calculated_points"),
                P.race_range(F.col("race_id")).alias("race_range"))
    )
    stored_columns = (*CALCULATED_COLUMNS, "race_range")

    def combine(current: DataFrame | None, b: DataFrame) -> DataFrame:
        top = b.where(F.col("position") <= 10)
        dropped = b.where(~F.coalesce(F.col("position") <= 10, F.lit(False))).select("race_id", "driver_id")
        src = top.withColumns({"created_date": now, "updated_date": F.lit(None).cast("timestamp")})
        if current is None:
            return src.select(*stored_columns)
        merged = upsert_columns(
            current, src, ["race_id", "driver_id"],
            update_set={
                "position": F.col("src.position"),
                "points": F.col("src.points"),
                "calculated_points": F.col("src.calculated_points"),
                "updated_date": now,
            },
            insert_values={c: F.col(f"src.{c}") for c in stored_columns},
        )
        return merged.join(dropped, ["race_id", "driver_id"], "left_anti").select(*stored_columns)

    presentation.merge(batch, "calculated_race_results", "race_range", combine, tag=file_date)
    presentation.drop_staged("calculated_race_results", file_date)


PRESENTATION_TABLES = ("race_results", "driver_standings", "constructor_standings",
                       "calculated_race_results")


def presentation_refresh(processed: Layer, presentation: Layer, file_date: str,
                         tables: Sequence[str] = PRESENTATION_TABLES) -> DataFrame:
    """Refresh presentation tables for one delivery, in order; by default all four.

    Standings are computed from race_results, so they need it refreshed too.
    """
    if "race_results" in tables:
        refresh_race_results(processed, presentation, file_date)
    refresh_standings(presentation, file_date, [t for t in tables if t in STANDINGS])
    if "calculated_race_results" in tables:
        refresh_calculated_results(processed, presentation, file_date)
    return P.row_counts(presentation, tables)


def run_deliveries(processed: Layer, presentation: Layer, landing: Landing,
                 dates: Sequence[str] | None = None, data_source: str = DEFAULT_SOURCE,
                 feeds: Sequence[str] = ("circuits", "races", "constructors", "drivers", "results"),
                 tables: Sequence[str] = PRESENTATION_TABLES) -> None:
    """Load each delivery's feeds, then refresh the presentation ``tables``."""
    for d in landing.dates() if dates is None else dates:
        P.ingest_delivery(processed, landing, d, data_source, feeds=feeds)
        presentation_refresh(processed, presentation, d, tables)
    processed.drop_staging()
    presentation.drop_staging()
