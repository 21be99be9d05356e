"""Calendar and roster queries over the dimension snapshots.

Joins of a season's races with circuits in every flavour (inner, left,
right, full, semi, anti), filters, sorts, samples and scalar functions on
names and dates. Circuits and constructors have a fixed size, so they are
the broadcast side; races are filtered to one season before any join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.scalars import date_text, full_name, name_part
from paddock.operators.ranking import rank_within
from paddock.plans.inputs import Inputs

PAIR_COLUMNS = ("circuit_id", "circuit_name", "location", "country", "race_id", "race_name", "round")


def _season_sides(inp: Inputs, season: int) -> tuple[DataFrame, DataFrame]:
    circuits = inp.snapshot("circuits").select(
        "circuit_id", F.col("name").alias("circuit_name"), "location", "country")
    races = inp.snapshot("races").where(F.col("race_year") == season).select(
        "race_id", F.col("name").alias("race_name"), "round", F.col("circuit_id").alias("race_circuit_id"))
    return circuits, races


def _pairs(spark: SparkSession, tables_dir: str, season: int, how: str) -> DataFrame:
    circuits, races = _season_sides(Inputs(spark, tables_dir), season)
    joined = circuits.join(races, circuits["circuit_id"] == races["race_circuit_id"], how)
    return joined.select(*PAIR_COLUMNS)


def season_circuits(spark: SparkSession, tables_dir: str, season: int = 2020) -> DataFrame:
    """One season's races paired with their circuits (unknown circuits drop out)."""
    return _pairs(spark, tables_dir, season, "inner")


def circuits_left_races(spark: SparkSession, tables_dir: str, season: int = 2020) -> DataFrame:
    """Every circuit with each race of the season it hosted, or none."""
    return _pairs(spark, tables_dir, season, "left")


def races_right_circuits(spark: SparkSession, tables_dir: str, season: int = 2020) -> DataFrame:
    """Every race of the season with its circuit, or NULLs when unknown."""
    return _pairs(spark, tables_dir, season, "right")


def circuits_full_races(spark: SparkSession, tables_dir: str, season: int = 2020) -> DataFrame:
    """Circuits and the season's races, matched where possible, both sides kept."""
    return _pairs(spark, tables_dir, season, "full")


CIRCUIT_COLUMNS = ("circuit_id", "circuit_ref", "name", "location", "country")


def _circuits_by_season(spark: SparkSession, tables_dir: str, season: int, how: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    circuits = inp.snapshot("circuits").select(*CIRCUIT_COLUMNS)
    races = inp.snapshot("races").where(F.col("race_year") == season).select("circuit_id")
    return circuits.join(races, "circuit_id", how)


def circuits_with_races(spark: SparkSession, tables_dir: str, season: int = 2020) -> DataFrame:
    """Circuits that hosted a race of the season, each once (semi join)."""
    return _circuits_by_season(spark, tables_dir, season, "left_semi")


def circuits_without_races(spark: SparkSession, tables_dir: str, season: int = 2020) -> DataFrame:
    """Circuits that hosted no race of the season (anti join)."""
    return _circuits_by_season(spark, tables_dir, season, "left_anti")


def circuit_team_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every circuit paired with every team, as a planning grid.

    Both sides are fixed-size dimensions (a few hundred rows each), so the
    product is bounded; the teams side is broadcast.
    """
    inp = Inputs(spark, tables_dir)
    circuits = inp.snapshot("circuits").select("circuit_id", F.col("name").alias("circuit_name"))
    teams = inp.snapshot("constructors").select("constructor_id", "team")
    return circuits.crossJoin(F.broadcast(teams))


def driver_name_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and second blank-separated word of each driver's full name."""
    drivers = Inputs(spark, tables_dir).snapshot("drivers")
    return drivers.select("driver_id", "name", name_part("name", 0).alias("first_part"),
                          name_part("name", 1).alias("second_part"))


def race_date_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each race's date as dd-MM-yyyy text, and the day after."""
    races = Inputs(spark, tables_dir).latest("races")
    return races.select(
        F.col("raceId").alias("race_id"), F.col("date").alias("race_date"),
        date_text("date").alias("date_text"), F.date_add("date", 1).alias("next_day"))


def races_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Races on the calendar per season, by season."""
    races = Inputs(spark, tables_dir).latest("races")
    return races.groupBy(F.col("year").alias("race_year")).agg(
        F.count(F.lit(1)).alias("race_count")).orderBy(F.asc_nulls_first("race_year"))


def races_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Races by season ascending, then round descending."""
    races = Inputs(spark, tables_dir).snapshot("races")
    return races.select("race_year", "round", "race_id", "name").orderBy(
        F.asc_nulls_first("race_year"), F.desc_nulls_last("round"), F.asc_nulls_first("race_id"))


def any_n_races(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Any ``n`` races, a quick look at the table with no defined order."""
    races = Inputs(spark, tables_dir).snapshot("races")
    return races.select("race_id", "race_year", "name").limit(n)


def races_in_years(spark: SparkSession, tables_dir: str,
                   ranges: Sequence[tuple[int, int]] = ((1990, 1995), (2010, 2012)),
                   seasons: Sequence[int] = (2019, 2021), min_round: int = 5) -> DataFrame:
    """Races inside any inclusive year range or season list, from a minimum round."""
    races = Inputs(spark, tables_dir).snapshot("races")
    y = F.col("race_year")
    cond = F.lit(False)
    for lo, hi in ranges:
        cond = cond | y.between(lo, hi)
    cond = cond | y.isin(list(seasons))
    return races.where(F.coalesce(cond, F.lit(False)) & (F.col("round") >= min_round)).select(
        "race_id", "race_year", "round", "name")


def nationalities_with_many_drivers(spark: SparkSession, tables_dir: str,
                                    more_than: int = 100) -> DataFrame:
    """Nationalities with more than ``more_than`` drivers, most first."""
    drivers = Inputs(spark, tables_dir).snapshot("drivers")
    return drivers.groupBy("nationality").agg(F.count(F.lit(1)).alias("driver_count")).where(
        F.col("driver_count") > more_than).orderBy(F.desc("driver_count"), F.asc_nulls_first("nationality"))


def youngest_by_nationality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers ranked youngest first within their nationality."""
    drivers = Inputs(spark, tables_dir).snapshot("drivers").select("driver_id", "name", "nationality", "dob")
    return rank_within(drivers, ["nationality"], (("dob", F.desc_nulls_last("dob")),), "age_rank")


def driver_name_changes(spark: SparkSession, tables_dir: str,
                        dates: Sequence[str] | None = None) -> DataFrame:
    """Drivers whose full name differs between consecutive deliveries.

    Consecutive snapshots are paired by an equi-join on (driver id, load
    number + 1); two NULL names count as equal.
    """
    inp = Inputs(spark, tables_dir)
    raw, dates = inp.raw("drivers"), inp.landing.dates("drivers") if dates is None else dates
    order = F.array_position(F.array(*[F.lit(d) for d in dates]).cast("array<string>"), F.col("file_date"))
    named = raw.where(order > 0).select(
        F.col("driverId").alias("driver_id"), "file_date", order.alias("_n"),
        full_name(F.col("name.forename"), F.col("name.surname")).alias("_name"))
    old = named.select("driver_id", (F.col("_n") + 1).alias("_n"), F.col("_name").alias("old_name"))
    pairs = named.join(old, ["driver_id", "_n"])
    return pairs.where(~F.col("old_name").eqNullSafe(F.col("_name"))).select(
        "driver_id", "file_date", "old_name", F.col("_name").alias("new_name"))


def season_calendar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days since the season's previous race date, for each race on the calendar.

    Races sharing a date share the gap. The ordering runs over the distinct
    race dates of each season (at most one per day), not over every race,
    and is joined back to the races.
    """
    races = Inputs(spark, tables_dir).latest("races").select(
        F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), "round",
        F.col("date").alias("race_date"))
    dates = races.where(F.col("race_date").isNotNull()).select("race_year", "race_date").distinct()
    prev = Window.partitionBy("race_year").orderBy("race_date")
    gaps = dates.withColumn("days_since_previous", F.datediff("race_date", F.lag("race_date").over(prev)))
    return races.join(gaps, ["race_year", "race_date"], "left").select(
        "race_id", "race_year", "round", "race_date", "days_since_previous")
