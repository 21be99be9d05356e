"""Reports over race results and the era-neutral score.

Each public function takes ``(spark, tables_dir)``, reads the delivered feed
tables in ``tables_dir`` and returns a lazy DataFrame. Parameters have the
defaults the reports are usually run with and can be overridden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.ranking import rank_within, running_total
from paddock.plans import presentation as PR
from paddock.plans.inputs import Inputs
from paddock.plans.processed import rows_per_race as _rows_per_race

def avg_desc():
    return (("avg_points", F.desc_nulls_last("avg_points")),)


def results_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored results rows, and those with a classified position."""
    res = Inputs(spark, tables_dir).processed("results")
    return res.agg(
        F.count(F.lit(1)).alias("row_count"), F.count("position").alias("classified_count")
    )


def rows_per_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post-load check: stored results rows per race, newest race id first."""
    return _rows_per_race(Inputs(spark, tables_dir).processed("results"))


def distinct_race_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct race names, race ids and driver names in race_results."""
    rr = Inputs(spark, tables_dir).race_results
    return rr.agg(
        F.count_distinct("race_name").alias("distinct_races"),
        F.count_distinct("race_id").alias("distinct_race_ids"),
        F.count_distinct("driver_name").alias("distinct_drivers"),
    )


def season_points_total(spark: SparkSession, tables_dir: str, season: int = 2020) -> DataFrame:
    """Points awarded in one season (NULL when the season has no rows)."""
    return Inputs(spark, tables_dir).race_results_of(season).agg(
        F.sum("points").cast("double").alias("total_points")
    ).select(F.lit(season).cast("int").alias("race_year"), "total_points")


def latest_race_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest date on the calendar and latest date of a race with results."""
    inp = Inputs(spark, tables_dir)
    races = inp.latest("races").select(
        F.col("raceId").alias("race_id"), "date")
    with_results = inp.processed("results").select("race_id").distinct().withColumn("_has", F.lit(True))
    return races.join(with_results, "race_id", "left").agg(
        F.max("date").alias("latest_calendar_date"),
        F.max(F.when(F.col("_has"), F.col("date"))).alias("latest_result_date"),
    )


def default_driver_name(inp: Inputs) -> str | None:
    """Full name of driver 1 (in every race) in the latest snapshot."""
    row = inp.snapshot("drivers").where(F.col("driver_id") == 1).select("name").first()
    return row[0] if row else None


def driver_season_summary(spark: SparkSession, tables_dir: str, driver_name: str | None = None,
                          season: int = 2020) -> DataFrame:
    """One driver's points and distinct races in one season."""
    inp = Inputs(spark, tables_dir)
    name = driver_name if driver_name is not None else default_driver_name(inp)
    rows = inp.race_results_of(season).where(F.col("driver_name") == F.lit(name))
    return rows.agg(
        F.sum("points").cast("double").alias("total_points"),
        F.count_distinct("race_name").alias("distinct_races"),
    ).select(F.lit(name).cast("string").alias("driver_name"), F.lit(season).cast("int").alias("race_year"),
             "total_points", "distinct_races")


def team_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time points per team."""
    rr = Inputs(spark, tables_dir).race_results
    return rr.groupBy("team").agg(F.sum("points").cast("double").alias("total_points"))


def season_team_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season and team: points and distinct drivers."""
    rr = Inputs(spark, tables_dir).race_results
    return rr.groupBy("race_year", "team").agg(
        F.sum("points").cast("double").alias("total_points"),
        F.count_distinct("driver_name").alias("distinct_drivers"),
    )


def season_points_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season and driver: points, races entered and rank by points."""
    rr = Inputs(spark, tables_dir).race_results
    agg = rr.groupBy("race_year", "driver_name").agg(
        F.sum("points").cast("double").alias("total_points"),
        F.count_distinct("race_name").alias("number_of_races"),
    )
    return rank_within(agg, ["race_year"], (("total_points", F.desc_nulls_last("total_points")),),
                       "driver_rank")


def grid_to_finish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average places gained from grid slot to finish, per season and driver."""
    rr = Inputs(spark, tables_dir).race_results
    counted = rr.where((F.col("grid") > 0) & F.col("position").isNotNull())
    return counted.groupBy("race_year", "driver_name").agg(
        F.count(F.lit(1)).alias("counted_starts"),
        F.avg(F.col("grid") - F.col("position")).alias("avg_places_gained"),
    )


def points_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driver's running points total through a season, race by race."""
    rr = Inputs(spark, tables_dir).race_results.where(
        F.col("race_date").isNotNull() & F.col("driver_name").isNotNull()
    ).select("race_year", "driver_name", "race_id", "race_date", "points")
    return running_total(
        rr, ["race_year", "driver_name"], "points", ["race_date", "race_id"],
        chunk=F.to_date("race_date"), name="cumulative_points",
    )


def _score_summary(calc: DataFrame, key: str) -> DataFrame:
    return calc.groupBy(key).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("bigint").alias("total_points"),
    ).withColumn("avg_points", F.col("total_points") / F.col("total_races"))


def _dominant(inp: Inputs, key: str, first_year: int, last_year: int, minimum: int) -> DataFrame:
    calc = inp.calculated_results.where(F.col("race_year").between(first_year, last_year))
    return _score_summary(calc, key).where(F.col("total_races") >= minimum).orderBy(
        F.desc_nulls_last("avg_points"))


def dominant_drivers(spark: SparkSession, tables_dir: str, first_year: int = 2011,
                     last_year: int = 2020, minimum: int = 50) -> DataFrame:
    """Best mean era-neutral score over a year range, drivers with enough top-ten finishes."""
    return _dominant(Inputs(spark, tables_dir), "driver_name", first_year, last_year, minimum)


def dominant_teams(spark: SparkSession, tables_dir: str, first_year: int = 2011,
                   last_year: int = 2020, minimum: int = 50) -> DataFrame:
    """Best mean era-neutral score over a year range, teams with enough top-ten finishes."""
    return _dominant(Inputs(spark, tables_dir), "team_name", first_year, last_year, minimum)


def _ranking(inp: Inputs, key: str, minimum: int, rank_name: str) -> DataFrame:
    kept = _score_summary(inp.calculated_results, key).where(F.col("total_races") >= minimum)
    return rank_within(kept, [], avg_desc(), rank_name).orderBy(F.desc_nulls_last("avg_points"))


def driver_ranking(spark: SparkSession, tables_dir: str, minimum: int = 50) -> DataFrame:
    """All-time drivers ranked by mean era-neutral score (ties share a rank)."""
    return _ranking(Inputs(spark, tables_dir), "driver_name", minimum, "driver_rank")


def team_ranking(spark: SparkSession, tables_dir: str, minimum: int = 100) -> DataFrame:
    """All-time teams ranked by mean era-neutral score (ties share a rank)."""
    return _ranking(Inputs(spark, tables_dir), "team_name", minimum, "team_rank")


def _trend(inp: Inputs, key: str, minimum: int, rank_name: str, top: int) -> DataFrame:
    chosen = _ranking(inp, key, minimum, rank_name).where(F.col(rank_name) <= top).select(key)
    calc = inp.calculated_results
    picked = calc.join(chosen, calc[key].eqNullSafe(chosen[key]), "left_semi")
    return picked.groupBy("race_year", key).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("bigint").alias("total_points"),
    ).withColumn("avg_points", F.col("total_points") / F.col("total_races")).orderBy(
        F.asc_nulls_first("race_year"), F.desc_nulls_last("avg_points"))


def top_driver_trend(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Yearly score of the all-time top drivers (rank <= 10, ties included)."""
    return _trend(Inputs(spark, tables_dir), "driver_name", 50, "driver_rank", top)


def top_team_trend(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Yearly score of the all-time top teams (rank <= 10, ties included)."""
    return _trend(Inputs(spark, tables_dir), "team_name", 100, "team_rank", top)


STANDINGS_SIDE = ("driver_nationality", "total_points", "wins", "rank")


def _two_seasons(inp: Inputs, season_a: int, season_b: int, how: str) -> DataFrame:
    st = PR.driver_standings(inp.race_results_of(season_a, season_b))
    a = st.where(F.col("race_year") == season_a).select(
        "driver_name", *[F.col(c).alias(f"{c}_a") for c in STANDINGS_SIDE])
    b = st.where(F.col("race_year") == season_b).select(
        F.col("driver_name").alias("_name_b"), *[F.col(c).alias(f"{c}_b") for c in STANDINGS_SIDE])
    joined = a.join(b, a["driver_name"] == b["_name_b"], how)
    return joined.select("driver_name", *[f"{c}_a" for c in STANDINGS_SIDE],
                         *[f"{c}_b" for c in STANDINGS_SIDE])


def drivers_in_two_seasons(spark: SparkSession, tables_dir: str, season_a: int = 2019,
                           season_b: int = 2020) -> DataFrame:
    """Drivers in the standings of both seasons, figures side by side."""
    return _two_seasons(Inputs(spark, tables_dir), season_a, season_b, "inner")


def drivers_first_season_left(spark: SparkSession, tables_dir: str, season_a: int = 2019,
                              season_b: int = 2020) -> DataFrame:
    """Every driver of season A, with season B's figures where present."""
    return _two_seasons(Inputs(spark, tables_dir), season_a, season_b, "left")


def driver_career_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Career totals per driver id: seasons, starts, wins, podiums, points.

    Rows are first reduced to one per (driver, race), so the per-driver
    totals are plain sums: no distinct aggregation has to expand the rows of
    a driver who raced everywhere.
    """
    inp = Inputs(spark, tables_dir)
    res = inp.processed("results").where(F.col("driver_id").isNotNull())
    races = inp.snapshot("races").select("race_id", "race_year")
    per_race = res.join(races, "race_id").groupBy("driver_id", "race_id").agg(
        F.max("race_year").alias("race_year"),
        F.max((F.col("position") == 1).cast("int")).alias("_won"),
        F.max((F.col("position") <= 3).cast("int")).alias("_podium"),
        F.sum("points").cast("double").alias("_points"),
    )
    return per_race.groupBy("driver_id").agg(
        F.min("race_year").alias("first_year"),
        F.max("race_year").alias("last_year"),
        F.count(F.lit(1)).alias("starts"),
        F.coalesce(F.sum("_won"), F.lit(0)).cast("bigint").alias("wins"),
        F.coalesce(F.sum("_podium"), F.lit(0)).cast("bigint").alias("podiums"),
        F.sum("_points").alias("total_points"),
    )


def circuit_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per circuit: races held with results, and distinct winners."""
    inp = Inputs(spark, tables_dir)
    res = inp.processed("results").select("race_id", "driver_id", "position")
    races = inp.snapshot("races").select("race_id", "circuit_id")
    circuits = F.broadcast(inp.snapshot("circuits").select("circuit_id", F.col("name").alias("circuit_name")))
    rows = res.join(races, "race_id").join(circuits, "circuit_id")
    return rows.groupBy("circuit_id", "circuit_name").agg(
        F.count_distinct("race_id").alias("races_held"),
        F.count_distinct(F.when(F.col("position") == 1, F.col("driver_id"))).alias("distinct_winners"),
    )


def team_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season and team: starts, unclassified starts and their share."""
    rr = Inputs(spark, tables_dir).race_results
    return rr.groupBy("race_year", "team").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_if(F.col("position").isNull()).alias("unclassified"),
    ).withColumn("unclassified_share", F.col("unclassified") / F.col("starts"))


def teammate_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season, team and pair of teammates: who finished ahead, who qualified ahead, and the points of each.

    Pairs are formed within one team's cars of one race.
    """
    inp = Inputs(spark, tables_dir)
    qualified = inp.raw("qualifying").groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(F.min("position").alias("grid_rank"))
    results = inp.processed("results").where("race_id IS NOT NULL AND driver_id IS NOT NULL")
    first = Window.partitionBy("race_id", "driver_id").orderBy(F.asc_nulls_last("result_id"))
    cars = results.withColumn("_nth", F.row_number().over(first)).where("_nth = 1").join(qualified, ["race_id", "driver_id"], "left").select(
        "race_id", "constructor_id", F.struct("driver_id", "position", "grid_rank", F.coalesce(F.col("points").cast("double"), F.lit(0.0)).alias("points")).alias("car"))
    pairs = cars.withColumnRenamed("car", "a").join(cars.withColumnRenamed("car", "b"), ["race_id", "constructor_id"]).where("a.driver_id < b.driver_id")
    return pairs.join(inp.snapshot("races").select("race_id", "race_year"), "race_id").groupBy(
        "race_year", "constructor_id", F.col("a.driver_id").alias("driver_a"), F.col("b.driver_id").alias("driver_b")).agg(
        F.count(F.lit(1)).alias("races"),
        F.count_if(F.col("a.position") < F.col("b.position")).alias("finished_ahead_a"),
        F.count_if(F.col("b.position") < F.col("a.position")).alias("finished_ahead_b"),
        F.count_if(F.col("a.grid_rank") < F.col("b.grid_rank")).alias("qualified_ahead_a"),
        F.count_if(F.col("b.grid_rank") < F.col("a.grid_rank")).alias("qualified_ahead_b"),
        F.sum("a.points").alias("points_a"), F.sum("b.points").alias("points_b"))


def standings_changes_by_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each delivery but the first changed in the drivers' season standings, before and after."""
    landing = Inputs(spark, tables_dir).landing
    dates = landing.dates("results")
    changed = PR.standings_changes(PR.race_results_batches(landing, dates=dates)).where("version > 1")
    return changed.withColumn("file_date", F.element_at(F.array(*map(F.lit, dates)), F.col("version").cast("int"))).select(
        "file_date", *(c for c in changed.columns if c != "version"))
