"""Win forecasts from qualifying, learned from earlier races only.

A car's chance is how often its place on the qualifying list has won so far, times how far its driver
has won more often than such places do. Both are running totals over race dates that stop short of the
race's own date, so no race takes part in its own forecast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.plans.inputs import Inputs

#: Races that the first guess of a place weighs, namely half the chance of the place before it, and
#: wins by which a driver's record is drawn to the average.
PLACE_PRIOR, DRIVER_PRIOR = 10, 4


def _before(rows: DataFrame, key: str, sums: dict[str, Column]) -> DataFrame:
    """``rows`` with totals of ``sums`` over all earlier dates of the same ``key``, 0 for the first."""
    earlier = Window.partitionBy(key).orderBy("race_date").rowsBetween(Window.unboundedPreceding, -1)
    per_date = rows.groupBy(key, "race_date").agg(*(F.sum(c).alias(name) for name, c in sums.items()))
    return rows.join(per_date.withColumns({name: F.coalesce(F.sum(name).over(earlier), F.lit(0)) for name in sums}), [key, "race_date"])


def forecast_wins(qualifying: DataFrame, winners: DataFrame, races: DataFrame) -> DataFrame:
    """(race_id, race_year, driver_id, win_probability) for every driver on a qualifying list.

    ``qualifying`` has (race_id, driver_id, position), ``winners`` (race_id, driver_id) and ``races``
    (race_id, race_year, race_date). Races without a winner teach nothing.
    """
    listed = qualifying.groupBy("race_id", "driver_id").agg(F.min("position").alias("position")).join(races, "race_id")
    # A race has as many rows as cars, so one window over each is small.
    race = Window.partitionBy("race_id")
    entries = listed.join(winners.distinct().withColumn("won", F.lit(1)), ["race_id", "driver_id"], "left").select(
        "race_id", "race_year", "race_date", "driver_id", F.coalesce("won", F.lit(0)).alias("won"),
        F.row_number().over(race.orderBy(F.asc_nulls_last("position"), "driver_id")).alias("place"), F.coalesce(F.max("won").over(race), F.lit(0)).alias("run"))
    placed = _before(entries, "place", {"place_wins": F.col("won"), "place_races": F.col("run")}).withColumn(
        "chance", (F.col("place_wins") + PLACE_PRIOR * F.pow(F.lit(0.5), F.least("place", F.lit(30)))) / (F.col("place_races") + PLACE_PRIOR))
    known = _before(placed, "driver_id", {"wins": F.col("won"), "expected": F.col("run") * F.col("chance")})
    weight = F.col("chance") * (F.col("wins") + DRIVER_PRIOR) / (F.col("expected") + DRIVER_PRIOR)
    return known.withColumn("_weight", weight).select(
        "race_id", "race_year", "driver_id", (F.col("_weight") / F.sum("_weight").over(race)).alias("win_probability"))


def race_win_forecast(spark: SparkSession, tables_dir: str, season: int = 2010) -> DataFrame:
    """Each qualifier's chance to win, for every race of ``season`` and later ones."""
    inp = Inputs(spark, tables_dir)
    qualifying = inp.raw("qualifying").select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "position")
    winners = inp.processed("results").where("position = 1").select("race_id", "driver_id")
    races = inp.latest("races").select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), F.col("date").alias("race_date"))
    return forecast_wins(qualifying, winners, races).where(F.col("race_year") >= season).select("race_id", "driver_id", "win_probability")
