"""Lap, pit-stop and qualifying analytics over every delivered row.

Lap times are the largest feed. Each report first reduces the laps to one
row per (race, driver, lap) (delivered copies are identical) and, where it
joins other tables, aggregates per (race, driver) before the join so the
shuffle carries one row per car per race instead of one per lap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.scalars import duration_ms, lap_time_ms
from paddock.plans.inputs import Inputs
from paddock.plans.processed import dedupe_results

LAP_KEY = ("race_id", "driver_id", "lap")


def distinct_laps(lap_times: DataFrame, shares: int | None = None) -> DataFrame:
    """One row per (race_id, driver_id, lap) from raw lap rows (copies are equal).

    The rows are hash-partitioned once by (race_id, driver_id); the per-lap
    de-duplication and any later per-car aggregation reuse that partitioning.
    ``shares`` is the number of partitions, by default the session's.
    """
    laps = lap_times.select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap",
        "position", "time", "milliseconds",
    ).repartition(*([shares] if shares else []), "race_id", "driver_id")
    return laps.groupBy(*LAP_KEY).agg(
        F.max("position").alias("position"), F.max("time").alias("time"),
        F.max("milliseconds").alias("milliseconds"),
    )


def all_laps(inp: Inputs) -> DataFrame:
    """``distinct_laps`` of every delivery, in as many partitions as the feed's size asks for."""
    return distinct_laps(inp.raw("lap_times"), inp.shares("lap_times"))


def lap_time_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per race and driver: distinct laps, best, mean and total lap time."""
    laps = all_laps(Inputs(spark, tables_dir))
    return summarize_laps(laps)


def summarize_laps(laps: DataFrame) -> DataFrame:
    """Lap statistics per car from distinct laps; NULL milliseconds ignored."""
    return laps.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("laps"),
        F.min("milliseconds").alias("best_lap_ms"),
        F.avg("milliseconds").alias("mean_lap_ms"),
        F.sum("milliseconds").cast("bigint").alias("total_ms"),
    )


def fastest_lap_per_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lap equal to its race's fastest timed lap, with who and when."""
    laps = all_laps(Inputs(spark, tables_dir)).where(
        F.col("milliseconds").isNotNull())
    # A race has some hundreds of laps, so one window over each race reads the table once.
    best = F.min("milliseconds").over(Window.partitionBy("race_id"))
    return laps.withColumn("_best", best).where(F.col("milliseconds") == F.col("_best")).where("race_id IS NOT NULL").select(
        "race_id", "driver_id", "lap", "milliseconds", "time")


def team_lap_pace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean lap time per season and team, each lap attributed via the car's result."""
    inp = Inputs(spark, tables_dir)
    per_car = all_laps(inp).where(F.col("milliseconds").isNotNull()).groupBy(
        "race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("_laps"), F.sum("milliseconds").cast("bigint").alias("_ms"))
    car_team = dedupe_results(
        inp.processed("results").where(F.col("race_id").isNotNull() & F.col("driver_id").isNotNull())
    ).select("race_id", "driver_id", "constructor_id")
    races = inp.snapshot("races").select("race_id", "race_year")
    teams = F.broadcast(inp.snapshot("constructors").select("constructor_id", "team"))
    rows = per_car.join(car_team, ["race_id", "driver_id"]).join(races, "race_id").join(teams, "constructor_id")
    return rows.groupBy("race_year", "team").agg(
        F.sum("_laps").alias("laps"), (F.sum("_ms") / F.sum("_laps")).alias("mean_lap_ms"))


def approx_drivers_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct drivers with lap data per season (HyperLogLog++, 1% rsd)."""
    inp = Inputs(spark, tables_dir)
    cars = inp.raw("lap_times").select(F.col("raceId").alias("race_id"),
                                       F.col("driverId").alias("driver_id")).distinct()
    races = inp.snapshot("races").select("race_id", "race_year")
    return cars.join(races, "race_id").groupBy("race_year").agg(
        F.approx_count_distinct("driver_id", rsd=0.01).alias("approx_drivers"))


def lap_time_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile lap time per race."""
    laps = all_laps(Inputs(spark, tables_dir)).where(
        F.col("milliseconds").isNotNull())
    q = F.percentile_approx("milliseconds", [0.5, 0.9], 10000)
    return laps.groupBy("race_id").agg(q.alias("_q")).select(
        "race_id", F.col("_q")[0].cast("int").alias("p50_ms"), F.col("_q")[1].cast("int").alias("p90_ms"))


def lap_position_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per car: lap-1 and final running position, and laps that gained a place."""
    laps = all_laps(Inputs(spark, tables_dir))
    prev = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    marked = laps.withColumns({
        "_prev_lap": F.lag("lap").over(prev),
        "_prev_pos": F.lag("position").over(prev),
    })
    gained = (
        (F.col("lap") > 1) & (F.col("_prev_lap") == F.col("lap") - 1)
        & (F.col("position") < F.col("_prev_pos"))
    )
    return marked.groupBy("race_id", "driver_id").agg(
        F.max(F.when(F.col("lap") == 1, F.col("position"))).alias("first_lap_position"),
        F.max("lap").alias("last_lap"),
        F.max_by("position", "lap").alias("last_position"),
        F.count_if(F.coalesce(gained, F.lit(False))).alias("laps_gaining"),
    )


def distinct_pit_stops(pit_stops: DataFrame) -> DataFrame:
    """One row per (race_id, driver_id, stop); delivered copies are equal."""
    return pit_stops.select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "stop", "lap",
        "time", "duration", "milliseconds",
    ).dropDuplicates(["race_id", "driver_id", "stop"])


def pit_stop_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per car: pit stops, total and longest stationary time."""
    stops = distinct_pit_stops(Inputs(spark, tables_dir).raw("pit_stops"))
    return stops.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum("milliseconds").cast("bigint").alias("total_stop_ms"),
        F.max("milliseconds").alias("longest_stop_ms"),
    )


def pit_duration_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each stop's duration text and compare it with its milliseconds."""
    stops = distinct_pit_stops(Inputs(spark, tables_dir).raw("pit_stops"))
    parsed = stops.withColumn("parsed_ms", duration_ms("duration"))
    return parsed.select(
        "race_id", "driver_id", "stop", "duration", "parsed_ms",
        (F.col("parsed_ms") == F.col("milliseconds").cast("bigint")).alias("agrees"),
    )


def distinct_qualifying(qualifying: DataFrame) -> DataFrame:
    """One row per qualifyId (delivered copies are equal)."""
    return qualifying.dropDuplicates(["qualifyId"])


def qualifying_best_lap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best session lap of each qualifying entry, from the three time texts."""
    q = distinct_qualifying(Inputs(spark, tables_dir).raw("qualifying"))
    ms = [lap_time_ms(c) for c in ("q1", "q2", "q3")]
    counted = sum((m.isNotNull().cast("int") for m in ms[1:]), ms[0].isNotNull().cast("int"))
    return q.select(
        F.col("qualifyId").alias("qualify_id"), F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.least(*ms).alias("best_ms"), counted.alias("sessions"),
    )


def qualifying_to_finish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Qualifying position beside grid slot and finish, per car."""
    inp = Inputs(spark, tables_dir)
    q = distinct_qualifying(inp.raw("qualifying")).select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
        F.col("position").alias("qualifying_position"))
    res = inp.processed("results").select(
        "race_id", "driver_id", "grid", F.col("position").alias("finish_position"), "position_text")
    return q.join(res, ["race_id", "driver_id"]).select(
        "race_id", "driver_id", "qualifying_position", "grid", "finish_position", "position_text")


def qualifying_gap_to_pole(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each qualifying entry's best session lap and its gap to the race's fastest.

    The fastest lap per race is aggregated first and joined back, so only one
    row per race meets the entries.
    """
    best = qualifying_best_lap(spark, tables_dir).select("qualify_id", "race_id", "driver_id", "best_ms")
    pole = best.groupBy("race_id").agg(F.min("best_ms").alias("pole_ms"))
    return best.join(pole, "race_id", "left").select(
        "race_id", "driver_id", "qualify_id", "best_ms", "pole_ms",
        (F.col("best_ms") - F.col("pole_ms")).alias("gap_ms"))


def pit_strategy_by_stint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stints of each car: the laps run between consecutive pit stops.

    A car's stint ends at each lap it pitted on and at its last recorded
    lap; stops after the last recorded lap are ignored. Ordering happens per
    car only (a few dozen boundaries), after the laps are reduced to one
    last lap per car.
    """
    inp = Inputs(spark, tables_dir)
    last = all_laps(inp).groupBy("race_id", "driver_id").agg(
        F.max("lap").alias("_last"))
    stops = distinct_pit_stops(inp.raw("pit_stops")).select("race_id", "driver_id", F.col("lap").alias("end_lap"))
    ends = stops.join(last, ["race_id", "driver_id"]).where(F.col("end_lap") <= F.col("_last")).select(
        "race_id", "driver_id", "end_lap").unionByName(
        last.select("race_id", "driver_id", F.col("_last").alias("end_lap"))).distinct()
    car = Window.partitionBy("race_id", "driver_id").orderBy("end_lap")
    stints = ends.withColumns({
        "stint": F.row_number().over(car),
        "first_lap": F.coalesce(F.lag("end_lap").over(car) + 1, F.lit(1)),
    })
    return stints.select(
        "race_id", "driver_id", F.col("stint").cast("int"), F.col("first_lap").cast("int"),
        F.col("end_lap").alias("last_lap"), (F.col("end_lap") - F.col("first_lap") + 1).cast("int").alias("laps"))


def fastest_pit_crews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median stationary time of each team's pit stops per season.

    Each stop is attributed to a team through the car's result (lowest
    result id). The rare red-flag stops of many minutes hardly move a median. The median
    is a mergeable sketch (``percentile_approx``), so each task pre-aggregates
    its share of a team's stops before the shuffle.
    """
    inp = Inputs(spark, tables_dir)
    stops = distinct_pit_stops(inp.raw("pit_stops")).select("race_id", "driver_id", "milliseconds")
    car_team = dedupe_results(
        inp.processed("results").where(F.col("race_id").isNotNull() & F.col("driver_id").isNotNull())
    ).select("race_id", "driver_id", "constructor_id")
    races = inp.snapshot("races").select("race_id", "race_year")
    teams = F.broadcast(inp.snapshot("constructors").select("constructor_id", "team"))
    rows = stops.join(car_team, ["race_id", "driver_id"]).join(races, "race_id").join(teams, "constructor_id")
    return rows.groupBy("race_year", "team").agg(
        F.count(F.lit(1)).alias("stops"),
        F.percentile_approx("milliseconds", 0.5, 10000).alias("median_stop_ms"),
    )


def overtakes_per_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per race: lap-to-lap place gains over all cars, and cars with lap data.

    Built on the per-car counts of ``lap_position_changes``, so the laps are
    reduced per car before the per-race sum.
    """
    per_car = lap_position_changes(spark, tables_dir)
    return per_car.groupBy("race_id").agg(
        F.sum("laps_gaining").cast("bigint").alias("position_gains"),
        F.count(F.lit(1)).alias("cars"),
    )


def circuit_overtaking_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per circuit: races with lap data and the mean place gains per car.

    Per-race gains are summed first, so the circuit join meets one row per
    race; circuits are a fixed-size dimension and are broadcast.
    """
    inp = Inputs(spark, tables_dir)
    per_race = overtakes_per_race(spark, tables_dir)
    races = inp.snapshot("races").select("race_id", "circuit_id")
    circuits = F.broadcast(inp.snapshot("circuits").select("circuit_id", F.col("name").alias("circuit_name")))
    rows = per_race.join(races, "race_id").join(circuits, "circuit_id")
    return rows.groupBy("circuit_id", "circuit_name").agg(
        F.count(F.lit(1)).alias("races"),
        (F.sum("position_gains") / F.sum("cars")).alias("gains_per_car"),
    )


def gap_chart(laps: DataFrame) -> DataFrame:
    """Elapsed time and gaps of every car on every lap, from distinct laps.

    A car's elapsed time ends at its first lap that is missing or has no time.
    """
    timed = laps.withColumn("_ms", F.coalesce(F.col("milliseconds").cast("bigint"), lap_time_ms("time")))
    # Laps with a time, counted from lap 1: as many as the lap's number if none is missing.
    so_far = Window.partitionBy("race_id", "driver_id").orderBy("lap").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = F.col("lap") >= 1
    whole = F.count(F.when(counted, F.col("_ms"))).over(so_far) == F.col("lap")
    elapsed = timed.select("race_id", "driver_id", "lap", F.when(whole, F.sum(F.when(counted, F.col("_ms"))).over(so_far)).alias("elapsed_ms"))
    lap = Window.partitionBy("race_id", "lap")
    ahead = lap.orderBy("elapsed_ms").rangeBetween(Window.unboundedPreceding, -1)
    timed_lap = F.col("elapsed_ms").isNotNull()
    return elapsed.select(
        *LAP_KEY, "elapsed_ms", (F.col("elapsed_ms") - F.min("elapsed_ms").over(lap)).alias("gap_to_leader_ms"),
        F.when(timed_lap, F.col("elapsed_ms") - F.max("elapsed_ms").over(ahead)).alias("gap_ahead_ms"))


def race_gap_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every car's elapsed time and its gaps to the leader and the car ahead, lap by lap."""
    return gap_chart(all_laps(Inputs(spark, tables_dir)))
