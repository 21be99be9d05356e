"""Approximate and sampling queries against exact brute-force answers."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from paddock.plans import calendar, laps
from paddock.plans.inputs import Inputs


def test_approx_drivers_within_five_percent(spark, data_root):
    tables = f"{data_root}/sf0.01"
    inp = Inputs(spark, tables)
    exact = (inp.raw("lap_times").select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"))
             .join(inp.snapshot("races").select("race_id", "race_year"), "race_id")
             .groupBy("race_year").agg(F.count_distinct("driver_id").alias("exact")))
    got = laps.approx_drivers_per_year(spark, tables).join(exact, "race_year", "full")
    rows = got.collect()
    assert rows and all(r["approx_drivers"] is not None and r["exact"] is not None for r in rows)
    assert all(abs(r["approx_drivers"] - r["exact"]) <= 0.05 * r["exact"] for r in rows)


def test_lap_percentiles_rank_error_within_one_percent(spark, data_root):
    tables = f"{data_root}/sf0.01"
    laps_df = laps.distinct_laps(Inputs(spark, tables).raw("lap_times")).where(F.col("milliseconds").isNotNull())
    got = laps.lap_time_percentiles(spark, tables)
    ranked = laps_df.select("race_id", "milliseconds").withColumns({
        "_lo": F.rank().over(Window.partitionBy("race_id").orderBy("milliseconds")) - 1,
        "_n": F.count(F.lit(1)).over(Window.partitionBy("race_id")),
    })
    # The rank span of each value: the first and last 0-based position it occupies.
    spans = ranked.groupBy("race_id", "milliseconds").agg(
        F.min("_lo").alias("lo"), (F.min("_lo") + F.count(F.lit(1)) - 1).alias("hi"), F.max("_n").alias("n"))
    for q, col in ((0.5, "p50_ms"), (0.9, "p90_ms")):
        check = got.join(spans, (got["race_id"] == spans["race_id"]) & (got[col] == spans["milliseconds"]), "left")
        bad = check.where(
            F.col("n").isNull()
            | (F.greatest(F.col("lo") - F.lit(q) * F.col("n"), F.lit(q) * F.col("n") - F.col("hi"))
               > F.greatest(F.lit(1.0), F.lit(0.01) * F.col("n"))))
        assert bad.count() == 0, col


def test_any_n_races_returns_n_distinct_stored_rows(spark, data_root):
    tables = f"{data_root}/sf0.001"
    got = calendar.any_n_races(spark, tables, 7)
    assert got.count() == 7 and got.distinct().count() == 7
    races = Inputs(spark, tables).snapshot("races").select("race_id", "race_year", "name")
    assert got.exceptAll(races).count() == 0
    assert calendar.any_n_races(spark, tables, 0).count() == 0
    assert calendar.any_n_races(spark, tables, 10 ** 6).count() == races.count()


def test_pit_crew_median_rank_error_within_one_percent(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = laps.fastest_pit_crews(spark, tables)
    inp = Inputs(spark, tables)
    from paddock.plans.processed import dedupe_results
    stops = laps.distinct_pit_stops(inp.raw("pit_stops"))
    car_team = dedupe_results(inp.processed("results").where(
        F.col("race_id").isNotNull() & F.col("driver_id").isNotNull())).select("race_id", "driver_id", "constructor_id")
    rows = (stops.join(car_team, ["race_id", "driver_id"])
            .join(inp.snapshot("races").select("race_id", "race_year"), "race_id")
            .join(inp.snapshot("constructors").select("constructor_id", "team"), "constructor_id"))
    w = Window.partitionBy("race_year", "team")
    ranked = rows.select("race_year", "team", "milliseconds").withColumns({
        "_lo": F.rank().over(w.orderBy("milliseconds")) - 1, "_n": F.count(F.lit(1)).over(w)})
    spans = ranked.groupBy("race_year", "team", "milliseconds").agg(
        F.min("_lo").alias("lo"), (F.min("_lo") + F.count(F.lit(1)) - 1).alias("hi"), F.max("_n").alias("n"))
    check = got.join(spans, (got["race_year"] == spans["race_year"]) & (got["team"] == spans["team"])
                     & (got["median_stop_ms"] == spans["milliseconds"]), "left")
    assert check.count() == got.count() > 0
    assert check.where(F.col("n").isNull()).count() == 0
    assert check.where(got["stops"] != F.col("n")).count() == 0
    bad = check.where(F.greatest(F.col("lo") - 0.5 * F.col("n"), 0.5 * F.col("n") - F.col("hi"))
                      > F.greatest(F.lit(1.0), 0.01 * F.col("n")))
    assert bad.count() == 0


def test_laps_are_dealt_out_by_the_size_of_their_table(spark, small, monkeypatch):
    inp = Inputs(spark, small)
    assert laps.all_laps(inp).rdd.getNumPartitions() == inp.shares("lap_times")
    monkeypatch.setattr("paddock.plans.inputs.SHARE", 1000)
    assert laps.all_laps(inp).rdd.getNumPartitions() == inp.shares("lap_times") > 20
