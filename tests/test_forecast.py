"""Win forecasts: laws, quality on races they have not seen, and no look at the race itself."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from paddock.plans import forecast
from paddock.plans.inputs import Inputs


def test_forecasts_are_better_than_even_odds(spark, data_root):
    tables = f"{data_root}/sf0.01"
    chances = defaultdict(dict)
    for r in forecast.race_win_forecast(spark, tables).collect():
        assert r.driver_id not in chances[r.race_id] and 0 <= r.win_probability <= 1
        chances[r.race_id][r.driver_id] = r.win_probability
    assert all(abs(sum(race.values()) - 1) < 1e-6 for race in chances.values())
    winners = defaultdict(set)
    for r in Inputs(spark, tables).processed("results").where("position = 1").collect():
        if r.driver_id in chances.get(r.race_id, ()):
            winners[r.race_id].add(r.driver_id)
    told = [(-math.log(chances[race][min(won)]), math.log(len(chances[race]))) for race, won in winners.items() if len(won) == 1]
    assert len(told) >= 50
    assert sum(a for a, _ in told) <= 0.75 * sum(b for _, b in told)


@pytest.mark.parametrize("changed", [3, 4])
def test_own_and_later_results_leave_a_forecast_as_it_is(spark, changed):
    """Races 3 and 4 share a date; all rows are made up."""
    qualifying = spark.createDataFrame([(race, driver, driver) for race in range(1, 6) for driver in (1, 2, 3)], "race_id long, driver_id long, position int")
    races = spark.createDataFrame([(i, 2000, f"2000-01-0{min(i, 3) if i < 5 else 5}") for i in range(1, 6)], "race_id long, race_year int, d string").select(
        "race_id", "race_year", F.to_date("d").alias("race_date"))

    def told(winners):
        rows = forecast.forecast_wins(qualifying, spark.createDataFrame(list(winners.items()), "race_id long, driver_id long"), races)
        return {(r.race_id, r.driver_id): r.win_probability for r in rows.collect()}

    before, after = told({1: 1, 2: 2, 3: 1, 4: 1}), told({1: 1, 2: 2, 3: 1, 4: 1, 5: 3} | {changed: 3})
    assert all(before[race, d] == after[race, d] for race in (1, 2, 3, 4) for d in (1, 2, 3))
    assert before[5, 3] < after[5, 3]
