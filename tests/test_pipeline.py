"""Stateful loads: equal to the one-plan replay, restartable, and plan checks."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from paddock.plans import presentation as PR
from paddock.plans import processed as P
from paddock.sources.feeds import TableLanding
from paddock.workspace import new_run_dir

#: The dated deliveries of the test tables, in load order.
DELIVERY_DATES = ("2021-03-21", "2021-03-28", "2021-04-18")
FACTS = ("results", "pit_stops", "lap_times", "qualifying")


def without_load_times(df):
    return df.drop("ingestion_date", "created_date", "updated_date")


def same_rows(a, b):
    a, b = without_load_times(a), without_load_times(b)
    return a.exceptAll(b.select(*a.columns)).count() == 0 and b.select(*a.columns).exceptAll(a).count() == 0


@pytest.fixture(scope="module", autouse=True)
def several_partitions():
    """The small tables have few races; narrow ranges spread them over several partitions."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(P, "RACE_RANGE_WIDTH", 7)
        yield


@pytest.fixture(scope="module")
def loaded(spark, small):
    processed, presentation = P.new_store(spark, new_run_dir(spark, "test-pipeline"))
    landing = TableLanding(spark, small)
    PR.run_deliveries(processed, presentation, landing,
                      feeds=("circuits", "races", "constructors", "drivers", "results", "pit_stops",
                             "lap_times", "qualifying"))
    return processed, presentation, landing


@pytest.mark.parametrize("feed", FACTS)
def test_stored_facts_equal_replay(loaded, feed):
    processed, _, landing = loaded
    assert same_rows(P.stored(processed, feed), P.processed_state(landing, feed))


def test_race_results_equal_replay(loaded):
    _, presentation, landing = loaded
    stored = presentation.table("race_results").select(*PR.RACE_RESULTS_COLUMNS)
    assert same_rows(stored, PR.race_results_state(landing))


def test_incremental_standings_equal_full(loaded):
    _, presentation, landing = loaded
    full = PR.driver_standings(PR.race_results_state(landing))
    assert same_rows(presentation.table("driver_standings").select(*full.columns), full)


def test_incremental_scores_equal_full_rebuild(loaded):
    _, presentation, landing = loaded
    cols = ["race_id", "driver_id", "position", "points", "calculated_points"]
    inc = presentation.table("calculated_race_results").select(*cols)
    full = PR.calculated_results(P.processed_state(landing, "results"), P.processed_snapshot(landing, "races"),
                                 P.processed_snapshot(landing, "drivers"),
                                 P.processed_snapshot(landing, "constructors"), with_ids=True).select(*cols)
    assert same_rows(inc, full)


def test_restart_applies_each_delivery_once(spark, small):
    landing = TableLanding(spark, small)
    processed, _ = P.new_store(spark, new_run_dir(spark, "test-restart"))
    # A first run that stopped after two feeds of the first delivery.
    for feed in ("circuits", "results"):
        P.load_feed(processed, landing, feed, DELIVERY_DATES[0])
        P.record_load(processed, DELIVERY_DATES[0], feed)
    P.load_all_deliveries(processed, landing)
    P.load_all_deliveries(processed, landing)
    assert same_rows(P.stored(processed, "results"), P.processed_state(landing, "results"))
    counts = dict(P.row_counts(processed, P.ALL_FEEDS).collect())
    assert counts["results"] == P.processed_state(landing, "results").count()


def test_loading_a_delivery_again_keeps_what_later_ones_brought(spark, small):
    landing = TableLanding(spark, small)
    processed, _ = P.new_store(spark, new_run_dir(spark, "test-reload"))
    for date in DELIVERY_DATES:
        P.load_feed(processed, landing, "results", date)
    keys = P.stored(processed, "results").where(F.col("file_date") == DELIVERY_DATES[2]).select("result_id", "race_id").collect()
    P.load_feed(processed, landing, "results", DELIVERY_DATES[1])
    after = {(r.result_id, r.race_id) for r in P.stored(processed, "results").collect()}
    assert keys and {tuple(k) for k in keys} <= after


def test_first_load_stopped_before_its_record_can_run_again(spark, small):
    landing = TableLanding(spark, small)
    processed, _ = P.new_store(spark, new_run_dir(spark, "test-first-load"))
    # Stopped after the table was written and before the load was recorded: repeated rows are in it.
    P.load_feed(processed, landing, "pit_stops", DELIVERY_DATES[0], keep_staging=True)
    before = P.stored(processed, "pit_stops").count()
    P.ingest_delivery(processed, landing, DELIVERY_DATES[0], feeds=("pit_stops",))
    assert P.stored(processed, "pit_stops").count() == before


def test_reports_take_in_a_fourth_delivery(spark, small, tmp_path):
    from paddock.plans import laps, reports
    for feed in P.ALL_FEEDS:
        rows = spark.read.parquet(f"{small}/{feed}.parquet")
        late = rows.where(F.col("file_date") == DELIVERY_DATES[2]).withColumn("file_date", F.lit("2021-05-02"))
        if feed in ("results", "lap_times"):  # made-up races of a later delivery
            late = late.where(F.col("raceId").isNotNull()).withColumn("raceId", F.col("raceId") + 10**6)
        if feed == "results":
            late = late.withColumn("resultId", F.col("resultId") + 10**6)
        rows.unionByName(late).write.parquet(f"{tmp_path}/{feed}.parquet")
    for report in (reports.results_counts, reports.rows_per_race, laps.fastest_lap_per_race):
        old, new = report(spark, small), report(spark, str(tmp_path))
        assert new.exceptAll(old).count() > 0, report.__name__


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_delivery_filter_reaches_the_scan(spark, small):
    plan = plan_text(P.delivery_batch(TableLanding(spark, small), "results", DELIVERY_DATES[1]))
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date,2021-03-28)]" in plan


def test_report_scan_reads_only_needed_columns(spark, small):
    from paddock.plans.laps import lap_time_summary
    plan = plan_text(lap_time_summary(spark, small))
    assert "ReadSchema: struct<raceId:bigint,driverId:bigint,lap:int,milliseconds:int>" in plan


def test_season_read_prunes_partitions(spark, small):
    from paddock.plans.sql_access import scan_partitioned_races
    plan = plan_text(scan_partitioned_races(spark, small, 2020))
    assert "PartitionFilters: [isnotnull(race_year" in plan and "(race_year" in plan


def test_full_reload_rebuilds_the_same_tables(spark, small):
    landing = TableLanding(spark, small)
    processed, _ = P.new_store(spark, new_run_dir(spark, "test-reload"))
    first = dict(P.load_all_deliveries(processed, landing).collect())
    again = dict(P.load_all_deliveries(processed, landing, full_reload=True).collect())
    assert first == again
    assert same_rows(P.stored(processed, "qualifying"), P.processed_state(landing, "qualifying"))


def test_post_load_check_counts_the_loaded_table(spark, small):
    landing = TableLanding(spark, small)
    processed, _ = P.new_store(spark, new_run_dir(spark, "test-check"))
    P.load_feed(processed, landing, "qualifying", DELIVERY_DATES[0])
    check = P.record_post_load_check(processed, "qualifying", DELIVERY_DATES[0])
    want = P.stored(processed, "qualifying").groupBy("race_id").count()
    got = check.select("race_id", F.col("row_count").alias("count"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def partition_files(layer, table):
    import glob
    import os

    root = layer.path(table).replace("file:", "")
    return {os.path.basename(d): sorted(os.listdir(d)) for d in glob.glob(f"{root}/race_range=*")}


def test_upsert_reads_only_touched_partitions(loaded):
    processed, _, landing = loaded
    stored = processed.table("results")
    batch = P.delivery_batch(landing, "results", DELIVERY_DATES[1])
    seen = []

    def look(current, rows):
        seen.append(plan_text(current))
        return current

    processed.merge(batch, "results", "race_range", look)
    assert stored.select("race_range").distinct().count() > 3
    assert "dynamicpruning" in seen[0]


def test_corrected_season_leaves_one_row(spark, small):
    landing = TableLanding(spark, small)
    processed, presentation = P.new_store(spark, new_run_dir(spark, "test-season"))
    P.ingest_delivery(processed, landing, DELIVERY_DATES[0], feeds=("circuits", "races", "constructors", "drivers", "results"))
    before = PR.refresh_race_results(processed, presentation, DELIVERY_DATES[0]).agg(F.max("race_year")).first()[0]
    races = P.stored(processed, "races").withColumn("race_year", F.col("race_year") + 1)
    processed.overwrite(races, "races_corrected", "race_year")
    processed.overwrite(processed.table("races_corrected"), "races", "race_year")
    after = PR.refresh_race_results(processed, presentation, DELIVERY_DATES[0])
    keyed = after.where(F.col("race_id").isNotNull() & F.col("driver_name").isNotNull())
    assert keyed.agg(F.max("race_year")).first()[0] == before + 1
    assert keyed.groupBy("race_id", "driver_name").count().where("count > 1").isEmpty()


def test_delete_empties_the_partition_without_race_ids(spark):
    from paddock.plans.jobs import delete_from_table
    processed, _ = P.new_store(spark, new_run_dir(spark, "test-null-delete"))
    rows = spark.createDataFrame([(None, 1, "a"), (None, 2, "a"), (3, 1, "a"), (3, 12, "a")],
                                 "race_id long, position int, file_date string")
    processed.overwrite(rows.withColumn("race_range", P.race_range(F.col("race_id"))), "results", "race_range")
    delete_from_table(processed, "results", "race_range", F.col("race_id").isNull() | (F.col("position") > 10))
    assert [tuple(r)[:2] for r in processed.table("results").collect()] == [(3, 1)]


def test_untouched_partitions_keep_their_files(spark, data_root, monkeypatch):
    monkeypatch.setattr(P, "RACE_RANGE_WIDTH", 500)
    # The largest tables span several race ranges; the batch is cut to one.
    landing = TableLanding(spark, f"{data_root}/sf0.1")
    processed, _ = P.new_store(spark, new_run_dir(spark, "test-files"))
    P.load_feed(processed, landing, "results", DELIVERY_DATES[0])
    before = partition_files(processed, "results")
    batch = P.delivery_batch(landing, "results", DELIVERY_DATES[1]).where(F.col("race_range") == 1)
    processed.upsert(batch, "results", P.FEEDS["results"].keys, "race_range")
    after = partition_files(processed, "results")
    assert len(before) > 2 and after.keys() == before.keys()
    assert after["race_range=1"] != before["race_range=1"]
    for part, files in before.items():
        if part != "race_range=1":
            assert after[part] == files, part


def test_replaying_a_delivery_changes_only_load_times(spark, small):
    landing = TableLanding(spark, small)
    processed, _ = P.new_store(spark, new_run_dir(spark, "test-replay-same"))
    P.load_feed(processed, landing, "results", DELIVERY_DATES[0])
    first = P.stored(processed, "results").where(F.col("result_id").isNotNull() & F.col("race_id").isNotNull())
    first = spark.createDataFrame(first.drop("ingestion_date").collect(), first.drop("ingestion_date").schema)
    P.load_feed(processed, landing, "results", DELIVERY_DATES[0])
    again = P.stored(processed, "results").where(F.col("result_id").isNotNull() & F.col("race_id").isNotNull())
    assert same_rows(again, first)
