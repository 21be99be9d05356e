"""Streaming loads: restart from the checkpoint gives the batch result."""

from pathlib import Path

from pyspark.sql import functions as F

from paddock.plans import processed as P
from paddock.sinks.tables import Layer
from paddock.sources.feeds import TableLanding
from paddock.streaming import deliveries as S
from paddock.workspace import new_run_dir


#: The dated deliveries of the test tables, in load order.
DELIVERY_DATES = ("2021-03-21", "2021-03-28", "2021-04-18")


def drop_delivery(table, folder, file_date):
    table.where(F.col("file_date") == file_date).coalesce(1).write.mode("append").parquet(folder)


def test_results_stream_restarts_without_double_apply(spark, small):
    landing = TableLanding(spark, small)
    run = new_run_dir(spark, "test-stream")
    folder, checkpoint = f"{run}/landing", f"{run}/checkpoint"
    layer = Layer(spark, "stream_test_results", f"{run}/processed")
    table = landing.all_deliveries("results")
    drop_delivery(table, folder, DELIVERY_DATES[0])
    S.start_results_upsert(spark, folder, layer, checkpoint).awaitTermination()
    # The stream stops; later deliveries arrive; it is started again.
    for d in DELIVERY_DATES[1:]:
        drop_delivery(table, folder, d)
    S.start_results_upsert(spark, folder, layer, checkpoint).awaitTermination()
    S.start_results_upsert(spark, folder, layer, checkpoint).awaitTermination()
    got = P.stored(layer, "results").drop("ingestion_date")
    want = P.processed_state(landing, "results").drop("ingestion_date")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_second_stream_loads_its_deliveries(spark, small):
    landing = TableLanding(spark, small)
    run = new_run_dir(spark, "test-two-streams")
    layer = Layer(spark, "stream_test_two", f"{run}/processed")
    for n, d in enumerate(DELIVERY_DATES):
        drop_delivery(landing.all_deliveries("results"), f"{run}/landing{n}", d)
        S.start_results_upsert(spark, f"{run}/landing{n}", layer, f"{run}/checkpoint{n}").awaitTermination()
    got = P.stored(layer, "results").drop("ingestion_date")
    want = P.processed_state(landing, "results").drop("ingestion_date")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_lap_summary_stream_counts_repeats_once(spark, small):
    landing = TableLanding(spark, small)
    run = new_run_dir(spark, "test-lap-stream")
    folder, checkpoint = f"{run}/landing", f"{run}/checkpoint"
    layer = Layer(spark, "stream_test_laps", f"{run}/presentation")
    table = landing.all_deliveries("lap_times")
    for d in DELIVERY_DATES:
        drop_delivery(table, folder, d)
    # The first delivery again: every lap in it is a repeat.
    drop_delivery(table, folder, DELIVERY_DATES[0])
    S.start_lap_summary(spark, folder, layer, checkpoint).awaitTermination()
    # Laps seen are kept per car in the table, not one by one in the checkpoint.
    assert not Path(checkpoint.removeprefix("file:"), "state").exists()
    from paddock.plans.laps import lap_time_summary
    got = layer.table("lap_summary").select("race_id", "driver_id", "laps", "best_lap_ms", "mean_lap_ms", "total_ms")
    want = lap_time_summary(spark, small)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_delivery_of_many_files_is_one_batch(spark, small):
    landing, run = TableLanding(spark, small), new_run_dir(spark, "test-many-files")
    layer = Layer(spark, "stream_test_many", f"{run}/processed")
    for d in DELIVERY_DATES:
        landing.all_deliveries("results").where(F.col("file_date") == d).repartition(5).write.mode("append").parquet(f"{run}/landing")
        S.start_results_upsert(spark, f"{run}/landing", layer, f"{run}/checkpoint", whole_folder=True).awaitTermination()
    assert layer.table(S.STREAM_LOG).count() == len(DELIVERY_DATES)
    got = P.stored(layer, "results").drop("ingestion_date")
    want = P.processed_state(landing, "results").drop("ingestion_date")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


LAPS = "raceId long, driverId long, lap int, position int, time string, milliseconds int, file_date string"


def start_laps(spark, monkeypatch, name, *deliveries):
    """The lap summary after some deliveries of (race, driver, lap, milliseconds), and the plans of what was staged."""
    run, plans, real = new_run_dir(spark, name), [], Layer.stage

    def stage(self, df, *args):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return real(self, df, *args)

    monkeypatch.setattr(Layer, "stage", stage)
    layer = Layer(spark, name.replace("-", "_"), f"{run}/presentation")
    for n, laps in enumerate(deliveries):
        rows = [(race, driver, lap, 1, "", ms, str(n)) for race, driver, lap, ms in laps]
        spark.createDataFrame(rows, LAPS).write.mode("append").parquet(f"{run}/landing")
        S.start_lap_summary(spark, f"{run}/landing", layer, f"{run}/checkpoint", whole_folder=True).awaitTermination()
    return layer.table("lap_summary"), plans


def test_lap_summary_keeps_cars_without_ids_and_repeated_laps(spark, monkeypatch):
    first = [(1, 1, 1, 100), (1, 1, 2, None), (1, 1, 2, None), (None, 1, 1, 50), (1, None, 1, 70), (3, 3, 1, None), (4, 4, None, 10)]
    second = [(1, 1, 1, 100), (1, 1, 3, 90), (None, 1, 2, 60), (1, None, 1, 70), (2, 5, 1, 80), (2, 5, 1, 80)]
    table, _ = start_laps(spark, monkeypatch, "test-odd-laps", first, second)
    got = table.where("race_id IS NULL OR race_id < 4").select("race_id", "driver_id", "laps", "best_lap_ms", "mean_lap_ms", "total_ms").collect()
    assert {tuple(r) for r in got} == {
        (1, 1, 3, 90, 95.0, 190), (None, 1, 2, 50, 55.0, 110), (1, None, 1, 70, 70.0, 70), (3, 3, 1, None, None, None), (2, 5, 1, 80, 80.0, 80)}
    assert len(got) == 5


def test_laps_are_dealt_out_before_they_are_collected(spark, monkeypatch):
    _, (first, second) = start_laps(spark, monkeypatch, "test-dealt-laps", [(1, 1, 1, 100)], [(1, 1, 2, 90)])
    assert "RepartitionByExpression" in first and "RepartitionByExpression" in second
    # What is stored is joined where it is, not grouped with the new laps.
    assert "collect_list" not in second and "Join LeftOuter" in second
