"""Edit history, deliveries that come again, dimension versions and erasure, over small made-up rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from paddock.operators.changes import AMBIGUOUS_MATCH
from paddock.plans import presentation as PR
from paddock.plans import processed as P
from paddock.plans import revisions
from paddock.sinks.deliveries import DeliveredTable
from paddock.sinks.revisions import VersionedTable
from paddock.sinks.tables import Layer
from paddock.workspace import new_run_dir


class Stopped(Exception):
    """A job that ends at a chosen step."""


def stop_at(monkeypatch, step):
    """Make the ``step``-th write or drop of any layer fail."""
    left = [step]

    def wrap(name):
        real = getattr(Layer, name)

        def call(*args, **kwargs):
            left[0] -= 1
            if left[0] == 0:
                raise Stopped
            return real(*args, **kwargs)
        monkeypatch.setattr(Layer, name, call)

    for name in ("overwrite", "append", "overwrite_partitions", "drop_partitions", "drop"):
        wrap(name)


def new_layer(spark):
    return P.new_store(spark, new_run_dir(spark, "test-revisions"))[0]


def rows(df):
    return Counter(map(tuple, df.collect()))


KEYED = "k long, part long, v int, file_date string"


def test_every_version_reads_back(spark):
    """Rows with NULL keys and exact copies are told apart."""
    def batch(*r):
        return spark.createDataFrame(list(r), "k long, v int")

    table = VersionedTable(new_layer(spark), "t")
    expected = [Counter()]
    for change, state in (
        (lambda: table.load(batch((1, 1), (1, 1), (None, 5), (2, 2)), ["k"]), {(1, 1): 2, (None, 5): 1, (2, 2): 1}),
        (lambda: table.load(batch((1, 7), (None, 5), (3, None)), ["k"]), {(1, 7): 2, (None, 5): 2, (2, 2): 1, (3, None): 1}),
        (lambda: table.update(F.col("v") > 4, {"v": F.col("v") + 1}), {(1, 8): 2, (None, 6): 2, (2, 2): 1, (3, None): 1}),
        (lambda: table.delete(F.col("v") == 6), {(1, 8): 2, (2, 2): 1, (3, None): 1}),
        (lambda: table.delete(F.col("v") == 99), {(1, 8): 2, (2, 2): 1, (3, None): 1}),
        (lambda: table.restore(1), {(1, 1): 2, (None, 5): 1, (2, 2): 1}),
        (lambda: table.restore(0), {}),
        (lambda: table.restore(2), {(1, 7): 2, (None, 5): 2, (2, 2): 1, (3, None): 1}),
    ):
        change()
        expected.append(Counter(state))
    assert [rows(table.as_of(v)) for v in range(len(expected))] == expected
    told = {r.version: r for r in table.summary("v").collect()}
    assert [told[v].row_count for v in range(1, 9)] == [sum(s.values()) for s in expected[1:]]
    assert [told[v].total_v for v in range(1, 9)] == [9, 26, 30, 18, 18, 9, None, 26]
    assert tuple(told[2])[1:5] == ("load", 2, 2, 0) and tuple(told[6])[1:5] == ("restore", 1, 2, 1)
    with pytest.raises(Exception, match=AMBIGUOUS_MATCH):
        table.load(batch((2, 1), (2, 2)), ["k"])
    assert table.latest() == 8 and rows(table.as_of()) == expected[8]


def test_stopped_change_never_took_effect(spark, monkeypatch):
    table = VersionedTable(new_layer(spark), "t")
    table.load(spark.createDataFrame([(1, 1), (2, 2)], "k long, v int"), ["k"])
    with monkeypatch.context() as patch:
        stop_at(patch, 3)
        with pytest.raises(Stopped):
            table.update(F.col("k") > 0, {"v": F.lit(9)})
            table.update(F.col("k") > 0, {"v": F.lit(10)})
    before = rows(table.as_of())
    table.delete(F.col("k") == 77)
    assert rows(table.as_of()) == before


def put_all(spark, table, deliveries):
    for date, delivered in deliveries:
        table.put(spark.createDataFrame([(*r, date) for r in delivered], KEYED), date)


FIRST, SECOND = [(1, 1, 1), (2, 1, 1), (3, 2, 1), (None, -1, 1)], [(2, 1, 2), (4, 3, 2)]
CORRECTED = [(1, 1, 5), (2, 1, 5), (5, 4, 5)]


def delivered_table(spark):
    return DeliveredTable(new_layer(spark), "facts", ["k"], "part")


def test_corrected_delivery_replaces_its_old_form_only(spark):
    table = delivered_table(spark)
    put_all(spark, table, [("2021-02-01", SECOND), ("2021-01-01", FIRST), ("2021-01-01", CORRECTED), ("2021-01-01", CORRECTED)])
    result = rows(table.rows().select("k", "v", "file_date"))
    assert result == Counter([(1, 5, "2021-01-01"), (5, 5, "2021-01-01"), (2, 2, "2021-02-01"), (4, 2, "2021-02-01")])


@pytest.mark.parametrize("step", range(1, 14, 2))
def test_reload_stopped_at_any_step_ends_the_same(spark, monkeypatch, step):
    table = delivered_table(spark)
    put_all(spark, table, [("2021-01-01", FIRST), ("2021-02-01", SECOND)])
    with monkeypatch.context() as patch:
        stop_at(patch, step)
        try:
            put_all(spark, table, [("2021-01-01", CORRECTED)])
        except Stopped:
            pass
    put_all(spark, table, [("2021-01-01", CORRECTED)])
    assert rows(table.rows().select("k", "v")) == Counter([(1, 5), (5, 5), (2, 2), (4, 2)])


def test_ambiguous_delivery_changes_nothing(spark):
    table = delivered_table(spark)
    put_all(spark, table, [("2021-01-01", FIRST)])
    before = rows(table.rows())
    with pytest.raises(Exception, match=AMBIGUOUS_MATCH):
        put_all(spark, table, [("2021-02-01", [(1, 1, 2), (1, 1, 3)])])
    assert rows(table.rows()) == before
    put_all(spark, table, [("2021-02-01", SECOND)])
    assert (4, 3, 2, "2021-02-01") in rows(table.rows().select("k", "part", "v", "file_date"))


def test_dimension_ids_that_change_leave_and_return(spark, monkeypatch):
    """Team 2 leaves and returns as it was, team 3 changes and back; one merge stops halfway."""
    layer = new_layer(spark)
    for date, teams in (("2021-01-01", {1: "a", 2: "b", 3: "c"}), ("2021-02-01", {1: "a", 3: "x"}), ("2021-03-01", {1: "a", 2: "b", 3: None}), ("2021-04-01", {2: "b", 3: None})):
        snapshot = P.shape_batch("constructors", spark.createDataFrame(
            [(i, ref, "n", "u") for i, ref in teams.items()], "constructorId long, constructorRef string, nationality string, url string"), date)
        with monkeypatch.context() as patch:
            stop_at(patch, 4 if date == "2021-02-01" else 0)
            try:
                revisions.merge_snapshot(layer, "constructors", snapshot, date)
            except Stopped:
                pass
        if date == "2021-02-01":
            revisions.merge_snapshot(layer, "constructors", snapshot, date)
    found = layer.table("constructors_history").select("id", "team", F.col("valid_from").cast("string"), F.col("valid_to").cast("string"), F.concat_ws(",", "changed_columns"))
    assert rows(found) == Counter([
        (1, "a", "2021-01-01", "2021-04-01", ""), (2, "b", "2021-01-01", "2021-02-01", ""), (2, "b", "2021-03-01", None, ""),
        (3, "c", "2021-01-01", "2021-02-01", ""), (3, "x", "2021-02-01", "2021-03-01", "team"), (3, None, "2021-03-01", None, "team")])


def test_erased_driver_is_in_no_stored_file(spark, small):
    processed, presentation = revisions.erasable_store(spark, small)
    history = VersionedTable(processed, "results")
    kept = rows(history.as_of(2).where("driver_id <> 1 OR driver_id IS NULL"))
    report = {r.table_name: r for r in revisions.erase_drivers(processed, presentation, [1, 1, -5]).collect()}
    assert report["results"].removed_rows > 0 and report["drivers"].removed_rows == 1
    for layer in (processed, presentation):
        for t in spark.catalog.listTables(layer.database):
            files = spark.read.option("recursiveFileLookup", True).parquet(layer.path(t.name))
            if "driver_id" in files.columns:
                assert files.where("driver_id = 1").isEmpty(), t.name
    assert rows(history.as_of(2)) == kept
    again = revisions.erase_drivers(processed, presentation, [1]).collect()
    assert {r.table_name: (0, report[r.table_name].remaining_rows) for r in again} == {r.table_name: (r.removed_rows, r.remaining_rows) for r in again}


def test_season_that_lost_a_race_is_recomputed(spark):
    """A correction moves race 2, the only one of 1999, to 2000."""
    processed, presentation = P.new_store(spark, new_run_dir(spark, "test-moved-race"))

    def deliver(date, results, races):
        dims = {
            "circuits": [(1, "c", "n", "l", "x", None, None, None)], "constructors": [(1, "t", "n")], "drivers": [(i, "d", i, "c", f"driver {i}", None, "n") for i in (1, 2)],
            "races": [(i, year, 1, 1, "r", None) for i, year in races.items()],
        }
        for feed, values in dims.items():
            stored = [f for f in P.shape_batch(feed, spark.createDataFrame([], P.FEEDS[feed].schema), date).schema if f.name not in P.LINEAGE]
            frame = spark.createDataFrame(values, type(P.FEEDS[feed].schema)(stored))
            processed.overwrite(frame.withColumns({"data_source": F.lit("s"), "file_date": F.lit(date), "ingestion_date": F.current_timestamp()}), feed, P.PARTITION_COLUMN.get(feed))
        raw = spark.createDataFrame(results, "resultId long, raceId long, driverId long, position int, points float")
        schema = P.FEEDS["results"].schema
        raw = raw.withColumn("constructorId", F.lit(1)).select(*(F.col(f.name) if f.name in (*raw.columns, "constructorId") else F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
        processed.upsert(P.shape_batch("results", raw, date), "results", P.FEEDS["results"].keys, "race_range")
        PR.presentation_refresh(processed, presentation, date, ("race_results", "driver_standings", "constructor_standings"))

    deliver("2021-01-01", [(1, 1, 1, 1, 10.0), (2, 2, 1, 1, 10.0), (3, 2, 2, 2, 6.0)], {1: 2000, 2: 1999})
    deliver("2021-02-01", [(2, 2, 1, 2, 6.0), (3, 2, 2, 1, 10.0)], {1: 2000, 2: 2000})
    shown = presentation.table("race_results")
    assert {r.race_year for r in shown.select("race_year").collect()} == {2000}
    for table, compute in PR.STANDINGS.items():
        full = compute(shown)
        assert rows(presentation.table(table).select(*full.columns)) == rows(full)
