"""Keyed loads into a stored table: the files they leave alone, and what a stop does to them."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from paddock.plans import processed as P
from paddock.plans.jobs import delete_from_table
from paddock.sinks import tables
from paddock.sinks.tables import Layer, session_setting
from paddock.workspace import new_run_dir

COLUMNS = "k long, v int, part long, day string"
FIRST = [(1, 1, 1, "a"), (2, 1, 1, "a"), (3, 1, 2, "a"), (3, 1, 2, "a"), (None, 1, -1, "a")]
# Key 3 is replaced, both copies of it; all else is new.
SECOND = [(3, 2, 2, "b"), (4, 2, 1, "b"), (4, 2, 1, "b"), (None, 2, -1, "b")]
BOTH = Counter([*FIRST[:2], (None, 1, -1, "a"), SECOND[0], *SECOND])


class Stopped(Exception):
    """A load that ends at a chosen step."""


def load(layer, batch):
    layer.upsert(layer.spark.createDataFrame(batch, COLUMNS), "facts", ["k"], ("part", "day"), tag=batch[0][3])


def stored(layer):
    return Counter(map(tuple, layer.table("facts").select("k", "v", "part", "day").collect()))


def new_layer(spark):
    return P.new_store(spark, new_run_dir(spark, "test-upsert"))[0]


def test_new_rows_leave_stored_files_alone(spark):
    layer = new_layer(spark)
    folder = Path(layer.path("facts").removeprefix("file:"))
    load(layer, FIRST)
    before = {*folder.rglob("*.parquet")}
    load(layer, SECOND)
    after = {*folder.rglob("*.parquet")}
    assert {str(f.parent.relative_to(folder)) for f in before - after} == {"part=2/day=a"}
    assert stored(layer) == BOTH


@pytest.mark.parametrize("step", range(1, 8))
def test_load_stopped_at_any_step_ends_the_same(spark, monkeypatch, step):
    layer, left = new_layer(spark), [0]
    for name in ("overwrite", "overwrite_partitions", "drop_partitions"):
        def call(*args, real=getattr(Layer, name), **kwargs):
            left[0] -= 1
            if left[0] == 0:
                raise Stopped
            return real(*args, **kwargs)
        monkeypatch.setattr(Layer, name, call)
    for batch in (FIRST, SECOND):
        left[0] = step
        try:
            load(layer, batch)
        except Stopped:
            pass
        left[0] = 0
        load(layer, batch)
        layer.drop_staged("facts", batch[0][3])
    assert stored(layer) == BOTH


def test_deletion_writes_rows_where_they_are(spark, monkeypatch):
    layer, plans, real = new_layer(spark), [], Layer._clustered
    load(layer, FIRST)

    def look(*args, **kwargs):
        written = real(*args, **kwargs)
        plans.append(written._jdf.queryExecution().toString().lower())
        return written

    monkeypatch.setattr(Layer, "_clustered", look)
    delete_from_table(layer, "facts", "part", F.col("k").isin(1, 3))
    assert stored(layer) == Counter([FIRST[1], FIRST[4]])
    assert plans and not any("rebalance" in plan for plan in plans)


def test_task_that_writes_arranged_rows_reads_few_bytes(spark, monkeypatch):
    monkeypatch.setattr(tables, "ARRANGED_BYTES", 1 << 20)
    layer = new_layer(spark)
    rows = spark.range(0, 4000, numPartitions=4).select("id", F.lit(1).alias("part"))
    layer.overwrite(rows, "arranged")
    layer.overwrite(rows, "facts", "part")
    with session_setting(spark, "spark.sql.files.minPartitionNum", "1"):  # as in a large table, tasks take all they may
        layer.overwrite_partitions(layer.table("arranged"), "facts", "part", arranged=True)
    assert len([*Path(layer.path("facts").removeprefix("file:")).rglob("*.parquet")]) == 4
    assert layer.table("facts").distinct().count() == layer.table("facts").count() == 4000


def test_small_partitions_are_written_by_all_tasks_and_others_keep_their_files(spark):
    layer = new_layer(spark)
    folder = Path(layer.path("by_part").removeprefix("file:"))

    def put(count, v):
        rows = spark.range(count).select("id", F.lit(v).alias("v"), F.col("id").alias("part"))
        layer.overwrite_small_partitions(rows, "by_part", "part")
        return {f.parent.name: f.name for f in folder.rglob("*.parquet")}

    first, second = put(40, 1), put(20, 2)
    replaced = {f"part={i}" for i in range(20)}
    assert {part for part in first if second[part] != first[part]} == replaced
    assert len({second[part].split("-")[1] for part in replaced}) > 1
    assert Counter(r.v for r in layer.table("by_part").collect()) == {1: 20, 2: 20}


def test_rows_go_into_their_partitions_without_a_sort(spark, monkeypatch):
    layer, plans, real = new_layer(spark), [], Layer._clustered
    load(layer, FIRST)

    def look(self, df, table, *args):
        written = real(self, df, table, *args)
        if table == "facts":
            written.createOrReplaceTempView("written")
            plans.append(spark.sql(f"EXPLAIN INSERT OVERWRITE {self.name(table)} SELECT * FROM written").first()[0])
        return written

    monkeypatch.setattr(Layer, "_clustered", look)
    load(layer, SECOND)
    assert stored(layer) == BOTH
    assert plans and not any("Sort" in plan for plan in plans)


def test_task_writes_more_partitions_than_it_keeps_open(spark, monkeypatch):
    monkeypatch.setattr(tables, "OPEN_PARTITIONS", 2)
    layer = new_layer(spark)
    rows = spark.range(0, 600, numPartitions=1).select("id", (F.col("id") % 7).alias("part"))
    layer.overwrite(rows, "many", "part")
    layer.overwrite_partitions(rows.where("part > 1"), "many", "part", arranged=True)
    assert Counter(map(tuple, layer.table("many").collect())) == Counter((i, i % 7) for i in range(600))
    assert all(len([*folder.glob("*.parquet")]) == 1 for folder in Path(layer.path("many").removeprefix("file:")).glob("part=*"))
