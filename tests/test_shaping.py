"""Column shaping helpers on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from paddock.operators import shaping as S


def test_snake_case_names():
    assert [S.snake_case(c) for c in ("raceId", "positionText", "fastestLapSpeed", "q1", "year")] == \
        ["race_id", "position_text", "fastest_lap_speed", "q1", "year"]


def test_rename_ignores_missing_names(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert S.rename_columns(df, {"a": "x", "zz": "y"}).columns == ["x", "b"]


def test_to_snake_case_drops_and_renames(spark):
    df = spark.createDataFrame([(1, "u", 3)], "raceId int, url string, positionOrder int")
    out = S.to_snake_case(df, overrides={"positionOrder": "order"}, drop=["url"])
    assert out.columns == ["race_id", "order"]


def test_lineage_is_one_instant_per_query(spark):
    df = spark.range(50).repartition(5)
    out = S.add_lineage(df, "src", "2021-03-21")
    assert out.select("data_source", "file_date", "ingestion_date").distinct().count() == 1
    fixed = S.add_lineage(df, "src", "2021-03-21", F.lit(dt.datetime(2021, 3, 21)))
    assert fixed.first()["ingestion_date"] == dt.datetime(2021, 3, 21)


def test_partition_column_last(spark):
    df = spark.createDataFrame([(1, 2, 3)], "p int, a int, b int")
    assert S.partition_column_last(df, "p").columns == ["a", "b", "p"]


def test_dedupe_keeps_first_by_order_with_null_keys_equal(spark):
    df = spark.createDataFrame([(None, 5), (None, 3), (1, 9), (1, None)], "k int, v int")
    out = S.dedupe_by_key(df, ["k"], [F.asc_nulls_last("v")])
    assert sorted(map(tuple, out.collect()), key=repr) == sorted([(None, 3), (1, 9)], key=repr)
