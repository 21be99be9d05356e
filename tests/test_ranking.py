"""Skew-tolerant rank and running total against Spark's window functions."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from paddock.operators.ranking import rank_within, running_total


def test_rank_within_matches_rank(spark):
    data = [(2020, "a", 10.0, 1), (2020, "b", 10.0, 1), (2020, "c", 10.0, 0), (2020, "d", None, 2),
            (2020, "e", None, 2), (2021, "a", 1.0, 0), (None, "z", 3.0, 0)]
    df = spark.createDataFrame(data, "y int, n string, p double, w bigint")
    order = (("p", F.desc_nulls_last("p")), ("w", F.desc_nulls_last("w")))
    got = sorted(map(tuple, rank_within(df, ["y"], order, "r").collect()), key=repr)
    want = df.withColumn("r", F.rank().over(Window.partitionBy("y").orderBy(
        F.desc_nulls_last("p"), F.desc_nulls_last("w"))))
    assert got == sorted(map(tuple, want.collect()), key=repr)


def test_running_total_matches_range_window(spark):
    data = [(2020, "a", 1, "2020-01-01 10:00:00", 1.0), (2020, "a", 2, "2020-01-01 10:00:00", 2.0),
            (2020, "a", 3, "2020-01-02 09:00:00", None), (2020, "a", 4, "2020-02-01 00:00:00", 4.5),
            (2020, "b", 1, "2020-01-01 10:00:00", 7.0)]
    df = spark.createDataFrame(data, "y int, n string, id bigint, ts string, pts double").withColumn(
        "ts", F.to_timestamp("ts"))
    got = running_total(df, ["y", "n"], "pts", ["ts", "id"], F.to_date("ts"), "cum")
    w = Window.partitionBy("y", "n").orderBy("ts", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("cum", F.sum(F.coalesce("pts", F.lit(0.0))).over(w))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_global_rank_does_not_depend_on_exchange_reuse(spark):
    df = spark.range(200_000).select(F.xxhash64("id").alias("v"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = rank_within(df, [], (("v", F.asc("v")),), "r")
        ahead = F.lag("v").over(Window.orderBy("r"))
        out = got.withColumn("_before", ahead).agg(
            F.countDistinct("r"), F.min("r"), F.max("r"), F.count_if(F.col("_before") > F.col("v"))).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(out) == (200_000, 1, 200_000, 0)
