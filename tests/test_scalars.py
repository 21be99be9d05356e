"""Parsers and scalar expressions on edge-case text."""

import datetime as dt

from pyspark.sql import functions as F

from paddock.functions import scalars as X


def test_race_timestamp_rejects_bad_clock_text(spark):
    times = ["13:00:00", "\\N", "", " 13:00:00", "14:10", "2:00 PM", "25:61:00", None]
    df = spark.createDataFrame([(dt.date(2021, 3, 28), t) for t in times], "d date, t string")
    out = [r[0] for r in df.select(X.race_timestamp("d", "t")).collect()]
    assert out[0] is not None and out[0].replace(tzinfo=None) == dt.datetime(2021, 3, 28, 13, 0, 0)
    assert out[1:] == [None] * 7


def test_lap_time_ms(spark):
    df = spark.createDataFrame([("1:21.322",), ("12:01.001",), ("\\N",), ("",), ("1:2.3",), (None,)], "t string")
    assert [r[0] for r in df.select(X.lap_time_ms("t")).collect()] == [81322, 721001, None, None, None, None]


def test_duration_ms(spark):
    df = spark.createDataFrame([("23.456",), (" 22.100",), ("1:02.003",), ("x",), ("12:00",)], "t string")
    assert [r[0] for r in df.select(X.duration_ms("t")).collect()] == [23456, 22100, 62003, None, None]


def test_name_parts_keep_empty_and_null(spark):
    df = spark.createDataFrame([("Ann Lee",), ("Ann  Lee",), ("Solo",), (None,), ("A B C",)], "n string")
    out = [tuple(r) for r in df.select(X.name_part("n", 0), X.name_part("n", 1)).collect()]
    assert out == [("Ann", "Lee"), ("Ann", ""), ("Solo", None), (None, None), ("A", "B")]


def test_full_name_is_null_when_part_missing(spark):
    df = spark.createDataFrame([("Ann ", "Lee"), ("Ann", None)], "f string, s string")
    assert [r[0] for r in df.select(X.full_name("f", "s")).collect()] == ["Ann  Lee", None]


def test_date_text(spark):
    df = spark.createDataFrame([(dt.date(2021, 3, 7),)], "d date")
    assert df.select(X.date_text("d"), F.date_add("d", 1)).first() == ("07-03-2021", dt.date(2021, 3, 8))
