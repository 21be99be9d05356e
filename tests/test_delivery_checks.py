"""Delivery checks over rows that the test makes up."""

from paddock.plans.delivery_checks import check_feed


def test_counts_come_from_one_pass_over_a_feed(spark, tmp_path, capsys):
    rows = [("d1", 1, 1, 1), ("d1", 1, 1, 1), ("d2", 1, 1, 1), ("d2", 1, 1, 2), ("d2", None, 2, 1), ("d2", 3, 9, 1), ("d3", 1, 1, 1)]
    spark.createDataFrame(rows, "file_date string, raceId long, driverId long, lap int").write.parquet(str(tmp_path / "laps"))
    calendar = spark.createDataFrame([("d1", 1, False), ("d2", 1, True)], "file_date string, raceId long, late boolean")
    roster = spark.createDataFrame([(d, i) for d in ("d1", "d2", "d3") for i in (1, 2)], "file_date string, driverId long")
    report = check_feed(spark.read.parquet(str(tmp_path / "laps")), ["raceId", "driverId", "lap"], calendar, roster)
    columns = ("row_count", "repeated_rows", "null_key_rows", "redelivered_keys", "unknown_race_rows", "unknown_driver_rows", "late_rows")
    got = {r.file_date: tuple(r[c] for c in columns) for r in report.collect()}
    assert got == {"d1": (2, 1, 0, 0, 0, 0, 0), "d2": (4, 0, 1, 1, 1, 1, 2), "d3": (1, 0, 0, 1, 1, 0, 0)}
    capsys.readouterr()
    report.explain()
    assert capsys.readouterr().out.split("Initial Plan")[-1].count("FileScan parquet") == 1
