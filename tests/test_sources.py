"""Feed readers on small made-up files, including malformed rows."""

import gzip
import os
import tempfile
import uuid

from paddock.plans.delivery_checks import profile_columns
from paddock.sources import catalog as C
from paddock.sources.feeds import FEEDS, FolderLanding, read_feed_files


def write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)
    return path


def test_headed_csv_binds_by_position_and_nulls_bad_numbers(spark):
    d = tempfile.mkdtemp(prefix="feeds-")
    # Made-up circuits rows; the second has text in the numeric altitude field,
    # the header names are wrong on purpose (binding is by position).
    path = write(d, "circuits.csv",
                 "a,b,c,d,e,f,g,h,i\n"
                 "1,ref,  Spaced Name ,Town,Land,1.5,2.5,10,http://x\n"
                 "2,ref2,Name,Town,Land,1.0,2.0,high,http://y\n")
    rows = read_feed_files(spark, FEEDS["circuits"], path).orderBy("circuitId").collect()
    assert rows[0]["name"] == "  Spaced Name " and rows[0]["alt"] == 10
    assert rows[1]["alt"] is None and rows[1]["circuitRef"] == "ref2"


def test_json_lines_permissive(spark):
    d = tempfile.mkdtemp(prefix="feeds-")
    # Made-up constructors: an undeclared field, a quoted id, and a broken line.
    path = write(d, "constructors.json",
                 '{"constructorId": 1, "constructorRef": "alpha", "name": "Alpha", "nationality": "X", "url": "u"}\n'
                 '{"constructorId": "2", "constructorRef": 7, "nationality": "Y", "url": "v"}\n'
                 '{"constructorId": 3, "constructorRef": \n')
    df = read_feed_files(spark, FEEDS["constructors"], path)
    assert "name" not in df.columns
    rows = sorted(df.collect(), key=lambda r: (r["url"] is None, r["url"] or ""))
    assert rows[0]["constructorRef"] == "alpha"
    assert rows[1]["constructorId"] is None and rows[1]["constructorRef"] == "7"
    assert all(v is None for v in rows[2])


def test_nested_and_multiline_documents(spark):
    d = tempfile.mkdtemp(prefix="feeds-")
    # Made-up drivers (nested name) and pit stops (one multi-line document).
    write(d, "2021-03-21/drivers.json",
          '{"driverId": 1, "driverRef": "a", "name": {"forename": "Ann ", "surname": "Lee"}, "dob": "1990-01-02"}\n')
    write(d, "2021-03-21/pit_stops.json",
          '[\n {"raceId": 5, "driverId": 1, "stop": "1", "lap": 10, "time": "14:00:01",\n'
          '  "duration": " 22.100", "milliseconds": 22100},\n'
          ' {"raceId": 5, "driverId": 1, "stop": "2", "lap": 30, "time": "14:40:01",\n'
          '  "duration": "1:02.003", "milliseconds": 62003}\n]\n')
    landing = FolderLanding(spark, d, dates=("2021-03-21",))
    drv = landing.delivery("drivers", "2021-03-21").first()
    assert drv["name"]["forename"] == "Ann " and str(drv["dob"]) == "1990-01-02"
    stops = landing.delivery("pit_stops", "2021-03-21").orderBy("stop").collect()
    assert [s["duration"] for s in stops] == [" 22.100", "1:02.003"]


def test_headerless_csv_parts_glob(spark):
    d = tempfile.mkdtemp(prefix="feeds-")
    # Made-up lap parts; the missing-value marker lands in a numeric field.
    write(d, "2021-03-21/lap_times/part-1.csv", "5,1,1,2,1:30.100,90100\n")
    write(d, "2021-03-21/lap_times/part-2.csv", "5,1,2,1,1:29.000,\\N\n")
    laps = FolderLanding(spark, d, dates=("2021-03-21",)).delivery("lap_times", "2021-03-21")
    rows = laps.orderBy("lap").collect()
    assert [r["milliseconds"] for r in rows] == [90100, None]


def test_compressed_csv_parts_are_read_beside_plain_ones(spark, tmp_path):
    folder = tmp_path / "2021-03-21" / "lap_times"
    folder.mkdir(parents=True)
    # Made-up lap parts; the last file is still being copied.
    (folder / "part-1.csv").write_text("5,1,1,2,1:30.100,90100\n")
    (folder / "part-2.csv.gz").write_bytes(gzip.compress(b"5,1,2,1,1:29.000,89000\n"))
    (folder / "part-3.csv.tmp").write_text("5,1,3,1,1:2")
    laps = FolderLanding(spark, str(tmp_path)).delivery("lap_times", "2021-03-21")
    assert [r["milliseconds"] for r in laps.orderBy("lap").collect()] == [90100, 89000]


def test_raw_table_reads_in_place(spark):
    d = tempfile.mkdtemp(prefix="raw-")
    # Made-up lap rows for a raw table declared over the folder.
    write(d, "laps/a.csv", "7,2,1,3,1:31.000,91000\n7,2,1,3,1:31.000,91000\n")
    t = C.raw_feed_table(spark, "raw_laps_test", "lap_times", os.path.join(d, "laps"))
    assert t.count() == 2
    write(d, "laps/b.csv", "7,2,2,3,1:30.000,90000\n")
    spark.catalog.refreshTable("raw_laps_test")
    assert spark.table("raw_laps_test").count() == 3


def test_every_dated_folder_is_loaded_and_missing_feeds_keep_their_tables(spark, tmp_path):
    from paddock.plans import processed as P
    from paddock.sources.feeds import FolderLanding
    from paddock.workspace import new_run_dir

    for date, feeds in {"2023-01-01": ("drivers", "results"), "2023-02-01": ("results",)}.items():
        (tmp_path / date).mkdir()
        for feed in feeds:
            key = {"drivers": '"driverId": 1', "results": f'"resultId": {date[6]}, "raceId": 1'}[feed]
            (tmp_path / date / f"{feed}.json").write_text("{" + key + "}\n")
    landing = FolderLanding(spark, str(tmp_path))
    assert landing.dates() == ("2023-01-01", "2023-02-01") and landing.dates("drivers") == ("2023-01-01",)
    processed, _ = P.new_store(spark, new_run_dir(spark, "folders"))
    for date in landing.dates():
        P.ingest_delivery(processed, landing, date, feeds=("drivers", "results"))
    assert (processed.table("drivers").count(), processed.table("results").count()) == (1, 2)


def test_profile_of_texts_with_line_breaks_and_quotes(spark, tmp_path):
    """Made-up circuit names with all that a text file can trip over."""
    names = [' Spa, "old"', "line\nbreak", '"', "\\", 'a\\"b', "a,b\r\nc", "\\N", "", None, "é ", " Spa, \"old\""]
    schema = FEEDS["circuits"].schema
    rows = spark.createDataFrame([(i, None, n, None, None, 0.1, None, i % 2, None) for i, n in enumerate(names)], schema)
    rows.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{tmp_path}/circuits")
    table = C.raw_feed_table(spark, f"raw_circuits_{uuid.uuid4().hex}", "circuits", f"{tmp_path}/circuits")
    # CSV can't tell an empty text from a missing one.
    assert {r["name"] for r in table.collect()} == set(names) - {""}
    told = {r.column_name: tuple(r)[1:] for r in profile_columns(table).collect()}
    kept = [n for n in names if n not in ("", "\\N", None)]
    assert told["name"] == (len(names), len(kept), len(set(kept)), sum(map(len, kept)))
    assert told["alt"] == (len(names), len(names), 2, None) and told["url"] == (len(names), 0, 0, 0)
    assert {r.row_count for r in profile_columns(table.limit(0)).collect()} == {0}
