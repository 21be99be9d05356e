"""Each query against its reference SQL, run by DuckDB over the same tables."""

import math

import duckdb
import pytest

from paddock.plans import calendar, delivery_checks, jobs, laps, reports, revisions, sql_access
from paddock.plans.oracles import LOAD_TIME_COLUMNS, load_time_free_queries, oracle_queries

FEEDS = ("circuits", "constructors", "races", "drivers", "results", "pit_stops", "lap_times", "qualifying")
MODULES = (reports, calendar, delivery_checks, laps, jobs, revisions, sql_access)
# Stateful pipelines: checked on the smallest tables only, for time.
STATEFUL = {"driver_standings", "constructor_standings", "results_as_of_version",
            "results_as_of_timestamp", "results_change_history", "overwrite_result_partitions",
            "drop_batch_partitions", "results_update_where", "results_delete_where",
            "calculated_results_full", "baseline_history", "load_all_deliveries",
            "ingest_delivery", "presentation_refresh", "results_quarantine", "scan_partitioned_races",
            "write_path_modes", "insert_by_name", "driver_erasure"}


def function_for(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


CASES = [(n, d) for n in sorted(oracle_queries())
         for d in (("sf0.001", "odd") if n not in STATEFUL else ("sf0.001",))]


@pytest.mark.parametrize("name,folder", CASES)
def test_query_matches_reference_sql(spark, data_root, name, folder):
    tables = f"{data_root}/{folder}"
    got = function_for(name)(spark, tables).collect()
    want = duck(tables).execute(oracle_queries()[name]).fetchall()
    got_rows = sorted((tuple(norm(x) for x in r) for r in got), key=repr)
    want_rows = sorted((tuple(norm(x) for x in r) for r in want), key=repr)
    assert got_rows == want_rows

TIMED = sorted(load_time_free_queries())


@pytest.mark.parametrize("name", TIMED)
def test_stored_job_matches_reference_sql(spark, data_root, name):
    tables = f"{data_root}/sf0.001"
    got = function_for(name)(spark, tables).drop(*LOAD_TIME_COLUMNS).collect()
    want = duck(tables).execute(load_time_free_queries()[name]).fetchall()
    assert sorted((tuple(norm(x) for x in r) for r in got), key=repr) == \
        sorted((tuple(norm(x) for x in r) for r in want), key=repr)
