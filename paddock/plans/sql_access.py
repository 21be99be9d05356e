"""Jobs that expose stored tables through files, the catalog and SQL."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans import presentation as PR
from paddock.plans import processed as P
from paddock.plans.inputs import Inputs
from paddock.sources import catalog as C
from paddock.sources.feeds import TableLanding
from paddock.workspace import new_run_dir


def scan_partitioned_races(spark: SparkSession, tables_dir: str, season: int = 2020) -> DataFrame:
    """Store races one folder per season, then read one season back by path.

    The season comes from the folder names; the filter on it prunes the scan
    to that season's folder.
    """
    processed, _ = P.new_store(spark, new_run_dir(spark, "partitioned-races"))
    landing = TableLanding(spark, tables_dir)
    P.load_feed(processed, landing, "races", landing.dates("races")[-1])
    back = spark.read.parquet(processed.path("races"))
    return back.where(F.col("race_year") == season).select(
        *[c for c in P.PROCESSED_COLUMNS["races"] if c != "ingestion_date"])


def write_path_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write circuits to a bare folder: overwrite, then a refused error-mode write."""
    circuits = P.processed_snapshot(TableLanding(spark, tables_dir), "circuits").drop("ingestion_date")
    folder = new_run_dir(spark, "write-path") + "/circuits"
    C.write_path(circuits.where(F.col("circuit_id") < 0), folder, "overwrite")
    C.write_path(circuits, folder, "overwrite")
    written = C.write_path_if_absent(circuits.limit(1), folder)
    if written:
        raise RuntimeError("error-if-exists mode wrote into a folder that holds data")
    return spark.read.parquet(folder)


def register_external_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store race_results at a chosen location, register it, drop and re-register."""
    rr = Inputs(spark, tables_dir).race_results
    location = new_run_dir(spark, "external") + "/race_results"
    name = f"race_results_ext_{uuid.uuid4().hex[:8]}"
    C.store_external(rr, name, location, partition_by="race_year")
    spark.sql(f"DROP TABLE {name}")
    again = C.register_at_location(spark, name, location, partitioned=True)
    return again.select(*PR.RACE_RESULTS_COLUMNS)


INSERT_COLUMNS = "driver_id BIGINT, dob DATE, forename STRING, surname STRING, created_date DATE, updated_date DATE"


def insert_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create a typed empty table and append two driver snapshots by column name."""
    root = new_run_dir(spark, "insert-by-name")
    name = f"drivers_merge_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {name} ({INSERT_COLUMNS}) USING parquet LOCATION '{root}/{name}'")
    raw = TableLanding(spark, tables_dir)
    for d in raw.dates("drivers")[:2]:
        snap = raw.delivery("drivers", d).select(
            F.lit(None).cast("date").alias("updated_date"),
            F.col("name.surname").alias("surname"), F.col("name.forename").alias("forename"),
            F.lit(d).cast("date").alias("created_date"), "dob",
            F.col("driverId").alias("driver_id"),
        )
        C.insert_by_name(snap, name)
    return spark.table(name)


def race_results_views(spark: SparkSession, tables_dir: str, season: int = 2020) -> DataFrame:
    """One season of race_results as session, global and permanent views."""
    rr = Inputs(spark, tables_dir).race_results_of(season)
    _, presentation = P.new_store(spark, new_run_dir(spark, "views"))
    presentation.overwrite(rr, "race_results", "race_year")
    stored = presentation.name("race_results")
    name = f"season_results_{uuid.uuid4().hex[:8]}"
    names = C.create_views(presentation.table("race_results").where(F.col("race_year") == season),
                           name, stored, f"race_year = {int(season)}")
    other = spark.newSession()
    from_global = other.table(names["global"])
    if from_global.schema != spark.table(names["session"]).schema:
        raise RuntimeError("global view differs from the session view")
    return spark.table(names["permanent"]).select(*PR.RACE_RESULTS_COLUMNS)


def season_results_by_parameter(spark: SparkSession, tables_dir: str, season=2020) -> DataFrame:
    """race_results of one season, the season bound as a SQL parameter."""
    return C.season_rows_sql(spark, Inputs(spark, tables_dir).race_results_of(season), season)
