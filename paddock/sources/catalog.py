"""SQL access: raw tables over delivered files, views, locations, parameters.

* Raw-layer tables are declared over delivered files and read in place
  (``CREATE TABLE … USING csv/json OPTIONS (path …)``): CSV binds columns by
  position, JSON by name (case ignored; undeclared fields are dropped).
* Stored tables can be exposed at a chosen location (the catalog only points
  at the files), as session, application-wide or permanent views, and
  queried with caller values bound as parameters, never pasted into text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paddock.sources.feeds import FEEDS, FILE_FORMATS


def ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_raw_table(spark: SparkSession, name: str, schema: T.StructType, fmt: str, path: str,
                     options: Mapping[str, str] | None = None) -> DataFrame:
    """Declare a table over delivered files (read in place) and return it.

    The name must be free: no existing table is replaced.
    """
    opts = {"path": path, **(options or {})}
    opt_sql = ", ".join(f"{k} '{v}'" for k, v in opts.items())
    spark.sql(f"CREATE TABLE {name} ({ddl_columns(schema)}) USING {fmt} OPTIONS ({opt_sql})")
    return spark.table(name)


def raw_feed_table(spark: SparkSession, name: str, feed: str, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The raw table of one feed over its delivered file or folder, by default with the declared schema."""
    fmt, options = FILE_FORMATS[FEEDS[feed].fmt]
    return create_raw_table(spark, name, schema or FEEDS[feed].schema, fmt, path, options)


def scan_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with column types inferred from the data."""
    return spark.read.json(path)


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV file with column types inferred from the data."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def write_path(df: DataFrame, path: str, mode: str) -> None:
    """Write files only: ``overwrite`` replaces, ``errorifexists`` refuses existing data."""
    df.write.mode(mode).parquet(path)


def write_path_if_absent(df: DataFrame, path: str) -> bool:
    """Write unless the folder already holds data; True when written."""
    try:
        write_path(df, path, "errorifexists")
        return True
    except AnalysisException as err:
        if "PATH_ALREADY_EXISTS" in str(err) or "already exists" in str(err):
            return False
        raise


def register_at_location(spark: SparkSession, name: str, path: str, partitioned: bool = False) -> DataFrame:
    """Register existing columnar files as an external table, partitions discovered."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")
    if partitioned:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def store_external(df: DataFrame, name: str, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` at ``path`` and register it by name; dropping keeps the files."""
    w = df.write.mode("overwrite").format("parquet").option("path", path)
    if partition_by:
        w = w.partitionBy(partition_by)
    w.saveAsTable(name)
    return df.sparkSession.table(name)


def insert_by_name(df: DataFrame, table: str) -> None:
    """Append aligning columns by name; a missing or extra column fails, nothing appended."""
    spark = df.sparkSession
    target = [f.name.lower() for f in spark.table(table).schema.fields]
    given = [c.lower() for c in df.columns]
    if sorted(target) != sorted(given):
        missing = sorted(set(target) - set(given))
        extra = sorted(set(given) - set(target))
        raise ValueError(f"columns do not match {table}: missing {missing}, unexpected {extra}")
    df.select(*target).write.insertInto(table)


def create_views(df: DataFrame, name: str, stored_table: str | None = None,
                 where_sql: str | None = None) -> dict[str, str]:
    """The same rows as a session view, a global view and (over a stored
    table) a permanent view; returns the name each is queried by."""
    spark = df.sparkSession
    df.createOrReplaceTempView(name)
    df.createOrReplaceGlobalTempView(name)
    names = {"session": name, "global": f"global_temp.{name}"}
    if stored_table is not None:
        cond = f" WHERE {where_sql}" if where_sql else ""
        spark.sql(f"CREATE OR REPLACE VIEW {name}_view AS SELECT * FROM {stored_table}{cond}")
        names["permanent"] = f"{name}_view"
    return names


def season_rows_sql(spark: SparkSession, race_results: DataFrame, season) -> DataFrame:
    """race_results rows of one season, the season bound as a named parameter."""
    return spark.sql(
        "SELECT race_id, race_year, driver_name, team, points, position "
        "FROM {rr} WHERE race_year = :season",
        args={"season": season}, rr=race_results,
    )
