"""What is wrong with each delivery of the fact feeds, counted before anyone relies on it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.plans.inputs import Inputs
from paddock.sources.feeds import FACT_FEEDS, FEEDS

COUNTS = ("row_count", "repeated_rows", "null_key_rows", "redelivered_keys", "unknown_race_rows", "unknown_driver_rows", "late_rows")


def merge_keys(feed: str) -> list[str]:
    """A feed's merge key by its delivered names."""
    spec = FEEDS[feed]
    delivered = {c.lower(): c for c in spec.schema.names}
    return [delivered[k.replace("_", "")] for k in spec.keys]


def check_feed(rows: DataFrame, keys: list[str], calendar: DataFrame, roster: DataFrame) -> DataFrame:
    """One feed's counts per ``file_date``, by the races and drivers of the same delivery.

    ``calendar`` has (file_date, raceId, late) and ``roster`` (file_date, driverId), each id once.
    """
    whole = reduce(lambda a, b: a & b, (F.col(k).isNotNull() for k in keys))
    # Rows move once, by their key; those without a full key are spread by their values.
    columns = [*rows.columns, "_spread"]
    dealt = rows.withColumn("_spread", F.when(~whole, F.xxhash64(*rows.columns))).repartition(*keys, "_spread")
    folded = dealt.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    # Each key knows the delivery before, so deliveries are never compared in pairs; NULL for its first row.
    key = Window.partitionBy(*keys, "_spread").orderBy("file_date")
    again = whole & (F.lag("file_date").over(key) < F.col("file_date"))
    # A car's rows share race and driver, so they are counted before these are looked up.
    cars = folded.withColumn("_again", again).groupBy("file_date", "raceId", "driverId").agg(
        F.sum("_n").alias("_n"), F.sum(F.col("_n") - 1).alias("_repeated"),
        F.sum(F.when(~whole, F.col("_n")).otherwise(0)).alias("_keyless"), F.count_if("_again").alias("_again"))
    known = cars.join(calendar.withColumn("_race", F.lit(True)), ["file_date", "raceId"], "left").join(
        roster.withColumn("_driver", F.lit(True)), ["file_date", "driverId"], "left")

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("_n")).otherwise(0))

    return known.groupBy("file_date").agg(
        F.sum("_n").alias("row_count"), F.sum("_repeated").alias("repeated_rows"), F.sum("_keyless").alias("null_key_rows"),
        F.sum("_again").alias("redelivered_keys"),
        total(F.col("raceId").isNotNull() & F.col("_race").isNull()).alias("unknown_race_rows"),
        total(F.col("driverId").isNotNull() & F.col("_driver").isNull()).alias("unknown_driver_rows"), total(F.col("late")).alias("late_rows"))


def delivery_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery and fact feed: rows that are repeated, late, re-delivered, without a key, or of unknown races and drivers."""
    inp = Inputs(spark, tables_dir)
    races, drivers = inp.raw("races"), inp.raw("drivers")
    facts = {feed: inp.raw(feed) for feed in FACT_FEEDS}
    dates = reduce(DataFrame.union, (t.select("file_date") for t in (races, drivers, *facts.values()))).distinct()
    # One row per delivery.
    deliveries = dates.withColumn("_before", F.lag("file_date").over(Window.partitionBy(F.lit(0)).orderBy("file_date")))
    calendar = races.groupBy("file_date", "raceId").agg(F.min("date").alias("_date")).join(F.broadcast(deliveries), "file_date").select(
        "file_date", "raceId", F.coalesce(F.col("_date") <= F.col("_before").cast("date"), F.lit(False)).alias("late"))
    roster = drivers.select("file_date", "driverId").distinct()
    reports = [deliveries.select("file_date", F.lit(feed).alias("feed")).join(check_feed(rows, merge_keys(feed), calendar, roster), "file_date", "left")
               for feed, rows in facts.items()]
    return reduce(DataFrame.unionByName, reports).select("file_date", "feed", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTS))


#: Texts that stand for a missing value.
MISSING = ("", "\\N")


def _leaves(schema: T.StructType, prefix: str = "") -> list[tuple[str, bool]]:
    """(name, is text) of every column, fields of structs by their path."""
    out = []
    for f in schema.fields:
        nested = isinstance(f.dataType, T.StructType)
        out += _leaves(f.dataType, f"{prefix}{f.name}.") if nested else [(prefix + f.name, isinstance(f.dataType, T.StringType))]
    return out


def profile_columns(table: DataFrame) -> DataFrame:
    """Per column: rows, filled ones, different values, and the characters of a text column.

    All columns are counted in one pass over the table: equal values are folded before they move.
    """
    columns = _leaves(table.schema)
    cells = F.explode(F.array(*(F.struct(F.lit(name).alias("column_name"), F.lit(text).alias("text"), F.col(name).cast("string").alias("value")) for name, text in columns)))
    counted = table.select(cells.alias("cell")).select("cell.*").groupBy("column_name", "text", "value").agg(F.count(F.lit(1)).alias("n"))
    # So that an empty table has its columns, too.
    listed = table.sparkSession.createDataFrame([(name, text, None, 0) for name, text in columns], "column_name string, text boolean, value string, n long")
    filled = F.col("value").isNotNull() & ~F.col("value").isin(*MISSING)
    return counted.unionByName(listed).groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(filled, F.col("n")).otherwise(0)).alias("filled"), F.count_if(filled).alias("distinct_values"),
        F.sum(F.when(F.col("text"), F.when(filled, F.col("n") * F.char_length("value")).otherwise(0))).alias("characters"))


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """``profile_columns`` of several tables, under their names."""
    return reduce(DataFrame.unionByName, (profile_columns(df).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()))
