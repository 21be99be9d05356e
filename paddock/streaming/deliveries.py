"""Structured Streaming forms of the feed loads.

Deliveries land as files in a watched folder and are read with the declared feed
schema (plus ``file_date``). Each micro-batch is one delivery: by default one file;
with ``whole_folder`` all files that are new when the stream starts, for deliveries
of many files.

* ``start_results_upsert``: each micro-batch is loaded exactly as the batch
  results job loads a delivery (rename, de-duplicate per race and driver,
  upsert on result and race id). ``foreachBatch`` records every applied
  batch in the layer's stream log under its stream's checkpoint, so a batch
  replayed after a restart is skipped and another stream's batches are not.
  The upsert's staged publish covers a stop in mid-write.
* ``start_lap_summary``: per-car lap statistics kept current in a table. Beside a
  car's statistics it holds the laps seen, a number each, so a repeated lap counts
  once across micro-batches, and the checkpoint keeps no state for every lap.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from paddock.plans import processed as P
from paddock.sinks.tables import Layer, session_setting
from paddock.sources.feeds import DEFAULT_SOURCE, FEEDS


def delivery_stream(spark: SparkSession, feed: str, folder: str, whole_folder: bool = False) -> DataFrame:
    """Stream a feed's delivery files, one file or all new files (one delivery) per micro-batch."""
    spec = FEEDS[feed]
    schema = T.StructType(spec.schema.fields + [T.StructField("file_date", T.StringType(), True)])
    reader = spark.readStream.schema(schema)
    return (reader if whole_folder else reader.option("maxFilesPerTrigger", 1)).parquet(folder)


STREAM_LOG = "stream_log"


def _load_once(layer: Layer, stream: str, batch_id: int, table: str, load: Callable[[str], None]) -> None:
    """``load`` a micro-batch into ``table`` by a tag of its own, unless the log holds it; batches count from zero in every ``stream``."""
    if layer.exists(STREAM_LOG) and not layer.table(STREAM_LOG).where(
            (F.col("stream") == stream) & (F.col("batch_id") == batch_id)).isEmpty():
        return
    tag = f"{sha256(stream.encode()).hexdigest()[:16]}_{batch_id}"
    load(tag)
    row = layer.spark.createDataFrame([(stream, batch_id)], "stream string, batch_id bigint").coalesce(1)
    layer.append(row.withColumn("completed_at", F.current_timestamp()), STREAM_LOG)
    layer.drop_staged(table, tag)


def start_results_upsert(spark: SparkSession, folder: str, processed: Layer, checkpoint: str,
                         data_source: str = DEFAULT_SOURCE, whole_folder: bool = False) -> StreamingQuery:
    """Upsert each results delivery arriving in ``folder`` into ``processed.results``."""
    keys = FEEDS["results"].keys

    def apply(batch: DataFrame, batch_id: int) -> None:
        shaped = P.dedupe_results(P.shape("results", batch, data_source), ["file_date"])
        _load_once(processed, checkpoint, batch_id, "results",
                   lambda tag: processed.upsert(shaped, "results", keys, P.UPSERT_PARTITIONS, tag=tag))

    return (
        delivery_stream(spark, "results", folder, whole_folder).writeStream
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


#: Bytes of dealt-out laps that a task collects into cars at most. It sorts them, which takes about ten times as much memory.
DEALT_BYTES = 8 << 20
#: Bits of a lap's number that hold its time: 0 for none, or the milliseconds above the least integer.
TIME_BITS, LEAST = 33, -(1 << 31) - 1


def _lap_number(lap: Column, milliseconds: Column) -> Column:
    """A lap and its time as one number; a lap without a time comes first."""
    return F.shiftleft(lap.cast("bigint"), TIME_BITS) + F.coalesce(milliseconds.cast("bigint") - F.lit(LEAST), F.lit(0))


def _summarized(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Lap statistics of each car from the laps that the stored table and a batch hold; each lap counts once.

    Either side has one row per car. Stored rows are joined, not grouped: a small batch is sent to them.
    """
    columns = ["race_id", "driver_id", "race_range", "seen"]
    rows = batch.select(*columns)
    if stored is not None:
        old, new = stored.select(*columns).alias("old"), rows.alias("new")
        same_car = F.col("old.race_id").eqNullSafe(F.col("new.race_id")) & F.col("old.driver_id").eqNullSafe(F.col("new.driver_id"))
        seen = F.when(F.col("new.seen").isNull(), F.col("old.seen")).otherwise(F.concat("old.seen", "new.seen"))
        rows = old.join(new, same_car, "left").select("old.race_id", "old.driver_id", "old.race_range", seen.alias("seen")).unionByName(
            new.join(old, same_car, "left_anti"))
    ordered = rows.withColumn("seen", F.sort_array("seen"))

    def last_of_lap(number: Column, at: Column) -> Column:
        following = F.get("seen", at + 1)
        return following.isNull() | (F.shiftright(following, TIME_BITS) != F.shiftright(number, TIME_BITS))

    once = ordered.withColumn("seen", F.filter("seen", last_of_lap))
    time = F.lit((1 << TIME_BITS) - 1)
    timed = once.withColumn("_ms", F.filter(F.transform("seen", lambda n: n.bitwiseAND(time)), lambda ms: ms > 0))
    total = F.aggregate("_ms", F.lit(0).cast("bigint"), lambda a, ms: a + ms + F.lit(LEAST))
    return timed.withColumn("total_ms", F.when(F.size("_ms") > 0, total)).select(
        "race_id", "driver_id", F.size("seen").cast("bigint").alias("laps"),
        (F.array_min("_ms") + F.lit(LEAST)).cast("int").alias("best_lap_ms"),
        (F.col("total_ms") / F.size("_ms")).alias("mean_lap_ms"), "total_ms", "seen", "race_range")


def start_lap_summary(spark: SparkSession, folder: str, presentation: Layer, checkpoint: str,
                      whole_folder: bool = False) -> StreamingQuery:
    """Keep per-car lap statistics current as lap deliveries arrive."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        race, number = F.col("raceId"), _lap_number(F.col("lap"), F.col("milliseconds"))
        # Dealt out first: a task that collected laps as it reads a file would have to sort all of them.
        laps = batch.select(race.alias("race_id"), F.col("driverId").alias("driver_id"), number.alias("lap")).repartition("race_id", "driver_id")
        cars = laps.groupBy("race_id", "driver_id").agg(F.collect_set("lap").alias("seen"))
        rows = cars.withColumn("race_range", P.race_range(F.col("race_id")))
        with ExitStack() as settings:
            for session in (batch.sparkSession, presentation.spark):
                settings.enter_context(session_setting(session, "spark.sql.adaptive.advisoryPartitionSizeInBytes", str(DEALT_BYTES)))
            _load_once(presentation, checkpoint, batch_id, "lap_summary", lambda tag: presentation.merge(
                rows, "lap_summary", "race_range", _summarized, tag, may_empty=False))

    return (
        delivery_stream(spark, "lap_times", folder, whole_folder).writeStream
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
