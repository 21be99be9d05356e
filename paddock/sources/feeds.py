"""The eight racing feeds: declared schemas, file formats and delivery readers.

A delivery is one dated drop of all eight feeds. Dimension feeds (circuits,
races, constructors, drivers) are full snapshots; fact feeds (results,
pit_stops, lap_times, qualifying) are increments.

Two landing layouts are supported:

* ``FolderLanding``: one folder per delivery date holding each feed in its
  native text format (headed CSV, headerless CSV parts, JSON lines,
  multi-line JSON documents), read with the declared schema and the default
  PERMISSIVE mode, so an unparsable field becomes NULL and the row survives.
* ``TableLanding``: one columnar table per feed with a ``file_date`` column
  naming the delivery; reading a delivery is a pushed-down filter on it.

Both return the declared feed columns, camelCase as delivered, plus nothing
else; the loading jobs rename and stamp lineage.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Source label the loading jobs stamp on every row when the caller names none.
DEFAULT_SOURCE = "Ergast API"

def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


L, I, S, D, DT, FL = (
    T.LongType(),
    T.IntegerType(),
    T.StringType(),
    T.DoubleType(),
    T.DateType(),
    T.FloatType(),
)

CIRCUITS_SCHEMA = _s(
    ("circuitId", L), ("circuitRef", S), ("name", S), ("location", S), ("country", S),
    ("lat", D), ("lng", D), ("alt", I), ("url", S),
)
RACES_SCHEMA = _s(
    ("raceId", L), ("year", I), ("round", I), ("circuitId", L), ("name", S),
    ("date", DT), ("time", S), ("url", S),
)
# The constructors feed also delivers a ``name`` field; the declared schema
# leaves it out, so JSON binding by name drops it.
CONSTRUCTORS_SCHEMA = _s(
    ("constructorId", L), ("constructorRef", S), ("nationality", S), ("url", S),
)
DRIVERS_SCHEMA = _s(
    ("driverId", L), ("driverRef", S), ("number", I), ("code", S),
    ("name", _s(("forename", S), ("surname", S))),
    ("dob", DT), ("nationality", S), ("url", S),
)
RESULTS_SCHEMA = _s(
    ("resultId", L), ("raceId", L), ("driverId", L), ("constructorId", L),
    ("number", I), ("grid", I), ("position", I), ("positionText", S),
    ("positionOrder", I), ("points", FL), ("laps", I), ("time", S),
    ("milliseconds", I), ("fastestLap", I), ("rank", I), ("fastestLapTime", S),
    ("fastestLapSpeed", FL), ("statusId", S),
)
PIT_STOPS_SCHEMA = _s(
    ("raceId", L), ("driverId", L), ("stop", S), ("lap", I), ("time", S),
    ("duration", S), ("milliseconds", I),
)
LAP_TIMES_SCHEMA = _s(
    ("raceId", L), ("driverId", L), ("lap", I), ("position", I), ("time", S),
    ("milliseconds", I),
)
QUALIFYING_SCHEMA = _s(
    ("qualifyId", L), ("raceId", L), ("driverId", L), ("number", I),
    ("position", I), ("q1", S), ("q2", S), ("q3", S),
)


@dataclass(frozen=True)
class Feed:
    """How one feed is delivered and stored.

    ``fmt`` is the delivered text format: ``csv`` (headed file),
    ``csv_parts`` (headerless parts picked by a glob), ``json`` (one object
    per line) or ``json_docs`` (multi-line documents, one file or a folder).
    ``keys`` is the merge key of an upserted fact feed, ``None`` for a
    snapshot that replaces the stored table.
    """

    name: str
    schema: T.StructType
    fmt: str
    file_name: str
    keys: tuple[str, ...] | None = None
    renames: dict[str, str] = field(default_factory=dict)
    dropped: tuple[str, ...] = ("url",)


FEEDS: dict[str, Feed] = {
    "circuits": Feed(
        "circuits", CIRCUITS_SCHEMA, "csv", "circuits.csv",
        renames={"lat": "latitude", "lng": "longitude", "alt": "altitude"},
    ),
    "races": Feed("races", RACES_SCHEMA, "csv", "races.csv", renames={"year": "race_year"}),
    "constructors": Feed(
        "constructors", CONSTRUCTORS_SCHEMA, "json", "constructors.json",
        renames={"constructorRef": "team"},
    ),
    "drivers": Feed("drivers", DRIVERS_SCHEMA, "json", "drivers.json"),
    "results": Feed(
        "results", RESULTS_SCHEMA, "json", "results.json",
        keys=("result_id", "race_id"), dropped=("statusId",),
    ),
    "pit_stops": Feed(
        "pit_stops", PIT_STOPS_SCHEMA, "json_docs", "pit_stops.json",
        keys=("race_id", "driver_id", "stop"), dropped=(),
    ),
    "lap_times": Feed(
        "lap_times", LAP_TIMES_SCHEMA, "csv_parts", "lap_times",
        keys=("race_id", "driver_id", "lap"), dropped=(),
    ),
    "qualifying": Feed(
        "qualifying", QUALIFYING_SCHEMA, "json_docs", "qualifying",
        keys=("qualify_id", "race_id"), dropped=(),
    ),
}

DIMENSION_FEEDS = ("circuits", "races", "constructors", "drivers")
FACT_FEEDS = ("results", "pit_stops", "lap_times", "qualifying")


#: File format and read options of each way a feed is delivered. Quotes inside a text are doubled, and
#: a quoted text may hold line breaks.
FILE_FORMATS = {
    "csv": ("csv", {"header": "true", "multiLine": "true", "escape": '"'}),
    "csv_parts": ("csv", {"header": "false", "multiLine": "true", "escape": '"'}),
    "json": ("json", {}),
    "json_docs": ("json", {"multiLine": "true"}),
}


def read_feed_files(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    """Read one feed's delivered files with its declared schema (PERMISSIVE)."""
    fmt, options = FILE_FORMATS[feed.fmt]
    return spark.read.schema(feed.schema).options(**options).format(fmt).load(path)


class Landing:
    """Where deliveries arrive; ``delivery`` returns one feed of one date."""

    def delivery(self, feed: str, file_date: str) -> DataFrame:
        raise NotImplementedError

    def all_deliveries(self, feed: str) -> DataFrame:
        """Every delivered row of a feed with its ``file_date``."""
        raise NotImplementedError

    def latest(self, feed: str) -> DataFrame:
        """The rows of a feed's latest delivery with their ``file_date``; none if it never came."""
        date = max(self.feed_dates(feed), default="")
        return self.delivery(feed, date).withColumn("file_date", F.lit(date))

    def dates(self, feed: str | None = None) -> tuple[str, ...]:
        """The dates on which a feed was delivered, in order; by default those of any feed."""
        if feed is None:
            return tuple(sorted({d for name in FEEDS for d in self.feed_dates(name)}))
        return self.feed_dates(feed)

    def feed_dates(self, feed: str) -> tuple[str, ...]:
        raise NotImplementedError


class TableLanding(Landing):
    """One columnar table per feed, ``file_date`` naming each row's delivery."""

    def __init__(self, spark: SparkSession, tables_dir: str, suffix: str = ".parquet"):
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")
        self.suffix = suffix
        self._dates: dict[str, tuple[str, ...]] = {}

    def path(self, feed: str) -> str:
        return f"{self.tables_dir}/{feed}{self.suffix}"

    def all_deliveries(self, feed: str) -> DataFrame:
        spec = FEEDS[feed]
        schema = T.StructType(spec.schema.fields + [T.StructField("file_date", S, True)])
        return self.spark.read.schema(schema).parquet(self.path(feed))

    def latest(self, feed: str) -> DataFrame:
        # The date is found inside the plan, so that asking for it starts no job of its own.
        rows = self.all_deliveries(feed)
        return rows.where(F.col("file_date") == self.all_deliveries(feed).select(F.max("file_date")).scalar())

    def feed_dates(self, feed: str) -> tuple[str, ...]:
        if feed not in self._dates:
            found = self.all_deliveries(feed).select("file_date").where("file_date IS NOT NULL").distinct().collect()
            self._dates[feed] = tuple(sorted(r.file_date for r in found))
        return self._dates[feed]

    def delivery(self, feed: str, file_date: str) -> DataFrame:
        return self.all_deliveries(feed).where(F.col("file_date") == F.lit(file_date)).drop("file_date")


class FolderLanding(Landing):
    """One folder per delivery date, each feed in its native text format.

    Without ``dates``, every dated folder found at the first use is a delivery.
    """

    def __init__(self, spark: SparkSession, root: str, dates: tuple[str, ...] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._dates = dates
        self._found: set[tuple[str, str]] | None = None

    def feed_dates(self, feed: str) -> tuple[str, ...]:
        if self._dates is not None:
            return self._dates
        if self._found is None:
            # Only paths are selected, so no file is read.
            files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{self.root}/*")
            date, name = (F.regexp_extract("path", r"/(\d{4}-\d{2}-\d{2})/(" + "|".join(f.file_name for f in FEEDS.values()) + ")(?:/|$)", i) for i in (1, 2))
            self._found = {tuple(r) for r in files.select(date.alias("date"), name.alias("name")).where("date <> ''").distinct().collect()}
        return tuple(sorted(d for d, name in self._found if name == FEEDS[feed].file_name))

    def feed_path(self, feed: str, file_date: str) -> str:
        spec = FEEDS[feed]
        base = f"{self.root}/{file_date}/{spec.file_name}"
        return f"{base}/*.{{csv,csv.gz}}" if spec.fmt == "csv_parts" else base

    def delivery(self, feed: str, file_date: str) -> DataFrame:
        if file_date not in self.feed_dates(feed):
            return self.spark.createDataFrame([], FEEDS[feed].schema)
        return read_feed_files(self.spark, FEEDS[feed], self.feed_path(feed, file_date))

    def all_deliveries(self, feed: str) -> DataFrame:
        parts = [
            self.delivery(feed, d).withColumn("file_date", F.lit(d)) for d in self.feed_dates(feed)
        ]
        out = self.delivery(feed, "").withColumn("file_date", F.lit(""))
        for p in parts:
            out = out.unionByName(p)
        return out
