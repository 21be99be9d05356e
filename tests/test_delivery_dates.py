"""Jobs find the deliveries by themselves, whatever their dates."""

import duckdb
import pytest
from pyspark.sql import functions as F

from paddock.plans import jobs
from paddock.sources.feeds import FEEDS

#: The deliveries of the small tables under other dates, one of them before the first and two after the last.
MOVED = {"2021-03-21": "2019-12-30", "2021-03-28": "2022-01-01", "2021-04-18": "2031-05-05"}


@pytest.fixture(scope="module")
def moved(spark, small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("moved"))
    for feed in FEEDS:
        rows = spark.read.parquet(f"{small}/{feed}.parquet")
        date = F.create_map(*(F.lit(x) for pair in MOVED.items() for x in pair))[F.col("file_date")]
        rows.withColumn("file_date", date).write.parquet(f"{folder}/{feed}.parquet")
    return folder


def test_affected_seasons_of_the_latest_delivery(spark, small, moved):
    found, expected = (jobs.affected_seasons(spark, folder).drop("created_date", "file_date") for folder in (moved, small))
    assert found.count() > 0 and found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
