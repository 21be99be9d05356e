"""Where jobs keep the tables and checkpoints they write.

Every stateful job (feed loads, presentation refreshes, streams) writes under
one shared folder: the one the cluster names in ``spark.checkpoint.dir``.
On a cluster that folder must be set, because executors on other machines
read what the jobs write. Only a local-mode session without the setting gets
a fresh private folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new private folder, set
    as its checkpoint folder, so later calls reuse it. Any other session
    without it is a configuration error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="paddock-"))
    return sc.getCheckpointDir().rstrip("/")


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a stored file or folder, in any store that Spark reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(place).getLength()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
