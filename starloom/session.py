"""Session settings and the shared working folder.

Every job in this library is a pure DataFrame transformation plus, where a job
stores tables, a writer that targets a folder it is given.  Jobs that need a
scratch or output location derive it from ``spark.checkpoint.dir`` so that, on
a cluster, everything lands in the shared folder the cluster names.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock time, adaptive execution with
# runtime join selection, partition coalescing and skew-join splitting.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "starloom", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    ``shuffle_partitions`` should be sized to the cluster: about two to three
    times the executor cores, so that each shuffle partition stays well under
    executor memory at the target data size (AQE coalesces small ones).
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    if master.startswith("local"):
        # On a single machine, skip the checksum sidecar file written next to
        # every output file by Hadoop's local file system.
        builder = (builder.config("spark.hadoop.fs.file.impl",
                                  "org.apache.hadoop.fs.RawLocalFileSystem")
                   .config("spark.hadoop.fs.file.impl.disable.cache", "true"))
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Apply SQL settings for the duration of a block, then restore the previous values."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_utc(spark: SparkSession) -> None:
    """All timestamps in this library are UTC wall clock."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a laptop),
    a private folder is created and registered as the checkpoint folder.  On a
    cluster the setting must be given, because a machine-local folder is not
    visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = os.path.dirname(jdir.get().rstrip("/"))
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="starloom-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs, under the checkpoint root.

    The same job over the same inputs always gets the same folder, so a rerun
    replaces what the previous run stored instead of adding to it.
    """
    tag = hashlib.sha1("|".join(inputs).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/starloom/{job}-{tag}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the file system that its path names."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)
