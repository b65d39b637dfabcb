"""Working tables in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starloom.session import checkpoint_root, session_conf

_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# The shuffle files of a finished write are of no further use.
_WRITE_SETTINGS = _BATCH_SETTINGS | {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_in_small_batches(df: DataFrame) -> DataFrame:
    """Make Spark hand texts to Python in small batches from now on, so that a worker never holds many long ones.

    The setting holds for the whole session, because ``df`` may be run at any time.
    """
    for key, value in _BATCH_SETTINGS.items():
        df.sparkSession.conf.set(key, value)
    return df


def fresh_path(spark: SparkSession, name: str) -> str:
    """A path nobody has used yet, below the shared folder."""
    return f"{checkpoint_root(spark)}/starloom/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps then read finished files instead of repeating the work, also
    when executors are lost.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    with session_conf(spark, _WRITE_SETTINGS):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def discard(df: DataFrame) -> None:
    """Delete the files of a table that ``stored`` wrote, once nothing reads it any more."""
    spark = df.sparkSession
    for folder in {name.rsplit("/", 1)[0] for name in df.inputFiles()}:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
