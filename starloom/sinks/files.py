"""Writers for stored tables: Parquet folders, quoted CSV and catalog tables."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import session_conf

# Smallest partition adaptive execution may coalesce to during partitioned
# writes; the advisory size still bounds large partitions.
WRITE_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB"}

# On a local disk, Hadoop starts a process for each new folder, file and checksum
# file to set its permissions. Its raw file system does so for folders alone and
# writes no checksum files. Other file systems don't heed these options.
RAW_LOCAL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                  mode: str = "overwrite") -> None:
    """Write a Parquet folder, optionally in ``key=value`` directories.

    A partitioned write first rebalances the rows on the partition columns:
    rows of one directory meet in one writer task, and adaptive execution
    splits a directory larger than the advisory partition size (one month of
    plays on a large log) over several tasks instead of one.  While writing,
    the smallest coalesced partition is lowered so that a small table is
    still spread over several writer tasks rather than one task creating
    every directory alone.  ``overwrite`` replaces the folder, so a rerun
    leaves the same table; ``append`` adds files, as an append-only sink does.
    """
    if not partition_by:
        df.write.mode(mode).parquet(path)
        return
    with session_conf(df.sparkSession, WRITE_COALESCE_SETTINGS):
        (df.hint("rebalance", *partition_by).write.mode(mode).options(**RAW_LOCAL_FILES)
         .partitionBy(*partition_by).parquet(path))


# Characters that Spark writes as %XX in the names of key=value folders.
UNSAFE_IN_FOLDER = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def _folder(names: Sequence[str], values: Sequence[str | None]) -> str:
    """The ``key=value`` folders of a row, named as Spark names them."""
    return "/".join(f"{name}={UNSAFE_IN_FOLDER.sub(lambda m: f'%{ord(m[0]):02X}', value) if value else '__HIVE_DEFAULT_PARTITION__'}"
                    for name, value in zip(names, values))


def _folder_writer(root: str, names: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes rows, sorted by their last columns, the folder keys, to one file for each folder under ``root``.

    A file gets its name when it is complete. A task that runs again replaces
    its files.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name, unfinished = f"part-{task.partitionId():05}.snappy.parquet", f".{task.taskAttemptId()}.parquet"
        current, writer, files = None, None, 0

        def finish() -> None:
            if writer:
                writer.close()
                os.replace(f"{current}/{unfinished}", f"{current}/{name}")

        for batch in batches:
            rows, start = batch.select(batch.schema.names[:-len(names)]), 0
            for values, same in groupby(zip(*(column.to_pylist() for column in batch.columns[-len(names):]))):
                count, folder = sum(1 for _ in same), f"{root}/{_folder(names, values)}"
                if folder != current:
                    finish()
                    os.makedirs(folder, exist_ok=True)
                    current, writer, files = folder, pq.ParquetWriter(f"{folder}/{unfinished}", rows.schema, store_schema=False), files + 1
                writer.write_batch(rows.slice(start, count))
                start += count
        finish()
        yield pa.record_batch({"files": pa.array([files], pa.int64())})
    return write


def write_many_folders(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace a Parquet folder by one with very many ``key=value`` directories.

    The layout is that of :func:`write_parquet`. Hadoop starts a process for each
    directory that it makes on a mounted disk, which takes far longer than writing
    a few rows. There, tasks make the directories themselves. They appear in
    ``path`` once all are written.
    """
    spark = df.sparkSession
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getUri().getScheme() != "file":
        return write_parquet(df, path, partition_by)
    spark.createDataFrame([], df.schema).write.mode("overwrite").options(**RAW_LOCAL_FILES).partitionBy(*partition_by).parquet(path)
    root = fs.makeQualified(target).toUri().getPath()
    unfinished = f"{root}/_unfinished"
    os.mkdir(unfinished)
    keys = [F.col(name).cast("string").alias(f"_folder_{i}") for i, name in enumerate(partition_by)]
    rows = df.hint("rebalance", *partition_by).select(*[c for c in df.columns if c not in partition_by], *keys)
    with session_conf(spark, WRITE_COALESCE_SETTINGS):
        (rows.sortWithinPartitions(*[f"_folder_{i}" for i in range(len(keys))])
         .mapInArrow(_folder_writer(unfinished, list(partition_by)), "files bigint").agg(F.sum("files")).collect())
    for folder in os.listdir(unfinished):
        os.rename(f"{unfinished}/{folder}", f"{root}/{folder}")
    os.rmdir(unfinished)


def merge_small_files(spark: SparkSession, path: str, target: str, file_bytes: int = 128 << 20) -> None:
    """Copy a Parquet folder that many small appends have filled into files of about ``file_bytes``.

    Each task reads small files up to that size and writes their rows as one
    file, so nothing is shuffled. ``path`` stays as it is; readers move on to
    ``target`` once it is complete.
    """
    packed = {"spark.sql.files.maxPartitionBytes": str(file_bytes), "spark.sql.files.openCostInBytes": "0",
              "spark.sql.files.minPartitionNum": "1"}
    with session_conf(spark, packed):
        spark.read.parquet(path).write.mode("overwrite").parquet(target)


def write_csv_quoted(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write CSV with a header and every field quoted, inner quotes doubled, values untrimmed.

    ``single_file`` produces one part file for a single consumer: the rows
    are computed in parallel and only the final write runs as one task that
    streams them to the file.  Without it each task writes its own part.
    """
    out = df.repartition(1) if single_file else df
    (out.write.mode("overwrite")
     .option("header", True).option("quoteAll", True).option("quote", '"')
     .option("escape", '"').option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def create_table_as(df: DataFrame, table: str, path: str | None = None) -> None:
    """Create a table from a query, replacing an earlier one; with ``path`` its files lie there."""
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def replace_table(df: DataFrame, table: str, path: str | None = None) -> int:
    """Replace a catalog table's data and schema; returns the number of rows loaded.

    The rows are counted from the written table's Parquet footers.
    """
    create_table_as(df, table, path)
    return df.sparkSession.table(table).count()


def report_loaded(spark: SparkSession, path: str, loaded: dict[str, int]) -> None:
    """Store how much a job loaded, one row ``(name, loaded)`` for each table or kind of input."""
    spark.createDataFrame(list(loaded.items()), "name string, loaded bigint") \
        .coalesce(1).write.mode("overwrite").parquet(path)


def reset_tables(spark: SparkSession, database: str, specs: dict[str, str],
                 location: str | None = None) -> None:
    """Drop and recreate a set of empty typed Parquet tables (``name -> DDL column list``)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, columns in specs.items():
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        where = f" LOCATION '{location}/{name}'" if location else ""
        spark.sql(f"CREATE TABLE {database}.{name} ({columns}) USING parquet{where}")


def insert_overwrite(df: DataFrame, table: str) -> None:
    """Replace a table's rows, keeping its declared schema (columns bound by position)."""
    df.write.insertInto(table, overwrite=True)


def publish_external(spark: SparkSession, table: str, name: str, location: str) -> None:
    """Copy a managed table to an external Parquet table stored at ``location``."""
    (spark.table(table).write.mode("overwrite").format("parquet")
     .option("path", location).saveAsTable(name))


def _aligned(df: DataFrame, table: str, columns) -> DataFrame:
    """The frame's ``columns`` placed by name in the table's column order; others NULL."""
    from pyspark.sql import functions as F
    target = df.sparkSession.table(table).schema
    chosen = set(columns)
    return df.select(*[(F.col(f.name) if f.name in chosen else F.lit(None))
                       .cast(f.dataType).alias(f.name) for f in target.fields])


def load_fact(df: DataFrame, table: str, columns, truncate: bool = True) -> None:
    """Load a fact table: empty it first when ``truncate``, else append.

    Only ``columns`` are taken from the frame, by name; the table's other
    columns are NULL.
    """
    _aligned(df, table, columns).write.insertInto(table, overwrite=truncate)


def load_dimension(df: DataFrame, table: str, columns, append: bool = False) -> None:
    """Load a dimension table: append, or empty it and insert."""
    _aligned(df, table, columns).write.insertInto(table, overwrite=not append)


def run_sql_steps(spark: SparkSession, views: dict[str, DataFrame], statements) -> None:
    """Name frames as temporary views, then run an ordered list of SQL statements."""
    for name, frame in views.items():
        frame.createOrReplaceTempView(name)
    for statement in statements:
        spark.sql(statement)
