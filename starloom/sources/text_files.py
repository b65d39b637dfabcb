"""Readers for delimited text: CSV lines, lookup lines and JSON lines.

Lines arrive as rows of (file, line number, text) so that the order of
records inside a file survives; Spark's file readers do not keep it.
Parsing uses the native ``from_csv`` and ``get_json_object`` expressions, so
it runs inside the scan's code-generated stage with no Python.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from fnmatch import fnmatch
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starloom.session import path_exists, session_conf

# CSV dialect of the daily event files: comma separated, double-quoted fields,
# a doubled quote inside a quoted field stands for one quote, no trimming.
CSV_DIALECT = {"sep": ",", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}


def parse_csv_lines(lines: DataFrame, fields: Sequence[str], line_col: str = "line",
                    line_no_col: str = "line_no", keep: Sequence[str] = ("file_name", "line_no"),
                    skip_header: bool = True) -> DataFrame:
    """Split CSV text lines into string fields named ``fields``, by position.

    Line 1 of each file is the header and is skipped.  An empty field, and a
    field missing at the end of a short line, is NULL; a quoted empty field is
    the empty string.
    """
    schema = ", ".join(f"`{f}` string" for f in fields)
    rows = lines.where(F.col(line_no_col) > 1) if skip_header else lines
    parsed = F.from_csv(F.col(line_col), schema, CSV_DIALECT).alias("_r")
    return rows.select(*keep, parsed).select(*keep, *[F.col(f"_r.`{f}`").alias(f)
                                                      for f in fields])


_TOP_LEVEL_PATH = re.compile(r"\$\.([A-Za-z_][A-Za-z0-9_]*)")


def read_json_by_paths(lines: DataFrame, mapping: Sequence[tuple[str, str]],
                       schema: StructType, value_col: str = "value") -> DataFrame:
    """Stage JSON text lines through an ordered list of ``(column, JSON path)``.

    Paths are case-sensitive.  A path that finds nothing, or a value that does
    not convert to the column's type, gives NULL.  When every path names a
    top-level field, each line is parsed once (``json_tuple``); otherwise each
    path is evaluated on its own (``get_json_object``).
    """
    types = {f.name: f.dataType for f in schema.fields}
    fields = [_TOP_LEVEL_PATH.fullmatch(path) for _, path in mapping]
    if all(fields):
        names = [f"_j{i}" for i in range(len(mapping))]
        raw = lines.select(F.json_tuple(F.col(value_col), *[m.group(1) for m in fields])
                           .alias(*names))
        return raw.select(*[F.col(n).try_cast(types[name]).alias(name)
                            for n, (name, _) in zip(names, mapping)])
    cols = [F.get_json_object(F.col(value_col), path).try_cast(types[name]).alias(name)
            for name, path in mapping]
    return lines.select(*cols)


# Charged for each file when a read is dealt out, so that a task takes thousands of small files and not just 32.
SMALL_FILES = {"spark.sql.files.openCostInBytes": str(64 * 1024)}
# Files of one read. Spark keeps the list of a read's files in the driver's memory.
FILES_PER_READ = 200_000


def tree_parts(spark: SparkSession, root: str, glob: str = "*.json") -> Iterator[list[str]]:
    """Paths that together hold the files of a tree once each, in lists of about ``FILES_PER_READ`` files at most.

    A folder with more files is taken by its subfolders. Only the files that lie
    in one folder side by side stay together, however many they are.
    """
    top = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = top.getFileSystem(spark._jsc.hadoopConfiguration())

    def exact(path) -> str:
        return re.sub(r"([\[\]{}*?\\])", r"\\\1", path.toString())

    found, large = [], [top]
    with ThreadPoolExecutor(8) as pool:
        while large:
            inner = []
            for folder in large:
                entries = [(e.getPath(), e.isDirectory()) for e in fs.listStatus(folder)]
                entries = [(path, is_folder, path.getName()) for path, is_folder in entries]
                # Spark passes over hidden files and folders.
                entries = [e for e in entries if not e[2].startswith(".") and (not e[2].startswith("_") or "=" in e[2])]
                if own := sum(fnmatch(name, glob) for _, _, name in entries):
                    found.append((f"{exact(folder)}/{glob}", own))
                inner += [path for path, is_folder, name in entries if is_folder and not fnmatch(name, glob)]
            sizes = [(path, size.getFileCount(), size.getDirectoryCount()) for path, size in zip(inner, pool.map(fs.getContentSummary, inner))]
            large = [path for path, files, folders in sizes if files > FILES_PER_READ and folders > 1]
            found += [(exact(path), files) for path, files, folders in sizes if files <= FILES_PER_READ or folders == 1]
    part, held = [], 0
    for path, files in found:
        if part and held + files > FILES_PER_READ:
            yield part
            part, held = [], 0
        part.append(path)
        held += files
    yield part or [root]


def read_json_tree(spark: SparkSession, root: str | list[str], schema: StructType,
                   glob: str = "*.json") -> DataFrame:
    """Read every JSON-lines file matching ``glob`` at any depth under ``root``, one path or several.

    Keys are matched to the declared columns by exact name; an absent key is
    NULL and an extra key is dropped.  The source file of each row is kept in
    ``_file`` (from the hidden ``_metadata`` column) for counting files read.
    """
    df = (spark.read.schema(schema).option("recursiveFileLookup", "true")
          .option("pathGlobFilter", glob).json(root))
    return df.select(*schema.fieldNames(), F.col("_metadata.file_path").alias("_file"))


def read_json_arrays(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files that each hold one JSON array of records (saved API responses).

    A file may hold no more than its one array; Spark reads nothing behind it.
    """
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def read_json_glob(spark: SparkSession, pattern: str, schema: StructType | None = None
                   ) -> DataFrame:
    """Read JSON lines under a multi-level wildcard such as ``song_data/*/*/*/*.json``.

    Without a schema Spark infers one from the files (an extra pass over the
    data); jobs always pass one.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(pattern)


def stage_prefixes(spark: SparkSession, prefixes: dict[str, str], schema: StructType, target: str, at_once: int = 8,
                   at_most: int | None = None) -> DataFrame:
    """Load JSON files from many folders into one staging table, a few folders at a time; returns the table.

    ``prefixes`` names each folder's path. The rows of a folder become the
    partition of its name, and the folder is then recorded as finished. A load
    that stopped goes on with the folders that aren't, and replaces what it had
    written of them, so each line ends in the table once. ``at_most`` stops after
    so many folders.
    """
    record = f"{target}_finished"
    finished = {r["prefix"] for r in spark.read.parquet(record).collect()} if path_exists(spark, record) else set()
    waiting = [name for name in sorted(prefixes) if name not in finished][:at_most]
    for first in range(0, len(waiting), at_once):
        names = waiting[first:first + at_once]
        loads = [read_json_tree(spark, prefixes[name], schema).drop("_file").withColumn("prefix", F.lit(name)) for name in names]
        with session_conf(spark, SMALL_FILES):
            (reduce(DataFrame.unionByName, loads).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("prefix").parquet(target))
        spark.createDataFrame([(name,) for name in names], "prefix string").coalesce(1).write.mode("append").parquet(record)
    stored = StructType([*schema.fields, StructField("prefix", StringType())])
    return spark.read.schema(stored).parquet(target)


def period_folder(template: str, run_date: str) -> str:
    """Render a folder template for a run date: ``{year}``, ``{month}`` and ``{day}``.

    ``log_data/{year}/{month}`` with ``2018-12-15`` gives ``log_data/2018/12``.
    """
    year, month, day = run_date[:4], run_date[5:7], run_date[8:10]
    return template.format(year=year, month=month, day=day)


def read_json_period(spark: SparkSession, root: str, template: str, run_date: str,
                     schema: StructType) -> DataFrame:
    """Load only the files under the run date's folder, as each scheduled run does."""
    folder = f"{root.rstrip('/')}/{period_folder(template, run_date)}"
    return read_json_tree(spark, folder, schema)


def read_lines_numbered(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Text lines of every file under ``root`` with the file path and 1-based line number.

    Files are read splittably, line by line.  Within one input split Spark
    keeps the lines in file order and ``monotonically_increasing_id`` counts
    them consecutively, so a line's number is its split's offset (the lines
    of all earlier splits of the file, from a small per-split count) plus its
    position inside the split.  No file is ever held whole by one task and no
    window runs over the lines.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
             .text(root)
             .select(F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_seq"), "value"))
    splits = lines.groupBy("file_path", "_block").agg(F.count(F.lit(1)).alias("_n"),
                                                      F.min("_seq").alias("_first"))
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.select("file_path", "_block", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = lines.join(offsets, ["file_path", "_block"])
    line_no = F.col("_offset") + F.col("_seq") - F.col("_first") + 1
    return numbered.select("file_path", line_no.cast("int").alias("line_no"), "value")


def read_json_lines_numbered(spark: SparkSession, root: str, schema: StructType,
                             glob: str = "*.json") -> DataFrame:
    """Read JSON-lines files keeping each record's file and 1-based line number.

    Spark's JSON reader does not keep line order, so lines are numbered by
    :func:`read_lines_numbered` and parsed with ``from_json``.  Blank lines
    are skipped but still counted.
    """
    lines = read_lines_numbered(spark, root, glob).where(F.trim(F.col("value")) != "")
    parsed = F.from_json(F.col("value"), schema).alias("_r")
    return lines.select("file_path", "line_no", parsed).select("_r.*", "file_path", "line_no")


def read_csv_folder(spark: SparkSession, folder: str, schema: StructType,
                    glob: str = "*.csv") -> DataFrame:
    """Read all CSV files of a folder, skipping each file's header line.

    Fields are comma-separated and double-quoted, with a doubled quote for a
    quote inside a field; values are not trimmed and empty fields are NULL.
    """
    return (spark.read.schema(schema).option("header", "true").option("quote", '"')
            .option("escape", '"').option("pathGlobFilter", glob)
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(folder))


def read_delimited(spark: SparkSession, path: str, sep: str, schema: StructType | None = None,
                   header: bool = True) -> DataFrame:
    """Read semicolon-, tab- or comma-separated files with a declared (or inferred) schema."""
    reader = spark.read.option("sep", sep).option("header", str(header).lower())
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_headerless_csv(spark: SparkSession, path: str, schema: StructType,
                        timestamp_format: str | None = None) -> DataFrame:
    """Read CSV records without a header, naming the fields by position.

    A field that does not convert to its declared type fails the job.
    """
    reader = spark.read.schema(schema).option("mode", "FAILFAST")
    if timestamp_format:
        reader = reader.option("timestampFormat", timestamp_format)
    return reader.csv(path)
