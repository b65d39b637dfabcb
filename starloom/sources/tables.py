"""Reading the raw input tables, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.schemas import RAW_TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_glob(tables_dir: str, name: str) -> str:
    """A pattern for the table alone, be it one file or a folder of part files.

    File streams take patterns and folders, but no single file.
    """
    return f"{table_path(tables_dir, name)[:-1]}[t]"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema.

    Declaring the schema skips footer-based inference and lets Catalyst prune
    the scan to the columns a job actually uses (visible as ``ReadSchema``).
    """
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(tables_dir, name))


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a Parquet folder or file, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
