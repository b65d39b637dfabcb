"""Row counts of the raw input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.quality import count_rows
from starloom.sources.tables import read_table

RAW_INPUTS = ["listen_events", "song_records", "event_csv_lines", "arrival_records",
              "city_demographics", "lookup_lines", "phone_calls", "phone_texts", "coin_list",
              "coin_prices"]


def raw_table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per raw table with its number of rows, repeats and headers included.

    Each count reads only Parquet footers and row-group metadata.
    """
    return count_rows([(name, read_table(spark, tables_dir, name)) for name in RAW_INPUTS])


RAW_TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in RAW_INPUTS)
