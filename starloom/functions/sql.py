"""Functions made callable from SQL text."""

from __future__ import annotations

from pyspark.sql import SparkSession


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``sas_date(days)``: 1960-01-01 plus the floored day count.

    A SQL function body stays a native expression, so queries that call it
    keep whole-stage code generation (a Python UDF would not).
    """
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION sas_date(days DOUBLE) RETURNS DATE "
              "RETURN date_add(DATE'1960-01-01', CAST(floor(days) AS INT))")
