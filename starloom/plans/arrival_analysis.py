"""One flat table of arrivals for analysts, with every code spelled out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.sql import register_sql_functions
from starloom.plans.immigration import numbered_lookup_rows
from starloom.session import use_utc
from starloom.sinks.files import create_table_as, run_sql_steps
from starloom.sources.text_files import read_lines_numbered

ANALYSIS_TABLE = "arrival_analysis"

ANALYSIS_VIEW = """
CREATE OR REPLACE TEMPORARY VIEW arrivals_spelled_out AS
SELECT a.cicid, sas_date(a.arrdate) AS arrival_date, sas_date(a.depdate) AS departure_date,
       datediff(sas_date(a.depdate), sas_date(a.arrdate)) AS stay_days,
       citizenship.label AS citizenship, residence.label AS residence, port.label AS port, state.label AS state,
       CASE WHEN a.i94visa IS NULL THEN NULL WHEN a.i94visa = 1 THEN 'Business' WHEN a.i94visa = 2 THEN 'Pleasure'
            ELSE 'Student' END AS visa,
       CASE WHEN a.i94mode IS NULL THEN NULL WHEN a.i94mode = 1 THEN 'Air' WHEN a.i94mode = 2 THEN 'Sea'
            WHEN a.i94mode = 3 THEN 'Land' ELSE 'Not Reported' END AS travel_mode
FROM arrivals a
LEFT JOIN country_labels citizenship ON a.i94cit = citizenship.code
LEFT JOIN country_labels residence ON a.i94res = residence.code
LEFT JOIN port_labels port ON trim(a.i94port) = port.code
LEFT JOIN state_labels state ON a.i94addr = state.code
"""


def arrival_analysis_table(spark: SparkSession, arrivals: DataFrame, code_files: str, path: str) -> DataFrame:
    """Create the analysts' table at ``path`` from arrivals and a folder of code files; returns the table.

    The folder holds ``state_codes.txt``, ``port_codes.csv`` and
    ``country_codes.txt``. Where a code repeats in its file, its first line
    holds, so that no arrival is repeated.
    """
    use_utc(spark)
    register_sql_functions(spark)
    lines = read_lines_numbered(spark, code_files).select(
        F.substring_index("file_path", "/", -1).alias("file_name"), "line_no", F.col("value").alias("line"))
    codes = numbered_lookup_rows(lines)

    def labels(lookup: str, kind: str = "string") -> DataFrame:
        return (codes.where(F.col("lookup") == lookup).groupBy(F.col("code").try_cast(kind).alias("code"))
                .agg(F.min_by("label", "line_no").alias("label")))

    run_sql_steps(spark, {"arrivals": arrivals, "state_labels": labels("state"), "port_labels": labels("port"),
                          "country_labels": labels("country", "double")}, [ANALYSIS_VIEW])
    create_table_as(spark.table("arrivals_spelled_out"), ANALYSIS_TABLE, path)
    return spark.table(ANALYSIS_TABLE)
