"""Arrival records and lookup files to an eleven-table star, profiles, checks and reports.

The arrival records are the only growing input; the lookups (states, ports,
countries, city demographics) have a fixed size.  Reports aggregate the
arrivals by their lookup code first and join the few resulting rows to the
lookups, so the join never sees the arrival rows themselves, and a port or
country holding a large share of arrivals is just one pre-aggregated row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.text import decode_codes
from starloom.functions.time import date_parts, sas_days_to_date
from starloom.operators.quality import key_report, raise_on_failures
from starloom.session import use_utc, work_dir
from starloom.sinks.files import publish_external, reset_tables
from starloom.sources.tables import read_table

FACT_COLUMNS = ["cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", "arrdate", "i94mode",
                "i94addr", "depdate", "i94bir", "i94visa", "entdepa", "entdepd", "entdepu",
                "biryear", "gender", "admnum", "visatype"]
VISITOR_COLUMNS = ["admnum", "i94bir", "biryear", "gender", "i94addr", "occup", "visapost"]

# Labels of the coded arrival fields.
VISA_LABELS = {1.0: "Business", 2.0: "Pleasure"}
VISA_OTHER = "Student"
MODE_LABELS = {1.0: "Air", 2.0: "Sea", 3.0: "Land"}
MODE_OTHER = "Not Reported"
ARRIVAL_STATUS = {"K": "Lost i94 or is deceased", "T": "Overstayed", "O": "Paroled into US",
                  "Z": "Adjusted to Permanent Residence"}
DEPARTURE_STATUS = {"K": "Lost i94 or is deceased", "O": "Paroled into US", "N": "Apprehended",
                    "R": "Departed", "M": "Matches"}

# Lookup files inside lookup_lines and how each line splits into code and label.
LOOKUP_FILES = {"state": "state_codes.txt", "port": "port_codes.csv",
                "country": "country_codes.txt"}


def _strip(c):
    """Remove outer white space: spaces, tabs, carriage returns and line feeds."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _split_first(c, sep: str):
    """(text before the first ``sep``, text after it); no ``sep`` gives (all, NULL)."""
    pos = F.instr(c, sep)
    after = F.when(pos > 0, F.substring(c, pos + 1, F.lit(1 << 30)))
    return F.substring_index(c, sep, 1), after


def numbered_lookup_rows(lines: DataFrame) -> DataFrame:
    """Parse the three lookup files into (lookup, line_no, code, label) rows.

    States: strip the line, split at the first run of white space.  Ports:
    split at the first ``;``.  Countries: split at the first tab.  Header
    lines are skipped; codes and labels lose outer white space.
    """
    data = lines.where(F.col("line_no") > 1)
    stripped = _strip(F.col("line"))
    state = data.where(F.col("file_name") == LOOKUP_FILES["state"]).select(
        F.lit("state").alias("lookup"), "line_no",
        F.regexp_extract(stripped, r"^(\S*)", 1).alias("code"),
        _strip(F.regexp_replace(stripped, r"^\S*", "")).alias("label"))
    parts = []
    for name, sep in (("port", ";"), ("country", "\t")):
        before, after = _split_first(F.col("line"), sep)
        parts.append(data.where(F.col("file_name") == LOOKUP_FILES[name]).select(
            F.lit(name).alias("lookup"), "line_no", _strip(before).alias("code"), _strip(after).alias("label")))
    return state.unionByName(parts[0]).unionByName(parts[1])


def lookup_rows(lines: DataFrame) -> DataFrame:
    """The three lookup files as (lookup, code, label) rows."""
    return numbered_lookup_rows(lines).drop("line_no")


def lookup(lines: DataFrame, name: str) -> DataFrame:
    """One lookup as (code, label)."""
    return lookup_rows(lines).where(F.col("lookup") == name).select("code", "label")


def fact_rows(arrivals: DataFrame) -> DataFrame:
    return arrivals.select(*FACT_COLUMNS)


def visitor_rows(arrivals: DataFrame) -> DataFrame:
    return arrivals.select(*VISITOR_COLUMNS)


def visa_rows(arrivals: DataFrame) -> DataFrame:
    codes = arrivals.select(F.col("i94visa").alias("visa_code")).dropna().distinct()
    return codes.select("visa_code", decode_codes("visa_code", VISA_LABELS, VISA_OTHER)
                        .alias("visa_description"))


def travel_mode_rows(arrivals: DataFrame) -> DataFrame:
    codes = arrivals.select(F.col("i94mode").alias("travel_mode")).dropna().distinct()
    return codes.select("travel_mode", decode_codes("travel_mode", MODE_LABELS, MODE_OTHER)
                        .alias("travel_description"))


def arrival_status_rows(arrivals: DataFrame) -> DataFrame:
    codes = arrivals.select(F.col("entdepa").alias("arr_code")).dropna().distinct()
    return codes.select("arr_code", decode_codes("arr_code", ARRIVAL_STATUS).alias("description"))


def departure_status_rows(arrivals: DataFrame) -> DataFrame:
    codes = arrivals.select(F.col("entdepd").alias("dep_code")).dropna().distinct()
    return codes.select("dep_code", decode_codes("dep_code", DEPARTURE_STATUS)
                        .alias("description"))


def sas_date_rows(arrivals: DataFrame, dedupe: bool = True) -> DataFrame:
    """Arrival and departure day counts as calendar dates with their parts.

    ``dedupe=False`` keeps a value once per list it occurs in (distinct
    arrival days followed by distinct departure days).
    """
    arr = arrivals.select(F.col("arrdate").alias("sas_date")).dropna().distinct()
    dep = arrivals.select(F.col("depdate").alias("sas_date")).dropna().distinct()
    values = arr.union(dep)
    if dedupe:
        values = values.distinct()
    dated = values.select("sas_date", sas_days_to_date("sas_date").alias("cal_date"))
    parts = date_parts("cal_date")
    return dated.select("sas_date", "cal_date", *[parts[p].alias(p)
                                                  for p in ("year", "month", "week", "day")])


# ---------------------------------------------------------------- reports

def top_countries(arrivals: DataFrame, lines: DataFrame, k: int = 5) -> DataFrame:
    countries = lookup(lines, "country").select(F.col("code").try_cast("double").alias("i94res"),
                                                F.col("label").alias("country")).dropna(
                                                    subset=["i94res"])
    per_code = arrivals.groupBy("i94res").agg(F.count(F.lit(1)).alias("n"))
    per_country = (per_code.join(countries, "i94res", "inner").groupBy("country")
                   .agg(F.sum("n").cast("bigint").alias("arrivals")))
    order = [F.desc("arrivals"), F.asc("country")]
    top = per_country.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "country", "arrivals")


def by_visa(arrivals: DataFrame) -> DataFrame:
    """Visitors per visa code; arrivals without a code form one NULL group."""
    per_code = arrivals.groupBy(F.col("i94visa").alias("visa_code")).agg(
        F.count("admnum").alias("visitor_count"))
    label = decode_codes("visa_code", VISA_LABELS, VISA_OTHER)
    return per_code.select("visa_code", label.alias("visa_description"), "visitor_count")


def by_travel_mode(arrivals: DataFrame) -> DataFrame:
    per_code = arrivals.groupBy(F.col("i94mode").alias("travel_mode")).agg(
        F.count("admnum").alias("visitors"))
    label = decode_codes("travel_mode", MODE_LABELS, MODE_OTHER)
    return per_code.select("travel_mode", label.alias("travel_description"), "visitors")


def by_state_city(arrivals: DataFrame, cities: DataFrame, dedupe: bool = True) -> DataFrame:
    """Arrivals per address state, shown on each city of the state.

    ``dedupe=True`` uses distinct cities, so each city carries its state's
    total once.  ``dedupe=False`` joins every demographic row, so a city's
    figure is the state total times its number of population-group rows.
    """
    per_state = (arrivals.groupBy(F.col("i94addr").alias("state_code"))
                 .agg(F.count("admnum").alias("n")))
    known = cities.where(F.col("State_Code").isNotNull() & F.col("State").isNotNull())
    city_rows = known.groupBy(F.col("State_Code").alias("state_code"),
                              F.col("State").alias("state"), F.col("City").alias("city")).agg(
        F.count(F.lit(1)).alias("rows"))
    joined = city_rows.join(per_state, "state_code", "inner")
    if dedupe:
        out = joined.select("state_code", "state", "city", F.col("n").alias("state_arrivals"))
    else:
        out = joined.select("state_code", "state", "city",
                            (F.col("n") * F.col("rows")).alias("visitors"))
    return out.orderBy("state", "city")


def unknown_ports(arrivals: DataFrame, lines: DataFrame) -> DataFrame:
    ports = lookup(lines, "port").where(F.col("label").startswith("No PORT Code"))
    per_port = (arrivals.groupBy(F.trim(F.col("i94port")).alias("port_code"))
                .agg(F.count("admnum").alias("arrivals")))
    hits = per_port.join(ports.select(F.col("code").alias("port_code"),
                                      F.col("label").alias("port_label")), "port_code", "inner")
    return hits.select("port_code", "port_label", "arrivals").orderBy("port_code")


def weekly(arrivals: DataFrame, as_written: bool = False) -> DataFrame:
    """Arrivals per ISO week number of the arrival date, years merged.

    ``as_written=True`` counts an arrival twice when its day is also someone's
    departure day (the date table lists such a day twice).
    """
    per_day = arrivals.groupBy("arrdate").agg(F.count("admnum").alias("n"))
    if as_written:
        dates = sas_date_rows(arrivals, dedupe=False).groupBy(F.col("sas_date").alias("arrdate"),
                                                              "week").agg(
            F.count(F.lit(1)).alias("copies"))
        counted = per_day.join(dates, "arrdate", "inner").select(
            "week", (F.col("n") * F.col("copies")).alias("n"))
    else:
        counted = per_day.select(F.weekofyear(sas_days_to_date("arrdate")).alias("week"), "n")
    return (counted.groupBy("week").agg(F.sum("n").cast("bigint").alias("arrivals"))
            .orderBy("week"))


def reference_check(arrivals: DataFrame, lines: DataFrame) -> DataFrame:
    """Arrival codes unknown to the state, port and country lookups, per link."""
    links = [
        ("i94addr_state", F.col("i94addr"), lookup(lines, "state").select("code")),
        ("i94port_port", F.trim(F.col("i94port")), lookup(lines, "port").select("code")),
        ("i94res_country", F.col("i94res"),
         lookup(lines, "country").select(F.col("code").try_cast("double").alias("code"))),
    ]
    reports = []
    for name, value, codes in links:
        per_value = (arrivals.select(value.alias("code")).dropna().groupBy("code")
                     .agg(F.count(F.lit(1)).alias("n")))
        known = codes.dropna().distinct().withColumn("_known", F.lit(True))
        flagged = per_value.join(known, "code", "left")
        reports.append(flagged.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("checked"),
            F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("n"))), F.lit(0))
            .cast("bigint").alias("missing"),
            F.count_if(F.col("_known").isNull()).alias("missing_values"))
            .select(F.lit(name).alias("link"), "checked", "missing", "missing_values"))
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


def null_profile(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Missing values per column: NULL, or NaN for floating-point columns.

    One aggregate pass counts every column; the single result row is then
    unpivoted to one row per column.
    """
    floating = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    counts = [F.count_if(F.col(c).isNull() | F.isnan(c) if c in floating else F.col(c).isNull())
              .alias(c) for c in df.columns]
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *counts)
    long = wide.unpivot("_rows", df.columns, "column_name", "missing")
    share = F.when(F.col("_rows") > 0, F.col("missing") / F.col("_rows"))
    return long.select("column_name", F.col("missing").cast("bigint").alias("missing"),
                       share.cast("double").alias("missing_share"),
                       (share > F.lit(threshold)).alias("over_half"))


def distinct_counts(df: DataFrame, groups: list[list[str]]) -> DataFrame:
    """Distinct value tuples per column group; a tuple holding a NULL is not counted."""
    parts = [df.select(*g).dropna().distinct().agg(F.count(F.lit(1)).alias("distinct_count"))
             .select(F.lit(",".join(g)).alias("column_group"), "distinct_count") for g in groups]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- checks and load

def checked_tables(arrivals: DataFrame, cities: DataFrame, lines: DataFrame):
    """(name, table, key column, severity) for the tables whose keys are checked."""
    return [("arrivals", fact_rows(arrivals), "cicid", "error"),
            ("visitor", visitor_rows(arrivals), "admnum", "warn"),
            ("demographics", cities, "City", "warn"),
            ("states", lookup(lines, "state"), "code", "error"),
            ("ports", lookup(lines, "port"), "code", "error"),
            ("countries", lookup(lines, "country"), "code", "error")]


def table_checks(arrivals: DataFrame, cities: DataFrame, lines: DataFrame) -> DataFrame:
    return key_report(checked_tables(arrivals, cities, lines))


# Declared types of the eleven stored tables.
STAR_TABLES = {
    "arrivals": "cicid double, i94yr double, i94mon double, i94cit double, i94res double, "
                "i94port string, arrdate double, i94mode double, i94addr string, "
                "depdate double, i94bir double, i94visa double, entdepa string, "
                "entdepd string, entdepu string, biryear double, gender string, "
                "admnum double, visatype string",
    "visitor": "admnum double, i94bir double, biryear double, gender string, i94addr string, "
               "occup string, visapost string",
    "visa": "visa_code double, visa_description string",
    "arrival_status": "arr_code string, description string",
    "departure_status": "dep_code string, description string",
    "travel_mode": "travel_mode double, travel_description string",
    "sas_date": "sas_date double, cal_date date, year int, month int, week int, day int",
    "demographics": "City string, State string, Median_Age double, Male_Population double, "
                    "Female_Population double, Total_Population double, "
                    "Number_of_Veterans double, Foreign_Born double, "
                    "Average_Household_Size double, State_Code string, Race string, "
                    "Count double",
    "states": "code string, label string",
    "ports": "code string, label string",
    "countries": "code string, label string",
}


def store_star(spark: SparkSession, arrivals: DataFrame, cities: DataFrame, lines: DataFrame,
               out: str, database: str) -> DataFrame:
    """Recreate and fill the eleven managed tables, publish external copies, check them.

    Returns the key report; raises when an ``error`` check failed.
    """
    # Managed tables belong to the session's catalog, so their folder is per application.
    managed = f"{out}/managed/{spark.sparkContext.applicationId}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{managed}'")
    reset_tables(spark, database, STAR_TABLES)
    contents = {"arrivals": fact_rows(arrivals), "visitor": visitor_rows(arrivals),
                "visa": visa_rows(arrivals), "arrival_status": arrival_status_rows(arrivals),
                "departure_status": departure_status_rows(arrivals),
                "travel_mode": travel_mode_rows(arrivals), "sas_date": sas_date_rows(arrivals),
                "demographics": cities, "states": lookup(lines, "state"),
                "ports": lookup(lines, "port"), "countries": lookup(lines, "country")}
    for name, df in contents.items():
        df.write.insertInto(f"{database}.{name}", overwrite=True)
        publish_external(spark, f"{database}.{name}", f"{database}.{name}_external",
                         f"{out}/external/{name}")
    tables = spark.table
    report = key_report([
        ("arrivals", tables(f"{database}.arrivals"), "cicid", "error"),
        ("visitor", tables(f"{database}.visitor"), "admnum", "warn"),
        ("demographics", tables(f"{database}.demographics"), "City", "warn"),
        ("states", tables(f"{database}.states"), "code", "error"),
        ("ports", tables(f"{database}.ports"), "code", "error"),
        ("countries", tables(f"{database}.countries"), "code", "error")]
        + [(n, tables(f"{database}.{n}"), k, "error") for n, k in (
            ("visa", "visa_code"), ("arrival_status", "arr_code"),
            ("departure_status", "dep_code"), ("travel_mode", "travel_mode"),
            ("sas_date", "sas_date"))])
    return raise_on_failures(report, severity_col="severity")


# ---------------------------------------------------------------- queries

def _arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "arrival_records")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lookup_lines")


def _cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "city_demographics")


def immigration_star_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eleven managed tables with external copies, checked; returns the stored arrival fact."""
    out = work_dir(spark, "immigration_star", tables_dir)
    database = "immigration_" + out.rsplit("-", 1)[-1]
    store_star(spark, _arrivals(spark, tables_dir), _cities(spark, tables_dir),
               _lines(spark, tables_dir), out, database)
    return spark.table(f"{database}.arrivals")


def lookup_tables_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed state, port and country lookups, each stored as its own table beside the demographics."""
    use_utc(spark)
    out = work_dir(spark, "lookup_tables", tables_dir)
    lines = _lines(spark, tables_dir)
    _cities(spark, tables_dir).write.mode("overwrite").parquet(f"{out}/demographics")
    rows, tables = lookup_rows(lines), []
    for lookup in ("state", "port", "country"):
        (rows.where(F.col("lookup") == lookup).select("code", "label")
         .write.mode("overwrite").parquet(f"{out}/{lookup}"))
        tables.append(spark.read.parquet(f"{out}/{lookup}").select(F.lit(lookup).alias("lookup"), "code", "label"))
    return tables[0].union(tables[1]).union(tables[2])


def visitor_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven visitor columns for every arrival."""
    return visitor_rows(_arrivals(spark, tables_dir))


def visa_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visa code present in the arrivals, with its label."""
    return visa_rows(_arrivals(spark, tables_dir))


def arrival_status_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each arrival flag present, labelled where a label is defined."""
    return arrival_status_rows(_arrivals(spark, tables_dir))


def departure_status_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each departure flag present, labelled where a label is defined."""
    return departure_status_rows(_arrivals(spark, tables_dir))


def travel_mode_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each travel mode code present, with its label."""
    return travel_mode_rows(_arrivals(spark, tables_dir))


def sas_date_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every arrival or departure day count as a calendar date with its parts."""
    return sas_date_rows(_arrivals(spark, tables_dir))


def immigration_table_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row, NULL-key and duplicate-key counts of the loaded tables; fails on an error check."""
    report = table_checks(_arrivals(spark, tables_dir), _cities(spark, tables_dir),
                          _lines(spark, tables_dir))
    return raise_on_failures(report, severity_col="severity")


def arrival_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per arrival column, flagging columns more than half missing."""
    return null_profile(_arrivals(spark, tables_dir))


def top_residence_countries(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k countries of residence with the most arrivals, by country name."""
    return top_countries(_arrivals(spark, tables_dir), _lines(spark, tables_dir), k)


def visitors_by_visa(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors per visa category with its label, plus one group without a category."""
    return by_visa(_arrivals(spark, tables_dir))


def visitors_by_state_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city of each address state with the state's visitor total."""
    return by_state_city(_arrivals(spark, tables_dir), _cities(spark, tables_dir))


def visitors_by_state_city_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state and city report joined on state alone (one count per demographic row)."""
    return by_state_city(_arrivals(spark, tables_dir), _cities(spark, tables_dir), dedupe=False)


def unknown_port_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals through ports whose label says the code is unknown."""
    return unknown_ports(_arrivals(spark, tables_dir), _lines(spark, tables_dir))


def weekly_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per ISO week number, each arrival once."""
    return weekly(_arrivals(spark, tables_dir))


def weekly_arrivals_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per ISO week through the undeduplicated date table."""
    return weekly(_arrivals(spark, tables_dir), as_written=True)


def visitors_by_travel_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors per travel mode with its label, plus one group without a mode."""
    return by_travel_mode(_arrivals(spark, tables_dir))


def visitors_by_visa_and_state(spark: SparkSession, tables_dir: str,
                               visa_code: float = 3.0) -> DataFrame:
    """Visitors of one visa category per address state."""
    arrivals = _arrivals(spark, tables_dir).where(F.col("i94visa") == F.lit(visa_code))
    return arrivals.groupBy(F.col("i94addr").alias("state_code")).agg(
        F.count("admnum").alias("visitors"))


def arrival_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values of the columns that become arrival dimensions."""
    return distinct_counts(_arrivals(spark, tables_dir),
                           [["entdepa", "entdepd"], ["visatype"], ["i94visa"], ["admnum"]])


def arrival_reference_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival codes the state, port and country lookups do not know."""
    return reference_check(_arrivals(spark, tables_dir), _lines(spark, tables_dir))


def monthly_visitors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct admission numbers per arrival month (HyperLogLog++, 1% error)."""
    arrivals = _arrivals(spark, tables_dir)
    return arrivals.groupBy(F.col("i94mon").cast("int").alias("month")).agg(
        F.approx_count_distinct("admnum", rsd=0.01).cast("double").alias("approx_visitors"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (as views of the same names) that state
# what each query returns; the tests compare every query with its statement.

_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

LOOKUP_ROWS_SQL = f"""
WITH d AS (SELECT * FROM lookup_lines WHERE line_no > 1)
SELECT 'state' AS lookup, regexp_extract(trim(line, {_WS}), '^(\\S*)', 1) AS code,
       trim(regexp_replace(trim(line, {_WS}), '^\\S*', ''), {_WS}) AS label
FROM d WHERE file_name = 'state_codes.txt'
UNION ALL
SELECT 'port', trim(split_part(line, ';', 1), {_WS}),
       CASE WHEN instr(line, ';') > 0 THEN trim(substr(line, instr(line, ';') + 1), {_WS}) END
FROM d WHERE file_name = 'port_codes.csv'
UNION ALL
SELECT 'country', trim(split_part(line, chr(9), 1), {_WS}),
       CASE WHEN instr(line, chr(9)) > 0
            THEN trim(substr(line, instr(line, chr(9)) + 1), {_WS}) END
FROM d WHERE file_name = 'country_codes.txt'
"""

ARRIVAL_FACT_SQL = f"SELECT {', '.join(FACT_COLUMNS)} FROM arrival_records"

VISITOR_DIMENSION_SQL = f"SELECT {', '.join(VISITOR_COLUMNS)} FROM arrival_records"

VISA_DIMENSION_SQL = """
SELECT DISTINCT i94visa AS visa_code,
       CASE i94visa WHEN 1 THEN 'Business' WHEN 2 THEN 'Pleasure' ELSE 'Student' END
         AS visa_description
FROM arrival_records WHERE i94visa IS NOT NULL
"""

ARRIVAL_STATUS_DIMENSION_SQL = """
SELECT DISTINCT entdepa AS arr_code,
       CASE entdepa WHEN 'K' THEN 'Lost i94 or is deceased' WHEN 'T' THEN 'Overstayed'
                    WHEN 'O' THEN 'Paroled into US'
                    WHEN 'Z' THEN 'Adjusted to Permanent Residence' END AS description
FROM arrival_records WHERE entdepa IS NOT NULL
"""

DEPARTURE_STATUS_DIMENSION_SQL = """
SELECT DISTINCT entdepd AS dep_code,
       CASE entdepd WHEN 'K' THEN 'Lost i94 or is deceased' WHEN 'O' THEN 'Paroled into US'
                    WHEN 'N' THEN 'Apprehended' WHEN 'R' THEN 'Departed'
                    WHEN 'M' THEN 'Matches' END AS description
FROM arrival_records WHERE entdepd IS NOT NULL
"""

TRAVEL_MODE_DIMENSION_SQL = """
SELECT DISTINCT i94mode AS travel_mode,
       CASE i94mode WHEN 1 THEN 'Air' WHEN 2 THEN 'Sea' WHEN 3 THEN 'Land'
                    ELSE 'Not Reported' END AS travel_description
FROM arrival_records WHERE i94mode IS NOT NULL
"""

SAS_DATE_DIMENSION_SQL = """
WITH v AS (SELECT arrdate AS sas_date FROM arrival_records WHERE arrdate IS NOT NULL
           UNION SELECT depdate FROM arrival_records WHERE depdate IS NOT NULL),
d AS (SELECT sas_date, DATE '1960-01-01' + CAST(floor(sas_date) AS INTEGER) AS cal_date FROM v)
SELECT sas_date, cal_date, CAST(year(cal_date) AS INT) AS year,
       CAST(month(cal_date) AS INT) AS month, CAST(weekofyear(cal_date) AS INT) AS week,
       CAST(day(cal_date) AS INT) AS day
FROM d
"""

TABLE_CHECKS_SQL = f"""
WITH lk AS ({LOOKUP_ROWS_SQL}),
t AS (
  SELECT 'arrivals' AS table_name, 'cicid' AS key_column, count(*) AS row_count,
         count(cicid) AS non_null_keys, count(DISTINCT cicid) AS distinct_keys,
         'error' AS severity FROM arrival_records
  UNION ALL SELECT 'visitor', 'admnum', count(*), count(admnum), count(DISTINCT admnum), 'warn'
  FROM arrival_records
  UNION ALL SELECT 'demographics', 'City', count(*), count(City), count(DISTINCT City), 'warn'
  FROM city_demographics
  UNION ALL SELECT 'states', 'code', count(*), count(code), count(DISTINCT code), 'error'
  FROM lk WHERE lookup = 'state'
  UNION ALL SELECT 'ports', 'code', count(*), count(code), count(DISTINCT code), 'error'
  FROM lk WHERE lookup = 'port'
  UNION ALL SELECT 'countries', 'code', count(*), count(code), count(DISTINCT code), 'error'
  FROM lk WHERE lookup = 'country')
SELECT *, row_count > 0 AND non_null_keys = row_count AND distinct_keys = row_count AS passed
FROM t
"""

_ARRIVAL_DOUBLES = ["cicid", "i94yr", "i94mon", "i94cit", "i94res", "arrdate", "i94mode",
                    "depdate", "i94bir", "i94visa", "count", "biryear", "admnum"]
_ARRIVAL_COLUMNS = ["cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", "arrdate",
                    "i94mode", "i94addr", "depdate", "i94bir", "i94visa", "count", "dtadfile",
                    "visapost", "occup", "entdepa", "entdepd", "entdepu", "matflag", "biryear",
                    "dtaddto", "gender", "insnum", "airline", "admnum", "fltno", "visatype"]

ARRIVAL_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
       count(*) FILTER (WHERE "{c}" IS NULL{f' OR isnan("{c}")' if c in _ARRIVAL_DOUBLES else ''})
         AS missing,
       missing / count(*) AS missing_share, missing / count(*) > 0.5 AS over_half
FROM arrival_records""" for c in _ARRIVAL_COLUMNS)

TOP_RESIDENCE_COUNTRIES_SQL = f"""
WITH c AS (SELECT TRY_CAST(code AS DOUBLE) AS code, label FROM ({LOOKUP_ROWS_SQL})
           WHERE lookup = 'country'),
n AS (SELECT c.label AS country, count(*) AS arrivals
      FROM arrival_records a JOIN c ON a.i94res = c.code GROUP BY c.label)
SELECT CAST(row_number() OVER (ORDER BY arrivals DESC, country) AS INT) AS rank, country,
       arrivals
FROM n ORDER BY arrivals DESC, country LIMIT 5
"""

VISITORS_BY_VISA_SQL = f"""
SELECT v.visa_code, v.visa_description, count(a.admnum) AS visitor_count
FROM arrival_records a LEFT JOIN ({VISA_DIMENSION_SQL}) v ON a.i94visa = v.visa_code
GROUP BY v.visa_code, v.visa_description
"""

VISITORS_BY_STATE_CITY_SQL = """
WITH s AS (SELECT i94addr, count(admnum) AS n FROM arrival_records GROUP BY i94addr),
c AS (SELECT DISTINCT State_Code, State, City FROM city_demographics
      WHERE State_Code IS NOT NULL AND State IS NOT NULL)
SELECT c.State_Code AS state_code, c.State AS state, c.City AS city, s.n AS state_arrivals
FROM c JOIN s ON s.i94addr = c.State_Code
ORDER BY state, city
"""

VISITORS_BY_STATE_CITY_AS_WRITTEN_SQL = """
SELECT d.State_Code AS state_code, d.State AS state, d.City AS city,
       count(a.admnum) AS visitors
FROM arrival_records a JOIN city_demographics d ON d.State_Code = a.i94addr
WHERE d.State_Code IS NOT NULL AND d.State IS NOT NULL
GROUP BY d.State_Code, d.State, d.City
ORDER BY state, city
"""

UNKNOWN_PORT_ARRIVALS_SQL = f"""
WITH p AS (SELECT code, label FROM ({LOOKUP_ROWS_SQL})
           WHERE lookup = 'port' AND starts_with(label, 'No PORT Code'))
SELECT p.code AS port_code, p.label AS port_label, count(a.admnum) AS arrivals
FROM arrival_records a JOIN p ON trim(a.i94port) = p.code
GROUP BY p.code, p.label ORDER BY port_code
"""

WEEKLY_ARRIVALS_SQL = """
SELECT CAST(weekofyear(DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER)) AS INT) AS week,
       count(admnum) AS arrivals
FROM arrival_records GROUP BY 1 ORDER BY 1
"""

WEEKLY_ARRIVALS_AS_WRITTEN_SQL = """
WITH d AS (SELECT sas_date FROM (SELECT DISTINCT arrdate AS sas_date FROM arrival_records
                                 WHERE arrdate IS NOT NULL)
           UNION ALL
           SELECT sas_date FROM (SELECT DISTINCT depdate AS sas_date FROM arrival_records
                                 WHERE depdate IS NOT NULL))
SELECT CAST(weekofyear(DATE '1960-01-01' + CAST(floor(d.sas_date) AS INTEGER)) AS INT) AS week,
       count(a.admnum) AS arrivals
FROM arrival_records a JOIN d ON a.arrdate = d.sas_date GROUP BY 1 ORDER BY 1
"""

VISITORS_BY_TRAVEL_MODE_SQL = """
SELECT i94mode AS travel_mode,
       CASE WHEN i94mode IS NULL THEN NULL WHEN i94mode = 1 THEN 'Air'
            WHEN i94mode = 2 THEN 'Sea' WHEN i94mode = 3 THEN 'Land'
            ELSE 'Not Reported' END AS travel_description,
       count(admnum) AS visitors
FROM arrival_records GROUP BY 1, 2
"""

VISITORS_BY_VISA_AND_STATE_SQL = """
SELECT i94addr AS state_code, count(admnum) AS visitors
FROM arrival_records WHERE i94visa = 3 GROUP BY 1
"""

ARRIVAL_DISTINCT_COUNTS_SQL = """
SELECT 'entdepa,entdepd' AS column_group, count(*) AS distinct_count
FROM (SELECT DISTINCT entdepa, entdepd FROM arrival_records
      WHERE entdepa IS NOT NULL AND entdepd IS NOT NULL)
UNION ALL SELECT 'visatype', count(DISTINCT visatype) FROM arrival_records
UNION ALL SELECT 'i94visa', count(DISTINCT i94visa) FROM arrival_records
UNION ALL SELECT 'admnum', count(DISTINCT admnum) FROM arrival_records
"""

ARRIVAL_REFERENCE_CHECK_SQL = f"""
WITH lk AS ({LOOKUP_ROWS_SQL}),
st AS (SELECT DISTINCT code FROM lk WHERE lookup = 'state' AND code IS NOT NULL),
pt AS (SELECT DISTINCT code FROM lk WHERE lookup = 'port' AND code IS NOT NULL),
ct AS (SELECT DISTINCT TRY_CAST(code AS DOUBLE) AS code FROM lk
       WHERE lookup = 'country' AND TRY_CAST(code AS DOUBLE) IS NOT NULL)
SELECT 'i94addr_state' AS link, count(*) AS checked,
       count(*) FILTER (WHERE st.code IS NULL) AS missing,
       count(DISTINCT a.i94addr) FILTER (WHERE st.code IS NULL) AS missing_values
FROM arrival_records a LEFT JOIN st ON a.i94addr = st.code WHERE a.i94addr IS NOT NULL
UNION ALL
SELECT 'i94port_port', count(*), count(*) FILTER (WHERE pt.code IS NULL),
       count(DISTINCT trim(a.i94port)) FILTER (WHERE pt.code IS NULL)
FROM arrival_records a LEFT JOIN pt ON trim(a.i94port) = pt.code WHERE a.i94port IS NOT NULL
UNION ALL
SELECT 'i94res_country', count(*), count(*) FILTER (WHERE ct.code IS NULL),
       count(DISTINCT a.i94res) FILTER (WHERE ct.code IS NULL)
FROM arrival_records a LEFT JOIN ct ON a.i94res = ct.code WHERE a.i94res IS NOT NULL
"""
