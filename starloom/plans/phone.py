"""Answers over call and text records.

Records are ordered by ``record_no`` (their position in the source file);
nothing here depends on the order rows are read in.  Every answer is an
aggregate with map-side partial aggregation, so the number that places a
large share of all calls is reduced inside each task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.casting import text_to
from starloom.functions.text import phone_prefix
from starloom.functions.time import day_first_time_of_day
from starloom.schemas import IntegerType, LongType, struct
from starloom.session import use_utc
from starloom.sources.tables import read_table
from starloom.sources.text_files import read_headerless_csv

CALL_FIELDS = struct("caller string, callee string, started_at timestamp, seconds bigint")
_DAY = 86_400


def party_numbers(calls: DataFrame, texts: DataFrame) -> DataFrame:
    """Every number appearing in any party column, once per appearance."""
    from_calls = calls.select(F.explode(F.array("caller", "callee")).alias("number"))
    from_texts = texts.select(F.explode(F.array("sender", "receiver")).alias("number"))
    return from_calls.union(from_texts)


def seconds_by_number(calls: DataFrame) -> DataFrame:
    """Seconds credited to caller and callee of each call, summed per number."""
    seconds = text_to("seconds", LongType())
    credited = calls.select(F.explode(F.array("caller", "callee")).alias("number"),
                            seconds.alias("s"))
    return credited.groupBy("number").agg(F.sum("s").cast("bigint").alias("total_seconds"))


def area_prefix(area: str) -> str:
    return f"({area})"


def first_text_last_call_row(texts: DataFrame, calls: DataFrame) -> DataFrame:
    first_text = texts.agg(F.min_by(F.struct("sender", "receiver", "sent_at"), "record_no")
                           .alias("t"))
    last_call = calls.agg(F.max_by(F.struct("caller", "callee", "started_at", "seconds"),
                                   "record_no").alias("c"))
    # Both sides are single-row aggregates; the union and regroup below pair them
    # without a join.
    both = (first_text.select("t", F.lit(None).cast(last_call.schema["c"].dataType).alias("c"))
            .unionByName(last_call.select(
                F.lit(None).cast(first_text.schema["t"].dataType).alias("t"), "c"))
            .agg(F.first("t", ignorenulls=True).alias("t"), F.first("c", ignorenulls=True)
                 .alias("c")))
    return both.select(F.col("t.sender").alias("text_sender"),
                       F.col("t.receiver").alias("text_receiver"),
                       day_first_time_of_day("t.sent_at").alias("text_time"),
                       F.col("c.caller").alias("call_caller"),
                       F.col("c.callee").alias("call_callee"),
                       day_first_time_of_day("c.started_at").alias("call_time"),
                       text_to("c.seconds", IntegerType()).alias("call_seconds"))


# ---------------------------------------------------------------- queries

def _calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "phone_calls")


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "phone_texts")


def first_text_last_call(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parties and time of day of the first text and of the last call, with its length."""
    use_utc(spark)
    return first_text_last_call_row(_texts(spark, tables_dir), _calls(spark, tables_dir))


def distinct_phone_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many different numbers appear anywhere in calls and texts."""
    numbers = party_numbers(_calls(spark, tables_dir), _texts(spark, tables_dir))
    return numbers.distinct().agg(F.count(F.lit(1)).alias("numbers"))


def call_seconds_by_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total call seconds of every number, calls made and answered."""
    return seconds_by_number(_calls(spark, tables_dir))


def longest_talker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number with the most call seconds (ties to the smallest number)."""
    totals = seconds_by_number(_calls(spark, tables_dir))
    return totals.orderBy(F.desc("total_seconds"), F.asc("number")).limit(1)


def codes_called_from_area(spark: SparkSession, tables_dir: str,
                           area: str = "080") -> DataFrame:
    """Sorted area codes and mobile prefixes called from one fixed-line area."""
    calls = _calls(spark, tables_dir).where(F.col("caller").startswith(area_prefix(area)))
    codes = calls.select(phone_prefix("callee").alias("code")).dropna().distinct()
    return codes.orderBy("code")


def local_call_share(spark: SparkSession, tables_dir: str, area: str = "080") -> DataFrame:
    """Percentage of one area's calls that stay inside the area (NULL without calls)."""
    prefix = area_prefix(area)
    calls = _calls(spark, tables_dir).where(F.col("caller").startswith(prefix))
    counts = calls.agg(F.count(F.lit(1)).alias("calls_from_area"),
                       F.count_if(F.col("callee").startswith(prefix)).alias("calls_within_area"))
    share = F.when(F.col("calls_from_area") > 0,
                   F.round(F.col("calls_within_area") * F.lit(100.0)
                           / F.col("calls_from_area"), 2))
    return counts.select("calls_from_area", "calls_within_area", share.alias("share"))


def possible_telemarketers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers that call out but never receive a call and never send or receive a text."""
    calls, texts = _calls(spark, tables_dir), _texts(spark, tables_dir)
    callers = calls.select(F.col("caller").alias("number")).distinct()
    # Deduplicated before the join, so a number that receives a large share of
    # calls or texts is one row per task after partial aggregation.
    others = (calls.select(F.col("callee").alias("number"))
              .union(texts.select(F.explode(F.array("sender", "receiver")).alias("number")))
              .distinct())
    return callers.join(others, "number", "left_anti").orderBy("number")


def peak_calls_by_day(spark: SparkSession, path: str) -> DataFrame:
    """For each day of a headerless call file, the calls begun and the most in progress at once.

    Fields are caller, callee, start (``dd-MM-yyyy HH:mm:ss``, UTC) and
    seconds; one that can't be read fails the job. Calls become changes of the
    number in progress, cut at midnight and summed per second, so that the
    running sum of a day goes over 86,400 rows at most.
    """
    use_utc(spark)
    calls = read_headerless_csv(spark, path, CALL_FIELDS, "dd-MM-yyyy HH:mm:ss")
    missing = F.raise_error(F.lit("a call lacks its start or duration"))
    begin, seconds = F.unix_seconds(F.coalesce("started_at", missing)), F.coalesce("seconds", missing)
    last = F.greatest(begin, begin + seconds - 1)
    spans = calls.select(begin.alias("begin"), (begin + seconds).alias("end"), (seconds > 0).alias("lasts"),
                         F.explode(F.sequence(F.floor(begin / _DAY), F.floor(last / _DAY))).alias("day"))
    midnight = F.col("day") * _DAY
    starts = F.struct(F.greatest("begin", midnight).alias("second"), F.col("lasts").cast("int").alias("change"),
                      (F.col("begin") >= midnight).cast("int").alias("started"))
    ends = F.when(F.col("lasts") & (F.col("end") < midnight + _DAY),
                  F.struct(F.col("end").alias("second"), F.lit(-1).alias("change"), F.lit(0).alias("started")))
    changes = (spans.select("day", F.explode(F.array_compact(F.array(starts, ends))).alias("at")).select("day", "at.*")
               .groupBy("day", "second").agg(F.sum("change").alias("change"), F.sum("started").alias("started")))
    running = F.sum("change").over(Window.partitionBy("day").orderBy("second"))
    days = changes.withColumn("calls", running).groupBy("day").agg(
        F.sum("started").alias("calls_started"), F.max("calls").alias("peak_calls"),
        F.max_by("second", F.struct("calls", -F.col("second"))).alias("second"))
    return days.select(F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "calls_started", "peak_calls",
                       F.when(F.col("peak_calls") > 0, F.timestamp_seconds("second")).alias("peak_at"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (as views of the same names) that state
# what each query returns; the tests compare every query with its statement.

FIRST_TEXT_LAST_CALL_SQL = """
WITH t AS (SELECT * FROM phone_texts ORDER BY record_no LIMIT 1),
c AS (SELECT * FROM phone_calls ORDER BY record_no DESC LIMIT 1)
SELECT t.sender AS text_sender, t.receiver AS text_receiver,
       strftime(strptime(t.sent_at, '%d-%m-%Y %H:%M:%S'), '%H:%M:%S') AS text_time,
       c.caller AS call_caller, c.callee AS call_callee,
       strftime(strptime(c.started_at, '%d-%m-%Y %H:%M:%S'), '%H:%M:%S') AS call_time,
       CAST(c.seconds AS INT) AS call_seconds
FROM t, c
"""

DISTINCT_PHONE_COUNT_SQL = """
SELECT count(DISTINCT n) AS numbers FROM (
  SELECT caller AS n FROM phone_calls UNION ALL SELECT callee FROM phone_calls
  UNION ALL SELECT sender FROM phone_texts UNION ALL SELECT receiver FROM phone_texts)
"""

CALL_SECONDS_BY_NUMBER_SQL = """
SELECT number, CAST(sum(s) AS BIGINT) AS total_seconds FROM (
  SELECT caller AS number, CAST(seconds AS BIGINT) AS s FROM phone_calls
  UNION ALL SELECT callee, CAST(seconds AS BIGINT) FROM phone_calls)
GROUP BY number
"""

LONGEST_TALKER_SQL = f"""
SELECT * FROM ({CALL_SECONDS_BY_NUMBER_SQL}) ORDER BY total_seconds DESC, number LIMIT 1
"""

CODES_CALLED_FROM_AREA_SQL = """
SELECT DISTINCT CASE
         WHEN starts_with(callee, '(') THEN split_part(substr(callee, 2), ')', 1)
         WHEN substr(callee, 1, 1) IN ('7', '8', '9') THEN substr(callee, 1, 4)
         WHEN starts_with(callee, '140') THEN '140' END AS code
FROM phone_calls WHERE starts_with(caller, '(080)') AND code IS NOT NULL
ORDER BY code
"""

LOCAL_CALL_SHARE_SQL = """
SELECT count(*) AS calls_from_area,
       count(*) FILTER (WHERE starts_with(callee, '(080)')) AS calls_within_area,
       CASE WHEN count(*) > 0 THEN round(100.0 * calls_within_area / count(*), 2) END AS share
FROM phone_calls WHERE starts_with(caller, '(080)')
"""

POSSIBLE_TELEMARKETERS_SQL = """
SELECT DISTINCT caller AS number FROM phone_calls
WHERE caller NOT IN (SELECT callee FROM phone_calls)
  AND caller NOT IN (SELECT sender FROM phone_texts)
  AND caller NOT IN (SELECT receiver FROM phone_texts)
ORDER BY number
"""

PEAK_CALLS_BY_DAY_SQL = """
WITH c AS (SELECT strptime(started_at, '%d-%m-%Y %H:%M:%S') AS s, s + to_seconds(CAST(seconds AS INT)) AS e FROM phone_calls),
d AS (SELECT s, e, unnest(generate_series(date_trunc('day', s), greatest(s, e - INTERVAL 1 SECOND), INTERVAL 1 DAY)) AS day FROM c),
m AS (SELECT DISTINCT day, greatest(s, day) AS moment FROM d),
n AS (SELECT m.day, m.moment, count(d.s) AS calls FROM m LEFT JOIN d ON d.day = m.day AND d.s <= m.moment AND m.moment < d.e GROUP BY ALL),
p AS (SELECT day, max(calls) AS peak_calls, arg_max(moment, ROW(calls, -epoch(moment))) AS moment FROM n GROUP BY day)
SELECT CAST(day AS DATE) AS day, (SELECT count(*) FROM c WHERE date_trunc('day', s) = p.day) AS calls_started,
       peak_calls, CASE WHEN peak_calls > 0 THEN moment END AS peak_at
FROM p
"""
