"""How many visitors stay in each state from day to day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.time import sas_days_to_date
from starloom.session import use_utc
from starloom.sources.tables import read_table


def visitors_present_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals, departures and visitors present for each state and day with anyone there.

    A visitor is there from the day of arrival to that of departure. Without a
    departure day, or with one before the arrival, they count on the day of
    arrival only. Stays aren't spread over their days: each adds one visitor on its
    first day and takes one away after its last, and these few sums per state and
    day are then added up.
    """
    use_utc(spark)
    known = F.coalesce(F.col("left") >= F.col("came"), F.lit(False))
    stays = read_table(spark, tables_dir, "arrival_records").select(
        F.col("i94addr").alias("state"), sas_days_to_date("arrdate").alias("came"), sas_days_to_date("depdate").alias("left"))
    last = F.when(known, F.col("left")).otherwise(F.col("came"))

    def event(day, arrivals, departures, change):
        return F.struct(day.alias("day"), arrivals.alias("arrivals"), departures.alias("departures"), change.alias("change"))

    none, one = F.lit(0), F.lit(1)
    events = stays.select("state", F.inline(F.array(
        event(F.col("came"), one, none, one), event(last, none, known.cast("int"), none), event(F.date_add(last, 1), none, none, F.lit(-1)))))
    days = events.groupBy("state", "day").agg(*(F.sum(c).alias(c) for c in ("arrivals", "departures", "change")))
    in_order = Window.partitionBy("state").orderBy("day")
    levels = days.withColumns({"present": F.sum("change").over(in_order), "next": F.lead("day").over(in_order)}).where("present > 0")
    spread = levels.select("state", F.col("day").alias("first"), "arrivals", "departures", "present",
                           F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"))
    return spread.select("state", "day", *(F.when(F.col("day") == F.col("first"), F.col(c)).otherwise(0).alias(c) for c in ("arrivals", "departures")),
                         "present")


VISITORS_PRESENT_BY_DAY_SQL = """
WITH s AS (SELECT i94addr AS state, DATE '1960-01-01' + CAST(floor(arrdate) AS INT) AS came,
                  DATE '1960-01-01' + CAST(floor(depdate) AS INT) AS gone FROM arrival_records),
k AS (SELECT state, came, gone >= came IS TRUE AS known, CASE WHEN gone >= came THEN gone ELSE came END AS last FROM s),
d AS (SELECT state, came, known, last, CAST(unnest(range(came, last + 1, INTERVAL 1 DAY)) AS DATE) AS day FROM k)
SELECT state, day, count(*) FILTER (WHERE day = came) AS arrivals, count(*) FILTER (WHERE known AND day = last) AS departures, count(*) AS present
FROM d GROUP BY ALL
"""
