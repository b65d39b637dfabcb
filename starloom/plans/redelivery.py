"""Second deliveries of log files: what they change, and loading again only the hours that they correct."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.music import FILE_ORDER, LOG_COLUMNS, hourly_songplays, plays
from starloom.session import use_utc, work_dir
from starloom.sinks.files import write_parquet
from starloom.sources.tables import read_table


def line_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Lines that a delivery adds, removes or changes in the files that it holds, and the columns that change.

    Copies of a line count once. Values are compared exactly, and NULL equals only NULL.
    """
    files = after.select("file_path").distinct()
    old = before.join(files, "file_path", "left_semi").dropDuplicates(FILE_ORDER).select(*FILE_ORDER, F.struct(*LOG_COLUMNS).alias("old"))
    new = after.dropDuplicates(FILE_ORDER).select(*FILE_ORDER, F.struct(*LOG_COLUMNS).alias("new"))
    differing = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in sorted(LOG_COLUMNS))))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(differing) > 0, "changed")
    found = old.join(new, FILE_ORDER, "full").select(*FILE_ORDER, change.alias("change"), differing.alias("fields"))
    return found.where("change IS NOT NULL").withColumn("fields", F.when(F.col("change") == "changed", F.col("fields")))


def _hour(ts: Column) -> Column:
    return F.floor(ts / 3_600_000)


def changed_hours(before: DataFrame, after: DataFrame) -> DataFrame:
    """Hours in which two sets of log lines don't hold the same plays, counting repeated ones."""
    both = plays(before).select(*LOG_COLUMNS, F.lit(-1).alias("times")).unionByName(plays(after).select(*LOG_COLUMNS, F.lit(1).alias("times")))
    return (both.groupBy(*LOG_COLUMNS).agg(F.sum("times").alias("times")).where("times <> 0")
            .select(_hour(F.col("ts")).alias("hour")).distinct())


def load_plays(log: DataFrame, catalog: DataFrame, out: str, run: int) -> None:
    """Store the plays of a run as its own partition of the fact."""
    write_parquet(hourly_songplays(log, catalog).drop("songplay_id"), f"{out}/songplays/run={run}")


def reload_corrected_hours(spark: SparkSession, log: DataFrame, redelivery: DataFrame, catalog: DataFrame, out: str) -> DataFrame:
    """Replace files of ``log`` by those of a second delivery, and load the hours anew whose plays differ.

    The fact keeps the plays of the first run, and the second run adds a
    partition with all plays of the changed hours. Those hours are recorded, and
    readers leave out the first run's plays of them. A repeated second
    delivery writes the same partition again.
    """
    files = redelivery.select("file_path").distinct()
    # Files that come once are the same before and after.
    hours = changed_hours(log.join(files, "file_path", "left_semi"), redelivery)
    write_parquet(hours, f"{out}/reloaded_hours")
    hours = spark.read.schema("hour bigint").parquet(f"{out}/reloaded_hours")
    now = log.join(files, "file_path", "left_anti").select(*LOG_COLUMNS).unionByName(redelivery.select(*LOG_COLUMNS))
    load_plays(now.withColumn("hour", _hour(F.col("ts"))).join(hours, "hour", "left_semi"), catalog, out, 2)
    return current_plays(spark, out)


def current_plays(spark: SparkSession, out: str) -> DataFrame:
    """The plays that hold now, with the run that loaded them."""
    first, second = (spark.read.parquet(f"{out}/songplays/run={run}").select(F.lit(run).alias("run"), "*") for run in (1, 2))
    hours = spark.read.schema("hour bigint").parquet(f"{out}/reloaded_hours")
    kept = first.withColumn("hour", _hour(F.unix_millis("start_time"))).join(hours, "hour", "left_anti").drop("hour")
    return kept.unionByName(second)


def log_redelivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the second delivery of log files would change, line by line and field by field."""
    return line_changes(read_table(spark, tables_dir, "listen_events"), read_table(spark, tables_dir, "log_redelivery"))


def corrected_hours_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The play fact after a second delivery of log files, of which only the corrected hours are loaded again."""
    use_utc(spark)
    log, redelivery, catalog = (read_table(spark, tables_dir, t) for t in ("listen_events", "log_redelivery", "song_records"))
    out = work_dir(spark, "corrected_hours", tables_dir)
    load_plays(log, catalog, out, 1)
    return reload_corrected_hours(spark, log, redelivery, catalog, out)


_LINE = "{artist: artist, auth: auth, firstName: firstName, gender: gender, itemInSession: itemInSession, lastName: lastName, " \
        "length: length, level: level, location: location, method: method, page: page, registration: registration, " \
        "sessionId: sessionId, song: song, status: status, ts: ts, userAgent: userAgent, userId: userId}"

LOG_REDELIVERY_CHANGES_SQL = f"""
WITH o AS (SELECT DISTINCT file_path, line_no, {_LINE} AS x FROM listen_events WHERE file_path IN (SELECT file_path FROM log_redelivery)),
n AS (SELECT DISTINCT file_path, line_no, {_LINE} AS y FROM log_redelivery),
j AS (SELECT file_path, line_no, x, y, list_sort(list_filter([{", ".join(
    f"CASE WHEN x.{c} IS DISTINCT FROM y.{c} THEN '{c}' END" for c in LOG_COLUMNS)}], lambda f: f IS NOT NULL)) AS fields
  FROM o FULL JOIN n USING (file_path, line_no))
SELECT file_path, line_no, CASE WHEN x IS NULL THEN 'added' WHEN y IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN fields END AS fields
FROM j WHERE x IS NULL OR y IS NULL OR len(fields) > 0
"""

CORRECTED_HOURS_RERUN_SQL = f"""
WITH a AS (SELECT ts // 3600000 AS hour, {_LINE} AS x, count(*) AS n FROM listen_events WHERE page = 'NextSong' GROUP BY ALL),
now AS (SELECT * FROM log_redelivery UNION ALL SELECT * FROM listen_events WHERE file_path NOT IN (SELECT file_path FROM log_redelivery)),
b AS (SELECT ts // 3600000 AS hour, {_LINE} AS x, count(*) AS n FROM now WHERE page = 'NextSong' GROUP BY ALL),
h AS (SELECT DISTINCT hour FROM ((SELECT * FROM a EXCEPT SELECT * FROM b) UNION ALL (SELECT * FROM b EXCEPT SELECT * FROM a)))
SELECT CASE WHEN ts // 3600000 IN (SELECT hour FROM h) THEN 2 ELSE 1 END AS run, make_timestamp(ts // 1000 * 1000000) AS start_time,
       userId AS user_id, level, song_id, artist_id, sessionId AS session_id, location, userAgent AS user_agent
FROM now LEFT JOIN song_records s ON s.title = song AND s.artist_name = artist AND round(s.duration) = round(length)
WHERE page = 'NextSong'
"""
