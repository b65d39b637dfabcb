"""Keys, required columns and references that the warehouse declares but doesn't enforce."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.quality import missing_references, shared_values
from starloom.plans.music import KEY, play_key, song_key
from starloom.session import use_utc, work_dir
from starloom.sinks.files import write_parquet
from starloom.sources.tables import read_table

UNIQUE = (("users", "userId"), ("songs", "song_id"), ("artists", "artist_id"), ("time", "start_time"))
REQUIRED = (("songs", "title"), ("artists", "artist_name"), ("songplays", "user_id"))
#: A column of the plays, and the table and column that it refers to.
REFERENCES = (("start_time", "time", "start_time"), ("user_id", "users", "userId"), ("song_id", "songs", "song_id"),
              ("artist_id", "artists", "artist_id"))


def warehouse_tables(log: DataFrame, catalog: DataFrame, new_log: DataFrame) -> dict[str, DataFrame]:
    """The dimensions as last refreshed, and the plays of log lines that came since."""
    start = F.expr("ts div 1000").alias("start_time")
    songs = catalog.select(*song_key("normalized"), "song_id", "artist_id")
    return {
        "users": log.where("userId IS NOT NULL").select("userId", "firstName", "gender", "lastName", "level").distinct(),
        "time": log.select(start).distinct(),
        "songs": catalog.select("song_id", "title", "artist_id", "duration", "year").distinct(),
        "artists": catalog.select("artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude").distinct(),
        "songplays": new_log.select(*play_key("normalized"), start, F.col("userId").alias("user_id")).join(songs, KEY)
        .select("start_time", "user_id", "song_id", "artist_id"),
    }


def check_constraints(spark: SparkSession, tables: dict[str, DataFrame], out: str) -> DataFrame:
    """One row for each constraint: the rows it was ``checked`` on and how many are ``broken``.

    The tables are stored under ``out``, and so is ``broken_values``: every value
    that breaks a rule, as text, with the number of its rows.
    """
    for name, table in tables.items():
        write_parquet(table, f"{out}/{name}")
    stored = {name: spark.read.schema(table.schema).parquet(f"{out}/{name}") for name, table in tables.items()}
    broken = [(t, c, "unique", shared_values(stored[t], c)) for t, c in UNIQUE]
    broken += [(t, c, "not null", stored[t].where(F.col(c).isNull()).groupBy(F.col(c).alias("value")).agg(F.count("*").alias("rows")))
               for t, c in REQUIRED]
    broken += [("songplays", c, "reference", missing_references(stored["songplays"], c, stored[t], key)) for c, t, key in REFERENCES]
    rule = ["table_name", "column_name", "rule"]
    write_parquet(reduce(DataFrame.unionByName, (
        values.select(*(F.lit(x).alias(n) for x, n in zip((t, c, r), rule, strict=True)), F.col("value").cast("string"), "rows")
        for t, c, r, values in broken)), f"{out}/broken_values")
    # References are checked on the rows that have a value.
    checked = [stored[t].agg(F.count(c if r == "reference" else "*").alias("checked"))
               .select(*(F.lit(x).alias(n) for x, n in zip((t, c, r), rule, strict=True)), "checked") for t, c, r, _ in broken]
    counts = spark.read.parquet(f"{out}/broken_values").groupBy(*rule).agg(F.sum("rows").alias("broken"))
    return (reduce(DataFrame.unionByName, checked).join(counts, rule, "left")
            .select(*rule, "checked", F.coalesce("broken", F.lit(0)).alias("broken")))


def warehouse_constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which declared constraints break when new plays arrive before the dimensions are refreshed."""
    use_utc(spark)
    log, catalog, new_log = (read_table(spark, tables_dir, t) for t in ("listen_events", "song_records", "log_redelivery"))
    return check_constraints(spark, warehouse_tables(log, catalog, new_log), work_dir(spark, "constraints", tables_dir))


WAREHOUSE_CONSTRAINT_CHECK_SQL = """
WITH users AS (SELECT DISTINCT userId, firstName, gender, lastName, level FROM listen_events WHERE userId IS NOT NULL),
time AS (SELECT DISTINCT ts // 1000 AS start_time FROM listen_events),
songs AS (SELECT DISTINCT song_id, title, artist_id, duration, year FROM song_records),
artists AS (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_records),
songplays AS (SELECT ts // 1000 AS start_time, userId AS user_id, song_id, artist_id FROM log_redelivery JOIN song_records
  ON upper(trim(artist)) = upper(trim(artist_name)) AND upper(trim(song)) = upper(trim(title)) AND length = duration),
u AS (SELECT 'users' AS table_name, 'userId' AS column_name, count(*) AS n FROM users GROUP BY userId
  UNION ALL SELECT 'songs', 'song_id', count(*) FROM songs GROUP BY song_id
  UNION ALL SELECT 'artists', 'artist_id', count(*) FROM artists GROUP BY artist_id
  UNION ALL SELECT 'time', 'start_time', count(*) FROM time GROUP BY start_time)
SELECT table_name, column_name, 'unique' AS rule, CAST(sum(n) AS BIGINT) AS checked, CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS broken
FROM u GROUP BY 1, 2
UNION ALL SELECT 'songs', 'title', 'not null', count(*), count(*) - count(title) FROM songs
UNION ALL SELECT 'artists', 'artist_name', 'not null', count(*), count(*) - count(artist_name) FROM artists
UNION ALL SELECT 'songplays', 'user_id', 'not null', count(*), count(*) - count(user_id) FROM songplays
UNION ALL SELECT 'songplays', 'start_time', 'reference', count(start_time), count(*) FILTER (WHERE start_time NOT IN (SELECT start_time FROM time)) FROM songplays
UNION ALL SELECT 'songplays', 'user_id', 'reference', count(user_id), count(*) FILTER (WHERE user_id NOT IN (SELECT userId FROM users)) FROM songplays
UNION ALL SELECT 'songplays', 'song_id', 'reference', count(song_id), count(*) FILTER (WHERE song_id NOT IN (SELECT song_id FROM songs)) FROM songplays
UNION ALL SELECT 'songplays', 'artist_id', 'reference', count(artist_id), count(*) FILTER (WHERE artist_id NOT IN (SELECT artist_id FROM artists)) FROM songplays
"""
