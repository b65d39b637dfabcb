"""The incremental jobs: hourly log staging, hourly star refresh, session table upkeep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas
from starloom.operators.quality import check_not_null, raise_on_failures
from starloom.functions.time import epoch_ms_to_timestamp
from starloom.plans import events, music
from starloom.session import use_utc, work_dir
from starloom.sources.tables import read_parquet, read_table, table_glob
from starloom.streaming.incremental import (BATCH_COLUMN, compact_changes, file_stream, input_version,
                                            latest_rows, read_changes, run_batches, stage_incrementally,
                                            write_batch_partition)

#: Files that one batch of a scheduled run takes at most.
FILES_PER_BATCH = 1000
#: Batches of changes that are read one by one before they are compacted.
COMPACTED_AFTER = 20

SESSION_KEY = ["session_id", "item_in_session"]


# ---------------------------------------------------------------- log staging

def stage_log(spark: SparkSession, source: str, out: str, fmt: str = "parquet",
              pattern: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append newly landed log files to the typed staging table; returns the whole table.

    The source is read with the declared log schema (no inference) and only
    the 18 log columns are staged.
    """
    schema = schemas.RAW_TABLES["listen_events"] if fmt == "parquet" else schemas.LOG_FIELDS
    stream = file_stream(spark, source, schema, fmt, pattern, max_files_per_trigger)
    stage_incrementally(stream.select(*music.LOG_COLUMNS), f"{out}/staging_events",
                        f"{out}/_checkpoints/staging_events")
    return read_parquet(spark, f"{out}/staging_events", schemas.LOG_FIELDS)


# ---------------------------------------------------------------- session table

def maintain_session_items(spark: SparkSession, source: str, out: str,
                           pattern: str | None = None,
                           max_files_per_trigger: int | None = None,
                           compacted_after: int = COMPACTED_AFTER) -> DataFrame:
    """Keep the (session, item) query table current as daily event files land.

    Each batch parses its lines, keeps rows with an artist, reduces them to
    the latest row per key and stores that as the batch's change set.  The
    table is every key's latest change, by (file name, line number), so the
    result does not depend on how files were split into batches.  Once
    ``compacted_after`` batches have gathered, they are compacted.
    """
    stream = file_stream(spark, source, schemas.RAW_TABLES["event_csv_lines"],
                         pattern=pattern, max_files_per_trigger=max_files_per_trigger)
    changes = f"{out}/session_items_changes"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        typed = events.typed_kept_rows(batch).dropna(subset=SESSION_KEY)
        latest = latest_rows(typed, SESSION_KEY, events.ORDER,
                             ["artist", "song", "length", *events.ORDER])
        write_batch_partition(latest, changes, batch_id)

    run_batches(stream, upsert, f"{out}/_checkpoints/session_items")
    compact_changes(spark, changes, SESSION_KEY, events.ORDER, compacted_after)
    return session_items_table(spark, changes)


def session_items_table(spark: SparkSession, changes: str) -> DataFrame:
    return latest_rows(read_changes(spark, changes), SESSION_KEY, events.ORDER, ["artist", "song", "length"]).select(
        F.col("session_id").cast("bigint"), F.col("item_in_session").cast("int"),
        "artist", "song", F.col("length").cast("double"))


# ---------------------------------------------------------------- hourly star

def hourly_dimension_checks(users: DataFrame, songs: DataFrame, artists: DataFrame,
                            time: DataFrame) -> DataFrame:
    """The hourly load's four NULL-key checks, each expecting 0."""
    return check_not_null([("users", users, "user_id"), ("songs", songs, "song_id"),
                           ("artists", artists, "artist_id"), ("time", time, "start_time")])


def refresh_star(spark: SparkSession, source: str, catalog: DataFrame, out: str,
                 pattern: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Refresh the listening star as log files land; returns the whole play fact.

    Once per run, songs and artists are replaced from the catalog.  Each batch
    first stages its log lines, as a partition of its own.  From there, plays
    are matched to the catalog (exact text, whole-second durations) with an MD5
    play key, and users, times and plays are stored as the batch's partition.  The dimensions' key columns are checked first: a
    NULL key fails the run and leaves the stored tables as they were.
    """
    raise_on_failures(check_not_null([("songs", catalog, "song_id"),
                                      ("artists", catalog, "artist_id")]))
    music.songs_distinct_rows(catalog).write.mode("overwrite").parquet(f"{out}/songs")
    music.artists_distinct_rows(catalog).write.mode("overwrite").parquet(f"{out}/artists")
    stream = file_stream(spark, source, schemas.RAW_TABLES["listen_events"],
                         pattern=pattern, max_files_per_trigger=max_files_per_trigger)
    staged = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.LOG_FIELDS)

    def load(landed: DataFrame, batch_id: int) -> None:
        write_batch_partition(landed.select(*music.LOG_COLUMNS), f"{out}/staging_events", batch_id)
        batch = (spark.read.schema(f"{staged}, {BATCH_COLUMN} bigint").parquet(f"{out}/staging_events")
                 .where(F.col(BATCH_COLUMN) == batch_id))
        played = music.plays(batch)
        users = music.users_distinct_rows(played)
        raise_on_failures(check_not_null([
            ("users", users, "user_id"),
            ("time", played.select(epoch_ms_to_timestamp("ts", False).alias("start_time")),
             "start_time")]))
        write_batch_partition(music.hourly_songplays(batch, catalog), f"{out}/songplays", batch_id)
        write_batch_partition(users, f"{out}/users", batch_id)
        # The times come from the stored plays, so that plays meet the catalog once.
        fact = spark.read.parquet(f"{out}/songplays").where(F.col(BATCH_COLUMN) == batch_id)
        write_batch_partition(music.time_rows_from_fact(fact), f"{out}/time", batch_id)

    run_batches(stream, load, f"{out}/_checkpoints/hourly_star")
    return spark.read.parquet(f"{out}/songplays").drop(BATCH_COLUMN)


# ---------------------------------------------------------------- queries

def hourly_event_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed log lines appended to the typed staging table, each line once across reruns."""
    use_utc(spark)
    source = table_glob(tables_dir, "listen_events")
    out = input_version(spark, source, work_dir(spark, "hourly_staging", tables_dir))
    return stage_log(spark, source, out, max_files_per_trigger=FILES_PER_BATCH)


def session_tables_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The (session, item) query table maintained incrementally from landed event files."""
    use_utc(spark)
    source = table_glob(tables_dir, "event_csv_lines")
    out = input_version(spark, source, work_dir(spark, "session_stream", tables_dir))
    return maintain_session_items(spark, source, out, max_files_per_trigger=FILES_PER_BATCH)


def hourly_star_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listening star refreshed as log files land; returns the final play fact."""
    use_utc(spark)
    source = table_glob(tables_dir, "listen_events")
    out = input_version(spark, source, work_dir(spark, "hourly_star", tables_dir))
    catalog = read_table(spark, tables_dir, "song_records")
    return refresh_star(spark, source, catalog, out, max_files_per_trigger=FILES_PER_BATCH)


def star_quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly load's NULL-key checks over its dimensions; fails the run on a miss."""
    use_utc(spark)
    log = read_table(spark, tables_dir, "listen_events")
    catalog = read_table(spark, tables_dir, "song_records")
    report = hourly_dimension_checks(
        music.users_distinct_rows(music.plays(log)), music.songs_distinct_rows(catalog),
        music.artists_distinct_rows(catalog),
        music.plays(log).select(epoch_ms_to_timestamp("ts", False).alias("start_time")))
    return raise_on_failures(report)


STAR_QUALITY_GATE_SQL = """
WITH c AS (
  SELECT 'users_user_id_null' AS "check", 'users' AS "table", count(*) AS observed
  FROM (SELECT DISTINCT userId, firstName, lastName, gender, level FROM listen_events
        WHERE page = 'NextSong') WHERE userId IS NULL
  UNION ALL
  SELECT 'songs_song_id_null', 'songs', count(*) FROM song_records WHERE song_id IS NULL
  UNION ALL
  SELECT 'artists_artist_id_null', 'artists', count(*) FROM song_records WHERE artist_id IS NULL
  UNION ALL
  SELECT 'time_start_time_null', 'time', count(*) FROM listen_events
  WHERE page = 'NextSong' AND ts IS NULL)
SELECT "check", "table", observed, CAST(0 AS BIGINT) AS expected, observed = 0 AS passed FROM c
"""

HOURLY_EVENT_STAGING_SQL = """
SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method,
       page, registration, sessionId, song, status, ts, userAgent, userId
FROM listen_events
"""
