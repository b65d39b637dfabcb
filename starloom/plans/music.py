"""The listening star: song catalog and activity log to plays, users, songs, artists and time.

Four loading styles of the same star are supported, and they deliberately
return different rows:

* lake      - plays joined to songs on normalised text, exact duplicates removed,
              stored as Parquet folders partitioned by date.
* row-store - one row per play with ids looked up in first-seen dimensions,
              serial play ids, upserted users.
* warehouse - every staged log row joined on normalised text, duplicates kept,
              identity keys, whole-second timestamps.
* hourly    - plays left-joined on exact text and whole-second durations, with
              an MD5 play key (see :mod:`starloom.streaming.jobs`).

Joins between plays and songs are equi-joins on the song key.  The catalog
grows with the data, so no side is broadcast by hint: adaptive execution picks
a broadcast only when the measured side is small, and splits the partitions of
a few very popular songs (skew join) otherwise.  Counting reports aggregate
plays per song key before joining, which removes the skew altogether.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom import schemas
from starloom.functions.text import hash_key, normalize_text, truncate_utf8
from starloom.functions.time import (calendar_parts, epoch_ms_to_seconds, epoch_ms_to_timestamp,
                                     weekday_name, weekday_number)
from starloom.operators.keyed import first_per_key, last_per_key, surrogate_key
from starloom.session import checkpoint_root, session_conf, use_utc, work_dir
from starloom.sinks.files import report_loaded, write_many_folders, write_parquet
from starloom.sources.tables import read_parquet, read_table
from starloom.sources.text_files import (SMALL_FILES, read_json_by_paths, read_json_lines_numbered, read_json_period,
                                         read_json_tree, tree_parts)

NEXT_SONG = "NextSong"
FILE_ORDER = ["file_path", "line_no"]
LOG_COLUMNS = [f.name for f in schemas.LOG_FIELDS.fields]

# Play columns copied into every fact, as (log column, fact column).
PLAY_ATTRIBUTES = [("userId", "user_id"), ("level", "level"), ("sessionId", "session_id"),
                   ("location", "location"), ("userAgent", "user_agent")]


def _attrs() -> list[Column]:
    return [F.col(src).alias(dst) for src, dst in PLAY_ATTRIBUTES]


def plays(log: DataFrame) -> DataFrame:
    """Rows of the activity log that are song plays."""
    return log.where(F.col("page") == F.lit(NEXT_SONG))


# ---------------------------------------------------------------- song keys

def play_key(rule: str) -> list[Column]:
    """The (artist, title, duration) key of a play under a matching rule."""
    return _key(rule, "artist", "song", "length")


def song_key(rule: str) -> list[Column]:
    """The (artist, title, duration) key of a catalog record under a matching rule."""
    return _key(rule, "artist_name", "title", "duration")


def _key(rule: str, artist: str, title: str, duration: str) -> list[Column]:
    if rule == "normalized":
        cols = [normalize_text(artist), normalize_text(title), F.col(duration)]
    elif rule == "exact":
        cols = [F.col(artist), F.col(title), F.col(duration)]
    elif rule == "rounded":
        cols = [F.col(artist), F.col(title), F.round(F.col(duration), 0)]
    else:
        raise ValueError(f"unknown matching rule {rule!r}")
    return [c.alias(n) for c, n in zip(cols, ["_k_artist", "_k_title", "_k_duration"])]


KEY = ["_k_artist", "_k_title", "_k_duration"]
MATCH_RULES = ("exact", "normalized", "rounded")


# ---------------------------------------------------------------- dimensions

def song_rows(catalog: DataFrame) -> DataFrame:
    return catalog.select("song_id", "title", "artist_id", "year", "duration")


def songs_distinct_rows(catalog: DataFrame) -> DataFrame:
    return song_rows(catalog).distinct()


def artist_rows(catalog: DataFrame) -> DataFrame:
    return catalog.select("artist_id", "artist_name", "artist_location", "artist_latitude",
                          "artist_longitude")


def artists_distinct_rows(catalog: DataFrame) -> DataFrame:
    return artist_rows(catalog).distinct()


def first_records(catalog: DataFrame) -> DataFrame:
    """The first record of each song file (later records of a file are ignored)."""
    return catalog.where(F.col("line_no") == 1)


def songs_first_seen_rows(catalog: DataFrame) -> DataFrame:
    return first_per_key(first_records(catalog), ["song_id"], FILE_ORDER,
                         keep=["title", "artist_id", "year", "duration"])


def artists_first_seen_rows(catalog: DataFrame) -> DataFrame:
    return first_per_key(first_records(catalog), ["artist_id"], FILE_ORDER,
                         keep=["artist_name", "artist_location", "artist_latitude",
                               "artist_longitude"])


def user_rows(log: DataFrame) -> DataFrame:
    return log.select(F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                      F.col("lastName").alias("last_name"), "gender", "level")


def users_distinct_rows(log: DataFrame) -> DataFrame:
    return user_rows(log).distinct()


def users_upserted_rows(log: DataFrame) -> DataFrame:
    """Users as file-wise inserts where a conflicting insert turns a stored paid user free.

    Each file contributes its distinct user tuples, placed at their first
    line.  Per user, the first insert in (file, line) order holds every
    column; a stored ``paid`` level becomes ``free`` when any insert follows.
    """
    tuples = ["userId", "firstName", "lastName", "gender", "level"]
    inserts = (plays(log).where(F.col("userId").isNotNull())
               .groupBy("file_path", *tuples).agg(F.min("line_no").alias("line_no")))
    per_user = (inserts.groupBy("userId")
                .agg(F.min_by(F.struct("firstName", "lastName", "gender", "level"),
                              F.struct(*FILE_ORDER)).alias("_first"),
                     F.count(F.lit(1)).alias("_inserts")))
    level = (F.when((F.col("_inserts") > 1) & (F.col("_first.level") == "paid"), F.lit("free"))
             .otherwise(F.col("_first.level")))
    return per_user.select(F.col("userId").alias("user_id"),
                           F.col("_first.firstName").alias("first_name"),
                           F.col("_first.lastName").alias("last_name"),
                           F.col("_first.gender").alias("gender"), level.alias("level"))


def users_latest_rows(log: DataFrame) -> DataFrame:
    """One row per user from the last arriving log row (later rows replace earlier ones)."""
    latest = last_per_key(log.where(F.col("userId").isNotNull()), ["userId"], FILE_ORDER,
                          keep=["firstName", "lastName", "gender", "level"])
    return user_rows(latest)


def time_rows(log: DataFrame, style: str) -> DataFrame:
    """Distinct play or event times with calendar parts.

    ``named``: second as text with an English weekday (lake);
    ``numbered``: whole-second timestamp with weekday 0-6 as text (warehouse);
    ``millis``: millisecond timestamp with an English weekday (row-store).
    """
    if style == "named":
        secs = log.select(epoch_ms_to_timestamp("ts", keep_millis=False).alias("_t")).distinct()
        start = F.date_format("_t", "yyyy-MM-dd HH:mm:ss")
        weekday = weekday_name("_t")
    elif style == "numbered":
        secs = log.select(epoch_ms_to_timestamp("ts", keep_millis=False).alias("_t")).distinct()
        start, weekday = F.col("_t"), weekday_number("_t")
    elif style == "millis":
        secs = log.select(epoch_ms_to_timestamp("ts").alias("_t")).distinct()
        start, weekday = F.col("_t"), weekday_name("_t")
    else:
        raise ValueError(f"unknown time style {style!r}")
    parts = calendar_parts("_t")
    return secs.select(start.alias("start_time"), *[parts[p].alias(p) for p in
                       ("hour", "day", "week", "month", "year")], weekday.alias("weekday"))


def time_rows_from_fact(fact: DataFrame) -> DataFrame:
    """The hourly load's time rows: one per play start (not distinct), weekday 0-6 as text."""
    parts = calendar_parts("start_time")
    return fact.select("start_time", *[parts[p].alias(p) for p in ("hour", "day", "week")],
                       parts["month"].cast("string").alias("month"), parts["year"].alias("year"),
                       weekday_number("start_time").alias("weekday"))


# ---------------------------------------------------------------- facts

def lake_songplays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays matched to songs on normalised artist and title and exact duration, deduplicated."""
    songs = catalog.select(*song_key("normalized"), "song_id", "artist_id").distinct()
    matched = plays(log).select(*play_key("normalized"), epoch_ms_to_seconds("ts").alias("_s"), *_attrs())
    # Repeats are told by the second's number; its text and calendar parts would only widen the rows that move.
    rows = matched.join(songs, KEY, "inner").drop(*KEY).distinct()
    start = F.timestamp_seconds("_s")
    return rows.select(F.date_format(start, "yyyy-MM-dd HH:mm:ss").alias("start_time"), "user_id", "level", "song_id", "artist_id",
                       "session_id", "location", "user_agent", F.year(start).alias("year"), F.month(start).alias("month"))


def warehouse_songplays(staged_log: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Every staged log row joined to every matching staged song; duplicates kept.

    ``songplay_id`` is a distinct non-negative identity per row.
    """
    songs = staged_songs.select(*song_key("normalized"), "song_id", "artist_id")
    rows = staged_log.select(*play_key("normalized"), "ts", *[s for s, _ in PLAY_ATTRIBUTES])
    joined = rows.join(songs, KEY, "inner")
    return joined.select(F.monotonically_increasing_id().alias("songplay_id"),
                         epoch_ms_to_timestamp("ts", keep_millis=False).alias("start_time"),
                         F.col("userId").alias("user_id"), "level", "song_id", "artist_id",
                         F.col("sessionId").alias("session_id"), "location",
                         F.col("userAgent").alias("user_agent"))


def song_lookup(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """One pair of song and artist id for each title, duration and stored artist name."""
    named = songs.join(artists.select("artist_id", "artist_name"), "artist_id", "inner").select(
        F.col("artist_name").alias("_k_artist"), F.col("title").alias("_k_title"),
        F.col("duration").alias("_k_duration"), "song_id", "artist_id")
    return named.groupBy(*KEY).agg(F.min_by(F.struct("song_id", "artist_id"), F.col("song_id")).alias("_ids"))


def rowstore_songplays(log: DataFrame, lookup: DataFrame) -> DataFrame:
    """Exactly one row per play, ids taken from :func:`song_lookup`.

    The lookup has one row per key, so the join never multiplies plays. It
    should be a stored table: the join can then split a song that holds much of
    the plays. Plays are numbered 1, 2, … in (file, line) order.
    """
    rows = plays(log).select(*play_key("exact"), *FILE_ORDER,
                             *[s for s, _ in PLAY_ATTRIBUTES])
    joined = rows.join(lookup, KEY, "left")
    numbered = surrogate_key(joined, FILE_ORDER, name="songplay_id", start=1,
                             range_of="file_path")
    return numbered.select("songplay_id", F.col("userId").alias("user_id"), "level",
                           F.col("_ids.song_id").alias("song_id"),
                           F.col("_ids.artist_id").alias("artist_id"),
                           F.col("sessionId").alias("session_id"), "location",
                           F.col("userAgent").alias("user_agent"))


def hourly_songplays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every play, left-joined on exact text and whole-second durations, with an MD5 key.

    Durations are compared after rounding both sides to whole seconds, halves
    away from zero, as a ``numeric(18,0)`` column would store them.
    """
    songs = catalog.select(*song_key("rounded"), "song_id", "artist_id")
    rows = plays(log).select(*play_key("rounded"), "ts", *[s for s, _ in PLAY_ATTRIBUTES])
    start = epoch_ms_to_timestamp("ts", keep_millis=False)
    joined = rows.join(songs, KEY, "left")
    return joined.select(hash_key("sessionId", start).alias("songplay_id"),
                         start.alias("start_time"), F.col("userId").alias("user_id"), "level",
                         "song_id", "artist_id", F.col("sessionId").alias("session_id"),
                         "location", F.col("userAgent").alias("user_agent"))


# ---------------------------------------------------------------- staging

def staged_log(log: DataFrame) -> DataFrame:
    """Staging form of the log: the 18 typed log columns, text cut to 256 bytes."""
    return _truncate_text(log.select(*LOG_COLUMNS), schemas.LOG_FIELDS)


def staged_songs(catalog: DataFrame) -> DataFrame:
    """Staging form of the catalog: the ten typed song columns, text cut to 256 bytes."""
    return _truncate_text(catalog.select(*[f.name for f in schemas.SONG_FIELDS.fields]),
                          schemas.SONG_FIELDS)


def _truncate_text(df: DataFrame, schema) -> DataFrame:
    return df.select(*[truncate_utf8(f.name).alias(f.name)
                       if isinstance(f.dataType, schemas.StringType) else F.col(f.name)
                       for f in schema.fields])


# Staging columns in order, each with the JSON path that fills it.
LOG_JSON_PATHS = [(name, f"$.{name}") for name in LOG_COLUMNS]


def stage_log_by_paths(json_lines: DataFrame) -> DataFrame:
    """Stage JSON log lines (a ``value`` text column) through the ordered JSON paths."""
    return read_json_by_paths(json_lines, LOG_JSON_PATHS, schemas.LOG_FIELDS)


def stage_song_tree(spark: SparkSession, root: str, target: str,
                    small_file_cost: int = 64 * 1024) -> tuple[DataFrame, int]:
    """Load every song JSON file under ``root`` into a typed staging table by field name.

    Returns the staged table and the number of files read, which is also stored
    beside it as ``<target>_files``.  Song files hold
    one or two records each, so the load charges a small per-file open cost
    while planning its read: tasks then take thousands of files each instead
    of a few dozen.  A tree of very many files is read part by part, because the
    driver holds the list of all files that it reads at once.
    """
    with session_conf(spark, {"spark.sql.files.openCostInBytes": str(small_file_cost)}):
        for number, paths in enumerate(tree_parts(spark, root)):
            write_parquet(read_json_tree(spark, paths, schemas.SONG_FIELDS), target, mode="append" if number else "overwrite")
    files_read = spark.read.parquet(target).agg(F.count_distinct("_file")).first()[0]
    report_loaded(spark, f"{target}_files", {"song files": files_read})
    return read_parquet(spark, target, schemas.SONG_FIELDS), files_read


# ---------------------------------------------------------------- stored star

def store_lake_star(log: DataFrame, catalog: DataFrame, out: str) -> dict[str, str]:
    """Write the five lake tables under ``out``; a rerun replaces them."""
    paths = {t: f"{out}/{t}" for t in ("songs", "artists", "users", "time", "songplays")}
    write_many_folders(songs_distinct_rows(catalog), paths["songs"], ["year", "artist_id"])
    write_parquet(artists_distinct_rows(catalog), paths["artists"])
    write_parquet(users_distinct_rows(log.where(F.col("userId").isNotNull())), paths["users"])
    write_parquet(time_rows(log, "named"), paths["time"], ["year", "month"])
    write_parquet(lake_songplays(log, catalog), paths["songplays"], ["year", "month"])
    return paths


# ---------------------------------------------------------------- queries

def _inputs(spark: SparkSession, tables_dir: str):
    use_utc(spark)
    return read_table(spark, tables_dir, "listen_events"), read_table(spark, tables_dir,
                                                                      "song_records")


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "listen_events")


def lake_star_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song records and activity log to a five-table Parquet star; returns the stored play fact."""
    log, catalog = _inputs(spark, tables_dir)
    paths = store_lake_star(log, catalog, work_dir(spark, "lake_star", tables_dir))
    return read_parquet(spark, paths["songplays"], schemas.SONGPLAYS_LAKE)


def songs_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song dimension as distinct projected catalog rows."""
    return songs_distinct_rows(_inputs(spark, tables_dir)[1])


def songs_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song dimension, first record of each file and first arrival per song id."""
    return songs_first_seen_rows(_inputs(spark, tables_dir)[1])


def artists_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist dimension as distinct projected catalog rows."""
    return artists_distinct_rows(_inputs(spark, tables_dir)[1])


def artists_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist dimension, first record of each file and first arrival per artist id."""
    return artists_first_seen_rows(_inputs(spark, tables_dir)[1])


def users_all_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User dimension from every event that carries a user id, one row per distinct user row."""
    log = _inputs(spark, tables_dir)[0]
    return users_distinct_rows(log.where(F.col("userId").isNotNull()))


def users_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User dimension from plays, one row per distinct user row (so per level seen)."""
    return users_distinct_rows(plays(_inputs(spark, tables_dir)[0]))


def users_upserted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User dimension by file-wise upserts (paid turns free on a conflicting insert)."""
    return users_upserted_rows(_inputs(spark, tables_dir)[0])


def users_latest_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User dimension where the latest arriving row replaces the stored one."""
    return users_latest_rows(_inputs(spark, tables_dir)[0])


def time_named_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake time dimension, stored partitioned by year and month; returns the stored table."""
    log = _inputs(spark, tables_dir)[0]
    path = f"{work_dir(spark, 'lake_time', tables_dir)}/time"
    write_parquet(time_rows(log, "named"), path, ["year", "month"])
    return read_parquet(spark, path, schemas.TIME_NAMED).select(
        "start_time", "hour", "day", "week", "month", "year", "weekday")


def time_numbered_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse time dimension: whole seconds of every event, weekday 0-6 as text."""
    return time_rows(_inputs(spark, tables_dir)[0], "numbered")


def time_with_milliseconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-store time dimension: distinct play timestamps to the millisecond."""
    return time_rows(plays(_inputs(spark, tables_dir)[0]), "millis")


def store_rowstore_star(log: DataFrame, catalog: DataFrame, out: str) -> dict[str, str]:
    """Write the row-store tables under ``out``: dimensions first, then the fact."""
    paths = {t: f"{out}/{t}" for t in ("songs", "artists", "users", "time", "songplays")}
    write_parquet(songs_first_seen_rows(catalog), paths["songs"])
    write_parquet(artists_first_seen_rows(catalog), paths["artists"])
    write_parquet(users_upserted_rows(log), paths["users"])
    write_parquet(time_rows(plays(log), "millis"), paths["time"])
    read = log.sparkSession.read
    write_parquet(song_lookup(read.parquet(paths["songs"]), read.parquet(paths["artists"])), f"{out}/song_lookup")
    write_parquet(rowstore_songplays(log, read.parquet(f"{out}/song_lookup")), paths["songplays"])
    return paths


def store_warehouse_star(spark: SparkSession, log: DataFrame, catalog: DataFrame,
                         out: str) -> dict[str, str]:
    """Stage log and songs (text cut to 256 bytes), then fill the star from staging."""
    paths = {t: f"{out}/{t}" for t in ("staging_events", "staging_songs", "users", "songs",
                                       "artists", "time", "songplays")}
    write_parquet(staged_log(log), paths["staging_events"])
    write_parquet(staged_songs(catalog), paths["staging_songs"])
    events = read_parquet(spark, paths["staging_events"], schemas.LOG_FIELDS)
    songs = read_parquet(spark, paths["staging_songs"], schemas.SONG_FIELDS)
    write_parquet(users_distinct_rows(events.where(F.col("userId").isNotNull())), paths["users"])
    write_parquet(songs_distinct_rows(songs), paths["songs"])
    write_parquet(artists_distinct_rows(songs), paths["artists"])
    write_parquet(time_rows(events, "numbered"), paths["time"])
    write_parquet(warehouse_songplays(events, songs), paths["songplays"])
    return paths


def store_hourly_star(log: DataFrame, catalog: DataFrame, out: str) -> dict[str, str]:
    """Write the hourly load's tables for one run over ``log``."""
    paths = {t: f"{out}/{t}" for t in ("songplays", "users", "songs", "artists", "time")}
    fact = hourly_songplays(log, catalog)
    write_parquet(fact, paths["songplays"])
    write_parquet(users_distinct_rows(plays(log)), paths["users"])
    write_parquet(songs_distinct_rows(catalog), paths["songs"])
    write_parquet(artists_distinct_rows(catalog), paths["artists"])
    write_parquet(time_rows_from_fact(fact), paths["time"])
    return paths


def read_song_files(spark: SparkSession, song_root: str) -> DataFrame:
    """Song JSON files at any depth, as catalog rows with file path and line number."""
    return read_json_lines_numbered(spark, song_root, schemas.SONG_FIELDS)


def read_log_files(spark: SparkSession, log_root: str) -> DataFrame:
    """Log JSON-lines files at any depth, as log rows with file path and line number."""
    return read_json_lines_numbered(spark, log_root, schemas.LOG_FIELDS)


STAR_VARIANTS = ("lake", "rowstore", "warehouse", "hourly")


def run_music_star(spark: SparkSession, song_root: str, log_root: str, out: str,
                   variant: str = "lake") -> dict[str, str]:
    """Song and log JSON files to the five stored star tables of one loading style.

    Returns the stored tables' paths.  A rerun replaces them.
    """
    use_utc(spark)
    if variant == "lake":
        # This style needs no line numbers; the parsed rows serve all outputs.
        # Song files are small and many, so they are read part by part.
        checkpoint_root(spark)
        with session_conf(spark, SMALL_FILES):
            catalog = reduce(DataFrame.unionByName, [read_json_tree(spark, paths, schemas.SONG_FIELDS).drop("_file").checkpoint()
                                                     for paths in tree_parts(spark, song_root)])
        log = read_json_tree(spark, log_root, schemas.LOG_FIELDS).persist(StorageLevel.DISK_ONLY)
        try:
            return store_lake_star(log, catalog, out)
        finally:
            log.unpersist()
    catalog, log = read_song_files(spark, song_root), read_log_files(spark, log_root)
    if variant == "rowstore":
        return store_rowstore_star(log, catalog, out)
    if variant == "warehouse":
        return store_warehouse_star(spark, log, catalog, out)
    if variant == "hourly":
        return store_hourly_star(log, catalog, out)
    raise ValueError(f"unknown variant {variant!r}; expected one of {STAR_VARIANTS}")


def rowstore_star_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed star by insert-ignore and upsert rules; returns the play fact with serial ids.

    Dimensions are stored first (songs and artists first-seen, users
    upserted, play times with milliseconds), then the fact.
    """
    log, catalog = _inputs(spark, tables_dir)
    paths = store_rowstore_star(log, catalog, work_dir(spark, "rowstore_star", tables_dir))
    return spark.read.parquet(paths["songplays"])


def warehouse_star_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk staging then insert-select loads; returns the play fact with identity keys."""
    log, catalog = _inputs(spark, tables_dir)
    paths = store_warehouse_star(spark, log, catalog,
                                 work_dir(spark, "warehouse_star", tables_dir))
    return spark.read.parquet(paths["songplays"])


def staged_text_truncation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song text cut to the 256-byte staging width at a character boundary."""
    catalog = _inputs(spark, tables_dir)[1]
    return catalog.select(*[truncate_utf8(c).alias(c) for c in
                            ("song_id", "title", "artist_name", "artist_location")])


def monthly_event_staging(spark: SparkSession, tables_dir: str,
                          run_date: str = "2018-12-15") -> DataFrame:
    """The log lines filed under the run date's ``log_data/YYYY/MM/`` folder."""
    log = _inputs(spark, tables_dir)[0]
    prefix = f"log_data/{run_date[:4]}/{run_date[5:7]}/"
    return log.where(F.col("file_path").startswith(prefix)).select(*LOG_COLUMNS)


def stage_month_from_files(spark: SparkSession, root: str, run_date: str = "2018-12-15") -> DataFrame:
    """The log lines of the JSON files in the run date's ``log_data/YYYY/MM`` folder under ``root``.

    Only that folder is listed and read.
    """
    return read_json_period(spark, root, "log_data/{year}/{month}", run_date, schemas.LOG_FIELDS).drop("_file")


def lake_star_from_files(spark: SparkSession, song_root: str, log_root: str, out: str) -> DataFrame:
    """The lake star built straight from song and log JSON files; returns the stored play fact."""
    paths = run_music_star(spark, song_root, log_root, out, "lake")
    return read_parquet(spark, paths["songplays"], schemas.SONGPLAYS_LAKE)


def play_match_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays matched and rows joined under each song-matching rule.

    Plays and catalog records are both counted per song key first; the join
    then runs on one row per key and side, so popular songs cause no skew.
    A NULL key part never matches (equi-join semantics).
    """
    log, catalog = _inputs(spark, tables_dir)
    played = plays(log)
    reports = []
    for rule in MATCH_RULES:
        keyed_plays = played.groupBy(*play_key(rule)).agg(F.count(F.lit(1)).alias("_p"))
        keyed_songs = (catalog.select(*song_key(rule)).dropna()
                       .groupBy(*KEY).agg(F.count(F.lit(1)).alias("_s")))
        report = keyed_plays.join(keyed_songs, KEY, "left").agg(
            F.coalesce(F.sum("_p"), F.lit(0)).cast("bigint").alias("plays"),
            F.coalesce(F.sum(F.when(F.col("_s").isNotNull(), F.col("_p"))), F.lit(0))
            .cast("bigint").alias("matched_plays"),
            F.coalesce(F.sum(F.col("_p") * F.col("_s")), F.lit(0)).cast("bigint")
            .alias("joined_rows"))
        reports.append(report.select(F.lit(rule).alias("rule"), "plays", "matched_plays",
                                     "joined_rows"))
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


def top_songs_by_plays(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most played songs, plays matched on normalised text and exact duration.

    Plays are counted per song key before the join (so a hot song is one row),
    each song id's distinct keys then sum its plays: a play matching several
    records of one song counts once for it.
    """
    log, catalog = _inputs(spark, tables_dir)
    per_key = (plays(log).select(*play_key("normalized")).dropna()
               .groupBy(*KEY).agg(F.count(F.lit(1)).alias("_p")))
    song_keys = catalog.select(*song_key("normalized"), "song_id").dropna(subset=KEY).distinct()
    per_song = (per_key.join(song_keys, KEY, "inner").groupBy("song_id")
                .agg(F.sum("_p").cast("bigint").alias("plays")))
    order = [F.desc("plays"), F.asc("song_id")]
    # The window runs over the k rows left by the limit, never over the data.
    top = per_song.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "song_id", "plays")


def plays_by_weekday_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and distinct listeners per weekday and hour of day over the whole log."""
    played = plays(_inputs(spark, tables_dir)[0])
    t = epoch_ms_to_timestamp("ts")
    return (played.select(weekday_name(t).alias("weekday"), F.hour(t).alias("hour"), "userId")
            .groupBy("weekday", "hour")
            .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("userId").alias("listeners")))


def daily_listeners_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct listening users per UTC day (HyperLogLog++, 1% relative error)."""
    played = plays(_inputs(spark, tables_dir)[0]).where(F.col("userId").isNotNull())
    return (played.groupBy(F.to_date(epoch_ms_to_timestamp("ts")).alias("day"))
            .agg(F.approx_count_distinct("userId", rsd=0.01).cast("double")
                 .alias("approx_listeners")))


def session_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size every listening session: events, plays, distinct songs, play span and seconds heard.

    A session is a (sessionId, userId) pair of the activity log; logged-out
    events keep a NULL user.  Repeated copies of one log line are whole equal
    rows, so a distinct over the projected columns (file and line included)
    counts each line once.  Counts, sums and bounds are reduced in every task
    before the shuffle on the session key, and the distinct songs are first
    grouped by (session, user, artist, song), so a session holding much of
    the log is spread over its songs instead of loading one task.
    """
    log = (_log(spark, tables_dir)
           .select("file_path", "line_no", "sessionId", "userId", "page", "ts", "artist", "song",
                   "length")
           .distinct())
    is_play = F.col("page") == F.lit(NEXT_SONG)
    played_at = F.when(is_play, epoch_ms_to_timestamp("ts"))
    return (log.groupBy(F.col("sessionId").alias("session_id"),
                        F.col("userId").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(is_play, F.lit(1))).alias("plays"),
                 F.count_distinct(F.when(is_play, F.col("artist")), F.col("song"))
                 .alias("distinct_songs"),
                 F.min(played_at).alias("first_play"),
                 F.max(played_at).alias("last_play"),
                 F.sum(F.when(is_play, F.col("length"))).alias("listened_seconds")))


def paid_conversion_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose first logged event is on the free level and who later appear as paid.

    Each such user counts once, in the ISO week (week-numbering year and
    week) of their first paid event.  The first event is the least
    (ts, file, line) of the user, taken with one struct minimum per user.
    """
    log = _log(spark, tables_dir).where(F.col("userId").isNotNull())
    per_user = (log.groupBy("userId")
                .agg(F.min(F.struct("ts", "file_path", "line_no", "level")).alias("first"),
                     F.min(F.when(F.col("level") == F.lit("paid"), F.col("ts")))
                     .alias("paid_ts")))
    converted = per_user.where((F.col("first.level") == F.lit("free"))
                               & F.col("paid_ts").isNotNull())
    paid_at = epoch_ms_to_timestamp("paid_ts")
    return (converted.groupBy(F.extract(F.lit("YEAROFWEEK"), paid_at).cast("int")
                              .alias("week_year"),
                              F.weekofyear(paid_at).cast("int").alias("week"))
            .agg(F.count(F.lit(1)).alias("converted_users")))


def play_hash_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the MD5 play key of the hourly load is unique and never NULL."""
    played = plays(_inputs(spark, tables_dir)[0])
    keys = played.select(hash_key("sessionId", epoch_ms_to_timestamp("ts", False)).alias("k"))
    per_key = keys.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    summary = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("plays"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("null_keys"),
        F.count("k").alias("distinct_keys"),
        F.count_if(F.col("k").isNotNull() & (F.col("n") > 1)).alias("repeated_keys"))
    return summary.withColumn("passed", (F.col("null_keys") == 0) & (F.col("repeated_keys") == 0))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (as views of the same names) that state
# what each query returns; the tests compare every query with its statement.

_SECOND = "make_timestamp((ts // 1000) * 1000000)"

LAKE_SONG_PLAYS_SQL = f"""
SELECT DISTINCT strftime({_SECOND}, '%Y-%m-%d %H:%M:%S') AS start_time,
       e.userId AS user_id, e.level, s.song_id, s.artist_id, e.sessionId AS session_id,
       e.location, e.userAgent AS user_agent,
       CAST(year({_SECOND}) AS INT) AS year, CAST(month({_SECOND}) AS INT) AS month
FROM listen_events e
JOIN song_records s
  ON upper(trim(e.artist)) = upper(trim(s.artist_name))
 AND upper(trim(e.song)) = upper(trim(s.title))
 AND e.length = s.duration
WHERE e.page = 'NextSong'
"""

SONGS_DISTINCT_SQL = "SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records"

SONGS_FIRST_SEEN_SQL = """
SELECT song_id, title, artist_id, year, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path, line_no) AS rn
  FROM song_records WHERE line_no = 1) WHERE rn = 1
"""

ARTISTS_DISTINCT_SQL = """
SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
FROM song_records
"""

ARTISTS_FIRST_SEEN_SQL = """
SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_path, line_no) AS rn
  FROM song_records WHERE line_no = 1) WHERE rn = 1
"""

USERS_ALL_EVENTS_SQL = """
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM listen_events WHERE userId IS NOT NULL
"""

USERS_BY_LEVEL_SQL = """
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM listen_events WHERE page = 'NextSong'
"""

USERS_UPSERTED_SQL = """
WITH ins AS (
  SELECT file_path, userId, firstName, lastName, gender, level, min(line_no) AS line_no
  FROM listen_events WHERE page = 'NextSong' AND userId IS NOT NULL
  GROUP BY file_path, userId, firstName, lastName, gender, level),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY file_path, line_no) AS rn,
         count(*) OVER (PARTITION BY userId) AS n
  FROM ins)
SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender,
       CASE WHEN n > 1 AND level = 'paid' THEN 'free' ELSE level END AS level
FROM ranked WHERE rn = 1
"""

USERS_LATEST_LEVEL_SQL = """
SELECT user_id, first_name, last_name, gender, level FROM (
  SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
         row_number() OVER (PARTITION BY userId ORDER BY file_path DESC, line_no DESC) AS rn
  FROM listen_events WHERE userId IS NOT NULL) WHERE rn = 1
"""

TIME_NAMED_WEEKDAY_SQL = f"""
WITH t AS (SELECT DISTINCT {_SECOND} AS t FROM listen_events)
SELECT strftime(t, '%Y-%m-%d %H:%M:%S') AS start_time, CAST(hour(t) AS INT) AS hour,
       CAST(day(t) AS INT) AS day, CAST(weekofyear(t) AS INT) AS week,
       CAST(month(t) AS INT) AS month, CAST(year(t) AS INT) AS year, dayname(t) AS weekday
FROM t
"""

TIME_NUMBERED_WEEKDAY_SQL = f"""
WITH t AS (SELECT DISTINCT {_SECOND} AS t FROM listen_events)
SELECT t AS start_time, CAST(hour(t) AS INT) AS hour, CAST(day(t) AS INT) AS day,
       CAST(weekofyear(t) AS INT) AS week, CAST(month(t) AS INT) AS month,
       CAST(year(t) AS INT) AS year, CAST(dayofweek(t) AS VARCHAR) AS weekday
FROM t
"""

TIME_WITH_MILLISECONDS_SQL = """
WITH t AS (SELECT DISTINCT make_timestamp(ts * 1000) AS t FROM listen_events
           WHERE page = 'NextSong')
SELECT t AS start_time, CAST(hour(t) AS INT) AS hour, CAST(day(t) AS INT) AS day,
       CAST(weekofyear(t) AS INT) AS week, CAST(month(t) AS INT) AS month,
       CAST(year(t) AS INT) AS year, dayname(t) AS weekday
FROM t
"""

ROWSTORE_SONG_PLAYS_SQL = """
WITH s AS (SELECT song_id, title, artist_id, duration FROM (
             SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path, line_no) rn
             FROM song_records WHERE line_no = 1) WHERE rn = 1),
a AS (SELECT artist_id, artist_name FROM (
        SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_path, line_no) rn
        FROM song_records WHERE line_no = 1) WHERE rn = 1),
lk AS (SELECT a.artist_name, s.title, s.duration, min(s.song_id) AS song_id,
              arg_min(s.artist_id, s.song_id) AS artist_id
       FROM s JOIN a USING (artist_id) GROUP BY a.artist_name, s.title, s.duration),
p AS (SELECT *, row_number() OVER (ORDER BY file_path, line_no) AS songplay_id
      FROM listen_events WHERE page = 'NextSong')
SELECT p.songplay_id, p.userId AS user_id, p.level, lk.song_id, lk.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM p LEFT JOIN lk ON lk.artist_name = p.artist AND lk.title = p.song AND lk.duration = p.length
"""

HOURLY_SONG_PLAYS_SQL = f"""
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime({_SECOND}, '%Y-%m-%d %H:%M:%S'))
         AS songplay_id,
       {_SECOND} AS start_time, p.userId AS user_id, p.level, s.song_id, s.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM listen_events p
LEFT JOIN song_records s
  ON p.song = s.title AND p.artist = s.artist_name AND round(p.length) = round(s.duration)
WHERE p.page = 'NextSong'
"""

STAGED_TEXT_TRUNCATION_SQL = """
SELECT
""" + ",\n".join(
    f"""  CASE WHEN strlen({c}) <= 256 THEN {c} ELSE left({c}, (
      SELECT max(k) FROM range(0, length({c}) + 1) r(k)
      WHERE strlen(left({c}, CAST(k AS BIGINT))) <= 256)) END AS {c}"""
    for c in ("song_id", "title", "artist_name", "artist_location")) + """
FROM song_records
"""

MONTHLY_EVENT_STAGING_SQL = """
SELECT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method,
       page, registration, sessionId, song, status, ts, userAgent, userId
FROM listen_events WHERE starts_with(file_path, 'log_data/2018/12/')
"""

PLAY_MATCH_RATES_SQL = """
WITH p AS (SELECT row_number() OVER () AS pid, * FROM listen_events WHERE page = 'NextSong'),
j AS (
  SELECT 'exact' AS rule, p.pid FROM p JOIN song_records s
    ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration
  UNION ALL
  SELECT 'normalized', p.pid FROM p JOIN song_records s
    ON upper(trim(p.song)) = upper(trim(s.title))
   AND upper(trim(p.artist)) = upper(trim(s.artist_name)) AND p.length = s.duration
  UNION ALL
  SELECT 'rounded', p.pid FROM p JOIN song_records s
    ON p.song = s.title AND p.artist = s.artist_name AND round(p.length) = round(s.duration)),
r AS (SELECT * FROM (VALUES ('exact'), ('normalized'), ('rounded')) v(rule))
SELECT r.rule, (SELECT count(*) FROM p) AS plays,
       (SELECT count(DISTINCT pid) FROM j WHERE j.rule = r.rule) AS matched_plays,
       (SELECT count(*) FROM j WHERE j.rule = r.rule) AS joined_rows
FROM r
"""

TOP_SONGS_BY_PLAYS_SQL = """
WITH p AS (SELECT upper(trim(artist)) AS a, upper(trim(song)) AS t, length AS d
           FROM listen_events WHERE page = 'NextSong'),
s AS (SELECT DISTINCT upper(trim(artist_name)) AS a, upper(trim(title)) AS t, duration AS d,
             song_id FROM song_records),
c AS (SELECT song_id, count(*) AS plays FROM p JOIN s USING (a, t, d) GROUP BY song_id)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song_id) AS INT) AS rank, song_id, plays
FROM c ORDER BY plays DESC, song_id LIMIT 10
"""

PLAYS_BY_WEEKDAY_HOUR_SQL = """
SELECT dayname(make_timestamp(ts * 1000)) AS weekday,
       CAST(hour(make_timestamp(ts * 1000)) AS INT) AS hour,
       count(*) AS plays, count(DISTINCT userId) AS listeners
FROM listen_events WHERE page = 'NextSong' GROUP BY 1, 2
"""

SESSION_LENGTHS_SQL = """
WITH e AS (SELECT DISTINCT ON (file_path, line_no) * FROM listen_events)
SELECT sessionId AS session_id, userId AS user_id, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(DISTINCT (artist, song)) FILTER (WHERE page = 'NextSong' AND artist IS NOT NULL
                                              AND song IS NOT NULL) AS distinct_songs,
       min(make_timestamp(ts * 1000)) FILTER (WHERE page = 'NextSong') AS first_play,
       max(make_timestamp(ts * 1000)) FILTER (WHERE page = 'NextSong') AS last_play,
       sum(length) FILTER (WHERE page = 'NextSong') AS listened_seconds
FROM e GROUP BY sessionId, userId
"""

PAID_CONVERSION_BY_WEEK_SQL = """
WITH e AS (SELECT * FROM listen_events WHERE userId IS NOT NULL),
f AS (SELECT userId, level FROM (
        SELECT userId, level,
               row_number() OVER (PARTITION BY userId ORDER BY ts, file_path, line_no) AS rn
        FROM e) WHERE rn = 1),
p AS (SELECT userId, min(ts) AS paid_ts FROM e WHERE level = 'paid' GROUP BY userId)
SELECT CAST(isoyear(make_timestamp(paid_ts * 1000)) AS INT) AS week_year,
       CAST(weekofyear(make_timestamp(paid_ts * 1000)) AS INT) AS week,
       count(*) AS converted_users
FROM f JOIN p USING (userId) WHERE f.level = 'free' GROUP BY 1, 2
"""

PLAY_HASH_KEY_CHECK_SQL = f"""
WITH k AS (SELECT md5(CAST(sessionId AS VARCHAR) || strftime({_SECOND}, '%Y-%m-%d %H:%M:%S'))
                  AS k
           FROM listen_events WHERE page = 'NextSong'),
g AS (SELECT k, count(*) AS n FROM k GROUP BY k)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS plays,
       CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_keys,
       count(k) AS distinct_keys,
       count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS repeated_keys,
       coalesce(sum(n) FILTER (WHERE k IS NULL), 0) = 0
         AND count(*) FILTER (WHERE k IS NOT NULL AND n > 1) = 0 AS passed
FROM g
"""
