"""Reports on how people use the service over time, from the activity log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.time import epoch_ms_to_timestamp
from starloom.plans.music import KEY, play_key, plays, song_key
from starloom.session import use_utc, work_dir
from starloom.sinks.files import write_parquet
from starloom.sources.tables import read_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "listen_events")


def user_level_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The subscription level of each user over time, one row per unbroken period.

    Level changes are first found inside each day of a user, so that a user
    with much of the log is spread over tasks. Only those few rows are then
    put in one order per user, which drops changes that no longer are one
    once the days are joined.
    """
    order = ["ts", "file_path", "line_no"]
    log = _log(spark, tables_dir).where("userId IS NOT NULL AND level IS NOT NULL").select(
        F.col("userId").alias("user_id"), "level", *order, F.floor(F.col("ts") / 86_400_000).alias("day"))

    def changes(rows: DataFrame, *group: str) -> DataFrame:
        before = F.lag("level").over(Window.partitionBy(*group).orderBy(*order))
        return rows.withColumn("before", before).where("before IS NULL OR before <> level").drop("before")

    in_order = Window.partitionBy("user_id").orderBy(*order)
    start = epoch_ms_to_timestamp("ts")
    return changes(changes(log, "user_id", "day"), "user_id").select(
        "user_id", F.row_number().over(in_order).alias("period_no"), "level",
        start.alias("valid_from"), F.lead(start).over(in_order).alias("valid_to"))


def listener_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the users who began listening in one week still listen in each later week.

    Weeks begin on Monday. Every cohort has a row for each week up to the
    latest of the log, also where nobody came back.
    """
    week = F.date_trunc("week", epoch_ms_to_timestamp("ts")).cast("date")
    users = (plays(_log(spark, tables_dir)).where("userId IS NOT NULL")
             .groupBy("userId").agg(F.collect_set(week).alias("weeks")))
    active = (users.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
              .groupBy("cohort_week", "week").agg(F.count("*").alias("listeners")))
    latest = active.agg(F.max("week")).scalar()
    cohorts = active.where("week = cohort_week").select(
        "cohort_week", F.col("listeners").alias("cohort_size"),
        F.explode(F.sequence("cohort_week", latest, F.expr("INTERVAL 7 DAYS"))).alias("week"))
    listeners = F.coalesce("listeners", F.lit(0))
    return cohorts.join(active, ["cohort_week", "week"], "left").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"), "cohort_size",
        listeners.alias("listeners"), (listeners / F.col("cohort_size")).alias("retention"))


# A group with more lists than this is counted by several tasks.
LARGE_GROUP = 200_000
# List entries for each counting task, so that its counts stay in memory.
ENTRIES_PER_TASK = 500_000
# So many of the songs with the most sessions are first compared with each other alone.
FREQUENT_SONGS = 500


def catalog_plays(log: DataFrame, catalog: DataFrame, out: str, *columns: str) -> tuple[DataFrame, DataFrame]:
    """Distinct ``columns`` of the plays with the ``song_no`` of the catalog song that they match, and the songs' numbers.

    Plays find songs by normalised artist and title and exact duration;
    re-releases count as the song with the smallest id. Numbers are in the order
    of the ids and take less room. All is stored under ``out``: a join with a
    stored table can split a very popular song.
    """
    read = catalog.sparkSession.read
    write_parquet(catalog.select("song_id").dropna().distinct().orderBy("song_id")
                  .select("song_id", F.monotonically_increasing_id().alias("song_no")), f"{out}/song_numbers")
    numbers = read.parquet(f"{out}/song_numbers")
    write_parquet(catalog.select(*song_key("normalized"), "song_id").dropna().join(numbers, "song_id")
                  .groupBy(*KEY).agg(F.min("song_no").alias("song_no")), f"{out}/song_keys")
    heard = plays(log).select(*play_key("normalized"), *columns).dropna(subset=KEY)
    write_parquet(heard.join(read.parquet(f"{out}/song_keys"), KEY).select(*columns, "song_no").distinct(), f"{out}/plays")
    return read.parquet(f"{out}/plays"), numbers


def best_of_lists(lists: DataFrame, group: str, unpack: Callable[[DataFrame], DataFrame], members: DataFrame, entries: int, k: int) -> DataFrame:
    """For each ``group``, the ``k`` songs with the greatest sum of weights over its lists.

    ``unpack`` turns lists into rows ``(group, other_no, weight)``; a weight of
    NULL rules the song out for the group. ``members`` has a row for each list, and
    ``entries`` is about the length of all lists. Lists go whole to the task that
    counts their group, which moves far less than a row for each entry. The
    entries of the few groups with very many lists are counted by several tasks.
    """
    large = members.groupBy(group).count().where(F.col("count") > LARGE_GROUP).select(group, F.lit(True).alias("large"))
    marked = lists.join(F.broadcast(large), group, "left")

    def best(rows: DataFrame) -> DataFrame:
        sums = (unpack(rows).groupBy(group, "other_no")
                .agg(F.sum("weight").alias("weight"), F.bool_or(F.isnull("weight")).alias("out")).where("NOT out"))
        rank = F.row_number().over(Window.partitionBy(group).orderBy(F.desc("weight"), "other_no"))
        return sums.select(group, rank.alias("rank"), "other_no", "weight").where(F.col("rank") <= k)

    return best(marked.where("large IS NULL").repartition(counting_tasks(lists, entries), group)).unionByName(best(marked.where("large")))


def counting_tasks(df: DataFrame, entries: int) -> int:
    return max(df.sparkSession.sparkContext.defaultParallelism, entries // ENTRIES_PER_TASK + 1)


def frequent_neighbours(heard: DataFrame, k: int) -> tuple[DataFrame, list[int]]:
    """The ``k`` neighbours of those frequent songs that have them all among the other frequent songs, and these songs.

    A song shares no more sessions with another than that one has. So where the
    last of ``k`` frequent neighbours shares more than the least frequent of these
    songs has, no song outside them can come before it. The result has at most
    ``k * FREQUENT_SONGS`` rows and is computed at once.
    """
    most = heard.groupBy("song_no").count().orderBy(F.desc("count"), "song_no").limit(FREQUENT_SONGS).collect()
    sessions = (heard.where(F.col("song_no").isin([song["song_no"] for song in most]))
                .groupBy("sessionId").agg(F.collect_list("song_no").alias("all_songs")))
    shared = (sessions.select("all_songs", F.explode("all_songs").alias("song_no"))
              .select("song_no", F.explode("all_songs").alias("other_no")).where("other_no <> song_no")
              .groupBy("song_no", "other_no").agg(F.count("*").alias("weight")))
    rank = F.row_number().over(Window.partitionBy("song_no").orderBy(F.desc("weight"), "other_no"))
    best = shared.select("song_no", rank.alias("rank"), "other_no", "weight").where(F.col("rank") <= k).toArrow()
    complete = [row["song_no"] for row in best.to_pylist() if row["rank"] == k and row["weight"] > most[-1]["count"]]
    return heard.sparkSession.createDataFrame(best).where(F.col("song_no").isin(complete)), complete


def neighbours(heard: DataFrame, k: int) -> DataFrame:
    """For each song of the stored ``heard(sessionId, song_no)``, the ``k`` songs that share most sessions with it.

    The work grows with the square of the different songs of a session. The most
    frequent songs, which are in a large part of all sessions, mostly have each
    other as neighbours and then need no lists of the sessions' other songs.
    """
    frequent, complete = frequent_neighbours(heard, k)
    open_song = ~F.col("song_no").isin(complete)
    pairs = (heard.groupBy("sessionId").agg((F.count("*") * F.count_if(open_song)).alias("pairs"))
             .agg(F.sum("pairs")).first()[0] or 0)
    sessions = (heard.repartition(counting_tasks(heard, pairs // 8), "sessionId")
                .groupBy("sessionId").agg(F.collect_list("song_no").alias("all_songs")))
    lists = sessions.select(F.explode("all_songs").alias("song_no"), "all_songs").where(open_song)

    def others(rows: DataFrame) -> DataFrame:
        both = rows.select("song_no", F.explode("all_songs").alias("other_no"))
        return both.where("other_no <> song_no").withColumn("weight", F.lit(1))

    return best_of_lists(lists, "song_no", others, heard.where(open_song), pairs, k).unionByName(frequent)


def songs_heard_together(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each catalog song, the ``k`` songs played in the most sessions that also played it."""
    log, catalog = _log(spark, tables_dir), read_table(spark, tables_dir, "song_records")
    heard, numbers = catalog_plays(log, catalog, work_dir(spark, "heard_together", tables_dir), "sessionId")
    others = numbers.select(F.col("song_id").alias("other_song_id"), F.col("song_no").alias("other_no"))
    return (neighbours(heard, k).join(numbers, "song_no").join(others, "other_no")
            .select("song_id", "rank", "other_song_id", F.col("weight").alias("sessions")))


def song_suggestions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each user, the ``k`` songs they haven't played that share most sessions with songs they have.

    A song scores the sessions that it shares with each song of the user that
    has it among its ``k`` neighbours. Plays and neighbours are stored first,
    so that the joins can split a song that very many users played.
    """
    log, catalog = _log(spark, tables_dir), read_table(spark, tables_dir, "song_records")
    out = work_dir(spark, "song_suggestions", tables_dir)
    played, numbers = catalog_plays(log, catalog, out, "sessionId", "userId")
    write_parquet(played.select("sessionId", "song_no").distinct(), f"{out}/heard")
    write_parquet(played.where("userId IS NOT NULL").select(F.col("userId").alias("user_id"), "song_no").distinct(), f"{out}/user_songs")
    near = neighbours(spark.read.parquet(f"{out}/heard"), k).groupBy("song_no").agg(F.collect_list(F.struct("other_no", "weight")).alias("near"))
    write_parquet(near, f"{out}/neighbours")
    user_songs = spark.read.parquet(f"{out}/user_songs")
    lists = user_songs.join(spark.read.parquet(f"{out}/neighbours"), "song_no", "left")

    def unplayed(rows: DataFrame) -> DataFrame:
        own = F.struct(F.col("song_no").alias("other_no"), F.lit(None).cast("bigint").alias("weight"))
        return rows.select("user_id", F.inline(F.concat(F.array(own), F.coalesce("near", F.array().cast("array<struct<other_no: bigint, weight: bigint>>")))))

    best = best_of_lists(lists, "user_id", unplayed, user_songs, user_songs.count() * (k + 1), k)
    return best.join(numbers, F.col("other_no") == F.col("song_no")).select("user_id", "rank", "song_id", F.col("weight").alias("score"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables that state what each query returns.

USER_LEVEL_PERIODS_SQL = """
WITH e AS (SELECT userId, level, ts, file_path, line_no, lag(level) OVER w AS before FROM listen_events
           WHERE userId IS NOT NULL AND level IS NOT NULL
           WINDOW w AS (PARTITION BY userId ORDER BY ts, file_path, line_no)),
c AS (SELECT * FROM e WHERE before IS NULL OR before <> level)
SELECT userId AS user_id, CAST(row_number() OVER w AS INT) AS period_no, level, make_timestamp(ts * 1000) AS valid_from,
       make_timestamp(lead(ts) OVER w * 1000) AS valid_to
FROM c WINDOW w AS (PARTITION BY userId ORDER BY ts, file_path, line_no)
"""

LISTENER_RETENTION_SQL = """
WITH p AS (SELECT DISTINCT userId, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week
           FROM listen_events WHERE page = 'NextSong' AND userId IS NOT NULL),
u AS (SELECT userId, min(week) AS cohort_week FROM p GROUP BY userId),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM u GROUP BY cohort_week),
g AS (SELECT cohort_week, cohort_size, unnest(range(0, (SELECT max(week) FROM p) - cohort_week + 1, 7)) AS days FROM s)
SELECT cohort_week, CAST(days // 7 AS INT) AS weeks_later, cohort_size, count(p.userId) AS listeners,
       count(p.userId) / cohort_size AS retention
FROM g LEFT JOIN u USING (cohort_week) LEFT JOIN p ON p.userId = u.userId AND p.week = cohort_week + CAST(days AS INT)
GROUP BY cohort_week, days, cohort_size
"""

SONGS_HEARD_TOGETHER_SQL = """
WITH s AS (SELECT upper(trim(artist_name)) AS a, upper(trim(title)) AS t, duration AS d, min(song_id) AS song_id
           FROM song_records GROUP BY ALL),
h AS (SELECT DISTINCT sessionId, song_id FROM listen_events JOIN s
      ON upper(trim(artist)) = a AND upper(trim(song)) = t AND length = d WHERE page = 'NextSong'),
c AS (SELECT x.song_id, y.song_id AS other_song_id, count(*) AS sessions
      FROM h x JOIN h y ON x.sessionId = y.sessionId AND x.song_id <> y.song_id GROUP BY ALL)
SELECT song_id, CAST(row_number() OVER (PARTITION BY song_id ORDER BY sessions DESC, other_song_id) AS INT) AS rank,
       other_song_id, sessions
FROM c QUALIFY rank <= 10
"""

SONG_SUGGESTIONS_SQL = f"""
WITH near AS ({SONGS_HEARD_TOGETHER_SQL}),
s AS (SELECT upper(trim(artist_name)) AS a, upper(trim(title)) AS t, duration AS d, min(song_id) AS song_id FROM song_records GROUP BY ALL),
p AS (SELECT DISTINCT userId AS user_id, song_id FROM listen_events JOIN s ON upper(trim(artist)) = a AND upper(trim(song)) = t AND length = d
      WHERE page = 'NextSong' AND userId IS NOT NULL),
c AS (SELECT user_id, other_song_id AS song_id, CAST(sum(sessions) AS BIGINT) AS score FROM p JOIN near USING (song_id) GROUP BY ALL)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, song_id) AS INT) AS rank, song_id, score
FROM c ANTI JOIN p USING (user_id, song_id) QUALIFY rank <= 10
"""
