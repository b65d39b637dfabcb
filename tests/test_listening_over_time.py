"""Level periods, retention, songs heard together, suggestions and visitors present against their SQL."""

import re
import tempfile

import pytest
from sql_comparison import assert_matches_sql

from starloom.plans import listening, music, occupancy
from starloom.session import session_conf


@pytest.mark.parametrize("query, sql", [
    (listening.user_level_periods, listening.USER_LEVEL_PERIODS_SQL),
    (listening.listener_retention, listening.LISTENER_RETENTION_SQL),
    (listening.songs_heard_together, listening.SONGS_HEARD_TOGETHER_SQL),
    (listening.song_suggestions, listening.SONG_SUGGESTIONS_SQL),
    (occupancy.visitors_present_by_day, occupancy.VISITORS_PRESENT_BY_DAY_SQL)])
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, tables, query, sql):
    tables_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, tables_dir), sql, tables_dir)


@pytest.mark.parametrize("query, sql", [(listening.songs_heard_together, listening.SONGS_HEARD_TOGETHER_SQL),
                                        (listening.song_suggestions, listening.SONG_SUGGESTIONS_SQL)])
def test_large_groups_are_counted_alike(spark, small_dir, monkeypatch, query, sql):
    monkeypatch.setattr(listening, "LARGE_GROUP", 3)
    monkeypatch.setattr(listening, "ENTRIES_PER_TASK", 1000)
    assert_matches_sql(query(spark, small_dir), sql, small_dir)


def test_shared_sessions_move_as_lists(spark):
    """Only the entries of large groups are dealt out one by one."""
    out = tempfile.mkdtemp(prefix="sessions-")
    spark.range(2000).selectExpr("id % 20 AS sessionId", "id AS song_no").write.parquet(f"{out}/heard")
    found = listening.neighbours(spark.read.parquet(f"{out}/heard"), 10)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(song_no#\w+, other_no#", plan)) == 1
    assert found.count() == 20_000


@pytest.mark.parametrize("frequent", [12, 40])
def test_frequent_songs_have_the_same_neighbours(spark, small_dir, monkeypatch, frequent):
    monkeypatch.setattr(listening, "FREQUENT_SONGS", frequent)
    assert_matches_sql(listening.songs_heard_together(spark, small_dir), listening.SONGS_HEARD_TOGETHER_SQL, small_dir)


def test_frequent_songs_need_no_lists(spark, monkeypatch):
    """Twelve songs are in all of 300 sessions, and each session has one more of its own."""
    monkeypatch.setattr(listening, "FREQUENT_SONGS", 20)
    counted, count = [], listening.best_of_lists

    def watched(lists, group, unpack, members, entries, k):
        counted.append((lists.count(), entries))
        return count(lists, group, unpack, members, entries, k)

    monkeypatch.setattr(listening, "best_of_lists", watched)
    out = tempfile.mkdtemp(prefix="frequent-")
    spark.range(300 * 13).selectExpr("id DIV 13 AS sessionId", "IF(id % 13 = 12, id, id % 13) AS song_no").write.parquet(f"{out}/heard")
    found = listening.neighbours(spark.read.parquet(f"{out}/heard"), 10)
    assert counted == [(300, 300 * 13)]
    assert found.count() == 312 * 10
    assert [tuple(row) for row in found.where("song_no = 3").orderBy("rank").collect()] == [
        (3, rank, other, 300) for rank, other in enumerate([0, 1, 2, 4, 5, 6, 7, 8, 9, 10], 1)]


def test_plays_of_one_song_are_split(spark):
    """Nine of ten plays name one song."""
    out = tempfile.mkdtemp(prefix="popular-")
    log = spark.range(60_000).selectExpr("'NextSong' AS page", "'A' AS artist", "IF(id % 10 = 0, CAST(id AS string), 'hit') AS song", "1.5D AS length",
                                         "'f' AS file_path", "CAST(id AS int) AS line_no", "id AS userId", "'free' AS level", "id AS sessionId",
                                         "sha2(CAST(id AS string), 256) AS location", "'x' AS userAgent")
    log.write.parquet(f"{out}/log")
    songs = spark.range(60_000).selectExpr("concat('S', id) AS song_id", "IF(id = 1, 'hit', CAST(id AS string)) AS title", "'a' AS artist_id", "1.5D AS duration")
    artists = spark.createDataFrame([("a", "A")], "artist_id string, artist_name string")
    small = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
             "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
             "spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_conf(spark, small):
        music.song_lookup(songs, artists).write.parquet(f"{out}/lookup")
        plays = spark.read.parquet(f"{out}/log").repartition(20)
        found = music.rowstore_songplays(plays, spark.read.parquet(f"{out}/lookup"))
        assert found.where("song_id IS NULL").count() == 0
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
