"""Music star queries against their DuckDB statements, on the small and the odd tables."""

import pytest
from sql_comparison import assert_matches_sql

from starloom.plans import music

CASES = [
    (music.lake_star_load, music.LAKE_SONG_PLAYS_SQL),
    (music.songs_distinct, music.SONGS_DISTINCT_SQL),
    (music.songs_first_seen, music.SONGS_FIRST_SEEN_SQL),
    (music.artists_distinct, music.ARTISTS_DISTINCT_SQL),
    (music.artists_first_seen, music.ARTISTS_FIRST_SEEN_SQL),
    (music.users_all_events, music.USERS_ALL_EVENTS_SQL),
    (music.users_by_level, music.USERS_BY_LEVEL_SQL),
    (music.users_upserted, music.USERS_UPSERTED_SQL),
    (music.users_latest_level, music.USERS_LATEST_LEVEL_SQL),
    (music.time_named_weekday, music.TIME_NAMED_WEEKDAY_SQL),
    (music.time_numbered_weekday, music.TIME_NUMBERED_WEEKDAY_SQL),
    (music.time_with_milliseconds, music.TIME_WITH_MILLISECONDS_SQL),
    (music.rowstore_star_load, music.ROWSTORE_SONG_PLAYS_SQL),
    (music.staged_text_truncation, music.STAGED_TEXT_TRUNCATION_SQL),
    (music.monthly_event_staging, music.MONTHLY_EVENT_STAGING_SQL),
    (music.play_match_rates, music.PLAY_MATCH_RATES_SQL),
    (music.top_songs_by_plays, music.TOP_SONGS_BY_PLAYS_SQL),
    (music.plays_by_weekday_hour, music.PLAYS_BY_WEEKDAY_HOUR_SQL),
    (music.play_hash_key_check, music.PLAY_HASH_KEY_CHECK_SQL),
    (music.session_lengths, music.SESSION_LENGTHS_SQL),
    (music.paid_conversion_by_week, music.PAID_CONVERSION_BY_WEEK_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, query, sql, which):
    tables = small_dir if which == "small" else odd_dir
    assert_matches_sql(query(spark, tables), sql, tables)


def test_warehouse_fact_keeps_every_match_with_distinct_ids(spark, small_dir):
    from sql_comparison import duck, norm_rows
    fact = music.warehouse_star_load(spark, small_dir)
    rows = fact.collect()
    ids = [r.songplay_id for r in rows]
    assert len(set(ids)) == len(ids) and min(ids) >= 0
    want = duck(small_dir).execute("""
        SELECT make_timestamp((e.ts // 1000) * 1000000), e.userId, e.level, s.song_id,
               s.artist_id, e.sessionId, e.location, e.userAgent
        FROM listen_events e JOIN song_records s
          ON upper(trim(e.artist)) = upper(trim(s.artist_name))
         AND upper(trim(e.song)) = upper(trim(s.title)) AND e.length = s.duration""").fetchall()
    assert norm_rows([tuple(r)[1:] for r in rows]) == norm_rows(want)


def test_daily_listeners_within_five_percent(spark, small_dir):
    from sql_comparison import duck
    got = {r.day: r.approx_listeners for r in
           music.daily_listeners_approx(spark, small_dir).collect()}
    exact = dict(duck(small_dir).execute("""
        SELECT CAST(make_timestamp(ts * 1000) AS DATE), count(DISTINCT userId)
        FROM listen_events WHERE page = 'NextSong' AND userId IS NOT NULL
        GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[d] - n) <= 0.05 * n for d, n in exact.items())


def test_repeated_plays_within_a_second_count_once(spark):
    # Made-up plays: one comes twice, once half a second later, and once without a user; one has no time.
    song = spark.createDataFrame([("S1", "A1", "Band", "Tune", 1.5)] * 2 + [("S1", "A1", "band ", "Tune live", 1.5)],
                                 "song_id string, artist_id string, artist_name string, title string, duration double")
    plays = [(-1, 7, "Tune"), (-1, 7, "tune"), (-501, 7, "Tune live"), (-1, None, "Tune"), (-1001, 7, "Tune"), (None, 7, "Tune")]
    log = spark.createDataFrame([(*p, "NextSong", "BAND", 1.5, 3, "paid", None, None) for p in plays],
                                "ts bigint, userId bigint, song string, page string, artist string, length double, sessionId bigint, "
                                "level string, location string, userAgent string")
    found = sorted(((r["start_time"], r["user_id"], r["year"], r["month"]) for r in music.lake_songplays(log, song).collect()), key=str)
    assert found == sorted([("1969-12-31 23:59:59", 7, 1969, 12), ("1969-12-31 23:59:59", None, 1969, 12),
                            ("1969-12-31 23:59:58", 7, 1969, 12), (None, 7, None, None)], key=str)


def test_lake_load_twice_leaves_same_tables(spark, small_dir):
    first = sorted(tuple(r) for r in music.lake_star_load(spark, small_dir).collect())
    second = sorted(tuple(r) for r in music.lake_star_load(spark, small_dir).collect())
    assert first == second
