"""Incremental jobs: each landed file once, restarts and replays change nothing."""

import os
import tempfile

from sql_comparison import duck, norm_rows

from starloom.plans import events, music
from starloom.sources.tables import read_table
from starloom.streaming import jobs, users


def land(spark, df, folder, name):
    """Write one landed file (a single Parquet part) into ``folder`` as ``name``."""
    tmp = tempfile.mkdtemp(prefix="landing-part-")
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.replace(os.path.join(tmp, part), os.path.join(folder, name))


def by_day(spark, tables, table, column):
    df = read_table(spark, tables, table)
    keys = sorted(r[0] for r in df.select(column).distinct().collect())
    return df, keys


def test_log_staging_takes_each_file_once(spark, small_dir):
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="staging-")
    log, files = by_day(spark, small_dir, "listen_events", "file_path")
    half = len(files) // 2
    for i, f in enumerate(files[:half]):
        land(spark, log.where(log.file_path == f), landing, f"part-{i:04d}.parquet")
    first = jobs.stage_log(spark, landing, out, pattern="*.parquet", max_files_per_trigger=3)
    assert first.count() == log.where(log.file_path.isin(files[:half])).count()
    again = jobs.stage_log(spark, landing, out, pattern="*.parquet")
    assert again.count() == first.count()
    for i, f in enumerate(files[half:], start=half):
        land(spark, log.where(log.file_path == f), landing, f"part-{i:04d}.parquet")
    final = jobs.stage_log(spark, landing, out, pattern="*.parquet", max_files_per_trigger=5)
    want = duck(small_dir).execute(jobs.HOURLY_EVENT_STAGING_SQL).fetchall()
    assert norm_rows([tuple(r) for r in final.collect()]) == norm_rows(want)


def test_session_stream_matches_batch_table(spark, small_dir):
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="session-")
    lines, files = by_day(spark, small_dir, "event_csv_lines", "file_name")
    for i, f in enumerate(files):
        land(spark, lines.where(lines.file_name == f), landing, f"part-{i:04d}.parquet")
        if i % 3 == 2:
            jobs.maintain_session_items(spark, landing, out, pattern="*.parquet",
                                        max_files_per_trigger=2)
    got = jobs.maintain_session_items(spark, landing, out, pattern="*.parquet")
    want = events.session_tables_load(spark, small_dir)
    assert norm_rows([tuple(r) for r in got.collect()]) == \
        norm_rows([tuple(r) for r in want.collect()])


def test_hourly_refresh_equals_batch_definition(spark, small_dir):
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="hourly-")
    log, files = by_day(spark, small_dir, "listen_events", "file_path")
    catalog = read_table(spark, small_dir, "song_records")
    for i, f in enumerate(files):
        land(spark, log.where(log.file_path == f), landing, f"part-{i:04d}.parquet")
    got = jobs.refresh_star(spark, landing, catalog, out, pattern="*.parquet",
                            max_files_per_trigger=7)
    again = jobs.refresh_star(spark, landing, catalog, out, pattern="*.parquet")
    want = duck(small_dir).execute(music.HOURLY_SONG_PLAYS_SQL).fetchall()
    assert norm_rows([tuple(r) for r in got.collect()]) == norm_rows(want)
    staged = spark.read.parquet(f"{out}/staging_events").select(*music.LOG_COLUMNS).collect()
    assert norm_rows(map(tuple, staged)) == norm_rows(duck(small_dir).execute(jobs.HOURLY_EVENT_STAGING_SQL).fetchall())
    assert again.count() == len(want)


def test_hourly_gate_fails_on_null_user(spark, odd_dir):
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="hourly-odd-")
    land(spark, read_table(spark, odd_dir, "listen_events"), landing, "part-0.parquet")
    catalog = read_table(spark, odd_dir, "song_records")
    try:
        jobs.refresh_star(spark, landing, catalog, out, pattern="*.parquet")
    except Exception as err:
        assert "users_user_id_null" in str(err)
    else:
        raise AssertionError("the gate let a NULL user id through")


def table_of_parts(df, root, name, parts=3):
    df.repartition(parts).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def test_streams_read_tables_of_several_files(spark, small_dir):
    root = tempfile.mkdtemp(prefix="parts-")
    for name in ("listen_events", "event_csv_lines", "song_records"):
        table_of_parts(read_table(spark, small_dir, name), root, name)
    for job in (jobs.hourly_event_staging, jobs.hourly_star_refresh, jobs.session_tables_stream):
        whole, parts = job(spark, small_dir), job(spark, root)
        assert norm_rows([tuple(r) for r in parts.collect()]) == norm_rows([tuple(r) for r in whole.collect()])


def test_replaced_table_leaves_no_old_rows(spark, small_dir):
    root = tempfile.mkdtemp(prefix="replaced-")
    log = read_table(spark, small_dir, "listen_events")
    table_of_parts(log, root, "listen_events")
    assert jobs.hourly_event_staging(spark, root).count() == log.count()
    assert jobs.hourly_event_staging(spark, root).count() == log.count()
    log.limit(100).write.mode("append").parquet(f"{root}/listen_events.parquet")
    assert jobs.hourly_event_staging(spark, root).count() == log.count() + 100
    table_of_parts(log.where("page = 'NextSong'"), root, "listen_events")
    assert jobs.hourly_event_staging(spark, root).count() == log.where("page = 'NextSong'").count()


def test_failed_gate_leaves_stored_tables_unchanged(spark, small_dir):
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="gate-")
    log, catalog = (read_table(spark, small_dir, t) for t in ("listen_events", "song_records"))
    land(spark, log, landing, "part-0.parquet")
    jobs.refresh_star(spark, landing, catalog, out, pattern="*.parquet")
    tables = ("songs", "artists", "users", "time", "songplays")
    before = {t: spark.read.parquet(f"{out}/{t}").count() for t in tables}
    land(spark, log.where("page = 'NextSong'").limit(5).selectExpr(
        *("CAST(NULL AS bigint) AS userId" if c == "userId" else c for c in log.columns)), landing, "part-1.parquet")
    for songs in (catalog, catalog.selectExpr(*("CAST(NULL AS string) AS song_id" if c == "song_id" else c
                                                for c in catalog.columns))):
        try:
            jobs.refresh_star(spark, landing, songs, out, pattern="*.parquet")
        except Exception as err:
            assert "_id_null" in str(err)
        else:
            raise AssertionError("the gate let a NULL key through")
        assert {t: spark.read.parquet(f"{out}/{t}").count() for t in tables} == before


def test_users_follow_their_inserts_over_restarts(spark, odd_dir):
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="users-")
    log = read_table(spark, odd_dir, "listen_events").where("userId % 4 = 1 OR userId IS NULL")
    bounds = ["", "log_data/2018/11/09", "log_data/2018/11/20", "log_data/2018/12/10", "z"]
    for i, (low, high) in enumerate(zip(bounds, bounds[1:])):
        land(spark, log.where((log.file_path >= low) & (log.file_path < high)), landing, f"part-{i}.parquet")
        if i != 1:
            got = users.follow_users(spark, landing, out, files_per_batch=1)
    want = norm_rows(map(tuple, music.users_upserted_rows(log).collect()))
    assert len(want) > 5 and norm_rows(map(tuple, got.collect())) == want
    assert norm_rows(map(tuple, users.follow_users(spark, landing, out).collect())) == want
