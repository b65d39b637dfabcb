"""Physical plans: filters and column pruning reach the scan, no Python in the hot path."""

from starloom.plans import events, immigration, music, phone
from starloom.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_play_filter_and_columns_reach_the_scan(spark, small_dir):
    log, catalog = (read_table(spark, small_dir, "listen_events"),
                    read_table(spark, small_dir, "song_records"))
    plan = plan_text(music.lake_songplays(log, catalog))
    assert "EqualTo(page,NextSong)" in plan
    scan = [line for line in plan.splitlines() if "listen_events" in line][0]
    assert "auth" not in scan.split("ReadSchema")[1] and "registration" not in scan


def test_plays_move_without_the_text_of_their_second(spark, small_dir):
    log, catalog = read_table(spark, small_dir, "listen_events"), read_table(spark, small_dir, "song_records")
    moved = [line for line in plan_text(music.lake_songplays(log, catalog)).splitlines() if "Exchange hashpartitioning" in line]
    assert any("user_agent" in line for line in moved)
    assert not any("start_time" in line or "month" in line for line in moved)


def test_month_staging_pushes_the_prefix(spark, small_dir):
    plan = plan_text(music.monthly_event_staging(spark, small_dir))
    assert "StringStartsWith(file_path,log_data/2018/12/)" in plan


def test_no_python_evaluation_in_jobs(spark, small_dir):
    frames = [music.top_songs_by_plays(spark, small_dir), music.users_upserted(spark, small_dir),
              events.event_csv_typed(spark, small_dir), phone.longest_talker(spark, small_dir),
              immigration.weekly_arrivals(spark, small_dir),
              immigration.arrival_null_profile(spark, small_dir)]
    for df in frames:
        plan = plan_text(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_counting_reports_aggregate_before_the_join(spark, small_dir):
    plan = plan_text(music.play_match_rates(spark, small_dir))
    assert "partial_count" in plan


def test_stored_star_prunes_partitions(spark, small_dir):
    music.lake_star_load(spark, small_dir)
    from starloom.session import work_dir
    path = f"{work_dir(spark, 'lake_star', small_dir)}/songplays"
    df = spark.read.parquet(path).where("year = 2018 AND month = 11")
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(year" in plan and "(month" in plan
