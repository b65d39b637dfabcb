"""Every job of the library by name, for the command line and for scheduling.

Each job takes ``(spark, tables_dir)``: ``tables_dir`` holds one Parquet
dataset per raw input (``listen_events.parquet``, ``song_records.parquet``,
…), and the job returns a DataFrame.  Jobs that store tables write them under
the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import (
    constraints, deliveries, events, immigration, inventory, listening, market, music, occupancy, phone, player_feeds, redelivery,
)
from starloom.streaming import jobs as incremental

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # inputs
    "raw_table_row_counts": inventory.raw_table_row_counts,
    # listening star
    "lake_star_load": music.lake_star_load,
    "rowstore_star_load": music.rowstore_star_load,
    "warehouse_star_load": music.warehouse_star_load,
    "hourly_star_refresh": incremental.hourly_star_refresh,
    "hourly_event_staging": incremental.hourly_event_staging,
    "monthly_event_staging": music.monthly_event_staging,
    "staged_text_truncation": music.staged_text_truncation,
    "star_quality_gate": incremental.star_quality_gate,
    "songs_distinct": music.songs_distinct,
    "songs_first_seen": music.songs_first_seen,
    "artists_distinct": music.artists_distinct,
    "artists_first_seen": music.artists_first_seen,
    "users_all_events": music.users_all_events,
    "users_by_level": music.users_by_level,
    "users_upserted": music.users_upserted,
    "users_latest_level": music.users_latest_level,
    "time_named_weekday": music.time_named_weekday,
    "time_numbered_weekday": music.time_numbered_weekday,
    "time_with_milliseconds": music.time_with_milliseconds,
    "play_hash_key_check": music.play_hash_key_check,
    "play_match_rates": music.play_match_rates,
    "top_songs_by_plays": music.top_songs_by_plays,
    "plays_by_weekday_hour": music.plays_by_weekday_hour,
    "session_lengths": music.session_lengths,
    "paid_conversion_by_week": music.paid_conversion_by_week,
    "daily_listeners_approx": music.daily_listeners_approx,
    "user_level_periods": listening.user_level_periods,
    "listener_retention": listening.listener_retention,
    "songs_heard_together": listening.songs_heard_together,
    "song_suggestions": listening.song_suggestions,
    "keyed_delivery_ledger": deliveries.keyed_delivery_ledger,
    "log_redelivery_changes": redelivery.log_redelivery_changes,
    "corrected_hours_rerun": redelivery.corrected_hours_rerun,
    "warehouse_constraint_check": constraints.warehouse_constraint_check,
    # event files of other players
    "player_feed_load": player_feeds.player_feed_load,
    "player_feed_schema": player_feeds.player_feed_schema,
    # wide-row event tables
    "event_csv_typed": events.event_csv_typed,
    "event_csv_consolidate": events.event_csv_consolidate,
    "session_tables_load": events.session_tables_load,
    "session_tables_stream": incremental.session_tables_stream,
    "session_item_lookup": events.session_item_lookup,
    "user_session_playlist": events.user_session_playlist,
    "song_listeners": events.song_listeners,
    # immigration
    "immigration_star_load": immigration.immigration_star_load,
    "lookup_tables_load": immigration.lookup_tables_load,
    "visitor_dimension": immigration.visitor_dimension,
    "visitors_present_by_day": occupancy.visitors_present_by_day,
    "visa_dimension": immigration.visa_dimension,
    "arrival_status_dimension": immigration.arrival_status_dimension,
    "departure_status_dimension": immigration.departure_status_dimension,
    "travel_mode_dimension": immigration.travel_mode_dimension,
    "sas_date_dimension": immigration.sas_date_dimension,
    "immigration_table_checks": immigration.immigration_table_checks,
    "arrival_null_profile": immigration.arrival_null_profile,
    "arrival_distinct_counts": immigration.arrival_distinct_counts,
    "arrival_reference_check": immigration.arrival_reference_check,
    "top_residence_countries": immigration.top_residence_countries,
    "visitors_by_visa": immigration.visitors_by_visa,
    "visitors_by_state_city": immigration.visitors_by_state_city,
    "visitors_by_state_city_as_written": immigration.visitors_by_state_city_as_written,
    "unknown_port_arrivals": immigration.unknown_port_arrivals,
    "weekly_arrivals": immigration.weekly_arrivals,
    "weekly_arrivals_as_written": immigration.weekly_arrivals_as_written,
    "visitors_by_travel_mode": immigration.visitors_by_travel_mode,
    "visitors_by_visa_and_state": immigration.visitors_by_visa_and_state,
    "monthly_visitors_approx": immigration.monthly_visitors_approx,
    # phone records
    "first_text_last_call": phone.first_text_last_call,
    "distinct_phone_count": phone.distinct_phone_count,
    "call_seconds_by_number": phone.call_seconds_by_number,
    "longest_talker": phone.longest_talker,
    "codes_called_from_area": phone.codes_called_from_area,
    "local_call_share": phone.local_call_share,
    "possible_telemarketers": phone.possible_telemarketers,
    # market
    "coins_without_price": market.coins_without_price,
    "price_movers": market.price_movers,
    "price_movers_as_written": market.price_movers_as_written,
}
