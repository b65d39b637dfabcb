"""Declared schemas of the raw inputs and of the stored tables.

Reads always pass a schema: Spark then skips inference, prunes to the columns
a job selects and fails loudly when a file disagrees with the declaration.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampType)


_TYPES = {"string": StringType(), "int": IntegerType(), "bigint": LongType(),
          "double": DoubleType(), "boolean": BooleanType(), "date": DateType(),
          "timestamp": TimestampType()}


def struct(spec: str) -> StructType:
    """Build a flat, nullable StructType from ``"name type, name type, ..."``."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


# The 18 fields of one activity-log line.
LOG_FIELDS = struct(
    "artist string, auth string, firstName string, gender string, itemInSession int, "
    "lastName string, length double, level string, location string, method string, "
    "page string, registration bigint, sessionId bigint, song string, status int, "
    "ts bigint, userAgent string, userId bigint")

# The ten fields of one song record.
SONG_FIELDS = struct(
    "song_id string, num_songs int, artist_id string, artist_latitude double, "
    "artist_longitude double, artist_location string, artist_name string, title string, "
    "duration double, year int")

RAW_TABLES: dict[str, StructType] = {
    "listen_events": StructType(LOG_FIELDS.fields + [
        StructField("file_path", StringType()), StructField("line_no", IntegerType())]),
    "song_records": StructType(SONG_FIELDS.fields + [
        StructField("file_path", StringType()), StructField("line_no", IntegerType())]),
    "event_csv_lines": struct("file_name string, line_no int, line string"),
    "arrival_records": struct(
        "cicid double, i94yr double, i94mon double, i94cit double, i94res double, "
        "i94port string, arrdate double, i94mode double, i94addr string, depdate double, "
        "i94bir double, i94visa double, count double, dtadfile string, visapost string, "
        "occup string, entdepa string, entdepd string, entdepu string, matflag string, "
        "biryear double, dtaddto string, gender string, insnum string, airline string, "
        "admnum double, fltno string, visatype string"),
    "city_demographics": struct(
        "City string, State string, Median_Age double, Male_Population double, "
        "Female_Population double, Total_Population double, Number_of_Veterans double, "
        "Foreign_Born double, Average_Household_Size double, State_Code string, "
        "Race string, Count double"),
    "lookup_lines": struct("file_name string, line_no int, line string"),
    "phone_calls": struct(
        "record_no bigint, caller string, callee string, started_at string, seconds string"),
    "phone_texts": struct("record_no bigint, sender string, receiver string, sent_at string"),
    "coin_list": struct("id string, symbol string, name string"),
    "coin_prices": struct(
        "id string, symbol string, name string, current_price double, high_24h double, "
        "low_24h double, price_change_24h double, price_change_percentage_24h double, "
        "market_cap double, last_updated timestamp"),
    "player_feed_lines": struct("file_name string, line_no int, line string"),
}
# A later delivery of log files has the columns of the log.
RAW_TABLES["log_redelivery"] = RAW_TABLES["listen_events"]

# Stored music star.
SONGPLAYS_LAKE = struct(
    "start_time string, user_id bigint, level string, song_id string, artist_id string, "
    "session_id bigint, location string, user_agent string, year int, month int")
USERS = struct("user_id bigint, first_name string, last_name string, gender string, level string")
SONGS = struct("song_id string, title string, artist_id string, year int, duration double")
ARTISTS = struct("artist_id string, artist_name string, artist_location string, "
                 "artist_latitude double, artist_longitude double")
TIME_NAMED = struct("start_time string, hour int, day int, week int, month int, year int, "
                    "weekday string")

# The eleven columns the wide-row query tables need, as text.
EVENT_EXTRACT = struct(
    "artist string, firstName string, gender string, itemInSession string, lastName string, "
    "length string, level string, location string, sessionId string, song string, userId string")

# Header of a daily event CSV, as typed fields.
EVENT_CSV_TYPED = struct(
    "artist string, firstName string, gender string, itemInSession int, lastName string, "
    "length double, level string, location string, method string, page string, "
    "registration bigint, sessionId bigint, song string, status int, ts bigint, userId bigint")

# Check report shared by the quality gates.
CHECK_REPORT = struct(
    "check string, table string, observed bigint, expected bigint, passed boolean")

__all__ = ["struct", "LOG_FIELDS", "SONG_FIELDS", "RAW_TABLES", "SONGPLAYS_LAKE", "USERS",
           "SONGS", "ARTISTS", "TIME_NAMED", "EVENT_EXTRACT", "EVENT_CSV_TYPED",
           "CHECK_REPORT", "BooleanType", "DateType", "DoubleType", "IntegerType",
           "LongType", "StringType", "TimestampType"]
