"""Wide-row query tables from daily event CSV files.

The daily files are parsed as CSV (quoted fields, doubled quotes), rows
without an artist are dropped, and three tables are stored, each keyed for one
question:

* by session and item   - what was heard at one position of a session,
* by user and session   - a user's songs in one session, in item order,
* by song and user      - who listened to a song.

Each table keeps one row per primary key, the last written (greatest file and
line) winning. It is stored in folders by bucket of its partition key, sorted by
its clustering column, so a key lookup reads one folder of sorted rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from starloom import schemas
from starloom.functions.casting import cast_to_schema, text_to
from starloom.operators.keyed import build_query_table, rows_of_key
from starloom.session import path_exists, use_utc, work_dir
from starloom.sinks.files import report_loaded, write_csv_quoted
from starloom.sources.tables import read_table, table_glob
from starloom.sources.text_files import parse_csv_lines
from starloom.streaming.incremental import input_version

# Column order of the daily event CSV header.
EVENT_HEADER = ["artist", "firstName", "gender", "itemInSession", "lastName", "length", "level",
                "location", "method", "page", "registration", "sessionId", "song", "status",
                "ts", "userId"]
# The eleven columns the query tables need.
EXTRACT = [f.name for f in schemas.EVENT_EXTRACT.fields]
ORDER = ["file_name", "line_no"]


def event_rows(lines: DataFrame) -> DataFrame:
    """Data rows of the daily files as text fields, with file name and line number."""
    return parse_csv_lines(lines, EVENT_HEADER)


def kept_rows(lines: DataFrame) -> DataFrame:
    """Rows whose artist field is not the empty string (a field of spaces is kept)."""
    rows = event_rows(lines)
    return rows.where(F.coalesce(F.col("artist"), F.lit("")) != F.lit(""))


def extract_rows(lines: DataFrame) -> DataFrame:
    """The eleven needed columns as text, empty fields as empty strings."""
    return kept_rows(lines).select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in EXTRACT])


def typed_kept_rows(lines: DataFrame) -> DataFrame:
    """Kept rows with the key columns converted: ids to integers, length to a double."""
    rows = kept_rows(lines)
    return rows.select(
        *ORDER,
        text_to("sessionId", LongType()).alias("session_id"),
        text_to("itemInSession", IntegerType()).alias("item_in_session"),
        text_to("userId", LongType()).alias("user_id"),
        F.col("artist"), F.coalesce("song", F.lit("")).alias("song"),
        text_to("length", DoubleType()).alias("length"),
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"))


def typed_events(lines: DataFrame) -> DataFrame:
    """Every data line with all 16 fields converted; a bad value fails the job."""
    return cast_to_schema(event_rows(lines), schemas.EVENT_CSV_TYPED, strict=True)


# ---------------------------------------------------------------- queries

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "event_csv_lines")


def event_csv_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily event CSV lines parsed and typed, blank fields as NULL."""
    return typed_events(_lines(spark, tables_dir))


def event_csv_consolidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the daily files into one fully quoted CSV of the eleven needed columns.

    Returns the merged file as read back, every value as text.
    """
    path = f"{work_dir(spark, 'event_datafile', tables_dir)}/event_datafile"
    write_csv_quoted(extract_rows(_lines(spark, tables_dir)), path)
    return (spark.read.schema(schemas.EVENT_EXTRACT).option("header", True)
            .option("quote", '"').option("escape", '"').option("nullValue", None)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def store_session_tables(spark: SparkSession, lines: DataFrame, out: str, tag: str,
                         buckets: int | None = None) -> dict[str, str]:
    """Store the three query tables; returns their catalog names.

    The lines are parsed once into a staged Parquet table (which also cuts
    the lineage), and the three tables are built from that.  ``buckets``
    defaults to the session's shuffle partition count, which is sized to the
    data, so a key lookup reads one bucket of that size.
    """
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = f"{out}/kept_rows"
    typed_kept_rows(lines).write.mode("overwrite").parquet(staged)
    typed = spark.read.parquet(staged)
    names = {"session_items": f"session_items_{tag}", "user_sessions": f"user_sessions_{tag}",
             "song_listeners": f"song_listeners_{tag}"}
    build_query_table(typed.select("session_id", "item_in_session", "artist", "song", "length",
                                   *ORDER).dropna(subset=["session_id", "item_in_session"]),
                      ["session_id"], ["item_in_session"], ORDER,
                      f"{out}/session_items", names["session_items"], buckets)
    build_query_table(typed.select("user_id", "session_id", "item_in_session", "artist", "song",
                                   "first_name", "last_name", *ORDER)
                      .dropna(subset=["user_id", "session_id", "item_in_session"]),
                      ["user_id", "session_id"], ["item_in_session"], ORDER,
                      f"{out}/user_sessions", names["user_sessions"], buckets)
    build_query_table(typed.select("song", "user_id", "first_name", "last_name", *ORDER)
                      .dropna(subset=["song", "user_id"]),
                      ["song"], ["user_id"], ORDER,
                      f"{out}/song_listeners", names["song_listeners"], buckets)
    return names


def session_tables_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the three query-keyed tables; returns the table keyed by session and item."""
    out = work_dir(spark, "session_tables", tables_dir)
    names = store_session_tables(spark, _lines(spark, tables_dir), out, out.rsplit("-", 1)[-1])
    return spark.table(names["session_items"]).select("session_id", "item_in_session",
                                                      "artist", "song", "length")


def open_session_tables(spark: SparkSession, tables_dir: str) -> tuple[str, int]:
    """The folder of the three stored query tables and their number of buckets.

    The tables are built when a lookup first needs them, and again when the
    event files have changed.
    """
    use_utc(spark)
    root = work_dir(spark, "session_lookups", tables_dir)
    out = input_version(spark, table_glob(tables_dir, "event_csv_lines"), root)
    if not path_exists(spark, f"{out}/buckets"):
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        store_session_tables(spark, _lines(spark, tables_dir), out, f"lookup_{root.rsplit('-', 1)[-1]}", buckets)
        report_loaded(spark, f"{out}/buckets", {"buckets": buckets})
    return out, spark.read.parquet(f"{out}/buckets").first()["loaded"]


def session_item_lookup(spark: SparkSession, tables_dir: str, session_id: int | None = None,
                        item_in_session: int | None = None) -> DataFrame:
    """Artist, song and length at one position of one session.

    By default the smallest session id and, in it, the smallest item.
    """
    out, buckets = open_session_tables(spark, tables_dir)
    items = spark.read.parquet(f"{out}/session_items")
    if session_id is None:
        session_id, item_in_session = items.agg(F.min(F.struct("session_id", "item_in_session")).alias("k")).first()["k"] or (None, None)
    return (rows_of_key(items, buckets, session_id=session_id).where(F.col("item_in_session") == F.lit(item_in_session).cast("int"))
            .select("artist", "song", "length"))


def user_session_playlist(spark: SparkSession, tables_dir: str, user_id: int | None = None,
                          session_id: int | None = None) -> DataFrame:
    """The songs one user heard in one session, in item order, with the user's name.

    By default the (user, session) pair with the most event rows, ties to the
    smaller user id and then session id.
    """
    out, buckets = open_session_tables(spark, tables_dir)
    if user_id is None:
        counts = (spark.read.parquet(f"{out}/kept_rows").dropna(subset=["user_id", "session_id", "item_in_session"])
                  .groupBy("user_id", "session_id").agg(F.count(F.lit(1)).alias("n")))
        user_id, session_id, _ = counts.orderBy(F.desc("n"), "user_id", "session_id").first() or (None,) * 3
    found = rows_of_key(spark.read.parquet(f"{out}/user_sessions"), buckets, user_id=user_id, session_id=session_id)
    return found.select("item_in_session", "artist", "song", "first_name", "last_name").orderBy("item_in_session")


def song_listeners(spark: SparkSession, tables_dir: str, song: str | None = None) -> DataFrame:
    """Every user who listened to a song title, once each, with their name.

    By default the title with the most distinct users, ties to the smallest text.
    """
    out, buckets = open_session_tables(spark, tables_dir)
    listeners = spark.read.parquet(f"{out}/song_listeners")
    if song is None:
        counts = listeners.groupBy("song").agg(F.count(F.lit(1)).alias("n"))
        song, _ = counts.orderBy(F.desc("n"), "song").first() or (None,) * 2
    return rows_of_key(listeners, buckets, song=song).select("user_id", "first_name", "last_name")
