"""Stored songs, artists and users that grow delivery by delivery.

A delivery is one folder of song files or one month of log files. Songs and artists
keep the first row seen of each id. A user's later inserts are ignored, but turn a
stored paid user into a free one.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.keyed import key_bucket
from starloom.operators.stored_keys import KEY_BUCKETS, load_delivery, read_changes
from starloom.plans.music import FILE_ORDER, first_records, plays
from starloom.session import path_exists, use_utc, work_dir
from starloom.sinks.files import write_parquet
from starloom.sources.tables import read_table
from starloom.streaming.incremental import input_version

#: Stored tables with their key and columns.
TABLES = {
    "songs": ("song_id", "song_id string, title string, artist_id string, year int, duration double"),
    "artists": ("artist_id", "artist_id string, artist_name string, artist_location string, artist_latitude double, artist_longitude double"),
    "users": ("user_id", "user_id bigint, first_name string, last_name string, gender string, level string"),
}
PAID_TURNS_FREE = ("level", "paid", "free")
SONG_FOLDER, LOG_FOLDER = "^(song_data/[^/]+)/", "^(log_data/[^/]+/[^/]+)/"


def _columns(table: str) -> list[str]:
    return [c.split()[0] for c in TABLES[table][1].split(", ")]


def offered_inserts(log: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """What each table is offered: its rows with their place in the files and the folder they came in."""
    songs = first_records(catalog).dropDuplicates(FILE_ORDER).withColumn("folder", F.regexp_extract("file_path", SONG_FOLDER, 1))
    users = (plays(log).where("userId IS NOT NULL").select(
        F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "gender", "level", *FILE_ORDER)
        .groupBy("file_path", *_columns("users")).agg(F.min("line_no").alias("line_no"))
        .withColumn("folder", F.regexp_extract("file_path", LOG_FOLDER, 1)))
    return {name: (users if name == "users" else songs).select(*_columns(name), *FILE_ORDER, "folder") for name in TABLES}


def load_deliveries(spark: SparkSession, log: DataFrame, catalog: DataFrame, out: str, at_most: int | None = None) -> DataFrame:
    """Load all deliveries that aren't finished yet, in turn, into the tables under ``out``; returns the ledger.

    Song folders come first, and folders are taken in the order of their files;
    those that are new in a later run come after all earlier ones. A folder counts
    as delivered whole, so files added to a finished one aren't loaded. All that
    are due are loaded in one pass over their rows; if it is stopped, the next run
    starts again with the first of them.
    ``at_most`` stops after so many deliveries; the next run goes on from there.
    The ledger has a row for each delivery and table with any insert: how many it
    ``offered``, which of them were ``inserted``, ``changed`` a stored row or were
    ``ignored``, and how many rows the table then ``stored``.
    """
    for name, inserts in offered_inserts(log, catalog).items():
        write_parquet(inserts.withColumn("bucket", key_bucket([TABLES[name][0]], KEY_BUCKETS)), f"{out}/offered/{name}", ["folder"])
    offered = {name: spark.read.schema(f"{TABLES[name][1]}, file_path string, line_no int, bucket int, folder string")
               .parquet(f"{out}/offered/{name}") for name in TABLES}
    # One row for each folder and table; it bounds what is collected.
    contents = [(r["folder"], name, r["buckets"], r["n"]) for name, inserts in offered.items() for r in inserts.groupBy("folder").agg(
        F.collect_set("bucket").alias("buckets"), F.count("*").alias("n")).collect()]
    # Folders keep the number that they were given first, also when others come in between later.
    planned = f"{out}/planned"
    numbers = {r["folder"]: r["delivery"] for r in spark.read.parquet(planned).collect()} if path_exists(spark, planned) else {}
    new = sorted({c[0] for c in contents} - set(numbers), key=lambda f: (not f.startswith("song_data/"), f + "/"))
    if new:
        new = [(len(numbers) + i, folder) for i, folder in enumerate(new)]
        spark.createDataFrame(new, "delivery int, folder string").coalesce(1).write.mode("append").parquet(planned)
        numbers |= {folder: delivery for delivery, folder in new}
    folders = {delivery: folder for folder, delivery in numbers.items()}
    finished = f"{out}/finished"
    done = {r["delivery"] for r in spark.read.parquet(finished).collect()} if path_exists(spark, finished) else set()

    pending = sorted(folders.keys() - done)[:at_most]
    due = spark.read.schema("delivery int, folder string").parquet(planned).where(F.col("delivery").isin(pending))

    def load(name: str) -> None:
        key, schema = TABLES[name]
        touched = {bucket for folder, table, buckets, _ in contents if table == name and numbers[folder] in pending for bucket in buckets}
        if touched:
            inserts = offered[name].where(F.col("folder").isin([folders[d] for d in pending])).join(due, "folder").drop("folder", "bucket")
            load_delivery(inserts, f"{out}/{name}", schema, [key], FILE_ORDER, pending, PAID_TURNS_FREE if name == "users" else None, sorted(touched))

    if pending:
        # The tables don't depend on each other.
        with ThreadPoolExecutor() as tables:
            list(tables.map(load, TABLES))
        spark.createDataFrame([(d,) for d in pending], "delivery int").coalesce(1).write.mode("append").parquet(finished)
        done.update(pending)
    return _ledger(spark, out, [(numbers[f], f, name, n) for f, name, _, n in contents if numbers[f] in done])


def _ledger(spark: SparkSession, out: str, offered: list[tuple]) -> DataFrame:
    effects = [read_changes(spark, f"{out}/{name}", schema).groupBy("delivery").agg(
        F.count_if("inserted").alias("inserted"), F.count_if("changed").alias("changed")).withColumn("table_name", F.lit(name))
        for name, (_, schema) in TABLES.items()]
    effects = effects[0].unionByName(effects[1]).unionByName(effects[2])
    loaded = (spark.createDataFrame(offered, "delivery int, folder string, table_name string, offered bigint")
              .join(effects, ["delivery", "table_name"], "left").na.fill(0, ["inserted", "changed"]))
    so_far = Window.partitionBy("table_name").orderBy("delivery")
    return loaded.select(F.col("folder").alias("delivery"), "table_name", "offered", "inserted", "changed",
                         (F.col("offered") - F.col("inserted") - F.col("changed")).alias("ignored"),
                         F.sum("inserted").over(so_far).alias("stored"))


def keyed_delivery_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each delivery of song and log files did to the stored songs, artists and users."""
    use_utc(spark)
    log, catalog = read_table(spark, tables_dir, "listen_events"), read_table(spark, tables_dir, "song_records")
    source = f"{tables_dir.rstrip('/')}/{{listen_events,song_records}}.parque[t]"
    return load_deliveries(spark, log, catalog, input_version(spark, source, work_dir(spark, "deliveries", tables_dir)))
