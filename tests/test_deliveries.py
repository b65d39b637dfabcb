"""Deliveries into stored keyed tables against inserts made one by one."""

import glob
import os
import tempfile

import pytest
from sql_comparison import duck

from starloom.operators.stored_keys import load_delivery, read_changes, stored_rows
from starloom.plans import deliveries
from starloom.sources.tables import read_table

TABLES = ("songs", "artists", "users")


def one_by_one(tables_dir):
    """The ledger and the final users, by a loop over all inserts."""
    con = duck(tables_dir)
    songs = con.execute("""SELECT DISTINCT file_path, song_id, artist_id FROM song_records WHERE line_no = 1 ORDER BY file_path""").fetchall()
    users = con.execute("""SELECT file_path, userId, firstName, lastName, gender, level, min(line_no) FROM listen_events
        WHERE page = 'NextSong' AND userId IS NOT NULL GROUP BY ALL ORDER BY file_path, min(line_no)""").fetchall()
    inserts = [("/".join(f.split("/")[:2]), t, k, None) for f, *keys in songs for t, k in zip(("songs", "artists"), keys)]
    inserts += [("/".join(f.split("/")[:3]), "users", user, list(row)) for f, user, *row, _ in users]
    ledger, stored = {}, {t: {} for t in TABLES}
    for folder, table, key, row in inserts:
        counts = ledger.setdefault((folder, table), [0, 0, 0, 0, 0])
        counts[0] += 1
        if key not in stored[table]:
            stored[table][key] = row
            counts[1] += 1
        elif row and stored[table][key][-1] == "paid":
            stored[table][key][-1] = "free"
            counts[2] += 1
        else:
            counts[3] += 1
        counts[4] = len(stored[table])
    return {(*k, *v) for k, v in ledger.items()}, {(k, *v) for k, v in stored["users"].items()}


def files(out):
    return {f: os.stat(f).st_mtime_ns for t in TABLES for f in glob.glob(f"{out}/{t}/delivery=*/**/*.parquet", recursive=True)}


@pytest.mark.parametrize("kind", ["small", "odd"])
def test_ledger_equals_single_inserts(spark, small_dir, odd_dir, kind):
    tables = small_dir if kind == "small" else odd_dir
    want, _ = one_by_one(tables)
    assert {tuple(r) for r in deliveries.keyed_delivery_ledger(spark, tables).collect()} == want


def test_stopped_load_goes_on(spark, small_dir):
    out = tempfile.mkdtemp(prefix="deliveries-")
    log, catalog = read_table(spark, small_dir, "listen_events"), read_table(spark, small_dir, "song_records")
    log, catalog = log.where("file_path < 'log_data/2018/12/05'"), catalog.where("file_path < 'song_data/E'")
    # A folder that sorts before the others arrives later.
    late = catalog.where("file_path LIKE 'song_data/A/%'")
    started = deliveries.load_deliveries(spark, log, catalog.where("file_path NOT LIKE 'song_data/A/%'"), out, at_most=2)
    assert late.count() > 0
    assert started.select("delivery").distinct().count() == 2
    before = files(out)
    # The third delivery stops between its two tables, and is then loaded again.
    rows = spark.read.parquet(f"{out}/offered/songs").where("folder = 'song_data/2'").drop("folder", "bucket")
    load_delivery(rows, f"{out}/songs", deliveries.TABLES["songs"][1], ["song_id"], ["file_path", "line_no"], 2)
    ledger = deliveries.load_deliveries(spark, log, catalog, out).collect()
    after = files(out)
    assert before.items() <= after.items() and len(after) > len(before)
    assert sorted(deliveries.load_deliveries(spark, log, catalog, out).collect()) == sorted(ledger)
    assert files(out) == after
    assert all(r["offered"] == r["inserted"] + r["changed"] + r["ignored"] for r in ledger)
    stored = {r["table_name"]: r["stored"] for r in sorted(ledger, key=lambda r: r["stored"])}
    for name, (key, schema) in deliveries.TABLES.items():
        held = stored_rows(read_changes(spark, f"{out}/{name}", schema), [key])
        assert held.count() == held.select(key).distinct().count() == stored[name]


def test_users_keep_their_first_row(spark, small_dir):
    out = tempfile.mkdtemp(prefix="deliveries-users-")
    log, catalog = read_table(spark, small_dir, "listen_events"), read_table(spark, small_dir, "song_records")
    deliveries.load_deliveries(spark, log, catalog.limit(0), out)
    held = stored_rows(read_changes(spark, f"{out}/users", deliveries.TABLES["users"][1]), ["user_id"])
    assert {tuple(r) for r in held.collect()} == one_by_one(small_dir)[1]


def test_only_buckets_of_the_keys_are_read(spark):
    path = tempfile.mkdtemp(prefix="buckets-")
    rows = spark.range(40).selectExpr("id AS k", "'a' AS v", "1 AS place")
    load_delivery(rows, path, "k bigint, v string", ["k"], ["place"], 0)
    changes = read_changes(spark, path, "k bigint, v string")
    plan = changes.where("bucket IN (2) AND delivery < 3")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "bucket" in plan.split("PartitionFilters: [")[1].split("]")[0]
    # A key that is stored stays as it is, and a new one comes in.
    load_delivery(spark.createDataFrame([(3, "b", 1), (99, "b", 1)], "k bigint, v string, place int"), path, "k bigint, v string", ["k"], ["place"], 1)
    held = {r["k"]: r["v"] for r in stored_rows(read_changes(spark, path, "k bigint, v string"), ["k"]).collect()}
    assert len(held) == 41 and held[3] == "a" and held[99] == "b"


def test_one_pass_makes_the_changes_of_single_deliveries(spark):
    # Repeated, missing and once stored keys, in order and not.
    rows = [(0, 1, "paid", 1), (0, 1, "free", 2), (0, 2, "paid", 3), (0, None, "paid", 4), (0, 5, None, 5), (1, 3, "free", 1), (1, 2, "paid", 2),
            (1, None, "paid", 3), (1, None, "free", 4), (1, 4, "paid", 5), (2, 2, "free", 1), (2, 5, "paid", 2), (3, 4, "free", 2), (3, 4, "paid", 1), (3, 6, "paid", 3)]
    inserts = spark.createDataFrame(rows, "delivery int, k bigint, level string, place int")
    for conflict in (None, ("level", "paid", "free")):
        root = tempfile.mkdtemp(prefix="one-pass-")
        for number in range(4):
            load_delivery(inserts.where(f"delivery = {number}").drop("delivery"), f"{root}/single", "k bigint, level string", ["k"], ["place"], number, conflict)
        load_delivery(inserts.where("delivery = 0").drop("delivery"), f"{root}/passes", "k bigint, level string", ["k"], ["place"], 0, conflict)
        load_delivery(inserts.where("delivery > 0"), f"{root}/passes", "k bigint, level string", ["k"], ["place"], [1, 2, 3], conflict)
        load_delivery(inserts, f"{root}/pass", "k bigint, level string", ["k"], ["place"], range(4), conflict)
        single, passes, whole = (sorted(map(str, read_changes(spark, f"{root}/{name}", "k bigint, level string").collect())) for name in ("single", "passes", "pass"))
        assert single == passes == whole
        # Each delivery stores its first row without a key.
        assert sum("k=None" in row for row in single) == 2


def test_stopped_pass_leaves_nothing_behind(spark):
    path = tempfile.mkdtemp(prefix="stopped-pass-")
    inserts = spark.createDataFrame([(0, 1, "a", 1), (1, 2, "b", 1)], "delivery int, k bigint, v string, place int")
    load_delivery(inserts, path, "k bigint, v string", ["k"], ["place"], [0, 1])
    # Before the next try, a row came in that stores the second key earlier.
    more = inserts.union(spark.createDataFrame([(0, 2, "c", 2)], inserts.schema))
    load_delivery(more, path, "k bigint, v string", ["k"], ["place"], [0, 1])
    assert {(r["k"], r["v"], r["delivery"]) for r in read_changes(spark, path, "k bigint, v string").collect()} == {(1, "a", 0), (2, "c", 0)}


def test_due_deliveries_are_read_once(spark, small_dir, monkeypatch):
    loads = []
    monkeypatch.setattr(deliveries, "load_delivery", lambda *given: loads.append(given) or load_delivery(*given))
    log, catalog = read_table(spark, small_dir, "listen_events"), read_table(spark, small_dir, "song_records")
    ledger = deliveries.load_deliveries(spark, log, catalog, tempfile.mkdtemp(prefix="deliveries-once-"))
    assert ledger.select("delivery").distinct().count() > 3
    assert len(loads) == len(TABLES)
