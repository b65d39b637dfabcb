"""Daily event CSV jobs against a plain-Python parse of the same lines."""

import csv
import os
import tempfile

import pytest
from sql_comparison import duck

from starloom.plans import events
from starloom.sources.tables import read_table

HEADER = events.EVENT_HEADER


def python_rows(tables_dir):
    lines = duck(tables_dir).execute(
        "SELECT file_name, line_no, line FROM event_csv_lines WHERE line_no > 1").fetchall()
    out = []
    for file_name, line_no, line in lines:
        fields = next(csv.reader([line]))
        fields += [""] * (len(HEADER) - len(fields))
        out.append((file_name, line_no, dict(zip(HEADER, fields))))
    return out


def kept(tables_dir):
    return [r for r in python_rows(tables_dir) if r[2]["artist"] != ""]


def last_per(rows, key):
    best = {}
    for file_name, line_no, f in rows:
        k = key(f)
        if k not in best or (file_name, line_no) > best[k][0]:
            best[k] = ((file_name, line_no), f)
    return {k: v[1] for k, v in best.items()}


@pytest.fixture(params=["small", "odd"])
def tables(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_consolidate(spark, tables):
    got = sorted(tuple(r) for r in events.event_csv_consolidate(spark, tables).collect())
    want = sorted(tuple(f[c] for c in events.EXTRACT) for _, _, f in kept(tables))
    assert got == want


def test_typed(spark, tables):
    got = {(r.file_name, r.line_no): r for r in events.event_csv_typed(spark, tables).collect()}
    rows = python_rows(tables)
    assert len(got) == len(rows)
    for file_name, line_no, f in rows:
        r = got[(file_name, line_no)]
        for name in ("artist", "song", "firstName", "location"):
            assert r[name] == (f[name] or None)
        assert r.sessionId == (int(f["sessionId"]) if f["sessionId"] else None)
        assert r.ts == (int(float(f["ts"])) if f["ts"] else None)
        assert r.length == (float(f["length"]) if f["length"] else None)


def test_typed_fails_on_bad_value(spark):
    # A made-up line whose status is not a number.
    lines = spark.createDataFrame([("f.csv", 2, "a,b,F,1,c,1.5,free,x,PUT,NextSong,1,2,s,oops,3,4")],
                                  "file_name string, line_no int, line string")
    with pytest.raises(Exception):
        events.typed_events(lines).collect()


def test_session_tables(spark, tables):
    got = {(r.session_id, r.item_in_session): (r.artist, r.song, r.length)
           for r in events.session_tables_load(spark, tables).collect()}
    want = last_per(kept(tables), lambda f: (int(f["sessionId"]), int(f["itemInSession"])))
    assert got == {k: (f["artist"], f["song"], float(f["length"])) for k, f in want.items()}


def test_session_item_lookup(spark, tables):
    rows = kept(tables)
    key = min((int(f["sessionId"]), int(f["itemInSession"])) for _, _, f in rows)
    want = last_per([r for r in rows if (int(r[2]["sessionId"]), int(r[2]["itemInSession"]))
                     == key], lambda f: 0)[0]
    got = events.session_item_lookup(spark, tables).collect()
    assert [tuple(r) for r in got] == [(want["artist"], want["song"], float(want["length"]))]


def test_user_session_playlist(spark, tables):
    rows = [r for r in kept(tables) if r[2]["userId"] != ""]
    counts = {}
    for _, _, f in rows:
        k = (int(f["userId"]), int(f["sessionId"]))
        counts[k] = counts.get(k, 0) + 1
    pair = sorted(counts, key=lambda k: (-counts[k], k))[0]
    mine = [r for r in rows if (int(r[2]["userId"]), int(r[2]["sessionId"])) == pair]
    want = last_per(mine, lambda f: int(f["itemInSession"]))
    got = [tuple(r) for r in events.user_session_playlist(spark, tables).collect()]
    assert got == [(i, f["artist"], f["song"], f["firstName"], f["lastName"])
                   for i, f in sorted(want.items())]


def test_song_listeners(spark, tables):
    rows = [r for r in kept(tables) if r[2]["userId"] != ""]
    users = {}
    for _, _, f in rows:
        users.setdefault(f["song"], set()).add(int(f["userId"]))
    song = sorted(users, key=lambda s: (-len(users[s]), s.encode("utf-8")))[0]
    want = last_per([r for r in rows if r[2]["song"] == song], lambda f: int(f["userId"]))
    got = sorted(tuple(r) for r in events.song_listeners(spark, tables).collect())
    assert got == sorted((u, f["firstName"], f["lastName"]) for u, f in want.items())


def test_query_tables_have_one_file_for_each_bucket(spark, small_dir):
    out = tempfile.mkdtemp(prefix="buckets-")
    names = events.store_session_tables(spark, read_table(spark, small_dir, "event_csv_lines").repartition(6),
                                        out, "bucket_test", buckets=5)
    for table in names:
        folders = [f for f in os.listdir(f"{out}/{table}") if f.startswith("bucket=")]
        assert 1 < len(folders) <= 5
        for folder in folders:
            assert len([f for f in os.listdir(f"{out}/{table}/{folder}") if f.endswith(".parquet")]) == 1
    assert spark.table(names["session_items"]).count() == events.session_tables_load(spark, small_dir).count()


def test_rows_without_session_or_song(spark):
    """Lines made up for the test."""
    row = "Band,,,{item},,1.5,free,,,,,{session},{song},,,7"
    lines = spark.createDataFrame(
        [("a.csv", 1, "header"), ("a.csv", 2, row.format(item=0, session="", song="X")),
         ("a.csv", 3, row.format(item=1, session=9, song=""))], "file_name string, line_no int, line string")
    root = tempfile.mkdtemp(prefix="blank-")
    lines.write.parquet(f"{root}/event_csv_lines.parquet")
    assert [tuple(r) for r in events.session_item_lookup(spark, root).collect()] == [("Band", "", 1.5)]


def test_lookups_read_one_bucket(spark, small_dir):
    for found, table in ((events.session_item_lookup(spark, small_dir), "session_items"),
                         (events.user_session_playlist(spark, small_dir), "user_sessions"),
                         (events.song_listeners(spark, small_dir), "song_listeners")):
        out, buckets = events.open_session_tables(spark, small_dir)
        assert found.count() > 0
        plan = found._jdf.queryExecution().executedPlan().toString()
        bucket = plan.split("PartitionFilters: [")[1].split("]")[0]
        assert "(bucket#" in bucket and "xxhash64" not in bucket
        assert len({f.rsplit("/", 2)[1] for f in spark.read.parquet(f"{out}/{table}").inputFiles()}) > 1
        assert "event_csv_lines" not in plan


def test_lookups_follow_new_files(spark):
    """Lines made up for the test."""
    root = tempfile.mkdtemp(prefix="lookup-")
    for number, artist in enumerate(("Old", "New")):
        (spark.createDataFrame([(f"{number}.csv", 1, "header"), (f"{number}.csv", 2, f"{artist},,,0,,1.5,free,,,,,5,X,,,7")],
                               "file_name string, line_no int, line string")
         .write.mode("overwrite").parquet(f"{root}/event_csv_lines.parquet"))
        assert [r["artist"] for r in events.session_item_lookup(spark, root).collect()] == [artist]
    assert events.session_item_lookup(spark, root, 6, 0).count() == 0
