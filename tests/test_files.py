"""Readers and writers over real files: round trips against the tables they came from."""

import csv
import os
import tempfile

from sql_comparison import duck, norm_rows

from starloom import schemas
from starloom.functions.sql import register_sql_functions
from starloom.plans import events, music
from starloom.session import session_conf
from starloom.sinks import files
from starloom.sources import text_files
from starloom.sources.tables import read_table


def write_json_tree(con_rows, root, fields):
    """Write rows (dicts with file_path) as JSON lines into the files they name."""
    import json
    handles = {}
    for row in con_rows:
        path = os.path.join(root, row["file_path"])
        if path not in handles:
            os.makedirs(os.path.dirname(path), exist_ok=True)
            handles[path] = open(path, "w", encoding="utf-8")
        handles[path].write(json.dumps({k: row[k] for k in fields if row[k] is not None}) + "\n")
    for h in handles.values():
        h.close()


def table_dicts(tables_dir, name):
    cur = duck(tables_dir).execute(f"SELECT * FROM {name} ORDER BY file_path, line_no")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def test_lake_star_from_files_equals_table_load(spark, small_dir):
    root = tempfile.mkdtemp(prefix="files-")
    write_json_tree(table_dicts(small_dir, "song_records"), root,
                    [f.name for f in schemas.SONG_FIELDS.fields])
    write_json_tree(table_dicts(small_dir, "listen_events"), root, music.LOG_COLUMNS)
    out = tempfile.mkdtemp(prefix="star-")
    paths = music.run_music_star(spark, f"{root}/song_data", f"{root}/log_data", out, "lake")
    got = spark.read.parquet(paths["songplays"]).select(*[f.name for f in
                                                          schemas.SONGPLAYS_LAKE.fields])
    want = duck(small_dir).execute(music.LAKE_SONG_PLAYS_SQL).fetchall()
    assert norm_rows([tuple(r) for r in got.collect()]) == norm_rows(want)
    for variant in ("rowstore", "warehouse", "hourly"):
        stored = music.run_music_star(spark, f"{root}/song_data", f"{root}/log_data",
                                      f"{out}-{variant}", variant)
        assert spark.read.parquet(stored["songplays"]).count() > 0


def test_numbered_json_lines_keep_file_order(spark, small_dir):
    root = tempfile.mkdtemp(prefix="files-")
    rows = table_dicts(small_dir, "song_records")
    write_json_tree(rows, root, [f.name for f in schemas.SONG_FIELDS.fields])
    got = music.read_song_files(spark, f"{root}/song_data")
    first = {(r.file_path.split(root + "/")[-1], r.line_no): r.song_id for r in got.collect()}
    counters = {}
    for r in rows:
        counters[r["file_path"]] = counters.get(r["file_path"], 0) + 1
        assert first[(r["file_path"], counters[r["file_path"]])] == r["song_id"]


def test_csv_folder_round_trip(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="csv-")
    lines = duck(small_dir).execute(
        "SELECT file_name, line FROM event_csv_lines ORDER BY file_name, line_no").fetchall()
    for name, line in lines:
        with open(os.path.join(folder, os.path.basename(name)), "a", encoding="utf-8") as f:
            f.write(line + "\n")
    schema = schemas.struct(", ".join(f"{c} string" for c in events.EVENT_HEADER))
    got = text_files.read_csv_folder(spark, folder, schema)
    want = events.event_rows(read_table(spark, small_dir, "event_csv_lines")).drop(
        "file_name", "line_no")
    assert norm_rows([tuple(r) for r in got.collect()]) == \
        norm_rows([tuple(r) for r in want.collect()])


def test_quoted_csv_keeps_spaces_and_quotes(spark):
    out = tempfile.mkdtemp(prefix="quoted-")
    df = spark.createDataFrame([(' x "y, z" ', "")], "a string, b string")
    files.write_csv_quoted(df, f"{out}/t")
    part = [p for p in os.listdir(f"{out}/t") if p.endswith(".csv")][0]
    with open(f"{out}/t/{part}", encoding="utf-8") as f:
        rows = list(csv.reader(f))
    assert rows == [["a", "b"], [' x "y, z" ', ""]]


def test_headerless_and_delimited(spark):
    folder = tempfile.mkdtemp(prefix="delim-")
    # Made-up call records and a semicolon lookup with padded fields.
    with open(f"{folder}/calls.csv", "w") as f:
        f.write("(080)123,90000 11111,01-09-2016 06:01:59,186\n")
    with open(f"{folder}/ports.csv", "w") as f:
        f.write("CODE;CITY_STATE\n ABC ; Somewhere, XX \n")
    calls = text_files.read_headerless_csv(spark, f"{folder}/calls.csv", schemas.struct(
        "caller string, callee string, started_at string, seconds int")).collect()
    assert tuple(calls[0]) == ("(080)123", "90000 11111", "01-09-2016 06:01:59", 186)
    ports = text_files.read_delimited(spark, f"{folder}/ports.csv", ";").collect()
    assert tuple(ports[0]) == (" ABC ", " Somewhere, XX ")


def test_period_folder(spark, small_dir):
    root = tempfile.mkdtemp(prefix="files-")
    write_json_tree(table_dicts(small_dir, "listen_events"), root, music.LOG_COLUMNS)
    month = text_files.read_json_period(spark, root, "log_data/{year}/{month}", "2018-12-15",
                                        schemas.LOG_FIELDS)
    want = duck(small_dir).execute(music.MONTHLY_EVENT_STAGING_SQL).fetchall()
    assert month.count() == len(want)


def test_prefixes_are_loaded_once(spark, small_dir):
    root, target = tempfile.mkdtemp(prefix="files-"), tempfile.mkdtemp(prefix="staged-") + "/songs"
    write_json_tree(table_dicts(small_dir, "song_records"), root, schemas.SONG_FIELDS.fieldNames())
    prefixes = {name: f"{root}/song_data/{name}" for name in sorted(os.listdir(f"{root}/song_data"))[:7]}
    half = text_files.stage_prefixes(spark, prefixes, schemas.SONG_FIELDS, target, at_once=2, at_most=3)
    assert {r[0] for r in half.select("prefix").distinct().collect()} == set(list(prefixes)[:3])
    kept = {f: os.stat(f.removeprefix("file://")).st_mtime_ns for f in half.inputFiles()}
    # The load stopped after writing the fourth folder but before recording it.
    fourth = list(prefixes)[3]
    spark.read.parquet(target).limit(2).drop("prefix").write.parquet(f"{target}/prefix={fourth}")
    whole = text_files.stage_prefixes(spark, prefixes, schemas.SONG_FIELDS, target, at_once=2)
    want = [r for name in prefixes for r in duck(small_dir).execute(
        f"SELECT * EXCLUDE (file_path, line_no) FROM song_records WHERE file_path LIKE 'song_data/{name}/%'").fetchall()]
    assert norm_rows(map(tuple, whole.drop("prefix").collect())) == norm_rows(want)
    assert {f: os.stat(f.removeprefix("file://")).st_mtime_ns for f in kept} == kept


def test_large_trees_are_read_in_parts(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="tree-")
    names = [f"{folder}/{n}.json" for folder in ("A/B", "A/C[1]", "A", "D", ".", "E/x.json") for n in range(5)]
    for number, name in enumerate([*names, "_hidden/1.json", "D/2.txt"]):
        os.makedirs(os.path.dirname(f"{root}/song_data/{name}"), exist_ok=True)
        with open(f"{root}/song_data/{name}", "w", encoding="utf-8") as file:
            file.write(f'{{"song_id": "S{number}"}}\n')
    monkeypatch.setattr(text_files, "FILES_PER_READ", 6)
    parts = list(text_files.tree_parts(spark, f"{root}/song_data"))
    assert len(parts) >= 5
    staged, files_read = music.stage_song_tree(spark, f"{root}/song_data", f"{root}/staged")
    assert files_read == 30
    assert sorted(r.song_id for r in staged.collect()) == sorted(f"S{n}" for n in range(30))


def test_partitioned_tables_have_no_checksum_files(spark):
    out = tempfile.mkdtemp(prefix="parts-")
    # What a session does that wasn't set up by this library.
    with session_conf(spark, {"fs.file.impl": "org.apache.hadoop.fs.LocalFileSystem"}):
        files.write_parquet(spark.range(20).selectExpr("id", "id % 5 AS k"), f"{out}/t", ["k"])
    found = [name for _, _, names in os.walk(f"{out}/t") for name in names]
    assert len([name for name in found if name.endswith(".parquet")]) == 5
    assert not [name for name in found if name.endswith(".crc") and "part-" in name]


def test_small_files_are_merged(spark):
    root = tempfile.mkdtemp(prefix="small-")
    for i in range(12):
        files.write_parquet(spark.range(i * 500, i * 500 + 500).selectExpr("id", "sha2(CAST(id AS string), 256) AS s").coalesce(1), f"{root}/t", mode="append")
    sizes = [os.path.getsize(f.removeprefix("file://")) for f in spark.read.parquet(f"{root}/t").inputFiles()]
    files.merge_small_files(spark, f"{root}/t", f"{root}/merged", file_bytes=sum(sizes) // 3 + 1000)
    merged = spark.read.parquet(f"{root}/merged")
    assert len(sizes) == 12 and 3 <= len(merged.inputFiles()) <= 4
    assert sorted(r[0] for r in merged.select("id").collect()) == list(range(6000))
    files.merge_small_files(spark, f"{root}/t", f"{root}/merged")
    assert len(spark.read.parquet(f"{root}/merged").inputFiles()) == 1


def test_fact_and_dimension_loads(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS loads")
    files.reset_tables(spark, "loads", {"fact": "id bigint, a string, b string"})
    df = spark.createDataFrame([(2, "x", "ignored")], "id bigint, a string, b string")
    files.load_fact(df, "loads.fact", ["id", "a"], truncate=True)
    files.load_dimension(df, "loads.fact", ["a", "id"], append=True)
    rows = sorted(tuple(r) for r in spark.table("loads.fact").collect())
    assert rows == [(2, "x", None), (2, "x", None)]
    files.load_fact(df, "loads.fact", ["id"], truncate=True)
    assert [tuple(r) for r in spark.table("loads.fact").collect()] == [(2, None, None)]


def test_sql_steps_and_sql_function(spark):
    register_sql_functions(spark)
    days = spark.createDataFrame([(20545.9,), (-0.5,)], "d double")
    files.run_sql_steps(spark, {"days": days},
                        ["CREATE OR REPLACE TEMPORARY VIEW dated AS "
                         "SELECT sas_date(d) AS day FROM days"])
    got = sorted(str(r.day) for r in spark.table("dated").collect())
    assert got == ["1959-12-31", "2016-04-01"]


def test_json_paths_top_level_and_nested(spark):
    # Made-up log lines: one complete, one with a missing key and a bad number.
    lines = spark.createDataFrame([('{"a": "x", "n": 3, "o": {"k": 1.5}}',),
                                   ('{"n": "oops"}',)], "value string")
    schema = schemas.struct("a string, n int, k double")
    flat = text_files.read_json_by_paths(lines, [("a", "$.a"), ("n", "$.n")],
                                         schemas.struct("a string, n int"))
    assert [tuple(r) for r in flat.collect()] == [("x", 3), (None, None)]
    nested = text_files.read_json_by_paths(lines, [("a", "$.a"), ("n", "$.n"),
                                                   ("k", "$.o.k")], schema)
    assert [tuple(r) for r in nested.collect()] == [("x", 3, 1.5), (None, None, None)]


def test_many_folders_have_the_layout_of_other_partitioned_tables(spark):
    root = tempfile.mkdtemp(prefix="folders-")
    # Made-up keys with characters that folder names escape.
    keys = ["a", "A b", "x/y=z", "50%", "q\"'?*[]{^", "é ß", "", None, "tab\t"]
    rows = [(i, k, 2000 + i % 2 if i % 3 else None, None if i % 5 == 0 else i / 2) for i in range(40) for k in keys]
    table = spark.createDataFrame(rows, "id int, key string, year int, seconds double")
    for _ in range(2):
        files.write_many_folders(table, f"{root}/many", ["year", "key"])
    files.write_parquet(table, f"{root}/plain", ["year", "key"])

    def found(name):
        stored = spark.read.parquet(f"{root}/{name}")
        return stored.schema, sorted(map(repr, stored.collect())), {os.path.relpath(d, f"{root}/{name}") for d, _, _ in os.walk(f"{root}/{name}")}

    assert found("many") == found("plain")
    files.write_many_folders(table.limit(0), f"{root}/many", ["year", "key"])
    assert os.listdir(f"{root}/many") == ["_SUCCESS"]


def test_a_folder_over_many_batches_is_one_file(spark):
    root = tempfile.mkdtemp(prefix="folders-")
    with session_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        files.write_many_folders(spark.range(50).selectExpr("id", "id % 2 AS part"), root, ["part"])
    assert [len(os.listdir(f"{root}/part={n}")) for n in range(2)] == [1, 1]
    assert sorted(r.id for r in spark.read.parquet(root).collect()) == list(range(50))
