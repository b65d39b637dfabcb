"""Second deliveries and declared constraints against their SQL."""

import glob
import os
import tempfile

import pytest
from sql_comparison import assert_matches_sql, norm_rows
from starloom.plans import constraints, redelivery
from starloom.session import work_dir
from starloom.sources.tables import read_table


@pytest.mark.parametrize("query, sql", [
    (redelivery.corrected_hours_rerun, redelivery.CORRECTED_HOURS_RERUN_SQL),
    (constraints.warehouse_constraint_check, constraints.WAREHOUSE_CONSTRAINT_CHECK_SQL)])
@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, tables, query, sql):
    tables_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, tables_dir), sql, tables_dir)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_line_changes_match_sql(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    joined = redelivery.log_redelivery_changes(spark, tables_dir).selectExpr("file_path", "line_no", "change", "array_join(fields, ',') AS fields")
    sql = f"SELECT file_path, line_no, change, array_to_string(fields, ',') AS fields FROM ({redelivery.LOG_REDELIVERY_CHANGES_SQL})"
    assert_matches_sql(joined, sql, tables_dir)


def test_a_delivery_changes_nothing_in_itself(spark, odd_dir):
    again = read_table(spark, odd_dir, "log_redelivery")
    assert redelivery.line_changes(again, again).count() == 0
    assert redelivery.changed_hours(again, again).count() == 0


def test_repeated_delivery_leaves_the_fact(spark, small_dir):
    out = tempfile.mkdtemp(prefix="hours-")
    log, again, catalog = (read_table(spark, small_dir, t) for t in ("listen_events", "log_redelivery", "song_records"))
    redelivery.load_plays(log, catalog, out, 1)
    first = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{out}/songplays/run=1/*.parquet")}
    rows = [norm_rows(map(tuple, redelivery.reload_corrected_hours(spark, log, again, catalog, out).collect())) for _ in range(2)]
    assert rows[0] == rows[1] and {r[0] for r in rows[0]} == {1, 2}
    assert {f: os.stat(f).st_mtime_ns for f in first} == first


def test_broken_values_can_be_looked_up(spark, small_dir):
    report = {(r["column_name"], r["rule"]): r["broken"] for r in constraints.warehouse_constraint_check(spark, small_dir).collect()}
    values = spark.read.parquet(f"{work_dir(spark, 'constraints', small_dir)}/broken_values")
    found = values.where("column_name = 'start_time' AND rule = 'reference'")
    assert found.count() > 0 and found.agg({"rows": "sum"}).first()[0] == report["start_time", "reference"]
