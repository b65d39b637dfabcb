"""Immigration tables and reports against their DuckDB statements."""

import pytest
from sql_comparison import assert_matches_sql, duck

from starloom.plans import immigration as im

CASES = [
    (im.lookup_tables_load, im.LOOKUP_ROWS_SQL),
    (im.immigration_star_load, im.ARRIVAL_FACT_SQL),
    (im.visitor_dimension, im.VISITOR_DIMENSION_SQL),
    (im.visa_dimension, im.VISA_DIMENSION_SQL),
    (im.arrival_status_dimension, im.ARRIVAL_STATUS_DIMENSION_SQL),
    (im.departure_status_dimension, im.DEPARTURE_STATUS_DIMENSION_SQL),
    (im.travel_mode_dimension, im.TRAVEL_MODE_DIMENSION_SQL),
    (im.sas_date_dimension, im.SAS_DATE_DIMENSION_SQL),
    (im.immigration_table_checks, im.TABLE_CHECKS_SQL),
    (im.arrival_null_profile, im.ARRIVAL_NULL_PROFILE_SQL),
    (im.top_residence_countries, im.TOP_RESIDENCE_COUNTRIES_SQL),
    (im.visitors_by_visa, im.VISITORS_BY_VISA_SQL),
    (im.visitors_by_state_city, im.VISITORS_BY_STATE_CITY_SQL),
    (im.visitors_by_state_city_as_written, im.VISITORS_BY_STATE_CITY_AS_WRITTEN_SQL),
    (im.unknown_port_arrivals, im.UNKNOWN_PORT_ARRIVALS_SQL),
    (im.weekly_arrivals, im.WEEKLY_ARRIVALS_SQL),
    (im.weekly_arrivals_as_written, im.WEEKLY_ARRIVALS_AS_WRITTEN_SQL),
    (im.visitors_by_travel_mode, im.VISITORS_BY_TRAVEL_MODE_SQL),
    (im.visitors_by_visa_and_state, im.VISITORS_BY_VISA_AND_STATE_SQL),
    (im.arrival_distinct_counts, im.ARRIVAL_DISTINCT_COUNTS_SQL),
    (im.arrival_reference_check, im.ARRIVAL_REFERENCE_CHECK_SQL),
]

ORDERED = {im.visitors_by_state_city, im.visitors_by_state_city_as_written,
           im.unknown_port_arrivals, im.weekly_arrivals, im.weekly_arrivals_as_written,
           im.top_residence_countries}


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, query, sql, which):
    tables = small_dir if which == "small" else odd_dir
    assert_matches_sql(query(spark, tables), sql, tables, ordered=query in ORDERED)


def test_monthly_visitors_within_five_percent(spark, small_dir):
    got = {r["month"]: r["approx_visitors"]
           for r in im.monthly_visitors_approx(spark, small_dir).collect()}
    exact = dict(duck(small_dir).execute(
        "SELECT CAST(i94mon AS INT), count(DISTINCT admnum) FROM arrival_records GROUP BY 1"
    ).fetchall())
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_star_load_twice_replaces_tables(spark, small_dir):
    first = im.immigration_star_load(spark, small_dir).count()
    second = im.immigration_star_load(spark, small_dir).count()
    assert first == second == duck(small_dir).execute(
        "SELECT count(*) FROM arrival_records").fetchone()[0]
