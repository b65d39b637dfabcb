"""Phone answers, market reports and raw counts against their DuckDB statements."""

import pytest
from sql_comparison import assert_matches_sql

from starloom.plans import inventory, market, phone

CASES = [
    (phone.first_text_last_call, phone.FIRST_TEXT_LAST_CALL_SQL),
    (phone.distinct_phone_count, phone.DISTINCT_PHONE_COUNT_SQL),
    (phone.call_seconds_by_number, phone.CALL_SECONDS_BY_NUMBER_SQL),
    (phone.longest_talker, phone.LONGEST_TALKER_SQL),
    (phone.codes_called_from_area, phone.CODES_CALLED_FROM_AREA_SQL),
    (phone.local_call_share, phone.LOCAL_CALL_SHARE_SQL),
    (phone.possible_telemarketers, phone.POSSIBLE_TELEMARKETERS_SQL),
    (market.coins_without_price, market.COINS_WITHOUT_PRICE_SQL),
    (market.price_movers, market.PRICE_MOVERS_SQL),
    (market.price_movers_as_written, market.PRICE_MOVERS_AS_WRITTEN_SQL),
    (inventory.raw_table_row_counts, inventory.RAW_TABLE_ROW_COUNTS_SQL),
]
ORDERED = {phone.codes_called_from_area, phone.possible_telemarketers}


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, query, sql, which):
    tables = small_dir if which == "small" else odd_dir
    assert_matches_sql(query(spark, tables), sql, tables, ordered=query in ORDERED)


def test_not_in_semantics(spark):
    left = spark.createDataFrame([(1,), (2,)], "id int")
    one = spark.createDataFrame([(1,)], "id int")
    with_null = spark.createDataFrame([(1,), (None,)], "id int")
    empty = spark.createDataFrame([], "id int")
    ids = lambda df: sorted(r.id for r in market.not_in(left, df, "id").collect())
    assert ids(one) == [2]
    assert ids(with_null) == []
    assert ids(empty) == [1, 2]


def test_movers_threshold_edges(spark):
    prices = spark.createDataFrame(
        [(str(p), "s", "n", float(c), float(p)) for p, c in
         [(6, 1), (5, 1), (-3, -1), (-5, -1), (-8, -1), (7, -1)]],
        "id string, symbol string, name string, price_change_24h double, "
        "price_change_percentage_24h double")
    default = sorted(r.id for r in market.movers(prices).collect())
    written = sorted(r.id for r in market.movers(prices, as_written=True).collect())
    assert default == ["-8", "6"]
    # The sign-disagreeing row (+7 percent, negative change) passes only as written.
    assert written == ["-3", "6", "7"]


def test_share_is_null_without_calls(spark, small_dir):
    row = phone.local_call_share(spark, small_dir, area="nonexistent").collect()[0]
    assert row.calls_from_area == 0 and row.share is None


def test_phone_prefix_rules(spark):
    from starloom.functions.text import phone_prefix
    df = spark.createDataFrame([("(04344)123456",), ("98440 12345",), ("1401234567",),
                                ("555",)], "n string")
    assert [r[0] for r in df.select(phone_prefix("n")).collect()] == ["04344", "9844", "140",
                                                                       None]
