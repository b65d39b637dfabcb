"""Coin list and price snapshot: stored tables and two reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.schemas import struct
from starloom.session import work_dir
from starloom.sinks.files import replace_table, report_loaded
from starloom.sources.tables import read_table
from starloom.sources.text_files import read_json_arrays

COIN_COLUMNS = ["id", "symbol", "name"]
PRICE_COLUMNS = ["id", "symbol", "name", "current_price", "high_24h", "low_24h",
                 "price_change_24h", "price_change_percentage_24h"]
COIN_SCHEMA = struct("id string, symbol string, name string")
PRICE_SCHEMA = struct(
    "id string, symbol string, name string, current_price double, high_24h double, "
    "low_24h double, price_change_24h double, price_change_percentage_24h double")


def not_in(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows of ``left`` whose key is ``NOT IN`` the keys of ``right``.

    SQL semantics: a NULL among the right keys empties the result, an empty
    right side keeps every row, and a NULL left key is never kept (unless the
    right side is empty).  Written as a hash anti join plus an uncorrelated
    ``EXISTS`` test, so neither side is broadcast or compared pairwise.
    """
    right_keys = right.select(F.col(key).alias("_k"))
    anti = left.join(right_keys, left[key] == right_keys["_k"], "left_anti")
    right_is_empty = ~right_keys.exists()
    right_has_null = right_keys.where(F.col("_k").isNull()).exists()
    return anti.where(right_is_empty | (F.col(key).isNotNull() & ~right_has_null))


def movers(prices: DataFrame, threshold: float = 5.0, as_written: bool = False) -> DataFrame:
    """Coins whose 24-hour change passes a signed threshold.

    Rises need ``price_change_24h > 0`` and a percentage above ``threshold``;
    falls need ``price_change_24h < 0`` and a percentage below ``-threshold``.
    ``as_written=True`` keeps falls whose percentage is *above* ``-threshold``.
    """
    pct, change = F.col("price_change_percentage_24h"), F.col("price_change_24h")
    rise = (change > 0) & (pct > F.lit(threshold))
    fall = (change < 0) & ((pct > F.lit(-threshold)) if as_written else (pct < F.lit(-threshold)))
    return prices.where(rise | fall).select("id", "symbol", "name", "price_change_percentage_24h")


def load_snapshot(spark: SparkSession, coins_path: str, prices_path: str, database: str,
                  location: str) -> tuple[DataFrame, dict[str, int]]:
    """Replace the coin and price tables from saved JSON arrays.

    Other fields of the records are dropped, absent ones are NULL.  Returns
    the stored price table and the number of rows loaded into each table.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} "
              f"LOCATION '{location}/{spark.sparkContext.applicationId}'")
    coins = read_json_arrays(spark, coins_path, COIN_SCHEMA).select(*COIN_COLUMNS)
    prices = read_json_arrays(spark, prices_path, PRICE_SCHEMA).select(*PRICE_COLUMNS)
    loaded = {"coins_list": replace_table(coins, f"{database}.coins_list"),
              "coins_market_price": replace_table(prices, f"{database}.coins_market_price")}
    return spark.table(f"{database}.coins_market_price"), loaded


# ---------------------------------------------------------------- queries

def coins_without_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coins of the list with no record in the price snapshot (``NOT IN`` semantics)."""
    coins = read_table(spark, tables_dir, "coin_list").select(*COIN_COLUMNS)
    prices = read_table(spark, tables_dir, "coin_prices")
    return not_in(coins, prices, "id")


def price_movers(spark: SparkSession, tables_dir: str, threshold: float = 5.0) -> DataFrame:
    """Coins that rose or fell more than ``threshold`` percent in 24 hours."""
    return movers(read_table(spark, tables_dir, "coin_prices"), threshold)


def price_movers_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mover report as its query is written: small falls kept, large falls lost."""
    return movers(read_table(spark, tables_dir, "coin_prices"), 5.0, as_written=True)


def market_snapshot_from_files(spark: SparkSession, coins_path: str, prices_path: str,
                               tag: str) -> DataFrame:
    """Load saved snapshot files into the two replaced tables; returns the price table.

    The number of rows loaded into each is stored beside them as ``rows_loaded``.
    """
    out = work_dir(spark, "market", tag)
    prices, loaded = load_snapshot(spark, coins_path, prices_path,
                              "market_" + out.rsplit("-", 1)[-1], f"{out}/managed")
    report_loaded(spark, f"{out}/rows_loaded", loaded)
    return prices


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (as views of the same names) that state
# what each query returns; the tests compare every query with its statement.

COINS_WITHOUT_PRICE_SQL = """
SELECT id, symbol, name FROM coin_list WHERE id NOT IN (SELECT id FROM coin_prices)
"""

PRICE_MOVERS_SQL = """
SELECT id, symbol, name, price_change_percentage_24h FROM coin_prices
WHERE (price_change_24h > 0 AND price_change_percentage_24h > 5)
   OR (price_change_24h < 0 AND price_change_percentage_24h < -5)
"""

PRICE_MOVERS_AS_WRITTEN_SQL = """
SELECT id, symbol, name, price_change_percentage_24h FROM coin_prices
WHERE (price_change_24h > 0 AND price_change_percentage_24h > 5)
   OR (price_change_24h < 0 AND price_change_percentage_24h > -5)
"""

MARKET_PRICE_TABLE_SQL = """
SELECT id, symbol, name, current_price, high_24h, low_24h, price_change_24h,
       price_change_percentage_24h
FROM coin_prices
"""
