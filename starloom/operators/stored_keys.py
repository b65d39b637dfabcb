"""Stored tables with one row per key, to which deliveries add rows under a conflict rule.

A table is a folder of changes: each delivery writes the rows that it inserted or
changed into partitions of its own, ``delivery=<n>/bucket=<b>``, and leaves the files of
earlier ones alone. The row of a key is the one that its latest delivery wrote.
Keys are spread over a fixed number of buckets by a hash, and a delivery reads only
the buckets that its keys fall into. Loading a delivery again first puts aside what
it wrote before, so a repeated or interrupted load ends in the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.keyed import key_bucket, last_per_key
from starloom.session import path_exists

#: Key buckets of a stored table. More of them spare reading where deliveries are small.
KEY_BUCKETS = 4


def read_changes(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All changes of a stored table, with ``delivery``, ``bucket``, ``inserted`` and ``changed``; none if there is no table yet."""
    whole = f"{schema}, inserted boolean, changed boolean, delivery int, bucket int"
    return spark.read.schema(whole).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], whole)


def stored_rows(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows that the table holds, one for each key."""
    columns = [c for c in changes.columns if c not in {*keys, "delivery", "bucket", "inserted", "changed"}]
    return last_per_key(changes, keys, ["delivery"], keep=columns)


def load_delivery(inserts: DataFrame, path: str, schema: str, keys: Sequence[str], order: Sequence[str], delivery: int | Sequence[int],
                  conflict: tuple[str, str, str] | None = None, touched: Sequence[int] | None = None,
                  buckets: int = KEY_BUCKETS) -> None:
    """Insert the rows of one delivery, taken in ``order``, into the table at ``path``.

    The first insert of a key is stored. Later ones, and those of a key that is
    stored already, are conflicts. They are ignored, or, with ``conflict =
    (column, value, becomes)``, set the stored row's ``column`` from ``value`` to
    ``becomes``. A NULL key equals no key that an earlier delivery stored. Only the
    ``touched`` buckets are read; by default all are.

    ``delivery`` is a number, or several in a row: then ``inserts`` has a column
    ``delivery`` too, and one pass makes the same changes as loading them in turn.
    """
    spark = inserts.sparkSession
    if isinstance(delivery, int):
        inserts, delivery = inserts.withColumn("delivery", F.lit(delivery)), [delivery]
    columns = [c for c in inserts.columns if c not in {*keys, *order, "delivery"}]
    changes = read_changes(spark, path, schema)
    # What an interrupted load wrote is put aside, also where nothing replaces it now.
    for number, bucket in changes.where(F.col("delivery").isin(*delivery)).select("delivery", "bucket").distinct().collect():
        spark.createDataFrame([], f"{schema}, inserted boolean, changed boolean").write.mode("overwrite").parquet(f"{path}/delivery={number}/bucket={bucket}")
    earlier = changes.where(F.col("delivery") < min(delivery))
    if touched is not None:
        earlier = earlier.where(F.col("bucket").isin(*touched))
    stored = stored_rows(earlier, keys).dropna(subset=list(keys)).select(*keys, F.struct(*columns).alias("row"))
    rows = inserts.select(*keys, F.struct(*columns).alias("row"), "delivery", *order, F.lit(True).alias("offered")).unionByName(
        stored.withColumn("offered", F.lit(False)), allowMissingColumns=True)
    # Stored rows have no delivery here, which puts them before the inserts of their key.
    no_key = F.greatest(F.lit(False), *[F.col(k).isNull() for k in keys])
    in_turn = Window.partitionBy(*keys, "apart").orderBy("delivery", *order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A key's first row is stored, and only the first conflict after it can change it.
    met = (rows.withColumn("apart", F.when(no_key, F.col("delivery")))
           .withColumns({"place": F.row_number().over(in_turn), "row": F.first("row").over(in_turn)})
           .where(F.col("place") <= (2 if conflict else 1)))
    changed, row = F.lit(False), F.col("row")
    if conflict:
        column, value, becomes = conflict
        changed = (F.col("place") == 2) & F.coalesce(row[column] == value, F.lit(False))
        row = F.when(changed, row.withField(column, F.lit(becomes))).otherwise(row)
    (met.select(*keys, "apart", "delivery", "place", row.alias("row"), (F.col("offered") & (F.col("place") == 1)).alias("inserted"), changed.alias("changed"))
     .where("inserted OR changed").groupBy(*keys, "apart", "delivery")
     .agg(F.max_by("row", "place").alias("row"), F.bool_or("inserted").alias("inserted"), F.bool_or("changed").alias("changed"))
     .select(*keys, "row.*", "inserted", "changed", "delivery", key_bucket(keys, buckets).alias("bucket"))
     .hint("rebalance", "delivery", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("delivery", "bucket").parquet(path))
