"""Scalar expressions on hand-written rows, including NULL and edge values."""

import datetime as dt

import pytest

from starloom.functions.casting import text_to
from starloom.functions.text import hash_key, normalize_text, truncate_utf8
from starloom.functions.time import (calendar_parts, epoch_ms_to_seconds, epoch_ms_to_timestamp,
                                     sas_days_to_date, weekday_name, weekday_number)
from starloom.schemas import LongType


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"x {ddl}").select(expr).collect()[0][0]


def test_epoch_ms(spark):
    assert one(spark, epoch_ms_to_timestamp("x"), 1541106106796, "bigint") == \
        dt.datetime(2018, 11, 1, 21, 1, 46, 796000)
    assert one(spark, epoch_ms_to_timestamp("x", keep_millis=False), 1541106106796, "bigint") == \
        dt.datetime(2018, 11, 1, 21, 1, 46)


@pytest.mark.parametrize("millis,seconds", [(1541106106796, 1541106106), (-1, -1), (-1000, -1), (0, 0), (None, None)])
def test_epoch_ms_to_seconds(spark, millis, seconds):
    assert one(spark, epoch_ms_to_seconds("x"), millis, "bigint") == seconds


def test_calendar_edges(spark):
    df = spark.createDataFrame([(dt.date(2018, 12, 31),), (dt.date(2018, 11, 4),)], "d date")
    parts = calendar_parts("d")
    rows = df.select(parts["week"], parts["year"], weekday_name("d"), weekday_number("d")).collect()
    assert tuple(rows[0])[:2] == (1, 2018)
    assert tuple(rows[1])[2:] == ("Sunday", "0")


@pytest.mark.parametrize("days,expected", [(20545.9, dt.date(2016, 4, 1)),
                                           (-0.5, dt.date(1959, 12, 31)), (None, None)])
def test_sas_days(spark, days, expected):
    assert one(spark, sas_days_to_date("x"), days, "double") == expected


def test_hash_key(spark):
    df = spark.createDataFrame([(139, dt.datetime(2018, 11, 1, 21, 1, 46)), (None, None)],
                               "s bigint, t timestamp")
    assert [r[0] for r in df.select(hash_key("s", "t")).collect()] == \
        ["e30eb65b5ce5534fed9764a7996916ec", None]


def test_text_to_bigint(spark):
    df = spark.createDataFrame([("1.54111E+12",), ("",), (None,)], "x string")
    assert [r[0] for r in df.select(text_to("x", LongType())).collect()] == \
        [1541110000000, None, None]


def test_truncate_utf8(spark):
    assert one(spark, truncate_utf8("x", 5), "aé€", "string") == "aé"
    assert one(spark, truncate_utf8("x", 5), "abc", "string") == "abc"
    assert one(spark, truncate_utf8("x", 5), None, "string") is None
    long = "\U0001f600" * 100
    cut = one(spark, truncate_utf8("x", 256), long, "string")
    assert cut == "\U0001f600" * 64


def test_normalize_text(spark):
    assert one(spark, normalize_text("x"), "  Straße\t ", "string") == "STRAẞE\t"
