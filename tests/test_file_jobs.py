"""Jobs that start from files: month runs, the daily report, the analysts' table and the call file.

All files here are made up for the tests.
"""

import datetime as dt
import json
import os
import tempfile

import pytest
from starloom.plans import arrival_analysis, phone
from starloom.schemas import RAW_TABLES

NOVEMBER, DECEMBER = 1_541_376_000_000, 1_543_968_000_000  # 2018-11-05 and 2018-12-05


def write(root, name, lines):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as file:
        file.writelines(line + "\n" for line in lines)


def play(ts, user, level="paid", **more):
    return json.dumps({"page": "NextSong", "ts": ts, "userId": user, "level": level, "sessionId": 1, "length": 10.0,
                       "artist": "A", "song": "S"} | more)


def catalog(spark, song_id="S1"):
    row = dict.fromkeys(RAW_TABLES["song_records"].fieldNames()) | {
        "song_id": song_id, "artist_id": "A1", "artist_name": "A", "title": "S", "duration": 10.4}
    return spark.createDataFrame([tuple(row.values())] * 2, RAW_TABLES["song_records"])


def test_peak_calls(spark):
    root = tempfile.mkdtemp(prefix="calls-")
    write(root, "calls/a.csv", ["1,2,01-09-2016 23:59:50,20", "1,2,01-09-2016 23:59:40,10", "3,3,02-09-2016 00:00:05,5",
                                "3,4,03-09-2016 10:00:00,0", "3,4,04-09-2016 00:00:00,172800"])
    got = sorted(tuple(r) for r in phone.peak_calls_by_day(spark, f"{root}/calls").collect())
    day, at = (lambda d: dt.date(2016, 9, d)), (lambda *t: dt.datetime(2016, 9, *t))
    assert got == [(day(1), 2, 1, at(1, 23, 59, 40)), (day(2), 1, 2, at(2, 0, 0, 5)), (day(3), 1, 0, None),
                   (day(4), 1, 1, at(4, 0, 0)), (day(5), 0, 1, at(5, 0, 0))]


@pytest.mark.parametrize("line", ["1,2,31-02-2016 10:00:00,5", "1,2,01-09-2016 10:00:00,long", "1,2,,5"])
def test_unreadable_call_fails(spark, line):
    root = tempfile.mkdtemp(prefix="calls-")
    write(root, "calls/a.csv", [line])
    with pytest.raises(Exception):
        phone.peak_calls_by_day(spark, f"{root}/calls").collect()


def test_analysis_table_takes_the_first_line_of_a_code(spark):
    root = tempfile.mkdtemp(prefix="codes-")
    write(root, "codes/country_codes.txt", ["CODE\tCOUNTRY", "0101\t Albania ", "101\tOther"])
    write(root, "codes/port_codes.csv", ["CODE;CITY", " NYC ; New York; NY "])
    write(root, "codes/state_codes.txt", ["CODE STATE", " NY  New York\r"])
    row = dict.fromkeys(RAW_TABLES["arrival_records"].fieldNames()) | {
        "cicid": 1.0, "i94cit": 101.0, "i94res": 5.0, "i94port": "NYC ", "i94addr": "ny", "arrdate": 20545.9, "depdate": 20544.0,
        "i94visa": 3.0}
    arrivals = spark.createDataFrame([tuple(row.values())], RAW_TABLES["arrival_records"])
    for _ in range(2):
        table = arrival_analysis.arrival_analysis_table(spark, arrivals, f"{root}/codes", f"{root}/table")
    assert [tuple(r) for r in table.collect()] == [
        (1.0, dt.date(2016, 4, 1), dt.date(2016, 3, 31), -1, "Albania", None, "New York; NY", None, "Student", None)]
