"""Session sizes and paid conversions against plain-Python models on hand-built log rows."""

import datetime as dt
import tempfile
from collections import defaultdict

from starloom.plans import music
from starloom.schemas import RAW_TABLES

DAY = 86_400_000
# 2018-11-05 00:00:00 UTC, a Monday (ISO week 45 of 2018).
MONDAY = 1_541_376_000_000


def _event(file, line, ts, user, session, page="NextSong", level="free", artist="A",
           song="S", length=100.0):
    row = {f.name: None for f in RAW_TABLES["listen_events"].fields}
    row.update(file_path=file, line_no=line, ts=ts, userId=user, sessionId=session, page=page,
               level=level, artist=artist, song=song, length=length, itemInSession=line)
    return row


def _write(spark, rows) -> str:
    folder = tempfile.mkdtemp(prefix="listening-")
    schema = RAW_TABLES["listen_events"]
    df = spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)
    df.write.mode("overwrite").parquet(f"{folder}/listen_events.parquet")
    return folder


# Made-up log rows for the test: copies of one line, a logged-out session,
# songs with NULL artist, a paid event tied in time with a first free one.
ROWS = [
    _event("a.json", 1, MONDAY, 1, 10),
    _event("a.json", 1, MONDAY, 1, 10),                      # copy of the line above
    _event("a.json", 2, MONDAY + 5_000, 1, 10, song="T", length=50.5),
    _event("a.json", 3, MONDAY + 6_000, 1, 10, page="Home"),
    _event("a.json", 4, MONDAY + 7_000, 1, 10, artist=None, song="U"),
    _event("a.json", 5, MONDAY + 8_000, None, 11, page="Home"),
    _event("b.json", 1, MONDAY + 3 * DAY, 1, 12, level="paid"),
    _event("b.json", 2, MONDAY + 9 * DAY, 2, 13, level="paid"),  # first seen paid
    _event("b.json", 3, MONDAY + 10 * DAY, 2, 13, level="free"),
    _event("b.json", 4, MONDAY + 11 * DAY, 2, 14, level="paid"),
    _event("c.json", 1, MONDAY + 20 * DAY, 3, 15, level="free"),
    _event("c.json", 2, MONDAY + 20 * DAY, 3, 15, level="paid"),  # same ts, later line
    _event("c.json", 3, MONDAY + 2 * DAY, 4, 16, level=None),
    _event("c.json", 4, MONDAY + 4 * DAY, 4, 16, level="paid"),
    _event("c.json", 5, MONDAY + 1 * DAY, 5, 17, level="free", page="Home"),
]


def _model_sessions(rows):
    seen, groups = set(), defaultdict(list)
    for r in rows:
        if (r["file_path"], r["line_no"]) in seen:
            continue
        seen.add((r["file_path"], r["line_no"]))
        groups[(r["sessionId"], r["userId"])].append(r)
    out = []
    for (session, user), evs in groups.items():
        played = [e for e in evs if e["page"] == "NextSong"]
        songs = {(e["artist"], e["song"]) for e in played
                 if e["artist"] is not None and e["song"] is not None}
        times = [dt.datetime.fromtimestamp(e["ts"] / 1000, dt.UTC).replace(tzinfo=None)
                 for e in played]
        out.append((session, user, len(evs), len(played), len(songs),
                    min(times) if times else None, max(times) if times else None,
                    sum(e["length"] for e in played) if played else None))
    return sorted(out, key=lambda r: (r[0], r[1] is None, r[1] or 0))


def _model_conversions(rows):
    by_user = defaultdict(list)
    for r in rows:
        if r["userId"] is not None:
            by_user[r["userId"]].append(r)
    weeks = defaultdict(int)
    for evs in by_user.values():
        first = min(evs, key=lambda e: (e["ts"], e["file_path"], e["line_no"]))
        paid = [e["ts"] for e in evs if e["level"] == "paid"]
        if first["level"] == "free" and paid:
            year, week, _ = dt.datetime.fromtimestamp(min(paid) / 1000, dt.UTC).isocalendar()
            weeks[(year, week)] += 1
    return sorted((y, w, n) for (y, w), n in weeks.items())


def test_session_lengths_model(spark):
    got = music.session_lengths(spark, _write(spark, ROWS)).collect()
    got = sorted((tuple(r) for r in got), key=lambda r: (r[0], r[1] is None, r[1] or 0))
    assert got == _model_sessions(ROWS)


def test_paid_conversion_model(spark):
    got = sorted(tuple(r) for r in music.paid_conversion_by_week(spark, _write(spark, ROWS))
                 .collect())
    # Users 1 (week of day 3) and 3 (week of day 20) convert; 2 starts paid,
    # 4 starts with no level and 5 never pays.
    assert got == _model_conversions(ROWS) == [(2018, 45, 1), (2018, 47, 1)]
