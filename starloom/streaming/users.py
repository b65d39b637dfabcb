"""Users kept as the stream's own state while log files land."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from starloom import schemas
from starloom.operators.keyed import last_per_key
from starloom.plans.music import FILE_ORDER, plays
from starloom.session import use_utc
from starloom.streaming.incremental import BATCH_COLUMN, file_stream, run_batches, write_batch_partition

FILES_PER_BATCH = 1000
_ATTRIBUTES = ["firstName", "lastName", "gender", "level"]
_STATE = "first_name string, last_name string, gender string, level string"


def _upsert(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Apply a user's inserts of one batch to the row in ``state``, and return the row.

    A file's equal rows are one insert, placed at its first line.
    """
    inserts: dict[tuple, int] = {}
    for rows in batches:
        rows = rows.astype({c: object for c in _ATTRIBUTES}).where(rows.notna(), None)
        for path, line, *values in rows[[*FILE_ORDER, *_ATTRIBUTES]].itertuples(index=False):
            insert = (path, *values)
            inserts[insert] = min(line, inserts.get(insert, line))
    user = list(state.get) if state.exists else None
    for (_, *values), _ in sorted(inserts.items(), key=lambda x: (x[0][0], x[1])):
        if user is None:
            user = values
        elif user[-1] == "paid":
            user[-1] = "free"
    state.update(tuple(user))
    yield pd.DataFrame([(*key, *user)], columns=["user_id", "first_name", "last_name", "gender", "level"])


def follow_users(spark: SparkSession, source: str, out: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Take the log files that landed since the last run, and return all users as they now stand.

    A user's first insert is stored; any later one turns a paid user into a free
    one. The stream keeps each user's row in its checkpoint, so a restart goes on
    from there. Files count in the order in which they land, and the lines of
    one log file land together.
    """
    use_utc(spark)
    log = file_stream(spark, source, schemas.RAW_TABLES["listen_events"], max_files_per_trigger=files_per_batch)
    users = (plays(log).where("userId IS NOT NULL").select("userId", *FILE_ORDER, *_ATTRIBUTES).groupBy("userId")
             .applyInPandasWithState(_upsert, f"user_id bigint, {_STATE}", _STATE, "update", "NoTimeout"))
    run_batches(users, lambda changed, batch_id: write_batch_partition(changed, f"{out}/users", batch_id),
                f"{out}/_checkpoints/users", "update")
    changes = spark.read.schema(f"user_id bigint, {_STATE}, {BATCH_COLUMN} bigint").parquet(f"{out}/users")
    return last_per_key(changes, ["user_id"], [BATCH_COLUMN])
