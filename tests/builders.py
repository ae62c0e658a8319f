"""Small hand-built inputs for the tests."""

from __future__ import annotations

import datetime as dt

from cohortlab.functions.schemas import GAME_LOG_SCHEMA, USER_INFO_SCHEMA


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


def log_frame(spark, rows: list[dict]):
    """A log table from partial rows; absent columns are null and the folder
    defaults to the event's own hour."""
    full = []
    for r in rows:
        r = dict(r)
        if isinstance(r.get("now_2"), str):
            r["now_2"] = ts(r["now_2"])
        when = r.get("now_2") or dt.datetime(2017, 3, 1)
        r.setdefault("dt", when.strftime("%Y-%m-%d"))
        r.setdefault("hh", when.strftime("%H"))
        full.append(tuple(r.get(f.name) for f in GAME_LOG_SCHEMA.fields))
    return spark.createDataFrame(full, GAME_LOG_SCHEMA)


def user_frame(spark, rows: list[tuple]):
    """(channeluserid, datedt, login_time, updated_at) rows."""
    return spark.createDataFrame(
        [(u, d, ts(l), ts(up or "2017-03-01 00:00:00")) for (u, d, l, *rest) in rows
         for up in [rest[0] if rest else None]], USER_INFO_SCHEMA)
