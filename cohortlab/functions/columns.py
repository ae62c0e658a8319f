"""Scalar column expressions shared by the jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def user_key(col: str | Column = "channeluserid") -> Column:
    """Account id compared without regard to case: the lower-cased id."""
    return F.lower(F.col(col) if isinstance(col, str) else col)


def event_code(log_id: str | Column = "logid", detail_id: str | Column = "logdetailid") -> Column:
    """The text code 'logid-logdetailid'; '0' when either part is null."""
    log_id = F.col(log_id) if isinstance(log_id, str) else log_id
    detail_id = F.col(detail_id) if isinstance(detail_id, str) else detail_id
    text = F.concat(log_id.cast("string"), F.lit("-"), detail_id.cast("string"))
    return F.coalesce(text, F.lit("0"))


def code_column_name(code: str) -> str:
    """Wide-table column name of a code: 'e_' plus the code with '-' as '_'."""
    return "e_" + code.replace("-", "_")


def is_code(code: tuple[int, int], log_id: str = "logid", detail_id: str = "logdetailid") -> Column:
    """True for rows of one event type; null ids never match."""
    return (F.col(log_id) == F.lit(code[0])) & (F.col(detail_id) == F.lit(code[1]))


def is_any_code(codes: Iterable[tuple[int, int]], log_id: str = "logid",
                detail_id: str = "logdetailid") -> Column:
    """True for rows of any of the given event types.

    A coarse ``logid IN (...)`` term comes first so the scan can push it down;
    the exact pair test follows.
    """
    codes = list(codes)
    coarse = F.col(log_id).isin(sorted({c[0] for c in codes}))
    exact = None
    for code in codes:
        term = is_code(code, log_id, detail_id)
        exact = term if exact is None else (exact | term)
    return coarse & exact


def calendar_days(later: str | Column, earlier: str | Column) -> Column:
    """Calendar days between the dates of two times: 23:59 to 00:01 is one day."""
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.datediff(F.to_date(later), F.to_date(earlier))


def iso_date(col: str | Column) -> Column:
    """A yyyy-MM-dd text as a date, null when it is not a valid date."""
    col = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(col, "yyyy-MM-dd")


def clip_probability(p: Column, eps: float = 1e-15) -> Column:
    """Clip a probability into [eps, 1 - eps] so its logarithm is finite."""
    return F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))


def ntz_literal(value) -> Column:
    """A timestamp-without-zone literal (folded into scan filters)."""
    return F.lit(str(value)).cast("timestamp_ntz")


def hour_of(ts: str | Column) -> Column:
    """A timestamp without zone truncated to its hour (still without zone)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    # Its own text is cut: formatting would go through the session time zone.
    return F.to_timestamp_ntz(F.concat(F.substring(ts.cast("string"), 1, 13), F.lit(":00:00")))
