"""Dates and times of transactions and cardholders.

Transaction times are wall-clock text (``yyyy-MM-dd HH:mm:ss``) read as
written, with no zone shift: they are parsed as UTC instants whatever the
session time zone is, and show as written in a UTC session.  Birth dates are
midnight at a local offset (``1979-05-17T00:00:00.000+05:30``); only the
written date counts, because converting the instant to UTC would give the
day before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
DATE_PATTERN = "yyyy-MM-dd"

_FULL_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"
_BARE_TIME = r"^\d{2}:\d{2}:\d{2}(\.\d+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date_lit(value) -> Column:
    if isinstance(value, Column):
        return value
    if value is None:
        return F.current_date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def date_part(text) -> Column:
    """The text before the first ``T``, or all of it when there is none."""
    return F.substring_index(_col(text), "T", 1)


def utc_timestamp(text) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as a UTC instant; null if it does not fit.

    One-digit hours, fractions of a second and impossible dates give null.
    """
    return F.try_to_timestamp(F.concat(_col(text), F.lit(" +00:00")),
                              F.lit(TIME_PATTERN + " XXX"))


def event_time(trans_date, trans_time) -> Column:
    """Import rule: the date part of ``trans_date``, a space, then ``trans_time``.

    Null when either part is null or the joined text is not strictly
    ``yyyy-MM-dd HH:mm:ss``.
    """
    return utc_timestamp(F.concat(date_part(trans_date), F.lit(" "), _col(trans_time)))


def message_event_time(trans_time, trans_date) -> Column:
    """Stream rule for the time of a message.

    A full ``yyyy-MM-dd HH:mm:ss`` is taken as it is; a bare ``HH:mm:ss``
    takes its date from the text of ``trans_date`` before its first ``T``.
    A trailing fraction of a second is dropped.  Anything else is null.
    """
    t = _col(trans_time)
    whole = F.regexp_replace(t, r"\.\d+$", "")
    text = (F.when(t.rlike(_FULL_TIME), whole)
            .when(t.rlike(_BARE_TIME), F.concat(date_part(trans_date), F.lit(" "), whole)))
    return utc_timestamp(text)


def birth_date(dob) -> Column:
    """The date written in the first ten characters of ``dob``; null if invalid."""
    return F.try_to_date(F.substring(_col(dob), 1, 10), DATE_PATTERN)


def age_years(birth, as_of=None) -> Column:
    """Whole 365-day years from ``birth`` to ``as_of``, truncated toward zero.

    ``as_of`` is a date, an ISO date string, a Column, or None for today.
    Pass a fixed date for reproducible results.
    """
    return (F.datediff(_date_lit(as_of), _col(birth)) / F.lit(365)).cast("int")
