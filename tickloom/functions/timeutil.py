"""UTC calendar arithmetic that does not depend on the session time zone.

Spark's ``to_date``, ``date_trunc`` and ``hour`` read a timestamp in the
session zone. The jobs here define days, hours and minutes in UTC, so they
compute them from epoch microseconds instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}
UTC = dt.timezone.utc


def utc_trunc(unit: str, col: str | Column) -> Column:
    """Start of the UTC second, minute, hour or day holding the timestamp;
    other units fall back to ``date_trunc``."""
    c = F.col(col) if isinstance(col, str) else col
    if unit not in MICROS:
        return F.date_trunc(unit, c)
    us = F.unix_micros(c)
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS[unit])))


def utc_date(col: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    us, day = F.unix_micros(c), F.lit(MICROS["day"])
    return F.date_from_unix_date(((us - F.pmod(us, day)) / day).cast("int"))


def utc_minute_of_day(col: str | Column) -> Column:
    """Minutes after UTC midnight (0..1439)."""
    c = F.col(col) if isinstance(col, str) else col
    of_day = F.pmod(F.unix_micros(c), F.lit(MICROS["day"]))
    return ((of_day - F.pmod(of_day, F.lit(MICROS["minute"]))) / F.lit(MICROS["minute"])).cast("int")


def utc_literal(moment: dt.datetime | None) -> Column:
    """A timestamp literal; a naive datetime is read as UTC, None is null."""
    if moment is None:
        return F.lit(None).cast("timestamp")
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=UTC)
    epoch = dt.datetime(1970, 1, 1, tzinfo=UTC)
    return F.timestamp_micros(F.lit((moment - epoch) // dt.timedelta(microseconds=1)))
