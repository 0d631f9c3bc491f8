"""Scalar column expressions used across the jobs.

Each returns a built-in Spark expression, so it stays inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of each fixed-length timeframe code in milliseconds; 1M is a calendar month.
TIMEFRAME_MILLIS = {
    "1m": 60_000,
    "5m": 300_000,
    "15m": 900_000,
    "30m": 1_800_000,
    "1h": 3_600_000,
    "4h": 14_400_000,
    "12h": 43_200_000,
    "1d": 86_400_000,
    "1w": 604_800_000,
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_time(ms) -> Column:
    """Epoch milliseconds to a UTC timestamp, keeping the milliseconds."""
    return F.timestamp_millis(_col(ms))


def epoch_ms_to_second(ms) -> Column:
    """Epoch milliseconds to a UTC timestamp cut down to the whole second."""
    return F.timestamp_seconds(F.floor(_col(ms) / F.lit(1000)))


def next_start_ms(time, timeframe: str = "1d") -> Column:
    """Epoch milliseconds of ``time`` plus one bar of ``timeframe``: where the next request starts."""
    t = _col(time)
    if timeframe == "1M":
        return F.unix_millis(F.add_months(t, 1).cast("timestamp")
                             + (t - F.date_trunc("day", t)))
    return F.unix_millis(t) + F.lit(TIMEFRAME_MILLIS[timeframe])


def utc_day(time) -> Column:
    """Calendar day of a bar's open time (the session runs in UTC)."""
    return F.to_date(_col(time))


def week_anchor(day) -> Column:
    """The latest Sunday on or before ``day``; a Sunday is its own anchor."""
    d = _col(day).cast("date")
    return F.date_sub(d, F.dayofweek(d) - 1)


def week_anchor_of(day: dt.date) -> dt.date:
    """Python form of :func:`week_anchor` for parameters known before the job runs."""
    return day - dt.timedelta(days=(day.weekday() + 1) % 7)


def log_close(price) -> Column:
    """Natural log of a decimal price as a double; null for a price of zero or below."""
    p = _col(price)
    return F.when(p > 0, F.ln(p.cast("double")))


def trade_link(symbol, template: str) -> Column:
    """The link template with ``{symbol}`` replaced by the symbol verbatim."""
    return F.replace(F.lit(template), F.lit("{symbol}"), _col(symbol))


def midnight(day) -> dt.datetime:
    """Midnight UTC at the start of ``day`` (a date, datetime or ISO string), as a naive UTC datetime."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day[:10])
    if isinstance(day, dt.datetime):
        day = day.date()
    return dt.datetime(day.year, day.month, day.day)


def as_date(day) -> dt.date:
    if isinstance(day, str):
        return dt.date.fromisoformat(day[:10])
    if isinstance(day, dt.datetime):
        return day.date()
    return day


# Ids and response ids stay below 10**19, so a time and an id pack into one decimal.
_ID_SPAN = 10**19


def time_id_key(time, id_, id_descending: bool = False) -> Column:
    """One ``decimal(38,0)`` ordering key for (time, id): time first, then id.

    With ``id_descending`` a lower id orders higher among equal times. A
    single fixed-width key lets ``min_by``/``max_by`` run in hash
    aggregation instead of falling back to a sort-based one, as a struct key
    would.
    """
    micros = F.unix_micros(_col(time)).cast("decimal(18,0)")
    i = _col(id_).cast("decimal(20,0)")
    if id_descending:
        i = F.lit(str(_ID_SPAN - 1)).cast("decimal(20,0)") - i
    return (micros * F.lit(str(_ID_SPAN)).cast("decimal(20,0)") + i).cast("decimal(38,0)")


def ts_lit(value: dt.datetime) -> Column:
    """A UTC timestamp literal that Parquet filter pushdown understands."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")
