"""Date and time expressions of the close: periods, shard days, windows, flag times.

All functions return Spark Columns built from built-in expressions, so they run inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import FLAG_TIME_FORMAT


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def previous_month_start(d: Column | str) -> Column:
    """First day of the calendar month before the month of `d`."""
    return F.add_months(F.trunc(_col(d), "month"), -1)


def previous_month_end(d: Column | str) -> Column:
    """Last day of the calendar month before the month of `d`."""
    return F.date_sub(F.trunc(_col(d), "month"), 1)


def month_start(d: Column | str) -> Column:
    return F.trunc(_col(d), "month")


def month_end(d: Column | str) -> Column:
    return F.last_day(_col(d))


def exclusive_end(end: Column | str, days: int = 1) -> Column:
    """Turn an inclusive last day into the exclusive bound used by time filters."""
    return F.date_add(_col(end), days)


def day_start(d: Column | str) -> Column:
    """Midnight at the start of date `d`, as a wall-clock timestamp."""
    return _col(d).cast("timestamp_ntz")


def window_deadline(install_time: Column | str, days: int = 30) -> Column:
    """End of the conversion window: install time plus exactly `days` x 24 hours.

    A day-time interval keeps the time of day and, on wall-clock timestamps, never
    shifts for daylight saving.
    """
    return _col(install_time) + F.make_dt_interval(F.lit(days))


def shard_token(table_suffix: Column | str) -> Column:
    """Last '_'-separated token of a shard name suffix (the whole text without '_')."""
    return F.element_at(F.split(_col(table_suffix), "_"), -1)


def shard_day(table_suffix: Column | str) -> Column:
    """Shard day of a suffix such as '20241205' or 'intraday_20241205'; null if invalid."""
    token = shard_token(table_suffix)
    strict = token.rlike(r"^[0-9]{8}$")
    return F.when(strict, F.try_to_date(token, "yyyyMMdd"))


def compact_date(d: Column | str) -> Column:
    """Date as yyyyMMdd text, for comparison with shard tokens."""
    return F.date_format(_col(d), "yyyyMMdd")


def parse_flag_time(text: Column | str) -> Column:
    """Parse an export time text (yyyy-MM-dd HH:mm:ss) as a wall-clock timestamp.

    Null stays null. Other text that is not a valid time fails the job, whatever the
    session's ANSI setting: a silently dropped time would change which flags are selected.
    """
    c = _col(text)
    fmt = F.lit(FLAG_TIME_FORMAT)
    invalid = c.isNotNull() & F.try_to_timestamp(c, fmt).isNull()
    message = F.concat(F.lit("flag time is not yyyy-MM-dd HH:mm:ss: "), c)
    return (F.when(c.isNull(), F.lit(None).cast("timestamp_ntz"))
            .when(invalid, F.raise_error(message).cast("timestamp_ntz"))
            .otherwise(F.to_timestamp_ntz(c, fmt)))
