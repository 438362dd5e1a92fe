"""Report parameters: the reporting periods and the options of the monthly close."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from .schemas import CONVERSION_EVENTS


def _as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar days, usually one calendar month."""

    start: dt.date
    end: dt.date

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", _as_date(self.start))
        object.__setattr__(self, "end", _as_date(self.end))
        if self.end < self.start:
            raise ValueError(f"period ends before it starts: {self.start} .. {self.end}")

    @property
    def end_exclusive(self) -> dt.date:
        """The day after the last day: the open bound of every time filter."""
        return self.end + dt.timedelta(days=1)

    @classmethod
    def month_of(cls, day: dt.date | str) -> "Period":
        """The calendar month that contains `day`."""
        day = _as_date(day)
        start = day.replace(day=1)
        nxt = (start + dt.timedelta(days=32)).replace(day=1)
        return cls(start, nxt - dt.timedelta(days=1))

    @classmethod
    def month_before(cls, as_of: dt.date | str) -> "Period":
        """The calendar month before the month of `as_of`: the period a close reports."""
        first = _as_date(as_of).replace(day=1)
        return cls.month_of(first - dt.timedelta(days=1))


@dataclass(frozen=True)
class ReportConfig:
    """Options of the monthly partner fraud close.

    periods:         reporting periods; every output row carries its period_start.
    event_names:     conversion events, compared exactly.
    extra_days:      shard days scanned past each period end (late-arriving deliveries).
    window_days:     conversion window after install for the NEW model; the bound is strict.
    partner_suffix:  literal suffix of integrated media sources that fill a missing partner.
    report_country:  country code of the single-country region.
    match_null_ids:  whether users without an id match the flag without an id.
    total_rates:     'sum' adds pivot percentages in the total row; 'recompute' derives them.
    """

    periods: tuple[Period, ...]
    event_names: tuple[str, ...] = CONVERSION_EVENTS
    extra_days: int = 1
    window_days: int = 30
    partner_suffix: str = "_int"
    report_country: str = "RU"
    match_null_ids: bool = True
    total_rates: str = "sum"

    def __post_init__(self) -> None:
        periods = tuple(self.periods)
        if not periods:
            raise ValueError("a report needs at least one period")
        object.__setattr__(self, "periods", periods)
        if self.total_rates not in ("sum", "recompute"):
            raise ValueError("total_rates must be 'sum' or 'recompute'")

    @classmethod
    def for_month_before(cls, as_of: dt.date | str, **options) -> "ReportConfig":
        """Config of the close run on `as_of`: the previous calendar month."""
        return cls(periods=(Period.month_before(as_of),), **options)

    @classmethod
    def for_period(cls, start: dt.date | str, end: dt.date | str, **options) -> "ReportConfig":
        return cls(periods=(Period(start, end),), **options)

    @property
    def single_period(self) -> bool:
        return len(self.periods) == 1
