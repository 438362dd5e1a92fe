"""Backfill of the monthly partner summary over every month the event data reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import Period, ReportConfig
from ..functions.dates import month_start
from ..session import run_dir
from ..tables import Tables
from .close import MonthlyClose, summary_columns
from .monthly import read_summary, run_close


def months_with_events(events: DataFrame) -> list[Period]:
    """Calendar months that contain a non-null event time.

    The result is one small row per month, bounded by the time span of the data, not by
    its volume.
    """
    rows = (events.where(F.col("Event_Time").isNotNull())
            .select(month_start(F.to_date("Event_Time")).alias("m")).distinct().collect())
    return [Period.month_of(r["m"]) for r in sorted(rows, key=lambda r: r["m"])]


def backfill_close(events: DataFrame, flag_lines: DataFrame, periods=None, **options) -> MonthlyClose:
    """One close over several months: every frame is keyed by `period_start`.

    A row in the extra day of one month and the first day of the next counts in both;
    months do not influence each other.
    """
    periods = tuple(periods) if periods else tuple(months_with_events(events))
    return MonthlyClose(events, flag_lines, ReportConfig(periods=periods, **options))


def monthly_report_backfill(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Partner summaries of every calendar month in the event data, in one run.

    Each month's summary is written under its own period folder of `out` (by default a new
    folder), so rerunning one month there replaces only that month.
    """
    tables = Tables(spark, root)
    close = backfill_close(tables.events, tables.flag_lines)
    run = run_close(close, out or run_dir(spark, "monthly_report_backfill"), ("partner_summary",))
    parts = [read_summary(spark, run.folder("partner_summary", p.start), p.start)
             for p in close.cfg.periods]
    months = parts[0]
    for part in parts[1:]:
        months = months.unionByName(part)
    return summary_columns(months, with_period=True)
