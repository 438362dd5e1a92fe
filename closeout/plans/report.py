"""Report jobs: the monthly close and the tables derived from its user table and summary.

Each job takes (spark, root) and closes the month before `as_of`; the default is the
close date of the delivered feeds' reporting month (2025-01-06, closing December 2024).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ReportConfig
from ..operators import pivot as pivot_ops
from ..operators import segments as seg
from ..operators import summary as summ
from ..operators.join import user_columns
from ..schemas import EVENT_COLUMNS, pivot_measure_columns
from ..tables import Tables
from .close import MonthlyClose, summary_columns

CLOSE_AS_OF = dt.date(2025, 1, 6)

_CELL = ["region", "model", "platform", "Event_Name"]


def close_for(spark: SparkSession, root: str, as_of=CLOSE_AS_OF, **options) -> MonthlyClose:
    """The monthly close of the month before `as_of` over the tables in `root`."""
    tables = Tables(spark, root)
    cfg = ReportConfig.for_month_before(as_of, **options)
    return MonthlyClose(tables.events, tables.flag_lines, cfg)


def monthly_partner_report(spark: SparkSession, root: str, as_of=CLOSE_AS_OF, out: str | None = None) -> DataFrame:
    """The monthly close: per report, platform, conversion event and listed partner,
    counts and rates of fraud, organic-fraud and clean first converters.

    Runs the whole close for the month before `as_of`: user table, segment lists,
    partner lists, summaries, pivots and bounded CSV parts, written under `out` or a new
    folder of the shared folder. A rerun replaces the period's folders in `out`. Returns
    the partner summary as written.
    """
    from ..session import run_dir
    from .monthly import read_summary, run_close

    close = close_for(spark, root, as_of)
    run = run_close(close, out or run_dir(spark, "monthly_partner_report"))
    start = close.cfg.periods[0].start
    return summary_columns(read_summary(spark, run.folder("partner_summary", start), start))


def partner_fraud_rates(spark: SparkSession, root: str) -> DataFrame:
    """The partner summary: counts plus fraud and organic-fraud percentages."""
    return summary_columns(close_for(spark, root).summary)


def partner_counts(spark: SparkSession, root: str) -> DataFrame:
    """Fraud, organic fraud, clean and total first converters per listed partner and cell."""
    return close_for(spark, root).counts.select(
        *_CELL, "Partner", "fraud", "organic_fraud", "clean", "total")


def strict_id_join(spark: SparkSession, root: str) -> DataFrame:
    """Partner summary in which the user without an id never matches a flag."""
    return summary_columns(close_for(spark, root, match_null_ids=False).summary)


def scenario_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Prepared events of all four reports: the first attributed event per user and cell."""
    first = close_for(spark, root).first_events
    return first.select("region", "model", "platform", *EVENT_COLUMNS, "row_seq")


def first_event_per_user(spark: SparkSession, root: str) -> DataFrame:
    """The first attributed conversion event of each user in each cell."""
    first = close_for(spark, root).first_events
    return first.select(*_CELL, "AppsFlyer_ID", "row_seq", "Event_Time", "Install_Time",
                        "Partner", "Media_Source", "Country_Code")


def first_flag_per_user(spark: SparkSession, root: str) -> DataFrame:
    """The first flag line of each user per region, platform and event, in export order."""
    flags = close_for(spark, root).first_flags
    return flags.select("region", "platform", "Event_Name", "AppsFlyer_ID", "row_seq",
                        "Fraud_Reason", "Rejected_Reason_Value", "Detection_Date")


def join_fraud_flags(spark: SparkSession, root: str) -> DataFrame:
    """The user table: each first event with its user's first flag of the same cell."""
    return user_columns(close_for(spark, root).users, with_period=False)


def distinct_partners(spark: SparkSession, root: str) -> DataFrame:
    """Partner list of each report and platform, from attributed rows before dedup."""
    return close_for(spark, root).partners.select("region", "model", "platform", "Partner")


def partner_event_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every listed partner with each conversion event and its user total, zeros included."""
    close = close_for(spark, root)
    return close.counts.select("region", "model", "platform", "Partner", "Event_Name", "total")


def partners_by_volume(spark: SparkSession, root: str) -> DataFrame:
    """Each cell's partner summary by total users, largest first, with its position."""
    ranked = summ.rank_partners(close_for(spark, root).summary)
    return summary_columns(ranked, extra=("position",))


def chart_series(spark: SparkSession, root: str) -> DataFrame:
    """Chart data per cell: Fraud and Non-Fraud bars and the Fraud % line per partner."""
    ranked = summ.rank_partners(close_for(spark, root).summary)
    return summ.chart_series(ranked).drop("period_start")


def partner_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Wide report per report and platform: six measures for each of five events."""
    pivot = close_for(spark, root).pivot
    return pivot.select("region", "model", "platform", "Partner", "is_total",
                        *pivot_measure_columns())


def pivot_totals(spark: SparkSession, root: str) -> DataFrame:
    """Column sums of each partner pivot; percentages are summed as the report does."""
    close = close_for(spark, root)
    totals = pivot_ops.pivot_totals(close.pivot, close.cfg.event_names, "sum")
    return totals.select("region", "model", "platform", *pivot_measure_columns())


def recomputed_total_rates(spark: SparkSession, root: str) -> DataFrame:
    """Pivot totals with percentages recomputed from the summed counts."""
    close = close_for(spark, root)
    totals = pivot_ops.pivot_totals(close.pivot, close.cfg.event_names, "recompute")
    return totals.select("region", "model", "platform", *pivot_measure_columns())


def pivot_with_total(spark: SparkSession, root: str) -> DataFrame:
    """Each partner pivot with its total row appended."""
    pivot = close_for(spark, root).pivot_with_total
    return pivot.select("region", "model", "platform", "Partner", "is_total",
                        *pivot_measure_columns())


def _segment(spark: SparkSession, root: str, predicate) -> DataFrame:
    users = seg.partner_users(close_for(spark, root).users)
    if predicate is not None:
        users = users.where(predicate)
    return users.select(*seg.SEGMENT_COLUMNS)


def segment_all(spark: SparkSession, root: str) -> DataFrame:
    """All first converters of each partner in each cell."""
    return _segment(spark, root, None)


def segment_fraud(spark: SparkSession, root: str) -> DataFrame:
    """Fraudulent first converters of each partner in each cell."""
    return _segment(spark, root, seg.is_fraud())


def segment_organic_fraud(spark: SparkSession, root: str) -> DataFrame:
    """First converters whose flag marks the conversion as organic."""
    return _segment(spark, root, seg.is_organic_fraud())


def segment_clean(spark: SparkSession, root: str) -> DataFrame:
    """Non-fraudulent first converters of each partner in each cell."""
    return _segment(spark, root, seg.is_clean())


def approx_distinct_users_by_partner(spark: SparkSession, root: str,
                                     relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct converting users per platform, event and partner.

    Over the attributed rows of region ALL and model NEW, before first-event selection.
    HyperLogLog++ sketches merge map-side, so no task ever holds a partner's id set.
    """
    rows = close_for(spark, root).attributed.where(
        (F.col("region") == "ALL") & (F.col("model") == "NEW") & F.col("Partner").isNotNull())
    return (rows.groupBy("platform", "Event_Name", "Partner")
            .agg(F.approx_count_distinct("AppsFlyer_ID", relative_error).cast("long").alias("users")))


def fraud_reason_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Fraudulent first converters per cell, listed partner and fraud reason.

    Shows which kind of fraud drives a partner's rate; the reasons of one partner and
    cell add up to its fraud count.
    """
    users = seg.partner_users(close_for(spark, root).users).where(seg.is_fraud())
    return (users.groupBy(*_CELL, "Partner", "Fraud_Reason")
            .agg(F.count(F.lit(1)).alias("users")))


def partner_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Each partner's monthly rates beside those of the calendar month before.

    Built from one backfill over every month of the data. The previous month's values
    are null when the partner has no row in exactly the month before. The window holds
    one partner's months in one cell, a list bounded by the months in the data.
    """
    from pyspark.sql import Window

    from .backfill import backfill_close

    tables = Tables(spark, root)
    summary = backfill_close(tables.events, tables.flag_lines).summary
    w = Window.partitionBy(*_CELL, "Partner").orderBy("period_start")
    prev_start = F.lag("period_start").over(w)
    adjacent = prev_start == F.add_months(F.col("period_start"), -1)

    def previous(c: str):
        return F.when(adjacent, F.lag(c).over(w))

    return summary.select(
        "period_start", *_CELL, "Partner", "total", "fraud_pct",
        previous("total").alias("prev_total"),
        previous("fraud_pct").alias("prev_fraud_pct"),
        F.round(F.col("fraud_pct") - previous("fraud_pct"), 2).alias("fraud_pct_change"))
