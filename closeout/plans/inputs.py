"""Input jobs: scans, filters and scalar functions over the delivered feeds.

These expose the single steps of the close on the whole input tables, for checking a
feed and for building other reports on the same steps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import Period, ReportConfig
from ..functions import dates, text
from ..operators import attribution, dedup
from ..operators.flags import cap_flags, select_flags
from ..schemas import (
    CONVERSION_EVENTS,
    EVENT_COLUMNS,
    FLAG_AUDIT_COLUMNS,
    FLAG_REPORT_COLUMNS,
    FLAG_SCAN_COLUMNS,
    NULL_TOKENS,
    event_schema,
)
from ..sources import events as ev
from ..sources import fraud
from ..tables import EXPORT_TABLES, Tables
from .report import CLOSE_AS_OF

_ATTRIBUTION_COLUMNS = ("row_seq", "table_suffix", "platform", "Event_Name", "AppsFlyer_ID",
                        "Install_Time", "Event_Time", "Partner", "Media_Source", "Country_Code")


def _period(as_of=CLOSE_AS_OF) -> Period:
    return Period.month_before(as_of)


def _delivered_columns() -> list[str]:
    return [f.name for f in event_schema().fields]


def distinct_events(spark: SparkSession, root: str) -> DataFrame:
    """Delivered event rows with exact repeats removed (smallest row_seq kept)."""
    return dedup.distinct_events(Tables(spark, root).events).select(*EVENT_COLUMNS, "platform", "row_seq")


def project_events(spark: SparkSession, root: str) -> DataFrame:
    """The 28 event columns the report reads, plus platform, for every delivered row."""
    return ev.project_events(Tables(spark, root).events)


def filter_event_names(spark: SparkSession, root: str) -> DataFrame:
    """Delivered rows whose event is exactly one of the five conversion events."""
    rows = ev.filter_event_names(Tables(spark, root).events, CONVERSION_EVENTS)
    return rows.select(*_delivered_columns())


def filter_region(spark: SparkSession, root: str) -> DataFrame:
    """Delivered rows labelled with their report regions: ALL, and RU for Russian devices."""
    labelled = attribution.label_regions(Tables(spark, root).events, "RU")
    return labelled.select("region", "row_seq", "table_suffix", "Country_Code")


def sharded_event_scan(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the period's shards plus the one extra day; copies stay."""
    rows = ev.scan_shards(Tables(spark, root).events, [_period()], 1)
    return rows.select(*_delivered_columns(), "shard_date")


def _scanned_conversions(spark: SparkSession, root: str) -> tuple[DataFrame, Period]:
    p = _period()
    rows = ev.scan_shards(Tables(spark, root).events, [p], 1)
    rows = ev.filter_event_names(rows, CONVERSION_EVENTS)
    return rows, p


def attribution_install_cohort(spark: SparkSession, root: str) -> DataFrame:
    """OLD model: scanned conversion rows whose install lies in the period."""
    rows, p = _scanned_conversions(spark, root)
    keep = attribution.install_cohort(F.lit(p.start), F.lit(p.end))
    return rows.where(keep).select(*_ATTRIBUTION_COLUMNS)


def attribution_conversion_window(spark: SparkSession, root: str) -> DataFrame:
    """NEW model: scanned conversion rows in the period and within 30 days of install."""
    rows, p = _scanned_conversions(spark, root)
    keep = attribution.conversion_window(F.lit(p.start), F.lit(p.end), 30)
    return rows.where(keep).select(*_ATTRIBUTION_COLUMNS)


def partner_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct (Partner, Media_Source) pair with the partner the report uses."""
    pairs = Tables(spark, root).events.select("Partner", "Media_Source").distinct()
    return pairs.withColumn("partner_filled",
                            text.backfilled_partner("Partner", "Media_Source", "_int"))


def suffix_match(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct media source with whether it names an integrated partner."""
    sources = Tables(spark, root).events.select("Media_Source").distinct()
    return sources.withColumn("is_int", text.ends_with_literal("Media_Source", "_int"))


def dedup_key(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct (id, event) pair with the text key id + event name."""
    pairs = Tables(spark, root).events.select("AppsFlyer_ID", "Event_Name").distinct()
    return pairs.withColumn("undup", text.dedup_key("AppsFlyer_ID", "Event_Name"))


def shard_suffix(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct shard suffix with its last token and shard day (null if invalid)."""
    suffixes = Tables(spark, root).events.select("table_suffix").distinct()
    return suffixes.select("table_suffix", dates.shard_token("table_suffix").alias("last_token"),
                           dates.shard_day("table_suffix").alias("shard_date"))


def compact_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Whether each shard lies in the scanned range, compared as compact date text."""
    p = _period()
    lo = p.start.strftime("%Y%m%d")
    hi = (p.end + dt.timedelta(days=1)).strftime("%Y%m%d")
    suffixes = Tables(spark, root).events.select("table_suffix").distinct()
    token = dates.shard_token("table_suffix")
    in_range = F.coalesce((token >= F.lit(lo)) & (token <= F.lit(hi)), F.lit(False))
    return suffixes.select("table_suffix", token.alias("last_token"), in_range.alias("in_range"))


def window_deadline(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct install time with the end of its 30-day conversion window."""
    installs = (Tables(spark, root).events.select("Install_Time")
                .where(F.col("Install_Time").isNotNull()).distinct())
    return installs.withColumn("deadline", dates.window_deadline("Install_Time", 30))


def previous_month(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct event date with the first and last day of the month before it."""
    days = (Tables(spark, root).events.where(F.col("Event_Time").isNotNull())
            .select(F.to_date("Event_Time").alias("d")).distinct())
    return days.select("d", dates.previous_month_start("d").alias("month_start"),
                       dates.previous_month_end("d").alias("month_end"))


def period_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Each calendar month with events: first day, last day and the exclusive end."""
    months = (Tables(spark, root).events.where(F.col("Event_Time").isNotNull())
              .select(dates.month_start(F.to_date("Event_Time")).alias("period_start")).distinct())
    return months.select("period_start", dates.month_end("period_start").alias("period_end"),
                         dates.exclusive_end(dates.month_end("period_start")).alias("period_end_excl"))


def split_by_event(spark: SparkSession, root: str) -> DataFrame:
    """Scanned event rows and flag lines per platform and conversion event (20 rows)."""
    tables = Tables(spark, root)
    scanned = ev.scan_shards(tables.events, [_period()], 1)
    events = scanned.select(F.lit("event").alias("source"), "platform", "Event_Name")
    flags = tables.flag_lines.select(F.lit("flag").alias("source"), "platform", "Event_Name")
    counted = (events.unionByName(flags).where(F.col("Event_Name").isin(*CONVERSION_EVENTS))
               .select("source", "platform", "Event_Name", F.lit(1).cast("long").alias("rows")))
    grid = spark.createDataFrame(
        [(s, p, e, 0) for s in ("event", "flag") for p in ("Android", "iOS") for e in CONVERSION_EVENTS],
        "source string, platform string, Event_Name string, rows long")
    return grid.unionByName(counted).groupBy("source", "platform", "Event_Name").agg(
        F.sum("rows").alias("rows"))


def normalize_headers(spark: SparkSession, root: str) -> DataFrame:
    """Each export column: position, name as in the file, and name with spaces as '_'.

    Built from the files' schemas (footer metadata), not from their rows.
    """
    tables = Tables(spark, root)
    rows = []
    for name in EXPORT_TABLES.values():
        columns = spark.read.parquet(tables.path(name)).columns
        for pos, source_name in enumerate(columns, start=1):
            rows.append((name, pos, source_name, text.header_name(source_name)))
    return spark.createDataFrame(rows, "table_name string, position int, source_name string, name string")


def export_layout_check(spark: SparkSession, root: str) -> DataFrame:
    """Each export header checked against the expected layout, name by name."""
    tables = Tables(spark, root)
    rows = []
    for name in EXPORT_TABLES.values():
        columns = [text.header_name(c) for c in spark.read.parquet(tables.path(name)).columns]
        rows.extend(fraud.layout_rows(name, columns))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, kind string, present boolean, ok boolean")


def drop_columns(spark: SparkSession, root: str) -> DataFrame:
    """Export lines without the discarded columns, raw text; fails on a missing column."""
    return Tables(spark, root).raw_flag_lines


def fraud_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Both exports as one flag table, null tokens cleared, export order kept."""
    return Tables(spark, root).flag_lines.select("platform", "row_seq", *FLAG_SCAN_COLUMNS)


def project_fraud(spark: SparkSession, root: str) -> DataFrame:
    """Flag lines reduced to the seven columns the report uses."""
    return Tables(spark, root).flag_lines.select("platform", "row_seq", *FLAG_REPORT_COLUMNS)


def parse_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Flag time texts parsed as wall-clock timestamps; invalid text fails the job."""
    lines = Tables(spark, root).flag_lines
    return lines.select("platform", "row_seq",
                        *[dates.parse_flag_time(c).alias(c)
                          for c in ("Event_Time", "Install_Time", "Attributed_Touch_Time")])


_EXTRACT_COLUMNS = ("region", "platform", "row_seq", "AppsFlyer_ID", "Event_Name", "Event_Time",
                    "Country_Code", "Fraud_Reason", "Rejected_Reason_Value", "Detection_Date")


def fraud_extract(spark: SparkSession, root: str) -> DataFrame:
    """Flags selected for the report: period dates, conversion events and region."""
    cfg = ReportConfig.for_month_before(CLOSE_AS_OF)
    return select_flags(Tables(spark, root).flag_lines, cfg).select(*_EXTRACT_COLUMNS)


def fraud_row_cap(spark: SparkSession, root: str, cap: int = 10_000) -> DataFrame:
    """At most `cap` selected flag lines per platform and region, first in export order.

    The cap mirrors the download limit of the export interface: lines past it are lost,
    and their users count as clean.
    """
    cfg = ReportConfig.for_month_before(CLOSE_AS_OF)
    selected = select_flags(Tables(spark, root).flag_lines, cfg)
    return cap_flags(selected, cap).select(*_EXTRACT_COLUMNS)


def null_token_audit(spark: SparkSession, root: str) -> DataFrame:
    """Lines per export, used column and null-like token, counted before clearing.

    Real nulls are counted under a null token.
    """
    raw = Tables(spark, root).raw_flag_lines
    long = raw.unpivot(["platform"], list(FLAG_AUDIT_COLUMNS), "column_name", "token")
    nullish = long.where(F.col("token").isNull() | F.col("token").isin(*NULL_TOKENS))
    return nullish.groupBy("platform", "column_name", "token").agg(
        F.count(F.lit(1)).alias("lines"))
