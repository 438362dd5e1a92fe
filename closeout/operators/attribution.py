"""Attribution of conversion rows to reports, and partner backfill.

Two attribution models decide which scanned conversion rows a month's report counts:

* NEW (conversion window): the event lies in the period and less than `window_days`
  after its install. Exactly `window_days` after install is out; there is no lower
  bound, so an event before its install is in.
* OLD (install cohort): the install lies in the period, whatever the event time.

The region ALL takes every row, the single-country region only rows whose country code
equals it exactly. One scanned row can belong to all four (region, model) reports; it is
emitted once per report with an explode, so the scan is shared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import ReportConfig
from ..functions.dates import day_start, exclusive_end, window_deadline
from ..functions.text import backfilled_partner


def _period_bounds(period_start: Column, period_end: Column) -> tuple[Column, Column]:
    return day_start(period_start), day_start(exclusive_end(period_end))


def conversion_window(period_start: Column, period_end: Column, window_days: int = 30) -> Column:
    """NEW model predicate; null when a compared time is null (the row drops)."""
    lo, hi = _period_bounds(period_start, period_end)
    event, install = F.col("Event_Time"), F.col("Install_Time")
    return (event >= lo) & (event < hi) & (window_deadline(install, window_days) > event)


def install_cohort(period_start: Column, period_end: Column) -> Column:
    """OLD model predicate; null when the install time is null (the row drops)."""
    lo, hi = _period_bounds(period_start, period_end)
    install = F.col("Install_Time")
    return (install >= lo) & (install < hi)


def backfill_partners(df: DataFrame, suffix: str = "_int") -> DataFrame:
    """A null Partner takes Media_Source when that ends with the literal `suffix`."""
    return df.withColumn("Partner", backfilled_partner("Partner", "Media_Source", suffix))


def region_labels(country_code: str = "RU") -> Column:
    """Regions a row belongs to: ALL always, the country when its code matches exactly."""
    return F.array_compact(F.array(
        F.lit("ALL"), F.when(F.col("Country_Code") == F.lit(country_code), F.lit(country_code))))


def label_regions(df: DataFrame, country_code: str = "RU") -> DataFrame:
    """One row per region of each input row (ALL, plus the country for its devices)."""
    return df.withColumn("region", F.explode(region_labels(country_code)))


def attribute(scanned: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Attributed rows: conversion rows labelled with every (region, model) they count in.

    `scanned` carries `period_start` / `period_end`. Rows keep all their columns; Partner
    is backfilled after attribution, as the models share the delivered rows.
    """
    rows = scanned.where(F.col("Event_Name").isin(*cfg.event_names))
    start, end = F.col("period_start"), F.col("period_end")
    new = conversion_window(start, end, cfg.window_days)
    old = install_cohort(start, end)
    local = F.col("Country_Code") == F.lit(cfg.report_country)

    def report(region: str, model: str) -> Column:
        return F.struct(F.lit(region).alias("region"), F.lit(model).alias("model"))

    labels = F.array_compact(F.array(
        F.when(new, report("ALL", "NEW")),
        F.when(new & local, report(cfg.report_country, "NEW")),
        F.when(old, report("ALL", "OLD")),
        F.when(old & local, report(cfg.report_country, "OLD")),
    ))
    labelled = (rows.withColumn("_report", F.explode(labels))
                .withColumn("region", F.col("_report.region"))
                .withColumn("model", F.col("_report.model"))
                .drop("_report"))
    return backfill_partners(labelled, cfg.partner_suffix)
