"""Selection of the flag lines a report uses, and a row cap that a download may have had."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import Period, ReportConfig
from ..functions.dates import parse_flag_time
from .attribution import region_labels


def select_flags(lines: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Flags of the report periods, conversion events and regions.

    A flag's day is the date of its event time; a period keeps its own days with no
    extra day. ALL keeps every selected line, the single-country region lines whose
    country code matches exactly; a line can be in both. A null event time drops the line.
    `Event_Time` is returned parsed, the other values as text.
    """
    flags = lines.where(F.col("Event_Name").isin(*cfg.event_names))
    flags = flags.withColumn("Event_Time", parse_flag_time("Event_Time"))
    flags = _label_flag_periods(flags, cfg.periods)
    flags = flags.withColumn("region", F.explode(region_labels(cfg.report_country)))
    return flags


def _label_flag_periods(flags: DataFrame, periods: Sequence[Period]) -> DataFrame:
    day = F.to_date(F.col("Event_Time"))
    if len(periods) == 1:
        p = periods[0]
        return (flags.where(day.between(F.lit(p.start), F.lit(p.end)))
                .withColumn("period_start", F.lit(p.start)))
    options = [F.when(day.between(F.lit(p.start), F.lit(p.end)), F.lit(p.start)) for p in periods]
    return flags.withColumn("period_start", F.explode(F.array_compact(F.array(*options))))


def cap_flags(flags: DataFrame, cap: int, salts: int = 64) -> DataFrame:
    """Keep the `cap` earliest lines (by row_seq) per period, region and platform.

    An exact distributed top-k: every salt bucket first keeps its own `cap` earliest
    lines, so the final per-group ranking sees at most `salts * cap` rows instead of
    the whole group, and no single task has to sort a platform's entire export.
    """
    group = ["period_start", "region", "platform"]
    salted = flags.withColumn("_salt", F.pmod(F.xxhash64("row_seq"), F.lit(salts)))
    w_local = Window.partitionBy(*group, "_salt").orderBy("row_seq")
    local = salted.withColumn("_r", F.row_number().over(w_local)).where(F.col("_r") <= cap)
    w_all = Window.partitionBy(*group).orderBy("row_seq")
    return (local.withColumn("_r", F.row_number().over(w_all)).where(F.col("_r") <= cap)
            .drop("_r", "_salt"))
