"""The monthly partner fraud close as one lazy Spark plan.

    delivered events -> shard range -> conversion events -> (region, model) labels
        -> partner backfill -> first event per user and cell ----------------+
    fraud exports -> null tokens -> period, events, region -> first flag ----+-> LEFT JOIN
                                                                              |
    partner summary (counts and rates per listed partner) <- user table <----+
        -> pivot, totals, rankings, chart data, exports

Every frame carries `period_start`, so one plan serves one month or a backfill of many
months. Report dimensions are columns, not loops: all 40 cells of a month come from one
plan, which reads the event log in two branches (the first-event branch, and a narrow
read for the partner list) and each fraud export once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from ..config import ReportConfig
from ..operators import attribution, dedup, flags, join, pivot, summary
from ..sources.events import label_periods, scan_shards


@dataclass
class MonthlyClose:
    """Frames of the close for `cfg.periods`.

    events: delivered event rows (with `table_suffix`, or the shard-partitioned table).
    flag_lines: flag lines of both exports as text with null tokens cleared
        (`sources.fraud.flag_lines`).
    """

    events: DataFrame
    flag_lines: DataFrame
    cfg: ReportConfig

    @cached_property
    def scanned(self) -> DataFrame:
        """Event rows of each period's shards plus the extra day, labelled by period."""
        rows = scan_shards(self.events, self.cfg.periods, self.cfg.extra_days)
        return label_periods(rows, self.cfg.periods, self.cfg.extra_days)

    @cached_property
    def attributed(self) -> DataFrame:
        """Conversion rows of every report they count in, with partners backfilled."""
        return attribution.attribute(self.scanned, self.cfg)

    @cached_property
    def first_events(self) -> DataFrame:
        return dedup.first_events(self.attributed)

    @cached_property
    def selected_flags(self) -> DataFrame:
        return flags.select_flags(self.flag_lines, self.cfg)

    @cached_property
    def first_flags(self) -> DataFrame:
        return dedup.first_flags(self.selected_flags)

    @cached_property
    def users(self) -> DataFrame:
        """The user table: first events with their first flag (internal keys included)."""
        return join.join_fraud_flags(self.first_events, dedup.first_flags_by_model(self.selected_flags),
                                     self.cfg.match_null_ids)

    @cached_property
    def partners(self) -> DataFrame:
        return summary.list_partners(self.attributed)

    @cached_property
    def counts(self) -> DataFrame:
        return summary.count_partners(self.users, self.partners, self.cfg.event_names)

    @cached_property
    def summary(self) -> DataFrame:
        """Partner summary: counts and rates per period, cell and listed partner."""
        return summary.add_rates(self.counts)

    @cached_property
    def pivot(self) -> DataFrame:
        return pivot.pivot_partners(self.summary, self.cfg.event_names)

    @cached_property
    def pivot_with_total(self) -> DataFrame:
        return pivot.pivot_with_total(self.pivot, self.cfg.event_names, self.cfg.total_rates)

    @cached_property
    def cells(self) -> DataFrame:
        """Every (period_start, region, model, platform, Event_Name) of the report.

        A fixed grid built from the configuration; count queries union it with their
        counts so that empty cells show zeros.
        """
        spark = self.events.sparkSession
        rows = [(p.start, r, m, pl, e)
                for p in self.cfg.periods
                for r in ("ALL", self.cfg.report_country)
                for m in ("NEW", "OLD")
                for pl in ("Android", "iOS")
                for e in self.cfg.event_names]
        return spark.createDataFrame(
            rows, "period_start date, region string, model string, platform string, Event_Name string")


def summary_columns(df: DataFrame, with_period: bool = False, extra: tuple = ()) -> DataFrame:
    """The partner summary in its published column order."""
    cols = ["region", "model", "platform", "Event_Name", "Partner", "fraud", "organic_fraud",
            "clean", "total", "fraud_pct", "organic_fraud_pct", *extra]
    if with_period:
        cols = ["period_start", *cols]
    return df.select(*cols)

