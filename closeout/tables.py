"""Input tables of a folder: the delivered event log and the two fraud exports.

A table folder holds `inapp_events.parquet`, `fraud_inapps_android.parquet` and
`fraud_inapps_ios.parquet` (a file or a folder of part files each). A close over a large
log should read the shard-partitioned event table written by the shard load instead
(`event_table=`): its shard-day folders let the scan skip every shard outside the period.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from .sources.events import read_delivered_events, read_event_table
from .sources.fraud import flag_lines, raw_flag_lines, read_export_parquet

EVENTS_TABLE = "inapp_events"
EXPORT_TABLES = {"Android": "fraud_inapps_android", "iOS": "fraud_inapps_ios"}


@dataclass
class Tables:
    spark: SparkSession
    root: str
    event_table: str | None = None

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    @cached_property
    def events(self) -> DataFrame:
        if self.event_table:
            return read_event_table(self.spark, self.event_table)
        return read_delivered_events(self.spark, self.path(EVENTS_TABLE))

    @cached_property
    def exports(self) -> dict[str, DataFrame]:
        """Raw exports keyed by platform, each with its own header layout."""
        return {platform: read_export_parquet(self.spark, self.path(name))
                for platform, name in EXPORT_TABLES.items()}

    @cached_property
    def raw_flag_lines(self) -> DataFrame:
        return raw_flag_lines(self.exports)

    @cached_property
    def flag_lines(self) -> DataFrame:
        return flag_lines(self.exports)
