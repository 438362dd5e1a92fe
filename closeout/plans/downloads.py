"""The monthly close straight from a folder of fraud CSV downloads, without loading tables first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import ReportConfig
from ..sources.fraud import flag_lines, in_time_zone, read_export_csv
from .close import MonthlyClose
from .monthly import CloseRun, run_close

OUTPUTS = ("users", "segments", "partners", "partner_summary", "pivot")


def close_downloads(spark: SparkSession, events: DataFrame, downloads: dict[str, str], cfg: ReportConfig, out: str,
                    flag_zone: str = "UTC", report_zone: str = "Europe/Moscow", outputs=OUTPUTS) -> CloseRun:
    """Close the periods of `cfg` from each platform's folder of CSV downloads.

    Downloads state times in `flag_zone`, events and reports in `report_zone`. Flag times are moved
    before any date is selected: a flag at 21:00 UTC on the last day of November counts in December
    in Moscow. Each file is bound by its own header. A rerun with the same `out` replaces the
    period's whole output.
    """
    exports = {platform: read_export_csv(spark, folder) for platform, folder in downloads.items()}
    lines = in_time_zone(flag_lines(exports), flag_zone, report_zone)
    return run_close(MonthlyClose(events, lines, cfg), out, outputs)
