"""Load and export jobs: raw feeds into partitioned tables, report tables into folders.

Every job writes under a fresh folder of the session's shared folder
(`spark.checkpoint.dir`) and returns what it wrote, read back, so a caller sees the
stored result rather than the plan that produced it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.join import user_columns
from ..operators.segments import SEGMENT_COLUMNS
from ..schemas import FLAG_KEPT_COLUMNS, event_table_schema, flag_table_schema, user_table_schema
from ..session import run_dir
from ..sinks import files
from ..sources.events import read_event_table, require_shard_date
from ..sources.fraud import typed_flags
from ..tables import Tables
from .close import summary_columns
from .monthly import read_segments, read_summary, read_user_table, run_close
from .report import close_for

_CELL = ["region", "model", "platform", "Event_Name"]


def load_event_shards(events: DataFrame, table: str) -> None:
    """Load delivered rows into the event table partitioned by platform and shard day.

    A suffix without a valid day fails the load. Each (platform, shard_date) partition
    present in `events` is replaced, so reloading a shard, or rerunning after a stop,
    leaves every shard loaded exactly once.
    """
    rows = require_shard_date(events)
    files.write_partitions(rows, table, ["platform", "shard_date"])


def event_shard_load(spark: SparkSession, root: str) -> DataFrame:
    """Delivered shards of both apps loaded into one shard-partitioned table, read back."""
    table = f"{run_dir(spark, 'event_shard_load')}/inapp_events"
    load_event_shards(Tables(spark, root).events, table)
    out = read_event_table(spark, table)
    return out.select(*[f.name for f in event_table_schema().fields])


def load_flag_table(flag_lines: DataFrame, table: str) -> None:
    """Load flag lines (text, null tokens cleared) into the typed, platform-partitioned table.

    Reloading an export replaces its platform's rows.
    """
    typed = typed_flags(flag_lines).select("platform", "row_seq", *FLAG_KEPT_COLUMNS)
    files.write_partitions(typed, table, ["platform"])


def read_flag_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(flag_table_schema()).parquet(table)


def fraud_export_load(spark: SparkSession, root: str) -> DataFrame:
    """Both exports loaded by header name into one typed flag table, read back."""
    table = f"{run_dir(spark, 'fraud_export_load')}/fraud_flags"
    load_flag_table(Tables(spark, root).flag_lines, table)
    return read_flag_table(spark, table).select(
        "platform", "row_seq", "AppsFlyer_ID", "Event_Name", "Event_Time", "Install_Time",
        "Attributed_Touch_Time", "Country_Code", "Partner", "Media_Source", "Fraud_Reason",
        "Rejected_Reason", "Rejected_Reason_Value", "Detection_Date", "Blocked_Reason")


def _single(spark: SparkSession, root: str, job: str, outputs, out: str | None) -> tuple:
    """Run the close for some outputs, under `out` or a new folder; a rerun replaces the period there."""
    close = close_for(spark, root)
    run = run_close(close, out or run_dir(spark, job), outputs)
    return close, run, close.cfg.periods[0].start


def export_users(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The user table of every cell written partitioned by cell, read back."""
    _, run, start = _single(spark, root, "export_users", ("users",), out)
    return user_columns(read_user_table(spark, run.folder("users", start)), with_period=False)


def export_partner_segments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """User lists All, Fraud, OrganicFraud and Clean per partner and cell, read back."""
    _, run, start = _single(spark, root, "export_partner_segments", ("segments",), out)
    back = read_segments(spark, run.folder("segments", start))
    cols = list(SEGMENT_COLUMNS)
    return back.select(*cols[:5], "segment", *cols[5:])


def export_summaries(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Partner lists, summaries and pivots of the period written; summaries read back."""
    _, run, start = _single(spark, root, "export_summaries", ("partners", "partner_summary", "pivot"), out)
    back = read_summary(spark, run.folder("partner_summary", start), start)
    return summary_columns(back, with_period=True)


def export_bounded_parts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The user table as gzip CSV parts of at most 50 MiB before compression."""
    _, run, start = _single(spark, root, "export_bounded_parts", ("parts",), out)
    return files.describe_csv_parts(spark, run.folder("parts", start), user_table_schema())
