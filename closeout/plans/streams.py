"""Streaming jobs over the table folder: ingest and a live partner summary.

Each job streams the folder's tables as arriving files with an available-now trigger,
so it processes everything present and stops; run without it, the same query keeps
up with new files. Progress lives in a checkpoint under the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import ReportConfig
from ..operators import dedup
from ..operators.flags import select_flags
from ..schemas import event_table_schema
from ..session import run_dir
from ..sources.events import read_event_table
from ..streaming.counts import start_partner_counts
from ..streaming.ingest import read_streamed_flags, start_event_ingest, start_flag_ingest
from ..tables import EVENTS_TABLE, EXPORT_TABLES, Tables
from .close import summary_columns
from .monthly import summary_schema
from .report import CLOSE_AS_OF


def stream_event_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Event rows streamed into the shard-partitioned event table, read back."""
    tables = Tables(spark, root)
    base = run_dir(spark, "stream_event_ingest")
    query = start_event_ingest(spark, tables.path(EVENTS_TABLE), f"{base}/inapp_events",
                               f"{base}/checkpoint")
    query.awaitTermination()
    out = read_event_table(spark, f"{base}/inapp_events")
    return out.select(*[f.name for f in event_table_schema().fields])


def stream_flag_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Both exports streamed into the typed flag table, each file bound by its header."""
    tables = Tables(spark, root)
    base = run_dir(spark, "stream_flag_ingest")
    for platform, name in EXPORT_TABLES.items():
        query = start_flag_ingest(spark, platform, tables.path(name), f"{base}/fraud_flags",
                                  f"{base}/checkpoint_{platform}")
        query.awaitTermination()
    return read_streamed_flags(spark, f"{base}/fraud_flags").select(
        "platform", "row_seq", "AppsFlyer_ID", "Event_Name", "Event_Time", "Install_Time",
        "Attributed_Touch_Time", "Country_Code", "Partner", "Media_Source", "Fraud_Reason",
        "Rejected_Reason", "Rejected_Reason_Value", "Detection_Date", "Blocked_Reason")


def stream_partner_counts(spark: SparkSession, root: str) -> DataFrame:
    """The December partner summary kept current over a stream of event rows."""
    tables = Tables(spark, root)
    cfg = ReportConfig.for_month_before(CLOSE_AS_OF)
    base = run_dir(spark, "stream_partner_counts")
    first_flags = dedup.first_flags(select_flags(tables.flag_lines, cfg))
    first_flags.write.parquet(f"{base}/first_flags")
    first_flags = spark.read.schema(first_flags.schema).parquet(f"{base}/first_flags")
    query = start_partner_counts(spark, tables.path(EVENTS_TABLE), first_flags, cfg,
                                 f"{base}/summary", f"{base}/checkpoint")
    query.awaitTermination()
    schema = (summary_schema() + ", period_start date")
    return summary_columns(spark.read.schema(schema).parquet(f"{base}/summary"))
