"""Event log source: delivered in-app event rows in daily shards of two apps.

The warehouse delivers one table per app and day; a shard's name ends in its day
(`20241205`, `intraday_20241205`). Here the shards are either one delivered table with a
`table_suffix` column, or the shard-partitioned table written by `load_event_shards`,
whose `platform` / `shard_date` folders let Spark skip whole shards.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import Period
from ..functions.dates import shard_day
from ..schemas import EVENT_COLUMNS, event_schema, event_table_schema


def read_delivered_events(spark: SparkSession, path: str) -> DataFrame:
    """Delivered event rows (row_seq, 28 event columns, platform, table_suffix).

    The schema is declared, so column types never depend on the files sampled.
    """
    return spark.read.schema(event_schema()).parquet(path)


def read_event_table(spark: SparkSession, path: str) -> DataFrame:
    """The shard-partitioned event table, with partition values typed by the schema."""
    return spark.read.schema(event_table_schema()).parquet(path)


def with_shard_date(events: DataFrame) -> DataFrame:
    """Add `shard_date` from the suffix unless the table already carries it."""
    if "shard_date" in events.columns:
        return events
    return events.withColumn("shard_date", shard_day("table_suffix"))


def require_shard_date(events: DataFrame) -> DataFrame:
    """Add `shard_date` and fail the job on a suffix without a valid yyyyMMdd day."""
    day = shard_day("table_suffix")
    message = F.concat(F.lit("shard suffix without a valid day: "),
                       F.coalesce(F.col("table_suffix"), F.lit("<null>")))
    return events.withColumn(
        "shard_date", F.when(day.isNull(), F.raise_error(message)).otherwise(day)
    )


def scan_shards(events: DataFrame, periods: Sequence[Period], extra_days: int = 1) -> DataFrame:
    """Rows of the shards of the periods plus `extra_days` after each end.

    Event time plays no part: a late row counts in the shard it landed in. On the
    partitioned table the range filter prunes shard folders.
    """
    events = with_shard_date(events)
    lo = min(p.start for p in periods)
    hi = max(p.end for p in periods) + dt.timedelta(days=extra_days)
    scanned = events.where(F.col("shard_date").between(F.lit(lo), F.lit(hi)))
    if len(periods) > 1:
        in_any = None
        for p in periods:
            cond = F.col("shard_date").between(F.lit(p.start), F.lit(p.end + dt.timedelta(days=extra_days)))
            in_any = cond if in_any is None else (in_any | cond)
        scanned = scanned.where(in_any)
    return scanned


def label_periods(scanned: DataFrame, periods: Sequence[Period], extra_days: int = 1) -> DataFrame:
    """Give each scanned row `period_start` / `period_end` of every period it belongs to.

    With one period this is a projection; with several, a row in the extra day of one
    month and the first day of the next belongs to both and is emitted once for each.
    """
    if len(periods) == 1:
        p = periods[0]
        return scanned.withColumn("period_start", F.lit(p.start)).withColumn(
            "period_end", F.lit(p.end))
    options = [
        F.when(
            F.col("shard_date").between(F.lit(p.start), F.lit(p.end + dt.timedelta(days=extra_days))),
            F.struct(F.lit(p.start).alias("period_start"), F.lit(p.end).alias("period_end")),
        )
        for p in periods
    ]
    return (scanned.withColumn("_period", F.explode(F.array_compact(F.array(*options))))
            .withColumn("period_start", F.col("_period.period_start"))
            .withColumn("period_end", F.col("_period.period_end"))
            .drop("_period"))


def project_events(events: DataFrame) -> DataFrame:
    """The 28 event columns the report reads, plus platform; no filter, copies kept."""
    return events.select(*EVENT_COLUMNS, "platform")


def filter_event_names(events: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rows whose event name is exactly one of `names` (a filter Parquet can push down)."""
    return events.where(F.col("Event_Name").isin(*names))

