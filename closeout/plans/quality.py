"""Data-quality and reconciliation jobs of the close.

Feed checks (late and repeated deliveries, split partner names) and reconciliations of
the close (cell counts, report totals, invariants, flag match rates, region overlap).
Counts per fixed grid (cells, reports) are unions of a zero grid with per-row
contributions, summed in one aggregate, so empty cells show zeros without a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import backfilled_partner, normalized_name
from ..operators.dedup import UID, UID_MISSING
from ..operators.summary import report_totals
from ..session import run_dir
from ..sources.events import with_shard_date
from ..tables import Tables
from .report import CLOSE_AS_OF, close_for

_CELL = ["region", "model", "platform", "Event_Name"]


def _zero_fill(grid: DataFrame, rows: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    zeros = grid.select(*keys, *[F.lit(0).cast("long").alias(m) for m in measures])
    return (zeros.unionByName(rows.select(*keys, *[F.col(m).cast("long") for m in measures]))
            .groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures]))


def late_shard_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per platform and shard day: delivered rows, and those of an earlier or later day."""
    rows = with_shard_date(Tables(spark, root).events)
    day = F.to_date("Event_Time")
    return rows.groupBy("platform", "shard_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(day < F.col("shard_date")).alias("late"),
        F.count_if(day > F.col("shard_date")).alias("early"),
        F.count_if(F.col("Event_Time").isNull()).alias("null_time"))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Per platform and shard day: rows, distinct records, rows re-delivered in another shard.

    Rows are first reduced to one per (platform, record, shard day), so the window that
    compares a record's shard days holds at most one row per day, however often the
    record was delivered.
    """
    rows = with_shard_date(Tables(spark, root).events)
    per_shard = rows.groupBy("platform", "row_seq", "shard_date").agg(
        F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("platform", "row_seq")
    spread = per_shard.withColumn(
        "elsewhere", F.count(F.lit(1)).over(w) > F.lit(1))
    return spread.groupBy("platform", "shard_date").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(F.col("elsewhere"), F.col("n")).otherwise(F.lit(0))).cast("long").alias("repeats_elsewhere"))


def partner_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Partner names that differ only in case or surrounding white space."""
    events = Tables(spark, root).events
    named = events.select(backfilled_partner("Partner", "Media_Source", "_int").alias("Partner"))
    named = named.where(F.col("Partner").isNotNull())
    per_value = named.groupBy("Partner").agg(F.count(F.lit(1)).alias("n"))
    per_norm = per_value.groupBy(normalized_name("Partner").alias("norm")).agg(
        F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows"))
    return per_norm.where(F.col("variants") >= 2)


def cell_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """First-event users of every cell (40 rows), null partners and null ids included."""
    close = close_for(spark, root)
    rows = close.first_events.select(*_CELL, F.lit(1).alias("rows"))
    return _zero_fill(close.cells, rows, _CELL, ["rows"])


def report_cell_totals(spark: SparkSession, root: str) -> DataFrame:
    """Partner summary rows and count sums per report, to reconcile the close."""
    close = close_for(spark, root)
    reports = close.cells.select("period_start", "region", "model").distinct()
    return report_totals(close.summary, reports).drop("period_start")


def summary_invariants(spark: SparkSession, root: str) -> DataFrame:
    """Shape and arithmetic laws of the summary and the user table per report and platform.

    First events and partner lists are stored once, so the event log is read twice however many
    figures are compared.
    """
    close, folder = close_for(spark, root), run_dir(spark, "summary_invariants")
    for name in ("first_events", "partners"):
        frame = getattr(close, name)
        frame.write.parquet(f"{folder}/{name}")
        setattr(close, name, spark.read.schema(frame.schema).parquet(f"{folder}/{name}"))
    keys = ["region", "model", "platform"]
    grid = close.cells.select(*keys).distinct()
    measures = ["partners", "summary_rows", "bad_sums", "users", "first_events"]

    def contrib(df: DataFrame, **cols) -> DataFrame:
        return df.select(*keys, *[cols.get(m, F.lit(0)).alias(m) for m in measures])

    parts = (contrib(close.partners, partners=F.lit(1))
             .unionByName(contrib(close.summary, summary_rows=F.lit(1),
                                  bad_sums=(F.col("fraud") + F.col("clean") != F.col("total")).cast("int")))
             .unionByName(contrib(close.users, users=F.lit(1)))
             .unionByName(contrib(close.first_events, first_events=F.lit(1))))
    totals = _zero_fill(grid, parts, keys, measures)
    return totals.select(
        *keys, "partners", "summary_rows", "users", "first_events",
        (F.col("summary_rows") == F.col("partners") * F.lit(len(close.cfg.event_names))).alias("shape_ok"),
        (F.col("bad_sums") == 0).alias("sums_ok"),
        (F.col("users") == F.col("first_events")).alias("join_ok"))


def null_partner_users(spark: SparkSession, root: str) -> DataFrame:
    """First converters no partner row counts: their partner stays null after backfill."""
    close = close_for(spark, root)
    rows = close.users.where(F.col("Partner").isNull()).select(
        *_CELL, F.lit(1).alias("users"), F.col("Fraud_Reason").isNotNull().cast("int").alias("fraud"))
    return _zero_fill(close.cells, rows, _CELL, ["users", "fraud"])


def flag_match_rates(spark: SparkSession, root: str) -> DataFrame:
    """Selected first flags per cell and how many find a first event of the same key."""
    close = close_for(spark, root)
    key = ["period_start", "region", "model", "platform", "Event_Name", UID, UID_MISSING]
    flags = close.first_flags.withColumn("model", F.explode(F.array(F.lit("NEW"), F.lit("OLD"))))
    events = close.first_events.select(*key, F.lit(1).alias("_hit"))
    joined = flags.select(*key).join(events, key, "left")
    rows = joined.select(*_CELL, F.lit(1).alias("flags"),
                         F.coalesce(F.col("_hit"), F.lit(0)).alias("matched"))
    counts = _zero_fill(close.cells, rows, _CELL, ["flags", "matched"])
    return counts.withColumn("unmatched", F.col("flags") - F.col("matched"))


def region_overlap_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether every RU first converter also has a row in the ALL report (20 rows)."""
    close = close_for(spark, root)
    country = close.cfg.report_country
    keys = ["model", "platform", "Event_Name"]
    key = ["period_start", "model", "platform", "Event_Name", UID, UID_MISSING]
    in_ru, in_all = F.col("region") == country, F.col("region") == "ALL"
    users = (close.first_events.groupBy(*key).agg(F.max(in_ru).alias("ru"), F.max(in_all).cast("int").alias("in_all"))
             .where("ru").select(*keys, F.lit(1).alias("ru_users"), "in_all"))
    flags = close.first_flags.select(F.explode(F.array(F.lit("NEW"), F.lit("OLD"))).alias("model"), "platform", "Event_Name",
                                     in_ru.cast("int").alias("ru_flags"), in_all.cast("int").alias("all_flags"))
    parts = users.unionByName(flags, allowMissingColumns=True).fillna(0)
    grid = close.cells.select(*keys).distinct()
    return _zero_fill(grid, parts, keys, ["ru_users", "in_all", "ru_flags", "all_flags"])


def flag_detection_lag(spark: SparkSession, root: str) -> DataFrame:
    """How long fraud detection trails conversions, per platform and fraud reason.

    Over the selected flag lines of the month (region ALL): lines, those with a
    detection date, the largest lag in days from conversion day to detection day, and
    the lines detected after the close date, which a close run on that day misses and
    a later flag merge has to add.
    """
    close = close_for(spark, root)
    flags = close.selected_flags.where(F.col("region") == "ALL")
    detected = F.try_to_date(F.col("Detection_Date"), "yyyy-MM-dd")
    lag = F.datediff(detected, F.to_date("Event_Time"))
    return flags.groupBy("platform", "Fraud_Reason").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(detected).alias("detected"),
        F.max(lag).alias("max_lag_days"),
        F.count_if(detected > F.lit(CLOSE_AS_OF)).alias("after_close"))
