"""Restating a finished close: rerun it with the flags detected since, and list what changed.

Fraud is often detected after a month is closed. A restatement compares the new partner summary
with the stored one, keeps the list of changed figures, and only then replaces the period's output.
A figure can also fall: a line detected late may stand earlier in the export and so become the
user's first flag.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ReportConfig
from ..operators.summary import SUMMARY_KEYS
from ..session import run_dir
from ..sinks.files import period_folder
from ..tables import Tables
from .close import MonthlyClose
from .monthly import ALL_OUTPUTS, read_summary, run_close
from .report import CLOSE_AS_OF

CHANGES = ("period_start date, region string, model string, platform string, Event_Name string, Partner string, total long, "
           "first_fraud long, fraud long, first_organic_fraud long, organic_fraud long, first_fraud_pct double, fraud_pct double")


def changed_figures(stored: DataFrame, restated: DataFrame) -> DataFrame:
    """Summary rows whose fraud or organic fraud differs; a partner in only one close has nulls for the other."""
    compared = ("fraud", "organic_fraud")
    first = stored.select(*SUMMARY_KEYS, *[F.col(c).alias(f"first_{c}") for c in ("total", *compared, "fraud_pct")])
    both = restated.join(first, list(SUMMARY_KEYS), "full")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"first_{c}")) for c in compared])
    return both.where(~same).select(*SUMMARY_KEYS, F.coalesce("total", "first_total").alias("total"), "first_fraud", "fraud",
                                    "first_organic_fraud", "organic_fraud", "first_fraud_pct", "fraud_pct")


def restate(close: MonthlyClose, out: str, changes: str, outputs=ALL_OUTPUTS) -> DataFrame:
    """Replace the close stored under `out` by `close`; the changed figures, stored in the new folder `changes`.

    The list is complete before the first stored file is touched, so a run that stops midway has
    kept it. Restating again with the same input finds no change and writes the same rows.
    """
    spark = close.events.sparkSession
    stored = reduce(DataFrame.unionByName, [read_summary(spark, period_folder(out, "partner_summary", p.start), p.start)
                                            for p in close.cfg.periods])
    run_close(close, out, outputs, review=lambda summary: changed_figures(stored, summary).write.parquet(changes))
    return spark.read.schema(CHANGES).parquet(changes)


def close_restatement(spark: SparkSession, root: str, detected_by: dt.date = dt.date(2024, 12, 31), out: str | None = None) -> DataFrame:
    """Close the month with the flags detected by `detected_by`, restate it with all flags, and list the changes."""
    tables, cfg = Tables(spark, root), ReportConfig.for_month_before(CLOSE_AS_OF)
    out = out or run_dir(spark, "close_restatement")
    known = tables.flag_lines.where(F.col("Detection_Date") <= detected_by.isoformat())
    run_close(MonthlyClose(tables.events, known, cfg), out)
    changes = restate(MonthlyClose(tables.events, tables.flag_lines, cfg), out, run_dir(spark, "close_changes"))
    return changes.drop("period_start")
