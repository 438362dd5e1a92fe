"""Upsert of newly detected fraud flags into a stored user table.

Flags keep arriving after a close: the attribution platform detects some fraud days
later. Rather than rebuilding the close, new flag lines are merged into the stored user
table. A user keeps the flag line with the smallest export position, so merging is
order-free and idempotent, and the merged table equals a full rebuild with all lines.
Each merge writes a new version of the table; the stored version it read stays intact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ReportConfig
from ..operators import dedup
from ..operators.flags import select_flags
from ..operators.join import JOIN_KEYS, flag_side, user_columns
from ..schemas import USER_FLAG_COLUMNS, user_table_schema
from ..session import run_dir
from ..tables import Tables
from .close import MonthlyClose
from .report import CLOSE_AS_OF

_FLAG_VALUES = (*USER_FLAG_COLUMNS, "flag_row_seq")


def stored_user_schema():
    return user_table_schema().add("period_start", "date").add("flag_row_seq", "long")


def store_users(users: DataFrame, folder: str) -> None:
    """Store a user table with the flag line each user holds."""
    cols = ["period_start", *user_columns(users, with_period=False).columns, "flag_row_seq"]
    users.select(*cols).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("period_start", "region", "model").parquet(folder)


def read_stored_users(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(stored_user_schema()).parquet(folder)


def merge_flags(stored: DataFrame, new_lines: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Merge new flag lines into a stored user table.

    The new lines' first flag per key competes with the user's current flag line; the
    smaller export position wins. Users without a match keep their columns unchanged.
    """
    candidates = flag_side(dedup.first_flags(select_flags(new_lines, cfg)))
    if not cfg.match_null_ids:
        candidates = candidates.where(~F.col(dedup.UID_MISSING))
    renamed = candidates.select(*JOIN_KEYS, *[F.col(c).alias(f"_new_{c}") for c in _FLAG_VALUES])
    users = dedup.with_user_key(stored)
    joined = users.join(renamed, list(JOIN_KEYS), "left")
    take = F.col("_new_flag_row_seq").isNotNull() & (
        F.col("flag_row_seq").isNull() | (F.col("_new_flag_row_seq") < F.col("flag_row_seq")))
    merged = joined
    for c in _FLAG_VALUES:
        merged = merged.withColumn(c, F.when(take, F.col(f"_new_{c}")).otherwise(F.col(c)))
    return merged.drop(*[f"_new_{c}" for c in _FLAG_VALUES], dedup.UID, dedup.UID_MISSING)


def late_flag_merge(spark: SparkSession, root: str, detected_by: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Close with the flags detected by `detected_by`, then merge the later ones (twice).

    The second merge of the same lines must change nothing; the table returned is the
    stored table after it.
    """
    tables = Tables(spark, root)
    cfg = ReportConfig.for_month_before(CLOSE_AS_OF)
    lines = tables.flag_lines
    detected = F.try_to_date(F.col("Detection_Date"), "yyyy-MM-dd")
    early = lines.where(detected <= F.lit(detected_by))
    late = lines.where(~F.coalesce(detected <= F.lit(detected_by), F.lit(False)))
    base = run_dir(spark, "late_flag_merge")
    first = MonthlyClose(tables.events, early, cfg).users
    store_users(first, f"{base}/v1")
    store_users(merge_flags(read_stored_users(spark, f"{base}/v1"), late, cfg), f"{base}/v2")
    store_users(merge_flags(read_stored_users(spark, f"{base}/v2"), late, cfg), f"{base}/v3")
    return user_columns(read_stored_users(spark, f"{base}/v3"), with_period=False)
