"""The user table: every first converter joined to its first fraud flag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_flag_time
from ..schemas import EVENT_COLUMNS
from .dedup import EVENT_USER_KEYS, UID, UID_MISSING

JOIN_KEYS = ("period_start", "region", "platform", "Event_Name", UID, UID_MISSING)


def flag_side(first_flags: DataFrame, keys=JOIN_KEYS) -> DataFrame:
    """Flag columns as they appear in the user table, with the join keys.

    Times are parsed from export text; `flag_row_seq` records which line was used, so a
    later merge of newly detected flags can keep the earliest line.
    """
    return first_flags.select(
        *keys,
        parse_flag_time("Attributed_Touch_Time").alias("flag_Attributed_Touch_Time"),
        parse_flag_time("Install_Time").alias("flag_Install_Time"),
        "Fraud_Reason",
        F.col("Event_Name").alias("flag_Event_Name"),
        "Detection_Date",
        "Rejected_Reason_Value",
        F.col("row_seq").alias("flag_row_seq"),
    )


def join_fraud_flags(first_events: DataFrame, flags_by_model: DataFrame,
                     match_null_ids: bool = True) -> DataFrame:
    """Left join of first events to first flags within period, region, model, platform and event.

    Both sides hold one row per key and are already partitioned by it (see
    `dedup.first_flags_by_model`), so every first event appears exactly once. Times
    and partners play no part in matching. With `match_null_ids` the user without an id
    matches the flag without an id, as a pandas key merge treats missing keys alike;
    otherwise it matches nothing. The join is a plain equi-join on non-null keys:
    adaptive execution broadcasts the flag side when its measured size is small and
    sort-merges otherwise.
    """
    flags = flag_side(flags_by_model, EVENT_USER_KEYS)
    if not match_null_ids:
        flags = flags.where(~F.col(UID_MISSING))
    events = first_events.select("period_start", "region", "model", "platform",
                                 *[c for c in EVENT_COLUMNS], "row_seq", UID, UID_MISSING)
    return events.join(flags, list(EVENT_USER_KEYS), "left")


def user_columns(users: DataFrame, with_period: bool = True) -> DataFrame:
    """The user table in its published column order."""
    cols = ["region", "model", "platform", *EVENT_COLUMNS,
            "flag_Attributed_Touch_Time", "flag_Install_Time", "Fraud_Reason",
            "flag_Event_Name", "Detection_Date", "Rejected_Reason_Value"]
    if with_period:
        cols = ["period_start", *cols]
    return users.select(*cols)
