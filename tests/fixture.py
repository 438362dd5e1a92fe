"""Small hand-built feeds for one month (January 2024), with the odd rows the close must get right.

All ids, partners and flags below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from closeout.schemas import (
    EVENT_COLUMNS,
    FLAG_KEPT_COLUMNS,
    FLAG_OPTIONAL_DROP_COLUMNS,
    FLAG_REQUIRED_DROP_COLUMNS,
    event_schema,
)


def day(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


# (row_seq, id, country, event, install, event time, Partner, Media_Source, shard suffix)
EVENTS = [
    (1, "u1", "RU", "ftd1", "2024-01-02", "2024-01-05", "A", "x", None),           # wins dedup
    (2, "u1", "RU", "ftd1", "2024-01-02", "2024-01-06", "B", "x", None),           # loses; B listed
    (3, "u2", "RU", "ftd1", "2023-12-20", "2024-01-10", "A", "x", None),           # NEW only
    (4, "u3", "RU", "ftd1", "2024-01-01", "2024-01-31", "A", "x", None),           # exactly 30 days
    (5, "u4", "RU", "ftd1", "2024-01-31", "2024-02-01", "A", "x", None),           # extra day, OLD
    (6, "u5", "KZ", "ftd1", "2024-01-10", "2024-01-11", None, "net_int", None),    # backfilled
    (7, "u6", "RU", "ftd1", "2024-01-10", "2024-01-11", None, "print", None),      # stays null
    (8, None, "RU", "ftd1", "2024-01-10", "2024-01-12", "A", None, None),          # null id
    (9, None, "RU", "ftd1", "2024-01-10", "2024-01-13", "A", None, None),          # collapses into 8
    (10, "u7", "RU", "std1", "2024-01-20", "2024-01-15", "C", "x", None),          # before install
    (11, "u8", "RU", "app_open", "2024-01-10", "2024-01-11", "D", "x", None),      # untracked
    (12, "u9", "RU", "ftd1", "2024-01-31", "2024-02-02", "A", "x", None),          # not scanned
]

# (row_seq, id, country, event, event time, Fraud_Reason, Rejected_Reason_Value)
FLAGS = [
    (1, "u1", "RU", "ftd1", "2024-01-05 00:00:00", "bots", "net_int"),
    (2, "u1", "RU", "ftd1", "2024-01-06 00:00:00", "click_flood", "organic"),
    (3, "u2", "RU", "ftd1", "2024-01-10 00:00:00", None, "organic"),
    (4, "u5", "KZ", "ftd1", "2024-01-11 00:00:00", "bots", "organic"),
    (5, None, "RU", "ftd1", "2024-01-12 00:00:00", "bots", None),
    (6, "u7", "RU", "ftd1", "2024-01-15 00:00:00", "bots", None),
]


def events_frame(spark: SparkSession, rows=EVENTS, platform: str = "Android") -> DataFrame:
    out = []
    for seq, uid, country, event, install, at, partner, source, suffix in rows:
        values = {c: None for c in EVENT_COLUMNS}
        values.update(AppsFlyer_ID=uid, Country_Code=country, Event_Name=event,
                      Install_Time=day(install), Event_Time=day(at), Partner=partner,
                      Media_Source=source, Campaign="campaign")
        shard = suffix or day(at).strftime("%Y%m%d")
        out.append((seq, *[values[c] for c in EVENT_COLUMNS], platform, shard))
    return spark.createDataFrame(out, event_schema())


def export_frame(spark: SparkSession, rows=FLAGS, optional: bool = True,
                 missing: tuple[str, ...] = ()) -> DataFrame:
    """A raw export: every value text, all required columns, optional ones if asked."""
    names = [*FLAG_KEPT_COLUMNS, *FLAG_REQUIRED_DROP_COLUMNS]
    if optional:
        names += list(FLAG_OPTIONAL_DROP_COLUMNS)
    names = [n for n in names if n not in missing]
    out = []
    for seq, uid, country, event, at, reason, value in rows:
        values = {n: "junk" if n in FLAG_REQUIRED_DROP_COLUMNS else None for n in names}
        values.update(AppsFlyer_ID=uid, Country_Code=country, Event_Name=event, Event_Time=at,
                      Fraud_Reason=reason, Rejected_Reason_Value=value,
                      Install_Time="", Attributed_Touch_Time="2024-01-01 10:00:00",
                      Detection_Date=at[:10])
        out.append((seq, *[values[n] for n in names]))
    schema = "row_seq long, " + ", ".join(f"`{n}` string" for n in names)
    return spark.createDataFrame(out, schema)
