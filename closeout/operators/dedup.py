"""Deduplication: exact repeats, and the first event or flag of each user.

"First" needs an explicit order, because a distributed table has none: events are
ordered by event time (null times last) and then by record sequence, flags by export line.
All users without an id form one user, as a pandas key match treats missing ids alike.

The first-row choice is `row_number() == 1` over a window. Spark plans it with a partial
`WindowGroupLimit` before the shuffle, so each map task forwards at most one row per user
and cell: a device-farm id holding a large share of all rows costs one row per task,
not a skewed reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import EVENT_COLUMNS

# Internal join key: a non-null id text plus whether the id was missing. Both columns
# are never null, so windows and joins on them are plain equi-keys that can share one
# hash partitioning, and a missing id still differs from an empty-string id.
UID = "_uid"
UID_MISSING = "_uid_missing"

ROWS_PER_TASK = 600_000


def with_user_key(df: DataFrame, id_col: str = "AppsFlyer_ID") -> DataFrame:
    return (df.withColumn(UID, F.coalesce(F.col(id_col), F.lit("")))
            .withColumn(UID_MISSING, F.col(id_col).isNull()))


def first_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key by `order` (ties broken arbitrarily between equals)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def event_order() -> tuple[Column, ...]:
    """Earliest event time first, null times last, then record sequence.

    Deliveries of one record share its sequence; the smallest shard name in text order
    wins, so the choice is deterministic even when a re-delivered copy differs from the
    original.
    """
    return (F.col("Event_Time").asc_nulls_last(), F.col("row_seq").asc(),
            F.col("table_suffix").asc_nulls_last())


def flag_order() -> tuple[Column, ...]:
    """Export line order."""
    return (F.col("row_seq").asc(),)


EVENT_USER_KEYS = ("period_start", "region", "model", "platform", "Event_Name", UID, UID_MISSING)
FLAG_USER_KEYS = ("period_start", "region", "platform", "Event_Name", UID, UID_MISSING)


def first_events(attributed: DataFrame) -> DataFrame:
    """First attributed event of each user per period and cell.

    Copies of one record tie on (Event_Time, row_seq); the first delivery survives. The
    survivor brings its own Partner.
    """
    return first_rows(with_user_key(attributed), EVENT_USER_KEYS, event_order())


def first_flags(selected: DataFrame) -> DataFrame:
    """First flag line of each user per period, region, platform and event, by export order.

    Flags have no model: both attribution models of a report share them.
    """
    return first_rows(with_user_key(selected), FLAG_USER_KEYS, flag_order())


def first_flags_by_model(selected: DataFrame) -> DataFrame:
    """The first flag lines, once for each attribution model.

    Labelled before the window, they are partitioned by the same keys as the first events,
    so a join of the two shuffles neither side again.
    """
    labelled = selected.withColumn("model", F.explode(F.array(F.lit("NEW"), F.lit("OLD"))))
    return first_rows(with_user_key(labelled), EVENT_USER_KEYS, flag_order())


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per distinct combination of the 28 event columns and platform.

    Nulls compare equal and text compares exactly. `row_seq` is the smallest sequence of
    the combination. The rows are shuffled once, into as many tasks as their number asks for, and
    aggregated there: a table of these wide rows for each file read would take its size in memory.
    """
    keys = list(EVENT_COLUMNS) + ["platform"]
    tasks = max(int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")), events.count() // ROWS_PER_TASK)
    return events.repartition(tasks, *keys).groupBy(*keys).agg(F.min("row_seq").alias("row_seq"))
