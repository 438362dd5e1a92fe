"""A partner fraud summary kept current while event rows arrive as a stream.

State: for every user, the earliest attributed row seen so far in each cell and its partner. Users are
dealt to a fixed number of slots that share one state each, so that a trigger with many users makes few
calls of the state function. A trigger emits only what changed: a user gained by a partner, and the same user lost by another one if an
earlier row has arrived late. These changes are added to the stored counts, so a trigger's cost
follows the slots that its rows fall in and the length of the summary.

A batch reads the counts that the batch before it stored and writes its own beside them, so a
batch replayed after a failure counts once. Copies of a record change nothing.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..config import ReportConfig
from ..operators import attribution, dedup, join, summary
from ..schemas import COUNT_MEASURES, event_schema
from ..sources.events import label_periods, scan_shards
from .ingest import stream_files

_ORDER = ("at", "seq", "suffix")
_USER, _CELL = ("period_start", "platform", dedup.UID, dedup.UID_MISSING), ("region", "model", "Event_Name")
_KEY_TYPES = (f"period_start date, platform string, {dedup.UID} string, {dedup.UID_MISSING} boolean, "
              "region string, model string, Event_Name string")
_ARRIVED = f"{_KEY_TYPES}, slot int, Partner string, at string, seq long, suffix string"
_CHANGED = f"{_KEY_TYPES}, Partner string, change long"
_COUNTS = ("period_start date, region string, model string, platform string, Event_Name string, Partner string, "
           + ", ".join(f"{m} long" for m in COUNT_MEASURES))
_SLOTS = 16_384  # part of a checkpoint's state: a stream keeps the number it began with
_LAST = "~"  # sorts after every time and shard name


def earliest_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each batch's earliest row per user, cell and partner, so that a busy id sends few rows to its task."""
    for frame in frames:
        yield frame.sort_values(list(_ORDER)).drop_duplicates([*_USER, *_CELL, "Partner"])


def changed_users(slot: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Who gains (1) and who loses (-1) a user in a cell; every partner of an arrived row also has a row of 0."""
    first = json.loads(state.get[0]) if state.exists else {}
    period, platform, _ = slot
    changes, listed = [], set()
    for frame in frames:
        columns = (frame[c].tolist() for c in (dedup.UID, dedup.UID_MISSING, *_CELL, "Partner", *_ORDER))
        for uid, missing, region, model, event, partner, *order in zip(*columns, strict=True):
            row = (period, platform, uid, missing, region, model, event)
            if (region, model, event, partner) not in listed:
                listed.add((region, model, event, partner))
                changes.append((*row, partner, 0))
            cells = first.setdefault(f"{missing:d}{uid}", {})
            cell = f"{region} {model} {event}"
            if cell not in cells or order < cells[cell][0]:
                changes.append((*row, partner, 1))
                if cell in cells:
                    changes.append((*row, cells[cell][1], -1))
                cells[cell] = order, partner
    state.update((json.dumps(first),))
    yield pd.DataFrame(changes, columns=[*_USER, *_CELL, "Partner", "change"])


def user_changes(events: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Streamed changes of each cell's first converters."""
    scanned = label_periods(scan_shards(events, cfg.periods, cfg.extra_days), cfg.periods, cfg.extra_days)
    arrived = dedup.with_user_key(attribution.attribute(scanned, cfg)).select(
        *_USER, *_CELL, F.pmod(F.xxhash64(dedup.UID), F.lit(_SLOTS)).cast("int").alias("slot"), "Partner",
        F.coalesce(F.col("Event_Time").cast("string"), F.lit(_LAST)).alias("at"),
        F.col("row_seq").alias("seq"), F.coalesce("table_suffix", F.lit(_LAST)).alias("suffix"))
    return arrived.mapInPandas(earliest_rows, _ARRIVED).groupBy("period_start", "platform", "slot").applyInPandasWithState(
        changed_users, _CHANGED, "first_rows string", "update", GroupStateTimeout.NoTimeout)


def counts_of(changes: DataFrame, first_flags: DataFrame, cfg: ReportConfig) -> DataFrame:
    """What the changes add to each listed partner's counts."""
    flags = join.flag_side(first_flags)
    if not cfg.match_null_ids:
        flags = flags.where(~F.col(dedup.UID_MISSING))
    partners = changes.where(F.col("Partner").isNotNull()).select(*summary.REPORT_KEYS, "Partner").distinct()
    users = changes.where("change <> 0").join(flags, list(join.JOIN_KEYS), "left")
    return summary.count_partners(users, partners, cfg.event_names, F.col("change"))


def start_partner_counts(spark: SparkSession, source: str, first_flags: DataFrame,
                         cfg: ReportConfig, output: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Stream event files from `source`; after each trigger the summary is in `output`.

    `first_flags` must be the same whenever the stream restarts from its checkpoint, as a user who
    changes partner is taken back with the flag that was counted. The counts behind the summary lie
    in `output` with `_counts` added, the last two batches' each in its own folder.
    """
    reader = spark.readStream.schema(event_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    changes = user_changes(stream_files(spark, reader, source), cfg)

    def slot(batch_id: int) -> str:
        return f"{output.rstrip('/')}_counts/{batch_id % 2}"

    def stored(df: DataFrame, folder: str, schema: str) -> DataFrame:
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)
        return df.sparkSession.read.schema(schema).parquet(folder)

    def write(batch: DataFrame, batch_id: int) -> None:
        changes = stored(batch, f"{slot(batch_id)}/changes", _CHANGED)  # read twice below, computed once
        counts = counts_of(changes, first_flags, cfg)
        if batch_id:
            before = batch.sparkSession.read.schema(_COUNTS).parquet(f"{slot(batch_id - 1)}/counts")
            counts = counts.unionByName(before).groupBy(*summary.SUMMARY_KEYS).agg(*[F.sum(m).alias(m) for m in COUNT_MEASURES])
        counts = stored(counts, f"{slot(batch_id)}/counts", _COUNTS)
        (summary.add_rates(counts).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("period_start", "region", "model").parquet(output))

    writer = (changes.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
