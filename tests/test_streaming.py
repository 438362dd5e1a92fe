"""Streaming jobs: restarts neither lose nor repeat rows, and the live summary is exact."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from closeout.config import ReportConfig
from closeout.operators import dedup
from closeout.operators.flags import select_flags
from closeout.plans.close import MonthlyClose, summary_columns
from closeout.schemas import event_table_schema
from closeout.sources.events import read_event_table
from closeout.sources.fraud import flag_lines
from closeout.streaming.counts import changed_users, start_partner_counts
from closeout.streaming.ingest import read_streamed_flags, start_event_ingest, start_flag_ingest

from .compare import assert_same
from .fixture import FLAGS, events_frame, export_frame


def test_event_ingest_survives_restart(spark, scratch):
    events = events_frame(spark)
    src, table, ckpt = scratch / "in", str(scratch / "table"), str(scratch / "ckpt")

    def arrive(i):
        events.where(F.pmod("row_seq", F.lit(4)) == i).coalesce(1).write.parquet(str(src / f"f{i}"))

    # the first run sees two arrivals and stops; the restart sees the other two as well
    for i in range(2):
        arrive(i)
    start_event_ingest(spark, f"{src}/*", table, ckpt, max_files_per_trigger=1).awaitTermination()
    for i in range(2, 4):
        arrive(i)
    start_event_ingest(spark, f"{src}/*", table, ckpt, max_files_per_trigger=1).awaitTermination()
    start_event_ingest(spark, f"{src}/*", table, ckpt).awaitTermination()
    back = read_event_table(spark, table).select(*[f.name for f in event_table_schema().fields])
    assert sorted(r.row_seq for r in back.collect()) == list(range(1, 13))


def test_event_ingest_deals_a_large_file_to_several_writers(spark, scratch, capsys):
    events_frame(spark).coalesce(1).write.parquet(str(scratch / "in"))
    query = start_event_ingest(spark, str(scratch / "in"), str(scratch / "table"), str(scratch / "ckpt"))
    query.awaitTermination()
    query.explain()
    assert "REBALANCE_PARTITIONS_BY_COL" in capsys.readouterr().out


def test_flag_ingest_binds_by_name_and_rejects_missing(spark, scratch):
    src = scratch / "android"
    export_frame(spark, rows=FLAGS[:3]).coalesce(1).write.parquet(str(src / "a"))
    other = export_frame(spark, rows=FLAGS[3:], optional=False)
    # the second file still has the spaces of its download's header
    spaced = [other[c].alias(c if c == "row_seq" else c.replace("_", " ")) for c in reversed(other.columns)]
    other.select(*spaced).coalesce(1).write.parquet(str(src / "b"))
    table = str(scratch / "flags")
    start_flag_ingest(spark, "Android", f"{src}/*", table, str(scratch / "ckpt"),
                      max_files_per_trigger=1).awaitTermination()
    got = read_streamed_flags(spark, table)
    assert sorted((r.row_seq, r.AppsFlyer_ID) for r in got.collect()) == [(s, u) for s, u, *_ in FLAGS]
    assert got.where("Event_Name is null").isEmpty()
    bad = scratch / "bad"
    export_frame(spark, missing=("IDFA",)).coalesce(1).write.parquet(str(bad / "c"))
    with pytest.raises(Exception):
        start_flag_ingest(spark, "iOS", f"{bad}/*", str(scratch / "flags2"),
                          str(scratch / "ckpt2")).awaitTermination()


def test_live_summary_equals_batch_after_restart(spark, scratch):
    events = events_frame(spark)
    doubled = events.unionByName(events.where("row_seq % 3 = 0"))
    exports = {"Android": export_frame(spark), "iOS": export_frame(spark, rows=[])}
    cfg = ReportConfig.for_period("2024-01-01", "2024-01-31")
    lines = flag_lines(exports)
    expected = summary_columns(MonthlyClose(events, lines, cfg).summary).toPandas()
    first_flags = dedup.first_flags(select_flags(lines, cfg))
    # late rows arrive last: the restart must still let them win the first-event choice
    src = scratch / "events"
    doubled.where("row_seq % 2 = 0").coalesce(1).write.parquet(str(src / "a"))
    out, ckpt = str(scratch / "summary"), str(scratch / "ckpt")
    start_partner_counts(spark, f"{src}/*", first_flags, cfg, out, ckpt).awaitTermination()
    doubled.where("row_seq % 2 = 1").coalesce(1).write.parquet(str(src / "b"))
    start_partner_counts(spark, f"{src}/*", first_flags, cfg, out, ckpt, max_files_per_trigger=1).awaitTermination()
    # copies alone leave every figure as it is
    doubled.where("row_seq < 9").coalesce(1).write.parquet(str(src / "c"))
    start_partner_counts(spark, f"{src}/*", first_flags, cfg, out, ckpt).awaitTermination()
    got = summary_columns(spark.read.parquet(out)).toPandas()
    assert_same(got, expected)


def test_one_call_handles_all_users_of_a_slot():
    class State:
        exists, get = False, None

        def update(self, value):
            self.exists, self.get = True, value

    def arrive(*rows):
        frame = pd.DataFrame([(u, False, "ALL", "NEW", "ftd1", p, at, 1, "s") for u, p, at in rows],
                             columns=["_uid", "_uid_missing", "region", "model", "Event_Name", "Partner", "at", "seq", "suffix"])
        changes = pd.concat(changed_users(("2024-12-01", "iOS", 7), iter([frame]), state))
        return sorted((c._2, c.Partner, c.change) for c in changes.itertuples(index=False) if c.change)

    state = State()
    assert arrive(("a", "p", "2"), ("b", "p", "2")) == [("a", "p", 1), ("b", "p", 1)]
    assert arrive(("a", "q", "1"), ("b", "q", "3")) == [("a", "p", -1), ("a", "q", 1)]
