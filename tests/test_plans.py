"""Plan checks and multi-month laws: pushdown, no Python in the hot path, month independence."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from closeout.config import Period, ReportConfig
from closeout.operators import dedup
from closeout.plans.backfill import backfill_close, months_with_events
from closeout.plans.close import MonthlyClose, summary_columns
from closeout.plans.report import close_for
from closeout.tables import Tables

from .compare import assert_same
from .fixture import events_frame


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_close_plan_pushes_filters_and_stays_in_jvm(spark, data_dir):
    close = close_for(spark, str(data_dir / "sf0.001"))
    plan = plan_text(close.summary)
    assert "PushedFilters: [In(Event_Name" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_first_event_dedup_limits_before_shuffle(spark, data_dir):
    close = close_for(spark, str(data_dir / "sf0.001"))
    plan = close.first_events._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_distinct_events_get_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 2)
    events = events_frame(spark)
    copies = events.unionByName(events).unionByName(events)
    distinct = dedup.distinct_events(copies)
    assert plan_text(distinct).count("Exchange") == 1
    assert distinct.rdd.getNumPartitions() == copies.count() // 2
    assert distinct.count() == dedup.distinct_events(events).count()


def test_user_table_shuffles_each_side_once(spark, data_dir):
    close = close_for(spark, str(data_dir / "sf0.001"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(close.users)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange hashpartitioning") == 2


def test_scan_reads_only_needed_columns(spark, data_dir):
    close = close_for(spark, str(data_dir / "sf0.001"))
    partners = close.partners
    plan = plan_text(partners)
    scan = [line for line in plan.splitlines() if "inapp_events" in line][0]
    assert "Campaign" not in scan and "Partner" in scan


def test_backfill_months_are_independent(spark, data_dir):
    tables = Tables(spark, str(data_dir / "sf0.001"))
    months = months_with_events(tables.events)
    assert [m.start.isoformat() for m in months] == ["2024-11-01", "2024-12-01", "2025-01-01"]
    together = backfill_close(tables.events, tables.flag_lines, months).summary
    for month in months:
        alone = MonthlyClose(tables.events, tables.flag_lines, ReportConfig(periods=(month,))).summary
        got = summary_columns(together.where(F.col("period_start") == F.lit(month.start)))
        assert_same(got.toPandas(), summary_columns(alone).toPandas())


def test_row_cap_keeps_earliest_lines(spark, data_dir):
    from closeout.operators.flags import cap_flags, select_flags

    tables = Tables(spark, str(data_dir / "sf0.01"))
    cfg = ReportConfig(periods=(Period.month_before("2025-01-06"),))
    selected = select_flags(tables.flag_lines, cfg)
    capped = cap_flags(selected, 7, salts=4)
    got = sorted((r.region, r.platform, r.row_seq) for r in capped.collect())
    rows = sorted((r.region, r.platform, r.row_seq) for r in selected.collect())
    expected = []
    for key in sorted({(a, b) for a, b, _ in rows}):
        expected += [r for r in rows if (r[0], r[1]) == key][:7]
    assert got == sorted(expected)


def test_close_over_shard_table_prunes_and_agrees(spark, data_dir, scratch):
    from closeout.plans.exports import load_event_shards

    root = str(data_dir / "sf0.001")
    plain = Tables(spark, root)
    table = str(scratch / "events")
    load_event_shards(plain.events, table)
    sharded = Tables(spark, root, event_table=table)
    cfg = ReportConfig(periods=(Period.month_before("2025-01-06"),))
    close = MonthlyClose(sharded.events, sharded.flag_lines, cfg)
    assert "PartitionFilters: [isnotnull(shard_date" in plan_text(close.summary)
    expected = MonthlyClose(plain.events, plain.flag_lines, cfg).summary
    assert_same(summary_columns(close.summary).toPandas(), summary_columns(expected).toPandas())
