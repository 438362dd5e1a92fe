"""The close on a hand-built January: every tricky rule with values traced by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from closeout.config import ReportConfig
from closeout.operators.flags import cap_flags, select_flags
from closeout.plans.close import MonthlyClose
from closeout.sources.fraud import flag_lines

from .fixture import events_frame, export_frame


@pytest.fixture(scope="module")
def close(spark):
    events = events_frame(spark)
    exports = {"Android": export_frame(spark), "iOS": export_frame(spark, rows=[])}
    cfg = ReportConfig.for_period("2024-01-01", "2024-01-31")
    return MonthlyClose(events, flag_lines(exports), cfg)


def summary_rows(close):
    return {(r.region, r.model, r.platform, r.Event_Name, r.Partner):
            (r.fraud, r.organic_fraud, r.clean, r.total, r.fraud_pct, r.organic_fraud_pct)
            for r in close.summary.collect()}


def test_partner_lists_include_losers_and_backfill(close):
    listed = {(r.region, r.model, r.Partner) for r in close.partners.collect()}
    assert {p for (reg, m, p) in listed if reg == "ALL" and m == "NEW"} == {"A", "B", "C", "net_int"}
    assert {p for (reg, m, p) in listed if reg == "RU" and m == "NEW"} == {"A", "B", "C"}
    assert "D" not in {p for (_, _, p) in listed}


def test_summary_shape(close):
    rows = summary_rows(close)
    per_report = {}
    for (region, model, platform, event, partner) in rows:
        per_report[(region, model)] = per_report.get((region, model), 0) + 1
    assert per_report == {("ALL", "NEW"): 20, ("ALL", "OLD"): 20, ("RU", "NEW"): 15, ("RU", "OLD"): 15}


def test_traced_counts(close):
    rows = summary_rows(close)
    nonzero = {k: v for k, v in rows.items() if v[3] > 0}
    for region in ("ALL", "RU"):
        assert nonzero.pop((region, "NEW", "Android", "ftd1", "A")) == (2, 1, 1, 3, 66.66, 33.33)
        assert nonzero.pop((region, "OLD", "Android", "ftd1", "A")) == (2, 0, 2, 4, 50.0, 0.0)
        for model in ("NEW", "OLD"):
            assert nonzero.pop((region, model, "Android", "std1", "C")) == (0, 0, 1, 1, 0.0, 0.0)
    for model in ("NEW", "OLD"):
        assert nonzero.pop(("ALL", model, "Android", "ftd1", "net_int")) == (1, 1, 0, 1, 99.99, 99.99)
    assert nonzero == {}


def test_user_table_keeps_null_partner_and_null_id(close):
    users = close.users.where((F.col("region") == "ALL") & (F.col("model") == "NEW")
                              & (F.col("Event_Name") == "ftd1")).collect()
    ids = sorted((u.AppsFlyer_ID or "<none>") for u in users)
    assert ids == ["<none>", "u1", "u2", "u5", "u6"]
    none_row = [u for u in users if u.AppsFlyer_ID is None][0]
    assert none_row.Fraud_Reason == "bots" and none_row.Event_Time.day == 12
    u6 = [u for u in users if u.AppsFlyer_ID == "u6"][0]
    assert u6.Partner is None and u6.Fraud_Reason is None


def test_pivot_total_row_adds_percentages(close):
    total = close.pivot_with_total.where(
        (F.col("region") == "ALL") & (F.col("model") == "NEW") & F.col("is_total")).first()
    assert (total.ftd1_fraud, total.ftd1_organic_fraud, total.ftd1_clean, total.ftd1_total,
            total.ftd1_fraud_pct, total.ftd1_organic_fraud_pct) == (3, 2, 1, 4, 166.65, 133.32)
    assert total.Partner is None


def test_strict_ids_never_match(spark):
    events = events_frame(spark)
    exports = {"Android": export_frame(spark), "iOS": export_frame(spark, rows=[])}
    cfg = ReportConfig.for_period("2024-01-01", "2024-01-31", match_null_ids=False)
    rows = summary_rows(MonthlyClose(events, flag_lines(exports), cfg))
    assert rows[("ALL", "NEW", "Android", "ftd1", "A")][:4] == (1, 1, 2, 3)


def test_copies_and_order_change_nothing(spark, close):
    events = events_frame(spark)
    exports = {"Android": export_frame(spark), "iOS": export_frame(spark, rows=[])}
    doubled = events.unionByName(events).repartition(5)
    cfg = ReportConfig.for_period("2024-01-01", "2024-01-31")
    again = MonthlyClose(doubled, flag_lines(exports), cfg)
    assert summary_rows(again) == summary_rows(close)


def test_repeated_flag_lines_change_nothing(spark, close):
    from .fixture import FLAGS

    events = events_frame(spark)
    later = [(seq + 100, *rest) for seq, *rest in FLAGS]
    exports = {"Android": export_frame(spark, rows=FLAGS + later), "iOS": export_frame(spark, rows=[])}
    cfg = ReportConfig.for_period("2024-01-01", "2024-01-31")
    assert summary_rows(MonthlyClose(events, flag_lines(exports), cfg)) == summary_rows(close)


def test_fraud_plus_clean_is_total(close):
    bad = close.summary.where(F.col("fraud") + F.col("clean") != F.col("total")).count()
    assert bad == 0
    assert close.users.count() == close.first_events.count()


def test_flag_row_cap_loses_later_lines_but_a_close_has_none(spark):
    events = events_frame(spark)
    exports = {"Android": export_frame(spark), "iOS": export_frame(spark, rows=[])}
    cfg = ReportConfig.for_period("2024-01-01", "2024-01-31")
    capped = cap_flags(select_flags(flag_lines(exports), cfg), 2)
    kept = sorted((r.region, r.row_seq) for r in capped.collect())
    assert kept == [("ALL", 1), ("ALL", 2), ("RU", 1), ("RU", 2)]
    # the close itself counts every flag
    rows = summary_rows(MonthlyClose(events, flag_lines(exports), cfg))
    assert rows[("ALL", "NEW", "Android", "ftd1", "A")][:4] == (2, 1, 1, 3)


def test_recomputed_total_rates_stay_within_100(spark):
    events = events_frame(spark)
    exports = {"Android": export_frame(spark), "iOS": export_frame(spark, rows=[])}
    cfg = ReportConfig.for_period("2024-01-01", "2024-01-31", total_rates="recompute")
    close = MonthlyClose(events, flag_lines(exports), cfg)
    total = close.pivot_with_total.where(
        (F.col("region") == "ALL") & (F.col("model") == "NEW") & F.col("is_total")).first()
    assert (total.ftd1_fraud, total.ftd1_total) == (3, 4)
    assert (total.ftd1_fraud_pct, total.ftd1_organic_fraud_pct) == (75.0, 50.0)
