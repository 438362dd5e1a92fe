"""Jobs without an exact statement: approximate counts, flag merges and reruns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from closeout.config import ReportConfig
from closeout.operators.join import user_columns
from closeout.plans.close import MonthlyClose
from closeout.plans.merge import merge_flags, read_stored_users, store_users
from closeout.plans.report import approx_distinct_users_by_partner, close_for
from closeout.sources.fraud import flag_lines
from closeout.tables import Tables

from .compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_users_within_error(spark, data_dir, folder):
    root = str(data_dir / folder)
    approx = {(r.platform, r.Event_Name, r.Partner): r.users
              for r in approx_distinct_users_by_partner(spark, root).collect()}
    rows = close_for(spark, root).attributed.where(
        (F.col("region") == "ALL") & (F.col("model") == "NEW") & F.col("Partner").isNotNull())
    exact = {(r.platform, r.Event_Name, r.Partner): r.n for r in
             rows.groupBy("platform", "Event_Name", "Partner")
             .agg(F.countDistinct("AppsFlyer_ID").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        allowed = 3 if n < 60 else 0.05 * n
        assert abs(approx[key] - n) <= allowed, (key, n, approx[key])


def test_flag_merge_equals_rebuild_and_is_idempotent(spark, data_dir, scratch):
    tables = Tables(spark, str(data_dir / "sf0.01"))
    cfg = ReportConfig.for_month_before("2025-01-06")
    lines = tables.flag_lines
    detected = F.try_to_date(F.col("Detection_Date"), "yyyy-MM-dd")
    early = lines.where(detected <= F.lit("2024-12-20"))
    late = lines.where(~F.coalesce(detected <= F.lit("2024-12-20"), F.lit(False)))
    store_users(MonthlyClose(tables.events, early, cfg).users, str(scratch / "v1"))
    once = merge_flags(read_stored_users(spark, str(scratch / "v1")), late, cfg)
    store_users(once, str(scratch / "v2"))
    twice = merge_flags(read_stored_users(spark, str(scratch / "v2")), late, cfg)
    full = MonthlyClose(tables.events, lines, cfg).users
    got_once = user_columns(read_stored_users(spark, str(scratch / "v2")), with_period=False).toPandas()
    assert_same(got_once, user_columns(full, with_period=False).toPandas())
    assert_same(user_columns(twice, with_period=False).toPandas(), got_once)


def test_month_over_month_matches_single_months(spark, data_dir):
    from closeout.config import Period
    from closeout.plans.report import partner_month_over_month

    root = str(data_dir / "sf0.001")
    tables = Tables(spark, root)
    got = {(r.period_start, r.region, r.model, r.platform, r.Event_Name, r.Partner):
           (r.total, r.fraud_pct, r.prev_total, r.prev_fraud_pct)
           for r in partner_month_over_month(spark, root).collect()}
    months = sorted({k[0] for k in got})
    single = {}
    for m in months:
        cfg = ReportConfig(periods=(Period.month_of(m),))
        for r in MonthlyClose(tables.events, tables.flag_lines, cfg).summary.collect():
            single[(m, r.region, r.model, r.platform, r.Event_Name, r.Partner)] = (r.total, r.fraud_pct)
    assert set(got) == set(single)
    for key, (total, pct, prev_total, prev_pct) in got.items():
        assert (total, pct) == single[key]
        earlier = [m for m in months if m < key[0]]
        prev_key = (earlier[-1], *key[1:]) if earlier else None
        expected_prev = single.get(prev_key) if prev_key and Period.month_of(earlier[-1]).end_exclusive == key[0] else None
        assert (prev_total, prev_pct) == (expected_prev or (None, None))
