"""Sources: export layouts bound by name, CSV downloads, null tokens, shard loads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from closeout.plans.exports import load_event_shards, load_flag_table, read_flag_table
from closeout.schemas import FLAG_KEPT_COLUMNS, FLAG_REQUIRED_DROP_COLUMNS
from closeout.sources.events import read_event_table
from closeout.sources.fraud import ExportLayoutError, flag_lines, raw_flag_lines, read_export_csv

from .fixture import FLAGS, events_frame, export_frame


def test_missing_required_column_fails(spark):
    broken = export_frame(spark, missing=("IP",))
    with pytest.raises(ExportLayoutError):
        raw_flag_lines({"Android": broken})


def test_layouts_bound_by_name(spark):
    android = export_frame(spark, optional=True)
    ios = export_frame(spark, optional=False)
    ios = ios.select(*reversed(ios.columns))
    lines = flag_lines({"Android": android, "iOS": ios})
    assert lines.columns == ["platform", "row_seq", *FLAG_KEPT_COLUMNS]
    per = {(r.platform, r.row_seq): r for r in lines.collect()}
    assert per[("iOS", 4)].AppsFlyer_ID == "u5" and per[("Android", 4)].Country_Code == "KZ"
    assert per[("iOS", 1)].Install_Time is None


def test_csv_downloads_keep_each_layout(spark, scratch):
    """Two downloads with differently ordered headers (spaces in names) read back by name."""
    export = export_frame(spark)
    first = export.where("row_seq <= 3")
    second = export.where("row_seq > 3")
    second = second.select(*reversed(second.columns))
    for i, part in enumerate((first, second)):
        spaced = part.toDF(*[c.replace("_", " ") if c != "row_seq" else "row_seq" for c in part.columns])
        spaced.drop("row_seq").coalesce(1).write.option("header", True).csv(str(scratch / f"d{i}"))
    paths = [str(p) for p in sorted(scratch.glob("d*/*.csv"))]
    back = read_export_csv(spark, paths)
    lines = flag_lines({"Android": back})
    got = sorted((r.row_seq, r.AppsFlyer_ID, r.Fraud_Reason) for r in lines.collect())
    assert got == [(seq, uid, reason) for seq, uid, _, _, _, reason, _ in FLAGS]


def test_shard_load_round_trip_and_reload(spark, scratch):
    events = events_frame(spark)
    table = str(scratch / "events")
    load_event_shards(events, table)
    load_event_shards(events.where(F.col("row_seq") == 6), table)
    back = read_event_table(spark, table)
    assert back.count() == events.count() - 2  # shard 2024-01-11 (rows 6, 7, 11) holds only row 6
    load_event_shards(events, table)
    assert sorted(r.row_seq for r in read_event_table(spark, table).collect()) == list(range(1, 13))
    pruned = read_event_table(spark, table).where(F.col("shard_date") == "2024-01-05")
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(shard_date" in plan


def test_invalid_suffix_fails_load(spark, scratch):
    from .fixture import EVENTS

    bad = [(*EVENTS[0][:-1], "intraday_2024xx05")]
    with pytest.raises(Exception):
        load_event_shards(events_frame(spark, rows=bad), str(scratch / "events"))


def test_flag_table_reload_replaces_platform(spark, scratch):
    table = str(scratch / "flags")
    lines = flag_lines({"Android": export_frame(spark), "iOS": export_frame(spark, rows=FLAGS[:2])})
    load_flag_table(lines, table)
    load_flag_table(lines.where(F.col("platform") == "iOS").where("row_seq = 1"), table)
    back = read_flag_table(spark, table)
    assert back.where("platform = 'Android'").count() == len(FLAGS)
    assert back.where("platform = 'iOS'").count() == 1
    assert dict(back.dtypes)["Event_Time"] == "timestamp_ntz"


def download(folder, name, header, rows):
    """One CSV download with every value quoted. All values are made up for the test."""
    folder.mkdir(exist_ok=True)
    lines = [",".join('"' + v.replace('"', '""') + '"' for v in row) for row in [header, *rows]]
    (folder / name).write_text("\n".join(lines) + "\n", encoding="utf-8", newline="")


def download_rows(header, *flags):
    return [["" if c not in flag else flag[c] for c in header] for flag in flags]


HEADER = [c.replace("_", " ") for c in (*FLAG_KEPT_COLUMNS, *FLAG_REQUIRED_DROP_COLUMNS)]


def test_csv_text_survives_in_files_of_two_layouts(spark, scratch):
    odd = ['say "no", twice', "two\nlines\r\nhere", "  outer  ", "back\\slash", "NA"]
    flags = [{"AppsFlyer ID": f"u{i}", "Fraud Reason": text} for i, text in enumerate(odd)]
    other = list(reversed(HEADER))
    download(scratch / "exports", "a b.csv", HEADER, download_rows(HEADER, *flags[:3]))
    download(scratch / "exports", "c.csv", other, download_rows(other, *flags[3:]))
    lines = flag_lines({"iOS": read_export_csv(spark, str(scratch / "exports"))})
    got = [(r.row_seq, r.AppsFlyer_ID, r.Fraud_Reason) for r in lines.orderBy("row_seq").collect()]
    assert got == [(i + 1, f"u{i}", None if text == "NA" else text) for i, text in enumerate(odd)]


def test_a_download_without_a_required_column_fails(spark, scratch):
    short = [c for c in HEADER if c != "IP"]
    download(scratch / "exports", "a.csv", HEADER, download_rows(HEADER, {}))
    download(scratch / "exports", "b.csv", short, download_rows(short, {}))
    with pytest.raises(ExportLayoutError, match="b.csv.*IP"):
        read_export_csv(spark, str(scratch / "exports"))
