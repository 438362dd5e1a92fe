"""Fraud-flag source: the attribution platform's fraud exports, one per app.

Each export lists one line per flag, every value as text, with its own column layout:
the two apps order their columns differently and only one carries six optional columns.
Columns are therefore always bound by header name, never by position.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import parse_flag_time
from ..functions.text import clear_null_tokens, header_name
from ..schemas import (
    FLAG_KEPT_COLUMNS,
    FLAG_OPTIONAL_DROP_COLUMNS,
    FLAG_REQUIRED_DROP_COLUMNS,
    FLAG_TIME_COLUMNS,
)


class ExportLayoutError(ValueError):
    """A fraud export lacks a column the close depends on."""


def normalize_headers(export: DataFrame) -> DataFrame:
    """Rename every column with each space replaced by '_'; nothing else changes."""
    return export.toDF(*[header_name(c) for c in export.columns])


def layout_rows(table_name: str, columns: Sequence[str]) -> list[tuple]:
    """Expected-versus-present layout of one export header.

    One tuple (table_name, column_name, kind, present, ok) per name in the union of the
    expected and present names; `row_seq` is the row order this library adds and is
    left out. `ok` is false only for a missing required-drop or kept column.
    """
    present = [c for c in columns if c != "row_seq"]
    kinds = {}
    for c in FLAG_REQUIRED_DROP_COLUMNS:
        kinds[c] = "required_drop"
    for c in FLAG_OPTIONAL_DROP_COLUMNS:
        kinds[c] = "optional_drop"
    for c in FLAG_KEPT_COLUMNS:
        kinds[c] = "kept"
    names = list(kinds) + [c for c in present if c not in kinds]
    have = set(present)
    rows = []
    for name in names:
        kind = kinds.get(name, "extra")
        is_present = name in have
        ok = is_present or kind in ("optional_drop", "extra")
        rows.append((table_name, name, kind, is_present, ok))
    return rows


def check_layout(columns: Iterable[str], source: str = "export") -> None:
    """Fail when a required discarded column or a kept column is missing."""
    have = set(columns)
    missing = [c for c in FLAG_REQUIRED_DROP_COLUMNS if c not in have]
    missing += [c for c in FLAG_KEPT_COLUMNS if c not in have]
    if missing:
        raise ExportLayoutError(f"{source} lacks required columns: {', '.join(missing)}")


def drop_discarded(export: DataFrame, source: str = "export") -> DataFrame:
    """Drop the 38 required and 6 optional discarded columns.

    `DataFrame.drop` ignores names that are absent, so the required ones are checked
    first: an export without them has an unexpected layout and must not load.
    """
    check_layout(export.columns, source)
    drop = list(FLAG_REQUIRED_DROP_COLUMNS) + [
        c for c in FLAG_OPTIONAL_DROP_COLUMNS if c in export.columns
    ]
    return export.drop(*drop)


def header_map(export: DataFrame) -> dict[str, str]:
    """Normalized name -> name as in the export, for every column of one export."""
    names: dict[str, str] = {}
    for c in export.columns:
        names.setdefault(header_name(c), c)
    return names


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def raw_flag_lines(exports: dict[str, DataFrame]) -> DataFrame:
    """Union by name of the exports keyed by platform: platform, row_seq, 29 kept columns.

    Values are raw text, null tokens included. Each export is bound by its own header
    names in one projection; discarded columns are simply not selected, after the layout
    check has made sure the required ones exist.
    """
    parts = []
    for platform, export in exports.items():
        names = header_map(export)
        check_layout(names, f"{platform} export")
        platform_text = platform.replace("'", "\\'")
        parts.append(export.selectExpr(
            f"'{platform_text}' AS platform",
            f"CAST({_quoted(names['row_seq'])} AS BIGINT) AS row_seq",
            *[f"CAST({_quoted(names[c])} AS STRING) AS {_quoted(c)}" for c in FLAG_KEPT_COLUMNS]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def flag_lines(exports: dict[str, DataFrame]) -> DataFrame:
    """Flag lines as text with null-like tokens ('NA', 'None', '', ...) turned into null."""
    raw = raw_flag_lines(exports)
    return raw.select("platform", "row_seq",
                      *[clear_null_tokens(c).alias(c) for c in FLAG_KEPT_COLUMNS])


def typed_flags(lines: DataFrame) -> DataFrame:
    """Flag lines with the three time columns parsed as wall-clock timestamps."""
    return lines.select(*[parse_flag_time(c).alias(c) if c in FLAG_TIME_COLUMNS else F.col(c)
                          for c in lines.columns])


def read_export_parquet(spark: SparkSession, path: str) -> DataFrame:
    """One export stored as Parquet, with the file's own header names.

    Names are normalized when its lines are selected (`raw_flag_lines`).
    """
    return spark.read.parquet(path)


def read_export_csv(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Read CSV downloads of one export, keeping every file's own column layout.

    `paths` are files or folders. A multi-file CSV read binds columns by position, so files whose
    headers differ would be silently mixed up. Files are grouped by header line and each group is
    read with its own header; the groups are then united by name. A file without a required column
    is an error. `row_seq` numbers lines in file order, files taken in path order. Values stay text.
    """
    headers = _csv_headers(spark, [paths] if isinstance(paths, str) else list(paths))
    layouts: dict[tuple[str, ...], list[str]] = {}
    for path, columns in headers.items():
        check_layout(columns, path)
        layouts.setdefault(columns, []).append(path)
    if not layouts:
        raise ExportLayoutError(f"no CSV file with a header in {paths}")
    parts = []
    for columns, group in layouts.items():
        schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
        parts.append(_csv_reader(spark).schema(schema).csv(group).select(
            "*", F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_pos")))
    lines = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    sizes = lines.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each download
    offsets = sizes.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # a multi-line CSV file is never split, so ids within one file follow its line order
    line = F.row_number().over(Window.partitionBy("_file").orderBy("_pos"))
    return (lines.withColumn("_line", line).join(offsets, "_file")
            .withColumn("row_seq", (F.col("_offset") + F.col("_line")).cast("long"))
            .drop("_file", "_pos", "_line", "_offset"))


def _csv_headers(spark: SparkSession, paths: list[str]) -> dict[str, tuple[str, ...]]:
    """Each file's normalized column names in path order: one small row for each download."""
    first = (spark.read.text(paths).where("_metadata.file_block_start = 0")
             .select("value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"))
             .groupBy("file").agg(F.min_by("value", "at").alias("header")))
    return {unquote(r["file"]): tuple(header_name(c) for c in next(csv.reader([r["header"].removeprefix("\ufeff")])))
            for r in sorted(first.collect(), key=lambda r: r["file"])}


def _csv_reader(spark: SparkSession):
    """CSV options of an export download: header row, quoted multi-line values, all text."""
    return spark.read.option("header", True).option("multiLine", True).option("escape", '"')


def in_time_zone(lines: DataFrame, recorded: str, reported: str) -> DataFrame:
    """Flag lines with their times moved from one time zone to another, still as text.

    Text that is not a time stays as it is, so that a report that needs it can reject it.
    """
    def moved(name: str) -> Column:
        time = F.when(F.col(name).rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"), F.col(name).try_cast("timestamp_ntz"))
        return F.coalesce(F.convert_timezone(F.lit(recorded), F.lit(reported), time).cast("string"), F.col(name))

    return lines.withColumns({name: moved(name) for name in FLAG_TIME_COLUMNS})
