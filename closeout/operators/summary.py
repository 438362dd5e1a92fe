"""Partner summary: partner lists, per-partner counts and fraud rates, and their views.

The partner list of a report comes from all attributed rows, before the first-event
choice, so a partner whose rows all lose that choice still gets a row of zeros. Users
whose partner stays null are in the user table but in no partner row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import CONVERSION_EVENTS, COUNT_MEASURES

REPORT_KEYS = ("period_start", "region", "model", "platform")
CELL_KEYS = ("period_start", "region", "model", "platform", "Event_Name")
SUMMARY_KEYS = (*CELL_KEYS, "Partner")


def fraud_rate(n: Column | str, total: Column | str) -> Column:
    """Percentage as the report states it: round(n / (total + 0.0001), 4) * 100.

    The epsilon makes 0 of 0 give 0 and 1 of 1 give 99.99; a final rounding to two
    decimals clears binary noise such as 7.000000000000001.
    """
    n = F.col(n) if isinstance(n, str) else n
    total = F.col(total) if isinstance(total, str) else total
    share = F.round(n / (total + F.lit(0.0001)), 4)
    return F.round(share * F.lit(100.0), 2)


def list_partners(attributed: DataFrame) -> DataFrame:
    """Distinct non-null partners (exact text) per period, region, model and platform."""
    return (attributed.where(F.col("Partner").isNotNull())
            .select(*REPORT_KEYS, "Partner").distinct())


def partner_event_grid(partners: DataFrame, event_names: Sequence[str] = CONVERSION_EVENTS) -> DataFrame:
    """Every listed partner with every conversion event: the rows of a partner summary."""
    return partners.withColumn("Event_Name", F.explode(F.array(*[F.lit(e) for e in event_names])))


def _user_measures(users: DataFrame, weight: Column) -> DataFrame:
    fraud = F.col("Fraud_Reason").isNotNull()
    organic = F.col("Rejected_Reason_Value") == F.lit("organic")
    return (users.where(F.col("Partner").isNotNull())
            .select(*SUMMARY_KEYS,
                    (weight * fraud.cast("long")).alias("fraud"),
                    (weight * F.coalesce(organic, F.lit(False)).cast("long")).alias("organic_fraud"),
                    (weight * (~fraud).cast("long")).alias("clean"),
                    weight.cast("long").alias("total")))


def count_partners(users: DataFrame, partners: DataFrame,
                   event_names: Sequence[str] = CONVERSION_EVENTS, weight: Column | None = None) -> DataFrame:
    """Fraud, organic fraud, clean and total first converters per listed partner and cell.

    Organic fraud is taken over all users of the partner, so a user with no fraud reason
    and value 'organic' is both clean and organic fraud. Zero rows come from the grid.
    Grid and user rows are united and summed in one aggregate, which combines map-side:
    one shuffle, no join, and no skew from a partner holding most users. A row counts `weight`
    times, once unless given; a weight of -1 takes an earlier count back.
    """
    grid = partner_event_grid(partners, event_names).select(
        *SUMMARY_KEYS, *[F.lit(0).cast("long").alias(m) for m in COUNT_MEASURES])
    both = grid.unionByName(_user_measures(users, F.lit(1) if weight is None else weight))
    return both.groupBy(*SUMMARY_KEYS).agg(*[F.sum(m).alias(m) for m in COUNT_MEASURES])


def add_rates(counts: DataFrame) -> DataFrame:
    """Partner summary: counts plus fraud and organic-fraud percentages."""
    return (counts.withColumn("fraud_pct", fraud_rate("fraud", "total"))
            .withColumn("organic_fraud_pct", fraud_rate("organic_fraud", "total")))


def rank_partners(summary: DataFrame) -> DataFrame:
    """Position of each partner within its cell: by total descending, then by name.

    Partner names compare by code point (UTF-8 byte order). The window holds one cell's
    partners, a list bounded by the partner count, not by users.
    """
    w = Window.partitionBy(*CELL_KEYS).orderBy(F.col("total").desc(), F.col("Partner").asc())
    return summary.withColumn("position", F.row_number().over(w).cast("long"))


def chart_series(ranked: DataFrame) -> DataFrame:
    """Chart data per cell: Fraud and Non-Fraud bars and the Fraud % line per partner."""
    series = F.explode(F.array(
        F.struct(F.lit("Fraud").alias("series"), F.col("fraud").cast("double").alias("value")),
        F.struct(F.lit("Non-Fraud").alias("series"), F.col("clean").cast("double").alias("value")),
        F.struct(F.lit("Fraud %").alias("series"), F.col("fraud_pct").cast("double").alias("value")),
    ))
    return (ranked.withColumn("_s", series)
            .select(*SUMMARY_KEYS, F.col("_s.series").alias("series"),
                    F.col("_s.value").alias("value"), "position"))


def report_totals(summary: DataFrame, reports: DataFrame) -> DataFrame:
    """Summary row count and count sums per period, region and model.

    `reports` lists every (period_start, region, model) that must appear, so a report
    without partners shows zeros.
    """
    per = summary.select("period_start", "region", "model",
                         F.lit(1).cast("long").alias("summary_rows"),
                         *[F.col(m).cast("long") for m in COUNT_MEASURES])
    zeros = reports.select("period_start", "region", "model",
                           *[F.lit(0).cast("long").alias(m) for m in ("summary_rows", *COUNT_MEASURES)])
    return (zeros.unionByName(per).groupBy("period_start", "region", "model")
            .agg(*[F.sum(m).alias(m) for m in ("summary_rows", *COUNT_MEASURES)]))
