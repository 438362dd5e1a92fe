"""Wide partner pivot: six measures for each of the five conversion events, and totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import CONVERSION_EVENTS, COUNT_MEASURES, EVENT_LABELS, MEASURES
from .summary import fraud_rate

PIVOT_KEYS = ("period_start", "region", "model", "platform")


def _measure_names(event_names: Sequence[str]) -> list[tuple[str, str, str]]:
    return [(e, m, f"{EVENT_LABELS.get(e, e)}_{m}") for e in event_names for m in MEASURES]


def pivot_partners(summary: DataFrame, event_names: Sequence[str] = CONVERSION_EVENTS) -> DataFrame:
    """One row per listed partner with `<label>_<measure>` columns.

    Conditional aggregation with the event list given up front: a single hash
    aggregate, and no extra job to discover the pivot values.
    """
    aggs = []
    for event, measure, name in _measure_names(event_names):
        zero = F.lit(0.0) if measure.endswith("_pct") else F.lit(0).cast("long")
        picked = F.max(F.when(F.col("Event_Name") == F.lit(event), F.col(measure)))
        aggs.append(F.coalesce(picked, zero).alias(name))
    return (summary.groupBy(*PIVOT_KEYS, "Partner").agg(*aggs)
            .select(*PIVOT_KEYS, "Partner", F.lit(False).alias("is_total"),
                    *[n for _, _, n in _measure_names(event_names)]))


def pivot_totals(pivot: DataFrame, event_names: Sequence[str] = CONVERSION_EVENTS,
                 total_rates: str = "sum") -> DataFrame:
    """Column sums of each pivot per period, region, model and platform.

    With total_rates='sum' percentages are added as they are (they may exceed 100) and
    rounded to two decimals; with 'recompute' they are derived from the summed counts.
    """
    aggs = []
    for event, measure, name in _measure_names(event_names):
        if measure in COUNT_MEASURES:
            aggs.append(F.sum(name).cast("long").alias(name))
        elif total_rates == "sum":
            aggs.append(F.round(F.sum(name), 2).alias(name))
    totals = pivot.groupBy(*PIVOT_KEYS).agg(*aggs)
    if total_rates == "recompute":
        for event in event_names:
            label = EVENT_LABELS.get(event, event)
            totals = (totals
                      .withColumn(f"{label}_fraud_pct", fraud_rate(f"{label}_fraud", f"{label}_total"))
                      .withColumn(f"{label}_organic_fraud_pct",
                                  fraud_rate(f"{label}_organic_fraud", f"{label}_total")))
    return totals.select(*PIVOT_KEYS, *[n for _, _, n in _measure_names(event_names)])


def pivot_with_total(pivot: DataFrame, event_names: Sequence[str] = CONVERSION_EVENTS,
                     total_rates: str = "sum") -> DataFrame:
    """Partner rows plus one total row (Partner null, is_total true) per pivot.

    The total row is marked by `is_total`, so a partner literally named 'Total' stays
    an ordinary row. A pivot without partners gets no total row.
    """
    totals = pivot_totals(pivot, event_names, total_rates).select(
        *PIVOT_KEYS, F.lit(None).cast("string").alias("Partner"), F.lit(True).alias("is_total"),
        *[n for _, _, n in _measure_names(event_names)])
    return pivot.unionByName(totals)
